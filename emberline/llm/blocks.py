"""Helpers for processing text columns with NumPy in size-bounded blocks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

BLOCK_BYTES = 2**20
BATCH_BYTES = 11 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = 0x20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def block_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    _, offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, max_stop)
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Compute a small value per text with a blockwise Arrow UDF. Other columns stay in the JVM."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[block_slice])
                for block_slice in block_slices(texts, BLOCK_BYTES)
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(text)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], Sequence[pa.Array]],
    added_schema: str,
    max_bytes: int,
) -> DataFrame:
    """Replace `text` with the columns in `added_schema`, emitting one Arrow batch per block."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_schema)])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in block_slices(batch["text"], max_bytes):
                block = batch[block_slice]
                columns = [
                    *block.select(passthrough_schema.names).columns,
                    *kernel(block["text"]),
                ]
                yield pa.record_batch(columns, schema.names)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token IDs of each text, encoding each distinct word in the block only once.

    Texts are split before each space that follows a non-whitespace character. The result is
    exact for any tokenizer whose tokens never cross these boundaries.
    """
    data, offsets = get_bytes_and_offsets(texts)
    spaces = np.flatnonzero(data[2:] == _SPACE) + 2
    prev_byte = data[spaces - 1]
    prev2_byte = data[spaces - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = (prev_byte > _SPACE) & (
        (prev_byte < 0x80) | ~np.isin(prev2_byte, _WIDE_SPACE_BYTES)
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash values with SplitMix64, a pseudorandom bijection on 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit unless the session already sets one.

    Each task holds several off-heap copies of a batch, and long texts reach the default limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
