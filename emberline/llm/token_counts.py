"""Exact token counts for documents of any size, using overlap resynchronisation.

Long texts are split into overlapping chunks, which are tokenized in parallel. Tokens near a chunk
edge may be wrong, so adjacent chunks are merged at a shared, stable token boundary. A boundary is
stable if the byte-level pre-tokenizer always splits there, regardless of context. BPE merges never
cross these splits, so both chunks match the full text's tokenization at that boundary.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_and,
    col,
    count,
    explode,
    first,
    greatest,
    lead,
    lit,
    map_keys,
    octet_length,
    sequence,
    substring,
    when,
)
from tokenizers import Tokenizer

from emberline.llm.blocks import encode_by_word, map_texts
from emberline.llm.text import content_hash, alias_columns, sanitize_text
from emberline.operators.lookup import lookup
from emberline.sources.scratch import materialize

# A pre-token never extends from a letter or digit into another character class, or into whitespace.
STABLE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])"
    r"|(?<=[A-Za-zぁ-ゖ一-龥])(?=[!-@\[-`{-~、。，])"
    r"|(?<=[0-9])(?=[!-/:-~])"
)
WIDENING_FACTOR = 8

_BLOCK_BYTES = 12 * 2**20
_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level tokenizer, with the byte length of each token and of the longest special one."""

    tokenizer: Tokenizer
    widths: np.ndarray
    longest_special: int

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return token IDs per text. Special tokens are never added; any present get one ID."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return encode_by_word(texts, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded_batches = []
        for start in range(0, len(words) + 1, _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(encoded_batches)


def load_tokenizer(path: str) -> ByteTokenizer:
    """Load a `tokenizers` file, rejecting it if `STABLE_BOUNDARY` is not guaranteed to hold."""
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_space_sensitive_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in added_tokens
    )
    if not is_byte_level or modifies_text or has_space_sensitive_tokens:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_lengths = {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    token_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    } | special_lengths
    widths = np.array(
        [token_lengths.get(token_id, 0) for token_id in range(max(token_lengths) + 1)],
        np.int32,
    )
    return ByteTokenizer(tokenizer, widths, max(special_lengths.values(), default=1))


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteTokenizer,
    chunk_bytes: int = 2**15,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_chunks` for every row, including duplicates.

    Null text is treated as empty, null IDs are preserved, and empty input gives empty output.
    Single-chunk texts are counted without a shuffle. If a text's chunks cannot be aligned, it is
    retried with a wider overlap; a text with no stable boundary eventually becomes one chunk.
    """
    if not 2 * tokenizer.longest_special <= overlap_bytes <= chunk_bytes:
        raise ValueError(
            "an overlap must hold two special strings, and fit into a chunk"
        )
    df = docs.select("doc_id", sanitize_text().alias("text"))
    df = df.withColumn("n_bytes", octet_length("text").cast("long"))
    is_short = col("n_bytes") <= chunk_bytes + overlap_bytes

    def count_batch_tokens(texts: pa.Array) -> list[pa.Array]:
        return [tokenizer.encode(texts).value_lengths().cast(pa.int64())]

    counts = map_texts(
        df.filter(is_short), count_batch_tokens, "n_tokens long", _BLOCK_BYTES
    )
    counts = counts.withColumn("n_chunks", lit(1).cast("long"))
    pending = long_docs = df.filter(~is_short).withColumn(
        "key", content_hash(col("text"))
    )
    while True:
        chunks = _encode_chunks(pending, tokenizer, chunk_bytes, overlap_bytes)
        merged_counts = materialize(_merge_chunk_counts(chunks))
        copy_index = explode(sequence(lit(1), "copies"))
        aligned = merged_counts.filter("aligned").withColumn("copy", copy_index)
        counts = counts.unionByName(aligned.select(*counts.columns))
        unaligned_keys = merged_counts.filter(~col("aligned")).select("key")
        if unaligned_keys.isEmpty():
            return counts
        pending = lookup(long_docs, unaligned_keys.distinct(), ["key"])
        overlap_bytes *= WIDENING_FACTOR
        chunk_bytes = max(chunk_bytes, overlap_bytes)


def _encode_chunks(
    df: DataFrame, tokenizer: ByteTokenizer, stride: int, overlap: int
) -> DataFrame:
    """Split each text every `stride` bytes, then repartition and encode the chunks with offsets."""
    last_start = greatest(col("n_bytes") - overlap - 1, lit(0))
    starts = sequence(lit(0), last_start, lit(stride))
    exploded = df.withColumn("text", col("text").cast("binary")).withColumn(
        "at", explode(starts)
    )
    chunk = substring("text", (col("at") + 1).cast("int"), lit(stride + overlap))
    chunks = exploded.withColumn("text", chunk).repartition("doc_id", "key", "at")
    output_schema = "n_tokens long, head map<long, long>, tail map<long, long>"
    return map_texts(
        chunks,
        partial(_count_chunk_tokens, tokenizer, stride, overlap),
        output_schema,
        _BLOCK_BYTES,
    )


def _count_chunk_tokens(
    tokenizer: ByteTokenizer, stride: int, overlap: int, chunks: pa.Array
) -> list[pa.Array]:
    """Count each chunk's tokens, in total and before each stable boundary in its two overlaps."""
    raw_chunks = chunks.to_pylist()
    texts = [raw.decode(errors="ignore") for raw in raw_chunks]
    encoded = tokenizer.encode(pa.array(texts, pa.large_string()))
    heads, tails = [], []
    for raw, token_ids in zip(raw_chunks, encoded):
        widths = tokenizer.widths[token_ids.values.to_numpy()]
        offsets = _count_leading_continuation_bytes(raw) + np.cumsum(widths) - widths
        for boundary_maps, start in ((heads, 0), (tails, stride)):
            boundaries = start + _find_stable_boundaries(raw[start : start + overlap])
            stable_offsets, tokens_before, _ = np.intersect1d(
                offsets, boundaries, True, return_indices=True
            )
            boundary_maps.append(
                list(zip((stable_offsets - start).tolist(), tokens_before.tolist()))
            )
    overlap_columns = [
        pa.array(boundary_maps, pa.map_(pa.int64(), pa.int64()))
        for boundary_maps in (heads, tails)
    ]
    return [encoded.value_lengths().cast(pa.int64()), *overlap_columns]


def _count_leading_continuation_bytes(raw: bytes) -> int:
    """Count the leading bytes that belong to a UTF-8 character starting before this chunk."""
    return re.match(rb"[\x80-\xbf]*", raw).end()


def _find_stable_boundaries(raw: bytes) -> np.ndarray:
    character_starts = np.flatnonzero(np.frombuffer(raw, np.uint8) >> 6 != 0b10)
    matches = STABLE_BOUNDARY.finditer(raw.decode(errors="ignore"))
    return character_starts[[match.start() for match in matches]]


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the tokens between each chunk's merge boundaries. Duplicate rows are processed once."""
    doc_keys = ["doc_id", "key", "n_bytes"]
    first_values = (first(name).alias(name) for name in ("n_tokens", "head", "tail"))
    deduplicated = chunks.groupBy(*doc_keys, "at").agg(
        *first_values, count("*").alias("copies")
    )
    paired = deduplicated.withColumn(
        "next", lead("head").over(Window.partitionBy(*doc_keys).orderBy("at"))
    )
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next")))
    tokens_to_boundary = col("tail")[boundary] - col("next")[boundary]
    chunk_tokens = when(col("next").isNull(), col("n_tokens")).otherwise(
        tokens_to_boundary
    )
    totals = alias_columns(
        n_tokens=F.sum(chunk_tokens),
        n_chunks=count("*"),
        aligned=bool_and(chunk_tokens.isNotNull()),
        copies=F.max("copies"),
    )
    return paired.groupBy(*doc_keys).agg(*totals)
