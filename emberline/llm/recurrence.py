"""Find candidate duplicates among many 64-bit hashes without storing a row per hash.

Tasks shuffle only hash prefixes, sorted and delta-encoded to about three bytes each. Duplicate
prefixes populate a Bloom filter. The filter has no false negatives, so an exact count of the few
hashes that pass it finds every duplicate.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

from emberline.sources.scratch import materialize

# Target number of hashes per in-memory sort, on both the map and reduce sides of the shuffle.
HASHES_PER_SORT = 2**22
MAX_FILTER_WORDS = 2**23

_PREFIX_BITS = 42
_HASHES_PER_WORD = 2
_BUCKETS_PER_PARTITION = 8
# The low 18 bits of a prefix select three bits in a filter word; the high bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12), 18

BatchHasher = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]


class BloomFilter(NamedTuple):
    """A blocked Bloom filter of 64-bit hashes, with no false negatives and few false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, labels: np.ndarray) -> Self:
        """Build a filter from an in-memory array of hashes."""
        words = np.zeros(_filter_word_count(len(labels)), np.int64)
        np.bitwise_or.at(words, *_filter_positions(_hash_prefixes(labels), len(words)))
        return cls(words)

    def passes(self, labels: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        word_indices, masks = _filter_positions(_hash_prefixes(labels), len(self.words))
        return self.words[word_indices] & masks == masks


def build_duplicate_hash_filter(
    rows: DataFrame, hasher: BatchHasher, estimated_hashes: int
) -> BloomFilter:
    """Build a Bloom filter of the hashes that `hasher` emits more than once across `rows`.

    `estimated_hashes` is an upper estimate used only to size the tasks. The filter's size is
    capped, so its false positive rate rises as it saturates.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        _BUCKETS_PER_PARTITION * n_partitions, estimated_hashes // HASHES_PER_SORT
    )
    chunks = rows.mapInArrow(
        partial(_delta_encode_prefixes, hasher, n_buckets),
        "bucket long, n long, gaps binary",
    )
    duplicates = materialize(
        chunks.groupBy("bucket").applyInArrow(_find_duplicate_prefixes, "prefix long")
    )

    words = np.zeros(_filter_word_count(duplicates.count()), np.int64)
    word_index = shiftright("prefix", _WORD_SHIFT) % len(words)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(prefix, {n}) & 63))" for n in _BIT_SHIFTS
    )
    word_masks = duplicates.groupBy(word_index).agg(bit_or(expr(mask_sql))).toArrow()
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return BloomFilter(words)


def _delta_encode_prefixes(
    hasher: BatchHasher, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Delta-encode each bucket's prefixes, split into byte planes for better compression."""
    boundaries = np.arange(1, n_buckets) * (2**_PREFIX_BITS // n_buckets)
    for prefixes in _sorted_prefixes(hasher(batches)):
        # Two occurrences prove a duplicate. Drop the rest so a hot hash cannot skew its bucket.
        prefixes = np.append(prefixes[:2], prefixes[2:][prefixes[2:] != prefixes[:-2]])
        chunks = []
        for bucket, bucket_prefixes in enumerate(
            np.split(prefixes, np.searchsorted(prefixes, boundaries))
        ):
            if len(bucket_prefixes):
                byte_planes = (
                    np.diff(bucket_prefixes, prepend=0).view(np.uint8).reshape(-1, 8).T
                )
                compressed = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
                chunks.append(
                    {"bucket": bucket, "n": len(bucket_prefixes), "gaps": compressed}
                )
        yield pa.RecordBatch.from_pylist(chunks)


def _find_duplicate_prefixes(chunks: pa.Table) -> pa.Table:
    decoded = []
    for n, compressed in zip(chunks["n"].to_pylist(), chunks["gaps"].to_pylist()):
        byte_planes = np.frombuffer(
            pa.decompress(compressed, 8 * n, "zstd"), np.uint8
        ).reshape(8, n)
        decoded.append(byte_planes.T.copy().view(np.int64).cumsum())
    prefixes = np.sort(np.concatenate(decoded))
    return pa.table({"prefix": np.unique(prefixes[1:][prefixes[1:] == prefixes[:-1]])})


def _sorted_prefixes(hash_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for hashes in hash_batches:
        buffer.append(_hash_prefixes(hashes))
        n_buffered += len(hashes)
        if n_buffered >= HASHES_PER_SORT:
            yield np.sort(np.concatenate(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.sort(np.concatenate(buffer))


def _hash_prefixes(labels: np.ndarray) -> np.ndarray:
    return (labels.view(np.uint64) >> (64 - _PREFIX_BITS)).view(np.int64)


def _filter_word_count(n_hashes: int) -> int:
    return min(MAX_FILTER_WORDS, 1 << (n_hashes // _HASHES_PER_WORD).bit_length())


def _filter_positions(
    prefixes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.bitwise_or.reduce(
        [1 << (prefixes >> shift & 63) for shift in _BIT_SHIFTS]
    )
    return prefixes >> _WORD_SHIFT & (n_words - 1), masks
