"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to generate candidate pairs.

Each fingerprint is split into three cyclically ordered segments. Within Hamming distance two, some
segment matches exactly and the next differs by at most one bit; at distance three, two adjacent
segments differ by at most one bit each. A segment that may differ is decoded to its nearby
codewords. Each fingerprint is indexed under the nearest codeword and probed under all of them, so
no near-duplicate pair is missed, while the 33-bit keys keep false positives rare.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from emberline.llm.blocks import apply_text_udf
from emberline.llm.golay import INDEX_BITS, WORD_BITS, nearest_codeword_indices
from emberline.llm.text import content_hash, alias_columns, pack_rows, sanitize_text
from emberline.operators.components import connected_components
from emberline.operators.lookup import lookup, lookup_sparse, mark_matches
from emberline.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_VOTE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text's ASCII-lowercased word shingles, including repeats.

    A bit is set if more than half of the shingles' XXH64 hashes have it set, so ties give zero.
    A text shorter than a shingle counts as one shingle, and a text with no words hashes to zero.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(raw, shingle_words) for raw in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return apply_text_udf(simhash_batch, "long", text)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicate rows.

    `component_id` is the smallest id in the connected component formed by linking fingerprints
    within Hamming distance `max_distance`. Rows with null ids are clustered too, but a component's
    id is null only if all its ids are null. Null and empty texts have fingerprint zero and are
    linked like any other. Texts are never truncated, and empty input gives an empty result.
    """
    simhash = fingerprint(sanitize_text(), shingle_words)
    clustered = _with_roots(
        materialize(docs.select("doc_id", simhash.alias("fingerprint"))), max_distance
    )
    clusters = clustered.groupBy("root").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n")
    )
    duplicate_clusters = materialize(clusters.filter(col("n") > 1).drop("n"))
    component_id = coalesce("first_id", "doc_id").alias("component_id")
    return lookup(clustered, duplicate_clusters, ["root"], "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from `cluster_near_duplicates`.

    The row with the smallest id is kept, with nulls last. Ties are broken by content hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    row_hash = content_hash(
        concat_ws(":", col("doc_id").isNull(), "doc_id", sanitize_text())
    )
    hash_cols = alias_columns(
        identity=row_hash, fingerprint=fingerprint(sanitize_text(), shingle_words)
    )
    clustered = _with_roots(
        materialize(docs.select("doc_id", *hash_cols)), max_distance
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "identity")
    clusters = clustered.groupBy("root").agg(
        *alias_columns(keeper=F.min(sort_key)["identity"], n=count("*"))
    )
    duplicates = lookup(clustered, materialize(clusters.filter(col("n") > 1)), ["root"])
    grouped = duplicates.groupBy(
        "identity", (col("identity") == col("keeper")).alias("stays")
    )
    dedup_flags = (
        grouped.count().filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    packed_rows = pack_rows(docs, identity=row_hash)
    flagged = lookup_sparse(packed_rows, materialize(dedup_flags), ["identity"], "left")
    deduplicated = flagged.filter("stays").dropDuplicates(["identity"])
    return (
        flagged.filter(col("stays").isNull()).unionByName(deduplicated).select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = 128,
) -> DataFrame:
    """Return all pairs `a` < `b` of `fingerprint` values within Hamming distance `max_distance`.

    Fingerprints are deduplicated first. A large near-duplicate cluster can index more than
    `max_bucket_size` values under one key. These skewed buckets skip the all-pairs comparison and
    use a meet-in-the-middle join on bit-flipped fingerprints, which finds the same pairs with a
    fixed number of keys per fingerprint.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("three segments can vouch for a distance of 0 to 3 bits")
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    schema = "key long, fingerprint long, filed boolean"
    keys = materialize(
        distinct_fingerprints.mapInArrow(partial(_golay_keys, max_distance), schema)
    )
    bucket_sizes = keys.filter("filed").groupBy("key").count()
    skewed_keys = materialize(
        bucket_sizes.filter(col("count") > max_bucket_size).select("key")
    )
    keys = mark_matches(keys, skewed_keys, "crowded")
    unskewed_keys = keys.filter(~col("crowded"))
    skewed_fingerprints = keys.filter("crowded").select("fingerprint").distinct()

    def build_join_side(df: DataFrame, max_flips: int, alias: str) -> DataFrame:
        exploded = skewed_fingerprints.select(
            "fingerprint", explode(_bit_flip_masks(max_flips)).alias("mask")
        )
        flipped = exploded.select(
            col("fingerprint").bitwiseXOR(col("mask")), "fingerprint"
        )
        return df.select("key", "fingerprint").union(flipped).toDF("key", alias)

    index_side = build_join_side(unskewed_keys.filter("filed"), max_distance // 2, "a")
    probe_side = build_join_side(unskewed_keys, max_distance - max_distance // 2, "b")
    is_within_distance = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    pairs = index_side.join(probe_side, "key").filter(
        (col("a") < col("b")) & is_within_distance
    )
    return pairs.select("a", "b").distinct()


def _with_roots(df: DataFrame, max_distance: int) -> DataFrame:
    roots = connected_components(
        materialize(find_near_duplicate_pairs(df, max_distance))
    )
    joined = lookup(df, roots.toDF("fingerprint", "root"), ["fingerprint"], "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def _golay_keys(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            (fingerprints >> offset) & (2**width - 1) for offset, width in _SEGMENTS
        ]
        for segment_id, (segment, next_segment) in enumerate(
            zip(segments, segments[1:] + segments[:1])
        ):
            anchors = (
                nearest_codeword_indices(segment)
                if max_distance == 3
                else segment[:, None]
            )
            prefixes = (segment_id << WORD_BITS | anchors) << INDEX_BITS
            keys = (
                prefixes[:, :, None] | nearest_codeword_indices(next_segment)[:, None]
            ).reshape(len(fingerprints), -1)
            sorted_keys = np.sort(keys, axis=1)
            row, column = np.nonzero(np.diff(sorted_keys, axis=1, prepend=-1))
            distinct_keys = sorted_keys[row, column]
            is_index_key = distinct_keys == keys[row, 0]
            yield pa.record_batch(
                {
                    "key": distinct_keys,
                    "fingerprint": fingerprints[row],
                    "filed": is_index_key,
                }
            )


def _bit_flip_masks(max_flips: int) -> Column:
    bit_combinations = (
        bits
        for n_flips in range(max_flips + 1)
        for bits in combinations(range(64), n_flips)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    return lit(masks.view(np.int64))
