"""Tests for SimHash clusters, Golay bucket keys and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from emberline.llm import golay
from emberline.llm.queries import document_near_duplicates
from emberline.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    make_random_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_dataframe


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def signed(value):
    return value - 2**64 * (value >= 2**63)


def reference_clusters(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(clusters), 2):
        if (a ^ b).bit_count() <= 2:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in clusters[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (i for i in member_ids if i is not None), default=None
        )


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    result_df = document_near_duplicates(spark, sample_dir)
    assert_rows_equal(
        result_df,
        [
            (doc_id, f"{fingerprint:016x}", cluster_id)
            for doc_id, fingerprint, cluster_id in expected
        ],
    )


def test_edge_cases_match_brute_force_without_broadcast(spark, as_if_large):
    long_text = make_random_text("long", 70_000)
    rows = with_edge_case_rows(
        [
            long_text,
            long_text + " more",
            long_text.upper(),
            "a tie of two",
            "À b",
            "à B",
        ]
    )
    result_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, signed(fingerprint), cluster_id)
            for doc_id, fingerprint, cluster_id in reference_clusters(rows)
        ],
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = make_random_text("long", 5000)
    other_text = make_random_text("other", 30)
    rows = [
        (None, long_text),
        (7, long_text),
        (3, long_text + " x"),
        (3, long_text + " x"),
        (3, other_text),
        (9, None),
    ]
    rows += [(10, ""), (None, "alone"), (None, "alone"), (11, "single")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[n] for n in (2, 4, 5, 7, 9)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_golay_indices_match_all_codewords_within_hamming_distance_four():
    shifted = np.arange(4096) << 11
    codewords = shifted | golay.compute_syndromes(shifted)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(1).integers(2**23, size=400)
    for word, indices in zip(words, golay.nearest_codeword_indices(words)):
        distances = np.bitwise_count(codewords ^ word)
        assert indices[0] == distances.argmin()
        assert set(indices) == set(np.flatnonzero(distances <= 4))


@pytest.mark.parametrize(
    "distance, bucket_size", [(1, 128), (2, 128), (2, 2), (3, 128), (3, 20)]
)
def test_finds_all_near_duplicate_pairs_in_sparse_and_oversized_buckets(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)] + [2**64 - 1] * 10
    fingerprints = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        for centre in centres
        for n_flips in (0, 1, 1, 2, 2, 3, 3)
    ]
    pairs = combinations(set(fingerprints), 2)
    expected = [
        sorted(map(signed, p)) for p in pairs if (p[0] ^ p[1]).bit_count() <= distance
    ]
    fingerprints_df = make_dataframe(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, distance, bucket_size), expected
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_pairs(make_dataframe(spark, [], "fingerprint long"), 4)
