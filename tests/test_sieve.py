"""Tests for the Bloom filter and the joins that use it to reduce shuffling."""

import pytest
from pyspark.sql.functions import struct

from emberline.operators import lookup
from emberline.operators.sieve import BloomFilter
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.support.tables import make_dataframe


@pytest.mark.parametrize("max_bytes, most_strays", [(2**20, 0.005), (1600, 0.35)])
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, max_bytes, most_strays
):
    bloom_filter = BloomFilter.of(spark.range(0, 100_000, 50), max_bytes)
    candidates, rejected = (
        [n for (n,) in collect_rows(df)]
        for df in bloom_filter.split(spark.range(100_000))
    )
    assert sorted(candidates + rejected) == list(range(100_000))
    assert all(n % 50 for n in rejected)
    assert len(candidates) - 2000 <= most_strays * 98_000
    assert (
        8 * len(bloom_filter.blocks.columns) * bloom_filter.blocks.count() <= max_bytes
    )


def test_filter_is_not_built_when_keys_exceed_capacity(spark):
    assert BloomFilter.of(spark.range(2000), 1400) is None


def test_empty_filter_rejects_all_rows(spark):
    candidates_df, rejected_df = BloomFilter.of(spark.range(0), 1000).split(
        spark.range(10)
    )
    assert (candidates_df.count(), rejected_df.count()) == (0, 10)


def test_filter_matches_join_semantics_for_numeric_widths_and_signed_zero(spark):
    keys_df = make_dataframe(spark, [(1, 0.0), (2, float("nan"))], "n int, x double")
    probe_df = make_dataframe(
        spark, [(1, -0.0), (2, float("nan")), (2**40, 0.0)], "n long, x float"
    )
    candidates_df, _ = BloomFilter.of(keys_df, 1000).split(probe_df)
    assert_rows_equal(
        candidates_df, collect_rows(probe_df.join(keys_df, ["n", "x"], "left_semi"))
    )


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 8000)
    filtered_df = lookup.prefilter_by_keys(
        spark.range(100_000), spark.range(0, 100_000, 50)
    )
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    assert (
        filtered_df.filter("id % 50 = 0").count() == 2000 and filtered_df.count() < 2500
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_lookup_matches_join_and_shuffles_few_rows(
    spark, as_if_large, monkeypatch, how
):
    def spy_lookup(df, *args):
        input_counts.append(df.count())
        return original_lookup(df, *args)

    original_lookup, input_counts = lookup.lookup, []
    monkeypatch.setattr(lookup, "lookup", spy_lookup)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    keys = (
        ["hot"] * 300 + ["unknown"] * 200 + [None] * 200 + [str(n) for n in range(5000)]
    )
    probe_df = make_dataframe(spark, list(enumerate(keys)), "id int, key string")
    probe_df = probe_df.withColumn("nested", struct("id", "key"))
    entries = [
        (key, f"of {key}") for key in ["hot", None, *map(str, range(0, 9000, 50))]
    ]
    lookup_df = make_dataframe(spark, entries, "key string, value string")
    actual_df = lookup.lookup_sparse(probe_df, lookup_df, ["key"], how)
    expected_df = probe_df.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    columns = ["id", "key", "value", "nested.id"]
    assert_rows_equal(
        actual_df.select(*columns).toDF(*"abcd"),
        collect_rows(expected_df.select(*columns).toDF(*"abcd")),
    )
    assert sum(input_counts) < 650
