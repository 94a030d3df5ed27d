"""Tests for table operators, including code paths that only run on large inputs."""

import json
import random
from itertools import accumulate
from statistics import median_low

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from emberline.errors import ConvergenceError, EmptyBatchError
from emberline.operators import admission, clipping, lookup
from emberline.operators.clustering import cluster_points
from emberline.operators.columns import apply_defaults
from emberline.operators.components import connected_components
from emberline.operators.guards import guard_non_empty
from emberline.operators.keyed import latest_per_key, update_by_key
from emberline.operators.partitioning import spread
from emberline.operators.routing import route_and_merge
from emberline.operators.statistics import histogram, compute_median_and_mad
from emberline.schemas import SCORE_REQUEST
from emberline.sources.scratch import materialize
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.support.tables import make_dataframe


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_join_when_table_is_too_large_to_broadcast(
    spark, as_if_large, how
):
    keys = (
        ["hot"] * 300 + ["unknown"] * 200 + [None] * 200 + [str(n) for n in range(100)]
    )
    df = make_dataframe(spark, list(enumerate(keys)), "id int, key string")
    lookup_rows = [
        (key, f"of {key}") for key in ["hot", None, *map(str, range(0, 200, 2))]
    ]
    lookup_df = make_dataframe(spark, lookup_rows, "key string, value string")
    assert_rows_equal(
        lookup.lookup(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("hot_width, is_salted", [(1, False), (5000, True)])
def test_lookup_salts_hot_key_when_its_row_is_too_large_to_broadcast(
    spark, as_if_large, monkeypatch, hot_width, is_salted
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    key_expr = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    df = spark.range(0, 3000, 1, 20).withColumn("key", key_expr)
    lookup_rows = [(0, "x" * hot_width), *((n, "cold") for n in range(2, 3000, 2))]
    lookup_df = make_dataframe(spark, lookup_rows, "key long, value string")
    result_df = lookup.lookup(df, lookup_df, ["key"], "left")
    assert ("_salt" in get_physical_plan(result_df)) == is_salted
    assert_rows_equal(result_df, collect_rows(df.join(lookup_df, "key", "left")))
    key_partitions = set(
        collect_rows(result_df.select("key", "value", spark_partition_id()))
    )
    assert all(
        sum(key == skewed_key for key, *_ in key_partitions) > 1
        for skewed_key in (0, None)
    )


def test_lookup_with_small_input_does_not_shuffle_large_table(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    lookup_df = spark.range(10_000).withColumn("square", col("id") * col("id"))
    result_df = lookup.lookup(
        make_dataframe(spark, [(3,), (3,), (-1,)], "id long"), lookup_df, ["id"], "left"
    )
    assert_rows_equal(result_df, [(3, 9), (3, 9), (-1, None)])
    assert "hashpartitioning" not in get_physical_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_unique_scans_input_once_for_large_table(spark, as_if_large, how):
    df = materialize(spark.range(100).withColumn("body", lit("text")))
    lookup_df = spark.range(50, 500).withColumn("square", col("id") * col("id"))
    result_df = lookup.lookup_unique(df, lookup_df, "id", how)
    assert get_physical_plan(result_df).count(
        "ReadSchema"
    ) == 1 and "Broadcast" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, collect_rows(df.join(lookup_df, "id", how)))


def test_mark_matches_keeps_all_rows_and_never_matches_null_keys(spark, as_if_large):
    expected = [("hot", True)] * 50 + [(None, False)] * 50 + [("a", True), ("b", False)]
    df = make_dataframe(spark, [row[:1] for row in expected], "key string")
    keys_df = make_dataframe(
        spark, [("hot",), ("a",), ("unused",), (None,)], "key string"
    )
    assert_rows_equal(lookup.mark_matches(df, keys_df, "found"), expected)


def test_measure_size_bytes_includes_string_contents(spark):
    df = spark.range(10).withColumn("text", repeat(lit("한"), 1000))
    assert 30_000 < lookup.measure_size_bytes(df) < 31_000


BATCH_KEY_CASES = {
    "chain": [(batch, key) for batch in range(40) for key in (batch, batch + 1)],
    "hot_key": [(batch, key) for batch in range(40) for key in (-1, batch // 2)],
    "huge_batch": [(7, key) for key in range(60)]
    + [(2 * key, key) for key in range(60)],
    "short_chains": [(b, b // 12 + key) for b in range(72) for key in (b, b + 1)],
    "chain_with_far_keys": [
        (b, key) for b in range(45) for key in (b, b + 1, -1 - b % 13)
    ],
    "chain_with_huge_batch": sorted(
        {(b, key) for b in range(40) for key in (b, b + 1)}
        | {(20, k) for k in range(36, 99)}
    ),
    "random": sorted({(n // 3, random.Random(n).randrange(90)) for n in range(150)}),
}


@pytest.mark.parametrize("shape", BATCH_KEY_CASES)
@pytest.mark.parametrize("per_task", [30, 10_000])
def test_admission_matches_sequential_batch_processing(
    spark, monkeypatch, shape, per_task
):
    monkeypatch.setattr(admission, "MAX_CLAIMS_PER_TASK", per_task)
    claimed_keys, expected_rejected = set(), []
    for batch, keys in sorted(
        by_hand.group_by_first_column(BATCH_KEY_CASES[shape]).items()
    ):
        if claimed_keys.isdisjoint(keys):
            claimed_keys.update(keys)
        else:
            expected_rejected.append((batch,))
    claims_df = make_dataframe(
        spark, BATCH_KEY_CASES[shape], "batch_id long, user_id long"
    )
    assert_rows_equal(
        admission.find_rejected_batches(claims_df, "batch_id", "user_id"),
        expected_rejected,
    )


def test_admission_resolves_only_conflict_chains_sequentially(spark, monkeypatch):
    original_settle = admission._settle
    resolved_batches = set()

    def settle_spy(claims_df, *args):
        resolved_batches.update(row.batch for row in claims_df.collect())
        return original_settle(claims_df, *args)

    monkeypatch.setattr(admission, "_settle", settle_spy)
    chain = [(batch, batch + offset) for batch in range(10) for offset in (0, 1)]
    claims_df = make_dataframe(
        spark, [*chain, (50, 50), (51, 51)], "batch_id long, user_id long"
    )
    rejected_df = admission.find_rejected_batches(claims_df, "batch_id", "user_id")
    assert_rows_equal(rejected_df, [(batch,) for batch in range(1, 10, 2)])
    assert resolved_batches == set(range(2, 10))


@pytest.mark.parametrize("per_task", [20, 10_000])
def test_sigma_clipping_matches_reference_for_small_and_large_groups(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(clipping, "MAX_VALUES_PER_TASK", per_task)
    rng = random.Random(3)
    values_by_key = {
        "long_tail": [round(rng.lognormvariate(0, 1), 2) for _ in range(800)],
        "never_settles": [1.0] * 40 + [4.0**power for power in range(1, 25)],
        "tiny_spread": [100 + n * 1e-6 for n in range(30)] + [100.001],
        "equal": [0.1] * 9,
        "alone": [5.0],
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    histogram_df = histogram(
        make_dataframe(spark, rows, "key string, x double"), "key", col("x")
    )
    assert_rows_equal(
        clipping.SigmaClipping("key").apply(histogram_df),
        by_hand.normal_ranges(rows),
        tolerance=1e-12,
    )


def test_median_and_mad_use_lower_median(spark):
    rng = random.Random(4)
    values_by_key = {
        size: [round(rng.gauss(0, 3), 1) for _ in range(size)] for size in range(1, 60)
    }
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    medians = {key: median_low(values) for key, values in values_by_key.items()}
    expected = [
        (
            key,
            median,
            key,
            median_low(abs(value - median) for value in values_by_key[key]),
        )
        for key, median in medians.items()
    ]
    histogram_df = histogram(
        make_dataframe(spark, rows, "key int, x double"), "key", col("x")
    )
    assert_rows_equal(compute_median_and_mad(histogram_df, "key"), expected)


def test_clustering_finds_imbalanced_clusters(spark):
    blobs = {1: (0.0, 80), 2: (50.0, 3), 3: (100.0, 3), 4: (150.0, 3)}
    expected = [
        (x, cluster) for cluster, (x, size) in blobs.items() for _ in range(size)
    ]
    points_df = make_dataframe(
        spark, [(n, x) for n, (x, _) in enumerate(expected)], "id int, x double"
    )
    assert_rows_equal(cluster_points(points_df, "id", ["x"], 4).drop("id"), expected)


def test_clustering_raises_when_it_does_not_converge(spark):
    points_df = make_dataframe(
        spark, [(n, float(n**3)) for n in range(30)], "id int, x double"
    )
    with pytest.raises(ConvergenceError):
        cluster_points(points_df, "id", ["x"], 3, max_passes=1)


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    components = [range(-40, 40), range(1000, 1050), range(2000, 2002)]
    edges = [(n, n + 1) for component in components[::2] for n in component[:-1]]
    edges += [(1000, n) for n in components[1][1:]]
    roots_df = connected_components(
        make_dataframe(spark, edges, "a long, b long"), links_per_task=25
    )
    members = by_hand.group_by_first_column(
        collect_rows(roots_df.select("root", "node"))
    ).values()
    assert sorted(sorted(node for (node,) in nodes) for nodes in members) == list(
        map(list, components)
    )


def test_clustering_fewer_points_than_clusters(spark):
    points_df = make_dataframe(
        spark, [(1, 9.0), (2, 1.0), (3, 1.0)], "id int, x double"
    )
    assert_rows_equal(
        cluster_points(points_df, "id", ["x"], 4),
        [(1, 9.0, 2), (2, 1.0, 1), (3, 1.0, 1)],
    )


def test_update_by_key_writes_nulls_and_does_not_insert(spark):
    target_rows = [("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")]
    target_df = make_dataframe(spark, target_rows, "k string, n int, t string")
    update_rows = [("a", 7, 2), ("a", 9, 1), ("b", None, 3), ("A", 5, 4), (None, 5, 5)]
    updates_df = latest_per_key(
        make_dataframe(spark, update_rows, "k string, n int, turn int"), ["k"], ["turn"]
    )
    result_df = update_by_key(target_df, updates_df.drop("turn"), "k")
    assert_rows_equal(result_df, [("a", 7, "x"), ("b", None, "y"), ("c", 3, "z")])


def test_routes_each_row_to_first_matching_branch(spark):
    df = make_dataframe(spark, [(1,), (1,), (5,), (50,), (None,)], "n int")
    conditions = {"small": df.n < 3, "medium": df.n < 10, "unused": df.n < 0}
    transforms = {
        "small": lambda branch_df: branch_df.withColumn("doubled", branch_df.n * 2)
    }
    assert_rows_equal(
        route_and_merge(df, conditions, "rest", transforms),
        [(1, "small", 2)] * 2
        + [(5, "medium", None), (50, "rest", None), (None, "rest", None)],
    )


def test_route_and_merge_propagates_branch_errors(spark):
    df = spark.range(4)
    transforms = {
        "odd": lambda branch_df: branch_df.withColumn(
            "x", raise_error("broken").cast("int")
        )
    }
    with pytest.raises(PySparkException, match="broken"):
        route_and_merge(df, {"odd": df.id % 2 == 1}, "even", transforms).collect()


def test_guard_non_empty_follows_on_empty_policy(spark):
    assert guard_non_empty(spark.range(0), "pass").count() == 0
    assert guard_non_empty(spark.range(2), "error").count() == 2
    with pytest.raises(EmptyBatchError):
        guard_non_empty(spark.range(0), "error")
    with pytest.raises(ValueError, match="on_empty"):
        guard_non_empty(spark.range(0), "ignore")


def test_apply_defaults_fills_only_missing_columns(spark):
    df = make_dataframe(spark, [("a",)], "user_id string")
    defaults = {"user_id": lit("unused"), "loan_amt": lit(7)}
    assert_rows_equal(apply_defaults(df, SCORE_REQUEST, defaults), [("a", None, 7)])
    with pytest.raises(ValueError, match="incme"):
        apply_defaults(df.withColumn("incme", lit(1)), SCORE_REQUEST)


def test_spread_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 1000, 1, parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(0, 1000, 1, 1)).rdd.getNumPartitions() == parallelism
