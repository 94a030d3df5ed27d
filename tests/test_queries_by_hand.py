"""Test parsing, iterative and nondeterministic queries against Python references and invariants."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from emberline.errors import EmptyBatchError
from emberline.plans.credit import onboarding, request_bodies
from emberline.plans.credit.duckdb_sql import SQL_READ_UNSCORED_SQL
from emberline.plans.sensors import (
    duckdb_sql,
    landed_csv,
    landed_json,
    profiles,
    reconciliation,
    trends,
)
from emberline.streaming import landing
from tests.support import by_hand
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
)

REFERENCE_IMPLEMENTATIONS = {
    landed_json.sensor_transform_stage: (by_hand.transformed, ["sensor_files"]),
    landed_json.sensor_file_audit: (by_hand.file_audit, ["sensor_files"]),
    landing.stream_sensor_files: (by_hand.raw_records, ["sensor_files"]),
    landed_csv.sensor_load_stage: (
        by_hand.table_after_load,
        ["load_files", "sensor_readings"],
    ),
    reconciliation.reconcile_loads: (
        by_hand.reconciled,
        ["load_files", "sensor_readings"],
    ),
    request_bodies.score_request_bodies: (by_hand.request_results, ["score_requests"]),
    trends.smooth_temperature: (by_hand.smoothed, [duckdb_sql.TEMPERATURE_SERIES]),
    profiles.sensor_normal_ranges: (
        by_hand.normal_ranges,
        [duckdb_sql.DISTINCT_READINGS],
    ),
}


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_python(spark, data_dir, query):
    reference_fn, tables = REFERENCE_IMPLEMENTATIONS[query]
    expected = reference_fn(
        *(fetch_sql_rows(f"FROM {table}", data_dir) for table in tables)
    )
    assert_rows_equal(query(spark, data_dir), expected, tolerance=1e-12)


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_large_input_plan_matches_python(spark, odd_dir, as_if_large, query):
    test_query_matches_python(spark, odd_dir, query)


def test_repair_inserts_each_missing_reading_once(spark, data_dir):
    files = fetch_sql_rows("FROM load_files", data_dir)
    existing_rows = fetch_sql_rows("FROM sensor_readings", data_dir)
    source_readings = {
        record[:3]
        for *_, body in files
        for record in by_hand.parse_csv_records(body) or []
    }
    missing_readings = source_readings - {row[1:4] for row in existing_rows}

    repaired_df = reconciliation.repair_failed_loads(spark, data_dir)
    readings_df = repaired_df.select("sensor_id", "timestamp", "temperature_c")
    assert_rows_equal(
        readings_df, [*(row[1:4] for row in existing_rows), *missing_readings]
    )
    statuses = {row[-1] for row in by_hand.reconciled(files, collect_rows(repaired_df))}
    assert statuses.isdisjoint({"missing", "partial"})


def test_batches_are_inserted_as_if_one_after_another(spark, data_dir):
    applicants, customers = fetch_sql_rows("FROM applicants", data_dir), fetch_sql_rows(
        "FROM customers", data_dir
    )
    if not applicants:
        with pytest.raises(EmptyBatchError):
            onboarding.credit_score_insert(spark, data_dir)
        return
    result_df = onboarding.credit_score_insert(spark, data_dir)
    assert_rows_equal(result_df, by_hand.table_after_insert(applicants, customers))


def test_large_input_plan_matches_sequential_inserts(spark, odd_dir, as_if_large):
    test_batches_are_inserted_as_if_one_after_another(spark, odd_dir)


def test_request_batches_cover_unscored_customers_within_limits(spark, data_dir):
    unpacked_df = request_bodies.pack_request_batches(spark, data_dir)
    assert_matches_sql(
        unpacked_df.drop("batch_no", "n_records"), SQL_READ_UNSCORED_SQL, data_dir
    )
    batch_sizes = Counter(collect_rows(unpacked_df.select("batch_no", "n_records")))
    assert all(
        size == reported_size <= 500 for (_, reported_size), size in batch_sizes.items()
    )
    assert (
        len({batch_no for batch_no, _ in batch_sizes})
        == len(batch_sizes)
        <= 1 + batch_sizes.total() / 400
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    readings_by_sensor = by_hand.group_by_first_column(
        fetch_sql_rows(
            "SELECT sensor_id, temperature FROM sensor_logs"
            " WHERE sensor_id IS NOT NULL AND temperature BETWEEN 20 AND 150",
            data_dir,
        )
    )
    estimates = collect_rows(profiles.approx_temperature_quantiles(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(readings_by_sensor)
    for sensor_id, n, *quantiles in estimates:
        values = sorted(celsius for celsius, in readings_by_sensor[sensor_id])
        assert n == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert estimate in values
            assert bisect_left(values, estimate) <= (probability + 0.005) * n + 1
            assert bisect_right(values, estimate) >= (probability - 0.005) * n - 1
