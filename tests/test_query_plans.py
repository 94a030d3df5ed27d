"""Physical plan checks for performance regressions that small inputs would not reveal."""

import re

import pytest

from emberline.plans.credit import formula_reports
from emberline.plans.sensors import (
    conversions,
    daily,
    incidents,
    landed_csv,
    landed_json,
    trends,
)
from emberline.sources.inputs import read_input
from tests.support.compare import get_physical_plan

ROW_WISE_QUERIES = [
    conversions.normal_readings,
    conversions.logical_dates,
    conversions.round_readings,
    conversions.route_and_merge_readings,
    formula_reports.seeded_draws,
    formula_reports.score_ranges,
    formula_reports.audit_stored_scores,
]
TIME_ORDERED_QUERIES = [
    incidents.overheat_episodes,
    incidents.stuck_sensors,
    incidents.sensor_silences,
    incidents.sensor_uptime,
    trends.rolling_temperature,
    trends.resample_readings,
    trends.smooth_temperature,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def get_final_plan_nodes(df):
    """Execute the DataFrame and return the tree of its final adaptive (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@parametrize_queries(ROW_WISE_QUERIES)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, small_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, small_dir))
    )


@parametrize_queries(TIME_ORDERED_QUERIES)
def test_readings_are_scanned_once_and_windows_are_not_partitioned_by_sensor_alone(
    spark, small_dir, query
):
    df = query(spark, small_dir)
    assert not re.search(
        r"windowspecdefinition\(sensor_id#\d+, read_at", get_physical_plan(df)
    )
    assert get_final_plan_nodes(df).count("Scan parquet") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "LessThan(temperature,100.0)" in get_physical_plan(
        conversions.normal_readings(spark, small_dir)
    )
    plan = get_physical_plan(daily.hottest_sensors_per_day(spark, small_dir))
    assert "GreaterThanOrEqual(temperature,100.0)" in plan
    assert (
        "ReadSchema: struct<sensor_id:string,timestamp:string,temperature:double>"
        in plan
    )


def test_daily_top_ten_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        daily.hottest_sensors_per_day(spark, small_dir)
    )


def test_file_body_is_validated_once_and_parsed_once(spark, small_dir):
    audit_plan = get_physical_plan(landed_json.sensor_file_audit(spark, small_dir))
    assert audit_plan.count("StructField(sensor_id,Variant") == 1
    assert (
        audit_plan.count("from_json(")
        == 1 + audit_plan.count(".fault) OR exists(array(from_json(")
        == 2
    )
    parsed_df = landed_csv.parse_load_files(read_input(spark, small_dir, "load_files"))
    assert get_physical_plan(parsed_df).count("regexp_extract_all(") == 1
