"""Tests for the number of passes the sensor jobs make over their input."""

from datetime import date

import pytest
from emberline.streaming import staged_etl
from tests.support.compare import assert_rows_equal
from tests.support.faults import fail
from tests.support.tables import (
    OVERLENGTH_TEXT,
    IncrementalFileSource,
    at,
    make_log_series,
)

DAY = date(2024, 3, 4)
TIME = "2024-03-04 10:00:00"


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalFileSource(spark, tmp_path / "feed")


def test_load_stage_parses_each_staged_row_once(lake, feed):
    feed.deliver(
        "sensor_logs",
        make_log_series("S", TIME, 1, [50] * 9)
        + make_log_series(OVERLENGTH_TEXT, TIME, 1, [50]),
    )
    staged_etl.start_extract(lake, feed.stream("sensor_logs")).awaitTermination()
    staged_etl.start_transform(lake).awaitTermination()
    query = staged_etl.start_load(lake)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 10
    assert_rows_equal(
        lake.readings().read().select("id"), [(row_id,) for row_id in range(1, 10)]
    )


def test_load_keeps_nulls_and_duplicates_and_quarantines_without_rounding(lake, feed):
    # Synthetic rows with empty, malformed and overlength values, each delivered twice.
    rows = [
        (None, None, 0.0, None, DAY),
        ("", "noon", 10.0, "", DAY),
        ("S", TIME, None, "on", DAY),
        (OVERLENGTH_TEXT, None, 0.0, None, DAY),
        (OVERLENGTH_TEXT, TIME, 72.84, "a\nb", date(2024, 3, 5)),
    ]
    feed.deliver("sensor_logs", rows * 2)
    staged_etl.run_stages(lake, feed.stream("sensor_logs"))

    readings_df = lake.readings().read()
    assert_rows_equal(readings_df.select("id"), [(1,), (2,), (3,), (4,)])
    assert_rows_equal(
        readings_df.drop("id", "created_at"),
        [(None, None, 0, 32), (None, None, 10, 50)] * 2,
    )
    expected_quarantined = [
        (OVERLENGTH_TEXT, None, 0.0, None, 32.0, DAY, "long_sensor_id"),
        (
            OVERLENGTH_TEXT,
            at(TIME),
            72.84,
            "a\nb",
            163.11200000000002,
            date(2024, 3, 5),
            "long_sensor_id",
        ),
    ]
    assert_rows_equal(
        lake.table("quarantine/unloadable_hand_offs").read().drop("run_at"),
        expected_quarantined * 2,
    )
