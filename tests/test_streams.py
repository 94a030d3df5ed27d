"""Tests that streaming results are unaffected by arrival order or micro-batch replay."""

import os
from dataclasses import replace
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from emberline.plans.inventory import open_dataset
from emberline.plans.sensors.duckdb_sql import ROWS_AFTER_LOAD_SQL
from emberline.sources.lake import Lake
from emberline.sources.manifest import Dataset
from emberline.streaming import (
    alerts,
    landing,
    live_credit,
    live_readings,
    matching,
    staged_etl,
)
from emberline.streaming import duckdb_sql as sql
from tests.support import by_hand, faults
from tests.support.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.support.tables import (
    EDGE_CASE_ROWS,
    OVERLENGTH_TEXT,
    IncrementalFileSource,
    at,
    make_log_series,
)


class StreamCase(NamedTuple):
    inputs: list[str]
    output: str
    sql: str


STREAM_CASES = {
    live_readings.start_clean_feed: StreamCase(
        ["sensor_logs"], live_readings.CLEAN_FEED, sql.STREAM_DEDUPE_READINGS_SQL
    ),
    live_readings.start_hourly_figures: StreamCase(
        ["sensor_logs"], live_readings.HOURLY_STATS, sql.STREAM_HOURLY_TEMPERATURE_SQL
    ),
    live_readings.start_latest_board: StreamCase(
        ["sensor_logs"], live_readings.LATEST_READINGS, sql.STREAM_LATEST_READINGS_SQL
    ),
    alerts.start_alerts: StreamCase(
        ["sensor_logs"], alerts.OVERHEAT_ALERTS, sql.STREAM_OVERHEAT_ALERTS_SQL
    ),
    live_credit.start_scoring: StreamCase(
        ["applicants"], live_credit.SCORED_APPLICATIONS, sql.STREAM_SCORE_APPLICANTS_SQL
    ),
    live_credit.start_score_updates: StreamCase(
        ["score_updates"], "customers", sql.STREAM_APPLY_SCORE_UPDATES_SQL
    ),
    matching.start_matching: StreamCase(
        ["applicants", "score_updates"],
        matching.MATCHES,
        sql.STREAM_MATCH_RESPONSES_SQL,
    ),
}


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalFileSource(spark, tmp_path / "feed")


@pytest.fixture
def lake(lake, odd_dir):
    return replace(lake, origin=odd_dir)


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run a stream to completion, forcing one post-commit crash and restart per dataset."""
    original_publish = Dataset._publish
    crashed_roots = set()

    def publish_then_crash(dataset, base, schema, parts, marks=None):
        original_publish(dataset, base, schema, parts, marks)
        if parts.keys() - {"origin"} and dataset.root not in crashed_roots:
            crashed_roots.add(dataset.root)
            faults.fail()

    def run_to_completion(start):
        crashed_roots.clear()
        while True:
            try:
                start().awaitTermination()
                break
            except StreamingQueryException as error:
                assert faults.FAULT_MESSAGE in str(error)
        assert crashed_roots

    monkeypatch.setattr(Dataset, "_publish", publish_then_crash)
    return run_to_completion


@pytest.mark.parametrize("start", STREAM_CASES, ids=lambda start: start.__name__)
def test_output_is_unaffected_by_arrival_order_and_crashes(
    lake, feed, odd_dir, run_with_crashes, start
):
    case = STREAM_CASES[start]
    for chunk_index in range(3):
        for name in case.inputs:
            feed.deliver_third(name, chunk_index)
        run_with_crashes(lambda: start(lake, *map(feed.stream, case.inputs)))
    start(lake, *map(feed.stream, case.inputs)).awaitTermination()

    output = open_dataset(lake, case.output)
    columns = [name for name, _ in run_sql(case.sql, odd_dir)[0]]
    for _ in range(2):
        assert_matches_sql(output.read().select(columns), case.sql, odd_dir)
        output.compact()


def test_each_landed_file_is_ingested_or_quarantined_once(lake, feed, run_with_crashes):
    for chunk_index in range(3):
        feed.deliver_third("sensor_files", chunk_index)
        run_with_crashes(
            lambda: landing.start_file_ingest(lake, feed.stream("sensor_files"))
        )
    files = EDGE_CASE_ROWS["sensor_files"]
    assert_rows_equal(
        lake.table(landing.RAW_RECORDS).read(), by_hand.raw_records(files)
    )
    expected_quarantined = [
        row[:1]
        for row in by_hand.file_audit(files)
        if row[2] in ("misnamed", "malformed")
    ]
    assert_rows_equal(
        lake.table("quarantine/sensor_files").read().select("file_id"),
        expected_quarantined,
    )


def test_stages_run_in_any_order_and_load_each_row_exactly_once(
    lake, feed, odd_dir, run_with_crashes
):
    staged_etl.start_load(lake).awaitTermination()
    staged_etl.start_transform(lake).awaitTermination()
    for chunk_index in range(3):
        feed.deliver_third("sensor_logs", chunk_index)
        for _ in range(2):
            staged_etl.start_extract(
                lake, feed.stream("sensor_logs")
            ).awaitTermination()
            staged_etl.start_transform(lake).awaitTermination()
        if chunk_index != 1:
            run_with_crashes(lambda: staged_etl.start_load(lake))
    staged_etl.run_stages(lake, feed.stream("sensor_logs"))

    readings_df = lake.readings().read()
    assert_matches_sql(readings_df.drop("id"), ROWS_AFTER_LOAD_SQL, odd_dir)
    assert readings_df.select("id").distinct().count() == readings_df.count()
    quarantined_df = (
        lake.table("quarantine/unloadable_hand_offs").read().select("ds", "sensor_id")
    )
    assert_rows_equal(quarantined_df, [(at("2024-02-28").date(), OVERLENGTH_TEXT)])
    assert Path(
        lake.path("hand_offs/clean/batch=preprocessing_data_DAG20240228")
    ).is_dir()


def test_micro_batch_uses_processing_time_when_run_at_is_unset(spark, feed, tmp_path):
    lake = Lake(spark, str(tmp_path / "live"))
    feed.deliver("sensor_logs", make_log_series("S", "2024-03-04 10:00:00", 1, [40]))
    staged_etl.run_stages(lake, feed.stream("sensor_logs"))
    assert lake.run_at < lake.readings().read().first().created_at < lake.now()


def test_each_file_in_watched_folder_is_loaded_or_quarantined_once(
    lake, tmp_path, run_with_crashes
):
    files = [file for file in EDGE_CASE_ROWS["sensor_files"] if file[1]]
    landing_dir = tmp_path / "landing"
    empty_file_batch = [(7, "a b+/sensor_data_20240301.json", None, "")]
    for batch in (files[::2], empty_file_batch, files[1::2]):
        for file_id, path, _, body in batch:
            (landing_dir / str(file_id) / path).parent.mkdir(parents=True)
            (landing_dir / str(file_id) / path).write_bytes(body.encode())
        run_with_crashes(lambda: landing.start_folder_etl(lake, str(landing_dir)))

    readings_df = lake.readings().read()
    inserted_df = readings_df.filter(
        readings_df.id > max(row[0] for row in EDGE_CASE_ROWS["sensor_readings"])
    )
    assert_rows_equal(inserted_df.drop("id"), by_hand.iter_loaded_readings(files))
    assert readings_df.select("id").distinct().count() == readings_df.count()
    assert (
        open_dataset(lake, landing.WATCHED_BATCHES).read().count()
        == inserted_df.count() + 1
    )
    assert (
        lake.table("quarantine/unloadable_deliveries").read().first().sensor_id
        == OVERLENGTH_TEXT
    )
    expected_quarantined = [
        (f"file:{landing_dir}/{file_id}/{path}", body)
        for file_id, path, _, body in files + empty_file_batch
        if None in by_hand.parse_sensor_file(path, body)
    ]
    assert_rows_equal(
        lake.table("quarantine/sensor_files").read().select("path", "body"),
        expected_quarantined,
    )


def test_watched_folder_listing_avoids_one_task_per_file(spark, lake, tmp_path):
    n_files, landing_dir = 300, tmp_path / "landing"
    for i in range(n_files):
        (landing_dir / str(i)).mkdir(parents=True)
        (landing_dir / str(i) / "sensor_data_20240301.json").write_text(
            '[{"temperature": 50}]'
        )
    initial_count = lake.readings().read().count()
    query = landing.start_folder_etl(lake, str(landing_dir))
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < n_files
    assert lake.readings().read().count() == initial_count + n_files


def test_file_is_ingested_regardless_of_modification_time(lake, feed):
    rows = make_log_series("S", "2024-03-04 10:00:00", 1, [40, 50])
    for row, mtime in zip(rows, [2_000_000_000, 1]):
        os.utime(feed.deliver("sensor_logs", [row]), (mtime, mtime))
        live_readings.start_clean_feed(
            lake, feed.stream("sensor_logs")
        ).awaitTermination()
    assert (
        lake.dated(live_readings.CLEAN_FEED, live_readings.FEED_LAYOUT).read().count()
        == 2
    )


def test_late_reading_merges_two_alerts_in_running_stream(lake, feed):
    first, late, last = make_log_series(
        "S", "2024-03-04 23:45:00", 900, [101, 130, 102]
    )
    query = alerts.start_alerts(
        lake, feed.stream("sensor_logs"), every="100 milliseconds"
    )
    try:
        for rows, expected_counts in [([first, last], [1, 1]), ([late, first], [3])]:
            feed.deliver("sensor_logs", rows)
            query.processAllAvailable()
            alerts_df = lake.dated(alerts.OVERHEAT_ALERTS, alerts.ALERT_LAYOUT).read()
            assert_rows_equal(
                alerts_df.select("n_times"), [(count,) for count in expected_counts]
            )
    finally:
        query.stop()


def test_multi_day_alerts_merge_without_rewriting_unaffected_partitions(lake, feed):
    week_rows = make_log_series("S", "2024-03-01 12:00:00", 900, [110] * 700)
    other_rows = make_log_series("T", "2024-02-28 23:00:00", 900, [120] * 200)
    other_rows += make_log_series("S", "2024-01-01 12:00:00", 1, [130])
    store = lake.dated(alerts.OVERHEAT_ALERTS, alerts.ALERT_LAYOUT)
    unaffected_locations = []
    for rows in (
        week_rows[:350] + week_rows[351:] + other_rows,
        week_rows[350:351],
        [],
    ):
        feed.deliver("sensor_logs", rows)
        alerts.start_alerts(lake, feed.stream("sensor_logs")).awaitTermination()
        unaffected_locations.append(store.locations(["2024-01-01"]))
    assert_rows_equal(
        store.read().select("sensor_id", "n_times"), [("S", 700), ("T", 200), ("S", 1)]
    )
    assert unaffected_locations[0] == unaffected_locations[-1]


def test_pending_application_matches_earliest_response_across_midnight(lake, feed):
    def run_matching():
        streams = feed.stream("applicants"), feed.stream("score_updates")
        matching.start_matching(lake, *streams).awaitTermination()
        return (
            open_dataset(lake, matching.MATCHES)
            .read()
            .select("update_id", "wait_seconds")
        )

    feed.deliver("applicants", [(1, 1, "C001", None, None, at("2024-03-04 23:30:00"))])
    assert_rows_equal(run_matching(), [(None, None)])
    responses = [
        ("00:30:00.001", (None, None)),
        ("00:30:00", (1, 3600)),
        ("00:00:00.9", (2, 1800)),
    ]
    for update_id, (time, expected) in enumerate(responses):
        feed.deliver(
            "score_updates", [(update_id, "C001", 500, None, at(f"2024-03-05 {time}"))]
        )
        assert_rows_equal(run_matching(), [expected])


def test_late_response_preserves_other_matches_without_duplicating_applications(
    lake, feed
):
    submitted_at = at("2024-03-04 12:00:00")
    responded_at = at("2024-03-04 12:01:00")
    all_applications = [
        (n, 1, user, None, None, submitted_at)
        for n, user in enumerate([None, "A", "B", "C"])
    ]
    for applications, response in [
        (all_applications, (7, "A")),
        (all_applications[:1], (8, "B")),
    ]:
        feed.deliver("applicants", applications)
        feed.deliver("score_updates", [(*response, 500, "C", responded_at)])
        streams = feed.stream("applicants"), feed.stream("score_updates")
        matching.start_matching(lake, *streams).awaitTermination()
    matches_df = (
        open_dataset(lake, matching.MATCHES)
        .read()
        .select("application_id", "update_id")
    )
    assert_rows_equal(matches_df, [(0, None), (1, 7), (2, 8), (3, None)])
