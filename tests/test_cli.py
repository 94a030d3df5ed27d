"""Tests for the CLI, run against the shared test SparkSession."""

import json
from datetime import date
from pathlib import Path

import pytest

from emberline.cli import main
from emberline.plans.credit.duckdb_sql import (
    CREDIT_SCORE_BACKFILL_SQL,
    SCORE_RANGES_SQL,
)
from emberline.plans.sensors.duckdb_sql import ROWS_AFTER_LOAD_SQL
from tests.support import by_hand
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.faults import snapshot_file_mtimes
from tests.support.tables import CSV_HEADER


@pytest.fixture
def run(spark, lake, odd_dir, capsys):
    """Run a CLI command, expanding the DATA and LAKE placeholders, and return its stdout."""
    options = {
        "DATA": ["--data", odd_dir],
        "LAKE": ["--lake", lake.root, "--origin", odd_dir, "--run-at", "2024-03-18"],
    }

    def run_command(line):
        main(
            [arg for token in line.split() for arg in options.get(token, [token])],
            spark,
        )
        return capsys.readouterr().out

    return run_command


def test_sensor_etl_accepts_date_or_date_range(run, lake, odd_dir):
    assert json.loads(run("sensor-etl DATA LAKE --date 2024-02-28")) == {
        "loaded": ["2024-02-28"]
    }
    run("sensor-etl DATA LAKE --date 2024-02-29 --through 2024-03-11")
    assert_matches_sql(lake.readings().read().drop("id"), ROWS_AFTER_LOAD_SQL, odd_dir)
    with pytest.raises(ValueError, match="--through"):
        run("sensor-etl DATA LAKE --date 2024-03-02 --through 2024-03-01")


@pytest.mark.parametrize("mode", ["", "stream"])
def test_etl_stages_run_as_separate_commands(run, lake, odd_dir, mode):
    for stage in ("extract DATA", "transform", "load"):
        run(f"{mode} {stage} LAKE")
    assert_matches_sql(lake.readings().read().drop("id"), ROWS_AFTER_LOAD_SQL, odd_dir)


def test_reconcile_detects_missing_file_and_repair_is_idempotent(run, lake, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/batch.csv").write_text(f"{CSV_HEADER}\nS,,1,on,33.8\n")
    for flag, verdict in [
        ("", "missing"),
        ("--repair", "loaded"),
        ("--repair", "loaded"),
    ]:
        run(f"reconcile-files {tmp_path}/csv LAKE {flag}")
        assert_rows_equal(
            lake.table("reports/reconciled_files").read().select("verdict"),
            [(verdict,)],
        )


@pytest.mark.parametrize(
    "line, written",
    [
        ("merge-readings DATA LAKE --date 2024-03-04", "quarantine/keyless_readings"),
        ("dedupe-readings LAKE", "sensor_readings"),
        (
            "quarantine-rejects DATA LAKE --date 2024-03-11",
            "quarantine/rejected_readings",
        ),
        ("refile-readings DATA LAKE", "refiled_readings"),
        ("refresh-summary DATA LAKE", "daily_summary"),
        ("flag-anomalies DATA LAKE", "reports/anomalies"),
        (
            "forecast-temperatures DATA LAKE --test-from 2024-03-05",
            "reports/forecast_quality",
        ),
        ("validate-applications DATA LAKE", "valid_applications"),
        ("insert-scores DATA LAKE --seed 7", "reports/refused_batches"),
        ("upsert-customers DATA LAKE", "quarantine/applications"),
        ("reload-customers DATA LAKE", "customers"),
        (
            "train-default-model DATA LAKE --test-from 2023-09-01",
            "reports/default_model_quality",
        ),
        ("measure-drift DATA LAKE", "reports/applicant_drift"),
        ("archive-readings LAKE --before 2024-03-01", "archived_readings"),
        ("renew-scores DATA LAKE --days 30", "score_renewals"),
        ("apply-results DATA LAKE --screen", "quarantine/score_updates"),
        ("answer-requests DATA LAKE", "score_responses"),
        ("compose-requests LAKE --max-records 2", "request_bodies"),
        ("stream matching DATA LAKE", "application_matches"),
    ],
)
def test_command_writes_output_table(run, lake, line, written):
    run(line)
    assert list(Path(lake.path(written)).rglob("*.parquet"))


def test_backfilled_table_can_be_exported(spark, run, odd_dir, tmp_path):
    run("backfill-scores LAKE")
    run(f"show customers LAKE --output {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), CREDIT_SCORE_BACKFILL_SQL, odd_dir
    )


def test_audit_reports_file_path_and_verdict(run, lake, tmp_path):
    (tmp_path / "json").mkdir()
    (tmp_path / "json/sensor_data_20240301.json").write_text("[]")
    run(f"audit-files {tmp_path}/json LAKE")
    [audit_row] = lake.table("reports/audited_files").read().collect()
    assert (
        audit_row.path.endswith("sensor_data_20240301.json")
        and audit_row.verdict == "empty"
    )


def test_lake_datasets_can_be_listed_compacted_and_shown(spark, run, lake):
    for i in range(3):
        lake.quarantine("numbers", spark.range(700 + i, 701 + i, 1, 1), str(i))
    run("extract DATA LAKE --date 2024-02-28")
    run("compact quarantine/numbers LAKE")
    tables = [json.loads(line) for line in run("list-tables LAKE").splitlines()]
    superseded_counts = {entry["name"]: len(entry["superseded"]) for entry in tables}
    assert superseded_counts == {"quarantine/numbers": 2, "raw_batches": 0}

    assert "701" in run("show quarantine/numbers LAKE")
    assert "2024-02-28" in run("show raw_batches LAKE")
    assert "2024-02-28" not in run("show raw_batches LAKE --date 2024-02-29")
    with pytest.raises(ValueError, match="not filed by date"):
        run("show quarantine/numbers LAKE --date 2024-02-28")
    with pytest.raises(FileNotFoundError):
        run("show custmers LAKE")


def test_scoring_commands_reuse_saved_model_without_retraining(run, lake):
    run("train-default-model DATA LAKE --test-from 2023-09-01")
    model_path = lake.path("models/default_risk")
    mtimes_before = snapshot_file_mtimes(model_path)
    for line in ("backfill-with-model LAKE", "score-applications DATA LAKE"):
        run(line)
    for line in ("insert-scores DATA LAKE", "backfill-scores LAKE"):
        run(f"{line} --model {model_path}")
    scores = dict(
        collect_rows(lake.customers().read().select("user_id", "credit_score"))
    )
    model_scores = collect_rows(
        lake.table("model_scores").read().select("user_id", "credit_score")
    )
    assert ("N5", scores["N5"]) in model_scores and scores["C001 "] == by_hand.score(
        "C001 ", -1
    )[0]
    assert snapshot_file_mtimes(model_path) == mtimes_before


def test_full_history_load_requires_run_id(run, lake):
    with pytest.raises(ValueError, match="--run-id"):
        run(f"load --lake {lake.root}")
