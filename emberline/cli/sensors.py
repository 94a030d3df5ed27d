"""Commands for the sensor jobs. Those that write intermediate files print the paths as JSON."""

import json
from argparse import BooleanOptionalAction
from datetime import date, datetime

from emberline.cli.options import (
    CommandRegistry,
    Run,
    data,
    dates,
    lake,
    on_empty,
    option,
    target,
)
from emberline.plans.models import anomalies, forecast
from emberline.plans.sensors import (
    archive,
    batches,
    daily,
    etl,
    landed_csv,
    landed_json,
    reconciliation,
    upkeep,
)
from emberline.sources.dated import filter_by_dates
from emberline.sources.landing import read_landed_files

command = CommandRegistry()

feed = option(
    "--feed",
    choices=["logs", "files"],
    default="logs",
    help="which CSV batches to load",
)
in_date_order = option(
    "--in-date-order", action="store_true", help="the logs need no shuffle"
)
gzip = option(
    "--gzip", action=BooleanOptionalAction, help="compress batches (default: if large)"
)
location = option(
    "location", help="folder of delivered files, or a .parquet table of them"
)
test_from = option(
    "--test-from",
    type=datetime.fromisoformat,
    required=True,
    help="first held-out wall-clock hour",
)


@command(data, lake, dates, on_empty, target, in_date_order, gzip)
def sensor_etl(ctx: Run) -> None:
    """Run the ETL for the given logical dates. Retries with the same --run-id are idempotent."""
    logs, args = ctx.read("sensor_logs"), ctx.args
    loaded = etl.run_daily_job(
        ctx.lake,
        logs,
        ctx.days,
        args.on_empty,
        ctx.database,
        args.in_date_order,
        args.gzip,
    )
    print(json.dumps({"loaded": loaded}))


@command(data, lake, dates, in_date_order, gzip)
def extract(ctx: Run) -> None:
    """Write the raw readings for the given logical dates as JSON batches."""
    logs = ctx.read("sensor_logs")
    print(
        json.dumps(
            etl.extract(ctx.lake, logs, ctx.days, ctx.args.in_date_order, ctx.args.gzip)
        )
    )


@command(lake, dates)
def transform(ctx: Run) -> None:
    """Transform extracted JSON batches into CSV batches of normal readings."""
    print(
        json.dumps(
            etl.transform(ctx.lake, ctx.days or etl.raw_batches(ctx.lake).days())
        )
    )


@command(lake, dates, on_empty, target, feed)
def load(ctx: Run) -> None:
    """Append the given dates' CSV batches to the readings table in the lake or a SQL database."""
    if not (ctx.days or ctx.args.run_id or ctx.args.run_at):
        raise ValueError(
            "without --date or --run-id, every call would append all history again"
        )
    days = ctx.days or etl.clean_batches(ctx.lake, ctx.args.feed).days()
    loaded = etl.load(ctx.lake, days, ctx.args.on_empty, ctx.database, ctx.args.feed)
    print(json.dumps({"loaded": loaded}))


@command(location, lake)
def transform_files(ctx: Run) -> None:
    """Transform landed JSON-array files into CSV batches of normal readings."""
    files = read_landed_files(ctx.spark, ctx.args.location)
    print(json.dumps(landed_json.transform_landed_files(ctx.lake, files)))


@command(location, lake)
def audit_files(ctx: Run) -> None:
    """Report which landed JSON files are valid, empty, malformed, misnamed or overwritten."""
    files = read_landed_files(ctx.spark, ctx.args.location)
    status_df = landed_json.audit_sensor_files(files)
    ctx.lake.report(
        "audited_files", files.select("file_id", "path").join(status_df, "file_id")
    )


@command(location, lake)
def load_files(ctx: Run) -> None:
    """Append landed CSV files to the readings table."""
    files = read_landed_files(ctx.spark, ctx.args.location)
    print(json.dumps({"rows": landed_csv.load_landed_files(ctx.lake, files)}))


@command(
    location,
    lake,
    option("--repair", action="store_true", help="first add what is missing"),
)
def reconcile_files(ctx: Run) -> None:
    """Report which landed CSV files were loaded once, twice, partially or not at all."""
    files = read_landed_files(ctx.spark, ctx.args.location)
    if ctx.args.repair:
        reconciliation.append_missing_readings(ctx.lake, files)
    status_df = reconciliation.reconcile(files, ctx.lake.readings())
    ctx.lake.report(
        "reconciled_files", files.select("file_id", "path").join(status_df, "file_id")
    )


@command(data, lake, dates)
def merge_readings(ctx: Run) -> None:
    """Append only the normal readings that are not already in the table."""
    logs = filter_by_dates(ctx.read("sensor_logs"), "ds", ctx.days)
    print(json.dumps({"rows": upkeep.merge_readings(ctx.lake, logs)}))


@command(lake)
def dedupe_readings(ctx: Run) -> None:
    """Remove the duplicates that repeated loads left in the readings table."""
    upkeep.remove_stored_duplicates(ctx.lake)


@command(
    lake,
    option(
        "--before", type=date.fromisoformat, required=True, help="first day to keep"
    ),
)
def archive_readings(ctx: Run) -> None:
    """Move readings older than the cutoff date from the table to the archive."""
    print(json.dumps({"archived": archive.archive_readings(ctx.lake, ctx.args.before)}))


@command(data, lake, dates)
def quarantine_rejects(ctx: Run) -> None:
    """Quarantine readings that are not normal, each with its rejection reason."""
    batches.quarantine_rejects(ctx.lake, ctx.read("sensor_logs"), ctx.days)


@command(data, lake)
def refile_readings(ctx: Run) -> None:
    """Repartition all readings by event date."""
    batches.repartition_by_event_date(ctx.lake, ctx.read("sensor_logs"))


@command(data, lake, dates)
def refresh_summary(ctx: Run) -> None:
    """Refresh the daily summary with the batches for the given logical dates."""
    daily.refresh_daily_summary(
        ctx.lake, filter_by_dates(ctx.read("sensor_logs"), "ds", ctx.days)
    )


@command(data, lake, dates)
def flag_anomalies(ctx: Run) -> None:
    """Fit a baseline temperature for each sensor, and report anomalies in the new readings."""
    anomalies.learn_usual_temperatures(ctx.lake)
    logs = filter_by_dates(ctx.read("sensor_logs"), "ds", ctx.days)
    ctx.lake.report("anomalies", anomalies.flag_anomalies(ctx.lake, logs))


@command(data, lake, test_from)
def forecast_temperatures(ctx: Run) -> None:
    """Train on earlier hours, and report each held-out hour's forecast and the overall error."""
    forecasts = forecast.train_and_forecast(
        ctx.lake, ctx.read("sensor_logs"), ctx.args.test_from
    )
    ctx.lake.report("forecasts", forecasts)
