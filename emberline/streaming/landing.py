"""Streaming ingestion of JSON sensor files from the landing zone."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode
from pyspark.sql.streaming import StreamingQuery

from emberline.operators.identity import with_file
from emberline.operators.partitioning import spread
from emberline.plans.sensors.etl import CLEAN_LAYOUT
from emberline.plans.sensors.landed_json import validate_sensor_files
from emberline.plans.sensors.readings import clean_readings
from emberline.plans.sensors.targets import target_of
from emberline.sources.database import Database
from emberline.sources.inputs import stream_input
from emberline.sources.lake import Lake
from emberline.sources.landing import find_empty_files, stream_landed_files
from emberline.sources.scratch import materialize
from emberline.streaming.runner import MicroBatch, for_each_batch

RAW_RECORDS = "raw_records"
WATCHED_BATCHES = "watched_batches"


def start_file_ingest(
    lake: Lake, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each valid file's records to the raw table exactly once, with file id and position."""

    def process_batch(batch: MicroBatch) -> None:
        valid_files_df = validate_sensor_files(lake, spread(batch.rows), batch.label)
        records_df = valid_files_df.select(
            "file_id", "ds", posexplode("records")
        ).select("file_id", (col("pos") + 1).alias("position"), "ds", "col.*")
        lake.table(RAW_RECORDS).append(records_df, batch.label)

    return for_each_batch(files, process_batch, lake, "file_ingest", every)


def start_folder_etl(
    lake: Lake,
    landing_dir: str,
    every: str | None = None,
    database: Database | None = None,
) -> StreamingQuery:
    """Load each new JSON-array file in `landing_dir` into the readings table once, staged as CSV.

    Files are identified by path, so a file that reuses a name needs its own subdirectory. Files
    must appear atomically, e.g. via rename. Each file's CSV output is appended to the existing
    output for its date.
    """
    store = lake.dated(WATCHED_BATCHES, CLEAN_LAYOUT)
    target = target_of(lake, database)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(store):
            return
        valid_files_df = validate_sensor_files(lake, batch.rows, batch.label)
        _quarantine_empty_files(lake, landing_dir)
        clean_df = clean_readings(valid_files_df.select("ds", inline("records")))
        quarantine_rows = partial(
            lake.quarantine, "unloadable_deliveries", label=batch.label
        )
        with store.appending(clean_df, batch.mark) as staged_df:
            if not target.taken(batch.mark):
                target.append(with_file(staged_df), batch.mark, quarantine_rows)

    return for_each_batch(
        stream_landed_files(lake.spark, landing_dir),
        process_batch,
        lake,
        "folder_etl",
        every,
    )


def _quarantine_empty_files(lake: Lake, landing_dir: str) -> None:
    """Quarantine zero-byte files from a directory listing, since Spark's file stream skips them."""
    quarantine_table = lake.table("quarantine/sensor_files")
    quarantined_df = quarantine_table.read().filter(col("body") == "")
    new_files_df = materialize(
        find_empty_files(lake.spark, landing_dir).join(
            quarantined_df, "path", "left_anti"
        )
    )
    if not new_files_df.isEmpty():
        validate_sensor_files(lake, new_files_df, f"empty/{quarantine_table.version()}")


def stream_sensor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed files into the raw table and return its contents."""
    lake = Lake.trial(spark, data_dir)
    start_file_ingest(
        lake, stream_input(spark, data_dir, "sensor_files")
    ).awaitTermination()
    return lake.table(RAW_RECORDS).read()
