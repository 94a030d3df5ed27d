"""Reconcile the readings table against its source CSV files and backfill missing readings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    inline_outer,
    to_json,
    when,
)

from emberline.operators.identity import assign_identity
from emberline.operators.loading import append_rows
from emberline.operators.lookup import lookup
from emberline.plans.sensors.landed_csv import parse_load_files
from emberline.plans.sensors.readings import project_for_load
from emberline.sources.hours import Hours
from emberline.sources.inputs import read_input
from emberline.sources.lake import DEMO_RUN_AT, Lake, tidy
from emberline.sources.scratch import materialize
from emberline.sources.table import Table

# Null-safe join key for matching file records to table rows.
_READING_KEY = ["sensor_id", "timestamp", "temperature_c"]


def reconcile(files: DataFrame, table: Table) -> DataFrame:
    """Check whether each file was loaded into the table once, repeatedly, partially or never."""

    def count_records_where(condition: Column) -> Column:
        record_count = F.sum(when(condition, col("in_file")).otherwise(0))
        return when(col("n_records").isNotNull(), record_count)

    file_stats = (
        _count_in_files_and_table(files, table)
        .groupBy("file_id", "n_records")
        .agg(
            count_records_where(col("in_table") > 0).alias("n_stored"),
            count_records_where(col("in_table") > col("in_file")).alias("n_doubled"),
        )
    )
    verdict = (
        when(col("n_records").isNull(), "unloadable")
        .when(col("n_records") == 0, "empty")
        .when(col("n_stored") == 0, "missing")
        .when(col("n_stored") < col("n_records"), "partial")
        .when(col("n_doubled") > 0, "doubled")
        .otherwise("loaded")
    )
    return file_stats.withColumn("verdict", verdict)


@tidy
def append_missing_readings(lake: Lake, files: DataFrame) -> int:
    """Append the distinct readings in loadable files that the table lacks, and return the count.

    Reloading a partially loaded file would duplicate the rows already loaded. This operation is
    idempotent and leaves no file missing or partial.
    """
    table = lake.readings()
    missing = (
        _count_in_files_and_table(files, table)
        .filter((col("in_file") > 0) & col("in_table").isNull())
        .groupBy(*_READING_KEY)
        .agg(F.max("temperature_f").alias("temperature_f"))
    )
    numbered = assign_identity(missing)
    if numbered.n_rows:
        append_rows(table, numbered, lake.run_at)
    return numbered.n_rows


def _count_in_files_and_table(files: DataFrame, table: Table) -> DataFrame:
    """Count each reading per file (`in_file`) and in the table (`in_table`, null if absent).

    A file without records yields one row with an `in_file` of zero. Both sides are aggregated
    before the join so that duplicates cannot fan out, and the table scan skips unrelated hours.
    """
    n_records = array_size("records").cast("long").alias("n_records")
    records = parse_load_files(files).select(
        "file_id", n_records, inline_outer("records")
    )
    file_counts = materialize(
        project_for_load(records, "file_id", "n_records")
        .groupBy("file_id", "n_records", *_READING_KEY)
        .agg(
            count_if(col("n_records") > 0).alias("in_file"),
            F.max("temperature_f").alias("temperature_f"),
        )
    )
    existing = table.read(Hours.of(file_counts, col("timestamp")))
    key_counts = existing.groupBy(*_READING_KEY).agg(count("*").alias("in_table"))
    # Serializing the key makes the join null-safe and lets `lookup` split it like any skewed key.
    join_key = to_json(array(*(col(name).cast("string") for name in _READING_KEY)))
    table_counts = materialize(key_counts.select(join_key.alias("reading"), "in_table"))
    return lookup(
        file_counts.withColumn("reading", join_key), table_counts, ["reading"], "left"
    )


def reconcile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each delivered CSV file is in the readings table."""
    files = read_input(spark, data_dir, "load_files")
    return reconcile(files, Lake.trial(spark, data_dir).readings())


def repair_failed_loads(
    spark: SparkSession, data_dir: str, run_at: datetime = DEMO_RUN_AT
) -> DataFrame:
    """Backfill the records missed by failed or partial loads and return the readings table."""
    lake = Lake.trial(spark, data_dir, run_at)
    append_missing_readings(lake, read_input(spark, data_dir, "load_files"))
    return lake.readings().read()
