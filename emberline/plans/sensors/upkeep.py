"""Deduplication and insert-only merges for the readings table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, when

from emberline.functions.ids import exceeds_max_id_length
from emberline.functions.times import is_valid_timestamp
from emberline.operators.identity import assign_identity
from emberline.operators.keyed import latest_per_key
from emberline.operators.loading import append_rows
from emberline.plans.sensors.readings import (
    derive_fahrenheit,
    filter_normal_readings,
    project_for_load,
)
from emberline.sources.hours import Hours
from emberline.sources.inputs import read_input
from emberline.sources.lake import DEMO_RUN_AT, Lake, tidy

_READING_KEY = ["timestamp", "sensor_id"]


def without_copies(stored: DataFrame) -> DataFrame:
    """Deduplicate by sensor, timestamp and temperature, keeping the row with the lowest id.

    Rows with a null sensor id or timestamp cannot be identified as duplicates, so all are kept.
    """
    has_null_key = col("sensor_id").isNull() | col("timestamp").isNull()
    grouped = stored.groupBy(
        *_READING_KEY,
        col("temperature_c").alias("_celsius"),
        when(has_null_key, col("id"))
    )
    non_key_columns = [name for name in stored.columns if name not in _READING_KEY]
    deduplicated = grouped.agg(
        *(min_by(name, "id").alias(name) for name in non_key_columns)
    )
    return deduplicated.select(*stored.columns)


def remove_stored_duplicates(lake: Lake) -> None:
    """Rewrite the readings table without duplicates. An interrupted run leaves it unchanged."""
    lake.readings().rewrite(without_copies)


@tidy
def merge_readings(lake: Lake, logs: DataFrame) -> int:
    """Append normal readings whose sensor and timestamp are not in the table; return the count.

    For duplicate keys, the latest `ds` is kept, with ties broken by the highest temperature.
    Readings without a valid sensor id or timestamp could not be matched on a later run, so they
    are quarantined. The merge is idempotent.
    """
    sensor_id = col("sensor_id")
    rejection_reason = (
        when(sensor_id.isNull() | (sensor_id == ""), "no_sensor_id")
        .when(exceeds_max_id_length(sensor_id), "long_sensor_id")
        .when(~is_valid_timestamp(col("timestamp")), "bad_timestamp")
    )
    normal_readings = filter_normal_readings(logs).withColumn(
        "reason", rejection_reason
    )
    lake.quarantine(
        "keyless_readings", normal_readings.filter(col("reason").isNotNull())
    )

    candidates = normal_readings.filter(col("reason").isNull()).select(
        "sensor_id", col("timestamp").try_cast("timestamp_ntz"), "ds", "temperature"
    )
    # Only existing rows in the same hours can match, so skip the rest of the history.
    table = lake.readings()
    existing = table.read(Hours.of(candidates, col("timestamp")))
    existing_keys = existing.select(*_READING_KEY).distinct()
    latest_readings = latest_per_key(
        candidates, _READING_KEY, order_by=["ds", "temperature"]
    )
    new_readings = latest_readings.join(existing_keys, _READING_KEY, "left_anti")
    numbered = assign_identity(project_for_load(derive_fahrenheit(new_readings)))
    if numbered.n_rows:
        append_rows(table, numbered, lake.run_at)
    return numbered.n_rows


def dedupe_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates left by repeated loads and return the readings table."""
    lake = Lake.trial(spark, data_dir)
    remove_stored_duplicates(lake)
    return lake.readings().read()


def merge_new_readings(
    spark: SparkSession, data_dir: str, run_at: datetime = DEMO_RUN_AT
) -> DataFrame:
    """Merge new normal readings into the readings table and return the table."""
    lake = Lake.trial(spark, data_dir, run_at)
    merge_readings(lake, read_input(spark, data_dir, "sensor_logs"))
    return lake.readings().read()
