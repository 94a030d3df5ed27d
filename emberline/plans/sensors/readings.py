"""Filters and conversions for raw readings, shared by all sensor jobs."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from emberline.functions.temperature import (
    HOT_THRESHOLD_CELSIUS,
    celsius_to_fahrenheit,
    is_normal,
    is_in_sensor_range,
)
from emberline.functions.times import is_valid_timestamp, parse_time
from emberline.operators.partitioning import distinct_rows, estimate_num_partitions
from emberline.operators.timeline import Timeline

# Timestamps have second precision, so a sensor has at most 86,400 distinct ones per day.
SENSOR_TIMELINE = Timeline("sensor_id", "read_at")


def filter_normal_readings(
    readings: DataFrame, threshold: float = HOT_THRESHOLD_CELSIUS
) -> DataFrame:
    """Keep readings strictly below `threshold`, regardless of status. There is no lower bound."""
    return readings.filter(is_normal(col("temperature"), threshold))


def derive_fahrenheit(readings: DataFrame) -> DataFrame:
    """Add an unrounded `temperature_f` column."""
    return readings.withColumn(
        "temperature_f", celsius_to_fahrenheit(col("temperature"))
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """Keep normal readings and add Fahrenheit. Invalid timestamps and empty strings become null."""
    empty_to_null = {name: nullif(name, lit("")) for name in ("sensor_id", "status")}
    parsed = filter_normal_readings(raw).withColumn(
        "timestamp", parse_time(col("timestamp"))
    )
    return derive_fahrenheit(parsed.withColumns(empty_to_null))


def project_for_load(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the readings table's columns plus `extra_columns`. Precision is reduced only here."""
    return readings.select(
        "sensor_id",
        "timestamp",
        col("temperature").cast("float").alias("temperature_c"),
        col("temperature_f").cast("float"),
        *extra_columns,
    )


def get_timestamped_readings(logs: DataFrame) -> DataFrame:
    """Return readings with a sensor id and a valid timestamp, which is parsed into `read_at`."""
    valid = logs.filter(
        col("sensor_id").isNotNull() & is_valid_timestamp(col("timestamp"))
    )
    return valid.withColumn("read_at", col("timestamp").try_cast("timestamp_ntz"))


def get_plausible_readings(logs: DataFrame) -> DataFrame:
    """Return timestamped readings within the sensor's measuring range, including duplicates."""
    in_range = logs.filter(is_in_sensor_range(col("temperature")))
    return get_timestamped_readings(in_range).select(
        "sensor_id", "read_at", "temperature"
    )


def get_distinct_readings(logs: DataFrame) -> DataFrame:
    """Deduplicate the result of `get_plausible_readings` to drop resent readings."""
    return distinct_rows(get_plausible_readings(logs), estimate_num_partitions(logs))


def build_sensor_timeline(
    logs: DataFrame, merge: Callable[[str], Column] = F.max
) -> Timeline:
    """Build a timeline with enough tasks for `logs` that merges rows per sensor and second."""
    return replace(SENSOR_TIMELINE, merge=merge, tasks=estimate_num_partitions(logs))


def build_temperature_series(logs: DataFrame) -> tuple[DataFrame, Timeline]:
    """Return the plausible readings and a timeline that keeps one per sensor and second.

    The timeline keeps the maximum temperature, as the conservative choice.
    """
    return get_plausible_readings(logs), build_sensor_timeline(logs, F.max)
