"""Row-level transformations of the raw readings. None requires a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.functions.numbers import round_half_even
from emberline.functions.temperature import is_normal
from emberline.functions.times import (
    format_compact_date,
    format_time,
    logical_date,
    parse_time,
    shift_date,
    to_utc,
)
from emberline.operators.routing import route_and_merge
from emberline.plans.sensors.readings import clean_readings, derive_fahrenheit
from emberline.schemas import CLEAN_READING, RAW_READING
from emberline.sources.inputs import read_input


def label_with_dates(logs: DataFrame) -> DataFrame:
    """Return each reading's parsed timestamp, UTC time and derived date columns."""
    read_at = col("read_at")
    day = col("logical_date")
    parsed = logs.withColumn("read_at", parse_time(col("timestamp")))
    return parsed.withColumn("logical_date", logical_date(read_at)).select(
        "sensor_id",
        "timestamp",
        read_at,
        format_time(to_utc(read_at)).alias("utc_text"),
        day,
        format_compact_date(day).alias("ds_nodash"),
        shift_date(day, -7).alias("week_before"),
        logical_date(read_at, starts_at_hour=9).alias("date_from_nine"),
    )


def normal_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings below 100 degrees directly from the lake, with Fahrenheit values added."""
    logs = read_input(spark, data_dir, "sensor_logs")
    return clean_readings(logs).select("ds", *CLEAN_READING.names)


def logical_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's logical date, its compact form and the date one week earlier."""
    return label_with_dates(read_input(spark, data_dir, "sensor_logs"))


def round_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each reading's temperature to the probe resolution of two decimal places."""
    rounded = round_half_even(col("temperature")).alias("rounded")
    logs = read_input(spark, data_dir, "sensor_logs")
    return logs.select("sensor_id", "timestamp", "temperature", rounded)


def route_and_merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert normal readings to Fahrenheit, pass the rest through, and merge both branches."""
    logs = read_input(spark, data_dir, "sensor_logs")
    return route_and_merge(
        logs.select("ds", *RAW_READING.names),
        conditions={"process": is_normal(col("temperature"))},
        otherwise="skip",
        work={"process": derive_fahrenheit},
    )
