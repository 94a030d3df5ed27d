"""Detect oven and probe incidents: overheating, stuck values, reporting gaps and downtime."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    least,
    lit,
    lower,
    trim,
    when,
)

from emberline.functions.temperature import is_hot
from emberline.functions.times import (
    SECONDS_PER_HOUR,
    logical_date,
    seconds_between,
    time_literal,
)
from emberline.operators.runs import RunDetector
from emberline.operators.timeline import with_neighbours
from emberline.plans.sensors.readings import (
    build_temperature_series,
    get_timestamped_readings,
    build_sensor_timeline,
)
from emberline.sources.inputs import read_input


def find_overheat_episodes(logs: DataFrame) -> DataFrame:
    """Find each sensor's runs of hot readings. A normal reading ends a run; a gap does not."""
    readings, timeline = build_temperature_series(logs)
    series = readings.withColumn("hot", is_hot(col("temperature")))
    detector = RunDetector(timeline, same=["hot"], peaks=["temperature"])
    return detector.find(series, keep=col("hot")).select(
        "sensor_id",
        "started_at",
        col("ended_at").alias("last_hot_at"),
        col("next_at").alias("recovered_at"),
        col("n_rows").alias("n_readings"),
        col("temperature").alias("peak_c"),
    )


def find_stuck_probes(logs: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find each sensor's runs of at least `min_readings` consecutive identical temperatures."""
    series, timeline = build_temperature_series(logs)
    detector = RunDetector(timeline, same=["temperature"])
    return detector.find(series, keep=col("n_rows") >= min_readings).select(
        "sensor_id",
        "started_at",
        "ended_at",
        col("n_rows").alias("n_readings"),
        "temperature",
    )


def find_reporting_gaps(
    logs: DataFrame, cutoff: datetime, threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find each sensor's gaps longer than `threshold_seconds`, up to the wall-clock time `cutoff`.

    If a sensor never resumes, its last gap has a null `resumed_at` and is measured to the cutoff.
    """
    read_at = col("read_at")
    end = time_literal(cutoff)
    timestamps = (
        get_timestamped_readings(logs)
        .filter(read_at <= end)
        .select("sensor_id", read_at)
    )
    gaps = with_neighbours(timestamps, build_sensor_timeline(logs), "read_at").select(
        "sensor_id",
        read_at.alias("last_seen_at"),
        col("next_read_at").alias("resumed_at"),
        seconds_between(read_at, coalesce("next_read_at", end)).alias("silent_seconds"),
    )
    return gaps.filter(col("silent_seconds") > threshold_seconds)


def measure_uptime(logs: DataFrame, max_seconds: int = 900) -> DataFrame:
    """Compute seconds on, seconds off and the number of state changes per sensor and day.

    A reading's state lasts until the next reading, capped at `max_seconds`. If both states are
    reported in the same second, `off` takes precedence.
    """
    read_at = col("read_at")
    is_on = col("on")
    state = lower(trim("status"))
    states = get_timestamped_readings(logs.filter(state.isin("on", "off"))).select(
        "sensor_id", read_at, (state == "on").alias("on")
    )
    seconds_to_next = seconds_between(read_at, coalesce("next_read_at", read_at))
    durations = with_neighbours(
        states, build_sensor_timeline(logs, bool_and), "read_at", "on"
    ).withColumn("seconds", least(seconds_to_next, lit(max_seconds)))
    return durations.groupBy("sensor_id", logical_date(read_at).alias("day")).agg(
        F.sum(when(is_on, col("seconds")).otherwise(0)).alias("on_seconds"),
        F.sum(when(~is_on, col("seconds")).otherwise(0)).alias("off_seconds"),
        count_if(is_on != col("previous_on")).alias("n_switches"),
    )


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of readings of 100 degrees or more, with its peak and recovery time."""
    return find_overheat_episodes(read_input(spark, data_dir, "sensor_logs"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck probes: five or more consecutive readings with exactly the same temperature."""
    return find_stuck_probes(read_input(spark, data_dir, "sensor_logs"))


def sensor_silences(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 18, 9)
) -> DataFrame:
    """Return each sensor's reporting gaps longer than one hour."""
    return find_reporting_gaps(read_input(spark, data_dir, "sensor_logs"), cutoff)


def sensor_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each oven's daily uptime, downtime and number of state changes."""
    return measure_uptime(read_input(spark, data_dir, "sensor_logs"))
