"""Daily temperature statistics per sensor, and the reports built on them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    unix_date,
)

from emberline.functions.temperature import is_hot
from emberline.functions.times import logical_date
from emberline.operators.loading import append_new_rows
from emberline.plans.sensors.readings import (
    get_distinct_readings,
    get_plausible_readings,
)
from emberline.sources.dated import (
    BY_DAY,
    DatedStore,
    collect_distinct_dates,
    filter_by_dates,
)
from emberline.sources.inputs import read_input
from emberline.sources.lake import Lake, tidy


def compute_daily_stats(readings: DataFrame) -> DataFrame:
    """Aggregate distinct readings into counts and temperature stats per sensor and event date."""
    celsius = col("temperature")
    return readings.groupBy("sensor_id", logical_date(col("read_at")).alias("day")).agg(
        count("*").alias("n_readings"),
        count_if(is_hot(celsius)).alias("n_hot"),
        F.min(celsius).alias("min_c"),
        F.max(celsius).alias("max_c"),
        avg(celsius).alias("mean_c"),
    )


@tidy
def refresh_daily_summary(lake: Lake, new_logs: DataFrame) -> DatedStore:
    """Incrementally refresh the summary from new batches, rewriting only affected partitions.

    Deduplicating a resent reading requires the original, so the distinct readings are also stored
    by day. This also makes the refresh idempotent.
    """
    history = lake.dated("daily_readings", BY_DAY)
    summary = lake.dated("daily_summary", BY_DAY)
    readings = get_plausible_readings(new_logs)
    with_event_date = readings.withColumn("day", logical_date(col("read_at")))
    affected_days = append_new_rows(history, with_event_date, readings.columns)
    summary.replace(compute_daily_stats(history.read(affected_days)))
    return summary


def compare_week_over_week(daily_stats: DataFrame) -> DataFrame:
    """Compare each `compute_daily_stats` row with the same sensor's exactly seven days earlier."""
    prior_week_window = (
        Window.partitionBy("sensor_id").orderBy(unix_date("day")).rangeBetween(-7, -7)
    )
    return daily_stats.select(
        "sensor_id",
        "day",
        "n_readings",
        "mean_c",
        coalesce(F.max("n_readings").over(prior_week_window), lit(0)).alias(
            "prior_n_readings"
        ),
        F.max("mean_c").over(prior_week_window).alias("prior_mean_c"),
    )


def rank_hottest(daily_stats: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` sensors by hot reading count, breaking ties by highest peak.

    Spark applies the limit within each task before the shuffle, so no task receives a whole day.
    """
    rank_window = Window.partitionBy("day").orderBy(
        desc("n_hot"), desc("max_c"), "sensor_id"
    )
    ranked = daily_stats.filter(col("n_hot") > 0).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= top_n).select(
        "day", "place", "sensor_id", "n_hot", col("max_c").alias("peak_c")
    )


def sensor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from all earlier batches, then refresh it with the latest."""
    lake = Lake.trial(spark, data_dir)
    logs = read_input(spark, data_dir, "sensor_logs")
    batch_dates = collect_distinct_dates(logs, "ds")
    refresh_daily_summary(lake, filter_by_dates(logs, "ds", batch_dates[:-1]))
    return refresh_daily_summary(
        lake, filter_by_dates(logs, "ds", batch_dates[-1:])
    ).read()


def sensor_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's daily mean week over week to show drift."""
    readings = get_distinct_readings(read_input(spark, data_dir, "sensor_logs"))
    return compare_week_over_week(compute_daily_stats(readings))


def hottest_sensors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten sensors with the most readings of 100 degrees or more."""
    readings = get_distinct_readings(read_input(spark, data_dir, "sensor_logs"))
    return rank_hottest(
        compute_daily_stats(readings.filter(is_hot(col("temperature"))))
    )
