"""Per-sensor temperature time series: rolling statistics, resampling and smoothing."""

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.times import SECONDS_PER_HOUR
from emberline.operators.signals import (
    resample,
    smooth_exponentially,
    with_rolling_stats,
)
from emberline.plans.sensors.readings import build_temperature_series
from emberline.sources.inputs import read_input


def rolling_temperature(
    spark: SparkSession, data_dir: str, seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute each sensor's rolling count, mean and max, over the trailing hour by default."""
    series, timeline = build_temperature_series(
        read_input(spark, data_dir, "sensor_logs")
    )
    return with_rolling_stats(
        series, timeline, "temperature", seconds
    ).withColumnsRenamed(
        {"window_rows": "n_readings", "window_mean": "mean_c", "window_max": "max_c"}
    )


def resample_readings(
    spark: SparkSession, data_dir: str, step: int = 300, max_gap: int = 1800
) -> DataFrame:
    """Resample each sensor's temperature every `step` seconds, filling gaps up to `max_gap`."""
    series, timeline = build_temperature_series(
        read_input(spark, data_dir, "sensor_logs")
    )
    return resample(series, timeline, "temperature", step, max_gap)


def smooth_temperature(
    spark: SparkSession, data_dir: str, weight: float = 0.2
) -> DataFrame:
    """Exponentially smooth each sensor's temperature to show sustained heat."""
    series, timeline = build_temperature_series(
        read_input(spark, data_dir, "sensor_logs")
    )
    smoothed = smooth_exponentially(series, timeline, "temperature", weight)
    return smoothed.withColumnRenamed("smoothed", "smoothed_c")
