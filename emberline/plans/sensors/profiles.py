"""Per-sensor statistics over the full reading history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from emberline.functions.temperature import is_in_sensor_range
from emberline.operators.clipping import SigmaClipping
from emberline.operators.statistics import histogram
from emberline.plans.sensors.readings import get_distinct_readings
from emberline.sources.inputs import read_input

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def find_normal_ranges(
    logs: DataFrame, num_stddevs: float = 3, max_passes: int = 10
) -> DataFrame:
    """Compute each sensor's normal temperature range by iteratively sigma clipping outliers."""
    value_counts = histogram(
        get_distinct_readings(logs), "sensor_id", col("temperature")
    )
    return (
        SigmaClipping("sensor_id", num_stddevs, max_passes)
        .apply(value_counts)
        .withColumnsRenamed(
            {
                "n_rows": "n_readings",
                "n_passes": "n_rounds",
                "mean": "mean_c",
                "low": "low_c",
                "high": "high_c",
            }
        )
    )


def estimate_quantiles(logs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each sensor's `QUANTILES` by merging sketches built before the shuffle."""
    valid = logs.filter(
        col("sensor_id").isNotNull() & is_in_sensor_range(col("temperature"))
    )
    estimates = percentile_approx(
        "temperature", list(QUANTILES.values()), round(1 / rank_error)
    )
    sensor_stats = valid.groupBy("sensor_id").agg(
        count("*").alias("n_readings"), estimates.alias("estimates")
    )
    quantile_columns = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return sensor_stats.withColumns(quantile_columns).drop("estimates")


def find_high_volume_sensors(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the sensors that sent at least `min_share` of all readings.

    The counts are exact: the aggregation shuffles only one row per sensor and task, so a sketch
    would save nothing.
    """
    counts = logs.filter(col("sensor_id").isNotNull()).groupBy("sensor_id").count()
    counts_with_total = counts.select(
        "sensor_id",
        col("count").alias("estimated_rows"),
        counts.agg(F.sum("count")).scalar().alias("total_rows"),
    )
    return counts_with_total.filter(
        col("estimated_rows") / col("total_rows") >= min_share
    )


def sensor_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor normal ranges to refine the plant-wide 100-degree threshold."""
    return find_normal_ranges(read_input(spark, data_dir, "sensor_logs"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and upper temperature quantiles."""
    return estimate_quantiles(read_input(spark, data_dir, "sensor_logs"))


def approx_flooding_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors that each account for at least 1% of all readings."""
    return find_high_volume_sensors(read_input(spark, data_dir, "sensor_logs"))
