"""Cluster ovens by the mean and variability of their temperatures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, stddev_pop

from emberline.operators.clustering import cluster_points
from emberline.plans.sensors.readings import get_distinct_readings
from emberline.sources.inputs import read_input
from emberline.sources.scratch import materialize


def cluster_sensors(
    logs: DataFrame, n_clusters: int = 4, min_readings: int = 20
) -> DataFrame:
    """Cluster sensors with at least `min_readings` by temperature mean and standard deviation."""
    profiles = (
        get_distinct_readings(logs)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n_readings"),
            avg("temperature").alias("mean_c"),
            stddev_pop("temperature").alias("stddev_c"),
        )
        .filter(col("n_readings") >= min_readings)
        .drop("n_readings")
    )
    return cluster_points(
        materialize(profiles), "sensor_id", ["mean_c", "stddev_c"], n_clusters
    )


def cluster_sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters, coolest to hottest, that could each share thresholds."""
    return cluster_sensors(read_input(spark, data_dir, "sensor_logs"))
