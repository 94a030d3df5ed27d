"""Tables updated incrementally from the live feed of sensor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.temperature import is_hot, has_measurement
from emberline.functions.times import hour_start, logical_date
from emberline.operators.keyed import latest_per_key
from emberline.operators.loading import append_new_rows, upsert_rows
from emberline.plans.sensors.readings import (
    derive_fahrenheit,
    filter_normal_readings,
    get_plausible_readings,
    get_timestamped_readings,
)
from emberline.sources.dated import BatchLayout
from emberline.sources.inputs import stream_input
from emberline.sources.lake import Lake
from emberline.sources.scratch import materialize
from emberline.streaming.runner import MicroBatch, for_each_batch

CLEAN_FEED = "clean_feed"
HOURLY_STATS = "hourly_figures"
LATEST_READINGS = "latest_readings"


def hourly_totals(partial_stats_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates for each sensor and hour."""
    return partial_stats_df.groupBy("day", "sensor_id", "hour_start").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_hot").alias("n_hot"),
        F.min("min_c").alias("min_c"),
        F.max("max_c").alias("max_c"),
        F.sum("sum_c").alias("sum_c"),
        (F.sum("sum_c") / F.sum("n_readings")).alias("mean_c"),
    )


FEED_LAYOUT = BatchLayout("day", time_column="timestamp")
HOURLY_LAYOUT = BatchLayout("day", combine=hourly_totals)


def start_clean_feed(
    lake: Lake, logs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append normal readings with a Fahrenheit column, deduplicating across all micro-batches."""
    normal_df = get_timestamped_readings(filter_normal_readings(logs)).select(
        "sensor_id", col("read_at").alias("timestamp"), "temperature"
    )
    clean_df = derive_fahrenheit(normal_df).withColumn(
        "day", col("timestamp").cast("date")
    )

    def process_batch(batch: MicroBatch) -> None:
        append_new_rows(
            lake.dated(CLEAN_FEED, FEED_LAYOUT), batch.rows, normal_df.columns
        )

    return for_each_batch(clean_df, process_batch, lake, CLEAN_FEED, every)


def start_hourly_figures(
    lake: Lake, logs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's partial hourly aggregates without reading earlier ones."""
    store = lake.dated(HOURLY_STATS, HOURLY_LAYOUT)
    celsius = col("temperature")
    reading_stats_df = get_plausible_readings(logs).select(
        col("read_at").cast("date").alias("day"),
        "sensor_id",
        hour_start(col("read_at")).alias("hour_start"),
        lit(1).alias("n_readings"),
        is_hot(celsius).cast("int").alias("n_hot"),
        *(celsius.alias(name) for name in ("min_c", "max_c", "sum_c")),
    )

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(store):
            store.append(hourly_totals(batch.rows), batch.mark)

    return for_each_batch(reading_stats_df, process_batch, lake, HOURLY_STATS, every)


def start_latest_board(
    lake: Lake, logs: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table with the latest temperature for each sensor.

    Readings dated after their batch date are ignored. They come from a clock that runs ahead and
    could otherwise block updates to the sensor's row for months.
    """
    timestamped_df = get_timestamped_readings(
        logs.filter(has_measurement(col("temperature")))
    )
    valid_df = timestamped_df.filter(logical_date(col("read_at")) <= col("ds"))
    latest_df = latest_per_key(
        valid_df.select("sensor_id", "read_at", "temperature"),
        keys=["sensor_id"],
        order_by=["read_at", "temperature"],
    ).withColumn("is_hot", is_hot(col("temperature")))
    latest_table = lake.table(LATEST_READINGS).create_if_absent(latest_df.schema)

    def process_batch(batch: MicroBatch) -> None:
        upsert_rows(latest_table, materialize(batch.rows), "sensor_id")

    return for_each_batch(latest_df, process_batch, lake, LATEST_READINGS, every)


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return deduplicated normal readings with a Fahrenheit column."""
    lake = Lake.trial(spark, data_dir)
    start_clean_feed(
        lake, stream_input(spark, data_dir, "sensor_logs")
    ).awaitTermination()
    return lake.dated(CLEAN_FEED, FEED_LAYOUT).read().drop("day")


def stream_hourly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return the hourly aggregates for each sensor."""
    lake = Lake.trial(spark, data_dir)
    start_hourly_figures(
        lake, stream_input(spark, data_dir, "sensor_logs")
    ).awaitTermination()
    return lake.dated(HOURLY_STATS, HOURLY_LAYOUT).read().drop("day", "sum_c")


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return the latest temperature for each sensor."""
    lake = Lake.trial(spark, data_dir)
    start_latest_board(
        lake, stream_input(spark, data_dir, "sensor_logs")
    ).awaitTermination()
    return lake.table(LATEST_READINGS).read()
