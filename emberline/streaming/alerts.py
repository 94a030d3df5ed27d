"""Streaming overheat alerts: one per burst of hot readings rather than one per reading."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.temperature import is_hot
from emberline.functions.times import add_seconds
from emberline.operators.keyed import latest_per_key
from emberline.operators.loading import find_new_rows
from emberline.operators.lookup import prefilter_by_keys
from emberline.operators.runs import RunDetector
from emberline.plans.sensors.readings import SENSOR_TIMELINE, get_timestamped_readings
from emberline.sources.dated import BatchLayout, DatedStore
from emberline.sources.hours import Hours
from emberline.sources.inputs import stream_input
from emberline.sources.lake import Lake
from emberline.sources.scratch import materialize
from emberline.streaming.runner import MicroBatch, for_each_batch

OVERHEAT_ALERTS = "overheat_alerts"

_READING_KEY = ["sensor_id", "read_at"]
_LONGEST_DAYS_KEY = "longest_days"


def current_alerts(revisions_df: DataFrame) -> DataFrame:
    """Return each alert's latest revision, dropping alerts merged into another (`n_times` = 0)."""
    latest_df = latest_per_key(
        revisions_df, ["day", "sensor_id", "started_at"], ["revision"]
    )
    return latest_df.filter(col("n_times") > 0)


ALERT_LAYOUT = BatchLayout("day", combine=current_alerts)
HOT_TIMES_LAYOUT = BatchLayout("day", time_column="read_at")


def find_bursts(readings_df: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize each sensor's distinct hot timestamps, with gaps of at most `max_gap` seconds."""
    runs_df = RunDetector(
        SENSOR_TIMELINE, peaks=["peak_c"], sums=["n_times"], max_gap=max_gap
    ).find(readings_df)
    last_hot_at = col("ended_at").alias("last_hot_at")
    return runs_df.select("sensor_id", "started_at", last_hot_at, "n_times", "peak_c")


def merge_bursts(
    bursts_df: DataFrame, existing_df: DataFrame, max_gap: int
) -> DataFrame:
    """Merge bursts into existing alerts; return revisions for new, updated or superseded alerts."""
    combined_df = bursts_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.select(*bursts_df.columns, lit(False).alias("is_new"))
    )
    # Bursts are over `max_gap` apart, so the time range bounds each sensor's window partition.
    sensor_window = Window.partitionBy("sensor_id").orderBy("started_at", "is_new")
    prev_max_end = F.max("last_hot_at").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = combined_df.withColumn(
        "opens", col("started_at") > add_seconds(prev_max_end, max_gap)
    )
    sessionized_df = flagged_df.withColumn(
        "alert", count_if("opens").over(sensor_window)
    )
    alert_window = Window.partitionBy("sensor_id", "alert")
    is_first = row_number().over(alert_window.orderBy("started_at", "is_new")) == 1
    merged_df = sessionized_df.withColumns(
        {
            "last_hot_at": F.max("last_hot_at").over(alert_window),
            "n_times": when(is_first, F.sum("n_times").over(alert_window)).otherwise(0),
            "peak_c": F.max("peak_c").over(alert_window),
            "is_revised": bool_or("is_new").over(alert_window)
            & (is_first | ~col("is_new")),
        }
    )
    return merged_df.filter("is_revised").select(*bursts_df.columns)


def start_alerts(
    lake: Lake, logs: DataFrame, every: str | None = None, max_gap: int = 900
) -> StreamingQuery:
    """Start a stream that maintains the alerts table, including bursts that are still open.

    Each micro-batch is merged into its sensors' overlapping or adjacent alerts, and only the
    revisions are written. Hot reading timestamps are also stored to deduplicate redeliveries.
    """
    history_store = lake.dated("hot_times", HOT_TIMES_LAYOUT)
    alert_store = lake.dated(OVERHEAT_ALERTS, ALERT_LAYOUT)
    hot_df = get_timestamped_readings(logs.filter(is_hot(col("temperature")))).select(
        *_READING_KEY, "temperature"
    )

    def process_batch(batch: MicroBatch) -> None:
        peaks_df = materialize(
            batch.rows.groupBy(*_READING_KEY).agg(F.max("temperature").alias("peak_c"))
        )
        keys_df = peaks_df.select(
            *_READING_KEY, col("read_at").cast("date").alias("day")
        )
        new_keys_df, _ = find_new_rows(history_store, keys_df, _READING_KEY)
        # Write the history last so that a replay identifies the same readings as new.
        if not batch.is_in(alert_store):
            counts_df = peaks_df.join(
                new_keys_df.select(*_READING_KEY, lit(1).alias("n_times")),
                _READING_KEY,
                "left",
            )
            _update_alerts(
                alert_store,
                find_bursts(counts_df.fillna({"n_times": 0}), max_gap),
                max_gap,
                batch,
            )
        history_store.append(new_keys_df)

    return for_each_batch(hot_df, process_batch, lake, OVERHEAT_ALERTS, every)


def _update_alerts(
    store: DatedStore, bursts_df: DataFrame, max_gap: int, batch: MicroBatch
) -> None:
    start = col("started_at")
    end = col("last_hot_at")
    revisions_df = materialize(bursts_df)
    longest_days = store.marks().get(_LONGEST_DAYS_KEY, 0)
    if store.exists():
        hours = Hours.of(
            revisions_df, add_seconds(start, -max_gap), add_seconds(end, max_gap)
        )
        # An alert's interval only grows, so its latest revision passes this filter if any does.
        candidates_df = store.read(
            hours.days(earlier=longest_days), hours.may_overlap(start, end)
        )
        existing_df = prefilter_by_keys(candidates_df, revisions_df.select("sensor_id"))
        revisions_df = materialize(merge_bursts(revisions_df, existing_df, max_gap))
    max_span_days = F.max(datediff(end.cast("date"), start.cast("date")))
    metadata = {
        **batch.mark,
        _LONGEST_DAYS_KEY: max(
            longest_days, revisions_df.agg(max_span_days).first()[0] or 0
        ),
    }
    extra_columns = {"day": start.cast("date"), "revision": lit(store.version() + 1)}
    store.append(revisions_df.withColumns(extra_columns), metadata)


def stream_overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return the resulting alerts, including open ones."""
    lake = Lake.trial(spark, data_dir)
    start_alerts(lake, stream_input(spark, data_dir, "sensor_logs")).awaitTermination()
    return lake.dated(OVERHEAT_ALERTS, ALERT_LAYOUT).read().drop("day", "revision")
