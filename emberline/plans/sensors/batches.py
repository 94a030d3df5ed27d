"""Ingest, validate, quarantine and repartition daily batches of raw readings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnan,
    least,
    sequence,
    substring,
    when,
    xxhash64,
)

from emberline.functions.logic import is_false_or_null
from emberline.functions.temperature import is_hot, has_measurement, is_normal
from emberline.functions.times import logical_date, parse_time
from emberline.operators.partitioning import count_duplicates
from emberline.schemas import RAW_READING
from emberline.sources.dated import (
    BatchLayout,
    DatedStore,
    DateLike,
    collect_distinct_dates,
    filter_by_dates,
)
from emberline.sources.inputs import read_input
from emberline.sources.lake import Lake

BY_EVENT_DATE = BatchLayout("event_ds")


def store_batches(
    lake: Lake,
    logs: DataFrame,
    days: Sequence[DateLike] | None = None,
    in_date_order: bool = False,
) -> DatedStore:
    """Write the readings for `days` (default: all) as one Parquet partition per date.

    Each selected partition is overwritten, even if it has no new rows; others are untouched. Set
    `in_date_order` to skip the shuffle when the log files are already ordered by date.
    """
    store = lake.dated("sensor_logs")
    raw = filter_by_dates(logs, "ds", days)
    store.replace(
        raw.select("ds", *RAW_READING.names), days or (), clustered=in_date_order
    )
    return store


def read_with_prior_week(store: DatedStore, run_date: date) -> DataFrame:
    """Read only the partitions for `run_date` and the date seven days earlier."""
    return store.read([run_date, run_date - timedelta(days=7)])


def check_empty_batches(logs: DataFrame) -> DataFrame:
    """Report whether each date from the first batch to the last has rows to load.

    A date without readings is marked `nothing_to_do`. One whose readings are all filtered out is
    marked `empty_load`, which the daily job can be configured to treat as an error.
    """
    counts = logs.groupBy("ds").agg(
        count("*").alias("n_extracted"),
        count_if(is_normal(col("temperature"))).alias("n_loadable"),
    )
    date_spine = logs.select(explode(sequence(F.min("ds"), F.max("ds"))).alias("ds"))
    verdict = (
        when(col("n_extracted") == 0, "nothing_to_do")
        .when(col("n_loadable") == 0, "empty_load")
        .otherwise("load")
    )
    return (
        date_spine.join(counts, "ds", "left").fillna(0).withColumn("verdict", verdict)
    )


def report_batch_quality(logs: DataFrame) -> DataFrame:
    """Count each batch's normal, hot, empty, bad-timestamp, late, future and duplicate readings."""
    celsius = col("temperature")
    measured_on = col("measured_on")
    conditions = {
        "n_normal": is_normal(celsius),
        "n_hot": is_hot(celsius),
        "n_no_temperature": ~has_measurement(celsius),
        "n_bad_time": measured_on.isNull(),
        "n_late": measured_on < col("ds"),
        "n_ahead": measured_on > col("ds"),
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    # Partitioning by sensor and hour spreads a skewed sensor over many tasks, while leaving few
    # partial aggregates for the distinct sensor count.
    sensor_hour = xxhash64(
        "ds", "sensor_id", substring("timestamp", 1, len("yyyy-MM-dd HH"))
    )
    parsed = logs.select("ds", *RAW_READING.names).withColumns(
        {"sensor_hour": sensor_hour, "read_at": parse_time(col("timestamp"))}
    )
    # A valid timestamp has one string form, so only invalid ones need the raw text to deduplicate.
    compacted = parsed.withColumn(
        "timestamp", when(col("read_at").isNull(), col("timestamp"))
    )
    deduplicated = count_duplicates(compacted, "sensor_hour")
    with_event_date = deduplicated.withColumn(
        "measured_on", logical_date(col("read_at"))
    )
    return with_event_date.groupBy("ds").agg(
        F.sum("copies").alias("n_rows"),
        count_distinct("sensor_id").alias("n_sensors"),
        *(
            count_rows_where(condition).alias(name)
            for name, condition in conditions.items()
        ),
        F.sum(col("copies") - 1).alias("n_repeats"),
    )


def quarantine_rejects(
    lake: Lake, logs: DataFrame, days: Sequence[DateLike] | None = None
) -> DatedStore:
    """Quarantine readings that fail the normal-temperature filter, with the rejection reason.

    Each partition in `days` (default: all log dates) is overwritten, even if it now has no rejects.
    """
    celsius = col("temperature")
    reason = (
        when(celsius.isNull(), "missing")
        .when(isnan(celsius), "not_a_number")
        .otherwise("overheat")
    )
    rejects = filter_by_dates(logs, "ds", days).filter(
        is_false_or_null(is_normal(celsius))
    )
    store = lake.dated("quarantine/rejected_readings")
    store.replace(
        rejects.select("ds", *RAW_READING.names, reason.alias("reason")),
        collect_distinct_dates(logs, "ds") if days is None else days,
    )
    return store


def repartition_by_event_date(lake: Lake, logs: DataFrame) -> DatedStore:
    """Rebuild the store that partitions all of `logs` by event date.

    A reading keeps its batch date if its timestamp is invalid or falls after that date.
    """
    event_ds = least(logical_date(parse_time(col("timestamp"))), "ds")
    with_event_date = logs.withColumn("event_ds", event_ds).select(
        "event_ds",
        "ds",
        datediff("ds", "event_ds").alias("days_late"),
        *RAW_READING.names,
    )
    store = lake.dated("refiled_readings", BY_EVENT_DATE)
    store.replace(with_event_date, store.days())
    return store


def scan_dated_batch(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Return the stored batches for `run_date` (default: the latest) and one week earlier."""
    store = store_batches(
        Lake.trial(spark, data_dir), read_input(spark, data_dir, "sensor_logs")
    )
    stored_days = store.days()
    if not stored_days:
        return store.read()
    return read_with_prior_week(store, run_date or date.fromisoformat(stored_days[-1]))


def guard_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's row counts and whether it can be loaded."""
    return check_empty_batches(read_input(spark, data_dir, "sensor_logs"))


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings and each type of data quality issue per daily batch."""
    return report_batch_quality(read_input(spark, data_dir, "sensor_logs"))


def quarantine_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine abnormal readings and read them back with their rejection reasons."""
    logs = read_input(spark, data_dir, "sensor_logs")
    return quarantine_rejects(Lake.trial(spark, data_dir), logs).read()


def refile_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all readings partitioned by event date and read them back."""
    logs = read_input(spark, data_dir, "sensor_logs")
    return repartition_by_event_date(Lake.trial(spark, data_dir), logs).read()
