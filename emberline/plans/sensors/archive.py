"""Keep the readings table small by moving old rows to a date-partitioned archive."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from emberline.functions.logic import is_false_or_null
from emberline.functions.times import logical_date
from emberline.operators.loading import get_id_high_water_mark
from emberline.sources.dated import BY_DAY, DatedStore, collect_distinct_dates
from emberline.sources.lake import Lake

DEMO_CUTOFFS = (date(2024, 2, 14), date(2024, 2, 16))


def archived_readings(lake: Lake) -> DatedStore:
    """Return the store of rows archived from the readings table."""
    return lake.dated("archived_readings", BY_DAY)


def retention_day() -> Column:
    """Return a row's logical date, falling back to its insert date, or null if both are missing."""
    return coalesce(logical_date(col("timestamp")), col("created_at").cast("date"))


def archive_readings(lake: Lake, cutoff: date) -> list[str]:
    """Move rows dated before `cutoff` from the table to the archive and return their dates.

    Rows are deleted only after they are archived, and already archived ids are skipped, so the
    next run completes an interrupted one. Archived ids are never reused.
    """
    table = lake.readings()
    archive = archived_readings(lake)
    is_expired = retention_day() < cutoff
    days = collect_distinct_dates(table.read().filter(is_expired), retention_day())

    def archive_expired_rows(df: DataFrame) -> DataFrame:
        expired = df.filter(is_expired).withColumn("day", retention_day())
        if existing_days := set(days) & set(archive.days()):
            expired = expired.join(archive.read(existing_days), "id", "left_anti")
        archive.append(expired)
        return df.filter(is_false_or_null(is_expired))

    if days:
        table.rewrite(archive_expired_rows, get_id_high_water_mark(table))
    return days


def archive_old_readings(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = DEMO_CUTOFFS
) -> DataFrame:
    """Archive old readings and return every reading with its day and store (table or archive)."""
    lake = Lake.trial(spark, data_dir)
    for cutoff in cutoffs:
        archive_readings(lake, cutoff)
    retained = (
        lake.readings()
        .read()
        .withColumns({"day": retention_day(), "store": lit("table")})
    )
    if not archived_readings(lake).exists():
        return retained
    return retained.unionByName(
        archived_readings(lake).read().withColumn("store", lit("archive"))
    )
