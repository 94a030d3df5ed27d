"""Ingest production-line JSON files, each an array of readings with the date in its file name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    inline,
    lit,
    regexp_extract,
    size,
    struct,
    transform,
    when,
)

from emberline.functions.json_records import (
    json_number,
    json_string,
    parse_record_array,
)
from emberline.functions.temperature import is_normal
from emberline.functions.times import parse_compact_date
from emberline.operators.lookup import lookup_unique
from emberline.operators.partitioning import spread
from emberline.plans.sensors.etl import RAW_LAYOUT, Locations, clean_batches
from emberline.plans.sensors.readings import clean_readings
from emberline.schemas import DOUBLE, RAW_READING, TEXT
from emberline.sources.dated import collect_distinct_dates
from emberline.sources.inputs import read_input
from emberline.sources.lake import Lake, tidy
from emberline.sources.scratch import materialize

_FILE_NAME_PATTERN = rf"(?:\A|/){RAW_LAYOUT.prefix}(\d{{8}})\.json\z"
_FIELD_PARSERS = {TEXT: json_string, DOUBLE: json_number}


def parse_sensor_files(files: DataFrame) -> DataFrame:
    """Parse each file, adding its date `ds`, typed `records` and validation `verdict`.

    `ds` is null for a misnamed file and `records` is null for a malformed one. In a valid file, a
    field that is missing or has the wrong JSON type is null.
    """

    def parse_record(record: Column) -> Column:
        fields = (
            _FIELD_PARSERS[f.dataType](record[f.name]).alias(f.name)
            for f in RAW_READING
        )
        return struct(*fields)

    parsed = files.withColumns(
        {
            "ds": parse_compact_date(regexp_extract("path", _FILE_NAME_PATTERN, 1)),
            "records": transform(
                parse_record_array(col("body"), RAW_READING.names), parse_record
            ),
        }
    )
    verdict = (
        when(col("ds").isNull(), "misnamed")
        .when(col("records").isNull(), "malformed")
        .when(size("records") == 0, "empty")
        .otherwise("ok")
    )
    return parsed.withColumn("verdict", verdict)


def validate_sensor_files(
    lake: Lake, files: DataFrame, label: str | None = None
) -> DataFrame:
    """Parse files once and quarantine misnamed or malformed files in full.

    Returns `file_id`, `ds` and `records` for every correctly named file. `records` is null if the
    file is malformed.
    """
    is_invalid = col("verdict").isin("misnamed", "malformed")
    parsed = parse_sensor_files(files).withColumn("body", when(is_invalid, col("body")))
    materialized = materialize(parsed)
    lake.quarantine(
        "sensor_files",
        materialized.filter(is_invalid).select(*files.columns, "verdict"),
        label,
    )
    return materialized.filter(col("ds").isNotNull()).select("file_id", "ds", "records")


def mark_overwritten(files: DataFrame) -> DataFrame:
    """Add an `overwritten` flag that is true if the same path was delivered again later.

    The flag is computed from the ids alone to avoid shuffling the file bodies.
    """
    latest_ids = files.groupBy("path").agg(F.max("file_id").alias("file_id"))
    file_ids = files.select("file_id", lit(True).alias("overwritten"))
    overwritten_ids = materialize(file_ids.join(latest_ids, "file_id", "left_anti"))
    flagged = lookup_unique(spread(files), overwritten_ids, "file_id", "left")
    return flagged.fillna({"overwritten": False})


@tidy
def transform_landed_files(lake: Lake, files: DataFrame) -> Locations:
    """Replace the CSV batch of each date in `files` with the normal readings delivered for it.

    Only the latest delivery of each path is used, even if it is empty or malformed. Dates left
    without readings are cleared. Batches go to the `files` feed, separate from the daily job's.
    """
    latest_files = (
        mark_overwritten(files).filter(~col("overwritten")).drop("overwritten")
    )
    accepted = validate_sensor_files(lake, latest_files)
    store = clean_batches(lake, "files")
    cleaned = clean_readings(accepted.select("ds", inline("records")))
    return store.locations(
        store.replace(cleaned, collect_distinct_dates(accepted, "ds"))
    )


def audit_sensor_files(files: DataFrame) -> DataFrame:
    """Return each file's verdict and record counts, and whether a later delivery overwrote it."""
    normal_records = F.filter(
        "records", lambda record: is_normal(record["temperature"])
    )
    return parse_sensor_files(mark_overwritten(files)).select(
        "file_id",
        "ds",
        "verdict",
        "overwritten",
        array_size("records").alias("n_records"),
        array_size(normal_records).alias("n_normal"),
    )


def sensor_transform_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normal readings from the landed JSON files to CSV batches and read them back."""
    lake = Lake.trial(spark, data_dir)
    transform_landed_files(lake, read_input(spark, data_dir, "sensor_files"))
    return clean_batches(lake, "files").read()


def sensor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed JSON file as ok, empty, malformed or misnamed, with record counts."""
    return audit_sensor_files(read_input(spark, data_dir, "sensor_files"))
