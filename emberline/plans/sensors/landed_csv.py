"""Parse and load landed CSV files. Each file is either loaded in full or rejected."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    format_string,
    get,
    struct,
    transform,
    when,
)

from emberline.functions.csv_records import has_header, extract_data_lines, split_fields
from emberline.functions.ids import exceeds_max_id_length
from emberline.functions.numbers import parse_decimal
from emberline.functions.times import parse_time
from emberline.operators.identity import Numbered, number_nested_rows
from emberline.operators.loading import append_rows
from emberline.operators.partitioning import spread
from emberline.plans.sensors.readings import project_for_load
from emberline.schemas import CLEAN_READING
from emberline.sources.inputs import read_input
from emberline.sources.lake import DEMO_RUN_AT, Lake, tidy
from emberline.sources.scratch import materialize

# Each parser returns the field's typed value, or null if the text is invalid.
_FIELD_PARSERS = {
    "sensor_id": lambda text: when(~exceeds_max_id_length(text), text),
    "timestamp": parse_time,
    "temperature": parse_decimal,
    "status": lambda text: text,
    "temperature_f": parse_decimal,
}


def parse_load_files(files: DataFrame) -> DataFrame:
    """Replace each file's `body` with its typed `records`, or a rejection `reason` if invalid."""
    body, n_fields = col("body"), len(CLEAN_READING)
    fields = transform(
        extract_data_lines(body), lambda line: split_fields(line, n_fields)
    )
    parsed = spread(files).withColumn("records", transform(fields, _parse_record))
    first_invalid_pos = array_position(
        transform("records", lambda record: record.isNull()), True
    )
    reason = when(~has_header(body, CLEAN_READING.names), "no header").when(
        first_invalid_pos > 0, format_string("record %d is invalid", first_invalid_pos)
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("records", when(col("reason").isNull(), col("records")))
        .drop("body")
    )


def _parse_record(fields: Column) -> Column:
    """Parse a line's fields into a clean reading, or null if any non-empty field is invalid."""
    raw_fields = {name: fields[index] for index, name in enumerate(CLEAN_READING.names)}
    parsed = struct(
        *(_FIELD_PARSERS[name](text).alias(name) for name, text in raw_fields.items())
    )

    def is_valid(record: Column) -> Column:
        field_checks = (
            text.isNull() | record[name].isNotNull()
            for name, text in raw_fields.items()
        )
        return reduce(and_, field_checks, fields.isNotNull())

    # Binding the record to a lambda variable stops Spark from reparsing each field to validate it.
    return get(F.filter(array(parsed), is_valid), 0)


@tidy
def load_landed_files(lake: Lake, files: DataFrame) -> int:
    """Append each fully valid CSV file to the readings table and return the number of rows added.

    Ids continue without gaps, ordered by file and then by line. Rejected files are reported.
    """
    parsed = materialize(parse_load_files(files))
    is_rejected = col("reason").isNotNull()
    lake.report("refused_load_files", parsed.filter(is_rejected).drop("records"))
    rows, n_rows = number_nested_rows(parsed.filter(~is_rejected), "file_id", "records")
    append_rows(
        lake.readings(), Numbered(project_for_load(rows, "row_no"), n_rows), lake.run_at
    )
    return n_rows


def sensor_load_stage(
    spark: SparkSession, data_dir: str, run_at: datetime = DEMO_RUN_AT
) -> DataFrame:
    """Load the landed CSV files and return the updated readings table."""
    lake = Lake.trial(spark, data_dir, run_at)
    load_landed_files(lake, read_input(spark, data_dir, "load_files"))
    return lake.readings().read()
