"""Readers for the input tables, each a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.schemas import INPUT_TABLES
from emberline.sources.location import Location

# A backlog is processed in micro-batches of about this many bytes, each committed separately.
BYTES_PER_BATCH = 2**38


def file_stream_options(bytes_per_batch: int = BYTES_PER_BATCH) -> dict[str, int | str]:
    """Return file stream options, overriding Spark's default of ignoring files over a week old."""
    return {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream."""
    path = input_path(data_dir, name)
    options = file_stream_options(bytes_per_batch)
    reader = spark.readStream.schema(INPUT_TABLES[name]).options(**options)
    if Location(spark, path).is_file():
        # A file stream accepts a directory or a glob, but not the path of a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return reader.parquet(path)
