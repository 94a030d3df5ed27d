"""File formats, configured so that strings and numbers round-trip losslessly."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from emberline.functions.times import TIME_FORMAT

# Gzip files are not splittable, and Spark sizes tasks by compressed bytes plus a per-file open
# cost. Capping the records per file keeps the rows per task about the same as for plain text.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its shared read/write options and its write-only options."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def gzipped(self) -> Self:
        """Return a copy of this text format that writes gzip. Readers detect it by extension."""
        return replace(self, write_options={**self.write_options, **_GZIP})

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        """Return a batch reader for this format with an explicit schema."""
        return spark.read.format(self.source).options(**self.options).schema(schema)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a batch writer for `df` in this format."""
        return df.write.format(self.source).options(
            **self.options, **self.write_options
        )

    def stream_reader(
        self, spark: SparkSession, schema: StructType
    ) -> DataStreamReader:
        """Return a streaming reader for this format with an explicit schema."""
        return (
            spark.readStream.format(self.source).options(**self.options).schema(schema)
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer for `df` in this format."""
        return df.writeStream.format(self.source).options(
            **self.options, **self.write_options
        )


_FAILFAST_OPTIONS = {"mode": "FAILFAST"}
# Write-only: Spark's default parser also accepts this format and is much faster.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": TIME_FORMAT}

# These directories are read only after the write returns, so no _SUCCESS marker is needed.
PARQUET = FileFormat(
    "parquet", {}, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
)

# One record per line, so that large files can be split across tasks.
JSON_LINES = FileFormat(
    "json", _FAILFAST_OPTIONS, {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
)

# For reading files that each hold one array of records, which may span multiple lines.
JSON_ARRAYS = FileFormat("json", {**_FAILFAST_OPTIONS, "multiLine": "true"})

# For reading CSV from external systems. Line endings are detected per file.
EXTERNAL_CSV = FileFormat(
    "csv",
    {
        **_FAILFAST_OPTIONS,
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)

# A fixed line separator preserves line breaks inside quoted fields. Multiline files are not
# splittable, so the number of records per file is capped.
CSV = FileFormat(
    "csv",
    {**EXTERNAL_CSV.options, "lineSep": "\n"},
    {**_TIMESTAMP_OPTIONS, "maxRecordsPerFile": "2000000"},
)
