"""Date-partitioned stores, where each date's batch can be read and overwritten independently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, make_date, substring
from pyspark.sql.types import StructType

from emberline.functions.times import format_compact_date
from emberline.operators.columns import empty_dataframe
from emberline.schemas import DATE, LONG, TEXT, build_schema
from emberline.sources.formats import PARQUET, FileFormat
from emberline.sources.hours import HOUR, Hours, sort_by_hour
from emberline.sources.location import Location
from emberline.sources.manifest import WRITE_COLUMN, Dataset, Manifest, CommitMetadata

# A date or an ISO date string. Faulty clocks produce dates that only a string can represent.
DateLike = date | str

_PartitionPaths = Mapping[str, list[str]]


@dataclass(frozen=True)
class BatchLayout:
    """File format and partition naming scheme for a date-partitioned store.

    Directories are named like `ds=2024-02-19`, or `batch=<prefix>20240219` if `prefix` is set.
    `time_column` enables reads by hour; its calendar date must match the partition date. If
    `combine` is set, appends hold only partial aggregates or updates, which that function merges
    with the partition's other rows on read or compaction.
    """

    date_column: str = "ds"
    format: FileFormat = PARQUET
    prefix: str | None = None
    time_column: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def kind(self) -> str:
        """An identifier that distinguishes this layout from incompatible ones."""
        combine_suffix = f" of {self.combine.__name__}" if self.combine else ""
        return f"{self.format.source} store{combine_suffix} by {self.time_column or self.date_column}"

    @property
    def folder_column(self) -> str:
        """The partition column used in directory names."""
        return "batch" if self.prefix else self.date_column

    def on_disk(self, schema: StructType) -> StructType:
        """Return the read schema: the data columns followed by the partition column."""
        data_schema = StructType(
            [field for field in schema if field.name != self.date_column]
        )
        return build_schema(
            data_schema, **{self.folder_column: TEXT if self.prefix else DATE}
        )

    def batch_name(self, day: Column) -> Column:
        """Return the batch name for a date."""
        return concat(lit(self.prefix), format_compact_date(day))

    def to_folders(self, df: DataFrame) -> DataFrame:
        """Replace the date column with the partition column."""
        if not self.prefix:
            return df
        with_batch = df.withColumn(
            self.folder_column, self.batch_name(col(self.date_column))
        )
        return with_batch.drop(self.date_column)

    def from_folders(self, df: DataFrame) -> DataFrame:
        """Replace the partition column with the date column."""
        if not self.prefix:
            return df
        year, month, day = (
            substring(self.folder_column, start, length).cast("int")
            for start, length in [(-8, 4), (-4, 2), (-2, 2)]
        )
        with_date = df.withColumn(self.date_column, make_date(year, month, day))
        return with_date.drop(self.folder_column)

    def day_of(self, dir_name: str) -> str:
        """Parse the ISO date from a partition directory name."""
        value = dir_name.partition("=")[2]
        return (
            str(date.fromisoformat(value.removeprefix(self.prefix)))
            if self.prefix
            else value
        )


BY_DAY = BatchLayout("day")


class DatedStore(Dataset):
    """A date-partitioned dataset. Writes are atomic across dates and touch no other files."""

    def __init__(
        self, spark: SparkSession, root: str, layout: BatchLayout = BatchLayout()
    ):
        super().__init__(spark, root, layout.kind)
        self.layout = layout

    def days(self) -> list[str]:
        """Return the sorted ISO dates of the non-empty partitions."""
        return sorted(self._current().parts)

    def locations(self, days: Iterable[DateLike] | None = None) -> dict[str, list[str]]:
        """Map each of `days` (default: all) to its directories. Dates without rows have none."""
        partitions = self._current().parts
        selected_days = sorted(partitions if days is None else set(map(str, days)))
        return {
            day: [self._resolve(path) for path in partitions.get(day, [])]
            for day in selected_days
        }

    def read(
        self, days: Iterable[DateLike] | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Read the partitions for `days` (default: all) without listing any others.

        `predicate` is applied before rows are combined, so that it is pushed down to the scan.
        """
        return self._scan(self.schema(), self.locations(days), predicate)

    def read_hours(self, hours: Hours) -> DataFrame:
        """Read all rows in `hours`. The result may include some other rows."""
        return self.read(hours.days(), hours.may_hold(self.layout.time_column))

    def replace(
        self,
        df: DataFrame,
        days: Iterable[DateLike] = (),
        marks: CommitMetadata | None = None,
        clustered: bool = False,
        gzip: bool = False,
    ) -> list[str]:
        """Overwrite the partitions for the dates in `df` and return all overwritten dates.

        `days` are overwritten as well, so any of them without rows in `df` end up empty.
        `clustered` means that `df` is already clustered by date and needs no shuffle.
        `gzip` compresses the files of a text format.
        """
        manifest = self._current()
        schema, written = self._write(manifest, df, clustered, gzip)
        replaced_days = {*written, *map(str, days)}
        unchanged = {
            day: paths
            for day, paths in manifest.parts.items()
            if day not in replaced_days
        }
        self._publish(manifest, schema, {**unchanged, **written}, marks)
        return sorted(replaced_days)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> None:
        """Append rows to their date partitions."""
        manifest = self._current()
        self._extend(manifest, *self._write(manifest, df, clustered=False), marks)

    @contextmanager
    def appending(
        self, df: DataFrame, marks: CommitMetadata | None = None
    ) -> Iterator[DataFrame]:
        """Stage an append, yield the staged rows, and commit once the block succeeds."""
        manifest = self._current()
        schema, written = self._write(manifest, df, clustered=False)
        yield self._scan(schema, written)
        self._extend(manifest, schema, written, marks)

    def compact(self) -> None:
        """Compact each partition that was appended to, leaving the others untouched."""
        manifest = self._published()
        fragmented_days = [
            day for day, paths in manifest.parts.items() if len(paths) > 1
        ]
        if fragmented_days:
            schema, written = self._write(
                manifest, self.read(fragmented_days), clustered=False
            )
            self._publish(manifest, schema, {**manifest.parts, **written})

    def _extend(
        self,
        manifest: Manifest,
        schema: StructType,
        written: _PartitionPaths,
        marks: CommitMetadata | None,
    ) -> None:
        updated = {
            day: [*manifest.parts.get(day, []), *paths]
            for day, paths in written.items()
        }
        self._publish(manifest, schema, {**manifest.parts, **updated}, marks)

    def _scan(
        self,
        schema: StructType,
        partitions: _PartitionPaths,
        predicate: Column | None = None,
    ) -> DataFrame:
        layout = self.layout
        paths = [self._resolve(d) for dirs in partitions.values() for d in dirs]
        if not paths:
            return empty_dataframe(self.spark, schema)
        hidden_fields = {HOUR: LONG} if layout.time_column else {}
        read_schema = build_schema(
            layout.on_disk(schema), **hidden_fields, **{WRITE_COLUMN: TEXT}
        )
        df = (
            layout.format.reader(self.spark, read_schema)
            .option("basePath", self.root)
            .load(paths)
        )
        df = layout.from_folders(df if predicate is None else df.filter(predicate))
        if layout.combine and any(len(dirs) > 1 for dirs in partitions.values()):
            df = layout.combine(df.select(*schema.names))
        return df.select(*schema.names)

    def _write(
        self, manifest: Manifest, df: DataFrame, clustered: bool, gzip: bool = False
    ) -> tuple[StructType, dict[str, list[str]]]:
        layout = self.layout
        write_dir = self._new_write(manifest)
        schema = manifest.schema or df.schema.toNullable()
        df = df.to(schema)
        if not clustered:
            # Unlike a plain repartition, a rebalance splits a skewed date across many tasks.
            df = df.hint("rebalance", layout.date_column)
        df = sort_by_hour(
            layout.to_folders(df), layout.time_column, layout.folder_column
        )
        file_format = layout.format.gzipped() if gzip else layout.format
        file_format.writer(df).partitionBy(layout.folder_column).save(
            self._resolve(write_dir)
        )
        names = Location(self.spark, self._resolve(write_dir)).names()
        partition_dirs = [
            name for name in names if name.startswith(f"{layout.folder_column}=")
        ]
        return schema, {
            layout.day_of(name): [f"{write_dir}/{name}"] for name in partition_dirs
        }


def collect_distinct_dates(df: DataFrame, column: Column | str) -> list[str]:
    """Collect a date or timestamp column's distinct ISO dates, at most one per calendar day."""
    days = (
        df.select(column)
        .toDF("day")
        .select(col("day").cast("date"))
        .dropna()
        .distinct()
    )
    return sorted(row.day for row in days.select(col("day").cast("string")).collect())


def is_on_dates(column: str, days: Iterable[DateLike]) -> Column:
    """Check whether a date or timestamp falls on one of `days`. Pushed down for date columns."""
    literals = ", ".join(f"DATE {str(day)!r}" for day in days)
    return expr(f"CAST(`{column}` AS DATE) IN ({literals})") if literals else lit(False)


def filter_by_dates(
    df: DataFrame, column: str, days: Iterable[DateLike] | None
) -> DataFrame:
    """Return the rows that fall on `days`, or all rows if `days` is `None`."""
    return df if days is None else df.filter(is_on_dates(column, days))
