"""A Parquet table in the data lake with atomic commits."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from emberline.errors import ConcurrentWriteError
from emberline.operators.columns import apply_defaults, empty_dataframe
from emberline.operators.keyed import latest_per_key, upsert_by_key
from emberline.operators.lookup import fits_broadcast
from emberline.schemas import LONG, build_schema
from emberline.sources.formats import PARQUET
from emberline.sources.hours import HOUR, Hours, sort_by_hour
from emberline.sources.location import Location
from emberline.sources.manifest import Dataset, Manifest, CommitMetadata

_ORIGIN = "origin"
_CHANGES = "changes"
_CHANGE_KEY = "change_key"
_VERSION = "_version"


class Table(Dataset):
    """A table whose writes resolve columns by name. A new table takes its first write's schema.

    With a `time_column`, data is laid out so that reads can skip the hours they do not need.
    """

    def __init__(self, spark: SparkSession, root: str, time_column: str | None = None):
        super().__init__(spark, root)
        self.time_column = time_column

    def create_if_absent(
        self, schema: StructType, origin_path: str | None = None
    ) -> Self:
        """Create the table if it does not exist. An existing table keeps its schema and data.

        `origin_path` points to existing Parquet data to use as the table's initial contents. That
        data is never copied or modified.
        """
        base = self._current()
        if base.schema is None:
            parts = (
                {_ORIGIN: [Location(self.spark, origin_path).uri()]}
                if origin_path
                else {}
            )
            self._publish(base, schema.toNullable(), parts)
        return self

    def read(self, hours: Hours | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame.

        With `hours`, rows outside those hours may be skipped. Rows with a null timestamp are
        always included.
        """
        return self._scan(self._published(), hours)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the rows whose key is in `keys_df`.

        If the keys are small enough to broadcast, other rows are filtered out at scan time, before
        upserts are merged.
        """
        broadcast_keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else None
        return self._scan(self._published(), None, broadcast_keys_df)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        marks: CommitMetadata | None = None,
        if_version: int | None = None,
    ) -> None:
        """Append rows without deduplicating. Missing columns are stored as null.

        A second append with the same `label` replaces the first, which makes retries idempotent.
        If the rows were validated against a specific table version, pass it as `if_version`.
        """
        base = self._unchanged_since(if_version)
        schema, path = self._write(base, df)
        self._publish(base, schema, {**base.parts, label or path: [path]}, marks)

    def upsert(self, df: DataFrame, key: str, if_version: int | None = None) -> None:
        """Upsert rows by `key`, which must be unique in `df`.

        Only these rows are written. They are merged on read until `compact` rewrites the table.
        """
        base = self._unchanged_since(if_version)
        if base.marks.get(_CHANGE_KEY, key) != key:
            raise ValueError(
                f"the key of {self.root} is {base.marks[_CHANGE_KEY]}, not {key}"
            )
        schema, path = self._write(base, df, is_change=True)
        change_paths = [*base.parts.get(_CHANGES, []), path]
        self._publish(
            base, schema, {**base.parts, _CHANGES: change_paths}, {_CHANGE_KEY: key}
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        base = self._current()
        schema, path = self._write(base, df)
        self._publish(base, schema, {path: [path]})

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        marks: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table with `transform` applied to its rows. Fails on a concurrent write."""
        base = self._published()
        schema, path = self._write(base, transform(self._scan(base)))
        self._publish(base, schema, {path: [path]}, marks)

    def compact(self) -> None:
        """Compact the files of older appends, which can then no longer be replaced by label.

        The origin data is excluded, as is the latest append, which a stream may still replay. A
        full rewrite only happens when the table has upserts to merge.
        """
        base = self._published()
        if _CHANGES in base.parts:
            self.rewrite(lambda df: df.hint("rebalance"))
            return
        labels = [label for label in base.parts if label != _ORIGIN][:-1]
        if len(labels) < 2:
            return
        to_compact = Manifest(
            schema=base.schema, parts={label: base.parts[label] for label in labels}
        )
        schema, path = self._write(base, self._scan(to_compact).hint("rebalance"))
        retained_parts = {
            label: part
            for label, part in base.parts.items()
            if label not in to_compact.parts
        }
        self._publish(base, schema, {path: [path], **retained_parts})

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        base = self._current()
        if base.parts:
            self._publish(base, base.schema, {})

    def _unchanged_since(self, expected_version: int | None) -> Manifest:
        base = self._current()
        if expected_version not in (None, base.version):
            raise ConcurrentWriteError(
                f"{self.root} changed after version {expected_version}"
            )
        return base

    def _scan(
        self,
        manifest: Manifest,
        hours: Hours | None = None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        columns = manifest.schema.names
        parts = dict(manifest.parts)
        reader = self.spark.read.schema(
            build_schema(manifest.schema, **{HOUR: LONG, _VERSION: LONG})
        )

        def read_paths(paths: Sequence[str]) -> DataFrame:
            scan = reader.parquet(*map(self._resolve, paths))
            return (
                scan
                if keys_df is None
                else scan.join(keys_df, keys_df.columns, "left_semi")
            )

        # Scan the origin data separately because it may be partitioned, unlike managed writes.
        origin_paths = parts.pop(_ORIGIN, [])
        change_paths = parts.pop(_CHANGES, [])
        data_paths = [path for paths in parts.values() for path in paths]
        df = empty_dataframe(self.spark, manifest.schema)
        if scans := [
            read_paths(paths) for paths in (origin_paths, data_paths) if paths
        ]:
            df = reduce(DataFrame.unionByName, scans)
            df = (df.filter(hours.may_hold(self.time_column)) if hours else df).select(
                *columns
            )
        if not change_paths:
            return df
        key = manifest.marks[_CHANGE_KEY]
        changes_df = read_paths(change_paths).select(*columns, _VERSION)
        if len(change_paths) > 1:
            changes_df = latest_per_key(changes_df, [key], [_VERSION])
        return upsert_by_key(df, changes_df.drop(_VERSION), key)

    def _write(
        self, base: Manifest, df: DataFrame, is_change: bool = False
    ) -> tuple[StructType, str]:
        schema = base.schema or df.schema.toNullable()
        path = self._new_write(base)
        output_df = apply_defaults(df, schema)
        if is_change:
            output_df = output_df.withColumn(_VERSION, lit(base.version + 1).cast(LONG))
        PARQUET.writer(sort_by_hour(output_df, self.time_column)).parquet(
            self._resolve(path)
        )
        return schema, path
