"""Table write operations: appends with generated ids, inserts, updates, upserts and full reloads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emberline.functions.times import time_literal
from emberline.operators.columns import apply_defaults
from emberline.operators.identity import Numbered
from emberline.operators.keyed import get_changed_rows, require_new_keys
from emberline.operators.lookup import prefilter_by_keys
from emberline.operators.partitioning import distinct_rows, estimate_num_partitions
from emberline.sources.dated import DatedStore, collect_distinct_dates
from emberline.sources.hours import Hours
from emberline.sources.manifest import CommitMetadata
from emberline.sources.scratch import materialize
from emberline.sources.table import Table

_LAST_ID = "last_id"


def get_id_high_water_mark(table: Table) -> CommitMetadata:
    """Return the highest id the table has assigned, as commit metadata.

    Committing this value avoids future scans and prevents the ids of deleted rows from being reused.
    """
    last_id = table.marks().get(_LAST_ID)
    if last_id is None:
        last_id = table.read().agg(F.max("id")).first()[0] or 0
    return {_LAST_ID: last_id}


def append_rows(
    table: Table,
    batch: Numbered,
    run_at: datetime,
    metadata: CommitMetadata | None = None,
) -> None:
    """Append rows with auto-incrementing `id` values and a `created_at` timestamp."""
    version = table.version()
    last_id = get_id_high_water_mark(table)[_LAST_ID]
    df = batch.rows.withColumn("id", col("row_no") + last_id).drop("row_no")
    metadata = {**(metadata or {}), _LAST_ID: last_id + batch.n_rows}
    table.append(_with_defaults(table, df, run_at), marks=metadata, if_version=version)


def insert_unique(table: Table, df: DataFrame, key: str, run_at: datetime) -> None:
    """Insert rows, rejecting the whole batch if any key is null, duplicated or already present."""
    version = table.version()
    require_new_keys(table.read(), df, key)
    table.append(_with_defaults(table, df, run_at), if_version=version)


def truncate_reload(table: Table, df: DataFrame, key: str, run_at: datetime) -> None:
    """Atomically overwrite a keyed table, so readers never see it empty during the reload."""
    require_new_keys(table.read().limit(0), df, key)
    table.replace(_with_defaults(table, df, run_at))


def update_rows(table: Table, updates_df: DataFrame, key: str) -> None:
    """Apply at most one update per key to a table, writing only the rows that change.

    `updates_df` is read more than once, so it should be materialized.
    """
    version = table.version()
    changed_df = materialize(
        get_changed_rows(table.read_keys(updates_df.select(key)), updates_df, key)
    )
    upsert_rows(table, changed_df, key, version)


def upsert_rows(
    table: Table, df: DataFrame, key: str, if_version: int | None = None
) -> int:
    """Upsert complete rows by `key` and return the resulting table version."""
    version = table.version() if if_version is None else if_version
    if df.isEmpty():
        return version
    table.upsert(df.select(*table.schema().names), key, version)
    return version + 1


def find_new_rows(
    store: DatedStore, df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the deduplicated rows whose `keys` are not in the store, and all dates in `df`.

    Rows with equal keys must be exact duplicates. Duplicates share a timestamp, so only the matching
    hours (or dates, if the store has no time column) are scanned, regardless of history length.
    """
    deduped_df = materialize(distinct_rows(df, estimate_num_partitions(df)))
    layout = store.layout
    hours = (
        Hours.of(deduped_df, col(layout.time_column)) if layout.time_column else None
    )
    dates = (
        hours.days()
        if hours
        else collect_distinct_dates(deduped_df, layout.date_column)
    )
    if not store.exists():
        return deduped_df, dates
    existing_df = store.read_hours(hours) if hours else store.read(dates)
    return (
        deduped_df.join(
            prefilter_by_keys(existing_df, deduped_df.select(*keys)),
            list(keys),
            "left_anti",
        ),
        dates,
    )


def append_new_rows(store: DatedStore, df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Idempotently append the rows selected by `find_new_rows`, and return all dates in `df`."""
    if not store.exists():
        return store.replace(distinct_rows(df, estimate_num_partitions(df)))
    new_df, dates = find_new_rows(store, df, keys)
    store.append(new_df)
    return dates


def _with_defaults(table: Table, df: DataFrame, run_at: datetime) -> DataFrame:
    return apply_defaults(df, table.schema(), {"created_at": time_literal(run_at)})
