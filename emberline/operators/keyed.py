"""Inserts and updates by key, implemented as joins since Parquet has neither keys nor UPDATE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from emberline.errors import KeyConflictError
from emberline.operators.guards import raise_if_any


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`. Supports streaming DataFrames.

    Uses an aggregation rather than a window, so the rows of a hot key are reduced map-side instead
    of being sorted in a single task.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def get_changed_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the rows of `target` that `update_by_key` would change, with their new values."""
    update_columns = [name for name in updates.columns if name != key]
    new_values = {name: col(f"_new_{name}") for name in update_columns}
    renamed = updates.withColumnsRenamed(
        {name: f"_new_{name}" for name in update_columns}
    )
    has_changed = ~struct(*update_columns).eqNullSafe(struct(*new_values.values()))
    changed = target.join(renamed, key).filter(has_changed)
    return changed.withColumns(new_values).select(*target.columns)


def update_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update matching rows of `target` with the non-key values of `updates`, including nulls.

    `updates` must have at most one row per key. Unmatched keys are ignored, not inserted.
    """
    return upsert_by_key(target, get_changed_rows(target, updates, key), key)


def upsert_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert `source` into `target`, replacing existing rows with the same key."""
    return (
        target.join(source.select(key), key, "left_anti")
        .unionByName(source)
        .select(*target.columns)
    )


def require_new_keys(target: DataFrame, source: DataFrame, key: str) -> None:
    """Raise if any key in `source` is null, duplicated or already present in `target`."""
    source_keys = source.select(key)
    key_counts = (
        source_keys.union(target.select(key).join(source_keys, key, "left_semi"))
        .groupBy(key)
        .count()
    )
    conflicts = key_counts.filter(col(key).isNull() | (col("count") > 1)).select(key)
    raise_if_any(
        conflicts, KeyConflictError, f"{key} is null, repeated or already stored"
    )
