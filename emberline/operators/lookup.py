"""Lookup joins that minimize shuffling and handle skewed join keys.

A DataFrame is broadcast only if its size has been measured or is bounded by construction. Both
sides are therefore read more than once, and should be materialized or cheap to compute.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from emberline.operators.sieve import BloomFilter
from emberline.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
MAX_HOT_KEYS = 10_000
# Files this small may be mostly footer metadata, so always measure them, using a single task.
TINY_FILE_BYTES = 2**20

_FIELD_BYTES = 16

JoinType = Literal["inner", "left"]


def measure_size_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size in bytes of a table with a flat schema by scanning all rows."""
    if not all(isinstance(field.dataType, AtomicType) for field in table.schema):
        raise TypeError(
            f"only flat tables can be measured, not {table.schema.simpleString()}"
        )
    var_length_cols = [
        f.name for f in table.schema if isinstance(f.dataType, (StringType, BinaryType))
    ]
    fixed_bytes = lit(_FIELD_BYTES * len(table.columns)).cast("long")
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in var_length_cols), fixed_bytes
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Skip the scan if its files are too large."""
    disk_bytes = _scanned_bytes(table)
    if disk_bytes is not None and disk_bytes <= TINY_FILE_BYTES:
        table = table.coalesce(1)
    elif disk_bytes is not None and disk_bytes > BROADCAST_BYTES:
        return False
    return measure_size_bytes(table) <= BROADCAST_BYTES


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter a large `table` by the join keys in `keys_df` to reduce a later join's shuffle.

    Use a broadcast semi join if the keys are small enough. If only their `BloomFilter` can be
    broadcast, use it to drop most unmatched rows. Otherwise return the table unchanged.
    """
    if fits_broadcast(keys_df):
        return table.join(broadcast(keys_df), keys_df.columns, "left_semi")
    bloom_filter = BloomFilter.of(keys_df, BROADCAST_BYTES)
    return bloom_filter.split(table)[0] if bloom_filter else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    is_small: bool | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` that is unique on `keys`.

    `rows` is not shuffled if the table, or the subset with matching keys, can be broadcast.
    Pass the result of `fits_broadcast(table)` as `is_small` if it is already known.
    """
    keys = list(keys)
    if fits_broadcast(table) if is_small is None else is_small:
        return rows.join(broadcast(table), keys, how)
    key_counts_df = materialize(rows.groupBy(*keys).agg(count("*").alias("_rows")))
    if fits_broadcast(keys_df := key_counts_df.select(*keys)):
        table = materialize(table.join(broadcast(keys_df), keys, "left_semi"))
        if fits_broadcast(table):
            return rows.join(broadcast(table), keys, how)
    return _join_with_hot_key_broadcast(rows, table, key_counts_df, how)


def lookup_sparse(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType = "inner"
) -> DataFrame:
    """Run a `lookup` optimized for large inputs with a low match rate.

    If the table is too large to broadcast, prefilter `rows` with a `BloomFilter` of its keys. Only
    candidate matches are materialized and joined; the remaining rows are not shuffled.
    """
    is_small = fits_broadcast(table)
    bloom_filter = (
        None if is_small else BloomFilter.of(table.select(*keys), BROADCAST_BYTES)
    )
    if bloom_filter is None:
        return lookup(rows, table, keys, how, is_small)
    candidates_df, unmatched_df = bloom_filter.split(rows)
    joined_df = lookup(materialize(candidates_df), table, keys, how, is_small)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def lookup_unique(
    rows: DataFrame, table: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Run a lookup join for `rows` that are unique on `key`.

    Unique keys cannot be skewed, so they are not counted and the other columns are read only once.
    """
    lookup_df = (
        broadcast(table)
        if fits_broadcast(table)
        else prefilter_by_keys(table, rows.select(key))
    )
    return rows.join(lookup_df, key, how)


def mark_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add `flag_col`, true if the row's key is in the distinct `keys`. Null keys yield false."""
    flagged_df = lookup(
        rows, keys.withColumn(flag_col, lit(True)), keys.columns, "left"
    )
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def _scanned_bytes(table: DataFrame) -> int | None:
    """Estimate the selected columns' size on disk, or return None if not a plain file scan."""
    node = plan = table._jdf.queryExecution().optimizedPlan()
    while node.nodeName() == "Project":
        node = node.child()
    return (
        int(str(plan.stats().sizeInBytes()))
        if node.nodeName() == "LogicalRelation"
        else None
    )


def _join_with_hot_key_broadcast(
    rows: DataFrame, table: DataFrame, key_counts_df: DataFrame, how: JoinType
) -> DataFrame:
    """Use a broadcast join for hot keys and a shuffle join for all other keys.

    A key is hot if it has over 1 / `MAX_HOT_KEYS` of the rows, which bounds the number of hot keys.
    If their lookup rows are still too large to broadcast, fall back to salting. Spark's skew join
    optimization is not enough: it is skipped when an aggregate on the same keys precedes or follows.
    """
    total_rows = key_counts_df.agg(F.sum("_rows")).first()[0] or 1
    hot_counts_df = key_counts_df.filter(col("_rows") > total_rows / MAX_HOT_KEYS)
    hot_keys_df = broadcast(hot_counts_df.drop("_rows"))
    keys = hot_keys_df.columns
    hot_lookup_df = table.join(hot_keys_df, keys, "left_semi")
    if not fits_broadcast(hot_lookup_df):
        n_salts = least("_rows", ceil(col("_rows") / total_rows * MAX_HOT_KEYS))
        return _join_salted(
            rows, table, hot_counts_df.select(*keys, n_salts.alias("_salts")), how
        )
    flagged_df = rows.join(hot_keys_df.withColumn("_hot", lit(True)), keys, "left")
    is_hot_or_null = _has_null_key(keys) | col("_hot").isNotNull()
    broadcast_joined_df = flagged_df.filter(is_hot_or_null).join(
        broadcast(hot_lookup_df), keys, how
    )
    shuffle_joined_df = flagged_df.filter(~is_hot_or_null).join(table, keys, how)
    return broadcast_joined_df.unionByName(shuffle_joined_df).drop("_hot")


def _join_salted(
    rows: DataFrame, table: DataFrame, salt_counts_df: DataFrame, how: JoinType
) -> DataFrame:
    """Join with each hot key salted into `_salts` buckets, replicating its lookup rows per salt.

    The salt is derived from the partition id, so it is deterministic across task retries.
    """
    keys = salt_counts_df.drop("_salts").columns
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(salt_counts_df), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    n_buckets = when(_has_null_key(keys), MAX_HOT_KEYS).otherwise(n_salts)
    salted_df = add_salt(rows, spark_partition_id() % n_buckets)
    replicated_df = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _has_null_key(keys: Sequence[str]) -> Column:
    """Check for null join keys, which never match but would all be shuffled to one partition."""
    return reduce(or_, (col(key).isNull() for key in keys))
