"""Partitioning helpers that use all cores while keeping each partition small enough for memory."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, pmod

# This many narrow rows can go through several aggregations and sorts in a few hundred megabytes.
ROWS_PER_TASK = 400_000
# Number of hash buckets for counting keys. Bounds the count's memory use and result size.
KEY_BUCKETS = 4096


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores, unless it already uses most of them, as large scans do.

    Spark sizes input splits by compressed bytes, and text bodies compress so well that a single
    split can take minutes to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Count `df` and return the partitions needed, as a multiple of the cores, or None if one suffices.

    Spark sizes shuffle partitions by compressed bytes and only coalesces them. Narrow rows take
    far more space in a sort or hash table, so by default partitions grow until they spill.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_rows = df.count()
    return (
        n_cores * ceil(n_rows / ROWS_PER_TASK / n_cores)
        if n_rows > ROWS_PER_TASK
        else None
    )


def repartition_by_keys(
    df: DataFrame, n_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition `df` by `keys` into `n_partitions`, or let Spark choose the number if None."""
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )


def distinct_rows(df: DataFrame, n_partitions: int | None) -> DataFrame:
    """Deduplicate `df`. Given `n_partitions`, repartition first so no task buffers a whole split."""
    return (
        repartition_by_keys(df, n_partitions, *df.columns) if n_partitions else df
    ).distinct()


def count_duplicates(df: DataFrame, hash_col: str) -> DataFrame:
    """Return each distinct row with its count in `copies`, dropping the row hash `hash_col`.

    When most rows are unique, map-side aggregation buffers a whole split without reducing the
    shuffle. Rows are therefore repartitioned by `hash_col` first, except for hot keys too frequent
    for one task. Counting the keys takes an extra pass over `hash_col`.
    """
    bucket = pmod(hash_col, KEY_BUCKETS)
    data_cols = df.drop(hash_col).columns
    count_expr = count("*").alias("copies")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(bucket_sizes.values())
    if n_rows <= ROWS_PER_TASK:
        return df.groupBy(*data_cols).agg(count_expr)

    # Each task holds its groups in memory twice: in the partial and the final aggregate.
    rows_per_task = ROWS_PER_TASK / 2
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * ceil(n_rows / rows_per_task / n_cores)
    is_hot = bucket.isin(
        [
            b
            for b, size in bucket_sizes.items()
            if size > n_rows / KEY_BUCKETS + rows_per_task
        ]
    )
    non_hot_df = df.filter(~is_hot).withColumn(
        hash_col, pmod(hash_col, n_partitions).cast("int")
    )
    counts_df = (
        non_hot_df.repartitionById(n_partitions, hash_col)
        .groupBy(hash_col, *data_cols)
        .agg(count_expr)
        .drop(hash_col)
    )
    return counts_df.unionByName(df.filter(is_hot).groupBy(*data_cols).agg(count_expr))
