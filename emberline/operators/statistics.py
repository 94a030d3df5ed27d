"""Exact medians per key.

Medians are computed from a histogram, so repeated values are aggregated map-side instead of being
shuffled individually.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, shiftright

from emberline.operators.lookup import lookup
from emberline.sources.scratch import materialize


def histogram(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Return materialized value counts per key, as `key`, `value` and `weight` (the count)."""
    return materialize(
        df.groupBy(key, value.alias("value")).agg(count("*").alias("weight"))
    )


def compute_lower_median(
    histogram_df: DataFrame, key: str, bin_width: float = 1.0
) -> DataFrame:
    """Compute each key's lower `median` and row count `n_rows` from a histogram.

    Values are grouped into coarse bins first, so only the bin containing the median is sorted.
    """
    weight = col("weight")
    cumulative_weight = col("_through")
    contains_median = (cumulative_weight - weight < col("_rank")) & (
        col("_rank") <= cumulative_weight
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    bin_window = Window.partitionBy(key).orderBy("_bin").rowsBetween(*running_frame)
    value_window = (
        Window.partitionBy(key, "_bin").orderBy("value").rowsBetween(*running_frame)
    )

    binned_df = histogram_df.withColumn("_bin", floor(col("value") / bin_width))
    median_bins_df = (
        binned_df.groupBy(key, "_bin")
        .agg(F.sum(weight).alias("weight"))
        .withColumn("_through", F.sum(weight).over(bin_window))
        .withColumn("n_rows", F.sum(weight).over(Window.partitionBy(key)))
        .withColumn("_rank", shiftright(col("n_rows") + 1, 1))
        .filter(contains_median)
        .select(
            key,
            "_bin",
            "n_rows",
            (col("_rank") - (cumulative_weight - weight)).alias("_rank"),
        )
    )
    return (
        binned_df.join(median_bins_df, [key, "_bin"])
        .withColumn("_through", F.sum(weight).over(value_window))
        .filter(contains_median)
        .select(key, col("value").alias("median"), "n_rows")
    )


def compute_median_and_mad(histogram_df: DataFrame, key: str) -> DataFrame:
    """Return `compute_lower_median` plus `spread`, the lower median absolute deviation (MAD)."""
    medians_df = materialize(compute_lower_median(histogram_df, key))
    deviations_df = lookup(
        histogram_df, medians_df.select(key, "median"), [key]
    ).select(key, F.abs(col("value") - col("median")).alias("value"), "weight")
    mad_df = compute_lower_median(deviations_df, key).select(
        key, col("median").alias("spread")
    )
    return medians_df.join(mad_df, key)
