"""Rolling windows, resampling and smoothing for irregular time series with whole-second timestamps."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    floor,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
)

from emberline.functions.times import epoch_seconds, from_epoch_seconds
from emberline.operators.partitioning import repartition_by_keys
from emberline.operators.timeline import SLICE, Timeline, with_neighbours

# Far below double precision, yet large enough that its reciprocal does not come close to overflow.
_NEGLIGIBLE_WEIGHT = 1e-150


def with_rolling_stats(
    df: DataFrame, timeline: Timeline, value_col: str, window_seconds: int
) -> DataFrame:
    """Add `window_rows`, `window_mean` and `window_max` of `value_col` over a trailing window.

    The window includes the current row and excludes a row exactly `window_seconds` older.

    Spark recomputes a sliding frame for every row, which is quadratic for dense series. A trailing
    window is a prefix of one fixed period plus a suffix of the previous one, so each row is
    replicated into the next period and two running aggregates give the result in linear time.
    """
    replicated_df = _replicate_to_next_period(df, timeline, window_seconds)
    is_replica = col("_echo") == 1
    period_window = Window.partitionBy("_period", SLICE, timeline.key)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    prefix_window = period_window.orderBy("_offset").rowsBetween(*running_frame)
    suffix_window = period_window.orderBy(desc("_offset"), "_echo").rowsBetween(
        *running_frame
    )
    original_value = when(~is_replica, col(value_col))
    replica_value = when(is_replica, col(value_col))

    count = F.count(original_value).over(prefix_window) + F.count(replica_value).over(
        suffix_window
    )
    total = F.sum(original_value).over(prefix_window) + coalesce(
        F.sum(replica_value).over(suffix_window), lit(0.0)
    )
    stats = {
        "window_rows": count,
        "window_mean": try_divide(total, count),
        "window_max": greatest(
            F.max(original_value).over(prefix_window),
            F.max(replica_value).over(suffix_window),
        ),
    }
    return (
        replicated_df.withColumns(stats).filter(~is_replica).select(*df.columns, *stats)
    )


def _replicate_to_next_period(
    df: DataFrame, timeline: Timeline, period_seconds: int
) -> DataFrame:
    """Emit each row at its `_offset` in its own `_period`, plus a replica (`_echo` = 1) in the next.

    Replicas are created after the shuffle, so only the last period of a slice is shuffled twice.
    """
    periods_per_slice = max(1, timeline.slice_seconds // period_seconds)
    source_period = floor(col("_second") / period_seconds)
    slice_ids = sequence(
        *(floor((source_period + shift) / periods_per_slice) for shift in (0, 1))
    )
    epoch_df = df.withColumn("_second", epoch_seconds(col(timeline.time)))
    return (
        timeline.gathered(epoch_df.select(*df.columns, explode(slice_ids).alias(SLICE)))
        .withColumn("_second", epoch_seconds(col(timeline.time)))
        .withColumn("_offset", pmod("_second", lit(period_seconds)))
        .withColumn("_echo", explode(lit([0, 1])))
        .withColumn("_period", source_period + col("_echo"))
        .filter(floor(col("_period") / periods_per_slice) == col(SLICE))
    )


def resample(
    df: DataFrame, timeline: Timeline, value_col: str, step: int, max_gap: int
) -> DataFrame:
    """Resample every `step` seconds, returning the key, `grid_time`, `value_col` and `observed`.

    Grid points between two rows at most `max_gap` seconds apart are linearly interpolated. Longer
    gaps are not filled, and nothing is extrapolated.
    """
    neighbours_df = with_neighbours(df, timeline, timeline.time, value_col)
    intervals_df = neighbours_df.withColumns(
        {
            "_start": epoch_seconds(col(timeline.time)),
            "_end": epoch_seconds(col(f"next_{timeline.time}")),
        }
    )
    start, end = col("_start"), col("_end")
    first_index = ceil(start / step)
    last_index = floor(when(end - start <= max_gap, end - 1).otherwise(start) / step)
    grid_df = intervals_df.withColumn(
        "_tick",
        explode(when(first_index <= last_index, sequence(first_index, last_index))),
    )

    grid_seconds = col("_tick") * step
    start_value = col(value_col)
    end_value = col(f"next_{value_col}")
    interpolated = start_value + (end_value - start_value) * (grid_seconds - start) / (
        end - start
    )
    return grid_df.select(
        timeline.key,
        from_epoch_seconds(grid_seconds).alias("grid_time"),
        when(grid_seconds == start, start_value)
        .otherwise(interpolated)
        .alias(value_col),
        (grid_seconds == start).alias("observed"),
    )


def smooth_exponentially(
    df: DataFrame, timeline: Timeline, value_col: str, alpha: float
) -> DataFrame:
    """Add `smoothed`, the exponential moving average `alpha * value + (1 - alpha) * previous average`.

    Each key is initialized with its first value. The recurrence is linear, so each slice is smoothed
    from zero and then corrected by adding its true starting level, exponentially decayed.
    """
    if not 0 < alpha < 1:
        raise ValueError("weight must lie strictly between 0 and 1")
    decay = 1 - alpha
    slice_keys = [SLICE, timeline.key]
    sliced_df = timeline.sliced(df)
    numbered_df = sliced_df.withColumn(
        "_place", row_number().over(timeline.within_slice())
    )
    partial_df = _with_decayed_sum(
        numbered_df, slice_keys, "_place", alpha * col(value_col), decay
    )
    levels_df = _starting_levels(sliced_df, timeline, value_col, alpha)
    smoothed = col("_sum") + F.pow(decay, "_place") * col("_level")
    return partial_df.join(levels_df, slice_keys).select(
        *df.columns, smoothed.alias("smoothed")
    )


def _starting_levels(
    sliced_df: DataFrame, timeline: Timeline, value_col: str, alpha: float
) -> DataFrame:
    """Return the smoothed value immediately before each slice, as `_level`."""
    decay = 1 - alpha
    slice_keys = [SLICE, timeline.key]
    key_window = timeline.across_slices()
    desc_window = Window.partitionBy(*slice_keys).orderBy(desc(timeline.time))
    ranked_df = sliced_df.withColumn("_age", row_number().over(desc_window) - 1)
    summary_df = ranked_df.groupBy(*slice_keys).agg(
        F.count("*").alias("_rows"),
        F.sum(alpha * col(value_col) * F.pow(decay, "_age")).alias("_gain"),
        max_by(value_col, "_age").alias("_opening"),
    )
    summary_df = repartition_by_keys(
        summary_df, timeline.tasks, timeline.key
    ).withColumns(
        {
            "_seen": F.sum("_rows").over(key_window),
            "_origin": first("_opening").over(key_window),
        }
    )
    summed_df = _with_decayed_sum(
        summary_df, [timeline.key], "_seen", col("_gain"), decay
    )
    end_level = col("_sum") + F.pow(decay, "_seen") * col("_origin")
    start_level = coalesce(lag(end_level).over(key_window), "_origin")
    return summed_df.select(*slice_keys, start_level.alias("_level"))


def _with_decayed_sum(
    df: DataFrame, keys: Sequence[str], position_col: str, value: Column, decay: float
) -> DataFrame:
    """Add `_sum`, a running sum of `value` with each term weighted by `decay**distance`.

    This equals a running sum of `value / decay**position`, rescaled. To avoid overflow, positions
    restart in fixed-size blocks. Blocks are long enough that terms older than the previous block
    fall below double precision, as they would if the recurrence were computed row by row.
    """
    block_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    scale = F.pow(decay, col(position_col) % block_size)
    scaled_df = df.withColumns(
        {"_era": floor(col(position_col) / block_size), "_scaled": value / scale}
    )
    block_window = Window.partitionBy(*keys, "_era").orderBy(position_col)
    previous_block_window = (
        Window.partitionBy(*keys).orderBy("_era").rangeBetween(-1, -1)
    )
    carryover = decay**block_size * coalesce(
        F.sum("_scaled").over(previous_block_window), lit(0.0)
    )
    return scaled_df.withColumn(
        "_sum", scale * (F.sum("_scaled").over(block_window) + carryover)
    )
