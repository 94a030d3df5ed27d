"""Time-ordered window operations that avoid sorting all of a key's rows in a single task.

A window partitioned by key alone sends all rows of a hot key to one task, so each key's history is
split into time slices. Rows are sorted only within their slice, and results that cross a boundary
are computed from one summary row per slice. The time range bounds the number of summaries per key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from emberline.functions.times import SECONDS_PER_DAY, epoch_period
from emberline.operators.partitioning import repartition_by_keys

SLICE = "time_slice"

# (column prefix, offset function, aggregate that selects another slice's nearest boundary value)
_DIRECTIONS = [("previous", "lag", max_by), ("next", "lead", min_by)]


@dataclass(frozen=True)
class Timeline:
    """Describes a time series whose `key` and `time` columns are non-null and together unique.

    If `merge` is an aggregate such as `F.max`, rows may share a key and time, and are merged by
    applying it to every other column. `tasks` sets the number of shuffle partitions.
    """

    key: str
    time: str
    slice_seconds: int = SECONDS_PER_DAY
    merge: Callable[[str], Column] | None = None
    tasks: int | None = None

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the time slice id and repartition by key and slice."""
        # A non-nullable column keeps joins from pushing a null filter down to only one side,
        # which would stop Spark from reusing this shuffle for both the rows and their summaries.
        slice_id = coalesce(epoch_period(col(self.time), self.slice_seconds), lit(0))
        return self.gathered(df.withColumn(SLICE, slice_id))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by key and existing slice id, then merge duplicates if `merge` is set.

        Merging before the shuffle would buffer a whole input split to eliminate only a few rows.
        """
        partitioned_df = repartition_by_keys(df, self.tasks, SLICE, self.key)
        group_cols = [SLICE, self.key, self.time]
        if self.merge is None:
            return partitioned_df
        agg_exprs = [
            self.merge(name).alias(name)
            for name in df.columns
            if name not in group_cols
        ]
        return (
            partitioned_df.groupBy(*group_cols).agg(*agg_exprs)
            if agg_exprs
            else partitioned_df.distinct()
        )

    def within_slice(self) -> WindowSpec:
        """Return a window partitioned by slice and key, ordered by time."""
        # The slice goes first: Spark sorts on the first column's leading bytes, which ids often share.
        return Window.partitionBy(SLICE, self.key).orderBy(self.time)

    def across_slices(self) -> WindowSpec:
        """Return a window over each key's slice summaries, in time order."""
        return Window.partitionBy(self.key).orderBy(SLICE)


def with_neighbours(df: DataFrame, timeline: Timeline, *columns: str) -> DataFrame:
    """Add `previous_<name>` and `next_<name>`, each column's nearest non-null values for the key.

    Spark prunes any unused output columns from the plan.
    """
    slice_keys = [SLICE, timeline.key]
    sliced_df = timeline.sliced(df)
    boundary_exprs = []
    cross_slice_exprs = {}
    in_slice_exprs = {}
    neighbour_exprs = {}
    for name, (direction, offset_fn, boundary_agg) in product(columns, _DIRECTIONS):
        output_col = f"{direction}_{name}"
        observed_at = when(col(name).isNotNull(), col(timeline.time))
        boundary_exprs.append(
            boundary_agg(name, observed_at).alias(f"_edge_{output_col}")
        )
        boundary_value = expr(f"{offset_fn}(`_edge_{output_col}`) IGNORE NULLS")
        cross_slice_exprs[f"_carried_{output_col}"] = boundary_value.over(
            timeline.across_slices()
        )
        in_slice_exprs[output_col] = expr(f"{offset_fn}(`{name}`) IGNORE NULLS").over(
            timeline.within_slice()
        )
        neighbour_exprs[output_col] = coalesce(output_col, f"_carried_{output_col}")
    summary_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*boundary_exprs)
        .withColumns(cross_slice_exprs)
    )
    joined_df = sliced_df.withColumns(in_slice_exprs).join(summary_df, slice_keys)
    return joined_df.withColumns(neighbour_exprs).select(*df.columns, *neighbour_exprs)


def with_position(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `position`, the 1-based row number within each key, ordered by time."""
    sliced_df = timeline.sliced(df)
    counts_df = sliced_df.groupBy(timeline.key, SLICE).agg(count("*").alias("_rows"))
    slice_offset = F.sum("_rows").over(timeline.across_slices()) - col("_rows")
    offsets_df = counts_df.select(timeline.key, SLICE, slice_offset.alias("_earlier"))
    numbered_df = sliced_df.withColumn(
        "_place", row_number().over(timeline.within_slice())
    )
    return numbered_df.join(offsets_df, [SLICE, timeline.key]).select(
        *df.columns, (col("_earlier") + col("_place")).alias("position")
    )
