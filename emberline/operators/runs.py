"""Gaps and islands: group each key's consecutive rows into runs (episodes, plateaus or bursts)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from emberline.functions.times import add_seconds
from emberline.operators.partitioning import repartition_by_keys
from emberline.operators.timeline import SLICE, Timeline


@dataclass(frozen=True)
class RunDetector:
    """Detects runs of consecutive rows with equal `same` columns, at most `max_gap` seconds apart.

    Each run yields one row with its key, its `same` columns, the maximum of each column in `peaks`,
    the sum of each column in `sums`, and `started_at`, `ended_at`, `n_rows` and `next_at` (the
    timestamp of the first row after the run).
    """

    timeline: Timeline
    same: Sequence[str] = ()
    peaks: Sequence[str] = ()
    max_gap: int | None = None
    sums: Sequence[str] = ()

    def find(self, df: DataFrame, keep: Column | None = None) -> DataFrame:
        """Return the maximal runs in `df`, optionally filtered by the predicate `keep`."""
        return self._stitch(self._pieces(df), lit(True) if keep is None else keep)

    def _pieces(self, df: DataFrame) -> DataFrame:
        """Compute partial runs within each time slice. `next_at` is null for a slice's last run."""
        key = self.timeline.key
        time_col = self.timeline.time
        window = self.timeline.within_slice()
        flagged_df = self.timeline.sliced(df).withColumns(
            {
                "_starts": ~self._continues(window, time_col, time_col),
                "_next": lead(time_col).over(window),
            }
        )
        numbered_df = flagged_df.withColumn("_run", count_if("_starts").over(window))
        partial_runs_df = numbered_df.groupBy(key, SLICE, "_run", *self.same).agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            count("*").alias("n_rows"),
            max_by("_next", time_col).alias("next_at"),
            *self._figures(),
        )
        return partial_runs_df.withColumn("opens_slice", col("_run") == 1).drop("_run")

    def _stitch(self, partial_runs_df: DataFrame, keep: Column) -> DataFrame:
        """Merge partial runs that continue across slice boundaries.

        Only a slice's first and last runs can cross a boundary, so only they share a per-key window.
        The others are complete: they stay partitioned by slice, or are dropped early by `keep`.
        """
        key = self.timeline.key
        is_boundary = col("opens_slice") | col("next_at").isNull()
        candidates_df = partial_runs_df.filter(is_boundary | keep).withColumn(
            "_lane", when(~is_boundary, col(SLICE))
        )
        window = Window.partitionBy(key, "_lane").orderBy("started_at")
        continues_run = col("opens_slice") & self._continues(
            window, "ended_at", "started_at"
        )
        flagged_df = repartition_by_keys(
            candidates_df, self.timeline.tasks, key, "_lane"
        ).withColumns(
            {
                "_starts": ~continues_run,
                "_next": coalesce("next_at", lead("started_at").over(window)),
            }
        )
        numbered_df = flagged_df.withColumn("_run", count_if("_starts").over(window))
        runs_df = numbered_df.groupBy(key, "_lane", "_run", *self.same).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_rows").alias("n_rows"),
            max_by("_next", "ended_at").alias("next_at"),
            *self._figures(),
        )
        return runs_df.drop("_lane", "_run").filter(keep)

    def _figures(self) -> list[Column]:
        max_exprs = [F.max(name).alias(name) for name in self.peaks]
        return max_exprs + [F.sum(name).alias(name) for name in self.sums]

    def _continues(self, window: WindowSpec, end_col: str, start_col: str) -> Column:
        """Return whether a row belongs to the same run as the previous row. Never null."""
        previous_end = lag(end_col).over(window)
        conditions = [
            col(name).eqNullSafe(lag(name).over(window)) for name in self.same
        ]
        if self.max_gap is not None:
            conditions.append(col(start_col) <= add_seconds(previous_end, self.max_gap))
        return reduce(and_, conditions, previous_end.isNotNull())
