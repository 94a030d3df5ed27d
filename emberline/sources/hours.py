"""Hour-level data skipping for tables with a long history.

Spark pushes TIMESTAMP_NTZ filters down to the Parquet reader, which does not use them to skip data.
Rows are therefore sorted by a hidden epoch-hour column, which lets it skip files and pages.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from emberline.functions.times import SECONDS_PER_HOUR, from_epoch_seconds, epoch_hour

HOUR = "_hour"
MAX_PERIODS = 24


def sort_by_hour(
    df: DataFrame, time_column: str | None, *leading_keys: str
) -> DataFrame:
    """Add `HOUR` and sort partitions by `leading_keys`, then hour. No-op without `time_column`."""
    if time_column is None:
        return df
    return df.withColumn(HOUR, epoch_hour(col(time_column))).sortWithinPartitions(
        *leading_keys, HOUR
    )


@dataclass(frozen=True)
class Hours:
    """A set of epoch hours, sorted in `numbers`. Its size is bounded by the time span covered."""

    numbers: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, start: Column, end: Column | None = None) -> Self:
        """Collect the hours that contain each row's `start`, or overlap its interval to `end`."""
        hours = sequence(epoch_hour(start), epoch_hour(start if end is None else end))
        return cls(
            np.sort(df.select(explode(hours)).distinct().toArrow()[0].to_numpy())
        )

    def days(self, earlier: int = 0) -> list[str]:
        """Return the ISO dates of these hours, plus a lookback of `earlier` days from each."""
        epoch_days = np.unique(self.numbers // 24)[:, None] - np.arange(earlier + 1)
        return np.unique(epoch_days).astype("datetime64[D]").astype(str).tolist()

    def may_overlap(self, start: Column, end: Column) -> Column:
        """Build a predicate matching at least the `start`-`end` intervals overlapping this set."""

        def hour_start(hour: int) -> Column:
            return from_epoch_seconds(lit(hour * SECONDS_PER_HOUR))

        return self._any(
            lambda first, last: (end >= hour_start(first))
            & (start < hour_start(last + 1))
        )

    def may_hold(self, time_column: str) -> Column:
        """Build a predicate matching at least rows whose `time_column` is null or in this set."""
        hour, timestamp = col(HOUR), col(time_column)
        hour_predicate = hour.isNull() | self._any(hour.between)
        return hour_predicate & (
            timestamp.isNull() | self.may_overlap(timestamp, timestamp)
        )

    def _any(self, build_predicate: Callable[[int, int], Column]) -> Column:
        """OR one predicate per hour range, merging the closest ranges to keep the filter small."""
        gaps = np.diff(self.numbers)
        largest_gap_indices = np.sort(
            np.argsort(-gaps, kind="stable")[: MAX_PERIODS - 1]
        )
        ranges = np.split(
            self.numbers, largest_gap_indices[gaps[largest_gap_indices] > 1] + 1
        )
        predicates = (
            build_predicate(int(hours[0]), int(hours[-1]))
            for hours in ranges
            if len(hours)
        )
        return reduce(or_, predicates, lit(False))
