"""As-of joins: match each row to the nearest event in time with the same key.

An inequality join would pair every row of a hot key with every event for that key. Instead, rows
and events are merged into one timeline, so the work is linear in the input size.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from emberline.functions.times import SECONDS_PER_HOUR, add_seconds
from emberline.operators.timeline import Timeline, with_neighbours


@dataclass(frozen=True)
class AsOfJoin:
    """An as-of join defined by a join `key`, two time columns and an event tie-breaker.

    Each row is returned once with all columns of its matching event, or nulls if there is no
    match. Null keys and timestamps never match.
    """

    key: str
    row_time: str
    event_time: str
    tie_breaker: str
    slice_seconds: int = SECONDS_PER_HOUR

    def last_before(self, df: DataFrame, events: DataFrame) -> DataFrame:
        """Join each row to the last event strictly before it."""
        return self._attach(df, events, F.max, col("previous_event"))

    def first_within(self, df: DataFrame, events: DataFrame, seconds: int) -> DataFrame:
        """Join each row to the first event between its timestamp and `seconds` later, inclusive."""
        nearest = coalesce("event", "next_event")
        within_tolerance = nearest[self.event_time] <= add_seconds(
            col(self.row_time), seconds
        )
        return self._attach(df, events, F.min, when(within_tolerance, nearest))

    def _attach(
        self,
        df: DataFrame,
        events: DataFrame,
        agg_func: Callable[[str], Column],
        match_expr: Column,
    ) -> DataFrame:
        join_keys = [self.key, self.row_time]
        value_columns = [
            name for name in events.columns if name not in (self.key, self.tie_breaker)
        ]
        timed_events = events.select(
            self.key,
            col(self.event_time).alias(self.row_time),
            struct(self.tie_breaker, *value_columns).alias("event"),
        )
        time_points = (
            timed_events.unionByName(df.select(*join_keys), allowMissingColumns=True)
            .filter(col(self.key).isNotNull() & col(self.row_time).isNotNull())
            .groupBy(*join_keys)
            .agg(agg_func("event").alias("event"))
        )
        timeline = Timeline(self.key, self.row_time, self.slice_seconds)
        matches = with_neighbours(time_points, timeline, "event")
        joined = df.join(
            matches.select(*join_keys, match_expr.alias("_match")), join_keys, "left"
        )
        return joined.select(*df.columns, "_match.*")
