"""Sigma clipping: iteratively remove each key's outliers, recomputing the mean on every pass."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, sqrt

from emberline.operators.lookup import lookup
from emberline.sources.scratch import materialize

# Maximum number of distinct values per key to process in a single task.
MAX_VALUES_PER_TASK = 100_000

# Per-key state carried between passes. Values between `_from` and `_to` are retained.
_STATE_COLUMNS = ["n_rows", "n_passes", "_centre", "_from", "_to"]


@dataclass(frozen=True)
class SigmaClipping:
    """Remove values over `deviations` population standard deviations plus `slack` from the mean."""

    key: str
    deviations: float = 3.0
    max_passes: int = 10
    slack: float = 1e-6

    def apply(self, histogram: DataFrame) -> DataFrame:
        """Clip a histogram and return per-key statistics for the retained values.

        `n_kept` counts the rows retained out of `n_rows`, and `mean`, `low` and `high` describe
        them. `n_passes` counts the passes that removed at least one value.
        """
        value_counts = histogram.groupBy(self.key).agg(count("*").alias("_values"))
        large_keys = value_counts.filter(col("_values") > MAX_VALUES_PER_TASK)
        if large_keys.isEmpty():
            inliers = self._clip_together(histogram)
        else:
            flagged = lookup(histogram, materialize(large_keys), [self.key], "left")
            small_groups = flagged.filter(col("_values").isNull()).drop("_values")
            large_groups = materialize(
                flagged.filter(col("_values").isNotNull()).drop("_values")
            )
            inliers = self._clip_together(small_groups).unionByName(
                self._clip_spread_out(large_groups)
            )
        return inliers.groupBy(self.key, "n_rows", "n_passes").agg(
            F.sum("weight").alias("n_kept"),
            (F.sum(col("weight") * col("value")) / F.sum("weight")).alias("mean"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )

    def _clip_together(self, histogram: DataFrame) -> DataFrame:
        """Clip keys that fit in one task, running all passes after a single shuffle."""
        key_window = Window.partitionBy(self.key)
        rows = histogram.withColumns(
            {name: agg.over(key_window) for name, agg in _start().items()}
        )
        aggregates = {
            name: agg.over(key_window) for name, agg in _summary_aggregates().items()
        }
        next_state = self._next_state()
        for _ in range(self.max_passes):
            rows = _filter_within_bounds(
                rows.withColumns(aggregates).withColumns(next_state)
            )
        return rows.select(*histogram.columns, *_STATE_COLUMNS)

    def _clip_spread_out(self, histogram: DataFrame) -> DataFrame:
        """Clip large keys with one aggregation per pass, without repartitioning their values."""
        state = materialize(histogram.groupBy(self.key).agg(*_alias_columns(_start())))
        for pass_number in range(1, self.max_passes + 1):
            rows = _filter_within_bounds(lookup(histogram, state, [self.key]))
            stats = rows.groupBy(self.key, *_STATE_COLUMNS).agg(
                *_alias_columns(_summary_aggregates())
            )
            state = materialize(
                stats.withColumns(self._next_state()).select(self.key, *_STATE_COLUMNS)
            )
            if state.filter(col("n_passes") == pass_number).isEmpty():
                break
        return _filter_within_bounds(lookup(histogram, state, [self.key]))

    def _next_state(self) -> dict[str, Column]:
        shift = col("_offsets") / col("_count")
        variance = greatest(col("_squares") / col("_count") - shift * shift, lit(0.0))
        mean = col("_centre") + shift
        threshold = self.deviations * sqrt(variance) + self.slack
        has_outliers = (col("_low") < mean - threshold) | (
            col("_high") > mean + threshold
        )
        return {
            "n_passes": col("n_passes") + has_outliers.cast("int"),
            "_centre": mean,
            "_from": greatest("_low", mean - threshold),
            "_to": least("_high", mean + threshold),
        }


def _start() -> dict[str, Column]:
    return {
        "n_rows": F.sum("weight"),
        "n_passes": F.min(lit(0)),
        "_centre": F.min("value"),
        "_from": F.min("value"),
        "_to": F.max("value"),
    }


def _summary_aggregates() -> dict[str, Column]:
    # Sum offsets from a nearby centre to keep very small variances numerically stable.
    weight = col("weight")
    offset = col("value") - col("_centre")
    return {
        "_count": F.sum(weight),
        "_offsets": F.sum(weight * offset),
        "_squares": F.sum(weight * offset * offset),
        "_low": F.min("value"),
        "_high": F.max("value"),
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _filter_within_bounds(rows: DataFrame) -> DataFrame:
    return rows.filter(col("value").between(col("_from"), col("_to")))
