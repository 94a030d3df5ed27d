"""Null-safe predicates."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def is_false_or_null(condition: Column) -> Column:
    """Return true for exactly the rows that a filter on `condition` drops.

    A plain negation would drop the rows where the condition is null. It would also turn `x < 100`
    into `x >= 100` and push that predicate down to Parquet, whose statistics ignore NaN.
    """
    return ~coalesce(condition, lit(False))
