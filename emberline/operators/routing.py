"""Conditional routing: split rows into mutually exclusive branches and union the results."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from emberline.functions.logic import is_false_or_null

BranchTransform = Callable[[DataFrame], DataFrame]


def route_rows(
    df: DataFrame, conditions: Mapping[str, Column], otherwise: str
) -> dict[str, DataFrame]:
    """Split `df` into named branches, each with its name in the `branch` column.

    Each row goes to the first branch whose condition is true, or to the `otherwise` branch if
    every condition is false or null.
    """
    if otherwise in conditions:
        raise ValueError(f"the branch {otherwise!r} is named twice")
    branches, remaining_df = {}, df
    for name, condition in conditions.items():
        branches[name] = remaining_df.filter(condition)
        remaining_df = remaining_df.filter(is_false_or_null(condition))
    branches[otherwise] = remaining_df
    return {
        name: branch_df.withColumn("branch", lit(name))
        for name, branch_df in branches.items()
    }


def merge_branches(branches: Iterable[DataFrame]) -> DataFrame:
    """Union all branches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), branches
    )


def route_and_merge(
    df: DataFrame,
    conditions: Mapping[str, Column],
    otherwise: str,
    work: Mapping[str, BranchTransform],
) -> DataFrame:
    """Route `df`, apply each branch's transform from `work` if it has one, and union the results.

    The result is a single query plan: empty branches are allowed, and any branch failure fails it.
    """
    branches = route_rows(df, conditions, otherwise)
    for name, transform in work.items():
        branches[name] = transform(branches[name])
    return merge_branches(branches.values())
