"""Batch-level validation. Checks run eagerly, so they fail before any data is written."""

from typing import Literal

from pyspark.sql import DataFrame

from emberline.errors import EmptyBatchError

OnEmpty = Literal["pass", "error"]


def guard_non_empty(
    df: DataFrame, on_empty: OnEmpty, description: str = "the batch"
) -> DataFrame:
    """Return `df` unchanged, or raise if it is empty and `on_empty` is "error"."""
    if on_empty not in ("pass", "error"):
        raise ValueError(f"on_empty must be 'pass' or 'error', not {on_empty!r}")
    if on_empty == "error" and df.isEmpty():
        raise EmptyBatchError(f"{description} has no rows")
    return df


def raise_if_any(
    invalid_rows: DataFrame, error_type: type[Exception], message: str
) -> None:
    """Raise `error_type` with a few sample rows if `invalid_rows` is not empty."""
    examples = [row.asDict() for row in invalid_rows.take(3)]
    if examples:
        raise error_type(f"{message}, for example {examples}")
