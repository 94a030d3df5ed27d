"""Column expression helpers for text and arrays derived from text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
)


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def content_hash(text: Column) -> Column:
    """Return a 16-byte hash of `text` to use as a join key when ids may be null or duplicated."""
    return unhex(substring(sha2(text, 256), 1, 32))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, then add `columns`."""
    return df.select(struct("*").alias("row"), *alias_columns(**columns))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Catalyst may inline an aliased column into a lambda, which then recomputes it for every element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost non-overlapping matches of `pattern`."""
    return regexp_extract_all(text, lit(pattern), 0)


def sliding_windows(words: Column, width: int) -> Column:
    """Return a struct of `width` words starting at each word, null-padded past the end."""
    shifted_arrays = (
        F.slice(words, offset + 1, size(words)) for offset in range(width)
    )
    return arrays_zip(*shifted_arrays)


def phrase(window: Column, width: int) -> Column:
    """Join the first `width` words of a window from `sliding_windows` with spaces."""
    return concat_ws(" ", *(window[str(i)] for i in range(width)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. running sum or max) by doubling, in O(n log n)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        return let(
            F.pow(lit(2), exponent).cast("int"),
            lambda stride: transform(
                acc,
                lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)
