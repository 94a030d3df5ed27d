"""Exact arithmetic and strict parsing of numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    regexp_extract,
    repeat,
    rint,
    rtrim,
    signum,
    substring_index,
    when,
)

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+(?:\.0+)?\z"
_SCIENTIFIC_PATTERN = r"\A(-?)(\d+)\.?(\d*)(?:[eE]([+-]?\d+))?\z"
_LONG_DIGITS = 19
_MAX_EXACT_INTEGER = 2.0**53
_VELTKAMP_SPLITTER = 2.0**27 + 1


def parse_integer(text: Column, as_type: str = "int") -> Column:
    """Parse `text` as an integer, such as `5000`, `+5000` or `5000.0`.

    Returns null for fractions, whitespace, digit separators, exponents and overflow of `as_type`.
    """
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(as_type)
    )


def parse_scientific_integer(text: Column) -> Column:
    """Parse `text` such as `5e3` or `50.00e+2`; null unless it is exactly a 64-bit integer."""
    sign, int_part, frac_part, exp_part = (
        regexp_extract(text, _SCIENTIFIC_PATTERN, n) for n in (1, 2, 3, 4)
    )
    digits = rtrim(concat(int_part, frac_part), lit("0"))
    exponent = when(exp_part == "", 0).otherwise(exp_part.try_cast("int")).cast("long")
    n_zeros = exponent + length(int_part) - length(digits)
    parsed = concat(sign, digits, repeat(lit("0"), n_zeros.cast("int"))).try_cast(
        "long"
    )
    return when((int_part != "") & (digits == ""), 0).when(
        n_zeros.between(0, _LONG_DIGITS), parsed
    )


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a double, allowing an exponent; null for non-numeric text, including `NaN`."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def floor_divide(number: Column, divisor: int) -> Column:
    """Floor-divide `number` by a positive `divisor`. Exact over the full 64-bit range."""
    return call_function("div", number, lit(divisor)) - (number % divisor < 0).cast(
        "long"
    )


def is_finite(number: Column) -> Column:
    """Return whether `number` is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def round_half_even(number: Column, decimals: int = 2) -> Column:
    """Round the exact binary value of `number`, as Python's `round` does.

    Spark's `bround` rounds the shortest decimal representation instead, so 2.675, which is stored
    slightly lower, rounds up to 2.68. Here the number is scaled and rounded to an integer. Scaling
    can only affect the result when the scaled value is an exact tie; in that case the exact
    scaling error (Dekker, 1971) determines which side of the tie the true product lies on.
    """
    if not 0 <= decimals <= 7:
        raise ValueError(
            "decimals must be from 0 to 7 for the scaling error to be exact"
        )
    scale = 10.0**decimals
    scaled = number * scale
    split_product = number * _VELTKAMP_SPLITTER
    high_bits = split_product - (split_product - number)
    error = (high_bits * scale - scaled) + (number - high_bits) * scale
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    rounded = rint(when(is_tie, scaled + signum(error) / 2).otherwise(scaled))
    return when(F.abs(scaled) < _MAX_EXACT_INTEGER, rounded / scale).otherwise(number)
