"""Strict parsing of CSV file contents with one record per line."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

_LINE_END = r"\r?\n"
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def has_header(body: Column, column_names: Sequence[str]) -> Column:
    """Check whether the first line of `body` lists exactly the given column names."""
    return get(split(body, _LINE_END, 2), 0) == ",".join(column_names)


def extract_data_lines(body: Column) -> Column:
    """Return the non-empty lines of `body`, excluding the header line."""
    return F.filter(
        split(body, _LINE_END), lambda line, index: (index > 0) & (line != "")
    )


def split_fields(line: Column, count: int) -> Column:
    """Split `line` into unquoted fields, converting empty fields to null.

    Return null unless the line has exactly `count` valid fields. A field is valid if it is
    fully quoted with inner quotes doubled, or does not start with a quote. `from_csv` is
    avoided because it silently repairs malformed lines.
    """
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{count - 1}}}\z")
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    # Fast path: most lines have no quotes, so split on commas and skip both regexes.
    has_quote = line.contains('"')
    tokens = split(line, ",")
    fields = when(has_quote, when(is_well_formed, regex_fields)).when(
        size(tokens) == count, tokens
    )
    return transform(fields, _unquote)


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
