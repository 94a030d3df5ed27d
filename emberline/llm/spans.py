"""Finding, listing and masking spans of text with SQL functions alone.

A span is a struct of `start`, `end`, `kind` and `inferred`. Offsets count code points and the end
is exclusive. `inferred` tells a span that rests on its surroundings from one that fits a rule.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    decode,
    encode,
    format_string,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from emberline.llm.text import let, find_all_matches, alias_columns, prefix_scan
from emberline.operators.lookup import lookup_sparse
from emberline.sources.scratch import materialize

SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, inferred: boolean>>"


@dataclass(frozen=True)
class Detector:
    """The leftmost matches of `pattern` that do not overlap, less those that fail `is_valid`."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)

    def spans(self, text: Column) -> Column:
        """The spans of this kind in a text."""
        valid = F.filter(
            locate_matches(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        tags = alias_columns(kind=lit(self.kind), inferred=lit(False))
        return transform(
            valid,
            lambda m: struct(*alias_columns(start=m["start"], end=m["end"]), *tags),
        )


def locate_matches(text: Column, pattern: str) -> Column:
    """Each match's `start`, `end` and `value`, with the unmatched text `before` and `after` it."""

    def place(values: Column, gaps: Column) -> Column:
        def describe(end: Column, i: Column) -> Column:
            bounds = alias_columns(start=end - length(values[i]), end=end)
            return struct(
                *bounds,
                *alias_columns(value=values[i], before=gaps[i], after=gaps[i + 1])
            )

        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(steps, add), describe)

    def place_any(values: Column) -> Column:
        placed = let(split(text, pattern), lambda gaps: place(values, gaps))
        return when(size(values) > 0, placed).otherwise(array())

    return let(find_all_matches(text, pattern), place_any)


def detect_spans(text: Column, detectors: Sequence[Detector], telltale: str) -> Column:
    """The spans of all detectors. Every match holds `telltale`, so other texts are read once."""
    found = concat(*(detector.spans(text) for detector in detectors))
    return when(text.rlike(telltale), found).otherwise(array()).cast(SPANS_SCHEMA)


def add_inferred_spans(
    rows: DataFrame, inferred: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Extend the `spans` of each row by the rows of `inferred` that have its `key`.

    The spans come in order of start, then of their kind's place in `kinds`.
    """
    span = struct("start", "end", "kind", lit(True).alias("inferred"))
    by_text = inferred.groupBy("key").agg(to_json(collect_set(span)).alias("added"))
    joined = lookup_sparse(rows, materialize(by_text), ["key"], "left")
    spans = concat("spans", coalesce(from_json("added", SPANS_SCHEMA), array()))

    def with_order(span: Column) -> Column:
        rank = array_position(lit(list(kinds)), span["kind"])
        return struct(*alias_columns(start=span["start"], rank=rank, span=span))

    ordered = sort_array(transform(spans, with_order))["span"]
    return joined.withColumn("spans", ordered).drop("added")


def format_spans(spans: Column) -> Column:
    """The spans as `kind:start:end`, joined by commas."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with `[KIND]` for each span. Spans that overlap get the first one's mask.

    There must be a span. Parts are cut from UTF-32, where finding an offset takes no search.
    """

    def rebuild(given: Column) -> Column:
        ordered = given["spans"]
        reach = given["reach"]
        wide = given["wide"]

        def part(span: Column, i: Column) -> Column:
            is_first = coalesce(span["start"] >= get(reach, i - 1), lit(True))
            mask = when(is_first, format_string("[%S]", span["kind"])).otherwise("")
            stop = coalesce(4 * get(ordered, i + 1)["start"], length(wide))
            gap = substring(wide, 4 * reach[i] + 1, stop - 4 * reach[i])
            # The leading mark keeps the decoder from taking a character of the gap for one.
            return concat(mask, decode(concat(lit(b"\0\0\xfe\xff"), gap), "UTF-32"))

        opening = left(text, ordered[0]["start"])
        return concat(opening, array_join(transform(ordered, part), ""))

    def prepare(ordered: Column) -> Column:
        reach = prefix_scan(ordered["end"], greatest)
        return struct(
            *alias_columns(spans=ordered, reach=reach, wide=encode(text, "UTF-32"))
        )

    return let(let(spans, prepare), rebuild)
