"""Secret scanning with multipart credential linking.

Strong matches are always reported. Weak matches (usernames, random-looking strings, addresses) are
inconclusive alone, so they are reported only as part of a credential: a secret paired with an
identifier or an endpoint anywhere in the same paragraph or configuration section.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    greatest,
    inline,
    length,
    regexp_extract,
    sequence,
    struct,
    when,
)

from emberline.llm.spans import Detector, add_inferred_spans, detect_spans
from emberline.llm.text import content_hash, alias_columns, sanitize_text
from emberline.sources.scratch import materialize

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_VALUE = r"""[^\s"'<>,;]"""
_TOKEN = "[A-Za-z0-9+/_-]"
_URL_FIELD = r"[^\s:/@]"
_URL_LOGIN = f"{_URL_FIELD}{{1,64}}:{_URL_FIELD}{{1,128}}@"


def _has_long_value(assignment: Column) -> Column:
    return length(regexp_extract(assignment, _ASSIGNMENT, 2)) >= 6


STRONG_DETECTORS = (
    Detector("assign", _ASSIGNMENT, _has_long_value),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector(
        "identifier",
        r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16}\b"
        rf"|(?<=://){_URL_FIELD}{{1,64}}+(?=:{_URL_FIELD}++@)"
        r"|(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:client|key|account|app|user)[_-]?id)"
        rf"{_ASSIGNMENT_OPERATOR}{_VALUE}{{2,}}",
    ),
    Detector(
        "secret",
        rf"(?<=:)(?<=://{_URL_FIELD}{{1,64}}:){_URL_FIELD}++(?=@)"
        r"|(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin|secret|[_-]key)"
        rf"{_ASSIGNMENT_OPERATOR}{_VALUE}{{4,}}"
        rf"|(?<!{_TOKEN}|\.)(?={_TOKEN}{{20}})"
        rf"(?={_TOKEN}*?[0-9])(?={_TOKEN}*?[a-z])(?={_TOKEN}*?[A-Z]){_TOKEN}++={{0,2}}",
    ),
    Detector(
        "endpoint",
        rf"(?<![a-z0-9+])[a-z][a-z0-9+]*+://(?!{_URL_LOGIN}){_VALUE}++"
        rf"|(?<=@)(?<=://{_URL_LOGIN}){_VALUE}++"
        rf"|(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}"
        rf"(?={_VALUE}{{0,64}}?[.:]\w){_VALUE}++",
    ),
)
STRONG_KINDS = tuple(detector.kind for detector in STRONG_DETECTORS)
WEAK_KINDS = tuple(detector.kind for detector in WEAK_DETECTORS)

_SECRET_KINDS = ("assign", "hex", "secret")
_SCOPE_BREAK = Detector("break", r"\n(?:[ \t\r]*+\n|\[[^\]\n]*+\](?=[ \t\r]*+\n))")
_PREFILTER_PATTERN = rf"[:=]|{_TOKEN}{{20}}"
_BIN_CHARS = 256


def find_secrets(docs: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Scan the full text of each row, including duplicates, and return `doc_id` and secret `spans`.

    Credential parts are linked across their whole scope unless `max_gap` limits the number of
    characters between them. Only offsets are shuffled, once per distinct text. Null and empty
    texts have no spans, null IDs are preserved, and empty input produces empty output. Spans with
    the same start follow the order of `STRONG_DETECTORS`, then `WEAK_DETECTORS`.
    """
    text = sanitize_text()
    parts = detect_spans(
        text, (*STRONG_DETECTORS, *WEAK_DETECTORS, _SCOPE_BREAK), _PREFILTER_PATTERN
    )
    scanned = materialize(
        docs.select("doc_id", *alias_columns(key=content_hash(text), parts=parts))
    )
    has_candidate = exists("parts", lambda part: part["kind"].isin(*WEAK_KINDS))
    linked_parts = link_credential_parts(
        scanned.filter(has_candidate).select("key", inline("parts")), max_gap
    )
    strong_spans = F.filter("parts", lambda part: part["kind"].isin(*STRONG_KINDS))
    doc_spans = scanned.select("doc_id", "key", strong_spans.alias("spans"))
    return add_inferred_spans(
        doc_spans, linked_parts, STRONG_KINDS + WEAK_KINDS
    ).select("doc_id", "spans")


def link_credential_parts(parts: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Return weak `parts` that have a counterpart in scope and are not covered by a strong match.

    Each candidate is compared with the minimum end and maximum start of the counterparts in its
    scope. Covering parts and parts within `max_gap` are found with an interval join on binned
    character offsets. Bins stay small no matter how many parts a text has, and each candidate is
    joined only to nearby bins.
    """
    offset_window = Window.partitionBy("key").orderBy("start")
    is_break = col("kind") == _SCOPE_BREAK.kind
    scoped = parts.distinct().withColumn(
        "scope", count_if(is_break).over(offset_window)
    )
    scoped = scoped.filter(~is_break)
    start = col("start")
    end = col("end")
    is_secret = col("kind").isin(*_SECRET_KINDS)
    bin_width = max_gap or _BIN_CHARS

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins = sequence(
            floor((start - margin) / bin_width), floor((end + margin) / bin_width)
        )
        return df.withColumn("bin", explode(bins))

    def exists_in_scope(is_counterpart: Column) -> Column:
        scope_window = Window.partitionBy("key", "scope")
        min_end = F.min(when(is_counterpart, end))
        max_start = F.max(when(is_counterpart, start))
        return (min_end.over(scope_window) <= start) | (
            max_start.over(scope_window) >= end
        )

    def is_nearby_counterpart(other: Column) -> Column:
        gap = greatest(other["start"] - end, start - other["end"])
        return (other["kind"].isin(*_SECRET_KINDS) != is_secret) & gap.between(
            0, max_gap
        )

    def is_covering_match(other: Column) -> Column:
        return (
            other["kind"].isin(*STRONG_KINDS)
            & (other["start"] < end)
            & (other["end"] >= end)
        )

    has_counterpart = when(is_secret, exists_in_scope(~is_secret)).otherwise(
        exists_in_scope(is_secret)
    )
    linked_parts = scoped.withColumn("has_partner", has_counterpart).filter(
        "has_partner"
    )
    join_keys = ["key", "scope", "bin"]
    neighbours = collect_list(struct("start", "end", "kind")).alias("neighbours")
    bins = explode_bins(scoped, 0).groupBy(*join_keys).agg(neighbours)
    joined = explode_bins(
        linked_parts.filter(col("kind").isin(*WEAK_KINDS)), max_gap or 0
    ).join(bins, join_keys)
    is_new = ~bool_or(exists("neighbours", is_covering_match))
    if max_gap is not None:
        is_new &= bool_or(exists("neighbours", is_nearby_counterpart))
    flagged = joined.groupBy("key", "start", "end", "kind").agg(is_new.alias("is_new"))
    return flagged.filter("is_new").drop("is_new")
