"""Detect PII using rules and bootstrapped contextual extraction. No Python runs on executors.

Rule matches serve as seeds. The words around candidate identifiers form context patterns, and
patterns and identifiers form a bipartite graph over the corpus. Confidence propagates from seeds
through patterns to identifiers that no rule matches, as in Snowball (Agichtein and Gravano, 2000).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from emberline.llm.spans import (
    Detector,
    add_inferred_spans,
    detect_spans,
    locate_matches,
    mask_spans,
)
from emberline.llm.text import (
    content_hash,
    let,
    find_all_matches,
    alias_columns,
    pack_rows,
    phrase,
    sanitize_text,
    sliding_windows,
)
from emberline.operators.lookup import lookup, prefilter_by_keys
from emberline.sources.scratch import materialize


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return forall(split(value, r"\."), lambda octet: octet.rlike(f"^{octet_pattern}$"))


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def passes_luhn(digits: Column) -> Column:
        terms = transform(find_all_matches(reverse(digits), "."), compute_luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Lookbehinds and possessive quantifiers keep matching linear on very long runs. They do not
# change what is matched.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
PII_DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
PII_KINDS = tuple(detector.kind for detector in PII_DETECTORS)

_PREFILTER_PATTERN = "[0-9@]"
_IDENTIFIER_CHAR = r"[\p{L}0-9@_]"
_GROUPED_NUMBER = (
    rf"[+(]{{0,2}}[0-9]++(?:[ ().-]{{1,2}}[0-9]++(?!{_IDENTIFIER_CHAR}))++"
)
_MIXED_TOKEN = rf"(?<!{_IDENTIFIER_CHAR}[.+%-])(?:[\p{{L}}_]++[.+%-]?)*+[0-9@]{_IDENTIFIER_CHAR}*+(?:[.+%:-]{{1,2}}{_IDENTIFIER_CHAR}++)*+"
_IDENTIFIER = rf"(?<!{_IDENTIFIER_CHAR})(?:{_GROUPED_NUMBER}|{_MIXED_TOKEN})"
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_WORD = r"\p{L}+"
_CONTEXT_CHARS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds that control how aggressively identifiers are inferred.

    A pattern is eligible if it occurs with at least `min_support` distinct candidate identifiers
    and at least `min_selectivity` of its occurrences are next to one, which excludes common words.
    Its confidence is known / (known + `unknown_weight` * unknown + 1), with each known identifier
    weighted by its own confidence. At or above `min_confidence`, its remaining candidates are
    labelled as PII. `steps` caps the number of pattern hops from a seed to limit semantic drift.
    """

    min_support: int = 3
    min_selectivity: float = 0.3
    unknown_weight: float = 0.1
    min_confidence: float = 0.7
    steps: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id` and the PII `spans` in the full text of every row, including duplicates.

    Spans of different kinds may overlap. Every occurrence of an inferred identifier is labelled
    with the most common kind for its highest-confidence pattern; ties go to the alphabetically
    last kind. Null and empty texts have no spans, null IDs are preserved, and empty input yields
    no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), config).select(
        "row.doc_id", "spans"
    )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span with a mask such as `[EMAIL]`, preserving all rows and columns.

    Rows without spans, including those with null text, are unchanged. If `docs` has an `n_chars`
    column, it is recomputed for redacted rows.
    """
    redacted = when(
        size("spans") > 0, mask_spans(sanitize_text("row.text"), col("spans"))
    )
    df = _with_spans(docs, config).select("row", redacted.alias("redacted"))
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per occurrence of a candidate identifier.

    The columns are `key` (the text's content hash), `start`, `end`, `value` and `patterns`.
    """
    text = sanitize_text()
    mention = explode(locate_matches(text, _IDENTIFIER)).alias("mention")
    candidates = docs.filter(text.rlike(_PREFILTER_PATTERN)).select(
        content_hash(text).alias("key"), "text"
    )
    candidates = candidates.select("key", mention).select("key", "mention.*")
    words_before = find_all_matches(
        lower(right("before", lit(_CONTEXT_CHARS))), _CONTEXT_WORD
    )
    words_after = find_all_matches(
        lower(left("after", lit(_CONTEXT_CHARS))), _CONTEXT_WORD
    )

    def build_pattern(side: str, words: Column, start: int, n_words: int) -> Column:
        context_phrase = when(
            size(words) >= n_words, array_join(F.slice(words, start, n_words), " ")
        )
        return struct(*alias_columns(side=lit(side), phrase=context_phrase))

    patterns = array(
        build_pattern("before", words_before, -1, 1),
        build_pattern("before", words_before, -2, 2),
        build_pattern("after", words_after, 1, 2),
    )
    mentions = candidates.filter(F.length("value") >= _MIN_IDENTIFIER_LENGTH)
    return mentions.select("key", "start", "end", "value", patterns.alias("patterns"))


def build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the distinct edges from eligible patterns (`side`, `phrase`) to each `value`."""
    edges = mentions.select("value", inline("patterns")).dropna()
    count_aggs = alias_columns(slots=count("*"), support=count_distinct("value"))
    patterns = edges.groupBy("side", "phrase").agg(*count_aggs)
    patterns = materialize(patterns.filter(col("support") >= config.min_support))
    words = docs.select(
        find_all_matches(lower(sanitize_text()), _CONTEXT_WORD).alias("words")
    )
    word_pairs = words.select(explode(sliding_windows(col("words"), 2)).alias("pair"))
    bigram = when(col("pair")["1"].isNotNull(), phrase(col("pair"), 2))
    phrases = word_pairs.select(
        explode(array(col("pair")["0"], bigram)).alias("phrase")
    )
    phrase_counts = (
        prefilter_by_keys(phrases, patterns.select("phrase")).groupBy("phrase").count()
    )
    is_selective = col("slots") >= config.min_selectivity * col("count")
    selective_patterns = (
        patterns.join(phrase_counts, "phrase")
        .filter(is_selective)
        .select("side", "phrase")
    )
    return lookup(edges, materialize(selective_patterns), ["side", "phrase"]).distinct()


def discover_identifiers(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Propagate PII labels from rule-matched seeds through a materialized pattern graph.

    Returns `value`, `kind`, `confidence` and `step` for seeds (step 0) and inferred identifiers.
    """
    kind = get(detect_spans(col("value"), PII_DETECTORS, _PREFILTER_PATTERN), 0)["kind"]
    seed_columns = alias_columns(kind=kind, confidence=lit(1.0), step=lit(0))
    known_identifiers = materialize(
        graph.select("value").distinct().select("value", *seed_columns)
    ).dropna()
    for step in range(1, config.steps + 1):
        edges = lookup(graph, known_identifiers, ["value"], "left")
        evidence = F.sum("confidence")
        n_unknown = count_if(col("kind").isNull())
        confidence = evidence / (evidence + config.unknown_weight * n_unknown + 1)
        votes = (
            struct(*alias_columns(n=count_if(col("kind") == k), kind=lit(k)))
            for k in PII_KINDS
        )
        score_aggs = alias_columns(
            kind=greatest(*votes)["kind"], confidence=confidence, unknown=n_unknown
        )
        scored_patterns = edges.groupBy("side", "phrase").agg(*score_aggs)
        can_propagate = (col("confidence") >= config.min_confidence) & (
            col("unknown") > 0
        )
        trusted_patterns = materialize(scored_patterns.filter(can_propagate))
        if trusted_patterns.isEmpty():
            break
        unlabelled_edges = edges.filter(col("kind").isNull()).select(
            "side", "phrase", "value"
        )
        best_label = F.max(struct("confidence", "kind")).alias("best")
        new_identifiers = (
            lookup(unlabelled_edges, trusted_patterns, ["side", "phrase"])
            .groupBy("value")
            .agg(best_label)
        )
        new_identifiers = new_identifiers.select(
            "value", "best.*", lit(step).alias("step")
        )
        known_identifiers = known_identifiers.unionByName(materialize(new_identifiers))
    return known_identifiers


def _with_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions = materialize(find_mentions(docs))
    identifiers = discover_identifiers(
        materialize(build_pattern_graph(docs, mentions, config)), config
    )
    inferred_mentions = lookup(
        mentions, identifiers.filter(col("step") > 0).select("value", "kind"), ["value"]
    )
    text = sanitize_text()
    df = pack_rows(
        docs,
        key=content_hash(text),
        spans=detect_spans(text, PII_DETECTORS, _PREFILTER_PATTERN),
    )
    return add_inferred_spans(df, inferred_mentions, PII_KINDS)
