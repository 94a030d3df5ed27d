"""Quality filters with a statistical bound on false rejections. No Python runs on executors.

Implements Learn then Test (Angelopoulos et al., 2021). Candidate thresholds are fixed before any
labels are seen: each rule set has a grid of severity levels, from lenient to strict. Labelled
documents serve only as a holdout set, on which an exact binomial test certifies that a threshold
has a low false rejection rate in a stratum. Tests within a grid are nested and need no
multiple-testing correction; a Bonferroni correction covers the strata and rule sets. The guarantee
therefore holds whichever certified threshold is selected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bool_or,
    col,
    count_if,
    desc,
    exp,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    max_by,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from emberline.llm.text import (
    content_hash,
    let,
    find_all_matches,
    alias_columns,
    phrase,
    sanitize_text,
    sliding_windows,
)
from emberline.operators.lookup import lookup
from emberline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Each rule is (numerator, denominator, baseline ratio that typically indicates low quality).
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.05),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "non_letters": ("n_non_letters", "word_chars", 0.4),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5),
    "long_words": ("word_chars", "n_words", 15.0),
}
# The full rule set, plus leave-one-out subsets for strata where one rule is unsuitable.
RULE_SETS = (
    tuple(RULES),
    *(tuple(rule for rule in RULES if rule != excluded) for excluded in RULES),
)
# Severity levels scale all baselines together, in steps of 1/20, up to 5x.
LEVELS_PER_UNIT = 20
MAX_SEVERITY_LEVEL = 100

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    significance_level: float = 0.05,
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and the applied `cutoff` per row.

    A text fails the base rules if it is too short (including null or empty) or too repetitive.
    Other texts are kept unless their severity is at or above their stratum's threshold. Null is
    treated as its own stratum. Duplicate rows are preserved, and empty input yields no rows.
    """
    signals = materialize(compute_quality_signals(docs, stratum_col))
    thresholds = materialize(
        calibrate_thresholds(signals, labels, max_false_rejection, significance_level)
    )
    joined = lookup(signals, thresholds, ["stratum"], "left")
    reaches_threshold = (col("rungs")[col("rule_set")] >= col("rung")).eqNullSafe(True)
    passes_filters = ~col("base_failed") & ~reaches_threshold
    result_columns = alias_columns(
        kept=passes_filters, cutoff=(col("rung") / LEVELS_PER_UNIT)
    )
    return joined.select("doc_id", *COUNT_COLUMNS, "base_failed", *result_columns)


def compute_quality_signals(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Compute each full text's counts, `base_failed` and severity level per rule set (`rungs`)."""
    stratum_key = to_json(array(stratum_col)).alias("stratum")
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select("doc_id", stratum_key, sanitize_text().alias("text"))
    tokenized = tokenized.withColumns(
        {"words": find_all_matches(text, WORD_PATTERN), "lines": lines}
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _words_in_repeated_windows(col("words")),
    }
    counts = {name: count.cast("long") for name, count in counts.items()}
    signals = tokenized.select(
        "doc_id", "stratum", *alias_columns(key=content_hash(text), **counts)
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return signals.withColumns(
        {"base_failed": base_failed, "rungs": array(*map(_severity_level, RULE_SETS))}
    )


def calibrate_thresholds(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float,
    significance_level: float,
) -> DataFrame:
    """Select a `rule_set` and rejection threshold (`rung`) per `stratum`, with holdout metrics.

    With probability 1 - `significance_level`, no stratum's threshold rejects more than
    `max_false_rejection` of the good texts that pass the base rules. The certified threshold that
    maximises bad rejections minus good rejections is selected; ties prefer more rules, then the
    more lenient threshold. Strata with too few labels or no net gain get no threshold. Texts are
    deduplicated, null labels are ignored, and a text is good if any of its labels has `quality` 1.
    """
    is_good = bool_or(col("quality") == 1).alias("good")
    doc_labels = materialize(labels.groupBy("doc_id").agg(is_good).dropna())
    labelled = lookup(signals.filter(~col("base_failed")), doc_labels, ["doc_id"])
    deduplicated = labelled.groupBy("stratum", "key", "rungs").agg(
        bool_or("good").alias("good")
    )
    severity_levels = deduplicated.select(
        "stratum", "good", posexplode("rungs").alias("rule_set", "rung")
    )
    count_aggs = alias_columns(good=count_if("good"), bad=count_if(~col("good")))
    histogram = materialize(
        severity_levels.groupBy("stratum", "rule_set", "rung").agg(*count_aggs)
    )
    n_grids = max(histogram.select("stratum", "rule_set").distinct().count(), 1)

    grid_window = Window.partitionBy("stratum", "rule_set")
    cumulative_window = grid_window.orderBy(desc("rung"))
    totals = alias_columns(
        n_good=F.sum("good").over(grid_window),
        good_rejected=F.sum("good").over(cumulative_window),
        bad_rejected=F.sum("bad").over(cumulative_window),
    )
    candidates = histogram.select("stratum", "rule_set", "rung", *totals)
    false_rejections = col("good_rejected")
    gain = col("bad_rejected") - col("good_rejected")
    eligible = candidates.filter(
        (gain > 0) & (false_rejections < max_false_rejection * col("n_good"))
    )
    p_value = binomial_cdf(false_rejections, col("n_good"), max_false_rejection)
    certified = eligible.withColumn("p_value", p_value).filter(
        p_value <= significance_level / n_grids
    )
    threshold_struct = struct(*certified.drop("stratum").columns)
    best_threshold = max_by(threshold_struct, struct(gain, -col("rule_set"), "rung"))
    return (
        certified.groupBy("stratum")
        .agg(best_threshold.alias("best"))
        .select("stratum", "best.*")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial probability P(X <= `successes`), summing terms in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_cdf = greatest(log_pmf, acc["total"]) + log1p(
            exp(-F.abs(log_pmf - acc["total"]))
        )
        return struct(*alias_columns(term=log_pmf, total=log_cdf))

    log_pmf_zero = trials * log1p(lit(-probability))
    k_values = when(successes > 0, sequence(lit(1), successes)).otherwise(array())
    return exp(
        aggregate(
            k_values,
            struct(*alias_columns(term=log_pmf_zero, total=log_pmf_zero)),
            add_term,
        )["total"]
    )


def _severity_level(rules: tuple[str, ...]) -> Column:
    ratios = (
        try_divide(numerator, denominator) / baseline
        for numerator, denominator, baseline in map(RULES.get, rules)
    )
    max_ratio = greatest(lit(0.0), *ratios)
    return least(floor(max_ratio * LEVELS_PER_UNIT), lit(MAX_SEVERITY_LEVEL)).cast(
        "byte"
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of `WINDOW_WORDS` words.

    Sorting makes duplicates adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = (get(sorted_entries, i + offset)["text"] for offset in (-1, 1))
            return entry["text"].isin(*neighbours)

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), window_size)
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    def count_repeated_words(ngrams: Column) -> Column:
        entries = transform(
            ngrams, lambda ngram, i: struct(*alias_columns(text=ngram, start=i))
        )
        n_covered = let(
            let(sort_array(entries), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)

    # Partial windows at the end of a text differ in length, so they are never duplicates.
    window_size = lit(WINDOW_WORDS)
    return let(
        transform(
            sliding_windows(words, WINDOW_WORDS), lambda w: phrase(w, WINDOW_WORDS)
        ),
        count_repeated_words,
    )
