"""Benchmark contamination detection using size-partitioned MinHash containment search.

The Jaccard similarity between a benchmark item and a long document is near zero, so fixed-size
signatures would miss the match. Instead, items are partitioned by size, and each partition uses a
bottom-k MinHash with k greater than the number of missing shingles allowed for its largest item.
A document's MinHash contains all of its hashes up to the maximum in any sketch. A document that
contains an item therefore shares a known number of its sketch values, so there are no false
negatives. Candidates are verified against the actual shingles. No Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    least,
    lit,
    log2,
    lower,
    row_number,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

from emberline.llm.text import (
    content_hash,
    find_all_matches,
    alias_columns,
    pack_rows,
    phrase,
    sanitize_text,
    sliding_windows,
)
from emberline.llm.words import UNSPACED_SCRIPT_RANGES
from emberline.operators.lookup import lookup, lookup_sparse, prefilter_by_keys
from emberline.sources.scratch import materialize

_UNSPACED_CHARS = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED_SCRIPT_RANGES
)
_HIGH_CODE_POINTS = rf"\x{{{min(UNSPACED_SCRIPT_RANGES)[0]:X}}}-\x{{10FFFF}}"
# The first alternative is a fast path for the second: it skips the script ranges for most words.
WORD_PATTERN = (
    rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_HIGH_CODE_POINTS}]]++(?![{_HIGH_CODE_POINTS}])"
    rf"|[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED_CHARS}]]++"
    r"|[\p{L}\p{N}\p{M}]\p{M}*+"
)


@dataclass(frozen=True)
class ContainmentRule:
    """A document leaks an item if it has at least `threshold` of the item's distinct word shingles.

    Words are lowercased runs of letters and digits. In scripts written without spaces, each
    character with its combining marks is a word. Items shorter than one shingle must match in
    full. Items with fewer than `min_words` words, such as "yes", are too short to indicate a leak
    and never match. A leaking document shares at least `min_hits` values with the item's sketch,
    provided the sketch has that many.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 3
    min_hits: int = 2

    def slack(self, n_shingles: Column) -> Column:
        """Return how many of an item's `n_shingles` may be missing from a leaking document."""
        return n_shingles - ceil(n_shingles * lit(Decimal(str(self.threshold)))).cast(
            "long"
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return `doc_id`, `item_id`, `n_shared`, `n_shingles` and `containment` for each leak.

    Texts are searched in full, and the threshold is inclusive. Null and empty texts never match,
    null IDs are preserved, and duplicate rows are reported once. The result is empty if either
    input is empty.
    """
    leaks = _find_contamination(docs, items, rule)
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    return leaks.select("doc_id", "item_id", "n_shared", "n_shingles", containment)


def drop_contaminated_documents(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, preserving all columns and clean duplicates."""
    leak_counts = materialize(
        _find_contamination(docs, items, rule).groupBy("key").count()
    )
    joined = lookup_sparse(
        pack_rows(docs, key=content_hash(sanitize_text())), leak_counts, ["key"], "left"
    )
    return joined.filter(col("count").isNull()).select("row.*")


def build_item_shingles(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per `item` and distinct `shingle`, with `item_id`, `width` and `n_shingles`."""
    tokenized = (
        items.select("item_id", _extract_words())
        .filter(size("words") >= rule.min_words)
        .distinct()
    )
    width = least(size("words"), lit(rule.shingle_words))
    full_windows = F.slice(
        sliding_windows(col("words"), rule.shingle_words), 1, size("words") - width + 1
    )
    shingles = array_distinct(
        transform(full_windows, lambda w: phrase(w, rule.shingle_words))
    )
    item_key = content_hash(to_json(struct("item_id", "words")))
    shingle_sets = tokenized.select(
        "item_id", *alias_columns(item=item_key, width=width, shingles=shingles)
    )
    with_counts = shingle_sets.withColumn("n_shingles", size("shingles").cast("long"))
    return with_counts.withColumn("shingle", explode_outer("shingles")).drop("shingles")


def build_item_sketches(shingles: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per `item` and sketch `hash`, with the required number of hits in `needs`.

    Size partitions are bounded by powers of two. Shingles shared by many items, such as a question
    prefix, are ranked last so that a common phrase does not join to all of those items.
    """
    shared_counts = materialize(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    hashed = shingles.withColumn("hash", xxhash64("shingle"))
    hashed = lookup(hashed, shared_counts, ["shingle"], "left")
    n_shingles = col("n_shingles")
    partition_end = F.pow(lit(2), ceil(log2(n_shingles))).cast("long")
    sketch_size = least(rule.slack(partition_end) + rule.min_hits, n_shingles)
    rank = row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    bottom_k = hashed.withColumn("rank", rank).filter(col("rank") <= sketch_size)
    return bottom_k.select(
        "hash", "item", "width", (sketch_size - rule.slack(n_shingles)).alias("needs")
    )


def _find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    shingles = materialize(build_item_shingles(items, rule))
    sketches = materialize(build_item_sketches(shingles, rule))
    widths, max_hash = sketches.agg(collect_set("width"), F.max("hash")).first()
    widths = widths or [rule.shingle_words]
    texts = docs.select("doc_id", "text", content_hash(sanitize_text()).alias("key"))

    hashes = _explode_shingles(texts, widths).select(
        "doc_id", "key", xxhash64("shingle").alias("hash")
    )
    hits = lookup_sparse(
        hashes.filter(col("hash") <= max_hash), sketches.drop("width"), ["hash"]
    )
    hit_counts = hits.distinct().groupBy("doc_id", "key", "item", "needs").count()
    candidates = hit_counts.filter(col("count") >= col("needs")).select(
        "doc_id", "key", "item"
    )
    candidates = materialize(candidates)

    candidate_texts = prefilter_by_keys(
        texts.drop("doc_id"), candidates.select("key").distinct()
    )
    doc_shingles = prefilter_by_keys(
        _explode_shingles(candidate_texts, widths), shingles.select("shingle")
    ).distinct()
    item_shingles = lookup(
        candidates.select("key", "item").distinct(), shingles, ["item"]
    )
    group_keys = ["key", "item", "item_id", "n_shingles"]
    shared_shingles = item_shingles.join(doc_shingles, ["key", "shingle"])
    overlap_counts = shared_shingles.groupBy(*group_keys).agg(
        count("*").alias("n_shared")
    )
    is_leak = col("n_shingles") - col("n_shared") <= rule.slack(col("n_shingles"))
    return lookup(
        candidates, materialize(overlap_counts.filter(is_leak)), ["key", "item"]
    )


def _extract_words() -> Column:
    return find_all_matches(lower(sanitize_text()), WORD_PATTERN).alias("words")


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode `text` into one row per `shingle` of each width, using only codegen expressions."""
    passthrough_cols = texts.drop("text").columns
    tokenized = texts.select(*passthrough_cols, _extract_words())
    window = explode(sliding_windows(col("words"), max(widths))).alias("window")
    shingles = array(*(phrase(col("window"), width) for width in widths))
    return tokenized.select(*passthrough_cols, window).select(
        *passthrough_cols, explode(shingles).alias("shingle")
    )
