"""Use suffix arrays to count, for each word, the same-host pages sharing a long substring over it.

Each page becomes a token stream, with one token per word and per block boundary. Each task
concatenates its pages' streams and builds a suffix array whose intervals are the long substrings.
Token hashes are salted with the host, so substrings never match across hosts. Spark merges the
intervals from all tasks to get each substring's exact distinct page count (its support), without
any task holding a whole host. Most substrings occur only once, so a first pass filters them out
(see `recurrence`) before they are stored.

The counts reach the pages in two ways. Counts for common substrings, such as the templates of
large hosts, are broadcast to every task. Only pages that also need a rare substring are joined.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, octet_length, to_json
from xxhash import xxh64_intdigest

from emberline.llm.blocks import BLOCK_BYTES, block_slices, splitmix64
from emberline.llm.markup import TextBlock, parse_text_blocks
from emberline.llm.recurrence import BloomFilter, build_duplicate_hash_filter
from emberline.llm.suffix_array import (
    Intervals,
    hash_substrings,
    group_long_substrings,
    sorted_distinct,
)
from emberline.llm.words import WORD_WEIGHT, Words, split_words
from emberline.operators.lookup import lookup, lookup_sparse, mark_matches
from emberline.sources.scratch import materialize

MAX_COMMON = 100_000

_SENTENCE_END = re.compile(r"[.!?] ")
_EDGE_WORDS = 3
# Conservative estimate: even dense text has about this many bytes per long substring.
_BYTES_PER_HASH = 3
# Sentinel characters that never appear inside a text block.
_HOST, _EDGE = "\t", "\n"


class Sentence(NamedTuple):
    """A sentence or fragment, with the highest support (`pages`) of a substring over each word.

    A sentence is split into fragments wherever that count changes. A fragment with `ends=False`
    keeps its trailing space, if any. `words` is its length, adjusted for scripts without spaces.
    """

    text: str
    block: TextBlock
    pages: int
    words: float = 0
    ends: bool = True


class Page(NamedTuple):
    """A page's sentences in order, with the distinct page count of its host."""

    host_pages: int
    sentences: list[Sentence]


PagePredicate = Callable[[Sequence[Sentence]], bool]


class _TokenIndex(NamedTuple):
    """A batch of rows with their blocks, text, tokens, per-token row indices and token stream.

    `stream` holds the token hashes, weights, segment ids and minimum weight of a long substring.
    """

    rows: pa.RecordBatch
    blocks: list[list[TextBlock]]
    text: str
    tokens: Words
    owners: np.ndarray
    stream: tuple[np.ndarray, np.ndarray, np.ndarray, int]


class _PageCounts(NamedTuple):
    """A lookup table of sorted substring hashes and their page counts, with a Bloom filter."""

    labels: np.ndarray
    pages: np.ndarray
    filter: BloomFilter

    @classmethod
    def of(cls, pairs: np.ndarray) -> Self:
        labels, page_counts = pairs[np.argsort(pairs[:, 0])].T.copy()
        return cls(labels, page_counts, BloomFilter.of(labels))

    def pages_of(self, labels: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.ones_like(labels)
        positions = np.searchsorted(self.labels[:-1], labels)
        return np.where(self.labels[positions] == labels, self.pages[positions], 1)


def find_repeats(
    rows: DataFrame,
    min_words: int,
    template_fraction: float,
    template_only: PagePredicate,
) -> tuple[np.ndarray, DataFrame]:
    """Find the (hash, page count) pair of each long substring shared by pages of the same host.

    `rows` must have `html`, `host` and the key column `page`. Returns the common pairs, and `rows`
    with each page's remaining pairs in `rare` (null if there are none). The common pairs are those
    with the highest page counts, up to `MAX_COMMON`. A page that satisfies `template_only` gets
    only the rare pairs found on at least `template_fraction` of its host's pages.
    """
    schema = "label long, host long, page binary, template_only boolean"
    pages = rows.select("page", "host", "html")
    page_sizes = materialize(
        pages.groupBy("page", octet_length("html").alias("bytes")).count()
    )
    n_bytes = page_sizes.agg(F.sum(col("bytes") * col("count"))).first()[0] or 0
    duplicate_filter = build_duplicate_hash_filter(
        pages.drop("page"),
        partial(_iter_substring_hashes, min_words),
        n_bytes // _BYTES_PER_HASH,
    )
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(duplicate_filter.words)
    find_occurrences = partial(
        _iter_candidate_occurrences, min_words, template_only, broadcast_filter
    )
    occurrences = materialize(pages.mapInArrow(find_occurrences, schema))
    support = materialize(
        _compute_support(
            occurrences, page_sizes.filter(col("count") > 1).select("page")
        )
    )

    is_common = col("pages") > _rare_support_threshold(support)
    common_pairs = _as_pairs(
        support.filter(is_common).select("label", "pages").collect()
    )
    rare_pairs = _pairs_by_page(occurrences, support, ~is_common, template_fraction)
    return common_pairs, lookup_sparse(rows, materialize(rare_pairs), ["page"], "left")


def iter_pages_with_counts(
    batches: Iterator[pa.RecordBatch], common_pairs: np.ndarray, min_words: int
) -> Iterator[tuple[pa.RecordBatch, Iterator[Page]]]:
    """Yield the rows from `find_repeats` in size-bounded batches, each with one `Page` per row."""
    common_counts = _PageCounts.of(common_pairs)
    for index in _index_batches(batches, min_words):
        rare_json = index.rows["rare"].drop_null().unique().to_pylist()
        rare_pairs = _as_pairs(
            [pair for pairs in rare_json for pair in json.loads(pairs)]
        )
        counts = (
            _PageCounts.of(np.concatenate([common_pairs, rare_pairs]))
            if len(rare_pairs)
            else common_counts
        )
        yield index.rows, _build_pages(index, counts)


def _compute_support(occurrences: DataFrame, duplicate_pages: DataFrame) -> DataFrame:
    """Count distinct pages per hash, keeping counts above one. Only `duplicate_pages` can repeat."""
    flagged = mark_matches(
        occurrences.drop("template_only"), duplicate_pages, "is_copied"
    )
    deduplicated = flagged.filter(~col("is_copied")).unionByName(
        flagged.filter("is_copied").distinct()
    )
    support = deduplicated.groupBy("label", "host").agg(count("*").alias("pages"))
    return support.filter(col("pages") > 1)


def _rare_support_threshold(support: DataFrame) -> int:
    """Return the lowest page count that at most `MAX_COMMON` substrings exceed."""
    remaining = MAX_COMMON
    for n_pages, n_substrings in sorted(
        support.groupBy("pages").count().collect(), reverse=True
    ):
        remaining -= n_substrings
        if remaining < 0:
            return n_pages
    return 1


def _pairs_by_page(
    occurrences: DataFrame,
    support: DataFrame,
    condition: Column,
    template_fraction: float,
) -> DataFrame:
    host_counts = materialize(
        support.groupBy("host").agg(F.max("pages").alias("host_pages"))
    )
    is_template = (col("pages") >= template_fraction * col("host_pages")).alias(
        "is_template"
    )
    filtered_support = lookup(support.filter(condition), host_counts, ["host"]).select(
        "label", "pages", is_template
    )
    occurrences = occurrences.drop("host")
    template_only = col("template_only")
    template_matches = lookup(
        occurrences.filter(template_only),
        filtered_support.filter("is_template"),
        ["label"],
    )
    # Most rare substrings do not match these pages, so prune the lookup side before sending it.
    other_matches = lookup(
        occurrences.filter(~template_only), filtered_support, ["label"], is_small=False
    )
    pairs_json = to_json(collect_set(array("label", "pages")))
    return (
        template_matches.unionByName(other_matches)
        .groupBy("page")
        .agg(pairs_json.alias("rare"))
    )


def _build_pages(index: _TokenIndex, counts: _PageCounts) -> Iterator[Page]:
    intervals = group_long_substrings(*index.stream, counts.filter.passes)
    occurrence_support = np.repeat(
        counts.pages_of(intervals.labels), np.diff(intervals.bounds)
    )
    token_support = np.ones(len(index.owners), np.int64)
    for offset in range(intervals.lengths.max(initial=0)):
        mask = (intervals.lengths > offset) & (occurrence_support > 1)
        np.maximum.at(
            token_support, intervals.starts[mask] + offset, occurrence_support[mask]
        )

    starts, first_chars, _, weights = index.tokens
    is_boundary = np.isin(first_chars, [ord(_HOST), ord(_EDGE)])
    is_boundary = is_boundary | np.roll(is_boundary, 1)
    is_sentence_start = np.zeros(len(index.text) + 1, bool)
    is_sentence_start[[match.end() for match in _SENTENCE_END.finditer(index.text)]] = (
        True
    )
    is_boundary |= is_sentence_start[starts]
    splits = np.flatnonzero(is_boundary | (np.diff(token_support, prepend=0) != 0))
    stops = np.append(starts[splits[1:]], len(index.text))
    ends_sentence = np.append(is_boundary[splits[1:]], True)
    fragments = (
        starts[splits],
        stops,
        token_support[splits],
        np.add.reduceat(weights, splits) / WORD_WEIGHT,
        ends_sentence,
    )
    pages = []
    for start, stop, n_pages, n_words, is_end in zip(
        *(column.tolist() for column in fragments)
    ):
        text = index.text[start:stop]
        if text == _HOST:
            blocks = iter(index.blocks[len(pages)])
            pages.append(Page(n_pages, []))
        elif text == _EDGE:
            block = next(blocks, None)
        else:
            text = text.rstrip(" ") if is_end else text
            pages[-1].sentences.append(Sentence(text, block, n_pages, n_words, is_end))
    return iter(pages)


def _iter_substring_hashes(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for index in _index_batches(batches, min_words):
        yield hash_substrings(*index.stream)[-1]


def _iter_candidate_occurrences(
    min_words: int,
    template_only: PagePredicate,
    broadcast_filter: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and host of each candidate repeat, once per distinct page containing it."""
    for rows, blocks, _, _, token_rows, stream in _index_batches(batches, min_words):
        intervals = group_long_substrings(
            *stream, BloomFilter(broadcast_filter.value).passes
        )
        canonical_rows = pc.index_in(rows["page"], rows["page"]).to_numpy()
        interval_ids = np.repeat(
            np.arange(len(intervals.labels)), np.diff(intervals.bounds)
        )
        pair_keys = sorted_distinct(
            interval_ids * len(rows) + canonical_rows[token_rows[intervals.starts]]
        )
        interval_ids, row_ids = np.divmod(pair_keys, len(rows))
        uncounted_pages = (
            [Sentence(block.text, block, 1) for block in page] for page in blocks
        )
        is_template_only = pa.array(map(template_only, uncounted_pages), pa.bool_())
        page_cols = {
            "host": _hash_hosts(rows).view(np.int64),
            "page": rows["page"],
            "template_only": is_template_only,
        }
        yield pa.record_batch(page_cols).take(row_ids).add_column(
            0, "label", intervals.labels[interval_ids]
        )


def _index_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[_TokenIndex]:
    """Tokenize pages, prefixing each with a host token whose support is the host's page count."""
    min_weight = min_words * WORD_WEIGHT
    for batch in batches:
        for row_slice in block_slices(batch["html"], BLOCK_BYTES):
            rows = batch[row_slice]
            pages = [parse_text_blocks(html) for html in rows["html"].to_pylist()]
            text = "".join(
                _EDGE.join([_HOST, *(b.text for b in page), ""]) for page in pages
            )
            tokens = split_words(text)
            is_host = tokens.initials == ord(_HOST)
            is_edge = tokens.initials == ord(_EDGE)
            tokens.weights[is_host], tokens.weights[is_edge] = (
                min_weight,
                _EDGE_WORDS * WORD_WEIGHT,
            )
            token_rows = np.cumsum(is_host) - 1
            salted_hashes = splitmix64(tokens.hashes ^ _hash_hosts(rows)[token_rows])
            # Isolate the host token so it cannot form a long substring with the page's first word.
            stream = salted_hashes, tokens.weights, 2 * token_rows - is_host, min_weight
            yield _TokenIndex(rows, pages, text, tokens, token_rows, stream)


def _hash_hosts(rows: pa.RecordBatch) -> np.ndarray:
    hashes = [xxh64_intdigest(host.encode()) for host in rows["host"].to_pylist()]
    return np.array(hashes, np.uint64)


def _as_pairs(pairs: list) -> np.ndarray:
    return np.array(pairs, np.int64).reshape(-1, 2)
