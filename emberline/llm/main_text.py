"""Extract the main text of web pages by removing boilerplate repeated within each host.

Suffix arrays count how many of a host's pages contain each word sequence (see `repeats`). Text
covered by long repeats is boilerplate, and the unique runs between them are the page's content.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lower, regexp_extract

from emberline.llm.repeats import Page, Sentence, iter_pages_with_counts, find_repeats
from emberline.llm.text import content_hash, alias_columns, sanitize_text

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/@]*@)?(?:www\.)?([^/:?#]*)"
_SEMANTIC_CONTENT_TAGS = ("article", "main")
# Guards against pages that tag a teaser or comment as an article but not the actual content.
_MIN_ARTICLE_RATIO = 0.2


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying text as repeated or as part of the host's template.

    A long repeat has at least `min_words` words, with the tags at each block boundary counting as
    three. Outside the article, text is removed if any other page contains it. Because articles
    quote each other, text inside one is removed only if it is on `template_share` of the host's
    pages.

    Semantically tagged articles are treated more conservatively: text must also appear on
    `min_template_pages` pages, and if less than `min_remainder` would remain, the article is
    considered a near-duplicate and kept intact. All text outside such an article is removed, and
    is counted as boilerplate if it is part of the template.

    An inferred container may also include notices. Leading and trailing text that appears on
    `min_template_pages` pages is removed regardless of host size, except on near-duplicate pages.
    """

    min_words: int = 7
    template_share: float = 0.6
    min_template_pages: int = 6
    min_remainder: float = 0.3


def extract_main_text(
    pages: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's full `html`, including duplicates.

    `n_boilerplate_chars` counts the repeated text removed. Comments and rotating ads are unique,
    so the remaining text is then filtered by its markup; `n_furniture_chars` counts the
    non-content text removed in that step. Identical pages are counted once, and every copy of an
    article retains its text. Null HTML yields empty text, and URLs without a host are grouped
    together. Ties between candidate article elements go to the first. Empty input yields no rows.
    """
    host = regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1)
    df = pages.select(
        "page_id", "url", *alias_columns(host=host, html=sanitize_text("html"))
    )
    df = df.withColumn("page", content_hash(concat_ws("/", "host", "html")))
    common_repeats, df = find_repeats(
        df, rule.min_words, rule.template_share, _has_semantic_article
    )
    schema = pages.select("page_id", "url").schema.toDDL()
    schema += ", text string, n_boilerplate_chars long, n_furniture_chars long"
    return df.drop("page").mapInArrow(
        partial(_extract_batches, rule, common_repeats), schema
    )


def _extract_batches(
    rule: BoilerplateRule, common_repeats: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [
        "page_id",
        "url",
        "text",
        "n_boilerplate_chars",
        "n_furniture_chars",
    ]
    for batch, pages in iter_pages_with_counts(batches, common_repeats, rule.min_words):
        columns = map(
            pa.array, zip(*(_extract_page_text(page, rule) for page in pages))
        )
        yield pa.record_batch([batch["page_id"], batch["url"], *columns], column_names)


def _extract_page_text(page: Page, rule: BoilerplateRule) -> tuple[str, int, int]:
    n_host_pages, sentences = page
    template_threshold = max(2, rule.template_share * n_host_pages)
    field, element_id = _find_article_element(sentences, template_threshold)
    in_article = [
        getattr(sentence.block.context, field) == element_id for sentence in sentences
    ]
    article = [
        s
        for s, is_inside in zip(sentences, in_article)
        if is_inside and not s.block.context.furniture
    ]
    is_semantic = field in _SEMANTIC_CONTENT_TAGS
    outside_threshold = template_threshold if is_semantic else 2
    if is_semantic:
        template_threshold = max(template_threshold, rule.min_template_pages)
        if _count_chars(
            [s for s in article if s.pages < template_threshold]
        ) < rule.min_remainder * _count_chars(article):
            template_threshold = n_host_pages + 1
    n_copies = min((sentence.pages for sentence in article), default=1)
    thresholds = [
        max(n_copies + 1, template_threshold if is_inside else outside_threshold)
        for is_inside in in_article
    ]
    repeat_flags = _flag_repeats(sentences, thresholds, rule.min_words)
    if not is_semantic:
        for i in _find_edge_boilerplate(
            sentences, in_article, repeat_flags, n_copies, rule
        ):
            repeat_flags[i] = True
    runs, boilerplate = [[]], []
    for sentence, is_inside, is_repeated in zip(sentences, in_article, repeat_flags):
        block = sentence.block
        if (
            is_repeated
            or block.context.furniture
            or (not is_inside if is_semantic else block.is_links)
        ):
            boilerplate += [sentence] * is_repeated
            runs.append([])
        else:
            runs[-1].append(sentence)
    content_runs = runs if is_semantic else _trim_to_article(article, runs)
    n_non_content_chars = (
        _count_chars(sentences)
        - _count_chars(list(chain.from_iterable(content_runs)))
        - _count_chars(boilerplate)
    )
    texts = (
        "".join(s.text + " " * s.ends for s in run).rstrip(" ")
        for run in content_runs
        if run
    )
    return " ".join(texts), _count_chars(boilerplate), n_non_content_chars


def _find_edge_boilerplate(
    sentences: Sequence[Sentence],
    in_article: Sequence[bool],
    repeat_flags: Sequence[bool],
    n_copies: int,
    rule: BoilerplateRule,
) -> list[int]:
    """Return the indices of repeats before and after an inferred container's content.

    The content is bounded by its long unique runs, so a title or changing date does not prevent
    a notice from being removed.
    """
    thresholds = [max(n_copies + 1, rule.min_template_pages)] * len(sentences)
    shared_flags = _flag_repeats(sentences, thresholds, rule.min_words)
    remaining = {
        i: s
        for i, s in enumerate(sentences)
        if in_article[i]
        and not (repeat_flags[i] or s.block.context.furniture or s.block.is_links)
    }
    body_indices = [
        i for i, sentence in remaining.items() if not sentence.block.context.title
    ]
    unique_runs = [
        list(run)
        for is_shared, run in groupby(body_indices, shared_flags.__getitem__)
        if not is_shared
    ]
    content_runs = [
        run
        for run in unique_runs
        if sum(remaining[i].words for i in run) >= rule.min_words
    ] or unique_runs
    if not content_runs:
        return []
    edge_indices = [
        i
        for i in body_indices
        if shared_flags[i] and not content_runs[0][0] < i < content_runs[-1][-1]
    ]
    total_chars = _count_chars(list(remaining.values()))
    retained_chars = total_chars - _count_chars([remaining[i] for i in edge_indices])
    return edge_indices if retained_chars >= rule.min_remainder * total_chars else []


def _flag_repeats(
    sentences: Sequence[Sentence], thresholds: Sequence[float], min_words: int
) -> list[bool]:
    """Flag the sentence fragments that count as repeated.

    A fragment must meet its page-count threshold and be part of a long run or of a mostly repeated
    sentence. Short chance matches next to a tag or notice, such as a leading "The", are kept.
    """
    flags = [
        sentence.pages >= threshold
        for sentence, threshold in zip(sentences, thresholds)
    ]
    start = 0
    for _, run in groupby([id(sentence.block) for sentence in sentences]):
        block_slice = slice(start, start := start + len(list(run)))
        if any(flags[block_slice]) and not all(flags[block_slice]):
            flags[block_slice] = _flag_partial_block_repeats(
                sentences[block_slice], flags[block_slice], min_words
            )
    return flags


def _flag_partial_block_repeats(
    sentences: Sequence[Sentence], flags: Sequence[bool], min_words: int
) -> list[bool]:
    """Apply the `_flag_repeats` rule to a block where only some fragments meet their threshold."""
    sentence_ids = list(
        accumulate((sentence.ends for sentence in sentences), initial=0)
    )
    net_repeated_chars = Counter()
    for sentence, sentence_id, meets_threshold in zip(sentences, sentence_ids, flags):
        net_repeated_chars[sentence_id] += (
            len(sentence.text) if meets_threshold else -len(sentence.text)
        )
    sentence_run_words = _run_word_counts(sentences, zip(sentence_ids, flags))
    block_run_words = _run_word_counts(
        sentences, (sentence.pages for sentence in sentences)
    )
    return [
        meets_threshold
        and (net_repeated_chars[sentence_id] > 0 or max(word_counts) >= min_words)
        for meets_threshold, sentence_id, *word_counts in zip(
            flags, sentence_ids, sentence_run_words, block_run_words
        )
    ]


def _run_word_counts(sentences: Sequence[Sentence], keys: Iterable) -> Iterator[float]:
    """For each fragment, yield the word count of its run of adjacent fragments with equal keys."""
    for _, run in groupby(zip(sentences, keys), lambda pair: pair[1]):
        word_counts = [sentence.words for sentence, _ in run]
        yield from [round(sum(word_counts), 3)] * len(word_counts)


def _trim_to_article(
    article: Sequence[Sentence], runs: list[list[Sentence]]
) -> list[list[Sentence]]:
    """Trim leading and trailing runs that have neither a title nor the article's DOM path.

    These are unique text separated from the article by boilerplate, such as comments.
    """
    path_hashes = {sentence.block.context.shape for sentence in article}
    contexts = (
        (i, sentence.block.context) for i, run in enumerate(runs) for sentence in run
    )
    article_indices = [
        i for i, context in contexts if context.title or context.shape in path_hashes
    ]
    return (
        runs[article_indices[0] : article_indices[-1] + 1] if article_indices else runs
    )


def _find_article_element(
    sentences: Sequence[Sentence], template_threshold: float
) -> tuple[str, int]:
    """Return the context field and ID of the element with the most non-template text.

    Tries articles, then main elements, then any container. Articles with a title are preferred.
    """
    content = _content_sentences(sentences)
    non_template = [
        s for s in content if s.pages < template_threshold and not s.block.is_links
    ]
    titled_article_ids = {
        0,
        *(s.block.context.article for s in non_template if s.block.context.title),
    }
    if len(titled_article_ids) > 1:
        non_template = [
            sentence
            for sentence in non_template
            if sentence.block.context.article in titled_article_ids
        ]
    for field in (*_SEMANTIC_CONTENT_TAGS, "container"):
        for candidates in (non_template, content):
            if (
                element_id := _find_largest_element(
                    candidates, field, _count_chars(non_template)
                )
            ) is not None:
                return field, element_id
    return "container", 0


def _has_semantic_article(sentences: Sequence[Sentence]) -> bool:
    """Return whether the article is semantically tagged, regardless of which sentences repeat.

    For such pages, only the host's template can affect the extracted text.
    """
    content = _content_sentences(sentences)
    return any(
        _find_largest_element(content, field, _count_chars(content))
        for field in _SEMANTIC_CONTENT_TAGS
    )


def _find_largest_element(
    sentences: Sequence[Sentence], field: str, n_content_chars: int
) -> int | None:
    """Return the ID of the element with the most text, or None if none qualifies.

    A semantic element must contain at least `_MIN_ARTICLE_RATIO` of `n_content_chars`.
    """
    char_counts = defaultdict(int)
    for sentence in sentences:
        char_counts[getattr(sentence.block.context, field)] += len(sentence.text)
    if field in _SEMANTIC_CONTENT_TAGS:
        min_chars = _MIN_ARTICLE_RATIO * n_content_chars
        char_counts = {
            element_id: count
            for element_id, count in char_counts.items()
            if element_id and count >= min_chars
        }
    return max(char_counts, key=char_counts.get, default=None)


def _content_sentences(sentences: Sequence[Sentence]) -> list[Sentence]:
    return [sentence for sentence in sentences if not sentence.block.context.furniture]


def _count_chars(sentences: Sequence[Sentence]) -> int:
    return sum([len(sentence.text) for sentence in sentences])
