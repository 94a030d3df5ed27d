"""Tests for HTML block parsing, suffix arrays and main text extraction. All pages are synthetic."""

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import recurrence, repeats
from emberline.llm.main_text import (
    BoilerplateRule,
    _has_semantic_article,
    _extract_page_text,
    extract_main_text,
)
from emberline.llm.markup import parse_text_blocks
from emberline.llm.queries import page_texts
from emberline.llm.suffix_array import group_long_substrings, suffix_array
from emberline.llm.tables import SCHEMAS
from tests.llm.corpus import with_conflicting_columns, make_random_text, read_table_rows
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_dataframe

NOTICE = "By reading on you agree to all our terms and conditions."
QUOTE = "A saying that two articles of the host have in common."


def extract_texts(spark, rows, num_partitions=2):
    pages_df = make_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMAS["pages"]
    )
    result_df = extract_main_text(pages_df.repartition(num_partitions)).select(
        "page_id", "text"
    )
    return [text for _, text in sorted(collect_rows(result_df))]


def to_html_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt;&#233;&nbsp;&amp;amp;",
            ["ab c d", "<e>é &amp;"],
        ),
        (
            '<title>t</title><SCRIPT>"</p>x"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ('<div title="a>b" x=\'>\'>1 < 2 <3</div><p cut="', ["1 < 2 <3"]),
        ("<nav><ul><li>a<li>b</nav>c<form><p>d</form><footer>e", ["c"]),
        (
            "<header>a</header><article><header>b</header>c<aside>d</aside></article>",
            ["b", "c"],
        ),
        (
            "<p>a <span class='ad'>b</span>c</p><div id=comments><div>d</div>e</div>f",
            ["a c", "f"],
        ),
        ("<div class='has-sidebar shadow'>a<svg/>b<p hidden>c</div></i>d", ["ab", "d"]),
        ("<form>a<main>b</main></form><script>never closed", ["b"]),
        (
            "<form>a<article><h1>b</h1>c</article><article>d</article></form>",
            ["b", "c"],
        ),
        ("<b><a><nav>a</b> <a>b</a> c</nav>d", ["d"]),
    ],
)
def test_parses_html_into_text_blocks(html, expected):
    assert [
        block.text for block in parse_text_blocks(html) if not block.context.furniture
    ] == expected


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=12), min_size=1, max_size=5
    )
)
def test_intervals_cover_exactly_the_long_repeated_substrings(pages):
    tokens = [token for page in pages for token in page]
    token_array = np.array(tokens)
    page_ids = np.repeat(np.arange(len(pages)), list(map(len, pages)))
    expected_order = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert suffix_array(token_array, len(tokens)).tolist() == expected_order

    def get_covered_positions(groups):
        shared_groups = (
            spans
            for spans in groups
            if len({page_ids[start] for start, _ in spans}) > 1
        )
        return {
            pos
            for spans in shared_groups
            for start, size in spans
            for pos in range(start, start + size)
        }

    spans_by_substring = defaultdict(list)
    for start in range(len(tokens)):
        for stop in range(start + 1, len(tokens) + 1):
            if page_ids[start] == page_ids[stop - 1] and sum(tokens[start:stop]) >= 5:
                spans_by_substring[tuple(tokens[start:stop])].append(
                    (start, stop - start)
                )
    result = group_long_substrings(
        token_array.astype(np.uint64), token_array, page_ids, 5
    )
    intervals = np.split(
        np.column_stack([result.starts, result.lengths]), result.bounds[1:-1]
    )
    assert get_covered_positions(intervals) == get_covered_positions(
        spans_by_substring.values()
    )
    assert len(set(result.labels)) == len(result.labels)


def test_page_texts_returns_full_article_for_each_page(spark, sample_dir):
    def build_expected_row(page_id, url, html):
        article_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page_id, url, text, len(text)

    result_df = page_texts(spark, sample_dir)
    expected = [
        build_expected_row(*row)
        for row in read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    ]
    assert_rows_equal(result_df.select("page_id", "url", "text", "n_chars"), expected)


@pytest.mark.parametrize(
    "partitions, max_common", [(1, repeats.MAX_COMMON), (9, 1), (3, 15)]
)
def test_removes_repeated_boilerplate_without_semantic_markup(
    spark, as_if_large, monkeypatch, partitions, max_common
):
    monkeypatch.setattr(repeats, "MAX_COMMON", max_common)
    articles = [
        [make_random_text(n, 30), QUOTE, make_random_text(-n, 30)][:: 1 + (n > 2)]
        for n in range(1, 9)
    ]
    teasers = [f"<div>{make_random_text(n // 2, 8)} now</div>" for n in range(100, 108)]
    bodies = [
        f"<div>Home</div><div>{to_html_paragraphs(*article, 'Print this')}</div>{teaser}<div>{NOTICE}</div>"
        for article, teaser in zip(articles, teasers)
    ]
    rows = [
        (f"https://{'WWW.' * (n % 2)}a.invalid:80/{n}", body)
        for n, body in enumerate(bodies)
    ]
    actual = extract_texts(
        spark,
        [*rows, ("https://b.invalid/", to_html_paragraphs(NOTICE, QUOTE))],
        partitions,
    )
    assert actual == [*map(" ".join, articles), f"{NOTICE} {QUOTE}"]


@pytest.mark.parametrize("max_common", [10, 12])
def test_joins_only_pages_that_need_rare_repeats(spark, monkeypatch, max_common):
    monkeypatch.setattr(repeats, "MAX_COMMON", max_common)
    large_host_pages = [
        to_html_paragraphs(NOTICE, make_random_text(n, 30), *[QUOTE] * (n < 3))
        for n in range(12)
    ]
    small_host_pages = [
        f"<article>{to_html_paragraphs(NOTICE, make_random_text(n, 30))}"
        for n in range(2)
    ]
    pages_by_host = {
        "a": [f"<article>{large_host_pages[0]}", *large_host_pages[1:]],
        "b": small_host_pages,
    }
    rows = [
        (f"{h}{n}".encode(), h, html)
        for h in pages_by_host
        for n, html in enumerate(pages_by_host[h])
    ]
    pages_df = make_dataframe(
        spark, rows + rows[:2], "page binary, host string, html string"
    )
    common_repeats, joined_df = repeats.find_repeats(
        pages_df.repartition(3), 7, 0.6, lambda page: page[0].block.context.article > 0
    )
    # The large host's template has 12 entries: its host token and the notice's 11 long substrings.
    template_fits = max_common >= 12
    expected_pages = (
        b"a1 a1 a2 b0 b1".split()
        if template_fits
        else sorted(row[0] for row in rows + rows[:2])
    )
    assert common_repeats[:, 1].tolist() == ([12] * 12 if template_fits else [])
    assert sorted(row.page for row in joined_df.dropna().collect()) == expected_pages


def test_does_not_materialize_substrings_unique_to_one_page(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = repeats.materialize

    def materialize_and_record(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(repeats, "materialize", materialize_and_record)
    articles = [" ".join(f"w{n}x{pos}" for pos in range(2000)) for n in range(8)]
    assert (
        extract_texts(
            spark,
            [("//a.invalid", to_html_paragraphs(NOTICE, text)) for text in articles],
        )
        == articles
    )
    assert sum(df.count() for df in materialized_dfs) < 8 * 2000 / 20


@pytest.mark.parametrize("max_words", [1, recurrence.MAX_FILTER_WORDS])
def test_duplicate_hash_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(recurrence, "MAX_FILTER_WORDS", max_words)
    random_hashes = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000)
    unique_hashes = random_hashes[500:]
    duplicate_hashes = np.append(random_hashes[:500], [0, -1, 2**63 - 1, -(2**63)])
    hashes = np.concatenate(
        [
            duplicate_hashes,
            unique_hashes,
            duplicate_hashes,
            duplicate_hashes[:1].repeat(100),
        ]
    )
    hashes_df = make_dataframe(
        spark, [(value,) for value in hashes.tolist()], "label long"
    ).repartition(3)
    hash_filter = recurrence.build_duplicate_hash_filter(
        hashes_df,
        lambda batches: (batch["label"].to_numpy() for batch in batches),
        len(hashes),
    )
    assert hash_filter.passes(duplicate_hashes).all()
    assert len(hash_filter.words) <= max_words
    assert max_words == 1 or hash_filter.passes(unique_hashes).mean() < 0.02


TAG_FRAGMENTS = [
    "<article>",
    "<main>",
    "<div>",
    "<nav>",
    "<h1>",
    "<p><a href>",
    "</article>",
    "</main>",
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(TAG_FRAGMENTS), st.integers(1, 60), st.integers(1, 20)
        )
    )
)
def test_semantic_article_extraction_ignores_non_template_repeats(parts):
    blocks = parse_text_blocks("".join(tag + "x" * size for tag, size, _ in parts))
    sentences = [
        repeats.Sentence(b.text, b, page_count)
        for b, (*_, page_count) in zip(blocks, parts)
    ]
    if _has_semantic_article(sentences):
        masked_sentences = [
            s if s.pages >= 12 else s._replace(pages=1) for s in sentences
        ]
        original_page, masked_page = (
            repeats.Page(20, variant) for variant in (sentences, masked_sentences)
        )
        assert _extract_page_text(masked_page, BoilerplateRule()) == _extract_page_text(
            original_page, BoilerplateRule()
        )


def test_removes_repeat_from_block_with_unique_text(spark):
    rows = [
        ("//a.invalid", f"{make_random_text(n, 9)}. {NOTICE} {make_random_text(-n, 9)}")
        for n in (1, 2)
    ]
    assert extract_texts(spark, rows) == [
        f"{make_random_text(n, 9)}. {make_random_text(-n, 9)}" for n in (1, 2)
    ]


@pytest.mark.parametrize(
    "tag, max_common", [("article", 1), ("div", repeats.MAX_COMMON)]
)
def test_finds_repeats_inside_sentences(spark, monkeypatch, tag, max_common):
    monkeypatch.setattr(repeats, "MAX_COMMON", max_common)
    masthead = "You are reading Example News, the paper of record for the whole county, updated"
    chinese_notice = "本网站所有内容未经书面许可不得转载或复制。"
    rows, expected = [], []
    for n in range(1, 9):
        article = make_random_text(n, 30)
        continuation = make_random_text(-n, 30)
        ideographs = "".join(chr(0x4E00 + 50 * n + offset) for offset in range(50))
        cases = {
            "changing": (
                to_html_paragraphs(f"{masthead} 12:0{n}", article),
                f"12:0{n} {article}",
            ),
            "adjoining": (
                f"{article} Note this. {NOTICE[:-1]} {continuation}",
                f"{article} {continuation}",
            ),
            "unspaced": (ideographs + chinese_notice, ideographs),
            "chance": (to_html_paragraphs(NOTICE, f"The {article}"), f"The {article}"),
            "idiom": (f"{ideographs}ということです。{ideographs}",) * 2,
        }
        rows += [
            (f"//{host}.invalid", f"<{tag}>{html}") for host, (html, _) in cases.items()
        ]
        expected += [text for _, text in cases.values()]
    assert extract_texts(spark, rows, 3) == expected


def test_preserves_spacing_of_retained_passages(spark):
    shared_passage = "两篇文章都引用了这一句相当长的话"
    texts = [
        f"{make_random_text(n, 20)}{shared_passage * (n < 2)}{make_random_text(-n - 1, 20)}"
        for n in range(8)
    ]
    assert extract_texts(spark, [("//a.invalid", text) for text in texts]) == texts


def test_trims_section_boilerplate_from_edges_of_flat_pages(spark):
    disclaimer = "All results are given without any guarantee of being right."
    articles = [
        [
            make_random_text(n, 8),
            f"{first_word} {make_random_text(-n, 30)}",
            QUOTE,
            make_random_text(n + 99, 30),
        ]
        for n, first_word in enumerate(["The"] * 6 + ["One"], 1)
    ]
    section_pages = [
        f"<h1>{a[0]}</h1>{to_html_paragraphs(f'{NOTICE} {a[1]}', *a[2:], disclaimer)}"
        for a in articles
    ]
    near_duplicates = [
        f"{make_random_text('copied', 90)}. {make_random_text(n + 200, 8)}"
        for n in range(7)
    ]
    rows = [("//a.invalid", html) for html in section_pages + near_duplicates]
    assert extract_texts(spark, rows) == [*map(" ".join, articles), *near_duplicates]


def test_drops_unmarked_comments_and_keeps_all_parts_of_split_article(spark):
    def make_page(n, tag):
        title, first, second, comment = (
            make_random_text((n, num_words), num_words) for num_words in (5, 30, 20, 25)
        )
        body_html = (
            f"<div class=k>{first}</div><div>{NOTICE}</div><div class=k>{second}</div>"
        )
        comments_html = (
            f"<div class=q><h3>Your views</h3><{tag}>{comment}</{tag}></div>"
        )
        return (
            f"<{tag}><h1><a href>{title}</a></h1>{body_html}{comments_html}",
            f"{title} {first} {second}",
        )

    pages = [make_page(n, tag) for n, tag in enumerate(["div", "article"] * 3)]
    assert extract_texts(spark, [("//a.invalid", html) for html, _ in pages]) == [
        p[1] for p in pages
    ]


@pytest.mark.parametrize("max_common", [repeats.MAX_COMMON, 1])
def test_removes_only_host_template_from_semantic_articles(
    spark, monkeypatch, max_common
):
    monkeypatch.setattr(repeats, "MAX_COMMON", max_common)
    articles = [[make_random_text(n, 30), QUOTE][: 1 + (n < 3)] for n in range(8)]
    bodies = [
        f"<article>{to_html_paragraphs(*article, NOTICE)}</article><div>{make_random_text(-n - 1, 40)}</div>"
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, [("//a.invalid", body) for body in bodies]) == [
        *map(" ".join, articles)
    ]


def test_duplicate_pages_each_keep_article_text(spark):
    article_html = to_html_paragraphs(make_random_text(1, 30), make_random_text(2, 30))
    near_duplicates = [
        ("//a.invalid", f"<article>{article_html}<p>Take {n}</p></article>")
        for n in range(7)
    ]
    text_duplicates = [
        ("//b.invalid", f"<!-- {n // 2} --><div>{article_html}</div>") for n in range(4)
    ]
    text = f"{make_random_text(1, 30)} {make_random_text(2, 30)}"
    assert (
        extract_texts(spark, near_duplicates + text_duplicates)
        == [f"{text} Take {n}" for n in range(7)] + [text] * 4
    )


def test_extract_main_text_handles_edge_cases(spark):
    paragraphs = [f"{make_random_text(n, 12)}." for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        ("<nav>Home</nav>", ""),
        ("<b>" * 50_000 + "x", "x"),
    ]
    cases += [
        (to_html_paragraphs(*paragraphs), " ".join(paragraphs)),
        ("🔥 only", "🔥 only"),
        ("🔥 only", "🔥 only"),
    ]
    page_keys = [(None, None), (1, ""), (1, "no url"), *[(2, "//a.invalid")] * 5]
    pages_df = make_dataframe(
        spark,
        [(*key, html) for key, (html, _) in zip(page_keys, cases)],
        SCHEMAS["pages"],
    )
    result_df = extract_main_text(
        with_conflicting_columns(pages_df).withColumn("text", pages_df.url)
    )
    expected = [(*key, text) for key, (_, text) in zip(page_keys, cases)]
    assert_rows_equal(result_df.select("page_id", "url", "text"), expected)


def test_empty_input_returns_no_texts(spark):
    assert extract_texts(spark, []) == []
