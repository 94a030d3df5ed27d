"""Tests for the benchmark containment search against a brute-force, all-pairs reference."""

import random
import re

import pytest

from emberline.llm.decontamination import (
    ContainmentRule,
    drop_contaminated_documents,
    find_leaks,
    build_item_shingles,
    build_item_sketches,
)
from emberline.llm.queries import benchmark_leaks
from emberline.llm.tables import SCHEMAS
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    make_random_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_dataframe


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words, width):
    return set(zip(*(words[offset:] for offset in range(width))))


def reference_leaks(docs, items):
    tokenized_items = [(item_id, tokenize_words(text)) for item_id, text in set(items)]
    shingled_items = [
        (i, min(len(w), 5), shingles(w, min(len(w), 5)))
        for i, w in tokenized_items
        if len(w) >= 3
    ]
    for doc_id, text in set(docs):
        doc_shingles = {
            width: shingles(tokenize_words(text), width)
            for width in {s[1] for s in shingled_items}
        }
        for item_id, width, item_shingles in shingled_items:
            overlap = len(item_shingles & doc_shingles[width])
            if 5 * overlap >= 4 * len(item_shingles):
                yield doc_id, item_id, overlap, len(item_shingles), overlap / len(
                    item_shingles
                )


def benchmark(spark, rows):
    return make_dataframe(spark, rows, SCHEMAS["benchmark"])


def test_benchmark_leaks_matches_brute_force(spark, sample_dir, assert_native):
    leaks_df = benchmark_leaks(spark, sample_dir)
    assert_native(leaks_df)
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = list(
        reference_leaks(
            docs, read_table_rows(sample_dir, "benchmark", "item_id", "text")
        )
    )
    assert expected
    assert_rows_equal(leaks_df, expected)


@pytest.mark.parametrize("plan", [None, "as_if_large"])
def test_find_leaks_matches_brute_force_around_threshold(spark, request, plan):
    if plan:
        request.getfixturevalue(plan)
    rng = random.Random(11)
    items = [
        make_random_text(size, size)
        for size in (2, 3, 4, 5, 6, 9, 14, 19, 20, 21, 36, 37, 150)
    ]
    texts = [
        f"{make_random_text('long', 60_000)} {items[7].upper().replace(' ', ', ')}!",
        " ".join(items),
    ]
    for item in items * 12:
        words = item.split()
        excerpt_length = round(len(words) * rng.uniform(0.7, 1))
        start = rng.randint(0, len(words) - excerpt_length)
        texts.append(
            f"{make_random_text(rng.random(), 9)} {' '.join(words[start : start + excerpt_length])}"
        )
    doc_rows = with_edge_case_rows(texts)
    item_rows = with_edge_case_rows(items[::-1])
    leaks_df = find_leaks(
        with_conflicting_columns(documents(spark, doc_rows)),
        with_conflicting_columns(benchmark(spark, item_rows)),
    )
    expected = list(reference_leaks(doc_rows, item_rows))
    assert 0.8 in [row[-1] for row in expected]
    assert_rows_equal(leaks_df, expected)


def test_sketches_grow_by_partition_and_exclude_common_prefix(spark):
    prefix = "which of the following statements is true"
    items = [
        (n, f"{prefix} {make_random_text(n, num_words)}")
        for n, num_words in enumerate([20, 29, 30, 61])
    ]
    sketches_df = build_item_sketches(
        build_item_shingles(benchmark(spark, items), ContainmentRule()),
        ContainmentRule(),
    )
    assert_rows_equal(
        sketches_df.groupBy("item").count().select("count"), [(8,), (8,), (14,), (14,)]
    )
    assert sketches_df.select("hash").distinct().count() == 44


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    item = make_random_text("item", 20)
    clean_rows = [(1, make_random_text("clean", 50)), (None, None), (2, item[:60])] * 2
    docs_df = with_conflicting_columns(
        documents(spark, [(1, f"so {item}"), (None, item), *clean_rows])
    )
    clean_df = drop_contaminated_documents(docs_df, benchmark(spark, [(0, item)]))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # These questions and texts are synthetic.
    items = [
        "世界上最高的山是哪一座？",
        "日本でいちばん長い川は？",
        "แม่น้ำสายใดยาวที่สุด",
        "DNA是什么",
        "是的",
    ]
    texts = [
        "他问世界上最高的山是哪一座呢",
        "では日本でいちばん長い川はどこ",
        "ถามว่าแม่น้ำสายใดยาวที่สุดครับ",
    ]
    docs_df = documents(spark, list(enumerate([*texts, "请问dna是什么呢", "是的"])))
    benchmark_df = benchmark(spark, list(enumerate(items)))
    expected = [(n, n, size, size, 1.0) for n, size in enumerate([7, 7, 11, 1])]
    assert_rows_equal(find_leaks(docs_df, benchmark_df), expected)
    assert_rows_equal(
        drop_contaminated_documents(docs_df, benchmark_df).select("doc_id"), [(4,)]
    )


def test_returns_no_leaks_when_either_input_is_empty(spark):
    rows = [(0, make_random_text(0, 20))]
    assert find_leaks(documents(spark, rows), benchmark(spark, [])).count() == 0
    assert find_leaks(documents(spark, []), benchmark(spark, rows)).count() == 0
