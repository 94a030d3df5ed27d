"""Tests for hyperdimensional language identification."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from emberline.llm import language
from emberline.llm.language import (
    identify_languages,
    filter_known_languages,
    fit_prototypes,
)
from emberline.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    make_random_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal, collect_rows

ENGLISH = (
    "the weather is nice and the children are playing in the garden with their friends"
)
GERMAN = (
    "das Wetter ist schön und die Kinder spielen mit ihren Freunden im großen Garten"
)
LABELLED = [
    (0, ENGLISH, "en"),
    (1, GERMAN, "de"),
    (2, "123", "xx"),
    (3, None, "yy"),
    (4, "other"),
]


def reference_profile(text, dimensions):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = f" {' '.join(words)} "
    profile = np.zeros(dimensions)
    for trigram, count in Counter(zip(padded, padded[1:], padded[2:])).items():
        code = ord(trigram[0]) << 42 | ord(trigram[1]) << 21 | ord(trigram[2])
        profile += (
            math.ceil(count**0.5)
            * language.trigram_vectors(np.array([code]), dimensions)[0]
        )
    return profile


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = collect_rows(document_languages(spark, sample_dir))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(
        is_held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        for i, is_held_out, _, _ in predictions
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert (
        np.mean(
            [
                labels[i] == predicted
                for i, is_held_out, predicted, _ in predictions
                if is_held_out
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("stretch", [7, 10**6])
def test_batched_trigram_sums_match_per_text_reference(monkeypatch, stretch):
    monkeypatch.setattr(language, "_STRETCH", stretch)
    high_cardinality_text = "".join(map(chr, range(0x4E00, 0x5400)))
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        GERMAN,
        "İx",
        high_cardinality_text,
        make_random_text(1, 500),
    ]
    profiles = language.sum_trigram_vectors(texts, np.arange(len(texts)), 256)
    assert (profiles == [reference_profile(text, 256) for text in texts]).all()


def test_trigram_vectors_depend_on_letter_order():
    a = reference_profile("abc", 4096)
    b = reference_profile("cba", 4096)
    assert abs(a @ b) / (a @ a) < 0.1


def test_fit_and_predict_handle_edge_cases(spark):
    prototypes = fit_prototypes(with_conflicting_columns(documents(spark, LABELLED)))
    assert prototypes.languages == ("de", "en")
    rows = with_edge_case_rows(["the children " * 100_000, "DIE KINDER SPIELEN"])
    predictions = collect_rows(
        identify_languages(with_conflicting_columns(documents(spark, rows)), prototypes)
    )
    assert [row[0] for row in predictions] == [row[0] for row in rows]
    assert [row[1] for row in predictions[:2]] == ["en", "de"]
    for (_, text), (_, predicted, score) in zip(rows, predictions):
        assert (predicted == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (predicted != "und")


def test_breaks_ties_alphabetically_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(0, ENGLISH, "b"), (1, ENGLISH, "a")] * 3)
    prototypes = fit_prototypes(docs_df.repartition(3))
    assert (
        prototypes.vectors == 3 * reference_profile(ENGLISH, language.DIMENSIONS)
    ).all()
    assert {
        row[1:] for row in collect_rows(identify_languages(docs_df, prototypes))
    } == {("a", 1.0)}


def test_drops_unknown_scripts_and_texts_without_letters(spark):
    prototypes = fit_prototypes(documents(spark, LABELLED))
    rows = list(
        enumerate([ENGLISH, "die Kinder", "погода хорошая и дети играют", None, "1 2"])
    )
    docs_df = with_conflicting_columns(documents(spark, rows + rows[:1]))
    filtered_df = filter_known_languages(docs_df, prototypes)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(0,), (0,), (1,)])


def test_empty_model_predicts_und_and_drops_only_texts_without_letters(spark):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(0, ENGLISH), (1, "1")])
    prototypes = fit_prototypes(empty_df)
    assert identify_languages(empty_df, prototypes).count() == 0
    assert_rows_equal(
        identify_languages(docs_df, prototypes), [(0, "und", 0.0), (1, "und", 0.0)]
    )
    assert_rows_equal(
        filter_known_languages(docs_df, prototypes).select("doc_id"), [(0,)]
    )


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_prototypes(documents(spark, LABELLED))
