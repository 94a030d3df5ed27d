"""Tests for quality metrics against a brute-force reference, and for calibration guarantees."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from emberline.llm.quality import binomial_cdf, calibrate_thresholds, judge_quality
from emberline.llm.queries import document_quality
from emberline.llm.tables import SCHEMAS
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    make_random_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_dataframe

SIGNALS_SCHEMA = (
    "doc_id long, key long, stratum string, rungs array<byte>, base_failed boolean"
)


def reference_base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def labels(spark, label_rows):
    return make_dataframe(spark, [(*row, 0) for row in label_rows], SCHEMAS["labels"])


def compute_cutoffs(spark, samples, alpha=0.1):
    """Calibrate one rule on (stratum, level, quality, key) samples and return each stratum's cutoff."""
    rows = [
        (n, key, stratum, [level], False)
        for n, (stratum, level, _, key) in enumerate(samples)
    ]
    labels_df = labels(spark, [(n, sample[2]) for n, sample in enumerate(samples)])
    thresholds_df = calibrate_thresholds(
        make_dataframe(spark, rows, SIGNALS_SCHEMA), labels_df, alpha, 0.05
    )
    return dict(collect_rows(thresholds_df.select("stratum", "rung")))


def stratum(name, good_levels, bad_levels):
    labeled_levels = [(level, 1) for level in good_levels] + [
        (level, 0) for level in bad_levels
    ]
    return [
        (name, level, quality, key)
        for key, (level, quality) in enumerate(labeled_levels)
    ]


def test_query_matches_reference_counts_and_rejects_low_quality_documents(
    spark, sample_dir, assert_native
):
    result_df = document_quality(spark, sample_dir)
    assert_native(result_df)
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        result_df.drop("kept", "cutoff"),
        [(i, *reference_base_counts(text)) for i, text in rows],
    )
    quality_by_id = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    rejected_by_cutoff = collect_rows(result_df.filter("NOT (kept OR base_failed)"))
    rejected_counts = Counter(quality_by_id.get(row[0]) for row in rejected_by_cutoff)
    assert rejected_counts[0] > 10 * rejected_counts[1] and rejected_counts[None] > 0
    assert result_df.filter("kept AND base_failed").count() == 0


def test_unlabeled_edge_cases_fall_back_to_base_rules(spark, as_if_large):
    ngram = make_random_text(1, 5)
    filler = make_random_text(2, 40)
    texts = [
        make_random_text("long", 100_000) + f" {ngram} x {ngram}",
        f"{ngram} {filler} {ngram}",
        "a " * 6,
    ]
    texts += [
        f"{ngram} {make_random_text(2, 39)} {ngram}",
        "a b\n \n \na b\r\na b\n\na b\x0b#<",
        "a b c d " * 2,
    ]
    rows = with_edge_case_rows(texts)
    result_df = judge_quality(
        with_conflicting_columns(documents(spark, rows)), labels(spark, [])
    )
    expected = [
        (i, *reference_base_counts(text), not reference_base_counts(text)[-1], None)
        for i, text in rows
    ]
    assert_rows_equal(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(documents(spark, []), labels(spark, [(1, 1)])).count() == 0


def test_rules_are_calibrated_per_stratum(spark):
    cases = [(None, str, 1, 70), (None, str.upper, 0, 5), ("loud", str.upper, 1, 70)]
    cases += [("loud", lambda text: text.upper().replace(" ", " | "), 0, 5)]
    cases += [
        ("rare", str, 1, 5),
        ("rare", str.upper, 0, 5),
        (None, str.upper, None, 2),
    ]
    samples = [
        (lang, transform, quality)
        for lang, transform, quality, n in cases
        for _ in range(n)
    ]
    rows = [
        (n, transform(make_random_text(n, 20)), lang)
        for n, (lang, transform, _) in enumerate(samples)
    ]
    label_rows = [(n, sample[2]) for n, sample in enumerate(samples)] + [
        (0, 0),
        (None, 1),
    ]
    result_df = judge_quality(
        documents(spark, rows), labels(spark, label_rows), "lang", 0.1
    )
    expected = [
        (n, quality == 1 or lang == "rare")
        for n, (lang, _, quality) in enumerate(samples)
    ]
    assert_rows_equal(result_df.select("doc_id", "kept"), expected)


def test_more_strata_require_more_distinct_labeled_samples(spark):
    # With no false rejections, 29 labels reach significance at 0.05 and 39 at 0.05 / 3.
    assert compute_cutoffs(spark, stratum("a", [1] * 29, [9])) == {"a": 9}
    samples = (
        stratum("a", [1] * 38, [9])
        + stratum("b", [1] * 39, [9])
        + stratum("c", [1], [9]) * 99
    )
    assert compute_cutoffs(spark, samples) == {"b": 9}


def test_skips_better_cutoff_that_fails_significance_test(spark):
    # At most 4 of 100 good documents may be rejected: P(X <= 4) is 0.024 and P(X <= 5) is 0.058.
    assert compute_cutoffs(spark, stratum("a", range(100), [*range(50, 100)] * 3)) == {
        "a": 96
    }


@pytest.mark.parametrize("chance", [Fraction(1, 20), Fraction(1, 2)])
def test_binomial_cdf_matches_exact_values(spark, chance):
    cases = [(0, 1), (0, 59), (3, 10), (10, 10), (80, 2000), (990, 2000)]
    cdf_col = binomial_cdf(col("k"), col("n"), float(chance))
    for k, n, actual in collect_rows(
        make_dataframe(spark, cases, "k long, n long").withColumn("tail", cdf_col)
    ):
        terms = (
            math.comb(n, i) * chance**i * (1 - chance) ** (n - i) for i in range(k + 1)
        )
        assert actual == pytest.approx(float(sum(terms)), rel=1e-9, abs=0)
