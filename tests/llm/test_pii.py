"""Tests for rule-based and contextual PII detection. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from emberline.llm.pii import BootstrapConfig, find_personal_data, redact_personal_data
from emberline.llm.queries import document_personal_data
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    make_random_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal, collect_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * d, 10)) for d in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and checksum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "x.example",
    "_",
    "+",
    "+1 (555) ",
    "010-0100",
    ".",
    " ",
    "-",
    "7",
]
FRAGMENTS += [
    "192.0.2.1",
    "0255",
    "256",
    "4111 1111 1111 1111",
    "0" * 12,
    "🔥",
    "é",
    "\n",
    "٣",
]


def reference_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def inferred(spark, texts, **config_overrides):
    spans_df = find_personal_data(
        documents(spark, list(enumerate(texts))), BootstrapConfig(**config_overrides)
    )
    return sorted(
        (texts[doc_id][span["start"] : span["end"]], span["kind"])
        for doc_id, spans in collect_rows(spans_df)
        for span in spans
        if span["inferred"]
    )


def make_texts_with_context(prefix, values):
    return [
        f"{make_random_text((prefix, v), 4)} {prefix} {v} {make_random_text((v, prefix), 4)}"
        for v in values
    ]


SEED_PHONES = [f"+1 555 010 010{n}" for n in range(9)]
UNSEEN_PHONES = [f"(555) 010-020{n}" for n in range(4)]


def test_query_matches_reference_rules(spark, sample_dir, assert_native):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (sum(span[2] == kind for span in spans) for kind in RULES)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = document_personal_data(spark, sample_dir)
    assert_native(result_df)
    assert_rows_equal(
        result_df,
        [
            build_expected_row(*r)
            for r in read_table_rows(sample_dir, "documents", "doc_id", "text")
        ],
    )


def test_edge_cases_match_reference_rules(spark):
    rng = random.Random(8)
    rows = with_edge_case_rows(
        ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    )
    actual = collect_rows(
        find_personal_data(with_conflicting_columns(documents(spark, rows)))
    )
    rule_spans = [
        (i, [tuple(s.values())[:3] for s in spans if not s["inferred"]])
        for i, spans in actual
    ]
    assert sorted(rule_spans, key=repr) == sorted(
        ((i, reference_spans(text)) for i, text in rows), key=repr
    )


def test_redaction_handles_long_runs_and_many_spans(spark):
    clean_texts = [
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "1" * 200_000,
        "+1" + "(" * 200_000,
    ]
    texts = [*clean_texts, "x@" + "a." * 100_000 + "b", "🔥 192.0.2.1 " * 10_000]
    redacted_df = redact_personal_data(documents(spark, list(enumerate(texts))))
    expected = [*clean_texts, "[EMAIL]", "🔥 [IP] " * 10_000]
    assert_rows_equal(redacted_df.select("doc_id", "text"), enumerate(expected))


def test_bootstrapping_infers_unseen_identifiers_transitively(spark, as_if_large):
    texts = make_texts_with_context(
        "mobile:", SEED_PHONES + UNSEEN_PHONES
    ) + make_texts_with_context("Handy", [*UNSEEN_PHONES, "0171-5550100"])
    texts += make_texts_with_context("or", ["0171-5550100"]) + make_texts_with_context(
        "order", [f"2024-000{n}" for n in range(5)]
    )
    expected = sorted(
        (value, "phone") for value in [*UNSEEN_PHONES, "0171-5550100"] * 2
    )
    assert inferred(spark, texts) == expected


def test_bootstrap_step_count_limits_drift(spark):
    texts = make_texts_with_context(
        "mobile:", SEED_PHONES + UNSEEN_PHONES
    ) + make_texts_with_context("Handy", [*UNSEEN_PHONES, "0171-5550100"])
    assert {value for value, _ in inferred(spark, texts, steps=1)} == set(UNSEEN_PHONES)


def test_bootstrapping_ignores_common_words_duplicates_and_low_precision_contexts(
    spark,
):
    texts = make_texts_with_context("the", [*SEED_PHONES, "v1.2.3-beta"]) + [
        "the end " * 50
    ]
    texts += (
        make_texts_with_context("fax", [SEED_PHONES[0], SEED_PHONES[1], "2024-0001"])
        * 20
    )
    texts += make_texts_with_context(
        "item", SEED_PHONES[:3] + [f"AB-{n:05d}" for n in range(40)]
    )
    assert inferred(spark, texts) == []


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    cases = [
        ("é🔥 a@b.example\ufeff and 192.0.2.1", "é🔥 [EMAIL]\ufeff and [IP]"),
        ("192.0.2.1@b.example, +000000000000!", "[EMAIL], [PHONE]!"),
        *zip(
            make_texts_with_context("mobile:", SEED_PHONES + UNSEEN_PHONES[:1]),
            [None] * 10,
        ),
    ]
    cases = [
        (text, masked or re.sub(r"[+(].*\d", "[PHONE]", text)) for text, masked in cases
    ]
    rows = [(n, text, "en", "web", -1) for n, (text, _) in enumerate(cases)]
    clean_rows = [
        (None, None, None, None, None),
        (0, "version 2.0", None, None, -1),
    ] * 2
    docs_df = with_conflicting_columns(documents(spark, rows + clean_rows))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (n, masked, "en", "web", len(masked)) for n, (_, masked) in enumerate(cases)
    ]
    assert_rows_equal(redacted_df.select(docs_df.columns[:5]), expected + clean_rows)


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
