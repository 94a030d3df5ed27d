"""Tests for secret scanning. All keys, passwords and addresses are fake."""

import random
import re
from hashlib import sha256

import pytest

from emberline.llm.credentials import find_secrets, link_credential_parts
from emberline.llm.queries import document_secrets
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_dataframe

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_ACCESS_KEY = "AKIA" + "MADEUP" * 3
FAKE_SECRET = "MadeUp0" * 6
FRAGMENTS = [
    "PassWord",
    "token",
    "api_key",
    "ſecret",
    "=",
    ":",
    " ",
    '"',
    "abcde",
    "f",
    "é",
    "🔥",
]
FRAGMENTS += ["AKIA", "MADEUP12", "0123456789ab", "\n", "user", "://"]


def reference_spans(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def test_document_secrets_matches_reference(spark, sample_dir):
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

    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        document_secrets(spark, sample_dir), [build_expected_row(*row) for row in rows]
    )


def test_find_secrets_matches_reference_on_edge_cases(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=80)) for _ in range(400)]
    rows = with_edge_case_rows(
        [*texts, "a" * 300_000, "Z" * 300_000, "user=al token=abcdef " * 5000]
    )
    results = collect_rows(
        find_secrets(with_conflicting_columns(documents(spark, rows)))
    )
    direct_matches = [
        (i, [tuple(s.values())[:3] for s in spans if not s["inferred"]])
        for i, spans in results
    ]
    assert sorted(direct_matches, key=repr) == sorted(
        ((i, reference_spans(text)) for i, text in rows), key=repr
    )


def test_reports_weak_matches_only_when_they_complete_a_credential(spark, as_if_large):
    url = "mysql://ann:made-up@db.invalid/shop"
    config_lines = "DEBUG=1\n" * 2000
    cases = {
        f"🔥 {FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [FAKE_SECRET],
        "host=db.invalid;uid=ann;pwd=m4de": ["host=db.invalid", "uid=ann", "pwd=m4de"],
        f"user: ann\npassword: {FAKE_SECRET}": ["user: ann"],
        f"connect to {url}": ["ann", "made-up", "db.invalid/shop"],
        f"{FAKE_SECRET} pwd=m4de": [],
        "user=ann https://api.invalid/v1": [],
        f"see https://docs.invalid/{FAKE_SECRET} and https://www.invalid/": [],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET}": [],
        "user=ann\n[other]\npwd=m4de": [],
        f"{FAKE_ACCESS_KEY}{' ' * 256}{FAKE_SECRET}": [FAKE_SECRET],
        f"{FAKE_ACCESS_KEY}{' ' * 257}{FAKE_SECRET}": [FAKE_SECRET],
        f"user=ann\n{config_lines}pwd=m4de": ["user=ann", "pwd=m4de"],
        f"user=ann\n{config_lines}\npwd=m4de": [],
    }
    texts = [*cases] * 2
    results = collect_rows(find_secrets(documents(spark, list(enumerate(texts)))))
    assert len(results) == len(texts)
    for doc_id, spans in results:
        text = texts[doc_id]
        assert [text[s["start"] : s["end"]] for s in spans if s["inferred"]] == cases[
            text
        ]


@pytest.mark.parametrize("reach", [25, None])
def test_interval_join_matches_brute_force(spark, reach):
    rng = random.Random(10)
    kinds = ["identifier", "secret", "endpoint", "access", "break"]
    parts = [
        (key, start, start + rng.choice([2, 9, 70]), rng.choice(kinds))
        for key in range(20)
        for start in rng.sample(range(900), 30)
    ]

    def is_reported(key, start, end, kind):
        breaks = [p[1] for p in parts if p[0] == key and p[3] == "break"]
        candidates = [p for p in parts if p[0] == key and p[3] != "break"]
        candidates = [
            p
            for p in candidates
            if not any(min(start, p[1]) < b < max(start, p[1]) for b in breaks)
        ]
        counterparts = [
            p for p in candidates if (p[3] == "secret") != (kind == "secret")
        ]
        gaps = [max(p[1] - end, start - p[2]) for p in counterparts]
        is_linked = any(gap >= 0 and (reach is None or gap <= reach) for gap in gaps)
        return is_linked and not any(
            p[3] == "access" and p[1] < end <= p[2] for p in candidates
        )

    expected = [part for part in parts if part[3] in kinds[:3] and is_reported(*part)]
    parts_df = make_dataframe(spark, parts, "key int, start int, end int, kind string")
    assert len(expected) > 20
    assert_rows_equal(link_credential_parts(parts_df, reach), expected)


def test_empty_input_returns_no_spans(spark):
    assert find_secrets(documents(spark, [])).count() == 0
