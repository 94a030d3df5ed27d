"""Tests that chunked token counts match tokenizing each document in full."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm.queries import BYTE_TOKENIZER, document_token_counts
from emberline.llm.tables import tokenizer_file
from emberline.llm.token_counts import STABLE_BOUNDARY, count_tokens, load_tokenizer
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    make_random_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [
    "the",
    "a",
    "'s",
    "'",
    "ll",
    "12",
    "!",
    ".",
    "é",
    "à",
    "語",
    "。",
    "🔥",
    "\x1c",
    "<|",
]
FRAGMENTS += [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u205f",
    "\u3000",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_file(BYTE_TOKENIZER))


def encode_token_ids(tokenizer, text):
    return tokenizer.tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_token_counts(tokenizer, rows):
    return [
        (i, len((text or "").encode()), len(encode_token_ids(tokenizer, text)))
        for i, text in rows
    ]


def test_query_matches_reference_token_counts(spark, sample_dir, tokenizer):
    expected = reference_token_counts(
        tokenizer, read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    result_df = document_token_counts(spark, sample_dir).drop("n_chunks")
    assert_rows_equal(result_df, [(*row, row[2] > 512) for row in expected])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_splitting_at_any_stable_boundary_preserves_token_ids(tokenizer, text):
    for offset in (match.start() for match in STABLE_BOUNDARY.finditer(text)):
        concatenated_ids = encode_token_ids(
            tokenizer, text[:offset]
        ) + encode_token_ids(tokenizer, text[offset:])
        assert concatenated_ids == encode_token_ids(tokenizer, text)


def test_deduplicated_word_encoding_matches_full_text_encoding(tokenizer):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices([*FRAGMENTS, SPECIAL_TOKEN], k=n % 30)) for n in range(3000)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        encode_token_ids(tokenizer, t) for t in texts
    ]


def test_edge_case_counts_are_exact_across_chunk_boundaries(
    spark, tokenizer, as_if_large
):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices([*FRAGMENTS, SPECIAL_TOKEN], k=n * 9))
        for n in range(60, 0, -1)
    ]
    texts += [
        SPECIAL_TOKEN * 40,
        "語" * 500,
        " " * 700,
        "a" * 96,
        "a" * 97,
        make_random_text("long", 20_000),
    ]
    rows = with_edge_case_rows(texts)
    result_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer, 64, 32
    )
    assert_rows_equal(
        result_df.drop("n_chunks"), reference_token_counts(tokenizer, rows)
    )


def test_chunk_overlaps_expand_only_as_needed(spark, tokenizer):
    rows = [
        (0, "ab " * 1000),
        (1, "ab " * 300 + "x" * 210 + " ab" * 630),
        (2, "x" * 3000),
    ]
    result_df = count_tokens(documents(spark, rows), tokenizer, 1000, 32)
    assert_rows_equal(
        result_df,
        [
            (*row, n)
            for row, n in zip(reference_token_counts(tokenizer, rows), (3, 3, 1))
        ],
    )


def test_empty_input_returns_no_counts(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).count() == 0


def test_rejects_unsupported_tokenizer_and_insufficient_overlap(spark, tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="overlap"):
        count_tokens(documents(spark, []), tokenizer, 1000, 8)
