"""Tests for the tokenizer's trie, Viterbi search (against a reference) and lossless round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import pieces
from emberline.llm.double_array import DoubleArrayTrie
from emberline.llm.pieces import decode_documents, encode_documents, load_model
from emberline.llm.queries import PIECE_MODEL, document_pieces
from emberline.llm.tables import tokenizer_file
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    make_random_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.support.tables import make_dataframe

TOKENIZER_EDGE_CASES = [
    "  two  spaces ",
    "a▁marker ▁",
    "<s> <0x41> <unk>",
    "𠜎 is rare",
    "a" * 300,
    " " * 70,
]


@pytest.fixture(scope="module")
def model():
    return load_model(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def best_score(model):
    """Return a reference Viterbi scorer that uses no trie, word splitting or chunking."""
    normal_piece_ids = model.trie.value[model.trie.value >= 0].tolist()
    scores = {
        model.processor.id_to_piece(i).replace("▁", " "): model.scores[i]
        for i in normal_piece_ids
    }
    fallback_score = min(scores.values()) - pieces.FALLBACK_PENALTY

    def score_best_path(text):
        text, best_scores = f" {text}" if text else "", [0.0]
        for end in range(1, len(text) + 1):
            starts = [i for i in range(max(end - 16, 0), end) if text[i:end] in scores]
            candidate_scores = [best_scores[i] + scores[text[i:end]] for i in starts]
            best_scores.append(
                max([best_scores[-1] + fallback_score, *candidate_scores])
            )
        return best_scores[-1]

    return score_best_path


def test_trie_finds_all_keys_at_all_offsets():
    rng = random.Random(5)
    alphabet = [0, 1, 97, 255]
    keys = {bytes(rng.choices(alphabet, k=rng.randint(1, 5))): n for n in range(150)}
    data = bytes(rng.choices(alphabet, k=400))
    is_boundary = np.arange(401) % 200 == 0
    matches = DoubleArrayTrie.build(keys).search(
        np.frombuffer(data, np.uint8), is_boundary
    )
    assert {
        (size, *hit) for size, starts, values in matches for hit in zip(starts, values)
    } == {
        (len(key), start, value)
        for key, value in keys.items()
        for start in range(400)
        if data.startswith(key, start) and not start < 200 < start + len(key)
    }


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.text() | st.text("the and▁\né") | st.sampled_from(TOKENIZER_EDGE_CASES),
        min_size=1,
    )
)
def test_encoding_is_optimal_and_round_trips(model, best_score, texts):
    ids = model.encode(pa.array(texts))
    assert model.decode(ids).to_pylist() == texts
    for text, piece_ids in zip(texts, ids.to_pylist()):
        assert model.scores[piece_ids].sum() == pytest.approx(best_score(text))
        assert model.processor.decode(piece_ids) == text


@pytest.mark.parametrize("is_plain", [True, False])
def test_unigram_model_matches_sentencepiece(model, tmp_path, is_plain):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(model.processor.serialized_model_proto())
    # Build a synthetic model with the same vocabulary, random log scores and different settings.
    proto.trainer_spec.model_type, rng = proto.trainer_spec.UNIGRAM, random.Random(12)
    for piece in proto.pieces:
        piece.score = -rng.uniform(2, 14)
    if not is_plain:
        proto.pieces[-1].piece, proto.pieces[-1].score = "▁of▁the", -2
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    unigram = load_model(str(tmp_path / "unigram.model"))
    texts = [f"{make_random_text(n, 12)} of the  Straße,\n𠜎 {n}" for n in range(200)]
    expected = unigram.processor.encode(texts)
    assert unigram.spans_words != is_plain
    assert unigram.encode(pa.array(texts)).to_pylist() == expected
    assert unigram.decode(pa.array(expected)).to_pylist() == unigram.processor.decode(
        expected
    )


def test_encoding_is_independent_of_lattice_size(model, monkeypatch):
    texts = pa.array(
        [
            *TOKENIZER_EDGE_CASES,
            make_random_text(1, 300),
            make_random_text(2, 300).replace(" ", ""),
        ]
    )
    expected = model.encode(texts)
    monkeypatch.setattr(pieces, "_LATTICE_BYTES", 64)
    assert model.encode(texts) == expected


def test_document_pieces_is_lossless_and_avoids_shuffle(spark, small_dir, model):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    encoded_df = document_pieces(spark, small_dir)
    rows = collect_rows(encoded_df)
    assert {row[0]: model.processor.decode(row[1]) for row in rows} == texts
    assert all(count == len(ids) and lossless for _, ids, count, *_, lossless in rows)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_edge_case_rows_round_trip(spark, model):
    rows = with_edge_case_rows(
        [make_random_text("long", 200_000), *TOKENIZER_EDGE_CASES, "ab" * 50_000]
    )
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert_rows_equal(
        decode_documents(encoded_df, model), [(i, text or "") for i, text in rows]
    )
    assert encode_documents(documents(spark, []), model).count() == 0


def test_unknown_characters_use_byte_fallback(spark, model, best_score):
    encoded_df = encode_documents(
        documents(spark, [(0, None), (1, "𠜎"), (2, "")]), model
    )
    expected = [(0, 0, 0, 0.0), (1, 5, 4, best_score("𠜎")), (2, 0, 0, 0.0)]
    assert_rows_equal(
        encoded_df.drop("piece_ids", "lossless"), expected, tolerance=1e-6
    )


def test_invalid_ids_decode_to_placeholders(spark, model):
    lead_byte_id = int(model.byte_ids[0xC3])
    id_lists = [None, [], [1, 2], [0], [None], [10**6], [lead_byte_id]]
    encoded_df = make_dataframe(
        spark, list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    )
    expected = ["", "", "", *[pieces.UNKNOWN_SURFACE] * 3, "\ufffd"]
    assert_rows_equal(decode_documents(encoded_df, model), enumerate(expected))
