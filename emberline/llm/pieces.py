"""SentencePiece encoding using unigram Viterbi search (Kudo, 2018), and decoding.

The `sentencepiece` package loads the model and normalises text. The search is implemented here
using a double-array trie of the pieces, vectorised across all distinct words in a block.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from emberline.llm.blocks import encode_by_word, map_texts, get_bytes_and_offsets
from emberline.llm.double_array import NO_VALUE, DoubleArrayTrie
from emberline.llm.text import sanitize_text

SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
FALLBACK_PENALTY = 10.0

_BLOCK_BYTES = 4 * 2**20
_LATTICE_BYTES = 2**16


@dataclass(frozen=True)
class UnigramModel:
    """A piece vocabulary with log scores. `scores` ends with a -inf sentinel for `NO_VALUE`."""

    processor: SentencePieceProcessor
    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    spans_words: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece IDs of each text's best segmentation; the longer last piece wins ties."""
        normalised = pa.array(
            map(self._normalise, texts.to_pylist()), pa.large_string()
        )
        return (
            self._search(normalised)
            if self.spans_words
            else encode_by_word(normalised, self._search)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each ID list to text, mapping space markers to spaces and byte pieces to bytes."""
        flat_ids = ids.flatten().fill_null(NO_VALUE).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.processor.unk_id(),
        )
        data, piece_offsets = get_bytes_and_offsets(self.surfaces.take(valid_ids))
        text_offsets = piece_offsets[
            np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        ]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        )
        # Strip the dummy prefix added by the model, but preserve any other leading space.
        first_ids = np.append(valid_ids, 0)[
            np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1
        ]
        may_have_prefix = ~np.isin(first_ids, [self.processor.unk_id(), *self.byte_ids])
        prefixes = np.where(may_have_prefix, self._normalise("a").removesuffix("a"), "")
        return pa.array(map(str.removeprefix, texts, prefixes), pa.string())

    def _normalise(self, text: str) -> str:
        """Apply the model's normalisation and replace space markers with spaces.

        A literal marker in the input stays distinct from spaces and is encoded with byte fallback,
        unless normalisation otherwise changes the text.
        """
        normalised = self.processor.normalize(text).replace(SPACE_MARKER, " ")
        if SPACE_MARKER in text and normalised.endswith(
            text.replace(SPACE_MARKER, " ")
        ):
            return normalised[: -len(text)] + text
        return normalised

    def _search(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        ids_by_end = np.full(len(data) + 1, NO_VALUE, np.int32)
        start, window_size = 0, _LATTICE_BYTES
        while start < len(data):
            stop = min(start + window_size, len(data))
            lattice, split_points = self._lattice(
                data[start:stop], np.append(is_boundary[start:stop], True)
            )
            if stop < len(data):
                split_points = split_points[
                    split_points <= window_size - self.trie.depth
                ]
            if len(split_points):
                self._viterbi(lattice, split_points, ids_by_end[start:])
                start = start + split_points[-1]
                window_size = _LATTICE_BYTES
            else:
                window_size *= 2
        ends = np.flatnonzero(ids_by_end != NO_VALUE)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, offsets, "right"), ids_by_end[ends]
        )

    def _lattice(
        self, data: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece IDs indexed by [end, length - 1], and the offsets that no piece crosses."""
        lattice = np.full((len(data) + 1, self.trie.depth), NO_VALUE, np.int32)
        lattice[1:, 0] = self.byte_ids[data]
        offsets = np.arange(1, len(data) + 1)
        max_ends = offsets.copy()
        for length, starts, ids in self.trie.search(data, is_boundary):
            lattice[starts + length, length - 1] = ids
            max_ends[starts] = starts + length
        return lattice, offsets[np.maximum.accumulate(max_ends) == offsets]

    def _viterbi(
        self, lattice: np.ndarray, split_points: np.ndarray, ids_by_end: np.ndarray
    ) -> None:
        """Write the best path's piece IDs to `ids_by_end`, indexed by end offset.

        The search is vectorised across the segments between `split_points`.
        """
        segment_sizes = np.diff(split_points, prepend=0)
        starts = split_points - segment_sizes
        starts_by_size = starts[np.argsort(-segment_sizes)]
        n_longer_than = len(segment_sizes) - np.cumsum(np.bincount(segment_sizes))
        best_scores = np.zeros(len(lattice))
        last_length = np.zeros(len(lattice), np.int64)
        for step in range(1, len(n_longer_than)):
            ends = starts_by_size[: n_longer_than[step - 1]] + step
            lengths = np.arange(min(step, self.trie.depth), 0, -1)
            piece_ids = lattice[ends, len(lengths) - 1 :: -1]
            path_scores = best_scores[ends[:, None] - lengths] + self.scores[piece_ids]
            best_indices = path_scores.argmax(axis=1)
            last_length[ends] = lengths[best_indices]
            # The end of one segment is the start of the next, whose score must remain zero.
            n_active = n_longer_than[step]
            best_scores[ends[:n_active]] = path_scores[
                np.arange(n_active), best_indices[:n_active]
            ]
        while len(split_points):
            ids_by_end[split_points] = lattice[
                split_points, last_length[split_points] - 1
            ]
            split_points = split_points - last_length[split_points]
            split_points, starts = (
                split_points[split_points > starts],
                starts[split_points > starts],
            )


@lru_cache(maxsize=4)
def load_model(path: str) -> UnigramModel:
    """Load a SentencePiece model, which must have byte fallback enabled.

    Unigram model scores are log probabilities. BPE model scores are integer merge ranks, which are
    converted to log probabilities using Zipf's law. BPE piece IDs keep their meaning, but the
    Viterbi segmentation may differ from the one produced by applying the merges.
    """
    processor = SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    )
    if processor.unk_id() in byte_ids:
        raise ValueError(f"{path} has no byte fallback")
    special_surfaces = {
        i: b"" for i in ids if processor.is_control(i) or processor.is_unused(i)
    }
    special_surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids.tolist())}
    special_surfaces[processor.unk_id()] = UNKNOWN_SURFACE.encode()
    surfaces = [
        special_surfaces.get(
            i, processor.id_to_piece(i).replace(SPACE_MARKER, " ").encode()
        )
        for i in ids
    ]
    regular_ids = [i for i in ids if i not in special_surfaces]
    scores = np.full(len(ids) + 1, -np.inf)
    scores[regular_ids] = _log_scores(
        np.array([processor.get_score(i) for i in regular_ids])
    )
    # Apply the byte fallback penalty once per character, on its leading byte.
    scores[byte_ids] = scores[regular_ids].min() - FALLBACK_PENALTY
    scores[byte_ids[0x80:0xC0]] = 0
    trie = DoubleArrayTrie.build({surfaces[i]: i for i in regular_ids})
    spans_words = any(b" " in surfaces[i].lstrip(b" ") for i in regular_ids)
    surfaces = pa.array(surfaces, pa.large_binary())
    return UnigramModel(processor, trie, scores, byte_ids, surfaces, spans_words)


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode the full `text` of every row, including duplicates, without a shuffle.

    Returns `doc_id`, `piece_ids`, `n_pieces`, `n_byte_pieces`, the best path's `log_score`, and
    `lossless`, which is true if the text round-trips through decoding. Null text is treated as
    empty and has no pieces. Null document IDs are preserved, and empty input yields no rows.
    """
    is_byte = np.isin(np.arange(len(model.scores)), model.byte_ids).astype(np.int64)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        piece_counts = np.diff(offsets).astype(np.int64)

        def sum_per_doc(values_by_id: np.ndarray) -> np.ndarray:
            return np.where(
                piece_counts,
                np.add.reduceat(np.append(values_by_id[flat_ids], 0), offsets[:-1]),
                0,
            )

        lossless = pc.equal(model.decode(ids), texts)
        return [
            ids,
            piece_counts,
            sum_per_doc(is_byte),
            sum_per_doc(model.scores).round(6),
            lossless,
        ]

    encoding_schema = (
        "piece_ids array<int>, n_pieces long, n_byte_pieces long, log_score double"
    )
    df = docs.select("doc_id", sanitize_text().alias("text"))
    return map_texts(
        df, encode_batch, f"{encoding_schema}, lossless boolean", _BLOCK_BYTES
    )


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's `piece_ids`, returning `doc_id` and `text`.

    A null list decodes to empty text, and control pieces are dropped. Null or unknown piece IDs
    decode to `UNKNOWN_SURFACE`, and invalid UTF-8 bytes to replacement characters.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.select("doc_id", decode("piece_ids").alias("text"))


def _log_scores(scores: np.ndarray) -> np.ndarray:
    if (scores != scores.round()).any():
        return scores
    ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
    return -np.log(ranks * (1 / ranks).sum())
