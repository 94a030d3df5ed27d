"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram vector binds (multiplies) its letter
vectors, each rotated by its position, and a text vector bundles (sums) its trigram vectors. A
language's prototype is the sum of its text vectors, and a text is assigned to the prototype with
the highest cosine similarity.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, sort_array, struct

from emberline.llm.blocks import BLOCK_BYTES, block_slices, splitmix64, apply_text_udf
from emberline.llm.text import pack_rows, sanitize_text
from emberline.sources.scratch import materialize

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_SPACE = 0x20
_TEXT_BATCH_SIZE = 1024
_NGRAM_BATCH_SIZE = 512
_STRETCH = 2 * BLOCK_BYTES


@dataclass(frozen=True)
class LanguagePrototypes:
    """The fitted languages in alphabetical order, with one row of `vectors` per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguagePrototypes:
    """Fit one prototype per `lang` by summing the vectors of its `text` values.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Each
    task emits one partial sum per language. The sums are integers, so they do not depend on
    partitioning. To bound the model size, more than `MAX_LANGUAGES` labels raise a `ValueError`.
    """
    if dimensions % 64 or dimensions < 64 * _NGRAM_SIZE:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for block_slice in block_slices(batch["text"], BLOCK_BYTES):
                labels = batch["lang"][block_slice].dictionary_encode()
                texts = batch["text"][block_slice].to_pylist()
                label_ids = labels.indices.to_numpy()
                block_sums = sum_trigram_vectors(texts, label_ids, dimensions).astype(
                    np.int64
                )
                for language, vector in zip(labels.dictionary.to_pylist(), block_sums):
                    sums[language] += vector
        for language, vector in sums.items():
            columns = [[language] * dimensions, np.arange(dimensions), vector]
            yield pa.record_batch(columns, ["lang", "axis", "value"])

    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        sum_partition, "lang string, axis long, value long"
    )
    totals = partial_sums.groupBy("lang", "axis").agg(F.sum("value").alias("value"))
    vector = sort_array(collect_list(struct("axis", "value")))["value"]
    prototypes = totals.groupBy("lang").agg(vector.alias("vector"))
    prototypes = materialize(
        prototypes.filter(exists("vector", lambda value: value != 0))
    )
    if prototypes.count() > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} languages")
    rows = sorted(prototypes.collect())
    vectors = np.array([row.vector for row in rows], float).reshape(-1, dimensions)
    return LanguagePrototypes(tuple(row.lang for row in rows), vectors)


def predict_language(text: Column, prototypes: LanguagePrototypes) -> Column:
    """Return a struct of `lang_pred` and `score`, the cosine similarity to its prototype (0 to 1).

    Ties are broken alphabetically. Texts with no letters get `und` with score 0, as do all texts
    if the model has no languages.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    unit_prototypes = _normalize_rows(prototypes.vectors)

    def predict_batch(texts: pa.Array) -> pa.Array:
        profiles = sum_trigram_vectors(
            texts.to_pylist(), np.arange(len(texts)), unit_prototypes.shape[1]
        )
        similarities = _normalize_rows(profiles) @ unit_prototypes.T
        label_ids = np.where(
            profiles.any(axis=1),
            similarities.argmax(axis=1) if similarities.size else -1,
            -1,
        )
        score = similarities.max(axis=1, initial=0).round(12)
        columns = [pa.array(labels[label_ids], pa.string()), pa.array(score)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def predict_block(texts: pa.Array) -> pa.Array:
        starts = range(0, len(texts), _TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [predict_batch(texts.slice(start, _TEXT_BATCH_SIZE)) for start in starts]
        )

    return apply_text_udf(predict_block, "lang_pred string, score double", text)


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, including duplicates.

    Each prediction depends only on the row's full text. Null and empty texts get `und`, null IDs
    are preserved, and empty input produces empty output.
    """
    prediction = predict_language(sanitize_text(), prototypes)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_known_languages(
    docs: DataFrame, prototypes: LanguagePrototypes, min_score: float = 0.1
) -> DataFrame:
    """Keep rows whose text matches a fitted language, preserving all columns.

    Unrelated texts score about 1 / sqrt(dimensions), well below `min_score`. Null texts and texts
    with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not prototypes.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    scored = pack_rows(docs, verdict=predict_language(sanitize_text(), prototypes))
    is_known = (col("verdict.lang_pred") != UNDETERMINED) & (
        col("verdict.score") >= min_score
    )
    return scored.filter(is_known).select("row.*")


def sum_trigram_vectors(
    texts: Sequence[str], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of each text into the output row given by `group_ids`.

    Each trigram is weighted by the square root of its count in the text, rounded up, so that one
    repeated word cannot dominate. Each distinct trigram is encoded once and accumulated by matrix
    multiplication.
    """
    trigrams, trigram_ids, text_ids, counts = _count_trigrams(texts)
    weights = np.ceil(np.sqrt(counts))
    rows = group_ids[text_ids]
    sums = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(trigrams), _NGRAM_BATCH_SIZE):
        vectors = trigram_vectors(
            trigrams[start : start + _NGRAM_BATCH_SIZE], dimensions
        )
        batch_slice = slice(
            *np.searchsorted(trigram_ids, [start, start + _NGRAM_BATCH_SIZE])
        )
        flat_indices = (
            rows[batch_slice] * len(vectors) + trigram_ids[batch_slice] - start
        )
        weight_matrix = np.bincount(
            flat_indices, weights[batch_slice], len(sums) * len(vectors)
        )
        weight_matrix = weight_matrix.reshape(len(sums), -1).astype(np.float32)
        nonzero_rows = np.flatnonzero(weight_matrix.any(axis=1))
        sums[nonzero_rows] += weight_matrix[nonzero_rows] @ vectors
    return sums


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the bipolar vector of each trigram, given as three packed 21-bit code points.

    Signs are bit-packed during binding, so XOR is equivalent to elementwise multiplication.
    """
    word_indices = np.arange(dimensions // 64)
    packed = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for position in range(_NGRAM_SIZE):
        letters = (trigrams >> (position * _LETTER_BITS)) & (2**_LETTER_BITS - 1)
        packed ^= np.roll(
            splitmix64(letters[:, None] * len(word_indices) + word_indices),
            position,
            axis=1,
        )
    return (1 - 2 * np.unpackbits(packed.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _count_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return the distinct trigrams and parallel (trigram ID, text ID, count) arrays, by trigram ID.

    Counting is done in chunks, so a very long text needs little memory beyond its own size.
    """
    stream, stream_text_ids = _letter_stream(texts)
    chunks = (
        slice(start, start + _STRETCH + 2) for start in range(0, len(stream), _STRETCH)
    )
    chunk_counts = [
        _count_chunk_trigrams(stream[chunk], stream_text_ids[chunk], len(texts))
        for chunk in chunks
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    codes, text_ids, counts = map(
        np.concatenate, zip(*((c[0][c[1]], *c[2:]) for c in chunk_counts))
    )
    trigrams, trigram_ids = np.unique(codes, return_inverse=True)
    pairs, pair_ids = np.unique(
        trigram_ids * len(texts) + text_ids, return_inverse=True
    )
    return trigrams, *np.divmod(pairs, len(texts)), np.bincount(pair_ids, counts)


def _count_chunk_trigrams(
    stream: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    code_points = stream.astype(np.int64)
    is_same_text = text_ids[:-2] == text_ids[2:]
    codes = (
        (code_points[:-2] << (2 * _LETTER_BITS))
        | (code_points[1:-1] << _LETTER_BITS)
        | code_points[2:]
    )
    trigrams = pa.array(codes[is_same_text]).dictionary_encode()
    pairs = (
        trigrams.indices.to_numpy().astype(np.int64) * n_texts
        + text_ids[2:][is_same_text]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return trigrams.dictionary.to_numpy(), *np.divmod(pairs, n_texts), counts


def _letter_stream(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and their text IDs, collapsing non-letter runs to one space."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    unique_code_points = pa.array(code_points).unique().to_numpy()
    letter_lookup = np.zeros(unique_code_points.max() + 1, bool)
    letter_lookup[unique_code_points] = [
        chr(code_point).isalpha() for code_point in unique_code_points
    ]
    is_letter = letter_lookup[code_points]
    starts = np.cumsum([0, *map(len, padded[:-1])])
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    lengths = [
        np.count_nonzero(text_mask) for text_mask in np.split(keep_mask, starts[1:])
    ]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    return np.where(is_letter, code_points, _SPACE)[keep_mask], text_ids


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
