"""Word segmentation. In scripts written without spaces, each character counts as a word."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

from emberline.llm.blocks import splitmix64

# Inclusive code point ranges.
IDEOGRAPH_RANGES = ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF))
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),  # Thai, Lao, Tibetan and Myanmar
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x1AAF),  # Tai scripts and Buginese
    (0x1B00, 0x1B7F),  # Balinese
    (0x3001, 0x312F),  # East Asian punctuation, kana and Bopomofo
    (0x31A0, 0x31FF),  # Bopomofo and kana extensions
    (0xA000, 0xA4CF),  # Yi
    (0xA980, 0xA9FF),  # Javanese and Myanmar extensions
    (0xAA60, 0xAADF),  # Myanmar extensions and Tai Viet
    (0xFF01, 0xFF9F),  # Full-width forms and half-width kana
    *IDEOGRAPH_RANGES,
)

# A word carries about as much information as 1.5 ideographs, or three kana or Thai letters.
WORD_WEIGHT = 3
_IDEOGRAPH_WEIGHT, _LETTER_WEIGHT = 2, 1
_SPACE = 0x20


class Words(NamedTuple):
    """The offset, first code point, hash and weight of each word in a text."""

    starts: np.ndarray
    initials: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


def split_words(text: str) -> Words:
    """Split `text`, which must start with a word. Each tab and line feed counts as a word."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    weights = _code_point_weights().take(code_points)
    is_space = code_points == _SPACE
    is_standalone = (
        (weights < WORD_WEIGHT)
        | (code_points == ord("\t"))
        | (code_points == ord("\n"))
    )
    is_word_start = (
        (is_standalone | np.roll(is_standalone | is_space, 1))
        & ~is_space
        & (weights > 0)
    )
    is_word_start[1:] |= code_points[:-1] == ord("\n")
    is_word_start[0] = True
    starts = np.flatnonzero(is_word_start)
    lengths = np.diff(starts, append=len(code_points))
    position_deltas = np.ones(len(code_points), np.int64)
    position_deltas[starts] = np.append(0, 1 - lengths[:-1])
    # Each position in a word has a pseudorandom multiplier; spaces contribute zero to the hash.
    hash_terms = splitmix64(np.arange(lengths.max())).take(
        np.cumsum(position_deltas, out=position_deltas)
    )
    hash_terms *= code_points ^ _SPACE
    hashes = splitmix64(np.add.reduceat(hash_terms, starts))
    return Words(
        starts,
        code_points[starts],
        hashes,
        np.maximum(weights[starts], 1).astype(np.int64),
    )


@cache
def _code_point_weights() -> np.ndarray:
    """Return word weights by first code point. Combining marks get 0 to stay with their letter."""
    weights = np.full(0x110000, WORD_WEIGHT, np.uint8)
    for first, last in UNSPACED_SCRIPT_RANGES:
        if (first, last) in IDEOGRAPH_RANGES:
            weights[first : last + 1] = _IDEOGRAPH_WEIGHT
        else:
            categories = (
                unicodedata.category(chr(code_point))
                for code_point in range(first, last + 1)
            )
            weights[first : last + 1] = [
                _LETTER_WEIGHT * (category[0] != "M") for category in categories
            ]
    return weights
