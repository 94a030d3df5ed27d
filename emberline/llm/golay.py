"""Fuzzy hashing with the binary Golay code: similar 23-bit words share a codeword index.

This is a perfect code: every word is within Hamming distance 3 of exactly one of the 4,096
codewords. A word at distance 3 from its nearest codeword is at distance 4 from five others.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_NEIGHBORS = 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of weight <= 4, by weight and padded with the first."""
    bit_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    errors_by_syndrome = [[] for _ in range(2**_CHECK_BITS)]
    for error, syndrome in zip(errors, compute_syndromes(errors)):
        errors_by_syndrome[syndrome].append(error)
    return np.array(
        [row + row[:1] * (_MAX_NEIGHBORS - len(row)) for row in errors_by_syndrome]
    )


_SYNDROME_TABLE = _build_syndrome_table()


def nearest_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within Hamming distance 4 of each word, nearest first.

    Each row is padded to six entries by repeating the nearest index. If two words differ by at
    most one bit, the first index of each appears among the indices of the other.
    """
    return (words[:, None] ^ _SYNDROME_TABLE[compute_syndromes(words)]) >> _CHECK_BITS
