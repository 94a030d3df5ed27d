"""Group the long substrings of concatenated token streams using a suffix array."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from emberline.llm.blocks import splitmix64

_HASH_BASE = np.uint64(0xD1342543DE82EF95)


class Intervals(NamedTuple):
    """Occurrences grouped by substring.

    The substring with hash `labels[i]` occurs at the `starts` and `lengths` in the slice
    `bounds[i]:bounds[i + 1]`.
    """

    labels: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def suffix_array(stream: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by at least the first `depth` tokens, using prefix doubling."""
    rank = np.unique(stream, return_inverse=True)[1] + 1
    prefix_length = 1
    while prefix_length < min(depth, len(stream)):
        next_rank = np.append(rank[prefix_length:], np.zeros(prefix_length, rank.dtype))
        rank = (
            np.unique(rank * (len(stream) + 1) + next_rank, return_inverse=True)[1] + 1
        )
        prefix_length *= 2
    return np.argsort(rank, kind="stable")


def group_long_substrings(
    stream: np.ndarray,
    weights: np.ndarray,
    segment_ids: np.ndarray,
    min_weight: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Intervals:
    """Group the shortest substrings of at least `min_weight` that start or end at each token.

    These substrings tile every longer repeat, so they cover exactly the same tokens. No substring
    crosses a boundary in `segment_ids`. Equal substrings are adjacent in the suffix array and their
    hash depends only on their tokens, so intervals from different suffix arrays can be merged.
    If `hash_filter` is given, only tokens covered by the substrings it accepts are sorted.
    """
    substrings = hash_substrings(stream, weights, segment_ids, min_weight)
    selection = hash_filter(substrings[-1]) if hash_filter else slice(None)
    starts, lengths, hashes = (column[selection] for column in substrings)
    start_counts = np.bincount(starts, minlength=len(stream) + 1)
    end_counts = np.bincount(starts + lengths, minlength=len(stream) + 1)
    is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    rank = np.zeros(len(stream), np.int64)
    rank[is_covered] = np.argsort(
        suffix_array(stream[is_covered], lengths.max(initial=1))
    )
    order = np.argsort(lengths * len(stream) + rank[starts])
    starts = starts[order]
    lengths = lengths[order]
    hashes = hashes[order]
    is_group_start = np.diff(lengths, prepend=0) != 0
    for offset in range(lengths.max(initial=0)):
        first_active = np.searchsorted(lengths, offset, "right")
        tokens = stream[starts[first_active:] + offset]
        is_group_start[first_active + 1 :] |= tokens[1:] != tokens[:-1]
    bounds = np.append(np.flatnonzero(is_group_start), len(starts))
    return Intervals(hashes[is_group_start], bounds, starts, lengths)


def hash_substrings(
    stream: np.ndarray, weights: np.ndarray, segment_ids: np.ndarray, min_weight: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and hash of each substring that `group_long_substrings` groups."""
    starts, lengths = _shortest_substrings(weights, segment_ids, min_weight)
    order = np.argsort(lengths.astype(np.min_scalar_type(min_weight)), kind="stable")
    starts, lengths = starts[order], lengths[order]
    hashes = lengths.astype(np.uint64)
    for offset in range(lengths.max(initial=0)):
        first_active = np.searchsorted(lengths, offset, "right")
        hashes[first_active:] *= _HASH_BASE
        hashes[first_active:] += stream[offset:][starts[first_active:]]
    return starts, lengths, splitmix64(hashes).view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative values. Fast when the input is nearly sorted."""
    values = np.sort(values, kind="stable")
    return values[np.diff(values, prepend=-1) != 0]


def _shortest_substrings(
    weights: np.ndarray, segment_ids: np.ndarray, min_weight: int
) -> tuple[np.ndarray, np.ndarray]:
    cum_weights = np.cumsum(weights)
    positions = np.arange(len(weights))
    token_at = np.repeat(positions, weights)
    end_offsets = cum_weights - weights + min_weight - 1
    start_offsets = cum_weights - min_weight
    forward_ends = token_at[end_offsets[end_offsets < len(token_at)]]
    backward_starts = token_at[start_offsets[start_offsets >= 0]]
    ends = positions[len(positions) - len(backward_starts) :]
    is_backward_only = forward_ends[backward_starts] != ends
    starts = np.append(
        positions[: len(forward_ends)], backward_starts[is_backward_only]
    )
    ends = np.append(forward_ends, ends[is_backward_only])
    is_same_segment = segment_ids[starts] == segment_ids[ends]
    return starts[is_same_segment], (ends + 1 - starts)[is_same_segment]
