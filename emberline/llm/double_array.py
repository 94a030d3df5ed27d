"""A double-array trie (Aoe, 1989) with vectorized search from every offset of a text."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

NO_VALUE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State `s` transitions on byte `b` to `t = base[s] + b` if `check[t] == s`. The root is 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie, assigning each state the lowest base where all child slots are free."""
        base, check, value = {}, {}, {}
        free_slots = ~1
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            valid_bases = ~0
            for byte in children:
                valid_bases &= free_slots >> byte
            base[state] = (valid_bases & -valid_bases).bit_length() - 1
            for byte, group in children.items():
                slot = base[state] + byte
                free_slots ^= 1 << slot
                check[slot] = state
                stack.append((slot, depth + 1, group))
        arrays = np.full((3, max(base.values()) + 256), NO_VALUE, np.int32)
        for array, cells in zip(arrays, (base, check, value)):
            array[list(cells)] = list(cells.values())
        return cls(*arrays, depth=max(map(len, entries), default=0))

    def search(
        self, data: np.ndarray, is_boundary: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, values) for the keys found in `data`, shortest first.

        Matches never cross an offset flagged in `is_boundary`, which must flag the end of `data`.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        for length in range(1, self.depth + 1):
            next_states = self.base[states] + data[starts + (length - 1)]
            valid = np.flatnonzero(self.check[next_states] == states)
            starts, states = starts[valid], next_states[valid]
            values = self.value[states]
            matches = np.flatnonzero(values != NO_VALUE)
            yield length, starts[matches], values[matches]
            active = np.flatnonzero(~is_boundary[starts + length])
            starts, states = starts[active], states[active]
