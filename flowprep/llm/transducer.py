"""Deterministic transducers that read many stretches of text side by side.

A transition is one number: the next state times 256, plus the output, plus 128.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def walk(follow: Callable[[np.ndarray, np.ndarray], np.ndarray], symbols: np.ndarray, starts: np.ndarray,
         ends: np.ndarray, states: np.ndarray, emitted: np.ndarray) -> np.ndarray:
    """Advance one automaton over many stretches of ``symbols``, one symbol of each at a time.

    ``follow`` gives the transitions for arrays of states and symbols.  Outputs
    are written to ``emitted`` at each symbol's place.  Returns the state in
    which each stretch ends.
    """
    length = ends - starts
    order = np.argsort(-length, kind="stable")
    place = starts[order]
    state = states[order].astype(np.int64)
    falling = -length[order]
    for t in range(int(length.max(initial=0))):
        live = int(np.searchsorted(falling, -t, side="left"))
        at = place[:live] + t
        found = follow(state[:live], symbols[at])
        state[:live] = found >> 8
        emitted[at] = (found & 255) - 128
    out = np.empty(len(starts), dtype=np.int64)
    out[order] = state
    return out


class GrowingTransitions:
    """Transitions that are worked out when first needed, in a hash table of two arrays.

    ``find`` gives the transition of one state and symbol.
    """

    def __init__(self, find: Callable[[int, int], int]) -> None:
        self.find = find
        self.count = 0
        self._clear(1 << 16)

    def _clear(self, slots: int) -> None:
        self.keys = np.full(slots, -1, dtype=np.int64)
        self.values = np.zeros(slots, dtype=np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.keys).bit_length())).view(np.int64)

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] < 0)
            taken, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self.keys[taken], self.values[taken] = keys[placed], values[placed]
            left = np.ones(len(keys), dtype=bool)
            left[placed] = False
            keys, values, slot = keys[left], values[left], (slot[left] + 1) & (len(self.keys) - 1)

    def _add(self, new: np.ndarray) -> None:
        values = np.array([self.find(key >> 16, key & 0xFFFF) for key in new.tolist()], dtype=np.int32)
        self.count += len(new)
        if 3 * self.count > len(self.keys):
            used = self.keys >= 0
            old = self.keys[used], self.values[used]
            self._clear(4 * len(self.keys))
            self._insert(*old)
        self._insert(new, values)

    def __call__(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        keys = states << 16 | symbols
        slot = self._slot(keys)
        out, seen = self.values[slot], self.keys[slot]
        searched, missing = np.flatnonzero(seen != keys), []
        while len(searched):
            empty = self.keys[slot[searched]] < 0
            missing.append(searched[empty])
            searched = searched[~empty]
            slot[searched] = (slot[searched] + 1) & (len(self.keys) - 1)
            out[searched] = self.values[slot[searched]]
            searched = searched[self.keys[slot[searched]] != keys[searched]]
        if missing and len(new := np.concatenate(missing)):
            self._add(np.unique(keys[new]))
            out[new] = self(states[new], symbols[new])
        return out
