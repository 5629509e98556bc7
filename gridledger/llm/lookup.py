"""Vectorised search of 64-bit keys in a fixed set."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15


class Lookup:
    """Finds the place of keys among ``keys`` (unique, unsigned 64-bit), -1 for others.

    Keys whose slot in the first table is taken go to the next, smaller one.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(np.uint64)
        self._tables, left, factor = [], np.arange(len(keys), dtype=np.int32), _MULTIPLIER
        while len(left):
            shift = np.uint64(64 - max(10, (8 * len(left)).bit_length()))
            table = np.full(1 << (64 - int(shift)), -1, dtype=np.int32)
            slot = (self.keys[left] * np.uint64(factor)) >> shift
            table[slot] = left
            left = left[table[slot] != left]
            self._tables.append((np.uint64(factor), shift, table))
            factor = factor * 5 + 2 & (1 << 64) - 1 | 1

    def find(self, wanted: np.ndarray) -> np.ndarray:
        found = np.full(len(wanted), -1, dtype=np.int32)
        open_, keys = None, wanted
        for factor, shift, table in self._tables:
            at = table[(keys * factor) >> shift]
            hit = (at >= 0) & (self.keys[at] == keys)
            if open_ is None:
                found[hit] = at[hit]
                open_ = np.flatnonzero((at >= 0) & ~hit)
            else:
                found[open_[hit]] = at[hit]
                open_ = open_[(at >= 0) & ~hit]
            if not len(open_):
                break
            keys = wanted[open_]
        return found
