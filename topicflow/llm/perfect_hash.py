"""Minimal perfect hashing: n distinct keys get the numbers 0 to n - 1.

Keys are thrown into a table a little larger than their number. Those alone in
their place stay, all others go on to a smaller table, until none is left. A
key's number is the count of taken places before its own. That takes about
three bits a key, besides the keys themselves, which are kept to verify look-ups.
"""

from __future__ import annotations

import numpy as np

from topicflow.llm.byte_words import mix

#: Places in a table for each key thrown into it.
_ROOM = 1.5


class PerfectHash:
    """Numbers for distinct 64-bit ``keys``; other keys are recognised as unknown."""

    def __init__(self, keys: np.ndarray):
        left = np.asarray(keys, np.uint64)
        tables = []
        while len(left):
            size = int(len(left) * _ROOM) + 1
            places = self._places(left, len(tables), size)
            alone = np.bincount(places, minlength=size) == 1
            tables.append(alone)
            left = left[~alone[places]]
        self._tables = [np.packbits(table) for table in tables]
        self._sizes = [len(table) for table in tables]
        self._unpack()
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._numbers(np.asarray(keys, np.uint64))] = keys

    @staticmethod
    def _places(keys: np.ndarray, table: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((table + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def _unpack(self) -> None:
        """Make, from each table's bits, the number of taken places up to each place."""
        self._ranks, taken = [], 0
        for bits, size in zip(self._tables, self._sizes, strict=True):
            here = np.unpackbits(bits, count=size).astype(bool)
            ranks = np.where(here, taken + np.cumsum(here, dtype=np.int32) - 1, -1).astype(np.int32)
            self._ranks.append(ranks)
            taken += int(here.sum())

    def __getstate__(self) -> tuple:
        return self._tables, self._sizes, self.keys

    def __setstate__(self, state: tuple) -> None:
        self._tables, self._sizes, self.keys = state
        self._unpack()

    def __len__(self) -> int:
        return len(self.keys)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        for table, ranks in enumerate(self._ranks):
            found = ranks[self._places(keys[open_keys], table, len(ranks))]
            numbers[open_keys] = found
            open_keys = open_keys[found < 0]
        return numbers

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for a key that isn't among ``self.keys``."""
        keys = np.asarray(keys, np.uint64)
        numbers = self._numbers(keys)
        known = numbers >= 0
        known[known] = self.keys[numbers[known]] == keys[known]
        return np.where(known, numbers, -1)
