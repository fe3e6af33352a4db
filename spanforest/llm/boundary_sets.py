"""Compressed sets of 32-bit positions with fast access by rank.

A set is cut into blocks of 65,536 positions.  Each block keeps its members in
the smallest of three forms: a sorted array, a bitmap, or runs.  Cumulative
cardinalities lead from a rank to its block, and the block finds the member.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 16
_WORD = 64
_ONES = np.array([bin(b).count("1") for b in range(256)], np.int64)


class ArrayBlock:
    """Members as sorted 16-bit values."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    @staticmethod
    def size(low: np.ndarray) -> int:
        return 2 * len(low)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapBlock:
    """One bit per position, with the number of members before each word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(BLOCK, bool)
        bits[low] = True
        self.bytes = np.packbits(bits, bitorder="little")
        counts = _ONES[self.bytes].reshape(-1, _WORD // 8).sum(1)
        self.before = np.concatenate([[0], np.cumsum(counts)])

    @staticmethod
    def size(low: np.ndarray) -> int:
        return BLOCK // 8

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        held = self.bytes[word * _WORD // 8 : (word + 1) * _WORD // 8]
        members = np.flatnonzero(np.unpackbits(held, bitorder="little"))
        return word * _WORD + int(members[rank - self.before[word]])


class RunBlock:
    """Runs of consecutive members, with the number of members before each run."""

    def __init__(self, low: np.ndarray):
        first = self._firsts(low)
        self.start = low[first].astype(np.uint16)
        self.before = first

    @staticmethod
    def _firsts(low: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(low, prepend=low[0] - 2) != 1)

    @classmethod
    def size(cls, low: np.ndarray) -> int:
        return 4 * len(cls._firsts(low))

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.start[run]) + rank - int(self.before[run])


class BoundarySet:
    """An immutable set of positions; ``members`` are distinct and ascending."""

    def __init__(self, members: np.ndarray):
        high = members // BLOCK
        cuts = np.flatnonzero(np.diff(high, prepend=-1))
        self.high = high[cuts]
        self.before = np.append(cuts, len(members))
        self.blocks = []
        for start, end in zip(self.before[:-1], self.before[1:]):
            low = members[start:end] % BLOCK
            kind = min((ArrayBlock, BitmapBlock, RunBlock), key=lambda form: form.size(low))
            self.blocks.append(kind(low))

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The member with ``rank`` smaller ones."""
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        block = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.high[block]) * BLOCK + self.blocks[block].select(rank - int(self.before[block]))
