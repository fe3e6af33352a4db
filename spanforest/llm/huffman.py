"""Canonical, length-limited Huffman codes for token ids, on whole arrays."""

from __future__ import annotations

import numpy as np

LIMIT = 16
CHECKPOINT = 256  # ids between two recorded bit offsets


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code length per symbol with none over ``limit`` bits (package-merge).

    ``counts`` are positive.  Each round pairs the cheapest items into packages
    and merges them with the symbols again.  A symbol's length is the number of
    rounds in which it is among the items that the last round chose.
    """
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit into codes of {limit} bits")
    if n <= 1:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    symbols = counts[order].astype(np.int64)
    items, leaf = symbols, np.ones(n, bool)
    rounds = [leaf]
    for _ in range(limit - 1):
        even = len(items) // 2 * 2
        merged = np.concatenate([symbols, items[:even].reshape(-1, 2).sum(1)])
        place = np.argsort(merged, kind="stable")
        items, leaf = merged[place], place < n
        rounds.append(leaf)
    lengths = np.zeros(n, np.int64)
    chosen = 2 * n - 2
    for leaf in reversed(rounds):
        leaves = int(leaf[:chosen].sum())
        lengths[:leaves] += 1
        chosen = 2 * (chosen - leaves)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class CodeBook:
    """Canonical codes from ``symbols`` and their ``lengths`` alone."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.limit = int(lengths.max(initial=1))
        order = np.lexsort((symbols, lengths))
        symbols, lengths = np.asarray(symbols)[order].astype(np.int64), np.asarray(lengths)[order].astype(np.int64)
        # In canonical order the codes, filled up to the limit, follow each other without a gap.
        widths = np.left_shift(1, self.limit - lengths)
        firsts = np.cumsum(widths) - widths
        self.code = np.zeros(int(symbols.max(initial=0)) + 1, np.uint64)
        self.length = np.zeros(len(self.code), np.int64)
        self.code[symbols] = firsts >> (self.limit - lengths)
        self.length[symbols] = lengths
        room = (1 << self.limit) - int(widths.sum())
        self._symbol_at = np.concatenate([np.repeat(symbols, widths), np.zeros(room, np.int64)]).astype(np.uint32)
        self._length_at = np.concatenate([np.repeat(lengths, widths), np.zeros(room, np.int64)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, and the bit offset of every ``CHECKPOINT``-th id."""
        lengths = self.length[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        bits = self.code[ids] << (64 - lengths - (at & 31)).astype(np.uint64)
        word, words = at >> 5, int(ends[-1] if len(ids) else 0) // 32 + 2
        # No two codes share a bit, so sums of up to 32 bits are exact in a double.
        out = np.bincount(word, bits >> np.uint64(32), words) + np.bincount(word + 1, bits & np.uint64(0xFFFFFFFF), words)
        return out.astype(">u4").tobytes(), at[::CHECKPOINT]

    def decode(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """``n`` ids; the stretches between checkpoints are decoded side by side."""
        raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)]).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at = np.array(checkpoints, np.int64)
        out = np.empty((CHECKPOINT, len(at)), np.uint32)
        last = len(window) - 1
        for step in range(min(CHECKPOINT, n)):
            code = (window[np.minimum(at >> 3, last)] >> (32 - self.limit - (at & 7)).astype(np.uint32)) & ((1 << self.limit) - 1)
            out[step] = self._symbol_at[code]
            at += self._length_at[code]
        return out.T.reshape(-1)[:n]
