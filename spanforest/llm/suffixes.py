"""Sparse suffix arrays over byte strings, kept as a logarithmic index family.

Storing a suffix for every byte would multiply the corpus, so suffixes are
sampled by content.  Each 50-byte window picks the gram of ``GRAM`` bytes inside
it whose hash is smallest; windows with equal bytes pick the same gram wherever
they occur.  Neighbouring windows that pick the same gram form a *run*, and only
runs are indexed.

An entry has two 64-bit fingerprints: ``gram`` stands for the bytes on which
equal windows meet, ``tail`` for everything around them that the run covers.
Arrays sorted by fingerprint bring equal strings together, which is all that
duplicate search needs of a suffix array's order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

WINDOW = 50
GRAM = 16
BANDS = ((0, 11), (12, 22), (23, 34))  # bytes of a window before its gram
BAND_BITS = 11
SLICE = 1 << 19  # bytes hashed at once, so that the work arrays stay in cache

_SEED = np.random.default_rng(42)
_BYTE_CODES = [_SEED.integers(1, 2**63, 256, dtype=np.uint64) for _ in range(2)]
_BASES = [0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93]


def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    n = 2 * SLICE + 1
    inverse = pow(base, -1, 2**64)
    with np.errstate(over="ignore"):
        return tuple(
            np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, b, np.uint64)]), dtype=np.uint64)
            for b in (base, inverse)
        )


_POWERS = [_powers(b) for b in _BASES]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any substring of ``data`` from one running sum."""

    def __init__(self, data: np.ndarray, which: int = 0):
        self.powers, self.inverse = _POWERS[which]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[which][data] * self.powers[: len(data)], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every substring of ``width`` bytes, by start."""
        n = max(0, len(self.sums) - width)
        return (self.sums[width:] - self.sums[:n]) * self.inverse[:n]

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


class Entries(NamedTuple):
    """Indexed strings: fingerprints, document, first byte, and gram offset * 128 + bytes covered."""

    gram: np.ndarray
    tail: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    shape: np.ndarray

    def take(self, rows: np.ndarray) -> Entries:
        return Entries(*(x[rows] for x in self))

    @staticmethod
    def join(parts: list[Entries]) -> Entries:
        return Entries(*(np.concatenate(x) for x in zip(*parts)))

    @staticmethod
    def empty() -> Entries:
        return Entries(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[: len(x) - done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - (width - done)], x[width - done :]) if done < width else x


def _texts_of_windows(n: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window start: the text it lies in, and whether it ends there too."""
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:n]
    return text, np.arange(n) + WINDOW <= ends[text]


def runs_of(data: np.ndarray, ends: np.ndarray, docs: np.ndarray, offsets: np.ndarray) -> Entries:
    """Runs of several texts laid end to end in ``data``.

    ``ends``: where each text ends; ``docs``: its document; ``offsets``: the
    position of its first byte within that document.  No run crosses texts.

    The tail's low bits hold a short fingerprint per band.  A band is the part of
    the run whose windows have the gram at a similar place, so they all share the
    bytes next to it that the band's fingerprint covers.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return Entries.empty()
    hashes = RollingHash(data)
    gram = mix(hashes.windows(GRAM))
    places = np.uint64(2 * SLICE - 1)  # a power of two less one: the low bits hold the gram's place
    ranked = (gram & ~places) | np.arange(len(gram), dtype=np.uint64)
    picked = (_sliding_min(ranked, WINDOW - GRAM + 1) & places).astype(np.int64)
    text, inside = _texts_of_windows(n, ends)
    new = np.ones(n, bool)
    new[1:] = (picked[1:] != picked[:-1]) | (inside[1:] != inside[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    first, last = first[inside[first]], last[inside[first]]
    at = picked[first]
    tail = mix(hashes.spans(first, last + WINDOW) + (at - first).astype(np.uint64) * np.uint64(_BASES[1]))
    tail &= ~np.uint64((1 << BAND_BITS * len(BANDS)) - 1)
    for band, (low, high) in enumerate(BANDS):
        present = (np.maximum(first, at - high) <= np.minimum(last, at - low)).nonzero()[0]
        core = hashes.spans(at[present] - low, at[present] + WINDOW - high)
        print_ = np.maximum(mix(core + np.uint64(band)) >> np.uint64(64 - BAND_BITS), np.uint64(1))
        tail[present] |= print_ << np.uint64(BAND_BITS * band)
    own = text[first]
    begins = np.concatenate([[0], ends[:-1]])[own]
    shape = (at - first) * 128 + last + WINDOW - first
    return Entries(gram[at], tail, docs[own], first - begins + offsets[own], shape)


def windows_of(data: np.ndarray, ends: np.ndarray, docs: np.ndarray, offsets: np.ndarray) -> Entries:
    """Every single 50-byte window, with two independent fingerprints of its bytes."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return Entries.empty()
    text, inside = _texts_of_windows(n, ends)
    at = np.flatnonzero(inside)
    own = text[at]
    begins = np.concatenate([[0], ends[:-1]])[own]
    one, two = (mix(RollingHash(data, which).windows(WINDOW)[at]) for which in (0, 1))
    return Entries(one, two, docs[own], at - begins + offsets[own], np.full(len(at), WINDOW))


def slices(texts: Iterable[tuple[int, int, bytes]], size: int = SLICE) -> Iterator[tuple[np.ndarray, ...]]:
    """Lay ``(doc, offset, bytes)`` end to end in pieces of at most ``size`` bytes.

    A long text is cut with an overlap, so that each of its windows is whole in
    exactly one piece.
    """
    held: list[tuple[int, int, bytes]] = []
    room = size
    for doc, offset, text in texts:
        at = 0
        while len(text) - at >= WINDOW:
            if room < WINDOW:
                yield _laid_out(held)
                held, room = [], size
            part = text[at : at + room]
            held.append((doc, offset + at, part))
            room -= len(part)
            at += len(part) - WINDOW + 1
    if held:
        yield _laid_out(held)


def _laid_out(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    docs, offsets, texts = zip(*held)
    ends = np.cumsum([len(text) for text in texts])
    return np.frombuffer(b"".join(texts), np.uint8), ends, np.array(docs, np.int64), np.array(offsets, np.int64)


class SuffixLevels:
    """Sorted arrays of geometrically growing size.

    A new batch is sorted, merge-scanned against every level and added as a new
    level; levels of similar size are merged.  So each entry is merged a
    logarithmic number of times.  Batches come in ascending document order.
    """

    def __init__(self):
        self._levels: list[tuple[np.ndarray, Entries]] = []

    def add(self, batch: Entries) -> np.ndarray:
        """Index a batch; true for entries that a smaller document also has."""
        key = mix(batch.gram + np.uint64(3) * batch.tail)
        order = np.argsort(key, kind="stable")
        key, batch = key[order], batch.take(order)
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        repeated = batch.doc > batch.doc[new][np.cumsum(new) - 1] if len(key) else new
        for level_key, level in self._levels:
            at = np.minimum(np.searchsorted(level_key, key), len(level_key) - 1)
            repeated |= (level_key[at] == key) & (level.gram[at] == batch.gram) & (level.doc[at] < batch.doc)
        kept = np.flatnonzero(~repeated)
        if len(kept):
            self._levels.append((key[kept], batch.take(kept)))
        while len(self._levels) > 1 and len(self._levels[-2][0]) <= 2 * len(self._levels[-1][0]):
            self._merge_last()
        out = np.empty(len(order), bool)
        out[order] = repeated
        return out

    def _merge_last(self) -> None:
        (one, first), (two, second) = self._levels[-2:]
        key = np.concatenate([one, two])
        order = np.argsort(key, kind="stable")  # two sorted runs: a linear merge
        self._levels[-2:] = [(key[order], Entries.join([first, second]).take(order))]

    def __len__(self) -> int:
        return sum(len(key) for key, _ in self._levels)

    def entries(self) -> Entries:
        while len(self._levels) > 1:
            self._merge_last()
        return self._levels[0][1] if self._levels else Entries.empty()


def unsettled_bands(entries: Entries, unfinished: np.uint64 | None = None) -> tuple[np.ndarray, ...]:
    """Parts of runs that may share windows with a different run of another document.

    All parts under the gram ``unfinished`` count, as more of its runs are elsewhere.
    Returns the meeting key, document, first byte and size of each.  Two windows
    that are equal lie in the same band of runs with the same gram.
    """
    out = []
    for band, (low, high) in enumerate(BANDS):
        prints = (entries.tail >> np.uint64(BAND_BITS * band)) & np.uint64((1 << BAND_BITS) - 1)
        rows = np.flatnonzero(prints)
        key = mix(entries.gram[rows] + np.uint64(len(BANDS)) * prints[rows] + np.uint64(band))
        order = np.argsort(key, kind="stable")
        key, rows = key[order], rows[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        group = np.cumsum(new) - 1
        docs = entries.doc[rows]
        shared = (np.bincount(group, docs != docs[new][group]) > 0)[group] if len(key) else new
        if unfinished is not None:
            shared |= entries.gram[rows] == unfinished
        key, rows = key[shared], rows[shared]
        at, size = entries.shape[rows] // 128, entries.shape[rows] % 128
        first, last = np.maximum(0, at - high), np.minimum(size - WINDOW, at - low)
        out.append((key, entries.doc[rows], entries.start[rows] + first, last - first + WINDOW))
    return tuple(np.concatenate(x) for x in zip(*out))
