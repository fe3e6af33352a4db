"""A cuckoo filter over live digests, backed by the digests themselves.

The filter answers "surely absent" from small fingerprints.  A fingerprint hit
is verified against the full digest stored in the same slot, so answers are
exact.  Digests can be deleted, and a full table doubles and is rebuilt from
the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator

SLOTS = 4
MAX_KICKS = 200


class CuckooIndex:
    """Maps live digests (``bytes`` of at least 12 bytes) to records."""

    def __init__(self, buckets: int = 64):
        if buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._marks = bytearray(2 * SLOTS * buckets)
        self._content: list[tuple[bytes, object] | None] = [None] * (SLOTS * buckets)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    @staticmethod
    def _mark(digest: bytes) -> bytes:
        """Two-byte fingerprint; zero marks an empty slot, so it is never used."""
        mark = digest[:2]
        return mark if mark != b"\0\0" else b"\0\1"

    def _other(self, bucket: int, mark: bytes) -> int:
        return (bucket ^ (int.from_bytes(mark, "little") * 0x5BD1E995)) & self._mask

    def _buckets(self, digest: bytes, mark: bytes) -> tuple[int, int]:
        first = int.from_bytes(digest[4:12], "little") & self._mask
        return first, self._other(first, mark)

    def _find(self, digest: bytes) -> int:
        mark = self._mark(digest)
        for bucket in self._buckets(digest, mark):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._marks[2 * slot : 2 * slot + 2] == mark and self._content[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> object | None:
        slot = self._find(digest)
        return None if slot < 0 else self._content[slot][1]

    def put(self, digest: bytes, record: object) -> None:
        """Insert a digest, or replace the record of a live one."""
        slot = self._find(digest)
        if slot >= 0:
            self._content[slot] = (digest, record)
            return
        entry = (digest, record)
        while (entry := self._place(entry)) is not None:
            self._grow()
        self._size += 1

    def delete(self, digest: bytes) -> bool:
        slot = self._find(digest)
        if slot < 0:
            return False
        self._marks[2 * slot : 2 * slot + 2] = b"\0\0"
        self._content[slot] = None
        self._size -= 1
        return True

    def _place(self, entry: tuple[bytes, object]) -> tuple[bytes, object] | None:
        """Put an entry in a free slot, moving others; the one left over if none is free."""
        mark = self._mark(entry[0])
        bucket, other = self._buckets(entry[0], mark)
        for kick in range(MAX_KICKS):
            for choice in (bucket, other):
                for slot in range(choice * SLOTS, choice * SLOTS + SLOTS):
                    if self._content[slot] is None:
                        self._marks[2 * slot : 2 * slot + 2] = mark
                        self._content[slot] = entry
                        return None
            slot = other * SLOTS + kick % SLOTS
            entry, self._content[slot] = self._content[slot], entry
            self._marks[2 * slot : 2 * slot + 2] = mark
            mark = self._mark(entry[0])
            bucket, other = other, self._other(other, mark)
        return entry

    def _grow(self) -> None:
        """Double the table and insert the stored digests again."""
        stored, buckets = list(self.items()), self._mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            if all(self._place(entry) is None for entry in stored):
                self._size = len(stored)
                return

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (entry for entry in self._content if entry is not None)
