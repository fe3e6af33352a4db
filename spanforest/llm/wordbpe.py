"""Token ids of whole texts under a lower-casing BPE vocabulary with word ends.

The vocabulary drops white space and never merges across it, so a text's ids
are the ids of its space-separated chunks, one after the other.  Each distinct
chunk goes through the ``tokenizers`` library once per worker and is then
looked up, which is several times faster than encoding whole texts.
"""

from __future__ import annotations

import json
from array import array

import regex
from tokenizers import Tokenizer

END = 2
CACHE_LIMIT = 600_000  # frequent words come early, so a full cache keeps what it has
_PLAIN = regex.compile(r"[!-~¡-ÿ]+")


class ChunkEncoder:
    """Ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, cache: int = CACHE_LIMIT):
        self.cache = cache
        self.tokenizer = Tokenizer.from_file(path)
        self._merge = self.tokenizer.model.tokenize
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        split = layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(split)
        self._special = regex.compile("|".join(regex.escape(x["content"]) for x in layout["added_tokens"]) or "(?!)")
        self._bytes = [self._byte_letter(b) for b in range(256)]
        self._chunks: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    @staticmethod
    def _byte_letter(byte: int) -> str:
        """The printable character that stands for a byte in a byte-level vocabulary."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        if byte in printable:
            return chr(byte)
        return chr(256 + sum(b not in printable for b in range(byte)))

    def _encode_part(self, part: str) -> bytes:
        """A word of the split pattern, straight through the merge model."""
        letters = "".join([self._bytes[b] for b in part.encode()])
        return array("I", [t.id for t in self._merge(letters)]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """Latin-1 chunks need no normalisation but lower case; the library does all of the others."""
        if not _PLAIN.fullmatch(chunk) or "<|" in chunk and self._special.search(chunk):
            return array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        ids = []
        for part in self._words.findall(chunk.lower()):
            known = self._parts.get(part)
            if known is None:
                known = self._encode_part(part)
                if len(self._parts) < self.cache:
                    self._parts[part] = known
            ids.append(known)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """All ids of a whole text, without an end id."""
        chunks = text.replace("\n", " ").split(" ")
        found = list(map(self._chunks.get, chunks))
        if None in found:
            for i, known in enumerate(found):
                if known is None:
                    found[i] = self._new_chunk(chunks[i])
        return b"".join(found)

    def _new_chunk(self, chunk: str) -> bytes:
        known = self._chunks.get(chunk)
        if known is None:
            known = self._encode_chunk(chunk) if chunk else b""
            if len(chunk) < 100 and len(self._chunks) < self.cache:
                self._chunks[chunk] = known
        return known


_ENCODERS: dict[tuple[str, int], ChunkEncoder] = {}


def encoder(path: str, cache: int = CACHE_LIMIT) -> ChunkEncoder:
    """One encoder per file and Python worker; up to ``cache`` chunks stay known between tasks."""
    if (path, cache) not in _ENCODERS:
        _ENCODERS[path, cache] = ChunkEncoder(path, cache)
    return _ENCODERS[path, cache]
