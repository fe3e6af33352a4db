"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding starts from single characters.  An agenda holds every adjacent pair
that forms a piece, best score first and leftmost first on ties; the top pair is
merged and its new neighbours join the agenda.  A merge can only cover two
neighbouring characters that some piece has side by side, so a text falls apart
into fragments that are encoded once and looked up afterwards.  Where no piece mixes
letters with other characters, words are cut between them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from spanforest.llm.common import read_table, texts, tokenizer_file

SPACE = "▁"
CACHE_LIMIT = 500_000
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_LETTER = re.compile(f"[{_LETTERS}]")
_RUN = re.compile(f"{SPACE}*(?:[{_LETTERS}]+|[^{_LETTERS}{SPACE}]+)|{SPACE}+")
# Longer runs are cut wherever no piece spans two characters.
LONG_RUN = 50


class PieceCoder:
    """Encodes and decodes like the library, with vocabularies that keep white space as it is."""

    def __init__(self, path: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.costs: dict[str, float] = {}  # negative scores: the agenda takes the smallest first
        self.ids: dict[str, int] = {}
        self.output: list[bytes] = []
        self.byte_ids = [library.unk_id()] * 256
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                self.output.append(b"")
            else:
                self.ids[piece], self.costs[piece] = i, -library.get_score(i)
                self.output.append(piece.replace(SPACE, " ").encode())
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        if any(pair[1] == SPACE != pair[0] for pair in self.neighbours):
            raise ValueError("pieces that continue into the next word are not supported")
        mixed = any(SPACE not in pair and len(_LETTER.findall(pair)) == 1 for pair in self.neighbours)
        self._runs = (_CHUNK if mixed else _RUN).findall
        self._fragments: dict[str, tuple[int, ...]] = {}
        self._chunks: dict[str, tuple[str, bytes]] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a fragment, by the score-ordered agenda."""
        parts: list[str | None] = list(text)
        cost, end = self.costs.get, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pairs = enumerate(map(add, text, text[1:]))
        agenda = [(first, i, pair) for i, pair in pairs if (first := cost(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, left, merged = heappop(agenda)
            if parts[left] is None or (right := after[left]) == end or parts[left] + parts[right] != merged:
                continue  # one of the two was merged otherwise meanwhile
            parts[left], parts[right] = merged, None
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (next_cost := cost(pair := merged + parts[following])) is not None:
                    heappush(agenda, (next_cost, left, pair))
            if (previous := before[left]) >= 0 and (next_cost := cost(pair := parts[previous] + merged)) is not None:
                heappush(agenda, (next_cost, previous, pair))
        return [part for part in parts if part is not None]

    def _fragment(self, text: str) -> tuple[int, ...]:
        known = self._fragments.get(text)
        if known is None:
            ids: list[int] = []
            for piece in self.merge(text):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:
                    ids.extend(self.byte_ids[b] for b in piece.encode())
            if len(self._fragments) >= CACHE_LIMIT:
                self._fragments.clear()
            known = tuple(ids)
            if len(text) < LONG_RUN:
                self._fragments[text] = known
        return known

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of one word with the spaces before it."""
        ids: list[int] = []
        for run in self._runs(chunk):
            start = 0
            if len(run) >= LONG_RUN:
                for i in range(1, len(run)):
                    if run[i - 1 : i + 1] not in self.neighbours:
                        ids += self._fragment(run[start:i])
                        start = i
            ids += self._fragment(run[start:])
        return ids

    def code(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per whole text: number of ids, the decimal ids joined by commas, the decoded text.

        Words that were not met before are compared with the library's answer, all
        of a batch in one call; a difference is an error.
        """
        chunked = [_CHUNK.findall(f" {text}".replace(" ", SPACE)) if text else [] for text in texts]
        known = self._chunks
        if len(known) >= CACHE_LIMIT:
            known.clear()
        new = list({chunk for chunks in chunked for chunk in chunks if chunk not in known})
        expected = self.library.encode([chunk[1:].replace(SPACE, " ") for chunk in new], num_threads=1)
        for chunk, right in zip(new, expected):
            ids = self.encode_chunk(chunk)
            if ids != right and chunk != SPACE:  # the library adds no space to an empty text
                raise ValueError(f"merging {chunk!r} gives {ids}, the library gives {right}")
            known[chunk] = (",".join(map(str, ids)), self.decode_bytes(ids))
        out = []
        for chunks in chunked:
            found = [known[chunk] for chunk in chunks]
            ids = ",".join([x[0] for x in found])
            decoded = b"".join([x[1] for x in found])[1:].decode(errors="replace")
            out.append((ids.count(",") + 1 if ids else 0, ids, decoded))
        return out

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.output[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        data = self.decode_bytes(ids)
        return data.removeprefix(b" ").decode(errors="replace")


_CODERS: dict[str, PieceCoder] = {}


def coder(path: str) -> PieceCoder:
    """One coder per file and Python worker."""
    if path not in _CODERS:
        _CODERS[path] = PieceCoder(path)
    return _CODERS[path]


def piece_digests(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every whole text.

    A null text counts as empty and has no ids.  Repeated rows give repeated
    results, a null ``doc_id`` stays null, an empty table gives none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(model).code
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = code(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([n for n, _, _ in found], pa.int64()),
                        pa.array([hashlib.sha256(ids.encode()).hexdigest() for _, ids, _ in found], pa.string()),
                        pa.array([hashlib.sha256(text.encode()).hexdigest() for _, _, text in found], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return texts(documents).mapInArrow(scan, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and decoded text of every document, as digests."""
    return piece_digests(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
