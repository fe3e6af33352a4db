"""Packing whole documents into training sequences with bounded open space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforest.llm.common import read_table, texts, tokenizer_file
from spanforest.llm.wordbpe import CACHE_LIMIT, END, encoder

WORD = 4  # bytes of an id
CAPACITY = 4096
OPEN_WINDOWS = 64
_OUT = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // WORD

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            self._replace(ids=self.ids[: at * WORD]),
            self._replace(start=self.start + at, ids=self.ids[at * WORD :]),
        )


class Packer:
    """Online best-fit packing with at most ``open_windows`` unfinished sequences.

    A piece goes to the open window that it fills best.  When none has room and
    no more may be opened, the fullest is topped up with the piece's first ids
    and leaves; the rest of the piece is placed again.  ``finish`` merges what is
    still open into full sequences.  The last remainder becomes sequences whose
    lengths are powers of two, which need no padding.
    """

    def __init__(self, capacity: int = CAPACITY, open_windows: int = OPEN_WINDOWS):
        self.capacity, self.open_windows = capacity, open_windows
        self.open: list[tuple[int, list[Piece]]] = []  # free ids, pieces

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a whole document; yield the sequences that are done."""
        while piece.length >= self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        while piece.length:
            fits = [(free, i) for i, (free, _) in enumerate(self.open) if free >= piece.length]
            if fits:
                free, i = min(fits)
                pieces = self.open[i][1]
                pieces.append(piece)
                if free > piece.length:
                    self.open[i] = (free - piece.length, pieces)
                else:
                    del self.open[i]
                    yield pieces
                return
            if len(self.open) < self.open_windows:
                self.open.append((self.capacity - piece.length, [piece]))
                return
            free, i = min((free, i) for i, (free, _) in enumerate(self.open))
            _, pieces = self.open.pop(i)
            head, piece = piece.cut(free)
            yield [*pieces, head]

    def finish(self) -> Iterator[list[Piece]]:
        pieces = [piece for _, window in sorted(self.open, key=lambda w: w[0]) for piece in window]
        self.open = []
        total = sum(piece.length for piece in pieces)
        while total:
            room = self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                piece = pieces.pop(0)
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    pieces.insert(0, rest)
                sequence.append(piece)
                room -= piece.length
            yield sequence


def pack(
    documents: DataFrame,
    vocabulary: str,
    capacity: int = CAPACITY,
    open_windows: int = OPEN_WINDOWS,
    cache: int = CACHE_LIMIT,
) -> DataFrame:
    """Cut all documents into pieces and pack these into sequences of ``capacity`` ids.

    A document's ids are those of its whole text, then the end id; a null or
    empty text has the end id only.  Every id lies in exactly one piece.  Each
    Spark partition packs its own rows as they come, so nothing is shuffled
    and memory holds ``open_windows`` sequences and the ids of ``cache`` words.

    Returns per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.  Repeated rows are packed as often as they
    occur, a null ``doc_id`` stays null, and an empty table gives no sequence.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, cache).encode
        end = END.to_bytes(WORD, "little")
        packer = Packer(capacity, open_windows)
        sequence_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def keep(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence_id
            for pieces in sequences:
                offset = 0
                for piece in pieces:
                    rows.append((*piece, sequence_id, offset))
                    offset += piece.length
                sequence_id += 1

        def flush() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")
            out = pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], list(names))
            rows.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py()) + end
                keep(packer.add(Piece(doc_id, 0, ids, len(ids) // WORD)))
                if len(rows) >= 2000:
                    yield flush()
        keep(packer.finish())
        if rows:
            yield flush()

    return texts(documents).mapInArrow(scan, _OUT)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / WORD).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_for_training(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The packed pieces with their ids, ready for a training job.

    Fewer words are cached than by default, because the workers also serve the
    stages before this one.  A null or empty text is packed as its end id alone,
    and an empty table gives no pieces.
    """
    return pack(documents, tokenizer_file("word_bpe_49k.json"), cache=CACHE_LIMIT // 4)
