"""Token ids on disk: Huffman-coded blocks in ascending document order.

A token folder holds three Parquet tables:

* ``codes``: ``id, length``; canonical codes follow from these alone;
* ``blocks``: per block of whole documents ``part, first`` (ids before it in
  that part), ``doc_ids``, ``lengths``, ``bits`` and ``checkpoints`` (bit offsets).
  Each block is decoded without any other;
* ``parts``: ``part, start``, the ids of all parts before it.

Parts are ranges of ``doc_id`` in ascending order, and so are the blocks in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforest.llm.common import read_table, texts, tokenizer_file
from spanforest.llm.huffman import LIMIT, CodeBook, code_lengths
from spanforest.llm.wordbpe import END, encoder
from spanforest.plans.iteration import WorkDir

BLOCK_TOKENS = 1 << 18
_BLOCK = "part int, first long, doc_ids array<long>, lengths array<long>, bits binary, checkpoints array<long>"


def _squeeze(ids: bytes) -> bytes:
    """Equal bytes of all ids side by side, so that the empty high bytes vanish."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unsqueeze(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def encoded_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, packed``: all ids of every whole text and the end id."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, END.to_bytes(4, "little")
        for batch in batches:
            packed = [_squeeze(encode(text.as_py()) + end) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "packed"])

    return texts(documents).mapInArrow(scan, "doc_id long, packed binary")


def _global_counts(encoded: DataFrame) -> list:
    """``(id, n)`` over all documents: at most one row per vocabulary entry."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column("packed"):
                ids = _unsqueeze(packed.as_py())
                if ids.max() >= len(total):
                    total = np.pad(total, (0, int(ids.max()) + 1 - len(total)))
                np.add.at(total, ids, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = encoded.select("packed").mapInArrow(count, "id long, n long")
    return counts.groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").collect()


def write_tokens(documents: DataFrame, vocabulary: str, folder: WorkDir) -> None:
    """Encode all documents into a new token folder."""
    spark = documents.sparkSession
    encoded, _ = folder.write(encoded_documents(documents, vocabulary), "encoded")
    counts = _global_counts(encoded)
    symbols = np.array([r.id for r in counts], np.int64)
    lengths = code_lengths(np.array([r.n for r in counts], np.int64), max(LIMIT, len(counts).bit_length()))
    folder.write(
        spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "id long, length long").coalesce(1), "codes"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = CodeBook(symbols, lengths)
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal first
            ids = np.concatenate(held)
            bits, checkpoints = book.encode(ids)
            row = {
                "part": pa.array([part], pa.int32()),
                "first": pa.array([first], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) for x in held]], pa.list_(pa.int64())),
                "bits": pa.array([bits], pa.binary()),
                "checkpoints": pa.array([checkpoints], pa.list_(pa.int64())),
            }
            first += len(ids)
            doc_ids.clear()
            held.clear()
            return pa.RecordBatch.from_pydict(row)

        size = 0
        for batch in batches:
            for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("packed")):
                doc_ids.append(doc_id)
                held.append(_unsqueeze(packed.as_py()))
                size += len(held[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    size = 0
        if held:
            yield block()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written, _ = folder.write(ordered.mapInArrow(blocks, _BLOCK), "blocks")
    folder.release("encoded")
    sizes = (
        written.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
        .groupBy("part")
        .agg(F.sum("n").alias("n"))
        .orderBy("part")
        .collect()
    )  # one row per range of documents
    starts, total = [], 0
    for r in sizes:
        starts.append((r.part, total))
        total += r.n
    folder.write(spark.createDataFrame(starts, "part int, start long").coalesce(1), "parts")


def read_tokens(folder: WorkDir) -> DataFrame:
    """``doc_id, start, ids`` of every document in a token folder.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    codes = folder.read("codes").orderBy("id").collect()
    symbols, lengths = np.array([r.id for r in codes], np.int64), np.array([r.length for r in codes], np.int64)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = CodeBook(symbols, lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes = row["lengths"].values.to_numpy()
                ends = np.cumsum(sizes)
                ids = book.decode(row["bits"].as_py(), row["checkpoints"].values.to_numpy(), int(ends[-1])).astype("<u4")
                data = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values.cast(pa.int64()),
                        pa.array(row["start"].as_py() + row["first"].as_py() + ends - sizes),
                        pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    blocks = folder.read("blocks").join(F.broadcast(folder.read("parts")), "part")
    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to a token folder and describe what is read back.

    A null text counts as empty: it has the end id only.  Repeated rows are
    stored as often as they occur, rows with a null ``doc_id`` come first, and an
    empty table gives an empty folder.
    """
    folder = WorkDir.create(spark, prefix="tokens")
    write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return read_tokens(folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
