"""Removal of long passages that an earlier document already has.

1. Each task runs its own documents through a logarithmic suffix-array family.
   What it can settle alone leaves as ready spans, so a passage that very many
   documents share travels once per index.
2. The other runs are sharded by gram, and each shard's family settles the runs
   that another task's smaller document has in full.
3. Runs that meet under one gram but differ around it are compared window by
   window, from their bytes.  Where very many runs meet, their windows are dealt
   out one by one instead, and the smallest document of each is found in two steps.

Every index is dropped at a fixed size or as soon as its grams are complete, so a
task's memory does not grow with its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanforest.llm.common import read_table, texts
from spanforest.llm.suffixes import WINDOW, Entries, SuffixLevels, runs_of, slices, unsettled_bands, windows_of
from spanforest.plans.iteration import WorkDir

_ENTRY = "gram long, tail long, doc_id long, start long, shape int"
_REST = T.StructType(
    [
        T.StructField("passage_rest", T.BinaryType()),
        T.StructField("passage_removed", T.LongType()),
        T.StructField("passage_spans", T.LongType()),
    ]
)
_SPAN = "key long, doc_id long, start long, size int"
INDEXED = 200_000  # runs that one index of a task's documents may hold
TOGETHER = 30_000  # sorted rows that are looked at together
CROWDED = 5_000  # parts under one key that are compared in one place
BLOCKS = 64  # parts of the documents that share one window
MOST_BROADCAST = 1_000_000  # crowded keys sent to every task; beyond, they are joined


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x)


def joined_spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge spans that overlap or touch within a document."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + size)[order]
    if not len(doc):
        return doc, start, end
    own = np.cumsum(np.append(0, doc[1:] != doc[:-1]))
    reach = end.max() + 1
    furthest = np.maximum.accumulate(end + own * reach) - own * reach
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > furthest[:-1]))
    first = np.flatnonzero(new)
    return doc[first], start[first], np.append(furthest[first[1:] - 1], furthest[-1]) - start[first]


def _local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one task's documents: open ones, and settled spans with shape -1 and the size as tail."""
    levels = SuffixLevels()
    for batch in batches:
        rows = zip(batch.column("doc_id").to_pylist(), batch.column("text"))
        for piece in slices((doc, 0, text.as_buffer().to_pybytes()) for doc, text in rows):
            if len(levels) > INDEXED:
                levels = SuffixLevels()
            runs = runs_of(*piece)
            settled = levels.add(runs)
            doc, start, size = joined_spans(*(x[settled] for x in (runs.doc, runs.start, runs.shape % 128)))
            spread = (doc * 0x9E3779B1 + start) * 0x85EBCA77
            open_runs = runs.take(~settled)
            both = [
                np.concatenate([open_runs.gram.view(np.int64), spread]),
                np.concatenate([open_runs.tail.view(np.int64), size]),
                np.concatenate([open_runs.doc, doc]),
                np.concatenate([open_runs.start, start]),
                np.concatenate([open_runs.shape, np.full(len(doc), -1)]).astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in both], ["gram", "tail", "doc_id", "start", "shape"])


def _spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray, key: np.ndarray | None = None) -> pa.RecordBatch:
    keys = pa.nulls(len(doc), pa.int64()) if key is None else _signed(key)
    return pa.RecordBatch.from_arrays(
        [keys, pa.array(doc), pa.array(start), pa.array(size.astype(np.int32))], ["key", "doc_id", "start", "size"]
    )


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, int | None]]:
    """Sorted rows cut anew, so that rows with an equal ``column`` stay together.

    A group of more than ``TOGETHER`` rows comes in several pieces, each with the
    group's value beside each; the last piece may hold further groups.
    """
    held: list[pa.RecordBatch] = []
    unfinished = None
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < TOGETHER:
            continue
        rows = pa.concat_batches(held)
        values = rows.column(column).to_numpy()
        last = int(np.searchsorted(values, values[-1]))  # where the last group starts
        if last:
            yield rows.slice(0, last), unfinished
            held, unfinished = [rows.slice(last)], None
        else:
            unfinished = int(values[0])
            yield rows, unfinished
            held = []
    if held:
        yield pa.concat_batches(held), unfinished


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settled spans (null key), and parts of runs that need their bytes compared (with a key)."""
    for batch, unfinished in _groups(batches, "gram"):
        gram, tail, doc, start, shape = (column.to_numpy() for column in batch.columns)
        ready = shape < 0
        if ready.any():
            yield _spans(doc[ready], start[ready], tail[ready])
        runs = Entries(gram.view(np.uint64), tail.view(np.uint64), doc, start, shape.astype(np.int64)).take(~ready)
        levels = SuffixLevels()
        settled = levels.add(runs)
        if settled.any():
            yield _spans(*joined_spans(*(x[settled] for x in (runs.doc, runs.start, runs.shape % 128))))
        more = None if unfinished is None else np.int64(unfinished).view(np.uint64)
        key, doc, start, size = unsettled_bands(levels.entries(), more)
        for at in range(0, len(key), 50_000):
            part = slice(at, at + 50_000)
            yield _spans(doc[part], start[part], size[part], key[part])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every part that a document was asked for."""
    for batch in batches:
        columns = [batch.column(name) for name in ("doc_id", "text", "parts")]
        for doc, text, parts in zip(*columns):
            data, wanted = text.as_buffer(), parts.values
            key, start, size = (wanted.field(name) for name in ("key", "start", "size"))
            pieces = [data[a : a + n].to_pybytes() for a, n in zip(start.to_pylist(), size.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [key, pa.array([doc.as_py()] * len(key), pa.int64()), start, pa.array(pieces, pa.binary())],
                ["key", "doc_id", "start", "bytes"],
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that a smaller document has, among parts that met under one key."""
    for batch, _ in _groups(batches, "key"):
        order = np.lexsort((batch.column("start").to_numpy(), batch.column("doc_id").to_numpy()))
        levels = SuffixLevels()
        rows = zip(*(batch.column(name).take(pa.array(order)).to_pylist() for name in ("doc_id", "start", "bytes")))
        for piece in slices(rows):
            windows = windows_of(*piece)
            settled = levels.add(windows)
            if settled.any():
                yield _spans(*joined_spans(*(x[settled] for x in (windows.doc, windows.start, windows.shape))))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every part that a document was asked for, by two fingerprints of its bytes."""
    for batch in _cut_out(batches):
        rows = zip(*(batch.column(name).to_pylist() for name in ("doc_id", "start", "bytes")))
        for piece in slices(rows):
            found = windows_of(*piece)
            columns = [_signed(x) for x in (found.gram, found.tail, found.doc, found.start)]
            yield pa.RecordBatch.from_arrays(columns, ["one", "two", "doc_id", "start"])


def _later_windows(windows: DataFrame, work: WorkDir) -> DataFrame:
    """``_compare`` for crowded keys: windows that a smaller document has, whatever their number.

    The smallest document is found within blocks of documents first and then among
    the blocks' smallest, so no window gathers all its documents in one task.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))
    near = F.min("doc_id").over(Window.partitionBy("one", "two", "block"))
    windows, _ = work.write(windows.withColumn("block", block).withColumn("first", near), "crowded_windows")
    firsts = windows.where("doc_id = first").withColumn("first", F.min("doc_id").over(Window.partitionBy("one", "two")))
    later = windows.unionByName(firsts).where("doc_id > first")
    return later.select(F.lit(None).cast("long").alias("key"), "doc_id", "start", F.lit(WINDOW).alias("size"))


def repeated_spans(documents: DataFrame, work: WorkDir, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, passage_starts, passage_sizes``: bytes covered by 50-byte strings that a smaller ``doc_id`` also has.

    Spans may overlap.  Documents without any have no row.  More than ``crowded``
    passages that look alike are compared in many places.
    """
    known = texts(documents).where("doc_id is not null")
    runs = known.sortWithinPartitions("doc_id").mapInArrow(_local, _ENTRY)
    found, _ = work.write(
        runs.repartition("gram").sortWithinPartitions("gram", "doc_id", "start").mapInArrow(_shard, _SPAN), "spans"
    )
    open_parts = found.where("key is not null")
    crowds, m = work.write(
        open_parts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded).select("key"),
        "crowded_keys",
        F.count(F.lit(1)).alias("n"),
    )
    if m["n"]:
        crowds = (F.broadcast(crowds) if m["n"] <= MOST_BROADCAST else crowds).withColumn("crowded", F.lit(True))
        open_parts = open_parts.join(crowds, "key", "left")
    else:
        open_parts = open_parts.withColumn("crowded", F.lit(None).cast("boolean"))

    def asked_for(parts: DataFrame) -> DataFrame:
        wanted = parts.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "size")).alias("parts"))
        return known.join(wanted, "doc_id")

    pieces = asked_for(open_parts.where("crowded is null")).mapInArrow(_cut_out, "key long, doc_id long, start long, bytes binary")
    compared = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, _SPAN)
    every = found.where("key is null").unionByName(compared)
    if m["n"]:
        windows = asked_for(open_parts.where("crowded")).mapInArrow(_windows, "one long, two long, doc_id long, start long")
        every = every.unionByName(_later_windows(windows, work))
    spans = every.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return spans.select("doc_id", F.col("spans.start").alias("passage_starts"), F.col("spans.size").alias("passage_sizes"))


def _remaining(batches: Iterator[pa.RecordBatch], whole_characters: bool = False) -> Iterator[pa.RecordBatch]:
    """Each row with what is left of its text, the bytes removed and their maximal runs.

    With ``whole_characters``, a character that a cut splits goes as a whole.
    """
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            kept, n_removed, n_spans = [], [], []
            for text, start, size in zip(part.column("row").field("text"), *part.columns[1:]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if start.is_valid:
                    start, size = start.values.to_numpy(), size.values.to_numpy().astype(np.int64)
                    _, start, size = joined_spans(np.zeros(len(start), np.int64), start, size)
                    edges = [0, *np.stack([start, start + size], 1).ravel().tolist(), len(data)]
                    pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
                    if whole_characters:
                        pieces = [piece.decode("utf-8", "ignore").encode() for piece in pieces]
                    kept.append(b"".join(pieces))
                    n_removed.append(int(size.sum()))
                    n_spans.append(len(start))
                else:
                    kept.append(data)
                    n_removed.append(0)
                    n_spans.append(0)
            new = [pa.array(kept, pa.binary()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column("row"), *new], ["row", *_REST.names])


def _rows_left(documents: DataFrame, work: WorkDir, whole_characters: bool = False) -> DataFrame:
    """``row``, a whole row of ``documents``, beside the columns of ``_REST``."""
    spans = repeated_spans(documents, work)
    none = [F.lit(None).cast(kind).alias(name) for name, kind in spans.dtypes if name != "doc_id"]
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    known = rows.where("doc_id is not null").join(spans, "doc_id", "left")
    nameless = rows.where("doc_id is null").select("*", *none)
    schema = T.StructType([rows.schema["row"], *_REST.fields])
    columns = ["row", "passage_starts", "passage_sizes"]
    return (
        known.select(columns).unionByName(nameless.select(columns)).mapInArrow(partial(_remaining, whole_characters=whole_characters), schema)
    )


def remove_repeated_passages(documents: DataFrame, work: WorkDir) -> DataFrame:
    """``documents`` with ``passage_rest``, ``passage_removed`` and ``passage_spans``.

    ``passage_rest`` holds the bytes that stay.  A byte goes if a 50-byte string
    that covers it also starts in a document with a smaller ``doc_id``, judged on
    the input.  ``passage_removed`` counts the bytes removed, ``passage_spans``
    their maximal runs; columns that have these names already are replaced.  A
    null text counts as empty.  Rows that repeat a ``doc_id`` are one document to
    each other; with a null ``doc_id`` nothing is removed or compared.  An empty
    table gives an empty result.
    """
    own = [F.col("row")[name].alias(name) for name in documents.columns if name not in _REST.names]
    return _rows_left(documents, work).select(*own, *_REST.names)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    documents = texts(read_table(spark, data_dir, "documents"))
    left = remove_repeated_passages(documents, WorkDir.create(spark, prefix="passages"))
    return left.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.col("passage_removed").alias("n_removed"),
        F.col("passage_spans").alias("n_spans"),
        F.sha2("passage_rest", 256).alias("kept_sha256"),
    )


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` without passages of earlier ones; a document with nothing left goes.

    ``n_chars``, if there is such a column, follows the new text.  A character that
    a removed span cuts in two goes as a whole.  Null and empty texts stay as they
    are, and an empty table stays empty.
    """
    left = _rows_left(documents, WorkDir.create(spark, prefix="passages"), whole_characters=True)
    changed = F.col("passage_removed") > 0
    new = {"text": F.col("passage_rest").cast("string"), "n_chars": F.char_length(F.col("passage_rest").cast("string"))}
    columns = [
        F.when(changed, new[name].cast(field.dataType)).otherwise(F.col("row")[name]).alias(name)
        if (name := field.name) in new
        else F.col("row")[name].alias(name)
        for field in documents.schema.fields
    ]
    return left.where(~changed | (F.octet_length("passage_rest") > 0)).select(columns)
