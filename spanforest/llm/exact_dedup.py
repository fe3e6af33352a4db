"""Exact deduplication of whole texts through a sharded cuckoo-filter index."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforest.llm.common import only, read_table, row_key, texts
from spanforest.llm.cuckoo import CuckooIndex

_PARTIAL = "digest binary, doc_id long, n long, retired boolean"


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest and batch, so that a huge group travels as few rows."""
    for batch in batches:
        grouped = pa.table(batch).group_by("digest").aggregate([("doc_id", "max"), ("digest", "count")])
        yield from pa.table(
            {
                "digest": grouped["digest"],
                "doc_id": grouped["doc_id_max"],
                "n": grouped["digest_count"],
                "retired": pa.repeat(False, len(grouped)),
            }
        ).combine_chunks().to_batches()


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run one shard's insertions and deletions through its index; emit the live groups."""
    index = CuckooIndex()
    for batch in batches:
        for digest, doc_id, n, retired in zip(*(column.to_pylist() for column in batch.columns)):
            if retired:
                index.delete(digest)
                continue
            keep, size = index.get(digest) or (None, 0)
            if doc_id is not None and (keep is None or doc_id > keep):
                keep = doc_id
            index.put(digest, (keep, size + n))
    rows = list(index.items())
    for i in range(0, len(rows), 10_000):
        part = rows[i : i + 10_000]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([digest for digest, _ in part], pa.binary()),
                pa.array([record[0] for _, record in part], pa.int64()),
                pa.array([record[1] for _, record in part], pa.int64()),
            ],
            ["digest", "keep_id", "group_size"],
        )


def exact_groups(documents: DataFrame, retired: DataFrame | None = None) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they are identical; null counts as the empty text.
    The largest ``doc_id`` of a group stays.  ``retired`` may name texts to take
    out of the index, as lowercase hex ``text_sha256``: their rows get a null
    ``keep_id``, a ``group_size`` of 0 and are not kept.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.
    Repeated rows count towards ``group_size`` and share one answer; a null
    ``doc_id`` stays only if the whole group has none.  An empty table gives
    an empty result.
    """
    digests = documents_digests(documents)
    events = digests.mapInArrow(_combine, _PARTIAL)
    if retired is not None:
        gone = retired.select(F.unhex("text_sha256").alias("digest")).distinct()
        events = events.unionByName(
            gone.select("digest", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n"), F.lit(True).alias("retired"))
        )
    groups = (
        events.repartition("digest")
        .sortWithinPartitions("retired")
        .mapInArrow(_resolve, "digest binary, keep_id long, group_size long")
    )
    return digests.join(groups, "digest", "left").select(
        "doc_id",
        "keep_id",
        F.coalesce("group_size", F.lit(0)).cast("long").alias("group_size"),
        (F.col("group_size").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def documents_digests(documents: DataFrame) -> DataFrame:
    return texts(documents).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stays for its text."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def drop_exact_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` with one row per distinct text: the one with the largest ``doc_id``.

    Null and empty texts are equal, so one of them stays; an empty table stays empty.
    """
    return only(documents, exact_groups(documents).where("kept").select(row_key(F.col("text_sha256")).alias("row_key")))
