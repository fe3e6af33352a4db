"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table projects every vector on a few random Gaussian directions and cuts each
projection into cells; the cells together name a bucket.  The projections of a
neighbour are normally distributed around the query's, so the chance that it
lies in a given bucket follows from where the query lies in its own cell.  A
query visits buckets in the order of this chance until what is left is small,
and takes exact distances in them.

Projections beyond the outermost cells count as in them.  This bounds the
number of buckets, so their sizes can go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforest.llm.common import read_table

TABLES = 2
DIRECTIONS = 4
CELLS = 4  # per direction
FOUND = 0.75  # chance for a neighbour to lie in the buckets visited in one table
SAMPLE = 4000  # vectors that set the cell width and the neighbour distance
BLOCK = 20_000  # vectors or queries compared at once

_erf = np.vectorize(erf, otypes=[float])


class HashTables:
    """Random directions with cell borders fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, k: int, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((TABLES * DIRECTIONS, sample.shape[1]))
        projected = sample @ self.directions.T
        # Inner borders at equal shares of the sample, so cells hold similar numbers.
        self.borders = np.quantile(projected, np.arange(1, CELLS) / CELLS, axis=0).T
        # How a k-th neighbour's projections follow from the query's.  A whole table's
        # neighbours are nearer than the sample's, so this is on the safe side.
        queries = np.arange(0, len(sample), max(1, len(sample) // 400))
        near = [np.argpartition(((sample - sample[i]) ** 2).sum(1), k)[k] for i in queries]
        self.centre = projected.mean(0)
        own, theirs = projected[queries] - self.centre, projected[near] - self.centre
        self.pull = float((own * theirs).sum() / max((own * own).sum(), 1e-300))
        self.spread = max(float(np.sqrt(np.mean((theirs - self.pull * own) ** 2))), 1e-12)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket number of every vector in every table."""
        projected = vectors @ self.directions.T
        cells = np.stack([np.searchsorted(b, p, "right") for b, p in zip(self.borders, projected.T)], 1)
        weights = CELLS ** np.arange(DIRECTIONS)
        return (cells.reshape(len(vectors), TABLES, DIRECTIONS) * weights).sum(2)

    def chances(self, query: np.ndarray) -> np.ndarray:
        """Per table and bucket, the chance that a neighbour of ``query`` lies there."""
        expected = self.centre + self.pull * (self.directions @ query - self.centre)
        off = (self.borders - expected[:, None]) / (self.spread * sqrt(2))
        below = np.pad((1 + _erf(off)) / 2, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 1)))
        cell = np.diff(below).reshape(TABLES, DIRECTIONS, CELLS)
        out = np.ones((TABLES, 1))
        for direction in range(DIRECTIONS):
            out = (cell[:, direction, :, None] * out[:, None, :]).reshape(TABLES, -1)
        return out


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` in double precision, without null, zero, null-holding or non-finite vectors.

    Every id has one row; where its vectors differ, the smallest in array order counts.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        vectors.where("vec_id is not null and embedding is not null")
        .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .where(finite & F.exists(x, lambda v: v != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else list(column), np.float64)


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of ``vectors`` per query by exact distance, ties to the smaller id."""
    x, ids = _matrix(vectors["vector"]), vectors["vec_id"].to_numpy()
    norms = (x * x).sum(1)
    for query_id, query in zip(queries["query_id"], queries["query"]):
        q = np.asarray(query, np.float64)
        rough = norms - 2 * (x @ q)
        rough[ids == query_id] = np.inf
        close = np.arange(len(ids))
        if len(ids) > k + 1:
            # The rough order may err in the last digits, so near ties are kept for the exact one.
            edge = np.partition(rough, k - 1)[k - 1]
            close = np.flatnonzero(rough <= edge + 1e-9 * (1 + abs(edge) + q @ q))
        close = close[ids[close] != query_id]
        exact = np.sqrt(((x[close] - q) ** 2).sum(1))
        best = np.lexsort((ids[close], exact))[:k]
        yield pd.DataFrame({"query_id": query_id, "vec_id": ids[close][best], "score": exact[best]})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for every query, nearest first.

    Both tables hold ``vec_id`` and ``embedding``, all of one length.  Nearness
    is the smallest Euclidean distance in double precision; a query never finds
    its own id.  Vectors that are null, zero, or hold null or non-finite values
    take no part.  Rows that repeat an id count once.  Returns ``query_id, rank,
    vec_id, score``; an empty table gives none.

    The cells are fitted on the ``SAMPLE`` vectors with the smallest hash of
    their id; every vector is indexed.  Each query visits at least the likeliest
    buckets that together hold ``2 k`` vectors, or all.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    vectors, queries = usable(vectors), usable(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not sample:
        return spark.createDataFrame([], schema)
    tables = HashTables(np.array([r.vector for r in sample]), min(k, len(sample) - 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = tables.buckets(_matrix(batch.column("vector")))
                for t in range(TABLES):
                    columns = [pa.array(np.full(batch.num_rows, t, np.int32)), pa.array(found[:, t])]
                    yield pa.RecordBatch.from_arrays([*columns, *batch.columns], ["tab", "bucket", "vec_id", "vector"])

    placed = vectors.mapInArrow(place, "tab int, bucket long, vec_id long, vector array<double>")
    sizes = np.zeros((TABLES, CELLS**DIRECTIONS), np.int64)
    for r in placed.groupBy("tab", "bucket").agg(F.count(F.lit(1)).alias("n")).collect():  # a fixed number of buckets
        sizes[r.tab, r.bucket] = r.n
    blocks = -(-sizes // BLOCK)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                chances = np.where(sizes > 0, tables.chances(np.array(vector)), 0)
                tabs, buckets, parts = [], [], []
                for t in range(TABLES):
                    order = np.argsort(-chances[t], kind="stable")
                    order = order[sizes[t][order] > 0]
                    left = chances[t].sum() - np.cumsum(chances[t][order])
                    enough = np.cumsum(sizes[t][order]) >= min(2 * k + 1, sizes[t].sum())
                    visited = order[: 1 + int(np.argmax((left <= (1 - FOUND) * chances[t].sum()) & enough))]
                    each = blocks[t][visited]
                    tabs.append(np.full(each.sum(), t, np.int32))
                    buckets.append(np.repeat(visited, each))
                    parts.append(np.concatenate([np.arange(n) for n in each]))
                n = sum(map(len, tabs))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(np.concatenate(x)) for x in (tabs, buckets, parts)),
                        pa.array(np.full(n, query_id, np.int64)),
                        pa.array([vector] * n, pa.list_(pa.float64())),
                    ],
                    ["tab", "bucket", "part", "query_id", "query"],
                )

    probes = queries.mapInArrow(probe, "tab int, bucket long, part long, query_id long, query array<double>")
    shares = spark.createDataFrame(
        [(t, int(b), int(blocks[t, b])) for t in range(TABLES) for b in np.flatnonzero(blocks[t])], "tab int, bucket long, parts long"
    )
    # A bucket of many vectors, or of one vector many times over, is cut into parts.
    index = placed.join(F.broadcast(shares), ["tab", "bucket"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = list(_nearest(queries, vectors, k)) if len(queries) and len(vectors) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["tab", "bucket", "part"]
    found = (
        probes.groupBy(*keys)
        .cogroup(index.select(*keys, "vec_id", "vector").groupBy(*keys))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of each vector whose id is divisible by 100, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
