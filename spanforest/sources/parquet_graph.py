"""Stored graphs: a directory with a ``vertices`` and an ``edges`` Parquet dataset.

Edges are stored with the id column ``UniqueID``; loading renames it to
``edge_id``.  Nothing is validated or de-duplicated on the way in or out,
so nulls, NaN and ids above 2^53 survive exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanforest.graph import ARC_COLUMNS, STORED_ID, VERTEX_COLUMNS, Graph, check_columns

ERROR_IF_EXISTS = "errorifexists"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def write_graph_parquet(
    vertices: DataFrame,
    edges: DataFrame,
    path: str,
    mode: str = ERROR_IF_EXISTS,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``<path>/vertices`` and ``<path>/edges``.

    ``edges`` uses the stored column name ``UniqueID``.  With the default
    mode the call fails if ``path`` already exists; ``partition_by`` (for
    example a graph key) writes one sub-directory per graph, whose rows are
    gathered first, so that small graphs are not scattered over many files.
    """
    check_columns(vertices, VERTEX_COLUMNS, "vertices")
    check_columns(edges, {**ARC_COLUMNS, STORED_ID: T.LongType()}, "edges")
    spark = vertices.sparkSession
    if mode in (ERROR_IF_EXISTS, "error") and _exists(spark, path):
        raise FileExistsError(f"graph directory already exists: {path}")
    for name, df in (("vertices", vertices), ("edges", edges)):
        if partition_by:  # rebalancing splits a large graph over several tasks
            df = df.hint("rebalance", *[F.col(name) for name in partition_by])
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path.rstrip('/')}/{name}")


def read_graph_parquet(spark: SparkSession, path: str) -> Graph:
    """Load a stored graph directory and check both schemas."""
    root = path.rstrip("/")
    vertices = spark.read.parquet(f"{root}/vertices")
    edges = spark.read.parquet(f"{root}/edges")
    return Graph.from_stored(vertices, edges)
