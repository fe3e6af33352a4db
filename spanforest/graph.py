"""The graph data model: a vertex DataFrame and an arc DataFrame.

Vertices carry ``id BIGINT`` plus any extra columns.  Arcs carry
``src BIGINT, dst BIGINT, weight DOUBLE, edge_id BIGINT`` plus any extra
columns.  An undirected edge is normally stored as two opposite arcs.
Stored datasets name the id column ``UniqueID``; the API calls it
``edge_id`` and renames on the way in and out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORED_ID = "UniqueID"
EDGE_ID = "edge_id"

VERTEX_COLUMNS = {"id": T.LongType()}
ARC_COLUMNS = {
    "src": T.LongType(),
    "dst": T.LongType(),
    "weight": T.DoubleType(),
}


class SchemaError(ValueError):
    """A vertex or edge table lacks a column or has the wrong type."""


def check_columns(df: DataFrame, required: dict, what: str) -> None:
    """Fail unless ``df`` has every required column with the required type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for name, dtype in required.items():
        if name not in types:
            raise SchemaError(f"{what}: missing column {name!r}")
        if types[name] != dtype:
            raise SchemaError(
                f"{what}: column {name!r} is {types[name].simpleString()}, "
                f"expected {dtype.simpleString()}"
            )


@dataclass(frozen=True)
class Graph:
    """A directed multigraph held as two DataFrames."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        check_columns(self.vertices, VERTEX_COLUMNS, "vertices")
        check_columns(self.edges, {**ARC_COLUMNS, EDGE_ID: T.LongType()}, "edges")

    @classmethod
    def from_stored(cls, vertices: DataFrame, edges: DataFrame) -> Graph:
        """Pair stored tables, whose arc ids are named ``UniqueID``."""
        check_columns(edges, {**ARC_COLUMNS, STORED_ID: T.LongType()}, "edges")
        return cls(vertices, edges.withColumnRenamed(STORED_ID, EDGE_ID))

    @classmethod
    def from_edges(cls, edges: DataFrame) -> Graph:
        """A graph whose vertices are every id used by an arc."""
        return cls(vertex_ids_of(edges), edges)

    def stored_edges(self) -> DataFrame:
        return self.edges.withColumnRenamed(EDGE_ID, STORED_ID)

    def vertex_ids(self) -> DataFrame:
        """Distinct vertex ids (vertex tables may repeat rows)."""
        return self.vertices.select("id").where(F.col("id").isNotNull()).distinct()


def vertex_ids_of(edges: DataFrame) -> DataFrame:
    """Distinct non-null ids used as ``src`` or ``dst``.

    Both ends are de-duplicated in one pass, with partial aggregation, so a
    hub id costs one row per task rather than one per arc.
    """
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).where("id IS NOT NULL").distinct()
