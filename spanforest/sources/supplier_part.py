"""Part–supplier graphs derived from order line items.

Parts become even vertex ids (``2 * p_partkey``) and suppliers odd ones
(``2 * s_suppkey + 1``), so the two key spaces never collide.  Every
distinct (part, supplier) pair seen in the line items is one undirected
edge, weighted by the smallest value of a chosen line-item column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_vertex(col: str | Column) -> Column:
    return F.col(col) * 2 if isinstance(col, str) else col * 2


def supplier_vertex(col: str | Column) -> Column:
    return (F.col(col) if isinstance(col, str) else col) * 2 + 1


def supplier_part_graph(
    part: DataFrame,
    supplier: DataFrame,
    lineitem: DataFrame,
    weight: str | None = "l_extendedprice",
    keep: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(vertices(id), edges(lo, hi, weight))`` of the part–supplier graph.

    ``weight`` names the line-item column whose minimum weighs an edge;
    rows where it is null give no edge.  ``None`` builds an unweighted graph
    (weight 0.0).  ``keep`` filters line items first; without it every key
    used by any line item is a vertex, with it only keys of kept rows are.
    """
    items = lineitem
    if keep is not None:
        items = items.where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull() & keep)
    linked = items.where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull())
    if weight is not None:
        linked = linked.where(F.col(weight).isNotNull())
    p, s = part_vertex("l_partkey"), supplier_vertex("l_suppkey")
    keyed = linked.select(
        F.least(p, s).alias("lo"),
        F.greatest(p, s).alias("hi"),
        (F.col(weight).cast("double") if weight is not None else F.lit(0.0)).alias("w"),
    )
    edges = keyed.groupBy("lo", "hi").agg(F.min("w").alias("weight"))
    used = items.select(
        F.explode(F.array(part_vertex("l_partkey"), supplier_vertex("l_suppkey"))).alias("id")
    )
    vertices = (
        part.select(part_vertex("p_partkey").alias("id"))
        .unionByName(supplier.select(supplier_vertex("s_suppkey").alias("id")))
        .unionByName(used)
        .where(F.col("id").isNotNull())
        .distinct()
    )
    return vertices, edges
