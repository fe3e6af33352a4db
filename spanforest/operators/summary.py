"""Counts, sums and summaries, each a single aggregation pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error asked of the distinct-count sketch (HyperLogLog++).
APPROX_RSD = 0.01


def weight_sum(column: str) -> Column:
    """Sum of the non-null weights; NaN if one is NaN, else +Infinity if one is.

    NaN ranks above +Infinity, so the largest weight tells which case holds.  A
    plain sum would turn +Infinity and -Infinity into NaN.
    """
    largest = F.max(column)
    return F.when(F.isnan(largest) | (largest == float("inf")), largest).otherwise(F.sum(column))


def total_weight(edges: DataFrame) -> DataFrame:
    """``total_weight, n_summed`` over arcs with a non-null weight.

    A NaN weight makes the total NaN; otherwise +Infinity makes it +Infinity.
    """
    return edges.agg(
        F.coalesce(weight_sum("weight"), F.lit(0.0)).alias("total_weight"),
        F.count("weight").alias("n_summed"),
    )


def graph_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``n_vertices, n_arcs``: every row counted, repeats and loops included."""
    n_vertices = vertices.count()
    n_arcs = edges.count()
    return vertices.sparkSession.createDataFrame(
        [(n_vertices, n_arcs)], "n_vertices bigint, n_arcs bigint"
    )


def approx_vertex_count(edges: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct ids used by the arcs, plus the exact arc count.

    One pass: both endpoints feed one HyperLogLog sketch, merged across
    tasks, so nothing proportional to the vertex count is ever shuffled.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("n_vertices"),
        (F.count(F.lit(1)) / 2).cast("bigint").alias("n_arcs"),
    )


def component_summary(labels: DataFrame) -> DataFrame:
    """One row from ``id, component`` labels.

    ``n_components``, ``n_isolated`` (components of one vertex),
    ``largest_size`` and ``largest_component`` (smallest label on a tie).
    """
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.count(F.lit(1)).alias("n_components"),
        F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).cast("bigint").alias("n_isolated"),
        F.max("n").alias("largest_size"),
        F.min(F.struct(-F.col("n"), F.col("component")))["component"].alias("largest_component"),
    )
