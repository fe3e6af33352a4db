"""Repair of stored graphs: valid, symmetric arcs with unique ids, and every vertex once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforest.functions.columns import hi, lo
from spanforest.graph import STORED_ID, Graph
from spanforest.operators.validate import quarantine
from spanforest.plans.iteration import WorkDir
from spanforest.sources.adjacency import PLACEHOLDER_WEIGHT
from spanforest.sources.edge_ids import dense_ids
from spanforest.sources.parquet_graph import read_graph_parquet, write_graph_parquet


def one_row_per_vertex(vertices: DataFrame) -> DataFrame:
    """The vertex table without null or repeated ids, extra columns kept.

    Of rows that share an id the greatest stays, compared column by column, so a null
    gives way to a value.
    """
    rows = vertices.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct(*vertices.columns)).alias("row"))
    return rows.select("row.*")


def repaired_arcs(ids: DataFrame, valid: DataFrame, work: WorkDir) -> DataFrame:
    """``src, dst, weight, UniqueID``: two opposite arcs per connected pair, numbered in order of their ends.

    Both arcs have the pair's smallest weight.  A vertex without an edge gets a
    placeholder loop, so that every one of the ``ids`` is the source of an arc.
    """
    pairs = valid.where(F.col("src") != F.col("dst")).groupBy(lo().alias("lo"), hi().alias("hi")).agg(F.min("weight").alias("weight"))
    pairs, _ = work.write(pairs, "pairs")
    there = pairs.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), "weight")
    back = pairs.select(F.col("hi").alias("src"), F.col("lo").alias("dst"), "weight")
    arcs = there.unionByName(back)
    alone = ids.join(arcs.select(F.col("src").alias("id")).distinct(), "id", "left_anti")
    loops = alone.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(PLACEHOLDER_WEIGHT).alias("weight"))
    return dense_ids(arcs.unionByName(loops), [], ["src", "dst"], STORED_ID, work)


def repair_graph(graph: Graph, path: str, work: WorkDir) -> tuple[Graph, DataFrame]:
    """Write the repaired graph to the new directory ``path``; return it and the invalid arcs.

    The invalid arcs, each with its ``reason``, are kept in the ``work`` folder.  The
    repaired graph has the same minimum spanning forest, and repairing it again
    changes nothing.
    """
    bad, good = quarantine(graph, work)
    write_graph_parquet(one_row_per_vertex(graph.vertices), repaired_arcs(graph.vertex_ids(), good, work), path)
    return read_graph_parquet(graph.vertices.sparkSession, path), bad
