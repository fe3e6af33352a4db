"""Jobs that read more out of the stored graph's minimum spanning forest than its edges.

They take the same tables as ``stored_graph`` and leave out invalid arcs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforest.jobs.stored_graph import load_graph
from spanforest.operators.validate import DROP
from spanforest.plans import blocks
from spanforest.plans.boruvka import ForestRun
from spanforest.plans.forest import ForestResult, component_labels, spanning_forest
from spanforest.plans.iteration import WorkDir
from spanforest.plans.merge_tree import merge_tree
from spanforest.plans.tree_parts import root_in_parts, tree_parts
from spanforest.plans.tree_paths import TreePaths, heaviest_on_paths, replacement_edges


def _labelled_forest(spark: SparkSession, data_dir: str, prefix: str) -> tuple[ForestResult, DataFrame, WorkDir]:
    """The forest, every vertex with its ``component``, and the run's work folder."""
    graph = load_graph(spark, data_dir)
    work = WorkDir.create(spark, prefix=prefix)
    result = spanning_forest(graph, work, on_invalid=DROP, keep_labels=True, stored_arcs=False)
    return result, component_labels(graph, result, work), work


def rooted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its parent, depth and path weight from the smallest id of its tree.

    An isolated vertex is its own root; roots have no parent.
    """
    result, labels, work = _labelled_forest(spark, data_dir, "rooted")
    rooted = root_in_parts(result.edges, labels.where("id = component"), work, tree_parts(result.run, work))
    return labels.join(rooted, "id", "left").select(
        "id",
        F.col("component").alias("root"),
        "parent",
        F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth"),
        F.coalesce("path_weight", F.lit(0.0)).alias("path_weight"),
    )


def single_linkage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merge of single-linkage clustering, from single vertices up to whole components."""
    work = WorkDir.create(spark, prefix="merges")
    result = spanning_forest(load_graph(spark, data_dir), work, on_invalid=DROP, keep_labels=True, stored_arcs=False)
    return merge_tree(result.edges, work, run=result.run)


def _split_edges(spark: SparkSession, data_dir: str, prefix: str) -> tuple[DataFrame, DataFrame, DataFrame, ForestRun, WorkDir]:
    """Labelled vertices, the forest's edges, the collapsed edges outside it, the forest's run, and the work folder."""
    result, labels, work = _labelled_forest(spark, data_dir, prefix)
    forest, _ = work.write(result.edges.select("lo", "hi", "weight"), "forest")
    others = result.collapsed.select("lo", "hi", "weight").join(forest.select("lo", "hi"), ["lo", "hi"], "left_anti")
    return labels, forest, others, result.run, work


def _paths(spark: SparkSession, data_dir: str, prefix: str) -> tuple[TreePaths, DataFrame, DataFrame, WorkDir]:
    """Paths over the forest, its edges, the collapsed edges outside it, and the work folder."""
    labels, forest, others, run, work = _split_edges(spark, data_dir, prefix)
    return TreePaths(labels, forest, work, run=run), forest, others, work


def forest_replacement_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every forest edge, the cheapest edge that would reconnect its tree, or nulls if there is none."""
    paths, forest, others, work = _paths(spark, data_dir, "replacements")
    return replacement_edges(paths, forest, others, work)


def bottleneck_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every edge outside the forest, the heaviest forest edge between its ends."""
    paths, _, others, _ = _paths(spark, data_dir, "bottlenecks")
    return heaviest_on_paths(paths, others)


def _blocks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every edge with its block, and the vertices where blocks meet, both written to the work folder."""
    labels, forest, others, run, work = _split_edges(spark, data_dir, "blocks")
    parts = tree_parts(run, work)
    edges, _ = work.write(blocks.biconnected_blocks(labels, forest, others, work.child("numbering"), parts=parts), "edge_blocks")
    return edges, work.write(blocks.cut_vertices(edges), "cut_vertices")[0]


def biconnected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with its block, a part that no single vertex's loss can split.

    A block is named by its smallest edge.  The vertices where blocks meet are listed
    beside the result, as ``cut_vertices`` returns them.
    """
    return _blocks(spark, data_dir)[0]


def cut_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's single points of failure, each with the number of blocks that meet in it."""
    return _blocks(spark, data_dir)[1]
