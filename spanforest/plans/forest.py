"""Minimum spanning forests of stored graphs and their reports.

``spanning_forest`` validates the arcs, collapses each vertex pair to its
lightest arc, runs the Borůvka rounds and joins the chosen pairs back to
their representative stored arcs (late materialisation: the rounds carry
only ``lo, hi, w``; extra edge columns come back in one join at the end).

The forest is the unique one for the edge order ``(weight, lo, hi)``, so it
does not depend on row order or partitioning.  Isolated vertices and
placeholder loops contribute no rows.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanforest.graph import EDGE_ID, Graph, vertex_ids_of
from spanforest.operators.edges import lightest_arcs, lightest_weights, whole_arcs
from spanforest.operators.skew import hot_keys, split_lookup
from spanforest.operators.validate import RAISE, valid_arcs
from spanforest.plans.boruvka import MIN_HOT_DEGREE, ForestRun, RoundStat, boruvka, lookup
from spanforest.plans.components import connected_components, smallest_member_labels
from spanforest.plans.iteration import WorkDir


@dataclass
class ForestResult:
    """A forest with the facts a report needs."""

    arcs: DataFrame | None  # representative stored arcs plus ``round``
    edges: DataFrame  # lo, hi, weight, round
    n_vertices: int
    rounds: list[RoundStat]
    run: ForestRun
    collapsed: DataFrame
    timings: dict = field(default_factory=dict)

    @property
    def forest_edges(self) -> int:
        return sum(r.edges_added for r in self.rounds)

    def round_stats(self) -> DataFrame:
        """``round, edges_added, components`` per productive round."""
        rows, left = [], self.n_vertices
        for r in self.rounds:
            left -= r.edges_added
            rows.append((r.round, r.edges_added, left))
        spark = self.edges.sparkSession
        return spark.createDataFrame(rows, "round int, edges_added bigint, components bigint")


def spanning_forest(
    graph: Graph,
    work: WorkDir,
    *,
    on_invalid: str = RAISE,
    keep_labels: bool = False,
    resume: bool = False,
    stop_after: int | None = None,
    min_hot_degree: int = MIN_HOT_DEGREE,
    stored_arcs: bool = True,
) -> ForestResult:
    """Minimum spanning forest of ``graph`` as representative stored arcs.

    Validation, collapsing and the first round's input are one job: the
    collapsed edges, each with its representative stored arc, are written
    once as the first round's table and joined back at the end.  With
    ``stored_arcs=False`` the forest is known by its edges only: ``arcs`` is
    ``None`` and the stored arcs' ids and extra columns are never moved.
    """
    timings: dict = {}
    t0 = time.perf_counter()
    ids = graph.vertex_ids()
    if resume and work.committed("edges_r1") and work.committed("vertex_count"):
        collapsed = None
        n_vertices = work.read("vertex_count").first()["n"]
    else:
        valid = valid_arcs(graph, on_invalid, work)
        collapsed = lightest_arcs(valid, EDGE_ID) if stored_arcs else lightest_weights(valid)
        n_vertices = ids.count()
        if resume:
            work.write(
                graph.vertices.sparkSession.createDataFrame([(n_vertices,)], "n bigint"), "vertex_count"
            )
    timings["prepare"] = time.perf_counter() - t0
    t0 = time.perf_counter()
    run = boruvka(
        collapsed if collapsed is not None else work.read("edges_r1"),
        work,
        keep_labels=keep_labels,
        resume=resume,
        stop_after=stop_after,
        min_hot_degree=min_hot_degree,
        keep_edges=True,
    )
    timings["rounds"] = time.perf_counter() - t0
    collapsed = run.edges.select("lo", "hi", F.col("w").alias("weight"))
    edges = run.forest.select("lo", "hi", F.col("w").alias("weight"), "round")
    arcs = None
    if stored_arcs:
        arcs = run.forest.join(run.edges.select("lo", "hi", "arc"), ["lo", "hi"]).select(*whole_arcs(graph.edges.columns), "round")
    return ForestResult(arcs, edges, n_vertices, run.rounds, run, collapsed, timings)


def forest_arcs(result: ForestResult, stored: bool = True) -> DataFrame:
    """The chosen arcs as stored (id column ``UniqueID`` when ``stored``)."""
    out = result.arcs.drop("round")
    return out.withColumnRenamed(EDGE_ID, "UniqueID") if stored else out


def component_labels(graph: Graph, result: ForestResult, work: WorkDir) -> DataFrame:
    """``id, component`` for every vertex (requires ``keep_labels``)."""
    return smallest_member_labels(graph.vertex_ids(), result.run.labels, work, [])


def light_clusters(graph: Graph, result: ForestResult, work: WorkDir, light: Column) -> DataFrame:
    """``id, component`` for every vertex when only forest edges whose weight ``w`` is ``light`` link (requires ``keep_labels``).

    The condition must hold up to some weight.  The forest's own rounds tell the
    clusters, so no edge is followed again.
    """
    labels = result.run.light_labels(light) if result.rounds else None
    return smallest_member_labels(graph.vertex_ids(), labels, work, [], name="light_clusters")


def clusters_without(graph: Graph, result: ForestResult, work: WorkDir, k: int, min_hot: int = MIN_HOT_DEGREE) -> DataFrame:
    """``id, component`` for every vertex once the ``k`` last edges by ``(weight desc, lo, hi)`` are cut (requires ``keep_labels``).

    Edges as heavy as the lightest one cut may stay.  They link the clusters of all
    lighter edges.
    """
    edges = result.edges.select("lo", "hi", "weight")
    cut = edges.orderBy(F.col("weight").desc(), "lo", "hi").limit(k)
    cut, m = work.write(cut, "cut_edges", F.min("weight").alias("lightest"))
    if m["lightest"] is None:
        return component_labels(graph, result, work)
    limit = F.lit(m["lightest"])
    clusters = light_clusters(graph, result, work, F.col("w") < limit)
    tied = edges.where(F.col("weight") == limit).join(F.broadcast(cut), ["lo", "hi"], "left_anti").select("lo", "hi")
    tied, m = work.write(tied, "tied_edges", F.count(F.lit(1)).alias("n"))
    if not m["n"]:
        return clusters
    for end in ("lo", "hi"):
        tied = split_lookup(tied, end, clusters.select("id", F.col("component").alias(f"{end}_in")), work, f"tied_{end}", m["n"], min_hot)
    links, _ = work.write(tied.select(F.col("lo_in").alias("src"), F.col("hi_in").alias("dst")), "tied_clusters")
    joined = connected_components(vertex_ids_of(links), links, work.child("tied"), min_hot_degree=min_hot)
    joined = joined.select("id", F.col("component").alias("joint"))
    if m["n"] <= min_hot:
        found = clusters.join(F.broadcast(joined.withColumnRenamed("id", "component")), "component", "left")
    else:
        every = clusters.where("id = component").select("id").join(joined, "id", "left")
        found = split_lookup(clusters.withColumnRenamed("id", "vertex"), "component", every, work, "joined", result.n_vertices, min_hot)
        found = found.withColumnRenamed("vertex", "id")
    return found.select("id", F.coalesce("joint", "component").alias("component"))


def forest_per_component(graph: Graph, result: ForestResult, work: WorkDir) -> DataFrame:
    """Vertex count, forest edge count and forest weight per component."""
    labels = component_labels(graph, result, work)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    forest = result.edges.select("lo", "hi", "weight")
    hot = hot_keys(forest, ["lo"], work, "forest_ends")
    table = labels.select(F.col("id").alias("lo"), "component")
    keys = hot.select(F.col("x").alias("lo")) if hot is not None else None
    weights = (
        lookup(forest, "lo", table, ["component"], [], keys)
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("forest_edges"), F.sum("weight").alias("total_weight"))
    )
    return sizes.join(weights, "component", "left").select(
        "component",
        "n_vertices",
        F.coalesce("forest_edges", F.lit(0)).cast("bigint").alias("forest_edges"),
        F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"),
    )


def forest_total(result: ForestResult) -> float:
    row = result.edges.agg(F.sum("weight").alias("t")).first()
    return float(row["t"]) if row["t"] is not None else 0.0
