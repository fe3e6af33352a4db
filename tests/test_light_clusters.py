"""Clusters of a forest without its heavy edges, against a union-find over the edges that stay."""

import random

import pytest
from pyspark.sql import functions as F

from spanforest.graph import Graph
from spanforest.plans.forest import clusters_without, light_clusters, spanning_forest
from spanforest.plans.iteration import WorkDir

from .kruskal import components, kruskal


@pytest.fixture(scope="module", params=[3, 40])
def forest(spark, request):
    """A graph whose weights tie often or seldom, its forest, and the run's result."""
    rng = random.Random(request.param)
    pairs = {tuple(sorted(rng.sample(range(200), 2))) for _ in range(320)}
    arcs = [(a, b, float(rng.randrange(request.param)), i) for i, (a, b) in enumerate(sorted(pairs))]
    nodes = spark.createDataFrame([(v,) for v in range(205)], "id bigint")
    graph = Graph.from_stored(nodes, spark.createDataFrame(arcs, "src bigint, dst bigint, weight double, UniqueID bigint"))
    work = WorkDir.create(spark)
    result = spanning_forest(graph, work, keep_labels=True, stored_arcs=False)
    return graph, kruskal(range(205), [a[:3] for a in arcs]), result, work


def test_edges_up_to_a_weight(forest):
    graph, edges, result, work = forest
    found = light_clusters(graph, result, work.child("light"), F.col("w") <= 1.0)
    assert dict(map(tuple, found.collect())) == components(range(205), [e for e in edges if e[2] <= 1.0])


@pytest.mark.parametrize(("k", "min_hot"), [(0, 100), (9, 100), (9, 5)])
def test_heaviest_edges_cut_while_others_tie_with_them(forest, k, min_hot):
    graph, edges, result, work = forest
    kept = sorted(edges, key=lambda e: (-e[2], e[0], e[1]))[k:]
    inner = work.child("cut")
    found = clusters_without(graph, result, inner, k, min_hot)
    assert dict(map(tuple, found.collect())) == components(range(205), kept)
    assert not inner.exists("components") or not k  # the forest that stays was not searched again
