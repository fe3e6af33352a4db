"""Replacement edges and heaviest path edges, by leaving out every forest edge in turn."""

import math
import os
import random

import pytest

from spanforest.jobs.forest_structure import bottleneck_paths, forest_replacement_edges
from spanforest.jobs.stored_graph import undirected_edges
from spanforest.plans.boruvka import boruvka
from spanforest.plans.iteration import WorkDir
from spanforest.plans.tree_paths import TreePaths, heaviest_on_paths, replacement_edges

from .kruskal import components, kruskal


def by_removal(vertices, edges):
    """``(replacements, bottlenecks)``: cut each forest edge and see which others cross the gap."""
    forest = kruskal(vertices, edges)
    others = sorted((w, lo, hi) for lo, hi, w in edges if (lo, hi, w) not in forest)
    replacements, worst = {}, {}
    for lo, hi, w in sorted(forest, key=lambda e: (e[2], e[0], e[1])):
        part = components(vertices, forest - {(lo, hi, w)})
        crossing = [e for e in others if part[e[1]] != part[e[2]]]
        replacements[lo, hi, w] = (crossing[0][1], crossing[0][2], crossing[0][0]) if crossing else (None, None, None)
        worst.update(dict.fromkeys(((b, c, a) for a, b, c in crossing), (lo, hi, w)))
    return replacements, worst


def graphs():
    rng = random.Random(12)
    mesh = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(100)} | {(100, 101), (101, 102), (100, 102), (102, 103)}
    yield "mesh", {(a, b, float(rng.randrange(12))) for a, b in mesh}
    ring = {(i, i + 1, 1.0) for i in range(90)} | {(0, 90, 5.0), (20, 40, 3.0), (30, 80, 4.0)}
    yield "long ring", ring
    yield "hub", {(5, i, 2.0) for i in range(6, 50)} | {(i, i + 1, 9.0) for i in range(6, 48)} | {(0, 5, math.inf), (0, 9, math.inf)}
    yield "tree", {(1, 2, 0.0), (2, 3, 1.0)}


@pytest.mark.parametrize("edges", [pytest.param(e, id=name) for name, e in graphs()])
def test_small_graphs(spark, edges):
    vertices = {v for e in edges for v in e[:2]} | {999}
    forest = kruskal(vertices, edges)
    schema = "lo bigint, hi bigint, weight double"
    labels = spark.createDataFrame(sorted(components(vertices, edges).items()), "id bigint, component bigint")
    tree = spark.createDataFrame(sorted(forest), schema)
    others = spark.createDataFrame(sorted(edges - forest), schema)
    work = WorkDir.create(spark)
    paths = TreePaths(labels, tree, work, min_hot=10)
    replacements, worst = by_removal(vertices, edges)
    found = replacement_edges(paths, tree, others, work).collect()
    assert len(found) == len(forest) and {tuple(r[:3]): tuple(r[3:]) for r in found} == replacements
    found = heaviest_on_paths(paths, others).collect()
    assert len(found) == len(worst) and {tuple(r[:3]): tuple(r[3:]) for r in found} == worst


def test_paths_through_many_small_parts(spark):
    rng = random.Random(8)
    tree = {(rng.randrange(max(0, i - 9), i), i, float(rng.randrange(5))) for i in range(1, 150)}
    tree |= {(i + 1000, i + 1001, 1.0) for i in range(60)} | {(7, i, 0.0) for i in range(200, 230)}
    taken = {e[:2] for e in tree}
    pairs = {tuple(sorted(rng.sample(range(150), 2))) for _ in range(60)} | {(1003, 1040), (1020, 1059), (7, 1000), (203, 220), (9, 207)}
    edges = tree | {(*pair, float(rng.randrange(5, 8))) for pair in pairs - taken}
    vertices = {v + 2**53 for e in edges for v in e[:2]}
    edges = {(lo + 2**53, hi + 2**53, w) for lo, hi, w in edges}
    forest = kruskal(vertices, edges)
    schema = "lo bigint, hi bigint, weight double"
    labels = spark.createDataFrame(sorted(components(vertices, edges).items()), "id bigint, component bigint")
    others = spark.createDataFrame(sorted(edges - forest), schema)
    want = by_removal(vertices, edges)[0]
    for most in (12, 40):
        work = WorkDir.create(spark)
        forest_rows = spark.createDataFrame(sorted(forest), schema)
        paths = TreePaths(labels, forest_rows, work, min_hot=10, most=most)
        found = replacement_edges(paths, forest_rows, others, work).collect()
        assert len(found) == len(forest) and {tuple(r[:3]): tuple(r[3:]) for r in found} == want
        assert 0 < paths.part_places.count() < 0.6 * len(forest)  # only these edges are climbed


def test_heaviest_edges_come_from_the_rounds_of_the_graph(spark):
    rng = random.Random(3)
    edges = {(*pair, float(rng.randrange(9))) for pair in {tuple(sorted(rng.sample(range(40), 2))) for _ in range(120)}}
    vertices = {v for e in edges for v in e[:2]}
    forest = kruskal(vertices, edges)
    schema = "lo bigint, hi bigint, weight double"
    labels = spark.createDataFrame(sorted(components(vertices, edges).items()), "id bigint, component bigint")
    work = WorkDir.create(spark)
    run = boruvka(spark.createDataFrame(sorted(edges), "lo bigint, hi bigint, w double"), work.child("graph"), keep_labels=True)
    paths = TreePaths(labels, spark.createDataFrame(sorted(forest), schema), work, run=run)
    found = heaviest_on_paths(paths, spark.createDataFrame(sorted(edges - forest), schema)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == by_removal(vertices, edges)[1]
    assert not work.exists("places")  # no path was followed, so nothing had to be rooted


def test_stored_graph_with_odd_rows(spark, data_root):
    data = os.path.join(data_root, "odd")
    edges = {(r.lo, r.hi, r.weight) for r in undirected_edges(spark, data).collect()}
    vertices = {v for e in edges for v in e[:2]}
    forest = kruskal(vertices, edges)
    found = {tuple(r[:3]): tuple(r[3:]) for r in forest_replacement_edges(spark, data).collect()}
    assert set(found) == forest
    rng = random.Random(1)
    for lo, hi, w in rng.sample(sorted(forest), 5):
        again = kruskal(vertices, edges - {(lo, hi, w)})
        assert again - forest == ({found[lo, hi, w]} if found[lo, hi, w][0] is not None else set())
    worst = {tuple(r[:3]): tuple(r[3:]) for r in bottleneck_paths(spark, data).collect()}
    assert set(worst) == edges - forest
    for edge in rng.sample(sorted(worst), 5):
        lightened = kruskal(vertices, edges - {edge} | {(*edge[:2], -math.inf)})
        assert forest - lightened == {worst[edge]}
