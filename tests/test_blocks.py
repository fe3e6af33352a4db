"""Blocks and cut vertices: against a depth-first search and against taking vertices away."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from spanforest.jobs.forest_structure import biconnected_components
from spanforest.jobs.stored_graph import load_tables
from spanforest.plans.blocks import biconnected_blocks, cut_vertices, range_extremes
from spanforest.plans.iteration import WorkDir

from .kruskal import components, kruskal


def searched(edges):
    """``edge: smallest edge of its block`` by one depth-first search with low points."""
    near = {}
    for lo, hi in edges:
        near.setdefault(lo, []).append(hi)
        near.setdefault(hi, []).append(lo)
    number, low, stack, found = {}, {}, [], {}
    for root in near:
        if root in number:
            continue
        number[root] = low[root] = len(number)
        walk = [(root, None, iter(near[root]))]
        while walk:
            v, parent, rest = walk[-1]
            for u in rest:
                if u not in number:
                    stack.append((v, u))
                    number[u] = low[u] = len(number)
                    walk.append((u, v, iter(near[u])))
                    break
                if u != parent and number[u] < number[v]:
                    stack.append((v, u))
                    low[v] = min(low[v], number[u])
            else:
                walk.pop()
                if parent is not None:
                    low[parent] = min(low[parent], low[v])
                    if low[v] >= number[parent]:
                        cut = stack.index((parent, v))
                        block = [(min(e), max(e)) for e in stack[cut:]]
                        del stack[cut:]
                        found.update(dict.fromkeys(block, min(block)))
    return found


def blocks_of(spark, ids, edges, min_hot=100_000):
    """Blocks of a graph whose spanning forest is chosen at random."""
    rng = random.Random(len(edges))
    forest = {(lo, hi) for lo, hi, _ in kruskal(ids, [(*e, rng.random()) for e in edges])}
    labels = spark.createDataFrame(list(components(ids, edges).items()), "id bigint, component bigint")
    pairs = "lo bigint, hi bigint"
    return biconnected_blocks(
        labels,
        spark.createDataFrame(sorted(forest), pairs),
        spark.createDataFrame(sorted(set(edges) - forest), pairs),
        WorkDir.create(spark),
        min_hot,
    )


@pytest.mark.parametrize("min_hot", [100_000, 8])
def test_random_graphs_with_hubs_bridges_and_isolated_vertices(spark, min_hot):
    rng = random.Random(min_hot)
    edges = set()
    for first, n, m in ((0, 40, 44), (100, 30, 90), (200, 60, 50), (300, 12, 66)):
        while m:
            a, b = rng.sample(range(first, first + n), 2)
            edges.add((min(a, b), max(a, b)))
            m -= 1
    edges |= {(7, v) for v in range(400, 440)} | {(v, v + 1) for v in range(400, 430, 3)}  # a hub with leaves and triangles
    edges = sorted(edges)
    ids = {v for e in edges for v in e} | {999}
    found = blocks_of(spark, ids, edges, min_hot).persist()
    assert {(r.lo, r.hi): (r.block_lo, r.block_hi) for r in found.collect()} == searched(edges)
    assert found.count() == len(edges)
    parts = len(set(components(ids, edges).values()))
    splitting = set()
    for v in ids:
        rest = [e for e in edges if v not in e]
        if len(set(components(ids - {v}, rest).values())) > parts:
            splitting.add(v)
    assert {r.id for r in cut_vertices(found).collect()} == splitting
    found.unpersist()


def test_small_shapes(spark):
    two_triangles = [(1, 2), (1, 3), (2, 3), (3, 4), (3, 5), (4, 5), (5, 6)]
    found = blocks_of(spark, set(range(1, 7)), two_triangles)
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 1, 2), (1, 3, 1, 2), (2, 3, 1, 2), (3, 4, 3, 4), (3, 5, 3, 4), (4, 5, 3, 4), (5, 6, 5, 6),
    ]
    assert sorted(map(tuple, cut_vertices(found).collect())) == [(3, 2), (5, 2)]
    assert blocks_of(spark, {1, 2}, []).count() == 0


def test_extremes_of_ranges(spark):
    rng = random.Random(4)
    values = {at: (rng.randrange(1000), rng.randrange(1000)) for at in rng.sample(range(200), 90)}
    spans = [(i, a, rng.randrange(a, 200)) for i, a in enumerate(range(200))]
    table = spark.createDataFrame([(at, *v) for at, v in values.items()], "at bigint, low bigint, high bigint")
    asked = spark.createDataFrame(spans, "id bigint, enter bigint, leave bigint")
    want = {}
    for i, a, b in spans:
        inside = [v for at, v in values.items() if a <= at <= b]
        if inside:
            want[i] = (min(v[0] for v in inside), max(v[1] for v in inside))
    for broadcast_levels in (16, 3):
        rows = range_extremes(table, asked, 199, broadcast_levels).collect()
        assert {r.id: (r.low, r.high) for r in rows} == want and len(rows) == len(want)


def test_extremes_of_nested_ranges_over_many_stretches(spark):
    values = {at: (at * 37 % 101, at * 53 % 103) for at in range(0, 130, 3)}
    spans = [(i, i, 129 - i) for i in range(65)] + [(100 + i, 16 * i, 16 * i + 15) for i in range(8)]
    table = spark.createDataFrame([(at, *v) for at, v in values.items()], "at bigint, low bigint, high bigint")
    asked = spark.createDataFrame(spans, "id bigint, enter bigint, leave bigint")
    inside = {i: [v for at, v in values.items() if a <= at <= b] for i, a, b in spans}
    want = {i: (min(v[0] for v in found), max(v[1] for v in found)) for i, found in inside.items() if found}
    assert {r.id: (r.low, r.high) for r in range_extremes(table, asked, 129, levels=4).collect()} == want
    # A position is not repeated for every length of range that it lies in.
    plan = range_extremes(table, asked, 129)._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence(" not in plan


def test_stored_graph_with_odd_rows(spark, data_root):
    data = os.path.join(data_root, "odd")
    nodes, arcs = load_tables(spark, data)
    ids = {r.id for r in nodes.select("id").distinct().collect()}
    edges = {
        (min(r.src, r.dst), max(r.src, r.dst))
        for r in arcs.where(F.col("src") != F.col("dst")).collect()
        if r.src in ids and r.dst in ids and r.weight is not None and not math.isnan(r.weight)
    }
    rows = biconnected_components(spark, data).collect()
    assert len(rows) == len(edges)
    assert {(r.lo, r.hi): (r.block_lo, r.block_hi) for r in rows} == searched(edges)
