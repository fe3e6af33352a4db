"""Rooting forests: against a plain walk, on random trees, a long path and a star."""

import math
import os
import random

from pyspark.sql import functions as F

from spanforest.jobs.forest_structure import rooted_forest
from spanforest.jobs.stored_graph import load_tables
from spanforest.plans.boruvka import boruvka
from spanforest.plans.iteration import WorkDir
from spanforest.plans.rooted import root_forest
from spanforest.plans.tree_parts import root_in_parts, tree_parts

from .kruskal import kruskal


def walked(vertices, edges):
    """``id: (root, parent, depth, path_weight)`` by walking down from the smallest ids."""
    near = {v: [] for v in vertices}
    for lo, hi, w in edges:
        near[lo].append((hi, w))
        near[hi].append((lo, w))
    found = {}
    for root in sorted(vertices):
        if root in found:
            continue
        found[root] = (root, None, 0, 0.0)
        open_ = [root]
        while open_:
            v = open_.pop()
            for u, w in near[v]:
                if u not in found:
                    found[u] = (root, v, found[v][2] + 1, found[v][3] + w)
                    open_.append(u)
    return found


def frames(spark, edges, roots):
    return (
        spark.createDataFrame(edges, "lo bigint, hi bigint, weight double"),
        spark.createDataFrame([(r,) for r in roots], "id bigint"),
    )


def same(a, b):
    return a == b or math.isnan(a) and math.isnan(b) or abs(a - b) < 1e-6


def test_random_trees_with_infinite_weights(spark):
    rng = random.Random(9)
    edges = []
    for first in (0, 1000, 2000):  # three trees; ids do not follow the trees' shape
        ids = rng.sample(range(first, first + 1000), 60)
        for i in range(1, len(ids)):
            u, v = ids[rng.randrange(max(0, i - 5), i)], ids[i]
            w = rng.choice([0.25, -3.1, 0.0, 7e6, math.inf, -math.inf]) if first == 2000 else round(rng.uniform(0, 99), 2)
            edges.append((min(u, v), max(u, v), w))
    want = walked({v for e in edges for v in e[:2]}, edges)
    forest, roots = frames(spark, edges, {r[0] for r in want.values()})
    rows = {r.id: r for r in root_forest(forest, roots, WorkDir.create(spark)).collect()}
    assert set(rows) == {v for v, r in want.items() if r[1] is not None}
    for v, r in rows.items():
        assert (r.parent, r.depth) == want[v][1:3] and same(r.path_weight, want[v][3])
        up = rows.get(r.parent)
        assert r.enter < r.leave and (up is None or up.enter < r.enter and r.leave < up.leave)
    assert root_forest(*frames(spark, [], []), WorkDir.create(spark)).count() == 0


def test_path_of_100000_vertices_and_a_star(spark):
    path = spark.range(1, 100_000).select((F.col("id") - 1).alias("lo"), F.col("id").alias("hi"), F.lit(0.1).alias("weight"))
    star = spark.range(200_001, 210_000).select(F.lit(200_000).cast("bigint").alias("lo"), F.col("id").alias("hi"), F.lit(2.0).alias("weight"))
    roots = spark.createDataFrame([(0,), (200_000,)], "id bigint")
    rooted = root_forest(path.unionByName(star), roots, WorkDir.create(spark)).persist()
    on_path = (F.col("parent") == F.col("id") - 1) & (F.col("depth") == F.col("id")) & (F.abs(F.col("path_weight") - F.col("id") / 10) < 1e-6)
    on_star = (F.col("parent") == 200_000) & (F.col("depth") == 1) & (F.col("path_weight") == 2.0)
    assert rooted.where("id < 200000").where(on_path).count() == 99_999
    assert rooted.where("id > 200000").where(on_star).count() == 9_999
    rooted.unpersist()


def test_trees_cut_in_parts_are_rooted_like_whole_ones(spark):
    rng = random.Random(4)
    edges = [(i, i + 1, 0.5) for i in range(150)] + [(300, i, 2.0) for i in range(301, 400)] + [(250, 300, 3.0), (900, 901, 7.0)]
    for first in (1000, 2000):  # the second tree has infinite weights
        ids = rng.sample(range(first, first + 1000), 200)
        for i in range(1, len(ids)):
            u, v = ids[rng.randrange(max(0, i - 9), i)], ids[i]
            edges.append((min(u, v), max(u, v), rng.choice([1.5, -2.0, math.inf, -math.inf] if first == 2000 and i % 20 == 0 else [0.25, 4.0, 9.5])))
    want = walked({v for e in edges for v in e[:2]}, edges)
    forest, roots = frames(spark, edges, {r[0] for r in want.values()} | {5000})
    work = WorkDir.create(spark)
    run = boruvka(forest.withColumnRenamed("weight", "w"), work, keep_labels=True)
    parts = tree_parts(run, work, most=12)
    sizes = [r["count"] for r in parts.groupBy("part").count().collect()]
    assert sum(sizes) == len(want) and max(sizes) <= 12 and len(sizes) < len(want)
    rows = {r.id: r for r in root_in_parts(forest, roots, work, parts, most=12, min_hot=10).collect()}
    assert set(rows) == {v for v, r in want.items() if r[1] is not None}
    numbers = [n for r in rows.values() for n in (r.enter, r.leave)]
    assert len(set(numbers)) == len(numbers) and min(numbers) > 1
    for v, r in rows.items():
        assert (r.parent, r.depth) == want[v][1:3] and same(r.path_weight, want[v][3])
        up = rows.get(r.parent)
        assert r.enter < r.leave and (up is None or up.enter < r.enter and r.leave < up.leave)


def test_stored_graph_with_odd_rows(spark, data_root):
    data = os.path.join(data_root, "odd")
    nodes, arcs = load_tables(spark, data)
    ids = {r.id for r in nodes.select("id").distinct().collect()}
    usable = [
        tuple(r)[:3]
        for r in arcs.select("src", "dst", "weight").collect()
        if r.src in ids and r.dst in ids and r.weight is not None and not math.isnan(r.weight)
    ]
    want = walked(ids, kruskal(ids, usable))
    rows = rooted_forest(spark, data).collect()
    assert len(rows) == len(ids)
    assert all((r.root, r.parent, r.depth) == want[r.id][:3] and same(r.path_weight, want[r.id][3]) for r in rows)
