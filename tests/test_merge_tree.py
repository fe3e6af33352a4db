"""Single-linkage merges against a run that goes edge by edge."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from spanforest.jobs.forest_structure import single_linkage_tree
from spanforest.jobs.stored_graph import min_spanning_forest
from spanforest.plans.boruvka import boruvka
from spanforest.plans.iteration import WorkDir
from spanforest.plans.merge_tree import merge_tree


def one_by_one(edges):
    members = {v: [v] for e in edges for v in e[:2]}  # shared lists: one per cluster
    found = set()
    for lo, hi, w in sorted(edges, key=lambda e: (e[2], e[0], e[1])):
        a, b = sorted((members[lo], members[hi]), key=min)
        names = min(a), min(b)
        a += b
        for v in b:
            members[v] = a
        found.add((lo, hi, w, *names, len(a)))
    return found


def trees():
    rng = random.Random(6)
    ids = rng.sample(range(10_000), 400)
    mixed = [(min(p), max(p), float(rng.randrange(9))) for i in range(1, 300) if i % 50 for p in [(ids[i], ids[rng.randrange(i - i % 50, i)])]]
    yield "mixed", mixed
    yield "path", [(i, i + 1, float(-i)) for i in range(300)]
    yield "star", [(5, i, 1.0) for i in range(6, 300)] + [(0, 5, math.inf), (1, 5, -math.inf)]
    yield "empty", []


@pytest.mark.parametrize("edges", [pytest.param(e, id=name) for name, e in trees()])
def test_halved_blocks_merge_like_one(spark, edges):
    forest = spark.createDataFrame(edges, "lo bigint, hi bigint, weight double")
    found = merge_tree(forest, WorkDir.create(spark), most=80, min_hot=10).collect()
    assert len(found) == len(edges) and {tuple(r) for r in found} == one_by_one(edges)


def test_merges_come_from_the_rounds_of_the_graph(spark):
    rng = random.Random(4)
    edges = [(*pair, float(rng.randrange(30))) for pair in {tuple(sorted(rng.sample(range(300), 2))) for _ in range(700)}]
    work = WorkDir.create(spark)
    run = boruvka(spark.createDataFrame(edges, "lo bigint, hi bigint, w double"), work.child("graph"), keep_labels=True)
    forest = run.forest.select("lo", "hi", F.col("w").alias("weight"))
    found = merge_tree(forest, work, most=50, min_hot=10, run=run).collect()
    assert {tuple(r) for r in found} == one_by_one([tuple(r) for r in forest.collect()])
    assert not work.exists("ranked")  # the edges were not halved again and again


def test_stored_graph_with_odd_rows(spark, data_root):
    data = os.path.join(data_root, "odd")
    forest = [(min(r.src, r.dst), max(r.src, r.dst), r.weight) for r in min_spanning_forest(spark, data).collect()]
    assert {tuple(r) for r in single_linkage_tree(spark, data).collect()} == one_by_one(forest)
