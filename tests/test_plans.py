"""Physical plans: built-in expressions only, pruned and filtered scans."""

import os

import pytest
from pyspark.sql import functions as F

from spanforest.jobs import stored_graph as sg
from spanforest.jobs import text_graphs as tg
from spanforest.operators.edges import one_way_arcs
from spanforest.plans.boruvka import _choose, boruvka
from spanforest.plans.iteration import WorkDir
from spanforest.sources import adjacency as adj

from .kruskal import kruskal


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parser_and_operators_use_no_python(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    frames = [
        adj.adjacency_arcs(adj.parse_lines(tg.load_lines(spark, data_dir))),
        sg.min_edge_per_vertex(spark, data_dir),
        sg.undirected_edges(spark, data_dir),
        sg.validate_arcs(spark, data_dir),
    ]
    for df in frames:
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    arcs = spark.read.parquet(os.path.join(data_root, "sf0.001", "graph_arcs.parquet"))
    df = arcs.where(F.col("src") < F.col("dst")).select("src", "dst")
    plan = plan_of(df)
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "IsNotNull(src)" in plan


def test_choice_is_partially_aggregated(spark):
    edges = spark.createDataFrame(
        [(1, 2, 1.0, 1, 2), (1, 3, 2.0, 1, 3)], "a bigint, b bigint, w double, lo bigint, hi bigint"
    )
    plan = plan_of(_choose(edges, [], 10))
    assert "partial_min" in plan


def test_validation_broadcasts_the_unknown_ids(spark, data_root):
    from spanforest.jobs.stored_graph import load_graph
    from spanforest.operators.validate import DROP, valid_arcs
    from spanforest.plans.iteration import WorkDir

    graph = load_graph(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(valid_arcs(graph, DROP, WorkDir.create(spark)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_hot_keys_and_salted_lookup_agree_with_a_plain_join(spark):
    from spanforest.operators.skew import hot_keys
    from spanforest.plans.boruvka import lookup
    from spanforest.plans.iteration import WorkDir

    # A hub (vertex 1) on most rows, plus a few ordinary keys.
    rows = [(1, i, float(i)) for i in range(2, 200)] + [(i, i + 1, 1.0) for i in range(300, 320)]
    edges = spark.createDataFrame(rows, "lo bigint, hi bigint, weight double")
    table = spark.createDataFrame([(v, v * 10) for v in range(1, 400)], "lo bigint, label bigint")
    work = WorkDir.create(spark)
    hot = hot_keys(edges, ["lo", "hi"], work, "t", min_count=50)
    assert [r["x"] for r in hot.collect()] == [1]
    salted = lookup(edges, "lo", table, ["label"], [], hot.select(F.col("x").alias("lo")))
    plain = edges.join(table, "lo")
    assert sorted(tuple(r) for r in salted.collect()) == sorted(tuple(r) for r in plain.select(*salted.columns).collect())
    assert hot_keys(edges, ["lo", "hi"], work, "t2", min_count=10_000) is None


def test_one_way_arcs_are_found_in_one_pass(spark):
    arcs = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (2, 3), (9, 4), (5, 5)], "src bigint, dst bigint")
    found = one_way_arcs(arcs)
    assert sorted(map(tuple, found.collect())) == [(2, 3), (9, 4)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("n_pairs", "left"), [(20, 2), (2, 1)])
def test_parallel_edges_are_merged_after_one_round_only_where_many_are_likely(spark, n_pairs, left):
    edges = [(2 * i, 2 * i + 1, 1.0) for i in range(n_pairs)] + [(0, 2, 5.0), (1, 3, 4.0)]
    run = boruvka(spark.createDataFrame(edges, "lo bigint, hi bigint, w double"), WorkDir.create(spark))
    assert run.rounds[0].edges_left == left
    assert {(r.lo, r.hi, r.w) for r in run.forest.collect()} == kruskal(range(2 * n_pairs), edges)


def test_arcs_and_placeholder_loops_come_from_one_reading(spark, data_root):
    parsed = adj.parse_lines(tg.load_lines(spark, os.path.join(data_root, "sf0.001")))
    assert "Union" not in plan_of(adj.all_arcs(parsed))
