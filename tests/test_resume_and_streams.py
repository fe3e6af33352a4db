"""Stopping and restarting: the forest from saved rounds, streams from checkpoints."""

import datetime as dt
import os

from spanforest import Graph, WorkDir, spanning_forest
from spanforest.jobs.stored_graph import resume_forest
from spanforest.jobs.text_graphs import text_to_parquet
from spanforest.operators.summary import total_weight
from spanforest.plans.forest import forest_arcs

ARC_SCHEMA = "src bigint, dst bigint, weight double, edge_id bigint"
LINE_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"


def ruler_graph(spark, n=64):
    arcs = []
    for i in range(1, n):
        w = float(1 + ((i & -i).bit_length() - 1))
        arcs += [(i - 1, i, w), (i, i - 1, w)]
    rows = [(u, v, w, k) for k, (u, v, w) in enumerate(arcs)]
    return Graph.from_edges(spark.createDataFrame(rows, ARC_SCHEMA))


def test_resumed_forest_equals_uninterrupted(spark, scratch):
    graph = ruler_graph(spark)
    whole = spanning_forest(graph, WorkDir.create(spark))
    want = sorted(tuple(r) for r in forest_arcs(whole, stored=False).collect())

    path = os.path.join(scratch, "resume")
    first = spanning_forest(graph, WorkDir.at(spark, path), resume=True, stop_after=2)
    assert [r.round for r in first.rounds] == [1, 2]
    again = spanning_forest(graph, WorkDir.at(spark, path), resume=True)
    assert [r.round for r in again.rounds] == [r.round for r in whole.rounds]
    # The first two rounds come from the saved records, not from a new run.
    assert [r.seconds for r in again.rounds[:2]] == [r.seconds for r in first.rounds]
    got = sorted(tuple(r) for r in forest_arcs(again, stored=False).collect())
    assert got == want


def land(spark, folder, rows):
    """Add one landed file to the folder a stream watches."""
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_changed_weight_gives_a_new_resumed_forest(spark, scratch):
    for weight in (5.0, 7.0):
        arcs = [(1, 2, weight, 0), (2, 1, weight, 1)]
        spark.createDataFrame(arcs, "src long, dst long, weight double, UniqueID long").write.mode("overwrite").parquet(
            f"{scratch}/graph_arcs.parquet"
        )
        nodes = spark.createDataFrame([(1, "a"), (2, None)], "id long, label string")
        nodes.write.mode("overwrite").parquet(f"{scratch}/graph_nodes.parquet")
        assert [r.weight for r in resume_forest(spark, scratch).collect()] == [weight]


def test_infinite_weights_of_both_signs(spark):
    inf = float("inf")
    sums = [total_weight(spark.createDataFrame([(x,) for x in w], "weight double")).first() for w in ([inf, -inf, None], [-inf, 1.0], [])]
    assert [tuple(r) for r in sums] == [(inf, 2), (-inf, 2), (0.0, 0)]


def test_numeric_file_names_stay_strings_in_few_files(spark, scratch):
    rows = [(f"{i:03d}", n, f"{n}:{n + 1} (1.0)", None) for i in (1, 2) for n in range(50)]
    spark.createDataFrame(rows, LINE_SCHEMA).repartition(8).write.parquet(f"{scratch}/adjacency_lines.parquet")
    stored = text_to_parquet(spark, scratch, target=f"{scratch}/graphs")
    assert {r.file_name for r in stored.select("file_name").distinct().collect()} == {"001", "002"}
    assert len(spark.read.parquet(f"{scratch}/graphs/vertices").inputFiles()) == 2
