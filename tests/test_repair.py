"""Graph repair: hand-made dirty rows, and a second repair that changes nothing."""

import math

import pytest

from spanforest.graph import Graph
from spanforest.operators.repair import repair_graph
from spanforest.plans.iteration import WorkDir
from spanforest.sources.parquet_graph import read_graph_parquet


def stored(spark, nodes, arcs):
    return Graph.from_stored(
        spark.createDataFrame(nodes, "id bigint, label string"),
        spark.createDataFrame(arcs, "src bigint, dst bigint, weight double, UniqueID bigint"),
    )


def contents(graph):
    return sorted(map(tuple, graph.vertices.collect())), sorted(map(tuple, graph.stored_edges().collect()))


def test_dirty_graph(spark, scratch):
    nodes = [(1, "a"), (2, None), (2, "b"), (3, "c"), (3, "c"), (4, None), (None, "x")]
    arcs = [
        (2, 1, 5.0, 7), (1, 2, 3.0, 7), (1, 2, 4.0, 8), (3, 3, 0.5, 9), (4, 4, 0.1, 9), (3, 2, -math.inf, 1),
        (1, 9, 1.0, 2), (None, 1, 1.0, 3), (1, 3, None, 4), (1, 3, math.nan, 5),
    ]
    repaired, bad = repair_graph(stored(spark, nodes, arcs), f"{scratch}/graph", WorkDir.create(spark))
    want = (
        [(1, "a"), (2, "b"), (3, "c"), (4, None)],
        [(1, 2, 3.0, 0), (2, 1, 3.0, 1), (2, 3, -math.inf, 2), (3, 2, -math.inf, 3), (4, 4, 0.1, 4)],
    )
    assert contents(repaired) == want == contents(read_graph_parquet(spark, f"{scratch}/graph"))
    assert sorted((r.edge_id, r.reason) for r in bad.collect()) == [
        (2, "unknown_endpoint"), (3, "null_endpoint"), (4, "null_weight"), (5, "nan_weight"),
    ]
    again, bad = repair_graph(repaired, f"{scratch}/again", WorkDir.create(spark))
    assert contents(again) == want and bad.count() == 0
    with pytest.raises(FileExistsError):
        repair_graph(repaired, f"{scratch}/graph", WorkDir.create(spark))


def test_empty_graph(spark, scratch):
    repaired, bad = repair_graph(stored(spark, [], []), f"{scratch}/graph", WorkDir.create(spark))
    assert contents(repaired) == ([], []) and bad.count() == 0
