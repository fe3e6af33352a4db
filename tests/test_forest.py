"""The forest on small hand-made graphs, each covering one decision."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spanforest import Graph, InvalidArcsError, WorkDir, spanning_forest
from spanforest.plans.forest import forest_arcs, forest_total

from .kruskal import kruskal

ARC_SCHEMA = "src bigint, dst bigint, weight double, edge_id bigint"


def both_ways(edges):
    """``a-b:w`` stored as two opposite arcs."""
    out = []
    for u, v, w in edges:
        out += [(u, v, w), (v, u, w)]
    return out


def make_graph(spark, arcs, vertices=None):
    rows = [(u, v, w, i) for i, (u, v, w) in enumerate(arcs)]
    edges = spark.createDataFrame(rows, ARC_SCHEMA)
    if vertices is None:
        return Graph.from_edges(edges)
    return Graph(spark.createDataFrame([(x,) for x in vertices], "id bigint"), edges)


def solve(spark, graph, **kw):
    return spanning_forest(graph, WorkDir.create(spark, prefix="test"), **kw)


def undirected(result):
    return {
        (r["lo"], r["hi"], r["weight"]) for r in result.edges.select("lo", "hi", "weight").collect()
    }


BASIC = [
    (1, 2, 1.0), (1, 3, 6.0), (1, 6, 7.0), (2, 3, 4.0), (3, 4, 2.0),
    (4, 5, 5.0), (4, 6, 8.0), (5, 6, 3.0),
]


def test_basic_two_rounds(spark):
    result = solve(spark, make_graph(spark, both_ways(BASIC)))
    assert undirected(result) == {(1, 2, 1.0), (2, 3, 4.0), (3, 4, 2.0), (4, 5, 5.0), (5, 6, 3.0)}
    assert forest_total(result) == 15.0
    assert [r.round for r in result.rounds] == [1, 2]
    assert [r.edges_added for r in result.rounds] == [3, 2]


def test_forest_of_three_components_with_placeholder_loop(spark):
    arcs = both_ways([(1, 2, 1.5), (2, 3, 2.5), (1, 3, 4.0), (4, 5, 0.5)]) + [(6, 6, 0.1)]
    result = solve(spark, make_graph(spark, arcs))
    assert undirected(result) == {(1, 2, 1.5), (2, 3, 2.5), (4, 5, 0.5)}
    stats = result.round_stats().collect()
    assert stats[-1]["components"] == 3


def test_equal_weight_triangle_is_acyclic(spark):
    result = solve(spark, make_graph(spark, both_ways([(1, 2, 1.0), (2, 3, 1.0), (1, 3, 1.0)])))
    assert undirected(result) == {(1, 2, 1.0), (1, 3, 1.0)}


def test_one_way_arcs_compete_as_undirected(spark):
    result = solve(spark, make_graph(spark, [(1, 2, 1.0), (1, 3, 2.0), (2, 3, 10.0)]))
    assert undirected(result) == {(1, 2, 1.0), (1, 3, 2.0)}


def test_negative_and_zero_weights(spark):
    result = solve(spark, make_graph(spark, both_ways([(1, 2, -2.0), (2, 3, 0.0), (1, 3, 1.0)])))
    assert forest_total(result) == -2.0


def test_parallel_arcs_return_the_lightest_stored_arc(spark):
    arcs = both_ways([(1, 2, 5.0), (1, 2, 3.0)]) + [(1, 1, 0.0)]
    result = solve(spark, make_graph(spark, arcs))
    rows = forest_arcs(result, stored=False).collect()
    assert [(r["src"], r["dst"], r["weight"], r["edge_id"]) for r in rows] == [(1, 2, 3.0, 2)]


def test_ids_above_two_to_the_53_stay_exact(spark):
    big = 9007199254740992
    result = solve(spark, make_graph(spark, both_ways([(big, big + 1, 1.0)])))
    assert undirected(result) == {(big, big + 1, 1.0)}


def test_invalid_weights_raise_or_drop(spark):
    arcs = both_ways([(1, 2, float("nan")), (2, 3, None), (1, 3, 4.0)])
    graph = make_graph(spark, arcs, vertices=[1, 2, 3])
    with pytest.raises(InvalidArcsError):
        solve(spark, graph)
    assert undirected(solve(spark, graph, on_invalid="drop")) == {(1, 3, 4.0)}


def test_dangling_arcs_raise_or_drop(spark):
    graph = make_graph(spark, both_ways([(1, 2, 2.0)]) + [(1, 9, 1.0)], vertices=[1, 2])
    with pytest.raises(InvalidArcsError):
        solve(spark, graph)
    assert undirected(solve(spark, graph, on_invalid="drop")) == {(1, 2, 2.0)}


def test_edgeless_and_empty_graphs(spark):
    empty_edges = spark.createDataFrame([], ARC_SCHEMA)
    three = Graph(spark.createDataFrame([(1,), (2,), (3,)], "id bigint"), empty_edges)
    result = solve(spark, three)
    assert result.forest_edges == 0 and forest_total(result) == 0.0
    none = Graph(spark.createDataFrame([], "id bigint"), empty_edges)
    assert forest_total(solve(spark, none)) == 0.0


def test_long_path_deep_pointer_chain(spark):
    path = [(i - 1, i, float(i)) for i in range(1, 1024)]
    result = solve(spark, make_graph(spark, both_ways(path)))
    assert result.forest_edges == 1023
    assert forest_total(result) == 523776.0
    assert len(result.rounds) == 1


def test_ruler_path_takes_many_rounds(spark):
    def ruler(i):
        return 1 + ((i & -i).bit_length() - 1)

    path = [(i - 1, i, float(ruler(i))) for i in range(1, 256)]
    result = solve(spark, make_graph(spark, both_ways(path)))
    assert result.forest_edges == 255
    assert forest_total(result) == 502.0
    assert len(result.rounds) == 8


def test_extra_edge_columns_are_kept(spark):
    rows = [(u, v, w, i, f"e{i}") for i, (u, v, w) in enumerate(both_ways(BASIC))]
    edges = spark.createDataFrame(rows, ARC_SCHEMA + ", tag string")
    result = solve(spark, Graph.from_edges(edges))
    arcs = forest_arcs(result, stored=False)
    assert "tag" in arcs.columns and arcs.where(F.col("tag").isNull()).count() == 0


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 11), st.integers(0, 11), st.sampled_from([1.0, 2.0, 2.5, 3.0, -1.0])),
        min_size=1,
        max_size=40,
    )
)
def test_matches_kruskal_and_ignores_partitioning(spark, arcs):
    vertices = list(range(12))
    graph = make_graph(spark, arcs, vertices=vertices)
    want = kruskal(vertices, arcs)
    assert undirected(solve(spark, graph)) == want
    shuffled = Graph(graph.vertices, graph.edges.repartition(3, "weight"))
    result = solve(spark, shuffled)
    assert undirected(result) == want
    assert result.forest_edges == len(want)
    assert math.isclose(forest_total(result), sum(w for _, _, w in want), abs_tol=1e-9)


def test_hot_label_path_gives_the_same_forest(spark):
    # A star around vertex 0 plus a ring, so vertex 0's label is hot.
    arcs = [(0, i, float(i % 7) + 0.5) for i in range(1, 60)] + [(i, i + 1, 3.0) for i in range(1, 59)]
    graph = make_graph(spark, both_ways(arcs))
    want = kruskal(range(60), arcs)
    result = spanning_forest(graph, WorkDir.create(spark), min_hot_degree=2)
    assert undirected(result) == want


def test_components_with_hot_components(spark):
    from spanforest.plans.components import connected_components

    from .kruskal import components

    links = [(0, i) for i in range(1, 30)] + [(40, 41), (41, 42)]
    vertices = list(range(50))
    v = spark.createDataFrame([(x,) for x in vertices], "id bigint")
    e = spark.createDataFrame(links, "src bigint, dst bigint")
    got = {r["id"]: r["component"] for r in connected_components(v, e, WorkDir.create(spark), min_hot_degree=2).collect()}
    assert got == components(vertices, links)


def test_stored_arcs_are_moved_without_repeated_values(spark):
    arcs = [(2, 1, 1.0), (1, 2, 1.0), (3, 2, 0.5), (1, 3, 2.0)]
    result = solve(spark, make_graph(spark, arcs))
    assert result.run.edges.schema.simpleString() == (
        "struct<lo:bigint,hi:bigint,w:double,arc:struct<edge_id:bigint,_back:boolean>>"
    )
    assert sorted(tuple(r)[:4] for r in result.arcs.collect()) == [(2, 1, 1.0, 0), (3, 2, 0.5, 2)]
    short = solve(spark, make_graph(spark, arcs), stored_arcs=False)
    assert short.arcs is None and short.run.edges.columns == ["lo", "hi", "w"]
    assert undirected(short) == undirected(result)
