"""The keyed forest check on small hand-made graphs, one fault per key."""

import pytest

from spanforest.plans.iteration import WorkDir
from spanforest.plans.verify import cross_check, cross_check_by

# A square 1-2-3-4 with weights 1, 2, 3 on the path and 4 on the closing edge.
SQUARE = [(1, 2, 1.0), (2, 3, 2.0), (3, 4, 3.0), (1, 4, 4.0)]

FORESTS = {
    1: [(1, 2, 1.0), (2, 3, 2.0), (3, 4, 3.0)],  # the minimum forest
    2: [(1, 2, 1.0), (2, 3, 2.0), (1, 4, 4.0)],  # spans, but 3-4 is lighter than its path
    3: [(1, 2, 1.0), (2, 3, 2.0)],  # leaves vertex 4 apart
    4: SQUARE,  # holds a cycle
}


def test_cross_check_by_flags_each_fault(spark):
    edges = [(g, lo, hi, w) for g in FORESTS for lo, hi, w in SQUARE]
    forest = [(g, lo, hi, w) for g, rows in FORESTS.items() for lo, hi, w in rows]
    ids = [(g, v) for g in FORESTS for v in (1, 2, 3, 4)] + [(5, 9)]
    schema = "graph bigint, lo bigint, hi bigint, weight double"
    got = {
        r["graph"]: r.asDict()
        for r in cross_check_by(
            spark.createDataFrame(ids, "graph bigint, id bigint"),
            spark.createDataFrame(edges, schema),
            spark.createDataFrame(forest, schema),
            WorkDir.create(spark, prefix="check-test"),
            ["graph"],
        ).collect()
    }
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1] == dict(graph=1, n_forest_edges=3, n_components=1, is_acyclic=True, spans=True, is_minimal=True)
    assert got[2]["is_acyclic"] and got[2]["spans"] and not got[2]["is_minimal"]
    assert got[3]["is_acyclic"] and not got[3]["spans"] and got[3]["n_components"] == 2
    assert not got[4]["is_acyclic"]
    assert got[5] == dict(graph=5, n_forest_edges=0, n_components=1, is_acyclic=True, spans=True, is_minimal=True)


@pytest.mark.parametrize(
    ("forest", "spans", "searched"),
    [
        pytest.param(FORESTS[1] + [(5, 6, 1.0)], True, False, id="spans"),
        pytest.param(FORESTS[3] + [(5, 6, 1.0)], False, False, id="a vertex apart"),
        pytest.param(FORESTS[1] + [(5, 6, 1.0), (4, 5, 1.0)], False, True, id="an edge that the graph lacks"),
    ],
)
def test_graph_components_are_searched_only_for_foreign_edges(spark, forest, spans, searched):
    schema = "lo bigint, hi bigint, weight double"
    work = WorkDir.create(spark, prefix="check-test")
    ids = spark.createDataFrame([(v,) for v in range(1, 8)], "id bigint")
    row = cross_check(ids, spark.createDataFrame(SQUARE + [(5, 6, 1.0)], schema), spark.createDataFrame(forest, schema), work).first()
    assert row.spans == spans and row.is_acyclic
    assert work.exists("components") == searched
    keyed = [spark.createDataFrame([(1, *e) for e in edges], f"graph bigint, {schema}") for edges in (SQUARE + [(5, 6, 1.0)], forest)]
    by_graph = cross_check_by(ids.selectExpr("1L AS graph", "id"), *keyed, WorkDir.create(spark, prefix="check-test"), ["graph"])
    assert tuple(by_graph.first())[1:] == tuple(row)
