"""Jobs on the smallest data folder against the reference SQL beside them."""

import math
import os
from collections import Counter

import duckdb
import pytest

from spanforest.jobs import stored_graph as sg
from spanforest.jobs import supplier_part as sp
from spanforest.jobs import text_graphs as tg
from spanforest.operators.validate import InvalidArcsError
from spanforest.sources.adjacency import MalformedLineError

TABLES = ["graph_nodes", "graph_arcs", "adjacency_lines", "part", "supplier", "lineitem"]


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def run_sql(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


CASES = [
    (sg.validate_arcs, sg.VALIDATE_ARCS_SQL),
    (sg.repair_graph, sg.REPAIR_GRAPH_SQL),
    (sg.undirected_edges, sg.UNDIRECTED_EDGES_SQL),
    (sg.min_incident_edge, sg.MIN_INCIDENT_EDGE_SQL),
    (sg.one_way_arcs, sg.ONE_WAY_ARCS_SQL),
    (sg.duplicate_edge_ids, sg.DUPLICATE_EDGE_IDS_SQL),
    (sg.break_two_cycles, sg.BREAK_TWO_CYCLES_SQL),
    (sg.heavier_of_pair, sg.HEAVIER_OF_PAIR_SQL),
    (sg.min_spanning_forest, sg.MIN_SPANNING_FOREST_SQL),
    (sg.forest_round_stats, sg.FOREST_ROUND_STATS_SQL),
    (sg.connected_components, sg.CONNECTED_COMPONENTS_SQL),
    (sg.contracted_edges_pruned, sg.CONTRACTED_EDGES_PRUNED_SQL),
    (sg.contract_graph, sg.CONTRACT_GRAPH_SQL),
    (sg.total_weight, sg.TOTAL_WEIGHT_SQL),
    (sg.heaviest_forest_edges, sg.HEAVIEST_FOREST_EDGES_SQL),
    (sg.single_linkage_clusters, sg.SINGLE_LINKAGE_CLUSTERS_SQL),
    (sg.threshold_clusters, sg.THRESHOLD_CLUSTERS_SQL),
    (tg.read_adjacency_edges, tg.READ_ADJACENCY_EDGES_SQL),
    (tg.malformed_adjacency_lines, tg.MALFORMED_ADJACENCY_LINES_SQL),
    (tg.assign_edge_ids, tg.ASSIGN_EDGE_IDS_SQL),
    (tg.text_graph_forest, tg.TEXT_GRAPH_FOREST_SQL),
    (tg.text_graph_components, tg.TEXT_GRAPH_COMPONENTS_SQL),
    (tg.text_forest_cross_check, tg.TEXT_FOREST_CROSS_CHECK_SQL),
    (sp.supplier_part_forest, sp.SUPPLIER_PART_FOREST_SQL),
    (sp.supplier_part_sparse_components, sp.SUPPLIER_PART_SPARSE_COMPONENTS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    df = job(spark, data_dir)
    cols, want = run_sql(data_dir, sql)
    assert df.columns == cols
    assert bag(tuple(r) for r in df.collect()) == bag(want)


VIEWS = [
    (sg.clean_graph_arcs, sg.CLEAN_GRAPH_ARCS_SQL),
    (sg.first_round_edges, sg.FIRST_ROUND_EDGES_SQL),
    (sg.isolated_vertices, sg.ISOLATED_VERTICES_SQL),
    (sg.to_undirected, sg.TO_UNDIRECTED_SQL),
    (sg.drop_self_loops, sg.DROP_SELF_LOOPS_SQL),
    (sg.reciprocal_pairs, sg.RECIPROCAL_PAIRS_SQL),
    (sg.restore_edges, sg.RESTORE_EDGES_SQL),
    (sg.component_vertices, sg.COMPONENT_VERTICES_SQL),
    (sg.component_summary, sg.COMPONENT_SUMMARY_SQL),
    (sg.forest_per_component, sg.FOREST_PER_COMPONENT_SQL),
    (sg.accumulate_forest, sg.ACCUMULATE_FOREST_SQL),
    (sg.forest_report, sg.FOREST_REPORT_SQL),
    (tg.isolated_vertex_loops, tg.ISOLATED_VERTEX_LOOPS_SQL),
    (tg.read_adjacency_vertices, tg.READ_ADJACENCY_VERTICES_SQL),
    (tg.text_graph_counts, tg.TEXT_GRAPH_COUNTS_SQL),
    (tg.text_forest_weights, tg.TEXT_FOREST_WEIGHTS_SQL),
    (sp.supplier_part_graph_counts, sp.SUPPLIER_PART_GRAPH_COUNTS_SQL),
]


@pytest.mark.parametrize("job, sql", [pytest.param(*case, id=case[0].__name__) for case in VIEWS])
def test_job_on_odd_rows_matches_reference_sql(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "odd")
    df = job(spark, data_dir)
    columns, want = run_sql(data_dir, sql)
    assert df.columns == columns and bag(df.collect()) == bag(want)


def test_jobs_fail_on_invalid_rows_when_asked_to(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    for job in (sg.validate_arcs, sg.min_spanning_forest, sg.forest_report):
        with pytest.raises(InvalidArcsError):
            job(spark, data_dir, on_invalid="raise")
    with pytest.raises(MalformedLineError):
        tg.read_adjacency_edges(spark, data_dir, on_invalid="raise")


def test_flagship_answer(spark, data_root):
    df = sp.supplier_part_forest(spark, os.path.join(data_root, "sf0.001"))
    row = df.agg({"weight": "sum", "*": "count"}).first()
    assert row["count(1)"] == 209
    assert abs(row["sum(weight)"] - 861410.08) < 1e-6


def test_forest_cross_check_accepts_the_forest(spark, data_root):
    row = sg.forest_cross_check(spark, os.path.join(data_root, "sf0.001")).first()
    assert row["is_acyclic"] and row["spans"] and row["is_minimal"]


def test_approx_vertex_count_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    approx = sg.approx_vertex_count(spark, data_dir).first()
    exact = sg.graph_from_edges(spark, data_dir).count()
    assert abs(approx["n_vertices"] - exact) <= 0.06 * exact
    assert approx["n_arcs"] == sg.graph_counts(spark, data_dir).first()["n_arcs"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_threshold_clusters_equal_components_of_light_arcs(spark, data_root, folder):
    """By the cut property the forest's clusters equal a union-find over every light arc."""
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    max_weight = 5.0
    con = duckdb.connect()
    ids = [r[0] for r in con.sql(f"SELECT DISTINCT id FROM read_parquet('{data_dir}/graph_nodes.parquet') WHERE id IS NOT NULL").fetchall()]
    arcs = con.sql(
        f"SELECT src, dst FROM read_parquet('{data_dir}/graph_arcs.parquet') "
        f"WHERE src IS NOT NULL AND dst IS NOT NULL AND NOT isnan(weight) AND weight <= {max_weight}"
    ).fetchall()
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in arcs:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    want = {i: min(group) for group in members.values() for i in group}
    got = {r["id"]: r["cluster"] for r in sg.threshold_clusters(spark, data_dir, max_weight).collect()}
    assert got == want
