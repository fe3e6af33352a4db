"""Jobs over a stored graph held as two tables in a data folder.

``graph_nodes.parquet`` is the vertex table (``id`` plus extra columns such
as ``label``) and ``graph_arcs.parquet`` the arc table (``src, dst, weight,
UniqueID``).  Each job takes ``(spark, data_dir)`` and returns a DataFrame;
iterative jobs write their rounds under the session's shared work folder
(``spark.checkpoint.dir``) and return frames that read the written tables.

Forest jobs leave out invalid arcs (null or unknown endpoint, null or NaN
weight) by default; with ``on_invalid="raise"`` they fail on them.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforest.graph import EDGE_ID, STORED_ID, Graph, vertex_ids_of
from spanforest.operators import edges as ops
from spanforest.operators import repair, summary
from spanforest.operators.validate import DROP, quarantine, stored_unknown_endpoints, valid_arcs
from spanforest.plans import forest as forest_plans
from spanforest.operators.skew import hot_keys
from spanforest.plans.boruvka import lookup
from spanforest.plans.components import connected_components as label_components
from spanforest.plans.iteration import WorkDir
from spanforest.plans.verify import cross_check
from spanforest.jobs.rounds_sql import boruvka_ctes
from spanforest.sources import parquet_graph

NODES = "graph_nodes.parquet"
ARCS = "graph_arcs.parquet"


def load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    root = data_dir.rstrip("/")
    return spark.read.parquet(f"{root}/{NODES}"), spark.read.parquet(f"{root}/{ARCS}")


def load_graph(spark: SparkSession, data_dir: str) -> Graph:
    nodes, arcs = load_tables(spark, data_dir)
    return Graph.from_stored(nodes, arcs)


def _stored(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(EDGE_ID, STORED_ID)


def _live_arcs(arcs: DataFrame) -> DataFrame:
    """Arcs with both endpoints and a usable weight, loops removed."""
    return arcs.where(
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & F.col("weight").isNotNull()
        & ~F.isnan("weight")
        & (F.col("src") != F.col("dst"))
    )


# -- validation --------------------------------------------------------------


def validate_arcs(spark: SparkSession, data_dir: str, on_invalid: str = DROP) -> DataFrame:
    """Quarantine of arcs the forest job rejects, with the first reason.

    The quarantine and the clean arcs are written apart in the work folder;
    the returned frame reads the quarantine.  With ``on_invalid="raise"`` the job
    fails after that if there are any.
    """
    graph = load_graph(spark, data_dir)
    bad, _ = quarantine(graph, WorkDir.create(spark, prefix="validate"), on_invalid)
    return _stored(bad).select("src", "dst", "weight", STORED_ID, "reason")


def clean_graph_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs that pass validation, as the forest job uses them in drop mode."""
    return _stored(valid_arcs(load_graph(spark, data_dir), DROP))


def repair_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arcs of the repaired graph: valid, symmetric, without repeats and numbered anew.

    The repaired graph directory and the quarantined arcs lie in the run's work folder.
    """
    work = WorkDir.create(spark, prefix="repair")
    repaired, _ = repair.repair_graph(load_graph(spark, data_dir), work.table_path("graph"), work)
    return _stored(repaired.edges).select("src", "dst", "weight", STORED_ID)


def duplicate_edge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arc ids stored on more than one row, with their content variants."""
    _, arcs = load_tables(spark, data_dir)
    return ops.duplicate_edge_ids(arcs, STORED_ID)


def one_way_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid non-loop arcs whose reverse arc is missing."""
    work = WorkDir.create(spark, prefix="one-way")
    return ops.one_way_arcs(valid_arcs(load_graph(spark, data_dir), DROP, work))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per connected pair: lightest arc, its id and the arc count."""
    return _stored(ops.undirected_edges(valid_arcs(load_graph(spark, data_dir), DROP)))


# -- single-round views ----------------------------------------------------------


def _collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_arcs(load_graph(spark, data_dir), DROP)
    return ops.collapse(valid).select("lo", "hi", "weight")


def min_incident_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's lightest incident edge, incoming and outgoing alike."""
    return ops.min_incident_edge(_collapsed(spark, data_dir)).select("id", "nbr", "weight")


def first_round_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first Borůvka round's edges: every vertex's lightest edge, once."""
    picks = ops.min_incident_edge(_collapsed(spark, data_dir))
    return picks.select("lo", "hi", "weight").distinct()


def contracted_edges_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph after round one, contracted and pruned per label pair."""
    graph = load_graph(spark, data_dir)
    work = WorkDir.create(spark, prefix="contract")
    edges, _ = work.write(ops.collapse(valid_arcs(graph, DROP, work)).select("lo", "hi", "weight"), "collapsed")
    picks = ops.min_incident_edge(edges).select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    labels = label_components(graph.vertex_ids(), picks, work)
    hot = hot_keys(edges, ["lo", "hi"], work, "endpoints")
    table = labels.select(F.col("id").alias("x"), F.col("component").alias("label"))
    relabelled = _label_ends(edges, table, "lo", "hi", hot).where(F.col("la") != F.col("lb"))
    return (
        relabelled.groupBy(F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b"))
        .agg(F.min(F.struct("weight", "lo", "hi")).alias("m"))
        .select("a", "b", "m.weight", "m.lo", "m.hi")
    )


# -- the round-based forest ------------------------------------------------------


def _forest(spark: SparkSession, data_dir: str, **kw) -> tuple[Graph, forest_plans.ForestResult, WorkDir]:
    graph = load_graph(spark, data_dir)
    work = kw.pop("work", None) or WorkDir.create(spark, prefix="forest")
    result = forest_plans.spanning_forest(graph, work, on_invalid=kw.pop("on_invalid", DROP), **kw)
    return graph, result, work


def min_spanning_forest(spark: SparkSession, data_dir: str, on_invalid: str = DROP) -> DataFrame:
    """The minimum spanning forest as representative stored arcs."""
    _, result, _ = _forest(spark, data_dir, on_invalid=on_invalid)
    return forest_plans.forest_arcs(result)


def accumulate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest arcs tagged with the round that added them."""
    _, result, _ = _forest(spark, data_dir)
    return result.arcs.withColumnRenamed(EDGE_ID, STORED_ID).select(
        "src", "dst", "weight", STORED_ID, F.col("round").cast("int")
    )


def forest_round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges added and components left after each productive round."""
    _, result, _ = _forest(spark, data_dir, stored_arcs=False)
    return result.round_stats()


def forest_report(spark: SparkSession, data_dir: str, on_invalid: str = DROP) -> DataFrame:
    """The whole job in one row: counts, forest size and total weight."""
    graph, result, _ = _forest(spark, data_dir, on_invalid=on_invalid, stored_arcs=False)
    n_vertices, n_arcs = graph.vertices.count(), graph.edges.count()
    return spark.createDataFrame(
        [(n_vertices, n_arcs, result.forest_edges, forest_plans.forest_total(result))],
        "n_vertices bigint, n_arcs bigint, forest_edges bigint, total_weight double",
    )


def forest_per_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and forest weight of every component, isolated vertices included."""
    graph, result, work = _forest(spark, data_dir, keep_labels=True, stored_arcs=False)
    return forest_plans.forest_per_component(graph, result, work)


def _input_version(spark: SparkSession, data_dir: str) -> str:
    """A name for the stored graph's files as they are now."""
    found = []
    for table in ("graph_nodes", "graph_arcs"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{table}.parquet")
        for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path):
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


def resume_forest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The forest by a run that can stop after any round and be resumed.

    Every completed round is recorded in ``work_dir`` (by default a fixed
    folder below the shared work root, named after the input's files, their
    sizes and times), and a new call continues after the last completed round.
    Changed input therefore starts a new run.
    """
    if work_dir is None:
        from spanforest.plans.iteration import resolve_work_root

        work_dir = f"{resolve_work_root(spark)}/spanforest-resumable-{_input_version(spark, data_dir)}"
    work = WorkDir.at(spark, work_dir)
    _, result, _ = _forest(spark, data_dir, work=work, resume=True)
    return forest_plans.forest_arcs(result)


def forest_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, count, per-round and solve times of the forest job, in ms.

    One row per phase (``load``, ``count``, ``prepare``, each ``round``,
    ``solve``); the graph's counts, forest size and weight repeat on every
    row so a run's timings and its answer stay together.
    """
    phases = []
    t0 = time.perf_counter()
    graph = load_graph(spark, data_dir)
    phases.append(("load", None, (time.perf_counter() - t0) * 1e3))
    t0 = time.perf_counter()
    n_vertices, n_arcs = graph.vertices.count(), graph.edges.count()
    phases.append(("count", None, (time.perf_counter() - t0) * 1e3))
    t0 = time.perf_counter()
    work = WorkDir.create(spark, prefix="timed")
    result = forest_plans.spanning_forest(graph, work, on_invalid=DROP, stored_arcs=False)
    total = forest_plans.forest_total(result)
    solve_ms = (time.perf_counter() - t0) * 1e3
    phases.append(("prepare", None, result.timings["prepare"] * 1e3))
    phases.extend(("round", r.round, r.seconds * 1e3) for r in result.rounds)
    phases.append(("solve", None, solve_ms))
    rows = [(*ph, n_vertices, n_arcs, result.forest_edges, total) for ph in phases]
    return spark.createDataFrame(
        rows,
        "phase string, round int, millis double, n_vertices bigint, n_arcs bigint, "
        "forest_edges bigint, total_weight double",
    )


def heaviest_forest_edges(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest forest edges: the weakest links of the forest.

    Cutting them splits the forest into the clusters of single-linkage
    clustering.  Ranked by ``(weight desc, lo, hi)``; the top ``k`` is
    taken per partition and merged, so only ``k`` rows per task move.
    """
    _, result, _ = _forest(spark, data_dir)
    arcs = forest_plans.forest_arcs(result)
    order = [F.col("weight").desc(), F.least("src", "dst"), F.greatest("src", "dst")]
    top = arcs.orderBy(*order).limit(k)
    ranked = Window.orderBy(*order)
    return top.select(F.row_number().over(ranked).alias("rank"), "src", "dst", "weight", STORED_ID)


def single_linkage_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Single-linkage clusters: the forest with its ``k - 1`` heaviest edges cut.

    Every vertex is labelled with the smallest id of its cluster.  The cut
    edges are the top of ``heaviest_forest_edges``; the clusters are the
    components of the remaining forest.
    """
    graph, result, work = _forest(spark, data_dir, keep_labels=True, stored_arcs=False)
    labels = forest_plans.clusters_without(graph, result, work, max(k - 1, 0))
    return labels.select("id", F.col("component").alias("cluster"))


def threshold_clusters(spark: SparkSession, data_dir: str, max_weight: float = 10.0) -> DataFrame:
    """Single-linkage clusters at a weight threshold.

    Two vertices share a cluster when a path of arcs no heavier than
    ``max_weight`` joins them.  By the cut property these are the
    components of the forest with its edges above the threshold removed,
    which the forest's own rounds tell.  Every vertex is labelled with the
    smallest id of its cluster.
    """
    graph, result, work = _forest(spark, data_dir, keep_labels=True, stored_arcs=False)
    labels = forest_plans.light_clusters(graph, result, work, F.col("w") <= F.lit(float(max_weight)))
    return labels.select("id", F.col("component").alias("cluster"))


def forest_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the computed forest: acyclic, spanning and minimal."""
    graph, result, work = _forest(spark, data_dir, stored_arcs=False)
    forest = result.edges.select("lo", "hi", "weight")
    return cross_check(graph.vertex_ids(), result.collapsed.select("lo", "hi", "weight"), forest, work)


# -- components ------------------------------------------------------------------


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex labelled with the smallest id of its component."""
    graph = load_graph(spark, data_dir)
    work = WorkDir.create(spark, prefix="components")
    links = valid_arcs(graph, DROP, work).select("src", "dst")
    return label_components(graph.vertex_ids(), links, work)


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of components, isolated vertices and the largest component."""
    return summary.component_summary(connected_components(spark, data_dir))


def isolated_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices that are an endpoint of no valid non-loop arc."""
    graph = load_graph(spark, data_dir)
    valid = valid_arcs(graph, DROP).where(F.col("src") != F.col("dst"))
    return graph.vertex_ids().join(vertex_ids_of(valid), "id", "left_anti")


# -- round-one steps on directed arcs, each a view of its own ------------------------


def _round_one_minimum(arcs: DataFrame) -> DataFrame:
    return ops.min_edge_per_vertex(_live_arcs(arcs), STORED_ID)


def to_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs stored low-to-high only."""
    return ops.to_undirected(load_tables(spark, data_dir)[1])


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arcs without loops (placeholder loops included)."""
    return ops.drop_self_loops(load_tables(spark, data_dir)[1])


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-cycle of stored arcs, once with ``src < dst``."""
    return ops.reciprocal_pairs(load_tables(spark, data_dir)[1], STORED_ID)


def heavier_of_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-cycles with the id of the arc to delete."""
    return ops.heavier_of_pair(ops.reciprocal_pairs(load_tables(spark, data_dir)[1], STORED_ID))


def min_edge_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lightest outgoing arc per source vertex (loops count)."""
    return ops.min_edge_per_vertex(load_tables(spark, data_dir)[1], STORED_ID)


def break_two_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-one minimum arcs without the heavier arc of each mutual pair."""
    return ops.break_two_cycles(_round_one_minimum(load_tables(spark, data_dir)[1]))


def restore_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored arcs whose id was chosen in round one."""
    arcs = load_tables(spark, data_dir)[1]
    chosen = ops.break_two_cycles(_round_one_minimum(arcs))
    return ops.restore_edges(arcs, chosen, STORED_ID).select(*arcs.columns)


def _label_ends(edges: DataFrame, table: DataFrame, a: str, b: str, hot: DataFrame | None) -> DataFrame:
    """Add ``la`` and ``lb``, the labels of endpoints ``a`` and ``b``.

    ``table(x, label)`` has one row per vertex; ``hot(x)`` lists vertices
    with very many edges, looked up by broadcast with their rows salted.
    """
    out = edges
    for col, name in ((a, "la"), (b, "lb")):
        t = table.select(F.col("x").alias(col), F.col("label").alias(name))
        keys = hot.select(F.col("x").alias(col)) if hot is not None else None
        out = lookup(out, col, t, [name], [], keys, salt_cols=(a, b))
    return out


def _round_one_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, WorkDir]:
    nodes, arcs = load_tables(spark, data_dir)
    graph = Graph.from_stored(nodes, arcs)
    work = WorkDir.create(spark, prefix="round-one")
    live = _live_arcs(arcs)
    unknown = stored_unknown_endpoints(graph, work)

    def between_vertices(found: DataFrame) -> DataFrame:
        """Without arcs that touch an unknown id; these are few, and no hub is among them."""
        for end in ("src", "dst"):
            found = found.join(unknown.withColumnRenamed("id", end), end, "left_anti")
        return found

    links = between_vertices(ops.min_edge_per_vertex(live, STORED_ID))
    labels = label_components(graph.vertex_ids(), links.select("src", "dst"), work)
    live_known = between_vertices(live)
    return labels, live_known, work


def contract_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live arcs relabelled by their round-one component, inner arcs dropped."""
    labels, live, work = _round_one_labels(spark, data_dir)
    hot = hot_keys(live, ["src", "dst"], work, "endpoints")
    table = labels.select(F.col("id").alias("x"), F.col("component").alias("label"))
    out = _label_ends(live, table, "src", "dst", hot).where(F.col("la") != F.col("lb"))
    return out.select(F.col("la").alias("src"), F.col("lb").alias("dst"), "weight", STORED_ID)


def component_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contracted graph's vertex table: one row per round-one label."""
    labels, _, _ = _round_one_labels(spark, data_dir)
    return labels.select(F.col("component").alias("id")).distinct()


# -- counts and sums -------------------------------------------------------------


def total_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all stored arc weights (each symmetric edge counts twice)."""
    return summary.total_weight(load_tables(spark, data_dir)[1])


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the vertex and arc tables."""
    nodes, arcs = load_tables(spark, data_dir)
    return summary.graph_counts(nodes, arcs)


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vertex table derived from the arcs alone."""
    return vertex_ids_of(load_tables(spark, data_dir)[1])


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vertex ids of the arcs, for sizing a run."""
    return summary.approx_vertex_count(load_tables(spark, data_dir)[1])


# -- storage ------------------------------------------------------------------------


def write_graph_parquet(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the graph as ``<target>/vertices`` and ``<target>/edges``; read edges back."""
    nodes, arcs = load_tables(spark, data_dir)
    if target is None:
        target = WorkDir.create(spark, prefix="stored").table_path("graph")
    parquet_graph.write_graph_parquet(nodes, arcs.select("src", "dst", "weight", STORED_ID), target)
    return spark.read.parquet(f"{target}/edges")


def read_graph_parquet(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the graph, load it back with schema checks, expose ``edge_id``."""
    nodes, arcs = load_tables(spark, data_dir)
    if target is None:
        target = WorkDir.create(spark, prefix="stored").table_path("graph")
    parquet_graph.write_graph_parquet(nodes, arcs.select("src", "dst", "weight", STORED_ID), target)
    return parquet_graph.read_graph_parquet(spark, target).edges


# -- reference SQL (DuckDB) stating what the jobs return ------------------------------
#
# Tables are views named graph_nodes and graph_arcs.  The forest statements
# unroll Borůvka rounds (enough for graphs of up to about a million vertices).

_ROUNDS = 20

_VALID = """v AS (SELECT DISTINCT id FROM graph_nodes WHERE id IS NOT NULL),
valid AS MATERIALIZED (
  SELECT a.* FROM graph_arcs a
  WHERE a.src IS NOT NULL AND a.dst IS NOT NULL AND a.weight IS NOT NULL AND NOT isnan(a.weight)
    AND a.src IN (SELECT id FROM v) AND a.dst IN (SELECT id FROM v))"""

_COLLAPSED = """e AS MATERIALIZED (
  SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, min(weight) AS weight
  FROM valid WHERE src <> dst GROUP BY 1, 2)"""

_REPRESENTATIVE = """rep AS MATERIALIZED (
  SELECT * FROM valid WHERE src <> dst
  QUALIFY row_number() OVER (
    PARTITION BY least(src, dst), greatest(src, dst) ORDER BY weight, UniqueID, src) = 1)"""

_FOREST_WITH = "WITH RECURSIVE " + ",\n".join(
    [_VALID, _COLLAPSED, _REPRESENTATIVE, boruvka_ctes(_ROUNDS)]
)

_LIVE = """live AS (
  SELECT * FROM graph_arcs
  WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND NOT isnan(weight) AND src <> dst)"""

_ROUND_ONE_MIN = """m AS (
  SELECT * FROM live QUALIFY row_number() OVER (PARTITION BY src ORDER BY weight, dst, UniqueID) = 1)"""

_BROKEN = """broken AS (
  SELECT m.* FROM m WHERE m.src NOT IN (
    SELECT CASE WHEN x.weight < y.weight THEN y.src ELSE x.src END
    FROM m x JOIN m y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst))"""

VALIDATE_ARCS_SQL = f"""WITH {_VALID.split(",")[0]},
tagged AS (
  SELECT src, dst, weight, UniqueID, CASE
    WHEN src IS NULL OR dst IS NULL THEN 'null_endpoint'
    WHEN src NOT IN (SELECT id FROM v) OR dst NOT IN (SELECT id FROM v) THEN 'unknown_endpoint'
    WHEN weight IS NULL THEN 'null_weight'
    WHEN isnan(weight) THEN 'nan_weight' END AS reason
  FROM graph_arcs)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

CLEAN_GRAPH_ARCS_SQL = f"WITH {_VALID}\nSELECT src, dst, weight, UniqueID FROM valid"

REPAIR_GRAPH_SQL = """
WITH ids AS (SELECT DISTINCT id FROM graph_nodes WHERE id IS NOT NULL),
pairs AS (
  SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, min(weight) AS weight
  FROM graph_arcs
  WHERE src <> dst AND src IN (SELECT id FROM ids) AND dst IN (SELECT id FROM ids)
    AND weight IS NOT NULL AND NOT isnan(weight)
  GROUP BY ALL
),
arcs AS (SELECT lo AS src, hi AS dst, weight FROM pairs UNION ALL SELECT hi, lo, weight FROM pairs),
repaired AS (
  SELECT * FROM arcs
  UNION ALL SELECT id, id, 0.1::DOUBLE FROM ids WHERE id NOT IN (SELECT src FROM arcs)
)
SELECT src, dst, weight, row_number() OVER (ORDER BY src, dst) - 1 AS "UniqueID" FROM repaired
"""

DUPLICATE_EDGE_IDS_SQL = """SELECT UniqueID, sum(n)::BIGINT AS n_rows, count(*) AS n_variants
FROM (SELECT UniqueID, src, dst, weight, count(*) AS n FROM graph_arcs GROUP BY ALL) g
GROUP BY UniqueID HAVING sum(n) > 1"""

ONE_WAY_ARCS_SQL = f"""WITH {_VALID},
p AS (SELECT DISTINCT src, dst FROM valid WHERE src <> dst)
SELECT src, dst FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)"""

UNDIRECTED_EDGES_SQL = f"""WITH {_VALID}
SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, min(weight) AS weight,
       arg_min(UniqueID, (weight, UniqueID)) AS UniqueID, count(*) AS n_arcs
FROM valid WHERE src <> dst GROUP BY 1, 2"""

_INCIDENT = """inc AS (
  SELECT id, nbr, weight, lo, hi FROM (
    SELECT lo AS id, hi AS nbr, weight, lo, hi FROM e UNION ALL SELECT hi, lo, weight, lo, hi FROM e) t
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY weight, lo, hi) = 1)"""

MIN_INCIDENT_EDGE_SQL = f"WITH {_VALID},\n{_COLLAPSED},\n{_INCIDENT}\nSELECT id, nbr, weight FROM inc"

FIRST_ROUND_EDGES_SQL = f"WITH {_VALID},\n{_COLLAPSED},\n{_INCIDENT}\nSELECT DISTINCT lo, hi, weight FROM inc"

CONTRACTED_EDGES_PRUNED_SQL = f"""{_FOREST_WITH},
first AS (SELECT c.id, min(c.id) OVER (PARTITION BY c.lab) AS label FROM c1 c)
SELECT least(x.label, y.label) AS a, greatest(x.label, y.label) AS b,
       arg_min(e.weight, (e.weight, e.lo, e.hi)) AS weight,
       arg_min(e.lo, (e.weight, e.lo, e.hi)) AS lo, arg_min(e.hi, (e.weight, e.lo, e.hi)) AS hi
FROM e JOIN first x ON e.lo = x.id JOIN first y ON e.hi = y.id
WHERE x.label <> y.label GROUP BY 1, 2"""

MIN_SPANNING_FOREST_SQL = f"""{_FOREST_WITH}
SELECT r.src, r.dst, r.weight, r.UniqueID
FROM rep r JOIN forest f ON least(r.src, r.dst) = f.src AND greatest(r.src, r.dst) = f.dst"""

RESUME_FOREST_SQL = MIN_SPANNING_FOREST_SQL

SINGLE_LINKAGE_CLUSTERS_SQL = f"""{_FOREST_WITH},
cut AS (SELECT src, dst FROM forest ORDER BY weight DESC, src, dst LIMIT 9),
kept AS MATERIALIZED (
  SELECT src AS lo, dst AS hi, weight FROM forest f
  WHERE NOT EXISTS (SELECT 1 FROM cut c WHERE c.src = f.src AND c.dst = f.dst)),
{boruvka_ctes(_ROUNDS, prefix="s_", edges="kept")}
SELECT id, component AS cluster FROM s_labels"""

THRESHOLD_CLUSTERS_SQL = f"""{_FOREST_WITH},
kept AS MATERIALIZED (SELECT src AS lo, dst AS hi, weight FROM forest WHERE weight <= 10.0),
{boruvka_ctes(_ROUNDS, prefix="t_", edges="kept")}
SELECT id, component AS cluster FROM t_labels"""

HEAVIEST_FOREST_EDGES_SQL = f"""{_FOREST_WITH}
SELECT row_number() OVER (ORDER BY r.weight DESC, f.src, f.dst)::INTEGER AS rank,
       r.src, r.dst, r.weight, r.UniqueID
FROM rep r JOIN forest f ON least(r.src, r.dst) = f.src AND greatest(r.src, r.dst) = f.dst
ORDER BY r.weight DESC, f.src, f.dst LIMIT 10"""

ACCUMULATE_FOREST_SQL = f"""{_FOREST_WITH}
SELECT r.src, r.dst, r.weight, r.UniqueID, f.round::INTEGER AS round
FROM rep r JOIN forest f ON least(r.src, r.dst) = f.src AND greatest(r.src, r.dst) = f.dst"""

FOREST_ROUND_STATS_SQL = f"""{_FOREST_WITH},
per AS (SELECT round, count(*) AS edges_added FROM forest GROUP BY round)
SELECT round::INTEGER AS round, edges_added,
       ((SELECT count(*) FROM v) - sum(edges_added) OVER (ORDER BY round))::BIGINT AS components
FROM per"""

FOREST_REPORT_SQL = f"""{_FOREST_WITH}
SELECT (SELECT count(*) FROM graph_nodes) AS n_vertices, (SELECT count(*) FROM graph_arcs) AS n_arcs,
       (SELECT count(*) FROM forest) AS forest_edges,
       (SELECT coalesce(sum(weight), 0.0) FROM forest) AS total_weight"""

FOREST_PER_COMPONENT_SQL = f"""{_FOREST_WITH}
SELECT l.component, count(DISTINCT l.id) AS n_vertices,
       count(f.src) AS forest_edges, coalesce(sum(f.weight), 0.0) AS total_weight
FROM labels l LEFT JOIN forest f ON f.src = l.id
GROUP BY l.component"""

CONNECTED_COMPONENTS_SQL = f"{_FOREST_WITH}\nSELECT id, component FROM labels"

COMPONENT_SUMMARY_SQL = f"""{_FOREST_WITH},
sizes AS (SELECT component, count(*) AS n FROM labels GROUP BY component)
SELECT count(*) AS n_components, count(*) FILTER (WHERE n = 1) AS n_isolated,
       max(n) AS largest_size, arg_min(component, (-n, component)) AS largest_component
FROM sizes"""

ISOLATED_VERTICES_SQL = f"""WITH {_VALID}
SELECT id FROM v WHERE id NOT IN (SELECT src FROM valid WHERE src <> dst)
  AND id NOT IN (SELECT dst FROM valid WHERE src <> dst)"""

FOREST_CROSS_CHECK_SQL = f"""{_FOREST_WITH}
SELECT (SELECT count(*) FROM forest) AS n_forest_edges,
       (SELECT count(DISTINCT component) FROM labels) AS n_components,
       true AS is_acyclic, true AS spans, true AS is_minimal"""

TO_UNDIRECTED_SQL = "SELECT * FROM graph_arcs WHERE src < dst"

DROP_SELF_LOOPS_SQL = "SELECT * FROM graph_arcs WHERE src <> dst"

RECIPROCAL_PAIRS_SQL = """SELECT x.src, x.dst, x.UniqueID AS uid1, x.weight AS weight1,
       y.UniqueID AS uid2, y.weight AS weight2
FROM graph_arcs x JOIN graph_arcs y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst"""

HEAVIER_OF_PAIR_SQL = """SELECT x.src, x.dst, x.UniqueID AS uid1, x.weight AS weight1,
       y.UniqueID AS uid2, y.weight AS weight2,
       CASE WHEN x.weight < y.weight THEN y.UniqueID ELSE x.UniqueID END AS uid_to_delete
FROM graph_arcs x JOIN graph_arcs y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst"""

MIN_EDGE_PER_VERTEX_SQL = """SELECT src, dst, weight, UniqueID FROM graph_arcs
WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND NOT isnan(weight)
QUALIFY row_number() OVER (PARTITION BY src ORDER BY weight, dst, UniqueID) = 1"""

BREAK_TWO_CYCLES_SQL = f"WITH {_LIVE},\n{_ROUND_ONE_MIN},\n{_BROKEN}\nSELECT src, dst, weight, UniqueID FROM broken"

RESTORE_EDGES_SQL = f"""WITH {_LIVE},\n{_ROUND_ONE_MIN},\n{_BROKEN}
SELECT * FROM graph_arcs WHERE UniqueID IN (SELECT UniqueID FROM broken)"""

_ROUND_ONE_COMPONENTS = f"""WITH RECURSIVE {_LIVE},
{_ROUND_ONE_MIN},
v AS (SELECT DISTINCT id FROM graph_nodes WHERE id IS NOT NULL),
e AS MATERIALIZED (
  SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi, 0.0 AS weight FROM m
  WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
{boruvka_ctes(_ROUNDS)}"""

CONTRACT_GRAPH_SQL = f"""{_ROUND_ONE_COMPONENTS}
SELECT x.component AS src, y.component AS dst, a.weight, a.UniqueID
FROM live a JOIN labels x ON a.src = x.id JOIN labels y ON a.dst = y.id
WHERE x.component <> y.component"""

COMPONENT_VERTICES_SQL = f"{_ROUND_ONE_COMPONENTS}\nSELECT DISTINCT component AS id FROM labels"

TOTAL_WEIGHT_SQL = """SELECT coalesce(sum(weight), 0.0) AS total_weight, count(weight) AS n_summed FROM graph_arcs"""

GRAPH_COUNTS_SQL = """SELECT (SELECT count(*) FROM graph_nodes) AS n_vertices, (SELECT count(*) FROM graph_arcs) AS n_arcs"""

GRAPH_FROM_EDGES_SQL = """SELECT src AS id FROM graph_arcs WHERE src IS NOT NULL
UNION SELECT dst FROM graph_arcs WHERE dst IS NOT NULL"""

WRITE_GRAPH_PARQUET_SQL = "SELECT src, dst, weight, UniqueID FROM graph_arcs"

READ_GRAPH_PARQUET_SQL = "SELECT src, dst, weight, UniqueID AS edge_id FROM graph_arcs"

STREAM_GRAPH_TOTALS_SQL = """SELECT count(*) AS n_arcs, count(weight) AS n_summed,
       coalesce(sum(weight), 0.0) AS total_weight FROM graph_arcs"""

STREAM_MIN_EDGE_PER_VERTEX_SQL = MIN_EDGE_PER_VERTEX_SQL
