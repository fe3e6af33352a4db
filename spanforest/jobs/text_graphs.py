"""Jobs over landed adjacency-list text, one graph per file.

``adjacency_lines.parquet`` holds ``file_name, line_no, line, landed_at``.
Lines are parsed by a distributed job (see ``spanforest.sources.adjacency``)
and every file is solved as its own graph, all files at once: the file name
is a key column of every join and aggregation, so forests of different
files never mix even where ids repeat across files.

Jobs run in drop mode (malformed lines are skipped); the parser raises on
them when asked to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanforest.jobs.rounds_sql import boruvka_ctes
from spanforest.operators.skew import spread_join
from spanforest.plans.boruvka import boruvka
from spanforest.plans.components import connected_components
from spanforest.plans.iteration import WorkDir
from spanforest.plans.verify import cross_check_by
from spanforest.sources import adjacency as adj
from spanforest.sources.edge_ids import dense_ids
from spanforest.sources.parquet_graph import write_graph_parquet

LINES = "adjacency_lines.parquet"
BY = ["file_name"]


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{LINES}")


def parsed_lines(spark: SparkSession, data_dir: str, work: WorkDir | None = None, on_invalid: str = "drop") -> DataFrame:
    """Parsed lines; written once when a job reads them more than once."""
    parsed = adj.parse_lines(load_lines(spark, data_dir))
    if work is not None:
        parsed, _ = work.write(parsed, "parsed")
    adj.check_malformed(parsed, on_invalid)
    return parsed


def read_adjacency_edges(spark: SparkSession, data_dir: str, on_invalid: str = "drop") -> DataFrame:
    """One row per neighbour item: ``file_name, src, dst, weight``."""
    return adj.adjacency_arcs(parsed_lines(spark, data_dir, on_invalid=on_invalid))


def read_adjacency_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct line heads of each file."""
    return adj.adjacency_vertices(parsed_lines(spark, data_dir))


def isolated_vertex_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder loops ``(head, head, 0.1)`` of neighbourless lines."""
    return adj.neighbourless_loops(parsed_lines(spark, data_dir))


def malformed_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of unparseable lines, exactly as landed."""
    return adj.malformed_lines(parsed_lines(spark, data_dir)).select("file_name", "line_no", "line")


def _numbered(parsed: DataFrame, work: WorkDir, id_col: str) -> DataFrame:
    arcs = adj.all_arcs(parsed)
    return dense_ids(arcs, BY, ["src", "dst", "weight", "line_no", "pos"], id_col, work)


def assign_edge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-file arc ids in ``(src, dst, weight)`` order."""
    work = WorkDir.create(spark, prefix="edge-ids")
    numbered = _numbered(parsed_lines(spark, data_dir, work), work, "edge_id")
    return numbered.select("file_name", "src", "dst", "weight", "edge_id")


def text_to_parquet(
    spark: SparkSession, data_dir: str, target: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Store every text graph: vertices and edges datasets, one folder per file.

    Malformed lines go to ``<target>/malformed`` with file and line number.
    Returns the edges dataset as written.
    """
    work = WorkDir.create(spark, prefix="text-parquet")
    if target is None:
        target = work.table_path("graphs")
    parsed = parsed_lines(spark, data_dir, work)
    numbered = _numbered(parsed, work, "UniqueID")
    vertices = adj.adjacency_vertices(parsed)
    edges = numbered.select("file_name", "src", "dst", "weight", "UniqueID")
    write_graph_parquet(vertices, edges, target, mode=mode, partition_by=BY)
    adj.malformed_lines(parsed).select("file_name", "line_no", "line").write.mode(mode).parquet(
        f"{target}/malformed"
    )
    # With a given schema, folder names that look like numbers stay strings.
    stored = spark.read.schema(edges.schema).parquet(f"{target}/edges")
    return stored.select("file_name", "src", "dst", "weight", "UniqueID")


def text_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex, arc and malformed-line counts per file."""
    parsed = parsed_lines(spark, data_dir)
    return parsed.groupBy("file_name").agg(
        F.count_distinct(F.when(F.col("status") == adj.OK, F.col("head"))).alias("n_vertices"),
        F.sum(
            F.when(F.col("status") == adj.OK, F.greatest(F.size("items"), F.lit(1))).otherwise(0)
        ).cast("bigint").alias("n_arcs"),
        F.sum(F.when(F.col("status") == adj.MALFORMED, 1).otherwise(0)).cast("bigint").alias("n_malformed"),
        F.max(F.when(F.col("status") == adj.OK, 1).otherwise(0)).alias("_has_ok"),
    ).where(F.col("_has_ok") == 1).drop("_has_ok")


def _graph_keys(parsed: DataFrame, work: WorkDir) -> DataFrame:
    """``file_name, graph``: a dense long key per file for the rounds to shuffle."""
    files = parsed.select("file_name").distinct()
    keyed = dense_ids(files, [], ["file_name"], "graph", work, name="files")
    return work.write(keyed.select("file_name", "graph"), "graph_keys")[0]


def _forest(spark: SparkSession, data_dir: str, prefix: str):
    """Forests of all files at once, keyed by a long graph id per file."""
    work = WorkDir.create(spark, prefix=prefix)
    parsed = parsed_lines(spark, data_dir, work)
    vertices, run = _forests_of(parsed, work)
    return parsed, vertices, run, work


def _forests_of(parsed: DataFrame, work: WorkDir):
    """Vertices and the forest run of parsed lines, one graph per ``file_name``."""
    vertices, edges = adj.usable_text_edges(parsed)
    keys = _graph_keys(parsed, work)
    keyed = spread_join(edges, keys, "file_name", ["lo", "hi"]).select("graph", "lo", "hi", "w")
    run = boruvka(keyed, work, by=["graph"])
    run.forest = spread_join(run.forest, keys, "graph", ["lo", "hi"]).drop("graph")
    return vertices, run


def text_graph_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest edges of every text graph: ``file_name, src = lo, dst = hi, weight``."""
    _, _, run, _ = _forest(spark, data_dir, "text-forest")
    return run.forest.select("file_name", F.col("lo").alias("src"), F.col("hi").alias("dst"), F.col("w").alias("weight"))


def text_forest_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: vertex and arc counts, forest edge count and total weight."""
    parsed, _, run, _ = _forest(spark, data_dir, "text-weights")
    ok = parsed.where(F.col("status") == adj.OK)
    counts = ok.groupBy("file_name").agg(
        F.count_distinct("head").alias("n_vertices"),
        F.sum(F.greatest(F.size("items"), F.lit(1))).cast("bigint").alias("n_arcs"),
    )
    forest = run.forest.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("forest_edges"), F.sum("w").alias("total_weight")
    )
    return counts.join(forest, "file_name", "left").select(
        "file_name",
        "n_vertices",
        "n_arcs",
        F.coalesce("forest_edges", F.lit(0)).cast("bigint").alias("forest_edges"),
        F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"),
    )


def text_graph_round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and productive round: edges added and components left."""
    _, vertices, run, _ = _forest(spark, data_dir, "text-rounds")
    sizes = vertices.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    per_round = run.forest.groupBy("file_name", "round").agg(F.count(F.lit(1)).alias("edges_added"))
    upto = Window.partitionBy("file_name").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return per_round.join(sizes, "file_name").select(
        "file_name",
        F.col("round").cast("int"),
        "edges_added",
        (F.col("n") - F.sum("edges_added").over(upto)).alias("components"),
    )


VERSIONS = "adjacency_versions.parquet"


def forest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest edges that came or went between successive versions of each text graph.

    Every landed version is solved as a graph of its own, all at once.  An edge that
    only got a new weight has not changed.
    """
    work = WorkDir.create(spark, prefix="changes")
    landed = spark.read.parquet(f"{data_dir.rstrip('/')}/{VERSIONS}")
    versions = landed.select("file_name", "landed_at").distinct()
    versions, _ = work.write(dense_ids(versions, [], ["file_name", "landed_at"], "version", work, name="versions"), "version_keys")
    named = versions.select("file_name", "landed_at", F.col("version").cast("string").alias("name"))
    lines = landed.select(F.struct("file_name", "landed_at").alias("of"), "line_no", "line")
    lines = spread_join(lines, named.select(F.struct("file_name", "landed_at").alias("of"), "name"), "of", ["line_no"])
    parsed, _ = work.write(adj.parse_lines(lines.select(F.col("name").alias("file_name"), "line_no", "line")), "parsed")
    _, run = _forests_of(parsed, work)
    forest, _ = work.write(run.forest.select(F.col("file_name").cast("long").alias("version"), "lo", "hi", "w"), "forests")

    # Versions are numbered by file and time: the next number is the next landing, if the file is the same.
    before = versions.select(F.col("file_name").alias("before"), (F.col("version") + 1).alias("version"))
    later = versions.join(before, "version").where("file_name = before").select("version", "file_name", "landed_at")
    sides = forest.select("version", "lo", "hi", "w", F.lit("added").alias("change")).unionByName(
        forest.select((F.col("version") + 1).alias("version"), "lo", "hi", "w", F.lit("removed").alias("change"))
    )
    changed = (
        sides.groupBy("version", "lo", "hi")
        .agg(F.count(F.lit(1)).alias("n"), F.first("w").alias("weight"), F.first("change").alias("change"))
        .where("n = 1")
    )
    return spread_join(changed, later, "version", ["lo", "hi"]).select(
        "file_name", "landed_at", "change", F.col("lo").alias("src"), F.col("hi").alias("dst"), "weight"
    )


def text_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of every text graph, labelled by their smallest id."""
    work = WorkDir.create(spark, prefix="text-components")
    parsed = parsed_lines(spark, data_dir, work)
    vertices, edges = adj.usable_text_edges(parsed)
    keys = _graph_keys(parsed, work)
    links = edges.join(keys, "file_name").select("graph", F.col("lo").alias("src"), F.col("hi").alias("dst"))
    ids = vertices.join(keys, "file_name").select("graph", "id")
    labels = connected_components(ids, links, work, by=["graph"])
    return labels.join(keys, "graph").select("file_name", "id", "component")


def text_forest_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the forest's edge and component counts and its three checks.

    ``is_acyclic`` (edges = vertices - components), ``spans`` (the forest's
    components equal the graph's) and ``is_minimal`` (no other edge is
    lighter than the heaviest forest edge on the path between its ends) are
    computed for all files at once, keyed by the long graph id per file.
    """
    work = WorkDir.create(spark, prefix="text-check")
    parsed = parsed_lines(spark, data_dir, work)
    vertices, edges = adj.usable_text_edges(parsed)
    keys = _graph_keys(parsed, work)
    keyed = spread_join(edges, keys, "file_name", ["lo", "hi"]).select("graph", "lo", "hi", "w")
    run = boruvka(keyed, work, by=["graph"], keep_edges=True)
    forest = run.forest.select("graph", "lo", "hi", F.col("w").alias("weight"))
    ids = spread_join(vertices, keys, "file_name", ["id"]).select("graph", "id")
    checks = cross_check_by(ids, run.edges.withColumnRenamed("w", "weight"), forest, work, ["graph"])
    return checks.join(keys, "graph").select(
        "file_name", "n_forest_edges", "n_components", "is_acyclic", "spans", "is_minimal"
    )


# -- reference SQL (DuckDB) stating what the jobs return ------------------------------
#
# The table is a view named adjacency_lines.

_ROUNDS = 16

_PARSED = r"""lines AS (
  SELECT * FROM adjacency_lines QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY line) = 1),
p AS (
  SELECT *, regexp_matches(line, '^\s*$') AS blank,
    length(line) - length(replace(line, ':', '')) AS n_colons,
    regexp_replace(split_part(line, ':', 1), '^\s+|\s+$', '', 'g') AS head_text,
    CASE WHEN strpos(line, ':') > 0 THEN substr(line, strpos(line, ':') + 1) ELSE '' END AS rest
  FROM lines),
q AS (
  SELECT *, list_transform(
      list_filter(string_split(rest, ','), lambda x: NOT regexp_matches(x, '^\s*$')),
      lambda x: regexp_split_to_array(regexp_replace(regexp_replace(x, '[()]', '', 'g'), '^\s+|\s+$', '', 'g'), '\s+')) AS toks
  FROM p),
parsed AS MATERIALIZED (
  SELECT *, CASE WHEN blank THEN 'blank'
    WHEN n_colons <= 1 AND regexp_matches(head_text, '^[+-]?[0-9]+$') AND try_cast(head_text AS BIGINT) IS NOT NULL
      AND coalesce(list_bool_and(list_transform(toks, lambda t: len(t) = 2
            AND regexp_matches(t[1], '^[+-]?[0-9]+$') AND try_cast(t[1] AS BIGINT) IS NOT NULL
            AND regexp_matches(t[2], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?Infinity$|^NaN$'))), true)
    THEN 'ok' ELSE 'malformed' END AS status
  FROM q),
items AS MATERIALIZED (
  SELECT file_name, line_no, CAST(head_text AS BIGINT) AS src, CAST(t.t[1] AS BIGINT) AS dst,
         CAST(t.t[2] AS DOUBLE) AS weight, t.pos AS pos
  FROM (SELECT file_name, line_no, head_text, unnest(toks) AS t, generate_subscripts(toks, 1) AS pos
        FROM parsed WHERE status = 'ok') AS t(file_name, line_no, head_text, t, pos)),
loops AS MATERIALIZED (
  SELECT file_name, line_no, CAST(head_text AS BIGINT) AS src, CAST(head_text AS BIGINT) AS dst,
         0.1::DOUBLE AS weight, 0 AS pos
  FROM parsed WHERE status = 'ok' AND len(toks) = 0),
heads AS (SELECT DISTINCT file_name, CAST(head_text AS BIGINT) AS id FROM parsed WHERE status = 'ok')"""

_TEXT_FOREST_WITH = "WITH RECURSIVE " + ",\n".join(
    [
        _PARSED,
        "v AS (SELECT file_name, id FROM heads)",
        """e AS MATERIALIZED (
  SELECT i.file_name, least(i.src, i.dst) AS lo, greatest(i.src, i.dst) AS hi, min(i.weight) AS weight
  FROM items i JOIN heads h ON h.file_name = i.file_name AND h.id = i.dst
  WHERE NOT isnan(i.weight) AND i.src <> i.dst GROUP BY 1, 2, 3)""",
        boruvka_ctes(_ROUNDS, key="file_name"),
    ]
)

READ_ADJACENCY_EDGES_SQL = f"WITH {_PARSED}\nSELECT file_name, src, dst, weight FROM items"

READ_ADJACENCY_VERTICES_SQL = f"WITH {_PARSED}\nSELECT file_name, id FROM heads"

ISOLATED_VERTEX_LOOPS_SQL = f"WITH {_PARSED}\nSELECT file_name, src, dst, weight FROM loops"

MALFORMED_ADJACENCY_LINES_SQL = f"WITH {_PARSED}\nSELECT file_name, line_no, line FROM parsed WHERE status = 'malformed'"

ASSIGN_EDGE_IDS_SQL = f"""WITH {_PARSED},
arcs AS (SELECT * FROM items UNION ALL SELECT * FROM loops)
SELECT file_name, src, dst, weight,
       row_number() OVER (PARTITION BY file_name ORDER BY src, dst, weight) - 1 AS edge_id
FROM arcs"""

TEXT_TO_PARQUET_SQL = f"""WITH {_PARSED},
arcs AS (SELECT * FROM items UNION ALL SELECT * FROM loops)
SELECT file_name, src, dst, weight,
       row_number() OVER (PARTITION BY file_name ORDER BY src, dst, weight) - 1 AS UniqueID
FROM arcs"""

TEXT_GRAPH_COUNTS_SQL = f"""WITH {_PARSED}
SELECT file_name,
       count(DISTINCT CASE WHEN status = 'ok' THEN head_text::BIGINT END) AS n_vertices,
       coalesce(sum(CASE WHEN status = 'ok' THEN greatest(len(toks), 1) END), 0)::BIGINT AS n_arcs,
       count(*) FILTER (WHERE status = 'malformed') AS n_malformed
FROM parsed GROUP BY file_name HAVING count(*) FILTER (WHERE status = 'ok') > 0"""

TEXT_GRAPH_FOREST_SQL = f"{_TEXT_FOREST_WITH}\nSELECT file_name, src, dst, weight FROM forest"

TEXT_FOREST_WEIGHTS_SQL = f"""{_TEXT_FOREST_WITH},
counts AS (
  SELECT file_name, count(DISTINCT head_text::BIGINT) AS n_vertices,
         sum(greatest(len(toks), 1))::BIGINT AS n_arcs
  FROM parsed WHERE status = 'ok' GROUP BY file_name),
fw AS (SELECT file_name, count(*) AS forest_edges, sum(weight) AS total_weight FROM forest GROUP BY file_name)
SELECT c.file_name, c.n_vertices, c.n_arcs, coalesce(fw.forest_edges, 0) AS forest_edges,
       coalesce(fw.total_weight, 0.0) AS total_weight
FROM counts c LEFT JOIN fw ON fw.file_name = c.file_name"""

TEXT_GRAPH_ROUND_STATS_SQL = f"""{_TEXT_FOREST_WITH},
per AS (SELECT file_name, round, count(*) AS edges_added FROM forest GROUP BY 1, 2),
sizes AS (SELECT file_name, count(*) AS n FROM heads GROUP BY 1)
SELECT per.file_name, per.round::INTEGER AS round, per.edges_added,
       (sizes.n - sum(per.edges_added) OVER (PARTITION BY per.file_name ORDER BY per.round))::BIGINT AS components
FROM per JOIN sizes ON sizes.file_name = per.file_name"""

TEXT_GRAPH_COMPONENTS_SQL = f"{_TEXT_FOREST_WITH}\nSELECT file_name, id, component FROM labels"

TEXT_FOREST_CROSS_CHECK_SQL = f"""{_TEXT_FOREST_WITH},
fc AS (SELECT file_name, count(*) AS n FROM forest GROUP BY file_name)
SELECT l.file_name, coalesce(max(fc.n), 0)::BIGINT AS n_forest_edges,
       count(DISTINCT l.component)::BIGINT AS n_components,
       true AS is_acyclic, true AS spans, true AS is_minimal
FROM labels l LEFT JOIN fc ON fc.file_name = l.file_name
GROUP BY l.file_name"""

STREAM_TEXT_TO_ARCS_SQL = f"""WITH {_PARSED}
SELECT file_name, line_no, src, dst, weight FROM items
UNION ALL SELECT file_name, line_no, src, dst, weight FROM loops"""

STREAM_MALFORMED_LINES_SQL = f"""WITH {_PARSED}
SELECT file_name, line_no, line, landed_at FROM parsed WHERE status = 'malformed'"""
