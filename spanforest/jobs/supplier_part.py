"""Jobs over the part–supplier graph derived from order line items.

"What is the cheapest set of part–supplier links that keeps every connected
part and supplier together?"  Each job reads ``part``, ``supplier`` and
``lineitem`` from a data folder, derives the graph with Spark and runs the
same forest and component plans as the stored-graph jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanforest.jobs.rounds_sql import boruvka_ctes
from spanforest.plans.boruvka import boruvka
from spanforest.plans.components import connected_components
from spanforest.plans.iteration import WorkDir
from spanforest.sources.supplier_part import supplier_part_graph


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    root = data_dir.rstrip("/")
    return tuple(spark.read.parquet(f"{root}/{t}.parquet") for t in ("part", "supplier", "lineitem"))


def _forest(spark: SparkSession, data_dir: str, weight: str, prefix: str):
    part, supplier, lineitem = load(spark, data_dir)
    vertices, edges = supplier_part_graph(part, supplier, lineitem, weight)
    work = WorkDir.create(spark, prefix=prefix)
    run = boruvka(edges.select("lo", "hi", F.col("weight").alias("w")), work)
    return vertices, run


def supplier_part_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest links (by extended price) keeping connected parts and suppliers together."""
    _, run = _forest(spark, data_dir, "l_extendedprice", "price")
    return run.forest.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), F.col("w").alias("weight"))


def supplier_part_ties_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same forest weighted by quantity: very many ties, decided by (lo, hi)."""
    _, run = _forest(spark, data_dir, "l_quantity", "ties")
    return run.forest.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), F.col("w").alias("weight"))


def supplier_part_round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges added and components left after each round on the price graph."""
    vertices, run = _forest(spark, data_dir, "l_extendedprice", "price-rounds")
    left = vertices.count()
    rows = []
    for r in run.rounds:
        left -= r.edges_added
        rows.append((r.round, r.edges_added, left))
    return spark.createDataFrame(rows, "round int, edges_added bigint, components bigint")


def supplier_part_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, undirected edges, symmetric arcs and their total weight."""
    part, supplier, lineitem = load(spark, data_dir)
    vertices, edges = supplier_part_graph(part, supplier, lineitem, "l_extendedprice")
    n_vertices = vertices.count()
    totals = edges.agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w")).first()
    n_edges = int(totals["n"])
    arc_weight = 2 * float(totals["w"]) if totals["w"] is not None else 0.0
    return spark.createDataFrame(
        [(n_vertices, n_edges, 2 * n_edges, arc_weight)],
        "n_vertices bigint, n_edges bigint, n_arcs bigint, total_arc_weight double",
    )


def supplier_part_sparse_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the small-quantity links whose keys agree modulo five."""
    part, supplier, lineitem = load(spark, data_dir)
    keep = (F.col("l_partkey") % 5 == F.col("l_suppkey") % 5) & (F.col("l_quantity") <= 10)
    vertices, edges = supplier_part_graph(part, supplier, lineitem, None, keep)
    work = WorkDir.create(spark, prefix="sparse")
    links = edges.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    return connected_components(vertices, links, work)


# -- reference SQL (DuckDB) stating what the jobs return ------------------------------
#
# Tables are views named part, supplier and lineitem.

_ROUNDS = 20


def _graph_with(weight: str | None, keep: str | None = None) -> str:
    items = "lineitem" if keep is None else f"(SELECT * FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND {keep})"
    w = f"min({weight})" if weight else "0.0"
    wfilter = f" AND {weight} IS NOT NULL" if weight else ""
    return f"""WITH RECURSIVE items AS (SELECT * FROM {items}),
v AS (
  SELECT 2 * p_partkey AS id FROM part UNION SELECT 2 * s_suppkey + 1 FROM supplier
  UNION SELECT 2 * l_partkey FROM items WHERE l_partkey IS NOT NULL
  UNION SELECT 2 * l_suppkey + 1 FROM items WHERE l_suppkey IS NOT NULL),
e AS MATERIALIZED (
  SELECT least(2 * l_partkey, 2 * l_suppkey + 1) AS lo, greatest(2 * l_partkey, 2 * l_suppkey + 1) AS hi,
         {w} AS weight
  FROM items WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL{wfilter} GROUP BY 1, 2),
{boruvka_ctes(_ROUNDS)}"""


SUPPLIER_PART_FOREST_SQL = _graph_with("l_extendedprice") + "\nSELECT src, dst, weight FROM forest"

SUPPLIER_PART_TIES_FOREST_SQL = _graph_with("l_quantity") + "\nSELECT src, dst, weight FROM forest"

SUPPLIER_PART_ROUND_STATS_SQL = _graph_with("l_extendedprice") + """,
per AS (SELECT round, count(*) AS edges_added FROM forest GROUP BY round)
SELECT round::INTEGER AS round, edges_added,
       ((SELECT count(*) FROM v) - sum(edges_added) OVER (ORDER BY round))::BIGINT AS components
FROM per"""

SUPPLIER_PART_GRAPH_COUNTS_SQL = _graph_with("l_extendedprice") + """
SELECT (SELECT count(*) FROM v) AS n_vertices, (SELECT count(*) FROM e) AS n_edges,
       2 * (SELECT count(*) FROM e) AS n_arcs, 2 * (SELECT coalesce(sum(weight), 0.0) FROM e) AS total_arc_weight"""

SUPPLIER_PART_SPARSE_COMPONENTS_SQL = (
    _graph_with(None, "l_partkey % 5 = l_suppkey % 5 AND l_quantity <= 10")
    + "\nSELECT id, component FROM labels"
)
