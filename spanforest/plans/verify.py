"""Independent checks of a spanning forest.

* **Acyclic:** a forest has exactly ``vertices - components`` edges.
* **Spanning:** its components equal the graph's components.  If all its edges are
  the graph's, no edge of the graph may lead from one of them to another, which the
  walk below shows.  Otherwise the graph's components are found for comparison.
* **Minimal:** by the cycle property, no non-forest edge may be lighter
  than the heaviest forest edge on the forest path between its ends.

Path maxima come from the Borůvka tree of the forest (V. King, "A simpler
minimum spanning tree verification algorithm", 1997): run Borůvka rounds on
the forest alone; the tree whose nodes are the labels of each round, with
the edge from a label to its next label weighted by the edge that label
chose, has the same path maxima between leaves as the forest.  Its depth
is the number of rounds, so every query edge walks up at most that many
levels, each level one join of the query table with that round's labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforest.plans.boruvka import boruvka
from spanforest.plans.components import connected_components, smallest_member_labels
from spanforest.plans.iteration import WorkDir


def _outside(edges: DataFrame, forest: DataFrame, work: WorkDir, by: list[str]) -> tuple[DataFrame, int, int]:
    """Edges outside the forest, ready to walk, how many forest edges the graph lacks, and how many rows there are."""
    chosen = forest.select(*by, "lo", "hi", F.lit(True).alias("chosen")).distinct()
    pairs = edges.select(*by, "lo", "hi", "weight", F.lit(True).alias("known")).join(chosen, [*by, "lo", "hi"], "full_outer")
    pairs, m = work.write(
        pairs.where("known is null or chosen is null"),
        "outside",
        F.count("chosen").alias("foreign"),
        F.count("known").alias("outside"),
    )
    nothing = F.lit(None).cast("double").alias("m")
    queries = pairs.where("known").select(*by, "weight", F.col("lo").alias("u"), F.col("hi").alias("v"), nothing)
    return queries, m["foreign"], m["outside"]


def _mismatches(ids: DataFrame, edges: DataFrame, forest_labels: DataFrame, work: WorkDir, by: list[str]) -> DataFrame:
    """Vertices whose component in the graph is not the one in the forest."""
    links = edges.select(*by, F.col("lo").alias("src"), F.col("hi").alias("dst"))
    graph_labels = connected_components(ids, links, work, by=by).withColumnRenamed("component", "g")
    return forest_labels.join(graph_labels, [*by, "id"]).where(F.col("component") != F.col("g"))


def cross_check(
    vertex_ids: DataFrame, edges: DataFrame, forest: DataFrame, work: WorkDir
) -> DataFrame:
    """One row: ``n_forest_edges, n_components, is_acyclic, spans, is_minimal``.

    ``edges`` and ``forest`` hold collapsed undirected edges
    ``lo, hi, weight``; ``vertex_ids`` holds ``id``.
    """
    spark = vertex_ids.sparkSession
    ids = vertex_ids.select("id").distinct()
    n_vertices = ids.count()
    fwork = work.child("check-forest")
    run = boruvka(forest.select("lo", "hi", F.col("weight").alias("w")), fwork, keep_labels=True)
    n_forest = int(forest.count())
    forest_labels = smallest_member_labels(ids, run.labels, fwork, [])
    n_components = forest_labels.select("component").distinct().count()
    is_acyclic = n_forest == n_vertices - n_components

    queries, n_foreign, n_apart = _outside(edges, forest, fwork, [])
    violations = 0
    for stat in run.rounds:
        r = stat.round
        step = (
            fwork.read(f"pick_r{r}")
            .select("x", F.col("w").alias("c"))
            .join(fwork.read(f"label_r{r}").select("x", "p"), "x")
        )
        step, _ = fwork.write(step, f"tree_r{r}")
        for side in ("u", "v"):
            t = step.select(F.col("x").alias(side), F.col("c").alias(f"c_{side}"), F.col("p").alias(f"p_{side}"))
            queries = queries.join(t, side, "left")
        queries = queries.select(
            "weight",
            F.coalesce("p_u", "u").alias("u"),
            F.coalesce("p_v", "v").alias("v"),
            F.greatest("m", "c_u", "c_v").alias("m"),
        )
        queries, m = fwork.write(
            queries,
            f"queries_r{r}",
            F.sum(F.when((F.col("u") == F.col("v")) & (F.col("weight") < F.col("m")), 1).otherwise(0)).alias("bad"),
            F.sum(F.when(F.col("u") != F.col("v"), 1).otherwise(0)).alias("apart"),
        )
        violations += int(m["bad"] or 0)
        n_apart = int(m["apart"] or 0)
        queries = queries.where(F.col("u") != F.col("v"))
    is_minimal = violations == 0
    spans = n_apart == 0
    if n_foreign:
        spans = not _mismatches(ids, edges, forest_labels, work, []).limit(1).count()
    return spark.createDataFrame(
        [(n_forest, n_components, is_acyclic, spans, is_minimal)],
        "n_forest_edges bigint, n_components bigint, is_acyclic boolean, spans boolean, is_minimal boolean",
    )


def cross_check_by(
    vertex_ids: DataFrame, edges: DataFrame, forest: DataFrame, work: WorkDir, by: list[str]
) -> DataFrame:
    """The checks of ``cross_check`` for many graphs at once, one row per key.

    ``vertex_ids`` holds ``by, id``; ``edges`` and ``forest`` hold collapsed
    edges ``by, lo, hi, weight``.  Returns ``by, n_forest_edges,
    n_components, is_acyclic, spans, is_minimal`` for every key with a
    vertex.  Every count is a grouped aggregation, so no key's vertices or
    edges pass through the driver.
    """
    by = list(by)
    ids = vertex_ids.select(*by, "id").distinct()
    fwork = work.child("check-forests")
    run = boruvka(forest.select(*by, "lo", "hi", F.col("weight").alias("w")), fwork, by=by, keep_labels=True)
    forest_labels = smallest_member_labels(ids, run.labels, fwork, by)
    sizes = forest_labels.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_vertices"), F.count_distinct("component").alias("n_components")
    )
    n_forest = forest.groupBy(*by).agg(F.count(F.lit(1)).alias("n_forest_edges"))
    queries, n_foreign, _ = _outside(edges, forest, fwork, by)
    bad = []
    for stat in run.rounds:
        r = stat.round
        step = (
            fwork.read(f"pick_r{r}")
            .select(*by, "x", F.col("w").alias("c"))
            .join(fwork.read(f"label_r{r}").select(*by, "x", "p"), [*by, "x"])
        )
        step, _ = fwork.write(step, f"tree_r{r}")
        for side in ("u", "v"):
            t = step.select(*by, F.col("x").alias(side), F.col("c").alias(f"c_{side}"), F.col("p").alias(f"p_{side}"))
            queries = queries.join(t, [*by, side], "left")
        queries = queries.select(
            *by,
            "weight",
            F.coalesce("p_u", "u").alias("u"),
            F.coalesce("p_v", "v").alias("v"),
            F.greatest("m", "c_u", "c_v").alias("m"),
        )
        queries, _ = fwork.write(queries, f"queries_r{r}")
        bad.append(queries.where((F.col("u") == F.col("v")) & (F.col("weight") < F.col("m"))).select(*by))
        queries = queries.where(F.col("u") != F.col("v"))
    apart = _mismatches(ids, edges, forest_labels, work, by) if n_foreign else queries
    mismatched = apart.groupBy(*by).agg(F.count(F.lit(1)).alias("n_mismatched"))
    spark = vertex_ids.sparkSession
    violations = bad[0] if bad else spark.createDataFrame([], ids.select(*by).schema)
    for part in bad[1:]:
        violations = violations.unionByName(part)
    n_bad = violations.groupBy(*by).agg(F.count(F.lit(1)).alias("n_bad"))
    edges_found = F.coalesce("n_forest_edges", F.lit(0)).cast("bigint")
    return (
        sizes.join(n_forest, by, "left")
        .join(mismatched, by, "left")
        .join(n_bad, by, "left")
        .select(
            *by,
            edges_found.alias("n_forest_edges"),
            F.col("n_components").cast("bigint").alias("n_components"),
            (edges_found == F.col("n_vertices") - F.col("n_components")).alias("is_acyclic"),
            (F.coalesce("n_mismatched", F.lit(0)) == 0).alias("spans"),
            F.col("n_bad").isNull().alias("is_minimal"),
        )
    )
