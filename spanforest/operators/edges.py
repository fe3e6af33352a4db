"""Arc-level operators: filters, two-cycles, minimum arcs and collapsing.

Each takes and returns DataFrames; none collects data to the driver.
Per-vertex minima use ``min(struct(...))`` with partial aggregation, so a
hub vertex with a large share of all arcs is reduced inside every map
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanforest.functions.columns import heavier_of_pair as heavier_expr
from spanforest.functions.columns import hi, lo, usable_weight
from spanforest.graph import EDGE_ID


def to_undirected(edges: DataFrame) -> DataFrame:
    """Keep arcs stored low-to-high; loops and high-to-low arcs go."""
    return edges.where(F.col("src") < F.col("dst"))


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Remove ``src = dst`` arcs; arcs with a null endpoint go too."""
    return edges.where(F.col("src") != F.col("dst"))


def reciprocal_pairs(edges: DataFrame, id_col: str = EDGE_ID) -> DataFrame:
    """Every two-cycle ``a -> b, b -> a`` with ``a < b``, with multiplicity.

    The self-join is keyed on the vertex pair, which spreads even a hub's
    arcs over as many keys as it has neighbours.
    """
    x = edges.where(F.col("src") < F.col("dst")).select(
        "src", "dst", F.col(id_col).alias("uid1"), F.col("weight").alias("weight1")
    )
    y = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("src"),
        F.col("src").alias("dst"),
        F.col(id_col).alias("uid2"),
        F.col("weight").alias("weight2"),
    )
    return x.join(y, ["src", "dst"]).select("src", "dst", "uid1", "weight1", "uid2", "weight2")


def heavier_of_pair(pairs: DataFrame) -> DataFrame:
    """Add ``uid_to_delete`` to reciprocal pairs: the heavier arc's id."""
    return pairs.withColumn("uid_to_delete", heavier_expr("uid1", "weight1", "uid2", "weight2"))


def min_edge_per_vertex(edges: DataFrame, id_col: str = EDGE_ID) -> DataFrame:
    """Lightest outgoing arc per source in ``(weight, dst, id)`` order.

    Arcs with a null endpoint or a null or NaN weight are ignored; loops
    count.  Only outgoing arcs compete.
    """
    usable = edges.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & usable_weight()
    )
    return (
        usable.groupBy("src")
        .agg(F.min(F.struct("weight", "dst", id_col)).alias("m"))
        .select("src", "m.dst", "m.weight", f"m.{id_col}")
    )


def break_two_cycles(min_arcs: DataFrame) -> DataFrame:
    """Remove the heavier arc of each mutual choice among minimum arcs.

    ``min_arcs`` has one row per ``src`` (as ``min_edge_per_vertex``
    returns), so the arc to delete is named by its source, which stays
    exact even where arc ids repeat.
    """
    x = min_arcs.where(F.col("src") < F.col("dst")).select(
        "src", "dst", F.col("weight").alias("weight1")
    )
    y = min_arcs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("weight").alias("weight2")
    )
    doomed = x.join(y, ["src", "dst"]).select(
        F.when(F.col("weight1") < F.col("weight2"), F.col("dst")).otherwise(F.col("src")).alias("src")
    )
    return min_arcs.join(doomed, "src", "left_anti")


def restore_edges(edges: DataFrame, ids: DataFrame, id_col: str = EDGE_ID) -> DataFrame:
    """Stored arcs whose id is among ``ids``; every row of a repeated id."""
    return edges.join(ids.select(id_col).distinct(), id_col, "left_semi")


def collapse(arcs: DataFrame, id_col: str = EDGE_ID, by: list[str] | None = None) -> DataFrame:
    """One undirected edge per vertex pair of non-loop arcs.

    Columns: ``lo, hi`` (endpoints, ``lo < hi``), ``weight`` (the pair's
    smallest), ``rep`` (the whole arc row with the smallest
    ``(weight, id, src)``, extra columns included) and ``n_arcs``.
    """
    by = list(by or [])
    cols = [c for c in arcs.columns]
    keyed = arcs.where(F.col("src") != F.col("dst")).select(
        *by, lo().alias("lo"), hi().alias("hi"), F.struct(*cols).alias("_row")
    )
    return keyed.groupBy(*by, "lo", "hi").agg(
        F.min("_row.weight").alias("weight"),
        F.min_by(
            "_row", F.struct("_row.weight", f"_row.{id_col}", "_row.src", "_row.dst")
        ).alias("rep"),
        F.count(F.lit(1)).alias("n_arcs"),
    )


def lightest_arcs(arcs: DataFrame, id_col: str = EDGE_ID) -> DataFrame:
    """``lo, hi, w, arc``: as ``collapse`` for valid arcs, with the stored arc kept short.

    ``arc`` leaves out what the pair and its weight tell already; ``whole_arcs``
    restores the row.
    """
    extra = [c for c in arcs.columns if c not in ("src", "dst", "weight", id_col)]
    order = F.struct("weight", F.col(id_col), (F.col("src") > F.col("dst")).alias("_back"))
    first = [F.min(order).alias("_first")]
    if extra:
        first = [F.min_by(F.struct(order.alias("_first"), F.struct(*extra).alias("extra")), order).alias("_row")]
    pairs = arcs.where(F.col("src") != F.col("dst")).groupBy(lo().alias("lo"), hi().alias("hi")).agg(*first)
    if extra:
        pairs = pairs.select("lo", "hi", "_row._first", "_row.extra")
    kept = [F.col(f"_first.{id_col}"), F.col("_first._back"), *[F.col(f"extra.{c}") for c in extra]]
    return pairs.select("lo", "hi", F.col("_first.weight").alias("w"), F.struct(*kept).alias("arc"))


def lightest_weights(arcs: DataFrame) -> DataFrame:
    """``lo, hi, w``: every connected pair of valid arcs with its smallest weight."""
    pairs = arcs.where(F.col("src") != F.col("dst")).groupBy(lo().alias("lo"), hi().alias("hi"))
    return pairs.agg(F.min("weight").alias("w"))


def whole_arcs(columns: list[str]) -> list[Column]:
    """The ``columns`` of stored arcs, from rows with ``lo, hi, w, arc``."""
    back = F.col("arc._back")
    known = {
        "src": F.when(back, F.col("hi")).otherwise(F.col("lo")),
        "dst": F.when(back, F.col("lo")).otherwise(F.col("hi")),
        "weight": F.col("w"),
    }
    return [known.get(c, F.col(f"arc.{c}")).alias(c) for c in columns]


def undirected_edges(valid: DataFrame, id_col: str = EDGE_ID) -> DataFrame:
    """``lo, hi, weight, id, n_arcs`` per connected pair of valid arcs."""
    return collapse(valid, id_col).select(
        "lo", "hi", "weight", F.col(f"rep.{id_col}").alias(id_col), "n_arcs"
    )


def min_incident_edge(edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each vertex's lightest incident edge in ``(weight, lo, hi)`` order.

    ``edges`` are collapsed (``lo, hi, weight``); both ends compete alike.
    """
    by = list(by or [])
    ends = edges.select(*by, F.col("lo").alias("id"), F.col("hi").alias("nbr"), "weight", "lo", "hi").unionByName(
        edges.select(*by, F.col("hi").alias("id"), F.col("lo").alias("nbr"), "weight", "lo", "hi")
    )
    return (
        ends.groupBy(*by, "id")
        .agg(F.min(F.struct("weight", "lo", "hi", "nbr")).alias("m"))
        .select(*by, "id", "m.nbr", "m.weight", "m.lo", "m.hi")
    )


def one_way_arcs(valid: DataFrame) -> DataFrame:
    """Distinct non-loop ``(src, dst)`` with no arc back."""
    upward = F.col("src") < F.col("dst")
    pairs = valid.where(F.col("src") != F.col("dst")).groupBy(lo().alias("lo"), hi().alias("hi"))
    one_way = pairs.agg(F.min(upward).alias("up"), F.max(upward).alias("any_up")).where("up = any_up")
    src, dst = F.when(F.col("up"), F.col("lo")).otherwise(F.col("hi")), F.when(F.col("up"), F.col("hi")).otherwise(F.col("lo"))
    return one_way.select(src.alias("src"), dst.alias("dst"))


def duplicate_edge_ids(edges: DataFrame, id_col: str = EDGE_ID) -> DataFrame:
    """Ids on two or more rows, with row and content-variant counts.

    Grouping by the whole content first treats nulls as equal and NaN as
    equal to NaN, as Spark's grouping does; the second level is partial
    aggregation over already-reduced rows.
    """
    variants = edges.groupBy(id_col, "src", "dst", "weight").agg(F.count(F.lit(1)).alias("n"))
    return (
        variants.groupBy(id_col)
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
        .where(F.col("n_rows") > 1)
    )
