"""Rooting a forest, whatever the depth of its trees.

A walk from parent to child takes as many steps as a tree is deep.  Instead, every
tree is walked around once (its Euler tour, R. Tarjan and U. Vishkin, "An efficient
parallel biconnectivity algorithm", 1985):

1. Each edge becomes two arcs.  After ``u -> v`` comes the arc that follows
   ``v -> u`` among the arcs leaving ``v``, in the order of their heads.
2. The tour is a linked list.  Every arc learns its distance from the end by
   pointer doubling, in as many steps as the tour's length has binary digits.
3. Of an edge's two arcs the earlier one leads away from the root.  Running sums
   along the tour give depths and path weights.

Each arc is followed by one arc and follows one, so no join here has a key with more
than one row per side, not even for a vertex with most of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforest.operators.ordering import running_sums
from spanforest.plans.iteration import WorkDir
from spanforest.sources.edge_ids import dense_ids

# Path weights are summed exactly, with this many digits after the point.
EXACT = "decimal(30,10)"


def euler_tour(forest: DataFrame, roots: DataFrame, work: WorkDir) -> DataFrame:
    """``at, src, dst, weight, back, after`` for both arcs of every forest edge.

    ``at`` numbers the arcs, ``back`` is the number of the opposite arc and
    ``after`` that of the next one, null at the end of a tree's tour.  Tours start
    at the ``id`` of ``roots``, one per tree.
    """
    out = forest.select(F.col("lo").alias("src"), F.col("hi").alias("dst"), "weight")
    arcs = out.unionByName(out.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    arcs, _ = work.write(dense_ids(arcs, [], ["src", "dst"], "at", work, name="arcs"), "numbered_arcs")
    around = arcs.groupBy("src").agg(F.min("at").alias("first"), F.max("at").alias("at"))
    starts = around.join(roots.select(F.col("id").alias("src")), "src", "left_semi")
    starts = starts.select(F.col("first").alias("after"), F.lit(True).alias("start"))
    leaving = arcs.join(around.select("at", "first"), "at", "left").select(
        F.col("dst").alias("src"),
        F.col("src").alias("dst"),
        F.col("at").alias("back"),
        F.coalesce("first", F.col("at") + 1).alias("after"),
    )
    tour = arcs.join(leaving, ["src", "dst"]).join(starts, "after", "left")
    return work.write(
        tour.select("at", "src", "dst", "weight", "back", F.when(F.col("start").isNull(), F.col("after")).alias("after")), "tour"
    )[0]


def distances_to_end(lists: DataFrame, work: WorkDir) -> DataFrame:
    """``at, last, left``: the end of each row's list and the number of steps to it.

    ``lists`` holds ``at`` and ``after``, the next row's ``at`` or null.  Rows that
    have found their end are only looked up from then on.
    """
    found = lists.select(
        "at", F.coalesce("after", "at").alias("last"), F.when(F.col("after").isNull(), 0).otherwise(1).cast("long").alias("left"),
        F.col("after").isNull().alias("done"),
    )
    step, steps = None, 0
    open_rows = 1
    while open_rows:
        if steps:
            ahead = found.select(F.col("at").alias("last"), F.col("last").alias("next"), F.col("left").alias("more"), F.col("done").alias("ended"))
            found = found.where("done").unionByName(
                found.where("not done").join(ahead, "last").select(
                    "at", F.col("next").alias("last"), (F.col("left") + F.col("more")).alias("left"), F.col("ended").alias("done")
                )
            )
        found, m = work.write(found, f"ranks_{steps}", F.sum(F.when(F.col("done"), 0).otherwise(1)).alias("open"))
        open_rows = int(m["open"] or 0)
        if step:
            work.release(step)
        step = f"ranks_{steps}"
        steps += 1
    return found.select("at", "last", "left")


def root_forest(forest: DataFrame, roots: DataFrame, work: WorkDir) -> DataFrame:
    """``id, parent, depth, path_weight, enter, leave`` for every vertex but the roots.

    ``forest`` holds edges ``lo, hi, weight`` without cycles, ``roots`` one ``id``
    per tree.  ``enter`` and ``leave`` number the arcs into and out of a vertex's
    subtree along all tours: one vertex lies below another if its numbers lie
    between the other's.  Infinite weights add up as they do for doubles.
    """
    tour = euler_tour(forest, roots, work)
    ranks = distances_to_end(tour.select("at", "after"), work)
    placed = tour.join(ranks, "at")
    opposite = ranks.select(F.col("at").alias("back"), F.col("left").alias("back_left"))
    placed = placed.join(opposite, "back").select(
        "last", (-F.col("left")).alias("place"), "src", "dst", "weight", (F.col("left") > F.col("back_left")).alias("down")
    )
    sign = F.when(F.col("down"), 1).otherwise(-1).cast("long")
    infinite = F.abs("weight") == float("inf")
    exact = F.when(infinite, F.lit(0)).otherwise(F.col("weight")).cast(EXACT)
    endless = {side: F.when(F.col("weight") == float(side), sign).otherwise(F.lit(0)) for side in ("inf", "-inf")}
    summed = running_sums(
        placed,
        ["last", "place"],
        {
            "order": F.lit(1).cast("long"),
            "depth": sign,
            "finite": F.when(F.col("down"), exact).otherwise(-exact),
            "up": endless["inf"],
            "down_under": endless["-inf"],
        },
        work,
        "walked",
    )
    summed, _ = work.write(summed, "summed")
    path = (
        F.col("finite").cast("double")
        + F.when(F.col("up") > 0, float("inf")).otherwise(0.0)
        + F.when(F.col("down_under") > 0, float("-inf")).otherwise(0.0)
    )
    into = summed.where("down").select(
        F.col("dst").alias("id"), F.col("src").alias("parent"), "depth", path.alias("path_weight"), F.col("order").alias("enter")
    )
    out = summed.where("not down").select(F.col("src").alias("id"), F.col("order").alias("leave"))
    return into.join(out, "id")
