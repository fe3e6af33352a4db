"""Blocks of a graph: its parts that no single vertex's loss can split.

Two edges share a block if a simple cycle holds both.  R. Tarjan and U. Vishkin ("An
efficient parallel biconnectivity algorithm", 1985) find blocks without a depth-first
search, from any spanning forest:

1. The forest is rooted and its vertices are numbered so that a subtree is a range.
   Each forest edge is named by its lower end.
2. An edge outside the forest between two branches puts the forest edges above its
   ends in one block.
3. A forest edge shares a block with the one above it if some edge leads from its
   subtree to a vertex outside the subtree of its upper end.
4. The connected components of these links are the blocks.

Step 3 needs the furthest neighbours of every subtree (see ``range_extremes``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforest.operators.skew import split_lookup
from spanforest.plans.boruvka import MIN_HOT_DEGREE
from spanforest.plans.components import connected_components
from spanforest.plans.iteration import WorkDir
from spanforest.plans.tree_parts import root_in_parts

STRETCH_LEVELS = 17  # a task looks at 2^17 positions in one go

EXTREMES = "id bigint, low bigint, high bigint"


def _within_stretch(values: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """Extremes of all spans in one stretch of positions.

    A span of any length is covered by two ranges, with a length that is a power of two.
    """
    values = values.sort_values("at")
    low, high = values["low"].to_numpy(), values["high"].to_numpy()
    begin = np.searchsorted(values["at"], spans["enter"])
    end = np.searchsorted(values["at"], spans["leave"], side="right")
    filled = begin < end
    ids, begin, end = spans["id"].to_numpy()[filled], begin[filled], end[filled]
    levels = np.frexp(end - begin)[1] - 1
    lows, highs = np.empty(len(ids), "int64"), np.empty(len(ids), "int64")
    for level in range(levels.max(initial=-1) + 1):
        length, here = 1 << level, levels == level
        lows[here] = np.minimum(low[begin[here]], low[end[here] - length])
        highs[here] = np.maximum(high[begin[here]], high[end[here] - length])
        low, high = np.minimum(low[:-length], low[length:]), np.maximum(high[:-length], high[length:])
    return pd.DataFrame({"id": ids, "low": lows, "high": highs})


def _over_stretches(values: DataFrame, spans: DataFrame, last: int) -> DataFrame:
    """``range_extremes`` over few positions and for few spans: by ranges of 1, 2, 4, ... positions, which are broadcast."""
    ranges = (
        values.select(F.explode(F.sequence(F.lit(0), F.lit(last.bit_length()))).alias("level"), "at", "low", "high")
        .groupBy("level", F.expr("shiftright(at, level)").alias("range"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    longest = F.length(F.bin(F.col("leave") - F.col("enter") + 1)) - 1
    inner = spans.select("id", "enter", "leave", F.explode(F.sequence(F.lit(0), longest)).alias("level")).select(
        "id",
        "level",
        F.expr("shiftright(enter + shiftleft(1L, level) - 1, level)").alias("first"),
        F.expr("shiftright(leave + 1, level)").alias("stop"),
    )
    ends = F.array(F.when(F.col("first") % 2 == 1, F.col("first")), F.when(F.col("stop") % 2 == 1, F.col("stop") - 1))
    pieces = inner.where("first < stop").select("id", "level", F.explode(ends).alias("range")).where("range is not null")
    return pieces.join(F.broadcast(ranges), ["level", "range"]).select("id", "low", "high")


def range_extremes(values: DataFrame, spans: DataFrame, last: int, levels: int = STRETCH_LEVELS) -> DataFrame:
    """``id, low, high``: the extremes of ``values(at, low, high)`` from ``enter`` to ``leave`` of each span.

    ``values`` has one row per ``at``, from 0 to ``last``; spans without values give no
    row.  The positions are cut into stretches of ``2^levels``.  One task finds the extremes
    of all spans in a stretch.  A span that leaves its first stretch is looked up in the
    last one, too, and takes the stretches between them as a whole.
    """
    stretch = {side: F.shiftright(side, levels) for side in ("at", "enter", "leave")}
    ends = spans.select("id", "enter", "leave", F.explode(F.array_distinct(F.array(stretch["enter"], stretch["leave"]))).alias("stretch"))
    begins = F.shiftleft("stretch", levels)
    ends = ends.select("stretch", "id", F.greatest("enter", begins).alias("enter"), F.least("leave", begins + (1 << levels) - 1).alias("leave"))
    found = values.withColumn("stretch", stretch["at"]).groupBy("stretch").cogroup(ends.groupBy("stretch")).applyInPandas(_within_stretch, EXTREMES)
    if last >> levels > 1:
        whole = values.groupBy(stretch["at"].alias("at")).agg(F.min("low").alias("low"), F.max("high").alias("high"))
        between = spans.select("id", (stretch["enter"] + 1).alias("enter"), (stretch["leave"] - 1).alias("leave")).where("enter <= leave")
        found = found.unionByName(_over_stretches(whole, between, last >> levels))
    return found.groupBy("id").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def biconnected_blocks(
    labels: DataFrame, forest: DataFrame, others: DataFrame, work: WorkDir, min_hot: int = MIN_HOT_DEGREE, parts: DataFrame | None = None
) -> DataFrame:
    """``lo, hi, block_lo, block_hi``: every edge with the smallest edge of its block.

    ``labels`` holds ``id, component`` for every vertex, the component being the
    smallest id in it.  ``forest`` holds the edges ``lo, hi`` of any spanning forest and
    ``others`` the remaining ones, no pair twice and no loops.  With ``parts`` (see
    ``tree_parts``) a large forest is rooted with far less data moved.
    """
    tree = forest.select("lo", "hi", F.lit(0.0).alias("weight"))
    below, m = work.write(
        root_in_parts(tree, labels.where("id = component"), work, parts).select("id", "parent", "enter", "leave"),
        "below_roots",
        F.count(F.lit(1)).alias("n"),
        F.max("leave").alias("last"),
    )
    n, last = m["n"], int(m["last"] or 0)
    # A root is above every vertex that its edges can reach.
    places = labels.select("id").join(below, "id", "left").select(
        "id", F.coalesce("enter", F.lit(0)).alias("enter"), F.coalesce("leave", F.lit(last + 1)).alias("leave")
    )
    places, _ = work.write(places, "places")

    def placed(rows: DataFrame, column: str, size: int) -> DataFrame:
        table = places.select("id", F.col("enter").alias(f"{column}_enter"), F.col("leave").alias(f"{column}_leave"))
        return split_lookup(rows, column, table, work, f"at_{column}", size, min_hot)

    others, m = work.write(others.select("lo", "hi"), "others", F.count(F.lit(1)).alias("n"))
    n_others = m["n"]
    others, _ = work.write(placed(placed(others, "lo", n_others), "hi", n_others), "others_placed")
    hi_above = F.col("lo_enter").between(F.col("hi_enter"), F.col("hi_leave"))
    lo_above = F.col("hi_enter").between(F.col("lo_enter"), F.col("lo_leave"))
    across = others.where(~hi_above & ~lo_above).select(F.col("lo").alias("src"), F.col("hi").alias("dst"))

    seen = [others.select(F.col(f"{a}_enter").alias("at"), F.col(f"{b}_enter").alias("to")) for a, b in (("lo", "hi"), ("hi", "lo"))]
    reach = seen[0].unionByName(seen[1]).groupBy("at").agg(F.min("to").alias("low"), F.max("to").alias("high"))
    reach, _ = work.write(reach, "neighbours")
    reach, _ = work.write(range_extremes(reach, below, last), "reach")
    inner = placed(below.join(reach, "id").select("id", "parent", "low", "high"), "parent", n)
    upward = inner.where("parent_enter > 0 and (low < parent_enter or high > parent_leave)").select(
        F.col("id").alias("src"), F.col("parent").alias("dst")
    )
    blocks = connected_components(below.select("id"), across.unionByName(upward), work, min_hot_degree=min_hot)

    lower = F.when(hi_above, F.col("lo")).otherwise(F.col("hi"))
    edges = below.select(F.least("id", "parent").alias("lo"), F.greatest("id", "parent").alias("hi"), F.col("id").alias("lower"))
    edges = edges.unionByName(others.select("lo", "hi", lower.alias("lower")))
    edges, _ = work.write(
        split_lookup(edges, "lower", blocks.select("id", F.col("component").alias("block")), work, "lower", n + n_others, min_hot), "blocks"
    )
    first = edges.groupBy(F.col("block").alias("id")).agg(F.min(F.struct("lo", "hi")).alias("first"))
    named = split_lookup(edges, "block", first, work, "block", n + n_others, min_hot)
    return named.select("lo", "hi", F.col("first.lo").alias("block_lo"), F.col("first.hi").alias("block_hi"))


def cut_vertices(blocks: DataFrame) -> DataFrame:
    """``id, n_blocks`` for every vertex in two or more blocks: its loss splits its component."""
    ends = F.explode(F.array("lo", "hi")).alias("id")
    in_blocks = blocks.select(ends, "block_lo", "block_hi").distinct()
    return in_blocks.groupBy("id").agg(F.count(F.lit(1)).alias("n_blocks")).where("n_blocks > 1")
