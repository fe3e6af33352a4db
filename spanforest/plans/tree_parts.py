"""Rooting a forest part by part.

Walking a whole tree by pointer doubling (see ``rooted``) moves every edge once per
binary digit of the tree's length.  Here the forest is cut into connected parts that a
single task can walk, and only the edges between parts are left to doubling:

1. The clusters of the forest's own rounds are connected.  Each vertex belongs to the
   largest of its clusters with a bounded number of vertices (``tree_parts``).
2. The parts and the edges between them form a much smaller forest, which is rooted by
   doubling.  It tells where each part is entered and how many vertices hang below.
3. Every part is walked from its entrance, many parts per task.  This gives depths, path
   weights and numbers within the part, with room for the parts that hang there.
4. Sums along the small forest turn them into those of the whole tree.

A crowded vertex whose smallest cluster is already too large makes parts of single
vertices around it, which then count among the edges between parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanforest.operators.ordering import running_sums
from spanforest.operators.skew import split_lookup
from spanforest.plans.boruvka import MIN_HOT_DEGREE, ForestRun
from spanforest.plans.iteration import WorkDir
from spanforest.plans.rooted import EXACT, root_forest

MOST_IN_PART = 100_000  # vertices of a part; a task walks about as many in one go

WALKED = "id bigint, parent bigint, part bigint, depth bigint, path_weight double, enter bigint, leave bigint"


def tree_parts(run: ForestRun, work: WorkDir, most: int = MOST_IN_PART) -> DataFrame | None:
    """``id, part`` for every vertex with an edge: connected parts of at most ``most`` vertices.

    ``run`` must have kept its labels.  A part is named by one of its vertices.
    """
    if not run.rounds:
        return None
    steps = [run.work.read(f"label_r{s.round}").select("x", "p") for s in run.rounds]
    sizes = []
    for r, step in enumerate(steps):
        members = step.join(sizes[-1].withColumnRenamed("p", "x"), "x") if sizes else step.withColumn("n", F.lit(1).cast("long"))
        sizes.append(work.write(members.groupBy("p").agg(F.sum("n").alias("n")), f"cluster_sizes_{r}")[0])
    parts = None  # the part of every label after a round, if its cluster fits in one
    for r in reversed(range(len(steps))):
        fits = sizes[r].where(F.col("n") <= most).select("p", F.col("p").alias("own"))
        if parts is None:
            parts = fits.withColumnRenamed("own", "part")
        else:
            parts = fits.join(parts.withColumnRenamed("x", "p"), "p", "left").select("p", F.coalesce("part", "own").alias("part"))
        # Clusters that do not fit are few, and their labels may be very crowded.
        large = F.broadcast(sizes[r].where(F.col("n") > most).select("p"))
        inside = steps[r].join(large, "p", "left_anti").join(parts, "p").select("x", "part")
        parts = inside
        if r == 0:
            parts = inside.unionByName(steps[r].join(large, "p", "left_semi").select("x", F.col("x").alias("part")))
    return work.write(parts.withColumnRenamed("x", "id"), "tree_parts")[0]


def _walk(block: pd.DataFrame) -> pd.DataFrame:
    """Walk the parts of one block, each from its entrance.

    Rows are edges within a part, but those from a vertex to itself tell how many
    ``numbers`` the parts that hang there take or, without any, that it is an entrance.
    """
    loop = (block.src == block.dst).to_numpy()
    inner, hanging, entrances = block[~loop], block[loop & (block.numbers > 0)], block[loop & (block.numbers == 0)]
    ids = np.unique(np.concatenate([inner.src, inner.dst, entrances.src]))
    a, b = np.searchsorted(ids, inner.src), np.searchsorted(ids, inner.dst)
    heads = np.concatenate([a, b])
    order = np.argsort(heads, kind="stable")
    ends = np.concatenate([b, a])[order].tolist()
    weights = np.concatenate([inner.weight, inner.weight])[order].tolist()
    bounds = np.searchsorted(heads[order], np.arange(len(ids) + 1)).tolist()
    following = bounds[:-1]
    taken = np.zeros(len(ids), dtype="int64")
    taken[np.searchsorted(ids, hanging.src)] = hanging.numbers
    taken = taken.tolist()
    up, part, depth, enter, leave = ([0] * len(ids) for _ in range(5))
    path = [0.0] * len(ids)
    for start, name in zip(np.searchsorted(ids, entrances.src).tolist(), entrances.part.tolist()):
        v, clock = start, 1 + taken[start]
        up[v], part[v] = v, name
        while True:
            i = following[v]
            if i < bounds[v + 1]:
                following[v] = i + 1
                u = ends[i]
                if u != up[v]:
                    up[u], part[u], depth[u], path[u], enter[u] = v, name, depth[v] + 1, path[v] + weights[i], clock
                    clock += 1 + taken[u]
                    v = u
            else:
                leave[v] = clock
                clock += 1
                if v == start:
                    break
                v = up[v]
    return pd.DataFrame({"id": ids, "parent": ids[up], "part": part, "depth": depth, "path_weight": path, "enter": enter, "leave": leave})


def _along(tree: DataFrame, sums: dict, work: WorkDir, name: str, leaving: int) -> DataFrame:
    """``tree(enter, leave, ...)`` twice, in and out of every subtree, with running sums; on the way out values count ``leaving`` times."""
    both = [tree.select("*", F.col(side).alias("place"), F.lit(sign).alias("sign")) for side, sign in (("enter", 1), ("leave", leaving))]
    return running_sums(both[0].unionByName(both[1]), ["place"], {c: v * F.col("sign") for c, v in sums.items()}, work, name)


def root_in_parts(
    forest: DataFrame, roots: DataFrame, work: WorkDir, parts: DataFrame | None, most: int = MOST_IN_PART, min_hot: int = MIN_HOT_DEGREE
) -> DataFrame:
    """What ``root_forest`` returns, with the forest cut into ``parts`` (``id, part``) as by ``tree_parts``.

    ``enter`` and ``leave`` leave out two numbers per tree.  The table ``hanging_parts`` in
    ``work`` tells of every part but the topmost ones which part is ``above``, how many are
    (``level``), and at which vertex, its ``entrance``, it hangs there.
    """
    if parts is None:
        return root_forest(forest, roots, work)
    sizes, m = work.write(parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")), "part_sizes", F.sum("n").alias("n"))
    n = int(m["n"] or 0)
    edges = forest.select("lo", "hi", "weight")
    for end in ("lo", "hi"):
        edges = split_lookup(edges, end, parts.select("id", F.col("part").alias(f"{end}_part")), work, f"parts_{end}", n, min_hot)
    edges, _ = work.write(edges, "edges_in_parts")

    # The forest of parts.
    across = edges.where("lo_part != hi_part").withColumns({"a": F.least("lo_part", "hi_part"), "b": F.greatest("lo_part", "hi_part")})
    starts = parts.join(roots.select("id"), "id")
    links = across.select(F.col("a").alias("lo"), F.col("b").alias("hi"), F.lit(0.0).alias("weight"))
    tree = root_forest(links, starts.select(F.col("part").alias("id")), work.child("between"))
    tree = tree.select(F.col("id").alias("part"), F.col("parent").alias("above"), F.col("depth").alias("level"), "enter", "leave").join(sizes, "part")
    tree, _ = work.write(tree, "part_tree")
    counted = _along(tree, {"so_far": F.col("n")}, work, "vertices_below", 0).groupBy("part", "above", "level", "enter", "leave", "n").agg(
        (F.max("so_far") - F.min("so_far")).alias("more")
    )
    joint = [F.least("part", "above").alias("a"), F.greatest("part", "above").alias("b")]
    child_is_lo = F.col("lo_part") == F.col("part")
    hanging = counted.select("part", "above", "level", "enter", "leave", (F.col("n") + F.col("more")).alias("below"), *joint).join(across, ["a", "b"]).select(
        "part", "above", "level", "enter", "leave", "below", "weight",
        F.when(child_is_lo, F.col("lo")).otherwise(F.col("hi")).alias("entrance"),
        F.when(child_is_lo, F.col("hi")).otherwise(F.col("lo")).alias("joint"),
    )
    hanging = running_sums(hanging, ["joint", "part"], {"upto": 2 * F.col("below")}, work, "hanging")
    hanging, m = work.write(hanging.withColumn("from", F.col("upto") - 2 * F.col("below")), "hanging_parts", F.count(F.lit(1)).alias("n"))
    joints = hanging.groupBy("above", "joint").agg(F.min("from").alias("first"), (F.max("upto") - F.min("from")).alias("numbers"))
    joints, _ = work.write(joints, "joints")

    # All parts, each walked from its entrance.
    def loops(rows: DataFrame, part: str, vertex: str, numbers: Column) -> DataFrame:
        return rows.select(F.col(part).alias("part"), F.col(vertex).alias("src"), F.col(vertex).alias("dst"), F.lit(0.0).alias("weight"), numbers.alias("numbers"))

    none = F.lit(0).cast("long")
    inner = edges.where("lo_part = hi_part").select(
        F.col("lo_part").alias("part"), F.col("lo").alias("src"), F.col("hi").alias("dst"), "weight", none.alias("numbers")
    )
    rows = inner.unionByName(loops(joints, "above", "joint", F.col("numbers")))
    rows = rows.unionByName(loops(hanging, "part", "entrance", none)).unionByName(loops(starts, "part", "id", none))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("part"), F.lit(max(1, -(-n // most)))))
    walked, _ = work.write(blocks.groupBy("block").applyInPandas(_walk, WALKED), "walked_parts")

    # Where each part begins: trees one after the other, parts by the sums along their path.
    top = walked.join(starts.select("id"), "id").select("part", (F.col("leave") + 1).alias("numbers"))
    top = running_sums(top, ["part"], {"upto": F.col("numbers")}, work, "tree_starts")
    top, _ = work.write(top.select("part", (F.col("upto") - F.col("numbers") + 1).alias("start")), "first_parts")
    at_joints = walked.select("id", "depth", "path_weight", F.col("enter").alias("at")).join(
        joints.select(F.col("joint").alias("id"), "above", "first"), "id"
    ).join(top.withColumnRenamed("part", "above"), "above", "left").drop("above")
    at_joints, _ = work.write(at_joints, "at_joints")
    places = split_lookup(hanging.drop("above"), "joint", at_joints, work, "places", m["n"], min_hot).select(
        "part",
        "joint",
        "enter",
        "leave",
        (F.col("depth") + 1).alias("depth"),
        (F.col("path_weight") + F.col("weight")).alias("path_weight"),
        (F.col("at") + 1 + F.col("from") - F.col("first") + F.coalesce("start", F.lit(0))).alias("offset"),
    )
    rises, falls = (F.col("path_weight").isin(float(side), float("nan")) for side in ("inf", "-inf"))
    along = _along(
        places,
        {
            "sum_depth": F.col("depth"),
            "sum_finite": F.when(rises | falls, F.lit(0)).otherwise(F.col("path_weight")).cast(EXACT),
            "sum_up": rises.cast("long"),
            "sum_down": falls.cast("long"),
            "sum_offset": F.col("offset"),
        },
        work,
        "part_places",
        -1,
    )
    endless = F.when(F.col("sum_up") > 0, float("inf")).otherwise(0.0) + F.when(F.col("sum_down") > 0, float("-inf")).otherwise(0.0)
    begins = along.where("sign = 1").select(
        "part", "joint", F.col("sum_depth").alias("more_depth"), (F.col("sum_finite").cast("double") + endless).alias("more_weight"), F.col("sum_offset").alias("begin")
    )
    nowhere = F.lit(None).cast("long").alias("joint")
    begins = begins.unionByName(top.select("part", nowhere, F.lit(0).cast("long").alias("more_depth"), F.lit(0.0).alias("more_weight"), F.col("start").alias("begin")))
    begins, _ = work.write(begins, "part_begins")
    return walked.join(begins, "part").select(
        "id",
        F.when(F.col("id") == F.col("parent"), F.col("joint")).otherwise(F.col("parent")).alias("parent"),
        (F.col("depth") + F.col("more_depth")).alias("depth"),
        (F.col("path_weight") + F.col("more_weight")).alias("path_weight"),
        (F.col("enter") + F.col("begin")).alias("enter"),
        (F.col("leave") + F.col("begin")).alias("leave"),
    ).where("parent is not null")
