"""The merges of single-linkage clustering, from the rounds that build a forest.

Taken from the lightest to the heaviest, every forest edge merges two clusters.
Which two depends on all lighter edges, so a plain run goes edge by edge.  The rounds
of the forest (see ``boruvka``) already tell most of it.  In each round every group of
vertices chooses its lightest edge to another group, and the groups that are linked so
become one:

1. Up to the edge that a group chose, nothing outside has merged with it.  What it
   brings along is its core: all that its own lighter edges have merged.
2. Within a joint group the edges get lighter towards the one that two groups chose.
   So one core grows from there, and every further edge adds the core of the group that
   chose it.  This goes on up to the edge that the joint group itself chooses.
3. Heavier edges add to the core of the first larger group whose own choice is heavier
   still.  They climb from round to round until they find it.

Each core thus grows along a chain of edges.  Running totals over all chains, in the
order of the edges, give every merge at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanforest.operators.skew import split_lookup
from spanforest.plans.boruvka import MIN_HOT_DEGREE, ForestRun, boruvka
from spanforest.plans.iteration import WorkDir

MOST_TOGETHER = 250_000  # edges that one task goes through in their order

NOTHING = np.iinfo("int64").max  # no vertex yet
CHAIN = ["round", "core"]
GROWN = "range int, round int, core bigint, edge boolean, weight double, lo bigint, hi bigint, size bigint, least bigint, before bigint"


def _grown(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running ``size`` and smallest vertex of every chain in one range, rows being in order.

    ``before`` is the smallest vertex in front of a row.  The last row, no edge, holds
    the totals of the range's last chain.
    """
    chain, size, least, last = None, 0, NOTHING, None
    for block in blocks:
        if block.empty:
            continue
        rounds, cores = block["round"].to_numpy(), block["core"].to_numpy()
        begins = np.r_[True, (rounds[1:] != rounds[:-1]) | (cores[1:] != cores[:-1])]
        of_chain = begins.cumsum()
        sizes = block["size"].groupby(of_chain).cumsum().to_numpy(copy=True)
        lows = block["least"].groupby(of_chain).cummin().to_numpy(copy=True)
        goes_on = chain == (rounds[0], cores[0])
        if goes_on:
            sizes[of_chain == 1] += size
            lows[of_chain == 1] = np.minimum(lows[of_chain == 1], least)
        before = np.where(begins, NOTHING, np.r_[NOTHING, lows[:-1]])
        if goes_on:
            before[0] = least
        chain, size, least = (rounds[-1], cores[-1]), sizes[-1], lows[-1]
        last = block.tail(1)
        yield block.assign(size=sizes, before=before)[block["edge"].to_numpy()]
    if last is not None:
        yield last.assign(edge=False, size=size, least=least, before=NOTHING)


def _chains(run: ForestRun, work: WorkDir, min_hot: int) -> tuple[DataFrame, int]:
    """``round, core, edge, weight, lo, hi, size, least`` and how many rows there can be.

    Every edge is a row of the chain that it belongs to, with the core that it adds.  A
    chain starts with a row that is no edge, for the core from which it grows.
    """

    def chosen(i: int) -> DataFrame:
        """Every group before a round with the edge that it chose and the group ``core`` that it joined."""
        r = run.rounds[i].round
        picks = run.work.read(f"pick_r{r}").select("x", (F.col("p") != F.col("x")).alias("edge"), F.col("w").alias("weight"), "lo", "hi")
        return work.write(picks.join(run.work.read(f"label_r{r}").select("x", F.col("p").alias("core")), "x"), f"chosen_{r}")[0]

    groups = chosen(0).select("*", F.lit(1).cast("long").alias("size"), F.col("x").alias("least"))
    columns = ["core", "edge", "weight", "lo", "hi", "size", "least"]
    climbing, settled = None, []
    most_rows = 2 * sum(stat.edges_added for stat in run.rounds)  # a round leaves no more groups than it adds edges
    for i, stat in enumerate(run.rounds):
        rows = groups.select(*columns)
        if climbing is not None:
            rows = rows.unionByName(climbing)
        if i + 1 == len(run.rounds):
            settled.append(rows.select(F.lit(i).alias("round"), *columns))
            break
        following = chosen(i + 1)
        ahead = following.select(F.col("x").alias("id"), F.struct("weight", "lo", "hi").alias("next"), F.col("core").alias("next_core"))
        ahead = groups.where("not edge").select(F.col("x").alias("id")).join(ahead, "id", "left")
        if stat.edges_added <= min_hot:  # there are no more groups than that after the round
            seen = rows.join(F.broadcast(ahead.withColumnRenamed("id", "core")), "core")
        else:
            seen = split_lookup(rows, "core", ahead, work, f"ahead_{stat.round}", most_rows, min_hot)
        climbs = F.col("edge") & F.coalesce(F.struct("weight", "lo", "hi") > F.col("next"), F.lit(False))
        seen, _ = work.write(seen.select(*columns, F.when(climbs, F.col("next_core")).alias("up")), f"seen_{stat.round}")
        here = seen.where("up is null")
        settled.append(here.select(F.lit(i).alias("round"), *columns))
        climbing = seen.where("up is not null").select(F.col("up").alias("core"), *columns[1:])
        cores = here.groupBy(F.col("core").alias("x")).agg(F.sum("size").alias("size"), F.min("least").alias("least"))
        groups, _ = work.write(following.join(cores, "x"), f"groups_{stat.round}")
    every = settled[0]
    for part in settled[1:]:
        every = every.unionByName(part)
    return every, most_rows


def merge_tree(
    forest: DataFrame, work: WorkDir, most: int = MOST_TOGETHER, min_hot: int = MIN_HOT_DEGREE, run: ForestRun | None = None
) -> DataFrame:
    """``lo, hi, weight, cluster_a, cluster_b, size`` for every edge of ``forest``.

    Edges merge in the order of ``(weight, lo, hi)``.  A cluster is named by its
    smallest vertex; ``cluster_a < cluster_b`` are the two that the edge merges and
    ``size`` counts the vertices of the result.  ``run`` is the run that found this very
    forest, with its labels kept; without one the forest's rounds are run again.
    """
    if run is None:
        edges = forest.select("lo", "hi", F.col("weight").alias("w"))
        run = boruvka(edges, work.child("rounds"), keep_labels=True, min_hot_degree=min_hot)
    if not run.rounds:
        nothing = [F.lit(None).cast("long").alias(name) for name in ("cluster_a", "cluster_b", "size")]
        return forest.select("lo", "hi", "weight", *nothing).limit(0)
    rows, n = _chains(run, work, min_hot)
    order = [*CHAIN, "edge", "weight", "lo", "hi"]
    ordered = rows.repartitionByRange(-(-n // most), *order).sortWithinPartitions(*order)
    ordered = ordered.select(F.spark_partition_id().alias("range"), *order, "size", "least")
    grown, _ = work.write(ordered.mapInPandas(_grown, GROWN), "grown")

    # What a chain brings along from the ranges before.  There is one row per range.
    so_far = Window.partitionBy(*CHAIN).orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    carried = grown.where("not edge").select(
        F.lead("range").over(Window.orderBy("range")).alias("range"),
        *CHAIN,
        F.sum("size").over(so_far).alias("more"),
        F.min("least").over(so_far).alias("earlier"),
    )
    merges = grown.where("edge").join(F.broadcast(carried), ["range", *CHAIN], "left")
    grows = F.least("before", "earlier")
    return merges.select(
        "lo",
        "hi",
        "weight",
        F.least(grows, "least").alias("cluster_a"),
        F.greatest(grows, "least").alias("cluster_b"),
        (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
    )
