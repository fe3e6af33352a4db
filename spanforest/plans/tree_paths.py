"""Questions about the forest paths between pairs of vertices.

Which path crosses an edge first is asked part by part.  The forest is cut into connected
parts that one task can hold (see ``tree_parts``).  Within a part, a path from elsewhere
begins where it comes in, and the lightest paths come first, so every edge is settled by
the first path that crosses it.

Only the parts that a path runs through from side to side are found by climbing, from part
to part and for one path between any two parts.  Every part knows its ancestors 1, 2, 4,
8, ... steps up, so a climb of any length takes as many jumps as it has binary digits, and
all pairs climb at the same time.

Where only the heaviest edge of a path is asked for, no path is followed at all.  The
rounds that build a forest merge its vertices into ever larger clusters, each along the
edge that it chose.  This tree of clusters has the same heaviest edges between its leaves
(V. King, "A simpler minimum spanning tree verification algorithm", 1997) and is only as
deep as there were rounds.  Pairs that lie between the same two clusters go on as one.

Pairs may start at one vertex, or reach one ancestor, in very large numbers.  Such
vertices are counted before each step and looked up apart (see ``split_lookup``).
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforest.operators.skew import split_lookup
from spanforest.plans.boruvka import MIN_HOT_DEGREE, ForestRun, boruvka
from spanforest.plans.iteration import WorkDir
from spanforest.plans.tree_parts import MOST_IN_PART, root_in_parts, tree_parts

EDGE = ("weight", "lo", "hi")

CROSSED = "lo bigint, hi bigint, new_lo bigint, new_hi bigint, new_weight double"


class TreePaths:
    """A forest to ask about its paths.

    ``labels`` holds ``id, component`` for every vertex, the component being the
    smallest id of its tree; ``forest`` holds edges ``lo, hi, weight``.  ``run`` is the
    run that found this very forest, with its labels kept; without one the forest's
    rounds are run again.  Parts have at most ``most`` vertices.
    """

    def __init__(
        self,
        labels: DataFrame,
        forest: DataFrame,
        work: WorkDir,
        min_hot: int = MIN_HOT_DEGREE,
        run: ForestRun | None = None,
        most: int = MOST_IN_PART,
    ):
        self.labels, self.forest, self.work, self.min_hot, self.most = labels, forest, work, min_hot, most
        self._run = run

    @cached_property
    def run(self) -> ForestRun:
        """The rounds that build the forest."""
        if self._run is not None:
            return self._run
        edges = self.forest.select("lo", "hi", F.col("weight").alias("w"))
        return boruvka(edges, self.work.child("rounds"), keep_labels=True, min_hot_degree=self.min_hot)

    @cached_property
    def parts(self) -> DataFrame | None:
        """``id, part`` for every vertex with an edge."""
        return tree_parts(self.run, self.work, self.most)

    @cached_property
    def places(self) -> DataFrame:
        """``id, part, parent, enter, leave`` for every vertex with an edge.

        A root is its own parent, enters at 0 and leaves at 0, too: all of its tree lies below it.
        """
        rooted = root_in_parts(self.forest, self.labels.where("id = component"), self.work, self.parts, self.most, self.min_hot)
        places = self.parts.join(rooted.select("id", "parent", "enter", "leave"), "id", "left")
        numbers = [F.coalesce(side, F.lit(0)).alias(side) for side in ("enter", "leave")]
        places = places.select("id", "part", F.coalesce("parent", "id").alias("parent"), *numbers)
        return self.work.write(places, "places")[0]

    @cached_property
    def part_places(self) -> DataFrame:
        """``id, parent, depth, enter, leave, lo, hi`` for every part but the topmost ones, with the edge above it."""
        hanging = self.work.read("hanging_parts").select("part", F.col("above").alias("up"), "level", F.col("entrance").alias("id"))
        found = hanging.join(self.places.drop("part"), "id").select(
            F.col("part").alias("id"),
            F.col("up").alias("parent"),
            F.col("level").alias("depth"),
            "enter",
            "leave",
            F.least("id", "parent").alias("lo"),
            F.greatest("id", "parent").alias("hi"),
        )
        return self.work.write(found, "part_places")[0]


class Climb:
    """Paths in a rooted forest, followed from both ends to where they meet.

    ``places`` holds ``id, parent, depth, enter, leave`` for every node but the roots.
    """

    def __init__(self, places: DataFrame, work: WorkDir, min_hot: int):
        self.places, self.work, self.min_hot = places, work, min_hot
        row = places.agg(F.count(F.lit(1)), F.max("depth")).first()
        self.n, self.deepest = row[0], int(row[1] or 0)

    @cached_property
    def above(self) -> list[DataFrame]:
        """The ancestors of every node at distances that are powers of two, with null numbers for roots."""
        first = self.look_up(self.places.select("id", F.col("parent").alias("up")), "up", self.n, "parents")
        above = [self.work.write(first, "above_0")[0]]
        for k in range(1, self.deepest.bit_length()):
            above.append(self._doubled(above[-1], k))
        return above

    def look_up(self, rows: DataFrame, column: str, n: int, name: str, table: DataFrame | None = None) -> DataFrame:
        """``rows`` with what ``table`` says of their ``column``: ``column_enter`` and ``column_leave`` by default."""
        if table is None:
            ends = self.places.select("id", "enter", "leave")
            roots = self.places.select(F.col("parent").alias("id")).distinct().join(ends, "id", "left_anti")
            none = F.lit(None).cast("long")
            ends = ends.unionByName(roots.select("id", none.alias("enter"), none.alias("leave")))
            table = ends.select("id", F.col("enter").alias(f"{column}_enter"), F.col("leave").alias(f"{column}_leave"))
        return split_lookup(rows, column, table, self.work, name, n, self.min_hot)

    def _doubled(self, above: DataFrame, k: int) -> DataFrame:
        """Ancestors twice as far away; a node without one keeps a null."""
        further = above.select("id", *[F.col(c).alias(f"next_{c}") for c in above.columns if c != "id"])
        going = self.look_up(above.where("up_enter is not null"), "up", self.n, f"doubled_{k}", further)
        going = going.select(
            "id",
            F.col("next_up").alias("up"),
            F.col("next_up_enter").alias("up_enter"),
            F.col("next_up_leave").alias("up_leave"),
        )
        none = [F.lit(None).cast(kind).alias(name) for name, kind in above.dtypes if name != "id"]
        return self.work.write(going.unionByName(above.where("up_enter is null").select("id", *none)), f"above_{k}")[0]

    def jumps(self, pairs: DataFrame) -> list[DataFrame]:
        """Climb from both ends of ``pairs(weight, lo, hi)``.

        Returns the jumps of every distance, longest first, each ``id, weight, lo, hi``
        with the node it started from.  The last ones cross a single edge, the one
        below the meeting point.
        """
        pairs, m = self.work.write(pairs.select(*EDGE), "pairs", F.count(F.lit(1)).alias("n"))
        both = self.look_up(self.look_up(pairs, "lo", m["n"], "lo"), "hi", m["n"], "hi")
        sides = [
            both.select(*EDGE, F.col(a).alias("at"), F.col(f"{b}_enter").alias("other"), F.col(f"{a}_enter").alias("enter"), F.col(f"{a}_leave").alias("leave"))
            for a, b in (("lo", "hi"), ("hi", "lo"))
        ]
        below = F.col("enter").isNotNull() & ~F.coalesce(F.col("other").between(F.col("enter"), F.col("leave")), F.lit(False))
        climbing, _ = self.work.write(sides[0].unionByName(sides[1]).where(below).select(*EDGE, "at", "other"), "start")
        jumps: list[DataFrame] = []
        passes = F.col("up_enter").isNotNull() & ~F.coalesce(F.col("other").between(F.col("up_enter"), F.col("up_leave")), F.lit(False))
        for k in reversed(range(len(self.above))):
            met = self.look_up(climbing, "at", 2 * m["n"], f"met_{k}", self.above[k])
            met, _ = self.work.write(met.select(*EDGE, "at", "other", F.when(passes, F.col("up")).alias("up")), f"step_{k}")
            jumps.append(met.where("up is not null").select(F.col("at").alias("id"), *EDGE))
            climbing = met.select(*EDGE, F.coalesce("up", "at").alias("at"), "other")
        return [*jumps, climbing.select(F.col("at").alias("id"), *EDGE)]

    def lightest_beyond(self, far: list[DataFrame]) -> DataFrame:
        """``id, lightest``: the first pair, by weight and ends, whose path crosses the edge above ``id`` and the next one.

        ``far`` holds all ``jumps`` but the last ones.
        """
        found = None
        for k, jump in zip(reversed(range(len(far))), far):
            here = jump.groupBy("id").agg(F.min(F.struct(*EDGE)).alias("lightest"))
            if found is not None:  # a jump is two of half the distance
                half = found.join(self.above[k].select("id", "up"), "id")
                here = here.unionByName(found).unionByName(half.select(F.col("up").alias("id"), "lightest"))
                here = here.groupBy("id").agg(F.min("lightest").alias("lightest"))
            found, _ = self.work.write(here, f"over_{k}")
        return found


def _first_crossing(vertices: pd.DataFrame, paths: pd.DataFrame) -> pd.DataFrame:
    """The first of the ``paths`` over every edge within the parts of one block.

    A path from outside a part begins where it comes in: at the last vertex of the part
    that a walk of the whole tree has entered and not left when it gets to the path's end.
    """
    vertices = vertices.sort_values(["part", "enter"], ignore_index=True)
    names, part = np.unique(vertices["part"], return_inverse=True)
    ids, parents, n = vertices["id"].to_numpy(), vertices["parent"].to_numpy(), len(vertices)
    by_id = np.argsort(ids)
    at = by_id[np.minimum(np.searchsorted(ids, parents, sorter=by_id), n - 1)]
    inside = (ids[at] == parents) & (part[at] == part)
    up = np.where(inside, at, np.arange(n))

    # All steps into and out of a vertex, part by part, and the vertex where each one leads.
    enter, leave = vertices["enter"].to_numpy(), vertices["leave"].to_numpy()
    left = leave > 0  # roots are never left
    last = max(int(column.max()) for column in (enter, leave, paths["one"], paths["two"]) if len(column)) + 1
    steps = np.concatenate([part * last + enter, (part * last + leave)[left]])
    leads = np.concatenate([np.arange(n), up[left]])
    order = np.argsort(steps)
    steps, leads = steps[order], leads[order]
    entrances = np.searchsorted(part, np.arange(len(names)))
    of_path = np.searchsorted(names, paths["part"])

    def comes_in(end: str) -> np.ndarray:
        step = np.searchsorted(steps, of_path * last + paths[end].to_numpy(), side="right") - 1
        found = leads[np.maximum(step, 0)]
        return np.where((step >= 0) & (part[found] == of_path), found, entrances[of_path])

    ends = pd.DataFrame({"one": comes_in("one"), "two": comes_in("two"), "row": np.arange(len(paths))})
    rank = np.lexsort([paths["hi"], paths["lo"], paths["weight"]])
    ends = ends.iloc[rank]
    ends = ends[ends["one"] != ends["two"]]
    top, above, first = list(range(n)), up.tolist(), [-1] * n  # top: the end of the crossed edges above a vertex

    def highest(v: int) -> int:
        while top[v] != v:
            top[v] = v = top[top[v]]
        return v

    for a, b, row in zip(ends["one"].tolist(), ends["two"].tolist(), ends["row"].tolist()):
        a, b = highest(a), highest(b)
        while a != b:
            if a < b:
                a, b = b, a
            first[a], top[a] = row, above[a]
            a = highest(a)
    first = np.array(first)
    crossed = first >= 0
    new = paths.iloc[first[crossed]]
    return pd.DataFrame(
        {
            "lo": np.minimum(ids, parents)[crossed],
            "hi": np.maximum(ids, parents)[crossed],
            "new_lo": new["lo"].to_numpy(),
            "new_hi": new["hi"].to_numpy(),
            "new_weight": new["weight"].to_numpy(),
        }
    )


def lightest_across(paths: TreePaths, pairs: DataFrame, work: WorkDir) -> DataFrame:
    """``lo, hi, new_lo, new_hi, new_weight``: the forest edges on the paths between ``pairs(lo, hi, weight)``.

    Each comes with the first pair, by weight and ends, whose path crosses it.
    """
    pairs, m = work.write(pairs.select("lo", "hi", "weight"), "pairs", F.count(F.lit(1)).alias("n"))
    for end in ("lo", "hi"):
        table = paths.places.select("id", F.col("enter").alias(f"{end}_enter"), F.col("part").alias(f"{end}_part"))
        pairs = split_lookup(pairs, end, table, work, f"pairs_{end}", m["n"], paths.min_hot)
    pairs, _ = work.write(pairs, "pairs_placed")
    edge = F.struct(*EDGE)

    # From part to part.
    outer = pairs.where("lo_part != hi_part").groupBy(F.least("lo_part", "hi_part").alias("lo"), F.greatest("lo_part", "hi_part").alias("hi"))
    parts = paths.part_places
    climb = Climb(parts, work.child("climb"), paths.min_hot)
    *far, last = climb.jumps(outer.agg(F.min(edge).alias("weight"))) if climb.n else [None]
    ways = []  # part, one, two, far, edge: paths by the numbers of their ends
    over = None
    if last is not None:
        numbers = parts.select("id", "parent", "enter")
        beyond = climb.lightest_beyond(far).select("id", F.col("lightest.weight").alias("edge"))
        ways.append(beyond.join(numbers, "id").select(F.col("parent").alias("part"), F.col("enter").alias("one"), F.lit(0).cast("long").alias("two"), "edge"))
        met = last.join(numbers, "id").groupBy("lo", "hi").agg(
            F.first("parent").alias("part"), F.min("enter").alias("one"), F.max("enter").alias("two"), F.first("weight").alias("edge")
        )
        ways.append(met.where("one != two").select("part", "one", "two", "edge"))
        over = beyond.unionByName(last.select("id", F.col("weight").alias("edge"))).groupBy("id").agg(F.min("edge").alias("edge"))
        over = over.join(parts, "id").select("lo", "hi", F.col("edge.lo").alias("new_lo"), F.col("edge.hi").alias("new_hi"), F.col("edge.weight").alias("new_weight"))

    # Within parts.  Of the paths from one vertex to another part, one is enough.
    here = [way.select("*", F.lit(None).cast("long").alias("far")) for way in ways]
    here.append(pairs.where("lo_part = hi_part").select(F.col("lo_part").alias("part"), F.col("lo_enter").alias("one"), F.col("hi_enter").alias("two"), edge.alias("edge"), F.lit(None).cast("long").alias("far")))
    for a, b in (("lo", "hi"), ("hi", "lo")):
        here.append(
            pairs.where("lo_part != hi_part").select(
                F.col(f"{a}_part").alias("part"), F.col(f"{a}_enter").alias("one"), F.col(f"{b}_enter").alias("two"), edge.alias("edge"), F.col(f"{b}_part").alias("far")
            )
        )
    every = here[0]
    for more in here[1:]:
        every = every.unionByName(more)
    blocks = max(1, -(-paths.places.count() // paths.most))
    block = F.pmod(F.xxhash64("part"), F.lit(blocks)).alias("block")
    every = every.select(block, "*").repartition("block")
    every = every.groupBy("block", "part", "one", "far", F.when(F.col("far").isNull(), F.col("two")).alias("inner")).agg(F.min(F.struct("edge", "two")).alias("first"))
    every = every.select("block", "part", "one", "first.two", "first.edge.*")
    vertices = paths.places.select(block, "*")
    crossed = vertices.groupBy("block").cogroup(every.groupBy("block")).applyInPandas(_first_crossing, CROSSED)
    return crossed if over is None else crossed.unionByName(over)


def replacement_edges(paths: TreePaths, forest: DataFrame, others: DataFrame, work: WorkDir) -> DataFrame:
    """Every ``forest`` edge with the lightest of the ``others`` that joins the two parts left without it.

    Whatever edge fails, its replacement is the lightest across the gap, and so it
    lies in the minimum spanning forest of the ``others``.  Only that forest's edges
    are followed, at most one per vertex.
    """
    if paths.parts is None:  # no edges at all
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("new_lo", "long"), ("new_hi", "long"), ("new_weight", "double"))]
        return forest.select("lo", "hi", "weight", *nothing)
    spare = boruvka(others.select("lo", "hi", F.col("weight").alias("w")), work.child("spare")).forest
    found = lightest_across(paths, spare.select("lo", "hi", F.col("w").alias("weight")), work.child("crossed"))
    return forest.select("lo", "hi", "weight").join(found, ["lo", "hi"], "left").select("lo", "hi", "weight", "new_lo", "new_hi", "new_weight")


def heaviest_on_paths(paths: TreePaths, pairs: DataFrame) -> DataFrame:
    """``pairs(lo, hi, weight)`` with ``max_lo, max_hi, max_weight``, the last edge of their path by weight and ends.

    Both ends of a pair must lie in one tree, and no pair may occur twice.
    """
    run, work = paths.run, paths.work
    between, m = work.write(pairs.select("lo", "hi", "weight"), "between_0", F.count(F.lit(1)).alias("n"))
    levels: list[DataFrame] = []
    while m["n"]:
        r = run.rounds[len(levels)].round
        chosen = run.work.read(f"pick_r{r}").select("x", F.struct("w", "lo", "hi").alias("edge"))
        joined = chosen.join(run.work.read(f"label_r{r}").select("x", "p"), "x")
        joined, _ = work.write(joined, f"joined_{r}")
        met = between
        for end in ("lo", "hi"):
            table = joined.select(F.col("x").alias("id"), F.col("p").alias(f"{end}_in"), F.col("edge").alias(f"{end}_edge"))
            met = split_lookup(met, end, table, work, f"between_{end}_{r}", m["n"], paths.min_hot)
        ends = F.least("lo_in", "hi_in").alias("next_lo"), F.greatest("lo_in", "hi_in").alias("next_hi")
        kept = [c for c in between.columns if c not in ("lo", "hi")]
        met, _ = work.write(met.select("lo", "hi", *kept, *ends, F.greatest("lo_edge", "hi_edge").alias("edge")), f"met_{r}")
        levels.append(met)
        apart = met.where("next_lo != next_hi").select(F.col("next_lo").alias("lo"), F.col("next_hi").alias("hi")).distinct()
        between, m = work.write(apart, f"between_{r}", F.count(F.lit(1)).alias("n"))
    if not levels:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("max_lo", "long"), ("max_hi", "long"), ("max_weight", "double"))]
        return between.select("lo", "hi", "weight", *nothing)
    found = levels.pop()
    for r in reversed(range(len(levels))):
        further = found.select(F.col("lo").alias("next_lo"), F.col("hi").alias("next_hi"), F.col("edge").alias("further"))
        found = levels[r].join(further, ["next_lo", "next_hi"], "left").withColumn("edge", F.greatest("edge", "further")).drop("further")
    return found.select("lo", "hi", "weight", F.col("edge.lo").alias("max_lo"), F.col("edge.hi").alias("max_hi"), F.col("edge.w").alias("max_weight"))
