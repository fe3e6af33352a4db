"""Borůvka rounds over edge DataFrames.

The engine works on *collapsed* undirected edges: one row per unordered
vertex pair with columns ``lo < hi`` (original endpoints) and ``w`` (the
pair's weight), optionally grouped by key columns ``by`` so that many
independent graphs (one per file, say) are solved by the same jobs.

One round, all as DataFrame operations:

1. **Choose.** Every edge is seen from both ends; each component label
   ``x`` keeps its lightest edge in ``(w, lo, hi)`` order with
   ``min(struct(...))`` (partial aggregation before the shuffle, so a hub
   label costs no more than any other).  The degree comes from the same
   aggregate and marks hot labels.
2. **Roots.** With a total edge order each tree of chosen edges holds
   exactly one mutual choice.  A window over ``(lo, hi)`` (at most two rows
   per window) finds it; its smaller label becomes the root.  Every other
   label's choice is a forest edge, each edge exactly once.
3. **Pointer jumping.** ``p := p[p]`` by self-join until nothing moves;
   logarithmic in the depth of the trees.  Most steps are cached rather
   than written (their lineage starts at the round's written choices);
   every third step is written, which bounds the plan of the chain.
4. **Contract.** Both endpoints are relabelled by their root, internal
   edges dropped, and only the lightest edge per label pair kept, so the
   graph shrinks geometrically.  After the first round of a sparse graph few
   pairs have several edges; they then stay until the second, which saves
   moving every edge once more.  Hot labels are looked up through a
   broadcast of bounded size and their rows are salted over many shuffle
   partitions.
5. **Cut lineage.** The next round's edges are written as Parquet.

Only counts reach the driver, through ``DataFrame.observe`` on the writes.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanforest.plans.iteration import WorkDir

# Labels with more incident edges than this are treated as hot (at least;
# the effective bound also grows with the edge count, see _hot_degree).
MIN_HOT_DEGREE = 100_000
# At most this many labels are ever hot in a round, which bounds the
# broadcast of their new labels.
MAX_HOT_LABELS = 1024
# Shuffle salt buckets for the rows of one hot label.
HOT_SALT_BUCKETS = 64
# Label maps of this many rounds are composed in one plan before a write.
COMPOSE_WRITE_EVERY = 8
# With this many label pairs per edge or more, the first round's parallel edges stay.
SPARSE_PAIRS = 4
# A self-join step refers to its input twice, so a chain of cached steps
# doubles the plan each time; writing every third step bounds it.
WRITE_EVERY_JUMPS = 3


@dataclass
class RoundStat:
    round: int
    edges_added: int
    edges_left: int
    jumps: int
    seconds: float


@dataclass
class ForestRun:
    """The outcome of ``boruvka``: forest edges tagged by round."""

    forest: DataFrame
    rounds: list[RoundStat] = field(default_factory=list)
    work: WorkDir | None = None
    edges: DataFrame | None = None  # the first round's table, if kept
    compose: Callable[..., DataFrame | None] | None = None

    @cached_property
    def labels(self) -> DataFrame | None:
        """``by, id, root`` for every vertex with an edge, if the rounds' labels were kept."""
        return self.compose() if self.compose is not None else None

    def light_labels(self, light: Column) -> DataFrame | None:
        """``by, id, root`` as if the forest had only its ``light`` edges; vertices without one are left out.

        ``light`` is a condition on the weight ``w`` that holds up to some weight.  What
        a label chose is its lightest way out, so it stays alone if that is too heavy.
        """
        return self.compose(light=light)


def _hot_degree(n_edges: int, min_hot_degree: int) -> int:
    # Each edge adds 2 to the degree sum, so at most 2|E|/T labels reach T.
    return max(min_hot_degree, -(-2 * n_edges // MAX_HOT_LABELS))


def _choose(edges: DataFrame, by: list[str], hot_degree: int) -> DataFrame:
    """Each label's lightest edge, its parent pointer and its degree.

    In the first round (no columns ``a, b``) every vertex is its own label.  The edges
    of one vertex are then in the order of ``(w, y)``, and the pair follows from ``x, y``.
    """
    single = "a" not in edges.columns
    a, b = ("lo", "hi") if single else ("a", "b")
    cols = ["w"] if single else ["w", "lo", "hi"]
    fwd = edges.select(*by, F.col(a).alias("x"), F.col(b).alias("y"), *cols)
    rev = edges.select(*by, F.col(b).alias("x"), F.col(a).alias("y"), *cols)
    pair = [F.least("x", "m.y").alias("lo"), F.greatest("x", "m.y").alias("hi")] if single else ["m.lo", "m.hi"]
    best = (
        fwd.unionByName(rev)
        .groupBy(*by, "x")
        .agg(
            F.min(F.struct(*cols, "y")).alias("m"),
            F.count(F.lit(1)).alias("deg"),
        )
        .select(*by, "x", "m.w", *pair, "m.y", "deg")
    )
    both = Window.partitionBy(*by, "lo", "hi")
    mutual = (F.count(F.lit(1)).over(both) == 2) & (F.col("x") == F.min("x").over(both))
    return best.select(
        *by,
        "x",
        F.when(mutual, F.col("x")).otherwise(F.col("y")).alias("p"),
        "w",
        "lo",
        "hi",
        (F.col("deg") >= hot_degree).alias("hot"),
    )


def lookup(
    df: DataFrame,
    key: str,
    table: DataFrame,
    values: list[str],
    by: list[str],
    hot_keys: DataFrame | None = None,
    salt_cols: tuple[str, ...] = ("lo", "hi"),
) -> DataFrame:
    """Add ``values`` from ``table`` (unique per ``by + key``) to every row of ``df``.

    ``hot_keys`` (columns ``by + key``, bounded in size by the caller) names
    keys that carry very many rows of ``df``.  Their table rows are
    broadcast, and their ``df`` rows get a salt, so the shuffle that serves
    the other keys spreads them over many partitions instead of sending
    them all to one task.  Every key of ``df`` must be in ``table``.
    """
    if hot_keys is None:
        return df.join(table.select(*by, key, *values), [*by, key])
    hot_rows = F.broadcast(
        table.join(F.broadcast(hot_keys.select(*by, key)), [*by, key], "left_semi").select(
            *by, key, *[F.col(v).alias(f"_hot_{v}") for v in values], F.lit(True).alias("_hot")
        )
    )
    salt = (
        F.when(F.col("_hot").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*salt_cols), F.lit(HOT_SALT_BUCKETS)) + 1)
    )
    flagged = df.join(hot_rows, [*by, key], "left").withColumn("_salt", salt)
    cold = table.select(*by, key, *values).withColumn("_salt", F.lit(0))
    joined = flagged.join(cold, [*by, key, "_salt"], "left")
    return joined.select(
        *df.columns, *[F.coalesce(F.col(f"_hot_{v}"), F.col(v)).alias(v) for v in values]
    )


def _jump(parents: DataFrame, by: list[str], hot_keys: DataFrame | None = None) -> DataFrame:
    """One pointer-jumping step: every unfinished label moves to its grandparent.

    ``final`` marks rows whose parent is known to be a root.  A row takes
    its parent's parent and its parent's flag, so the flags stay true
    statements and the loop ends as soon as every row is final, without a
    last step that moves nothing.  A label's children all chose an edge of
    that label, so a parent with very many children is a hot label; those
    are looked up through ``hot_keys``.
    """
    up = parents.select(
        *by, F.col("x").alias("p"), F.col("p").alias("pp"), F.col("final").alias("pfinal")
    )
    keys = hot_keys.select(*by, F.col("x").alias("p")) if hot_keys is not None else None
    moved = lookup(parents.where("not final"), "p", up, ["pp", "pfinal"], by, keys, salt_cols=("x",))
    return parents.where("final").unionByName(moved.select(*by, "x", F.col("pp").alias("p"), F.col("pfinal").alias("final")))


def relabel(
    edges: DataFrame,
    column: str,
    labels: DataFrame,
    by: list[str],
    hot_keys: DataFrame | None = None,
    salt_cols: tuple[str, ...] = ("lo", "hi"),
) -> DataFrame:
    """Replace ``column`` of ``edges`` by its label from ``labels(by, x, p)``.

    ``hot_keys(by, x)`` lists labels that carry very many edges (see
    ``lookup``).
    """
    new = f"_{column}_label"
    table = labels.select(*by, F.col("x").alias(column), F.col("p").alias(new))
    keys = hot_keys.select(*by, F.col("x").alias(column)) if hot_keys is not None else None
    out = lookup(edges, column, table, [new], by, keys, salt_cols)
    return out.drop(column).withColumnRenamed(new, column).select(*edges.columns)


def _contract(edges: DataFrame, labels: DataFrame, by: list[str], hot, keep_parallel: bool = False) -> DataFrame:
    if "a" in edges.columns:
        out = relabel(edges, "a", labels, by, hot)
        out = relabel(out, "b", labels, by, hot)
    else:  # the first round: ends are their own labels
        out = edges
        for end, label in (("lo", "a"), ("hi", "b")):
            table = labels.select(*by, F.col("x").alias(end), F.col("p").alias(label))
            keys = hot.select(*by, F.col("x").alias(end)) if hot is not None else None
            out = lookup(out, end, table, [label], by, keys)
    out = out.filter(F.col("a") != F.col("b"))
    if keep_parallel:
        return out.select(*by, "a", "b", "w", "lo", "hi")
    return (
        out.groupBy(*by, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.min(F.struct("w", "lo", "hi")).alias("m"))
        .select(*by, "a", "b", "m.w", "m.lo", "m.hi")
    )


def boruvka(
    edges: DataFrame,
    work: WorkDir,
    *,
    by: list[str] | tuple[str, ...] = (),
    keep_labels: bool = False,
    max_rounds: int = 200,
    min_hot_degree: int = MIN_HOT_DEGREE,
    resume: bool = False,
    stop_after: int | None = None,
    on_round=None,
    keep_edges: bool = False,
) -> ForestRun:
    """Minimum spanning forest of collapsed edges by Borůvka rounds.

    ``edges`` has columns ``*by, lo, hi, w`` with ``lo < hi``, one row per
    pair and no null or NaN weight.  The forest is the unique one for the
    edge order ``(w, lo, hi)``.  Any further columns are written once into
    the first round's table, which is then kept and returned as
    ``ForestRun.edges`` (the rounds themselves read only the key columns).
    ``keep_edges`` keeps that table without further columns, too.

    With ``resume=True`` every round leaves a progress record in ``work``
    and a run picks up after the last recorded round; ``stop_after`` ends a
    run early after
    that many rounds (a planned stop, used to hand work over to a later
    run).  ``keep_labels`` also returns ``labels(by, id, root)`` for every
    vertex that has an edge.
    """
    by = list(by)
    stats: list[RoundStat] = []
    start_round = 1
    if resume:
        start_round, stats = _restore_progress(work, by)
    extra = [c for c in edges.columns if c not in (*by, "lo", "hi", "w")]
    keep_first = keep_edges or bool(extra)
    if start_round == 1 and not (resume and work.committed("edges_r1")):
        current, counted = work.write(
            edges.select(*by, "lo", "hi", "w", *extra),
            "edges_r1",
            F.count(F.lit(1)).alias("n"),
        )
        n_edges = counted["n"]
    else:
        current = work.read(f"edges_r{start_round}")
        n_edges = stats[-1].edges_left if stats else current.count()
    first = work.read("edges_r1") if keep_first else None
    current = current.select(*by, *[c for c in ("a", "b") if c in current.columns], "w", "lo", "hi")

    rnd = start_round
    while n_edges > 0:
        if rnd > max_rounds:
            raise RuntimeError(f"no convergence after {max_rounds} rounds")
        if stop_after is not None and rnd > stop_after:
            break
        t0 = time.perf_counter()
        hot_degree = _hot_degree(n_edges, min_hot_degree)
        picks, m = work.write(
            _choose(current, by, hot_degree),
            f"pick_r{rnd}",
            F.sum(F.when(F.col("p") != F.col("x"), 1).otherwise(0)).alias("added"),
            F.sum(F.when(F.col("hot"), 1).otherwise(0)).alias("hot"),
            F.count(F.lit(1)).alias("labels"),
        )
        added, n_hot = int(m["added"] or 0), int(m["hot"] or 0)
        sparse = (m["labels"] - added) ** 2 // 2 >= SPARSE_PAIRS * n_edges

        # Pointer jumping.  Each step is cached rather than written: its
        # lineage reaches back only to this round's written choices, so a lost
        # executor recomputes a few joins, never earlier rounds.
        hot = picks.where("hot").select(*by, "x") if n_hot else None
        parents = picks.select(*by, "x", "p", (F.col("p") == F.col("x")).alias("final"))
        jumps, held, written = 0, [], None
        while True:
            jumps += 1
            step = _jump(parents, by, hot)
            if jumps % WRITE_EVERY_JUMPS == 0:
                name = f"jump_r{rnd}_{jumps}"
                step, m = work.write(step, name, F.sum(F.when(F.col("final"), 0).otherwise(1)).alias("open"))
                open_rows = m["open"]
                if written:
                    work.release(written)
                written = name
            else:
                step = step.persist(StorageLevel.MEMORY_AND_DISK)
                open_rows = step.agg(F.sum(F.when(F.col("final"), 0).otherwise(1))).first()[0]
            for old in held:
                old.unpersist()
            held = [step]
            parents = step
            if not open_rows:
                break
        parents = parents.select(*by, "x", "p")
        nxt, m = work.write(
            _contract(current, parents, by, hot, keep_parallel=rnd == 1 and sparse),
            f"edges_r{rnd + 1}",
            F.count(F.lit(1)).alias("n"),
        )
        n_edges = int(m["n"])
        if keep_labels:
            work.write(parents, f"label_r{rnd}")
        for old in held:
            old.unpersist()
        if written:
            work.release(written)
        stat = RoundStat(rnd, added, n_edges, jumps, time.perf_counter() - t0)
        stats.append(stat)
        # The progress record is written before the round's input is
        # released, so a stop at any point leaves a state a restart can use.
        if resume:
            _save_progress(work, stat)
        if not (rnd == 1 and keep_first):
            work.release(f"edges_r{rnd}")
        current = nxt
        if on_round is not None:
            on_round(stat)
        rnd += 1

    forest = _collect_forest(work, by, [s.round for s in stats], current)
    compose = partial(_compose_labels, work, by, stats, min_hot_degree) if keep_labels else None
    return ForestRun(forest=forest, rounds=stats, work=work, edges=first, compose=compose)


def _collect_forest(
    work: WorkDir, by: list[str], rounds: list[int], template: DataFrame
) -> DataFrame:
    parts = [
        work.read(f"pick_r{r}")
        .filter(F.col("p") != F.col("x"))
        .select(*by, "lo", "hi", "w", F.lit(r).alias("round"))
        for r in rounds
    ]
    if not parts:
        return template.select(*by, "lo", "hi", "w", F.lit(0).alias("round")).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compose_labels(work: WorkDir, by: list[str], stats: list[RoundStat], min_hot: int, light: Column | None = None) -> DataFrame | None:
    """Map each vertex with an edge to its final root.

    Composed from the last round backwards, so the work is the sum of the
    label table sizes, which shrink geometrically.  A root that very many labels
    joined in one round is looked up apart.  With a condition ``light``, labels move
    only along choices that meet it.
    """
    if not stats:
        return None

    def moves(r: int) -> DataFrame:
        step = work.read(f"label_r{r}").select(*by, "x", "p")
        return step if light is None else step.join(work.read(f"pick_r{r}").where(light).select(*by, "x"), [*by, "x"])

    suffix = "" if light is None else f"_{uuid.uuid4().hex[:8]}"
    rounds, joined = [s.round for s in stats], {s.round: s.edges_added for s in stats}
    acc = moves(rounds[-1]).withColumnRenamed("p", "root")
    for r in reversed(rounds[:-1]):
        step = moves(r)
        nxt = acc.select(*by, F.col("x").alias("p"), F.col("root"))
        if joined[r] >= min_hot:
            crowded = F.count(F.lit(1)) >= max(min_hot, -(-2 * joined[r] // MAX_HOT_LABELS))
            hot, _ = work.write(step.groupBy(*by, "p").agg(crowded.alias("hot")).where("hot").drop("hot"), f"hot_roots_r{r}{suffix}")
            found = lookup(step, "p", nxt, ["root"], by, hot, salt_cols=("x",))
        else:
            found = step.join(nxt, [*by, "p"], "left")
        acc = found.select(*by, "x", F.coalesce("root", "p").alias("root"))
        # Each step joins the running map once, so the plan grows linearly;
        # writing every few steps keeps it short without a job per round.
        if r % COMPOSE_WRITE_EVERY == 0:
            acc, _ = work.write(acc, f"compose_r{r}{suffix}")
    return acc.select(*by, F.col("x").alias("id"), "root")


def _save_progress(work: WorkDir, stat: RoundStat) -> None:
    row = [(stat.round, stat.edges_added, stat.edges_left, stat.jumps, stat.seconds)]
    df = work.spark.createDataFrame(
        row, "round int, edges_added long, edges_left long, jumps int, seconds double"
    )
    work.write(df.coalesce(1), f"progress_r{stat.round}")


def _restore_progress(work: WorkDir, by: list[str]) -> tuple[int, list[RoundStat]]:
    """Completed rounds of an earlier run in ``work``, in order.

    A round's progress record is written after its output edges, and a
    round's input is released only after its own record, so the output of
    the last recorded round is always present.
    """
    stats: list[RoundStat] = []
    r = 1
    while work.committed(f"progress_r{r}") and work.committed(f"pick_r{r}"):
        row = work.read(f"progress_r{r}").first()
        stats.append(
            RoundStat(row["round"], row["edges_added"], row["edges_left"], row["jumps"], row["seconds"])
        )
        r += 1
    while stats and not work.committed(f"edges_r{len(stats) + 1}"):
        stats.pop()
    return len(stats) + 1, stats
