"""Cheapest repair of damaged conversations, however long one of them is.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Each turn can be kept, given the
other role, or deleted, and an empty turn can be inserted anywhere.  Finding the
cheapest edits is a shortest path through four states (a Viterbi search), where
the cost of finishing from a state depends on all later turns.

Long conversations are cut into chunks that are searched at the same time:

1. Every chunk is searched backwards from a guess of the costs behind it.
2. The costs that this gives at a chunk's front are what the chunk before it
   should have started from.  Where they differ from its guess by more than a
   constant, that chunk is searched again.  This repeats until no chunk meets new
   costs; a constant changes no choice.
3. The chunks' results are stitched from back to front for the costs and from
   front to back for the states, and each chunk then writes its edits.  Of equally
   cheap edits the alphabetically first letters win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanforest.plans.iteration import WorkDir

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: nothing yet, after system, after user, after assistant.
STATES = range(4)
FOLLOWING = (2, 2, 3, 2)  # the state after the user or assistant turn that a state waits for
ROLES = {2: "user", 3: "assistant"}
# Where a kept turn leads, by the initial of its role.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
INITIALS = "sua "  # a turn's code: place of its initial here, plus TRUNCATED_CODE, or DOOMED
TRUNCATED_CODE, DOOMED = 4, 8

MOST_TURNS = 10_000
SPACE = " \t\n\x0b\x0c\r"
SEEN_SPLITS = 64  # parts of one repeated turn's occurrences

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[float]) -> list[float]:
    """The cheapest way on from each state if turns may be inserted first."""
    once = [COSTS[INSERT] + costs[FOLLOWING[q]] for q in STATES]
    twice = [COSTS[INSERT] + once[FOLLOWING[q]] for q in STATES]
    return [min(x) for x in zip(costs, once, twice)]


END: Costs = tuple(int(x) for x in _with_inserts([0, np.inf, np.inf, 0]))
_TAIL = {0: "", 1: INSERT * 2, 2: INSERT, 3: ""}


def _moves(code: int, state: int) -> list[tuple[str, int, int]]:
    """``(edit, cost, next state)`` of everything that can happen to a turn."""
    moves = [(DELETE, COSTS[DELETE], state)]
    if code != DOOMED:
        extra = TRUNCATED_COST if code >= TRUNCATED_CODE else 0
        kept = KEPT.get(INITIALS[code % TRUNCATED_CODE], {}).get(state)
        if kept is not None:
            moves.append((KEEP, COSTS[KEEP] + extra, kept))
        moves.append((REROLE, COSTS[REROLE] + extra, FOLLOWING[state]))
    return moves


@lru_cache(maxsize=100_000)
def _before(code: int, after: Costs) -> Costs:
    """Costs in front of a turn from those behind it, less their minimum."""
    costs = _with_inserts([min(cost + after[q] for _, cost, q in _moves(code, state)) for state in STATES])
    return tuple(x - min(costs) for x in costs)


@lru_cache(maxsize=400_000)
def _edits(code: int, after: Costs, state: int) -> tuple[str, int]:
    """The first of the cheapest edits of one turn, inserts before it included, and the state they lead to."""
    costs = _with_inserts([min(cost + after[q] for _, cost, q in _moves(code, s)) for s in STATES])
    done = ""
    while True:
        best = [(edit, q) for edit, cost, q in _moves(code, state) if cost + after[q] == costs[state]]
        if COSTS[INSERT] + costs[FOLLOWING[state]] == costs[state]:
            best.append((INSERT, FOLLOWING[state]))
        edit, state = min(best)
        done += edit
        if edit != INSERT:
            return done, state


def _search(codes: list[int], after: Costs) -> list[Costs]:
    """Costs behind every turn of a chunk, and in front of the first as the last item."""
    found = [after]
    for code in reversed(codes):
        found.append(_before(code, found[-1]))
    return found


def _trace(codes: list[int], costs: list[Costs], state: int) -> tuple[list[str], int]:
    """The edits of every turn of a chunk entered in ``state``, and the state at its end."""
    done = []
    for i, code in enumerate(codes):
        edits, state = _edits(code, costs[len(codes) - 1 - i], state)
        done.append(edits)
    return done, state


def _faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of ``copies``, first ``fault`` and ``code``.

    Equal turns are counted before they move, and the occurrences of one text at
    many places are looked up in parts, so neither gathers in one task.
    """
    said = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    told = said.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    name = F.concat_ws(":", F.length("role"), "role", F.coalesce(F.col("conv_id").cast("string"), F.lit("?")), "text")
    keyed = told.withColumns(
        {
            "same": F.sha2(name, 256),
            "part": F.pmod(F.xxhash64("turn"), F.lit(SEEN_SPLITS)),
            "place": F.struct(F.col("turn").isNotNull(), F.col("turn")),
        }
    )
    of_text = Window.partitionBy("same")
    seen = (
        keyed.groupBy("same", "part")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("same", "part", F.min("first").over(of_text).alias("first"), F.sum("n").over(of_text).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    end = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = (
        F.when(end == "", BLANK)
        .when(F.col("place") > F.col("first"), DUPLICATE)
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    initial = F.greatest(F.instr(F.lit(INITIALS[:3]), F.left("role", F.lit(1))), F.lit(0))
    initial = F.when((F.col("role") == "") | (initial == 0), F.lit(len(INITIALS) - 1)).otherwise(initial - 1)
    code = F.when(F.col("fault").isin(BLANK, DUPLICATE), F.lit(DOOMED)).otherwise(
        initial + F.when(F.col("fault") == TRUNCATED, F.lit(TRUNCATED_CODE)).otherwise(F.lit(0))
    )
    found = keyed.join(seen, ["same", "part"], "left").withColumn("fault", fault)
    return found.select("conv_id", "turn", "role", "text", "copies", "fault", code.cast("int").alias("code"))


def _chunks(turns: DataFrame, work: WorkDir, most_turns: int) -> DataFrame:
    """Consecutive turns of a conversation as one row each, in chunks numbered upwards, written once.

    Ranges of turns are dealt out, so a very long conversation spreads over many
    tasks.  Turns with equal ``turn`` follow in the order of role and text.
    """
    found = _faults(turns)
    inner = T.ArrayType(T.StructType(found.drop("conv_id", "code").schema.fields))
    schema = T.StructType(
        [
            found.schema["conv_id"],
            T.StructField("chunk", T.LongType()),
            T.StructField("codes", T.ArrayType(T.IntegerType())),
            T.StructField("turns", inner),
        ]
    )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            ends = pc.run_end_encode(batch.column("conv_id")).run_ends.to_numpy()
            starts = np.union1d(np.append(0, ends[:-1]), np.arange(0, batch.num_rows, most_turns))
            offsets = pa.array(np.append(starts, batch.num_rows), pa.int32())
            names = [f.name for f in inner.elementType.fields]
            rows = pa.StructArray.from_arrays([batch.column(name) for name in names], names)
            columns = [
                batch.column("conv_id").take(pa.array(starts)),
                pa.array(chunk + np.arange(len(starts))),
                pa.ListArray.from_arrays(offsets, batch.column("code")),
                pa.ListArray.from_arrays(offsets, rows),
            ]
            chunk += len(starts)
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "chunk", "codes", "turns"])

    ranges = ["conv_id", "turn", "role", F.left("text", F.lit(64))]
    ordered = found.repartitionByRange(*ranges).sortWithinPartitions("conv_id", "turn", "role", "text")
    return work.write(ordered.mapInArrow(gather, schema), "chunks")[0]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each chunk from the costs behind it: the costs before it, and its last state by its first."""
    for batch in batches:
        before, exits = [], []
        for codes, after in zip(batch.column("codes").to_pylist(), batch.column("after").to_pylist()):
            costs = _search(codes, tuple(after))
            before.append(costs[-1])
            exits.append([_trace(codes, costs, state)[1] for state in STATES])
        kind = pa.list_(pa.int32())
        columns = [batch.column("chunk"), batch.column("after"), pa.array(before, kind), pa.array(exits, kind)]
        yield pa.RecordBatch.from_arrays(columns, ["chunk", "after", "before", "exits"])


def _stitched(found: pd.DataFrame) -> pd.DataFrame:
    """Which costs hold behind each chunk of one conversation, and the state in which it is entered."""
    known = {(r.chunk, tuple(r.after)): r for r in found.itertuples()}
    after, chosen = END, []
    for chunk in sorted(set(found.chunk), reverse=True):
        chosen.append(known[chunk, after])
        after = tuple(chosen[-1].before)
    rows, state = [], 0
    for r in reversed(chosen):
        rows.append((r.chunk, r.after, state, r is chosen[0]))
        state = r.exits[state]
    return pd.DataFrame(rows, columns=["chunk", "after", "entered", "last"])


def _fixed_up(chunks: DataFrame, work: WorkDir) -> DataFrame | None:
    """``chunk, after, entered, last`` for conversations of several chunks, or ``None`` without any."""
    in_order = Window.partitionBy("conv_id").orderBy("chunk")
    places = chunks.select("conv_id", "chunk", F.lead("chunk").over(in_order).alias("next"), F.lag("chunk").over(in_order).alias("previous"))
    long, m = work.write(places.where("next is not null or previous is not null"), "long", F.count(F.lit(1)).alias("n"))
    if not m["n"]:
        return None
    codes = chunks.select("chunk", "codes").join(long.select("chunk"), "chunk")
    wanted = long.select("chunk", F.array(*map(F.lit, END)).alias("after"))
    known, passes = None, 0
    while True:
        schema = "chunk long, after array<int>, before array<int>, exits array<int>"
        found, m = work.write(
            codes.join(wanted, "chunk").select("chunk", "codes", "after").mapInArrow(_searched, schema),
            f"pass_{passes}",
            F.count(F.lit(1)).alias("n"),
        )
        known = found if known is None else known.unionByName(found)
        if not m["n"]:
            break
        fronts = found.select(F.col("chunk").alias("next"), F.col("before").alias("after"))
        fresh = long.select("chunk", "next").join(fronts, "next").select("chunk", "after").distinct()
        wanted = fresh.join(known.select("chunk", "after"), ["chunk", "after"], "left_anti")
        passes += 1
    by_conversation = known.join(long.select("conv_id", "chunk"), "chunk").groupBy("conv_id")
    return by_conversation.applyInPandas(_stitched, "chunk long, after array<int>, entered int, last boolean")


_EDIT = "chunk long, step long, edit string, times long, fault string, turn long, old_role string, role string, text string"


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every edit of every chunk as a row of its own."""
    names = [part.split()[0] for part in _EDIT.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 3)
    for batch in batches:
        own, rows = [], []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
            ids = batch.column("conv_id").take(pa.array(own, pa.int64()))
            own.clear()
            rows.clear()
            return pa.RecordBatch.from_arrays([ids, *columns], ["conv_id", *names])

        for i in range(batch.num_rows):
            chunk, codes, turns, after, state, last = (batch.column(j)[i] for j in range(1, 7))
            chunk, codes, state, step = chunk.as_py(), codes.as_py(), state.as_py(), 0
            edits, end = _trace(codes, _search(codes, tuple(after.as_py())), state)
            if last.as_py():
                edits.append(_TAIL[end])
            for at, done in enumerate(edits):
                turn = turns[at].as_py() if at < len(codes) else None
                for edit in done:
                    if edit == INSERT:
                        state = FOLLOWING[state]
                        rows.append((chunk, step, edit, 1, None, None, None, ROLES[state], ""))
                    else:
                        role, text = turn["role"], turn["text"]
                        if edit == KEEP:
                            state = KEPT[role[0]][state]
                        elif edit == REROLE:
                            state = FOLLOWING[state]
                            role = ROLES[state]
                        else:
                            role = text = None
                        rows.append((chunk, step, edit, 1, turn["fault"], turn["turn"], turn["role"], role, text))
                    step += 1
                if turn and turn["copies"] > 1:
                    fault = BLANK if turn["fault"] == BLANK else DUPLICATE
                    rows.append((chunk, step, DELETE, turn["copies"] - 1, fault, turn["turn"], turn["role"], None, None))
                    step += 1
                own.extend([i] * (len(rows) - len(own)))
                if len(rows) >= 2000:
                    yield flush()
        if rows:
            yield flush()


def repair_conversations(turns: DataFrame, work: WorkDir, most_turns: int = MOST_TURNS) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` sound.

    ``turns`` holds ``conv_id, turn, role, text``.  A turn's first fault counts:
    ``blank`` (white space only) and ``duplicate`` (role and text came before)
    turns must go, and a ``truncated`` one (no ``.``, ``!`` or ``?`` at its end)
    costs extra if it stays.  Turns are taken in ascending order of ``turn``, nulls
    first, then of role and text.

    Returns one row per edit, ordered by ``chunk`` and ``step`` within
    ``conv_id``: ``edit`` (K, R, D or I), ``times`` it is repeated, ``fault``,
    ``turn`` and ``old_role`` (null for inserts), and the new ``role`` and ``text``
    (null for deletions).  A null role or text counts as one space, rows without a
    ``conv_id`` are one conversation, and an empty table gives no rows.
    """
    chunks = _chunks(turns, work, most_turns)
    short = {"after": F.array(*map(F.lit, END)), "entered": F.lit(0), "last": F.lit(True)}
    long = _fixed_up(chunks, work)
    if long is None:
        found = chunks.withColumns(short)
    else:
        names = {name: F.coalesce(F.col(name), value) for name, value in short.items()}
        found = chunks.join(long, "chunk", "left").withColumns(names)
    schema = T.StructType([chunks.schema["conv_id"], *T.StructType.fromDDL(_EDIT).fields])
    return found.select("conv_id", "chunk", "codes", "turns", *short).mapInArrow(_written, schema)


_REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


class _Report:
    """Running figures of one conversation, fed edit by edit."""

    def __init__(self):
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.latest = None
        self.distinct = self.illegal = self.cost = 0
        self.initial = None
        self.audit: list[str] = []
        self.lines, self.digest = 0, hashlib.sha256()

    def add(self, edit, times, fault, turn, old_role, role, text) -> None:
        self.audit.append(edit * times)
        self.cost += times * COSTS[edit]
        if edit != INSERT:
            if fault:
                self.faults[fault] += times
                self.cost += TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
            if turn is not None and turn != self.latest:
                self.first = turn if self.first is None else self.first
                self.latest = turn
                self.distinct += 1
            initial = old_role[:1]
            if self.initial is not None:
                self.illegal += self.initial + initial not in ("su", "ua", "au")
            self.illegal += times - 1
            self.initial = initial
        if role is not None:
            self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other, both before
    the repair.  ``audit`` joins the edits' letters, and ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines.  A digest needs its lines in
    order, so each conversation streams through one task, which holds the letters
    but never the texts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows, current, report = [], [], None, None
        kinds = (*[pa.int64()] * 6, pa.string(), pa.string())
        names = ["conv_id", *(part.split()[0] for part in _REPORT.split(", "))]
        kind = None

        def flush() -> pa.RecordBatch:
            columns = [pa.array(ids, kind), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds))]
            ids.clear()
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or conv_id != current:
                    if report:
                        ids.append(current)
                        rows.append(report.row())
                    current, report = conv_id, _Report()
                report.add(*edit)
            if len(rows) >= 1000:
                yield flush()
        if report:
            ids.append(current)
            rows.append(report.row())
            yield flush()

    schema = T.StructType([edits.schema["conv_id"], *T.StructType.fromDDL(_REPORT).fields])
    columns = ["conv_id", "edit", "times", "fault", "turn", "old_role", "role", "text"]
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "step")
    return ordered.select(*columns).mapInArrow(scan, schema)
