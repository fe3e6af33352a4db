"""Adjacency-list text: one line per vertex, ``head:nbr (w), nbr (w), ...``.

Parsing is a distributed job over a table of landed lines
(``file_name, line_no, line``), each file being a separate graph.  Every
step is a built-in expression: ``split`` and ``regexp_replace`` for the
text, ``filter``/``transform``/``forall`` over the neighbour list and
``try_cast`` for numbers, so nothing runs in Python and one very long hub
line is just a longer array in one row.

Grammar (after removing repeated ``(file_name, line_no)`` rows):

* blank or all-space lines are skipped;
* a line is a head id, optionally followed by ``:`` and a neighbour list;
  a second ``:`` makes it malformed;
* ids are decimal 64-bit integers after trimming white space;
* the list splits on ``,``; empty or all-space items are ignored;
* an item, after deleting ``(`` and ``)`` and trimming, is exactly an id
  and a weight separated by white space; weights are decimal or exponent
  numbers, ``NaN`` or ``Infinity``;
* a well-formed line without items is a neighbourless line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A vertex id: optional sign, decimal digits.
ID_PATTERN = r"^[+-]?[0-9]+$"
# A weight: decimal or exponent number, or NaN / Infinity.
WEIGHT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?Infinity$|^NaN$"
# Weight of the placeholder loop that marks a neighbourless line.
PLACEHOLDER_WEIGHT = 0.1

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"


class MalformedLineError(ValueError):
    """Raised when a landed line cannot be parsed and the job runs in raise mode."""


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _is_id(col: Column) -> Column:
    return col.rlike(ID_PATTERN) & col.try_cast("bigint").isNotNull()


def parse_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parse each distinct ``(file_name, line_no)`` of landed lines.

    Adds ``status`` (ok, blank or malformed), ``head`` and ``items`` (an
    array of ``pos, dst, weight`` structs) to the input columns.  Streams
    remove repeated lines themselves and pass ``dedupe=False``.
    """
    if dedupe:
        lines = lines.dropDuplicates(["file_name", "line_no"])
    cols = lines.columns
    line = F.col("line")
    # Each stage computes its columns once; the optimizer keeps the stages
    # apart because merging them would repeat the regular expressions.
    n_colons = F.size(F.split(line, ":", -1)) - 1
    rest = F.when(n_colons >= 1, F.expr("substr(line, instr(line, ':') + 1)")).otherwise(F.lit(""))
    raw = F.filter(F.split(rest, ",", -1), lambda x: ~x.rlike(r"^\s*$"))

    def item(x):
        tokens = F.split(_strip(F.regexp_replace(x, r"[()]", "")), r"\s+", -1)
        return F.struct(
            F.size(tokens).alias("n"), F.get(tokens, 0).alias("d"), F.get(tokens, 1).alias("w")
        )

    staged = lines.select(
        "*",
        n_colons.alias("_colons"),
        _strip(F.substring_index(line, ":", 1)).alias("_head"),
        F.transform(raw, item).alias("_tokens"),
    )
    well_formed = (
        (F.col("_colons") <= 1)
        & _is_id(F.col("_head"))
        & F.forall(
            "_tokens",
            lambda t: (t["n"] == 2) & _is_id(t["d"]) & t["w"].rlike(WEIGHT_PATTERN),
        )
    )
    status = (
        F.when(line.rlike(r"^\s*$"), F.lit(BLANK))
        .when(well_formed, F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )
    checked = staged.select("*", status.alias("status"))
    items = F.transform(
        "_tokens",
        lambda t, i: F.struct(
            i.alias("pos"), t["d"].try_cast("bigint").alias("dst"), t["w"].try_cast("double").alias("weight")
        ),
    )
    ok = F.col("status") == OK
    return checked.select(
        *cols,
        "status",
        F.when(ok, F.col("_head").try_cast("bigint")).alias("head"),
        F.when(ok, items).alias("items"),
    )


def check_malformed(parsed: DataFrame, on_invalid: str) -> None:
    """Raise on malformed lines unless ``on_invalid`` is ``drop``."""
    if on_invalid == "drop":
        return
    if on_invalid != "raise":
        raise ValueError("on_invalid must be 'raise' or 'drop'")
    bad = parsed.where(F.col("status") == MALFORMED).select("file_name", "line_no").limit(5).collect()
    if bad:
        where = ", ".join(f"{r['file_name']}:{r['line_no']}" for r in bad)
        raise MalformedLineError(f"malformed adjacency lines, e.g. {where}")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: malformed lines exactly as landed."""
    return parsed.where(F.col("status") == MALFORMED).drop("status", "head", "items")


def adjacency_arcs(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per neighbour item: ``file_name, src, dst, weight`` (+ ``keep``)."""
    keep = keep or []
    ok = parsed.where(F.col("status") == OK)
    return ok.select(
        "file_name", *keep, F.col("head").alias("src"), F.explode("items").alias("it")
    ).select("file_name", *keep, "src", "it.dst", "it.weight")


def neighbourless_loops(
    parsed: DataFrame, placeholder_weight: float | None = PLACEHOLDER_WEIGHT, keep: list[str] | None = None
) -> DataFrame:
    """``(head, head, placeholder)`` for every neighbourless line.

    With ``placeholder_weight=None`` no loops are emitted (an empty frame).
    """
    keep = keep or []
    ok = parsed.where((F.col("status") == OK) & (F.size("items") == 0))
    if placeholder_weight is None:
        ok = ok.limit(0)
    return ok.select(
        "file_name",
        *keep,
        F.col("head").alias("src"),
        F.col("head").alias("dst"),
        F.lit(placeholder_weight if placeholder_weight is not None else 0.0).cast("double").alias("weight"),
    )


def adjacency_vertices(parsed: DataFrame) -> DataFrame:
    """Distinct line heads per file; ids seen only as neighbours are not vertices."""
    return (
        parsed.where(F.col("status") == OK)
        .select("file_name", F.col("head").alias("id"))
        .distinct()
    )


def all_arcs(parsed: DataFrame, placeholder_weight: float | None = PLACEHOLDER_WEIGHT) -> DataFrame:
    """Neighbour arcs plus placeholder loops, with ``line_no`` and ``pos``.

    ``pos`` is -1 for a placeholder loop.  ``(file_name, line_no, pos)``
    identifies an arc, which gives a total order for numbering.  Every line is read
    once for both.
    """
    items = F.col("items")
    if placeholder_weight is not None:
        loop = F.struct(F.lit(-1).alias("pos"), F.col("head").alias("dst"), F.lit(float(placeholder_weight)).alias("weight"))
        items = F.when(F.size("items") == 0, F.array(loop)).otherwise(items)
    ok = parsed.where(F.col("status") == OK)
    return ok.select("file_name", "line_no", F.col("head").alias("src"), F.explode(items).alias("it")).select(
        "file_name", "line_no", "it.pos", "src", "it.dst", "it.weight"
    )


def usable_text_edges(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(vertices(file_name, id), edges(file_name, lo, hi, w))`` for a forest.

    An arc is usable if its weight is not NaN and both ends are heads of
    its file; loops are dropped and parallel arcs collapse to the smallest
    weight.
    """
    vertices = adjacency_vertices(parsed)
    arcs = adjacency_arcs(parsed).where(~F.isnan("weight") & (F.col("src") != F.col("dst")))
    # Most ends are heads.  Both sides of the first join hold an id once, and only
    # the few ids that are left over meet the arcs, so a hub is no hot key.
    ends = arcs.select("file_name", F.col("dst").alias("id")).distinct()
    unknown = ends.join(vertices, ["file_name", "id"], "left_anti").withColumnRenamed("id", "dst")
    arcs = arcs.join(unknown, ["file_name", "dst"], "left_anti")
    edges = arcs.groupBy(
        "file_name", F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")
    ).agg(F.min("weight").alias("w"))
    return vertices, edges
