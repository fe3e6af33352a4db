"""Arc validation: quarantine what the forest job cannot use.

A valid arc has non-null endpoints that are both vertices and a weight that
is neither null nor NaN.  Infinite, zero and negative weights, loops and
repeated ids are ordinary.  The first failing test names the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforest.graph import Graph, vertex_ids_of

NULL_ENDPOINT = "null_endpoint"
UNKNOWN_ENDPOINT = "unknown_endpoint"
NULL_WEIGHT = "null_weight"
NAN_WEIGHT = "nan_weight"

RAISE = "raise"
DROP = "drop"

# Unknown endpoint ids are broadcast up to this many rows (8 bytes each).
MAX_BROADCAST_IDS = 2_000_000


class InvalidArcsError(ValueError):
    """Raised when arcs fail validation and the job runs in raise mode."""


def unknown_endpoints(graph: Graph) -> DataFrame:
    """Ids used by arcs that are not vertices.

    Both sides are distinct id sets (the arcs' endpoints are de-duplicated
    with partial aggregation first), so no key is hot in this join however
    many arcs a hub vertex has.
    """
    return vertex_ids_of(graph.edges).join(graph.vertex_ids(), "id", "left_anti")


def stored_unknown_endpoints(graph: Graph, work) -> DataFrame:
    """``unknown_endpoints``, written once and marked for broadcast where their number allows it."""
    unknown, m = work.write(unknown_endpoints(graph), "unknown_endpoints", F.count(F.lit(1)).alias("n"))
    return F.broadcast(unknown) if m["n"] <= MAX_BROADCAST_IDS else unknown


def tag_arcs(graph: Graph, work=None) -> DataFrame:
    """Every arc with a ``reason`` column, null for valid arcs.

    Endpoint membership is decided against the (usually tiny) set of
    unknown endpoint ids rather than against the whole vertex table.  With
    a ``work`` folder that set is written and counted; when it has at most
    ``MAX_BROADCAST_IDS`` rows it is broadcast, so the arcs are tagged
    without any shuffle.  A larger set is joined by key, where adaptive
    execution splits the partition of a hub vertex.
    """
    unknown = stored_unknown_endpoints(graph, work) if work is not None else unknown_endpoints(graph)
    bad_src = unknown.select(F.col("id").alias("src"), F.lit(True).alias("_src_unknown"))
    bad_dst = unknown.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_unknown"))
    tagged = graph.edges.join(bad_src, "src", "left").join(bad_dst, "dst", "left")
    reason = (
        F.when(F.col("src").isNull() | F.col("dst").isNull(), F.lit(NULL_ENDPOINT))
        .when(F.col("_src_unknown").isNotNull() | F.col("_dst_unknown").isNotNull(), F.lit(UNKNOWN_ENDPOINT))
        .when(F.col("weight").isNull(), F.lit(NULL_WEIGHT))
        .when(F.isnan("weight"), F.lit(NAN_WEIGHT))
    )
    return tagged.select(*graph.edges.columns, reason.alias("reason"))


def invalid_arcs(graph: Graph) -> DataFrame:
    """The quarantined arcs with their reason."""
    return tag_arcs(graph).where(F.col("reason").isNotNull())


def valid_arcs(graph: Graph, on_invalid: str = RAISE, work=None) -> DataFrame:
    """The arcs that pass validation, all columns unchanged.

    In ``raise`` mode the job first counts invalid arcs (one extra pass) and
    fails if there are any; in ``drop`` mode they are filtered out.
    """
    if on_invalid not in (RAISE, DROP):
        raise ValueError(f"on_invalid must be {RAISE!r} or {DROP!r}")
    tagged = tag_arcs(graph, work)
    if on_invalid == RAISE:
        bad = tagged.where(F.col("reason").isNotNull()).groupBy("reason").count().collect()
        if bad:
            counts = ", ".join(f"{r['reason']}={r['count']}" for r in bad)
            raise InvalidArcsError(f"invalid arcs: {counts}")
    return tagged.where(F.col("reason").isNull()).drop("reason")


def quarantine(graph: Graph, work, on_invalid: str = DROP) -> tuple[DataFrame, DataFrame]:
    """Write invalid and valid arcs apart, each once; return both tables.

    The tagged arcs are computed once and split by two writes of the same
    plan; in ``raise`` mode the job fails after writing the quarantine, so
    the bad rows can be inspected.
    """
    tagged = tag_arcs(graph, work)
    bad, m = work.write(
        tagged.where(F.col("reason").isNotNull()), "quarantine", F.count(F.lit(1)).alias("n")
    )
    if on_invalid == RAISE and m["n"]:
        raise InvalidArcsError(f"{m['n']} invalid arcs, quarantined at {work.table_path('quarantine')}")
    good, _ = work.write(tagged.where(F.col("reason").isNull()).drop("reason"), "clean")
    return bad, good
