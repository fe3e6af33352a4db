"""Hot keys: values that carry a large share of a table's rows.

A key is hot when it occurs at least ``max(min_count, 2 * rows / MAX_HOT_LABELS)``
times, so there are never more than ``MAX_HOT_LABELS`` of them (each row
holds two key values at most) and they can be broadcast.  Counting is one
partially aggregated pass: a hub contributes one row per task to the
shuffle, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforest.plans.boruvka import MAX_HOT_LABELS, MIN_HOT_DEGREE, lookup
from spanforest.plans.iteration import WorkDir


# Parts into which ``spread_join`` deals the rows of every key.
SPREAD = 32


def spread_join(rows: DataFrame, small: DataFrame, key: str, by: list[str]) -> DataFrame:
    """Inner join on ``key`` where a few keys may carry most ``rows``.

    ``small`` has one row per key and is repeated ``SPREAD`` times; the ``rows`` of a
    key are dealt over the copies by a hash of ``by``.
    """
    copies = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(SPREAD)).cast("int"))
    return dealt.join(copies, [key, "_part"]).drop("_part")


def hot_keys(
    df: DataFrame, cols: list[str], work: WorkDir, name: str, min_count: int = MIN_HOT_DEGREE
) -> DataFrame | None:
    """``x`` for every hot value of ``cols`` in ``df``, or ``None`` if there is none."""
    values = df.select(F.explode(F.array(*cols)).alias("x")).where(F.col("x").isNotNull())
    candidates, m = work.write(
        values.groupBy("x").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count),
        f"{name}_hot",
        F.count(F.lit(1)).alias("candidates"),
    )
    if not m["candidates"]:
        return None
    rows = df.count()
    threshold = max(min_count, -(-2 * rows // MAX_HOT_LABELS))
    hot = candidates.where(F.col("n") >= threshold).select("x")
    return hot if hot.limit(1).count() else None


def split_lookup(
    rows: DataFrame, column: str, table: DataFrame, work: WorkDir, name: str, n: int, min_count: int = MIN_HOT_DEGREE
) -> DataFrame:
    """``rows`` with what ``table``, one row per ``id``, says of the id in their ``column``.

    Every such id must be in ``table``.  Hot ids are looked up apart; ``n``, the number
    of ``rows``, saves the search for them where there can be none.
    """
    hot = hot_keys(rows, [column], work, name, min_count) if n >= min_count else None
    keys = hot.withColumnRenamed("x", column) if hot is not None else None
    values = [c for c in table.columns if c != "id"]
    spread = tuple(c for c in rows.columns if c != column)
    return lookup(rows, column, table.withColumnRenamed("id", column), values, [], keys, salt_cols=spread)
