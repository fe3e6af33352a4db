"""Running sums over a whole table in a given order.

A window without a partition would gather all rows in one task.  Here the table is
range-partitioned, each range sums up its own rows, and the totals of the ranges
before it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanforest.plans.iteration import WorkDir


def running_sums(df: DataFrame, order: list[Column | str], sums: dict[str, Column], work: WorkDir, name: str) -> DataFrame:
    """``df`` with a column per entry of ``sums``: its total up to and including each row.

    ``order`` must be total.  Rows are written once, so that they cannot move
    between ranges while the totals are taken.
    """
    tagged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", *[value.alias(f"_{column}") for column, value in sums.items()], F.monotonically_increasing_id().alias("_tag")
    )
    tagged, _ = work.write(tagged, name)
    part = F.shiftright("_tag", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    totals = tagged.groupBy(part.alias("_part")).agg(*[F.sum(f"_{column}").alias(column) for column in sums])
    offsets = totals.select("_part", *[F.sum(column).over(before).alias(f"_{column}_before") for column in sums])
    so_far = Window.partitionBy("_part").orderBy("_tag").rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(
        *df.columns,
        *[
            (F.sum(f"_{column}").over(so_far) + F.coalesce(f"_{column}_before", F.lit(0))).alias(column)
            for column in sums
        ],
    )
