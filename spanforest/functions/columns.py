"""Column expressions shared by the operators.

All are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; the library has no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lo(src: str = "src", dst: str = "dst") -> Column:
    """Smaller endpoint of an arc, naming its undirected edge."""
    return F.least(F.col(src), F.col(dst))


def hi(src: str = "src", dst: str = "dst") -> Column:
    """Larger endpoint of an arc, naming its undirected edge."""
    return F.greatest(F.col(src), F.col(dst))


def usable_weight(weight: str = "weight") -> Column:
    """True for weights an edge order can use: not null and not NaN."""
    return F.col(weight).isNotNull() & ~F.isnan(F.col(weight))


def heavier_of_pair(uid1: str, weight1: str, uid2: str, weight2: str) -> Column:
    """The arc of a two-cycle to delete: the heavier one, else the first.

    ``weight1 < weight2`` follows Spark's ordering (NaN above every number
    and equal to NaN); a null weight makes the test fail, naming ``uid1``.
    """
    return F.when(F.col(weight1) < F.col(weight2), F.col(uid2)).otherwise(F.col(uid1))
