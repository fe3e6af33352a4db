"""Connected components by Borůvka contraction.

Components are the trees of a spanning forest, so the same rounds that
build a minimum spanning forest label components: every link gets weight
zero and ties fall to ``(lo, hi)``.  Each round at least halves the number
of labels that still have an edge, so the number of rounds is logarithmic
in the vertex count whatever the diameter, and pointer jumping inside a
round is logarithmic in the tree depth.

The exposed label is the smallest member id, found by one aggregation per
component and a join back that handles giant components through a
broadcast of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanforest.plans.boruvka import MAX_HOT_LABELS, MIN_HOT_DEGREE, boruvka, relabel
from spanforest.plans.iteration import WorkDir


def links_to_edges(links: DataFrame, by: list[str]) -> DataFrame:
    """Distinct undirected non-loop pairs ``lo < hi`` of ``src, dst`` links."""
    return (
        links.where(F.col("src") != F.col("dst"))
        .select(*by, F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
        .distinct()
        .withColumn("w", F.lit(0.0))
    )


def smallest_member_labels(
    vertices: DataFrame,
    roots: DataFrame | None,
    work: WorkDir,
    by: list[str],
    name: str = "components",
    min_hot_size: int = MIN_HOT_DEGREE,
) -> DataFrame:
    """``by, id, component`` for every vertex, labelled by its smallest member.

    ``vertices`` holds ``by, id`` (distinct); ``roots`` holds ``by, id, root``
    for vertices that have an edge.  Vertices without a root are alone.
    """
    if roots is None:
        out = vertices.select(*by, "id", F.col("id").alias("component"))
        return work.write(out, name)[0]
    rooted = vertices.join(roots, [*by, "id"], "left").select(
        *by, "id", F.coalesce("root", "id").alias("root")
    )
    rooted, _ = work.write(rooted, f"{name}_rooted")
    sizes, m = work.write(
        rooted.groupBy(*by, "root").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("n")),
        f"{name}_sizes",
        F.count(F.lit(1)).alias("n_components"),
        F.sum("n").alias("n_vertices"),
    )
    total = int(m["n_vertices"] or 0)
    hot_size = max(min_hot_size, -(-total // MAX_HOT_LABELS))
    table = sizes.select(*by, F.col("root").alias("x"), F.col("component").alias("p"))
    hot = sizes.where(F.col("n") >= hot_size).select(*by, F.col("root").alias("x"))
    has_hot = hot.limit(1).count() > 0
    out = relabel(rooted, "root", table, by, hot if has_hot else None, salt_cols=("id",))
    out, _ = work.write(out.select(*by, "id", F.col("root").alias("component")), name)
    work.release(f"{name}_rooted")
    return out


def connected_components(
    vertices: DataFrame,
    links: DataFrame,
    work: WorkDir,
    *,
    by: list[str] | tuple[str, ...] = (),
    min_hot_degree: int = MIN_HOT_DEGREE,
) -> DataFrame:
    """Label vertices with the smallest id of their component.

    ``vertices``: ``by, id`` (repeats allowed); ``links``: ``by, src, dst``
    whose endpoints are all vertices.  Direction is ignored, loops link
    nothing.
    """
    by = list(by)
    ids = vertices.select(*by, "id").distinct()
    run = boruvka(
        links_to_edges(links, by), work.child("components"), by=by, keep_labels=True, min_hot_degree=min_hot_degree
    )
    return smallest_member_labels(ids, run.labels, work, by, min_hot_size=min_hot_degree)
