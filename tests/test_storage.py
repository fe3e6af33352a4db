"""Stored graphs, text conversion and quarantine: writes, schema checks and failure modes."""

import os

import pytest
from pyspark.sql import functions as F

from spanforest import Graph, SchemaError, WorkDir
from spanforest.jobs import text_graphs as tg
from spanforest.operators.validate import InvalidArcsError, quarantine
from spanforest.sources.parquet_graph import read_graph_parquet, write_graph_parquet

ARCS = "src bigint, dst bigint, weight double, UniqueID bigint"


def tables(spark):
    big = 9007199254740993
    vertices = spark.createDataFrame([(1, "a"), (2, None), (big, " b ")], "id bigint, label string")
    arcs = spark.createDataFrame(
        [(1, 2, 1.5, 0), (2, 1, 1.5, 1), (1, big, float("nan"), 2), (None, 2, None, 3), (1, 2, 1.5, 0)], ARCS
    )
    return vertices, arcs


def test_round_trip_keeps_every_row(spark, scratch):
    vertices, arcs = tables(spark)
    path = os.path.join(scratch, "g")
    write_graph_parquet(vertices, arcs, path)
    graph = read_graph_parquet(spark, path)
    assert graph.edges.columns == ["src", "dst", "weight", "edge_id"]
    got = sorted((tuple(r) for r in graph.edges.collect()), key=repr)
    want = sorted((tuple(r) for r in arcs.collect()), key=repr)
    assert repr(got) == repr(want)
    assert sorted(r["label"] or "" for r in graph.vertices.collect()) == ["", " b ", "a"]


def test_existing_target_fails_unless_mode_allows(spark, scratch):
    vertices, arcs = tables(spark)
    path = os.path.join(scratch, "g")
    write_graph_parquet(vertices, arcs, path)
    with pytest.raises(FileExistsError):
        write_graph_parquet(vertices, arcs, path)
    write_graph_parquet(vertices, arcs, path, mode="overwrite")


def test_schema_is_checked_on_load(spark, scratch):
    path = os.path.join(scratch, "bad")
    spark.createDataFrame([(1,)], "id int").write.parquet(f"{path}/vertices")
    spark.createDataFrame([(1, 2, 1.0, 0)], ARCS).write.parquet(f"{path}/edges")
    with pytest.raises(SchemaError):
        read_graph_parquet(spark, path)
    path2 = os.path.join(scratch, "bad2")
    spark.createDataFrame([(1,)], "id bigint").write.parquet(f"{path2}/vertices")
    spark.createDataFrame([(1, 2, 1.0)], "src bigint, dst bigint, weight double").write.parquet(f"{path2}/edges")
    with pytest.raises(SchemaError):
        read_graph_parquet(spark, path2)


def test_quarantine_splits_and_raises(spark):
    vertices, arcs = tables(spark)
    graph = Graph.from_stored(vertices, arcs)
    bad, good = quarantine(graph, WorkDir.create(spark))
    assert sorted(r["reason"] for r in bad.collect()) == ["nan_weight", "null_endpoint"]
    assert good.count() + bad.count() == arcs.count()
    with pytest.raises(InvalidArcsError):
        quarantine(graph, WorkDir.create(spark), on_invalid="raise")


def test_text_conversion_refuses_an_existing_target(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "graphs")
    edges = tg.text_to_parquet(spark, data_dir, target)
    per_file = edges.groupBy("file_name").agg(F.min("UniqueID").alias("lo"), F.max("UniqueID").alias("hi"), F.count("*").alias("n"))
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in per_file.collect())
    assert spark.read.parquet(f"{target}/malformed").count() > 0
    with pytest.raises(FileExistsError):
        tg.text_to_parquet(spark, data_dir, target)
