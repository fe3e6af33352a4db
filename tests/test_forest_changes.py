"""Changes between versions of text graphs against a forest per version in plain Python."""

import os

import pytest

from spanforest.jobs.text_graphs import forest_changes
from spanforest.sources.adjacency import parse_lines

from .kruskal import kruskal


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_lead_from_one_forest_to_the_next(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    landed = spark.read.parquet(f"{data}/adjacency_versions.parquet").dropDuplicates(["file_name", "landed_at", "line_no"])
    graphs = {}
    for r in parse_lines(landed, dedupe=False).collect():
        heads, arcs = graphs.setdefault((r.file_name, r.landed_at), (set(), []))
        if r.status == "ok":
            heads.add(r["head"])
            arcs += [(r["head"], i["dst"], i["weight"]) for i in r["items"]]
    want = set()
    previous = None, {}
    for name, landed_at in sorted(graphs):
        heads, arcs = graphs[name, landed_at]
        forest = {e[:2]: e[2] for e in kruskal(heads, [a for a in arcs if a[1] in heads and a[2] == a[2]])}
        if previous[0] == name:
            old = previous[1]
            want |= {(name, landed_at, "added", *e, forest[e]) for e in forest.keys() - old.keys()}
            want |= {(name, landed_at, "removed", *e, old[e]) for e in old.keys() - forest.keys()}
        previous = name, forest
    found = forest_changes(spark, data).collect()
    assert want and len(found) == len(want) and {tuple(r) for r in found} == want
