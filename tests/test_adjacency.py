"""Parsing adjacency-list text, line by line."""

import math

import pytest

from spanforest.sources import adjacency as adj

SCHEMA = "file_name string, line_no bigint, line string"


def parse(spark, lines, file_name="g.adj"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return adj.parse_lines(spark.createDataFrame(rows, SCHEMA))


def arcs_of(spark, line):
    parsed = parse(spark, [line])
    status = parsed.first()["status"]
    arcs = [(r["src"], r["dst"], r["weight"]) for r in adj.adjacency_arcs(parsed).collect()]
    return status, sorted(arcs)


@pytest.mark.parametrize(
    "line, arcs",
    [
        ("1:2 (0.5), 3 (0.7)", [(1, 2, 0.5), (1, 3, 0.7)]),
        ("1:2 (0.5), 3 (0.7), ", [(1, 2, 0.5), (1, 3, 0.7)]),
        ("1:2 0.5, 3 7e-1", [(1, 2, 0.5), (1, 3, 0.7)]),
        ("1: 2 (0.5)", [(1, 2, 0.5)]),
        ("1:2 (0.5),", [(1, 2, 0.5)]),
        ("26:26 (1.5),, 2 (2.0)", [(26, 2, 2.0), (26, 26, 1.5)]),
        ("7:8 (1.5e+01)", [(7, 8, 15.0)]),
        ("7:8 (-2)", [(7, 8, -2.0)]),
    ],
)
def test_well_formed_lines(spark, line, arcs):
    status, got = arcs_of(spark, line)
    assert status == adj.OK
    assert got == arcs


def test_nan_and_infinity_weights_are_kept(spark):
    status, got = arcs_of(spark, "4:5 (NaN), 6 (Infinity)")
    assert status == adj.OK
    assert math.isnan(got[0][2]) and got[1][2] == math.inf


@pytest.mark.parametrize("line", ["5:", "5", "5: ", " 5 "])
def test_neighbourless_lines(spark, line):
    parsed = parse(spark, [line])
    assert parsed.first()["status"] == adj.OK
    loops = adj.neighbourless_loops(parsed).collect()
    assert [(r["src"], r["dst"], r["weight"]) for r in loops] == [(5, 5, 0.1)]
    assert adj.neighbourless_loops(parsed, None).count() == 0


@pytest.mark.parametrize("line", ["", "   ", "\t"])
def test_blank_lines_are_skipped(spark, line):
    parsed = parse(spark, [line])
    assert parsed.first()["status"] == adj.BLANK
    assert adj.malformed_lines(parsed).count() == 0


@pytest.mark.parametrize(
    "line",
    [
        "1:2 (0.5):x",  # second colon
        "x730:546 (1.0)",  # non-numeric head
        "#23",  # comment-like text
        "120;36 (1.5)",  # stray separator
        "978:353 (abc)",  # non-numeric weight
        "238:4 2.5 3.5",  # three tokens
        "9:3552",  # missing weight
        "99999999999999999999:1 (1.0)",  # head beyond 64 bits
    ],
)
def test_malformed_lines(spark, line):
    parsed = parse(spark, [line])
    assert parsed.first()["status"] == adj.MALFORMED
    assert [r["line"] for r in adj.malformed_lines(parsed).collect()] == [line]


def test_raise_mode_reports_malformed_lines(spark):
    parsed = parse(spark, ["1:2 (1.0)", "1:2 (0.5):x"])
    with pytest.raises(adj.MalformedLineError):
        adj.check_malformed(parsed, "raise")
    adj.check_malformed(parsed, "drop")


def test_repeated_lines_count_once_and_heads_repeat(spark):
    rows = [("g", 1, "1:2 (1.0)"), ("g", 1, "1:2 (1.0)"), ("g", 2, "1:3 (2.0)"), ("h", 1, "1:9 (4.0)")]
    parsed = adj.parse_lines(spark.createDataFrame(rows, SCHEMA))
    arcs = sorted(tuple(r) for r in adj.adjacency_arcs(parsed).collect())
    assert arcs == [("g", 1, 2, 1.0), ("g", 1, 3, 2.0), ("h", 1, 9, 4.0)]
    vertices = sorted(tuple(r) for r in adj.adjacency_vertices(parsed).collect())
    assert vertices == [("g", 1), ("h", 1)]


def test_usable_edges_drop_nan_and_unknown_neighbours(spark):
    parsed = parse(spark, ["1:2 (1.0), 3 (NaN), 9 (0.5)", "2:1 (1.0)", "3:1 (2.0)"])
    _, edges = adj.usable_text_edges(parsed)
    assert sorted(tuple(r) for r in edges.select("lo", "hi", "w").collect()) == [(1, 2, 1.0), (1, 3, 2.0)]
