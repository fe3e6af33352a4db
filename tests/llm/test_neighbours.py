import math

import numpy as np

from spanforest.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, part string, vector string"


def table(spark, vectors):
    rows = [(i, v and [None if x is None else float(x) for x in v], 0, "x", "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def exact(vectors, query, k):
    usable = [i for i, v in enumerate(vectors) if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    x = {i: np.array(vectors[i], np.float32).astype(float) for i in usable}
    return sorted((math.dist(x[i], x[query]), i) for i in usable if i != query)[:k]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((3000, 32))
    vectors = (x / np.linalg.norm(x, axis=1, keepdims=True)).tolist()
    data = table(spark, vectors)
    rows = nearest_neighbours(data, data.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert sorted(found) == list(range(0, 3000, 50)) and {len(x) for x in found.values()} == {10}
    hits = 0
    for query, got in found.items():
        want = exact(vectors, query, 10)
        assert got == sorted(got)
        hits += len({i for _, i in got} & {i for _, i in want})
    assert hits >= 0.9 * 10 * len(found)


def test_few_odd_and_repeated_vectors(spark):
    vectors = [[1, 0], [1, 0], [0.5, 0], None, [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [0, 1], [1, 0]]
    data = table(spark, vectors)
    got = nearest_neighbours(data, data).orderBy("query_id", "rank").collect()
    for query in (0, 1, 2, 8, 9):
        mine = [(r.score, r.vec_id) for r in got if r.query_id == query]
        assert mine == exact(vectors, query, 10)
    assert {r.query_id for r in got} == {0, 1, 2, 8, 9}
    assert nearest_neighbours(data.limit(0), data.limit(0)).count() == 0


def test_rows_that_repeat_an_id_take_one_place(spark):
    vectors = [[1, i / 10] for i in range(15)]
    data = table(spark, vectors)
    stored = data.union(data.where("vec_id = 1").crossJoin(spark.range(12)).select(data.columns))
    got = nearest_neighbours(stored, data.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.score, r.vec_id) for r in got] == exact(vectors, 0, 10)
