import hashlib
import random

from spanforest.llm.cuckoo import CuckooIndex
from spanforest.llm.exact_dedup import drop_exact_copies, exact_groups

from .helpers import documents

TEXTS = ["a b", "a b", None, "", "A b", " a b", "é" * 50_000, "é" * 50_000, "a b", "only once"]


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_groups_match_brute_force(spark):
    got = {r.doc_id: r for r in exact_groups(documents(spark, TEXTS)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == sha(text)


def test_retired_texts_leave_the_index(spark):
    retired = spark.createDataFrame([(sha("a b"),), (sha("never seen"),)], "text_sha256 string")
    got = {r.doc_id: r for r in exact_groups(documents(spark, TEXTS), retired).collect()}
    assert (got[0].keep_id, got[0].group_size, got[0].kept) == (None, 0, False)
    assert got[9].kept


def test_stage_keeps_columns_and_one_row_per_text(spark):
    docs = documents(spark, TEXTS)
    left = drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 7, 8, 9]


def test_stage_tells_rows_apart_by_id_and_text(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "b"), (None, "a"), (None, "d"), (None, "d")]
    left = drop_exact_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, "a"), (2, "c"), (3, "b"), (None, "d")], key=str)


def test_empty_table_and_null_ids(spark):
    assert exact_groups(documents(spark, [])).count() == 0
    odd = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_groups(odd).collect()), key=str)
    assert got == sorted([(None, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (None, None, 1, True)], key=str)


def test_cuckoo_index_grows_and_deletes():
    rng = random.Random(7)
    index, live = CuckooIndex(1), {}
    for i in range(5000):
        digest = rng.randbytes(32)
        index.put(digest, i)
        live[digest] = i
        if i % 3 == 0:
            gone = rng.choice(list(live)) if i % 300 == 0 else digest
            assert index.delete(gone)
            assert not index.delete(gone)
            del live[gone]
    assert len(index) == len(live) and dict(index.items()) == live
    assert all(index.get(d) == i for d, i in live.items())
