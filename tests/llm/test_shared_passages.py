import random

import numpy as np
import pytest

import spanforest.llm.suffixes as suffixes
import spanforest.llm.shared_passages as passages
from spanforest.llm.shared_passages import drop_repeated_passages, joined_spans, remove_repeated_passages
from spanforest.plans.iteration import WorkDir

from .helpers import documents


def remaining(texts, window=50):
    """Brute force: every 50-byte string of every earlier document."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        strings = [data[i : i + window] for i in range(len(data) - window + 1)]
        gone = np.zeros(len(data) + 1, bool)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + window] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((kept, int(gone.sum()), int((gone[1:] < gone[:-1]).sum())))
    return out


def made_up_texts():
    rng = random.Random(11)
    words = ["alpha", "bé", "gamma", "delta", "of", "the", "and", "日本", "x" * 9, "omega"]
    passages = [" ".join(rng.choices(words, k=k)) for k in (9, 12, 40, 200)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 51, "b" * 300, "b" * 300, "ab" * 100, "c" + "ab" * 90]
    for _ in range(150):
        parts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(passages)[rng.randrange(5) :])
        texts.append(rng.choice([" ", "", "\n"]).join(parts))
    texts += [texts[20], texts[21][3:], texts[22] + "!", passages[3] * 3]
    return texts


@pytest.mark.parametrize("partitions", [1, 4])
def test_removal_matches_brute_force(spark, partitions):
    texts = made_up_texts()
    left = remove_repeated_passages(documents(spark, texts, partitions=partitions), WorkDir.create(spark))
    got = {r.doc_id: (bytes(r.passage_rest), r.passage_removed, r.passage_spans) for r in left.collect()}
    assert [got[i] for i in range(len(texts))] == remaining(texts)


def found_removals(spark, texts, **options):
    docs = documents(spark, texts, partitions=4)
    spans = passages.repeated_spans(docs, WorkDir.create(spark), **options)
    return {r.doc_id: joined_spans(np.zeros(len(r[1]), int), np.array(r[1]), np.array(r[2])) for r in spans.collect()}


def test_crowded_passages_are_compared_in_many_places(spark):
    """One passage that very many documents hold, each with other words around it."""
    rng = random.Random(8)
    common = "this made up line stands in nearly all of them, word for word."
    texts = [f"{rng.random()} {common} {rng.random()}" for _ in range(300)] + made_up_texts()
    want = {i: (n, k) for i, (_, n, k) in enumerate(remaining(texts)) if n}
    for crowded in (5, 1_000_000):
        got = found_removals(spark, texts, crowded=crowded)
        assert {i: (int(size.sum()), len(size)) for i, (_, _, size) in got.items()} == want


def test_sorted_rows_are_cut_between_groups(monkeypatch):
    monkeypatch.setattr(passages, "TOGETHER", 6)
    values = [1, 1, 2, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, 3, 4, 5, 5, 6]
    batches = [passages.pa.RecordBatch.from_arrays([passages.pa.array(values[i : i + 4])], ["x"]) for i in range(0, 21, 4)]
    pieces = [(batch.column("x").to_pylist(), cut) for batch, cut in passages._groups(iter(batches), "x")]
    assert [x for piece, _ in pieces for x in piece] == values
    for value in set(values):
        homes = [cut for piece, cut in pieces if value in piece]
        assert len(homes) == 1 or set(homes) == {value}


def test_long_texts_are_cut_with_whole_windows():
    text = np.random.default_rng(5).integers(97, 100, 5000, dtype=np.uint8).tobytes()
    rows = [(7, 0, text), (8, 10, b"too short"), (9, 0, text[:60])]
    found = [suffixes.windows_of(*piece) for piece in suffixes.slices(rows, 512)]
    starts = np.concatenate([x.start[x.doc == 7] for x in found])
    assert starts.tolist() == list(range(5000 - 49))
    assert sum((x.doc == 9).sum() for x in found) == 11


def test_levels_find_every_earlier_copy():
    rng = np.random.default_rng(6)
    levels, seen = suffixes.SuffixLevels(), {}
    for doc in range(60):
        gram = rng.integers(0, 400, rng.integers(0, 40)).astype(np.uint64)
        batch = suffixes.Entries(gram, gram, *(np.full(len(gram), x) for x in (doc, 0, 50)))
        assert levels.add(batch).tolist() == [g in seen for g in gram.tolist()]
        seen.update(dict.fromkeys(gram.tolist(), doc))
    assert len(levels._levels) < 12 and set(levels.entries().gram.tolist()) == set(seen)


def test_spans_that_touch_are_one():
    found = joined_spans(np.array([1, 0, 0, 1]), np.array([50, 0, 60, 0]), np.array([50, 50, 50, 50]))
    assert [x.tolist() for x in found] == [[0, 0, 1], [0, 60, 0], [50, 50, 100]]


def test_small_indexes_give_the_same_answer(spark, monkeypatch):
    """The texts are made up; every index is dropped after a few runs."""
    texts = made_up_texts()
    batches = [passages.pa.RecordBatch.from_pydict({"doc_id": [i], "text": [t or ""]}) for i, t in enumerate(texts)]
    monkeypatch.setattr(passages, "INDEXED", 50)
    monkeypatch.setattr(passages, "TOGETHER", 40)
    runs = passages.pa.Table.from_batches(passages._local(iter(batches)))
    order = [(name, "ascending") for name in ("gram", "doc_id", "start")]
    found = passages.pa.Table.from_batches(passages._shard(iter(runs.sort_by(order).to_batches(20))))
    monkeypatch.undo()  # what meets under one key is compared at once
    parts = [
        {"key": x["key"], "doc_id": x["doc_id"], "start": x["start"], "bytes": texts[x["doc_id"]].encode()[x["start"] :][: x["size"]]}
        for x in found.to_pylist()
        if x["key"] is not None
    ]
    table = passages.pa.Table.from_pylist(sorted(parts, key=lambda x: x["key"]))
    ready = found.filter(found.column("key").is_null())
    frames = [part.to_pandas() for part in (ready, *passages._compare(iter(table.to_batches(20))))]
    doc, start, size = (np.concatenate([f[c].to_numpy().astype(int) for f in frames]) for c in ("doc_id", "start", "size"))
    doc, _, size = joined_spans(doc, start, size)
    assert np.bincount(doc, size, len(texts)).astype(int).tolist() == [n for _, n, _ in remaining(texts)]


def test_stage_keeps_genuine_characters_and_any_columns(spark):
    long = "one made up passage that goes on for more than fifty bytes, "
    rows = [(1, long + "ü", "a", 1.5), (2, "\ufffd " + long + "ö \ufffd", "b", 2.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, passage_removed string, row double")
    left = drop_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [rows[0], (2, "\ufffd  \ufffd", "b", 2.5)]


def test_stage_and_odd_rows(spark):
    long = "one made up passage that goes on for more than fifty bytes, é"
    docs = documents(spark, [long, "new " + long, long, None, "short"])
    left = drop_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns and left.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == {0: (long, len(long)), 1: ("new ", 4), 3: (None, None), 4: ("short", 5)}
    assert drop_repeated_passages(spark, documents(spark, []), "").count() == 0
    nulls = spark.createDataFrame([(None, long), (1, long), (1, long), (2, long)], "doc_id long, text string")
    got = remove_repeated_passages(nulls, WorkDir.create(spark)).collect()
    assert sorted((str(r.doc_id), r.passage_spans) for r in got) == [("1", 0), ("1", 0), ("2", 1), ("None", 0)]
