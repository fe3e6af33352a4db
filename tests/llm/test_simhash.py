import random
import re

import numpy as np
import pytest
import xxhash

from spanforest.llm.simhash import drop_near_copies, majority_bits, near_groups, near_links
from spanforest.plans.iteration import WorkDir

from .helpers import documents


def fingerprint(text, words=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, most):
    """Smallest index reachable over links of at most ``most`` differing bits."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= most and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(4)]
    texts = [None, "", " \t\n", "one", "ONE two", "one Two", "a b c", "É É É", *base]
    texts += [re.sub(r"w(\d+)$", rf"x{i}", b) for b in base for i in range(6)]
    texts += [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)]
    want = [fingerprint(t) for t in texts]
    got = {r.doc_id: r for r in near_groups(documents(spark, texts), WorkDir.create(spark)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{x:016x}" for x in want]
    assert [got[i].component_id for i in range(len(texts))] == components(want, 2)


@pytest.mark.parametrize("large_bucket", [64, 2])
def test_links_connect_what_brute_force_connects(spark, large_bucket):
    """Random fingerprints with chains of flips; a small bucket limit forces the second key."""
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(150):
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame(list(zip(signed, range(len(values)))), "bits long, id long")
    links = near_links(prints, WorkDir.create(spark), 2, large_bucket).collect()
    assert all((values[r.src] ^ values[r.dst]).bit_count() <= 2 for r in links)
    label = list(range(len(values)))
    for _ in values:
        for r in links:
            label[r.src] = label[r.dst] = min(label[r.src], label[r.dst])
    assert label == components(values, 2)


def test_majority_over_many_hashes():
    hashes = np.random.default_rng(1).integers(0, 2**64, 1001, dtype=np.uint64)
    assert majority_bits(hashes) == sum(1 << b for b in range(64) if 2 * sum(int(h) >> b & 1 for h in hashes) > 1001)


def test_stage_keeps_the_smallest_id_and_empty_input(spark):
    docs = documents(spark, ["one two three four", "five six seven", "One two three four"])
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [0, 1]
    assert near_groups(documents(spark, []), WorkDir.create(spark)).count() == 0
    nulls = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    got = near_groups(nulls, WorkDir.create(spark)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("1", "1"), ("1", "1"), ("2", "2"), ("None", "None")]


def test_stage_tells_rows_apart_by_id_and_text(spark):
    one, two, three = "one two three four", "five six seven", "eight nine ten"
    rows = [(1, one), (1, one), (2, one.upper()), (2, two), (None, two.upper()), (None, three), (None, three.upper())]
    left = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(((r.doc_id, r.text.lower()) for r in left), key=str) == [(1, one), (2, two), (None, three)]
