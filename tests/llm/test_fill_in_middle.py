import re
from hashlib import sha256

import numpy as np
import pytest

from spanforest.llm.boundary_sets import ArrayBlock, BitmapBlock, BoundarySet, RunBlock
from spanforest.llm.fill_in_middle import fill_in_middle, restored

from .helpers import documents

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def by_hand(doc_id, text, rate=90, suffix_first=20):
    """The same cuts from a plain list of units."""
    units = UNIT.findall(text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_match_a_plain_list_of_units(spark):
    rng = np.random.default_rng(3)
    letters = list("abz AZ@[`{é日😀\n\t<>PSM.1")
    texts = [None, "", "a", "!", "abc", "<P> kept", "a<S", "<", "\x00", "x" * 70000, "ab, " * 40000, "é" * 70000]
    texts += ["".join(rng.choice(letters, n)) for n in rng.integers(1, 300, 300)]
    out = fill_in_middle(documents(spark, texts)).withColumn("again", restored())
    got = {r.doc_id: (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in out.collect()}
    assert got == {i: by_hand(i, t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.again for r in out.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert {x[1] for x in got.values()} == {"plain", "psm", "spm"}


def test_odd_tables(spark):
    assert fill_in_middle(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(None, "one two", 1), (None, "one two", 2), (5, None, 3)], "doc_id long, text string, output int")
    got = [tuple(r) for r in fill_in_middle(rows).orderBy("doc_id").collect()]
    assert got[0] == got[1] and got[0][0] is None
    assert got[2] == (5, 0, "plain", None, None, "")


@pytest.mark.parametrize(
    "members, kind",
    [
        (np.arange(0, 60000, 7), BitmapBlock),
        (np.arange(0, 60000, 70), ArrayBlock),
        (np.arange(100, 60000), RunBlock),
    ],
)
def test_each_form_of_block_selects_its_members(members, kind):
    held = BoundarySet(np.concatenate([members, members + 3 * 65536]))
    assert [type(b) for b in held.blocks] == [kind, kind]
    assert len(held) == 2 * len(members)
    for rank in (0, 1, 63, 64, len(members) - 1):
        assert held.select(rank) == members[rank]
        assert held.select(rank + len(members)) == members[rank] + 3 * 65536
    with pytest.raises(IndexError):
        held.select(len(held))
