import random
from functools import lru_cache
from hashlib import sha256

import pytest

from spanforest.llm.dialogue_repair import EMPTY_SHA256, repair_conversations, repair_report
from spanforest.plans.iteration import WorkDir

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, step string, chunk int"


def by_hand(rows):
    """All figures of one conversation from a search that compares whole edit strings."""
    rows = [(t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        faults.append(fault)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, roles, inserts):
        """Cheapest ``(cost, letters, lines)`` from turn ``i`` on; ``roles`` is the state so far."""
        due = "a" if roles == "u" else "u"
        options = []
        if i == len(rows) and roles in ("", "a"):
            options.append((0, "", ()))
        if inserts < 2:
            cost, letters, lines = best(i, due, inserts + 1)
            name = {"u": "user", "a": "assistant"}[due]
            options.append((cost + 5, "I" + letters, (f"{name}:", *lines)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, lines = best(i + 1, roles, 0)
            options.append((cost + 2, "D" + letters, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                if role[:1] == due or role[:1] == "s" and roles == "":
                    cost, letters, lines = best(i + 1, role[:1], 0)
                    options.append((cost + extra, "K" + letters, (f"{role}:{text}", *lines)))
                cost, letters, lines = best(i + 1, due, 0)
                name = {"u": "user", "a": "assistant"}[due]
                options.append((cost + extra + 1, "R" + letters, (f"{name}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters, lines = best(0, "", 0)
    digest = sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


def made_up_conversations(seed=4, n=300, longest=12):
    """Damaged chat turns, made up for the test."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None, "usher"]
    said = ["Hi.", "Why?", "So it is!", "cut off", "", " \n", None, "Done. \t", "é", "ok."]
    for conv in range(n):
        for i in range(rng.randrange(1, longest)):
            text = rng.choice(said) if rng.random() < 0.5 else f"Turn {rng.random()}."
            role = ("user", "assistant")[i % 2] if rng.random() < 0.6 else rng.choice(roles)
            row = (conv, None if rng.random() < 0.05 else rng.randrange(i, i + 3), role, text, "clash", 7)
            yield from [row] * (3 if rng.random() < 0.05 else 1)


def report(spark, rows, **options):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = repair_report(repair_conversations(turns, WorkDir.create(spark), **options))
    return {r.conv_id: tuple(r)[1:] for r in out.collect()}


def expected(rows):
    groups = {}
    for conv, *row in rows:
        groups.setdefault(conv, []).append(row[:3])
    return {conv: by_hand(group) for conv, group in groups.items()}


@pytest.mark.parametrize("most_turns", [10_000, 3, 1])
def test_cheapest_first_edits_match_a_plain_search(spark, most_turns):
    rows = list(made_up_conversations())
    assert report(spark, rows, most_turns=most_turns) == expected(rows)


def test_guessed_costs_are_mended_across_a_long_conversation(spark):
    """Only users speak, so every chunk's costs depend on whether an odd or even number of turns follows."""
    rows = [(1, i, "user", f"Line {i}.", "", 0) for i in range(301)] + [(2, 1, "user", "Hi.", "", 0)]
    assert report(spark, rows, most_turns=7) == expected(rows)


def test_edits_hold_the_repaired_turns(spark):
    # A made-up chat that lost its assistant's role and says one thing three times.  Of
    # equally cheap repairs, the one that deletes first is taken.
    rows = [(5, 1, "user", "Who?", "", 0)] * 3 + [(5, 2, "user", "Me.", "", 0), (5, 4, "user", "Why?", "", 0)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA), WorkDir.create(spark)).orderBy("chunk", "step").collect()
    assert [(e.edit, e.times, e.fault, e.role, e.text) for e in edits] == [
        ("D", 1, None, None, None),
        ("D", 2, "duplicate", None, None),
        ("K", 1, None, "user", "Me."),
        ("R", 1, None, "assistant", "Why?"),
    ]


def test_odd_tables(spark):
    assert report(spark, []) == {}
    rows = [(None, None, None, None, None, None), (None, 3, "user", "", None, None)]
    assert report(spark, rows) == {None: (0, 2, 0, 0, 1, 4, "DD", EMPTY_SHA256)}
