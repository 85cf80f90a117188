"""Repairs against a search over all edits in plain Python. All turns are made up and many are faulty on purpose."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import lru_cache

import pytest

from jobledger.llm import conversations as V

SPACE = " \t\n\x0b\f\r"


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        core = text.strip(SPACE)
        found.append("blank" if not core else "duplicate" if (role, text) in seen else None if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, edits, repaired turns): the least cost, then the first edits in ASCII order, over all edits."""
    faults = faults_of(rows)

    @lru_cache(None)
    def rest(i, said, inserted):
        """``said`` is the last role's initial, or nothing; two insertions in a row are enough."""
        ways = [(0, "", ())] if i == len(rows) and said in ("", "a") else []
        role = "assistant" if said == "u" else "user"

        def then(cost, edit, turn, *after):
            more = rest(*after)
            ways.append((cost + more[0], edit + more[1], ((turn,) if turn else ()) + more[2]))

        if inserted < 2:
            then(3, "I", (role, ""), i, role[0], inserted + 1)
        if i < len(rows):
            then(4, "D", None, i + 1, said, 0)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                then(3 + extra, "R", (role, rows[i][1]), i + 1, role[0], 0)
                own = rows[i][0][:1]
                if own == role[0] or (own == "s" and said == ""):
                    then(extra, "K", rows[i], i + 1, own, 0)
        return min(ways, default=(10**9, "", ()))

    return rest(0, "", 0)


def made_up(rng, turns):
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "ok. ", "Hm.\x0b", "é", "Well."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    return [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice([*texts, None, f"{rng.random()}."])) for _ in range(turns)]


@pytest.mark.parametrize("spacing", [2, 1024])
def test_repairs_equal_a_full_search(spark, spacing):
    rng = random.Random(7)
    talks = {c: made_up(rng, rng.randrange(1, 10)) for c in [None, *range(120)]}
    talks[500] = [(i, r, f"{i}.") for i, r in enumerate(["system", *["user", "assistant"] * 20])]
    talks[501] = [(i, "assistant", f"{i}.") for i in range(30)]
    df = spark.createDataFrame([(c, *t, "own") for c, ts in talks.items() for t in ts], "conv_id long, turn long, role string, text string, position string")
    got = {r.id: r for r in V.conversation_repairs(V.examined_turns(df), spacing).collect()}
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
        rows = [(role or "", text or "") for _, role, text in turns]
        cost, audit, repaired = cheapest(rows)
        r, faults = got[conv], faults_of(rows)
        numbers = {t[0] for t in turns} - {None}
        assert (r.cost, r.audit, r.repaired) == (cost, audit, "\n".join(f"{a}:{b}" for a, b in repaired)), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert V.conversation_repairs(V.examined_turns(df)).count() == 0
