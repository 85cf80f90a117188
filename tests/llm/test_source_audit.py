"""Source divergence against exact sums over all terms in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobledger.llm import source_audit as S

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited(rows, top):
    groups, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    out = []
    for lang, holding in holders.items():
        kept = [t for t, n in holding.items() if n >= 3]
        sources = {s: c for (l, s), c in groups.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = sorted((-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-far(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("shard", [60, 16 << 20])
def test_equal_to_plain_sums(spark, shard, monkeypatch):
    monkeypatch.setattr(S, "SHARD_BYTES", shard)
    rng = random.Random(5)
    words = ["cat", "Cat", "dogs", "internationally", "internationalism", "international", "eightlet", "eightletter", "ÉTÉ", "été", "猫", "a1b", "x_y", "\x00z", "𐍈a", "￮a"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), " ".join(rng.choices(words, k=rng.randrange(9)))) for _ in range(90)]
    rows += [("fr", "lone", "un deux"), ("en", "silent", None), ("en", "silent", "12 ?"), ("es", "one", "a"), ("es", "two", ""), ("en", "a", "cat " * 40_000)] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term long")
    got = S.source_divergence(docs, top=5).collect()
    assert sorted(map(tuple, got)) == sorted(audited(rows, 5))


def test_pointers_are_sorted_into_runs_of_equal_words():
    rng = random.Random(2)
    words = ["".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 30]))) if rng.random() < 0.5 else "a" * rng.randrange(1, 40) for _ in range(3000)]
    starts = np.cumsum([0, *[len(w) + 1 for w in words]])[:-1]
    order, new = S.word_runs(np.frombuffer(" ".join(words).encode() + bytes(9), np.uint8), starts, np.array([len(w) for w in words]))
    runs = [{words[i] for i in run} for run in np.split(order, new[1:])]
    assert sorted(order.tolist()) == list(range(len(words)))
    assert all(len(r) == 1 for r in runs) and len(runs) == len(set(words))


def test_no_documents(spark):
    assert S.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
