"""The mix keeps its budget, limits and whole passes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from jobledger.llm import mixing


def corpus(spark):
    rows = [(i, f"s{min(i % 50, 3)}", "w " * (1 + i % 40)) for i in range(3000)]
    rows += [(4000, None, "a b"), (4001, "empty", None), (4002, "empty", ""), (4003, "s0", None), (1, "s1", "w " * 500), (None, "s2", "w w"), (1, "s1", "w " * 500)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("weight", mixing.F.lit("own column"))


@pytest.mark.parametrize("entropy, limit", [(0.97, 4.0), (1.0, 3.0), (0.6, 100.0), (0.1, 2.0)])
def test_mix(spark, monkeypatch, entropy, limit):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 100)
    docs = corpus(spark)
    rows = mixing.mixed(docs, target_entropy=entropy, max_passes=limit).collect()
    tokens, longest = Counter(), Counter()
    for r in docs.collect():
        n = len((r.text or "").split())
        tokens[r.source] += n
        longest[r.source] = max(longest[r.source], n)
    budget = sum(tokens.values())
    weights = {r.row.source: r.weight for r in rows}
    # The exponent by plain bisection.
    real = {s: t for s, t in tokens.items() if t}

    def limits_hold(a):
        z = sum(t**a for t in real.values())
        w = {s: t**a / z for s, t in real.items()}
        return -sum(x * math.log(x) for x in w.values()) <= entropy * math.log(len(w)) + 1e-9 and max(w[s] * budget / real[s] for s in w) <= limit

    low, high = 0.0, 1.0
    for _ in range(40):
        low, high = (low, (low + high) / 2) if limits_hold((low + high) / 2) else ((low + high) / 2, high)
    z = sum(t**high for t in real.values())
    drawn, epochs = Counter(), defaultdict(list)
    for r in rows:
        drawn[r.row.source] += r.n_tokens
        epochs[r.row.source].append(r.epoch)
    for s, t in real.items():
        want = t**high / z * budget
        if s in weights:
            assert weights[s] * budget == pytest.approx(want, rel=1e-3)
        assert want - longest[s] - 1 <= drawn[s] <= want * 1.001 + 1
        n = [r.source for r in docs.select("source").collect()].count(s)
        whole = int(want / t + 1e-6)
        assert [epochs[s].count(e) for e in range(1, whole + 1)] == [n] * whole, (s, want / t)
    assert "empty" not in drawn
    assert len({(r.position, r.epoch) for r in rows}) >= len(rows) - 20


def test_empty_table(spark):
    assert mixing.mixed(corpus(spark).limit(0)).count() == 0
