"""The language model against a context tree built node by node in plain Python. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from jobledger.llm import language_model as lm

TEXTS = [
    "the cat sat on the mat", "The cat sat.", "", None, "  ", "the dog sat on the log", "the dog sat on the log", "çà et là 猫", "a\x0bb\tc",
    "x", "zz top", "the cat sat on the mat and the dog sat on the log, the end of the tale",
]


def tree_scores(texts: list[tuple[str, bool]], depth: int) -> list[float]:
    """log10 probabilities from a tree that is walked for every single bit."""
    counts = defaultdict(lambda: [0, 0])

    def bits(text):
        data = bytes(depth) + text.encode().lower() + b"\0"
        for at in range(depth, len(data)):
            for k in range(8):
                yield data[at - depth : at], (1 << k) | (data[at] >> (8 - k)), data[at] >> (7 - k) & 1

    for text, learned in texts:
        for context, node, bit in bits(text) if learned else []:
            for d in range(depth + 1):
                counts[context[depth - d :], node][bit] += 1
    longer = defaultdict(set)
    for context, node in counts:
        if context:
            longer[context[1:], node].add(context)
    memo = {}

    def weigh(context, node):
        """Own and mixed log probability of what followed the context."""
        if (context, node) not in memo:
            a, b = counts[context, node]
            own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
            mixed = own
            if len(context) < depth:
                below = sum(weigh(c, node)[1] for c in longer[context, node])
                mixed = math.log(0.5 * math.exp(own) + 0.5 * math.exp(below))
            memo[context, node] = own, mixed
        return memo[context, node]

    def chance(context, node, d):
        """Probability of a one: the context of length d mixed with the longer ones."""
        a, b = counts[context[depth - d :], node]
        own = (b + 0.5) / (a + b + 1)
        if d == depth or (context[depth - d - 1 :], node) not in counts:
            return own
        alone, mixed = weigh(context[depth - d :], node)
        weight = 0.5 * math.exp(alone - mixed)
        return weight * own + (1 - weight) * chance(context, node, d + 1)

    ones = lambda context, node: chance(context, node, 0) if (b"", node) in counts else 0.5
    return [sum(math.log10(p if bit else 1 - p) for c, n, bit in bits(text) for p in [ones(c, n)]) for text, _ in texts]


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_equal_a_tree_walk(spark, depth, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 100)
    rows = [(i, t, i % 3 == 2) for i, t in enumerate(TEXTS)] + [(None, "the cat", None), (3, "the mat", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").withColumn("block", F.lit("own column"))
    got = sorted(lm.text_scores(docs, F.col("held"), depth=depth).collect(), key=lambda r: (r.doc_id is None, r.doc_id, -r.n_tokens))
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0], -len((r[1] or "").split())))
    want = tree_scores([(t or "", held is False) for _, t, held in rows], depth)
    assert [r.score for r in got] == pytest.approx(want, rel=1e-6)
    split = lambda t: (t or "").encode().lower().split() + [None]
    seen = Counter(w for _, t, held in rows if held is False for w in split(t))
    for r, (_, text, held) in zip(got, rows):
        words = split(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, len(words), sum(w in seen for w in words), seen.total())
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words))


def test_each_byte_s_probabilities_add_up(spark):
    rng = random.Random(3)
    runs = [(a | b << 8 | c << 16, rng.choice([0, 0, 1, 5])) for a, b in [(1, 2), (3, 2), (4, 4)] for c in range(256)]
    scores = lm.run_scores(spark.createDataFrame(runs, "run long, seen long"), 2)
    totals = scores.groupBy(F.col("run").bitwiseAND(F.lit(0xFFFF))).agg(F.sum(F.pow(F.lit(10.0), "score")).alias("p")).collect()
    assert [r.p for r in totals] == pytest.approx([1.0] * 3)


def test_longer_contexts_predict_held_out_texts_better(spark, sf_small):
    docs = lm.table(spark, sf_small, "documents").where("text is not null")
    per_byte = {}
    for depth in (2, 4):
        rows = lm.text_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, depth=depth).where("held_out")
        scores = rows.join(docs.select("doc_id", F.octet_length("text").alias("bytes")), "doc_id")
        per_byte[depth] = -scores.agg(F.sum("score") / F.sum("bytes") * math.log2(10)).first()[0]
    assert per_byte[4] < per_byte[2] - 0.1 and per_byte[4] < 3


def test_no_documents(spark):
    assert lm.text_scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
