"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest

from jobledger.llm import repeats


def plain(rows, window=13):
    """(id, n_words, n_removed, kept text) by looking up every window."""
    first = {}
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    key = lambda i: (i is None, i or 0)
    for i, words in texts:
        for k in range(len(words) - window + 1):
            w = tuple(words[k : k + window])
            first[w] = min(first.get(w, key(i)), key(i))
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < key(i):
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes, vocabulary", [(8 << 20, 2000), (3000, 2000), (3000, 3)])
def test_matches_lookup_of_all_windows(spark, monkeypatch, block_bytes, vocabulary):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    rng = random.Random(vocabulary)
    words = [f"w{i}é" for i in range(vocabulary)]
    texts = [rng.choices(words, k=rng.choice([0, 5, 12, 13, 14, 80, 300])) for _ in range(60)]
    for k in range(40):
        source, target = rng.choice(texts), rng.randrange(len(texts))
        at, n = rng.randrange(len(source) + 1), rng.choice([12, 13, 14, 20, 60])
        cut = rng.randrange(len(texts[target]) + 1)
        texts[target] = texts[target][:cut] + source[at : at + n] + texts[target][cut:]
    lines = [rng.choice([" ", "\t\n", "\x0b "]).join(t) for t in texts]
    lines += ["", None, "spam " * 40, "eggs " * 3 + "spam " * 15, "a b " * 30, "b a " * 12, lines[5], lines[5], "non breaking spaces"]
    rows = [(n * 17 % 997, t) for n, t in enumerate(lines)] + [(None, lines[9]), (None, lines[9]), (17, lines[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", repeats.F.lit("own column"))
    got = sorted((tuple(r) for r in repeats.remove_repeats(docs).collect()), key=str)
    assert got == plain(rows)


def test_windows_at_the_ends_of_a_block_are_filed_like_any_other():
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(1000)}" for _ in range(n))
    filed = lambda *texts: repeats._filed_under(repeats._Block(repeats.pa.table({"id": range(len(texts)), "text": texts}), 13), 13)
    for _ in range(200):
        passage = text(13)
        alone, first, last, between = filed(passage), filed(passage, text(20)), filed(text(20), passage), filed(text(12), passage, text(12))
        assert alone[0] == first[0] == last[-1] == between[0]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
