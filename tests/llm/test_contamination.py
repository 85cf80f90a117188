"""Benchmark windows in documents against a search through every text."""

from __future__ import annotations

import hashlib
import random
import re

from jobledger.llm import contamination as c


def split(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items):
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for s in range(len(words) - n + 1):
                if words[s : s + n] == w[k : k + n]:
                    hit.update(range(s, s + n))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_overlap_matches_plain_search(spark, scratch):
    rng = random.Random(8)
    vocabulary = ["the", "of", "And", "É", "é", "x1"] + [f"word{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([0, 1, 3, 9, 10, 11, 30, 30, 40])]
    items += [(20, None), (21, items[6][1]), (6, items[6][1]), (22, "the " * 12)]
    items[1] = (1, "unique")
    docs = []
    for i in range(80):
        text = " ".join(rng.choices(vocabulary, k=rng.randrange(50)))
        if i % 2:
            w = rng.choice(items)[1] or ""
            at = rng.randrange(5)
            text += "; " + "--".join(w.split()[at : at + rng.randrange(8, 30)]).upper().replace("É", "é") + ". " + text
        docs.append((i, text, "x"))
    docs += [(90, None, "x"), (91, "", "x"), (5, docs[7][1], "x"), (None, docs[9][1], "x"), (9, docs[9][1], "x"), (92, "the " * 3000, "x")]
    spark.createDataFrame(docs, "doc_id long, text string, phrase string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = sorted((tuple(r) for r in c.benchmark_overlap(spark, scratch).collect()), key=str)
    assert got == sorted(((i, *plain(t, items)) for i, t, _ in docs), key=str)
    frame, tests = spark.read.parquet(f"{scratch}/documents.parquet"), spark.read.parquet(f"{scratch}/benchmark.parquet")
    clean = c.without_benchmark(frame, tests)
    assert clean.columns == frame.columns and clean.count() == sum(not r[-1] for r in got)
    assert c.without_benchmark(frame, tests.limit(0)).count() == len(docs)
    assert c.without_benchmark(frame.limit(0), tests).count() == 0


def test_proximity_finds_edited_passages(spark):
    items = spark.createDataFrame([(1, "the rare1 of the rare2 of")], "item_id long, text string")
    texts = ["the rare1 of the rare2 of", "rare1 x x x x rare2", "rare1 x x x x x x rare2", "rare2 rare1", "rare1 only"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = spark.createDataFrame([(100 + i, "the of " * 3) for i in range(5)], "doc_id long, text string")
    found = lambda slop: sorted(r.doc_id for r in c.proximity_matches(docs.union(common), items, slop).collect())
    assert found(0) == [0] and found(2) == [0, 1] and found(4) == [0, 1, 2, 3]
