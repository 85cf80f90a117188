"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from jobledger.llm import near_duplicates as nd


def plain_fingerprint(text):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(rows):
    """(id, fingerprint, smallest reachable id) by comparing every pair."""
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = lambda g: [r[0] for r, h in zip(rows, group) if h == g and r[0] is not None]
    return sorted(((r[0], f"{p:016x}", min(ids(g), default=None)) for r, p, g in zip(rows, prints, group)), key=str)


@pytest.mark.parametrize("crowded", [1024, 3])
def test_groups_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(nd, "CROWDED", crowded)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 300]))) for _ in range(60)]
    for base in texts[:8]:
        for _ in range(5):
            changed = base.split()
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" \t\n ".join(changed).upper())
    texts += [None, "", " \n", "ÉÀ été", "éÀ ÉTÉ", texts[0], texts[0], "x " * 70_000]
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[1]), (None, "nobody else"), (7, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("print", nd.F.lit("own column"))
    got = sorted((tuple(r) for r in nd.near_duplicates(docs).collect()), key=str)
    assert got == components(rows)


def test_trie_finds_every_close_pair():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 50, dtype=np.uint64)
    near = [p ^ np.uint64(1 << int(b)) for p in prints[:20] for b in rng.integers(0, 64, 6)]
    prints = np.unique(np.concatenate([prints, np.array(near, np.uint64)]))
    for bits in (0, 1, 2, 3):
        a, b = nd.trie_pairs(prints, np.array([0]), np.array([len(prints)]), bits)
        want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= bits}
        assert sorted(map(sorted, zip(a.tolist(), b.tolist()))) == sorted(map(list, want))


def test_crowded_groups_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(nd, "CROWDED", 3)
    # All agree on bits 18 to 63, which two ways of cutting lead to; only the first two are close.
    differing = [(), (0, 14), (1, 2, 3, 4, 5), (6, 7, 8, 9, 10), (11, 12, 13, 15, 16), (1, 2, 6, 7, 11, 12)]
    prints = [0x123456789ABC0000 ^ sum(1 << b for b in bits) for bits in differing]
    links = nd.linked_fingerprints(spark.createDataFrame(list(zip(prints, range(6))), "print long, first long"), 2)
    assert {frozenset((r.a.print, r.b.print)) for r in links.collect()} == {frozenset(prints[:2])}


def test_one_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (2, "A b c d", 2), (9, "other words here", 3), (None, "alone with no id", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = nd.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == [2, 3, 4]
    assert nd.keep_first_of_each_group(docs.limit(0)).count() == 0
