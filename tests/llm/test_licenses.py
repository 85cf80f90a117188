"""License notices that were put into texts are found, with their places, and nothing else."""

from __future__ import annotations

import random
from collections import Counter

from jobledger.llm import licenses


def test_planted_notices(spark):
    rng = random.Random(3)
    noise = lambda n: " ".join(rng.choice(["under", "the", "license", "version", "2", "0", "é", "word"]) + str(rng.randrange(50)) for _ in range(n))
    rows, want = [], {}
    for i in range(120):
        name, notice = rng.choice(list(licenses.NOTICES.items()))
        parts = notice.split()
        if len(parts) > 15 and i % 3 == 0:
            parts[10] = "changed"
            parts.insert(7, "added")
        before = noise(rng.randrange(60)) + " "
        text = rng.choice([str.upper, str])("  ".join(parts))
        rows.append((i, before + text + ". " + noise(20), "x"))
        want[i] = (name, len(before), len(before) + len(text))
    rows += [(500, noise(200), "x"), (501, None, "x"), (502, "", "x"), (503, "Released under the GPL License now", "x"), (None, "Released under the MIT License", "x")]
    rows += [(504, "Released under the MIT License. " * 3000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = {}
    for r in licenses.license_notices(docs).collect():
        assert r.coverage >= 0.8
        found.setdefault(r.doc_id, []).append((r.license, r.start, r.stop))
    assert found.keys() == {*want, None, 504} and len(found[504]) == 3000
    for i, notice in want.items():
        assert notice in found[i], (notice, found[i])
    assert licenses.license_notices(docs.limit(0)).count() == 0


def test_words_that_lower_casing_splits(spark):
    docs = spark.createDataFrame([(1, "İstanbul İzmir. Released under the MIT License.")], "doc_id long, text string")
    assert [(r.license, r.start, r.stop) for r in licenses.license_notices(docs).collect()] == [("MIT", 16, 46)]


def found_in(spark, texts):
    rows = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [sorted(r.license for r in rows if r.doc_id == k) for k in range(len(texts))]


def test_versions_and_full_texts(spark):
    want = {
        "licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "licensed under the GNU General Public License, version 9": [],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "Licensed under the BSD 3-Clause License": ["BSD-3-Clause"],
        "Licensed under the MIT License or the Apache License, Version 2.0": ["Apache-2.0", "MIT"],
    }
    full = dict(licenses._full_texts())
    assert found_in(spark, [*want, *full.values()]) == [*want.values(), *([name] for name in full)]


def test_short_notices_with_a_word_changed(spark):
    texts = ["Licensed under Apache License, Version 2.0", "Licensed under the MIT License", "Published under the MIT License", "Released under MIT License", "Shared under CC BY-NC 4.0"]
    assert found_in(spark, texts) == [["Apache-2.0"], ["MIT"], ["MIT"], ["MIT"], ["CC-BY-NC-4.0"]]


class EveryPlace:
    """Stands in for an index: every template may start anywhere."""

    def __init__(self, templates):
        self.templates = templates

    def starts(self, found):
        return {k: Counter({at: 1000 for at in range(-len(t.words), len(found))}) for k, t in enumerate(self.templates)}


def test_fingerprints_miss_no_notice_that_alignment_finds():
    # Notices made up for the test: up to a fifth of the words changed or left out, and a word or two added.
    rng = random.Random(11)
    short = [licenses.Template(n, licenses.WORD.findall(t.lower())) for n, t in [*licenses.NOTICES.items(), *licenses._wordings()]]
    short = [t for t in short if len(t.words) <= licenses.LONG]
    indexes, found = [licenses.Index(short, licenses.SHINGLE, licenses.WINNOW), licenses.Index(short, licenses.PAIR, 1)], 0
    for _ in range(60):
        words = list(rng.choice(short).words)
        for _ in range(rng.randrange(len(words) // 5 + 1)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], ["other"]])
        for _ in range(rng.randrange(licenses.ADDED + 1)):
            words.insert(rng.randrange(len(words)), "more")
        text = " ".join(["code", "under", "the"][: rng.randrange(4)] + words + ["and", "so", "on"])
        want = licenses.notices_in(text, short, [EveryPlace(short)], 0.8)
        got = licenses.notices_in(text, short, indexes, 0.8)
        assert [x[:2] for x in got] == [x[:2] for x in want], text
        found += len(want)
    assert found > 30
