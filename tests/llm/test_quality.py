"""Quality measures and host verdicts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from jobledger.llm import quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    hit = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit), failed


def test_measures_and_host_verdicts(spark):
    rng = random.Random(2)
    good = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    texts = [" ".join(rng.choices("ab#", k=rng.randrange(90))) for _ in range(30)]
    texts += ["\n".join(rng.choices(["x y", "é 漢字😀 z", " ", ""], k=20)) for _ in range(10)]
    texts += [None, "", "one", "a b c", "a b c a b c", "a a a a", " \x0b\t lead and trail \r\n", "non breaking", "long " * 40_000, good() + " " + good()]
    rows = [(i, t, "mixed", 1) for i, t in enumerate(texts)]
    rows += [(100 + i, good() if i % 10 == 0 else "short", "bad.example", 1) for i in range(100)]
    rows += [(300 + i, good(), "good.example", 1) for i in range(100)] + [(500, good(), None, 1), (None, good(), None, 1), (500, good(), None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")
    got = quality.judged(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        want = plain(r.row.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, r.row.text
        if r.row.source != "mixed":
            assert r.kept == (not want[-1] and r.row.source != "bad.example")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.where("source = 'good.example'").count() == 100
    assert quality.keep_good(docs.limit(0)).count() == 0
