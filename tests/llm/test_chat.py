"""Formatted conversations read back exactly. All turns here are made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

from jobledger.llm import chat


def test_round_trip(spark):
    rng = random.Random(9)
    parts = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<", "[", "\\", "|im_end|>", "INST]", "[INST]", "[\\INST]", "</s>", "s>", "é", "😀", "\n", "word ", "<\\\\s>"]
    turns = [(c, t, rng.choice(["user", "assistant", "system", None, "<|im_sep|>"]), "".join(rng.choices(parts, k=rng.randrange(12)))) for c in range(150) for t in range(rng.randrange(1, 6))]
    turns += [(900, 0, "assistant", None), (901, None, "assistant", "x"), (None, 1, "assistant", "no id"), (902, 0, "user", "same"), (902, 0, "user", "same"), (903, 0, "assistant", "long " * 100_000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("id", chat.F.lit("own column"))
    want = defaultdict(list)
    for c, t, role, text in sorted(turns, key=lambda r: [(x is not None, x) if x is not None else (False, 0) for x in r[1:]]):
        want[c].append((role or "", text or ""))
    rows = chat.formatted_chats(df).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert chat.read_turns(r.formatted) == want[r.conv_id]
        said = [chat.unescaped(r.formatted[s.start : s.stop]) for s in r.loss]
        assert said == [t for role, t in want[r.conv_id] if role == "assistant"]
    assert chat.formatted_chats(df.limit(0)).count() == 0
