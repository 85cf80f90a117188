"""The stages over small documents made up for the test, secrets included."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(6)
    text = lambda n=80: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(10**6)}" for _ in range(n))
    texts = [text() for _ in range(40)]
    leak = text(15)
    texts += ["too short", texts[3].upper(), texts[4] + " " + leak, texts[5] + " token=abcdefghi", None, ""]
    texts[5] = text()
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [(None, text(), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        docs = corpus_pipeline.stored(out, "stage")
        left.append({r.doc_id for r in docs.collect()})
    every = {r[0] for r in rows}
    assert left[0] == every - {40, 44, 45} and left[1] == left[0] - {41} and left[2] == left[1] - {42} == left[3]
    cleaned = docs.where("doc_id = 43").first()
    assert cleaned.text.endswith(" [SECRET]") and cleaned.n_chars == len(cleaned.text)
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "epoch", "position"] and {r.doc_id for r in out.collect()} <= left[3]
