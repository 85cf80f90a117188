"""Damage is found wherever it is. The damaged records are made up for the test."""

from __future__ import annotations

from jobledger.llm import fixity


def test_damage_is_located(spark):
    pages = spark.createDataFrame(
        [(i, f"http://x/{i}", "é" * (i * 37 % 9000)) for i in range(1200)] + [(None, None, None), (None, None, None), (5, "http://again/", "x")],
        "page_id long, url string, html string",
    ).withColumn("hash", fixity.F.lit("own column"))
    records = fixity.stored(fixity.packed_records(pages), "t")
    rows = records.orderBy("archive", "start").collect()
    for a, b in zip(rows, rows[1:]):
        assert a.archive != b.archive or b.start == a.start + len(a.record)
    assert fixity.damaged_records(records, records).count() == 0
    copy = [tuple(r) for r in rows]
    want = {(copy[3][0], copy[3][1]): "changed", (copy[900][0], copy[900][1]): "missing", (77, 5): "extra", (copy[700][0], copy[700][1]): "changed"}
    copy[3] = (*copy[3][:2], bytes(copy[3][2]) + b"!")
    copy[700] = (*copy[700][:2], None)
    del copy[900]
    replica = spark.createDataFrame([*copy, (77, 5, b"more")], records.schema)
    assert {(r.archive, r.start): r.state for r in fixity.damaged_records(records, replica).collect()} == want
    assert fixity.damaged_records(records, replica.limit(0)).where("state = 'missing'").count() == len(rows)
