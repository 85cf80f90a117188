"""What must hold at any size and after any crash: no lost, repeated or misread rows."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from jobledger.functions import times as T
from jobledger.operators import attachments, changes
from jobledger.operators.timers import sessionize_timer_commands
from jobledger.sources.typed import register_sql_views
from jobledger.streaming.timers import TimerStream, write_once

NOON = datetime(2025, 3, 1, 12)
COMMANDS = "id long, worker_id long, job_id long, action string, ts timestamp, received_at timestamp"


def commands(spark, rows):
    return spark.createDataFrame([(i, w, j, a, t, t) for i, w, j, a, t in rows], COMMANDS)


def test_texts_that_only_look_like_times(spark):
    bad = ["2024-03-14T10:05:7", "2024-03-14T10:05:07.", "2024-03-14T10:05:07UTC+01:00", "2024-03-14T10:05:07GMT+01:00", "2024-03-14T10:05:07 +01:00"]
    good = ["2024-03-14T10:05:07.5+01:00", " 2024-03-14 10:05 ", "2024-03-14"]
    df = spark.createDataFrame([(t,) for t in bad + good], "t string")
    assert [r[0] is None for r in df.select(T.parse_iso_instant(F.col("t"))).collect()] == [True] * 5 + [False] * 3
    register_sql_views(spark, {}, "2026-01-01T00:00:00Z")
    hours = lambda a, b: spark.sql("SELECT time_diff_hours(:a, :b)", {"a": a, "b": b}).first()[0]
    assert hours("2024-03-14T12:00:00+00:00", "2024-03-14T14:00:00+01:00") == 1.0
    assert hours("2025-12-31T22:00:00Z", " \t") == 2.0 and hours("2025-12-31T22:00:00Z", None) == 2.0
    assert [hours(None, "2024-01-01"), hours(bad[0], "2024-01-01"), hours("2024-01-01", bad[1])] == [0.0] * 3


def test_only_one_whole_json_object_counts(spark):
    texts = ['{"name":"abc"}zzz', "{'name':'abc'}", '{"name":"a"} {"name":"b"}', '{"name":"a"}, {}', "[1]", "{", "", None, ' {"name":"abc"}\n', "{}"]
    rows = [(i, NOON, "account_insert", t) for i, t in enumerate(texts)]
    posts = spark.createDataFrame(rows, "post_id long, received_at timestamp, kind string, payload string")
    assert sorted(r.post_id for r in changes.valid_posts(posts, ["account_insert"]).collect()) == [8, 9]


def test_a_row_inserted_again_many_times_survives(spark):
    rows = []
    for k in range(25):
        rows += [(1, "insert", f"v{k}", 3 * k), (1, "update", f"u{k}", 3 * k + 1), (1, "delete", None, 3 * k + 2)]
    rows += [(1, "insert", "last", 100), (2, "insert", "once", 5), (3, "delete", None, 6)]
    pos = F.struct((F.lit(NOON) + F.make_interval(secs=F.col("n"))).alias("at"), F.col("n").cast("long").alias("id"))
    df = spark.createDataFrame(rows, "id long, _op string, name string, n int").withColumns({"_pos": pos, "name__set": F.lit(True)})
    base = spark.createDataFrame([(3, "gone"), (4, "stays")], "id long, name string")
    out = changes.apply_row_changes(base, df.drop("n"), "id", ["name"])
    assert sorted(map(tuple, out.collect())) == [(1, "last"), (2, "once"), (4, "stays")]


def test_one_busy_day_takes_seconds(spark):
    rows = [(i, 1, i % 7, "stop" if i % 3 else "start", NOON + timedelta(seconds=i)) for i in range(20_000)]
    df = commands(spark, rows)
    began = time.time()
    assert sessionize_timer_commands(df).where("end_time is not null").count() > 6000
    assert time.time() - began < 60


@pytest.mark.parametrize("second", [b"other", b"onE"])
def test_uploads_with_one_catalogue_name_are_all_kept(spark, scratch, second):
    """The file contents are made up for the test."""
    schema = "path string, job_id long, catalog_name string, content binary, accepted boolean"
    files = spark.createDataFrame([("a", 1, "x.jpg", b"one", True), ("b", 1, "x.jpg", second, True)], schema)
    for written in (True, False):
        stored = attachments.store_files(files, scratch).collect()
        assert {r.written for r in stored} == {written}
        contents = sorted(open(r.stored_path, "rb").read() for r in stored)
        assert contents == sorted([b"one", second])
    later = spark.createDataFrame([("c", 1, "x.jpg", b"third", True)], schema)
    assert open(attachments.store_files(later, scratch).first().stored_path, "rb").read() == b"third"


def test_replay_after_a_crash_repeats_nothing(spark, scratch):
    df = spark.range(10)
    write_once(df, f"{scratch}/t", "batch_id", 0)
    os.rename(f"{scratch}/t/batch_id=0/_SUCCESS", f"{scratch}/marker")
    write_once(df, f"{scratch}/t", "batch_id", 0)
    assert spark.read.parquet(f"{scratch}/t").count() == 10


def test_running_timers_are_live_and_lateness_is_inclusive(spark, scratch):
    stream = TimerStream(f"{scratch}/timers", lateness="3 days")
    stream.process_batch(commands(spark, [(1, 1, 10, "start", NOON)]), 0)
    assert [(r.worker_id, r.job_id) for r in stream.active_timers(spark).collect()] == [(1, 10)]
    late = NOON - timedelta(days=3)
    stream.process_batch(commands(spark, [(2, 2, 20, "start", late), (3, 2, 20, "start", late - timedelta(seconds=1))]), 1)
    assert sorted((r.worker_id, r.job_id) for r in stream.active_timers(spark).collect()) == [(1, 10), (2, 20)]
    assert [r.id for r in stream.late_commands(spark).collect()] == [3]
