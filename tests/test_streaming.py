"""Streaming jobs give the batch results, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from jobledger.operators.shares import resolve_shares
from jobledger.operators.timers import sessionize_timer_commands
from jobledger.session import local_path
from jobledger.sources.schemas import SHARE_ACCESSES, TIMER_COMMANDS
from jobledger.streaming.shares import access_stream, run_access_log
from jobledger.streaming.timers import TimerStream, command_stream, daily_job_hours_stream, daily_job_hours_table

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def made_up_commands(n=400, seed=3):
    """Made-up button presses: a few workers, jobs, late arrivals and resent copies."""
    rng = random.Random(seed)
    out = []
    for i in range(1, n + 1):
        ts = T0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        action = rng.choice(["start", "start", "resume", "stop", "pause", "stop_all"])
        job = None if action == "stop_all" else rng.randint(1, 4)
        delay = dt.timedelta(minutes=rng.choice([0, 0, 1, 5, 60 * 30]))
        out.append((i, rng.randint(1, 3), job, action, ts, ts + delay))
    out += [c for c in out[:10]]
    return sorted(out, key=lambda c: (c[5], c[0]))


def feed(spark, rows, schema, folder, chunks):
    """Write rows as ``chunks`` files in arrival order into a watched folder."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // chunks)
    for k in range(chunks):
        part = rows[k * size : (k + 1) * size]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/.tmp-{k}")
            src = [f for f in os.listdir(f"{folder}/.tmp-{k}") if f.endswith(".parquet")][0]
            target = f"{folder}/chunk-{k:03d}.parquet"
            os.rename(f"{folder}/.tmp-{k}/{src}", target)
            os.utime(target, (1_600_000_000 + k, 1_600_000_000 + k))


def test_timer_stream_equals_batch_across_restart(spark, scratch):
    root = local_path(scratch)
    rows = made_up_commands()
    half = len(rows) // 2
    stream = TimerStream(f"{root}/out", lateness="3 days")
    feed(spark, rows[:half], TIMER_COMMANDS, f"{root}/a", 3)
    stream.run(command_stream(spark, f"{root}/a", 1))
    # Replaying the last batch (as after a crash before Spark recorded it) must not duplicate rows.
    last = stream.last_version(spark)
    replay = spark.createDataFrame([r for r in rows[:half]], TIMER_COMMANDS).limit(0)
    before = stream.closed_entries(spark).count()
    stream.process_batch(replay, last)
    assert stream.closed_entries(spark).count() == before
    feed(spark, rows[half:], TIMER_COMMANDS, f"{root}/b", 3)
    for name in os.listdir(f"{root}/b"):
        if name.startswith("chunk-"):
            os.rename(f"{root}/b/{name}", f"{root}/a/late-{name}")
    stream.run(command_stream(spark, f"{root}/a", 1))
    stream.drain(spark)

    batch = sessionize_timer_commands(spark.createDataFrame(rows, TIMER_COMMANDS))
    cols = ["start_cmd_id", "worker_id", "job_id", "start_time", "end_time", "end_cmd_id"]
    closed = batch.where(F.col("end_time").isNotNull()).select(*cols)
    got = stream.closed_entries(spark).select(*cols)
    assert got.count() == got.dropDuplicates(["start_cmd_id"]).count()
    assert sorted(got.collect()) == sorted(closed.collect())
    running = batch.where(F.col("end_time").isNull()).select("worker_id", "job_id", "start_cmd_id", "start_time")
    assert sorted(stream.active_timers(spark).collect()) == sorted(running.collect())

    daily_job_hours_stream(spark, stream, f"{root}/daily")
    totals = {(r.job_id, r.day): (r.entries, round(r.hours, 9)) for r in daily_job_hours_table(spark, f"{root}/daily").collect()}
    want = {}
    for r in got.collect():
        key = (r.job_id, r.start_time.date())
        n, h = want.get(key, (0, 0.0))
        want[key] = (n + 1, h + (r.end_time - r.start_time).total_seconds() / 3600)
    assert totals == {k: (n, round(h, 9)) for k, (n, h) in want.items()}


def test_access_log_stream_equals_batch(spark, scratch):
    root = local_path(scratch)
    manifest = spark.createDataFrame(
        [("t1", 1, "ok", T0 + dt.timedelta(hours=24)), ("t2", 2, "rejected", T0)],
        "token string, job_id long, status string, expires timestamp",
    )
    visits = [(i, ["t1", "t2", "t9"][i % 3], T0 + dt.timedelta(hours=i)) for i in range(60)]
    feed(spark, visits[:30], SHARE_ACCESSES, f"{root}/in", 3)
    run_access_log(access_stream(spark, f"{root}/in", 1), manifest, f"{root}/log", f"{root}/ck")
    feed(spark, visits[30:], SHARE_ACCESSES, f"{root}/in2", 3)
    for name in os.listdir(f"{root}/in2"):
        if name.startswith("chunk-"):
            os.rename(f"{root}/in2/{name}", f"{root}/in/more-{name}")
    run_access_log(access_stream(spark, f"{root}/in", 1), manifest, f"{root}/log", f"{root}/ck")
    got = spark.read.parquet(f"{root}/log")
    want = resolve_shares(spark.createDataFrame(visits, SHARE_ACCESSES), manifest)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_commands_behind_the_watermark_go_to_the_side_output(spark, scratch):
    root = local_path(scratch)
    early = [
        (1, 1, 7, "start", T0, T0),
        (2, 1, 7, "stop", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1)),
        (3, 1, 8, "start", T0 + dt.timedelta(days=10), T0 + dt.timedelta(days=10)),
    ]
    # Made-up stop that arrives nine days after it was pressed, beyond the 3-day lateness.
    late = [(4, 1, 7, "stop", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(days=9))]
    stream = TimerStream(f"{root}/out", lateness="3 days")
    feed(spark, early, TIMER_COMMANDS, f"{root}/in", 1)
    stream.run(command_stream(spark, f"{root}/in"))
    feed(spark, late, TIMER_COMMANDS, f"{root}/in2", 1)
    os.rename(f"{root}/in2/chunk-000.parquet", f"{root}/in/chunk-late.parquet")
    stream.run(command_stream(spark, f"{root}/in"))
    stream.drain(spark)
    assert [r.id for r in stream.late_commands(spark).collect()] == [4]
    closed = [(r.start_cmd_id, r.end_cmd_id) for r in stream.closed_entries(spark).collect()]
    assert closed == [(1, 2)]
    assert [(r.worker_id, r.start_cmd_id) for r in stream.active_timers(spark).collect()] == [(1, 3)]


def test_watch_folder_ingest_equals_batch_across_restart(spark, scratch):
    from jobledger.operators.attachments import ingest_outcome
    from jobledger.sources.schemas import ATTACHMENT_FILES
    from jobledger.streaming.attachments import ingest_outcomes, listing_stream, run_ingest

    root = local_path(scratch)
    # Made-up uploads: accepted images and PDFs, a rejected extension, a file outside a job folder.
    names = ["job_1/a.jpg", "job_1/b.PDF", "job_2/c.exe", "misc/d.png", "job_3/e.png", "job_3/f", "job_4/g.gif"]
    rows = [
        (f"file:/uploads/{n}", T0 + dt.timedelta(minutes=i), len(n), n.encode()) for i, n in enumerate(names)
    ]
    jobs = spark.createDataFrame([(1, "2025-0007"), (3, None)], "id long, invoice_number string")
    feed(spark, rows[:4], ATTACHMENT_FILES, f"{root}/in", 2)
    run_ingest(listing_stream(spark, f"{root}/in", 1), jobs, f"{root}/out")
    feed(spark, rows[4:], ATTACHMENT_FILES, f"{root}/in2", 2)
    for name in os.listdir(f"{root}/in2"):
        if name.startswith("chunk-"):
            os.rename(f"{root}/in2/{name}", f"{root}/in/more-{name}")
    run_ingest(listing_stream(spark, f"{root}/in", 1), jobs, f"{root}/out")
    got = ingest_outcomes(spark, f"{root}/out")
    want = ingest_outcome(spark.createDataFrame(rows, ATTACHMENT_FILES), jobs).select(*got.columns)
    assert sorted(got.collect()) == sorted(want.collect())
    stored = sorted(p for p in os.listdir(os.path.join(root, "out", "store", "job_1")))
    assert stored == sorted(r.catalog_name for r in got.where("job_id = 1 AND accepted").collect())


def test_a_drained_stream_refuses_more_input(spark, scratch):
    root = local_path(scratch)
    rows = [(1, 1, 7, "start", T0, T0), (2, 1, 7, "stop", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1))]
    stream = TimerStream(f"{root}/out", lateness="3 days")
    feed(spark, rows, TIMER_COMMANDS, f"{root}/in", 1)
    stream.run(command_stream(spark, f"{root}/in"))
    stream.drain(spark)
    stream.drain(spark)
    assert [(r.start_cmd_id, r.end_cmd_id) for r in stream.closed_entries(spark).collect()] == [(1, 2)]
    with pytest.raises(RuntimeError):
        stream.process_batch(spark.createDataFrame(rows, TIMER_COMMANDS), stream.last_version(spark) + 1)
