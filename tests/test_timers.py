"""Timer sessionizing against a plain sequential state machine."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from jobledger.operators.timers import late_command_report, sessionize_timer_commands

T0 = dt.datetime(2025, 3, 14, 8, 0, 0)
COLS = "id long, worker_id long, job_id long, action string, ts timestamp, received_at timestamp"


def replay(commands):
    """The timer as a plain sequential state machine: one open entry per worker, commands in (ts, id) order."""
    entries, open_entry = [], {}
    unique = {c[0]: c for c in commands}
    for cid, worker, job, action, ts, _ in sorted(unique.values(), key=lambda c: (c[4], c[0])):
        current = open_entry.get(worker)
        if action in ("start", "resume"):
            if current:
                current["end"] = (ts, cid)
            open_entry[worker] = {"start": cid, "worker": worker, "job": job, "ts": ts, "end": None}
            entries.append(open_entry[worker])
        elif action in ("stop", "pause"):
            if current and job is not None and current["job"] == job:
                current["end"] = (ts, cid)
                open_entry[worker] = None
        elif action == "stop_all":
            if current:
                current["end"] = (ts, cid)
                open_entry[worker] = None
    return sorted(
        (e["start"], e["worker"], e["job"], e["ts"], e["end"][0] if e["end"] else None, e["end"][1] if e["end"] else None)
        for e in entries
    )


def run(spark, commands):
    df = spark.createDataFrame(commands, COLS)
    out = sessionize_timer_commands(df).collect()
    return sorted((r.start_cmd_id, r.worker_id, r.job_id, r.start_time, r.end_time, r.end_cmd_id) for r in out)


def cmd(i, action, job, minutes, worker=1):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, worker, job, action, ts, ts)


def test_start_b_closes_a_and_stop_a_is_ignored(spark):
    commands = [cmd(1, "start", 10, 0), cmd(2, "start", 20, 5), cmd(3, "stop", 10, 7), cmd(4, "stop", 20, 9)]
    got = run(spark, commands)
    assert [(r[0], r[5]) for r in got] == [(1, 2), (2, 4)]


def test_stop_with_nothing_open_then_two_starts(spark):
    commands = [cmd(1, "stop", 10, 0), cmd(2, "start", 10, 1), cmd(3, "start", 10, 2)]
    got = run(spark, commands)
    assert [(r[0], r[5]) for r in got] == [(2, 3), (3, None)]


def test_entries_cross_midnight_and_days(spark):
    commands = [cmd(1, "start", 10, 0), cmd(2, "stop", 99, 60 * 30), cmd(3, "pause", 10, 60 * 50), cmd(4, "stop_all", None, 60 * 51)]
    assert run(spark, commands) == replay(commands)


def test_resent_copies_count_once(spark):
    commands = [cmd(1, "start", 10, 0), cmd(1, "start", 10, 0), cmd(2, "stop", 10, 3), cmd(2, "stop", 10, 3)]
    assert run(spark, commands) == replay(commands)


ACTIONS = ["start", "resume", "stop", "pause", "stop_all"]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(ACTIONS),
            st.integers(1, 3),
            st.integers(0, 3000),
            st.integers(1, 2),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_matches_sequential_replay(spark, steps):
    commands = []
    for i, (action, job, minute, worker) in enumerate(steps, start=1):
        commands.append(cmd(i, action, None if action == "stop_all" else job, minute, worker))
    assert run(spark, commands) == replay(commands)


def test_late_command_report(spark):
    commands = [
        (1, 1, 1, "start", T0, T0 + dt.timedelta(minutes=10)),
        (1, 1, 1, "start", T0, T0 + dt.timedelta(minutes=10)),
        (2, 1, 1, "stop", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1, seconds=30)),
        (3, 1, 1, "stop", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2) - dt.timedelta(seconds=90)),
    ]
    row = late_command_report(spark.createDataFrame(commands, COLS)).first()
    assert (row.commands, row.late_commands, row.max_delay_seconds) == (3, 1, 600)


def test_more_commands_are_dealt_to_more_tasks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from jobledger.operators import timers

    monkeypatch.setattr(timers, "TASK_COMMANDS", 10)
    commands = spark.range(400).select("id", (F.col("id") % 5).alias("worker_id"), F.col("id").alias("_bucket"))
    assert timers._by_worker_and_bucket(commands).rdd.getNumPartitions() == 41


def test_small_looking_shares_are_not_put_into_one_task(spark, monkeypatch):
    from pyspark.sql import functions as F

    from jobledger.operators import timers

    monkeypatch.setattr(timers, "TASK_COMMANDS", 100)
    commands = spark.range(400).select("id", (F.col("id") % 5).alias("worker_id"), F.col("id").alias("_bucket"))
    shares = timers._by_worker_and_bucket(commands).groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) > 4 and max(s["count"] for s in shares) <= 100


def test_commands_are_windowed_once_for_closed_and_once_for_open_entries(spark):
    df = spark.createDataFrame([cmd(1, "start", 10, 0), cmd(2, "stop", 10, 5)], COLS)
    plan = sessionize_timer_commands(df)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "AS _next_hard" in line]
    assert len(windows) <= 2
    assert not any("SortAggregate" in line and "first(" in line for line in plan.splitlines())


def test_stops_on_later_days_are_looked_up_by_more_tasks(spark, monkeypatch):
    import re

    from jobledger.operators import timers

    monkeypatch.setattr(timers, "TASK_COMMANDS", 10)
    rows = [cmd(i, "start" if i % 2 else "stop", 10, i) for i in range(400)]
    plan = sessionize_timer_commands(spark.createDataFrame(rows, COLS))._jdf.queryExecution().executedPlan().toString()
    by_job = re.findall(r"Exchange hashpartitioning\(worker_id#\d+L?, job_id#\d+L?, (\d+)\)", plan)
    assert by_job and set(by_job) == {"41"}
