"""Splitting, merging, breaks and filled-in time against loops over sorted entries in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from jobledger.functions import times as T
from jobledger.operators import intervals as I
from jobledger.operators import timers
from jobledger.plans import entries as PE
from jobledger.plans import timers as PT
from jobledger.sources.schemas import READABLE
from jobledger.sources.tables import load_table

DAY, SECOND = T.MICROS_PER_DAY, T.MICROS_PER_SECOND
EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def us(moment):
    return None if moment is None else round((moment - EPOCH) / dt.timedelta(microseconds=1))


def closed_entries(spark, folder):
    rows = T.with_entry_times(load_table(spark, folder, "time_entries")).collect()
    return [(r, us(r.start_utc), us(r.end_utc)) for r in rows if r.start_utc and r.end_utc and r.start_utc < r.end_utc]


def split(spark, folder):
    """Parts of all entries: (entry, part number, local day, start, end)."""
    profiles = load_table(spark, folder, "profiles").collect()
    shift = {p.worker_id: ((p.preferences and p.preferences.time_offset_minutes) or 0) * 60 * SECOND for p in profiles}
    for r, start, end in closed_entries(spark, folder):
        at, part, offset = start, 1, shift.get(r.worker_id, 0)
        while at < end:
            day = (at + offset) // DAY
            until = min(end, (day + 1) * DAY - offset)
            yield r, part, (EPOCH + dt.timedelta(days=day)).date(), at, until
            at, part = until, part + 1


def half_up(length):
    return (length + 150 * SECOND) // (300 * SECOND) * 5


def test_entries_are_split_at_local_midnight(spark, folder):
    got = {(r.entry_id, r.part_no): (r.worker_id, r.job_id, r.local_day, us(r.start_utc), us(r.end_utc), r.minutes) for r in PE.split_time_entries(spark, folder).collect()}
    want = {}
    for r, part, day, start, end in split(spark, folder):
        first = us(r.start_utc)
        want[r.id, part] = r.worker_id, r.job_id, day, start, end, half_up(end - first) - half_up(start - first)
    assert got == want


def test_working_days_count_time_once(spark, folder):
    days = defaultdict(list)
    for r, part, day, start, end in split(spark, folder):
        days[r.worker_id, day].append((start, end, max(r.break_duration or 0, 0) * SECOND if part == 1 else 0))
    want = {}
    for key, parts in days.items():
        covered = gaps = 0
        until = min(parts)[0]
        for start, end, _ in sorted(parts):
            gaps += start > until
            covered += max(0, end - max(start, until))
            until = max(until, end)
        first, worked = min(parts)[0], max(0, covered - sum(p[2] for p in parts))
        want[key] = first, until, gaps, worked, until - first - worked
    rows = PE.working_days(spark, folder).collect()
    assert {(r.worker_id, r.local_day): (us(r.first_start), us(r.last_end), r.gaps, r.worked_us, r.break_us) for r in rows} == want


def timer_entries(spark, folder):
    return sorted(PT.sessionize_timer_commands(spark, folder).collect(), key=lambda r: (r.start_time, r.start_cmd_id))


def test_touching_timer_entries_are_merged(spark, folder):
    merged, last = [], {}
    for r in timer_entries(spark, folder):
        run = last.get((r.worker_id, r.job_id))
        if r.job_id is not None and run and run["end"] == r.start_time:
            run["end"], run["n"] = r.end_time, run["n"] + 1
        else:
            run = last[r.worker_id, r.job_id] = {"row": r, "end": r.end_time, "n": 1}
            merged.append(run)
    want = {m["row"].start_cmd_id: (m["row"].worker_id, m["row"].job_id, m["row"].start_time, m["end"], m["n"]) for m in merged}
    got = PT.merge_timer_entries(spark, folder).collect()
    assert {r.start_cmd_id: (r.worker_id, r.job_id, r.start_time, r.end_time, r.merged_entries) for r in got} == want
    assert len(got) == len(want)


def test_stretches_go_on_past_empty_entries_and_midnight(spark):
    at = lambda hour: dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)
    # Made-up timer entries: a double click, a moment on another job, then work past midnight that still runs.
    rows = [(1, 1, 5, at(20), at(20)), (2, 1, 5, at(20), at(22)), (3, 1, 6, at(22), at(22)), (4, 1, 5, at(22), at(26)), (5, 1, 5, at(26), None),
            (6, 2, None, at(1), at(2)), (7, 2, None, at(2), at(3)), (8, 2, 5, at(5), at(6)), (9, 2, 5, at(7), at(8))]
    df = spark.createDataFrame(rows, "start_cmd_id long, worker_id long, job_id long, start_time timestamp, end_time timestamp")
    got = {(r.start_cmd_id, r.merged_entries, r.end_time) for r in I.merge_timer_entries(df).collect()}
    assert got == {(1, 4, None), (3, 1, at(22)), (6, 1, at(2)), (7, 1, at(3)), (8, 1, at(6)), (9, 1, at(8))}


def test_more_timer_entries_are_merged_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(timers, "TASK_COMMANDS", 10)
    # Made-up timer entries: one worker's unbroken hours on one job over 16 days, apart from one gap.
    hours = [h for h in range(400) if h != 200]
    at = lambda hour: dt.datetime(2025, 1, 1) + dt.timedelta(hours=hour)
    rows = [(h, 1, 5, at(h), at(h + 1)) for h in hours]
    df = spark.createDataFrame(rows, "start_cmd_id long, worker_id long, job_id long, start_time timestamp, end_time timestamp")
    merged = I.merge_timer_entries(df)
    assert {(r.start_cmd_id, r.end_time, r.merged_entries) for r in merged.collect()} == {(0, at(200), 200), (201, at(400), 199)}
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    dealt = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    assert dealt and set(dealt) == {"40"}


def test_only_missing_time_is_filled_in(spark, folder, scratch):
    taken = defaultdict(list)
    for r, start, end in closed_entries(spark, folder):
        taken[r.worker_id].append((start, end))
    want = Counter()
    for r in timer_entries(spark, folder):
        if r.job_id is None or r.end_time is None:
            continue
        free, stop = us(r.start_time), us(r.end_time)
        for start, end in sorted(taken[r.worker_id]):
            if start >= stop:
                break
            if start > free:
                want[r.start_cmd_id, r.worker_id, r.job_id, free, start] += 1
            free = max(free, end)
        if free < stop:
            want[r.start_cmd_id, r.worker_id, r.job_id, free, stop] += 1
    got = PT.backfill_time_entries(spark, folder, f"{scratch}/run").collect()
    assert Counter((r.start_cmd_id, r.worker_id, r.job_id, us(r.start_time), us(r.end_time)) for r in got) == want
    written = spark.read.schema(READABLE["time_entries"]).parquet(f"{scratch}/run/time_entries")
    assert written.count() == written.select("id").distinct().count() == load_table(spark, folder, "time_entries").count() + len(got)
    sessions = spark.createDataFrame(timer_entries(spark, folder), PT.sessionize_timer_commands(spark, folder).schema)
    assert I.missing_time_entries(sessions, written).count() == 0
