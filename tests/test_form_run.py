"""The full form run and posted timer starts against a replay in plain Python."""

from __future__ import annotations

from jobledger.functions import times as T
from jobledger.operators import changes as C
from jobledger.plans import changes as PX
from jobledger.plans import entries as PE
from jobledger.plans import sources as PS


def test_timer_starts_match_a_replay(spark, sf_tiny, scratch):
    got = {(r.source, r.source_id): (r.end_utc, r.running) for r in PX.apply_timer_starts(spark, sf_tiny, f"{scratch}/run").collect()}
    entries = T.with_entry_times(spark.read.parquet(f"{sf_tiny}/time_entries.parquet"))
    state, running = {}, {}
    stored = entries.select("id", "worker_id", "start_utc", "end_utc", T.is_blank(entries["end_time"]).alias("blank")).collect()
    for r in stored:
        state["stored", r.id] = (r.end_utc, False)
        if r.blank and r.start_utc:
            running.setdefault(r.worker_id, []).append((("stored", r.id), r.start_utc))
    posts = C.valid_posts(spark.read.parquet(f"{sf_tiny}/form_posts.parquet"), ["timer_start"]).where("job_id is not null").collect()
    for p in sorted(posts, key=lambda p: (p.received_at, p.post_id)):
        still = []
        for key, start in running.get(p.worker_id, []):
            if start <= p.received_at:
                state[key] = (p.received_at, False)
            else:
                still.append((key, start))
        running[p.worker_id] = [*still, (("post", p.post_id), p.received_at)]
    for open_now in running.values():
        state.update({key: (None, True) for key, _ in open_now})
    assert got == state
    written = spark.read.parquet(f"{scratch}/run/time_entries")
    assert written.count() == len(state) == written.select("id").distinct().count()
    assert written.where(T.is_blank(written["end_time"])).count() >= sum(r for _, r in state.values())


def test_next_entries_hold_the_corrected_times(spark, sf_tiny, scratch):
    fixed = {r.id: r for r in PX.correct_time_entries(spark, sf_tiny, f"{scratch}/run").collect()}
    written = T.with_entry_times(spark.read.parquet(f"{scratch}/run/time_entries").drop("start_utc", "end_utc")).collect()
    assert {r.id: (r.start_utc, r.end_utc) for r in written} == {i: (r.start_utc, r.end_utc) for i, r in fixed.items()}


def test_form_run_applies_every_kind(spark, sf_tiny, scratch):
    before = spark.read.parquet(f"{sf_tiny}/form_posts.parquet")
    PX.apply_form_posts(spark, sf_tiny, f"{scratch}/run").collect()
    read = lambda name: spark.read.parquet(f"{scratch}/run/{name}")
    jobs, posts = read("jobs"), C.valid_posts(before, C.ALL_KINDS)
    assert jobs.count() == jobs.select("id").distinct().count()
    uses = read("rejected_posts").where("reason = 'unknown_template'").select("post_id")
    used = posts.where("kind = 'template_use'").join(uses, "post_id", "left_anti").count()
    assert not used or jobs.count() > spark.read.parquet(f"{sf_tiny}/jobs.parquet").count()
    broken = {r.post_id for r in before.collect()} - {r.post_id for r in posts.collect()}
    assert {r.post_id for r in read("rejected_posts").where("reason = 'bad_payload'").collect()} == broken


def test_sql_hours_equal_entry_durations(spark, sf_tiny):
    hours = {r.id: r.hours for r in PS.sql_entry_hours(spark, sf_tiny).collect()}
    want = PE.entry_durations(spark, sf_tiny)
    key = want.columns[0]
    assert all(abs(hours[r[key]] - r.hours) < 1e-9 for r in want.collect()) and None not in hours.values()
