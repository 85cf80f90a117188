"""Approximate aggregates, the forecast, duplicate clusters and distributed numbering."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobledger.functions.ordering import number_in_order
from jobledger.operators import customers as CU
from jobledger.operators import entries as E
from jobledger.operators import jobs as J
from jobledger.operators.forecast import forecast_held_out, job_labels, training_error
from jobledger.plans import jobs as PJ
from jobledger.plans.entry_sql import entries_cte
from jobledger.sources.tables import load_table, read_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW time_entries AS SELECT * FROM read_parquet('{folder}/time_entries.parquet')")
    return con


def test_approx_distinct_within_bounds(spark, folder):
    exact = dict(
        ((w, (j, k)) for w, j, k in duck(folder).execute(
            f"WITH {entries_cte()} SELECT printf('%d-W%02d', isoyear(start_date), week(start_date)), "
            "count(DISTINCT job_id), count(DISTINCT worker_id) FROM te WHERE start_utc IS NOT NULL GROUP BY 1"
        ).fetchall())
    )
    got = {r.week_key: (r.jobs, r.workers) for r in E.approx_distinct_per_week(load_table(spark, folder, "time_entries")).collect()}
    assert got.keys() == exact.keys()
    for week, (j, k) in exact.items():
        for est, true in zip(got[week], (j, k)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_quantiles_within_bounds(spark, folder):
    durations = {}
    for job, us in duck(folder).execute(
        f"WITH {entries_cte()} SELECT job_id, end_us - start_us FROM te "
        "WHERE start_status = 'ok' AND end_status = 'ok' AND end_us > start_us"
    ).fetchall():
        durations.setdefault(job, []).append(us / 1e6)
    got = {r.job_id: r for r in E.entry_duration_quantiles(load_table(spark, folder, "time_entries")).collect()}
    assert got.keys() == durations.keys()
    for job, values in durations.items():
        values.sort()
        assert got[job].entries == len(values)
        for q, est in ((0.5, got[job].p50_seconds), (0.9, got[job].p90_seconds)):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(est - exact) <= 0.05 * abs(exact)


def test_forecast_beats_the_median(spark, folder):
    row = training_error(load_table(spark, folder, "jobs"), load_table(spark, folder, "time_entries")).first()
    assert row.model_mae < row.median_mae


def union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_duplicate_clusters_match_union_find(spark, folder):
    import re

    accounts = load_table(spark, folder, "accounts").collect()
    keys = {}
    for a in accounts:
        if a.email is not None:
            keys.setdefault("e:" + a.email.strip(" \t\n\x0b\x0c\r").lower(), []).append(a.id)
        digits = re.sub(r"[^0-9]", "", a.phone or "")
        if len(digits) >= 6:
            keys.setdefault("p:" + digits, []).append(a.id)
    pairs = [(ids[0], other) for ids in keys.values() for other in ids[1:]]
    roots = union_find(pairs, [a.id for a in accounts])
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    want = {i: (r, sizes[r]) for i, r in roots.items() if sizes[r] >= 2}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in CU.duplicate_accounts(load_table(spark, folder, "accounts")).collect()}
    assert got == want


def test_numbering_matches_row_number(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(0, 5), rng.choice([None, 1, 2, 3]), rng.randint(0, 3)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, a int, b int, part int")
    order = [F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("id").asc()]
    got = number_in_order(df, order, [("_ba", F.col("a"), F.col("_ba").desc())], name="pos", partition_by=["part"])
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("part").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())
    whole = number_in_order(df, order, [("_ba", F.col("a"), F.col("_ba").desc())], name="pos")
    want_whole = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(whole.collect()) == sorted(want_whole.collect())


def test_overlaps_of_very_long_entries(spark):
    times = [("2000-01-01", "9990-01-01"), ("2024-01-01", "2024-09-01"), ("2024-08-31T12:00", "2024-09-02"), ("2024-09-01", "2024-09-01T01:00")]
    rows = [(i, 1, a, b) for i, (a, b) in enumerate(times)] + [(9, 2, *times[0]), (10, 1, *times[3])]
    entries = spark.createDataFrame(rows, "id long, worker_id long, start_time string, end_time string")
    pairs = {(r.first_id, r.second_id) for r in E.overlapping_entries(entries, "2026-01-01T00:00:00Z").collect()}
    assert pairs == {(0, 1), (0, 2), (0, 3), (0, 10), (1, 2), (2, 3), (2, 10), (3, 10)}


def micros(text):
    return (datetime.fromisoformat(text) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def test_overlaps_with_running_timers_are_whole_and_stored_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(E, "ENTRIES_PER_BLOCK", 100)
    rng = random.Random(5)
    start = lambda: f"2025-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}T{rng.randint(8, 17):02d}:{rng.randint(0, 59):02d}"
    rows = []
    for i in rng.sample(range(10**6), 3000):
        at = start()
        rows.append((i, 1, f"{at}:00Z", None if i % 8 == 0 else f"{at}:{rng.randint(1, 59):02d}.{rng.randint(0, 999999):06d}Z"))
    entries = spark.createDataFrame(rows, "id long, worker_id long, start_time string, end_time string")
    E.overlapping_entries(entries, "2026-01-01T00:00:00Z").coalesce(1).write.parquet(f"{scratch}/pairs")
    pairs = spark.read.parquet(f"{scratch}/pairs")
    spans = sorted((micros(a), micros(b or "2026-01-01T00:00:00Z"), i) for i, _, a, b in rows)
    want = {
        (min(i, j), max(i, j), min(e, f) - t)
        for n, (_, e, i) in enumerate(spans) for t, f, j in spans[n + 1:] if t < e
    }
    got = [(r.first_id, r.second_id, r.overlap_us) for r in pairs.collect()]
    assert len(got) == len(want) and set(got) == want
    stored = sum(f.stat().st_size for f in Path(f"{scratch}/pairs").glob("*.parquet"))
    assert stored < 2 * len(want)


def test_held_out_jobs_are_forecast_well(spark, sf_small, scratch):
    rows = PJ.job_hours_forecast_holdout(spark, sf_small, out_dir=f"{scratch}/out").collect()
    jobs, entries, surveys = read_tables(spark, sf_small, "jobs", "time_entries", "job_surveys")
    errors = spark.read.parquet(f"{scratch}/out/errors").first()
    assert len(rows) > 100 and errors.forecast_error <= 0.8 * errors.median_error
    labels = job_labels(entries).join(jobs.where("status = 'Completed' and creation_date < '2025-01-01'"), F.col("job_id") == F.col("id"))
    assert {round(r.baseline_hours, 6) for r in rows} == {round(labels.agg(F.median("label")).first()[0], 6)}
    nobody = forecast_held_out(jobs, entries, surveys, "1990-01-01T00:00:00Z").first()
    assert (nobody.predicted_hours, nobody.baseline_hours) == (0.0, None)


def test_dossiers_hold_everything_of_a_job_over_their_pages(spark, folder):
    tables = read_tables(spark, folder, "jobs", "accounts", "time_entries", "job_materials", "job_notes", "job_images")
    dossiers = J.job_dossiers(*tables, "2026-01-01T00:00:00Z", page_size=5).orderBy("job_id", "page").collect()
    costs = {r.job_id: r.amount for r in E.job_cost_summary(tables[0], tables[2], "2026-01-01T00:00:00Z").collect()}
    texts = {r.job_id: r.combined for r in J.combined_notes(tables[4]).collect()}
    found = {}
    for r in dossiers:
        assert max(map(len, (r.entries, r.materials, r.notes, r.images))) <= 5
        assert r.amount == costs.get(r.job_id, 0)
        found.setdefault(r.job_id, []).append(r)
    assert sorted(found) == sorted(r.job_id for r in J.jobs_with_customer(*tables[:2]).collect())
    for job, pages in found.items():
        assert [r.page for r in pages] == list(range(1, len(pages) + 1))
        assert "\n".join(r.combined_notes for r in pages if r.notes) == texts.get(job, "")
    for name, table in (("materials", tables[3]), ("images", tables[5])):
        held = sorted(x.id for r in dossiers for x in r[name])
        assert held == sorted(r.id for r in table.collect() if r.job_id in found)
