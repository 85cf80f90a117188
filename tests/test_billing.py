"""Invoice grains, rounding and totals on hand-built entries and the demo data set."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from jobledger.functions import times as T
from jobledger.operators import billing as B
from jobledger.operators import entries as E
from jobledger.operators import jobs as J
from jobledger.plans import billing as PB
from jobledger.plans import changes as PX
from jobledger.sources.tables import load_table

ENTRY_COLS = "id long, job_id long, worker_id long, start_time string, end_time string"
JOB_COLS = (
    "id long, customer_id long, description string, status string, creation_date timestamp, base_rate decimal(12,2), "
    "estimated_hours double, last_active timestamp, invoice_number string, is_template boolean"
)
MAT_COLS = "id long, job_id long, material string, quantity decimal(12,3), unit string, timestamp timestamp, price decimal(12,2)"


def jobs(spark, rates):
    created = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(j, 1, f"job {j}", "Active", created, Decimal(r) if r is not None else None, None, None, None, False) for j, r in rates],
        JOB_COLS,
    )


def entry(i, job, day, start, minutes):
    t = dt.datetime.fromisoformat(f"{day}T{start}")
    return (i, job, 1, t.isoformat() + "Z", (t + dt.timedelta(minutes=minutes)).isoformat() + "Z")


def test_grain_by_days_and_weeks(spark):
    rows = [
        entry(1, 1, "2025-03-03", "09:00:00", 60), entry(2, 1, "2025-03-04", "09:00:00", 60), entry(3, 1, "2025-03-05", "09:00:00", 60),
        entry(4, 2, "2025-03-03", "09:00:00", 60), entry(5, 2, "2025-03-04", "09:00:00", 60),
        entry(6, 2, "2025-03-05", "09:00:00", 60), entry(7, 2, "2025-03-06", "09:00:00", 60),
        entry(8, 3, "2025-03-09", "09:00:00", 60), entry(9, 3, "2025-03-10", "09:00:00", 60),
    ]
    lines = B.invoice_labor_lines(jobs(spark, [(1, "60"), (2, "60"), (3, "60")]), spark.createDataFrame(rows, ENTRY_COLS))
    by_job = {}
    for r in lines.collect():
        by_job.setdefault(r.job_id, []).append((r.grain, r.line_key, r.label))
    assert sorted(by_job[1]) == [("day", "2025-03-03", "3 Mar 2025"), ("day", "2025-03-04", "4 Mar 2025"), ("day", "2025-03-05", "5 Mar 2025")]
    assert by_job[2] == [("week", "2025-W10", "Week 10, 2025")]
    assert sorted(by_job[3]) == [("week", "2025-W10", "Week 10, 2025"), ("week", "2025-W11", "Week 11, 2025")]


def test_line_rounding_differs_from_entry_rounding(spark):
    rows = [entry(1, 1, "2025-03-03", "09:00:00", 7), entry(2, 1, "2025-03-03", "10:00:00", 7)]
    js, es = jobs(spark, [(1, "60")]), spark.createDataFrame(rows, ENTRY_COLS)
    mats = spark.createDataFrame([], MAT_COLS)
    line = B.invoice_labor_lines(js, es).first()
    assert (line.minutes, line.amount) == (15, Decimal("15.00"))
    total = B.invoice_totals(js, es, mats).first()
    assert (total.labour_minutes, total.labour) == (10, Decimal("10.00"))
    accounts = spark.createDataFrame([(1, "Ann", "s", "c", "p", "x")], "id long, name string, street string, city string, postal_code string, country string")
    issuer = spark.createDataFrame([("Shop", ("Ann", "DE00", "BIC"))], "business_name string, banking struct<account_holder:string,iban:string,bic:string>")
    doc = B.invoice_documents(js, accounts, issuer, es, mats, "2026-01-01T00:00:00Z").first()
    assert (doc.lines_amount, doc.labour, doc.gap) == (Decimal("15.00"), Decimal("10.00"), Decimal("5.00"))
    assert doc.invoice_number == "2026-0001" and doc.issuer_iban == "DE00"


def test_short_entries_can_be_left_out(spark):
    rows = [entry(1, 1, "2025-03-03", "09:00:00", 7), entry(2, 1, "2025-03-03", "10:00:00", 1.8), entry(3, 1, "2025-03-03", "11:00:00", 3)]
    js, es = jobs(spark, [(1, "60")]), spark.createDataFrame(rows, ENTRY_COLS)
    mats = spark.createDataFrame([], MAT_COLS)
    lines = [B.invoice_labor_lines(js, es, s).first().total_us for s in (0, 108)]
    assert lines == [708_000_000, 600_000_000]
    totals = [B.invoice_totals(js, es, mats, s).first().labour_minutes for s in (0, 108, 180)]
    assert totals == [10, 10, 5]


def test_demo_data_set(spark):
    """A small demo data set: entries that end before they start, an open timer, materials."""
    now = "2025-03-14T12:00:00+00:00"
    as_of = "2025-03-14T13:00:00+00:00"
    js = spark.createDataFrame(
        [
            (1, 1, "Kitchen", "Active", dt.datetime(2025, 3, 1), Decimal("45.00"), 20.0, None, None, False),
            (2, 1, "Bath", "Pending", dt.datetime(2025, 3, 2), Decimal("45.00"), 8.0, None, None, False),
            (3, 2, "Roof", "Completed", dt.datetime(2025, 3, 3), Decimal("40.00"), 12.0, None, None, False),
        ],
        JOB_COLS,
    )
    es = spark.createDataFrame(
        [
            (1, 1, 1, "2025-03-07T12:00:00+00:00", "2025-03-07T09:00:00+00:00"),
            (2, 1, 1, "2025-03-13T12:00:00+00:00", "2025-03-13T08:00:00+00:00"),
            (3, 1, 1, now, None),
        ],
        ENTRY_COLS,
    )
    ms = spark.createDataFrame(
        [
            (1, 1, "Tiles", Decimal("2"), "m2", dt.datetime(2025, 3, 1), Decimal("12.50")),
            (2, 1, "Glue", Decimal("10"), "kg", dt.datetime(2025, 3, 2), Decimal("15.75")),
            (3, 3, "Shingles", Decimal("15"), "pcs", dt.datetime(2025, 3, 3), Decimal("8.25")),
        ],
        MAT_COLS,
    )
    accounts = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string")
    board = [r.job_id for r in J.job_board(js, accounts, es, as_of).orderBy("position").collect()]
    assert board == [1, 2, 3]
    assert E.job_hours(es, as_of).first().hours == -6.0
    assert {r.job_id: r.hours for r in E.rounded_job_hours(js, es, as_of).collect()}[1] == 1.0
    cost = {r.job_id: (r.hours, r.amount) for r in E.job_cost_summary(js, es, as_of).collect()}
    assert cost[1] == (1.0, Decimal("45.00"))
    totals = {r.job_id: (r.labour, r.materials) for r in B.invoice_totals(js, es, ms).collect()}
    assert totals[1] == (Decimal("0.00"), Decimal("182.50"))
    assert totals[3][1] == Decimal("123.75")


def test_invoice_numbers_pad_to_four_digits(spark):
    df = spark.createDataFrame([(7,), (12345,)], "id long")
    got = [r[0] for r in df.select(B.invoice_number_for(2025, df.id)).collect()]
    assert got == ["2025-0007", "2025-12345"]


def test_assign_invoice_numbers_continues_the_count(spark):
    js = spark.createDataFrame(
        [
            (1, 1, "a", "Active", dt.datetime(2025, 1, 1), None, None, None, "2025-0001", False),
            (2, 1, "b", "Active", dt.datetime(2025, 1, 1), None, None, None, None, False),
            (3, 1, "c", "Active", dt.datetime(2025, 1, 1), None, None, None, None, False),
            (4, 1, "d", "Active", dt.datetime(2025, 1, 1), None, None, None, "2024-0009", False),
        ],
        JOB_COLS,
    )
    post_cols = "post_id long, received_at timestamp, worker_id long, kind string, job_id long, target_id long, payload string"
    posts = spark.createDataFrame(
        [
            (10, dt.datetime(2025, 5, 2), 1, "invoice_number_request", 3, None, "{}"),
            (11, dt.datetime(2025, 5, 1), 1, "invoice_number_request", 2, None, "{}"),
            (11, dt.datetime(2025, 5, 1), 1, "invoice_number_request", 2, None, "{}"),
            (12, dt.datetime(2025, 5, 3), 1, "invoice_number_request", 1, None, "{}"),
            (13, dt.datetime(2025, 5, 3), 1, "invoice_number_request", 99, None, "{}"),
            (14, dt.datetime(2025, 6, 3), 1, "invoice_number_request", 3, None, "{}"),
        ],
        post_cols,
    )
    got = {r.job_id: (r.outcome, r.invoice_number) for r in B.assign_invoice_numbers(js, posts).collect()}
    assert got == {2: ("assigned", "2025-0002"), 3: ("assigned", "2025-0003"), 1: ("kept", "2025-0001"), 99: ("rejected", None)}


def test_corrected_bills_are_found(spark, sf_tiny):
    """Against both bills worked out per job from the written next tables."""
    corrected = {r.id: r for r in PX.correct_time_entries(spark, sf_tiny).collect()}
    entries = T.with_entry_times(load_table(spark, sf_tiny, "time_entries")).collect()
    step = lambda start, end: 0 if not (start and end and end > start) else (end - start + dt.timedelta(seconds=150)) // dt.timedelta(seconds=300) * 5
    minutes, materials = [defaultdict(int), defaultdict(int)], [defaultdict(Decimal), defaultdict(Decimal)]
    for e in entries:
        minutes[0][e.job_id] += step(e.start_utc, e.end_utc)
        minutes[1][e.job_id] += step(corrected[e.id].start_utc, corrected[e.id].end_utc)
    for side, rows in enumerate([load_table(spark, sf_tiny, "job_materials"), PX.apply_material_changes(spark, sf_tiny)]):
        for m in rows.collect():
            materials[side][m.job_id] += (m.quantity or 0) * (m.price or 0)
    cents = lambda x: Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)
    now = {r.id: r for r in PX.apply_job_updates(spark, sf_tiny).collect()}
    want = {}
    for job in load_table(spark, sf_tiny, "jobs").where("invoice_number is not null").collect():
        if job.id in now:
            rates = job.base_rate or 0, now[job.id].base_rate or 0
            bills = [(cents(minutes[k][job.id] * rates[k] / Decimal(60)), cents(materials[k][job.id])) for k in (0, 1)]
            if bills[0] != bills[1]:
                want[job.id] = job.invoice_number, *bills[0], *bills[1], sum(bills[1]) - sum(bills[0])
    got = PB.invoice_corrections(spark, sf_tiny).collect()
    assert want and {r.job_id: (r.invoice_number, r.old_labour, r.old_materials, r.new_labour, r.new_materials, r.difference) for r in got} == want


def test_a_rerun_replaces_the_invoices(spark, sf_tiny, scratch):
    for _ in range(2):
        docs = PB.invoice_documents(spark, sf_tiny, out_dir=f"{scratch}/invoices")
    current = PB.current_invoices(spark, f"{scratch}/invoices")
    assert current.count() == docs.count() == current.select("job_id").distinct().count() > 0
