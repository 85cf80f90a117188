"""Entry time parsing, durations, rounding, calendar and text formats on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.functions import times as T
from jobledger.operators import entries as E

AS_OF = "2025-03-14T13:00:00+00:00"


def entries(spark, rows):
    cols = "id long, job_id long, worker_id long, start_time string, end_time string"
    return spark.createDataFrame(rows, cols)


def test_iso_forms_parse_to_one_instant(spark):
    texts = ["2025-03-14T12:00:00+00:00", "2025-03-14T12:00:00Z", "2025-03-14T13:00:00+01:00", " 2025-03-14 12:00:00 "]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(T.parse_iso_instant(F.col("s")).alias("t"))
    values = {r.t for r in df.collect()}
    assert len(values) == 1


@pytest.mark.parametrize(
    "text,status",
    [
        ("2025-03-14 12:30:45", "ok"),
        ("2025-03-14", "ok"),
        ("2025-03-14T12:00:00.123456Z", "ok"),
        ("", "blank"),
        ("   ", "blank"),
        (None, "blank"),
        ("not a time", "invalid"),
        ("now", "invalid"),
        ("14:30", "invalid"),
        ("2024-13-45T00:00:00", "invalid"),
        ("2025-02-30T10:00:00Z", "invalid"),
    ],
)
def test_time_status(spark, text, status):
    df = spark.createDataFrame([(text,)], "s string")
    parsed = T.parse_iso_instant(F.col("s"))
    assert df.select(T.time_status(F.col("s"), parsed)).first()[0] == status


def test_durations_follow_the_reference_vectors(spark):
    rows = [
        (1, 1, 1, "2025-03-14T12:00:00+00:00", "2025-03-14T13:00:00+00:00"),
        (2, 1, 1, "2025-03-14T12:00:00+00:00", "2025-03-14T14:00:00+01:00"),
        (3, 1, 1, "2025-03-14T12:00:00", "2025-03-14T13:30:45"),
        (4, 1, 1, "2025-03-14T12:00:00Z", None),
        (5, 1, 1, "2025-03-14T12:00:00Z", "  "),
        (6, 1, 1, "not a time", "2025-03-14T13:00:00Z"),
        (7, 1, 1, "2025-03-14T12:00:00Z", "garbage"),
        (8, 1, 1, "2025-03-14T12:00:00Z", "2025-03-14T11:00:00Z"),
    ]
    got = {r.id: r for r in E.entry_durations(entries(spark, rows), AS_OF).collect()}
    assert got[1].hours == 1.0
    assert got[2].hours == 1.0
    assert got[3].duration_us == 5445 * 1_000_000
    assert got[4].is_open and got[4].hours == 1.0
    assert got[5].is_open
    assert not got[6].is_open and got[6].duration_us == 0
    assert not got[7].is_open and got[7].duration_us == 0
    assert got[8].hours == -1.0


def test_job_hours_sums_the_reference_example(spark):
    rows = [
        (1, 1, 1, "2025-03-14T12:00:00Z", "2025-03-14T13:00:00Z"),
        (2, 1, 1, "2025-03-14T14:00:00Z", "2025-03-14T14:30:00Z"),
        (3, 1, 1, "2025-03-14T16:00:00Z", "2025-03-14T16:45:00Z"),
    ]
    assert E.job_hours(entries(spark, rows), AS_OF).first().hours == 2.25


@pytest.mark.parametrize(
    "seconds,half_even,half_up,up_from_1min",
    [
        (59, 0, 0, 0),
        (60, 0, 0, 5),
        (149, 0, 0, 5),
        (150, 0, 5, 5),
        (450, 10, 10, 10),
        (1259, 20, 20, 20),
        (1260, 20, 20, 25),
        (1350, 20, 25, 25),
        (7350, 120, 125, 125),
        (-150, 0, 0, 0),
        (-450, -10, -5, -5),
    ],
)
def test_rounding_rules(spark, seconds, half_even, half_up, up_from_1min):
    us = F.lit(seconds * 1_000_000).cast("long")
    row = spark.range(1).select(
        money.half_even_minutes(us), money.half_up_minutes(us), money.up_from_1min_minutes(us)
    ).first()
    assert tuple(row) == (half_even, half_up, up_from_1min)


def test_cents_round_half_up_away_from_zero(spark):
    row = spark.range(1).select(
        money.cents_half_up(F.lit(5), 10), money.cents_half_up(F.lit(-5), 10), money.cents_half_up(F.lit(4), 10)
    ).first()
    assert tuple(int(v) for v in row) == (1, -1, 0)


@pytest.mark.parametrize(
    "day,key,monday",
    [("2024-12-30", "2025-W01", "2024-12-30"), ("2021-01-03", "2020-W53", "2020-12-28"), ("2025-03-04", "2025-W10", "2025-03-03")],
)
def test_iso_weeks(spark, day, key, monday):
    row = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date").select(
        T.week_key(F.col("d")), T.week_monday(F.col("d")), T.week_label(F.col("d")), T.day_label(F.col("d"))
    ).first()
    assert row[0] == key
    assert row[1] == dt.date.fromisoformat(monday)
    assert row[2].startswith("Week ")


def test_day_label(spark):
    row = spark.createDataFrame([(dt.date(2025, 3, 4),)], "d date").select(T.day_label(F.col("d"))).first()
    assert row[0] == "4 Mar 2025"


@pytest.mark.parametrize(
    "seconds,hms",
    [(0, "00:00:00"), (3661, "01:01:01"), (86399, "23:59:59"), (-10, "00:00:00"), (443_000, "123:03:20")],
)
def test_hms_text(spark, seconds, hms):
    assert spark.range(1).select(T.hms_text(F.lit(seconds * 1_000_000))).first()[0] == hms


def test_hm_text_rounds_to_minutes(spark):
    values = [(65 * 60 * 1_000_000,), (59 * 60 * 1_000_000 + 30_000_000,), (-1,)]
    df = spark.createDataFrame(values, "us long").select(T.hm_text_rounded(F.col("us")).alias("t"))
    assert [r.t for r in df.collect()] == ["1:05", "1:00", "0:00"]


def test_localized_timesheet_formats(spark):
    rows = [
        (1, 1, 7, "2025-03-14T12:30:45", "2025-03-14T13:31:46"),
        (2, 1, 7, "2025-03-14T12:30:45", None),
        (3, 1, 8, "2025-03-14T12:30:45", "invalid"),
    ]
    profiles = spark.createDataFrame(
        [(7, (120,))], "worker_id long, preferences struct<time_offset_minutes:int>"
    )
    got = {r.id: r for r in E.localized_timesheet(entries(spark, rows), profiles, AS_OF).collect()}
    assert got[1].local_start == "2025-03-14 14:30:45"
    assert got[1].local_end == "2025-03-14 15:31:46"
    assert got[1].duration_hms == "01:01:01"
    assert got[2].local_end == ""
    assert got[3].local_start == "2025-03-14 12:30:45"
    assert got[3].local_end == "Invalid time"


def test_normalize_timestamps_with_epoch_and_pattern(spark):
    df = spark.createDataFrame([("1710417600", "14.03.2024 12:00 +0000"), ("now", "junk")], "a string, b string")
    out = T.normalize_timestamps(df, ["a"])
    out = T.normalize_timestamps(out, ["b"], fmt="dd.MM.yyyy HH:mm Z").collect()
    assert out[0].a == out[0].b and out[0].a_status == "ok" and out[0].b_status == "ok"
    assert out[1].a is None and out[1].a_status == "invalid" and out[1].b_status == "invalid"


def test_round_durations_and_closed_only(spark):
    rows = [(1, 1, 1, "2025-03-14T12:00:00Z", "2025-03-14T12:22:30Z"), (2, 1, 1, "2025-03-14T12:00:00Z", None)]
    df = E.billable_entries(entries(spark, rows), AS_OF, closed_only=True)
    assert [r.id for r in df.collect()] == [1]
    got = E.round_durations(df, "duration_us", "half_even").first().duration_us_half_even_min
    assert got == 20


def _py_steps(us, offset):
    return 5 * ((us + offset) // 300_000_000)


def _py_half_even(us):
    q, r = divmod(us, 300_000_000)
    if 2 * r > 300_000_000 or (2 * r == 300_000_000 and q % 2 == 1):
        q += 1
    return 5 * q


def test_rounding_matches_integer_arithmetic_on_random_values(spark):
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(11)
    values = [rng.randint(-10**13, 10**13) for _ in range(300)]
    values += [k * 150_000_000 for k in range(-20, 21)] + [2**52, -(2**52), 10**17]
    df = spark.createDataFrame([(v,) for v in values], "us long")
    rows = df.select(
        "us",
        money.half_even_minutes(F.col("us")).alias("he"),
        money.half_up_minutes(F.col("us")).alias("hu"),
        money.up_from_1min_minutes(F.col("us")).alias("u1"),
        money.cents_half_up(F.col("us"), 3_600_000_000).alias("c"),
    ).collect()
    for r in rows:
        assert r.he == _py_half_even(r.us)
        assert r.hu == _py_steps(r.us, 150_000_000)
        assert r.u1 == _py_steps(r.us, 240_000_000)
        want = (Decimal(r.us) / Decimal(3_600_000_000)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert int(r.c) == int(want)
