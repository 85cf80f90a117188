"""Time-entry jobs: parsing, durations, rounding, calendar, timers and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.functions.times import ISO_INSTANT_PATTERN
from jobledger.operators import entries as E
from jobledger.operators import intervals as I
from jobledger.plans import DEFAULT_AS_OF
from jobledger.plans.entry_sql import entries_cte, week_key
from jobledger.sources.tables import load_table, read_tables


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "time_entries")


def normalize_entry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.normalize_entry_times(_entries(spark, data_dir))


def entry_durations(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.entry_durations(_entries(spark, data_dir), as_of)


def billable_entries(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.billable_entries(_entries(spark, data_dir), as_of)


def rounded_entry_minutes(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.rounded_entry_minutes(_entries(spark, data_dir), as_of)


def entry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.entry_calendar(_entries(spark, data_dir))


def job_hours(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.job_hours(_entries(spark, data_dir), as_of)


def rounded_job_hours(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.rounded_job_hours(*read_tables(spark, data_dir, "jobs", "time_entries"), as_of)


def job_cost_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.job_cost_summary(*read_tables(spark, data_dir, "jobs", "time_entries"), as_of)


def job_week_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.job_week_timesheet(_entries(spark, data_dir))


def worker_weekly_utilization(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.worker_weekly_utilization(_entries(spark, data_dir), as_of)


def split_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed entries cut at local midnight, so that each day gets its own share."""
    return I.split_time_entries(*read_tables(spark, data_dir, "time_entries", "profiles"))


def working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worker's start, end, work and breaks per local day."""
    return I.working_days(*read_tables(spark, data_dir, "time_entries", "profiles"))


def approx_distinct_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_distinct_per_week(_entries(spark, data_dir))


def entry_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.entry_duration_quantiles(_entries(spark, data_dir))


def audit_time_entries(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.audit_time_entries(_entries(spark, data_dir), as_of)


def active_timers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.active_timers(*read_tables(spark, data_dir, "time_entries", "jobs"), as_of)


def latest_open_timer(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.latest_open_timer(*read_tables(spark, data_dir, "time_entries", "profiles"), as_of)


def recent_entries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return E.recent_entries(*read_tables(spark, data_dir, "time_entries", "jobs"), k)


def localized_timesheet(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.localized_timesheet(*read_tables(spark, data_dir, "time_entries", "profiles"), as_of)


def overlapping_entries(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return E.overlapping_entries(_entries(spark, data_dir), as_of)


AS_OF_US = "epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')"

NORMALIZE_ENTRY_TIMES_SQL = f"""
WITH {entries_cte()}
SELECT id, start_utc, end_utc, start_status, end_status FROM te
"""

ENTRY_DURATIONS_SQL = f"""
WITH {entries_cte()}
SELECT id, job_id, duration_us, duration_us / 3.6e9 AS hours, is_open FROM te
"""

BILLABLE_ENTRIES_SQL = f"""
WITH {entries_cte()}
SELECT id, job_id, duration_us, is_open FROM te WHERE duration_us > 0
"""

ROUNDED_ENTRY_MINUTES_SQL = f"""
WITH {entries_cte()}
SELECT id, duration_us,
  5 * CAST(round_even(CAST(duration_us AS DECIMAL(38,6)) / 300000000, 0) AS BIGINT) AS half_even_min,
  5 * CAST(floor((duration_us + 150000000) / 300000000) AS BIGINT) AS half_up_min,
  5 * CAST(floor((duration_us + 240000000) / 300000000) AS BIGINT) AS up_from_1min_min
FROM te
"""

ENTRY_CALENDAR_SQL = f"""
WITH {entries_cte()}
SELECT id, start_date, dayname(start_date) AS weekday_name, monthname(start_date) AS month_name,
  CAST(isoyear(start_date) AS INTEGER) AS iso_year, CAST(week(start_date) AS INTEGER) AS iso_week,
  {week_key('start_date')} AS week_key,
  printf('Week %d, %d', week(start_date), isoyear(start_date)) AS week_label,
  CAST(start_date - CAST(isodow(start_date) - 1 AS INTEGER) AS DATE) AS week_monday,
  CAST(start_date - CAST(isodow(start_date) - 1 AS INTEGER) + 6 AS DATE) AS week_sunday
FROM te WHERE start_utc IS NOT NULL
"""

JOB_HOURS_SQL = f"""
WITH {entries_cte()}
SELECT job_id, count(*) AS entries, sum(duration_us) / 3.6e9 AS hours FROM te GROUP BY job_id
"""

ROUNDED_JOB_HOURS_SQL = f"""
WITH {entries_cte()},
k AS (SELECT job_id, sum(duration_us) AS us FROM te WHERE duration_us > 108000000 GROUP BY job_id),
t AS (SELECT j.id AS job_id, CAST(coalesce(k.us, 0) AS BIGINT) AS total_us FROM jobs j LEFT JOIN k ON k.job_id = j.id)
SELECT job_id, total_us, 5 * CAST(round_even(CAST(total_us AS DECIMAL(38,6)) / 300000000, 0) AS BIGINT) AS rounded_minutes,
  5 * CAST(round_even(CAST(total_us AS DECIMAL(38,6)) / 300000000, 0) AS BIGINT) / 60.0 AS hours
FROM t
"""

JOB_COST_SUMMARY_SQL = f"""
WITH {entries_cte()},
p AS (SELECT job_id, sum(duration_us) AS us FROM te WHERE duration_us > 0 GROUP BY job_id)
SELECT j.id AS job_id, coalesce(p.us, 0) / 3.6e9 AS hours,
  CAST(round(CAST(coalesce(p.us, 0) AS DECIMAL(38,0)) * coalesce(j.base_rate, 0) / 3600000000, 2) AS DECIMAL(18,2)) AS amount
FROM jobs j LEFT JOIN p ON p.job_id = j.id
"""

JOB_WEEK_TIMESHEET_SQL = f"""
WITH {entries_cte()},
k AS (SELECT job_id, {week_key('start_date')} AS week_key, end_us - start_us AS us FROM te
      WHERE start_status = 'ok' AND end_status = 'ok' AND end_us - start_us > 0)
SELECT job_id, week_key, count(*) AS entries, sum(us) AS total_us,
  5 * CAST(floor((sum(us) + 240000000) / 300000000) AS BIGINT) AS rounded_minutes
FROM k GROUP BY job_id, week_key
"""

WORKER_WEEKLY_UTILIZATION_SQL = f"""
WITH {entries_cte()}
SELECT worker_id, {week_key('start_date')} AS week_key, count(*) AS entries, count(DISTINCT job_id) AS jobs,
  sum(duration_us) / 3.6e9 AS hours
FROM te WHERE start_status = 'ok' AND duration_us > 0 GROUP BY 1, 2
"""

AUDIT_TIME_ENTRIES_SQL = f"""
WITH {entries_cte()},
w AS (SELECT worker_id, count(*) FILTER (WHERE is_open) AS n FROM te GROUP BY worker_id)
SELECT te.id, te.worker_id,
  start_status = 'ok' AND regexp_extract(start_time, '{ISO_INSTANT_PATTERN}', 4) = '' AS zoneless,
  start_status <> 'ok' AS start_invalid, end_status = 'invalid' AS end_invalid, is_open,
  duration_us / 3.6e9 AS hours, coalesce(w.n, 0) AS worker_open_timers
FROM te LEFT JOIN w ON w.worker_id = te.worker_id
"""

ACTIVE_TIMERS_SQL = f"""
WITH {entries_cte()},
r AS (SELECT id, job_id, worker_id, start_utc, CAST(greatest(floor(({AS_OF_US} - start_us) / 1e6), 0) AS BIGINT) AS s FROM te WHERE is_open)
SELECT r.id, r.job_id, r.worker_id, j.description, r.start_utc,
  printf('%02d:%02d:%02d', s // 3600, (s % 3600) // 60, s % 60) AS elapsed
FROM r JOIN jobs j ON j.id = r.job_id
"""

LATEST_OPEN_TIMER_SQL = f"""
WITH {entries_cte()},
r AS (SELECT worker_id, arg_max(id, id) AS entry_id, arg_max(job_id, id) AS job_id, arg_max(start_us, id) AS s
      FROM te WHERE is_open GROUP BY worker_id)
SELECT r.worker_id, r.entry_id, r.job_id, ({AS_OF_US} - r.s) / 3.6e9 AS hours_utc,
  ({AS_OF_US} + CAST(coalesce(p.preferences.time_offset_minutes, 0) AS BIGINT) * 60000000 - r.s) / 3.6e9 AS hours_local
FROM r LEFT JOIN profiles p ON p.worker_id = r.worker_id
"""

RECENT_ENTRIES_SQL = f"""
WITH {entries_cte()},
r AS (SELECT id, job_id, start_utc, row_number() OVER (ORDER BY start_utc DESC, id DESC) AS rank
      FROM te WHERE start_utc IS NOT NULL)
SELECT CAST(r.rank AS INTEGER) AS rank, r.id, r.job_id, r.start_utc, j.description
FROM r LEFT JOIN jobs j ON j.id = r.job_id WHERE r.rank <= 5
"""

OVERLAPPING_ENTRIES_SQL = f"""
WITH {entries_cte()},
iv AS (SELECT id, worker_id, start_us AS s, start_us + duration_us AS e FROM te
       WHERE start_status = 'ok' AND duration_us > 0)
SELECT a.id AS first_id, b.id AS second_id, a.worker_id, least(a.e, b.e) - greatest(a.s, b.s) AS overlap_us
FROM iv a JOIN iv b ON a.worker_id = b.worker_id AND a.id < b.id AND a.s < b.e AND b.s < a.e
"""

LOCALIZED_TIMESHEET_SQL = f"""
WITH {entries_cte()},
o AS (SELECT te.*, CAST(coalesce(p.preferences.time_offset_minutes, 0) AS BIGINT) * 60000000 AS off
      FROM te LEFT JOIN profiles p ON p.worker_id = te.worker_id WHERE start_status = 'ok'),
f AS (SELECT *, CAST(greatest(duration_us, 0) // 1000000 AS BIGINT) AS secs,
             CAST((greatest(duration_us, 0) + 30000000) // 60000000 AS BIGINT) AS mins FROM o)
SELECT id, worker_id,
  strftime(make_timestamp(start_us + off), '%Y-%m-%d %H:%M:%S') AS local_start,
  CASE end_status WHEN 'blank' THEN '' WHEN 'invalid' THEN 'Invalid time'
       ELSE strftime(make_timestamp(end_us + off), '%Y-%m-%d %H:%M:%S') END AS local_end,
  printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS duration_hms,
  printf('%d:%02d', mins // 60, mins % 60) AS duration_hm
FROM f
"""
