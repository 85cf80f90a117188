"""Report jobs: daily, weekly, monthly hours and revenue, week detail, week picker, ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import reports as R
from jobledger.plans import DEFAULT_AS_OF
from jobledger.plans.entry_sql import cents_half_up, entries_cte, money, rate_cents, week_key
from jobledger.sources.tables import read_tables

REPORT_TABLES = ("time_entries", "jobs", "accounts")
DEFAULT_WEEK = "2025-W01"


def _report_tables(spark: SparkSession, data_dir: str, typed_dir: str | None) -> list[DataFrame]:
    """Entries, jobs and accounts; entries from the typed, month-partitioned table when given.

    The typed table (written by the typed load) already holds parsed UTC times,
    so reports over it skip parsing the entry text.
    """
    entries, jobs, accounts = read_tables(spark, data_dir, *REPORT_TABLES)
    if typed_dir is not None:
        entries = spark.read.parquet(f"{typed_dir.rstrip('/')}/time_entries")
    return [entries, jobs, accounts]


def daily_job_hours(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, typed_dir: str | None = None
) -> DataFrame:
    return R.daily_job_hours(*_report_tables(spark, data_dir, typed_dir), as_of)


def weekly_summary(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, typed_dir: str | None = None
) -> DataFrame:
    return R.weekly_summary(*_report_tables(spark, data_dir, typed_dir), as_of)


def monthly_summary(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, typed_dir: str | None = None
) -> DataFrame:
    return R.monthly_summary(*_report_tables(spark, data_dir, typed_dir), as_of)


def week_entries(
    spark: SparkSession, data_dir: str, week: str = DEFAULT_WEEK, as_of: str = DEFAULT_AS_OF, typed_dir: str | None = None
) -> DataFrame:
    return R.week_entries(*_report_tables(spark, data_dir, typed_dir), week, as_of).drop("report_us")


def week_breakdown(
    spark: SparkSession, data_dir: str, week: str = DEFAULT_WEEK, as_of: str = DEFAULT_AS_OF, typed_dir: str | None = None
) -> DataFrame:
    return R.week_breakdown(*_report_tables(spark, data_dir, typed_dir), week, as_of)


def available_weeks(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.available_weeks(*read_tables(spark, data_dir, "time_entries"), as_of)


def customer_revenue_ranking(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, typed_dir: str | None = None
) -> DataFrame:
    return R.customer_revenue_ranking(*_report_tables(spark, data_dir, typed_dir), as_of)


_REPORT_ROWS = f"""
WITH {entries_cte()},
bj AS (SELECT j.id AS job_id, j.description, a.name AS customer_name, j.base_rate
       FROM jobs j JOIN accounts a ON a.id = j.customer_id),
r AS (SELECT te.*, bj.description, bj.customer_name, bj.base_rate,
             CAST(report_us AS HUGEINT) * {rate_cents('bj.base_rate')} AS us_rate
      FROM te JOIN bj ON bj.job_id = te.job_id
      WHERE start_status = 'ok' AND report_us IS NOT NULL)
"""

DAILY_JOB_HOURS_SQL = f"""{_REPORT_ROWS}
SELECT start_date AS day, job_id, any_value(description) AS description, any_value(customer_name) AS customer_name,
       any_value(base_rate) AS base_rate, sum(report_us) / 3.6e9 AS hours
FROM r GROUP BY start_date, job_id
"""

WEEKLY_SUMMARY_SQL = f"""{_REPORT_ROWS},
w AS (SELECT *, {week_key('start_date')} AS week_key,
             CAST(start_date - CAST(isodow(start_date) - 1 AS INTEGER) AS DATE) AS week_monday FROM r)
SELECT week_key, week_monday, job_id, sum(report_us) / 3.6e9 AS hours,
       {money(cents_half_up('sum(us_rate)', 3600000000))} AS amount
FROM w GROUP BY week_key, week_monday, job_id
UNION ALL
SELECT week_key, week_monday, NULL AS job_id, sum(report_us) / 3.6e9 AS hours,
       {money(cents_half_up('sum(us_rate)', 3600000000))} AS amount
FROM w GROUP BY week_key, week_monday
"""

MONTHLY_SUMMARY_SQL = f"""{_REPORT_ROWS}
SELECT strftime(start_date, '%Y-%m') AS month, job_id, count(*) AS entries, sum(report_us) / 3.6e9 AS hours,
       {money(cents_half_up('sum(us_rate)', 3600000000))} AS amount
FROM r GROUP BY 1, 2
"""

WEEK_ENTRIES_SQL = f"""
WITH {entries_cte()}
SELECT te.id, te.job_id, j.description, a.name AS customer_name, j.base_rate, te.start_utc,
       te.report_us / 3.6e9 AS hours
FROM te JOIN jobs j ON j.id = te.job_id JOIN accounts a ON a.id = j.customer_id
WHERE te.start_utc >= TIMESTAMPTZ '2024-12-30 00:00:00+00' AND te.start_utc < TIMESTAMPTZ '2025-01-06 00:00:00+00'
"""

WEEK_BREAKDOWN_SQL = f"""
WITH {entries_cte()},
w AS (SELECT te.job_id, te.start_date AS day, te.report_us, CAST(te.report_us AS HUGEINT) * {rate_cents('j.base_rate')} AS us_rate
      FROM te JOIN jobs j ON j.id = te.job_id JOIN accounts a ON a.id = j.customer_id
      WHERE te.start_utc >= TIMESTAMPTZ '2024-12-30 00:00:00+00' AND te.start_utc < TIMESTAMPTZ '2025-01-06 00:00:00+00'
        AND te.report_us IS NOT NULL)
SELECT CASE grouping(day, job_id) WHEN 0 THEN 'day_job' WHEN 1 THEN 'day' WHEN 2 THEN 'job' ELSE 'all' END AS level,
       day, job_id, sum(report_us) / 3.6e9 AS hours, {money(cents_half_up('sum(us_rate)', 3600000000))} AS amount,
       count(DISTINCT job_id) AS jobs
FROM w GROUP BY CUBE (day, job_id)
"""

AVAILABLE_WEEKS_SQL = f"""
WITH {entries_cte()},
w AS (SELECT DISTINCT {week_key('start_date')} AS week_key,
             CAST(start_date - CAST(isodow(start_date) - 1 AS INTEGER) AS DATE) AS week_monday
      FROM te WHERE start_utc IS NOT NULL)
SELECT week_key, week_monday, true AS has_entries FROM w
UNION ALL
SELECT '2026-W01', DATE '2025-12-29', false WHERE NOT EXISTS (SELECT 1 FROM w WHERE week_key = '2026-W01')
"""

CUSTOMER_REVENUE_RANKING_SQL = f"""
WITH {entries_cte()},
pj AS (SELECT job_id, sum(duration_us) AS us FROM te WHERE duration_us > 0 GROUP BY job_id),
pc AS (SELECT j.customer_id, sum(CAST(pj.us AS HUGEINT) * {rate_cents('j.base_rate')}) AS us_rate
       FROM pj JOIN jobs j ON j.id = pj.job_id GROUP BY j.customer_id),
rv AS (SELECT a.id AS customer_id, a.name, {money(cents_half_up('coalesce(pc.us_rate, 0)', 3600000000))} AS revenue
       FROM accounts a LEFT JOIN pc ON pc.customer_id = a.id)
SELECT customer_id, name, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM rv
"""
