"""Job board, search, templates, notes, dossiers and job-level checks, as runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import forecast as FC
from jobledger.operators import jobs as J
from jobledger.plans import DEFAULT_AS_OF
from jobledger.plans.entry_sql import entries_cte
from jobledger.session import new_run_dir
from jobledger.sources.tables import load_table, read_tables


def job_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The main job list in board order (see :func:`jobledger.operators.jobs.job_board`)."""
    return J.job_board(*read_tables(spark, data_dir, "jobs", "accounts", "time_entries"), as_of)


def active_job_board(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The quick-timer board of Active jobs."""
    return J.active_job_board(*read_tables(spark, data_dir, "jobs", "accounts", "time_entries"), as_of)


def jobs_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs with their customer's name."""
    out = J.jobs_with_customer(load_table(spark, data_dir, "jobs"), load_table(spark, data_dir, "accounts"))
    return out.select("job_id", "customer_id", "customer_name", "description", "status", "base_rate")


def search_jobs(spark: SparkSession, data_dir: str, term: str = "roof", status: str | None = "Active") -> DataFrame:
    """Jobs matching a search term within one status."""
    return J.search_jobs(load_table(spark, data_dir, "jobs"), load_table(spark, data_dir, "accounts"), term, status)


def job_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job templates with their materials."""
    return J.job_templates(load_table(spark, data_dir, "jobs"), load_table(spark, data_dir, "job_materials"))


def combined_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's notes as one text, newest first."""
    return J.combined_notes(load_table(spark, data_dir, "job_notes"))


def job_dossiers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One nested record per job."""
    names = ("jobs", "accounts", "time_entries", "job_materials", "job_notes", "job_images")
    return J.job_dossiers(*read_tables(spark, data_dir, *names), as_of)


def estimate_overrun(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Estimated against recorded hours per job."""
    return J.estimate_overrun(load_table(spark, data_dir, "jobs"), load_table(spark, data_dir, "time_entries"), as_of)


def top_jobs_by_hours(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The jobs with the most recorded hours."""
    return J.top_jobs_by_hours(load_table(spark, data_dir, "time_entries"), load_table(spark, data_dir, "jobs"), as_of, k)


JOB_BOARD_SQL = f"""
WITH {entries_cte()},
hours AS (SELECT job_id, sum(duration_us) / 3.6e9 AS h FROM te GROUP BY job_id),
running AS (SELECT job_id, id AS active_timer_id, start_utc AS timer_start FROM te WHERE is_open),
board AS (
  SELECT j.id AS job_id, a.name AS customer_name, j.description, j.status, r.active_timer_id, r.timer_start,
         coalesce(h.h, 0.0) AS accumulated_hours, j.last_active, j.creation_date
  FROM jobs j JOIN accounts a ON a.id = j.customer_id
  LEFT JOIN running r ON r.job_id = j.id
  LEFT JOIN hours h ON h.job_id = j.id
)
SELECT row_number() OVER (ORDER BY active_timer_id IS NULL,
         CASE status WHEN 'Active' THEN 1 WHEN 'Pending' THEN 2 WHEN 'Completed' THEN 3 ELSE 0 END,
         last_active DESC NULLS LAST, creation_date DESC, job_id, active_timer_id NULLS FIRST) AS position,
       job_id, customer_name, description, status, active_timer_id, timer_start, accumulated_hours
FROM board
"""

ACTIVE_JOB_BOARD_SQL = f"""
WITH {entries_cte()},
hours AS (SELECT job_id, sum(duration_us) / 3.6e9 AS h FROM te GROUP BY job_id),
running AS (SELECT job_id, id AS active_timer_id, start_utc AS timer_start FROM te WHERE is_open),
board AS (
  SELECT j.id AS job_id, a.name AS customer_name, j.description, r.active_timer_id, r.timer_start,
         coalesce(h.h, 0.0) AS accumulated_hours, j.last_active, j.creation_date
  FROM jobs j JOIN accounts a ON a.id = j.customer_id
  LEFT JOIN running r ON r.job_id = j.id
  LEFT JOIN hours h ON h.job_id = j.id
  WHERE j.status = 'Active'
)
SELECT row_number() OVER (ORDER BY active_timer_id IS NULL, last_active DESC NULLS LAST, creation_date DESC,
         job_id, active_timer_id NULLS FIRST) AS position,
       job_id, customer_name, description, active_timer_id, timer_start,
       CASE WHEN timer_start IS NOT NULL THEN greatest(
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(timer_start)) / 1e6) AS BIGINT), 0) END
         AS elapsed_seconds,
       accumulated_hours
FROM board
"""

JOBS_WITH_CUSTOMER_SQL = """
SELECT j.id AS job_id, j.customer_id, a.name AS customer_name, j.description, j.status, j.base_rate
FROM jobs j JOIN accounts a ON a.id = j.customer_id
"""

SEARCH_JOBS_SQL = """
SELECT j.id AS job_id, a.name AS customer_name, j.description, j.status
FROM jobs j JOIN accounts a ON a.id = j.customer_id
WHERE (contains(lower(coalesce(j.description, '')), 'roof') OR contains(lower(coalesce(a.name, '')), 'roof'))
  AND j.status = 'Active'
"""

JOB_TEMPLATES_SQL = """
SELECT j.id AS job_id, j.template_name, j.description, j.base_rate, j.estimated_hours,
       coalesce((SELECT list({'material': m.material, 'quantity': m.quantity, 'price': m.price} ORDER BY m.id)
                 FROM job_materials m WHERE m.job_id = j.id), []) AS materials
FROM jobs j WHERE j.is_template
"""

COMBINED_NOTES_SQL = """
SELECT job_id, count(*) AS note_count, string_agg(note, chr(10) ORDER BY timestamp DESC, id DESC) AS combined
FROM job_notes GROUP BY job_id
"""

ESTIMATE_OVERRUN_SQL = f"""
WITH {entries_cte()},
pos AS (SELECT job_id, sum(duration_us) AS us FROM te WHERE duration_us > 0 GROUP BY job_id)
SELECT j.id AS job_id, j.estimated_hours, coalesce(p.us, 0) / 3.6e9 AS actual_hours,
       CASE WHEN j.estimated_hours > 0 THEN (coalesce(p.us, 0) / 3.6e9) / j.estimated_hours END AS ratio,
       coalesce(p.us, 0) / 3.6e9 > j.estimated_hours AS over_estimate
FROM jobs j LEFT JOIN pos p ON p.job_id = j.id
WHERE j.estimated_hours IS NOT NULL
"""

TOP_JOBS_BY_HOURS_SQL = f"""
WITH {entries_cte()},
tot AS (SELECT job_id, sum(duration_us) AS total_us FROM te GROUP BY job_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_us DESC, job_id) AS rank FROM tot)
SELECT CAST(r.rank AS INTEGER) AS rank, r.job_id, r.total_us, r.total_us / 3.6e9 AS hours, j.description
FROM ranked r LEFT JOIN jobs j ON j.id = r.job_id
WHERE r.rank <= 20
"""


def job_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hours for Active and Pending jobs from completed jobs' recorded hours."""
    return FC.job_hours_forecast(*read_tables(spark, data_dir, "jobs", "time_entries"))


def job_hours_forecast_holdout(
    spark: SparkSession, data_dir: str, held_from: str = "2025-01-01T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Forecast completed jobs that the model never learned from; write the forecasts and their mean errors."""
    target = out_dir or new_run_dir(spark, "job_hours_forecast_holdout")
    tables = read_tables(spark, data_dir, "jobs", "time_entries", "job_surveys")
    FC.forecast_held_out(*tables, held_from).write.parquet(f"{target}/forecast")
    forecast = spark.read.parquet(f"{target}/forecast")
    FC.forecast_errors(forecast).write.parquet(f"{target}/errors")
    return forecast
