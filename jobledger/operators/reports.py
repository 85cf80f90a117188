"""Hour and revenue reports by day, ISO week, month, job and customer.

Entries are aggregated by (period, job) first; only those small aggregates are
joined to jobs and customers, so the big table never travels through a join
and a hot job costs one pre-aggregated row per period.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.functions import times as T
from jobledger.functions.ordering import number_in_order
from jobledger.operators.jobs import jobs_with_customer


def report_entries(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Entries with a valid start and a known duration (``report_us``), with their UTC start date."""
    return (
        T.with_durations(entries, as_of)
        .where(F.col("report_us").isNotNull())  # NULL for an invalid start or end
        .withColumn("day", T.utc_date(F.col("start_utc")))
    )


def _billable_jobs(jobs: DataFrame, accounts: DataFrame) -> DataFrame:
    return jobs_with_customer(jobs, accounts).select("job_id", "description", "customer_name", "base_rate")


def _amount(us_rate_sum: Column) -> Column:
    return money.cents_to_money(money.labour_cents(us_rate_sum))


def daily_job_hours(entries: DataFrame, jobs: DataFrame, accounts: DataFrame, as_of: datetime | str) -> DataFrame:
    """Hours per job and UTC start date, with description, customer and rate. No duration filter."""
    per_day = report_entries(entries, as_of).groupBy("job_id", "day").agg(F.sum("report_us").alias("us"))
    return per_day.join(_billable_jobs(jobs, accounts), "job_id", "inner").select(
        "day", "job_id", "description", "customer_name", "base_rate", T.micros_to_hours(F.col("us")).alias("hours")
    )


def _period_job_totals(entries: DataFrame, jobs: DataFrame, accounts: DataFrame, as_of, period: dict) -> DataFrame:
    """Per period and existing job: entry count, summed microseconds, and microseconds x rate cents."""
    keys = list(period)
    per = (
        report_entries(entries, as_of)
        .withColumns(period)
        .groupBy(*keys, "job_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("report_us").alias("us"))
    )
    return per.join(_billable_jobs(jobs, accounts).select("job_id", "base_rate"), "job_id", "inner").withColumn(
        "us_rate", F.col("us").cast("decimal(38,0)") * money.rate_cents(F.col("base_rate"))
    )


def weekly_summary(entries: DataFrame, jobs: DataFrame, accounts: DataFrame, as_of: datetime | str) -> DataFrame:
    """Hours and amount per (ISO week, job), plus a total row per week with a NULL job_id.

    The week row sums the exact per-job amounts and rounds once, so it can
    differ by a cent from the sum of the rounded job rows.
    """
    period = {"week_key": T.week_key(F.col("day")), "week_monday": T.week_monday(F.col("day"))}
    per = _period_job_totals(entries, jobs, accounts, as_of, period)
    rolled = per.rollup("week_key", "week_monday", "job_id").agg(
        F.sum("us").alias("us"), F.sum("us_rate").alias("us_rate"), F.grouping_id().alias("_g")
    )
    return rolled.where(F.col("_g").isin(0, 1)).select(
        "week_key", "week_monday", "job_id", T.micros_to_hours(F.col("us")).alias("hours"), _amount(F.col("us_rate")).alias("amount")
    )


def monthly_summary(entries: DataFrame, jobs: DataFrame, accounts: DataFrame, as_of: datetime | str) -> DataFrame:
    """Entry count, hours and labour amount per calendar month (UTC) and job."""
    per = _period_job_totals(entries, jobs, accounts, as_of, {"month": T.month_key(F.col("day"))})
    return per.select(
        "month", "job_id", "entries", T.micros_to_hours(F.col("us")).alias("hours"), _amount(F.col("us_rate")).alias("amount")
    )


def iso_week_bounds(week: str) -> tuple[datetime, datetime]:
    """Monday 00:00 UTC of an ISO week key like ``2025-W01``, and the next Monday."""
    from datetime import date, timedelta, timezone

    year, wk = week.split("-W")
    monday = date.fromisocalendar(int(year), int(wk), 1)
    start = datetime(monday.year, monday.month, monday.day, tzinfo=timezone.utc)
    return start, start + timedelta(days=7)


def week_entries(
    entries: DataFrame, jobs: DataFrame, accounts: DataFrame, week: str, as_of: datetime | str
) -> DataFrame:
    """Entries starting in one ISO week, never split at midnight, with job, customer, rate and hours.

    ``entries`` is the raw table, or the typed table written by the typed load
    (``start_utc`` already parsed, partitioned by ``start_month``); from the
    typed table only the week's month partitions are read and the time range
    is pushed into the Parquet scan.
    """
    lo, hi = iso_week_bounds(week)
    if "start_month" in entries.columns:
        # Typed entries are partitioned by start month: read only the week's months.
        months = sorted({lo.strftime("%Y-%m"), (hi - timedelta(microseconds=1)).strftime("%Y-%m")})
        entries = entries.where(F.col("start_month").isin(months))
    d = T.with_durations(entries, as_of).where(
        (F.col("start_utc") >= T.instant_literal(lo)) & (F.col("start_utc") < T.instant_literal(hi))
    )
    return d.join(_billable_jobs(jobs, accounts), "job_id", "inner").select(
        "id",
        "job_id",
        "description",
        "customer_name",
        "base_rate",
        "start_utc",
        T.micros_to_hours(F.col("report_us")).alias("hours"),
        "report_us",
    )


def week_breakdown(
    entries: DataFrame, jobs: DataFrame, accounts: DataFrame, week: str, as_of: datetime | str
) -> DataFrame:
    """One week's hours by (day, job), day, job and overall, with distinct job counts."""
    rows = (
        week_entries(entries, jobs, accounts, week, as_of)
        .where(F.col("report_us").isNotNull())
        .withColumn("day", T.utc_date(F.col("start_utc")))
        .withColumn("us_rate", F.col("report_us").cast("decimal(38,0)") * money.rate_cents(F.col("base_rate")))
    )
    cubed = rows.cube("day", "job_id").agg(
        F.sum("report_us").alias("us"),
        F.sum("us_rate").alias("us_rate"),
        F.countDistinct("job_id").alias("jobs"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "day_job").when(F.col("_g") == 1, "day").when(F.col("_g") == 2, "job").otherwise("all")
    )
    return cubed.select(
        level.alias("level"),
        "day",
        "job_id",
        T.micros_to_hours(F.col("us")).alias("hours"),
        _amount(F.col("us_rate")).alias("amount"),
        "jobs",
    )


def available_weeks(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """ISO weeks with a valid entry start, plus the week of ``as_of`` when it has none."""
    weeks = (
        T.with_entry_times(entries)
        .where(F.col("start_utc").isNotNull())
        .select(T.utc_date(F.col("start_utc")).alias("day"))
        .select(T.week_key(F.col("day")).alias("week_key"), T.week_monday(F.col("day")).alias("week_monday"))
        .distinct()
        .withColumn("has_entries", F.lit(True))
    )
    spark = entries.sparkSession
    now_day = T.utc_date(T.instant_literal(as_of))
    current = spark.range(1).select(
        T.week_key(now_day).alias("week_key"), T.week_monday(now_day).alias("week_monday"), F.lit(False).alias("has_entries")
    )
    both = weeks.unionByName(current)
    return both.groupBy("week_key", "week_monday").agg(F.max("has_entries").alias("has_entries"))


def customer_revenue_ranking(
    entries: DataFrame, jobs: DataFrame, accounts: DataFrame, as_of: datetime | str
) -> DataFrame:
    """Labour value of each customer's recorded positive time, dense-ranked highest first."""
    per_job = (
        T.with_durations(entries, as_of)
        .where(F.col("duration_us") > 0)
        .groupBy("job_id")
        .agg(F.sum("duration_us").alias("us"))
    )
    per_customer = (
        per_job.join(jobs.select(F.col("id").alias("job_id"), "customer_id", "base_rate"), "job_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum(F.col("us").cast("decimal(38,0)") * money.rate_cents(F.col("base_rate"))).alias("us_rate"))
    )
    revenue = accounts.select(F.col("id").alias("customer_id"), "name").join(per_customer, "customer_id", "left").withColumn(
        "revenue", _amount(F.coalesce(F.col("us_rate"), F.lit(0).cast("decimal(38,0)")))
    )
    return dense_rank_desc(revenue, "revenue").select("customer_id", "name", "revenue", F.col("rank").cast("int").alias("rank"))


def dense_rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Dense rank of a money column, highest first, without a single-task global window.

    Distinct values are numbered with :func:`number_in_order` in buckets that
    follow the order exactly: the sign, the number of digits of the amount in
    cents, and its three leading digits. Only the bucket counts (at most a few
    thousand rows) pass through a global window; the ranks are joined back on
    the value.
    """
    distinct = df.select(value).distinct()
    cents = (F.col(value) * 100).cast("decimal(38,0)")
    digits = F.abs(cents).cast("string")
    magnitude = F.length(digits) * 1000 + F.substring(digits, 1, 3).cast("int")
    bucket = F.when(cents < 0, -magnitude).when(cents == 0, F.lit(0)).otherwise(magnitude)
    ranked = number_in_order(
        distinct,
        [F.col(value).desc()],
        [("_bucket", bucket, F.col("_bucket").desc())],
        name=name,
    )
    return df.join(ranked, value, "inner")
