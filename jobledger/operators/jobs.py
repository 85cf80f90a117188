"""Job views: the job board, search, templates, notes, dossiers and job-level checks.

Child tables (entries, notes, materials, images) are always aggregated per
``job_id`` before they are joined to jobs, so each join sees at most one row
per job from the child side and a hot job never multiplies join output.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.functions import times as T
from jobledger.functions.ordering import number_all, number_in_order
from jobledger.operators import entries as E
from jobledger.session import stored

STATUS_ORDER = ["Active", "Pending", "Completed"]  # board order; any other status comes first


def jobs_with_customer(jobs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Jobs with their customer's name; jobs whose customer no longer exists drop out."""
    customers = accounts.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    return jobs.withColumnRenamed("id", "job_id").join(customers, "customer_id", "inner")


def status_rank(status: Column) -> Column:
    """0 for unknown statuses, then Active, Pending, Completed (exact, case-sensitive)."""
    rank = F.lit(0)
    for i, s in reversed(list(enumerate(STATUS_ORDER, start=1))):
        rank = F.when(status == s, F.lit(i)).otherwise(rank)
    return rank


def board_rows(jobs: DataFrame, accounts: DataFrame, entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Jobs with customer, accumulated hours and one row per running timer, in no order."""
    board = jobs_with_customer(jobs, accounts)
    hours = E.job_hours(entries, as_of).select("job_id", F.col("hours").alias("accumulated_hours"))
    running = E.running_entries(entries).select(
        "job_id", F.col("id").alias("active_timer_id"), F.col("start_utc").alias("timer_start")
    )
    return (
        board.join(running, "job_id", "left")
        .join(hours, "job_id", "left")
        .withColumn("accumulated_hours", F.coalesce(F.col("accumulated_hours"), F.lit(0.0)))
    )


def job_board(jobs: DataFrame, accounts: DataFrame, entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """The main job list: each job with customer, running timer and accumulated hours, in board order.

    Order: jobs with a running timer first; unknown statuses, then Active,
    Pending, Completed; most recently active first (never-active last); newest
    first; then job id and entry id. A job with two running entries has two
    rows. ``position`` numbers the rows.
    """
    rows = board_rows(jobs, accounts, entries, as_of).select(
        "job_id", "customer_name", "description", "status", "last_active", "creation_date", "active_timer_id", "timer_start", "accumulated_hours"
    )
    order = [
        F.col("active_timer_id").isNotNull().desc(),
        status_rank(F.col("status")).asc(),
        F.col("last_active").desc_nulls_last(),
        F.col("creation_date").desc(),
        F.col("job_id").asc(),
        F.col("active_timer_id").asc_nulls_first(),
    ]
    numbered = number_all(rows, order)
    return numbered.select(
        "position",
        "job_id",
        "customer_name",
        "description",
        "status",
        "active_timer_id",
        "timer_start",
        "accumulated_hours",
    )


def active_job_board(jobs: DataFrame, accounts: DataFrame, entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """The quick-timer board: the job board's Active jobs, renumbered, with elapsed seconds."""
    active_jobs = jobs.where(F.col("status") == "Active")
    board = job_board(active_jobs, accounts, entries, as_of)
    elapsed = F.floor((F.lit(T.epoch_micros(as_of)) - F.unix_micros(F.col("timer_start"))) / F.lit(T.MICROS_PER_SECOND))
    return board.select(
        "position",
        "job_id",
        "customer_name",
        "description",
        "active_timer_id",
        "timer_start",
        F.when(F.col("timer_start").isNotNull(), F.greatest(elapsed, F.lit(0))).cast("long").alias("elapsed_seconds"),
        "accumulated_hours",
    )


def contains_literal(text: Column, term: str) -> Column:
    """Case-insensitive literal substring test; ``%`` and ``_`` have no special meaning."""
    return F.lower(F.coalesce(text, F.lit(""))).contains(term.lower())


def search_jobs(jobs: DataFrame, accounts: DataFrame, term: str, status: str | None = None) -> DataFrame:
    """Jobs whose description or customer name contains ``term``, optionally with an exact status."""
    board = jobs_with_customer(jobs, accounts)
    cond = contains_literal(F.col("description"), term) | contains_literal(F.col("customer_name"), term)
    if status is not None:
        cond = cond & (F.col("status") == status)
    return board.where(cond).select("job_id", "customer_name", "description", "status")


def job_templates(jobs: DataFrame, materials: DataFrame) -> DataFrame:
    """Template jobs with their materials in id order."""
    templates = jobs.where(F.col("is_template"))
    lists = (
        materials.join(templates.select(F.col("id").alias("job_id")), "job_id", "left_semi")
        .groupBy("job_id")
        .agg(F.sort_array(F.collect_list(F.struct("id", "material", "quantity", "price"))).alias("_m"))
        .select("job_id", F.transform("_m", lambda m: F.struct(m["material"].alias("material"), m["quantity"].alias("quantity"), m["price"].alias("price"))).alias("materials"))
    )
    empty = F.array().cast("array<struct<material:string,quantity:decimal(12,3),price:decimal(12,2)>>")
    return (
        templates.select(F.col("id").alias("job_id"), "template_name", "description", "base_rate", "estimated_hours")
        .join(lists, "job_id", "left")
        .withColumn("materials", F.coalesce(F.col("materials"), empty))
    )


def combined_notes(notes: DataFrame) -> DataFrame:
    """Each job's notes joined by newlines, newest first (ties: higher id first)."""
    return notes.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("note_count"),
        F.sort_array(F.collect_list(F.struct(F.col("timestamp"), F.col("id"), F.col("note"))), asc=False).alias("_n"),
    ).select("job_id", "note_count", F.array_join(F.transform("_n", lambda n: n["note"]), "\n").alias("combined"))


def estimate_overrun(jobs: DataFrame, entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Estimated against recorded hours (positive entries, running included) per job with an estimate."""
    totals = E.job_duration_totals(entries, as_of).select("job_id", "positive_us")
    j = jobs.where(F.col("estimated_hours").isNotNull()).select(F.col("id").alias("job_id"), "estimated_hours")
    actual = T.micros_to_hours(F.coalesce(F.col("positive_us"), F.lit(0)))
    out = j.join(totals, "job_id", "left").withColumn("actual_hours", actual)
    return out.select(
        "job_id",
        "estimated_hours",
        "actual_hours",
        F.when(F.col("estimated_hours") > 0, F.col("actual_hours") / F.col("estimated_hours")).alias("ratio"),
        (F.col("actual_hours") > F.col("estimated_hours")).alias("over_estimate"),
    )


def top_jobs_by_hours(entries: DataFrame, jobs: DataFrame, as_of: datetime | str, k: int = 20) -> DataFrame:
    """The ``k`` jobs with the most recorded time (all entries), ties by lower job id."""
    totals = (
        T.with_durations(entries, as_of).groupBy("job_id").agg(F.sum("duration_us").alias("total_us"))
    )
    top = totals.orderBy(F.col("total_us").desc(), F.col("job_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("total_us").desc(), F.col("job_id").asc())))
    return ranked.join(jobs.select(F.col("id").alias("job_id"), "description"), "job_id", "left").select(
        F.col("rank").cast("int").alias("rank"),
        "job_id",
        "total_us",
        T.micros_to_hours(F.col("total_us")).alias("hours"),
        "description",
    )


def job_dossiers(
    jobs: DataFrame,
    accounts: DataFrame,
    entries: DataFrame,
    materials: DataFrame,
    notes: DataFrame,
    images: DataFrame,
    as_of: datetime | str,
    page_size: int = 1000,
) -> DataFrame:
    """One nested record per job: customer, hour totals, cost, notes, and newest-first arrays of what it holds.

    A job with more than ``page_size`` entries, materials, notes or images goes
    on in further records: ``page`` 1 has the newest of each, and totals are
    the same on every page. So no record grows with a job's whole history.
    """
    d = T.with_durations(entries, as_of)
    parts = {
        "entries": (d.where("duration_us > 0"), ["start_utc", "id", "end_utc", "duration_us", "is_open", "worker_id", "notes"]),
        "materials": (materials, ["timestamp", "id", "material", "quantity", "unit", "price"]),
        "notes": (notes, ["timestamp", "id", "note"]),
        "images": (images, ["timestamp", "id", "filename", "description", "tags", "location"]),
    }
    listed = [
        df.select("job_id", F.lit(kind).alias("kind"), F.col(fields[0]).alias("at"), "id", F.struct(*fields).alias(kind))
        for kind, (df, fields) in parts.items()
    ]
    items = stored(reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), listed), "dossier-items")
    numbered = number_in_order(
        items,
        [F.col("at").desc(), F.col("id").desc()],
        [("_month", F.date_trunc("month", F.col("at")), F.col("_month").desc())],
        name="n",
        partition_by=["job_id", "kind"],
    )
    pages = numbered.groupBy("job_id", (F.floor((F.col("n") - 1) / page_size) + 1).alias("page")).agg(
        *[F.sort_array(F.collect_list(kind), asc=False).alias(kind) for kind in parts]
    )
    positive = F.when(F.col("duration_us") > 0, F.col("duration_us")).otherwise(0)
    sums = d.groupBy("job_id").agg(F.sum("duration_us").alias("all_us"), F.sum(positive).alias("positive_us"))
    out = jobs_with_customer(jobs, accounts).join(sums, "job_id", "left").join(pages, "job_id", "left")
    positive_us = F.coalesce(F.col("positive_us"), F.lit(0))
    amount = money.cents_to_money(money.labour_cents(positive_us.cast("decimal(38,0)") * money.rate_cents(F.col("base_rate"))))
    return out.select(
        "job_id",
        F.coalesce("page", F.lit(1)).alias("page"),
        "customer_id",
        "customer_name",
        "description",
        "status",
        "base_rate",
        "estimated_hours",
        T.micros_to_hours(F.coalesce(F.col("all_us"), F.lit(0))).alias("accumulated_hours"),
        T.micros_to_hours(positive_us).alias("billable_hours"),
        amount.alias("amount"),
        F.coalesce(F.array_join(F.transform("notes", lambda n: n["note"]), "\n"), F.lit("")).alias("combined_notes"),
        *[F.coalesce(F.col(kind), F.array()).alias(kind) for kind in parts],
    )
