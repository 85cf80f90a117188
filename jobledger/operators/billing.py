"""Invoices: labour lines, material lines, totals, headers, documents, numbering and statements.

Two rounding rules coexist on purpose. Invoice lines round each day or week
sum half up to five minutes; invoice totals round each entry on its own. The
two can disagree (two 7-minute entries: a 15-minute line but 10 billed
minutes), and the invoice document reports the gap instead of hiding it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.functions import times as T
from jobledger.functions.ordering import number_in_order
from jobledger.operators.entries import closed_positive_entries
from jobledger.operators.jobs import jobs_with_customer
from jobledger.session import stored

MONEY_TYPE = "decimal(18,2)"


def daily_labour(entries: DataFrame, min_seconds: int = 0) -> DataFrame:
    """(job_id, day, us, rounded_minutes) of billed entries: exact time, and minutes with each entry rounded half up."""
    closed = closed_positive_entries(entries, min_seconds).withColumn("day", T.utc_date(F.col("start_utc")))
    return closed.groupBy("job_id", "day").agg(
        F.sum("duration_us").alias("us"), F.sum(money.half_up_minutes(F.col("duration_us"))).alias("rounded_minutes")
    )


def invoice_labor_lines(jobs: DataFrame, entries: DataFrame, min_seconds: int = 0) -> DataFrame:
    """Labour lines per job: by day for a job within one ISO week on at most 3 days, else by week.

    Only entries lasting more than ``min_seconds`` count.
    """
    return labor_lines(jobs, daily_labour(entries, min_seconds))


def labor_lines(jobs: DataFrame, daily: DataFrame) -> DataFrame:
    """Labour lines from the daily sums; a job's days are few, so its grain is decided in a window over them."""
    job_days = Window.partitionBy("job_id")
    daily = daily.withColumn("week_key", T.week_key(F.col("day")))
    one_week = F.min("week_key").over(job_days) == F.max("week_key").over(job_days)
    daily = daily.withColumn("grain", F.when((F.count(F.lit(1)).over(job_days) <= 3) & one_week, "day").otherwise("week"))
    existing = jobs.select(F.col("id").alias("job_id"), "base_rate")
    lines = (
        daily.join(existing, "job_id", "inner")
        .withColumn("line_key", F.when(F.col("grain") == "day", F.col("day").cast("string")).otherwise(F.col("week_key")))
        .withColumn("label", F.when(F.col("grain") == "day", T.day_label(F.col("day"))).otherwise(T.week_label(F.col("day"))))
        .groupBy("job_id", "grain", "line_key", "label", "base_rate")
        .agg(F.sum("us").alias("total_us"))
    )
    minutes = money.half_up_minutes(F.col("total_us"))
    return lines.select(
        "job_id",
        "grain",
        "line_key",
        "label",
        "total_us",
        minutes.alias("minutes"),
        money.minutes_amount(minutes, F.col("base_rate")).alias("amount"),
    )


def _line_value(quantity: Column, price: Column) -> Column:
    return F.coalesce(quantity, F.lit(0)).cast("decimal(12,3)") * F.coalesce(price, F.lit(0)).cast("decimal(12,2)")


def invoice_material_lines(materials: DataFrame) -> DataFrame:
    """Material lines per job, oldest first, each line's value and the job's exact material total."""
    valued = materials.withColumn("_value", _line_value(F.col("quantity"), F.col("price")))
    totals = valued.groupBy("job_id").agg(F.sum("_value").alias("_total"))
    numbered = number_in_order(
        valued,
        [F.col("timestamp").asc(), F.col("id").asc()],
        [("_month", F.date_trunc("month", F.col("timestamp")), F.col("_month").asc())],
        name="line_no",
        partition_by=["job_id"],
    )
    return numbered.join(totals, "job_id", "left").select(
        "id",
        "job_id",
        "line_no",
        "material",
        "quantity",
        F.round(F.col("_value"), 2).cast(MONEY_TYPE).alias("line_total"),
        F.round(F.col("_total"), 2).cast(MONEY_TYPE).alias("job_material_total"),
    )


def material_totals(materials: DataFrame) -> DataFrame:
    """Exact material value per job, rounded half up to cents once."""
    return materials.groupBy("job_id").agg(
        F.round(F.sum(_line_value(F.col("quantity"), F.col("price"))), 2).cast(MONEY_TYPE).alias("materials")
    )


def invoice_totals(jobs: DataFrame, entries: DataFrame, materials: DataFrame, min_seconds: int = 0) -> DataFrame:
    """Per job: billed minutes (each entry rounded half up), labour, materials and grand total.

    Only entries lasting more than ``min_seconds`` are billed.
    """
    return totals(jobs, daily_labour(entries, min_seconds), materials)


def totals(jobs: DataFrame, daily: DataFrame, materials: DataFrame) -> DataFrame:
    """Invoice totals from the daily sums."""
    labour = daily.groupBy("job_id").agg(F.sum("rounded_minutes").alias("labour_minutes"))
    out = (
        jobs.select(F.col("id").alias("job_id"), "base_rate")
        .join(labour, "job_id", "left")
        .join(material_totals(materials), "job_id", "left")
        .withColumn("labour_minutes", F.coalesce(F.col("labour_minutes"), F.lit(0)).cast("long"))
        .withColumn("labour", money.minutes_amount(F.col("labour_minutes"), F.col("base_rate")))
        .withColumn("materials", F.coalesce(F.col("materials"), F.lit(0).cast(MONEY_TYPE)))
    )
    return out.select(
        "job_id",
        "labour_minutes",
        "labour",
        "materials",
        (F.col("labour") + F.col("materials")).cast(MONEY_TYPE).alias("grand_total"),
    )


def invoice_corrections(jobs: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Numbered jobs whose labour or materials differ between two :func:`invoice_totals`, with both bills."""
    sums = {"labour": "labour", "materials": "materials", "grand_total": "total"}
    side = lambda df, name: df.select("job_id", *[F.col(c).alias(f"{name}_{short}") for c, short in sums.items()])
    numbered = jobs.where("invoice_number is not null").select(F.col("id").alias("job_id"), "invoice_number")
    both = numbered.join(side(before, "old"), "job_id").join(side(after, "new"), "job_id")
    changed = both.where("old_labour <> new_labour or old_materials <> new_materials")
    sides = [f"{side}_{short}" for short in sums.values() for side in ("old", "new")]
    return changed.select("job_id", "invoice_number", *sides, (F.col("new_total") - F.col("old_total")).cast(MONEY_TYPE).alias("difference"))


def audit_records(accounts: DataFrame, jobs: DataFrame, of_jobs: dict[str, DataFrame]) -> DataFrame:
    """Records that no bill can reach, and invoice numbers that several jobs have.

    ``of_jobs`` are tables with ``id`` and ``job_id``, by name. Findings are
    unknown_customer, unknown_job and repeated_number; ``value`` is the unknown
    id or the number.
    """

    def found(rows: DataFrame, finding: str, table: str, value: str) -> DataFrame:
        labels = F.lit(finding).alias("finding"), F.lit(table).alias("table")
        return rows.select(*labels, F.col("id").alias("record_id"), F.col(value).cast("string").alias("value"))

    out = found(jobs.join(accounts.select(F.col("id").alias("customer_id")), "customer_id", "left_anti"), "unknown_customer", "jobs", "customer_id")
    for name, rows in of_jobs.items():
        lost = rows.select("id", "job_id").join(jobs.select(F.col("id").alias("job_id")), "job_id", "left_anti")
        out = out.unionByName(found(lost, "unknown_job", name, "job_id"))
    repeated = jobs.where("invoice_number is not null").groupBy("invoice_number").count().where("count > 1")
    return out.unionByName(found(jobs.join(repeated, "invoice_number"), "repeated_number", "jobs", "invoice_number"))


def itemised_invoices(
    jobs: DataFrame, accounts: DataFrame, entries: DataFrame, materials: DataFrame, as_of: datetime | str, min_seconds: int = 108
) -> DataFrame:
    """Every entry over ``min_seconds`` and every material of each job, numbered in order, with its value.

    Entries come first, by start; running ones count up to ``as_of``. Each
    amount is rounded half up to cents once.
    """
    billed = T.with_durations(entries, as_of).where(F.col("duration_us") > min_seconds * T.MICROS_PER_SECOND)
    worked = billed.select(
        "job_id", F.lit("entry").alias("item"), F.col("id").alias("item_id"), F.col("start_utc").alias("at"), "duration_us",
        F.lit(None).cast("double").alias("quantity"), F.lit(None).cast(MONEY_TYPE).alias("value"),
    )
    used = materials.select(
        "job_id", F.lit("material").alias("item"), F.col("id").alias("item_id"), F.col("timestamp").alias("at"),
        F.lit(None).cast("long").alias("duration_us"), F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.round(_line_value(F.col("quantity"), F.col("price")), 2).cast(MONEY_TYPE).alias("value"),
    )
    rates = jobs_with_customer(jobs, accounts).select("job_id", "base_rate")
    labour = money.cents_to_money(money.labour_cents(F.col("duration_us").cast("decimal(38,0)") * money.rate_cents(F.col("base_rate"))))
    items = worked.unionByName(used).join(rates, "job_id").select(
        "job_id", "item", "item_id", "at",
        F.coalesce("quantity", T.micros_to_hours(F.col("duration_us"))).alias("quantity"), F.coalesce("value", labour).alias("amount"),
    )
    # Numbered per month, so that the items of a busy job spread over many tasks.
    numbered = number_in_order(
        stored(items, "invoice-items"),
        [F.col("item").asc(), F.col("at").asc(), F.col("item_id").asc()],
        [("_item", F.col("item"), F.col("_item").asc()), ("_month", F.date_trunc("month", F.col("at")), F.col("_month").asc())],
        name="line_no",
        partition_by=["job_id"],
    )
    return numbered.select("job_id", "line_no", "item", "item_id", "quantity", "amount")


def invoice_number_for(year: int, job_id: Column) -> Column:
    """``<year>-<job id zero-padded to at least 4 digits>``; longer ids are never cut."""
    return F.format_string("%d-%04d", F.lit(year), job_id)


def invoice_headers(
    jobs: DataFrame, accounts: DataFrame, issuer: DataFrame, as_of: datetime | str, invoice_date: str | None = None
) -> DataFrame:
    """Invoice header per job whose customer exists, with the issuer's business and bank fields.

    ``issuer`` is at most one profile row; its two fields are read once and
    added as constants, so the jobs side is neither shuffled nor paired.
    The invoice date is ``invoice_date`` when it is a valid ``yyyy-MM-dd``
    date, ``"today"`` for the date of ``as_of``, else the job's creation date
    (UTC), else the date of ``as_of``.
    """
    year = T.as_utc(as_of).year
    customers = accounts.select(
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer_name"),
        "street",
        "city",
        "postal_code",
        "country",
    )
    row = issuer.select(F.col("business_name"), F.col("banking.iban").alias("iban")).limit(1).collect()
    issuer_name = row[0]["business_name"] if row else None
    issuer_iban = row[0]["iban"] if row else None
    return (
        jobs.select(F.col("id").alias("job_id"), "customer_id", "creation_date")
        .join(customers, "customer_id", "inner")
        .withColumn("issuer_name", F.lit(issuer_name).cast("string"))
        .withColumn("issuer_iban", F.lit(issuer_iban).cast("string"))
        .select(
            "job_id",
            invoice_number_for(year, F.col("job_id")).alias("invoice_number"),
            _invoice_date(invoice_date, as_of).alias("invoice_date"),
            "customer_name",
            "street",
            "city",
            "postal_code",
            "country",
            "issuer_name",
            "issuer_iban",
        )
    )


def _invoice_date(requested: str | None, as_of: datetime | str) -> Column:
    today = T.utc_date(T.instant_literal(as_of))
    if requested == "today":
        return today
    if requested is not None and len(requested) == 10:
        chosen = F.lit(requested).try_cast("date")
        return F.coalesce(chosen, T.utc_date(F.col("creation_date")), today)
    return F.coalesce(T.utc_date(F.col("creation_date")), today)


def invoice_documents(
    jobs: DataFrame,
    accounts: DataFrame,
    issuer: DataFrame,
    entries: DataFrame,
    materials: DataFrame,
    as_of: datetime | str,
    min_seconds: int = 0,
) -> DataFrame:
    """One nested invoice per job: header, labour lines, material lines, totals and the rounding gap.

    ``min_seconds=108`` leaves out entries of up to 0.03 h, such as mistaken timer starts.
    """
    headers = invoice_headers(jobs, accounts, issuer, as_of)
    daily = stored(daily_labour(entries, min_seconds), "daily-labour")
    labour_lines = labor_lines(jobs, daily)
    material_lines = invoice_material_lines(materials)
    labour_docs = labour_lines.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("labour_lines"),
        F.sum("amount").cast(MONEY_TYPE).alias("lines_amount"),
        F.sort_array(F.collect_list(F.struct("line_key", "grain", "label", "total_us", "minutes", "amount"))).alias(
            "labour_line_items"
        ),
    )
    material_docs = material_lines.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("material_lines"),
        F.sort_array(F.collect_list(F.struct("line_no", "id", "material", "quantity", "line_total"))).alias("material_line_items"),
    )
    docs = (
        headers.join(labour_docs, "job_id", "left")
        .join(material_docs, "job_id", "left")
        .join(totals(jobs, daily, materials), "job_id", "left")
        .withColumn("labour_lines", F.coalesce(F.col("labour_lines"), F.lit(0)).cast("long"))
        .withColumn("material_lines", F.coalesce(F.col("material_lines"), F.lit(0)).cast("long"))
        .withColumn("lines_amount", F.coalesce(F.col("lines_amount"), F.lit(0).cast(MONEY_TYPE)))
    )
    return docs.withColumn("gap", (F.col("lines_amount") - F.col("labour")).cast(MONEY_TYPE))


INVOICE_DOCUMENT_SUMMARY = [
    "job_id",
    "invoice_number",
    "labour_lines",
    "lines_amount",
    "material_lines",
    "labour",
    "materials",
    "grand_total",
    "gap",
]


INVOICE_HEADER = [
    "invoice_number", "invoice_date", "customer_name", "street", "city", "postal_code", "country", "issuer_name", "issuer_iban",
]


def invoice_parts(docs: DataFrame) -> DataFrame:
    """The parts of invoice documents as rows: header fields, labour lines, material lines and totals.

    ``position`` numbers the parts of a section from 1; labour has its time as ``H:MM``.
    """

    def part(section: str, position: Column, label: Column, content: Column, amount: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"), position.cast("long").alias("position"), label.alias("label"),
            content.cast("string").alias("content"), amount.cast(MONEY_TYPE).alias("amount"),
        )

    none = F.lit(None)
    clock = lambda minutes: F.format_string("%d:%02d", F.floor(minutes / 60), minutes % 60)
    header = F.array(*[part("header", F.lit(k), F.lit(c), F.col(c), none) for k, c in enumerate(INVOICE_HEADER, 1)])
    labour = F.transform("labour_line_items", lambda x, i: part("labour", i + 1, x["label"], clock(x["minutes"]), x["amount"]))
    material = F.transform("material_line_items", lambda x: part("material", x["line_no"], x["material"], x["quantity"], x["line_total"]))
    sums = F.array(*[part("total", F.lit(k), F.lit(c), none, F.col(c)) for k, c in enumerate(["labour", "materials", "grand_total"], 1)])
    sections = F.array_compact(F.array(header, labour, material, sums))
    return docs.select("job_id", F.inline(F.flatten(sections)))


def assign_invoice_numbers(jobs: DataFrame, posts: DataFrame) -> DataFrame:
    """Stored invoice numbers on request: keep existing ones, else continue the year's count.

    A new number is ``<year>-<n>``, n = (stored numbers starting with the
    year) + the request's rank among that year's new numbers by
    (received_at, job_id). Ranks are numbered per year in monthly buckets, so a
    busy year is not numbered by one task.
    """
    requests = posts.where(F.col("kind") == "invoice_number_request").dropDuplicates(["post_id"])
    first = requests.groupBy("job_id").agg(
        F.min_by(F.struct("received_at", "post_id"), F.struct("received_at", "post_id")).alias("r")
    ).select("job_id", F.col("r.received_at").alias("received_at"))
    known = jobs.select(F.col("id").alias("job_id"), F.col("invoice_number").alias("stored"), F.lit(True).alias("_known"))
    j = first.join(known, "job_id", "left")
    to_assign = j.where(F.col("_known") & F.col("stored").isNull()).withColumn(
        "year", F.year(T.utc_date(F.col("received_at")))
    )
    ranked = number_in_order(
        to_assign,
        [F.col("received_at").asc(), F.col("job_id").asc()],
        [("_month", F.month(T.utc_date(F.col("received_at"))), F.col("_month").asc())],
        name="_rank",
        partition_by=["year"],
    )
    years = ranked.select("year").distinct()
    stored_counts = _stored_counts_per_year(jobs, years)
    assigned = ranked.join(stored_counts, "year", "left").select(
        "job_id",
        F.lit("assigned").alias("outcome"),
        F.format_string("%d-%04d", F.col("year"), F.coalesce(F.col("_stored"), F.lit(0)) + F.col("_rank")).alias(
            "invoice_number"
        ),
    )
    kept = j.where(F.col("_known") & F.col("stored").isNotNull()).select(
        "job_id", F.lit("kept").alias("outcome"), F.col("stored").alias("invoice_number")
    )
    rejected = j.where(F.col("_known").isNull()).select(
        "job_id", F.lit("rejected").alias("outcome"), F.lit(None).cast("string").alias("invoice_number")
    )
    return assigned.unionByName(kept).unionByName(rejected)


def _stored_counts_per_year(jobs: DataFrame, years: DataFrame) -> DataFrame:
    """Stored invoice numbers per year prefix ``<year>-``, for the requested years only."""
    prefix = F.regexp_extract(F.col("invoice_number"), r"^(\d+)-", 1)
    stored = (
        jobs.where(F.col("invoice_number").isNotNull())
        .select(prefix.alias("_prefix"))
        .where(F.col("_prefix") != "")
        .groupBy("_prefix")
        .agg(F.count(F.lit(1)).alias("_stored"))
    )
    return years.join(stored, years["year"].cast("string") == stored["_prefix"], "left").select("year", "_stored")


def jobs_with_invoice_numbers(jobs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Next version of jobs: assigned numbers written into ``invoice_number``."""
    new = assignments.where(F.col("outcome") == "assigned").select(
        F.col("job_id").alias("id"), F.col("invoice_number").alias("_new")
    )
    return (
        jobs.join(new, "id", "left")
        .withColumn("invoice_number", F.coalesce(F.col("_new"), F.col("invoice_number")))
        .drop("_new")
        .select(*jobs.columns)
    )


def customer_statements(
    accounts: DataFrame, jobs: DataFrame, entries: DataFrame, materials: DataFrame
) -> DataFrame:
    """Billed labour and materials per customer and calendar month (UTC)."""
    job_keys = jobs_with_customer(jobs, accounts).select("job_id", "customer_id", "base_rate")
    labour = (
        closed_positive_entries(entries)
        .withColumn("month", T.month_key(T.utc_date(F.col("start_utc"))))
        .groupBy("job_id", "month")
        .agg(F.sum(money.half_up_minutes(F.col("duration_us"))).alias("minutes"))
        .join(job_keys, "job_id", "inner")
        .groupBy("customer_id", "month")
        .agg(F.sum(F.col("minutes").cast("decimal(38,0)") * money.rate_cents(F.col("base_rate"))).alias("min_rate"))
    )
    mats = (
        materials.withColumn("month", T.month_key(T.utc_date(F.col("timestamp"))))
        .groupBy("job_id", "month")
        .agg(F.sum(_line_value(F.col("quantity"), F.col("price"))).alias("value"))
        .join(job_keys.select("job_id", "customer_id"), "job_id", "inner")
        .groupBy("customer_id", "month")
        .agg(F.sum("value").alias("value"))
    )
    both = labour.join(mats, ["customer_id", "month"], "full")
    lab = money.cents_to_money(money.cents_half_up(F.coalesce(F.col("min_rate"), F.lit(0)), 60))
    mat = F.round(F.coalesce(F.col("value"), F.lit(0)), 2).cast(MONEY_TYPE)
    return both.select("customer_id", "month", lab.alias("labour"), mat.alias("materials")).withColumn(
        "total", (F.col("labour") + F.col("materials")).cast(MONEY_TYPE)
    )
