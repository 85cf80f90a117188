"""Invoice jobs: lines, totals, headers, the invoice run, invoice numbering and statements."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import billing as B
from jobledger.operators import changes as C
from jobledger.plans import DEFAULT_AS_OF
from jobledger.plans.entry_sql import cents_half_up, entries_cte, money, rate_cents
from jobledger.session import new_run_dir, work_root
from jobledger.sources.tables import read_tables

DEFAULT_ISSUER = 100001  # the worker whose business profile issues the invoices


def _issuer(spark: SparkSession, data_dir: str, worker_id: int) -> DataFrame:
    (profiles,) = read_tables(spark, data_dir, "profiles")
    return profiles.where(F.col("worker_id") == worker_id)


def invoice_labor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.invoice_labor_lines(*read_tables(spark, data_dir, "jobs", "time_entries"))


def invoice_material_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.invoice_material_lines(*read_tables(spark, data_dir, "job_materials")).drop("quantity")


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.invoice_totals(*read_tables(spark, data_dir, "jobs", "time_entries", "job_materials"))


def invoice_headers(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, issuer: int = DEFAULT_ISSUER
) -> DataFrame:
    jobs, accounts = read_tables(spark, data_dir, "jobs", "accounts")
    return B.invoice_headers(jobs, accounts, _issuer(spark, data_dir, issuer), as_of)


def written_invoices(
    spark: SparkSession, data_dir: str, as_of: str, issuer: int, out_dir: str | None, min_seconds: int
) -> DataFrame:
    """Write one nested JSON invoice per job and read the written documents back.

    Each run writes all invoices to a new folder in ``out_dir`` and then names
    it there as the current one, so that a rerun replaces the earlier documents
    at once (see :func:`current_invoices`).
    """
    jobs, accounts, entries, materials = read_tables(spark, data_dir, "jobs", "accounts", "time_entries", "job_materials")
    docs = B.invoice_documents(jobs, accounts, _issuer(spark, data_dir, issuer), entries, materials, as_of, min_seconds)
    target = out_dir or f"{work_root(spark)}/invoice_documents"
    run = f"documents-{uuid.uuid4().hex}"
    docs.write.json(f"{target}/{run}")
    written = spark.range(1).select(F.current_timestamp().alias("written_at"), F.lit(run).alias("run"))
    written.write.mode("append").parquet(f"{target}/runs")
    return spark.read.schema(docs.schema).json(f"{target}/{run}")


def current_invoices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The documents of the last complete invoice run into ``out_dir``."""
    last = spark.read.parquet(f"{out_dir}/runs").agg(F.max_by("run", "written_at")).first()[0]
    return spark.read.json(f"{out_dir}/{last}")


def invoice_documents(
    spark: SparkSession,
    data_dir: str,
    as_of: str = DEFAULT_AS_OF,
    issuer: int = DEFAULT_ISSUER,
    out_dir: str | None = None,
    min_seconds: int = 0,
) -> DataFrame:
    """The invoice run: write the invoices, then summarise what was written.

    Entries of up to ``min_seconds`` are not billed.
    """
    return written_invoices(spark, data_dir, as_of, issuer, out_dir, min_seconds).select(*B.INVOICE_DOCUMENT_SUMMARY)


def invoice_document_files(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, issuer: int = DEFAULT_ISSUER, out_dir: str | None = None
) -> DataFrame:
    """The invoice run, with every part of the written invoices as a row."""
    return B.invoice_parts(written_invoices(spark, data_dir, as_of, issuer, out_dir, 0))


def itemised_invoices(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every billed time entry and material of each job, in order."""
    return B.itemised_invoices(*read_tables(spark, data_dir, "jobs", "accounts", "time_entries", "job_materials"), as_of)


def invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered jobs whose bill changed through posted corrections of times, materials or rates."""
    names = ["jobs", "time_entries", "job_materials", "form_posts", "profiles"]
    jobs, entries, materials, posts, profiles = read_tables(spark, data_dir, *names)
    corrected = C.entries_with_corrections(entries, C.correct_time_entries(entries, posts, profiles)).select(*entries.columns)
    after = B.invoice_totals(C.apply_job_updates(jobs, posts)[0], corrected, C.apply_material_changes(materials, posts))
    return B.invoice_corrections(jobs, B.invoice_totals(jobs, entries, materials), after)


def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work that no bill can reach, because its job or customer is gone, and invoice numbers used twice."""
    of_jobs = ["time_entries", "job_materials", "job_notes", "job_images"]
    accounts, jobs, *rows = read_tables(spark, data_dir, "accounts", "jobs", *of_jobs)
    return B.audit_records(accounts, jobs, dict(zip(of_jobs, rows)))


def assign_invoice_numbers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number requested invoices and write the next version of the jobs table."""
    jobs, posts = read_tables(spark, data_dir, "jobs", "form_posts")
    target = out_dir or new_run_dir(spark, "assign_invoice_numbers")
    B.assign_invoice_numbers(jobs, posts).write.parquet(f"{target}/assignments")
    assignments = spark.read.parquet(f"{target}/assignments")
    B.jobs_with_invoice_numbers(jobs, assignments).write.parquet(f"{target}/jobs")
    return assignments


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.customer_statements(*read_tables(spark, data_dir, "accounts", "jobs", "time_entries", "job_materials"))


_CLOSED = f"""
WITH {entries_cte()},
cp AS (SELECT *, end_us - start_us AS us FROM te WHERE start_status = 'ok' AND end_status = 'ok' AND end_us - start_us > 0)
"""

INVOICE_LABOR_LINES_SQL = f"""{_CLOSED},
d AS (SELECT job_id, start_date AS day, sum(us) AS us, printf('%d-W%02d', isoyear(start_date), week(start_date)) AS wk
      FROM cp GROUP BY job_id, start_date),
g AS (SELECT job_id, CASE WHEN count(*) <= 3 AND min(wk) = max(wk) THEN 'day' ELSE 'week' END AS grain FROM d GROUP BY job_id),
l AS (SELECT d.job_id, g.grain,
             CASE WHEN g.grain = 'day' THEN strftime(d.day, '%Y-%m-%d') ELSE d.wk END AS line_key,
             CASE WHEN g.grain = 'day' THEN printf('%d %s %d', day(d.day), strftime(d.day, '%b'), year(d.day))
                  ELSE printf('Week %d, %d', week(d.day), isoyear(d.day)) END AS label,
             d.us
      FROM d JOIN g USING (job_id)),
s AS (SELECT job_id, grain, line_key, any_value(label) AS label, sum(us) AS total_us FROM l GROUP BY 1, 2, 3)
SELECT s.job_id, grain, line_key, label, total_us,
       5 * CAST(floor((total_us + 150000000) / 300000000) AS BIGINT) AS minutes,
       {money(cents_half_up(f"5 * CAST(floor((total_us + 150000000) / 300000000) AS BIGINT) * {rate_cents('j.base_rate')}", 60))} AS amount
FROM s JOIN jobs j ON j.id = s.job_id
"""

INVOICE_MATERIAL_LINES_SQL = """
SELECT id, job_id, row_number() OVER (PARTITION BY job_id ORDER BY timestamp, id) AS line_no, material,
       CAST(round(coalesce(quantity, 0) * coalesce(price, 0), 2) AS DECIMAL(18,2)) AS line_total,
       CAST(round(sum(coalesce(quantity, 0) * coalesce(price, 0)) OVER (PARTITION BY job_id), 2) AS DECIMAL(18,2))
         AS job_material_total
FROM job_materials
"""

INVOICE_TOTALS_SQL = f"""{_CLOSED},
lm AS (SELECT job_id, sum(5 * CAST(floor((us + 150000000) / 300000000) AS BIGINT)) AS m FROM cp GROUP BY job_id),
mt AS (SELECT job_id, round(sum(coalesce(quantity, 0) * coalesce(price, 0)), 2) AS v FROM job_materials GROUP BY job_id),
t AS (SELECT j.id AS job_id, CAST(coalesce(lm.m, 0) AS BIGINT) AS labour_minutes,
             {money(cents_half_up(f"coalesce(lm.m, 0) * {rate_cents('j.base_rate')}", 60))} AS labour,
             CAST(coalesce(mt.v, 0) AS DECIMAL(18,2)) AS materials
      FROM jobs j LEFT JOIN lm ON lm.job_id = j.id LEFT JOIN mt ON mt.job_id = j.id)
SELECT job_id, labour_minutes, labour, materials, CAST(labour + materials AS DECIMAL(18,2)) AS grand_total FROM t
"""

AUDIT_RECORDS_SQL = """
SELECT 'unknown_customer' AS finding, 'jobs' AS "table", id AS record_id, CAST(customer_id AS VARCHAR) AS value
FROM jobs WHERE customer_id NOT IN (SELECT id FROM accounts)
UNION ALL
SELECT 'unknown_job', t, id, CAST(job_id AS VARCHAR) FROM (
  SELECT 'time_entries' AS t, id, job_id FROM time_entries UNION ALL SELECT 'job_materials', id, job_id FROM job_materials
  UNION ALL SELECT 'job_notes', id, job_id FROM job_notes UNION ALL SELECT 'job_images', id, job_id FROM job_images
) WHERE job_id NOT IN (SELECT id FROM jobs)
UNION ALL
SELECT 'repeated_number', 'jobs', id, invoice_number FROM jobs
WHERE invoice_number IN (SELECT invoice_number FROM jobs GROUP BY invoice_number HAVING count(*) > 1)
"""

INVOICE_HEADERS_SQL = """
SELECT j.id AS job_id, printf('2026-%04d', j.id) AS invoice_number,
       CAST(DATE '1970-01-01' + CAST(floor(epoch_us(j.creation_date) / 86400000000) AS INTEGER) AS DATE) AS invoice_date,
       a.name AS customer_name, a.street, a.city, a.postal_code, a.country,
       (SELECT business_name FROM profiles WHERE worker_id = 100001) AS issuer_name,
       (SELECT banking.iban FROM profiles WHERE worker_id = 100001) AS issuer_iban
FROM jobs j JOIN accounts a ON a.id = j.customer_id
"""

ITEMISED_INVOICES_SQL = f"""
WITH {entries_cte()},
b AS (SELECT j.id AS job_id, j.base_rate FROM jobs j JOIN accounts a ON a.id = j.customer_id),
i AS (SELECT job_id, 'entry' AS item, te.id AS item_id, start_utc AS happened, duration_us / 3.6e9 AS quantity,
             {money(cents_half_up(f"CAST(duration_us AS HUGEINT) * {rate_cents('b.base_rate')}", 3600000000))} AS amount
      FROM te JOIN b USING (job_id) WHERE duration_us > 108000000
      UNION ALL
      SELECT job_id, 'material', m.id, timestamp, coalesce(CAST(quantity AS DOUBLE), 0),
             CAST(round(coalesce(quantity, 0) * coalesce(price, 0), 2) AS DECIMAL(18,2))
      FROM job_materials m JOIN b USING (job_id))
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY item, happened, item_id) AS line_no, item, item_id, quantity, amount FROM i
"""

CUSTOMER_STATEMENTS_SQL = f"""{_CLOSED},
bj AS (SELECT j.id AS job_id, j.customer_id, j.base_rate FROM jobs j JOIN accounts a ON a.id = j.customer_id),
lab AS (SELECT bj.customer_id, strftime(cp.start_date, '%Y-%m') AS month,
               sum(CAST(5 * CAST(floor((cp.us + 150000000) / 300000000) AS BIGINT) AS HUGEINT) * {rate_cents('bj.base_rate')}) AS mr
        FROM cp JOIN bj ON bj.job_id = cp.job_id GROUP BY 1, 2),
mat AS (SELECT bj.customer_id,
               strftime(CAST(DATE '1970-01-01' + CAST(floor(epoch_us(m.timestamp) / 86400000000) AS INTEGER) AS DATE), '%Y-%m') AS month,
               sum(coalesce(m.quantity, 0) * coalesce(m.price, 0)) AS v
        FROM job_materials m JOIN bj ON bj.job_id = m.job_id GROUP BY 1, 2),
b AS (SELECT coalesce(lab.customer_id, mat.customer_id) AS customer_id, coalesce(lab.month, mat.month) AS month,
             {money(cents_half_up('coalesce(lab.mr, 0)', 60))} AS labour,
             CAST(round(coalesce(mat.v, 0), 2) AS DECIMAL(18,2)) AS materials
      FROM lab FULL JOIN mat ON lab.customer_id = mat.customer_id AND lab.month = mat.month)
SELECT customer_id, month, labour, materials, CAST(labour + materials AS DECIMAL(18,2)) AS total FROM b
"""

ASSIGN_INVOICE_NUMBERS_SQL = """
WITH p AS (SELECT DISTINCT post_id, received_at, job_id FROM form_posts WHERE kind = 'invoice_number_request'),
f AS (SELECT job_id, min(received_at) AS received_at FROM (
        SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY received_at, post_id) AS rn FROM p) WHERE rn = 1
      GROUP BY job_id),
k AS (SELECT f.job_id, f.received_at, j.id IS NOT NULL AS known, j.invoice_number AS stored
      FROM f LEFT JOIN jobs j ON j.id = f.job_id),
a AS (SELECT job_id, year(received_at) AS yr,
             row_number() OVER (PARTITION BY year(received_at) ORDER BY received_at, job_id) AS rk
      FROM k WHERE known AND stored IS NULL)
SELECT job_id, 'assigned' AS outcome,
       printf('%d-%04d', yr, rk + (SELECT count(*) FROM jobs WHERE starts_with(invoice_number, CAST(yr AS VARCHAR) || '-')))
         AS invoice_number
FROM a
UNION ALL SELECT job_id, 'kept', stored FROM k WHERE known AND stored IS NOT NULL
UNION ALL SELECT job_id, 'rejected', NULL FROM k WHERE NOT known
"""

INVOICE_DOCUMENTS_SQL = f"""
WITH lines AS ({INVOICE_LABOR_LINES_SQL}),
tot AS ({INVOICE_TOTALS_SQL}),
ml AS (SELECT job_id, count(*) AS n FROM job_materials GROUP BY job_id),
ll AS (SELECT job_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(18,2)) AS amt FROM lines GROUP BY job_id)
SELECT j.id AS job_id, printf('2026-%04d', j.id) AS invoice_number, coalesce(ll.n, 0) AS labour_lines,
       CAST(coalesce(ll.amt, 0) AS DECIMAL(18,2)) AS lines_amount, coalesce(ml.n, 0) AS material_lines,
       tot.labour, tot.materials, tot.grand_total,
       CAST(coalesce(ll.amt, 0) - tot.labour AS DECIMAL(18,2)) AS gap
FROM jobs j JOIN accounts a ON a.id = j.customer_id
LEFT JOIN ll ON ll.job_id = j.id LEFT JOIN ml ON ml.job_id = j.id LEFT JOIN tot ON tot.job_id = j.id
"""

INVOICE_DOCUMENT_FILES_SQL = f"""
WITH head AS ({INVOICE_HEADERS_SQL}), lines AS ({INVOICE_LABOR_LINES_SQL}), used AS ({INVOICE_MATERIAL_LINES_SQL}), tot AS ({INVOICE_TOTALS_SQL}),
parts AS (
  SELECT job_id, 'header' AS section, unnest(range(1, 10)) AS position,
         unnest(['invoice_number', 'invoice_date', 'customer_name', 'street', 'city', 'postal_code', 'country', 'issuer_name', 'issuer_iban']) AS label,
         unnest([invoice_number, CAST(invoice_date AS VARCHAR), customer_name, street, city, postal_code, country, issuer_name, issuer_iban]) AS content,
         NULL AS amount FROM head
  UNION ALL
  SELECT job_id, 'labour', row_number() OVER (PARTITION BY job_id ORDER BY line_key), label, printf('%d:%02d', minutes // 60, minutes % 60), amount FROM lines
  UNION ALL
  SELECT u.job_id, 'material', line_no, u.material, CAST(m.quantity AS VARCHAR), line_total FROM used u JOIN job_materials m USING (id)
  UNION ALL
  SELECT job_id, 'total', unnest([1, 2, 3]), unnest(['labour', 'materials', 'grand_total']), NULL, unnest([labour, materials, grand_total]) FROM tot)
SELECT job_id, section, position, label, content, amount FROM parts WHERE job_id IN (SELECT job_id FROM head)
"""
