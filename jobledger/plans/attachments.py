"""Attachment jobs: catalogue names, batch ingest into the file store, storage per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import attachments as A
from jobledger.session import new_run_dir
from jobledger.sources.tables import read_tables

INGEST_COLUMNS = ["path", "accepted", "job_id", "catalog_name", "stored_bytes"]


def catalog_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    files, jobs = read_tables(spark, data_dir, "attachment_files", "jobs")
    return A.catalog_attachments(files, jobs).select("path", "job_id", "kind", "mime_type", "catalog_name")


def ingest_files(
    spark: SparkSession, files: DataFrame, jobs: DataFrame, out_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate files, store accepted ones under their catalogue names, write catalogue and rejects.

    ``store_dir`` (default ``<out_dir>/store``) receives ``job_<id>/<name>``;
    ``out_dir``, a new folder for this run, gets the ``catalog``, ``rejects``,
    ``stored`` and ``outcome`` tables. Running again over the same files with
    the same store gives the same rows and stores no file twice.
    """
    store = store_dir or f"{out_dir}/store"
    outcome = A.ingest_outcome(files, jobs).drop("content").cache()
    A.store_files(A.ingest_outcome(files, jobs), store).write.parquet(f"{out_dir}/stored")
    outcome.where(F.col("accepted")).select(
        "path", "job_id", "catalog_name", "kind", "mime_type", "stored_bytes", "modification_time"
    ).write.parquet(f"{out_dir}/catalog")
    outcome.where(~F.col("accepted")).select("path", "job_id", "reject_reason").write.parquet(
        f"{out_dir}/rejects"
    )
    result = outcome.select(*INGEST_COLUMNS)
    result.write.parquet(f"{out_dir}/outcome")
    outcome.unpersist()
    return spark.read.parquet(f"{out_dir}/outcome")


def ingest_attachments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, store_dir: str | None = None
) -> DataFrame:
    files, jobs = read_tables(spark, data_dir, "attachment_files", "jobs")
    return ingest_files(spark, files, jobs, out_dir or new_run_dir(spark, "ingest_attachments"), store_dir)


def attachment_storage_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (files,) = read_tables(spark, data_dir, "attachment_files")
    return A.attachment_storage_by_job(files)


def reconcile_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the attachment catalogue with the stored files."""
    return A.reconcile_attachments(*read_tables(spark, data_dir, "job_images", "attachment_files"))


RECONCILE_ATTACHMENTS_SQL = """
WITH o AS (SELECT path FROM attachment_files WHERE NOT regexp_matches(path, '(^|/)thumbnails/')),
c AS (SELECT i.id AS image_id, o.path, i.job_id, i.filename, CASE WHEN o.path IS NULL THEN 'missing_file' ELSE 'ok' END AS status
      FROM job_images i LEFT JOIN o ON ends_with(o.path, '/job_' || i.job_id || '/' || i.filename)),
u AS (SELECT NULL AS image_id, path, try_cast(regexp_extract(path, '(?:^|/)job_(\\d+)/', 1) AS BIGINT) AS job_id,
             regexp_extract(path, '([^/]*)$', 1) AS filename, 'uncatalogued' AS status
      FROM o WHERE regexp_matches(lower(path), '\\.(jpg|jpeg|png|gif|pdf)$') AND path NOT IN (SELECT path FROM c WHERE path IS NOT NULL)),
r AS (SELECT * FROM c UNION ALL SELECT * FROM u WHERE job_id IS NOT NULL)
SELECT *, CASE WHEN lower(filename) LIKE '%.pdf'
                    AND NOT EXISTS (SELECT 1 FROM attachment_files f WHERE ends_with(f.path, '/job_' || job_id || '/thumbnails/' || filename))
               THEN 'job_' || job_id || '/' || filename ELSE 'job_' || job_id || '/thumbnails/' || filename END AS thumbnail_path
FROM r
"""


ATTACHMENT_STORAGE_BY_JOB_SQL = """
WITH f AS (SELECT length, regexp_extract(path, '([^/]*)$', 1) AS name,
                  regexp_extract(regexp_replace(path, '[^/]*$', ''), '(?:^|/)job_(\\d+)/', 1) AS jd FROM attachment_files),
g AS (SELECT length, CASE WHEN jd <> '' THEN try_cast(jd AS BIGINT) END AS job_id,
             CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '\\.([^.]*)$', 1)) ELSE '' END AS ext FROM f),
h AS (SELECT *, job_id IS NOT NULL AND ext IN ('jpg', 'jpeg', 'png', 'gif', 'pdf') AS ok FROM g)
SELECT job_id, count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE ok) AS accepted_files,
       coalesce(sum(length) FILTER (WHERE ok), 0) AS accepted_bytes
FROM h GROUP BY job_id
"""

CATALOG_ATTACHMENTS_SQL = """
WITH f AS (SELECT path, modification_time, regexp_extract(path, '([^/]*)$', 1) AS name,
                  regexp_extract(regexp_replace(path, '[^/]*$', ''), '(?:^|/)job_(\\d+)/', 1) AS jd FROM attachment_files),
g AS (SELECT *, CASE WHEN jd <> '' THEN try_cast(jd AS BIGINT) END AS job_id,
             CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '\\.([^.]*)$', 1)) ELSE '' END AS ext FROM f),
a AS (SELECT g.*, j.invoice_number,
             strftime(make_timestamp(epoch_us(modification_time)), '%y%m%d%H%M%S') ||
             printf('%04d', CAST((epoch_us(modification_time) % 1000000) // 100 AS BIGINT)) AS ts
      FROM g LEFT JOIN jobs j ON j.id = g.job_id
      WHERE g.job_id IS NOT NULL AND ext IN ('jpg', 'jpeg', 'png', 'gif', 'pdf'))
SELECT path, job_id, CASE WHEN ext = 'pdf' THEN 'pdf' ELSE 'image' END AS kind,
       CASE ext WHEN 'pdf' THEN 'application/pdf' WHEN 'png' THEN 'image/png' WHEN 'gif' THEN 'image/gif' ELSE 'image/jpeg' END
         AS mime_type,
       CASE WHEN ext = 'pdf' THEN 'doc_' || ts || '.pdf'
            ELSE CASE WHEN invoice_number IS NOT NULL AND contains(invoice_number, '-')
                      THEN regexp_extract(invoice_number, '^[^-]*-([^-]*)', 1) ELSE 'job' || job_id END
                 || '-' || ts || '.' || ext END AS catalog_name
FROM a
"""
