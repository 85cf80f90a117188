"""Source jobs: typed loading with quarantine, profiles, snapshots, SQL views and file scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import attachments as A
from jobledger.plans import DEFAULT_AS_OF
from jobledger.session import new_run_dir
from jobledger.sources import typed as TY
from jobledger.sources.schemas import TABLES
from jobledger.sources.tables import load_table, read_tables


def load_typed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the record tables with declared schemas, type entry times, quarantine bad entries, write all.

    Writes ``<out>/<table>`` for every table (entries partitioned by start
    month) and ``<out>/time_entries_quarantine``; the manifest counts come from
    the written tables, so they verify what was stored.
    """
    target = out_dir or new_run_dir(spark, "load_typed_tables")
    rows = []
    for name in TY.TYPED_TABLES:
        df = load_table(spark, data_dir, name)
        if name == "time_entries":
            good, bad = TY.typed_entries(df)
            good.write.partitionBy("start_month").parquet(f"{target}/{name}")
            bad.write.parquet(f"{target}/{name}_quarantine")
            quarantined = spark.read.parquet(f"{target}/{name}_quarantine").count()
        else:
            TY.with_defaults(name, df).write.parquet(f"{target}/{name}")
            quarantined = 0
        written = spark.read.parquet(f"{target}/{name}").count()
        rows.append((name, df.count(), quarantined, written))
    return spark.createDataFrame(rows, "table string, rows_in long, rows_quarantined long, rows_out long")


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    (profiles,) = read_tables(spark, data_dir, "profiles")
    return TY.load_profiles(profiles)


def snapshot_tables(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Back up every table under one ``yyyyMMdd_HHmmss`` label and verify the written row counts."""
    label = TY.snapshot_label(as_of)
    target = f"{out_dir or new_run_dir(spark, 'snapshots')}/{label}"
    rows = []
    for name in TABLES:
        df = load_table(spark, data_dir, name)
        df.write.parquet(f"{target}/{name}")
        written = spark.read.parquet(f"{target}/{name}").count()
        read = df.count()
        if written != read:
            raise RuntimeError(f"snapshot of {name} wrote {written} rows but read {read}")
        rows.append((name, label, written))
    return spark.createDataFrame(rows, "table string, label string, rows long")


def restore_snapshot(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Restore a backup into a new place and compare every table with the current one, row by row.

    ``snapshot_dir`` holds the labelled backups; without it, one is made first.
    """
    target = out_dir or new_run_dir(spark, "restore_snapshot")
    if snapshot_dir is None:
        snapshot_dir = f"{target}/snapshots"
        snapshot_tables(spark, data_dir, as_of, snapshot_dir)
    checks = []
    for name in TABLES:
        spark.read.parquet(f"{snapshot_dir}/{TY.snapshot_label(as_of)}/{name}").write.parquet(f"{target}/{name}")
        restored = spark.read.parquet(f"{target}/{name}")
        checks.append(TY.compared_rows(load_table(spark, data_dir, name), restored).select(F.lit(name).alias("table"), "*"))
    return reduce(DataFrame.unionByName, checks)


def register_sql_views(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Register the tables and the two time functions, then run the job-hours report in SQL."""
    names = ("jobs", "time_entries", "accounts", "job_materials", "job_notes", "job_images")
    TY.register_sql_views(spark, dict(zip(names, read_tables(spark, data_dir, *names))), as_of)
    return spark.sql(
        """
        SELECT e.job_id, j.description, count(*) AS entries,
               sum(time_diff_hours(e.start_time, e.end_time)) AS hours,
               current_iso_time() AS as_of
        FROM time_entries e JOIN jobs j ON j.id = e.job_id
        GROUP BY e.job_id, j.description
        """
    )


def sql_entry_hours(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hours and age of every time entry, computed in SQL with the two time functions."""
    (entries,) = read_tables(spark, data_dir, "time_entries")
    TY.register_sql_views(spark, {"time_entries": entries}, as_of)
    return spark.sql(
        """
        SELECT id, time_diff_hours(start_time, end_time) AS hours, time_diff_hours(start_time, current_iso_time()) AS age_hours
        FROM time_entries
        """
    )


def scan_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    (files,) = read_tables(spark, data_dir, "attachment_files")
    return A.scan_attachments(files).select("path", "job_id", "extension", "accepted", "reject_reason")


LOAD_PROFILES_SQL = """
SELECT worker_id, CAST(coalesce(preferences.time_offset_minutes, 0) AS INTEGER) AS time_offset_minutes,
       coalesce(tax_info.is_small_business, false) AS is_small_business, business_name,
       address.city AS city, contact.email AS email, banking.iban AS iban
FROM profiles
"""

SCAN_ATTACHMENTS_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name,
                  regexp_extract(regexp_replace(path, '[^/]*$', ''), '(?:^|/)job_(\\d+)/', 1) AS jd FROM attachment_files),
g AS (SELECT path, CASE WHEN jd <> '' THEN try_cast(jd AS BIGINT) END AS job_id,
             CASE WHEN contains(name, '.') THEN lower(regexp_extract(name, '\\.([^.]*)$', 1)) ELSE '' END AS extension FROM f)
SELECT path, job_id, extension, job_id IS NOT NULL AND extension IN ('jpg', 'jpeg', 'png', 'gif', 'pdf') AS accepted,
       CASE WHEN job_id IS NOT NULL AND extension IN ('jpg', 'jpeg', 'png', 'gif', 'pdf') THEN NULL
            WHEN job_id IS NULL THEN 'not in a job folder'
            WHEN extension = '' THEN 'no file extension'
            ELSE 'extension not allowed: ' || extension END AS reject_reason
FROM g
"""
