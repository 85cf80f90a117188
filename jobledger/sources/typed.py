"""Typed loading, profiles, snapshots and SQL registration of the record tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions import times as T

TYPED_TABLES = ["accounts", "jobs", "time_entries", "job_materials", "job_notes", "job_images"]

# Column defaults applied when a stored value is NULL.
COLUMN_DEFAULTS = {
    "time_entries": {"break_duration": 0},
    "jobs": {"total_hours": 0.0},
    "job_materials": {"price": 0},
}


def with_defaults(name: str, df: DataFrame) -> DataFrame:
    """Apply the table's column defaults to NULL values, keeping each column's type."""
    for col, value in COLUMN_DEFAULTS.get(name, {}).items():
        df = df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))
    return df


def typed_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed entries, quarantined entries): entries with a blank or invalid start are quarantined.

    Typed entries keep the raw text beside ``start_utc`` and ``end_utc`` and get
    a ``start_month`` column used to partition the written table, so reports
    over a period read only that period's files.
    """
    parsed = T.with_entry_times(with_defaults("time_entries", entries))
    good = parsed.where(F.col("start_utc").isNotNull()).withColumn(
        "start_month", F.date_format(T.utc_date(F.col("start_utc")), "yyyy-MM")
    )
    bad = parsed.where(F.col("start_utc").isNull()).select(
        *entries.columns, F.col("start_status").alias("quarantine_reason")
    )
    return good, bad


def load_profiles(profiles: DataFrame) -> DataFrame:
    """One typed row per worker: offset (0 when missing), small-business flag (false when missing) and key fields."""
    return profiles.select(
        "worker_id",
        F.coalesce(F.col("preferences.time_offset_minutes"), F.lit(0)).cast("int").alias("time_offset_minutes"),
        F.coalesce(F.col("tax_info.is_small_business"), F.lit(False)).alias("is_small_business"),
        "business_name",
        F.col("address.city").alias("city"),
        F.col("contact.email").alias("email"),
        F.col("banking.iban").alias("iban"),
    )


def snapshot_label(as_of: datetime | str) -> str:
    """Backup folder label ``yyyyMMdd_HHmmss`` of a moment, in UTC."""
    return T.as_utc(as_of).strftime("%Y%m%d_%H%M%S")


def compared_rows(expected: DataFrame, found: DataFrame) -> DataFrame:
    """One row: how many rows ``found`` has, and how many it lacks or has beyond ``expected``.

    Whole rows are compared and repeated ones count as often as they occur.
    Binary columns are compared by length and SHA-256, so that no file content is shuffled.
    """

    def keyed(df: DataFrame, side: int) -> DataFrame:
        short = lambda f: F.when(F.col(f.name).isNotNull(), F.struct(F.length(f.name).alias("length"), F.sha2(f.name, 256).alias("digest")))
        columns = [short(f).alias(f.name) if f.dataType.typeName() == "binary" else F.col(f.name) for f in expected.schema]
        return df.select(F.struct(*columns).alias("row"), F.lit(side).alias("side"))

    both = keyed(expected, 0).unionByName(keyed(found, 1)).groupBy("row")
    surplus = both.agg(F.sum("side").alias("found"), F.sum(2 * F.col("side") - 1).alias("surplus"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return surplus.agg(
        total(F.col("found")).alias("rows_restored"),
        total(F.greatest(-F.col("surplus"), F.lit(0))).alias("missing_rows"),
        total(F.greatest("surplus", F.lit(0))).alias("extra_rows"),
    ).withColumn("verified", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


def register_sql_views(spark: SparkSession, tables: dict[str, DataFrame], as_of: datetime | str) -> None:
    """Expose tables as temporary views plus two SQL functions for ad-hoc reports.

    - ``time_diff_hours(start, end)``: hours between two ISO-8601 texts, by the
      same parsing rules as the library. A blank end means ``as_of``; without a
      valid start, or with an invalid end, the difference is 0;
    - ``current_iso_time()``: the fixed report clock ``as_of`` as ISO text.

    Both are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so they
    are expressions inside the plan, not Python called per row.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    instant = _sql_iso_instant
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION time_diff_hours(s STRING, e STRING) RETURNS DOUBLE RETURN "
        f"coalesce((CASE WHEN trim(BOTH ' \\t\\n\\r\\u000b\\f' FROM coalesce(e, '')) = '' THEN {T.epoch_micros(as_of)}L "
        f"ELSE unix_micros({instant('e')}) END - unix_micros({instant('s')})) / 3600000000D, 0D)"
    )
    iso = T.as_utc(as_of).isoformat()
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION current_iso_time() RETURNS STRING RETURN '{iso}'")


def _sql_iso_instant(col: str) -> str:
    p = T.ISO_INSTANT_PATTERN.replace("\\", "\\\\")

    def g(i: int) -> str:
        return f"regexp_extract({col}, '{p}', {i})"

    canonical = (
        f"concat({g(1)}, 'T', CASE WHEN {g(2)} = '' THEN '00:00' ELSE {g(2)} END, "
        f"CASE WHEN {g(3)} = '' THEN ':00' ELSE {g(3)} END, CASE WHEN {g(4)} = '' THEN 'Z' ELSE {g(4)} END)"
    )
    return f"(CASE WHEN {col} RLIKE '{p}' THEN try_cast({canonical} AS TIMESTAMP) END)"
