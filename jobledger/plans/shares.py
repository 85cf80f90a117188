"""Share-link jobs: manifest of share requests, visit classification and download archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import shares as S
from jobledger.session import new_run_dir, stored
from jobledger.sources.tables import read_tables


def share_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.share_manifest(*read_tables(spark, data_dir, "share_requests", "jobs", "accounts", "job_images"))


def resolve_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    (accesses,) = read_tables(spark, data_dir, "share_accesses")
    return S.resolve_shares(accesses, share_manifest(spark, data_dir))


def bundle_shares(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one zip archive per share link with at least one ok visit; return the archive summary."""
    accesses, requests, images, files = read_tables(spark, data_dir, "share_accesses", "share_requests", "job_images", "attachment_files")
    manifest = share_manifest(spark, data_dir)
    resolved = S.resolve_shares(accesses, manifest).join(accesses.select("access_id", "accessed_at"), "access_id")
    archives, members = (stored(df, "bundles") for df in S.bundle_contents(resolved, manifest, requests, images, files))
    target = out_dir or new_run_dir(spark, "bundle_shares")
    S.write_archives(archives, members, files, f"{target}/archives").write.parquet(f"{target}/written")
    summary = S.bundle_summary(archives, members)
    summary.write.parquet(f"{target}/summary")
    return spark.read.parquet(f"{target}/summary")


_SHARES = """
r AS (SELECT token, job_id, created_at, coalesce(expiry_hours, 24) AS h, coalesce(len(image_ids), 0) AS n, image_ids
      FROM share_requests),
l AS (SELECT DISTINCT r.token, u.image_id FROM r, unnest(r.image_ids) AS u(image_id)
      JOIN job_images i ON i.id = u.image_id AND i.job_id = r.job_id WHERE r.n > 0
      UNION
      SELECT r.token, i.id FROM r JOIN job_images i ON i.job_id = r.job_id WHERE r.n = 0),
s AS (SELECT token, list(image_id ORDER BY image_id) AS imgs FROM l GROUP BY token),
m AS (SELECT r.token, r.job_id, j.id IS NOT NULL AND s.imgs IS NOT NULL AS ok, s.imgs, a.name AS cname,
             r.created_at + to_hours(CAST(r.h AS BIGINT)) AS expires
      FROM r LEFT JOIN s ON s.token = r.token LEFT JOIN jobs j ON j.id = r.job_id LEFT JOIN accounts a ON a.id = j.customer_id)
"""

SHARE_MANIFEST_SQL = f"""
WITH {_SHARES}
SELECT token, job_id, CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN ok THEN imgs ELSE CAST([] AS BIGINT[]) END AS images,
       CAST(CASE WHEN ok THEN len(imgs) ELSE 0 END AS INTEGER) AS image_count, expires,
       CASE WHEN ok THEN cname END AS customer_name
FROM m
"""

RESOLVE_SHARES_SQL = f"""
WITH {_SHARES}
SELECT x.access_id, x.token,
       CASE WHEN m.token IS NULL THEN 'not_found' WHEN x.accessed_at > m.expires THEN 'expired' ELSE 'ok' END AS outcome,
       m.job_id
FROM share_accesses x LEFT JOIN m ON m.token = x.token AND m.ok
"""
