"""Uploaded files: validation, catalogue names, storage per job and ingest into the file store.

File listings come from Spark's ``binaryFile`` source (path, modification
time, length, content). Classification and naming are column expressions;
only the final byte copy into the store runs Python, inside the tasks that
already hold each file's content, through ``pyarrow.fs`` so it works on any
file system the cluster shares.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Last extensions accepted for upload, and their MIME types.
ACCEPTED_EXTENSIONS = ["jpg", "jpeg", "png", "gif", "pdf"]
MIME_TYPES = {"jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png", "gif": "image/gif", "pdf": "application/pdf"}

JOB_FOLDER_PATTERN = r"(?:^|/)job_(\d+)/"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def scan_attachments(files: DataFrame) -> DataFrame:
    """Classify every file: job folder ``job_<digits>`` and a last extension in the accepted list."""
    folder = F.regexp_replace(F.col("path"), r"[^/]*$", "")
    job_digits = F.regexp_extract(folder, JOB_FOLDER_PATTERN, 1)
    name = file_name(F.col("path"))
    ext = F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))
    job_id = F.when(job_digits != "", job_digits.try_cast("long"))
    out = files.withColumn("job_id", job_id).withColumn("extension", ext)
    accepted = F.col("job_id").isNotNull() & F.col("extension").isin(ACCEPTED_EXTENSIONS)
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(F.col("job_id").isNull(), F.lit("not in a job folder"))
        .when(F.col("extension") == "", F.lit("no file extension"))
        .otherwise(F.concat(F.lit("extension not allowed: "), F.col("extension")))
    )
    return out.withColumn("accepted", accepted).withColumn("reject_reason", reason)


def catalog_timestamp(ts: Column) -> Column:
    """``yyMMddHHmmss`` in UTC plus the first four digits of the microseconds."""
    us = F.unix_micros(ts)
    micros_of_second = F.pmod(us, F.lit(1_000_000))
    day_us = F.pmod(us, F.lit(86_400_000_000))
    day = F.date_from_unix_date(((us - day_us) / F.lit(86_400_000_000)).cast("int"))
    sec = (day_us / 1_000_000).cast("long")
    return F.concat(
        F.date_format(day, "yyMMdd"),
        F.format_string("%02d%02d%02d", (sec / 3600).cast("long"), (sec % 3600 / 60).cast("long"), sec % 60),
        F.format_string("%04d", (micros_of_second / 100).cast("long")),
    )


def invoice_ident(invoice_number: Column, job_id: Column) -> Column:
    """The invoice number's part between its first '-' and the next '-' (or end), else ``job<id>``."""
    part = F.regexp_extract(invoice_number, r"^[^-]*-([^-]*)", 1)
    has_part = invoice_number.isNotNull() & invoice_number.contains("-")
    return F.when(has_part, part).otherwise(F.concat(F.lit("job"), job_id.cast("string")))


def catalog_attachments(files: DataFrame, jobs: DataFrame) -> DataFrame:
    """Catalogue name, kind and MIME type of each accepted file."""
    accepted = scan_attachments(files).where(F.col("accepted"))
    numbers = jobs.select(F.col("id").alias("job_id"), "invoice_number")
    j = accepted.join(numbers, "job_id", "left")
    ts = catalog_timestamp(F.col("modification_time"))
    is_pdf = F.col("extension") == "pdf"
    mime = F.lit(None).cast("string")
    for ext, m in MIME_TYPES.items():
        mime = F.when(F.col("extension") == ext, F.lit(m)).otherwise(mime)
    name = F.when(is_pdf, F.concat(F.lit("doc_"), ts, F.lit(".pdf"))).otherwise(
        F.concat(invoice_ident(F.col("invoice_number"), F.col("job_id")), F.lit("-"), ts, F.lit("."), F.col("extension"))
    )
    return j.withColumn("kind", F.when(is_pdf, "pdf").otherwise("image")).withColumn("mime_type", mime).withColumn(
        "catalog_name", name
    )


def attachment_storage_by_job(files: DataFrame) -> DataFrame:
    """Files and bytes per job folder (NULL for files outside one), split into accepted ones."""
    s = scan_attachments(files)
    return s.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count_if(F.col("accepted")).alias("accepted_files"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("length"))), F.lit(0)).cast("long").alias("accepted_bytes"),
    )


def _job_paths(files: DataFrame) -> DataFrame:
    """(path, place) for each ``job_<id>/...`` that a file's path ends with."""
    parts = F.split("path", "/")
    tails = F.transform(parts, lambda part, i: F.when((i > 0) & part.startswith("job_"), F.array_join(F.slice(parts, i + 1, F.size(parts)), "/")))
    return files.select("path", F.explode(F.array_compact(tails)).alias("place"))


def reconcile_attachments(images: DataFrame, files: DataFrame) -> DataFrame:
    """Catalogue rows with the stored files they name, missing files, and files nobody catalogued.

    ``status`` is ``ok``, ``missing_file`` or ``uncatalogued``. A PDF is its own
    thumbnail unless one is stored; thumbnails themselves have no row.
    """
    is_thumbnail = F.col("path").contains("/thumbnails/") | F.col("path").startswith("thumbnails/")
    originals = files.select("path").where(~is_thumbnail)
    named = images.select(F.col("id").alias("image_id"), "job_id", "filename")
    named = named.withColumn("place", F.concat(F.lit("job_"), F.col("job_id").cast("string"), F.lit("/"), F.col("filename")))
    catalogued = named.join(_job_paths(originals), "place", "left").select(
        "image_id", "path", "job_id", "filename", F.when(F.col("path").isNull(), "missing_file").otherwise("ok").alias("status")
    )
    others = scan_attachments(originals).where("accepted").join(_job_paths(originals).join(named, "place", "left_semi"), "path", "left_anti")
    others = others.select(
        F.lit(None).cast("long").alias("image_id"), "path", "job_id", file_name(F.col("path")).alias("filename"), F.lit("uncatalogued").alias("status")
    )
    folder = F.concat(F.lit("job_"), F.col("job_id").cast("string"), F.lit("/"))
    rows = catalogued.unionByName(others).withColumn("_thumbnail", F.concat(folder, F.lit("thumbnails/"), F.col("filename")))
    stored = _job_paths(files.select("path").where(is_thumbnail)).select(F.col("place").alias("_stored")).distinct()
    own = F.lower("filename").endswith(".pdf") & F.col("_stored").isNull()
    return rows.join(stored, rows["_thumbnail"] == stored["_stored"], "left").select(
        "image_id", "path", "job_id", "filename", "status",
        F.when(own, F.concat(folder, F.col("filename"))).otherwise(F.col("_thumbnail")).alias("thumbnail_path"),
    )


def ingest_outcome(files: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per file: accepted flag, job, catalogue name (NULL for rejects), bytes to store, reject reason."""
    scanned = scan_attachments(files)
    names = catalog_attachments(files, jobs).select("path", "catalog_name", "kind", "mime_type")
    return scanned.join(names, "path", "left").select(
        "path",
        "accepted",
        "job_id",
        "catalog_name",
        F.when(F.col("accepted"), F.col("length")).otherwise(F.lit(0)).cast("long").alias("stored_bytes"),
        "reject_reason",
        "kind",
        "mime_type",
        "content",
        "modification_time",
    )


def store_files(outcome: DataFrame, store_root: str) -> DataFrame:
    """Copy accepted files' content to ``<store_root>/job_<id>/<catalogue name>``; return what was stored.

    A file already present with the same content is left as it is, so a rerun
    over the same folder stores nothing twice. Different files that share a
    catalogue name are all kept: all but the first have a digest of their content
    added to the name. Files appear whole, by a rename.
    """
    root = store_root.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        for batch in batches:
            stored = []
            for row in batch.itertuples(index=False):
                folder = f"{base}/job_{row.job_id}"
                data = bytes(row.content)
                stem, dot, extension = row.catalog_name.rpartition(".")
                own_name = f"{stem or extension}-{hashlib.sha256(data).hexdigest()[:16]}{dot}{extension if dot else ''}"
                for name in [own_name] if row.taken else [row.catalog_name, own_name]:
                    there = fs.get_file_info(f"{folder}/{name}").type == pafs.FileType.File
                    same = there and fs.open_input_stream(f"{folder}/{name}").read() == data
                    if same or not there:
                        break
                if not there:
                    fs.create_dir(folder, recursive=True)
                    part = f"{folder}/.{uuid.uuid4().hex}"
                    with fs.open_output_stream(part) as out:
                        out.write(data)
                    fs.move(part, f"{folder}/{name}")
                stored.append((row.path, f"{root}/job_{row.job_id}/{name}", len(data), not there))
            yield pd.DataFrame(stored, columns=["path", "stored_path", "stored_bytes", "written"])

    first = Window.partitionBy("job_id", "catalog_name").orderBy("path")
    accepted = outcome.where(F.col("accepted")).select(
        "path", "job_id", "catalog_name", "content", (F.row_number().over(first) > 1).alias("taken")
    )
    return accepted.mapInPandas(write, "path string, stored_path string, stored_bytes long, written boolean")
