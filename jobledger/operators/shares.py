"""Share links: resolving requests into image sets, classifying visits, and download archives."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions import times as T
from jobledger.operators.attachments import file_name
from jobledger.session import stored

DEFAULT_EXPIRY_HOURS = 24


def _asked(requests: DataFrame) -> DataFrame:
    """Requests with ``_ids``: the distinct image ids they list, in order; none for all images of the job."""
    none = F.array().cast("array<bigint>")
    return requests.withColumn("_ids", F.sort_array(F.array_distinct(F.coalesce("image_ids", none))))


def _shared_images(asked: DataFrame, images: DataFrame) -> DataFrame:
    """(job_id, _ids, image_id): the images behind each different request, however many links ask for the same."""
    sets = asked.select("job_id", "_ids").distinct()
    job_images = images.select(F.col("id").alias("image_id"), "job_id")
    listed = sets.where(F.size("_ids") > 0).withColumn("image_id", F.explode("_ids")).join(job_images, ["image_id", "job_id"], "left_semi")
    everything = sets.where(F.size("_ids") == 0).join(job_images, "job_id")
    return listed.unionByName(everything).distinct()


def share_manifest(requests: DataFrame, jobs: DataFrame, accounts: DataFrame, images: DataFrame) -> DataFrame:
    """Per token: the job, the image set it shares (sorted ids), expiry and customer, or a reject.

    An empty id list shares all of the job's images; otherwise only listed ids
    that are images of that job count, each once. A share is ok when its job
    exists and the set is not empty.
    """
    req = _asked(requests).select("token", "job_id", "created_at", F.coalesce(F.col("expiry_hours"), F.lit(DEFAULT_EXPIRY_HOURS)).alias("_hours"), "_ids")
    sets = _shared_images(req, images).groupBy("job_id", "_ids").agg(
        F.sort_array(F.collect_list("image_id")).alias("_images"), F.count(F.lit(1)).alias("_count")
    )
    customers = jobs.select(F.col("id").alias("job_id"), "customer_id", F.lit(True).alias("_job_exists")).join(
        accounts.select(F.col("id").alias("customer_id"), F.col("name").alias("_customer")), "customer_id", "left"
    )
    out = req.join(customers, "job_id", "left").join(sets, ["job_id", "_ids"], "left")
    ok = F.coalesce(F.col("_job_exists"), F.lit(False)) & F.col("_count").isNotNull()
    empty = F.array().cast("array<bigint>")
    return out.select(
        "token",
        "job_id",
        F.when(ok, "ok").otherwise("rejected").alias("status"),
        F.when(ok, F.col("_images")).otherwise(empty).alias("images"),
        F.when(ok, F.col("_count")).otherwise(F.lit(0)).cast("int").alias("image_count"),
        F.timestamp_add("HOUR", F.col("_hours"), F.col("created_at")).alias("expires"),
        F.when(ok, F.col("_customer")).alias("customer_name"),
    )


def resolve_shares(accesses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify each visit: ``not_found`` (unknown or rejected token), ``expired`` (strictly after expiry), else ``ok``."""
    ok_shares = manifest.where(F.col("status") == "ok").select("token", F.col("job_id").alias("_job"), "expires")
    j = accesses.join(ok_shares, "token", "left")
    outcome = (
        F.when(F.col("expires").isNull(), "not_found").when(F.col("accessed_at") > F.col("expires"), "expired").otherwise("ok")
    )
    return j.select("access_id", "token", outcome.alias("outcome"), F.col("_job").alias("job_id"))


def file_keys(files: DataFrame) -> DataFrame:
    """Files keyed by their immediate job folder and file name: ``.../job_<id>/<name>``."""
    parent = F.regexp_extract(F.col("path"), r"/job_(\d+)/[^/]*$", 1)
    return files.select(
        "path",
        "length",
        "content",
        F.when(parent != "", parent.try_cast("long")).alias("job_id"),
        file_name(F.col("path")).alias("filename"),
    ).where(F.col("job_id").isNotNull())


def bundle_contents(
    resolved: DataFrame, manifest: DataFrame, requests: DataFrame, images: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(archives, members): one archive row per used token, and the files that go into it.

    Links that ask for the same images of a job have the same ``bundle``, the
    smallest token of them, and the members are listed once per bundle.
    """
    first_ok = resolved.where(F.col("outcome") == "ok").groupBy("token").agg(F.min("accessed_at").alias("_first_ok"))
    shares = manifest.where(F.col("status") == "ok").select("token").join(first_ok, "token").join(_asked(requests).select("token", "job_id", "_ids"), "token")
    bundles = shares.groupBy("job_id", "_ids").agg(F.min("token").alias("bundle"))
    day = F.date_format(T.utc_date(F.col("_first_ok")), "yyyyMMdd")
    archives = shares.join(bundles, ["job_id", "_ids"]).select("token", "bundle", F.format_string("job_%d_files_%s.zip", F.col("job_id"), day).alias("archive_name"))
    members = (
        _shared_images(bundles, images)
        .join(bundles, ["job_id", "_ids"])
        .join(images.select(F.col("id").alias("image_id"), "job_id", "filename"), ["image_id", "job_id"])
        .join(file_keys(files).drop("content"), ["job_id", "filename"])
        .groupBy("bundle", "filename")
        .agg(F.min(F.struct("image_id", "path", "length")).alias("_f"))
        .select("bundle", "filename", "_f.path", "_f.length")
    )
    return archives, members


def bundle_summary(archives: DataFrame, members: DataFrame) -> DataFrame:
    counts = members.groupBy("bundle").agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes"))
    return archives.join(counts, "bundle", "left").select(
        "token",
        "archive_name",
        F.coalesce(F.col("file_count"), F.lit(0)).cast("long").alias("file_count"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def write_archives(archives: DataFrame, members: DataFrame, files: DataFrame, out_root: str, partitions: int | None = None) -> DataFrame:
    """Write one zip per token under ``<out_root>/<token>/<archive name>``, streaming members in order.

    Rows are clustered by token and sorted, and each task appends members to
    the open archive as they arrive, so no archive is ever held in memory
    whole; a token with no stored files still gets an empty archive. Each
    bundle is packed once, for its first token, and copied for the others.
    """
    root = out_root.rstrip("/")
    first = archives.where("token = bundle").select("token", "archive_name")
    content = members.join(files.select("path", "content"), "path").withColumnRenamed("bundle", "token")
    rows = first.select("*", F.lit(None).cast("string").alias("filename"), F.lit(None).cast("binary").alias("content")).unionByName(
        content.join(first, "token").select("token", "archive_name", "filename", "content")
    )
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(n, "token").sortWithinPartitions("token", F.col("filename").asc_nulls_first())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zipfile

        import pyarrow.fs as pafs

        class _Sink:
            """A minimal writable wrapper so ``zipfile`` can stream into an Arrow output stream."""

            def __init__(self, stream):
                self._stream = stream
                self._pos = 0

            def writable(self) -> bool:
                return True

            def write(self, data) -> int:
                self._stream.write(bytes(data))
                self._pos += len(data)
                return len(data)

            def tell(self) -> int:
                return self._pos

            def seekable(self) -> bool:
                return False

            def flush(self) -> None:
                pass

            @property
            def closed(self) -> bool:
                return False

            def readable(self) -> bool:
                return False

        fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        current = None
        stream = archive = None
        written = []

        def close():
            if archive is not None:
                archive.close()
                stream.close()

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.token != current:
                    close()
                    current = row.token
                    fs.create_dir(f"{base}/{row.token}", recursive=True)
                    stream = fs.open_output_stream(f"{base}/{row.token}/{row.archive_name}")
                    archive = zipfile.ZipFile(_Sink(stream), "w", zipfile.ZIP_DEFLATED)
                    written.append((row.token, f"{root}/{row.token}/{row.archive_name}"))
                if row.filename is not None:
                    archive.writestr(row.filename, bytes(row.content))
        close()
        yield pd.DataFrame(written, columns=["token", "archive_path"])

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import shutil

        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + root)
        for batch in batches:
            for row in batch.itertuples(index=False):
                fs.create_dir(f"{base}/{row.token}", recursive=True)
                packed = f"{base}/{row.archive_path.removeprefix(root + '/')}"
                with fs.open_input_stream(packed) as source, fs.open_output_stream(f"{base}/{row.token}/{row.archive_name}") as target:
                    shutil.copyfileobj(source, target, 1 << 20)
            paths = root + "/" + batch["token"] + "/" + batch["archive_name"]
            yield pd.DataFrame({"token": batch["token"], "archive_path": paths})

    packed = stored(ordered.mapInPandas(write, "token string, archive_path string"), "packed-archives")
    others = archives.where("token <> bundle").join(packed.withColumnRenamed("token", "bundle"), "bundle")
    copied = others.select("token", "archive_name", "archive_path").repartition(n, "token").mapInPandas(copy, "token string, archive_path string")
    return packed.unionByName(copied)
