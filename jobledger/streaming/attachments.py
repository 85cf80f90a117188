"""Watch-folder ingest: each new uploaded file validated, stored and catalogued exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import attachments as A
from jobledger.sources.schemas import ATTACHMENT_FILES
from jobledger.streaming.timers import write_once

OUTCOME_COLUMNS = ["path", "accepted", "job_id", "catalog_name", "stored_bytes"]


def upload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under an upload folder as a stream of (path, modification_time, length, content)."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def listing_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File listings arriving as Parquet batches (path, modification_time, length, content), read as a stream."""
    reader = spark.readStream.schema(ATTACHMENT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_ingest(files: DataFrame, jobs: DataFrame, out_dir: str, available_now: bool = True):
    """Ingest each micro-batch of new files: store accepted ones, write processed and error rows.

    Outputs of batch ``n`` go to ``batch_id=n`` folders and are written once,
    so a batch replayed after a restart changes nothing; stored files keep
    their catalogue names and are skipped when already present.
    """
    root = out_dir.rstrip("/")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        outcome = A.ingest_outcome(batch, jobs)
        stored = A.store_files(outcome, f"{root}/store")
        write_once(stored, f"{root}/stored", "batch_id", batch_id)
        kept = outcome.drop("content")
        write_once(kept.where(F.col("accepted")).drop("reject_reason"), f"{root}/processed", "batch_id", batch_id)
        write_once(kept.where(~F.col("accepted")).select("path", "job_id", "reject_reason"), f"{root}/errors", "batch_id", batch_id)
        write_once(kept.select(*OUTCOME_COLUMNS), f"{root}/outcome", "batch_id", batch_id)
        batch.unpersist()

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every file processed so far, one row each."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/outcome").select(*OUTCOME_COLUMNS)
