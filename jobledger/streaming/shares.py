"""Share-link visits resolved as they stream in, appended exactly once to an access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators.shares import resolve_shares
from jobledger.sources.schemas import SHARE_ACCESSES


def access_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Share-link visits arriving as Parquet files in a folder, read as a stream."""
    reader = spark.readStream.schema(SHARE_ACCESSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_access_log(
    accesses: DataFrame, manifest: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Resolve each visit against the share manifest and append it to the access log.

    A stream-static left join: the manifest (one row per share token) is a
    table written once before the stream starts, so every micro-batch reads it
    instead of recomputing it. The Parquet file sink records committed files
    in its own log, so a restart from the checkpoint neither loses nor repeats
    a visit.
    """
    resolved = resolve_shares(accesses, manifest)
    writer = (
        resolved.writeStream.format("parquet")
        .option("path", log_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
