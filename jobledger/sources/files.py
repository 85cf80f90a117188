"""Reading an upload folder as a file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files under ``folder`` as (path, modification_time, length, content), recursively.

    Spark's ``binaryFile`` source lists and reads the files in parallel; the
    content column is only read when a later step uses it.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "length", "content")
        .withColumnRenamed("modificationTime", "modification_time")
    )
