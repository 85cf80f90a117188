"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last one adds how often and in which order to read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm import contamination, mixing, near_duplicates, quality, secrets
from jobledger.llm.tables import table
from jobledger.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source isn't rejected."""
    return quality.keep_good(docs)


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first_of_each_group(docs)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets blotted out and ``n_chars`` brought up to date."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix has them, with ``epoch`` and ``position`` within it."""
    taken = [c for c in ("epoch", "position") if c not in docs.columns]
    return mixing.mixed(docs).select("row.*", *taken)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", first_copies),
    ("benchmark decontamination", unseen_by_benchmark),
    ("secret scans", without_secrets),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table, each written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
