"""Typed scans of the record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.sources.schemas import READABLE, TABLES


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table: ``<data_dir>/<name>.<fmt>`` (a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def load_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one record table with its declared schema.

    Parquet is the default; CSV and JSON copies of the same tables can be read
    with ``fmt="csv"`` or ``fmt="json"``. The schema is always given, so the
    reader never samples the data to guess types.
    """
    schema = READABLE[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    return reader.format(fmt).load(table_path(data_dir, name, fmt))


def load_tables(
    spark: SparkSession, data_dir: str, names: list[str] | None = None, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Read several record tables; all of them when ``names`` is None."""
    return {name: load_table(spark, data_dir, name, fmt) for name in (names or list(TABLES))}


def read_tables(spark: SparkSession, data_dir: str, *names: str, fmt: str = "parquet") -> list[DataFrame]:
    """Read the named record tables, in the order given."""
    return [load_table(spark, data_dir, name, fmt) for name in names]
