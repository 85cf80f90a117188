"""Reading corpus tables and carrying a table's own columns through an operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Word separators: the space and the control characters from tab to carriage return.
SPACES = "\t\n\x0b\f\r "


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that no added column can clash with them.

    ``select("row.*")`` gives the table back unchanged.
    """
    return F.struct(*[df[c] for c in df.columns]).alias("row")


def words(text: Column) -> Column:
    """The words of a text, split at white space; a null text has none."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(inner) > 0, F.split(inner, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]
