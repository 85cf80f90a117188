"""Numbering rows in a global order without funnelling them through one task.

``row_number()`` over a window with no partition moves every row to a single
task. Instead, rows are grouped into coarse buckets that follow the order (a
prefix of the sort key), numbered inside each bucket by a partitioned window,
and shifted by the number of rows in all earlier buckets. Only the per-bucket
counts (one row per bucket, not per input row) pass through a global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.session import stored


def number_in_order(
    df: DataFrame,
    order: list[Column],
    buckets: list[tuple[str, Column, Column]],
    name: str = "position",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    With ``partition_by``, numbering restarts in each partition (like
    ``row_number()`` over a partitioned window), and buckets split a large
    partition so that a hot key is numbered by many tasks.

    ``order`` must be a total order (end it with a unique key). ``buckets`` is a
    list of ``(column name, value expression, sort expression)`` whose sort
    expressions form a prefix of ``order``: rows in an earlier bucket must sort
    before rows in a later one. Finer buckets spread the numbering over more
    tasks; the bucket count table stays small as long as buckets are coarse.
    """
    parts = list(partition_by or [])
    names = parts + [b[0] for b in buckets]
    bucketed = df.withColumns({b[0]: b[1] for b in buckets})
    counts = bucketed.groupBy(*names).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    bucket_order = [b[2] for b in buckets]
    earlier = (
        Window.partitionBy(*parts) if parts else Window
    ).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(n).alias(f"_o{i}") for i, n in enumerate(names)],
        F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*names).orderBy(*order)
    numbered = bucketed.withColumn("_within", F.row_number().over(within))
    on = [F.col(n).eqNullSafe(F.col(f"_o{i}")) for i, n in enumerate(names)]
    joined = numbered.join(offsets, on=on, how="inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_within")).cast("long").alias(name))


def number_all(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` over the whole table.

    The rows are split into ranges of ``order`` by a sample, so that the ranges
    stay even whatever the values are, and written once: both the counts per
    range and the numbers within one come from the written rows. ``order``
    must be a total order.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "numbering")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = offsets.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.withColumn("_within", within).join(offsets, "_range")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_within")).cast("long").alias(name))


def carry_forward(df: DataFrame, values: list[str], keys: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """Add ``before_<value>``: the latest non-null value among the earlier rows with the same keys.

    ``bucket`` follows ``order`` (the day of a time, say). Rows are windowed
    within a bucket and take what earlier buckets left from a summary with one
    row per bucket, so that a key with a large share of the rows is spread over
    many tasks. Keys and order columns must not be null.
    """
    place = F.struct(*order)
    rows = df.withColumn("_bucket", bucket)
    ends = rows.groupBy(*keys, "_bucket").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(f"_{v}") for v in values])
    earlier = (Window.unboundedPreceding, -1)
    over_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(*earlier)
    left = ends.select(*keys, "_bucket", *[F.last(f"_{v}", ignorenulls=True).over(over_buckets).alias(f"_{v}") for v in values])
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(*earlier)
    rows = rows.withColumns({f"before_{v}": F.last(v, ignorenulls=True).over(within) for v in values})
    joined = rows.join(left, [*keys, "_bucket"])
    return joined.select(*df.columns, *[F.coalesce(f"before_{v}", f"_{v}").alias(f"before_{v}") for v in values])


def running_total(df: DataFrame, amount: Column, name: str, keys: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``amount`` up to and with each row, in ``order`` within its keys.

    As in :func:`carry_forward`, ``bucket`` follows ``order`` and spreads a busy key. Keys may be null.
    """
    rows = df.withColumns({"_bucket": bucket, "_amount": amount})
    over_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_bucket").agg(F.sum("_amount").alias("_sum"))
    sums = sums.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate([*keys, "_bucket"])],
        F.coalesce(F.sum("_sum").over(over_buckets), F.lit(0)).alias("_earlier"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate([*keys, "_bucket"])]
    summed = rows.withColumn("_within", F.sum("_amount").over(within)).join(sums, same)
    return summed.select(*df.columns, (F.col("_earlier") + F.col("_within")).cast("long").alias(name))
