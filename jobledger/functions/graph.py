"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.session import stored


def _star(links: DataFrame, centre: str) -> DataFrame:
    """Link each (high, low) pair's far end to the smallest node next to ``centre``.

    ``centre="low"`` moves larger neighbours of every node to the node's
    minimum; ``centre="high"`` does the same for the smaller neighbours.
    """
    if centre == "low":
        around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = around.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        moved = links.join(least, links["low"] == least["node"]).select("high", F.col("least").alias("low"))
    else:
        least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        joined = links.join(least, links["high"] == least["node"])
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    Alternates the two star steps until the links no longer change, which takes
    a number of rounds that grows with the logarithm of the longest chain. Each
    round only ever links a node to a smaller one, so no group is gathered in
    one task, and it ends by itself: there is no cap on rounds. Rows with a
    null end are ignored; nodes that only link to themselves have no row.
    """
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = stored(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("high > low").distinct(), "components")
    mark = (F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before = pairs.agg(*mark).first()
    while before[0]:
        pairs = stored(_star(_star(pairs, "low"), "high"), "components")
        after = pairs.agg(*mark).first()
        if after == before:
            break
        before = after
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
