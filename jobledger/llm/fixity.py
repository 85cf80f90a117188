"""Fixity audit of web archives with Merkle trees over their records.

Pages are packed as WARC records, one after the other in archives. Each replica
of the archives gets a tree: its leaves are the hashes of the records, and each
node above hashes what lies in its range of offsets, in order. Two replicas
agree if their roots do. Where they don't, only the ranges that differ are
followed down, until the damaged records are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.session import stored

#: Bytes in the lowest range, ranges in the one above, and levels of ranges.
LOWEST = 1 << 16
FAN_OUT = 16
LEVELS = 4


def packed_records(pages: DataFrame, pages_per_archive: int = 500, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(archive, start, record): every page as a WARC resource record at its offset.

    Pages lie in archives by ranges of their ids. A null URL or page is left
    empty. Pages without an id share an archive numbered -1.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(F.col(url_col), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body),
        F.lit("\r\n\r\n"),
        body,
        F.lit("\r\n\r\n"),
    )
    archive = F.coalesce(F.floor(F.col(id_col) / pages_per_archive), F.lit(-1)).alias("archive")
    rows = pages.select(archive, F.col(id_col).alias("id"), record.cast("binary").alias("record"))
    before = Window.partitionBy("archive").orderBy("id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return rows.select("archive", start.alias("start"), "record")


def _digest(rows: str) -> Column:
    """One hash for a range's parts in the order of their places."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rows), F.col("hash"))))
    return F.sha2(F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x[rows], x["hash"])), ","), 256).alias("hash")


def _leaves(records: DataFrame) -> DataFrame:
    return records.select("archive", "start", F.sha2("record", 256).alias("hash"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of a replica's tree from its leaves up.

    Leaves are (archive, start, hash); nodes are (archive, place, hash), where
    ``place`` numbers the ranges of that level. A node has ``FAN_OUT`` children
    at most. Archives beyond the highest range have several roots.
    """
    leaves = stored(_leaves(records), "fixity")
    lowest = leaves.withColumn("place", F.floor(F.col("start") / LOWEST)).groupBy("archive", "place").agg(_digest("start"))
    levels = [leaves, stored(lowest, "fixity")]
    for _ in range(LEVELS - 1):
        under = levels[-1].withColumnRenamed("place", "child").withColumn("place", F.floor(F.col("child") / FAN_OUT))
        levels.append(stored(under.groupBy("archive", "place").agg(_digest("child")), "fixity"))
    return levels


def damaged_records(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, start, state, original_hash, replica_hash) of every record that differs.

    Both tables have ``archive``, ``start`` and ``record``. The ``state`` is
    ``changed``, ``missing`` (from the replica) or ``extra``. Null records count
    as changed against any content and equal to each other. Records that share
    a place are compared as a set.
    """
    ours, theirs = hash_tree(original), hash_tree(replica)
    suspects = None
    for level in range(LEVELS, -1, -1):
        place = "place" if level else "start"
        sides = []
        for tree, name in ((ours, "original_hash"), (theirs, "replica_hash")):
            nodes = tree[level].withColumn("hash", F.coalesce("hash", F.lit("")))
            if suspects is not None:
                over = F.floor(F.col(place) / (FAN_OUT if level else LOWEST))
                nodes = nodes.withColumn("over", over).join(suspects, ["archive", "over"], "left_semi")
            if not level:
                nodes = nodes.groupBy("archive", "start").agg(F.array_join(F.array_sort(F.collect_list("hash")), ",").alias("hash"))
            sides.append(nodes.select("archive", place, F.col("hash").alias(name)))
        differ = sides[0].join(sides[1], ["archive", place], "full").where(~F.col("original_hash").eqNullSafe(F.col("replica_hash")))
        if level:
            # Both replicas read the suspects on the next level, which would otherwise double the plan each time.
            suspects = stored(differ.select("archive", F.col(place).alias("over")), "fixity")
    state = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "extra").otherwise("changed")
    return differ.select("archive", "start", state.alias("state"), "original_hash", "replica_hash")
