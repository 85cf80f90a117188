"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is written with its labels reversed, each followed by a dot: the hosts
under a rule then all begin with the rule's own key and lie next to each other
in sorted order. URLs and rules are dealt out by ranges of that order and swept
once, with a stack of the rules whose hosts hold the current one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table

#: URLs in a range, on average, and sampled keys per range to set its bounds. Beyond so many ranges they grow instead.
RANGE_ROWS = 20_000
MOST_RANGES = 5_000
SAMPLED = 30
LAST = "\U0010ffff"
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    lowered = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lowered, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]", -1)), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of range and key, rules before the URLs that they may fit."""
    current, stack = None, []
    for batch in batches:
        chosen = []
        for part, labels, path, rule, verdict in zip(batch["part"], batch["labels"], batch["path"], batch["rule"], batch["verdict"]):
            if part != current:
                current, stack = part, []
            while stack and not labels.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != labels:
                    stack.append((labels, {}))
                stack[-1][1][path] = (rule, verdict)
                chosen.append((None, None))
                continue
            best = (-1, None, None)
            for key, paths in reversed(stack):
                for size in sorted({len(p) for p in paths}, reverse=True):
                    if found := paths.get(path[:size]) if size <= len(path) else None:
                        best = max(best, (len(key) + size, *found), key=lambda x: x[0])
                        break
            chosen.append(best[1:])
        urls = batch["verdict"].isna().to_numpy()
        out = batch[["id", "host", "path"]].assign(rule=[c[0] for c in chosen], verdict=[c[1] for c in chosen])
        yield out[urls]


def judged_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The longest one
    wins, host and path together; of equal ones, that with the longer host. A
    rule given twice counts once, with the smaller verdict. Without a rule the
    verdict is ``default``. A null URL has an empty host and path.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("labels", reversed_host(F.col("host")))
    # The last part tells equal URLs apart, so that even one URL's rows can be split.
    urls = urls.withColumn("key", F.concat("labels", "path", F.lit("\0"), F.hex(F.xxhash64("id"))))
    rows = urls.count()
    ranges = min(rows // RANGE_ROWS + 1, MOST_RANGES)
    sample = urls.select("key").sample(min(1.0, SAMPLED * ranges / max(rows, 1)), seed=3) if ranges > 1 else urls.select("key").limit(0)
    keys = sorted(r.key for r in sample.collect())
    bounds = np.array(keys[:: max(1, len(keys) // ranges)][1:], dtype=object)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(dtype=object), side="right"), dtype="int32")

    given = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict")).withColumn("labels", reversed_host(F.col("host")))
    given = given.withColumns({"from": range_of("labels"), "to": range_of(F.concat("labels", F.lit(LAST)))})
    given = given.select(
        F.explode(F.sequence("from", "to")).alias("part"), F.col("labels").alias("key"), "labels", "path", F.concat("host", "path").alias("rule"), "verdict"
    )
    urls = urls.withColumn("part", range_of("key"))
    both = urls.unionByName(given, allowMissingColumns=True).repartition("part")
    both = both.sortWithinPartitions("part", "key", F.col("verdict").isNull(), "path")
    ids = pages.schema[id_col].dataType.simpleString()
    swept = both.mapInPandas(_sweep, f"id {ids}, host string, path string, rule string, verdict string")
    return swept.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judged_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules)
