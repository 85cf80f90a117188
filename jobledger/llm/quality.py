"""Quality rules per document, with a verdict on each document's host.

Every document is measured and tested by itself. The failures are then counted
per host, and each host's failure rate is pulled towards the rate of all hosts
by a beta prior fitted to them: a host with few documents needs more evidence
than one with many. Documents of a host whose rate stays too high go as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import SPACES, let, packed, table, words
from jobledger.session import stored

MEASURES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(found: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more among ``found``.

    Each window's hash carries its position in the low bits, so one sort brings
    equal windows together; a second sort puts the repeated ones in text order
    to count overlapping words once.
    """

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        low_bits = (F.pow(F.lit(2), F.ceil(F.log2(F.size(w)))) - 1).cast("long")
        return let(F.struct(hashes.alias("h"), low_bits.alias("low")), positions)

    def positions(x: Column) -> Column:
        dealt = F.transform(x["h"], lambda h, i: h.bitwiseAND(F.bitwise_not(x["low"])).bitwiseOR(i.cast("long")))
        return let(F.sort_array(dealt), lambda s: let(F.sort_array(repeats(x, s)), covered))

    def repeats(x: Column, s: Column) -> Column:
        at = lambda k: F.get(s, k).bitwiseAND(x["low"]).cast("int")
        full = lambda k: F.get(x["h"], at(k))
        same = F.filter(
            F.sequence(F.lit(0), F.size(s) - 1),
            lambda k: F.coalesce(full(k) == full(k + 1), F.lit(False)) | F.coalesce(full(k) == full(k - 1), F.lit(False)),
        )
        return F.transform(same, at)

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda at, i: F.least(F.lit(3), at - F.coalesce(F.get(p, i - 1), F.lit(-3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return F.when(F.size(found) < 4, F.lit(0).cast("long")).otherwise(let(found, count))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a ``row`` struct, with each text's number of words and quality measures."""
    rows = docs.select(packed(docs), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    counts = lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))
    return rows.select(
        "row",
        let(words(F.col("text")), counts).alias("found"),
        _without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.length("text") - _without(F.col("text"), "#*$%&|<>")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("row", "found.n_words", "word_chars", "n_symbols", "n_dup_lines", "found.n_repeat_words")


def judged(
    docs: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_host_rate: float = 0.5,
    columns: list[str] | None = None,
) -> DataFrame:
    """``docs`` as a ``row`` struct (only ``columns``, if given), with measures, ``base_failed`` and ``kept``.

    A text fails with fewer than ``min_words`` words or if repeated three-word
    windows cover more than ``max_repeat_percent`` of them; a null text has no
    words. A host is rejected if its failure rate stays above ``max_host_rate``
    after shrinking. Documents without a host are judged as one host. Every row
    of ``docs`` gives one row.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    found = measured(docs, text_col).withColumns({"base_failed": failed, "host": F.col("row")[host_col]})
    if columns:
        found = found.withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in columns]))
    found = stored(found, "quality")
    hosts = found.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failures"))
    rate = F.col("failures") / F.col("n")
    total = hosts.agg((F.sum("failures") / F.sum("n")).alias("mean"), F.avg(rate).alias("centre"), F.var_pop(rate).alias("spread")).first()
    mean, centre, spread = (float(x or 0) for x in total)
    strength = max(1.0, centre * (1 - centre) / spread - 1) if spread else 1.0
    shrunk = (F.col("failures") + strength * mean) / (F.col("n") + strength)
    verdicts = hosts.select(F.col("host").alias("judged_host"), (shrunk <= max_host_rate).alias("host_kept"))
    joined = found.join(verdicts, F.col("host").eqNullSafe(F.col("judged_host")))
    return joined.select("row", "n_words", *MEASURES, "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept"))


def keep_good(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass their own rules and whose host isn't rejected."""
    return judged(docs, host_col, text_col).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document; a document's source is its host."""
    found = judged(table(spark, data_dir, "documents").select("doc_id", "source", "text"), columns=["doc_id"])
    return found.select("row.doc_id", "n_words", *MEASURES, "base_failed", "kept")
