"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens, raised to an exponent between 0
and 1: at 1 sources keep their shares, at 0 all weigh the same. The exponent is
lowered as far as the target entropy and the limit on repeated text allow.

The weights become documents in passes. A source that needs more tokens than it
has is read in whole several times; what then remains of its budget is filled
from the start of one more permutation of its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.llm.tables import packed, table, words
from jobledger.session import stored

#: Exponents tried at once; each round narrows the range by this factor.
GRID = 16
ROUNDS = 7
#: Documents in a block of a source's permutation, on average.
BLOCK_ROWS = 4000


def mixing_exponent(sources: DataFrame, budget: float, target_entropy: float, max_passes: float) -> float:
    """The smallest exponent that keeps entropy and repetition within their limits.

    ``sources`` has one row per source with its ``tokens``. Entropy is measured
    against that of equal weights. At 1 if even the sources' own shares exceed a
    limit.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = F.explode(F.array(*[F.lit(low + (high - low) * k / GRID) for k in range(GRID)]))
        powers = sources.select("tokens", tried.alias("exponent")).withColumn("power", F.pow("tokens", "exponent"))
        rows = powers.groupBy("exponent").agg(
            F.sum("power").alias("total"),
            F.sum(F.col("power") * F.log("tokens")).alias("logs"),
            F.max(F.col("power") / F.col("tokens")).alias("passes"),
            F.count(F.lit(1)).alias("n"),
        )
        entropy = F.log("total") - F.col("exponent") * F.col("logs") / F.col("total")
        within = (entropy <= target_entropy * F.log("n") + 1e-12) & (F.col("passes") * budget / F.col("total") <= max_passes)
        first = rows.where(within).agg(F.min("exponent")).first()[0]
        step = (high - low) / GRID
        if first == low:
            return low
        high = high if first is None else first
        low = high - step
    return high


def mixed(
    docs: DataFrame,
    source_col: str = "source",
    text_col: str = "text",
    budget: int | None = None,
    target_entropy: float = 0.97,
    max_passes: float = 4.0,
    seed: int = 17,
    columns: list[str] | None = None,
) -> DataFrame:
    """``docs`` as a ``row`` struct (only ``columns``, if given), each as often as the mix has it.

    Adds ``n_tokens`` (words), the source's ``weight``, the ``epoch`` (1 for the
    first pass) and ``position``, by which to sort an epoch into its random
    order. ``budget`` is the number of tokens wanted, by default as many as
    ``docs`` has; each source stays below its part of it by less than a document.
    Rows without a source form one source. Sources without any words are left out.
    """
    n_tokens = F.size(words(F.col(text_col).cast("string"))).cast("long")
    order = F.xxhash64(F.lit(seed), *docs.columns)
    rows = docs.select(packed(docs), F.col(source_col).alias("source"), n_tokens.alias("n_tokens"), order.alias("place"))
    if columns:
        rows = rows.withColumn("row", F.struct(*[F.col("row")[c].alias(c) for c in columns]))
    rows = stored(rows, "mixing")
    total = rows.agg(F.sum("n_tokens"), F.count(F.lit(1))).first()
    budget = budget or total[0] or 1
    blocks = max(1, total[1] // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod(F.shiftrightunsigned("place", 20), F.lit(blocks)))

    filled = rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    filled = stored(filled, "mixing-blocks")
    sources = filled.groupBy("source").agg(F.sum("block_tokens").alias("tokens")).where("tokens > 0")
    exponent = mixing_exponent(sources, budget, target_entropy, max_passes)
    power = F.pow("tokens", F.lit(exponent))
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    quota = F.col("weight") * budget
    sources = sources.withColumn("weight", power / norm).withColumn("whole", F.floor(quota / F.col("tokens") * (1 + 1e-6)))
    sources = sources.withColumn("rest", F.greatest(quota - F.col("whole") * F.col("tokens"), F.lit(0.0)))
    sources = sources.select(F.col("source").alias("of"), "weight", "whole", "rest")

    before = F.coalesce(F.sum("block_tokens").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = filled.withColumn("before", before).join(sources, F.col("source").eqNullSafe(F.col("of")))
    room = F.col("rest") - F.col("before")
    plan = plan.select("of", F.col("block").alias("of_block"), "weight", "whole", room.alias("room"), (F.col("block_tokens") <= room).alias("fits"))
    plan = stored(plan, "mixing-plan")

    dealt = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block")))
    is_edge = ~F.col("fits") & (F.col("room") > 0)
    through = F.sum("n_tokens").over(Window.partitionBy("source", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    edge = dealt.where(is_edge).withColumn("more", (through <= F.col("room")).cast("long"))
    rest = dealt.where(~is_edge).withColumn("more", F.col("fits").cast("long"))
    passes = edge.unionByName(rest).withColumn("passes", F.col("whole") + F.col("more")).where("passes > 0")
    epochs = passes.select("row", "n_tokens", "weight", "place", F.explode(F.sequence(F.lit(1).cast("long"), "passes")).alias("epoch"))
    return epochs.withColumn("position", F.xxhash64("place", "epoch")).drop("place")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix as large as the corpus, in which small sources weigh more."""
    found = mixed(table(spark, data_dir, "documents").select("doc_id", "source", "text"), columns=["doc_id", "source"])
    return found.select("row.*", "n_tokens", "weight", "epoch", "position")
