"""Scoring texts with a language model of bytes: context-tree weighting.

The model predicts each byte from the ones before it, as eight yes-or-no
decisions. For every decision and every context of up to ``depth`` bytes it
keeps how often each answer followed, and estimates the next one as
(count + 1/2) / (all + 1). Which contexts to trust follows from the data: a
context's estimate weighs more the better it would have predicted the training
texts than the longer contexts below it would. A context that never occurred
leaves the word to the longest one that did.

The work goes by blocks of documents. Each block lists its distinct runs of
``depth + 1`` bytes with how often its training texts hold them, and its
distinct words likewise. Spark adds these lists up, computes the tree level by
level, and sends each block the probability of every run that it holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table
from jobledger.session import stored

#: Bytes of text in a block of documents, which one task handles at a time.
BLOCK_BYTES = 14 << 20
ODD = 0x9E3779B97F4A7C15
#: Stands for the end of a text among the words' hashes.
END = 0
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """Powers of a number modulo 2^64, from two short tables."""
    most = int(exponents.max(initial=0))
    low, high = (np.array([pow(base, k * step, 1 << 64) for k in range(n)], np.uint64) for step, n in ((1, 4096), (4096, most // 4096 + 1)))
    return high[exponents >> 12] * low[exponents & 4095]


class _Block:
    """The lower-cased texts of a block in one row, each followed by zero bytes."""

    def __init__(self, texts: pa.ChunkedArray, depth: int):
        texts = [t.lower() if t else b"" for t in pc.cast(texts, pa.binary()).to_pylist()]
        gap = bytes(depth)
        self.data = np.frombuffer(gap + gap.join(texts) + gap + bytes(8), np.uint8)
        self.depth = depth
        self.sizes = np.array([len(t) for t in texts], np.int64)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The last ``depth + 1`` bytes up to each byte of the texts and the zero that ends each; bytes per text."""
        run = np.ndarray(len(self.data) - 8 - self.depth, "<u8", self.data, strides=(1,))
        lengths = np.stack([self.sizes + 1, np.full(len(self.sizes), self.depth - 1)], axis=1).ravel()
        used = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)[: len(run)]
        return run[used] & np.uint64((1 << 8 * (self.depth + 1)) - 1), self.sizes + 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word and of each text's end; tokens per text."""
        starts = self.depth + np.cumsum(self.sizes + self.depth) - (self.sizes + self.depth)
        within = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(within, starts, 1)
        np.add.at(within, starts + self.sizes, -1)
        solid = np.concatenate([[False], (np.cumsum(within[:-1]) > 0) & ~SPACES[self.data], [False]])
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        first, last = edges[::2], edges[1::2]
        # A word's hash is a difference of running sums, moved to where every word begins alike.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((self.data + np.uint64(1)) * _powers(ODD, np.arange(len(self.data), dtype=np.int32)))])
        spans = (sums[last] - sums[first]) * _powers(pow(ODD, -1, 1 << 64), first)
        hashes = (spans ^ (spans >> np.uint64(29))) * np.uint64(ODD)
        counts = np.diff(np.searchsorted(first, np.concatenate([starts, [len(self.data)]])))
        return np.insert(hashes, np.cumsum(counts), END), counts + 1


def _counted(keys: np.ndarray, per_text: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often the texts to learn from hold each."""
    codes, distinct = pd.factorize(keys)
    return distinct.view(np.int64), np.bincount(codes[np.repeat(learned, per_text)], minlength=len(distinct))


def _looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    codes, distinct = pd.factorize(keys)
    order = np.argsort(known)
    return values[order[np.searchsorted(known[order], distinct.view(np.int64))]][codes]


def _sum_per_text(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(per_text) - per_text)


def _log_gamma(x: Column) -> Column:
    """The logarithm of the gamma function for x >= 1/2, by Stirling's series at x + 6."""
    x = x.cast("double")
    z, product = x + 6, x
    for k in range(1, 6):
        product = product * (x + k)
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + series - F.ln(product)


def run_scores(runs: DataFrame, depth: int) -> DataFrame:
    """(run, score): log10 of the probability of each run's last byte after its first ``depth`` bytes.

    ``runs`` has each ``run`` once, the first byte lowest, and ``seen``, how
    often the training texts hold it. A tree node is a context and the bits of
    the next byte so far; shifting its number by a byte gives the node of the
    context that is one byte shorter.
    """
    byte, k = F.shiftrightunsigned("run", 8 * depth), F.col("k")
    so_far = F.expr(f"shiftleft(1L, k) | shiftright(shiftrightunsigned(run, {8 * depth}), 8 - k)")
    decisions = runs.select("run", "seen", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("k")).select(
        "run",
        "seen",
        F.shiftleft(so_far, 8 * depth).bitwiseOR(F.col("run").bitwiseAND(F.lit((1 << 8 * depth) - 1))).alias("node"),
        (F.call_function("shiftright", byte, 7 - k).bitwiseAND(F.lit(1)) == 1).alias("one"),
    )
    zeros, ones = F.col("zeros"), F.col("ones")
    # The probability of a node's answers under its own estimates, and under the mix with longer contexts.
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
    mixed = F.greatest("own", "below") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("below")))) - math.log(2)
    counts = [F.sum(F.when(F.col("one") == answer, F.col("seen")).otherwise(0)).alias(n) for answer, n in ((False, "zeros"), (True, "ones"))]
    level = decisions.groupBy("node").agg(*counts).withColumn("own", own).withColumn("mixed", F.col("own"))
    levels = [stored(level.withColumn("weight", F.lit(1.0)), "context-tree")]
    for _ in range(depth):
        shorter = levels[-1].groupBy(F.shiftrightunsigned("node", 8).alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("below")
        )
        shorter = shorter.withColumn("own", own).withColumn("mixed", mixed)
        levels.append(stored(shorter.withColumn("weight", F.exp(F.col("own") - math.log(2) - F.col("mixed"))).drop("below"), "context-tree"))

    # From the empty context down: what shorter contexts say, and the weight that they leave to longer ones.
    # Merge joins, as the compressed tables look small enough to broadcast when they aren't.
    guess = (ones + 0.5) / (zeros + ones + 1)
    told, left = F.col("told"), F.col("left")
    answer = levels.pop().select("node", guess.alias("p"), (F.col("weight") * guess).alias("told"), (1 - F.col("weight")).alias("left"))
    for level in reversed(levels):
        above = answer.withColumnsRenamed({"node": "parent", "p": "parent_p"})
        both = level.withColumn("parent", F.shiftrightunsigned("node", 8)).join(above.hint("merge"), "parent")
        answer = both.select(
            "node",
            F.when(zeros + ones > 0, told + left * guess).otherwise(F.col("parent_p")).alias("p"),
            (told + left * F.col("weight") * guess).alias("told"),
            (left * (1 - F.col("weight"))).alias("left"),
        )
    chosen = F.log10(F.when(F.col("one"), F.col("p")).otherwise(1 - F.col("p")))
    return decisions.join(answer.select("node", "p").hint("merge"), "node").groupBy("run").agg(F.sum(chosen).alias("score"))


def text_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = 4) -> DataFrame:
    """Every row's log10 probability under a model learned from the rows that aren't ``held_out``.

    Texts are lower-cased (A-Z) and scored whole, their end included.
    ``base_score`` is what a model of single words gives, with one added to
    every count: ``n_tokens`` are a text's words and its end, ``n_known`` those
    that training texts hold, ``train_tokens`` all tokens of these. Words are
    compared by 64-bit hashes. A null text is empty, repeated rows count as
    often as they occur, and a row whose ``held_out`` is null isn't learned from.
    ``depth`` may be 2 to 6 bytes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), held_out.alias("held_out"))
    size = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + depth)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def list_distinct(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        block = _Block(docs["text"], depth)
        learned = pc.fill_null(pc.invert(docs["held_out"]), False).to_numpy()
        lists = [_counted(*block.runs(), learned), _counted(*block.words(), learned)]
        sizes = [len(k) for k, _ in lists]
        columns = [np.full(sum(sizes), key[0].as_py(), np.int32), np.repeat([False, True], sizes), *map(np.concatenate, zip(*lists))]
        return pa.table(columns, names=["block", "is_word", "key", "seen"])

    found = stored(dealt.groupBy("block").applyInArrow(list_distinct, "block int, is_word boolean, key long, seen long"), "block-counts")
    total = stored(found.groupBy("is_word", "key").agg(F.sum("seen").alias("seen")), "corpus-counts")
    tokens, distinct = total.where("is_word").agg(F.sum("seen"), F.count_if(F.col("seen") > 0)).first()
    tokens = tokens or 0
    runs = run_scores(total.where("not is_word").select(F.col("key").alias("run"), "seen"), depth)
    known = total.where("is_word").select("is_word", "key", F.col("seen").cast("double").alias("value"))
    values = known.unionByName(runs.select(F.lit(False).alias("is_word"), F.col("run").alias("key"), F.col("score").alias("value")))
    answers = found.select("block", "is_word", "key").join(values.hint("merge"), ["is_word", "key"])

    def score(key: tuple[pa.Scalar, ...], docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs["text"], depth)
        is_word, known, values = (answers[c].to_numpy() for c in ("is_word", "key", "value"))
        keys, per_text = block.runs()
        scores = _sum_per_text(_looked_up(keys, known[~is_word], values[~is_word]), per_text)
        keys, per_text = block.words()
        seen = _looked_up(keys, known[is_word], values[is_word])
        base = _sum_per_text(np.log10((seen + 1) / (tokens + distinct + 1)), per_text)
        columns = [docs["id"], docs["held_out"], per_text, _sum_per_text((seen > 0).astype(np.int64), per_text), np.full(len(docs), tokens), base, scores]
        return pa.table(columns, names=[c.split()[0] for c in result])

    ids = rows.schema["id"].dataType.simpleString()
    result = [f"id {ids}", "held_out boolean", "n_tokens long", "n_known long", "train_tokens long", "base_score double", "score double"]
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, ", ".join(result))
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability; about one in seven is kept out of the training texts."""
    return text_scores(table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
