"""Removing passages that an earlier document already holds, found by recompression.

A window is a run of ``window`` consecutive words of one document. A word goes
if it lies in a window whose word sequence also starts in a document with a
smaller id.

Recompression shrinks a text round by round: runs of one word become one
symbol, then neighbouring symbols are named as pairs wherever the first one's
name falls on the left side and the second one's on the right. Names are made
from what they stand for, so the same passage gets the same symbols in every
document, without a shared dictionary; only symbols at its very ends depend on
what surrounds it. Each symbol here also keeps its support, the words that
decided that it exists, and is known by them. A window is filed under the
highest symbol whose support it covers, which neighbouring windows share.

The work then takes two exchanges between blocks of documents. The first finds
the symbols held by several documents; in text that is mostly new, few are.
The second compares the full windows under those symbols and learns the
smallest document id that holds each. Per exchange, a block sends every name
once, whatever the number of its documents, so a passage repeated in a third of
all documents stays small. Names are 64-bit hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table

#: Bytes of text in a block of documents, which one task handles at a time.
BLOCK_BYTES = 4 << 20
#: Rounds of naming pairs: the support of a later round's symbols outgrows a window.
ROUNDS = 2
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Stands for a null document id: later than any other.
NO_ID = np.iinfo(np.int64).max
POSTINGS = "bucket int, block int, names array<long>, low array<long>, high array<long>"
ANSWERS = "block int, names array<long>, low array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


class _Block:
    """The words of a block's documents in one row, with a hash for any span of them."""

    def __init__(self, docs: pa.Table, window: int):
        self.ids = docs["id"]
        self.texts = [t.split() if t else [] for t in pc.cast(docs["text"], pa.binary()).to_pylist()]
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        every = [w for t in self.texts for w in t]
        flat = np.empty(len(every), object)
        flat[:] = every
        self.words = pd.util.hash_array(flat) if len(flat) else np.zeros(0, np.uint64)
        powers = np.full(len(flat) + 1, ODD)
        powers[0] = 1
        back = np.full(len(flat) + 1, ODD_INVERSE)
        back[0] = 1
        self.back = np.multiply.accumulate(back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words * np.multiply.accumulate(powers)[:-1])])
        ids = pc.fill_null(docs["id"], NO_ID).to_numpy()
        #: The start of each window, and its document's id.
        ends = np.repeat(self.starts + sizes, sizes)
        self.windows = np.flatnonzero(np.arange(len(flat)) + window <= ends)
        self.owners = np.repeat(ids, sizes)[self.windows]

    def names(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A name for the words from ``first`` to ``last`` at each place."""
        span = (self.sums[last + 1] - self.sums[first]) * self.back[first]
        return _mixed(span + (last - first + 1).astype(np.uint64))


def symbol_supports(words: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each round of recompression, the supports (first and last word) of the pairs that it names.

    Symbols at the very ends also rest on there being no word beyond: their
    supports reach to -1 and ``len(words)``, so that no window covers them.
    """
    if not len(words):
        return []
    starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
    lengths = np.diff(np.concatenate([starts, [len(words)]]))
    names = _mixed(words[starts] + lengths.astype(np.uint64) * ODD)
    side = _mixed(words[starts]) >> np.uint64(63)
    first, last = starts - 1, starts + lengths
    found = []
    for _ in range(rounds):
        heads = np.flatnonzero((side[:-1] == 0) & (side[1:] == 1))
        tails = heads + 1
        before, after = np.maximum(np.arange(len(names)) - 1, 0), np.minimum(np.arange(len(names)) + 1, len(names) - 1)
        # An unpaired left symbol rests on the one after it, an unpaired right symbol on the one before.
        new_first = np.where(side == 1, np.minimum(first, first[before]), first)
        new_last = np.where(side == 0, np.maximum(last, last[after]), last)
        new_first[heads] = np.minimum(first[heads], first[tails])
        new_last[heads] = np.maximum(last[heads], last[tails])
        found.append((new_first[heads], new_last[heads]))
        names[heads] = _mixed(names[heads] * ODD + names[tails])
        stay = np.ones(len(names), bool)
        stay[tails] = False
        names, first, last = names[stay], new_first[stay], new_last[stay]
        side = _mixed(names) >> np.uint64(63)
    return found


def _filed_under(block: _Block, window: int) -> np.ndarray:
    """The name under which each window is filed: its highest symbol's, or else its own.

    Of a round's symbols that lie within a window, the one that ends first
    counts; this depends on nothing outside the window.
    """
    at = block.windows
    first, last = at.copy(), at + window - 1
    for begin, end in symbol_supports(block.words):
        fits = (end - begin < window) & (begin >= 0) & (end < len(block.words))
        code = np.full(len(block.words) + 1, np.iinfo(np.int64).max)
        np.minimum.at(code, begin[fits], end[fits] * window + (end - begin)[fits])
        code = np.minimum.accumulate(code[::-1])[::-1][at]
        inside = code // window < at + window
        last = np.where(inside, code // window, last)
        first = np.where(inside, code // window - code % window, first)
    return block.names(first, last)


def _postings(key: int, names: np.ndarray, owners: np.ndarray, buckets: int) -> pa.Table:
    """One row per bucket with the names that fall in it and the smallest and largest id that holds each."""
    order = np.lexsort((owners, names))
    names, owners = names[order], owners[order]
    new = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else np.zeros(0, np.int64)
    low, high = owners[new], owners[np.concatenate([new[1:], [len(names)]]) - 1] if len(new) else owners
    names = names[new]
    bucket = (names >> np.uint64(16)) % np.uint64(buckets)
    order = np.lexsort((low, bucket))
    bucket, names, low, high = bucket[order], names[order].view(np.int64), low[order], high[order]
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edges))
    offsets = pa.array(np.concatenate([edges[used], edges[-1:]]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (names, low, high)]
    keys = [pa.array(used, pa.int32()), pa.array(np.full(len(used), key), pa.int32())]
    return pa.table([*keys, *lists], names=["bucket", "block", "names", "low", "high"])


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]]).astype(np.int64)


def _held_by_several(rows: pa.Table) -> pa.Table:
    """Of a bucket's names, those that more than one document holds, sent back to each block with the smallest id."""
    names, low, high = (_flat(rows[c]) for c in ("names", "low", "high"))
    sender = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["names"]).to_numpy())
    order = np.argsort(names, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], np.diff(names[order]) != 0]))
    sizes = np.diff(np.concatenate([new, [len(names)]]))
    least, most = np.minimum.reduceat(low[order], new), np.maximum.reduceat(high[order], new)
    smallest = np.empty_like(low)
    smallest[order] = np.repeat(least, sizes)
    several = np.empty(len(low), bool)
    several[order] = np.repeat(least < most, sizes)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(sender[several], minlength=len(rows)))])
    lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x[several])) for x in (names, smallest)]
    return pa.table([rows["block"].combine_chunks(), *lists], names=["block", "names", "low"])


def _smallest_holder(names: np.ndarray, answers: pa.Table) -> np.ndarray:
    """For each name, the smallest id in the answers; the largest number if they lack it."""
    known, low = _flat(answers["names"]), _flat(answers["low"])
    order = np.argsort(known)
    known, low = np.append(known[order], 0), np.append(low[order], NO_ID)
    place = np.searchsorted(known[:-1], names.view(np.int64))
    return np.where(known[place] == names.view(np.int64), low[place], NO_ID)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """(id, n_words, n_removed, kept) for every row: ``kept`` joins the remaining words by single spaces.

    Words are separated by ASCII white space and compared as they are. Windows
    are judged on the input, not on what is left. Null and empty texts have no
    words and keep the empty text. Rows that repeat an id count as one document
    and don't remove each other's words; a null id comes after all others.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    by_block = lambda df: df.groupBy("block")

    def file_windows(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        block = _Block(docs, window)
        return _postings(key[0].as_py(), _filed_under(block, window), block.owners, blocks)

    def shared_windows(key: tuple[pa.Scalar, ...], docs: pa.Table, symbols: pa.Table) -> pa.Table:
        block = _Block(docs, window)
        shared = _smallest_holder(_filed_under(block, window), symbols) < NO_ID
        at = block.windows[shared]
        return _postings(key[0].as_py(), block.names(at, at + window - 1), block.owners[shared], blocks)

    def cut(key: tuple[pa.Scalar, ...], docs: pa.Table, repeats: pa.Table) -> pa.Table:
        block = _Block(docs, window)
        repeated = _smallest_holder(block.names(block.windows, block.windows + window - 1), repeats) < block.owners
        change = np.zeros(len(block.words) + 1, np.int64)
        change[block.windows[repeated]] += 1
        np.subtract.at(change, block.windows[repeated] + window, 1)
        stays = np.cumsum(change)[:-1] == 0
        marks = [stays[s : s + len(t)] for s, t in zip(block.starts, block.texts)]
        kept = [b" ".join(compress(t, m.tolist())) for t, m in zip(block.texts, marks)]
        counts = [pa.array([f(m) for m in marks], pa.int64()) for f in (len, lambda m: len(m) - int(m.sum()))]
        return pa.table([block.ids, *counts, pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept"])

    symbols = by_block(dealt).applyInArrow(file_windows, POSTINGS)
    symbols = symbols.groupBy("bucket").applyInArrow(_held_by_several, ANSWERS)
    windows = by_block(dealt).cogroup(by_block(symbols)).applyInArrow(shared_windows, POSTINGS)
    windows = windows.groupBy("bucket").applyInArrow(_held_by_several, ANSWERS)
    out = by_block(dealt).cogroup(by_block(windows)).applyInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return out.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words earlier documents already hold, and a digest of the rest."""
    cut = remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
