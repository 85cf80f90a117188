"""Near-duplicate documents: SimHash fingerprints linked by a binary trie self-join.

Each document gets a 64-bit fingerprint by majority vote over the hashes of its
word shingles. Fingerprints that differ in few bits are found by walking a
binary trie against itself: pairs of nodes go down together, each step adds the
bits in which they differ, and a pair is dropped once the budget is spent.

To spread the walk over a cluster, the 64 bits are cut into one block more than
the budget allows bits to differ, so any two linked fingerprints agree on at
least one whole block. Fingerprints are dealt out by block value and each group
gets a trie of its own. A crowded group is cut again over its remaining bits by
the same rule; after two such cuts the agreed bits bound its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.graph import connected_components
from jobledger.llm.tables import packed, table
from jobledger.session import stored

#: Groups above this many fingerprints are cut again.
CROWDED = 1024
#: Stands for a null document id: later than any other.
NO_ID = (1 << 63) - 1


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; zero for one without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = [0, *(ends[:-shingle_words].tolist() if len(found) > shingle_words else [])]
    stops = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    hash64 = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for k in range(0, len(starts), 1 << 16):
        part = [hash64(joined[s:e], 42) for s, e in zip(starts[k : k + (1 << 16)], stops[k : k + (1 << 16)])]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, print): the fingerprint of every row, as a signed 64-bit integer."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch.column(1), pa.binary())
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "print"])

    ids = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(prints, f"id {ids}, print long")


def _cuts(fixed: int, parts: int) -> list[int]:
    """``fixed`` plus each of ``parts`` equal shares of the bits that it leaves free."""
    free = [b for b in range(64) if not fixed >> b & 1]
    return [fixed | sum(1 << b for b in free[k * len(free) // parts : (k + 1) * len(free) // parts]) for k in range(parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _next_cuts(masks: list[int], parts: int) -> Column:
    """For the ``mask`` column: the masks that cut its group further."""
    pairs = [(F.lit(_signed(m)), F.array(*[F.lit(_signed(x)) for x in _cuts(m, parts)])) for m in masks]
    return F.create_map(*[x for pair in pairs for x in pair])[F.col("mask")]


def trie_pairs(prints: np.ndarray, starts: np.ndarray, stops: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits`` of each other in the same group.

    ``prints`` holds each group's distinct fingerprints in ascending order at
    ``starts`` to ``stops``. A node of a group's trie is a slice of it: the
    fingerprints that agree on all bits above the current one.
    """
    a, a_end, b, b_end = starts, stops, starts, stops
    spent = np.zeros(len(starts), np.int64)
    left, right = [], []
    for bit in range(63, -1, -1):
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        apart = a != b
        children = [
            (a, a_mid, b, b_mid, spent),
            (a_mid, a_end, b_mid, b_end, spent),
            (a, a_mid, b_mid, b_end, spent + 1),
            tuple(x[apart] for x in (a_mid, a_end, b, b_mid, spent + 1)),
        ]
        a, a_end, b, b_end, spent = (np.concatenate(x) for x in zip(*children))
        alive = (a < a_end) & (b < b_end) & (spent <= max_bits) & ((a != b) | (a_end - a > 1))
        single = alive & (a_end - a == 1) & (b_end - b == 1)
        close = single & (np.bitwise_count(prints[np.where(single, a, 0)] ^ prints[np.where(single, b, 0)]) <= max_bits)
        left.append(a[close])
        right.append(b[close])
        a, a_end, b, b_end, spent = (x[alive & ~single] for x in (a, a_end, b, b_end, spent))
    return np.concatenate(left), np.concatenate(right)


def _forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest one that the pairs connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right, root[left], root[right]):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has each ``print`` with the ``first`` document that has it; both
    name an end of a link, the document first, so that ends are in the order of
    documents. The links of a group are its pairs reduced to a forest: as many as it has
    fingerprints at most, with every connection kept.
    """
    masks = _cuts(0, max_bits + 1)
    groups = prints.select("print", "first", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    for _ in range(2):
        groups = groups.withColumn("part", F.col("print").bitwiseAND(F.col("mask")))
        crowded = groups.groupBy("mask", "part").count().where(F.col("count") > CROWDED)
        again = F.when(F.col("count").isNull(), F.array("mask")).otherwise(_next_cuts(masks, max_bits + 1))
        groups = groups.join(crowded, ["mask", "part"], "left").select("print", "first", F.explode(again).alias("mask"))
        masks = [x for m in masks for x in _cuts(m, max_bits + 1)] + masks
    groups = groups.select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("part"), "print", "first")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((4, 0), np.int64)
        for batch in _and_none(batches):
            if batch is not None:
                rest = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            new = np.flatnonzero((rest[:2, 1:] != rest[:2, :-1]).any(axis=0)) + 1
            end = rest.shape[1] if batch is None else (new[-1] if len(new) else 0)
            if not end:
                continue
            found, first_doc, rest = rest[2, :end].view(np.uint64), rest[3, :end], rest[:, end:]
            edges = np.concatenate([[0], new[new < end], [end]])
            group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            order = np.lexsort((found, group))
            found, first_doc, group = found[order], first_doc[order], group[order]
            # Different cuts can end in the same mask, which then holds a fingerprint once for each of them.
            first = np.concatenate([[True], (found[1:] != found[:-1]) | (group[1:] != group[:-1])])
            found, first_doc, edges = found[first], first_doc[first], np.searchsorted(group[first], np.arange(len(edges)))
            several = np.diff(edges) > 1
            root = _forest(len(found), *trie_pairs(found, edges[:-1][several], edges[1:][several], max_bits))
            linked = np.flatnonzero(root != np.arange(len(found)))
            ends = [pa.StructArray.from_arrays([first_doc[x], found[x].view(np.int64)], ["first", "print"]) for x in (linked, root[linked])]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    dealt = groups.repartition("mask", "part").sortWithinPartitions("mask", "part")
    return dealt.mapInArrow(links, "a struct<first:long,print:long>, b struct<first:long,print:long>")


def _and_none(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Texts are compared by their ASCII-lower-cased words. ``fingerprint`` is 16
    hex digits; ``component_id`` is the smallest id reachable over links of at
    most ``max_bits`` differing bits. Null and empty texts have fingerprint
    zero and are linked like any other. Repeated rows each give a row. A null
    id is never the smallest; a group of null ids alone has a null component.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # The smallest end that a fingerprint reaches names the smallest document; a null id comes after all others.
    firsts = prints.groupBy("print").agg(F.coalesce(F.min("id"), F.lit(NO_ID)).alias("first"))
    components = connected_components(linked_fingerprints(firsts, max_bits), "a", "b").select("node.print", F.col("component.first").alias("least"))
    least = F.coalesce("least", "first")
    groups = firsts.join(components, "print", "left").select(F.col("print").alias("key"), F.when(least != NO_ID, least).alias("component_id"))
    groups = stored(groups, "fingerprint-components")
    return prints.join(groups, prints["print"] == groups["key"]).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Rows that repeat an id count as one document.
    """
    found = near_duplicates(docs, id_col, text_col)
    kept = found.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("kept_id")).distinct()
    rows = docs.select(packed(docs), F.col(id_col).alias("own_id"))
    return rows.join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")), "left_semi").select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(table(spark, data_dir, "documents"))
