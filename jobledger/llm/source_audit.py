"""How much the sources of a corpus differ in their words, by language.

A shard's texts lie in one buffer, with a pointer to the start of every word.
The pointers are sorted by the words themselves, eight bytes at a time: a run
of pointers whose words agree so far is sorted again by the next eight bytes,
until the words end. Equal words then lie side by side, and each run tells in
how many documents of a source its word occurs, and how often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobledger.llm.tables import table
from jobledger.session import stored

#: Bytes of text whose words are sorted at once.
SHARD_BYTES = 16 << 20
#: Letters and all bytes of characters beyond ASCII.
LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Relative frequencies are in parts of a billion.
WHOLE = 1_000_000_000


def word_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the pointers in which equal words follow each other, and the places where runs of one word begin.

    ``data`` ends with eight bytes beyond the last word; words have no zero bytes.
    """
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    places, depth = np.arange(len(starts)), 0
    while len(places):
        words, run = order[places], np.cumsum(new[places])
        left = np.clip(lengths[words] - depth, 0, 8).astype(np.uint64)
        # The next eight bytes of each word, with zeros after its end.
        keep = np.where(left == 8, ~np.uint64(0), (np.uint64(1) << (left % np.uint64(8) * np.uint64(8))) - np.uint64(1))
        keys = eight[np.minimum(starts[words] + depth, len(eight) - 1)] & keep
        sort = np.lexsort((keys, run)) if depth else np.argsort(keys)
        order[places], keys = words[sort], keys[sort]
        new[places[1:]] |= keys[1:] != keys[:-1]
        depth += 8
        # Words go on being sorted while they are longer and others agree with them so far.
        run = np.cumsum(new[places])
        places = places[(np.bincount(run)[run] > 1) & (lengths[order[places]] >= depth)]
    return order, np.flatnonzero(new)


def _shard_counts(docs: pa.Table) -> pa.RecordBatch:
    """How often each word occurs in the texts of each language and source, and in how many of them."""
    texts = pc.cast(docs["text"], pa.binary()).to_pylist()
    data = np.frombuffer(b"\0".join(texts).lower() + bytes(9), np.uint8)
    letters = np.concatenate([[False], LETTERS[data]])
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    order, new = word_runs(data, starts, lengths)
    after = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(after, starts[order], "right")
    run = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
    # First per document, then per group of documents.
    pairs, times = np.unique(run * len(texts) + owner, return_counts=True)
    groups = pa.table([docs["lang"], docs["source"], np.arange(len(docs))], names=["lang", "source", "row"])
    codes = docs["lang"].dictionary_encode().combine_chunks(), docs["source"].dictionary_encode().combine_chunks()
    group = codes[0].indices.to_numpy().astype(np.int64) * len(codes[1].dictionary) + codes[1].indices.to_numpy()
    kinds, first = np.unique(group, return_index=True)
    group = np.searchsorted(kinds, group)
    found, place = np.unique(pairs // len(texts) * len(kinds) + group[pairs % len(texts)], return_inverse=True)
    whole = data.tobytes()
    words = pa.array([whole[s : s + n] for s, n in zip(starts[order[new]].tolist(), lengths[order[new]].tolist())], pa.binary())
    of = groups.take(first[found % len(kinds)])
    counts = [np.bincount(place, minlength=len(found)), np.bincount(place, times, len(found)).astype(np.int64)]
    columns = [of["lang"].combine_chunks(), of["source"].combine_chunks(), words.take(pa.array(found // len(kinds))).cast(pa.string())]
    return pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts)], ["lang", "source", "term", "documents", "occurrences"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, documents, occurrences) over all rows of (lang, source, text) without nulls."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch)
            shard = np.cumsum(pc.binary_length(rows["text"]).to_numpy().astype(np.int64)) // SHARD_BYTES
            cuts = np.flatnonzero(np.diff(shard, prepend=-1)).tolist()
            for start, stop in zip(cuts, [*cuts[1:], len(rows)]):
                yield _shard_counts(rows.slice(start, stop - start))

    shards = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, documents long, occurrences long")
    return shards.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def _share(count: str, total: str) -> str:
    """SQL for 1 + the smoothed relative frequency in parts of a billion, rounded down."""
    return f"1 + ({WHOLE}BD * cast({count} + 1 as decimal(20, 0))) div cast({total} as decimal(20, 0))"


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and pair of sources (their places in the list), the divergence summed over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            shares = batch["shares"].filter(pc.equal(batch["lang"], lang))
            p = shares.flatten().to_numpy().reshape(len(shares), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
            for one in range(p.shape[1]):
                total[one] += ((p[:, [one]] - p) ** 2 // p).sum(axis=0)
    for lang, total in sums.items():
        one, other = (x.ravel() for x in np.indices(total.shape))
        columns = [pa.array([lang] * total.size, pa.string()), *map(pa.array, (one, other, total.ravel()))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "one", "other", "value"])


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_documents: int = 3, top: int = 200
) -> DataFrame:
    """How far each source's words are from those of the other sources and of its whole language.

    Counts are per language, of the terms (runs of letters, A-Z lower-cased)
    that at least ``min_documents`` of its documents hold, with one added to
    each; p is a source's share of a term in parts of a billion, and the
    divergence from a share q is (p - q)^2 / q, all rounded down. ``part`` pair
    ranks the other sources of the language by the sum over all terms; ``part``
    term ranks the ``top`` terms that the source uses more than the language
    does. Null languages, sources and texts are empty ones. Sources without
    terms and languages with a single source or no kept term are covered;
    repeated rows count as often as they occur. Every source of a language is
    compared with every other, so sources should number thousands at most.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    kept = term_counts(rows).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"),
        F.sum("occurrences").alias("occurrences"),
        F.map_from_entries(F.collect_list(F.struct("source", "occurrences"))).alias("by_source"),
    )
    kept = stored(kept.where(F.col("documents") >= min_documents).drop("documents"), "corpus-terms")
    sizes = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sizes = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").fillna(0, ["n"])
    terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"))
    langs = sizes.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources"), F.sum("n").alias("n"))
    langs = stored(langs.join(terms, "lang", "left").fillna(0, ["v"]), "corpus-sources")

    known = kept.join(langs, "lang")
    shares = F.expr(f"transform(sources, s -> {_share('coalesce(by_source[s.source], 0)', '(s.n + v)')})")
    sums = known.select("lang", shares.alias("shares")).mapInArrow(_pair_sums, "lang string, one long, other long, value long")
    sums = sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    pairs = langs.select("lang", "sources", F.posexplode("sources.source").alias("one", "source"))
    pairs = pairs.select("lang", "one", "source", F.posexplode("sources.source").alias("other", "item")).where("one <> other")
    pairs = pairs.join(sums, ["lang", "one", "other"], "left").fillna(0, ["value"])

    used = known.select("lang", "term", "occurrences", "n", "v", "sources", F.explode("by_source").alias("source", "count"))
    used = used.withColumns({"size": F.expr("filter(sources, s -> s.source = source)[0].n + v"), "all": F.col("n") + F.col("v")})
    used = used.withColumns({"p": F.expr(_share("count", "size")), "q": F.expr(_share("occurrences", "all"))}).where("p > q")
    used = used.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(used, "term").where(F.col("rank") <= top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources of all documents compared by their words, and the terms that set each apart."""
    return source_divergence(table(spark, data_dir, "documents"))
