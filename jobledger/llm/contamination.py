"""Benchmark passages in documents, found with a positional inverted index.

The index has one posting per place of every document word that the benchmark
uses. A benchmark item is cut into windows of consecutive words. For each window
the two terms that are rarest among the documents are looked up; their posting
lists, each shifted by the term's place in the window, meet where the window may
start. These few places are then compared word by word with the text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import let, packed, small, table
from jobledger.session import stored


def terms(text: Column) -> Column:
    """The lower-cased words of a text: runs of ASCII letters, digits and all non-ASCII characters."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(phrase, n, items): every distinct window with the ids of the items that have it.

    A shorter item is one window; an item without words has none.
    """
    cut = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - window, F.lit(0))), lambda i: F.array_join(F.slice(w, i + 1, window), " ")
    )
    found = items.select(F.col(id_col).cast("string").alias("item"), F.explode(let(terms(F.col(text_col)), cut)).alias("phrase"))
    windows = found.where("phrase != ''").groupBy("phrase").agg(F.collect_set("item").alias("items"))
    return windows.withColumn("n", F.size(F.split("phrase", " ")))


def document_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart even if they share an id or have none."""
    return F.xxhash64(id_col, text_col)


def postings(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(term, key, at) for every place of a document word that a window has; written once."""
    vocabulary = small(stored(windows.select(F.explode(F.split("phrase", " ")).alias("term")).distinct(), "vocabulary"))
    places = docs.select(document_key(id_col, text_col).alias("key"), F.posexplode(terms(F.col(text_col))).alias("at", "term"))
    return stored(places.join(vocabulary, "term", "left_semi").select("term", "key", "at"), "postings")


def window_starts(index: DataFrame, windows: DataFrame) -> DataFrame:
    """(key, phrase, slot, start, slots): where each of a window's two rarest terms would have it start."""
    frequencies = stored(index.groupBy("term").agg(F.count(F.lit(1)).alias("count")), "frequencies")
    places = windows.select("phrase", "n", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    ranked = places.join(frequencies, "term").groupBy("phrase", "n").agg(
        F.array_sort(F.collect_list(F.struct("count", "offset", "term"))).alias("ranked")
    )
    rarest = ranked.where(F.size("ranked") == F.col("n")).select(
        "phrase", F.least("n", F.lit(2)).alias("slots"), F.posexplode(F.slice("ranked", 1, 2)).alias("slot", "found")
    )
    anchors = small(stored(rarest.select("phrase", "slots", "slot", "found.offset", "found.term"), "anchors"))
    return index.join(anchors, "term").select("key", "phrase", "slots", "slot", (F.col("at") - F.col("offset")).alias("start"))


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` as a ``row`` struct with ``n_words`` and the windows that occur in each.

    ``matches`` lists (start, n, items) in text order: the first word, counted
    from 0, the window's length in words and the items that have it. Texts are
    compared by lower-cased words; a null text has none. Every row of ``docs``
    gives one row. Items with a null id are found but not named.
    """
    windows = stored(item_windows(items, item_id_col, item_text_col, window), "windows")
    starts = window_starts(postings(docs, windows, id_col, text_col), windows).where("start >= 0")
    together = starts.groupBy("key", "phrase", "start", "slots").agg(F.bit_or(F.col("slot") + 1).alias("met")).where("met = if(slots = 2, 3, 1)")
    candidates = together.join(windows, "phrase").groupBy(F.col("key").alias("found_key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "n", "items", "phrase"))).alias("candidates")
    )
    rows = docs.select(packed(docs), document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    joined = rows.join(candidates, F.col("key") == F.col("found_key"), "left")
    same = lambda w: F.filter(
        F.coalesce(F.col("candidates"), F.array()), lambda c: F.array_join(F.slice(w, c["start"] + 1, c["n"]), " ") == c["phrase"]
    )
    checked = let(terms(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), same(w).alias("matches")))
    return joined.select("row", checked.alias("checked")).select(
        "row", "checked.n_words", F.transform("checked.matches", lambda m: m.dropFields("phrase")).alias("matches")
    )


def proximity_matches(docs: DataFrame, items: DataFrame, slop: int = 3, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, phrase, start, items) of windows whose two rarest terms stand nearly as far apart as in the item.

    ``slop`` is how many words the distance may differ by; 0 needs the exact
    distance. Finds passages that were edited between those terms. ``start`` is
    where the first of the terms would have the window start, at its earliest.
    """
    windows = stored(item_windows(items, item_id_col, item_text_col, window), "windows")
    starts = window_starts(postings(docs, windows, id_col, text_col), windows)
    # Two starts at most slop apart share one of the two stretches that each is put in.
    stretch = F.floor(F.col("start") / (slop + 1))
    near = starts.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    of_slot = lambda k: F.collect_set(F.when(F.col("slot") == k, F.col("start"))).alias(f"starts{k}")
    near = near.groupBy("key", "phrase", "slots", "stretch").agg(of_slot(0), of_slot(1))
    met = F.filter("starts0", lambda a: (F.col("slots") == 1) | F.exists("starts1", lambda b: F.abs(a - b) <= slop))
    near = near.select("key", "phrase", F.array_min(met).alias("start")).where("start is not null")
    near = near.groupBy("key", "phrase").agg(F.min("start").alias("start")).join(windows, "phrase")
    names = docs.select(F.col(id_col), document_key(id_col, text_col).alias("key"))
    return names.join(near, "key").select(id_col, "phrase", "start", "items")


def covered_words(matches: Column) -> Column:
    """How many words lie in any of the matches, which are in text order."""

    def add(done: Column, m: Column) -> Column:
        stop = m["start"] + m["n"]
        more = F.greatest(stop - F.greatest(done["stop"], m["start"]), F.lit(0))
        return F.struct((done["total"] + more).alias("total"), F.greatest(done["stop"], stop).alias("stop"))

    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("stop"))
    return F.aggregate(matches, start, add, lambda done: done["total"])


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs."""
    return phrase_matches(docs, items, window).where(F.size("matches") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words in benchmark passages, and the items that they come from."""
    found = phrase_matches(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["items"]))))
    found = found.select("row.doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"), items.alias("items"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
