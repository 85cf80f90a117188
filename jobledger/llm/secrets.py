"""Secrets in texts, kept in a ledger so that no text is scanned twice by the same rule.

Every version of a text is a blob, named by the hash of its content. The ledger
has one row per blob: the rules that have scanned it, each with its version, and
what they found. A run scans only the blobs and rule versions that the ledger
lacks, once per blob, however many documents share it; the findings are then
joined back to all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import let, packed, table
from jobledger.session import new_run_dir, stored


@dataclass(frozen=True)
class Rule:
    """Finds the non-overlapping matches of ``pattern``, from the left.

    Matches whose ``group`` has fewer than ``least`` characters don't count.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


KEY_LINE = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
#: What can stand between the lines of a key: white space, also escaped, and marks of quoting.
KEY_GAP = r"""(?:[\s"'>,]|\\+[nrt])*+"""
#: A private key from its BEGIN line to its END line. If that is missing, the key goes on over header
#: lines and long runs of base64, and ends with a shorter run that is padded or has a line of its own.
PRIVATE_KEY = (
    rf"-----BEGIN {KEY_LINE}(?:(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END {KEY_LINE}"
    rf"|(?:{KEY_GAP}[A-Z][A-Za-z-]+: [^\r\n\\]{{0,200}}?(?=[\r\n\\]|\x20[A-Za-z0-9+/]{{40}})){{0,9}}"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/]{{30,}}+={{0,2}})++"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/]++={{1,2}}(?![A-Za-z0-9+/=])|\s*[\r\n]\s*[A-Za-z0-9+/]++(?=\s*(?:[\r\n]|\z)))?(?:{KEY_GAP}=[A-Za-z0-9+/]{{4}}(?![A-Za-z0-9+/=]))?|)"
)
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
FINDINGS = "array<struct<start:int,rank:int,kind:string,stop:int>>"
LEDGER = f"blob string, scanned array<string>, findings {FINDINGS}"


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches as (start, rank, kind, stop), in code points.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to every match's place.
    """
    sized = lambda texts: F.transform(texts, F.length)
    found = F.arrays_zip(
        sized(F.slice(F.split(text, rule.pattern, -1), 1, F.regexp_count(text, F.lit(rule.pattern)))).alias("gap"),
        sized(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).alias("size"),
        sized(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))).alias("part"),
    )
    none = F.array().cast(FINDINGS)

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        match = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (start + x["size"]).alias("stop"))
        more = F.when(x["part"] >= rule.least, F.concat(done["found"], F.array(match))).otherwise(done["found"])
        return F.struct((start + x["size"]).alias("at"), more.alias("found"))

    empty = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(found, empty, add, lambda done: done["found"])).otherwise(none)


def _of_kind(kind: str) -> Column:
    return F.filter("findings", lambda s: s["kind"] == kind)


def _blobs(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(packed(docs), text.alias("text")).withColumn("blob", F.sha2("text", 256))


def updated_ledger(docs: DataFrame, ledger: DataFrame | None = None, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``ledger`` with the scans made that it lacks for the texts of ``docs``.

    ``ledger`` has the columns of ``LEDGER``. It keeps texts that ``docs`` no
    longer has, so that they aren't scanned again should they return. Where a
    text is scanned, findings of rule versions that are no longer among
    ``rules`` are dropped. A null text counts as empty.
    """
    texts = _blobs(docs, text_col).select("blob", "text")
    keys = F.array(*[F.lit(r.key) for r in rules])
    if ledger is not None:
        complete = ledger.where(F.size(F.array_except(keys, "scanned")) == 0).select("blob")
        texts = texts.join(complete, "blob", "left_anti")
    texts = texts.groupBy("blob").agg(F.any_value("text").alias("text"))
    if ledger is None:
        texts = texts.withColumns({"scanned": F.array().cast("array<string>"), "findings": F.array().cast(FINDINGS)})
    else:
        texts = texts.join(ledger, "blob", "left")
    seen = F.coalesce("scanned", F.array().cast("array<string>"))
    parts = []
    for rank, rule in enumerate(rules):
        old = F.coalesce(_of_kind(rule.kind), F.array().cast(FINDINGS))
        parts.append(F.when(F.array_contains(seen, rule.key), old).otherwise(_matches(F.col("text"), rule, rank)))
    new = texts.select("blob", keys.alias("scanned"), F.array_sort(F.concat(*parts)).alias("findings"))
    return new if ledger is None else new.unionByName(ledger.join(texts.select("blob"), "blob", "left_anti"))


def with_findings(docs: DataFrame, ledger: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a ``row`` struct with ``text`` and the ``findings`` of its blob."""
    return _blobs(docs, text_col).join(ledger.select("blob", "findings"), "blob").select("row", "text", "findings")


def redacted(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; all rows stay, clean ones unchanged."""
    ledger = stored(updated_ledger(docs, text_col=text_col), "secrets").where(F.size("findings") > 0)

    def cut(done: Column, x: Column) -> Column:
        gap = F.substr(F.col("text"), done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
        more = F.when(x["start"] >= done["at"], F.concat(done["text"], gap, F.lit(mark))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], x["stop"]).alias("at"), more.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate("findings", start, cut, lambda done: F.concat(done["text"], F.substr(F.col("text"), done["at"] + 1)))
    rows = _blobs(docs, text_col).join(ledger.select("blob", "findings"), "blob", "left")
    new = F.when(F.col("findings").isNull(), F.col("row")[text_col]).otherwise(clean)
    return rows.select(*[(new if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str, ledger_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Per document: secrets of each kind and where they are, in code points.

    Texts that the ledger in ``ledger_dir`` knows aren't scanned again. The
    ledger for the next run is written to ``out_dir``, a new folder.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    target = out_dir or new_run_dir(spark, "secrets")
    earlier = spark.read.schema(LEDGER).parquet(ledger_dir) if ledger_dir else None
    updated_ledger(docs, earlier).write.option("compression", "zstd").parquet(target)
    found = with_findings(docs, spark.read.schema(LEDGER).parquet(target))
    base = [r.kind for r in RULES[:3]]
    listed = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    counts = [F.size(_of_kind(k)).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "row.doc_id", *counts, F.sha2(listed(F.filter("findings", lambda s: s["rank"] < len(base))), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans")
    )
