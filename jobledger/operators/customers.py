"""Customer views: directory, search, cross-table search and duplicate detection."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobledger.functions import times as T
from jobledger.functions.graph import connected_components
from jobledger.functions.ordering import number_all
from jobledger.session import stored


def _contains(text: Column, term: str, lower: bool = True) -> Column:
    value = F.coalesce(text, F.lit(""))
    return (F.lower(value) if lower else value).contains(term)


def search_customers(accounts: DataFrame, term: str) -> DataFrame:
    """Accounts whose name, email, city or country (lower-cased) or phone (as stored) contains the term."""
    t = term.lower()
    cond = (
        _contains(F.col("name"), t)
        | _contains(F.col("email"), t)
        | _contains(F.col("phone"), t, lower=False)
        | _contains(F.col("city"), t)
        | _contains(F.col("country"), t)
    )
    return accounts.where(cond).select("id", "name")


def customer_directory(accounts: DataFrame) -> DataFrame:
    """All accounts by name as stored (code-point order, case-sensitive), ties by id, with positions."""
    numbered = number_all(accounts.select("id", "name"), [F.col("name").asc(), F.col("id").asc()])
    return numbered.select("position", "id", "name")


def global_search(
    jobs: DataFrame,
    accounts: DataFrame,
    notes: DataFrame,
    materials: DataFrame,
    entries: DataFrame,
    term: str,
) -> DataFrame:
    """One term across job descriptions, customer details, notes, materials and entry notes."""
    t = term.lower()

    def hit(col: str) -> Column:
        return F.col(col).isNotNull() & F.lower(F.col(col)).contains(t)

    customer_hit = hit("name") | hit("email") | hit("city") | hit("country")
    parts = [
        jobs.where(hit("description")).select(F.lit("job").alias("source"), F.col("id").alias("row_id"), F.col("id").alias("job_id")),
        accounts.where(customer_hit).select(
            F.lit("customer").alias("source"), F.col("id").alias("row_id"), F.lit(None).cast("long").alias("job_id")
        ),
        notes.where(hit("note")).select(F.lit("note").alias("source"), F.col("id").alias("row_id"), "job_id"),
        materials.where(hit("material")).select(F.lit("material").alias("source"), F.col("id").alias("row_id"), "job_id"),
        entries.where(hit("notes")).select(F.lit("entry").alias("source"), F.col("id").alias("row_id"), "job_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contact_keys(accounts: DataFrame, min_phone_digits: int = 6) -> DataFrame:
    """(id, key) links: normalised email (trimmed, lower-cased) and phone digits (at least 6)."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    phone = F.regexp_replace(F.coalesce(F.col("phone"), F.lit("")), r"[^0-9]", "")
    emails = accounts.select("id", F.concat(F.lit("e:"), email).alias("key")).where(
        F.col("email").isNotNull()
    )
    phones = accounts.select("id", F.concat(F.lit("p:"), phone).alias("key")).where(
        F.length(phone) >= min_phone_digits
    )
    return emails.unionByName(phones).distinct()


def account_clusters(links: DataFrame) -> DataFrame:
    """(id, cluster_id) of accounts linked through shared keys, labelled by the smallest id.

    Every account is linked to the smallest id that shares a key with it, so a
    key used by many accounts adds one link per account, not one per pair.
    """
    first = links.groupBy("key").agg(F.min("id").alias("first_id"))
    components = connected_components(links.join(first, "key").select("id", "first_id"), "id", "first_id")
    return components.select(F.col("node").alias("id"), F.col("component").alias("cluster_id"))


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts probably entered twice: clusters linked through shared email or phone, size two or more."""
    components = stored(account_clusters(contact_keys(accounts)), "clusters")
    sizes = components.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "cluster_id").where(F.col("cluster_size") >= 2).select("id", "cluster_id", "cluster_size")


#: Each account field, or group of fields, that a merged account takes from one record.
MERGED_FIELDS = [["name"], ["email"], ["phone"], ["street", "city", "postal_code", "country"], ["payment_terms"], ["notes"]]


def account_successors(accounts: DataFrame) -> DataFrame:
    """(old_id, new_id) for every account: duplicates go to the smallest id of their cluster."""
    clusters = duplicate_accounts(accounts).select(F.col("id").alias("old_id"), "cluster_id")
    ids = accounts.select(F.col("id").alias("old_id"))
    return ids.join(clusters, "old_id", "left").select("old_id", F.coalesce("cluster_id", "old_id").alias("new_id"))


def merge_duplicate_accounts(accounts: DataFrame, jobs: DataFrame, successors: DataFrame) -> DataFrame:
    """One account per customer, with how many records went into it and how many jobs it has.

    A field comes from the lowest id that has it filled in, else from the
    surviving record; the parts of an address stay together.
    """

    def first_filled(names: list[str]) -> Column:
        filled = F.lit(False)
        for n in names:
            filled = filled | ~T.is_blank(F.col(n))
        value = F.struct(*names)
        return F.coalesce(F.min_by(value, F.when(filled, F.col("id"))), F.min_by(value, F.col("id")))

    job_counts = jobs.groupBy(F.col("customer_id").alias("old_id")).agg(F.count(F.lit(1)).alias("_jobs"))
    records = accounts.join(successors.join(job_counts, "old_id", "left"), accounts["id"] == F.col("old_id"))
    merged = records.groupBy("new_id").agg(
        *[first_filled(names).alias(f"_f{k}") for k, names in enumerate(MERGED_FIELDS)],
        F.count(F.lit(1)).alias("merged_accounts"),
        F.coalesce(F.sum("_jobs"), F.lit(0)).alias("jobs"),
    )
    return merged.select(F.col("new_id").alias("id"), *[f"_f{k}.*" for k in range(len(MERGED_FIELDS))], "merged_accounts", "jobs")


def jobs_of_successors(jobs: DataFrame, successors: DataFrame) -> DataFrame:
    """The jobs with the ids of merged customers replaced; jobs of unknown customers stay as they are."""
    moved = jobs.join(successors.where("old_id != new_id"), jobs["customer_id"] == successors["old_id"], "left")
    return moved.withColumn("customer_id", F.coalesce("new_id", "customer_id")).select(*jobs.columns)


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Texts in composed Unicode form (NFC)."""
    return text.str.normalize("NFC")


def normal_words(text: Column) -> Column:
    """The words of a text, lower-cased and composed: runs of letters, combining marks and decimal digits."""
    found = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)
    return F.array_remove(F.split(composed(F.lower(F.array_join(found, " "))), " "), "")


def search_index(
    jobs: DataFrame, accounts: DataFrame, notes: DataFrame, materials: DataFrame, entries: DataFrame
) -> DataFrame:
    """(word, source, row_id, occurrences): every word of every searched field, common ones included."""
    sources = [
        ("job", jobs, ["description"]),
        ("customer", accounts, ["name", "email", "city", "country"]),
        ("note", notes, ["note"]),
        ("material", materials, ["material"]),
        ("entry", entries, ["notes"]),
    ]
    texts = [df.select(F.lit(s).alias("source"), F.col("id").alias("row_id"), F.concat_ws("\n", *cols).alias("text")) for s, df, cols in sources]
    found = reduce(DataFrame.unionByName, texts).select("source", "row_id", F.explode(normal_words(F.col("text"))).alias("word"))
    return found.groupBy("word", "source", "row_id").agg(F.count(F.lit(1)).alias("occurrences"))
