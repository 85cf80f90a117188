"""Customer jobs: directory, search, cross-table search and duplicate clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import customers as CU
from jobledger.session import new_run_dir
from jobledger.sources.tables import read_tables


def search_customers(spark: SparkSession, data_dir: str, term: str = "ost") -> DataFrame:
    (accounts,) = read_tables(spark, data_dir, "accounts")
    return CU.search_customers(accounts, term)


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    (accounts,) = read_tables(spark, data_dir, "accounts")
    return CU.customer_directory(accounts)


def global_search(spark: SparkSession, data_dir: str, term: str = "glue") -> DataFrame:
    names = ("jobs", "accounts", "job_notes", "job_materials", "time_entries")
    return CU.global_search(*read_tables(spark, data_dir, *names), term)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    (accounts,) = read_tables(spark, data_dir, "accounts")
    return CU.duplicate_accounts(accounts)


def merge_duplicate_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts of the same customer; write the accounts, their jobs and the map of old to new ids."""
    accounts, jobs = read_tables(spark, data_dir, "accounts", "jobs")
    target = out_dir or new_run_dir(spark, "merge_duplicate_accounts")
    CU.account_successors(accounts).write.parquet(f"{target}/account_ids")
    successors = spark.read.parquet(f"{target}/account_ids")
    CU.jobs_of_successors(jobs, successors).write.parquet(f"{target}/jobs")
    CU.merge_duplicate_accounts(accounts, jobs, successors).write.parquet(f"{target}/accounts")
    return spark.read.parquet(f"{target}/accounts")


def search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word index in order of words, so that a filter on ``word`` reads only the files and row groups that may hold it."""
    names = ("jobs", "accounts", "job_notes", "job_materials", "time_entries")
    index = CU.search_index(*read_tables(spark, data_dir, *names))
    target = out_dir or new_run_dir(spark, "search_index")
    order = ("word", "source", "row_id")
    index.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(target)
    return spark.read.parquet(target)


SEARCH_CUSTOMERS_SQL = """
SELECT id, name FROM accounts
WHERE contains(lower(coalesce(name, '')), 'ost') OR contains(lower(coalesce(email, '')), 'ost')
   OR contains(coalesce(phone, ''), 'ost') OR contains(lower(coalesce(city, '')), 'ost')
   OR contains(lower(coalesce(country, '')), 'ost')
"""

CUSTOMER_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY name, id) AS position, id, name FROM accounts
"""

GLOBAL_SEARCH_SQL = """
SELECT 'job' AS source, id AS row_id, id AS job_id FROM jobs WHERE contains(lower(description), 'glue')
UNION ALL
SELECT 'customer', id, NULL FROM accounts
WHERE contains(lower(name), 'glue') OR contains(lower(email), 'glue') OR contains(lower(city), 'glue')
   OR contains(lower(country), 'glue')
UNION ALL SELECT 'note', id, job_id FROM job_notes WHERE contains(lower(note), 'glue')
UNION ALL SELECT 'material', id, job_id FROM job_materials WHERE contains(lower(material), 'glue')
UNION ALL SELECT 'entry', id, job_id FROM time_entries WHERE contains(lower(notes), 'glue')
"""

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH RECURSIVE k AS (
  SELECT id, 'e:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS key FROM accounts WHERE email IS NOT NULL
  UNION SELECT id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM accounts
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 6),
reach AS (SELECT id, id AS other FROM accounts
          UNION SELECT r.id, b.id FROM reach r JOIN k a ON a.id = r.other JOIN k b ON b.key = a.key),
c AS (SELECT id, min(other) AS new_id FROM reach GROUP BY id),
j AS (SELECT customer_id, count(*) AS n FROM jobs GROUP BY customer_id),
a AS (SELECT c.new_id, x.*, coalesce(j.n, 0) AS n,
             coalesce(trim(concat(street, city, postal_code, country)), '') <> '' AS has_address
      FROM accounts x JOIN c USING (id) LEFT JOIN j ON j.customer_id = x.id),
m AS (SELECT new_id AS id, min(id) AS least, count(*) AS merged_accounts, sum(n) AS jobs,
             min(id) FILTER (WHERE trim(name) <> '') AS name_id, min(id) FILTER (WHERE trim(email) <> '') AS email_id,
             min(id) FILTER (WHERE trim(phone) <> '') AS phone_id, min(id) FILTER (WHERE has_address) AS address_id,
             min(id) FILTER (WHERE trim(payment_terms) <> '') AS terms_id, min(id) FILTER (WHERE trim(notes) <> '') AS notes_id
      FROM a GROUP BY new_id)
SELECT m.id, n.name, e.email, p.phone, d.street, d.city, d.postal_code, d.country, t.payment_terms, o.notes, merged_accounts,
       CAST(jobs AS BIGINT) AS jobs
FROM m JOIN accounts n ON n.id = coalesce(name_id, least) JOIN accounts e ON e.id = coalesce(email_id, least)
JOIN accounts p ON p.id = coalesce(phone_id, least) JOIN accounts d ON d.id = coalesce(address_id, least)
JOIN accounts t ON t.id = coalesce(terms_id, least) JOIN accounts o ON o.id = coalesce(notes_id, least)
"""

SEARCH_INDEX_SQL = """
WITH t AS (
  SELECT 'job' AS source, id AS row_id, description AS text FROM jobs
  UNION ALL SELECT 'customer', id, concat_ws(chr(10), name, email, city, country) FROM accounts
  UNION ALL SELECT 'note', id, note FROM job_notes
  UNION ALL SELECT 'material', id, material FROM job_materials
  UNION ALL SELECT 'entry', id, notes FROM time_entries),
w AS (SELECT source, row_id, nfc_normalize(lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{M}\\p{Nd}]+')))) AS word FROM t)
SELECT word, source, row_id, count(*) AS occurrences FROM w GROUP BY ALL
"""
