"""DuckDB SQL shared by the reference queries that check the entry-based jobs.

The reference queries restate each job's rules in plain SQL over the same
tables, so the tests can compare the Spark result with an independent
evaluation. These fragments parse entry times the same way the Spark side
does: a regex guard, then a cast of canonical text with an explicit zone.
"""

from jobledger.functions.times import ISO_INSTANT_PATTERN, epoch_micros
from jobledger.plans import DEFAULT_AS_OF

P = ISO_INSTANT_PATTERN


def iso_instant(col: str) -> str:
    """SQL expression: ISO text column to TIMESTAMPTZ, NULL when blank or invalid."""
    parts = [
        f"regexp_extract({col}, '{P}', 1)",
        "'T'",
        f"coalesce(nullif(regexp_extract({col}, '{P}', 2), ''), '00:00')",
        f"coalesce(nullif(regexp_extract({col}, '{P}', 3), ''), ':00')",
        f"coalesce(nullif(regexp_extract({col}, '{P}', 4), ''), '+00:00')",
    ]
    return f"CASE WHEN regexp_matches({col}, '{P}') THEN try_cast({' || '.join(parts)} AS TIMESTAMPTZ) END"


def status(col: str, parsed: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR regexp_matches({col}, '^\\s*$') THEN 'blank' "
        f"WHEN {parsed} IS NOT NULL THEN 'ok' ELSE 'invalid' END"
    )


def entries_cte(as_of: str = DEFAULT_AS_OF, name: str = "te") -> str:
    """CTE ``name``: time_entries plus parsed times, statuses, durations and open flag."""
    as_of_us = epoch_micros(as_of)
    return f"""
{name}_p AS (
  SELECT *, {iso_instant('start_time')} AS start_utc, {iso_instant('end_time')} AS end_utc FROM time_entries
),
{name}_s AS (
  SELECT *, {status('start_time', 'start_utc')} AS start_status, {status('end_time', 'end_utc')} AS end_status,
         epoch_us(start_utc) AS start_us, epoch_us(end_utc) AS end_us
  FROM {name}_p
),
{name} AS (
  SELECT *,
    (start_status = 'ok' AND end_status = 'blank') AS is_open,
    CASE WHEN start_status = 'ok' AND end_status = 'ok' THEN end_us - start_us
         WHEN start_status = 'ok' AND end_status = 'blank' THEN {as_of_us} - start_us
         ELSE 0 END AS duration_us,
    CASE WHEN start_status = 'ok' AND end_status = 'ok' THEN end_us - start_us
         WHEN start_status = 'ok' AND end_status = 'blank' THEN {as_of_us} - start_us END AS report_us,
    CAST(DATE '1970-01-01' + CAST(floor(epoch_us(start_utc) / 86400000000) AS INTEGER) AS DATE) AS start_date
  FROM {name}_s
)"""


def week_key(day: str) -> str:
    return f"printf('%d-W%02d', isoyear({day}), week({day}))"


def utc_day(ts: str) -> str:
    return f"CAST(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / 86400000000) AS INTEGER) AS DATE)"


def cents_half_up(numerator: str, denominator: int) -> str:
    """Exact half-up (away from zero) integer division, as DECIMAL(38,0) arithmetic."""
    n = f"CAST({numerator} AS HUGEINT)"
    return f"(sign({n}) * ((abs({n}) + {denominator // 2}) // {denominator}))"


def money(cents: str) -> str:
    return f"CAST(CAST({cents} AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))"


def rate_cents(rate: str) -> str:
    return f"CAST(coalesce({rate}, 0) * 100 AS HUGEINT)"
