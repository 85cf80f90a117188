"""Timer jobs: sessionize timer commands into entries, and measure command lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.times import iso_text
from jobledger.operators import intervals as I
from jobledger.operators import timers as TM
from jobledger.operators.changes import with_fresh_ids
from jobledger.session import new_run_dir, stored
from jobledger.sources.tables import read_tables


def sessionize_timer_commands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn every worker's timer commands into time entries and write them as a table."""
    (commands,) = read_tables(spark, data_dir, "timer_commands")
    target = out_dir or new_run_dir(spark, "sessionize_timer_commands")
    TM.sessionize_timer_commands(commands).write.parquet(f"{target}/time_entries")
    return spark.read.parquet(f"{target}/time_entries")


def merge_timer_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the timer's entries with those that double clicks and restarts cut apart made one."""
    (commands,) = read_tables(spark, data_dir, "timer_commands")
    target = out_dir or new_run_dir(spark, "merge_timer_entries")
    sessions = stored(TM.sessionize_timer_commands(commands), "timer-entries")
    I.merge_timer_entries(sessions).write.parquet(f"{target}/time_entries")
    return spark.read.parquet(f"{target}/time_entries")


def backfill_time_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the time that the timer recorded but no stored entry covers, and write the next entries table."""
    commands, entries = read_tables(spark, data_dir, "timer_commands", "time_entries")
    target = out_dir or new_run_dir(spark, "backfill_time_entries")
    sessions = stored(TM.sessionize_timer_commands(commands), "timer-entries")
    I.missing_time_entries(sessions, entries).write.parquet(f"{target}/new_entries")
    missing = spark.read.parquet(f"{target}/new_entries")
    added = with_fresh_ids(missing, entries, ["start_cmd_id", "start_time"]).withColumns(
        {"start_time": iso_text(F.col("start_time")), "end_time": iso_text(F.col("end_time")), "entry_type": F.lit("auto")}
    )
    entries.unionByName(added.drop("start_cmd_id"), allowMissingColumns=True).write.parquet(f"{target}/time_entries")
    return missing


def late_command_report(spark: SparkSession, data_dir: str) -> DataFrame:
    (commands,) = read_tables(spark, data_dir, "timer_commands")
    return TM.late_command_report(commands)


SESSIONIZE_TIMER_COMMANDS_SQL = """
WITH c AS (SELECT DISTINCT id, worker_id, job_id, action, ts FROM timer_commands
           WHERE action IN ('start', 'resume', 'stop', 'pause', 'stop_all')),
s AS (SELECT * FROM c WHERE action IN ('start', 'resume')),
e AS (
  SELECT s.id AS sid, c.ts, c.id,
         row_number() OVER (PARTITION BY s.id ORDER BY c.ts, c.id) AS rn
  FROM s JOIN c ON c.worker_id = s.worker_id
   AND (c.ts > s.ts OR (c.ts = s.ts AND c.id > s.id))
   AND (c.action IN ('start', 'resume', 'stop_all') OR c.job_id = s.job_id)
)
SELECT s.id AS start_cmd_id, s.worker_id, s.job_id, s.ts AS start_time, e.ts AS end_time, e.id AS end_cmd_id,
       'auto' AS entry_type
FROM s LEFT JOIN e ON e.sid = s.id AND e.rn = 1
"""

LATE_COMMAND_REPORT_SQL = """
WITH c AS (SELECT DISTINCT id, worker_id, ts, received_at FROM timer_commands),
d AS (SELECT worker_id, CAST(DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS DATE) AS day,
             epoch_us(received_at) - epoch_us(ts) AS delay FROM c)
SELECT worker_id, day, count(*) AS commands, count(*) FILTER (WHERE delay > 300000000) AS late_commands,
       CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY worker_id, day
"""
