"""Timer commands: sessionizing button presses into time entries, lateness and clock checks.

Sessionizing rule, per worker, commands in (ts, id) order drive one timer:

- ``start`` / ``resume`` closes the open entry (even on the same job) and
  opens a new one for its job;
- ``stop`` / ``pause`` closes it only when its job matches the open entry's;
- ``stop_all`` closes it; a close with nothing open does nothing.

So every entry is opened by a start, and it ends at the first later command
that is a start, a resume, a ``stop_all``, or a stop/pause of the same job.
That "first later matching command" is found without a worker-wide window:
commands are windowed per (worker, day) and per (worker, day, job), which
splits a busy worker over many tasks. Only entries still open at the end of
their day look further, through small per-day summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions import times as T
from jobledger.functions.ordering import number_in_order

STARTS = ["start", "resume"]
STOPS = ["stop", "pause"]
HARD_CLOSERS = STARTS + ["stop_all"]
#: Commands that one task sorts at most, about.
TASK_COMMANDS = 250_000


def _pos(ts: str = "ts", cid: str = "id"):
    """A comparable (ts, id) position of a command."""
    return F.struct(F.col(ts).alias("ts"), F.col(cid).alias("id"))


def task_shares(rows: DataFrame) -> list[int]:
    """The number of tasks to deal ``rows`` to, as the first argument of ``repartition``, if it must be fixed.

    Every task sorts its share several times, so the share must not grow with the table.
    Beyond one share the number is fixed: Spark would merge the compressed rows, which
    look small, into a few large shares.
    """
    needed = rows.count() // TASK_COMMANDS + 1
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return [max(needed, usual)] if needed > 1 else []


def _by_worker_and_bucket(commands: DataFrame, shares: list[int] | None = None) -> DataFrame:
    """Commands dealt by worker and bucket, to a number of tasks that grows with the table."""
    shares = task_shares(commands) if shares is None else shares
    return commands.repartition(*shares, "worker_id", "_bucket")


def sessionize_timer_commands(commands: DataFrame, bucket: str = "day") -> DataFrame:
    """Time entries recorded by the timer, one per start command, with its closing command."""
    # One shuffle by (worker, day) serves the de-duplication (a resent copy has the
    # same worker and time as its original) and every window and group-by below.
    # Flags instead of the action's text let Spark drop the copies without a sort.
    is_start, is_hard, is_stop = F.col("_start"), F.col("_hard"), F.col("_stop")
    flags = {"_start": STARTS, "_hard": HARD_CLOSERS, "_stop": STOPS}
    known = commands.where(F.col("action").isin(HARD_CLOSERS + STOPS)).select(
        "id", "worker_id", "job_id", "ts", F.date_trunc(bucket, F.col("ts")).alias("_bucket"),
        *[F.col("action").isin(actions).alias(name) for name, actions in flags.items()],
    )
    shares = task_shares(known)
    dealt = _by_worker_and_bucket(known, shares)
    cmds = dealt.dropDuplicates(["worker_id", "_bucket", "id"]).withColumn("_pos", _pos())
    # Windows run from the latest command back: "the next one after" is then the last
    # seen so far, which Spark carries along instead of searching each row's rest.
    after = (Window.unboundedPreceding, -1)
    latest_first = [F.col("ts").desc(), F.col("id").desc()]

    in_bucket = Window.partitionBy("worker_id", "_bucket").orderBy(*latest_first).rowsBetween(*after)
    in_bucket_job = Window.partitionBy("worker_id", "_bucket", "job_id").orderBy(*latest_first).rowsBetween(*after)
    local = (
        cmds.withColumn("_next_hard", F.last(F.when(is_hard, F.col("_pos")), ignorenulls=True).over(in_bucket))
        .withColumn(
            "_next_stop",
            F.last(F.when(is_stop & F.col("job_id").isNotNull(), F.col("_pos")), ignorenulls=True).over(in_bucket_job),
        )
        .where(is_start)
        .withColumn("_end", F.least(F.col("_next_hard"), F.col("_next_stop")))
    )

    # Entries still open at the end of their bucket: look into later buckets.
    open_local = local.where(F.col("_end").isNull()).select("id", "worker_id", "job_id", "_bucket", "ts")
    # Every bucket holding an open entry has a hard closer (the entry's own start).
    # Copies do not change what comes first, so the summaries are taken without dropping them.
    next_hard_day = (
        dealt.where(is_hard)
        .groupBy("worker_id", "_bucket")
        .agg(F.min(_pos()).alias("_first_hard"))
        .withColumn(
            "_later_hard",
            F.last("_first_hard", ignorenulls=True).over(Window.partitionBy("worker_id").orderBy(F.col("_bucket").desc()).rowsBetween(*after)),
        )
        .select("worker_id", "_bucket", "_later_hard")
    )
    stop_days = (
        dealt.where(is_stop & F.col("job_id").isNotNull())
        .groupBy("worker_id", "job_id", "_bucket")
        .agg(F.min(_pos()).alias("_first_stop"))
        .withColumn("_kind", F.lit(0))
        .unionByName(open_local.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
        .repartition(*shares, "worker_id", "job_id")
    )
    later_stop = Window.partitionBy("worker_id", "job_id").orderBy(F.col("_bucket").desc(), F.col("_kind").desc()).rowsBetween(*after)
    # Entries closed inside their day keep their (worker, day) partitioning; only the few
    # still open at the end of their day are completed from the summaries and added back.
    resolved = (
        stop_days.withColumn("_later_stop", F.last("_first_stop", ignorenulls=True).over(later_stop))
        .where(F.col("_kind") == 1)
        .join(next_hard_day, ["worker_id", "_bucket"], "left")
        .withColumn("_end", F.least(F.col("_later_hard"), F.col("_later_stop")))
    )
    columns = ["id", "worker_id", "job_id", "ts", "_end"]
    entries = local.where(F.col("_end").isNotNull()).select(*columns).unionByName(resolved.select(*columns))
    return entries.select(
        F.col("id").alias("start_cmd_id"),
        "worker_id",
        "job_id",
        F.col("ts").alias("start_time"),
        F.col("_end.ts").alias("end_time"),
        F.col("_end.id").alias("end_cmd_id"),
        F.lit("auto").alias("entry_type"),
    )


def apply_timer_starts(entries: DataFrame, starts: DataFrame) -> DataFrame:
    """Stored entries and those opened by posted timer starts, with the ends that the starts bring.

    ``starts`` has ``post_id``, ``worker_id``, ``job_id`` and ``received_at``. Each
    start ends what its worker has running then and opens an entry, which runs
    until the worker's next start. A start before a stored entry's own start
    leaves it running. One row per entry: ``source`` is ``stored`` or ``post``
    and ``source_id`` the entry's or the post's id.
    """
    start, end = T.parse_iso_instant(F.col("start_time")), T.parse_iso_instant(F.col("end_time"))
    stored = entries.select(
        F.lit("stored").alias("source"), F.col("id").alias("source_id"), "worker_id", "job_id",
        start.alias("start_utc"), end.alias("end_utc"), T.is_blank(F.col("end_time")).alias("_open"),
    ).withColumn("_open", F.col("_open") & F.col("start_utc").isNotNull())
    posted = starts.where(F.col("job_id").isNotNull()).select(
        F.lit("post").alias("source"), F.col("post_id").alias("source_id"), "worker_id", "job_id",
        F.col("received_at").alias("start_utc"), F.lit(None).cast("timestamp").alias("end_utc"), F.lit(True).alias("_open"),
    )
    rows = stored.where("_open").unionByName(posted).withColumn("_day", T.utc_date(F.col("start_utc")))
    is_post = F.col("source") == "post"
    # The next start of the same day, or else the first one of the next day that has any.
    back = (Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("worker_id", "_day").orderBy(F.col("start_utc").desc(), is_post.desc(), F.col("source_id").desc())
    days = rows.groupBy("worker_id", "_day").agg(F.min(F.when(is_post, F.col("start_utc"))).alias("_first"))
    later = F.last("_first", ignorenulls=True).over(Window.partitionBy("worker_id").orderBy(F.col("_day").desc()).rowsBetween(*back))
    days = days.select("worker_id", "_day", later.alias("_later"))
    next_start = F.last(F.when(is_post, F.col("start_utc")), ignorenulls=True).over(same_day.rowsBetween(*back))
    ended = rows.withColumn("_next", next_start).join(days, ["worker_id", "_day"])
    ended = ended.withColumn("end_utc", F.coalesce("_next", "_later")).drop("_next", "_later", "_day")
    both = ended.unionByName(stored.where(~F.col("_open")))
    return both.withColumn("running", F.col("_open") & F.col("end_utc").isNull()).drop("_open")


def entries_with_timer_starts(entries: DataFrame, applied: DataFrame) -> DataFrame:
    """The next version of the entries: stored ones with their new ends, opened ones with new ids."""
    ends = applied.where("source = 'stored'").select(F.col("source_id").alias("id"), F.col("end_utc").alias("_end"))
    closed = F.when(T.is_blank(F.col("end_time")) & F.col("_end").isNotNull(), T.iso_text(F.col("_end"))).otherwise(F.col("end_time"))
    kept = entries.join(ends, "id").withColumn("end_time", closed).select(*entries.columns)
    opened = applied.where("source = 'post'").select(
        "source_id", "worker_id", "job_id", T.iso_text(F.col("start_utc")).alias("start_time"), T.iso_text(F.col("end_utc")).alias("end_time"), F.lit("auto").alias("entry_type")
    )
    top = entries.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    bucket = ("_bucket", F.floor(F.col("source_id") / 10_000), F.col("_bucket").asc())
    numbered = number_in_order(opened, [F.col("source_id").asc()], [bucket], name="_n").withColumn("id", F.lit(top) + F.col("_n"))
    columns = [c for c in entries.columns if c in numbered.columns]
    return kept.unionByName(numbered.select(*columns), allowMissingColumns=True)


def late_command_report(commands: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Arrival delay of timer commands per worker and UTC day of ``ts``, to size stream lateness."""
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    c = commands.dropDuplicates(["id"]).select(
        "worker_id", T.utc_date(F.col("ts")).alias("day"), delay_us.alias("_delay")
    )
    return c.groupBy("worker_id", "day").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(F.col("_delay") > late_after_seconds * T.MICROS_PER_SECOND).alias("late_commands"),
        F.max("_delay").alias("_max"),
    ).select(
        "worker_id",
        "day",
        "commands",
        "late_commands",
        F.when(F.col("_max") >= 0, F.floor(F.col("_max") / 1e6)).otherwise(F.ceil(F.col("_max") / 1e6)).cast("long").alias(
            "max_delay_seconds"
        ),
    )
