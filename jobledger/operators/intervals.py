"""Working time as stretches: split at midnight, merge, less breaks, and filled in where entries lack it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.functions import times as T
from jobledger.functions.ordering import carry_forward, running_total
from jobledger.operators.entries import closed_positive_entries
from jobledger.operators.timers import task_shares


def _split(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Parts of entries between local midnights, as microseconds ``s`` and ``e`` in UTC."""
    offsets = profiles.select("worker_id", F.col("preferences.time_offset_minutes").cast("long").alias("_minutes"))
    rows = closed_positive_entries(entries).join(offsets, "worker_id", "left")
    shift = F.coalesce("_minutes", F.lit(0)) * T.MICROS_PER_MINUTE
    rows = rows.withColumns({"_shift": shift, "_s": F.unix_micros("start_utc"), "_e": F.unix_micros("end_utc")})
    day_of = lambda us: F.floor((us + F.col("_shift")) / F.lit(T.MICROS_PER_DAY)).cast("long")
    rows = rows.withColumn("_first", day_of(F.col("_s")))
    rows = rows.withColumn("_day", F.explode(F.sequence(F.col("_first"), day_of(F.col("_e") - 1))))
    midnight = F.col("_day") * T.MICROS_PER_DAY - F.col("_shift")
    return rows.withColumns(
        {
            "part_no": F.col("_day") - F.col("_first") + 1,
            "local_day": F.date_from_unix_date(F.col("_day").cast("int")),
            "s": F.greatest("_s", midnight),
            "e": F.least(F.col("_e"), midnight + T.MICROS_PER_DAY),
        }
    )


def split_time_entries(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """Closed entries cut at each midnight of their worker's clock.

    A part's ``minutes`` are what it adds to the entry's time so far once that
    is rounded half up to five minutes, so that the parts of an entry add up to
    its billed minutes.
    """
    billed = lambda until: money.half_up_minutes(F.col(until) - F.col("_s"))
    return _split(entries, profiles).select(
        F.col("id").alias("entry_id"), "part_no", "worker_id", "job_id", "local_day",
        F.timestamp_micros("s").alias("start_utc"), F.timestamp_micros("e").alias("end_utc"), (billed("e") - billed("s")).alias("minutes"),
    )


def working_days(entries: DataFrame, profiles: DataFrame) -> DataFrame:
    """When each worker began and stopped on each local day, and how long they worked and paused.

    Time under several entries counts once. An entry's recorded break is taken
    off the day on which it begins.
    """
    before = Window.partitionBy("worker_id", "local_day").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    parts = _split(entries, profiles).withColumn("_covered", F.max("e").over(before))
    pause = F.when(F.col("part_no") == 1, F.greatest(F.coalesce("break_duration", F.lit(0)), F.lit(0)) * T.MICROS_PER_SECOND)
    days = parts.groupBy("worker_id", "local_day").agg(
        F.min("s").alias("_from"),
        F.max("e").alias("_to"),
        F.count_if(F.col("s") > F.col("_covered")).alias("gaps"),
        F.sum(F.greatest(F.col("e") - F.greatest("s", "_covered"), F.lit(0))).alias("_busy"),
        F.coalesce(F.sum(pause), F.lit(0)).alias("_pause"),
    )
    days = days.withColumn("worked_us", F.greatest(F.col("_busy") - F.col("_pause"), F.lit(0)))
    return days.select(
        "worker_id", "local_day", F.timestamp_micros("_from").alias("first_start"), F.timestamp_micros("_to").alias("last_end"), "gaps",
        "worked_us", (F.col("_to") - F.col("_from") - F.col("worked_us")).alias("break_us"),
    )


def merge_timer_entries(sessions: DataFrame) -> DataFrame:
    """One entry for each unbroken stretch of a worker's time on a job.

    ``sessions`` are rows of the timer's entries, of which a worker has one at
    a time: entries belong together when the next one on the same job starts at
    the very instant the last one ended. Entries without a job stay alone.

    Entries are merged within each day first. Only a day's first stretch and
    those that end on a later day can go on across midnight, so a busy worker's
    entries on one job are spread over many tasks.
    """
    keys, columns = ["worker_id", "job_id"], ["start_cmd_id", "worker_id", "job_id", "start_time", "end_time"]
    alone = sessions.select(*columns, F.col("end_time").isNull().alias("_running"), F.lit(1).cast("long").alias("merged_entries"))
    rows, shares = alone.where("job_id is not null"), task_shares(sessions)

    def merge(rows: DataFrame, within: list[str]) -> DataFrame:
        """Touching rows made one, with ``_stretch`` as their number among those with the same keys."""
        dealt = rows.repartition(*shares, *within)
        in_order = Window.partitionBy(*within).orderBy("start_time", "start_cmd_id")
        before = F.last("end_time", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        dealt = dealt.withColumn("_fresh", F.when(before == F.col("start_time"), 0).otherwise(1))
        dealt = dealt.withColumn("_stretch", F.sum("_fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        return dealt.groupBy(*within, "_stretch").agg(
            F.max(F.when(F.col("_fresh") == 1, F.col("start_cmd_id"))).alias("start_cmd_id"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.max("_running").alias("_running"),
            F.sum("merged_entries").alias("merged_entries"),
        )

    in_days = merge(rows.withColumn("_day", T.utc_date(F.col("start_time"))), [*keys, "_day"])
    may_go_on = (F.col("_stretch") == 1) | (T.utc_date(F.col("end_time")) > F.col("_day"))
    # Other stretches are whole: each is a group of its own, named by its id.
    whole = F.when(~F.coalesce(may_go_on, F.lit(False)), F.col("start_cmd_id"))
    merged = merge(in_days.withColumn("_whole", whole).drop("_stretch", "_day"), [*keys, "_whole"])
    end = F.when(~F.col("_running"), F.col("end_time")).alias("end_time")
    return merged.unionByName(alone.where("job_id is null"), allowMissingColumns=True).select(*columns[:-1], end, "merged_entries")


def missing_time_entries(sessions: DataFrame, entries: DataFrame) -> DataFrame:
    """What the timer recorded less the time that the worker's stored entries already cover.

    All starts and ends of a worker are put in order. Between two of them,
    either the whole stretch is free or none of it, so each free stretch under
    a timer entry becomes one new entry. Running entries neither take nor get
    time.
    """

    def ends(rows: DataFrame, start: str, end: str, first_rank: int, opens: Column, closes: Column) -> DataFrame:
        """Both ends of each interval as rows; ``timer`` is the timer entry that runs from there on."""
        turn = lambda at, rank, timer, taken: F.struct(
            F.col(at).alias("at"), F.lit(rank).alias("rank"), timer.alias("timer"), F.lit(taken).alias("taken")
        )
        taken = 0 if first_rank == 0 else 1
        both = F.array(turn(end, first_rank, closes, -taken), turn(start, first_rank + 1, opens, taken))
        return rows.select("worker_id", F.col("_id").alias("id"), F.inline(both))

    timer_type = "struct<v:struct<start_cmd_id:bigint,job_id:bigint>>"
    timed = sessions.where("job_id is not null and end_time > start_time").withColumn("_id", F.col("start_cmd_id"))
    opened = F.struct(F.struct("start_cmd_id", "job_id").alias("v")).cast(timer_type)
    closed = F.struct(F.lit(None).cast("struct<start_cmd_id:bigint,job_id:bigint>").alias("v")).cast(timer_type)
    timed = ends(timed, "start_time", "end_time", 0, opened, closed)
    unchanged = F.lit(None).cast(timer_type)
    taken = ends(closed_positive_entries(entries).withColumn("_id", F.col("id")), "start_utc", "end_utc", 2, unchanged, unchanged)
    turns = timed.unionByName(taken).withColumn("_at", F.col("at"))

    order, day = ["at", "rank", "id"], T.utc_date(F.col("at"))
    turns = running_total(turns, F.col("taken"), "_taken", ["worker_id"], day, order)
    turns = carry_forward(turns, ["timer", "_at"], ["worker_id"], day, order)
    free = turns.where((F.col("_taken") == F.col("taken")) & F.col("before_timer.v").isNotNull() & (F.col("before__at") < F.col("at")))
    return free.select(
        "before_timer.v.start_cmd_id", "worker_id", "before_timer.v.job_id", F.col("before__at").alias("start_time"), F.col("at").alias("end_time")
    )
