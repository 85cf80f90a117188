"""Time-entry operators: parsing, durations, rounding, calendar and per-job totals.

All of them are narrow projections or partial-then-final aggregations keyed by
``job_id`` or ``worker_id``, so at scale they cost one scan and at most one
shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions import money
from jobledger.functions import times as T


def normalize_entry_times(entries: DataFrame) -> DataFrame:
    """UTC instants and a status (``ok``, ``blank``, ``invalid``) for both entry times."""
    return T.with_entry_times(entries).select("id", "start_utc", "end_utc", "start_status", "end_status")


def entry_durations(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Exact duration in microseconds, hours and open flag of every entry as of a fixed clock."""
    return T.with_durations(entries, as_of).select(
        "id", "job_id", "duration_us", T.micros_to_hours(F.col("duration_us")).alias("hours"), "is_open"
    )


def billable_entries(
    entries: DataFrame, as_of: datetime | str, min_seconds: int = 0, closed_only: bool = False
) -> DataFrame:
    """Entries lasting strictly more than ``min_seconds`` (open ones run to ``as_of``).

    ``min_seconds=108`` keeps entries over 0.03 h; ``closed_only`` drops running
    entries, as invoices do.
    """
    kept = T.with_durations(entries, as_of).where(F.col("duration_us") > F.lit(min_seconds * T.MICROS_PER_SECOND))
    if closed_only:
        kept = kept.where(~F.col("is_open"))
    return kept.select("id", "job_id", "duration_us", "is_open")


ROUNDING_RULES = {
    "half_even": money.half_even_minutes,
    "half_up": money.half_up_minutes,
    "up_from_1min": money.up_from_1min_minutes,
}


def round_durations(df: DataFrame, col: str, mode: str, name: str | None = None) -> DataFrame:
    """Add whole minutes of a microsecond column rounded to five minutes by one of the three rules."""
    return df.withColumn(name or f"{col}_{mode}_min", ROUNDING_RULES[mode](F.col(col)))


def closed_positive_entries(entries: DataFrame, min_seconds: int = 0) -> DataFrame:
    """Entries that can be billed: valid start and end, lasting strictly more than ``min_seconds``.

    Running ones are not billed.
    """
    parsed = T.with_entry_times(entries)
    duration = F.unix_micros(F.col("end_utc")) - F.unix_micros(F.col("start_utc"))
    return (
        parsed.where(F.col("start_utc").isNotNull() & F.col("end_utc").isNotNull())
        .withColumn("duration_us", duration)
        .where(F.col("duration_us") > F.lit(min_seconds * T.MICROS_PER_SECOND))
    )


def rounded_entry_minutes(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each entry rounded to five minutes under the three rounding rules of the tracker."""
    us = F.col("duration_us")
    return T.with_durations(entries, as_of).select(
        "id",
        "duration_us",
        money.half_even_minutes(us).alias("half_even_min"),
        money.half_up_minutes(us).alias("half_up_min"),
        money.up_from_1min_minutes(us).alias("up_from_1min_min"),
    )


def with_calendar(df: DataFrame, day_col: str = "start_date") -> DataFrame:
    """Calendar fields of a date column: names, ISO year and week, key, label, Monday, Sunday."""
    day = F.col(day_col)
    monday = T.week_monday(day)
    return df.withColumns(
        {
            "weekday_name": F.date_format(day, "EEEE"),
            "month_name": F.date_format(day, "MMMM"),
            "iso_year": T.iso_year(day),
            "iso_week": T.iso_week(day),
            "week_key": T.week_key(day),
            "week_label": T.week_label(day),
            "week_monday": monday,
            "week_sunday": F.date_add(monday, 6),
        }
    )


def entry_calendar(entries: DataFrame) -> DataFrame:
    """Calendar fields of every entry with a valid start, from its UTC date."""
    parsed = T.with_entry_times(entries).where(F.col("start_utc").isNotNull())
    dated = parsed.select("id", T.utc_date(F.col("start_utc")).alias("start_date"))
    return with_calendar(dated).select(
        "id",
        "start_date",
        "weekday_name",
        "month_name",
        "iso_year",
        "iso_week",
        "week_key",
        "week_label",
        "week_monday",
        "week_sunday",
    )


def job_hours(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Unrounded hours per job over all its entries, negative and running ones included."""
    return (
        T.with_durations(entries, as_of)
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("duration_us").alias("total_us"))
        .select("job_id", "entries", T.micros_to_hours(F.col("total_us")).alias("hours"))
    )


def job_duration_totals(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per job: sum of all durations, and of positive ones; the basis of several job views."""
    d = T.with_durations(entries, as_of)
    return d.groupBy("job_id").agg(
        F.sum("duration_us").alias("all_us"),
        F.sum(F.when(F.col("duration_us") > 0, F.col("duration_us")).otherwise(F.lit(0))).alias("positive_us"),
    )


def rounded_job_hours(jobs: DataFrame, entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per job, entries over 108 s summed, then rounded half-even to five minutes."""
    kept = (
        T.with_durations(entries, as_of)
        .where(F.col("duration_us") > F.lit(108 * T.MICROS_PER_SECOND))
        .groupBy("job_id")
        .agg(F.sum("duration_us").alias("kept_us"))
    )
    out = jobs.select(F.col("id").alias("job_id")).join(kept, "job_id", "left")
    total = F.coalesce(F.col("kept_us"), F.lit(0)).cast("long")
    minutes = money.half_even_minutes(total)
    return out.select(
        "job_id",
        total.alias("total_us"),
        minutes.alias("rounded_minutes"),
        (minutes.cast("double") / 60.0).alias("hours"),
    )


def job_cost_summary(jobs: DataFrame, entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per job, unrounded hours and labour amount over positive entries, running ones included."""
    positive = (
        T.with_durations(entries, as_of)
        .where(F.col("duration_us") > 0)
        .groupBy("job_id")
        .agg(F.sum("duration_us").alias("positive_us"))
    )
    out = jobs.select(F.col("id").alias("job_id"), "base_rate").join(positive, "job_id", "left")
    us = F.coalesce(F.col("positive_us"), F.lit(0))
    amount = money.cents_to_money(money.labour_cents(us.cast("decimal(38,0)") * money.rate_cents(F.col("base_rate"))))
    return out.select("job_id", T.micros_to_hours(us).alias("hours"), amount.alias("amount"))


def job_week_timesheet(entries: DataFrame) -> DataFrame:
    """Closed positive entries per job and ISO week, the week total rounded up from one minute."""
    kept = closed_positive_entries(entries).withColumn("week_key", T.week_key(T.utc_date(F.col("start_utc"))))
    return (
        kept.groupBy("job_id", "week_key")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("duration_us").alias("total_us"))
        .select("job_id", "week_key", "entries", "total_us", money.up_from_1min_minutes(F.col("total_us")).alias("rounded_minutes"))
    )


def worker_weekly_utilization(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Hours, entry count and distinct jobs per worker and ISO week of positive entries."""
    kept = (
        T.with_durations(entries, as_of)
        .where(F.col("duration_us") > 0)  # a positive duration implies a valid start
        .withColumn("week_key", T.week_key(T.utc_date(F.col("start_utc"))))
    )
    return kept.groupBy("worker_id", "week_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("job_id").alias("jobs"),
        T.micros_to_hours(F.sum("duration_us")).alias("hours"),
    )


def approx_distinct_per_week(entries: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimates of distinct jobs and workers per ISO week of valid starts.

    Each week keeps a fixed-size sketch (2^14 buckets: about 0.8% standard
    error), merged across partitions, so the partial aggregation stays small
    however many entries a week holds. While a sketch holds few values it keeps
    them as a list, so small counts come out exact.
    """
    weeks = (
        T.with_entry_times(entries)
        .where(F.col("start_utc").isNotNull())
        .withColumn("week_key", T.week_key(T.utc_date(F.col("start_utc"))))
    )
    return weeks.groupBy("week_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("job_id", lg_config_k)).alias("jobs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("worker_id", lg_config_k)).alias("workers"),
    )


def entry_duration_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of closed positive durations per job.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a job
    with a huge share of entries does not need all its durations in memory.
    """
    kept = closed_positive_entries(entries).withColumn("seconds", F.col("duration_us").cast("double") / 1e6)
    return kept.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("p50_seconds"),
        F.percentile_approx("seconds", 0.9, accuracy).alias("p90_seconds"),
    )


def audit_time_entries(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Flag zoneless and unparseable times, give hours, and count open timers per worker."""
    d = T.with_durations(entries, as_of)
    per_worker = d.groupBy("worker_id").agg(F.count_if(F.col("is_open")).alias("worker_open_timers"))
    flagged = d.select(
        "id",
        "worker_id",
        (F.col("start_utc").isNotNull() & ~T.has_zone(F.col("start_time"))).alias("zoneless"),
        F.col("start_utc").isNull().alias("start_invalid"),
        (F.col("end_status") == "invalid").alias("end_invalid"),
        "is_open",
        T.micros_to_hours(F.col("duration_us")).alias("hours"),
    )
    return flagged.join(per_worker, "worker_id", "left").select(
        "id",
        "worker_id",
        "zoneless",
        "start_invalid",
        "end_invalid",
        "is_open",
        "hours",
        F.coalesce(F.col("worker_open_timers"), F.lit(0)).cast("long").alias("worker_open_timers"),
    )


def running_entries(entries: DataFrame) -> DataFrame:
    """Entries whose timer still runs: a valid start and a NULL or blank end."""
    return T.with_entry_times(entries).where(F.col("start_utc").isNotNull() & T.is_blank(F.col("end_time")))


def active_timers(entries: DataFrame, jobs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Running timers of existing jobs, with the job description and elapsed ``HH:MM:SS``."""
    running = running_entries(entries)
    elapsed_us = F.lit(T.epoch_micros(as_of)) - F.unix_micros(F.col("start_utc"))
    return running.join(jobs.select(F.col("id").alias("job_id"), "description"), "job_id", "inner").select(
        "id", "job_id", "worker_id", "description", "start_utc", T.hms_text(elapsed_us).alias("elapsed")
    )


def latest_open_timer(entries: DataFrame, profiles: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per worker, the running entry with the highest id and its hours on the UTC and the local clock."""
    running = running_entries(entries)
    latest = running.groupBy("worker_id").agg(
        F.max_by(F.struct("id", "job_id", "start_utc"), F.col("id")).alias("e")
    )
    offsets = profiles.select(
        "worker_id", F.coalesce(F.col("preferences.time_offset_minutes"), F.lit(0)).alias("offset_minutes")
    )
    as_of_us = F.lit(T.epoch_micros(as_of))
    start_us = F.unix_micros(F.col("e.start_utc"))
    offset_us = F.coalesce(F.col("offset_minutes"), F.lit(0)).cast("long") * T.MICROS_PER_MINUTE
    return latest.join(offsets, "worker_id", "left").select(
        "worker_id",
        F.col("e.id").alias("entry_id"),
        F.col("e.job_id").alias("job_id"),
        T.micros_to_hours(as_of_us - start_us).alias("hours_utc"),
        T.micros_to_hours(as_of_us + offset_us - start_us).alias("hours_local"),
    )


def recent_entries(entries: DataFrame, jobs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recently started entries with their job description.

    ``orderBy().limit(k)`` plans as a per-partition top-k plus a final merge of
    ``k`` rows per partition, so no full sort happens.
    """
    top = (
        T.with_entry_times(entries)
        .where(F.col("start_utc").isNotNull())
        .select("id", "job_id", "start_utc")
        .orderBy(F.col("start_utc").desc(), F.col("id").desc())
        .limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("start_utc").desc(), F.col("id").desc())))
    return ranked.join(jobs.select(F.col("id").alias("job_id"), "description"), "job_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "id", "job_id", "start_utc", "description"
    )


def localized_timesheet(entries: DataFrame, profiles: DataFrame, as_of: datetime | str) -> DataFrame:
    """Timesheet export: times shifted to each worker's fixed offset, durations as text."""
    d = T.with_durations(entries, as_of).where(F.col("start_utc").isNotNull())
    offsets = profiles.select(
        "worker_id", F.coalesce(F.col("preferences.time_offset_minutes"), F.lit(0)).alias("offset_minutes")
    )
    j = d.join(offsets, "worker_id", "left")
    offset_us = F.coalesce(F.col("offset_minutes"), F.lit(0)).cast("long") * T.MICROS_PER_MINUTE
    local_end = (
        F.when(F.col("end_status") == "blank", F.lit(""))
        .when(F.col("end_status") == "invalid", F.lit("Invalid time"))
        .otherwise(T.wall_clock_text(F.unix_micros(F.col("end_utc")) + offset_us))
    )
    return j.select(
        "id",
        "worker_id",
        T.wall_clock_text(F.unix_micros(F.col("start_utc")) + offset_us).alias("local_start"),
        local_end.alias("local_end"),
        T.hms_text(F.col("duration_us")).alias("duration_hms"),
        T.hm_text_rounded(F.col("duration_us")).alias("duration_hm"),
    )


#: Most earlier entries, about, that later ones are compared with at a time.
ENTRIES_PER_BLOCK = 2048


def overlapping_entries(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Pairs of one worker's entries whose intervals share positive time.

    Of two such entries the later one starts while the earlier one runs. So the
    earlier one is listed under every day it touches, the later one only under
    the day of its start, and they meet once. Entries of over 64 days use
    wider stretches than days, and so on: none is listed more than 65 times.

    A timer left running overlaps all that its worker enters later, so pairs can
    far outnumber entries. Each later entry therefore meets the earlier ones in
    blocks of bounded size, always in the same order: busy workers spread over
    many tasks, and the repeating columns are stored in little space.
    """
    intervals = (
        T.with_durations(entries, as_of)
        .where(F.col("duration_us") > 0)  # a positive duration implies a valid start
        .select("id", "worker_id", F.unix_micros(F.col("start_utc")).alias("s"), F.col("duration_us"))
        .withColumn("e", F.col("s") + F.col("duration_us"))
    )
    widths = [T.MICROS_PER_DAY * 64**k for k in range(4)]
    stretch = lambda us, width: F.floor(us / F.lit(width)).cast("long")
    touched, started = F.lit(None), []  # levels are negative: joined in their order, the longest entries come first
    for k, width in reversed([*enumerate(widths)]):
        over = F.struct(F.lit(-k).alias("level"), F.sequence(stretch(F.col("s"), width), stretch(F.col("e") - 1, width)).alias("at"))
        touched = F.when(F.col("duration_us") <= 64 * width, over).otherwise(touched)
        started.append(F.struct(F.lit(-k).alias("level"), stretch(F.col("s"), width).alias("at")))
    earlier = intervals.select("worker_id", "id", "s", "e", touched.alias("t"))
    earlier = earlier.select("worker_id", "id", "s", "e", "t.level", F.posexplode("t.at").alias("since", "at"))
    most = earlier.groupBy("level", "worker_id", "at").count().groupBy("level", "worker_id").agg(F.max("count").alias("most"))
    parts = most.select("level", "worker_id", F.ceil(F.col("most") / ENTRIES_PER_BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    entry = F.struct((F.col("since") == 0).alias("starts_here"), "id", "s", "e")
    blocks = earlier.join(parts, ["level", "worker_id"]).groupBy("level", "worker_id", "at", part)
    blocks = blocks.agg(F.sort_array(F.collect_list(entry)).alias("block"))
    later = intervals.select(F.struct("id", "s", "e").alias("b"), "worker_id", F.inline(F.array(*started)))
    later = later.join(parts, ["level", "worker_id"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = later.join(blocks, ["level", "worker_id", "at", "part"]).select("worker_id", "b", F.explode("block").alias("a"))
    follows = (F.col("b.s") > F.col("a.s")) | ((F.col("b.s") == F.col("a.s")) & (F.col("b.id") > F.col("a.id")))
    pairs = met.where(follows & (F.col("b.s") < F.col("a.e")))
    return pairs.select(
        F.least("a.id", "b.id").alias("first_id"),
        F.greatest("a.id", "b.id").alias("second_id"),
        "worker_id",
        (F.least("a.e", "b.e") - F.col("b.s")).alias("overlap_us"),
    )
