"""Time handling on native Spark expressions.

Entry times are stored as ISO-8601 text in the mixed forms the time tracker
wrote over the years: ``...+00:00`` with microseconds, ``...Z``, ``+01:00``
local offsets, zoneless text meaning UTC, and bare dates meaning midnight UTC.
Anything else (blank, ``now``, ``14:30``, impossible dates) is invalid.

Every helper here is a Column expression, so parsing stays inside whole-stage
code generation: no Python runs per row. Results do not depend on the session
time zone: text is canonicalised with an explicit zone before the cast, and
calendar values are derived from epoch microseconds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted ISO-8601 shapes: date, optional T/space time with optional seconds
# and fraction, optional Z or +hh:mm zone; white space around is ignored.
ISO_INSTANT_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\s*$"
)
BLANK_PATTERN = r"^\s*$"
WHITESPACE = " \t\n\r\x0b\x0c"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_utc(moment: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def epoch_micros(moment: datetime | str) -> int:
    """Exact microseconds since the epoch of a moment, computed in integers."""
    delta = as_utc(moment) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant_literal(moment: datetime | str) -> Column:
    """A timestamp literal for a fixed clock such as ``as_of``."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def is_blank(text: Column) -> Column:
    """True for NULL or all-white-space text."""
    return text.isNull() | (F.btrim(text, F.lit(WHITESPACE)) == "")


# Parse format for canonical text: date 'T' time, optional seconds and fraction, zone.
ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX"


def _canonical(text: Column) -> tuple[Column, Column, Column]:
    """(canonical text with an explicit zone, whether it has an accepted shape, whether it carried a zone).

    Trims white space, adds missing seconds, extends a bare date to midnight
    and appends ``Z`` (UTC) when no zone is given. The cast then rejects
    impossible dates and times.
    """
    t = F.btrim(text, F.lit(WHITESPACE))
    date_only = F.length(t) == 10
    shaped = text.rlike(ISO_INSTANT_PATTERN)
    with_seconds = F.when(F.substring(t, 17, 1) == ":", t).otherwise(
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 64))
    )
    zoned = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    full = (
        F.when(date_only, F.concat(t, F.lit("T00:00:00Z")))
        .when(zoned, with_seconds)
        .otherwise(F.concat(with_seconds, F.lit("Z")))
    )
    return full, shaped, zoned & ~date_only & shaped


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp, NULL when blank or invalid.

    A check of the shape plus one cast of the canonical text (Spark's own
    timestamp parser, no exceptions on bad input); the explicit zone makes the
    result independent of the session time zone.
    """
    full, shaped, _ = _canonical(text)
    return F.when(shaped, full.try_cast("timestamp"))


def normalize_timestamps(df: DataFrame, cols: list[str], fmt: str | None = None) -> DataFrame:
    """Replace text columns by UTC instants and add a ``<col>_status`` column for each.

    Without ``fmt`` a value is ISO-8601 text (as :func:`parse_iso_instant`) or
    whole epoch seconds; with ``fmt`` it is read with that datetime pattern,
    which should carry a zone (a zoneless pattern reads the session zone).
    """
    for c in cols:
        text = F.col(c).cast("string")
        if fmt is None:
            digits = F.btrim(text, F.lit(WHITESPACE))
            epoch = F.when(digits.rlike(r"^-?\d{1,12}$"), F.timestamp_seconds(digits.cast("long")))
            parsed = F.coalesce(parse_iso_instant(text), epoch)
        else:
            parsed = F.try_to_timestamp(F.btrim(text, F.lit(WHITESPACE)), F.lit(fmt))
        df = df.withColumn(f"{c}_status", time_status(text, parsed)).withColumn(c, parsed)
    return df


def has_zone(text: Column) -> Column:
    """True when ISO text carries a ``Z`` or ``±hh:mm`` suffix."""
    _, _, zoned = _canonical(text)
    return zoned


def time_status(text: Column, parsed: Column) -> Column:
    """``ok`` when parsed, ``blank`` for NULL or white space, else ``invalid``."""
    return F.when(is_blank(text), F.lit("blank")).when(parsed.isNotNull(), F.lit("ok")).otherwise(F.lit("invalid"))


def with_entry_times(entries: DataFrame) -> DataFrame:
    """Add ``start_utc``, ``end_utc`` and a status for each of the two texts."""
    return (
        entries.withColumn("start_utc", parse_iso_instant(F.col("start_time")))
        .withColumn("end_utc", parse_iso_instant(F.col("end_time")))
        .withColumn("start_status", time_status(F.col("start_time"), F.col("start_utc")))
        .withColumn("end_status", time_status(F.col("end_time"), F.col("end_utc")))
    )


def with_durations(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Add ``duration_us``, ``is_open`` and ``report_us`` to parsed entries.

    - ``is_open``: a valid start and a NULL or blank end; it runs to ``as_of``.
    - ``duration_us``: end minus start; an invalid start or a non-blank
      invalid end gives 0 and is not open. Negative durations are kept.
    - ``report_us``: the same for a valid start, but NULL when the end is
      invalid, so that reports skip the entry instead of counting 0.

    Each text is parsed once per expression: the columns are written so that
    a filter on them, pushed below this projection, still parses each text
    only once.
    """
    if "start_status" not in entries.columns:
        entries = with_entry_times(entries)
    as_of_us = F.lit(epoch_micros(as_of))
    start_us = F.unix_micros(F.col("start_utc"))
    end_blank = is_blank(F.col("end_time"))
    end_us = F.coalesce(F.unix_micros(F.col("end_utc")), F.when(end_blank, as_of_us))
    return (
        entries.withColumn("is_open", F.col("start_utc").isNotNull() & end_blank)
        .withColumn("report_us", end_us - start_us)
        .withColumn("duration_us", F.coalesce(end_us - start_us, F.lit(0)).cast("long"))
    )


def micros_to_hours(us: Column) -> Column:
    return us.cast("double") / F.lit(float(MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_year(day: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), day).cast("int")


def iso_week(day: Column) -> Column:
    return F.weekofyear(day).cast("int")


def week_key(day: Column) -> Column:
    """ISO week key such as ``2025-W01`` (2024-12-30 is in 2025-W01)."""
    return F.format_string("%d-W%02d", iso_year(day), iso_week(day))


def week_monday(day: Column) -> Column:
    return F.date_sub(day, F.weekday(day))


def week_label(day: Column) -> Column:
    """Invoice and report label such as ``Week 3, 2025``."""
    return F.format_string("Week %d, %d", iso_week(day), iso_year(day))


def day_label(day: Column) -> Column:
    """Invoice day label such as ``4 Mar 2025``."""
    return F.format_string("%d %s %d", F.dayofmonth(day), F.date_format(day, "MMM"), F.year(day))


def month_key(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def wall_clock_text(us: Column) -> Column:
    """Epoch microseconds as ``yyyy-MM-dd HH:mm:ss`` wall-clock text, seconds truncated; NULL stays NULL."""
    days = F.floor(us / F.lit(MICROS_PER_DAY))
    second_of_day = F.floor((us - days * F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("long")
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        (second_of_day / 3600).cast("long"),
        (second_of_day % 3600 / 60).cast("long"),
        second_of_day % 60,
    )
    return F.when(us.isNotNull(), text)


def iso_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text in UTC, to the microsecond; NULL stays NULL."""
    us = F.unix_micros(ts)
    fraction = F.lpad(F.pmod(us, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0")
    return F.concat(F.translate(wall_clock_text(us), " ", "T"), F.lit("."), fraction, F.lit("Z"))


def hms_text(us: Column) -> Column:
    """Microseconds as ``HH:MM:SS``, seconds truncated, hours at least two digits, negative as 00:00:00."""
    secs = F.greatest(F.floor(us / F.lit(MICROS_PER_SECOND)), F.lit(0)).cast("long")
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("long"), (secs % 3600 / 60).cast("long"), secs % 60)


def hm_text_rounded(us: Column) -> Column:
    """Microseconds as ``H:MM`` rounded half up to whole minutes, negative as 0:00."""
    minutes = F.floor((F.greatest(us, F.lit(0)) + F.lit(MICROS_PER_MINUTE // 2)) / F.lit(MICROS_PER_MINUTE)).cast("long")
    return F.format_string("%d:%02d", (minutes / 60).cast("long"), minutes % 60)
