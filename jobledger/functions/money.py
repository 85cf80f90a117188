"""Exact rounding of durations and money.

Durations are integer microseconds and money is decimal. Amounts are summed
exactly as ``microseconds x rate in cents`` (a wide decimal) and rounded once,
half up, at output, so totals never inherit binary floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIVE_MINUTES_US = 300_000_000
MICROS_PER_HOUR = 3_600_000_000

# The three five-minute rounding rules of the time tracker, as offsets added
# before flooring to a multiple of five minutes.
HALF_UP_OFFSET_US = 150_000_000  # invoices: 2.5 min rounds up
UP_FROM_1MIN_OFFSET_US = 240_000_000  # job timesheets: 1 min past a step rounds up


def idiv(numerator: Column, denominator: int) -> Column:
    """Exact floor division of a whole-number column by a positive integer.

    The remainder is taken off first, so the decimal quotient is a whole number
    and no digit is lost to the division's result scale.
    """
    n = numerator.cast("decimal(38,0)")
    d = F.lit(denominator).cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("decimal(38,0)")


def floor_div_long(numerator: Column, denominator: int) -> Column:
    """Exact floor division of a long by a positive integer of at least a few thousand.

    Stays on long and double arithmetic (cheaper than wide decimals per row):
    the remainder is removed first, so the quotient is whole, and it is below
    2^52 for any long numerator, where rounding the double quotient is exact.
    """
    n = numerator.cast("long")
    return F.round((n - F.pmod(n, F.lit(denominator))) / F.lit(denominator)).cast("long")


def five_minute_steps_half_even(us: Column) -> Column:
    """Microseconds to 5-minute steps, nearest, exact halves to the even step."""
    n = us.cast("long")
    low = floor_div_long(n, FIVE_MINUTES_US)
    twice_rest = F.pmod(n, F.lit(FIVE_MINUTES_US)) * 2
    up = (twice_rest > FIVE_MINUTES_US) | ((twice_rest == FIVE_MINUTES_US) & (F.pmod(low, F.lit(2)) == 1))
    return low + F.when(up, F.lit(1)).otherwise(F.lit(0))


def five_minute_steps_floor(us: Column, offset_us: int) -> Column:
    """Microseconds plus an offset, floored to 5-minute steps."""
    return floor_div_long(us.cast("long") + F.lit(offset_us), FIVE_MINUTES_US)


def half_even_minutes(us: Column) -> Column:
    return five_minute_steps_half_even(us) * 5


def half_up_minutes(us: Column) -> Column:
    return five_minute_steps_floor(us, HALF_UP_OFFSET_US) * 5


def up_from_1min_minutes(us: Column) -> Column:
    return five_minute_steps_floor(us, UP_FROM_1MIN_OFFSET_US) * 5


def rate_cents(rate: Column) -> Column:
    """A decimal(12,2) hourly rate as whole cents; NULL counts as 0."""
    return (F.coalesce(rate, F.lit(0).cast("decimal(12,2)")) * 100).cast("decimal(38,0)")


def cents_half_up(numerator: Column, denominator: int) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to whole cents."""
    n = numerator.cast("decimal(38,0)")
    magnitude = idiv(F.abs(n) + F.lit(denominator // 2), denominator)
    return F.when(n < 0, -magnitude).otherwise(magnitude)


def cents_to_money(cents: Column) -> Column:
    """Whole cents to ``decimal(18,2)``."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(18,2)")


def labour_cents(us_times_rate_cents: Column) -> Column:
    """Sum of ``microseconds x rate cents`` to cents, half up: divide by one hour in microseconds."""
    return cents_half_up(us_times_rate_cents, MICROS_PER_HOUR)


def minutes_amount(minutes: Column, rate: Column) -> Column:
    """``minutes x rate / 60`` rounded half up to cents, as ``decimal(18,2)``."""
    return cents_to_money(cents_half_up(minutes.cast("decimal(38,0)") * rate_cents(rate), 60))


def round_money(value: Column, scale: int = 2) -> Column:
    """A decimal rounded half up to ``scale`` places."""
    return F.round(value, scale)
