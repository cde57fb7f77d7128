"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zero time of the request model, stored for missing scan times.
ZERO_TIME_TEXT = "0001-01-01T00:00:00Z"

# RFC 3339 date-time with a mandatory zone, as the request decoder accepts it.
RFC3339_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def zero_time() -> Column:
    return F.expr(f"CAST('{ZERO_TIME_TEXT}' AS TIMESTAMP)")


def is_zero_time(c: Column) -> Column:
    """Null or the zero time: both mean "not given" in the request model."""
    return c.isNull() | (c == zero_time())


def parse_rfc3339(text: Column) -> Column:
    """Parse RFC 3339 text with a zone to a UTC instant cut to the microsecond.

    Null when the text does not have the RFC 3339 shape or names an impossible
    date or time. A bare date or a time without zone is refused.
    """
    parsed = F.coalesce(text.try_cast("timestamp"), _with_far_zone(text))
    return F.when(text.rlike(RFC3339_PATTERN), parsed)


def _with_far_zone(text: Column) -> Column:
    """Parse a time whose zone lies beyond the 18 hours that timestamps in text may have, but within 23:59."""
    zone = F.right(text, F.lit(6))
    minutes = zone.substr(2, 2).try_cast("int") * 60 + zone.substr(5, 2).try_cast("int")
    valid = zone.rlike(r"\A[+-](1[89]|2[0-3]):[0-5][0-9]\z")
    local = F.concat(text.substr(F.lit(1), F.length(text) - 6), F.lit("Z")).try_cast("timestamp")
    ahead = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    return F.when(valid, F.timestamp_micros(F.unix_micros(local) - ahead.cast("long") * 60_000_000))


def rfc3339(c: Column) -> Column:
    """An instant as RFC 3339 text in UTC, with a fraction only where it is not zero.

    Needs the session time zone UTC, which ``session.configure`` sets.
    """
    return F.concat(F.replace(c.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def floor_div(value: Column, unit: int) -> Column:
    """Exact floor of ``value / unit`` for BIGINT values, negatives included."""
    return F.call_function("div", value - F.pmod(value, F.lit(unit)), F.lit(unit))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of an instant, in UTC."""
    return floor_div(F.unix_micros(ts), MICROS_PER_DAY)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(floor_div(F.unix_micros(ts), MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def iso_week_start(day: Column) -> Column:
    """Monday of the ISO week holding ``day`` (a DATE)."""
    d = F.unix_date(day)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def month_start(day: Column) -> Column:
    """First day of the month of ``day`` (a DATE)."""
    return F.trunc(day, "MM")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a DOUBLE with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
