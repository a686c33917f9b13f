"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def round_to_seconds(ts: Column, seconds: int = 1) -> Column:
    """Snap an instant to the nearest multiple of ``seconds`` since the epoch.

    An instant exactly halfway between two multiples goes to the later one.
    ``date_trunc`` and tumbling ``window`` round down, so they do not fit.
    """
    if seconds <= 0:
        raise ValueError("seconds must be positive")
    width = seconds * MICROS_PER_SECOND
    shifted = F.unix_micros(ts) + F.lit(width // 2)
    return F.timestamp_micros(shifted - F.pmod(shifted, F.lit(width)))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant as ``timestamp_ntz``.

    Built from epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def local_wall_clock(ts: Column, tz: Column) -> Column:
    """Wall-clock time of instant ``ts`` in IANA zone ``tz`` (daylight saving included)."""
    return F.convert_timezone(F.lit("UTC"), tz, utc_wall_clock(ts))


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    return local_wall_clock(ts, tz).cast("date")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (both whole-second instants)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def month_start(day: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """Monday of the Monday-to-Sunday week of a date."""
    return F.date_trunc("week", day).cast("date")
