"""Time expressions for naive local timestamps (``timestamp_ntz``).

They avoid the session time zone: parsing, truncation and differences are
computed on wall-clock fields, so results do not depend on where jobs run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_



def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _pinned_utc(text: Column, fmt: str) -> Column:
    """Parse wall-clock text as if it were UTC and return it as ``timestamp_ntz``.

    Appending an explicit zone makes the parse independent of the session
    time zone (no daylight-saving gaps); invalid text gives null.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(fmt + " X"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def parse_day_first(c: str | Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm:ss.ffffff`` keeping microseconds; null if invalid."""
    return _pinned_utc(col_(c), "dd/MM/yyyy HH:mm:ss.SSSSSS")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock time (fraction dropped)."""
    return F.timestamp_diff("SECOND", epoch(), col_(c))


def epoch_micros(c: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), col_(c))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed seconds (with fraction) from ``start`` to ``end``."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1_000_000.0)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` after truncating both to the second."""
    return epoch_seconds(end) - epoch_seconds(start)


def trunc_hour(c: str | Column) -> Column:
    c = col_(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c),
                                F.hour(c), F.lit(0), F.lit(0))


def at_midnight(day: str | Column) -> Column:
    return col_(day).cast("timestamp_ntz")


def time_of_day_micros(c: str | Column) -> Column:
    """Microseconds since midnight of the timestamp's own date."""
    c = col_(c)
    return F.timestamp_diff("MICROSECOND", F.to_date(c).cast("timestamp_ntz"), c)


def clock_on_day(day: str | Column, clock: str | Column) -> Column:
    """The day's date with the clock's time of day (the clock's date is dropped)."""
    return F.timestamp_add("MICROSECOND", time_of_day_micros(clock), at_midnight(day))


def shift_hours(c: str | Column, hours: float) -> Column:
    """Move a wall-clock time by a fixed offset (e.g. UTC to UTC-5 is -5)."""
    return F.timestamp_add("SECOND", F.lit(int(hours * 3600)), col_(c))


def shift_seconds(c: str | Column, seconds: int | Column) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", s, col_(c))


def operational_day(c: str | Column, offset_seconds: int = 21_660) -> Column:
    """Service day: night activity before 06:01 belongs to the previous day."""
    return F.to_date(shift_seconds(c, -offset_seconds))


def date_key(day: str | Column) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    d = col_(day)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col_(c)), "month")


# ISO 8601 text with an optional fraction and a trailing Z (UTC).
ISO_UTC = r"^\s*(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)Z?\s*$"


def parse_iso_utc(c: str | Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff][Z]`` as a wall-clock UTC time; null if invalid."""
    c = col_(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, ISO_UTC, i)

    return F.when(c.rlike(ISO_UTC), F.try_make_timestamp_ntz(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        part(4).try_cast("int"), part(5).try_cast("int"), part(6).try_cast("decimal(8,6)")))


def service_clock(day: str | Column, clock: str | Column, rollover_before_s: int = 3 * 3600) -> Column:
    """Timestamp of a service-day clock time.  Clocks earlier than
    ``rollover_before_s`` after midnight are past-24-hour times of the same
    service day and fall on the next calendar day."""
    micros = time_of_day_micros(clock)
    ts = F.timestamp_add("MICROSECOND", micros, at_midnight(day))
    return F.when(micros < F.lit(rollover_before_s * 1_000_000), F.timestamp_add("DAY", F.lit(1), ts)).otherwise(ts)


def wall_clock(value) -> Column:
    """A Python ``datetime`` (or date) as a ``timestamp_ntz`` literal.

    ``F.lit(datetime)`` would build a session-zone timestamp, which compares
    with wall-clock columns shifted by the zone offset.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
