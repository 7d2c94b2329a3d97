"""Time expressions: tumbling-window starts, durations, and clock-text parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "ms": 1, "milli": 1, "millis": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def duration_ms(value: str | int) -> int:
    """Milliseconds in a duration such as ``"100 milliseconds"`` or ``"60100 MILLIS"``.

    Integers are taken as milliseconds already.
    """
    if isinstance(value, int):
        return value
    m = re.fullmatch(r"\s*(\d+)\s*([A-Za-z]+)\s*", value)
    if not m or m.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"not a duration: {value!r}")
    return int(m.group(1)) * _UNITS_MS[m.group(2).lower()]


def window_start(time_ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``time_ms``.

    ``floor(t / size) * size``; times before the epoch fall in negative windows.
    """
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return t - F.pmod(t, F.lit(size_ms).cast("bigint"))


def millis_to_timestamp(time_ms: Column | str) -> Column:
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return F.timestamp_millis(representable_time(t))


#: The first and last epoch millisecond of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def representable_time(time_ms: Column) -> Column:
    """Epoch milliseconds within the years 1 to 9999; null beyond, where no timestamp exists."""
    return F.when(time_ms.between(FIRST_MS, LAST_MS), time_ms)


def integer_text_to_long(text: Column) -> Column:
    """A whole number written as text, spaces around allowed; otherwise null.

    ``"1050"`` and ``" 1050 "`` give 1050; ``"1050.5"``, ``"1e3"`` and junk give null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


# Text a device clock sends: date, time and a 1-6 digit fraction of a second.
STRICT_CLOCK_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}$"
STRICT_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"


def strict_clock_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.f`` (1-6 fraction digits) as a UTC instant, strictly.

    Anything else -- a zone suffix, no fraction, an impossible date such as
    30 February, spaces, junk -- gives null. The text is read as UTC whatever
    the session time zone is.
    """
    return F.when(
        text.rlike(STRICT_CLOCK_REGEX),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(STRICT_CLOCK_FORMAT)),
    )


# The legacy lenient parser: each number may have any count of digits and
# leading spaces or tabs, the fraction is a count of milliseconds, and
# out-of-range fields roll over.
_N = r"[ \t]*([0-9]+)"
_LENIENT_REGEX = "^" + _N + "-" + _N + "-" + _N + "T" + _N + ":" + _N + ":" + _N + r"\." + _N


# Epoch day of 1582-10-15, the first Gregorian day; the lenient parser counts
# earlier dates in the Julian calendar.
GREGORIAN_CUTOVER_EPOCH_DAY = -141427


def _julian_epoch_day(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a Julian-calendar date; month and day may overflow."""
    y = year + F.floor((month - 1) / 12)
    m = F.pmod(month - 1, F.lit(12)) + 1
    a = F.floor((14 - m) / 12)
    yy = y + 4800 - a
    mm = m + 12 * a - 3
    jdn = 1 + F.floor((153 * mm + 2) / 5) + 365 * yy + F.floor(yy / 4) - 32083
    return jdn - 2440588 + (day - 1)


def lenient_clock_timestamp(text: Column) -> Column:
    """Parse clock text the way a lenient ``yyyy-MM-dd'T'HH:mm:ss.SSSSSS`` parser does.

    The fraction digits are read as a number of milliseconds (``.123456`` is
    123.456 s), impossible dates roll over (30 February becomes 2 March),
    spaces before a number are skipped and text after the fraction is
    ignored. Dates before 15 October 1582 are Julian-calendar dates, as in a
    lenient Gregorian calendar. Read as UTC. Other text gives null.
    """
    ok = text.rlike(_LENIENT_REGEX)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _LENIENT_REGEX, i).try_cast("bigint")

    # Numbers so large that no date or instant can hold them give null, like other text.
    ok = ok & (part(1) < 10_000_000) & (part(2) < 100_000_000) & (part(3) < 2_000_000_000)
    year, month, day = (F.when(ok, part(i)) for i in (1, 2, 3))
    base = F.make_date(year.cast("int"), F.lit(1), F.lit(1))
    date = F.date_add(F.add_months(base, (month - 1).cast("int")), (day - 1).cast("int"))
    gregorian = F.unix_date(date).cast("bigint")
    epoch_day = F.when(gregorian >= GREGORIAN_CUTOVER_EPOCH_DAY, gregorian).otherwise(
        _julian_epoch_day(year, month, day).cast("bigint")
    )
    micros = F.try_multiply(epoch_day, F.lit(86_400_000_000))
    for i, unit in ((4, 3_600_000_000), (5, 60_000_000), (6, 1_000_000), (7, 1_000)):
        micros = F.try_add(micros, F.try_multiply(part(i), F.lit(unit)))
    return F.when(ok, F.timestamp_micros(micros))
