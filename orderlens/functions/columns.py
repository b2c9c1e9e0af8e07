from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds in a day, as a double so that quotients keep all digits.
DAY_MICROS = 86400e6

# Accepted spellings of a lifecycle time: date, a blank or 'T', hours and
# minutes, optional seconds with an optional fraction, blanks around it.
_TIMESTAMP_TEXT = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unreadable_timestamp(c: str | Column) -> Column:
    """True for text that is no timestamp in an accepted spelling; false for NULL."""
    text = _col(c)
    return text.isNotNull() & (text.try_cast("timestamp_ntz").isNull() | ~text.rlike(_TIMESTAMP_TEXT))


def parse_timestamp(c: str | Column, name: str | None = None) -> Column:
    """Read timestamp text as ``timestamp_ntz``; NULL stays NULL.

    Any other non-NULL text (a bare year, an impossible date, junk) fails the
    job instead of becoming NULL, whatever the session's ANSI setting is.
    """
    text = _col(c)
    label = name or (c if isinstance(c, str) else "timestamp")
    return F.when(unreadable_timestamp(text), F.raise_error(F.concat(
        F.lit(f"invalid timestamp in {label}: '"), text, F.lit("'")))).otherwise(text.try_cast("timestamp_ntz"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds of wall-clock time from ``start`` to ``end`` (negative
    when end is earlier); NULL when either is NULL.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval without
    consulting any time zone, so the result is the same under every session
    zone, daylight-saving changes included.
    """
    seconds = (_col(end) - _col(start)).cast("interval second").cast("decimal(24,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def total_micros(micros: str | Column) -> Column:
    """Sum of microseconds as a decimal, which no number of rows overflows."""
    return F.sum(_col(micros).cast("decimal(20,0)"))


def days_between(start: str | Column, end: str | Column, day_seconds: float = 86400.0) -> Column:
    """Fractional days from ``start`` to ``end``; NULL when either is NULL."""
    return micros_between(start, end) / F.lit(day_seconds * 1e6)


def rounded_days(micros: Column, places: int) -> Column:
    """Microseconds as days rounded to ``places`` decimals, halves away from zero.

    The division is exact decimal arithmetic, so a value lying exactly
    half-way is rounded as written, never as its nearest double.
    """
    days = micros.cast("decimal(38,0)") / F.lit(86400_000_000).cast("decimal(12,0)")
    return F.round(days, places).cast("double")


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def period_start(ts: str | Column, unit: str) -> Column:
    """Midnight starting the day, Monday-based week or month of a ``timestamp_ntz``.

    Works through ``date`` so the session time zone never shifts the result.
    """
    day = _col(ts).cast("date")
    if unit == "day":
        start = day
    elif unit == "week":
        start = F.trunc(day, "week")
    elif unit == "month":
        start = F.trunc(day, "month")
    else:
        raise ValueError(f"unit must be day, week or month, not {unit!r}")
    return start.cast("timestamp_ntz")


def to_decimal2(c: str | Column) -> Column:
    """A double as a two-place decimal, halves rounded away from zero."""
    return _col(c).cast("decimal(18,2)")


def to_whole_int(c: str | Column) -> Column:
    """A double as an integer, rounded to nearest with halves to even."""
    return F.bround(_col(c), 0).cast("int")
