"""Time helpers. The session time zone is UTC (see ``seabound.session.use_utc``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z:
# the range a Spark timestamp can hold. Values outside it are treated as missing.
MIN_TIMESTAMP_MILLIS = -62135596800000
MAX_TIMESTAMP_MILLIS = 253402300799999

MICROS_PER_DAY = 86_400_000_000


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp; null when null or out of range."""
    c = _col(col)
    in_range = c.between(F.lit(MIN_TIMESTAMP_MILLIS), F.lit(MAX_TIMESTAMP_MILLIS))
    return F.when(in_range, F.timestamp_millis(c))


def iso_millis_text(col: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a timestamp (UTC session)."""
    return F.date_format(_col(col), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def parse_time_text(col: Column | str) -> Column:
    """Parse ISO date or date-time text; text without a zone is UTC, a bare date is midnight.

    Accepts ``T`` or a space, an optional fraction and an optional ``Z`` or
    offset. Anything else gives null, a time of day without a date too.
    """
    text = F.trim(_col(col))
    return F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp"))


def end_exclusive(end: Column) -> Column:
    """First instant after the end second: the whole end second is inside the window."""
    return F.timestamp_seconds(F.unix_seconds(end) + 1)


def day_number(ts: Column | str) -> Column:
    """Whole UTC days since the epoch; the equi-key of interval joins."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("long")
