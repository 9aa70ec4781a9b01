"""Zone-free conversions from epoch milliseconds to calendar values.

Every conversion adds milliseconds to the literal ``1970-01-01 00:00:00``
as a ``timestamp_ntz`` instead of going through ``timestamp_millis``, so the
results describe UTC wall time whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """The literal ``timestamp_ntz'1970-01-01 00:00:00'``."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


DAY_MS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a ``timestamp_ntz`` that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch_ntz())


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a whole-second ``timestamp_ntz`` (``ms div 1000`` seconds)."""
    seconds = (_col(ms) / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, epoch_ntz())


def timestamp_to_epoch_ms(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` back to whole milliseconds since the epoch, rounding down."""
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts))
    return F.floor(micros / F.lit(1000)).cast("long")


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def hour_part(t: Column) -> Column:
    return F.hour(t).cast("int")


def day_part(t: Column) -> Column:
    return F.dayofmonth(t).cast("int")


def iso_week_part(t: Column) -> Column:
    """ISO-8601 week number, 1 to 53 (weeks start on Monday)."""
    return F.weekofyear(t).cast("int")


def month_part(t: Column) -> Column:
    return F.month(t).cast("int")


def year_part(t: Column) -> Column:
    """Calendar year, not the ISO week-based year."""
    return F.year(t).cast("int")


def weekday_part(t: Column) -> Column:
    """Day of week counted from Sunday 0 to Saturday 6."""
    return (F.dayofweek(t) - F.lit(1)).cast("int")


def iso_week_monday(d: Column) -> Column:
    """The Monday date of the ISO week holding date ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def log_file_date(log_file: Column | str) -> Column:
    """The ``YYYY-MM-DD`` date in a log file name such as ``log_data/2025/10/2025-10-01-events.json``."""
    text = F.regexp_extract(_col(log_file), r"(\d{4}-\d{2}-\d{2})-events", 1)
    return F.to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")
