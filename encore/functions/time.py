"""Timestamp column expressions.

Event times arrive as epoch milliseconds. The star schema stores whole UTC
seconds as zone-less timestamps, so every expression here avoids the session
time zone: the epoch is a ``TIMESTAMP_NTZ`` literal and seconds are added to it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms) -> Column:
    """Whole-second zone-less UTC timestamp of epoch milliseconds.

    The fraction is dropped (``ms div 1000``), never rounded; NULL stays NULL.
    Only integer arithmetic is used, so any long value converts exactly.
    """
    m = _col(ms)
    return F.timestamp_add("MILLISECOND", m - m % 1000, epoch_ntz())


def timestamp_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a whole-second zone-less timestamp.

    Casting a ``TIMESTAMP_NTZ`` to text never consults the session zone, unlike
    ``date_format``, which would shift wall times inside a daylight-saving gap.
    """
    return _col(ts).cast("string")


def epoch_ms_to_text(ms) -> Column:
    """UTC wall time of epoch milliseconds as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp_text(epoch_ms_to_timestamp(ms))


def weekday_number(ts, sunday: int = 0) -> Column:
    """Day of week with Sunday numbered ``sunday`` (0 or 1) and the rest following."""
    if sunday not in (0, 1):
        raise ValueError("sunday must be 0 or 1")
    return F.dayofweek(_col(ts)) - F.lit(1 - sunday)


def calendar_columns(ts, sunday: int = 0) -> list:
    """hour, day, ISO week, month, year and weekday of a timestamp, as int columns."""
    t = _col(ts)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday_number(t, sunday).cast("int").alias("weekday"),
    ]


def file_date(log_file) -> Column:
    """Logical date in a daily file name such as ``2024/11/2024-11-03-events.json``."""
    text = F.regexp_extract(_col(log_file), r"(\d{4}-\d{2}-\d{2})-events\.json$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
