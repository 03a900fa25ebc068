"""Event-log operators: keep plays, derive the typed play columns."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.keys import user_id_long
from encore.functions.time import epoch_ms_to_timestamp, file_date

PLAY_PAGE = "NextSong"


def filter_plays(log: DataFrame) -> DataFrame:
    """Play events: ``page`` exactly ``NextSong`` (case and spaces matter, NULL is not a play)."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def with_play_columns(plays: DataFrame) -> DataFrame:
    """Adds ``start_time`` (whole UTC second) and ``user_id`` (long, NULL when not numeric)."""
    return (plays
            .withColumn("start_time", epoch_ms_to_timestamp("ts"))
            .withColumn("user_id", user_id_long("userId")))


def select_by_file_date(log: DataFrame, first, last) -> DataFrame:
    """Rows whose daily file is dated ``first`` .. ``last`` inclusive, whatever their ``ts``.

    Late rows belong to the date of the file that delivered them.
    """
    d = file_date("log_file")
    return log.where(d.between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def in_play_dates(first, last) -> Column:
    """``ts`` falls on a UTC play date from ``first`` to ``last`` inclusive.

    Stated as a range on the raw epoch milliseconds, so the scan can skip row
    groups by their min/max statistics; it equals testing the date of the
    whole-second start time.
    """
    lo = dt.datetime.combine(dt.date.fromisoformat(str(first)), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(dt.date.fromisoformat(str(last)) + dt.timedelta(days=1), dt.time(),
                             dt.timezone.utc)
    return (F.col("ts") >= int(lo.timestamp() * 1000)) & (F.col("ts") < int(hi.timestamp() * 1000))


def late_rows(log: DataFrame) -> DataFrame:
    """Rows filed in a daily file dated after the UTC date of their own event time."""
    event_date = F.to_date(epoch_ms_to_timestamp("ts"))
    return (log.withColumn("_file_date", file_date("log_file"))
            .withColumn("_event_date", event_date)
            .where(F.col("_event_date") < F.col("_file_date"))
            .withColumn("days_late", F.datediff("_file_date", "_event_date"))
            .drop("_file_date", "_event_date"))
