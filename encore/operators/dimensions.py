"""Users and time dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ordering import asc, desc
from encore.functions.time import calendar_columns, epoch_ms_to_timestamp
from encore.functions.keys import user_id_long
from encore.operators.dedup import keep_first

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
# Latest play wins; equal times fall back to the text columns, ascending, NULLs last.
LATEST_USER_ORDER = [desc("ts"), asc("first_name"), asc("last_name"), asc("gender"), asc("level")]
STORED_USER_ORDER = ["first_name", "last_name", "gender", "level"]


def user_rows(plays: DataFrame) -> DataFrame:
    """Per play with a user id: user_id, names, gender, level and ts."""
    return (plays.select(user_id_long("userId").alias("user_id"),
                         F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"),
                         "gender", "level", "ts")
            .where(F.col("user_id").isNotNull()))


def users_dim(plays: DataFrame) -> DataFrame:
    """One row per user who played, with names, gender and level of the latest play.

    A user's plays mostly agree in these values, so the latest play of each combination is
    found first, by hashing; only the combinations are compared in the users' order.
    """
    latest = user_rows(plays).groupBy(*USER_COLUMNS).agg(F.max("ts").alias("ts"))
    return keep_first(latest, "user_id", LATEST_USER_ORDER, USER_COLUMNS).select(*USER_COLUMNS)


def time_dim_from_start_times(start_times: DataFrame, sunday: int = 0) -> DataFrame:
    """Calendar rows for the distinct non-NULL ``start_time`` values."""
    distinct = start_times.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    return distinct.select("start_time", *calendar_columns("start_time", sunday))


def time_dim(plays: DataFrame, sunday: int = 0) -> DataFrame:
    """Distinct play seconds of the event log with their calendar parts.

    Milliseconds are truncated to the second before deduplicating, so two plays
    in one second give one row.
    """
    return time_dim_from_start_times(
        plays.select(epoch_ms_to_timestamp("ts").alias("start_time")), sunday)


def as_hourly_time(time: DataFrame) -> DataFrame:
    """The hourly warehouse's time layout: month and weekday stored as text."""
    return time.withColumn("month", F.col("month").cast("string")).withColumn(
        "weekday", F.col("weekday").cast("string"))


def merge_users(stored: DataFrame, plays: DataFrame) -> DataFrame:
    """Upsert: users with plays take their latest play's values, others keep their stored row.

    A user stored more than once keeps the stored row smallest in
    (first_name, last_name, gender, level).
    """
    fresh = users_dim(plays)
    kept = keep_first(stored.select(*USER_COLUMNS).where(F.col("user_id").isNotNull()),
                      "user_id", STORED_USER_ORDER, USER_COLUMNS)
    untouched = kept.join(fresh.select("user_id"), "user_id", "left_anti")
    return fresh.unionByName(untouched.select(*USER_COLUMNS))
