"""What plays tell about listeners over time: level periods and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import month_start


def level_periods(plays: DataFrame) -> DataFrame:
    """(user_id, level, valid_from, valid_to): each user's unbroken series of plays at one level.

    A period ends where the next one begins, the last one is open, so periods neither overlap
    nor leave gaps. Of several levels at one start time the largest counts. Plays without a
    user, time or level are left out.

    Each user's days are reduced to the changes within them first. A user's whole history
    meets in one task only as one row for each day and change, however many plays it has.
    """
    day = F.to_date("start_time").alias("day")
    known = plays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull() & F.col("level").isNotNull())
    levels = (known.select("user_id", day, "start_time", "level").groupBy("user_id", "day", "start_time")
              .agg(F.max("level").alias("level")))
    for keys in (["user_id", "day"], ["user_id"]):
        before = F.lag("level").over(Window.partitionBy(*keys).orderBy("start_time"))
        levels = levels.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("level")))
    return levels.select("user_id", "level", F.col("start_time").alias("valid_from"),
                         F.lead("start_time").over(Window.partitionBy("user_id").orderBy("start_time")).alias("valid_to"))


def _months_between(first: Column, last: Column) -> Column:
    return (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)


def retention(plays: DataFrame) -> DataFrame:
    """(cohort, months_since, listeners, cohort_size): who still listens months after their first play.

    A cohort is the month of a user's first play. Every month from there to the latest one with
    a play has a row, with 0 listeners where nobody came back. Plays without a user or time are left out.
    """
    active = (plays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
              .select("user_id", month_start("start_time").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("user_id"))
    counted = (active.withColumn("cohort", first).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("listeners"))
               .withColumn("months_since", _months_between(F.col("cohort"), F.col("month"))))
    # One row per cohort and month from here on.
    last = F.max("month").over(Window.partitionBy(F.lit(1)))
    cohorts = counted.withColumn("last", last).where("months_since = 0").select(
        "cohort", F.col("listeners").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), _months_between(F.col("cohort"), F.col("last")))).alias("months_since"))
    return cohorts.join(counted.select("cohort", "months_since", "listeners"), ["cohort", "months_since"], "left").select(
        "cohort", "months_since", F.coalesce("listeners", F.lit(0)).alias("listeners"), "cohort_size")
