"""Listeners over time, from all plays: those that earlier loads stored and those of the log."""

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import ALL_PLAYS_CTE, all_plays, plays, table
from encore.operators.history import level_periods, retention
from encore.plans.summaries import DAILY_LISTENERS, listeners_until, update_daily_listeners
from encore.sinks.scratch import scratch_dir
from encore.sources.tables import read_parquet


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user moved between free and paid, as dated periods without gaps."""
    return level_periods(all_plays(spark, data_dir))


USER_LEVEL_HISTORY_SQL = "WITH " + ALL_PLAYS_CTE + """,
levels AS (SELECT user_id, start_time, max(level) AS level FROM all_plays GROUP BY ALL),
changes AS (
  SELECT * FROM levels
  QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY start_time))
SELECT user_id, level, start_time AS valid_from,
       lead(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS valid_to
FROM changes"""


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users who began listening in a month still listen in each later month."""
    return retention(all_plays(spark, data_dir))


LISTENER_RETENTION_SQL = "WITH " + ALL_PLAYS_CTE + """,
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', start_time) AS DATE) AS month FROM all_plays),
firsts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active)
SELECT cohort, CAST(date_diff('month', cohort, m.month) AS INTEGER) AS months_since,
       (SELECT count(*) FROM active a JOIN firsts f USING (user_id) WHERE f.cohort = s.cohort AND a.month = m.month) AS listeners,
       cohort_size
FROM sizes s JOIN months m ON m.month >= s.cohort"""


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated listeners of every day, and of the 7 and 30 days ending with it, from daily summaries.

    The stored plays are summarised first, then the log's plays change the summaries of their dates.
    """
    path = scratch_dir(spark, "daily-listeners") + "/summaries"
    for period in (table(spark, data_dir, "loaded_plays"), plays(spark, data_dir)):
        update_daily_listeners(spark, period, path)
    return listeners_until(read_parquet(spark, path, DAILY_LISTENERS),
                           {"day_listeners": 1, "week_listeners": 7, "month_listeners": 30})
