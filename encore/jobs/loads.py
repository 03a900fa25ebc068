"""Load jobs: full rebuilds, warehouse loads, hourly runs and incremental updates.

Each job writes its tables below a fresh folder inside the session's shared
checkpoint folder and returns a table read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from encore.functions.time import epoch_ms_to_timestamp
from encore.jobs.common import FACT_SQL_PREFIX, PLAYS_CTE, exact_fact, table
from encore.operators.events import filter_plays
from encore.plans import loads as L
from encore.plans import star
from encore.schemas import SONGPLAYS, TIME, USERS
from encore.sinks.scratch import scratch_dir
from encore.sources.tables import read_parquet


def lake_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of the five lake tables as partitioned Parquet; returns stored songplays."""
    root = scratch_dir(spark, "lake")
    return star.lake_build(spark, table(spark, data_dir, "song_catalog"),
                           table(spark, data_dir, "play_log"), root)


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, stage and load the warehouse star schema; returns stored songplays."""
    root = scratch_dir(spark, "warehouse")
    return star.warehouse_load(spark, table(spark, data_dir, "song_catalog"),
                               table(spark, data_dir, "play_log"), root)


def hourly_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly run over the raw log lines; returns the fact rows it appended.

    A failed dimension check is recorded in the run's report and does not hide the
    rows; a scheduled run keeps ``stop`` on and raises after storing the report.
    """
    root = scratch_dir(spark, "hourly")
    result = star.hourly_run(spark, table(spark, data_dir, "log_lines"),
                             table(spark, data_dir, "song_catalog"), root, stop=False)
    return result.appended


def users_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the stored users with this period's plays; returns the replaced users table."""
    store = L.copy_table(spark, table(spark, data_dir, "known_users"),
                         scratch_dir(spark, "users") + "/users")
    L.merge_users_table(spark, filter_plays(table(spark, data_dir, "play_log")), store)
    return read_parquet(spark, store, USERS)


USERS_DIMENSION_MERGE_SQL = "WITH " + PLAYS_CTE + """,
fresh AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level,
      row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
        firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST,
        level ASC NULLS LAST) AS rn
    FROM plays WHERE user_id IS NOT NULL) WHERE rn = 1),
kept AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_name ASC NULLS LAST,
      last_name ASC NULLS LAST, gender ASC NULLS LAST, level ASC NULLS LAST) AS rn
    FROM known_users WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT * FROM fresh
UNION ALL
SELECT * FROM kept WHERE user_id NOT IN (SELECT user_id FROM fresh)"""


def append_plays_continuing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends this period's exact-match plays after the largest stored id; returns the fact."""
    store = L.copy_table(spark, table(spark, data_dir, "loaded_plays"),
                         scratch_dir(spark, "fact") + "/songplays")
    L.append_with_continuing_ids(spark, exact_fact(spark, data_dir), store)
    return read_parquet(spark, store, SONGPLAYS)


APPEND_PLAYS_CONTINUING_IDS_SQL = FACT_SQL_PREFIX + """
SELECT * FROM loaded_plays
UNION ALL
SELECT CAST((SELECT max(songplay_id) FROM loaded_plays) + row_number() OVER (
         ORDER BY start_time ASC NULLS FIRST, user_id ASC NULLS FIRST, level ASC NULLS FIRST,
         song_id ASC NULLS FIRST, artist_id ASC NULLS FIRST, session_id ASC NULLS FIRST,
         location ASC NULLS FIRST, user_agent ASC NULLS FIRST) AS BIGINT) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM fact"""


def time_dim_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the stored time table with every start second of the stored fact and new plays."""
    store = scratch_dir(spark, "time") + "/time"
    stored_fact = table(spark, data_dir, "loaded_plays")
    plays = filter_plays(table(spark, data_dir, "play_log"))
    new_facts = plays.select(epoch_ms_to_timestamp("ts").alias("start_time"))
    L.refresh_time_table(spark, stored_fact, new_facts, store)
    return read_parquet(spark, store, TIME)


TIME_DIM_REFRESH_SQL = "WITH " + PLAYS_CTE + """,
starts AS (SELECT start_time FROM loaded_plays UNION SELECT start_time FROM plays)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM starts WHERE start_time IS NOT NULL"""


def _hourly_sql() -> str:
    from encore.jobs.staging import STAGE_LOG_IGNORECASE_SQL
    return f"""
WITH staged AS ({STAGE_LOG_IGNORECASE_SQL}),
p AS (SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
      FROM staged WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       p.start_time, CAST(p.userId AS INTEGER) AS user_id, p.level, c.song_id, c.artist_id,
       CAST(p.sessionId AS INTEGER) AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  AND round(p.length) = round(c.duration)"""


HOURLY_CHECKED_LOAD_SQL = _hourly_sql()


def hourly_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one hourly run into an empty store found: rejected lines (seq 0) and its ten dimension checks."""
    result = star.hourly_run(spark, table(spark, data_dir, "log_lines"), table(spark, data_dir, "song_catalog"),
                             scratch_dir(spark, "hourly"), stop=False)
    rejected = spark.createDataFrame([(0, "log_lines", "rejected_lines", "line", result.rejected_lines, None)],
                                     result.report.schema)
    return rejected.unionByName(result.report)


def lake_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time table that a full lake build stores, weekdays numbered from Sunday = 1."""
    root = scratch_dir(spark, "lake")
    star.lake_build(spark, table(spark, data_dir, "song_catalog"), table(spark, data_dir, "play_log"), root)
    return read_parquet(spark, f"{root}/time", TIME)


def _dimension_sql(name: str) -> str:
    from encore.jobs import dimensions
    return getattr(dimensions, name)


LAKE_TIME_TABLE_SQL = _dimension_sql("DIM_TIME_LAKE_SQL")
