"""Dimension jobs: songs, artists, users and time, in the canonical, lake and hourly layouts."""

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import CATALOG_CTES, PLAYS_CTE, catalog_dims, table
from encore.operators import catalog as C
from encore.operators.dimensions import as_hourly_time, time_dim, time_dim_from_start_times, users_dim
from encore.operators.events import filter_plays
from encore.schemas import SONGS, TIME
from encore.sinks.parquet import round_trip
from encore.sinks.scratch import scratch_dir


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song id: the record smallest in (title, artist_id, year, duration)."""
    return C.songs_dim(table(spark, data_dir, "song_catalog"))


DIM_SONGS_SQL = "WITH " + CATALOG_CTES + "\nSELECT * FROM songs"


def dim_songs_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog record projected to the song columns, stored in year/artist_id folders."""
    songs = C.songs_dim(table(spark, data_dir, "song_catalog"), dedup=False)
    path = scratch_dir(spark, "dim_songs_lake") + "/songs"
    return round_trip(spark, songs, path, SONGS, ["year", "artist_id"], spread="range")


DIM_SONGS_LAKE_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_catalog"


def dim_songs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs with duration rounded half away from zero to a whole-number decimal."""
    return C.songs_dim_hourly(table(spark, data_dir, "song_catalog"))


DIM_SONGS_HOURLY_SQL = "WITH " + CATALOG_CTES + """
SELECT song_id, title, artist_id, year, CAST(round(duration) AS DECIMAL(18,0)) AS duration
FROM songs"""


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist id, from the record smallest in its name, location and coordinates."""
    return C.artists_dim(table(spark, data_dir, "song_catalog"))


DIM_ARTISTS_SQL = "WITH " + CATALOG_CTES + "\nSELECT * FROM artists"


def dim_artists_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists with coordinates rounded half away from zero to whole-number decimals."""
    return C.artists_dim_hourly(table(spark, data_dir, "song_catalog"))


DIM_ARTISTS_HOURLY_SQL = "WITH " + CATALOG_CTES + """
SELECT artist_id, name, location, CAST(round(latitude) AS DECIMAL(18,0)) AS latitude,
       CAST(round(longitude) AS DECIMAL(18,0)) AS longitude
FROM artists"""


def song_artist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(song_id, artist_id, title, name, duration) of kept songs whose artist is kept."""
    _, _, lookup = catalog_dims(spark, data_dir)
    return lookup


SONG_ARTIST_LOOKUP_SQL = "WITH " + CATALOG_CTES + "\nSELECT * FROM lookup"


def dedup_song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full catalog record per song id, chosen repeatably over all its columns."""
    return C.dedup_song_records(table(spark, data_dir, "song_catalog"))


DEDUP_SONG_RECORDS_SQL = """
SELECT song_id, title, duration, year, num_songs, artist_id, artist_latitude, artist_longitude,
       artist_location, artist_name, src_file FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST,
    duration ASC NULLS LAST, year ASC NULLS LAST, num_songs ASC NULLS LAST,
    artist_id ASC NULLS LAST, artist_latitude ASC NULLS LAST, artist_longitude ASC NULLS LAST,
    artist_location ASC NULLS LAST, artist_name ASC NULLS LAST, src_file ASC NULLS LAST) AS rn
  FROM song_catalog) WHERE rn = 1"""


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user who played, with names, gender and level of the latest play."""
    return users_dim(filter_plays(table(spark, data_dir, "play_log")))


USERS_CTE = """
users AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level,
      row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
        firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST,
        level ASC NULLS LAST) AS rn
    FROM plays WHERE user_id IS NOT NULL) WHERE rn = 1)"""

DIM_USERS_SQL = "WITH " + PLAYS_CTE + "," + USERS_CTE + "\nSELECT * FROM users"


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct play second with hour, day, ISO week, month, year and weekday (Sunday 0)."""
    return time_dim(filter_plays(table(spark, data_dir, "play_log")))


def _time_sql(source: str, sunday: int, month_text: bool = False) -> str:
    month = "CAST(month(start_time) AS VARCHAR)" if month_text else \
        "CAST(month(start_time) AS INTEGER)"
    weekday = f"CAST(dayofweek(start_time) + {sunday} AS {'VARCHAR' if month_text else 'INTEGER'})"
    return f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       {month} AS month, CAST(year(start_time) AS INTEGER) AS year, {weekday} AS weekday
FROM (SELECT DISTINCT start_time FROM {source} WHERE start_time IS NOT NULL)"""


DIM_TIME_SQL = "WITH " + PLAYS_CTE + _time_sql("plays", 0)


def dim_time_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension with Sunday = 1, stored in year/month folders and read back."""
    time = time_dim(filter_plays(table(spark, data_dir, "play_log")), sunday=1)
    path = scratch_dir(spark, "dim_time_lake") + "/time"
    return round_trip(spark, time, path, TIME, ["year", "month"])


DIM_TIME_LAKE_SQL = "WITH " + PLAYS_CTE + _time_sql("plays", 1)


def dim_time_from_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time rows for every start second of the stored fact, month and weekday as text."""
    return as_hourly_time(time_dim_from_start_times(table(spark, data_dir, "loaded_plays")))


DIM_TIME_FROM_FACT_SQL = _time_sql("loaded_plays", 0, month_text=True)
