"""Shared inputs of the ready-made jobs.

Every job reads the stored input tables under ``data_dir`` (one Parquet file
or folder per table, named after the table) with declared schemas and builds
on the default profile: deduplicated catalog, exact match.
"""

from pyspark.sql import DataFrame, SparkSession

from encore.operators.catalog import artists_dim, song_lookup, songs_dim
from encore.operators.events import filter_plays, with_play_columns
from encore.operators.facts import fact_values
from encore.operators.matching import match_exact
from encore.sources.tables import read_input


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, data_dir, name)


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play events of the log with ``start_time`` and ``user_id`` added."""
    return with_play_columns(filter_plays(table(spark, data_dir, "play_log")))


def all_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """(start_time, user_id, level) of every play: those that earlier loads stored and those of the log."""
    columns = ["start_time", "user_id", "level"]
    return table(spark, data_dir, "loaded_plays").select(*columns).unionByName(plays(spark, data_dir).select(*columns))


def catalog_dims(spark: SparkSession, data_dir: str):
    """(songs, artists, lookup) of the deduplicated catalog."""
    catalog = table(spark, data_dir, "song_catalog")
    songs, artists = songs_dim(catalog), artists_dim(catalog)
    return songs, artists, song_lookup(songs, artists)


def exact_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with song and artist ids under the exact rule."""
    _, _, lookup = catalog_dims(spark, data_dir)
    return match_exact(filter_plays(table(spark, data_dir, "play_log")), lookup)


def exact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight fact value columns under the exact rule (no row id)."""
    return fact_values(exact_matched(spark, data_dir))


# DuckDB expected-result SQL shared by the jobs' oracle queries: the deduplicated
# catalog, the lookup, the plays and the exact-match fact.
CATALOG_CTES = """
songs AS (
  SELECT song_id, title, artist_id, year, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST,
      artist_id ASC NULLS LAST, year ASC NULLS LAST, duration ASC NULLS LAST) AS rn
    FROM song_catalog) WHERE rn = 1),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name ASC NULLS LAST,
      artist_location ASC NULLS LAST, artist_latitude ASC NULLS LAST,
      artist_longitude ASC NULLS LAST) AS rn
    FROM song_catalog) WHERE rn = 1),
lookup AS (
  SELECT s.song_id, s.artist_id, s.title, a.name, s.duration
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id)"""

PLAYS_CTE = """
plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time,
         TRY_CAST(userId AS BIGINT) AS user_id
  FROM play_log WHERE page = 'NextSong')"""

ALL_PLAYS_CTE = PLAYS_CTE + """,
all_plays AS (
  SELECT start_time, user_id, level FROM loaded_plays WHERE user_id IS NOT NULL
  UNION ALL SELECT start_time, user_id, level FROM plays WHERE user_id IS NOT NULL)"""

EXACT_FACT_CTE = """
fact AS (
  SELECT p.start_time, p.user_id, p.level, l.song_id, l.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM plays p LEFT JOIN lookup l
    ON p.song = l.title AND p.artist = l.name AND p.length = l.duration)"""

FACT_SQL_PREFIX = "WITH " + CATALOG_CTES + "," + PLAYS_CTE + "," + EXACT_FACT_CTE + "\n"
