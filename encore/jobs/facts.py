"""Play-fact jobs: event filtering, time conversion, the match rules and fact builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import play_hash_key
from encore.functions.time import epoch_ms_to_text, epoch_ms_to_timestamp, weekday_number
from encore.jobs.common import CATALOG_CTES, FACT_SQL_PREFIX, PLAYS_CTE, catalog_dims, exact_fact, table
from encore.operators.catalog import artists_dim, song_lookup, songs_dim
from encore.operators.dedup import distinct_rows
from encore.operators.dimensions import users_dim
from encore.operators.events import filter_plays as keep_plays, with_play_columns
from encore.operators.facts import (DENSE_ORDER, dense_ids, fact_values, hourly_fact_values,
                                    with_open_ids, with_year_month)
from encore.operators.matching import match_by_name, match_exact, match_nearest, match_rounded
from encore.sinks.scratch import cut_lineage

#: Users (id and gender) that are sent to every executor instead of moving the plays.
SENT_USERS = 2_000_000
MATCH_COLUMNS = ["sessionId", "itemInSession", "ts", "song", "artist", "length", "song_id",
                 "artist_id"]


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row whose page is exactly NextSong, all columns unchanged."""
    return keep_plays(table(spark, data_dir, "play_log"))


FILTER_PLAYS_SQL = "SELECT * FROM play_log WHERE page = 'NextSong'"


def distinct_play_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with exact repeated rows (redelivered files) kept once."""
    return distinct_rows(table(spark, data_dir, "play_log"))


DISTINCT_PLAY_ROWS_SQL = "SELECT DISTINCT * FROM play_log"


def play_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's epoch milliseconds as a whole-second zone-less UTC timestamp."""
    log = table(spark, data_dir, "play_log")
    return log.select(F.col("sessionId").alias("session_id"),
                      F.col("itemInSession").alias("item_in_session"), "ts",
                      epoch_ms_to_timestamp("ts").alias("start_time"))


PLAY_START_TIMES_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts,
       make_timestamp((ts // 1000) * 1000000) AS start_time FROM play_log"""


def play_start_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's event time as 'yyyy-MM-dd HH:mm:ss' UTC text."""
    log = table(spark, data_dir, "play_log")
    return log.select(F.col("sessionId").alias("session_id"),
                      F.col("itemInSession").alias("item_in_session"), "ts",
                      epoch_ms_to_text("ts").alias("start_text"))


PLAY_START_TEXT_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts,
       strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS start_text
FROM play_log"""


def hash_play_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly play key per play: MD5 of session id and start second."""
    plays = keep_plays(table(spark, data_dir, "play_log"))
    start = epoch_ms_to_timestamp("ts")
    return plays.select(F.col("sessionId").alias("session_id"),
                        F.col("itemInSession").alias("item_in_session"),
                        start.alias("start_time"),
                        play_hash_key("sessionId", start).alias("songplay_id"))


HASH_PLAY_KEY_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session,
       make_timestamp((ts // 1000) * 1000000) AS start_time,
       md5(CAST(sessionId AS VARCHAR) ||
           strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM play_log WHERE page = 'NextSong'"""


def _matched(plays: DataFrame) -> DataFrame:
    return plays.select(*MATCH_COLUMNS).withColumnRenamed("sessionId", "session_id") \
        .withColumnRenamed("itemInSession", "item_in_session")


def match_plays_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with ids of the kept song matching title, kept artist name and duration exactly."""
    _, _, lookup = catalog_dims(spark, data_dir)
    return _matched(match_exact(keep_plays(table(spark, data_dir, "play_log")), lookup))


_MATCH_SELECT = """
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, p.ts, p.song, p.artist,
       p.length, l.song_id, l.artist_id
FROM (SELECT * FROM play_log WHERE page = 'NextSong') p"""

MATCH_PLAYS_EXACT_SQL = "WITH " + CATALOG_CTES + _MATCH_SELECT + """
LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.name AND p.length = l.duration"""


def match_plays_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with ids of every kept song matching title and kept artist name."""
    _, _, lookup = catalog_dims(spark, data_dir)
    return _matched(match_by_name(keep_plays(table(spark, data_dir, "play_log")), lookup))


MATCH_PLAYS_BY_NAME_SQL = "WITH " + CATALOG_CTES + _MATCH_SELECT + """
LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.name"""


def match_plays_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with ids of every raw catalog record matching title, artist name, rounded duration."""
    catalog = table(spark, data_dir, "song_catalog")
    return _matched(match_rounded(keep_plays(table(spark, data_dir, "play_log")), catalog))


MATCH_PLAYS_ROUNDED_SQL = _MATCH_SELECT + """
LEFT JOIN song_catalog l ON p.song = l.title AND p.artist = l.artist_name
  AND round(p.length) = round(l.duration)"""


def fact_plays_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake fact: exact match against every catalog record, with year and month columns."""
    catalog = table(spark, data_dir, "song_catalog")
    lookup = song_lookup(songs_dim(catalog, dedup=False), artists_dim(catalog))
    facts = fact_values(match_exact(keep_plays(table(spark, data_dir, "play_log")), lookup))
    return with_year_month(with_open_ids(facts))


def fact_plays_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly fact: rounded-duration match on raw records, MD5 key, duplicates kept."""
    catalog = table(spark, data_dir, "song_catalog")
    return hourly_fact_values(match_rounded(keep_plays(table(spark, data_dir, "play_log")),
                                            catalog))


FACT_PLAYS_HOURLY_SQL = """
WITH p AS (SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time
           FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       p.start_time, CAST(NULLIF(p.userId, '') AS INTEGER) AS user_id, p.level, c.song_id,
       c.artist_id, CAST(p.sessionId AS INTEGER) AS session_id, p.location,
       p.userAgent AS user_agent
FROM p LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  AND round(p.length) = round(c.duration)"""


def fact_plays_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact: plays matched by title and artist name, distinct rows, then ids.

    Rows equal in all eight value columns (NULLs equal) are kept once before
    numbering, which also merges real repeats within one second.
    """
    _, _, lookup = catalog_dims(spark, data_dir)
    matched = match_by_name(keep_plays(table(spark, data_dir, "play_log")), lookup)
    return with_open_ids(fact_values(matched).distinct())


def dense_play_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-match fact numbered 0..n-1 in a fixed column order, repeatably."""
    return dense_ids(exact_fact(spark, data_dir), DENSE_ORDER)


DENSE_PLAY_IDS_SQL = FACT_SQL_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY start_time ASC NULLS FIRST, user_id ASC NULLS FIRST,
         level ASC NULLS FIRST, song_id ASC NULLS FIRST, artist_id ASC NULLS FIRST,
         session_id ASC NULLS FIRST, location ASC NULLS FIRST, user_agent ASC NULLS FIRST) - 1
         AS BIGINT) AS songplay_id, *
FROM fact"""


def match_plays_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with the one catalog record closest to it in duration, at most a second off."""
    matched = match_nearest(keep_plays(table(spark, data_dir, "play_log")), table(spark, data_dir, "song_catalog"))
    return matched.select(F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "ts",
                          "length", "song_id", "artist_id", "duration", "distance")


MATCH_PLAYS_NEAREST_SQL = """
WITH keys AS (SELECT DISTINCT song, artist, length FROM play_log WHERE page = 'NextSong'),
ranked AS (
  SELECT k.*, c.song_id, c.artist_id, c.duration, abs(k.length - c.duration) AS distance
  FROM keys k JOIN song_catalog c ON k.song = c.title AND k.artist = c.artist_name AND abs(k.length - c.duration) <= 1
  QUALIFY row_number() OVER (PARTITION BY k.song, k.artist, k.length
    ORDER BY abs(k.length - c.duration), c.song_id, c.artist_id, c.duration) = 1)
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts, p.length, song_id, artist_id, duration, distance
FROM play_log p LEFT JOIN ranked r ON p.song = r.song AND p.artist = r.artist AND p.length = r.length
WHERE page = 'NextSong'"""


def flat_plays_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play of the exact-match fact with its user's, song's, artist's and calendar attributes."""
    songs, artists, lookup = catalog_dims(spark, data_dir)
    named = songs.join(artists.select("artist_id", "name", F.col("location").alias("artist_location")), "artist_id")
    plays = with_play_columns(keep_plays(table(spark, data_dir, "play_log")))
    # Users come first, while plays don't carry the catalog's texts yet; up to SENT_USERS of them, no play moves for it.
    users = cut_lineage(users_dim(plays).select("user_id", F.col("gender").alias("user_gender")))
    known = plays.join(F.broadcast(users) if users.count() <= SENT_USERS else users, "user_id", "left")
    return match_exact(known, named, carry=["title", "year", "duration", "name", "artist_location"]).select(
        "start_time", F.hour("start_time").alias("hour"), weekday_number("start_time").alias("weekday"), "user_id",
        F.col("user_gender").alias("gender"), "level", F.col("sessionId").alias("session_id"), "location", "song_id", "title",
        F.col("year").alias("song_year"), "duration", "artist_id", F.col("name").alias("artist_name"), "artist_location")


FLAT_PLAYS_TABLE_SQL = "WITH " + CATALOG_CTES + "," + PLAYS_CTE + """,
users AS (
  SELECT user_id, gender FROM plays WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, firstName NULLS LAST, lastName NULLS LAST,
    gender NULLS LAST, level NULLS LAST) = 1)
SELECT p.start_time, CAST(hour(p.start_time) AS INTEGER) AS hour, CAST(dayofweek(p.start_time) AS INTEGER) AS weekday,
       p.user_id, u.gender, p.level, p.sessionId AS session_id, p.location, s.song_id, s.title, s.year AS song_year,
       s.duration, a.artist_id, a.name AS artist_name, a.location AS artist_location
FROM plays p LEFT JOIN (songs s JOIN artists a ON s.artist_id = a.artist_id)
  ON p.song = s.title AND p.artist = a.name AND p.length = s.duration
LEFT JOIN users u ON p.user_id = u.user_id"""
