"""Storage jobs: write star tables to Parquet and read them back.

Each job writes below a fresh folder inside the session's shared checkpoint
folder and returns what it reads back, so the returned rows prove the round
trip rather than the in-memory frame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.jobs.common import table
from encore.operators.catalog import artists_dim, songs_dim
from encore.operators.dimensions import time_dim_from_start_times, users_dim
from encore.operators.events import filter_plays, with_play_columns
from encore.operators.facts import with_year_month
from encore.plans.loads import append_by_position, copy_table
from encore.schemas import ARTISTS, LOADED_PLAYS, SONGPLAYS, SONGPLAYS_BY_MONTH, SONGS, USERS
from encore.sinks.parquet import append_table, replace_table, round_trip, write_clustered, write_interleaved
from encore.sinks.scratch import scratch_dir
from encore.sources.tables import read_parquet

# Columns the append binds, by position, to the rows of its select.
APPEND_COLUMNS = ["start_time", "user_id", "level", "session_id", "location", "user_agent"]


def write_dimension_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists written as an unpartitioned Parquet table (overwrite), read back with its schema."""
    artists = artists_dim(table(spark, data_dir, "song_catalog"))
    return round_trip(spark, artists, scratch_dir(spark, "artists") + "/artists", ARTISTS)


def write_partitioned_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs written into year/artist_id folders, read back with the declared schema."""
    songs = songs_dim(table(spark, data_dir, "song_catalog"))
    return round_trip(spark, songs, scratch_dir(spark, "songs") + "/songs", SONGS,
                      ["year", "artist_id"], spread="range")


def read_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact written into year/month folders and read back, partition columns last."""
    fact = with_year_month(table(spark, data_dir, "loaded_plays"))
    return round_trip(spark, fact, scratch_dir(spark, "songplays") + "/songplays",
                      SONGPLAYS_BY_MONTH, ["year", "month"])


READ_STORED_TABLE_SQL = """
SELECT *, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month
FROM loaded_plays"""


def append_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """This period's plays appended to the stored fact, bound by position to a column list."""
    store = copy_table(spark, table(spark, data_dir, "loaded_plays"),
                       scratch_dir(spark, "fact") + "/songplays")
    plays = with_play_columns(filter_plays(table(spark, data_dir, "play_log")))
    select = plays.select("start_time", "user_id", "level", F.col("sessionId"), "location",
                          "userAgent")
    append_by_position(spark, select, APPEND_COLUMNS, store, SONGPLAYS)
    return read_parquet(spark, store, SONGPLAYS)


def replace_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored users table truncated and refilled with the users of this period's plays."""
    store = copy_table(spark, table(spark, data_dir, "known_users"),
                       scratch_dir(spark, "users") + "/users")
    replace_table(users_dim(filter_plays(table(spark, data_dir, "play_log"))), store)
    return read_parquet(spark, store, USERS)


def append_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users of this period's plays inserted into the stored users table, no key check."""
    store = copy_table(spark, table(spark, data_dir, "known_users"),
                       scratch_dir(spark, "users") + "/users")
    append_table(users_dim(filter_plays(table(spark, data_dir, "play_log"))), store)
    return read_parquet(spark, store, USERS)


def write_clustered_tables(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Fact and time stored bucketed and sorted on start_time, then joined without a shuffle.

    Both tables use the same fixed bucket count, so the sort-merge join reads
    matching buckets directly. Choose it once for the table, by its expected
    size; it does not follow the session's settings.
    """
    root = scratch_dir(spark, "clustered")
    suffix = root.rsplit("-", 1)[-1]
    fact_name, time_name = f"songplays_{suffix}", f"time_{suffix}"
    fact = table(spark, data_dir, "loaded_plays")
    time = time_dim_from_start_times(fact)
    write_clustered(fact, fact_name, root + "/songplays", buckets, "start_time")
    write_clustered(time, time_name, root + "/time", buckets, "start_time")
    stored_fact, stored_time = spark.table(fact_name), spark.table(time_name)
    joined = stored_fact.join(stored_time, "start_time", "inner")
    return joined.select(*LOADED_PLAYS.fieldNames(), "hour", "day", "week", "month", "year",
                         "weekday")


WRITE_CLUSTERED_TABLES_SQL = """
SELECT *, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM loaded_plays WHERE start_time IS NOT NULL"""


def plays_two_key_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact laid out by user and time together; returns the size and key ranges of its 64 parts."""
    path = scratch_dir(spark, "two-keys") + "/songplays"
    write_interleaved(table(spark, data_dir, "loaded_plays"), path, ["user_id", "start_time"], parts=64)
    limits = [limit(key).alias(f"{name}_{key}") for key in ("user_id", "start_time") for name, limit in (("min", F.min), ("max", F.max))]
    return spark.read.parquet(path).groupBy("part").agg(F.count(F.lit(1)).alias("plays"), *limits)


def _dimension_sql(name: str) -> str:
    from encore.jobs import dimensions
    return getattr(dimensions, name)


WRITE_DIMENSION_PARQUET_SQL = _dimension_sql("DIM_ARTISTS_SQL")
WRITE_PARTITIONED_TABLES_SQL = _dimension_sql("DIM_SONGS_SQL")
REPLACE_DIMENSION_SQL = _dimension_sql("DIM_USERS_SQL")
APPEND_DIMENSION_SQL = _dimension_sql("DIM_USERS_SQL").replace(
    "\nSELECT * FROM users", "\nSELECT * FROM users UNION ALL SELECT * FROM known_users")
