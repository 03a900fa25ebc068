"""Upkeep of a store whose tables readers see change together.

Each job builds its store from the given tables, below a fresh folder in the session's
shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession

from encore.jobs.common import CATALOG_CTES, EXACT_FACT_CTE, PLAYS_CTE, table
from encore.operators.catalog import artists_dim, songs_dim
from encore.operators.dimensions import time_dim, users_dim
from encore.operators.events import filter_plays
from encore.plans.star import HOURLY_CHECKS
from encore.plans.store import publish_checked, repair_plays, roll_forward, table_sizes
from encore.schemas import SONGPLAYS
from encore.sinks.scratch import scratch_dir
from encore.sinks.store import publish, read_store, write_aside

EARLIER = "earlier loads"


def _earlier_store(spark: SparkSession, data_dir: str, **tables) -> str:
    """A store that holds what earlier loads left, and its folder."""
    root = scratch_dir(spark, "store")
    publish(spark, root, EARLIER, {name: write_aside(table(spark, data_dir, source), root, name) for name, source in tables.items()})
    return root


def store_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds the log's period to the store of earlier loads; returns each table's rows before and after."""
    root = _earlier_store(spark, data_dir, users="known_users", songplays="loaded_plays")
    roll_forward(spark, root, "log period", table(spark, data_dir, "song_catalog"), table(spark, data_dir, "play_log"))
    return table_sizes(spark, root, EARLIER, "log period")


STORE_ROLL_FORWARD_SQL = "WITH " + CATALOG_CTES + "," + PLAYS_CTE + "," + EXACT_FACT_CTE + """
SELECT 'songs' AS table_name, 0 AS rows_before, (SELECT count(*) FROM songs) AS rows_after
UNION ALL SELECT 'artists', 0, (SELECT count(*) FROM artists)
UNION ALL SELECT 'users', (SELECT count(*) FROM known_users), (SELECT count(DISTINCT user_id) FROM (
  SELECT user_id FROM known_users UNION SELECT user_id FROM plays))
UNION ALL SELECT 'time', 0, (SELECT count(DISTINCT start_time) FROM (
  SELECT start_time FROM loaded_plays UNION SELECT start_time FROM fact))
UNION ALL SELECT 'songplays', (SELECT count(*) FROM loaded_plays),
  (SELECT count(*) FROM loaded_plays) + (SELECT count(*) FROM fact)"""


def repair_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact without the copies that repeated loads appended; each play keeps its first id."""
    root = _earlier_store(spark, data_dir, songplays="loaded_plays")
    repair_plays(spark, root, "repair")
    return read_store(spark, root, "songplays", SONGPLAYS)


REPAIR_REPEATED_LOADS_SQL = """
SELECT min(songplay_id) AS songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM loaded_plays GROUP BY ALL"""


def publish_checked_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds four dimensions and shows readers those that pass their checks; reports all four."""
    root = _earlier_store(spark, data_dir, users="known_users")
    catalog, plays = table(spark, data_dir, "song_catalog"), filter_plays(table(spark, data_dir, "play_log"))
    built = {"users": users_dim(plays), "songs": songs_dim(catalog), "artists": artists_dim(catalog), "time": time_dim(plays)}
    failed = publish_checked(spark, root, "rebuilt", built, HOURLY_CHECKS)
    names = {name: row.column_name if row.check_name == "value_set" else row.check_name.replace("_", " ")
             for name, row in failed.items()}
    verdicts = spark.createDataFrame([(name, name not in names, names.get(name)) for name in built],
                                     "table_name string, published boolean, failed_check string")
    return verdicts.join(table_sizes(spark, root, EARLIER, "rebuilt"), "table_name").select(
        "table_name", "published", "failed_check", "rows_before", "rows_after")


def _checked_sql(name: str, checks: list, before: str) -> str:
    cases = " ".join(f"WHEN NOT ({passes}) THEN '{check}'" for check, passes in checks)
    return f"""
SELECT '{name}' AS table_name, failed_check IS NULL AS published, failed_check, {before} AS rows_before,
       CASE WHEN failed_check IS NULL THEN n ELSE {before} END AS rows_after
FROM (SELECT CASE {cases} END AS failed_check, n FROM (SELECT count(*) AS n, {{values}} FROM {{source}}))"""


def _value_sql(column: str) -> str:
    return f"list_sort(list(DISTINCT coalesce({column}, 'NULL'))) AS {column}s"


PUBLISH_CHECKED_DIMENSIONS_SQL = "WITH " + CATALOG_CTES + "," + PLAYS_CTE + """,
new_users AS (
  SELECT * FROM plays WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, firstName NULLS LAST, lastName NULLS LAST,
    gender NULLS LAST, level NULLS LAST) = 1)""" + " UNION ALL ".join([
    _checked_sql("users", [("has data", "n > 0"), ("gender", "genders = ['F', 'M']"), ("level", "levels = ['free', 'paid']")],
                 "(SELECT count(*) FROM known_users)").format(
        values=_value_sql("gender") + ", " + _value_sql("level"), source="new_users"),
    *[_checked_sql(name, [("has data", "n > 0")], "0").format(values="1 AS one", source=source) for name, source in (
        ("songs", "songs"), ("artists", "artists"), ("time", "(SELECT DISTINCT start_time FROM plays)"))]])
