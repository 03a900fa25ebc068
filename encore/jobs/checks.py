"""Data-quality jobs over the input tables and the dimensions built from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.jobs.common import CATALOG_CTES, PLAYS_CTE, catalog_dims, table
from encore.operators import quality as Q
from encore.operators.dimensions import time_dim, users_dim
from encore.operators.events import filter_plays
from encore.plans.star import HOURLY_CHECKS

# (table, column) pairs that must hold at least one value.
HAS_DATA_PAIRS = [("known_users", "user_id"), ("known_users", "first_name"),
                  ("loaded_plays", "song_id"), ("song_catalog", "artist_location"),
                  ("play_log", "song")]
# (table, column) pairs whose values must not repeat.
UNIQUE_PAIRS = [("known_users", "user_id"), ("song_catalog", "song_id"),
                ("song_catalog", "artist_id"), ("loaded_plays", "songplay_id")]
# Allowed values of the user attributes.
GENDERS = ("M", "F")
LEVELS = ("free", "paid")
VALUE_CHECKS = [("known_users", "gender", GENDERS), ("known_users", "level", LEVELS),
                ("play_log", "gender", GENDERS), ("play_log", "level", LEVELS)]
# Catalog columns the warehouse declares NOT NULL; text columns are bounded at 256 characters.
CATALOG_REQUIRED = ["song_id", "title", "duration", "num_songs", "artist_id", "artist_name"]
MAX_TEXT = 256
# Fact keys and the parent column each must exist in.
FOREIGN_KEYS = [("user_id", "known_users", "user_id"), ("song_id", "song_catalog", "song_id"),
                ("artist_id", "song_catalog", "artist_id")]
# The stored fact must hold only plays before this load period.
CUTOFF = "2024-10-01 00:00:00"


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL count per checked column; fails on an empty table or all-NULL column."""
    return _union([Q.has_data(table(spark, data_dir, t), t, c) for t, c in HAS_DATA_PAIRS])


CHECK_HAS_DATA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS observed, "
    f"count({c}) > 0 AS passed FROM {t}" for t, c in HAS_DATA_PAIRS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of repeated non-NULL values per checked key column."""
    return _union([Q.repeated_count(table(spark, data_dir, t), t, c) for t, c in UNIQUE_PAIRS])


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS observed, "
    f"count(*) = 0 AS passed FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
    f"GROUP BY {c} HAVING count(*) > 1)" for t, c in UNIQUE_PAIRS)


def check_value_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra distinct values against the allowed set (set equality)."""
    return _union([Q.value_set(table(spark, data_dir, t), t, c, v, "equal")
                   for t, c, v in VALUE_CHECKS])


def check_value_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra distinct values outside the allowed set (NULL is extra); missing values are fine."""
    return _union([Q.value_set(table(spark, data_dir, t), t, c, v, "subset")
                   for t, c, v in VALUE_CHECKS])


def _value_sql(t, c, values, subset) -> str:
    lits = ", ".join(f"('{v}')" for v in values)
    missing = (f"(SELECT count(*) FROM (VALUES {lits}) e(v) "
               f"WHERE v NOT IN (SELECT {c} FROM {t} WHERE {c} IS NOT NULL))")
    extra = (f"(SELECT count(*) FROM (SELECT DISTINCT {c} AS v FROM {t}) d "
             f"WHERE v IS NULL OR v NOT IN (SELECT v FROM (VALUES {lits}) e(v)))")
    if subset:
        return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, {extra} AS extra, "
                f"{extra} = 0 AS passed")
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, {missing} AS missing, "
            f"{extra} AS extra, {missing} = 0 AND {extra} = 0 AS passed")


CHECK_VALUE_SET_SQL = "\nUNION ALL\n".join(_value_sql(t, c, v, False) for t, c, v in VALUE_CHECKS)
CHECK_VALUE_SUBSET_SQL = "\nUNION ALL\n".join(_value_sql(t, c, v, True)
                                              for t, c, v in VALUE_CHECKS)


def plays_after_cutoff_check(data_dir: str) -> Q.CustomCheck:
    """Custom check: the stored fact holds no play on or after the cutoff."""
    def query(spark):
        stored = table(spark, data_dir, "loaded_plays")
        return stored.where(F.col("start_time") >= F.lit(CUTOFF).cast("timestamp_ntz")).agg(
            F.count(F.lit(1)).alias("n"))
    return Q.CustomCheck(
        name="no_plays_after_cutoff", query=query, expected=0,
        message="found {observed} plays after cutoff",
        transform=lambda df: df.select(F.col("n").alias("observed")))


def check_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-defined check: stored plays on or after the load cutoff must number 0."""
    return plays_after_cutoff_check(data_dir).report(spark)


CHECK_CUSTOM_SQL = f"""
WITH c AS (SELECT count(*) AS observed FROM loaded_plays
           WHERE start_time >= TIMESTAMP '{CUTOFF}')
SELECT 'no_plays_after_cutoff' AS check_name, observed, CAST(0 AS BIGINT) AS expected,
       observed = 0 AS passed,
       CASE WHEN observed = 0 THEN NULL
            ELSE 'found ' || CAST(observed AS VARCHAR) || ' plays after cutoff' END AS message
FROM c"""

# The hourly load's ten dimension checks, in declared order (the same list the load runs).
DIMENSION_SUITE = HOURLY_CHECKS


def dimension_tables(spark: SparkSession, data_dir: str) -> dict:
    """The four dimensions built from the catalog and the event log.

    The checks of one dimension share its shuffle (Spark reuses the identical
    exchange inside the report's single plan), so the log is read once per
    dimension, not once per check.
    """
    songs, artists, _ = catalog_dims(spark, data_dir)
    plays = filter_plays(table(spark, data_dir, "play_log"))
    return {"users": users_dim(plays), "songs": songs, "artists": artists,
            "time": time_dim(plays)}


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report of the ten dimension checks, in declared order.

    :func:`run_check_suite` is the load step: it returns the same report or
    raises :class:`encore.operators.quality.DataCheckFailed` at the first failure.
    """
    return Q.suite_report(dimension_tables(spark, data_dir), DIMENSION_SUITE)


def run_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the suite and stops the job at the first failed check."""
    return Q.enforce(check_suite(spark, data_dir))


def _suite_sql() -> str:
    parts = []
    for seq, chk in enumerate(DIMENSION_SUITE, start=1):
        t, c = chk.table, chk.column
        if chk.kind == "has_data":
            obs = f"(SELECT count({c}) FROM {t})"
            ok = f"{obs} > 0"
        elif chk.kind == "unique":
            obs = (f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
                   f"GROUP BY {c} HAVING count(*) > 1))")
            ok = f"{obs} = 0"
        else:
            lits = ", ".join(f"('{v}')" for v in chk.expected)
            obs = (f"((SELECT count(*) FROM (VALUES {lits}) e(v) WHERE v NOT IN "
                   f"(SELECT {c} FROM {t} WHERE {c} IS NOT NULL)) + "
                   f"(SELECT count(*) FROM (SELECT DISTINCT {c} AS v FROM {t}) d "
                   f"WHERE v IS NULL OR v NOT IN (SELECT v FROM (VALUES {lits}) e(v))))")
            ok = f"{obs} = 0"
        parts.append(f"SELECT CAST({seq} AS INTEGER) AS seq, '{t}' AS table_name, "
                     f"'{chk.kind}' AS check_name, '{c}' AS column_name, "
                     f"CAST({obs} AS BIGINT) AS observed, {ok} AS passed")
    from encore.jobs.dimensions import USERS_CTE
    time_cte = ("time AS (SELECT DISTINCT start_time FROM plays)")
    return ("WITH " + CATALOG_CTES + "," + PLAYS_CTE + "," + USERS_CTE + ",\n" + time_cte + "\n"
            + "\nUNION ALL\n".join(parts))


CHECK_SUITE_SQL = _suite_sql()


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL violations of required catalog columns and over-long text in catalog and log."""
    catalog = table(spark, data_dir, "song_catalog")
    log = table(spark, data_dir, "play_log")
    return _union([
        Q.column_rules(catalog, "song_catalog", CATALOG_REQUIRED, MAX_TEXT),
        Q.column_rules(log, "play_log", (), MAX_TEXT),
    ])


def _rules_sql() -> str:
    from encore.schemas import PLAY_LOG, SONG_CATALOG
    parts = [f"SELECT 'song_catalog' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM song_catalog"
             for c in CATALOG_REQUIRED]
    for t, schema in (("song_catalog", SONG_CATALOG), ("play_log", PLAY_LOG)):
        for f in schema.fields:
            if f.dataType.simpleString() == "string":
                parts.append(f"SELECT '{t}', '{f.name}', 'max_length_{MAX_TEXT}', "
                             f"count(*) FILTER (WHERE length({f.name}) > {MAX_TEXT}) FROM {t}")
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMN_RULES_SQL = _rules_sql()


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fact rows whose non-NULL user, song or artist key has no parent row."""
    fact = table(spark, data_dir, "loaded_plays")
    return _union([Q.orphan_count(fact, child, table(spark, data_dir, pt), pt, pc)
                   for child, pt, pc in FOREIGN_KEYS])


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_column, '{pt}' AS parent_table, '{pc}' AS parent_column, "
    f"count(*) AS orphans, count(*) = 0 AS passed FROM loaded_plays f "
    f"WHERE f.{child} IS NOT NULL AND f.{child} NOT IN "
    f"(SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)" for child, pt, pc in FOREIGN_KEYS)
