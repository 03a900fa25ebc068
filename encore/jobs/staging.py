"""Staging jobs: raw JSON log lines into typed events, dated file selection, type conformance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import strict_cast, whole_number
from encore.jobs.common import table
from encore.operators.events import select_by_file_date
from encore.sources import json_lines

# Logical dates of the backfill example: the first week of November 2024.
BACKFILL_FIRST, BACKFILL_LAST = "2024-11-01", "2024-11-07"


def stage_log_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events from raw log lines, keys matched to fields by exact name."""
    return json_lines.stage_by_name(table(spark, data_dir, "log_lines"))


def stage_log_ignorecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events from raw log lines, keys matched ignoring case; clashing lines rejected."""
    return json_lines.stage_ignorecase(table(spark, data_dir, "log_lines"))


def stage_log_by_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events from raw log lines through an ordered JSON path list, one per column."""
    return json_lines.stage_by_paths(table(spark, data_dir, "log_lines"),
                                     json_lines.DEFAULT_EVENT_PATHS)


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines staging rejects, with the reason."""
    return json_lines.quarantine(table(spark, data_dir, "log_lines"))


def select_log_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows delivered by the daily files dated 2024-11-01 .. 2024-11-07."""
    return select_by_file_date(table(spark, data_dir, "play_log"), BACKFILL_FIRST, BACKFILL_LAST)


SELECT_LOG_BY_DATE_SQL = """
SELECT * FROM play_log
WHERE CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})-events\\.json$', 1) AS DATE)
      BETWEEN DATE '2024-11-01' AND DATE '2024-11-07'"""


def conform_events(log: DataFrame) -> DataFrame:
    """The 18 event fields in the hourly warehouse types.

    ``userId`` ``''`` becomes NULL; ids and counters become int, ``ts`` bigint,
    ``length`` and ``registration`` whole-number decimals (half away from zero).
    A value that cannot convert raises, failing the whole load.
    """
    return log.select(
        "artist", "auth", "firstName", "gender",
        F.col("itemInSession").cast("int").alias("itemInSession"),
        "lastName", whole_number("length").alias("length"), "level", "location", "method",
        "page", whole_number("registration").alias("registration"),
        F.col("sessionId").cast("int").alias("sessionId"), "song",
        F.col("status").cast("int").alias("status"), F.col("ts").cast("bigint").alias("ts"),
        "userAgent", strict_cast("userId", "int").alias("userId"))


def conform_log_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log converted to the hourly warehouse types; a bad value fails the load."""
    return conform_events(table(spark, data_dir, "play_log"))


CONFORM_LOG_TYPES_SQL = """
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession,
       lastName, CAST(round(length) AS DECIMAL(18,0)) AS length, level, location, method, page,
       CAST(round(registration) AS DECIMAL(18,0)) AS registration,
       CAST(sessionId AS INTEGER) AS sessionId, song, CAST(status AS INTEGER) AS status, ts,
       userAgent, CAST(NULLIF(userId, '') AS INTEGER) AS userId
FROM play_log"""


def _duck_type(dtype) -> str:
    return {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}.get(
        dtype.simpleString(), "VARCHAR")


def _staging_sql(value_of) -> str:
    """DuckDB SELECT list over log_lines for the 18 event fields, given a raw-text extractor."""
    cols = []
    for name, dtype in json_lines.EVENT_FIELDS:
        raw = f"NULLIF({value_of(name)}, '')"
        ddb = _duck_type(dtype)
        cols.append(f"{raw} AS {name}" if ddb == "VARCHAR" else f"TRY_CAST({raw} AS {ddb}) AS {name}")
    return "SELECT log_file, line_no, " + ",\n       ".join(cols) + "\nFROM log_lines"


_OBJECT_LINE = "json_valid(line) AND json_type(line) = 'OBJECT'"
_LOWER_KEYS = "list_transform(json_keys(line), lambda k: lower(k))"
_CLASH = f"len(json_keys(line)) <> len(list_distinct({_LOWER_KEYS}))"

STAGE_LOG_BY_NAME_SQL = _staging_sql(
    lambda n: f"json_extract_string(line, '$.\"{n}\"')") + f"\nWHERE {_OBJECT_LINE}"

STAGE_LOG_BY_PATHS_SQL = _staging_sql(
    lambda n: f"json_extract_string(line, '$.{n}')") + f"\nWHERE {_OBJECT_LINE}"

STAGE_LOG_IGNORECASE_SQL = _staging_sql(
    lambda n: "json_extract_string(line, '$.\"' || "
              f"list_filter(json_keys(line), lambda k: lower(k) = '{n.lower()}')[1] || '\"')"
) + f"\nWHERE {_OBJECT_LINE} AND NOT ({_CLASH})"

QUARANTINE_BAD_LOG_LINES_SQL = f"""
SELECT * FROM (
  SELECT log_file, line_no,
    CASE WHEN line IS NULL OR trim(line, ' \t\r\n') = '' THEN 'empty'
         WHEN NOT json_valid(line) THEN 'invalid_json'
         WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
         WHEN {_CLASH} THEN 'key_clash' END AS reason
  FROM log_lines) WHERE reason IS NOT NULL"""
