"""Listening reports and catalog/log health reports over the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.jobs.common import (CATALOG_CTES, FACT_SQL_PREFIX, PLAYS_CTE, catalog_dims,
                                exact_fact, plays, table)
from encore.operators import reports as R
from encore.operators.catalog import artist_name_conflicts as name_conflicts
from encore.operators.catalog import repeated_song_ids, song_lookup
from encore.functions.keys import user_id_long, whole_number
from encore.operators.dimensions import time_dim, users_dim
from encore.operators.events import filter_plays
from encore.operators.facts import fact_values
from encore.operators.matching import match_by_name, match_exact


def matched_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly matched plays with user_id and the kept song's year and duration.

    Under the exact rule a match's duration equals the play's length, and the
    year rides along in the lookup, so no second join to songs is needed.
    """
    songs, artists, _ = catalog_dims(spark, data_dir)
    lookup = song_lookup(songs, artists, extra=["year"])
    matched = match_exact(filter_plays(table(spark, data_dir, "play_log")), lookup, ["year"])
    return matched.where(F.col("song_id").isNotNull()).select(
        user_id_long("userId").alias("user_id"), "song_id", "year",
        F.col("length").alias("duration"))


def listeners_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users played songs of each release decade (known years only)."""
    return R.listeners_by_decade(matched_with_year(spark, data_dir))


LISTENERS_BY_DECADE_SQL = FACT_SQL_PREFIX + """
SELECT CAST(s.year // 10 * 10 AS INTEGER) AS decade, count(DISTINCT f.user_id) AS listeners,
       count(*) AS plays
FROM fact f JOIN songs s ON f.song_id = s.song_id
WHERE s.year > 0 GROUP BY 1"""


def approx_listeners_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """As listeners_by_decade with an approximate (HyperLogLog++, 1% rsd) listener count."""
    return R.listeners_by_decade(matched_with_year(spark, data_dir), exact=False)


def short_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users played songs shorter than two minutes."""
    return R.short_song_listeners(matched_with_year(spark, data_dir))


SHORT_SONG_LISTENERS_SQL = FACT_SQL_PREFIX + """
SELECT count(DISTINCT f.user_id) AS listeners, count(*) AS plays
FROM fact f JOIN songs s ON f.song_id = s.song_id WHERE s.duration < 120"""


def paid_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays(spark, data_dir).where(F.col("level") == "paid")


def paid_listening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paid listeners and paid plays per UTC hour, ranked by listeners."""
    return R.listeners_by_hour(paid_plays(spark, data_dir))


PAID_LISTENING_HOURS_SQL = "WITH " + PLAYS_CTE + """,
per_hour AS (
  SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(DISTINCT user_id) AS listeners,
         count(*) AS plays
  FROM plays WHERE level = 'paid' GROUP BY 1)
SELECT hour, listeners, plays, CAST(rank() OVER (ORDER BY listeners DESC) AS INTEGER) AS rank
FROM per_hour"""


def approx_paid_listeners_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid plays per UTC hour with an approximate distinct-listener count."""
    return R.listeners_by_hour(paid_plays(spark, data_dir), exact=False)


def song_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched plays per song and month with the previous month's plays and the change."""
    return R.song_monthly_trend(exact_fact(spark, data_dir))


SONG_MONTHLY_TREND_SQL = FACT_SQL_PREFIX + """,
matched AS (SELECT song_id, CAST(date_trunc('month', start_time) AS DATE) AS month
            FROM fact WHERE song_id IS NOT NULL),
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM matched),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
           FROM bounds),
grid AS (SELECT s.song_id, m.month FROM (SELECT DISTINCT song_id FROM matched) s, months m),
counts AS (SELECT song_id, month, count(*) AS plays FROM matched GROUP BY 1, 2),
full_grid AS (SELECT g.song_id, g.month, coalesce(c.plays, 0) AS plays
              FROM grid g LEFT JOIN counts c ON g.song_id = c.song_id AND g.month = c.month)
SELECT song_id, month, CAST(plays AS BIGINT) AS plays,
       CAST(lag(plays) OVER (PARTITION BY song_id ORDER BY month) AS BIGINT) AS prev_plays,
       CAST(plays - lag(plays) OVER (PARTITION BY song_id ORDER BY month) AS BIGINT) AS change
FROM full_grid"""


def listener_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners and plays per gender (from the latest play) and level (at play time)."""
    log_plays = filter_plays(table(spark, data_dir, "play_log"))
    return R.listener_demographics(plays(spark, data_dir), users_dim(log_plays))


LISTENER_DEMOGRAPHICS_SQL = "WITH " + PLAYS_CTE + """,
users AS (
  SELECT user_id, gender FROM (
    SELECT user_id, gender, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST,
      firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST,
      level ASC NULLS LAST) AS rn
    FROM plays WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT u.gender, p.level, count(DISTINCT p.user_id) AS listeners, count(*) AS plays
FROM plays p LEFT JOIN users u ON p.user_id = u.user_id GROUP BY 1, 2"""


def unmatched_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with no exact catalog match, counted by the first key that failed."""
    songs, _, lookup = catalog_dims(spark, data_dir)
    matched = match_exact(filter_plays(table(spark, data_dir, "play_log")), lookup)
    return R.unmatched_reasons(matched.where(F.col("song_id").isNull()), songs, lookup)


UNMATCHED_PLAY_REPORT_SQL = "WITH " + CATALOG_CTES + """,
plays AS (SELECT * FROM play_log WHERE page = 'NextSong'),
unmatched AS (
  SELECT p.song, p.artist FROM plays p LEFT JOIN lookup l
    ON p.song = l.title AND p.artist = l.name AND p.length = l.duration
  WHERE l.song_id IS NULL),
reasons AS (
  SELECT u.song, u.artist,
    CASE WHEN NOT EXISTS (SELECT 1 FROM songs s WHERE s.title = u.song) THEN 'no_title'
         WHEN NOT EXISTS (SELECT 1 FROM lookup l WHERE l.title = u.song AND l.name = u.artist)
           THEN 'artist_differs'
         ELSE 'duration_differs' END AS reason
  FROM unmatched u)
SELECT reason, count(*) AS plays,
       count(DISTINCT CASE WHEN song IS NOT NULL AND artist IS NOT NULL
                           THEN [song, artist] END) AS pairs
FROM reasons GROUP BY 1"""


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids written with two or more names across catalog records."""
    return name_conflicts(table(spark, data_dir, "song_catalog"))


ARTIST_NAME_CONFLICTS_SQL = """
SELECT artist_id, list_sort(list(DISTINCT artist_name) FILTER (WHERE artist_name IS NOT NULL))
         AS names, count(*) AS records
FROM song_catalog GROUP BY artist_id
HAVING count(DISTINCT artist_name) >= 2"""


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily log file: rows whose event date is before the file's date, and the largest lag."""
    return R.late_log_report(table(spark, data_dir, "play_log"))


LATE_LOG_ROWS_SQL = """
WITH dated AS (
  SELECT log_file,
         CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})-events\\.json$', 1) AS DATE) AS fd,
         CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS ed
  FROM play_log)
SELECT log_file, count(*) AS late_rows, CAST(max(fd - ed) AS INTEGER) AS max_days_late
FROM dated WHERE ed < fd GROUP BY 1"""


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog song ids found in more than one record, with their record counts."""
    return repeated_song_ids(table(spark, data_dir, "song_catalog"))


REPEATED_KEYS_SQL = """
SELECT song_id, count(*) AS n FROM song_catalog WHERE song_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and matched rows under each match rule, over the same plays."""
    log_plays = filter_plays(table(spark, data_dir, "play_log"))
    catalog = table(spark, data_dir, "song_catalog")
    _, _, lookup = catalog_dims(spark, data_dir)

    def summary(rule: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.lit(rule).alias("rule"), F.count(F.lit(1)).alias("fact_rows"),
                        F.count("song_id").alias("matched_rows"))

    rounded_targets = catalog.select("title", "artist_name",
                                     whole_number("duration").alias("_whole"))
    rounded_plays = log_plays.withColumn("_length_whole", whole_number("length"))
    parts = [
        R.rule_counts(log_plays, lookup, [("song", "title"), ("artist", "name"),
                                          ("length", "duration")], "exact"),
        R.rule_counts(log_plays, lookup, [("song", "title"), ("artist", "name")], "name"),
        summary("name_distinct", fact_values(match_by_name(log_plays, lookup)).distinct()),
        R.rule_counts(rounded_plays, rounded_targets, [("song", "title"), ("artist", "artist_name"),
                                                       ("_length_whole", "_whole")], "rounded"),
    ]
    n_plays = log_plays.agg(F.count(F.lit(1)).alias("plays"))
    per_rule = reduce(DataFrame.unionByName, [p.select("rule", "fact_rows", "matched_rows")
                                              for p in parts])
    # Four one-row aggregates and the play count: placing the count beside them is bounded work.
    everything = Window.partitionBy()
    rows = per_rule.select("rule", F.lit(None).cast("bigint").alias("plays"), "fact_rows",
                           "matched_rows").unionByName(
        n_plays.select(F.lit(None).cast("string").alias("rule"), "plays",
                       F.lit(None).cast("bigint").alias("fact_rows"),
                       F.lit(None).cast("bigint").alias("matched_rows")))
    rows = rows.withColumn("plays", F.max("plays").over(everything))
    return rows.where(F.col("rule").isNotNull()).select(
        "rule", F.col("plays").cast("bigint").alias("plays"),
        F.col("fact_rows").cast("bigint").alias("fact_rows"),
        F.col("matched_rows").cast("bigint").alias("matched_rows"))


MATCH_RULE_COMPARISON_SQL = "WITH " + CATALOG_CTES + "," + PLAYS_CTE + """,
exact AS (SELECT l.song_id FROM plays p LEFT JOIN lookup l
            ON p.song = l.title AND p.artist = l.name AND p.length = l.duration),
by_name AS (SELECT p.start_time, p.user_id, p.level, l.song_id, l.artist_id, p.sessionId,
                   p.location, p.userAgent
            FROM plays p LEFT JOIN lookup l ON p.song = l.title AND p.artist = l.name),
name_distinct AS (SELECT DISTINCT * FROM by_name),
rounded AS (SELECT c.song_id FROM plays p LEFT JOIN song_catalog c
              ON p.song = c.title AND p.artist = c.artist_name
             AND round(p.length) = round(c.duration)),
n AS (SELECT count(*) AS plays FROM plays)
SELECT 'exact' AS rule, (SELECT plays FROM n) AS plays, count(*) AS fact_rows,
       count(song_id) AS matched_rows FROM exact
UNION ALL SELECT 'name', (SELECT plays FROM n), count(*), count(song_id) FROM by_name
UNION ALL SELECT 'name_distinct', (SELECT plays FROM n), count(*), count(song_id)
          FROM name_distinct
UNION ALL SELECT 'rounded', (SELECT plays FROM n), count(*), count(song_id) FROM rounded"""


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and the 20 smallest keys of each star table built by the default rules."""
    songs, artists, _ = catalog_dims(spark, data_dir)
    log_plays = filter_plays(table(spark, data_dir, "play_log"))
    users = users_dim(log_plays)
    time = time_dim(log_plays)
    fact = exact_fact(spark, data_dir)
    text = F.col("start_time").cast("string")
    return R.union_all([
        R.overview_row("songs", songs, F.col("song_id"), F.col("song_id")),
        R.overview_row("artists", artists, F.col("artist_id"), F.col("artist_id")),
        R.overview_row("users", users, F.col("user_id"), F.col("user_id").cast("string")),
        R.overview_row("time", time, F.col("start_time"), text),
        R.overview_row("songplays", fact, F.col("start_time"), text),
    ])


def count_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and per-column non-NULL counts of every input table."""
    names = ["song_catalog", "play_log", "log_lines", "known_users", "loaded_plays"]
    return R.union_all([R.column_counts(n, table(spark, data_dir, n)) for n in names])


def _overview_sql() -> str:
    from encore.jobs.common import EXACT_FACT_CTE
    from encore.jobs.dimensions import USERS_CTE
    specs = [("songs", "song_id", "song_id", "songs"),
             ("artists", "artist_id", "artist_id", "artists"),
             ("users", "user_id", "CAST(user_id AS VARCHAR)", "users"),
             ("time", "start_time", "strftime(start_time, '%Y-%m-%d %H:%M:%S')", "time_dim"),
             ("songplays", "start_time", "strftime(start_time, '%Y-%m-%d %H:%M:%S')", "fact")]
    parts = [f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {src}) AS row_count, "
             f"(SELECT coalesce(list(t ORDER BY s), []) FROM (SELECT {key} AS s, {text} AS t "
             f"FROM {src} WHERE {key} IS NOT NULL ORDER BY {key} LIMIT 20)) AS first_keys"
             for name, key, text, src in specs]
    return ("WITH " + CATALOG_CTES + "," + PLAYS_CTE + "," + USERS_CTE + "," + EXACT_FACT_CTE
            + ",\ntime_dim AS (SELECT DISTINCT start_time FROM plays)\n"
            + "\nUNION ALL\n".join(parts))


TABLE_OVERVIEW_SQL = _overview_sql()


def _column_counts_sql() -> str:
    from encore.schemas import INPUT_TABLES
    parts = []
    for t in ["song_catalog", "play_log", "log_lines", "known_users", "loaded_plays"]:
        parts.append(f"SELECT '{t}' AS table_name, '*' AS column_name, count(*) AS n FROM {t}")
        parts += [f"SELECT '{t}', '{c}', count({c}) FROM {t}"
                  for c in INPUT_TABLES[t].fieldNames()]
    return "\nUNION ALL\n".join(parts)


COUNT_TABLE_ROWS_SQL = _column_counts_sql()


def plays_by_artist_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the artists people play come from: plays and listeners per artist home region."""
    songs, artists, _ = catalog_dims(spark, data_dir)
    located = R.artist_regions(artists)
    lookup = songs.join(located, "artist_id", "inner").select(
        "song_id", "artist_id", "title", "name", "duration", "region")
    matched = match_exact(filter_plays(table(spark, data_dir, "play_log")), lookup, ["region"])
    return R.plays_by_region(matched.where(F.col("song_id").isNotNull()).select(
        user_id_long("userId").alias("user_id"), "region"))


PLAYS_BY_ARTIST_REGION_SQL = FACT_SQL_PREFIX + """,
located AS (
  SELECT f.user_id, upper(regexp_extract(trim(regexp_replace(a.location, '\\s+', ' ', 'g')),
                                         '[ ,]([A-Za-z]{2})$', 1)) AS code
  FROM fact f JOIN artists a ON f.artist_id = a.artist_id)
SELECT CASE WHEN code IS NULL OR code = '' THEN 'unknown' ELSE code END AS region,
       count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM located GROUP BY 1"""


def weekly_listening_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """When people listen: plays and listeners per weekday (Sunday = 0) and UTC hour."""
    return R.weekly_pattern(plays(spark, data_dir))


WEEKLY_LISTENING_PATTERN_SQL = "WITH " + PLAYS_CTE + """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM plays GROUP BY 1, 2"""
