"""Whole star-schema loads in the three layouts.

* :func:`lake_build`     full rebuild of five Parquet tables from the catalog and log
* :func:`warehouse_load` reset, stage, load dimensions, then the distinct fact
* :func:`hourly_run`     one hourly run: stage raw lines, append the hash-keyed fact,
  replace the dimensions, run the checks

Each writes below a root folder given by the caller. Survivor choices are
deterministic, so the fact's catalog lookup is the same whether it is built
from the catalog or from the stored dimensions. The lake build joins the
computed dimensions (listing thousands of song folders again would cost more
than recomputing them); the warehouse load joins the stored ones, as its fact
step runs after the dimension loads.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from encore.functions.keys import user_id_long
from encore.functions.time import file_date
from encore.operators import quality as Q
from encore.operators.catalog import (artists_dim, artists_dim_hourly, song_lookup, songs_dim,
                                      songs_dim_hourly)
from encore.operators.dimensions import as_hourly_time, time_dim, time_dim_from_start_times, users_dim
from encore.operators.events import filter_plays
from encore.operators.facts import (fact_values, hourly_fact_values, with_open_ids,
                                    with_year_month)
from encore.operators.matching import match_by_name, match_exact, match_rounded
from encore.schemas import (ARTISTS, ARTISTS_HOURLY, SONGPLAYS, SONGPLAYS_BY_MONTH,
                            SONGPLAYS_HOURLY, SONGS, SONGS_HOURLY, STAGED_EVENTS, STAGED_SONGS, TIME,
                            TIME_HOURLY, USERS, USERS_HOURLY, EVENT_FIELDS)
from encore.sinks.parquet import ensure_table, replace_table, write_partitioned, write_together
from encore.sinks.scratch import cut_lineage
from encore.sources import json_lines
from encore.sources.tables import read_parquet


MATCH_RULES = {"exact": match_exact, "name": match_by_name}


@dataclass(frozen=True)
class Profile:
    """Options that distinguish the three load layouts."""

    match: str = "exact"          # exact or name; the hourly run matches rounded
    dedup_songs: bool = True      # deduplicate catalog records per song_id
    distinct_fact: bool = False   # keep fact rows equal in all value columns once
    sunday: int = 0               # weekday number of Sunday (0 or 1)
    songs_partition_by: tuple = ("year",)

    def __post_init__(self):
        if self.match not in MATCH_RULES:
            raise ValueError(f"match must be one of {', '.join(MATCH_RULES)}, not {self.match}")


DEFAULT = Profile()
# The lake layout keeps every catalog record, so a play has a fact row for each record
# it matches; it numbers Sunday 1 and folders songs by year and artist.
LAKE = Profile(dedup_songs=False, sunday=1, songs_partition_by=("year", "artist_id"))
WAREHOUSE = Profile(match="name", distinct_fact=True)


def _stored(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return read_parquet(spark, f"{root}/{name}", schema)


def lake_build(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str,
               profile: Profile = LAKE) -> DataFrame:
    """Rebuilds songs, artists, users, time and songplays under ``root``; returns stored songplays.

    songs go into folders by ``profile.songs_partition_by``, time and songplays
    by year and month. Every write replaces, so a rerun gives the same tables.
    """
    plays = filter_plays(log)
    songs, artists = songs_dim(catalog, profile.dedup_songs), artists_dim(catalog)
    lookup = song_lookup(songs, artists)
    facts = fact_values(MATCH_RULES[profile.match](plays, lookup))
    if profile.distinct_fact:
        facts = facts.distinct()
    write_together(
        spark,
        # Songs folders are many and small (one per year and artist in the lake layout): a
        # range spread gives about one file per folder; the catalog is small to sample.
        lambda: write_partitioned(songs, f"{root}/songs", list(profile.songs_partition_by), spread="range"),
        # Ids are assigned in the writing tasks, after the last shuffle (see write_partitioned).
        lambda: write_partitioned(with_year_month(facts), f"{root}/songplays", ["year", "month"], id_col="songplay_id"),
        lambda: replace_table(users_dim(plays), f"{root}/users"),
        lambda: write_partitioned(time_dim(plays, profile.sunday), f"{root}/time", ["year", "month"]),
        lambda: replace_table(artists, f"{root}/artists"))
    return _stored(spark, root, "songplays", SONGPLAYS_BY_MONTH)


STAGING_EVENTS = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
WAREHOUSE_TABLES = {
    "staging_events": STAGING_EVENTS, "staging_songs": STAGED_SONGS, "songplays": SONGPLAYS,
    "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME,
}


def reset_tables(spark: SparkSession, root: str, tables: dict = None) -> None:
    """Drops and recreates the warehouse tables as empty Parquet tables with their schemas."""
    for name, schema in (tables or WAREHOUSE_TABLES).items():
        replace_table(spark.createDataFrame([], schema), f"{root}/{name}")


def stage_events(log: DataFrame) -> DataFrame:
    """The typed staging copy of an event log: the 18 event fields, userId as a long."""
    cols = [user_id_long("userId").alias("userId") if n == "userId" else F.col(n)
            for n, _ in EVENT_FIELDS]
    return log.select(*cols)


def warehouse_load(spark: SparkSession, catalog: DataFrame, log: DataFrame, root: str,
                   profile: Profile = WAREHOUSE) -> DataFrame:
    """Reset, stage and load the warehouse star schema; returns the stored songplays.

    The fact matches plays to stored songs by title and artist name, keeps rows
    equal in all eight value columns once, then gives each a unique id.
    """
    reset_tables(spark, root)
    replace_table(stage_events(log), f"{root}/staging_events")
    replace_table(catalog.select(*STAGED_SONGS.fieldNames()), f"{root}/staging_songs")
    events = _stored(spark, root, "staging_events", STAGING_EVENTS)
    songs_stage = _stored(spark, root, "staging_songs", STAGED_SONGS)
    plays = filter_plays(events)
    replace_table(artists_dim(songs_stage), f"{root}/artists")
    replace_table(songs_dim(songs_stage, profile.dedup_songs), f"{root}/songs")
    replace_table(users_dim(plays.withColumn("userId", F.col("userId").cast("string"))),
                  f"{root}/users")
    replace_table(time_dim(plays, profile.sunday), f"{root}/time")
    lookup = song_lookup(_stored(spark, root, "songs", SONGS),
                         _stored(spark, root, "artists", ARTISTS))
    matched = MATCH_RULES[profile.match](plays, lookup)
    facts = fact_values(matched.withColumn("userId", F.col("userId").cast("string")))
    if profile.distinct_fact:
        facts = facts.distinct()
    replace_table(with_open_ids(facts), f"{root}/songplays")
    return _stored(spark, root, "songplays", SONGPLAYS)


# The hourly run's checks, in declared order: keys present and unique, user values allowed.
HOURLY_CHECKS = [
    Q.SuiteCheck("users", "has_data", "user_id"),
    Q.SuiteCheck("users", "unique", "user_id"),
    Q.SuiteCheck("users", "value_set", "gender", ("M", "F")),
    Q.SuiteCheck("users", "value_set", "level", ("free", "paid")),
    Q.SuiteCheck("songs", "has_data", "song_id"),
    Q.SuiteCheck("songs", "unique", "song_id"),
    Q.SuiteCheck("artists", "has_data", "artist_id"),
    Q.SuiteCheck("artists", "unique", "artist_id"),
    Q.SuiteCheck("time", "has_data", "start_time"),
    Q.SuiteCheck("time", "unique", "start_time"),
]
HOURLY_FACT = T.StructType(SONGPLAYS_HOURLY.fields
                           + [T.StructField("log_file", T.StringType(), True),
                              T.StructField("line_no", T.IntegerType(), True),
                              T.StructField("run", T.IntegerType(), True),
                              T.StructField("file_date", T.DateType(), True)])
QUARANTINE = T.StructType([T.StructField("log_file", T.StringType(), True),
                           T.StructField("line_no", T.IntegerType(), True),
                           T.StructField("reason", T.StringType(), True)])


@dataclass
class HourlyResult:
    """What one hourly run appended, how many lines it rejected, and its check report."""

    appended: DataFrame
    rejected_lines: int
    report: DataFrame


def file_dates_of(plays: DataFrame) -> list:
    """The dates of the daily files that hold these plays; None stands for files without a date."""
    return [row.file_date for row in plays.select(file_date("log_file").alias("file_date")).distinct().collect()]


def stored_lines(spark: SparkSession, root: str, file_dates: list) -> DataFrame:
    """The hourly fact's rows from files of the given dates; folders of other dates are not read."""
    dated = F.col("file_date").isin([date for date in file_dates if date is not None])
    wanted = dated | F.col("file_date").isNull() if None in file_dates else dated
    return read_parquet(spark, f"{root}/songplays", HOURLY_FACT).where(wanted)


def hourly_run(spark: SparkSession, lines: DataFrame, catalog: DataFrame, root: str,
               checks=None, stop: bool = True, run: int = None) -> HourlyResult:
    """One hourly run over raw log lines and catalog records.

    1. Stage: lines are parsed ignoring key case; rejected lines go to
       ``quarantine``; staging tables are replaced each run.
    2. Fact: plays matched on rounded duration against raw staged records,
       MD5 key. A line is known by its file and number, both kept in the stored
       fact, and only plays of lines not stored yet are appended: a daily file may
       grow between runs, and a rerun over the same lines adds no rows. The fact has
       a folder for each file date, and only those of the arriving files are read, so
       a run's cost follows its lines and not the store. ``run`` is a number kept with
       the rows that this run appends.
    3. Dimensions: users, songs, artists replaced from staging; time keeps its rows
       and gains the start times of the arriving files' dates.
    4. Checks: keys present and unique, user values allowed. The full report is
       stored in ``check_report``; unless ``stop`` is off, the run then raises
       :class:`encore.operators.quality.DataCheckFailed` naming the first failure.
    """
    checked = json_lines.checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged, rejected = json_lines.stage_with_quarantine(lines, checked)
        replace_table(staged, f"{root}/staging_events")
        replace_table(rejected, f"{root}/quarantine")
    finally:
        checked.unpersist()
    replace_table(catalog.select(*STAGED_SONGS.fieldNames()), f"{root}/staging_songs")
    events = read_parquet(spark, f"{root}/staging_events", STAGED_EVENTS)
    songs_stage = _stored(spark, root, "staging_songs", STAGED_SONGS)
    plays = filter_plays(events)
    ensure_table(spark, f"{root}/songplays", HOURLY_FACT)
    touched = file_dates_of(plays)
    known = stored_lines(spark, root, touched).select("log_file", "line_no").distinct()
    fresh = plays.join(known, ["log_file", "line_no"], "left_anti")

    text_ids = plays.withColumn("userId", F.col("userId").cast("string"))
    fresh_ids = fresh.withColumn("userId", F.col("userId").cast("string"))
    matched = match_rounded(fresh_ids, songs_stage).withColumn("file_date", file_date("log_file"))
    facts = hourly_fact_values(matched.withColumn("run", F.lit(run).cast("int")), keep=["log_file", "line_no", "run", "file_date"])
    replace_table(facts, f"{root}/appended")
    appended = read_parquet(spark, f"{root}/appended", HOURLY_FACT)
    write_partitioned(appended, f"{root}/songplays", "file_date", mode="append")

    users = users_dim(text_ids)
    replace_table(users.withColumn("user_id", F.col("user_id").cast("int")), f"{root}/users")
    replace_table(songs_dim_hourly(songs_stage), f"{root}/songs")
    replace_table(artists_dim_hourly(songs_stage), f"{root}/artists")
    ensure_table(spark, f"{root}/time", TIME_HOURLY)
    starts = _stored(spark, root, "time", TIME_HOURLY).select("start_time").unionByName(
        stored_lines(spark, root, touched).select("start_time"))
    replace_table(cut_lineage(as_hourly_time(time_dim_from_start_times(starts))), f"{root}/time")

    tables = {"users": _stored(spark, root, "users", USERS_HOURLY),
              "songs": _stored(spark, root, "songs", SONGS_HOURLY),
              "artists": _stored(spark, root, "artists", ARTISTS_HOURLY),
              "time": _stored(spark, root, "time", TIME_HOURLY)}
    replace_table(Q.suite_report(tables, checks or HOURLY_CHECKS), f"{root}/check_report")
    report = spark.read.parquet(f"{root}/check_report")
    if stop:
        Q.enforce(report)
    n_rejected = _stored(spark, root, "quarantine", QUARANTINE).count()
    return HourlyResult(appended.select(*SONGPLAYS_HOURLY.fieldNames()), n_rejected, report)
