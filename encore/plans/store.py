"""Loads of a whole store whose tables change together (see :mod:`encore.sinks.store`)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.keys import user_id_long
from encore.functions.time import epoch_ms_to_timestamp
from encore.operators import quality as Q
from encore.operators.catalog import artists_dim, song_lookup, songs_dim
from encore.operators.dimensions import merge_users, time_dim_from_start_times
from encore.operators.events import filter_plays
from encore.operators.facts import fact_values
from encore.operators.matching import match_exact
from encore.plans.loads import max_value
from encore.plans.star import HOURLY_CHECKS
from encore.schemas import ARTISTS, FACT_VALUE_COLUMNS, PLAY_LOG, SONGPLAYS, SONGS, TIME, USERS
from encore.sinks.scratch import cut_lineage
from encore.sinks.store import is_published, publish, read_store, write_aside

STORE_TABLES = {"songs": SONGS, "artists": ARTISTS, "users": USERS, "time": TIME, "songplays": SONGPLAYS}
REMOVED_PLAYS = T.StructType([*SONGPLAYS.fields, T.StructField("kept_id", T.LongType(), True)])


def roll_forward(spark: SparkSession, root: str, load: str, catalog: DataFrame, log: DataFrame) -> None:
    """Adds a period to the store: its plays, their users and start times, and the catalog as it is now.

    Stored plays are neither read whole nor rewritten: new ones take ids above the largest
    stored one and lie in a folder of their own. Users take the values of their latest play,
    others stay. Readers see all five tables change at once. A load of this name that is
    complete is not repeated; one that stopped half-way starts again from the old state.
    """
    if is_published(spark, root, load):
        return
    stored = {name: read_store(spark, root, name, schema) for name, schema in STORE_TABLES.items()}
    plays = filter_plays(log)
    songs, artists = songs_dim(catalog), artists_dim(catalog)
    facts = fact_values(match_exact(plays, song_lookup(songs, artists)))
    first_id = max_value(stored["songplays"], "songplay_id") + 1
    # The ids are given in the writing tasks, after the last shuffle.
    new_plays = write_aside(facts.select((F.lit(first_id) + F.monotonically_increasing_id()).alias("songplay_id"), *facts.columns),
                            root, "songplays")
    starts = spark.read.schema(SONGPLAYS).parquet(f"{root}/{new_plays}").select("start_time")
    if stored["time"].isEmpty():
        starts = starts.unionByName(stored["songplays"].select("start_time"))
    new_times = time_dim_from_start_times(starts).join(stored["time"].select("start_time"), "start_time", "left_anti")
    dimensions = {"songs": songs, "artists": artists, "users": merge_users(stored["users"], plays)}
    publish(spark, root, load, {name: write_aside(rows, root, name) for name, rows in dimensions.items()},
            {"songplays": new_plays, "time": write_aside(new_times, root, "time")})


def table_sizes(spark: SparkSession, root: str, before: str, after: str) -> DataFrame:
    """(table_name, rows_before, rows_after): the store's tables after two loads."""
    def counts(load: str, column: str) -> DataFrame:
        sizes = None
        for name, schema in STORE_TABLES.items():
            size = read_store(spark, root, name, schema, load).agg(F.count(F.lit(1)).alias(column)).select(
                F.lit(name).alias("table_name"), column)
            sizes = size if sizes is None else sizes.unionByName(size)
        return sizes

    return counts(before, "rows_before").join(counts(after, "rows_after"), "table_name")


def repeated_plays(fact: DataFrame) -> DataFrame:
    """The rows that repeat an earlier one in all columns but the id, with the id that stays (``kept_id``).

    Only hashes of all rows are shuffled. Rows whose hash repeats are few; their values are
    compared, NULL equal to NULL, in an aggregate, so many copies of one play don't meet in a task.
    """
    content = F.xxhash64(*FACT_VALUE_COLUMNS)
    repeated = (fact.groupBy(content.alias("content")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("content"))
    doubtful = cut_lineage(fact.withColumn("content", content).join(repeated, "content", "left_semi"))
    first = doubtful.groupBy("content", *FACT_VALUE_COLUMNS).agg(F.min("songplay_id").alias("kept_id"))
    kept = first.select(F.col("content").alias("_content"), F.struct(*FACT_VALUE_COLUMNS).alias("_values"), "kept_id")
    same = (F.col("content") == F.col("_content")) & F.struct(*FACT_VALUE_COLUMNS).eqNullSafe(F.col("_values"))
    return doubtful.join(kept, same & (F.col("songplay_id") != F.col("kept_id"))).select(*REMOVED_PLAYS.fieldNames())


def repair_plays(spark: SparkSession, root: str, load: str) -> None:
    """Removes the copies that repeated loads left in the store's fact; each play keeps its first id.

    The removed rows go to the table ``removed_plays``, each with the id of the row that stays,
    so that other tables can follow. Readers see the fact and that table change together.
    """
    if is_published(spark, root, load):
        return
    fact = read_store(spark, root, "songplays", SONGPLAYS)
    folder = write_aside(repeated_plays(fact), root, "removed_plays")
    removed = spark.read.schema(REMOVED_PLAYS).parquet(f"{root}/{folder}")
    left = fact.join(removed.select("songplay_id"), "songplay_id", "left_anti").select(*SONGPLAYS.fieldNames())
    publish(spark, root, load, {"songplays": write_aside(left, root, "songplays")}, {"removed_plays": folder})


def publish_checked(spark: SparkSession, root: str, load: str, tables: dict, checks=HOURLY_CHECKS) -> dict:
    """Replaces each table whose checks all pass; returns the first failed check of the others, by table.

    The new versions are written aside and checked there, so readers never see rows that fail.
    A table that fails keeps its old rows and doesn't hold back the others.
    """
    written = {name: write_aside(rows, root, name) for name, rows in tables.items()}
    stored = {name: spark.read.schema(STORE_TABLES[name]).parquet(f"{root}/{folder}") for name, folder in written.items()}
    report = Q.suite_report(stored, [check for check in checks if check.table in tables])
    # One row for each declared check.
    failed = {}
    for row in report.where(~F.col("passed")).orderBy("seq").collect():
        failed.setdefault(row.table_name, row)
    publish(spark, root, load, {name: folder for name, folder in written.items() if name not in failed})
    return failed


#: Plays with the columns that a later match needs, and the load that matched them.
WAITING_PLAYS = T.StructType([*SONGPLAYS.fields[1:], T.StructField("matched_load", T.StringType()),
                              *[PLAY_LOG[name] for name in ("song", "artist", "length")]])


def add_plays(spark: SparkSession, root: str, load: str, plays: DataFrame, catalog: DataFrame) -> None:
    """Matches plays to the catalog and adds them; those without a match wait in a table of their own.

    See :func:`match_waiting_plays`, which gives them another try.
    """
    if not is_published(spark, root, load):
        waiting = plays.select(*[F.col(c) for c in ("song", "artist", "length")], *fact_inputs())
        _match_into(spark, root, load, waiting, catalog, read_store(spark, root, "waiting_plays", WAITING_PLAYS))


def match_waiting_plays(spark: SparkSession, root: str, load: str, catalog: DataFrame) -> None:
    """Matches the waiting plays to a catalog that has grown; plays matched before are neither read nor changed."""
    if not is_published(spark, root, load):
        waiting = read_store(spark, root, "waiting_plays", WAITING_PLAYS)
        _match_into(spark, root, load, waiting.drop("song_id", "artist_id", "matched_load"), catalog)


def fact_inputs() -> list:
    """The columns that plays have before they are matched, under the fact's names."""
    return [epoch_ms_to_timestamp("ts").alias("start_time"), user_id_long("userId").alias("user_id"), "level",
            F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent")]


def _match_into(spark: SparkSession, root: str, load: str, plays: DataFrame, catalog: DataFrame, others: DataFrame = None) -> None:
    matched = match_exact(plays, song_lookup(songs_dim(catalog), artists_dim(catalog))).withColumn(
        "matched_load", F.when(F.col("song_id").isNotNull(), F.lit(load))).select(*WAITING_PLAYS.fieldNames())
    matched = cut_lineage(matched)
    left = matched.where("matched_load is null")
    publish(spark, root, load,
            {"waiting_plays": write_aside(left if others is None else left.unionByName(others), root, "waiting_plays")},
            {"matched_plays": write_aside(matched.where("matched_load is not null"), root, "matched_plays")})


def all_matched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Matched and waiting plays together, with the load that matched each."""
    both = [read_store(spark, root, name, WAITING_PLAYS) for name in ("matched_plays", "waiting_plays")]
    return both[0].unionByName(both[1]).drop("song", "artist", "length")
