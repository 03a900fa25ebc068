"""Stored daily summaries of who listened, which answer any range of dates without the plays.

A summary is a HyperLogLog sketch: it has the same bounded size whatever the number of
listeners, and sketches of several days merge into one that counts each listener once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sinks.parquet import ensure_table, replace_partitions
from encore.sinks.scratch import cut_lineage
from encore.sources.tables import read_parquet

#: 2 ** 14 registers: a sketch takes 16 KB at most, and its typical error is under 1 %.
SKETCH_BITS = 14
DAILY_LISTENERS = T.StructType([T.StructField("listeners", T.BinaryType()), T.StructField("play_date", T.DateType())])


def update_daily_listeners(spark: SparkSession, plays: DataFrame, path: str) -> None:
    """Merges plays (user_id, start_time) into the summaries at ``path``, one folder for each date.

    Only summaries of dates with new plays are read and rewritten, late plays included.
    Plays that are merged again change nothing. Plays without a user or time are left out.
    """
    ensure_table(spark, path, DAILY_LISTENERS)
    fresh = cut_lineage(plays.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
                        .groupBy(F.to_date("start_time").alias("play_date"))
                        .agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("listeners")).select("listeners", "play_date"))
    stored = read_parquet(spark, path, DAILY_LISTENERS).join(F.broadcast(fresh.select("play_date")), "play_date", "left_semi")
    merged = fresh.unionByName(stored).groupBy("play_date").agg(F.hll_union_agg("listeners").alias("listeners"))
    replace_partitions(cut_lineage(merged), path, "play_date")


def listeners_until(summaries: DataFrame, days: dict) -> DataFrame:
    """For every date from the first to the last summary: distinct listeners of the days that end with it.

    ``days`` maps result columns to a number of days, for example ``{"week_listeners": 7}``.
    Estimates are doubles; a range without plays has 0.
    """
    ends = summaries.agg(F.min("play_date").alias("first"), F.max("play_date").alias("last"))
    dates = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("play_date"))
    # Each summary counts for the dates that follow it, as far as the longest range reaches.
    ahead = summaries.select(F.col("play_date").alias("day"), "listeners", F.explode(
        F.sequence(F.lit(0), F.lit(max(days.values()) - 1))).alias("back")).withColumn("play_date", F.date_add("day", F.col("back")))
    merged = ahead.groupBy("play_date").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("listeners")))).cast("double").alias(name)
        for name, n in days.items()])
    return dates.join(merged, "play_date", "left").select("play_date", *[
        F.coalesce(name, F.lit(0.0)).alias(name) for name in days])
