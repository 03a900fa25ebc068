"""Listening reports over the star schema and catalog/log health reports.

Distinct-listener counts are computed in two aggregation levels: first per
(group, user), which Spark combines map-side so a very active user shrinks to
one row per partition before any shuffle, then per group.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.time import month_start
from encore.operators.events import late_rows
from encore.sinks.scratch import cut_lineage

def _listeners_and_plays(rows: DataFrame, group_cols, exact: bool = True) -> DataFrame:
    """Per group: distinct non-NULL user_id (exact or approximate) and row count."""
    if not exact:
        return rows.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("plays"),
            F.approx_count_distinct("user_id", 0.01).cast("double").alias("listeners"))
    per_user = rows.groupBy(*group_cols, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*group_cols).agg(
        F.count("user_id").alias("listeners"), F.sum("_n").cast("bigint").alias("plays"))


def listeners_by_decade(rows: DataFrame, exact: bool = True) -> DataFrame:
    """Per release decade of matched plays with a known song year (> 0): listeners and plays.

    ``rows`` are matched plays carrying ``user_id`` and the kept song's ``year``.
    """
    rows = (rows.where(F.col("year") > 0)
            .withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int")))
    out = _listeners_and_plays(rows, ["decade"], exact)
    return out.select("decade", "listeners", "plays") if exact else out.select(
        "decade", "plays", "listeners")


def short_song_listeners(rows: DataFrame, max_seconds: float = 120.0):
    """Listeners and plays of matched songs shorter than ``max_seconds``.

    ``rows`` are matched plays carrying ``user_id`` and the song's ``duration``.
    """
    rows = rows.where(F.col("song_id").isNotNull() & (F.col("duration") < max_seconds))
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.agg(F.count("user_id").alias("listeners"),
                        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("plays"))


def listeners_by_hour(plays: DataFrame, exact: bool = True) -> DataFrame:
    """Per UTC hour of ``start_time``: listeners and plays, ranked by listeners when exact."""
    rows = plays.withColumn("hour", F.hour("start_time").cast("int"))
    out = _listeners_and_plays(rows, ["hour"], exact)
    if not exact:
        return out.select("hour", "plays", "listeners")
    # At most 24 rows: ranking them on one task is bounded work.
    by_listeners = Window.orderBy(F.col("listeners").desc())
    return out.select("hour", "listeners", "plays",
                      F.rank().over(by_listeners).cast("int").alias("rank"))


def song_monthly_trend(fact: DataFrame) -> DataFrame:
    """Matched plays per song and month over a gap-free month range, with the change.

    Each song with a matched play gets every month between the first and last
    month of all matched plays (a month without plays counts 0).

    The per-song monthly counts (far fewer rows than plays) are checkpointed,
    so the plays are scanned once; the range bounds are scalar subqueries over
    that checkpoint and each song's months are generated from them.
    """
    matched = fact.where(F.col("song_id").isNotNull()).withColumn(
        "month", month_start("start_time"))
    counts = cut_lineage(matched.groupBy("song_id", "month").agg(
        F.count(F.lit(1)).alias("plays")))
    lo = counts.agg(F.min("month")).scalar()
    hi = counts.agg(F.max("month")).scalar()
    months = F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    grid = counts.select("song_id").distinct().select("song_id", F.explode(months).alias("month"))
    full = grid.join(counts, ["song_id", "month"], "left").withColumn(
        "plays", F.coalesce("plays", F.lit(0)).cast("bigint"))
    # Windows hold one song's months: bounded by the month range, not by play volume.
    w = Window.partitionBy("song_id").orderBy("month")
    prev = F.lag("plays").over(w)
    return full.select("song_id", "month", "plays", prev.alias("prev_plays"),
                       (F.col("plays") - prev).alias("change"))


def listener_demographics(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Per (gender of the user's latest play, level at play time): listeners and plays.

    Plays are first counted per (user, level), combined map-side, so the join
    to users carries about two rows per user instead of one per play. Plays
    without a user id keep a NULL gender and still count as plays.
    """
    per_user = plays.groupBy("user_id", "level").agg(F.count(F.lit(1)).alias("_n"))
    rows = per_user.join(users.select("user_id", "gender"), "user_id", "left")
    return rows.groupBy("gender", "level").agg(
        F.count("user_id").alias("listeners"), F.sum("_n").cast("bigint").alias("plays")
    ).select("gender", "level", "listeners", "plays")


def unmatched_reasons(unmatched: DataFrame, songs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Why unmatched plays missed: ``no_title``, ``artist_differs`` or ``duration_differs``.

    Unmatched plays are counted per (song, artist) first, and the probes are
    distinct keys (titles; title and artist-name pairs), so the joins see one
    row per pair and never fan out.
    """
    per_pair = unmatched.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("_n"))
    titles = songs.select(F.col("title").alias("song")).distinct().withColumn("_t", F.lit(True))
    pairs = (lookup.select(F.col("title").alias("song"), F.col("name").alias("artist"))
             .distinct().withColumn("_p", F.lit(True)))
    probed = per_pair.join(titles, "song", "left").join(pairs, ["song", "artist"], "left")
    reason = (F.when(F.col("_t").isNull(), F.lit("no_title"))
              .when(F.col("_p").isNull(), F.lit("artist_differs"))
              .otherwise(F.lit("duration_differs")))
    return probed.groupBy(reason.alias("reason")).agg(
        F.sum("_n").cast("bigint").alias("plays"),
        F.count_if(F.col("song").isNotNull() & F.col("artist").isNotNull()).alias("pairs"))


def rule_counts(plays: DataFrame, targets: DataFrame, pairs, rule: str) -> DataFrame:
    """(rule, fact_rows, matched_rows) of a left match rule, computed on distinct play keys.

    Under a plain left equi-join a play yields max(1, m) rows, m of them
    matched, where m is the number of target rows sharing its keys. Plays are
    counted per key and targets per key, so the join runs on distinct keys
    rather than on every play.
    """
    play_keys = [p for p, _ in pairs]
    per_key = plays.groupBy(*play_keys).agg(F.count(F.lit(1)).alias("_plays"))
    target = targets.groupBy(*[F.col(t).alias(p) for p, t in pairs]).agg(
        F.count(F.lit(1)).alias("_m"))
    cond = [per_key[p] == target[p] for p in play_keys]
    joined = per_key.join(target, cond, "left").select(
        per_key["_plays"], F.coalesce(target["_m"], F.lit(0)).alias("_m"))
    return joined.agg(
        F.lit(rule).alias("rule"),
        F.coalesce(F.sum(F.col("_plays") * F.greatest(F.col("_m"), F.lit(1))), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.col("_plays") * F.col("_m")), F.lit(0)).cast("bigint").alias("matched_rows"))


def late_log_report(log: DataFrame) -> DataFrame:
    """Per daily file: rows dated before the file's date, and the largest lag in days."""
    return late_rows(log).groupBy("log_file").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("days_late").cast("int").alias("max_days_late"))


def first_keys(df: DataFrame, sort_col, text_col, n: int = 20) -> DataFrame:
    """One row: the ``n`` smallest keys as text, in ``sort_col`` order.

    Only the ``n`` smallest rows leave each partition (a top-k), so the array is
    built from at most ``n`` rows.
    """
    top = df.select(F.struct(sort_col.alias("s"), text_col.alias("t")).alias("_k")).where(
        F.col("_k.s").isNotNull()).orderBy("_k").limit(n)
    return top.agg(F.transform(F.array_sort(F.collect_list("_k")), lambda x: x["t"]).alias(
        "first_keys"))


def overview_row(name: str, df: DataFrame, sort_col, text_col, n: int = 20) -> DataFrame:
    """(table_name, row_count, first_keys) for one table.

    The count and the key list are two one-row aggregates; a union and a
    group-by on the table name puts them side by side.
    """
    count = df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count",
        F.lit(None).cast("array<string>").alias("first_keys"))
    keys = first_keys(df, sort_col, text_col, n).select(
        F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("row_count"),
        "first_keys")
    return count.unionByName(keys).groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.coalesce(F.max("first_keys"), F.array().cast("array<string>")).alias("first_keys"))


def column_counts(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, n): the row count as ``*`` and each column's non-NULL count."""
    aggs = [F.count(F.lit(1)).alias("_c0")] + [
        F.count(F.col(c)).alias(f"_c{i + 1}") for i, c in enumerate(df.columns)]
    names = ["*"] + df.columns
    stack = ", ".join(f"'{c}', _c{i}" for i, c in enumerate(names))
    return (df.agg(*aggs).selectExpr(f"stack({len(names)}, {stack}) as (column_name, n)")
            .select(F.lit(name).alias("table_name"), "column_name",
                    F.col("n").cast("bigint").alias("n")))


def union_all(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def location_region(location) -> Column:
    """Region code of a free-text location such as ``Town, XX`` or `` Town XX ``.

    Spaces are trimmed and runs of white space collapsed; a trailing
    two-letter word (after a comma or space) is the region, upper-cased.
    Anything else, including NULL and ``''``, gives ``unknown``.
    """
    text = F.trim(F.regexp_replace(location, r"\s+", " "))
    code = F.upper(F.regexp_extract(text, r"[ ,]([A-Za-z]{2})$", 1))
    return F.when(code == "", F.lit("unknown")).otherwise(code)


def artist_regions(artists: DataFrame) -> DataFrame:
    """(artist_id, name, region): each artist's region, computed once per artist, not per play."""
    return artists.select("artist_id", "name",
                          F.coalesce(location_region(F.col("location")),
                                     F.lit("unknown")).alias("region"))


def plays_by_region(rows: DataFrame) -> DataFrame:
    """Plays and distinct listeners per region; ``rows`` carry ``user_id`` and ``region``."""
    return _listeners_and_plays(rows, ["region"]).select("region", "listeners", "plays")


def weekly_pattern(plays: DataFrame, sunday: int = 0) -> DataFrame:
    """Plays and distinct listeners per (weekday, hour) of the UTC play time."""
    rows = (plays.withColumn("weekday", (F.dayofweek("start_time") - (1 - sunday)).cast("int"))
            .withColumn("hour", F.hour("start_time").cast("int")))
    return _listeners_and_plays(rows, ["weekday", "hour"]).select(
        "weekday", "hour", "listeners", "plays")
