"""Catalog match rules: attach song_id and artist_id to plays.

Each rule is a left equi-join, so unmatched plays stay once with NULL ids and a
play matching several catalog rows fans out to one row per match. NULL keys
never match (plain ``=``, not null-safe).

* ``exact``   title = song, kept artist name = artist, duration = length
* ``name``    title = song, kept artist name = artist (every recording matches)
* ``rounded`` raw catalog records: title = song, the record's own artist_name =
  artist, and durations equal after rounding to whole seconds

* ``nearest`` (:func:`match_nearest`) raw records, the one closest in duration for each play

The lookup side grows with the catalog, so no broadcast is forced: Spark
broadcasts it when its measured size is under the broadcast threshold, and
otherwise sort-merge joins with adaptive skew splitting for hot songs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.keys import whole_number
from encore.operators.catalog import catalog_lookup

RULES = ("exact", "name", "rounded")


def _attach(plays: DataFrame, lookup: DataFrame, pairs, carry=()) -> DataFrame:
    cond = [plays[p] == lookup[l] for p, l in pairs]
    joined = plays.join(lookup, cond, "left")
    return joined.select(*[plays[c] for c in plays.columns], lookup["_song_id"].alias("song_id"),
                         lookup["_artist_id"].alias("artist_id"),
                         *[lookup[f"_c_{c}"].alias(c) for c in carry])


def match_exact(plays: DataFrame, lookup: DataFrame, carry=()) -> DataFrame:
    """Plays with ids where title, kept artist name and duration agree exactly.

    ``carry`` names extra lookup columns to attach (NULL for unmatched plays).
    """
    lk = lookup.select(F.col("title").alias("_title"), F.col("name").alias("_name"),
                       F.col("duration").alias("_duration"),
                       F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"),
                       *[F.col(c).alias(f"_c_{c}") for c in carry])
    return _attach(plays, lk, [("song", "_title"), ("artist", "_name"), ("length", "_duration")],
                   carry)


def match_by_name(plays: DataFrame, lookup: DataFrame) -> DataFrame:
    """Plays with ids of every kept song whose title and artist name agree; duration ignored."""
    lk = lookup.select(F.col("title").alias("_title"), F.col("name").alias("_name"),
                       F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"))
    return _attach(plays, lk, [("song", "_title"), ("artist", "_name")])


def match_rounded(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matched to raw catalog records on title, record artist name and rounded duration.

    Records are not deduplicated, so a repeated record gives a repeated row.
    """
    lk = catalog.select(F.col("title").alias("_title"), F.col("artist_name").alias("_name"),
                        whole_number("duration").alias("_duration_whole"),
                        F.col("song_id").alias("_song_id"), F.col("artist_id").alias("_artist_id"))
    keyed = plays.withColumn("_length_whole", whole_number("length"))
    out = _attach(keyed, lk, [("song", "_title"), ("artist", "_name"),
                              ("_length_whole", "_duration_whole")])
    return out.drop("_length_whole")


def match_nearest(plays: DataFrame, catalog: DataFrame, within: float = 1.0) -> DataFrame:
    """Plays with song_id, artist_id, duration and distance of the one record closest in duration.

    Records count with equal title and artist name and a duration at most ``within`` seconds off;
    ties go to the smallest (song_id, artist_id, duration). Plays without one keep NULLs, and
    every play gives one row.

    Durations are filed in bins as wide as ``within``, so a play's candidates lie in its own bin or
    next to it and a title with very many recordings isn't compared whole. Plays that agree in song,
    artist and length are matched once.
    """
    bin_of = lambda seconds: F.floor(seconds / within)
    records = catalog.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.struct("song_id", "artist_id", "duration").alias("record"),
        F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda step: bin_of(F.col("duration")) + step)).alias("bin")).distinct()
    keys = plays.select("song", "artist", "length").distinct().withColumn("bin", bin_of(F.col("length")))
    distance = F.abs(F.col("length") - F.col("record.duration"))
    best = (keys.join(records, ["song", "artist", "bin"]).where(distance <= within).groupBy("song", "artist", "length")
            .agg(F.min(F.struct(distance.alias("distance"), "record")).alias("best")))
    best = best.select(*[F.col(c).alias(f"_{c}") for c in ("song", "artist", "length")], "best")
    same = [plays[c] == best[f"_{c}"] for c in ("song", "artist", "length")]
    return plays.join(best, same, "left").select(
        *[plays[c] for c in plays.columns], "best.record.song_id", "best.record.artist_id", "best.record.duration", "best.distance")


def match_plays(plays: DataFrame, catalog: DataFrame, rule: str = "exact",
                dedup_songs: bool = True) -> DataFrame:
    """Apply one of the named match rules against catalog records."""
    if rule == "exact":
        return match_exact(plays, catalog_lookup(catalog, dedup_songs))
    if rule == "name":
        return match_by_name(plays, catalog_lookup(catalog, dedup_songs))
    if rule == "rounded":
        return match_rounded(plays, catalog)
    raise ValueError(f"unknown match rule {rule!r}; expected one of {RULES}")
