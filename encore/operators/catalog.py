"""Song-catalog operators: songs and artists dimensions, the match lookup, catalog reports.

Survivor rules: a song keeps the record smallest in (title, artist_id, year,
duration) and an artist the record smallest in (artist_name, artist_location,
artist_latitude, artist_longitude), ascending with NULLs last and text in code
point order. Any record would satisfy "one row per key"; fixing the order makes
every run pick the same one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.keys import whole_number
from encore.operators.dedup import keep_first, repeated_values

SONG_ORDER = ["title", "artist_id", "year", "duration"]
ARTIST_ORDER = ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]
RECORD_ORDER = ["title", "duration", "year", "num_songs", "artist_id", "artist_latitude",
                "artist_longitude", "artist_location", "artist_name", "src_file"]


def songs_dim(catalog: DataFrame, dedup: bool = True) -> DataFrame:
    """songs(song_id, title, artist_id, year, duration).

    With ``dedup=False`` every record is projected, repeats and re-issues kept
    (the lake layout, where a repeated record later multiplies plays).
    """
    cols = ["song_id", "title", "artist_id", "year", "duration"]
    if not dedup:
        return catalog.select(*cols)
    return keep_first(catalog.select(*cols), "song_id", SONG_ORDER)


def artists_dim(catalog: DataFrame) -> DataFrame:
    """artists(artist_id, name, location, latitude, longitude), one row per artist id."""
    kept = keep_first(catalog.select("artist_id", *ARTIST_ORDER), "artist_id", ARTIST_ORDER)
    return kept.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def songs_dim_hourly(catalog: DataFrame) -> DataFrame:
    """songs with the hourly warehouse types: duration as ``decimal(18,0)``."""
    return songs_dim(catalog).withColumn("duration", whole_number("duration"))


def artists_dim_hourly(catalog: DataFrame) -> DataFrame:
    """artists with coordinates rounded half away from zero to ``decimal(18,0)``."""
    return (artists_dim(catalog)
            .withColumn("latitude", whole_number("latitude"))
            .withColumn("longitude", whole_number("longitude")))


def song_lookup(songs: DataFrame, artists: DataFrame, extra=()) -> DataFrame:
    """(song_id, artist_id, title, name, duration) for songs whose artist is known.

    ``extra`` names further song columns (such as ``year``) to carry along, so
    a report can use them without joining the songs dimension again.
    """
    return (songs.join(artists.select("artist_id", "name"), "artist_id", "inner")
            .select("song_id", "artist_id", "title", "name", "duration", *extra))


def catalog_lookup(catalog: DataFrame, dedup_songs: bool = True, extra=()) -> DataFrame:
    """The match lookup straight from catalog records."""
    return song_lookup(songs_dim(catalog, dedup=dedup_songs), artists_dim(catalog), extra)


def dedup_song_records(catalog: DataFrame) -> DataFrame:
    """One full catalog record per song_id, smallest over all columns in ``RECORD_ORDER``."""
    cols = ["song_id", "title", "duration", "year", "num_songs", "artist_id",
            "artist_latitude", "artist_longitude", "artist_location", "artist_name", "src_file"]
    return keep_first(catalog.select(*cols), "song_id", RECORD_ORDER).select(*cols)


def repeated_song_ids(catalog: DataFrame) -> DataFrame:
    """Song ids found in more than one record, with their record count ``n``."""
    return repeated_values(catalog, "song_id", "n")


def artist_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids spelled with two or more distinct names across records.

    Names are first reduced to distinct (artist, name) pairs with their record
    counts, so the per-artist list holds spellings, never records.
    """
    pairs = catalog.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("_n"))
    per_artist = pairs.groupBy("artist_id").agg(
        F.array_sort(F.collect_list("artist_name")).alias("names"),
        F.sum("_n").cast("bigint").alias("records"),
    )
    return per_artist.where(F.size("names") >= 2).select("artist_id", "names", "records")

