"""Small hand-built catalog and log rows that pin down the match, dedup and time rules.

All names, ids and times below are made up for the tests.
"""

import hashlib

import pytest
from pyspark.sql import functions as F

from encore.operators import catalog as C
from encore.operators.dimensions import time_dim, users_dim
from encore.operators.events import filter_plays
from encore.operators.facts import fact_values, hourly_fact_values
from encore.operators.matching import match_by_name, match_exact, match_rounded
from encore.schemas import PLAY_LOG, SONG_CATALOG

CATALOG = [
    # song_id, title, duration, year, num_songs, artist_id, lat, lon, location, name, file
    ("S1", "Dawn", 200.25, 1965, 1, "A1", None, None, "Oslo", "Ada", "a/b/c/S1.json"),
    ("S1", "Dawn", 200.25, 1965, 1, "A1", None, None, "Oslo", "Ada", "a/b/c/S1.json"),
    ("S2", "Dawn", 110.5, 0, 1, "A1", None, None, None, "Ada", "a/b/c/S2.json"),
    ("S3", "Dusk", 180.0, 1999, 1, "A2", None, None, None, "Bo", "a/b/c/S3.json"),
    ("S4", "Noon", 240.0, 2001, 1, "A2", None, None, None, "Bo Trio", "a/b/c/S4.json"),
]


def _event(ts, user, level, session, page, song, artist, length):
    # artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
    # method, page, registration, sessionId, song, status, ts, userAgent, userId, log_file
    return (artist, "Logged In", f"F{user}", "F", 0, f"L{user}", length, level, "Town, XX",
            "PUT", page, None, session, song, 200, ts, "agent", user, "2023/01/2023-01-01-events.json")


LOG = [
    _event(1672531200100, "1", "free", 10, "NextSong", "Dawn", "Ada", 200.25),
    _event(1672531200900, "1", "free", 10, "NextSong", "Dawn", "Ada", 200.25),
    _event(1672617600000, "1", "paid", 11, "NextSong", "Dawn", "Ada", 200.4),
    _event(1672617660000, "2", "free", 20, "NextSong", "Noon", "Bo Trio", 240.0),
    _event(1675209599999, "2", "free", 21, "NextSong", "Ghost", "Nobody", 99.0),
    _event(1675209600000, "2", "free", 21, "Home", None, None, None),
    _event(1675209601000, "", "free", 30, "Login", None, None, None),
    _event(1675209602000, "3", "free", 31, "Home", None, None, None),
    _event(1675209603000, "4", "free", 32, "nextsong", "Dawn", "Ada", 200.25),
    _event(1675209604000, "4", "free", 32, "NextSong ", "Dawn", "Ada", 200.25),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, SONG_CATALOG)


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, PLAY_LOG)


def _rows_matched(df):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count("song_id").alias("m")).first()
    return r["n"], r["m"]


def test_only_exact_next_song_is_a_play(log):
    assert filter_plays(log).count() == 5


def test_songs_dedup_and_lake_projection(catalog):
    assert C.songs_dim(catalog).count() == 4
    assert C.songs_dim(catalog, dedup=False).count() == 5


def test_artists_keep_smallest_record(catalog):
    got = {r["artist_id"]: (r["name"], r["location"]) for r in C.artists_dim(catalog).collect()}
    assert got == {"A1": ("Ada", "Oslo"), "A2": ("Bo", None)}


def test_users_take_latest_play(log):
    got = {r["user_id"]: r["level"] for r in users_dim(filter_plays(log)).collect()}
    assert got == {1: "paid", 2: "free"}


def test_time_truncates_before_dedup_and_numbers_sunday_zero(log):
    t = time_dim(filter_plays(log))
    assert t.count() == 4
    first = t.orderBy("start_time").first()
    assert (first["weekday"], first["week"], first["year"]) == (0, 52, 2023)
    assert time_dim(filter_plays(log), sunday=1).orderBy("start_time").first()["weekday"] == 1


def test_last_millisecond_stays_in_its_second(log):
    t = time_dim(filter_plays(log)).orderBy(F.col("start_time").desc()).first()
    assert str(t["start_time"]) == "2023-01-31 23:59:59"


def test_match_rules_fan_out(catalog, log):
    plays = filter_plays(log)
    lookup = C.catalog_lookup(catalog)
    assert _rows_matched(match_exact(plays, lookup)) == (5, 2)
    assert _rows_matched(match_exact(plays, C.catalog_lookup(catalog, dedup_songs=False))) == (7, 4)
    assert _rows_matched(match_by_name(plays, lookup)) == (8, 6)
    assert _rows_matched(fact_values(match_by_name(plays, lookup)).distinct()) == (6, 4)
    rounded = match_rounded(plays, catalog)
    assert _rows_matched(rounded) == (8, 7)
    keys = hourly_fact_values(rounded).select("songplay_id").distinct().count()
    assert keys == 4


def _keys(catalog, log):
    rows = hourly_fact_values(match_rounded(filter_plays(log), catalog)).select(
        "session_id", "start_time", "songplay_id").distinct().orderBy("session_id", "start_time")
    return [tuple(r) for r in rows.collect()]


def test_results_do_not_depend_on_session_time_zone(spark, catalog, log):
    before_time = [tuple(r) for r in time_dim(filter_plays(log)).orderBy("start_time").collect()]
    before_keys = _keys(catalog, log)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after_time = [tuple(r) for r in time_dim(filter_plays(log)).orderBy("start_time").collect()]
        after_keys = _keys(catalog, log)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before_time == after_time
    assert before_keys == after_keys


def test_hash_key_is_md5_of_session_and_start_text(catalog, log):
    session, start, key = _keys(catalog, log)[0]
    text = f"{session}{start:%Y-%m-%d %H:%M:%S}"
    assert key == hashlib.md5(text.encode()).hexdigest()
    assert text == "102023-01-01 00:00:00"


def test_play_date_range_on_raw_milliseconds(spark, log):
    from encore.operators.events import in_play_dates
    got = sorted(r["ts"] for r in log.where(in_play_dates("2023-01-02", "2023-01-31")).collect())
    assert got == [1672617600000, 1672617660000, 1675209599999]
