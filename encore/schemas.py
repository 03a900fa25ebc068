"""Declared schemas of the input tables, the staging tables and the star schema.

Readers apply these instead of inferring, so a load never depends on what a
sample of the data happens to contain.
"""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
NTZ = T.TimestampNTZType()
WHOLE = T.DecimalType(18, 0)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The raw event log as delivered: the 18 event fields plus the daily file name.
PLAY_LOG = _struct(
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S), ("log_file", S),
)

# The 18 event fields in declared order, with the types staging produces.
EVENT_FIELDS = [
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", L), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", L),
]
STAGED_EVENTS = _struct(("log_file", S), ("line_no", I), *EVENT_FIELDS)

# Raw log text, one row per line of a daily file.
LOG_LINES = _struct(("log_file", S), ("line_no", I), ("line", S))

# One catalog record per JSON file.
CATALOG_FIELDS = [
    ("song_id", S), ("title", S), ("duration", D), ("year", I), ("num_songs", I),
    ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S),
]
STAGED_SONGS = _struct(*CATALOG_FIELDS)
SONG_CATALOG = _struct(*CATALOG_FIELDS, ("src_file", S))

# Star schema, canonical types.
SONGPLAYS = _struct(
    ("songplay_id", L), ("start_time", NTZ), ("user_id", L), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", L), ("location", S), ("user_agent", S),
)
FACT_COLUMNS = [f.name for f in SONGPLAYS.fields]
FACT_VALUE_COLUMNS = FACT_COLUMNS[1:]
SONGPLAYS_BY_MONTH = _struct(*[(f.name, f.dataType) for f in SONGPLAYS.fields],
                             ("year", I), ("month", I))
USERS = _struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
ARTISTS = _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D))
TIME = _struct(("start_time", NTZ), ("hour", I), ("day", I), ("week", I), ("month", I),
               ("year", I), ("weekday", I))

# Hourly warehouse flavour: text key, int ids, whole-number decimals, text month/weekday.
SONGPLAYS_HOURLY = _struct(
    ("songplay_id", S), ("start_time", NTZ), ("user_id", I), ("level", S), ("song_id", S),
    ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
)
SONGS_HOURLY = _struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I),
                       ("duration", WHOLE))
ARTISTS_HOURLY = _struct(("artist_id", S), ("name", S), ("location", S), ("latitude", WHOLE),
                         ("longitude", WHOLE))
TIME_HOURLY = _struct(("start_time", NTZ), ("hour", I), ("day", I), ("week", I), ("month", S),
                      ("year", I), ("weekday", S))
USERS_HOURLY = _struct(("user_id", I), ("first_name", S), ("last_name", S), ("gender", S),
                       ("level", S))

# Tables stored by earlier loads.
KNOWN_USERS = USERS
LOADED_PLAYS = SONGPLAYS

INPUT_TABLES = {
    "song_catalog": SONG_CATALOG,
    "play_log": PLAY_LOG,
    "log_lines": LOG_LINES,
    "known_users": KNOWN_USERS,
    "loaded_plays": LOADED_PLAYS,
}
