"""Jobs whose row ids are open: every other column must match DuckDB, and ids must be unique."""

import pytest

from encore.jobs import facts, loads, storage
from encore.jobs.common import CATALOG_CTES, PLAYS_CTE
from oracle import compare

VALUES = "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent"


def _fact_sql(join: str, distinct: bool = False, year_month: bool = False) -> str:
    ym = (", CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month"
          if year_month else "")
    body = (f"SELECT {'DISTINCT ' if distinct else ''}p.start_time, p.user_id, p.level, l.song_id, "
            f"l.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent "
            f"FROM plays p LEFT JOIN {join}")
    return "WITH " + CATALOG_CTES + "," + PLAYS_CTE + f"\nSELECT *{ym} FROM ({body})"


RAW_LOOKUP = ("(SELECT c.song_id, c.artist_id, c.title, a.name, c.duration FROM song_catalog c "
              "JOIN artists a ON c.artist_id = a.artist_id) l")
EXACT = "ON p.song = l.title AND p.artist = l.name AND p.length = l.duration"
BY_NAME = "ON p.song = l.title AND p.artist = l.name"

CASES = [
    (facts.fact_plays_lake, _fact_sql(f"{RAW_LOOKUP} {EXACT}", year_month=True)),
    (facts.fact_plays_warehouse, _fact_sql(f"lookup l {BY_NAME}", distinct=True)),
    (loads.warehouse_star_load, _fact_sql(f"lookup l {BY_NAME}", distinct=True)),
    (loads.lake_star_build, _fact_sql(f"{RAW_LOOKUP} {EXACT}", year_month=True)),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_values_match_and_ids_are_unique(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    out = job(spark, data_dir)
    assert compare(out.drop("songplay_id"), data_dir, sql) == []
    assert out.select("songplay_id").distinct().count() == out.count()


def test_append_by_position_keeps_stored_rows_and_adds_plays(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = storage.append_fact_rows(spark, data_dir)
    sql = ("WITH " + PLAYS_CTE + "\nSELECT " + VALUES + " FROM loaded_plays UNION ALL "
           "SELECT start_time, user_id, level, NULL, NULL, sessionId, location, userAgent "
           "FROM plays")
    assert compare(out.drop("songplay_id"), data_dir, sql) == []
    assert out.select("songplay_id").distinct().count() == out.count()


def test_lake_build_keeps_every_catalog_record_and_gives_the_raw_lake_fact(spark, data_root, scratch):
    from encore.jobs.common import table
    from encore.plans import star
    data_dir = f"{data_root}/sf0.001"
    catalog = table(spark, data_dir, "song_catalog")
    built = star.lake_build(spark, catalog, table(spark, data_dir, "play_log"), scratch)
    assert spark.read.parquet(f"{scratch}/songs").count() == catalog.count()
    lake = facts.fact_plays_lake(spark, data_dir)
    assert built.drop("songplay_id").exceptAll(lake.drop("songplay_id")).count() == 0
    assert lake.drop("songplay_id").exceptAll(built.drop("songplay_id")).count() == 0


def test_command_line_stores_a_job_result(spark, data_root, scratch):
    from encore.__main__ import main
    from encore.jobs import dimensions
    data_dir = f"{data_root}/sf0.001"
    main(["dim_users", data_dir, "--out", f"{scratch}/users"])
    stored = spark.read.parquet(f"{scratch}/users")
    assert stored.exceptAll(dimensions.dim_users(spark, data_dir)).count() == 0
    assert stored.count() == dimensions.dim_users(spark, data_dir).count()
