"""What the play jobs move between tasks, and what a task holds."""

from encore.jobs import facts
from encore.operators.dedup import distinct_rows
from encore.schemas import INPUT_TABLES


def test_plays_are_not_moved_to_find_their_users(spark, scratch, capsys):
    play = {"page": "NextSong", "ts": 1_700_000_000_000, "song": "a", "artist": "b", "length": 1.5, "sessionId": 1}
    plays = [play | {"userId": "7", "gender": "F"}, play | {"userId": "8"}, play | {"userId": None}]
    for name, rows in (("play_log", plays), ("song_catalog", [])):
        full = [tuple(row.get(c) for c in INPUT_TABLES[name].fieldNames()) for row in rows]
        spark.createDataFrame(full, INPUT_TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = facts.flat_plays_table(spark, scratch)
        found.explain()
        assert "BroadcastHashJoin [user_id" in capsys.readouterr().out
        assert {(r.user_id, r.gender) for r in found.collect()} == {(7, "F"), (8, None), (None, None)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_distinct_rows_are_moved_before_they_are_compared(spark, capsys):
    rows = [(1, 0.0), (1, -0.0), (1, float("nan")), (1, float("nan")), (None, None), (None, None), (2, 0.0)]
    found = distinct_rows(spark.createDataFrame(rows, "a int, b double"))
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert found.count() == 4 and found.columns == ["a", "b"]
