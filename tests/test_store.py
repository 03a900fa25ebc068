"""A store whose tables change together: loads that stop half-way, reruns, repairs and checks."""

import pytest
from pyspark.sql import functions as F

from encore.jobs.common import table
from encore.operators.events import filter_plays, with_play_columns
from encore.plans import store
from encore.schemas import SONGPLAYS, TIME, USERS
from encore.sinks.store import folders, publish, read_store, versions, write_aside


@pytest.fixture()
def root(spark, small, scratch):
    tables = {"users": "known_users", "songplays": "loaded_plays"}
    publish(spark, scratch, "old", {name: write_aside(table(spark, small, source), scratch, name) for name, source in tables.items()})
    return scratch


def rows(df):
    return sorted(map(str, df.collect()))


def test_a_load_that_stops_leaves_the_old_store_and_can_run_again(spark, small, root, monkeypatch):
    old_plays, old_users = table(spark, small, "loaded_plays"), table(spark, small, "known_users")
    load = lambda: store.roll_forward(spark, root, "new", table(spark, small, "song_catalog"), table(spark, small, "play_log"))
    before = folders(spark, root)

    def stop(*_):
        raise RuntimeError("stopped before the switch")
    with monkeypatch.context() as patched:
        patched.setattr(store, "publish", stop)
        with pytest.raises(RuntimeError):
            load()
    assert folders(spark, root) == before
    assert rows(read_store(spark, root, "songplays", SONGPLAYS)) == rows(old_plays)

    load()
    loaded = folders(spark, root)
    load()
    assert folders(spark, root) == loaded
    plays, users, time = (read_store(spark, root, n, s) for n, s in (("songplays", SONGPLAYS), ("users", USERS), ("time", TIME)))
    assert old_plays.exceptAll(plays).isEmpty()
    assert plays.select("songplay_id").distinct().count() == plays.count() > old_plays.count()
    assert plays.join(time, "start_time", "left_anti").isEmpty() and time.count() == plays.select("start_time").distinct().count()
    log = with_play_columns(filter_plays(table(spark, small, "play_log"))).where("user_id is not null")
    assert log.join(users, "user_id", "left_anti").isEmpty() and old_users.join(users, "user_id", "left_anti").isEmpty()
    # The version before is still whole.
    assert rows(read_store(spark, root, "users", USERS, "old")) == rows(old_users)


def test_a_second_repair_removes_nothing(spark, root):
    fact = lambda: read_store(spark, root, "songplays", SONGPLAYS)
    removed = lambda: read_store(spark, root, "removed_plays", store.REMOVED_PLAYS)
    before = fact().count()
    store.repair_plays(spark, root, "repair 1")
    first, gone = rows(fact()), removed().count()
    assert gone > 0 and len(first) + gone == before
    kept = removed().select(F.col("kept_id").alias("songplay_id"), *[F.col(c).alias(f"_{c}") for c in SONGPLAYS.fieldNames()[1:]])
    same = F.expr(" and ".join(f"{c} <=> _{c}" for c in SONGPLAYS.fieldNames()[1:]))
    assert fact().join(kept, "songplay_id").where(same).count() == gone
    store.repair_plays(spark, root, "repair 2")
    assert rows(fact()) == first and removed().count() == gone


def test_a_table_that_fails_its_checks_keeps_its_rows(spark, root):
    made_up = lambda *users: spark.createDataFrame([(i, "a", "b", g, l) for i, g, l in users], USERS)
    time = spark.sql("select timestamp_ntz'2024-01-01 10:00:00' start_time, 10 hour, 1 day, 1 week, 1 month, 2024 year, 1 weekday")
    old = rows(read_store(spark, root, "users", USERS))
    failed = store.publish_checked(spark, root, "bad", {"users": made_up((1, "F", "free"), (1, "M", "paid")), "time": time})
    assert {name: row.check_name for name, row in failed.items()} == {"users": "unique"}
    assert rows(read_store(spark, root, "users", USERS)) == old and read_store(spark, root, "time", TIME).count() == 1
    assert store.publish_checked(spark, root, "good", {"users": made_up((1, "F", "free"), (2, "M", "paid"))}) == {}
    assert read_store(spark, root, "users", USERS).count() == 2
    assert [r.load for r in versions(spark, root).select("load", "sequence").distinct().orderBy("sequence").collect()] == ["old", "bad", "good"]
