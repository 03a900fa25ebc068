"""Level periods and stored listener summaries."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from encore.jobs import listening
from encore.jobs.common import all_plays
from encore.operators.history import level_periods
from encore.plans.summaries import update_daily_listeners

PLAYS = "user_id long, start_time timestamp_ntz, level string"


def at(day, hour=0, second=0):
    return dt.datetime(2024, 11, day, hour, 0, second)


def test_periods_follow_late_tied_and_repeated_plays(spark):
    plays = [(1, at(3), "free"), (1, at(1), "free"), (1, at(2, 5), "paid"), (1, at(2, 5), "free"), (1, at(2, 6), "paid"),
             (1, at(1), "free"), (2, at(1), "paid"), (3, at(1), None), (None, at(1), "free"), (4, None, "free")]
    periods = level_periods(spark.createDataFrame(plays, PLAYS)).collect()
    assert sorted(map(tuple, periods), key=str) == sorted([
        (1, "free", at(1), at(2, 5)), (1, "paid", at(2, 5), at(3)), (1, "free", at(3), None), (2, "paid", at(1), None)], key=str)


def test_a_users_history_meets_in_one_task_only_as_days_and_changes(spark):
    # A made-up account that plays every second for a day, all at one level.
    plays = spark.range(86_400).select(F.expr("1 + id div 90000").alias("user_id"), F.expr(
        "timestampadd(second, id, timestamp_ntz'2024-11-01 00:00:00')").alias("start_time"), F.lit("paid").alias("level"))
    assert level_periods(plays).count() == 1
    plan = level_periods(plays)._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    # Top down: only what is left of each day is dealt by user alone.
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert [re.sub(r"#\d+L?", "", keys) for keys in dealt] == ["user_id", "user_id, day", "user_id, day, start_time"]


def test_summaries_answer_any_range_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {}
    for row in all_plays(spark, folder).where("user_id is not null").select(
            "user_id", F.to_date("start_time").alias("day")).distinct().collect():
        exact.setdefault(row.day, set()).add(row.user_id)
    days = [min(exact) + dt.timedelta(i) for i in range((max(exact) - min(exact)).days + 1)]
    found = {r.play_date: r for r in listening.active_listeners(spark, folder).collect()}
    assert sorted(found) == days
    for day in days:
        for n, estimate in zip((1, 7, 30), found[day][1:]):
            count = len(set().union(*[exact.get(day - dt.timedelta(i), set()) for i in range(n)]))
            assert abs(estimate - count) <= 0.05 * count


def test_new_plays_change_only_the_summaries_of_their_dates(spark, scratch):
    def files():
        return {os.path.join(top, name) for top, _, names in os.walk(scratch) for name in names if name.endswith(".parquet")}
    plays = lambda *rows: spark.createDataFrame([(u, t, "free") for u, t in rows], PLAYS)
    update_daily_listeners(spark, plays((1, at(1)), (2, at(2)), (3, at(2))), scratch)
    before = files()
    update_daily_listeners(spark, plays((2, at(2)), (4, at(2)), (None, at(1)), (5, at(4))), scratch)
    assert {f.split("play_date=")[1][:10] for f in before ^ files()} == {"2024-11-02", "2024-11-04"}
    counts = spark.read.parquet(scratch).select("play_date", F.hll_sketch_estimate("listeners")).collect()
    assert sorted(map(tuple, counts)) == [(dt.date(2024, 11, d), n) for d, n in ((1, 1), (2, 3), (4, 1))]
