"""Report building blocks on a few made-up rows, with results worked out by hand."""

from pyspark.sql import functions as F

from encore.operators.reports import first_keys, late_log_report, rule_counts

NOON_NOV_1, NOON_NOV_3 = 1730462400000, 1730635200000


def test_late_rows_count_per_file_with_the_largest_lag(spark):
    third, second = "2024/11/2024-11-03-events.json", "2024/11/2024-11-02-events.json"
    rows = [(third, NOON_NOV_1), (third, NOON_NOV_1), (third, NOON_NOV_3), (second, NOON_NOV_1),
            (second, NOON_NOV_3), (second, None), ("no-date.json", NOON_NOV_1), (None, NOON_NOV_1)]
    log = spark.createDataFrame(rows, "log_file string, ts long")
    assert sorted(tuple(r) for r in late_log_report(log).collect()) == [(second, 1, 1), (third, 2, 2)]
    assert late_log_report(log.limit(0)).count() == 0


def test_rule_counts_multiply_repeated_plays_and_targets(spark):
    plays = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "x")], "song string, artist string")
    targets = spark.createDataFrame([("a", "x")] * 3 + [(None, "x"), ("c", "z")], "title string, name string")
    pairs = [("song", "title"), ("artist", "name")]
    # Two plays match three targets each; the other two match none and keep one row.
    assert [tuple(r) for r in rule_counts(plays, targets, pairs, "name").collect()] == [("name", 8, 6)]
    assert [tuple(r) for r in rule_counts(plays.limit(0), targets, pairs, "name").collect()] == [("name", 0, 0)]


def test_first_keys_sorts_keeps_ties_and_skips_nulls(spark):
    keys = spark.createDataFrame([(3,), (1,), (None,), (2,), (1,)], "k long")
    text = F.col("k").cast("string")
    assert first_keys(keys, F.col("k"), text, 3).first().first_keys == ["1", "1", "2"]
    assert first_keys(keys.limit(0), F.col("k"), text, 3).first().first_keys == []
