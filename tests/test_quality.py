"""Each data check with a passing and a failing case, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from encore.operators import quality as Q


def _one(df):
    return df.first().asDict()


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_has_data(spark):
    assert _one(Q.has_data(_col(spark, ["", None]), "t", "c"))["passed"] is True
    assert _one(Q.has_data(_col(spark, [None, None]), "t", "c"))["passed"] is False
    assert _one(Q.has_data(_col(spark, []), "t", "c"))["passed"] is False


def test_unique_counts_repeated_keys_not_rows(spark):
    r = _one(Q.repeated_count(_col(spark, [1, 1, 1, 2], "int"), "t", "c"))
    assert (r["observed"], r["passed"]) == (1, False)
    r = _one(Q.repeated_count(_col(spark, [None, None, 1], "int"), "t", "c"))
    assert (r["observed"], r["passed"]) == (0, True)


@pytest.mark.parametrize("values,equal,subset", [
    (["M", "F", "F"], True, True),
    (["M", "M"], False, True),
    (["M", "F", None], False, False),
    (["M", "F", "f"], False, False),
])
def test_value_set_modes(spark, values, equal, subset):
    df = _col(spark, values)
    assert _one(Q.value_set(df, "t", "c", ["M", "F"], "equal"))["passed"] is equal
    assert _one(Q.value_set(df, "t", "c", ["M", "F"], "subset"))["passed"] is subset


def test_value_set_counts_null_as_one_extra(spark):
    r = _one(Q.value_set(_col(spark, ["M", None, None, "x"]), "t", "c", ["M", "F"]))
    assert (r["missing"], r["extra"]) == (1, 2)


def test_column_rules_count_characters_not_bytes(spark):
    df = spark.createDataFrame([("é" * 256, None), ("a" * 257, "x")], "a string, b string")
    got = {(r["column_name"], r["rule"]): r["violations"]
           for r in Q.column_rules(df, "t", ["b"], 256).collect()}
    assert got == {("b", "not_null"): 1, ("a", "max_length_256"): 1, ("b", "max_length_256"): 0}


def test_orphans_ignore_null_keys_and_repeated_parents(spark):
    child = _col(spark, [1, 2, None, 3, 3], "int")
    parent = _col(spark, [1, 1, 2], "int")
    r = _one(Q.orphan_count(child, "c", parent, "p", "c"))
    assert (r["orphans"], r["passed"]) == (2, False)


def test_custom_check_fills_message_only_on_failure(spark):
    check = Q.CustomCheck("n", lambda s: _col(s, [1, 2, 3], "int").agg(F.count("c")), 3,
                          "found {observed}")
    assert _one(check.report(spark))["message"] is None
    bad = Q.CustomCheck("n", lambda s: _col(s, [1], "int").agg(F.count("c")), 3, "found {observed}")
    r = _one(bad.report(spark))
    assert (r["passed"], r["message"]) == (False, "found 1")


def test_suite_raises_at_first_failure_in_declared_order(spark):
    tables = {"a": _col(spark, [1, 1], "int"), "b": _col(spark, [None], "int")}
    checks = [Q.SuiteCheck("a", "has_data", "c"), Q.SuiteCheck("b", "has_data", "c"),
              Q.SuiteCheck("a", "unique", "c")]
    report = Q.suite_report(tables, checks)
    assert [r["passed"] for r in report.orderBy("seq").collect()] == [True, False, False]
    with pytest.raises(Q.DataCheckFailed, match="data check 2 failed"):
        Q.enforce(report)


def test_conformance_fails_the_load_on_a_bad_value(spark):
    from encore.jobs.staging import conform_events
    from encore.schemas import PLAY_LOG
    # Made-up rows: the second carries a user id that is not a number.
    good = (None, "Logged In", "A", "F", 0, "B", 1.5, "free", "X", "PUT", "Home", None, 1, None,
            200, 1000, "agent", "12", "2024/10/2024-10-01-events.json")
    bad = good[:17] + ("12x",) + good[18:]
    assert conform_events(spark.createDataFrame([good], PLAY_LOG)).first()["userId"] == 12
    with pytest.raises(Exception):
        conform_events(spark.createDataFrame([good, bad], PLAY_LOG)).collect()


def test_command_line_lists_every_registered_job_module(capsys):
    from encore.__main__ import available_jobs, main
    jobs = available_jobs()
    assert {"listeners_by_decade", "lake_star_build", "check_suite"} <= set(jobs)
    main(["--list"])
    assert "dim_users" in capsys.readouterr().out


def test_sized_conf_scales_partitions_with_input():
    from encore.session import sized_conf
    big = sized_conf(100 << 40, 4000)
    assert int(big["spark.sql.shuffle.partitions"]) == 12000
    assert (100 << 40) // int(big["spark.sql.files.maxPartitionBytes"]) * 12000 < 1e9
    assert int(sized_conf(100 << 40, 4000, 50 << 40)["spark.sql.shuffle.partitions"]) == 51200
    small = sized_conf(1 << 20, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


def test_any_per_key_keeps_one_row_per_key(spark):
    from encore.operators.dedup import any_per_key
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")],
                               "k int, v string")
    keys = [r["k"] for r in any_per_key(df, "k").collect()]
    assert sorted(keys, key=lambda k: (k is None, k or 0)) == [1, 2, None]


def test_sorted_write_orders_each_file(spark, scratch):
    import pyarrow.parquet as pq
    import glob
    from encore.sinks.parquet import write_sorted
    df = spark.createDataFrame([(f"n{i % 97:03d}", i) for i in range(2000)], "name string, i int")
    write_sorted(df.repartition(4), f"{scratch}/sorted", "name")
    for f in glob.glob(f"{scratch}/sorted/*.parquet"):
        names = pq.read_table(f, columns=["name"])["name"].to_pylist()
        assert names == sorted(names)
