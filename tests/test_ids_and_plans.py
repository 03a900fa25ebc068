"""Repeatable ids, physical-plan properties and rerun invariants."""

import contextlib
import hashlib
import io
from threading import Barrier

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.jobs import common, facts, loads, reports, storage
from encore.operators.dimensions import users_dim
from encore.operators.events import filter_plays
from encore.operators.facts import DENSE_ORDER, dense_ids
from encore.plans import loads as L
from encore.plans import star
from encore.schemas import USERS
from encore.sinks.parquet import write_together
from encore.sources.tables import read_parquet


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_dense_ids_match_a_global_row_number_however_partitioned(spark, small):
    fact = common.exact_fact(spark, small)
    spread = dense_ids(fact.repartition(7), DENSE_ORDER).collect()
    single = dense_ids(fact.coalesce(1), DENSE_ORDER).collect()
    assert sorted(tuple(r) for r in spread) == sorted(tuple(r) for r in single)
    order = [F.col(c).asc_nulls_first() for c in DENSE_ORDER]
    brute = fact.withColumn("songplay_id", F.row_number().over(Window.orderBy(*order)) - 1)
    assert sorted(r["songplay_id"] for r in spread) == list(range(fact.count()))
    got = {tuple(r[c] for c in ["songplay_id"] + DENSE_ORDER) for r in spread}
    want = {tuple(r[c] for c in ["songplay_id"] + DENSE_ORDER) for r in brute.collect()}
    assert got == want


def test_dense_ids_spread_a_heavily_repeated_row(spark):
    rows = [(1, "x")] * 3000 + [(i, "y") for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, v string")
    numbered = dense_ids(df, ["k", "v"], "id", start=10)
    ids = sorted(r["id"] for r in numbered.collect())
    assert ids == list(range(10, 4010))
    per_part = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_part) < 3000


def test_play_filter_reaches_the_scan(spark, small):
    plan = _plan(reports.paid_plays(spark, small))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan or \
        "EqualTo(page,NextSong)" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(reports.late_log_rows(spark, small))
    assert "ReadSchema: struct<ts:bigint,log_file:string>" in plan


def test_no_python_in_the_hot_path(spark, small):
    for job in (reports.listeners_by_decade, reports.song_monthly_trend,
                reports.unmatched_play_report, reports.match_rule_comparison):
        plan = _plan(job(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedup_is_an_aggregate_not_a_window(spark, small):
    plan = _plan(reports.listeners_by_decade(spark, small))
    assert "Window" not in plan


def test_latest_plays_of_users_are_found_without_sorting_all_plays(spark, small):
    plan = _plan(users_dim(filter_plays(common.table(spark, small, "play_log"))))
    aggregates = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert "HashAggregate" in aggregates[-1] and "ObjectHash" not in aggregates[-1]


def test_independent_tables_are_written_at_once_and_errors_are_raised(spark):
    met = Barrier(2)
    write_together(spark, lambda: met.wait(20), lambda: met.wait(20))

    def fail():
        raise ValueError("no space")
    with pytest.raises(ValueError, match="no space"):
        write_together(spark, lambda: None, fail)


def test_bucketed_join_needs_no_shuffle(spark, small):
    joined = storage.write_clustered_tables(spark, small, buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(joined.select("*"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    if "SortMergeJoin" in plan:
        assert "Exchange" not in plan


def test_lake_build_rerun_replaces(spark, small, scratch):
    catalog = common.table(spark, small, "song_catalog")
    log = common.table(spark, small, "play_log")
    first = star.lake_build(spark, catalog, log, scratch).count()
    second = star.lake_build(spark, catalog, log, scratch).count()
    assert first == second == facts.fact_plays_lake(spark, small).count()


def test_user_merge_rerun_is_stable(spark, small, scratch):
    path = L.copy_table(spark, common.table(spark, small, "known_users"), f"{scratch}/users")
    plays = common.table(spark, small, "play_log").where(F.col("page") == "NextSong")
    L.merge_users_table(spark, plays, path)
    once = sorted(tuple(r) for r in read_parquet(spark, path, USERS).collect())
    L.merge_users_table(spark, plays, path)
    twice = sorted(tuple(r) for r in read_parquet(spark, path, USERS).collect())
    assert once == twice
    assert len({r[0] for r in once}) == len(once)


def test_append_keeps_stored_rows(spark, small):
    result = loads.append_plays_continuing_ids(spark, small)
    stored = common.table(spark, small, "loaded_plays")
    assert stored.exceptAll(result).count() == 0
    assert result.exceptAll(stored).count() == common.exact_fact(spark, small).count()
    assert result.select("songplay_id").distinct().count() == result.count()


def test_hourly_rerun_adds_no_rows(spark, small, scratch):
    lines = common.table(spark, small, "log_lines")
    catalog = common.table(spark, small, "song_catalog")
    first = star.hourly_run(spark, lines, catalog, scratch)
    n = first.appended.count()
    star.hourly_run(spark, lines, catalog, scratch)
    stored = spark.read.parquet(f"{scratch}/songplays")
    assert stored.count() == n
    assert first.rejected_lines > 0


def test_bucketed_files_follow_spark_bucket_numbers(spark, scratch):
    import os
    from encore.sinks.parquet import write_clustered
    # Made-up rows: one key holds most of them.
    rows = [(1, i) for i in range(3000)] + [(k, k) for k in range(2, 200)]
    df = spark.createDataFrame(rows, "k int, v int")
    conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        write_clustered(df, "bucket_probe", f"{scratch}/probe", 4, "k")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    files = [f for f in os.listdir(f"{scratch}/probe") if f.endswith(".parquet")]
    ids = {f.split("_")[-1].split(".")[0] for f in files}
    assert ids <= {"00000", "00001", "00002", "00003"}
    assert spark.table("bucket_probe").count() == len(rows)
    hot_bucket = spark.range(1).select(F.pmod(F.hash(F.lit(1)), F.lit(4))).first()[0]
    hot_files = [f for f in files if f.split("_")[-1].split(".")[0] == f"{hot_bucket:05d}"]
    assert len(hot_files) > 1


def test_hot_song_is_split_by_adaptive_skew_join(spark):
    from encore.operators.matching import match_exact
    # Made-up plays: one song gets a third of them; the rest are spread over many songs.
    # Each row carries its own payload, as real plays do, so shuffle sizes reflect row counts.
    hot = [("Hot", "A", 100.0, hashlib.md5(str(i).encode()).hexdigest()) for i in range(12000)]
    cold = [(f"S{i % 3000}", "B", 100.0, hashlib.md5(str(-i).encode()).hexdigest())
            for i in range(24000)]
    plays = spark.createDataFrame(hot + cold, "song string, artist string, length double, "
                                              "pad string")
    songs = [("Hot", "A", 100.0, "SOHOT", "ARA")] + [
        (f"S{i}", "B", 100.0, f"SO{i}", "ARB") for i in range(3000)]
    lookup = spark.createDataFrame(songs, "title string, name string, duration double, "
                                          "song_id string, artist_id string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        matched = match_exact(plays.repartition(8), lookup)
        counts = matched.groupBy("song_id").agg(F.count(F.lit(1)).alias("count"),
                                                 F.max("pad").alias("last_pad"))
        rows = {r["song_id"]: r["count"] for r in counts.collect()}
        plan = _plan(counts)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert rows["SOHOT"] == 12000 and sum(rows.values()) == 36000
    assert "SortMergeJoin(skew=true)" in plan


def test_date_filter_prunes_fact_folders(spark, small, scratch):
    from encore.plans.loads import FACT_BY_DATE
    from encore.sinks.parquet import write_partitioned
    fact = common.exact_fact(spark, small).withColumn("play_date", F.to_date("start_time"))
    write_partitioned(fact.withColumn("songplay_id", F.lit(None).cast("long")),
                      f"{scratch}/fact", "play_date", id_col="songplay_id")
    stored = read_parquet(spark, f"{scratch}/fact", FACT_BY_DATE)
    week = stored.where(F.col("play_date").between("2024-11-01", "2024-11-07"))
    plan = _plan(week)
    assert "PartitionFilters: [isnotnull(play_date" in plan
    assert week.count() == fact.where(F.col("play_date").between("2024-11-01", "2024-11-07")).count()
