"""Layouts that keep the cost of a lookup or a load on the rows it concerns."""

import datetime as dt
import os
import re
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore.jobs import storage
from encore.jobs.common import table
from encore.operators.facts import dense_ids
from encore.plans import star
from encore.schemas import USERS
from encore.sinks.parquet import write_interleaved, write_partitioned, round_trip
from encore.sources.small_files import read_small_folders
from encore.sources.tables import read_parquet
from encore.streaming.loads import merge_latest_users


def files(folder) -> set:
    return {os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_filters_on_either_key_skip_most_row_groups(spark, data_root, scratch):
    plays = table(spark, f"{data_root}/sf0.01", "loaded_plays")
    write_interleaved(plays, scratch, ["user_id", "start_time"], 64)
    assert spark.read.parquet(scratch).drop("part").exceptAll(plays).isEmpty()
    groups = []
    for file in files(scratch):
        meta = pq.ParquetFile(file).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        groups += [(g.num_rows, {n: g.column(names.index(n)).statistics for n in ("user_id", "start_time")})
                   for g in map(meta.row_group, range(meta.num_row_groups))]
    total = sum(n for n, _ in groups)
    assert total == plays.count() and max(n for n, _ in groups) <= 2 * total / 64

    def share(column, low, high):
        return sum(n for n, s in groups if s[column].min <= high and s[column].max >= low) / total
    users = [r.user_id for r in plays.select("user_id").distinct().collect()]
    days = [dt.datetime.combine(r.day, dt.time()) for r in plays.select(F.to_date("start_time").alias("day")).distinct().collect()]
    assert sum(share("user_id", u, u) for u in users) / len(users) <= 1 / 3
    assert sum(share("start_time", d, d + dt.timedelta(days=1, seconds=-1)) for d in days) / len(days) <= 1 / 3


def test_parts_report_the_whole_fact(spark, small):
    parts = storage.plays_two_key_store(spark, small).collect()
    assert sum(p.plays for p in parts) == table(spark, small, "loaded_plays").count() and len(parts) == 64


def test_user_folders_without_plays_stay_as_they_are(spark, scratch):
    def plays(*rows):
        return spark.createDataFrame([(str(u), "a", "b", "F", level, ts) for u, level, ts in rows],
                                     "userId string, firstName string, lastName string, gender string, level string, ts long")
    merge_latest_users(plays(*[(u, "free", 10) for u in range(40)]), scratch, user_folders=8)
    before = files(scratch)
    merge_latest_users(plays((3, "paid", 20), (3, "free", 15), (3, "paid", 5)), scratch, user_folders=8)
    merge_latest_users(plays((3, "free", 7)), scratch, user_folders=8)
    assert len({f.split("folder=")[1][0] for f in before ^ files(scratch)}) == 1
    levels = {r.user_id: r.level for r in read_parquet(spark, scratch, USERS).collect()}
    assert levels == {u: "paid" if u == 3 else "free" for u in range(40)}


def test_hourly_runs_read_only_the_dates_of_their_files(spark, small, scratch, capsys):
    star.hourly_run(spark, table(spark, small, "log_lines"), table(spark, small, "song_catalog"), scratch, stop=False)
    day = read_parquet(spark, f"{scratch}/songplays", star.HOURLY_FACT).agg(F.min("file_date")).first()[0]
    known = star.stored_lines(spark, scratch, [day])
    assert {r.file_date for r in known.select("file_date").distinct().collect()} == {day}
    known.explain("formatted")
    assert re.search(r"PartitionFilters: \[.*file_date", capsys.readouterr().out)


def test_dense_ids_leave_columns_with_helper_names_alone(spark):
    names = ["a", "_tag", "_part", "_place", "_rows", "_offset", "_n"]
    rows = [tuple(i * k for k in range(1, 8)) for i in range(20)]
    numbered = dense_ids(spark.createDataFrame(rows, names), ["a"], "id")
    assert sorted(map(tuple, numbered.collect())) == [(i, *row) for i, row in enumerate(rows)]


def test_small_folders_hold_what_spark_would_write(spark, scratch):
    # Made-up names with characters that folder names escape.
    names = ["plain", "Zoë 日本", "a=b/c", "50%", "?*'\"[x]", " space ", "", None, "x\ny", "p+q&r", "{a}^#:\\"]
    rows = spark.createDataFrame([(i, name, 2000 + i % 2 if i % 3 else None, dt.datetime(2024, 1, 1, i % 24), i / 7)
                                  for i, name in enumerate(names * 30)],
                                 "id long, name string, year int, at timestamp_ntz, size double")
    rows.write.partitionBy("year", "name").parquet(f"{scratch}/spark")
    for _ in range(2):
        write_partitioned(rows, f"{scratch}/own", ["year", "name"], spread="range", tasks=5)
    def folders(table):
        return {os.path.relpath(os.path.dirname(file), f"{scratch}/{table}") for file in files(f"{scratch}/{table}")}
    assert folders("own") == folders("spark") and os.path.exists(f"{scratch}/own/_SUCCESS")
    own, spark_own = (read_parquet(spark, f"{scratch}/{table}", rows.schema) for table in ("own", "spark"))
    assert own.count() == rows.count() and own.exceptAll(spark_own).isEmpty()
    for table in ("own", "spark"):
        read = read_small_folders(spark, f"{scratch}/{table}", rows.schema, ["year", "name"])
        assert read.schema == rows.schema and read.count() == rows.count() and read.exceptAll(spark_own).isEmpty()
    write_partitioned(rows, f"{scratch}/own", ["year", "name"], mode="append", spread="range", max_records_per_file=2)
    assert read_parquet(spark, f"{scratch}/own", rows.schema).count() == 2 * rows.count()


def test_small_folders_take_little_time_each(spark, scratch):
    rows = spark.range(6_000).selectExpr("id", "id % 3000 AS folder")
    write_partitioned(rows.limit(10), f"{scratch}/first", "folder", spread="range")
    start = time.monotonic()
    write_partitioned(rows, f"{scratch}/all", "folder", spread="range")
    assert time.monotonic() - start < 10 and len(files(f"{scratch}/all")) >= 3_000


def test_very_many_small_folders_are_read_by_few_tasks(spark, scratch, capsys):
    rows = spark.range(300).selectExpr("id", "id % 100 AS folder")
    read = round_trip(spark, rows, f"{scratch}/table", rows.schema, "folder", spread="range")
    read.explain()
    # The driver lists no files, which a file scan makes it do.
    assert "FileScan" not in capsys.readouterr().out and read.exceptAll(rows).isEmpty() and read.count() == 300
