"""Loads that run again: growing daily files, emptied dates, malformed lines."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from encore.plans import loads, star
from encore.schemas import FACT_VALUE_COLUMNS, SONG_CATALOG, SONGPLAYS
from encore.sources import json_lines

LINES = "log_file string, line_no int, line string"


def play(session, **more):
    # A made-up event.
    return json.dumps({"page": "NextSong", "userId": "5", "sessionId": session, "ts": 1730000000000, "song": "s",
                       "artist": "a", "length": 10.2, "gender": "F", "level": "free"} | more)


def test_hourly_runs_keep_earlier_lines_and_files_without_a_date(spark, scratch):
    catalog = spark.createDataFrame([], SONG_CATALOG)
    run = lambda rows: star.hourly_run(spark, spark.createDataFrame(rows, LINES), catalog, scratch, stop=False)
    day, odd = "2024/11/2024-11-01-events.json", "late-delivery.json"
    stored = lambda: sorted(r.session_id for r in spark.read.parquet(f"{scratch}/songplays").collect())
    assert [r.session_id for r in run([(day, 1, play(1))]).appended.collect()] == [1]
    second = [(day, 1, play(1)), (day, 2, play(2)), (odd, 1, play(3))]
    assert sorted(r.session_id for r in run(second).appended.collect()) == [2, 3]
    assert stored() == [1, 2, 3]
    assert run(second).appended.count() == 0 and stored() == [1, 2, 3]
    assert spark.read.parquet(f"{scratch}/check_report").where("not passed").count() > 0


def test_reload_empties_dates_without_plays(spark, scratch):
    def facts(days):
        rows = [(dt.datetime(2024, 11, d, 10), d) for d in days]
        base = spark.createDataFrame(rows, "start_time timestamp_ntz, session_id long")
        return base.select(*[F.col(c) if c in base.columns else F.lit(None).cast(SONGPLAYS[c].dataType).alias(c)
                             for c in FACT_VALUE_COLUMNS])
    path = f"{scratch}/fact"
    first = facts([1, 2, 3, 9]).withColumn("play_date", F.to_date("start_time")).withColumn(
        "songplay_id", F.monotonically_increasing_id())
    first.select(*loads.FACT_BY_DATE.fieldNames()).write.partitionBy("play_date").parquet(path)
    loads.reload_fact_partitions(spark, facts([1, 3]), path, "2024-11-01", "2024-11-07")
    assert sorted(r.session_id for r in spark.read.parquet(path).collect()) == [1, 3, 9]


# Deliberately corrupted lines, made up for the test.
@pytest.mark.parametrize("line", ['{"page":"A"}] x', "{'page': 'A'}", '{"length": NaN}', '{"page":"A"},{"page":"B"}',
                                  '{"page":"A"', '{"page":"A"} x', '{"page":"A"},"#end"'])
def test_malformed_lines_are_rejected_as_invalid(spark, line):
    lines = spark.createDataFrame([("f", 1, line)], LINES)
    assert [r.reason for r in json_lines.quarantine(lines).collect()] == ["invalid_json"]
    for stage in json_lines.STAGERS.values():
        assert stage(lines).count() == 0


def test_only_plain_numbers_fill_number_fields(spark):
    texts = {"1.5": 1.5, " 2 ": 2.0, "1e2": 100.0, "-.5": -0.5, "1.5d": None, "0x1p3": None, "NaN": None, "": None}
    lines = spark.createDataFrame([("f", i, json.dumps({"length": t})) for i, t in enumerate(texts)], LINES)
    for stage in json_lines.STAGERS.values():
        assert [r.length for r in stage(lines).orderBy("line_no").collect()] == list(texts.values())
