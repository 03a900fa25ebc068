"""JSON line staging and file line numbering on small made-up inputs."""

import os

import pytest

from encore.sources import json_lines
from encore.sources.text_lines import read_text_lines

# Made-up log lines covering the shapes staging must handle.
LINES = [
    '{"userId": "12", "sessionId": 5, "page": "NextSong", "song": "Caf\\u00e9", "length": 1.5}',
    '{"userid": 13, "SessionId": "6", "page": "", "length": "x"}',
    '{"userId": "1", "userid": "2"}',
    '{"ts": 1.5, "status": "200", "itemInSession": null, "appBuild": 7, "gender": 1}',
    '{"artist": "cut',
    '',
    '   ',
    '[1, 2]',
    '{"a": 1} trailing',
]


def _lines(spark):
    return spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(LINES)],
                                 "log_file string, line_no int, line string")


def test_by_name_is_case_sensitive_and_types_values(spark):
    rows = {r["line_no"]: r for r in json_lines.stage_by_name(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1]["userId"], rows[1]["sessionId"], rows[1]["song"]) == (12, 5, "Café")
    assert rows[2]["userId"] is None and rows[2]["page"] is None and rows[2]["length"] is None
    assert rows[4]["ts"] is None and rows[4]["status"] == 200 and rows[4]["gender"] == "1"


def test_ignorecase_fills_any_spelling_and_rejects_clashes(spark):
    rows = {r["line_no"]: r for r in json_lines.stage_ignorecase(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert (rows[2]["userId"], rows[2]["sessionId"]) == (13, 6)


def test_paths_follow_the_list(spark):
    rows = {r["line_no"]: r for r in json_lines.stage_by_paths(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[3]["userId"] == 1


def test_quarantine_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in json_lines.quarantine(_lines(spark)).collect()}
    assert got == {3: "key_clash", 5: "invalid_json", 6: "empty", 7: "empty", 8: "not_object",
                   9: "invalid_json"}


def test_staged_and_rejected_cover_every_line(spark):
    staged, rejected = json_lines.stage_with_quarantine(_lines(spark))
    assert staged.count() + rejected.count() == len(LINES)


def test_line_numbers_survive_split_files(spark, scratch):
    root = os.path.join(scratch, "logs")
    expected = []
    for name, n in (("a/2024-01-01-events.json", 5000), ("b/2024-01-02-events.json", 7)):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            for i in range(n):
                text = "" if i % 97 == 3 else f'{{"i": {i}, "pad": "{"x" * (i % 50)}"}}'
                fh.write(text + "\n")
                expected.append((name, i + 1, text))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        lines = read_text_lines(spark, root, "*.json")
        assert lines.rdd.getNumPartitions() > 10
        got = sorted(tuple(r) for r in lines.collect())
    finally:
        spark.conf.set(key, before)
    assert got == sorted(expected)


def write_file(*parts, text):
    path = os.path.join(*parts)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_dated_files_are_loaded_by_name(spark, scratch):
    from pyspark.errors import AnalysisException
    from encore.plans.loads import load_dated_logs
    from encore.sources.dated import dated_paths
    root = os.path.join(scratch, "dated")
    for day, ts in (("2024-10-31", 1), ("2024-11-01", 2), ("2024-11-03", 3), ("2024-11-08", 4)):
        # The third line is deliberately corrupted.
        write_file(root, "east 1+2", day[:4], day[5:7], f"{day}-events.json",
                   text=f'{{"ts": "{ts}", "PAGE": "NextSong"}}\n{{"ts": {ts}0}}\n{{"ts": {ts}\n')
    write_file(root, "2024/12/2024-11-02-events.json", text='{"ts": 5}\n')
    got = load_dated_logs(spark, root, "2024-11-01", "2024-11-07", f"{scratch}/rejected").collect()
    assert sorted((r.log_file, r.ts, r.page) for r in got) == [
        ("east 1+2/2024/11/2024-11-01-events.json", 2, "NextSong"),
        ("east 1+2/2024/11/2024-11-01-events.json", 20, None),
        ("east 1+2/2024/11/2024-11-03-events.json", 3, "NextSong"),
        ("east 1+2/2024/11/2024-11-03-events.json", 30, None)]
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.log_file[-22:], r.line_no, r.reason) for r in rejected) == [
        ("2024-11-01-events.json", 3, "invalid_json"), ("2024-11-03-events.json", 3, "invalid_json")]
    assert load_dated_logs(spark, root, "2025-01-01", "2025-01-02", f"{scratch}/none").count() == 0
    with pytest.raises(AnalysisException):
        load_dated_logs(spark, f"{root}-missing", "2024-11-01", "2024-11-07", f"{scratch}/none")
    assert dated_paths("r", "2024-12-31", "2025-01-01") == [
        "r/2024/12/2024-12-31-events.json", "r/2025/01/2025-01-01-events.json"]


def test_catalog_lines_match_keys_ignoring_case(spark, scratch):
    from encore.plans.loads import load_catalog_lines
    # Made-up records; the last two lines are deliberately corrupted.
    write_file(scratch, "songs/A/B/C/songs.json", text="\n".join([
        '{"song_id": "S1", "duration": 218.93179, "YEAR": "1999", "artist_location": ""}',
        '{"SONG_ID": "S1", "Duration": "218.93179", "year": 1999, "Artist_Location": "", "extra": 1}',
        '{"song_id": "S2", "SONG_ID": "S3"}', '{"song_id": "S4"']))
    got = load_catalog_lines(spark, f"{scratch}/songs", f"{scratch}/bad").collect()
    assert [(r.song_id, r.duration, r.year, r.artist_location, r.title) for r in got] == [
        ("S1", 218.93179, 1999, "", None)] * 2
    assert sorted((r.log_file, r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()) == [
        ("A/B/C/songs.json", 3, "key_clash"), ("A/B/C/songs.json", 4, "invalid_json")]


def test_a_truncated_catalog_file_fails_the_load(spark, scratch):
    from encore.sources.tables import stage_catalog_json
    # Deliberately corrupted record.
    write_file(scratch, "cut/A/B/C/song.json", text='{"song_id": "S1", "title": "t')
    with pytest.raises(Exception, match="MALFORMED"):
        stage_catalog_json(spark, f"{scratch}/cut").collect()


def test_catalog_files_are_found_and_read_in_tasks(spark, scratch, capsys):
    from encore.sources.tables import stage_catalog_json
    # Made-up records: in folders of any depth, several in one file, as a list, with blank lines and foreign keys.
    write_file(scratch, "tree/one.json", text='{"song_id": "S1", "title": "Zoë", "year": "2001", "x": 1}\r\n\n{"song_id": "S2", "duration": 1.25}')
    write_file(scratch, "tree/A/B/C/two.json", text='[{"song_id": "S3", "year": ""}, {"song_id": "S4"}]\n')
    write_file(scratch, "tree/A/notes.txt", text="no record")
    write_file(scratch, "tree/A/_hidden.json", text='{"song_id": "S5"}')
    staged = stage_catalog_json(spark, f"{scratch}/tree")
    staged.explain()
    assert "FileScan" not in capsys.readouterr().out
    found = {(r.song_id, r.title, r.year, r.duration) for r in staged.collect()}
    assert found == {("S1", "Zoë", 2001, None), ("S2", None, None, 1.25), ("S3", None, None, None), ("S4", None, None, None)}


def test_only_known_match_rules_are_accepted():
    from encore.plans.star import Profile
    with pytest.raises(ValueError):
        Profile(match="rounded")
