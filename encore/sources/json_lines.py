"""Stage raw JSON log lines into typed event columns.

Input is a lines frame ``(log_file, line_no, line)``: one row per line of a
daily log file (see :mod:`encore.sources.text_lines` for reading files into
that shape). Three key-matching modes mirror the warehouse loaders:

* ``by_name``    keys match the event fields exactly, case-sensitive
* ``ignorecase`` keys match ignoring case; a line with two keys equal ignoring
  case is rejected
* ``by_paths``   an ordered list of JSON paths, one per target column

Shared value rules: an absent key, JSON ``null`` or ``''`` gives NULL; numeric
fields accept JSON numbers or text holding a number of the field's kind (other
values give NULL); string fields keep their decoded text, and a non-string
value gives its JSON text. Lines that are empty, not valid JSON or not a single
object give no row; :func:`quarantine` lists them with a reason.

All parsing is done by Spark's JSON expressions (``from_json``, ``json_tuple``,
``get_json_object``, ``json_object_keys``) in the JVM, never by Python per row,
and each line is parsed as few times as the mode allows.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import EVENT_FIELDS, STAGED_SONGS

EVENT_NAMES = [n for n, _ in EVENT_FIELDS]
# The path list a warehouse COPY would be given: one path per event column, in column order.
DEFAULT_EVENT_PATHS = [f"$.{n}" for n in EVENT_NAMES]

_KEYS = "_keys"
_COMPLETE = "_complete"
_MARKER = "#end"
# What counts as a number in a text value; casts alone also take forms such as 1.5d, 0x1p3 or NaN.
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _parse_facts(lines: DataFrame) -> DataFrame:
    """Adds the parse facts every mode needs: the object's keys and a strict validity probe.

    ``json_object_keys`` is NULL unless the line is an object, but tolerates
    trailing text. Parsed as the first element of an array that ends in a marker,
    a line is valid exactly when the array has two elements and the marker is the
    last: trailing text, ``{..},{..}``, single quotes and ``NaN`` all fail.

    Both come out of a one-row generator, so each is parsed once per line: a
    filter on generated columns cannot be pushed below the generator, which
    would otherwise inline (and repeat) the parses in every condition.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("line"), F.lit(f',"{_MARKER}"]')), "array<string>", {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    ended = (F.size(wrapped) == 2) & (F.try_element_at(wrapped, F.lit(2)) == _MARKER)
    probe = F.struct(F.json_object_keys("line").alias(_KEYS), ended.alias(_COMPLETE))
    return lines.select("*", F.inline(F.array(probe)))


def _valid() -> Column:
    return F.coalesce(F.col(_COMPLETE), F.lit(False))


def _is_object() -> Column:
    return _valid() & F.col(_KEYS).isNotNull()


def _key_clash() -> Column:
    lowered = F.array_distinct(F.transform(F.col(_KEYS), lambda k: F.lower(k)))
    return F.size(lowered) != F.size(_KEYS)


def _typed(raw: Column, dtype) -> Column:
    v = F.nullif(raw, F.lit(""))
    if isinstance(dtype, T.StringType):
        return v
    return F.when(v.rlike(_NUMBER), v.try_cast(dtype))


def _finish(objects: DataFrame, raw_values: dict) -> DataFrame:
    cols = [F.col("log_file"), F.col("line_no")]
    cols += [_typed(raw_values[n], t).alias(n) for n, t in EVENT_FIELDS]
    return objects.select(*cols)


def stage_by_name(lines: DataFrame) -> DataFrame:
    """Typed events from JSON objects, keys matched to fields by exact, case-sensitive name."""
    checked = _parse_facts(lines).where(_is_object())
    as_text = ", ".join(f"`{n}` string" for n in EVENT_NAMES)
    parsed = checked.withColumn("_obj", F.from_json("line", as_text))
    return _finish(parsed, {n: F.col("_obj").getField(n) for n in EVENT_NAMES})


def stage_ignorecase(lines: DataFrame) -> DataFrame:
    """Typed events, keys matched to fields ignoring case; key-clash lines are rejected."""
    checked = _parse_facts(lines).where(_is_object() & ~_key_clash())
    lowered = F.transform_keys(F.from_json("line", "map<string,string>"), lambda k, v: F.lower(k))
    parsed = checked.withColumn("_map", lowered)
    return _finish(parsed, {n: F.try_element_at(F.col("_map"), F.lit(n.lower()))
                            for n in EVENT_NAMES})


_TOP_LEVEL = re.compile(r"^\$\.([A-Za-z_][A-Za-z0-9_]*)$")


def stage_by_paths(lines: DataFrame, paths=None) -> DataFrame:
    """Typed events filled from an ordered list of JSON paths, one per event column.

    When every path names a top-level key (``$.key``), one ``json_tuple`` pulls
    all of them from a single parse; other paths are read with
    ``get_json_object``, one parse per path.
    """
    paths = list(paths or DEFAULT_EVENT_PATHS)
    if len(paths) != len(EVENT_NAMES):
        raise ValueError(f"expected {len(EVENT_NAMES)} paths, got {len(paths)}")
    checked = _parse_facts(lines).where(_is_object())
    keys = [_TOP_LEVEL.match(p) for p in paths]
    if all(keys):
        aliases = [f"_p{i}" for i in range(len(paths))]
        extracted = checked.select("log_file", "line_no", F.json_tuple(
            F.col("line"), *[k.group(1) for k in keys]).alias(*aliases))
        return _finish(extracted, {n: F.col(a) for n, a in zip(EVENT_NAMES, aliases)})
    return _finish(checked, {n: F.get_json_object("line", p) for n, p in zip(EVENT_NAMES, paths)})


def rejection_reason() -> Column:
    """Why a line cannot be staged, or NULL when it holds one clash-free object."""
    return (F.when(F.trim(F.col("line"), F.lit(" \t\r\n")) == "", F.lit("empty"))
            .when(F.col("line").isNull(), F.lit("empty"))
            .when(~_valid(), F.lit("invalid_json"))
            .when(F.col(_KEYS).isNull(), F.lit("not_object"))
            .when(_key_clash(), F.lit("key_clash")))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines staging rejects, with reason ``empty``, ``invalid_json``, ``not_object`` or ``key_clash``."""
    return (_parse_facts(lines).withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull()).select("log_file", "line_no", "reason"))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parse facts and rejection reason, ready to split into staged and rejected.

    Persist it when both halves are written, so each line is parsed once.
    """
    return _parse_facts(lines).withColumn("_reason", rejection_reason())


def stage_with_quarantine(lines: DataFrame, checked: DataFrame = None):
    """``(staged, rejected)`` for the ignore-case loader.

    Pass ``checked`` (from :func:`checked_lines`, persisted) to derive both
    halves from one parse of the lines.
    """
    checked = checked if checked is not None else checked_lines(lines)
    rejected = checked.where(F.col("_reason").isNotNull()).select(
        "log_file", "line_no", F.col("_reason").alias("reason"))
    good = checked.where(F.col("_reason").isNull())
    lowered = F.transform_keys(F.from_json("line", "map<string,string>"), lambda k, v: F.lower(k))
    parsed = good.withColumn("_map", lowered)
    staged = _finish(parsed, {n: F.try_element_at(F.col("_map"), F.lit(n.lower()))
                              for n in EVENT_NAMES})
    return staged, rejected


def stage_songs_with_quarantine(lines: DataFrame):
    """``(staged, rejected)`` catalog records, one JSON object a line, keys matched ignoring case.

    Text stays as it is, ``''`` included; numbers may be quoted. Rejected lines
    keep their ``log_file`` and ``line_no`` and get a reason.
    """
    checked = checked_lines(lines)
    lowered = F.transform_keys(F.from_json("line", "map<string,string>"), lambda k, v: F.lower(k))
    parsed = checked.where(F.col("_reason").isNull()).withColumn("_map", lowered)
    values = {f: F.try_element_at(F.col("_map"), F.lit(f.name.lower())) for f in STAGED_SONGS.fields}
    staged = parsed.select(*[(v if isinstance(f.dataType, T.StringType) else _typed(v, f.dataType)).alias(f.name)
                             for f, v in values.items()])
    return staged, checked.where(F.col("_reason").isNotNull()).select(
        "log_file", "line_no", F.col("_reason").alias("reason"))


STAGERS = {"by_name": stage_by_name, "ignorecase": stage_ignorecase, "by_paths": stage_by_paths}
