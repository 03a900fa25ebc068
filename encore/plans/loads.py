"""Incremental load steps against stored Parquet tables.

Built-in Parquet tables have no MERGE, so every step here is either an append
or a replacement that is safe to rerun:

* appends bind a select's columns by position and never touch stored rows;
* replacements compute the new table, cut its lineage from the stored files
  (a reliable checkpoint), and only then overwrite the path;
* partition reloads overwrite only the folder partitions they rebuild.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.dimensions import merge_users, time_dim_from_start_times
from encore.operators.facts import DENSE_ORDER, dense_ids
from encore.schemas import SONGPLAYS, USERS
from encore.sinks.parquet import append_table, replace_partitions, replace_table
from encore.sinks.scratch import cut_lineage
from encore.sources import json_lines
from encore.sources.dated import read_dated_lines
from encore.sources.tables import read_parquet
from encore.sources.text_lines import read_text_lines


def copy_table(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Stores ``df`` at ``path`` (replacing it) and returns the path."""
    replace_table(df, path)
    return path


def bind_by_position(df: DataFrame, columns, schema: T.StructType) -> DataFrame:
    """Names ``df``'s columns by position after ``columns``; unlisted target columns are NULL.

    Values are cast to the target types, as an ``INSERT INTO t (cols) SELECT``
    would coerce them.
    """
    if len(df.columns) != len(columns):
        raise ValueError(f"select has {len(df.columns)} columns, column list has {len(columns)}")
    named = df.toDF(*columns)
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return named.select(*cols)


def max_value(df: DataFrame, column: str) -> int:
    """The largest value of a numeric column (one aggregate row), or -1 when empty."""
    row = df.agg(F.max(column).alias("m")).first()
    return -1 if row is None or row["m"] is None else int(row["m"])


def append_by_position(spark: SparkSession, select: DataFrame, columns, path: str,
                       schema: T.StructType, id_col: str = "songplay_id") -> None:
    """Appends ``select`` to the stored table, binding its columns by position.

    When the column list leaves out ``id_col``, new rows get ids above the
    largest stored one (unique, values otherwise open).
    """
    rows = bind_by_position(select, columns, schema)
    if id_col in schema.fieldNames() and id_col not in columns:
        start = max_value(read_parquet(spark, path, schema), id_col) + 1
        rows = rows.withColumn(id_col, F.lit(start) + F.monotonically_increasing_id())
    append_table(rows.select(*schema.fieldNames()), path)


def append_with_continuing_ids(spark: SparkSession, facts: DataFrame, path: str) -> None:
    """Appends fact rows numbered densely after the largest stored ``songplay_id``.

    New ids run m+1, m+2, ... in the fact column order (NULLs first), the same
    numbering for the same input on every run.
    """
    m = max_value(read_parquet(spark, path, SONGPLAYS), "songplay_id")
    numbered = dense_ids(facts, DENSE_ORDER, "songplay_id", start=m + 1)
    append_table(numbered.select(*SONGPLAYS.fieldNames()), path)


def merge_users_table(spark: SparkSession, plays: DataFrame, path: str) -> None:
    """Upserts the stored users table with the latest play of each user; others are kept."""
    stored = read_parquet(spark, path, USERS)
    merged = cut_lineage(merge_users(stored, plays))
    replace_table(merged, path)


def refresh_time_table(spark: SparkSession, stored_fact: DataFrame, new_facts: DataFrame,
                       path: str) -> None:
    """Replaces the time table with every start second of the stored fact plus new plays."""
    starts = stored_fact.select("start_time").unionByName(new_facts.select("start_time"))
    replace_table(time_dim_from_start_times(starts), path)


def reload_fact_partitions(spark: SparkSession, facts: DataFrame, path: str, first: str,
                           last: str) -> None:
    """Rebuilds the ``play_date`` partitions ``first`` .. ``last`` of a stored fact.

    ``facts`` are fact value rows (no id) covering at least those dates; rows
    outside them are ignored. Rebuilt rows are numbered densely after the
    largest id kept in the untouched partitions, so a rerun over the same input
    writes identical partitions. A date in the range that has no plays any more is
    emptied. Other partitions are never rewritten.
    """
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    stored = read_parquet(spark, path, FACT_BY_DATE)
    kept_max = max_value(stored.where(~F.col("play_date").between(lo, hi)), "songplay_id")
    rebuilt = (facts.withColumn("play_date", F.to_date("start_time"))
               .where(F.col("play_date").between(lo, hi)))
    # At most one row for each date of the range.
    emptied = (stored.where(F.col("play_date").between(lo, hi)).select("play_date").distinct()
               .join(rebuilt.select("play_date").distinct(), "play_date", "left_anti").collect())
    numbered = dense_ids(rebuilt, DENSE_ORDER + ["play_date"], "songplay_id", start=kept_max + 1)
    replace_partitions(numbered.select(*FACT_BY_DATE.fieldNames()), path, "play_date")
    for row in emptied:
        replace_table(stored.drop("play_date").limit(0), f"{path}/play_date={row.play_date}")


FACT_BY_DATE = T.StructType(SONGPLAYS.fields + [T.StructField("play_date", T.DateType(), True)])


def load_dated_logs(spark: SparkSession, root: str, first, last, rejected_path: str) -> DataFrame:
    """Typed events of the daily files dated ``first`` .. ``last``; bad lines are added to ``rejected_path``."""
    staged, rejected = json_lines.stage_with_quarantine(read_dated_lines(spark, root, first, last))
    append_table(rejected, rejected_path)
    return staged.drop("line_no")


def load_catalog_lines(spark: SparkSession, root: str, rejected_path: str) -> DataFrame:
    """Typed catalog records of the JSON line files below ``root``; bad lines are added to ``rejected_path``."""
    staged, rejected = json_lines.stage_songs_with_quarantine(read_text_lines(spark, root, "*.json"))
    append_table(rejected, rejected_path)
    return staged
