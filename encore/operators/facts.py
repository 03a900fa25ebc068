"""Play-fact builders and row ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.keys import play_hash_key, strict_cast, user_id_long
from encore.functions.names import free_name
from encore.functions.time import epoch_ms_to_timestamp
from encore.schemas import FACT_VALUE_COLUMNS
from encore.sinks.scratch import cut_lineage


def fact_values(matched: DataFrame, keep=()) -> DataFrame:
    """The eight fact value columns of matched plays (everything but the row id).

    ``keep`` names extra columns of ``matched`` to carry along.
    """
    return matched.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_long("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    )


def with_open_ids(facts: DataFrame, id_col: str = "songplay_id") -> DataFrame:
    """Adds a unique 64-bit row id; values depend on partitioning and are not repeatable.

    Apply it in the last stage before a write or a collect: a shuffle after it
    would route rows by values that a rerun task may assign differently.
    """
    return facts.select(F.monotonically_increasing_id().alias(id_col), *facts.columns)


def with_year_month(facts: DataFrame) -> DataFrame:
    """Adds ``year`` and ``month`` of ``start_time``, the fact's folder partitions."""
    return (facts.withColumn("year", F.year("start_time").cast("int"))
            .withColumn("month", F.month("start_time").cast("int")))


def dense_ids(df: DataFrame, order_cols, id_col: str = "songplay_id", start=0) -> DataFrame:
    """Numbers rows ``start, start+1, ...`` in ``order_cols`` order, ascending with NULLs first.

    Identical rows take consecutive ids in some order; the numbering is the same
    for the same input however it is partitioned. No step runs on one task:

    1. the input is checkpointed, so a per-row tag (``monotonically_increasing_id``)
       is stable even when a task reruns; the tag breaks ties between identical
       rows, so a heavily repeated row still spreads over many range partitions;
    2. rows are range-partitioned and sorted on (order_cols, tag) and checkpointed,
       which fixes each row's partition and position;
    3. per-partition row counts (one row per partition) give each partition's
       offset; that small table is broadcast back to number the rows.

    ``start`` may be an int or a long column expression evaluating to a constant.
    """
    tag, part, place, rows, offset = (free_name([*df.columns, id_col], n) for n in ("_tag", "_part", "_place", "_rows", "_offset"))
    base = cut_lineage(df).withColumn(tag, F.monotonically_increasing_id())
    sort_cols = [F.col(c).asc_nulls_first() for c in order_cols] + [F.col(tag).asc()]
    ranged = cut_lineage(base.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols))
    pid = F.spark_partition_id().cast("long")
    positioned = ranged.withColumns({part: pid, place: F.monotonically_increasing_id() - F.shiftleft(pid, 33)})
    counts = positioned.groupBy(part).agg(F.count(F.lit(1)).alias(rows))
    # One row per partition: a bounded table, safe to order on one task and broadcast.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum(rows).over(earlier), F.lit(0)).alias(offset))
    start_col = start if not isinstance(start, int) else F.lit(start).cast("long")
    numbered = positioned.join(F.broadcast(offsets), part)
    out_cols = [c for c in df.columns if c != id_col]
    return numbered.select((start_col + F.col(offset) + F.col(place)).alias(id_col), *out_cols)


def hourly_fact_values(matched: DataFrame, keep=()) -> DataFrame:
    """Hourly fact: MD5 key of session and start second, int user and session ids.

    ``userId`` ``''`` gives NULL; any other text that is not a whole number, or
    an id outside the int range, fails the load. ``keep`` names extra columns
    of ``matched`` to carry along.
    """
    start = epoch_ms_to_timestamp("ts")
    return matched.select(
        play_hash_key("sessionId", start).alias("songplay_id"),
        start.alias("start_time"),
        strict_cast("userId", "int").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *keep,
    )


DENSE_ORDER = FACT_VALUE_COLUMNS
