"""Keep one row per key, chosen repeatably."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import free_name
from encore.functions.ordering import first_by


def keep_first(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """One row per distinct ``keys`` value: the row sorting first under ``order``.

    ``order`` is a list of column names (ascending, NULLs last) or
    :class:`encore.functions.ordering.Order` terms. ``columns`` selects the
    payload to keep (default: every non-key column). The choice is made in an
    aggregate, so Spark reduces each key map-side before shuffling and a hot key
    never has to fit in one task. A NULL key forms a group of its own.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    payload = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(first_by(order, payload).alias("_first"))
    return picked.select(*keys, *[F.col("_first").getField(c).alias(c) for c in payload])


def any_per_key(df: DataFrame, keys) -> DataFrame:
    """One arbitrary row per key (``dropDuplicates``), for callers that do not need a
    repeatable survivor; :func:`keep_first` fixes which row survives."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once.

    Few rows repeat, so they are moved by a hash of their content before any are compared:
    a task then holds one shuffle partition, not all rows of a large file split.
    """
    content = free_name(df.columns, "_content")
    return df.withColumn(content, F.xxhash64(*df.columns)).repartition(content).distinct().drop(content)


def repeated_values(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Non-NULL values of ``column`` that occur in more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))
