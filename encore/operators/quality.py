"""Data-quality checks that report as DataFrames.

Every check reduces its table to one report row inside Spark; only the report
(a handful of rows) is ever brought to the driver, and only when a suite has
to decide whether to stop a load.
"""

from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataCheckFailed(ValueError):
    """Raised by a suite at its first failed check."""


def has_data(df: DataFrame, table: str, column: str) -> DataFrame:
    """observed = non-NULL values in ``column`` ('' counts); passes when observed > 0."""
    return df.agg(F.count(column).alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("observed").cast("bigint").alias("observed"),
        (F.col("observed") > 0).alias("passed"))


def repeated_count(df: DataFrame, table: str, column: str) -> DataFrame:
    """observed = distinct non-NULL values found in more than one row; passes when 0."""
    reps = (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return reps.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("observed").cast("bigint").alias("observed"),
        (F.col("observed") == 0).alias("passed"))


def _value_misses(df: DataFrame, column: str, expected) -> DataFrame:
    """One row (missing, extra) between the distinct values of ``column`` and ``expected``.

    Each side carries a marker so an unmatched NULL value in the data is told
    apart from an unmatched expected value. NULL in the data is extra unless
    NULL is expected. The expected set is a literal list, so it is broadcast.
    """
    spark = df.sparkSession
    col_type = df.schema[column].dataType
    exp = spark.createDataFrame([(v,) for v in expected],
                                T.StructType([T.StructField("_e", col_type, True)])).distinct()
    exp = exp.withColumn("_in_expected", F.lit(True))
    seen = df.select(F.col(column).alias("_v")).distinct().withColumn("_in_data", F.lit(True))
    joined = seen.join(F.broadcast(exp), seen["_v"].eqNullSafe(exp["_e"]), "full_outer")
    return joined.agg(
        F.count_if(F.col("_in_data").isNull()).cast("bigint").alias("missing"),
        F.count_if(F.col("_in_expected").isNull()).cast("bigint").alias("extra"),
    )


def value_set(df: DataFrame, table: str, column: str, expected, mode: str = "equal") -> DataFrame:
    """Compares a column's distinct values with an expected set.

    ``mode='equal'`` passes only when no expected value is missing and no other
    value occurs; ``mode='subset'`` ignores missing values. NULL in the data is
    an extra value.
    """
    if mode not in ("equal", "subset"):
        raise ValueError("mode must be 'equal' or 'subset'")
    misses = _value_misses(df, column, expected)
    passed = (F.col("extra") == 0) if mode == "subset" else (
        (F.col("missing") == 0) & (F.col("extra") == 0))
    cols = [F.lit(table).alias("table_name"), F.lit(column).alias("column_name")]
    if mode == "equal":
        cols.append("missing")
    return misses.select(*cols, "extra", passed.alias("passed"))


def column_rules(df: DataFrame, table: str, not_null=(), max_length: Optional[int] = None,
                 length_columns=None) -> DataFrame:
    """Counts rows breaking ``not_null`` and ``max_length`` column rules, one row per rule.

    Lengths count Unicode characters; a NULL never breaks a length rule. All
    rules of a table are evaluated in one aggregate pass.
    """
    rules = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null]
    if max_length is not None:
        if length_columns is None:
            length_columns = [f.name for f in df.schema.fields
                              if isinstance(f.dataType, T.StringType)]
        rules += [(c, f"max_length_{max_length}",
                   F.count_if(F.char_length(F.col(c)) > max_length)) for c in length_columns]
    counts = df.agg(*[expr.alias(f"_r{i}") for i, (_, _, expr) in enumerate(rules)])
    stack = ", ".join(f"'{c}', '{r}', _r{i}" for i, (c, r, _) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, rule, violations)") \
        .select(F.lit(table).alias("table_name"), "column_name", "rule",
                F.col("violations").cast("bigint").alias("violations"))


def orphan_count(child: DataFrame, child_column: str, parent: DataFrame, parent_table: str,
                 parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (parents deduplicated first).

    Child rows are counted per key before the anti-join, so the join sees one
    row per distinct key rather than one per fact row.
    """
    keys = parent.select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    per_key = (child.select(F.col(child_column).alias("_k")).where(F.col("_k").isNotNull())
               .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    orphans = per_key.join(keys, "_k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphans")).select(
        F.lit(child_column).alias("child_column"), F.lit(parent_table).alias("parent_table"),
        F.lit(parent_column).alias("parent_column"),
        F.col("orphans").cast("bigint").alias("orphans"),
        (F.col("orphans") == 0).alias("passed"))


@dataclass
class CustomCheck:
    """A caller-defined check: a query, a transform of its result, an expected value.

    ``query`` maps the session to a DataFrame; ``transform`` reduces that
    DataFrame to one column named ``observed`` in one row (default: the first
    column). ``message`` is formatted with ``observed`` when the check fails.
    """

    name: str
    query: Callable[[SparkSession], DataFrame]
    expected: Any
    message: str = "check {name} failed: observed {observed}"
    transform: Optional[Callable[[DataFrame], DataFrame]] = None
    observed_type: str = "bigint"

    def report(self, spark: SparkSession) -> DataFrame:
        result = self.query(spark)
        if self.transform is not None:
            result = self.transform(result)
        else:
            result = result.select(F.col(result.columns[0]).alias("observed"))
        observed = F.col("observed").cast(self.observed_type)
        expected = F.lit(self.expected).cast(self.observed_type)
        passed = observed.eqNullSafe(expected)
        text = F.lit(self.message.replace("{name}", self.name))
        filled = F.replace(text, F.lit("{observed}"), F.coalesce(observed.cast("string"),
                                                                  F.lit("NULL")))
        return result.select(
            F.lit(self.name).alias("check_name"), observed.alias("observed"),
            expected.alias("expected"), passed.alias("passed"),
            F.when(passed, F.lit(None).cast("string")).otherwise(filled).alias("message"))


@dataclass
class SuiteCheck:
    """One declared entry of a check suite."""

    table: str
    kind: str  # "has_data", "unique" or "value_set"
    column: str
    expected: tuple = field(default=())


def suite_report(tables: dict, checks) -> DataFrame:
    """Runs ``checks`` over named DataFrames; one report row per check, numbered from 1.

    Columns: seq, table_name, check_name, column_name, observed, passed. A
    value-set check observes missing plus extra distinct values.
    """
    rows = []
    for seq, chk in enumerate(checks, start=1):
        df = tables[chk.table]
        if chk.kind == "has_data":
            r = has_data(df, chk.table, chk.column)
        elif chk.kind == "unique":
            r = repeated_count(df, chk.table, chk.column)
        elif chk.kind == "value_set":
            r = (_value_misses(df, chk.column, chk.expected)
                 .select(F.lit(chk.table).alias("table_name"),
                         F.lit(chk.column).alias("column_name"),
                         (F.col("missing") + F.col("extra")).alias("observed"))
                 .withColumn("passed", F.col("observed") == 0))
        else:
            raise ValueError(f"unknown check kind {chk.kind!r}")
        rows.append(r.select(F.lit(seq).alias("seq"), "table_name",
                             F.lit(chk.kind).alias("check_name"), "column_name",
                             F.col("observed").cast("bigint").alias("observed"), "passed"))
    return reduce(DataFrame.unionByName, rows)


def first_failure(report: DataFrame, order_col: str = "seq"):
    """The first failed row of a small report, in declared order, or None."""
    failed = report.where(~F.col("passed")).orderBy(order_col).limit(1).collect()
    return failed[0] if failed else None


def enforce(report: DataFrame, order_col: str = "seq") -> DataFrame:
    """Raises :class:`DataCheckFailed` naming the first failed check; returns the report."""
    bad = first_failure(report, order_col)
    if bad is not None:
        d = bad.asDict()
        raise DataCheckFailed(
            f"data check {d.get(order_col)} failed: {d.get('check_name')} on "
            f"{d.get('table_name')}.{d.get('column_name')} observed {d.get('observed')}")
    return report
