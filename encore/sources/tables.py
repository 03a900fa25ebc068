"""Readers for stored tables and JSON inputs, always with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.keys import strict_cast
from encore.schemas import INPUT_TABLES, STAGED_SONGS
from encore.sinks.scratch import cut_lineage
from encore.sources.small_files import knows, read_small_json


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables stored as ``<data_dir>/<name>.parquet``, with its declared schema."""
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored Parquet table with a declared schema.

    Declaring the schema keeps partition columns in their declared place and
    type (without it they move last and a long ``year`` comes back as int).
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _case_unique(names) -> list:
    """Column names made unique ignoring case: later spellings get a ``__2``, ``__3`` suffix."""
    seen, out = {}, []
    for n in names:
        k = n.lower()
        seen[k] = seen.get(k, 0) + 1
        out.append(n if seen[k] == 1 else f"{n}__{seen[k]}")
    return out


def scan_json(spark: SparkSession, path) -> DataFrame:
    """All JSON matching a path or glob, with the schema inferred from the data.

    Keys that differ only by case (``userId`` and ``userid``) become separate
    columns; the later spellings are renamed with a numeric suffix. Such a scan
    can only be resolved with case-sensitive names, so when keys clash it is
    read and checkpointed under that setting, and the checkpointed frame (with
    unique names) is what the caller gets. Lines that are not valid JSON land
    in ``_corrupt_record``.
    """
    key = "spark.sql.caseSensitive"
    previous = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        df = spark.read.json(path)
        names = _case_unique(df.columns)
        if names == df.columns:
            return df
        return cut_lineage(df.toDF(*names))
    finally:
        spark.conf.set(key, previous)


def stage_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    """Song catalog JSON files below ``root`` (any depth) as typed staging rows.

    Keys match the ten catalog fields by exact name; unknown keys are ignored
    and absent keys give NULL. Values are read as text, ``''`` becomes NULL and
    the rest is cast to the declared type, so a quoted number still loads and
    a value that cannot convert fails the load, as does a file that is not valid JSON.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True)
                            for f in STAGED_SONGS.fields])
    if knows(root):
        raw = read_small_json(spark, root, as_text)
    else:
        raw = (spark.read.schema(as_text).option("recursiveFileLookup", "true")
               .option("pathGlobFilter", "*.json").option("mode", "FAILFAST").json(root))
    cols = []
    for f in STAGED_SONGS.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(strict_cast(f.name, f.dataType.simpleString()).alias(f.name))
    return raw.select(*cols)
