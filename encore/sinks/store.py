"""A store of several tables whose readers see each load whole or not at all.

A load writes its rows into new folders, which no reader knows yet. At the end it adds one
small file to the list ``published``, which names the folders of every table from then on.
Readers follow the last entry of that list: a load that stops half-way changes nothing for
them, and earlier versions stay readable. A table can grow by a folder without being
rewritten. One load runs at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sinks.parquet import ensure_table

PUBLISHED = T.StructType([T.StructField("sequence", T.LongType()), T.StructField("load", T.StringType()),
                          T.StructField("table_name", T.StringType()), T.StructField("folder", T.StringType())])


def write_aside(rows: DataFrame, root: str, name: str) -> str:
    """Writes rows of a table into a new folder of the store, still unseen, and returns its name."""
    folder = f"{name}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{folder}")
    return folder


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All entries of the store's list; an empty one for a new store."""
    ensure_table(spark, f"{root}/published", PUBLISHED)
    return spark.read.schema(PUBLISHED).parquet(f"{root}/published")


def folders(spark: SparkSession, root: str, load: str = None) -> dict:
    """The folders of every table after the last load, or after the one called ``load``."""
    listed = versions(spark, root)
    wanted = listed if load is None else listed.where(F.col("load") == load)
    # One row for each folder in use.
    last = listed.join(F.broadcast(wanted.agg(F.max("sequence").alias("sequence"))), "sequence").collect()
    tables = {}
    for row in sorted(last):
        if row.table_name is not None:
            tables.setdefault(row.table_name, []).append(row.folder)
    return tables


def is_published(spark: SparkSession, root: str, load: str) -> bool:
    """Whether a load of this name has been completed."""
    return not versions(spark, root).where(F.col("load") == load).isEmpty()


def publish(spark: SparkSession, root: str, load: str, replaced: dict = None, added: dict = None) -> None:
    """Switches readers to a load's folders, for all its tables at once.

    ``replaced`` and ``added`` map table names to folders from :func:`write_aside`: the first
    take the place of all earlier rows of their table, the second come on top of them.
    """
    tables = folders(spark, root) | {name: [folder] for name, folder in (replaced or {}).items()}
    for name, folder in (added or {}).items():
        tables[name] = tables.get(name, []) + [folder]
    sequence = (versions(spark, root).agg(F.max("sequence")).first()[0] or 0) + 1
    rows = [(sequence, load, name, folder) for name, used in tables.items() for folder in used]
    spark.createDataFrame(rows or [(sequence, load, None, None)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")


def read_store(spark: SparkSession, root: str, name: str, schema: T.StructType, load: str = None) -> DataFrame:
    """A table as the last load left it, or the one called ``load``; empty if the store lacks it."""
    used = folders(spark, root, load).get(name)
    if not used:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/{folder}" for folder in used])
