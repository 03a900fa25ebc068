"""Parquet writers: replace, append, folder partitions, bucketed and sorted tables."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.names import free_name
from encore.sinks.small_folders import write_small_folders
from encore.sources.small_files import knows, read_small_folders
from encore.sources.tables import read_parquet


def replace_table(df: DataFrame, path: str) -> None:
    """Replaces the table at ``path`` with ``df`` (a rerun replaces, never appends)."""
    df.write.mode("overwrite").parquet(path)


def write_together(spark: SparkSession, *writes) -> None:
    """Runs writes of tables that don't depend on each other at once.

    The tasks of one then fill the cores that another leaves idle. All have ended when this
    returns; if any failed, the first error is raised.
    """
    with ThreadPoolExecutor(len(writes)) as pool:
        for write in [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]:
            write.result()


def write_sorted(df: DataFrame, path: str, sort_key, mode: str = "overwrite") -> None:
    """Writes ``df`` with each file sorted on ``sort_key``, so readers skip row groups by min/max.

    For tables that only carry a sort key (events by page, users by last name,
    artists by name); no shuffle is added.
    """
    keys = [sort_key] if isinstance(sort_key, str) else list(sort_key)
    df.sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Appends ``df`` to the table at ``path``; never clears or deduplicates."""
    df.write.mode("append").parquet(path)


def _cols(partition_by) -> list:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def _by_folder(df: DataFrame, cols, spread: str = "rebalance", tasks: int = None) -> DataFrame:
    """Arranges rows for a folder-partitioned write.

    ``rebalance`` (default): rows are hashed on the folder columns and adaptive
    execution sizes the writing tasks from the shuffled bytes, splitting a
    folder value that holds a large share of the rows over several tasks and
    merging small ones. It needs no extra pass over the input, so it suits
    log-sized tables.

    ``range``: rows are range-partitioned on the folder columns plus a row hash
    into an explicit number of tasks (default: the session's shuffle
    partitions, and at least four per core, since such writes are dominated by
    per-file cost). Each task covers a contiguous run of folders, so a table
    with very many small folders (songs by year and artist) gets about one file
    per folder from many tasks at once. Range bounds are sampled in a separate
    pass over the input, so use it for catalog-sized inputs.
    """
    if spread == "rebalance":
        return df.hint("rebalance", *cols)
    if spread != "range":
        raise ValueError("spread must be 'rebalance' or 'range'")
    spark = df.sparkSession
    n = tasks or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     4 * spark.sparkContext.defaultParallelism)
    keyed = df.withColumn("_spread", F.xxhash64(*[F.col(c) for c in df.columns]))
    order = [*cols, "_spread"]
    return keyed.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_spread")


def _with_ids(arranged: DataFrame, columns, id_col: str = None, id_start: int = 0) -> DataFrame:
    """Fills ``id_col`` (first column) where it is NULL or absent with unique open ids."""
    if not id_col:
        return arranged
    new_id = F.lit(id_start).cast("long") + F.monotonically_increasing_id()
    if id_col in columns:
        new_id = F.coalesce(F.col(id_col), new_id)
    return arranged.select(new_id.alias(id_col), *[c for c in columns if c != id_col])


def write_partitioned(df: DataFrame, path: str, partition_by, mode: str = "overwrite",
                      spread: str = "rebalance", tasks: int = None,
                      max_records_per_file: int = None, id_col: str = None,
                      id_start: int = 0) -> None:
    """Writes ``df`` into one folder per value of ``partition_by``.

    ``spread`` chooses how rows reach writing tasks (see :func:`_by_folder`); with
    ``range``, which is for very many small folders, the tasks write the files by
    :func:`encore.sinks.small_folders.write_small_folders` where they can.
    ``max_records_per_file`` caps file size for very large folders. ``id_col``
    fills a unique row id (from ``id_start`` up, with gaps) as the first
    column, assigned in the writing tasks after the last shuffle: a task that
    reruns renumbers only its own rows, which cannot collide with another task's.
    """
    cols = _cols(partition_by)
    arranged = _with_ids(_by_folder(df, cols, spread, tasks), df.columns, id_col, id_start)
    if spread == "range" and mode in ("overwrite", "append") and knows(path):
        write_small_folders(arranged, path, cols, mode, max_records_per_file)
        return
    writer = arranged.write.mode(mode).partitionBy(*cols)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by, spread: str = "rebalance",
                       tasks: int = None, id_col: str = None, id_start: int = 0) -> None:
    """Overwrites only the folder partitions present in ``df``; other partitions stay as they are.

    ``spread``, ``id_col`` and ``id_start`` work as in :func:`write_partitioned`.
    """
    cols = _cols(partition_by)
    arranged = _with_ids(_by_folder(df, cols, spread, tasks), df.columns, id_col, id_start)
    (arranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def by_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Rows grouped by the bucket of ``key`` ahead of a bucketed write.

    The bucket number is the one Spark's bucketing assigns, ``pmod(hash(key), buckets)``.
    A rebalance on it sends each bucket to few writing tasks (few files per
    bucket) while adaptive execution splits a bucket holding a large share of
    the rows over several tasks; no extra pass over the input is needed.
    """
    keyed = df.withColumn("_bucket", F.pmod(F.hash(F.col(key)), F.lit(buckets)))
    return keyed.hint("rebalance", "_bucket").drop("_bucket")


def write_clustered(df: DataFrame, table: str, path: str, buckets: int, key: str,
                    sort_key: str = None) -> None:
    """Stores ``df`` as a catalog table bucketed on ``key`` and sorted on ``sort_key``.

    Two tables bucketed on the join key with the same bucket count join
    without shuffling either side.
    """
    (by_bucket(df, key, buckets).write.mode("overwrite").bucketBy(buckets, key)
     .sortBy(sort_key or key).option("path", path).saveAsTable(table))


def interleaved_place(df: DataFrame, keys, bits: int = 5) -> Column:
    """A number that orders rows by several keys at once: the bits of their ranks, taken in turn.

    A key's rank is the number of its quantiles below the value, so each rank holds about as
    many rows. The quantiles are one row, whatever the table's size. NULLs come first.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    quantiles = df.agg(*[F.percentile_approx(key, shares, 10_000).alias(f"q{i}") for i, key in enumerate(keys)]).first()
    ranks = [sum((F.coalesce(F.col(key) > F.lit(q), F.lit(False)).cast("int") for q in quantiles[i] or []), F.lit(0))
             for i, key in enumerate(keys)]
    place = F.lit(0)
    for bit in reversed(range(bits)):
        for rank in ranks:
            place = place * 2 + F.shiftright(rank, bit).bitwiseAND(1)
    return place


def write_interleaved(df: DataFrame, path: str, keys, parts: int) -> None:
    """Stores ``df`` in ``parts`` folders of about equal size, so that a filter on any one key skips most of them.

    Rows that lie close in all keys lie together (see :func:`interleaved_place`). Rows equal in
    that order are divided by the keys themselves, so a very common value fills several parts.
    """
    place = free_name(df.columns, "_place")
    placed = df.withColumn(place, interleaved_place(df, keys)).repartitionByRange(parts, place, *keys, F.xxhash64(*df.columns))
    (placed.sortWithinPartitions(place, *keys).drop(place).withColumn("part", F.spark_partition_id())
     .write.mode("overwrite").partitionBy("part").parquet(path))


def round_trip(spark: SparkSession, df: DataFrame, path: str, schema, partition_by=None,
               spread: str = "rebalance"):
    """Writes ``df`` (optionally into folder partitions) and reads it back with ``schema``.

    Very many small folders (``spread="range"``) are read by :func:`encore.sources.small_files.read_small_folders`.
    """
    if partition_by:
        write_partitioned(df, path, partition_by, spread=spread)
        if spread == "range" and knows(path):
            return read_small_folders(spark, path, schema, _cols(partition_by))
    else:
        replace_table(df, path)
    return read_parquet(spark, path, schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Creates an empty Parquet table at ``path`` unless one is already there."""
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
