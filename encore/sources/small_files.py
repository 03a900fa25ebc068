"""Reads folder trees with very many small files, such as songs by year and artist.

There the cost is that of each single file: Spark's own readers take some milliseconds for one, and the
driver has to list them all. Here tasks list the folders and read the files with pyarrow.
"""

import io
import re
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The driver looks into folders until it has so many; tasks do the rest.
FIRST_FOLDERS = 32
#: Rows that a task hands on together.
BATCH_ROWS = 2_000
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def knows(path: str) -> bool:
    """Whether pyarrow knows the file system of ``path``."""
    try:
        FileSystem.from_uri(path)
        return True
    except (pa.ArrowException, OSError):
        return False


def _inside(files: FileSystem, path: str):
    """(path, whether it is a folder) of what lies in a folder, without hidden names."""
    for info in files.get_file_info(FileSelector(path)):
        if not info.base_name.startswith(".") and (not info.base_name.startswith("_") or "=" in info.base_name):
            yield info.path, info.type == FileType.Directory


def _read_files(spark: SparkSession, root: str, suffix: str, read, schema: str) -> DataFrame:
    """The batches that ``read(files, paths)`` makes in each task from its share of the files below ``root``."""
    files, top = FileSystem.from_uri(root)
    folders, found = [top], []
    while 0 < len(folders) < FIRST_FOLDERS:
        inside = [entry for folder in folders for entry in _inside(files, folder)]
        folders = [path for path, is_folder in inside if is_folder]
        found += [(path, False) for path, is_folder in inside if not is_folder]

    def look_inside(batches):
        files, _ = FileSystem.from_uri(root)
        for batch in batches:
            for path, is_folder in zip(*batch.to_pydict().values()):
                entries = list(_inside(files, path)) if is_folder else [(path, False)]
                for start in range(0, len(entries), BATCH_ROWS):
                    paths, kinds = zip(*entries[start:start + BATCH_ROWS])
                    yield pa.record_batch([pa.array(paths, pa.string()), pa.array(kinds, pa.bool_())], ["path", "is_folder"])

    def all_below(files, path, is_folder):
        if is_folder:
            for entry in _inside(files, path):
                yield from all_below(files, *entry)
        elif path.endswith(suffix):
            yield path

    def read_share(batches):
        files, _ = FileSystem.from_uri(root)
        yield from read(files, (path for batch in batches for entry in zip(*batch.to_pydict().values())
                                for path in all_below(files, *entry)))

    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    entry = "path string, is_folder boolean"
    first = spark.createDataFrame([(folder, True) for folder in folders] + found, entry)
    return first.repartition(tasks, "path").mapInArrow(look_inside, entry).repartition(tasks, "path").mapInArrow(read_share, schema)


def read_small_folders(spark: SparkSession, path: str, schema: T.StructType, cols) -> DataFrame:
    """A Parquet table in ``column=value`` folders of ``cols``, with its declared schema."""
    data = T.StructType([field for field in schema.fields if field.name not in cols])
    stored = T.StructType(data.fields + [T.StructField(c, T.StringType()) for c in cols])
    target = spark.createDataFrame([], stored).toArrow().schema

    def read(files, paths):
        tables, held = [], 0
        for path in paths:
            with files.open_input_file(path) as file:
                rows = pq.ParquetFile(file).read(use_threads=False)
            values = dict(re.findall(r"([^/=]+)=([^/]*)/", path))
            values = {unquote(c): None if value == NO_VALUE else unquote(value) for c, value in values.items()}
            columns = [pa.array([values[f.name]] * len(rows), f.type) if f.name in cols
                       else rows[f.name].cast(f.type) if f.name in rows.column_names else pa.nulls(len(rows), f.type) for f in target]
            tables.append(pa.table(columns, schema=target))
            held += len(rows)
            if held >= BATCH_ROWS:
                yield from pa.concat_tables(tables).combine_chunks().to_batches()
                tables, held = [], 0
        if tables:
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return _read_files(spark, path, ".parquet", read, stored).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_small_json(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The records of all JSON line files (``*.json``) below ``root``; one that is not valid JSON fails the read."""
    def read(files, paths):
        lines = []
        for path in paths:
            with files.open_input_file(path) as file:
                for line in io.BufferedReader(file):
                    lines += line.splitlines()
                    if len(lines) >= BATCH_ROWS:
                        yield pa.record_batch([pa.array(lines, pa.binary())], ["line"])
                        lines = []
        if lines:
            yield pa.record_batch([pa.array(lines, pa.binary())], ["line"])

    lines = _read_files(spark, root, ".json", read, "line binary")
    return lines.select(F.inline(F.from_json(F.col("line").cast("string"), T.ArrayType(schema), {"mode": "FAILFAST"})))
