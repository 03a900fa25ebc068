"""Writes tables with very many small folders, such as songs by year and artist.

There the cost is that of each single file. Tasks write the files with pyarrow, which takes
about half a millisecond for one, where Spark's own writer can take many times that. The
layout is the one that Spark writes and reads: ``column=value`` folders of Parquet files.
"""

import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import free_name
from encore.sources.small_files import NO_VALUE

#: Characters that stand as %XX in folder names.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def folder_name(columns, values) -> str:
    """The folder of rows with these partition values; None and empty text share a name of their own."""
    def escape(text):
        return ESCAPED.sub(lambda found: f"%{ord(found[0]):02X}", text)
    return "/".join(f"{escape(c)}={escape(v) if v else NO_VALUE}" for c, v in zip(columns, values))


def write_small_folders(arranged: DataFrame, path: str, cols, mode: str = "overwrite", max_records_per_file: int = None) -> None:
    """Writes rows that are sorted by ``cols`` within their partitions into one folder per value of ``cols``.

    A file gets its name when it is complete, and a task that runs again replaces its own files.
    ``_SUCCESS`` appears when the whole table is there.
    """
    # Clears or keeps what is there, as ``mode`` says, and writes no rows.
    start = arranged.limit(0).write.partitionBy(*cols).option("partitionOverwriteMode", "static")
    start.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode(mode).parquet(path)
    run, data = uuid.uuid4().hex, [c for c in arranged.columns if c not in cols]
    values = free_name(arranged.columns, "_values")

    def write(batches):
        files, top = FileSystem.from_uri(path)
        part, out, current, held, count = TaskContext.get().partitionId(), None, None, 0, 0

        def finish():
            out.close()
            stream.close()
            files.move(hidden, hidden.replace("/_part-", "/part-"))

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            keys, rows = rows[values].to_pylist(), rows.drop([values])
            begin = 0
            while begin < len(keys):
                if out is None or keys[begin] != current or held == max_records_per_file:
                    if out is not None:
                        finish()
                    current, held, count = keys[begin], 0, count + 1
                    folder = f"{top}/{folder_name(cols, current)}"
                    files.create_dir(folder, recursive=True)
                    hidden = f"{folder}/_part-{part:05d}-{run}-{count}.parquet"
                    stream = files.open_output_stream(hidden)
                    out = pq.ParquetWriter(stream, rows.schema, store_schema=False)
                end = begin + 1
                while end < len(keys) and keys[end] == current and held + end - begin != max_records_per_file:
                    end += 1
                out.write_table(rows.slice(begin, end - begin))
                held, begin = held + end - begin, end
        if out is not None:
            finish()
        yield from ()

    texts = F.array(*[F.col(c).cast("string") for c in cols]).alias(values)
    arranged.select(*data, texts).mapInArrow(write, "done int").count()
    files, top = FileSystem.from_uri(path)
    files.open_output_stream(f"{top}/_SUCCESS").close()
