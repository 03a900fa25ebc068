"""Read text files as ``(log_file, line_no, line)`` rows, numbering lines within each file.

Spark's text reader splits large files across tasks and carries no line
numbers. Each row does know its file and the start offset of its split, and
rows of one split arrive contiguously, in file order, inside one partition.
So a line's number is

    (lines in earlier splits of the same file) + (its position in its split) + 1

The per-split counts form a small table (one row per split), so no file is
ever gathered into a single task and no row passes through the driver.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(raw: DataFrame, root: str = "") -> DataFrame:
    """Numbers the rows of a text scan that carries ``value``, ``_path`` and ``_block``.

    ``raw`` must be a direct file scan (no shuffle in between), so that
    ``monotonically_increasing_id`` follows the order of lines within a split.
    ``root`` is stripped from the front of the path to give ``log_file``.
    """
    pid = F.spark_partition_id().cast("long")
    pos = F.monotonically_increasing_id() - F.shiftleft(pid, 33)
    tagged = raw.withColumn("_pid", pid).withColumn("_pos", pos)
    splits = tagged.groupBy("_path", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = tagged.join(splits, ["_path", "_block"])
    prefix = root.rstrip("/") + "/" if root else ""
    # Spark gives paths URL-encoded; a plus sign stands for itself there.
    log_file = F.url_decode(F.replace(F.regexp_replace("_path", r"^file:(//)?", ""), F.lit("+"), F.lit("%2B")))
    if prefix:
        plain_root = prefix.replace("file://", "").replace("file:", "")
        log_file = F.when(F.startswith(log_file, F.lit(plain_root)),
                          F.substring(log_file, len(plain_root) + 1, 1 << 30)).otherwise(log_file)
    return numbered.select(
        log_file.alias("log_file"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"))


def text_scan(reader) -> DataFrame:
    """Adds the file path and split offset to a text reader's rows."""
    return reader.select("value", F.input_file_name().alias("_path"),
                         F.input_file_block_start().alias("_block"))


def read_text_lines(spark: SparkSession, root: str, glob: str = "**/*.json") -> DataFrame:
    """Every line of the files below ``root`` matching ``glob``, with its file and line number."""
    raw = (spark.read.format("text").option("recursiveFileLookup", "true")
           .option("pathGlobFilter", glob.split("/")[-1]).load(root))
    return number_lines(text_scan(raw), root)
