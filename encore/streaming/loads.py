"""Structured Streaming versions of the incremental loads.

Each function starts a query over files arriving in a landing folder and
returns the :class:`pyspark.sql.streaming.StreamingQuery`. Progress lives in
the given checkpoint folder, so a stopped query resumes where it left off: a
file already processed is never read again, and a rerun with no new files
adds nothing. ``available_now=True`` processes everything that has arrived and
then stops (scheduled incremental runs); ``False`` keeps polling.

Sinks are exactly-once or idempotent per micro-batch:

* plays go to the Parquet file sink, which commits each batch's files once;
* users lie in folders by key, each with the time of its latest play; a batch merges
  into the folders that hold its users, and merging it again changes nothing;
* time rows are anti-joined against the stored rows of their months before appending,
  so a replayed batch adds nothing twice;
* staged lines are written into a folder per batch id, so a replayed batch
  overwrites its own output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from encore.functions.keys import play_hash_key, user_id_long
from encore.functions.time import epoch_ms_to_timestamp
from encore.operators.dedup import keep_first
from encore.operators.dimensions import LATEST_USER_ORDER, USER_COLUMNS, time_dim_from_start_times, user_rows
from encore.operators.events import filter_plays
from encore.operators.catalog import catalog_lookup
from encore.operators.matching import match_exact
from encore.schemas import PLAY_LOG, TIME, USERS
from encore.sinks.parquet import ensure_table, replace_partitions, write_partitioned
from encore.sinks.scratch import cut_lineage
from encore.sources import json_lines
from encore.sources.text_lines import number_lines, text_scan
from encore.sources.tables import read_parquet


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def read_log_stream(spark: SparkSession, landing: str, file_format: str = "parquet",
                    max_files_per_trigger: int = None) -> DataFrame:
    """The event log as a stream of files landing in ``landing`` (any depth)."""
    reader = spark.readStream.schema(PLAY_LOG).format(file_format).option(
        "recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def stream_fact_rows(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exact-match plays with the MD5 play key, from a stream of events and a static lookup."""
    matched = match_exact(filter_plays(events), lookup)
    start = epoch_ms_to_timestamp("ts")
    return matched.select(
        play_hash_key("sessionId", start).alias("songplay_id"), start.alias("start_time"),
        user_id_long("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


def stored_lookup(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Stores the exact-match lookup once and returns it as read back.

    A stream-static join evaluates its static side for every micro-batch;
    a stored lookup makes that a small Parquet read instead of a dedup of the
    whole catalog each time.
    """
    catalog_lookup(catalog).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def start_play_append(spark: SparkSession, landing: str, lookup: DataFrame, fact_path: str,
                      checkpoint: str, available_now: bool = True, interval: str = "1 minute",
                      max_files_per_trigger: int = None):
    """Appends each newly landed log file's matched plays to a Parquet fact, exactly once.

    The catalog lookup is a static frame joined to every micro-batch (a
    stream-static left join, so unmatched plays stay with NULL ids); pass the
    frame from :func:`stored_lookup`.
    """
    facts = stream_fact_rows(read_log_stream(spark, landing,
                                             max_files_per_trigger=max_files_per_trigger),
                             lookup)
    writer = (facts.writeStream.format("parquet").outputMode("append")
              .option("path", fact_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


#: Folders of a users table; a batch rewrites only those of its own users.
USER_FOLDERS = 64
STORED_USERS = T.StructType([*USERS.fields, T.StructField("ts", T.LongType()), T.StructField("folder", T.IntegerType())])


def merge_latest_users(plays: DataFrame, path: str, user_folders: int = USER_FOLDERS) -> None:
    """Merges plays into a users table in which each user has the values of their latest play.

    A play older than the stored one changes nothing, whatever order files arrive in. Folders
    without users of these plays are neither read nor rewritten.
    """
    spark = plays.sparkSession
    kept = [*USER_COLUMNS, "ts"]
    latest = cut_lineage(keep_first(user_rows(plays), "user_id", LATEST_USER_ORDER, kept).withColumn(
        "folder", F.pmod(F.xxhash64("user_id"), F.lit(user_folders)).cast("int")))
    touched = [row.folder for row in latest.select("folder").distinct().collect()]
    ensure_table(spark, path, STORED_USERS)
    stored = read_parquet(spark, path, STORED_USERS).where(F.col("folder").isin(touched))
    merged = keep_first(latest.unionByName(stored), ["user_id", "folder"], LATEST_USER_ORDER, [*kept, "folder"])
    replace_partitions(cut_lineage(merged.select(*STORED_USERS.fieldNames())), path, "folder")


def start_user_levels(spark: SparkSession, landing: str, users_path: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute", user_folders: int = USER_FOLDERS):
    """Keeps the users table current: per user, the values of the latest play seen so far.

    Each batch is merged by :func:`merge_latest_users`. Choose ``user_folders`` once for a table.
    """
    plays = filter_plays(read_log_stream(spark, landing))
    writer = (plays.writeStream.foreachBatch(lambda batch, _: merge_latest_users(batch, users_path, user_folders))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def extend_time_table(start_times: DataFrame, path: str, sunday: int = 0) -> None:
    """Adds the calendar rows of start times that the time table lacks.

    The table has folders by year and month; only those of the given start times are read.
    """
    spark = start_times.sparkSession
    rows = cut_lineage(time_dim_from_start_times(start_times, sunday))
    months = [row.month for row in rows.select((F.col("year") * 12 + F.col("month")).alias("month")).distinct().collect()]
    ensure_table(spark, path, TIME)
    stored = read_parquet(spark, path, TIME).where((F.col("year") * 12 + F.col("month")).isin(months))
    fresh = rows.join(stored.select("start_time"), "start_time", "left_anti")
    write_partitioned(fresh.select(*TIME.fieldNames()), path, ["year", "month"], mode="append")


def start_time_extension(spark: SparkSession, landing: str, time_path: str, checkpoint: str,
                         sunday: int = 0, available_now: bool = True, interval: str = "1 minute"):
    """Appends the calendar rows of play seconds not yet in the stored time table (see :func:`extend_time_table`)."""
    starts = filter_plays(read_log_stream(spark, landing)).select(
        epoch_ms_to_timestamp("ts").alias("start_time"))
    writer = (starts.writeStream.foreachBatch(lambda batch, _: extend_time_table(batch, time_path, sunday))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_line_staging(spark: SparkSession, landing: str, pattern: str, staged_path: str,
                       quarantine_path: str, checkpoint: str, available_now: bool = True,
                       interval: str = "1 minute", max_files_per_trigger: int = None):
    """Stages raw JSON log files as they land: good lines to ``staged``, bad to ``quarantine``.

    ``pattern`` is a glob below ``landing`` (for example ``*/*/*/*/*.json``).
    Lines are numbered within their file from split offsets (no file is
    gathered into one task), parsed ignoring key case, and written into a
    ``batch=<id>`` folder of each table, so a replayed batch replaces its own output.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = text_scan(reader.load(f"{landing.rstrip('/')}/{pattern}"))

    def stage(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, landing)
        checked = json_lines.checked_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            staged, rejected = json_lines.stage_with_quarantine(lines, checked)
            staged.write.mode("overwrite").parquet(f"{staged_path}/batch={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        finally:
            checked.unpersist()

    writer = raw.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written as ``batch=<id>`` folders, without the batch column."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(
        *schema.fieldNames())
