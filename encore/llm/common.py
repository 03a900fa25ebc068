"""Helpers shared by the text operators."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sinks.scratch import cut_lineage, scratch_dir

#: Text handled at once inside a task, so memory follows this bound and not the batch's row count.
SLICE_CHARS = 1_000_000

ROW_GROUP_BYTES = 16 << 20

LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Writes rows to a new table in the shared folder and reads it: compact, and safe from lost executors.

    Small row groups bound what a task holds of them, texts above all.
    """
    path = scratch_dir(rows.sparkSession, label)
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def sent_if_small(rows: DataFrame, limit: int = 1_000_000, lists: str = None) -> DataFrame:
    """Marks stored, narrow rows for a broadcast join when they are counted to be ``limit`` at most.

    With more rows the join shuffles both sides. Either way texts on the other
    side are right; below the limit they don't move. ``lists`` names an array
    column; four of its entries count as one more row.
    """
    if lists:
        held = rows.agg(F.sum(1 + F.size(lists) / 4)).first()[0] or 0
        return F.broadcast(rows) if held <= limit else rows
    return F.broadcast(rows) if rows.limit(limit + 1).count() <= limit else rows


def slices(texts, limit: int = SLICE_CHARS):
    """Consecutive (start, end) ranges of ``texts`` holding about ``limit`` characters or one text."""
    return _ranges((len(text or "") for text in texts), limit)


def text_slices(texts: pa.Array, limit: int = SLICE_CHARS):
    """The texts of an Arrow array as lists that hold about ``limit`` characters or one text each."""
    for start, end in _ranges(pc.fill_null(pc.utf8_length(texts), 0).to_pylist(), limit):
        yield texts.slice(start, end - start).to_pylist()


def _ranges(sizes, limit: int):
    start = end = held = 0
    for size in sizes:
        if held and held + size > limit:
            yield start, end
            start, held = end, 0
        held += size
        end += 1
    if start < end:
        yield start, end


def hash_words(word_lists: list) -> tuple:
    """64-bit hashes of all words in order, and where each list starts and ends in them."""
    ends = np.cumsum([0] + [len(words) for words in word_lists])
    flat = np.empty(ends[-1], dtype=object)
    flat[:] = [word for words in word_lists for word in words]
    return pd.util.hash_array(flat, categorize=False), ends


def hash_each(words: list) -> np.ndarray:
    """A 64-bit hash for each of the words (bytes); every different word is hashed once."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    distinct = np.empty(len(coded.dictionary), dtype=object)
    distinct[:] = coded.dictionary.to_pylist()
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` consecutive values (``len - width + 1`` of them)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[i:i + n]
    return scramble(mixed)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values whose low and high bits all depend on the input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the undirected ``edges`` (a, b); component is the smallest node reached.

    Large-star and small-star steps alternate until no edge changes. Every step
    shuffles edges by node and combines minima before the shuffle; the number of
    edges never grows, and a node with very many neighbours keeps one edge to the
    smallest of them for each. Each round is checkpointed, so a lost executor
    costs at most one round. Edges with a NULL end are ignored; a node without
    edges is not listed.
    """
    edges = cut_lineage(
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Large star: link every larger neighbour of a node to the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: link every smaller neighbour, and the node itself, to the smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        edges = cut_lineage(small)
        state = edges.agg(F.count(F.lit(1)).alias("n"),
                          F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
                             .distinct())
