"""Removes passages of several lines that repeat anywhere in the corpus.

A passage is a run of lines with at least ``passage_words`` words. From every line
the shortest such run is looked up forwards and backwards: whatever stands around a
repeated passage, these runs lie inside it and cover all its lines.

Documents are also cut into chunks of lines where their content says so: a chunk
ends after a line when a rolling hash over the last lines meets a pattern. A line
that is long enough to be a passage of its own is always a chunk of its own. Chunks
and runs under the least length are left out: two short repeats that stand side by
side in one document may come from different places and make up no passage.

A run or chunk found more than once, after comparing its bytes and not only its
hash, stays at its first place and is removed at the others.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.names import free_name
from encore.llm.common import (SLICE_CHARS, hash_words, scramble, sent_if_small, stored,
                               text_slices)
from encore.sinks.scratch import cut_lineage

#: Lines under the rolling hash, and how many lines a chunk has on average.
WINDOW, CHUNK_LINES = 2, 2
#: Words from which repeated text counts as a passage.
PASSAGE_WORDS = 30
#: An odd number and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def boundaries(hashes: np.ndarray, words: np.ndarray, passage_words: int = PASSAGE_WORDS) -> np.ndarray:
    """Start of every chunk of one document, given its lines' hashes and word counts."""
    if not len(hashes):
        return np.empty(0, dtype=np.int64)
    rolling = hashes.copy()
    for back in range(1, WINDOW):
        rolling[back:] += hashes[:-back] * np.uint64(2 * back + 1)
    ends = (rolling >> np.uint64(40)) % np.uint64(CHUNK_LINES) == 0
    alone = words >= passage_words
    ends |= alone
    ends[:-1] |= alone[1:]
    return np.concatenate([[0], np.flatnonzero(ends[:-1]) + 1])


def find_spans(hashes: np.ndarray, words: np.ndarray, passage_words: int = PASSAGE_WORDS) -> tuple:
    """(starts, ends, hashes) of one document's chunks and shortest passages, each range of lines once.

    The document is given by its lines' hashes and word counts; ranges under ``passage_words`` are left out.
    """
    lines, before = len(words), np.concatenate([[0], np.cumsum(words)])
    cuts = boundaries(hashes, words, passage_words)
    filled = np.flatnonzero(words)
    ends = np.searchsorted(before, before[filled] + passage_words)
    starts = np.searchsorted(before, before[filled + 1] - passage_words, side="right") - 1
    ranges = np.unique(np.concatenate([
        cuts * (lines + 1) + np.append(cuts[1:], lines),
        (filled * (lines + 1) + ends)[ends <= lines],
        (starts * (lines + 1) + filled + 1)[starts >= 0]]))
    starts, ends = np.divmod(ranges, lines + 1)
    some = before[ends] - before[starts] >= passage_words
    starts, ends = starts[some], ends[some]
    # A polynomial over the line hashes; dividing by the power at its start makes it the same at any place.
    powers, inverses = (np.cumprod(np.full(lines, base, dtype=np.uint64)) for base in (BASE, INVERSE))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers)])
    return starts, ends, scramble((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def spans(text_column, passage_words: int = PASSAGE_WORDS):
    """The chunks and shortest passages of a text column: array<struct<start, end, hash>>, in lines."""
    @F.arrow_udf("array<struct<start int, end int, hash long>>")
    def find(text: pa.Array) -> pa.Array:
        found, edges = [], [0]
        for texts in text_slices(text):
            lines = [(t or "").split("\n") for t in texts]
            hashes, places = hash_words(lines)
            for i, own in enumerate(lines):
                words = np.array([len(line.split()) for line in own])
                found.append(find_spans(hashes[places[i]:places[i + 1]], words, passage_words))
                edges.append(edges[-1] + len(found[-1][0]))
        starts, ends, hashes = ([np.concatenate(part) for part in zip(*found)] if found
                                else [np.empty(0, dtype=np.int64)] * 3)
        flat = pa.StructArray.from_arrays(
            [pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(hashes.view(np.int64))],
            ["start", "end", "hash"])
        return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), flat)

    return find(text_column)


def span_texts(frames):
    """One row with its text for each of the ``spans`` of the rows; a frame holds about ``SLICE_CHARS`` characters."""
    rows, held = [], 0
    for frame in frames:
        for id_, key, text, wanted in zip(frame["id"], frame["key"], frame["text"], frame["spans"]):
            lines = text.split("\n")
            for span in wanted:
                rows.append((id_, key, span["start"], span["end"], "\n".join(lines[span["start"]:span["end"]])))
                held += len(rows[-1][-1])
                if held > SLICE_CHARS:
                    yield pd.DataFrame(rows, columns=["id", "key", "start", "end", "text"])
                    rows, held = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=["id", "key", "start", "end", "text"])


def dedup_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                passage_words: int = PASSAGE_WORDS, removed_column: str = "removed_words") -> DataFrame:
    """The documents without repeated passages, and how many words each one lost.

    Every row comes back; other columns are unchanged, and a column called
    ``removed_column`` is replaced. The first place of a passage is the one with
    the smallest id, then the earliest in its text. Rows that repeat one id and
    text count as one document and all keep what it keeps. Rows with a NULL id or
    text are left as they are and don't count as places.
    """
    documents = documents.drop(removed_column)
    key, spot = free_name(documents.columns, "text_key"), free_name(documents.columns, "removals")
    texts = (documents.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key"), F.col(text_column).alias("text")))
    placed = stored(texts.select("id", "key", spans(F.col("text"), passage_words).alias("spans")), "spans").select(
        "id", "key", F.inline("spans"))

    # Hashes first: only ranges whose hash repeats are moved with their text, to compare the bytes.
    # Both counts combine inside each task, so a very common range arrives as one row per task.
    place = F.xxhash64("id", "key", "start")
    repeated = (placed.groupBy("hash").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                .where("low != high").select("hash"))
    repeated = cut_lineage(repeated)
    wanted = stored(placed.join(sent_if_small(repeated), "hash", "left_semi").groupBy("id", "key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    schema = T.StructType([texts.schema["id"], texts.schema["key"], T.StructField("start", T.IntegerType()),
                           T.StructField("end", T.IntegerType()), T.StructField("text", T.StringType())])
    candidates = stored(texts.join(sent_if_small(wanted, lists="spans"), ["id", "key"]).select("id", "key", "text", "spans")
                        .mapInPandas(span_texts, schema), "passages")
    first = stored(candidates.groupBy("text").agg(F.min(F.struct("id", "key", "start")).alias("first")), "first-passages")
    # A copy that overlaps its first place in the same text loses only what lies behind that place.
    same = (F.col("id") == F.col("first.id")) & (F.col("key") == F.col("first.key"))
    behind = F.when(same, F.greatest("start", F.col("first.start") + F.col("end") - F.col("start"))).otherwise(F.col("start"))
    extra = (candidates.join(first, "text").where(F.struct("id", "key", "start") != F.col("first"))
             .select("id", "key", behind.alias("start"), "end"))
    removals = sent_if_small(stored(extra.groupBy(F.col("id").alias(f"{key}_id"), F.col("key").alias(f"{key}_of")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spot)), "repeats"), lists=spot)

    @F.pandas_udf("text string, words long")
    def without(text: pd.Series, removals: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remove(t, r, passage_words) for t, r in zip(text, removals)], columns=["text", "words"])

    left = free_name(documents.columns, "left")
    joined = (documents.withColumn(key, F.xxhash64(text_column))
              .join(removals, (F.col(id_column) == F.col(f"{key}_id")) & (F.col(key) == F.col(f"{key}_of")), "left"))
    cut = joined.withColumn(left, F.when(F.col(spot).isNotNull(), without(
        F.when(F.col(spot).isNotNull(), F.col(text_column)), spot)))
    kept = F.when(F.col(left).isNotNull(), F.col(f"{left}.text")).otherwise(F.col(text_column))
    return cut.select(*[kept.alias(c) if c == text_column else F.col(c) for c in documents.columns],
                      F.coalesce(f"{left}.words", F.lit(0)).alias(removed_column))


def remove(text: str, removals: list, passage_words: int) -> tuple:
    """(text, words removed) after taking out runs of repeated lines of at least ``passage_words``.

    ``removals`` are ranges of lines, ordered by their start.
    """
    if removals is None or text is None:
        return text, 0
    runs = []
    for start, end in ((r["start"], r["end"]) for r in removals):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    lines, kept, done, removed = text.split("\n"), [], 0, 0
    for start, end in runs:
        words = sum(len(line.split()) for line in lines[start:end])
        if words >= passage_words:
            kept += lines[done:start]
            done, removed = end, removed + words
    return "\n".join(kept + lines[done:]), removed
