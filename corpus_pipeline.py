"""Prepares the ``documents`` table for training: five stages, each over all that the one before kept.

Toxic documents go, then documents that fail the quality rules (the others lose
their failed lines), then repeated passages, then all but one of each group of
similar documents. The last stage packs what is left into training sequences.

Every stage limits the session's Arrow batches to ``BATCH_ROWS`` rows, since executor
and Python worker each hold a whole batch of texts. A lower limit is left as it is.
"""

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.names import free_name
from encore.llm.common import read_table, sent_if_small, stored
from encore.llm.jobs import TOXIC_FROM, held_out, tokenizer_file
from encore.llm.line_dedup import dedup_lines
from encore.llm.ngram_join import Similarity, similar_groups
from encore.llm.packing import pack, tokenize
from encore.llm.quality import clean_documents
from encore.llm.toxicity import score, train

BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _in_small_batches(stage):
    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        # Zero and negative values stand for no limit.
        if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
            spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
        return stage(spark, docs, sf_dir)
    return limited


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where the table has it, follows the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", length)


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go; the model learns from the ``labels`` table."""
    model = train(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    mark = free_name(docs.columns, "score")
    return score(docs, model, score_column=mark).where(F.col(mark) < TOXIC_FROM).drop(mark)


@_in_small_batches
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Failed lines go, and documents that fail the base rules or lose too much text."""
    return _with_length(clean_documents(docs))


@_in_small_batches
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages stay at their first place; a document that consisted of repeats alone goes."""
    removed = free_name(docs.columns, "removed_words")
    left = dedup_lines(docs, removed_column=removed)
    return _with_length(left.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop(removed))


@_in_small_batches
def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group stays, the one with the smallest id; documents without an id stay."""
    groups = similar_groups(docs, Similarity(width=5, percent=80))
    gone = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "similar")
    return docs.join(sent_if_small(gone), "doc_id", "left_anti").select(*docs.columns)


@_in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = tokenize(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)
    return pack(pieces, ["doc_id", "piece"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("n-gram join", drop_similar),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
