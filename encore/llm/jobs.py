"""Ready-made queries over the ``documents`` and ``pages`` tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame over every row of its
table. Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.bpe import round_trip
from encore.llm.collocations import collocations
from encore.llm.common import read_table
from encore.llm.exact_dedup import exact_groups
from encore.llm.line_dedup import dedup_lines
from encore.llm.ngram_join import Similarity, similar_groups
from encore.llm.packing import pack, tokenize
from encore.llm.quality import quality
from encore.llm.sharding import assign_shards
from encore.llm.substring_dedup import remove_repeats
from encore.llm.token_counts import count_tokens
from encore.llm.toxicity import score, train
from encore.llm.web_archive import read_archives, write_archives
from encore.sinks.scratch import scratch_dir

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = tokenize(documents, tokenizer_file("byte_bpe_50k.json"), with_ids=False)
    return pack(pieces, ["doc_id", "piece"])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with digests of the ids and of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = round_trip(documents, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the pieces and scores of a sentencepiece model."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).drop("text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its group of equal texts."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality measures and verdict of every document."""
    judged = quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_chars", "main_failure")])


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible place in 16 shards for every document; shard row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, ["doc_id", "size", "text_crc32"], 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def held_out(id_column: str):
    """Whether a document belongs to the third whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks rows whose labels were not learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return score(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand in the corpus before it, and the words it lost."""
    return dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's 3-word shingle count and its group of documents 90 % alike."""
    return similar_groups(read_table(spark, data_dir, "documents"), Similarity(width=3, percent=90))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC packages in the shared folder and reads every record back."""
    pages = read_table(spark, data_dir, "pages")
    records = read_archives(write_archives(pages, scratch_dir(spark, "archives")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def repeat_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once all runs of 35 words that occur elsewhere are gone."""
    left = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    # Java's white space is the ASCII white space that ends words.
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    n_kept = F.when(kept == "", 0).otherwise(F.length(kept) - F.length(F.replace(kept, F.lit(" "), F.lit(""))) + 1)
    return left.select("doc_id", (n_kept + F.col("removed_words")).cast("long").alias("n_words"),
                       F.col("removed_words").alias("n_removed"), F.sha2(kept, 256).alias("kept_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest word pairs and triples of each language."""
    return collocations(read_table(spark, data_dir, "documents").select("lang", "text"), longest=3, least=10, top=2_000)
