"""Exact deduplication by content-defined chunk recipes, in built-in Spark functions only.

A text without its white space is cut where its content says so: a chunk ends at
the first boundary pattern after a least length, so equal passages are cut alike
wherever they stand. Each chunk has a 64-bit identifier, and the distinct chunks
are moved once to verify that no identifier stands for two different chunks.
Documents are then compared by their recipes, the ordered identifier lists, which
take about a hundredth of the text. A recipe with an identifier that failed the
verification is compared together with the SHA-256 of the whole text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sinks.scratch import cut_lineage

#: White space that is ignored when texts are compared.
IGNORED = r"[\x20\x09-\x0D]+"
#: A chunk runs to the first sentence end after 500 code points; without one within 8,000 it ends there.
CHUNK = r"(?s).{500,8000}?[.!?…](?=\p{Lu})|.{1,8000}"


def _chunks(text):
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def exact_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the copy that stays in its group of equal texts.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Texts are equal when they are the same without their white space; NULL counts
    as empty, and empty texts are equal to each other. The longest original text
    stays, then the smallest id (NULL ids last). Rows repeating one id each count
    in ``group_size`` and share its ``kept``.
    """
    base = documents.select(F.col(id_column).alias("id"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("original"))
    bare = base.select("id", F.length("original").cast("long").alias("points"),
                       F.regexp_replace("original", IGNORED, "").alias("bare"))

    chunks = bare.select(F.explode(_chunks(F.col("bare"))).alias("chunk")).distinct()
    # Stored, so that the chunks are moved only this once.
    shared = cut_lineage(chunks.groupBy(F.xxhash64("chunk").alias("chunk_id")).count()
                         .where("count > 1").select("chunk_id"))

    # Stored once: everything after this works on identifiers, not on texts.
    recipes = cut_lineage(bare.select(
        "id", "points", F.sha2("bare", 256).alias("sha256"),
        F.transform(_chunks(F.col("bare")), lambda c: F.xxhash64(c)).alias("recipe")))
    doubtful = (recipes.select("sha256", F.explode("recipe").alias("chunk_id"))
                .join(shared, "chunk_id").select(F.col("sha256").alias("doubt")).distinct())
    recipes = (recipes.join(doubtful, F.col("sha256") == F.col("doubt"), "left")
               .withColumn("key", F.struct("recipe", F.coalesce("doubt", F.lit("")).alias("doubt"))))

    # max of (length, -id) keeps the longest text and then the smallest id; NULL ids come last.
    # Stored as well, so that adaptive execution can split a group with very many copies in the join.
    groups = cut_lineage(recipes.groupBy("key").agg(
        F.max(F.struct("points", F.col("id").isNotNull().alias("known"),
                       (-F.col("id")).alias("minus_id"))).alias("best"),
        F.count(F.lit(1)).alias("group_size")))
    keep = -F.col("best.minus_id")
    return recipes.join(groups, "key").select(
        F.col("id").alias(id_column), keep.alias("keep_id"), "group_size",
        F.col("id").eqNullSafe(keep).alias("kept"), F.col("sha256").alias("text_sha256"))
