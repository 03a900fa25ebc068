"""Finds phrases whose words occur together far more often than apart.

Phrase counts come from subtrees of a suffix tree over words, which is never built as a whole:

1. Words are counted per language. A word that is too rare ends every phrase.
2. Phrases are divided by their first words: each group of prefixes has about as many suffixes as
   fit in a task's memory. A prefix that is too frequent for that is extended by its next word.
3. Every position of a text sends its suffix, cut off after the longest phrase, to its prefix's
   group; equal ones are counted once per task. Each group sorts its suffixes into a subtree
   and reads the count of every phrase from the totals of the leaves below it.

Only numbers move until the best phrases are known: a word of a language is a 64-bit hash.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import LOWER_ASCII, hash_each, scramble, stored, text_slices
from encore.llm.key_filter import KeyFilter

#: Suffixes that one group may hold, on average.
GROUP_SUFFIXES = 2_000_000
#: Text that is read at once inside a task.
SLICE = 4_000_000
#: Stands between pieces of text; UTF-8 never holds it.
MARK = b"\xff"
TEXT_BYTES = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else LOWER_ASCII[b] for b in range(256))
#: Parts in which a language's best phrases are searched before they are compared.
RANKING_PARTS = 200


def word_ids(texts: list, lang: str) -> tuple:
    """(words, ids, positions): the distinct words of the texts, their ids, and each position's word.

    The mark between two pieces of text is a word with the id 0.
    """
    joined = MARK.join([b"", *[t.encode() for t in texts if t], b""])
    words = pa.array(joined.translate(TEXT_BYTES).replace(MARK, b" \xff ").split(), pa.binary()).dictionary_encode()
    ids = scramble(hash_each(words.dictionary.to_pylist()) + scramble(hash_each([lang.encode()])))
    ids[pc.equal(words.dictionary, MARK).to_numpy(zero_copy_only=False)] = 0
    return words.dictionary, ids, words.indices.to_numpy()


def _slices(batches):
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for texts in text_slices(batch.filter(pc.equal(batch["lang"], lang))["text"], SLICE):
                yield lang, *word_ids(texts, lang)


def prefix_keys(suffixes: list) -> list:
    """For each number of words, a 64-bit key of the prefixes of that length."""
    keys = [suffixes[0]]
    for word in suffixes[1:]:
        keys.append(scramble(keys[-1] * np.uint64(0x9E3779B97F4A7C15) + word))
    return keys


def find_suffixes(ids: np.ndarray, longest: int, words: KeyFilter) -> list:
    """The word at each place of every suffix of at least two words; 0 from where a suffix ends."""
    ids = np.where(words.may_hold(ids), ids, np.uint64(0))
    padded = np.concatenate([ids, np.zeros(longest, dtype=np.uint64)])
    places = [padded[:len(ids)]]
    for i in range(1, longest):
        places.append(np.where(places[-1] == 0, np.uint64(0), padded[i:i + len(ids)]))
    some = places[1] != 0
    return [place[some] for place in places]


def sort_suffixes(suffixes: list, counts: np.ndarray) -> tuple:
    """The suffixes in order, equal ones once with the sum of their counts."""
    order = np.lexsort(suffixes[::-1])
    suffixes = [place[order] for place in suffixes]
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for place in suffixes:
        new[1:] |= place[1:] != place[:-1]
    starts = np.flatnonzero(new)
    return [place[starts] for place in suffixes], np.add.reduceat(counts[order], starts) if len(starts) else counts


def phrase_counts(suffixes: list, counts: np.ndarray, least: int, divided: np.ndarray):
    """(places, counts) for each length from two words: the nodes of the subtree and the leaves below them.

    Nodes below ``least`` are left out, but for ``divided`` prefixes, of which other groups hold more.
    """
    leaves, counts = sort_suffixes(suffixes, counts)
    new = np.zeros(len(counts), dtype=bool)
    new[:1] = True
    for depth, (place, keys) in enumerate(zip(leaves, prefix_keys(leaves))):
        new[1:] |= place[1:] != place[:-1]
        starts = np.flatnonzero(new)
        if depth and len(starts):
            totals = np.add.reduceat(counts, starts)
            kept = (place[starts] != 0) & ((totals >= least) | np.isin(keys[starts], divided))
            yield [p[starts[kept]] for p in leaves[:depth + 1]], totals[kept]


def _count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, id, n) of all words; the row with a NULL word has its language's total."""
    def count(batches):
        for lang, words, ids, positions in _slices(batches):
            n, real = np.bincount(positions, minlength=len(ids)), ids != 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (int(real.sum()) + 1), pa.string()),
                 pa.concat_arrays([words.filter(pa.array(real)).cast(pa.string()), pa.nulls(1, pa.string())]),
                 pa.array(np.append(ids[real], np.uint64(0)).view(np.int64)), pa.array(np.append(n[real], n[real].sum()))],
                ["lang", "word", "id", "n"])

    return texts.mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(
        F.sum("n").alias("n"))


def _divided_prefixes(texts: DataFrame, words: DataFrame, common: KeyFilter, longest: int, limit: int) -> np.ndarray:
    """Keys of the prefixes with more than ``limit`` suffixes: at most the corpus's words divided by the limit."""
    def keys(rows: DataFrame) -> np.ndarray:
        found = [row.id for row in rows.where(F.col("n") > limit).select("id").toLocalIterator()]
        return np.array(found, dtype=np.int64).view(np.uint64)

    longer = keys(words)
    divided = longer
    for length in range(1, longest - 1):
        if not len(longer):
            break

        def count(batches, parents=longer, length=length):
            for _, _, ids, positions in _slices(batches):
                prefixes = prefix_keys(find_suffixes(ids[positions], longest, common)[:length + 1])
                found, n = np.unique(prefixes[length][np.isin(prefixes[length - 1], parents)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["id", "n"])

        longer = keys(texts.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
        divided = np.concatenate([divided, longer])
    return divided


def _count_phrases(texts: DataFrame, words: DataFrame, total: int, longest: int, least: int, group_suffixes: int) -> DataFrame:
    """(words, n) of all phrases of two words up to ``longest`` that occur ``least`` times; words are ids."""
    common = KeyFilter.of(words, "id")
    divided = _divided_prefixes(texts, words, common, longest, group_suffixes // 2)
    groups = np.uint64(max(1, -(-total // group_suffixes)))

    def send(batches):
        for _, _, ids, positions in _slices(batches):
            suffixes = find_suffixes(ids[positions], longest, common)
            keys = prefix_keys(suffixes)
            group = keys[0]
            for shorter, key in zip(keys, keys[1:]):
                group = np.where((group == shorter) & np.isin(shorter, divided), key, group)
            group = scramble(group) % groups
            (group, *suffixes), counts = sort_suffixes([group, *suffixes], np.ones(len(group), dtype=np.int64))
            numbers, starts = np.unique(group, return_index=True)
            columns = [*suffixes, counts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers.view(np.int64)),
                 pa.array([np.concatenate([c[a:b].view(np.int64) for c in columns]).tobytes()
                           for a, b in zip(starts, np.append(starts[1:], len(group)))], pa.binary())],
                ["group", "suffixes"])

    def count(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(part, dtype=np.uint64).reshape(longest + 1, -1) for part in group["suffixes"]]
        *suffixes, counts = np.concatenate(parts, axis=1)
        found = [(list(phrase), n) for places, totals in phrase_counts(suffixes, counts.view(np.int64), least, divided)
                 for phrase, n in zip(np.stack(places, axis=1).view(np.int64), totals)]
        return pd.DataFrame(found, columns=["words", "n"])

    counted = texts.mapInArrow(send, "group long, suffixes binary").groupBy("group").applyInPandas(
        count, "words array<long>, n long")
    return counted.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def score_phrases(phrases: DataFrame, words: DataFrame, covered_percent: int) -> DataFrame:
    """(words, a, l, r, score) of the phrases that no longer phrase covers.

    Every cut of a phrase compares its count with those of the two parts; the lowest score counts.
    """
    # A phrase inside a longer one is also inside one that has a single word more and is as frequent.
    longer = phrases.where(F.size("words") > 2).select(F.explode(F.array(
        F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words") - 1))).alias("words"), "n")
    longer = longer.groupBy("words").agg(F.max("n").alias("covering"))
    left = phrases.join(longer, "words", "left").where(
        F.col("covering").isNull() | (100 * F.col("covering") < covered_percent * F.col("n")))
    counts = phrases.unionByName(words.select(F.array("id").alias("words"), "n"))
    cuts = left.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = (cuts.withColumns({"first": F.slice("words", 1, F.col("cut")),
                              "rest": F.slice("words", F.col("cut") + 1, F.size("words"))})
            .join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
            .join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest"))
    # Decimals hold the products exactly for counts of up to 10 ** 15.
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    return cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select(
        "words", "a", "best.l", "best.r", "best.score")


def collocations(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = 3,
                 least: int = 10, covered_percent: int = 50, top: int = 2_000,
                 group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``longest`` words.

    A phrase occurs ``a`` times, its parts ``l`` and ``r`` times, and all words of its
    language ``n`` times; the score is a * a / (l * r) in millionths, rounded down. A-Z count
    as a-z, words end at spaces and tabs, and no phrase crosses punctuation or a line's end.
    Phrases of which ``covered_percent`` of the occurrences lie in one longer phrase are left
    out. Ties go to the more frequent phrase, then to the first in byte order. A NULL language
    is called "und", NULL texts are empty, and rows that repeat a text count each time.
    """
    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                             F.col(text_column).alias("text"))
    counted = stored(_count_words(texts).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", F.col("n").alias("all_words"))
    total = totals.agg(F.sum("all_words")).first()[0] or 0
    phrases = stored(_count_phrases(texts, words, total, longest, least, group_suffixes), "phrases")

    scored = stored(score_phrases(phrases, words, covered_percent), "scored")
    named = scored.withColumn("id", F.col("words")[0]).join(words.select("id", "lang"), "id")
    best = [F.col("score").desc(), F.col("a").desc()]
    part = F.pmod(F.xxhash64("words"), F.lit(RANKING_PARTS))
    for keys in (["lang", part], ["lang"]):
        named = named.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    spelled = (named.drop("id").select("*", F.posexplode("words").alias("place", "id")).join(words.select("id", "word"), "id")
               .groupBy("lang", "words", "a", "l", "r", "score")
               .agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("spelled")))
    ranked = spelled.withColumn("phrase", F.concat_ws(" ", "spelled")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")
