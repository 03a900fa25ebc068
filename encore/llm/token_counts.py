"""Counts the tokens of texts under a unigram vocabulary without building the tokens.

A unigram tokenizer cuts a text so that the scores of its pieces add up to the
most. An Aho-Corasick automaton lists every vocabulary piece at every position;
dynamic programming carries, for each position, the best score so far and the
number of pieces behind it. Pieces start with the space mark or have none, so
a text falls apart at its words, and a task remembers the counts of words it met.
"""

from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: What a character outside the vocabulary costs below the lowest score.
UNKNOWN_PENALTY = 10.0
REMEMBERED = 1_000_000


class UnigramCounter:
    """Token counts for one vocabulary of (piece, score) pairs.

    Ties are broken as unigram tokenizers do: candidates for a position are tried
    from the earliest start to the latest, and a later one wins only with a
    strictly higher score. A character that no one-character piece covers is one
    unknown token, ``lowest score - 10``; with ``byte_fallback`` it counts as its
    UTF-8 bytes, otherwise neighbouring unknown characters count as one token.
    """

    def __init__(self, vocabulary: list, byte_fallback: bool = False):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.known = {}

    def count_word(self, word: str) -> int:
        """Pieces on the best path through one word (the space mark included)."""
        ends = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ends[end].append(match)
        scores, counts, unknown_last = [0.0], [0], [False]
        for end, matches in enumerate(ends):
            best, count, unknown = None, 0, False
            matches.sort(reverse=True)
            for length, score in matches:
                start = end + 1 - length
                total = scores[start] + score
                if best is None or total > best:
                    best, count, unknown = total, counts[start] + 1, False
            if not matches or matches[-1][0] > 1:
                total = scores[end] + self.unknown
                if best is None or total > best:
                    if self.byte_fallback:
                        added = len(word[end].encode("utf-8", "surrogatepass"))
                    else:
                        added = 0 if unknown_last[end] else 1
                    best, count, unknown = total, counts[end] + added, True
            scores.append(best)
            counts.append(count)
            unknown_last.append(unknown)
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a text, to which the tokenizer adds a leading space; an empty text has none."""
        if not text:
            return 0
        known, total = self.known, 0
        # Runs of spaces stay with the word after them, as pieces may hold several space marks.
        waiting = SPACE
        words = text.replace(SPACE, " ").split(" ")
        for i, word in enumerate(words):
            if word or i == len(words) - 1:
                key = waiting + word
                found = known.get(key)
                if found is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    found = known[key] = self.count_word(key)
                total += found
                waiting = SPACE
            else:
                waiting += SPACE
        return total


def read_vocabulary(path: str) -> tuple:
    """([(piece, score)], byte fallback) of a sentencepiece model; control and byte pieces left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return pieces, any(model.is_byte(i) for i in range(model.get_piece_size()))


@lru_cache(maxsize=2)
def _counter(file_name: str) -> UnigramCounter:
    return UnigramCounter(*read_vocabulary(SparkFiles.get(file_name)))


def count_tokens(documents: DataFrame, model_file: str, text_column: str = "text",
                 count_column: str = "n_tokens") -> DataFrame:
    """Adds the token count of each text; NULL and empty texts have none.

    Rows are neither moved nor merged. A column called ``count_column`` is replaced.
    """
    documents.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]

    @F.pandas_udf("long")
    def count(text: pd.Series) -> pd.Series:
        counter = _counter(name)
        return pd.Series([counter.count(value or "") for value in text], dtype="int64")

    return documents.withColumn(count_column, count(F.col(text_column)))
