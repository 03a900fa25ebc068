"""Line-first quality rules: clean each document line by line, then judge what is left.

A line fails when it is

* navigation: separators (``|``, ``»``, ``>``, bullets) between a large share of its words;
* symbols: marks such as ``#``, ``*`` or ``$`` on a large share of its words;
* shouting: five words or more, all letters capital;
* repetition: ten words or more with few distinct ones;
* boilerplate: a short line with a cookie, login, script or rights notice;
* cut off: five words or more without sentence-ending punctuation.

Failed lines are removed. A document is rejected when more than ``max_lost`` of
its word characters were on failed lines, when it has under ``min_words`` words,
or when repeated passages cover too many of its words.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import free_name
from encore.llm.common import hash_windows, hash_words, scramble, text_slices

BOILERPLATE = re.compile(
    r"cookie|javascript|privacy policy|terms of (?:use|service)|all rights reserved|lorem ipsum"
    r"|sign in|log in|subscribe|click here|licensed under|©", re.I)
SEPARATORS = re.compile(r"[|»›>•·]")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?", "…", ":", ";", '"', "'", ")", "»", "”", "’", "。", "！", "？", "।", "؟")
WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeated_percent: int = 30
    max_lost: float = 0.5
    max_separators: float = 0.3
    max_symbols: float = 0.3
    min_distinct: float = 0.3


def line_failure(line: str, words: list, rules: QualityRules) -> str:
    """The first rule that a line with at least one word breaks, or an empty string."""
    n = len(words)
    if len(SEPARATORS.findall(line)) > rules.max_separators * n:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > rules.max_symbols * n:
        return "symbols"
    if n >= 5 and line.isupper():
        return "shouting"
    if n >= 10 and len(set(words)) < rules.min_distinct * n:
        return "repetition"
    if n <= 30 and BOILERPLATE.search(line):
        return "boilerplate"
    if n >= 5 and not line.rstrip().endswith(ENDINGS):
        return "cut off"
    return ""


def repeated_words(word_lists: list, width: int = WINDOW) -> np.ndarray:
    """For each list, how many words lie in a run of ``width`` words found twice or more in it."""
    hashes, ends = hash_words(word_lists)
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    sizes = np.diff(ends)
    windows = hash_windows(hashes, width)
    if len(windows):
        owner = np.repeat(np.arange(len(word_lists)), sizes)
        inside = np.flatnonzero(owner[:len(windows)] == owner[width - 1:])
        keys = windows[inside] ^ scramble(owner[inside].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(order), dtype=bool)
        twice[1:] |= same
        twice[:-1] |= same
        starts = inside[order[twice]]
        covered += np.bincount(starts, minlength=len(covered))
        covered -= np.bincount(starts + width, minlength=len(covered))
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    return total[ends[1:]] - total[ends[:-1]]


def judge(texts: list, rules: QualityRules) -> pd.DataFrame:
    """The measures, the cleaned text and the verdict for each text."""
    rows, word_lists = [], []
    for text in texts:
        text = text or ""
        raw = text.encode("utf-8", "surrogatepass")
        seen, kept, repeated, lost, reasons = set(), [], 0, 0, {}
        for line, line_raw in zip(text.split("\n"), raw.split(b"\n")):
            words = line_raw.split()
            if not words:
                kept.append(line)
                continue
            repeated += line_raw in seen
            seen.add(line_raw)
            failure = line_failure(line, words, rules)
            if failure:
                lost += len(line) - sum(map(line.count, SPACES))
                reasons[failure] = reasons.get(failure, 0) + 1
            else:
                kept.append(line)
        word_lists.append(raw.split())
        characters = len(text) - sum(map(text.count, SPACES))
        rows.append((len(word_lists[-1]), characters, sum(map(text.count, SYMBOLS)), repeated, lost,
                     max(reasons, key=reasons.get) if reasons else None, "\n".join(kept)))
    out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines",
                                      "lost_chars", "main_failure", "clean_text"])
    out["n_repeat_words"] = repeated_words(word_lists)
    out["base_failed"] = (out.n_words < rules.min_words) | (
        100 * out.n_repeat_words > rules.max_repeated_percent * out.n_words)
    out["kept"] = ~out.base_failed & (out.lost_chars <= rules.max_lost * out.word_chars)
    return out


SPARK_TYPES = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}
RESULT = [pa.field(name, kind) for kind, names in (
    (pa.int64(), "n_words word_chars n_symbols n_dup_lines lost_chars n_repeat_words"),
    (pa.string(), "main_failure clean_text"), (pa.bool_(), "base_failed kept")) for name in names.split()]


def quality(documents: DataFrame, text_column: str = "text", rules: QualityRules = QualityRules(),
            result_column: str = "quality", with_text: bool = False) -> DataFrame:
    """Adds a struct column with the line-first measures and verdict of each document.

    With ``with_text`` its field ``clean_text`` holds the text without its failed lines.

    No row is dropped or merged and nothing is shuffled. A NULL or empty text has
    no words and so fails the base rules. A column already called
    ``result_column`` is replaced.
    """
    fields = [field for field in RESULT if with_text or field.name != "clean_text"]

    @F.arrow_udf(", ".join(f"{field.name} {SPARK_TYPES[field.type]}" for field in fields))
    def measure(text: pa.Array) -> pa.Array:
        parts = [pa.RecordBatch.from_pandas(judge(texts, rules), pa.schema(fields), preserve_index=False).to_struct_array()
                 for texts in text_slices(text)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    return documents.withColumn(result_column, measure(text_column))


def clean_documents(documents: DataFrame, text_column: str = "text",
                    rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, with failed lines removed from their text; other columns unchanged."""
    verdict = free_name(documents.columns, "quality")
    judged = quality(documents, text_column, rules, verdict, with_text=True).where(F.col(f"{verdict}.kept"))
    return judged.withColumn(text_column, F.col(f"{verdict}.clean_text")).drop(verdict)
