"""Collocations against counts in plain Python, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from odd_rows import DOCUMENTS

from encore.llm import jobs
from encore.llm.collocations import collocations

SCHEMA = "text string, lang string, n long, words string"


def expected(rows, longest, least, top):
    """The same result from whole phrase tables in memory."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = (text or "").encode().lower().decode()
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, n in counts.items():
        found = [p for p, a in n.items() if len(p) > 1 and a >= least]
        covered = {p[i:j] for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 2 * n[p] >= n[p[i:j]]}
        rows = []
        for p in found:
            if p not in covered:
                score, cut = min((1_000_000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -n[p], " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        out += [(lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made_up_rows(chance):
    """Few words in three languages, with set phrases and one very common word."""
    words = ["the", "The", "on", "é", "日本", "a.b", "x"] + [f"w{i}" for i in range(25)]
    phrases = ["of all things", "New York city", "in spite of the", "over\tand over"]
    return [(" ".join(chance.choice(phrases) if chance.random() < 0.2 else "the" if chance.random() < 0.2 else
                      chance.choice(words) + chance.choice(["", "", "", "", ",", "\n"]) for _ in range(chance.randrange(60))),
             chance.choice(["en", "en", "fr", None, "und"]), i, "clash") for i in range(200)]


@pytest.mark.parametrize("longest,least,top,group", [(3, 3, 2_000, 2_000_000), (3, 2, 25, 300), (4, 2, 2_000, 100)])
def test_phrases_equal_counts_in_memory(spark, longest, least, top, group):
    rows = made_up_rows(random.Random(4)) + [(r[1], None, 1, None) for r in DOCUMENTS]
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), longest=longest, least=least, top=top,
                         group_suffixes=group)
    assert sorted(map(tuple, found.collect())) == expected([r[:2] for r in rows], longest, least, top)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_query_reads_every_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.common_phrases(spark, folder).collect())) == expected(rows, 3, 10, 2_000)
