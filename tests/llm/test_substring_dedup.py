"""Removal of repeated word windows against a brute-force search, on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from odd_rows import DOCUMENTS, documents

from encore.llm import jobs
from encore.llm.fm_index import FMIndex
from encore.llm.substring_dedup import remove_repeats, search


def expected(texts, window):
    """The words each text keeps, by comparing all windows."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append(b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return kept


def made_up_texts(chance, count=60):
    """Texts from few words, with shared passages of many lengths, edited copies and repeats inside a text."""
    words = [f"w{i}" for i in range(30)]
    shared = [[chance.choice(words) for _ in range(n)] for n in (8, 11, 12, 13, 30, 90)]
    texts = []
    for _ in range(count):
        own = [chance.choice(words) for _ in range(chance.randrange(60))]
        for passage in chance.sample(shared, chance.randrange(4)):
            at = chance.randrange(len(own) + 1)
            own[at:at] = passage
        if texts and chance.random() < 0.4:
            own = chance.choice(texts).split()
            for _ in range(chance.randrange(3)):
                own[chance.randrange(len(own))] = chance.choice(words)
        texts.append(chance.choice([" ", "\n", " \t "]).join(own) or "w1")
    return texts


def test_index_counts_patterns():
    chance = np.random.default_rng(5)
    symbols = np.append(chance.integers(1, 4, 400), 0)
    index, text = FMIndex(symbols, 6), symbols.tolist()
    for length in range(1, 7):
        for pattern in chance.integers(1, 4, (20, length)):
            low, high = np.array([0]), np.array([len(text)])
            for symbol in pattern[::-1]:
                low, high = index.extend(np.array([symbol]), low, high)
            assert high[0] - low[0] == sum(text[i:i + length] == pattern.tolist() for i in range(len(text)))


def test_search_reports_the_windows_found_twice():
    chance = random.Random(2)
    passages = sorted({" ".join(chance.choice("abcde") for _ in range(chance.randrange(5, 11))) for _ in range(300)})
    copies = np.array([chance.choice([1, 1, 1, 2, 9]) for _ in passages])
    seen = Counter()
    for p, n in zip(passages, copies):
        for i in range(len(p.split()) - 4):
            seen[tuple(p.split()[i:i + 5])] += n
    found = {(p, i) for p, a, b in zip(*search(passages, copies, 5)) for i in range(a, b - 4)}
    assert found == {(k, i) for k, p in enumerate(passages) for i in range(len(p.split()) - 4)
                     if seen[tuple(p.split()[i:i + 5])] > 1}


@pytest.mark.parametrize("limits", [{}, {"many_passages": 3, "shard_words": 500}])
def test_repeats_go_as_in_a_brute_force_search(spark, limits):
    rows = [(i, t, i, None) for i, t in enumerate(made_up_texts(random.Random(7)))] + DOCUMENTS
    left = remove_repeats(documents(spark, rows).repartition(3), window=12, removed_column="size", **limits).collect()
    want = Counter()
    for row, kept in zip(rows, expected([r[1] for r in rows], 12)):
        lost = len((row[1] or "").encode().split()) - len(kept.split(" ") if kept else [])
        want[row[0], kept if lost else row[1], lost, row[3]] += 1
    assert left[0].asDict().keys() == {"doc_id", "text", "row_number", "size"}
    assert Counter((r.doc_id, r.text, r.size, r.row_number) for r in left) == want
    assert sum(r.size for r in left) > 1_000


@pytest.mark.parametrize("many_passages", [20_000, 0])
def test_a_text_that_repeats_itself_loses_the_repeats(spark, many_passages):
    # Made-up texts: each says a few words over and over, which no other text has.
    texts = [f"begin{p} " + " ".join(f"w{p}_{i % p}" for i in range(12 + p + p % 3)) for p in range(1, 16)]
    left = remove_repeats(documents(spark, [(p, t, p, None) for p, t in enumerate(texts)]), window=12, many_passages=many_passages)
    assert [r.text for r in left.orderBy("doc_id").collect()] == expected(texts, 12)


def test_an_empty_table_stays_empty(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_query_digests_the_words_that_stay(spark, tmp_path):
    texts = made_up_texts(random.Random(9), 40) + [" ".join(f"x{i}" for i in range(50)) + end for end in ("", "\n", " y")]
    rows = [(i, t, i, None) for i, t in enumerate(texts)] + DOCUMENTS
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter(jobs.repeat_free_documents(spark, str(tmp_path)).collect())
    want = Counter()
    for row, kept in zip(rows, expected([r[1] for r in rows], 35)):
        words = len((row[1] or "").encode().split())
        want[row[0], words, words - len(kept.split(" ") if kept else []), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert got == want
