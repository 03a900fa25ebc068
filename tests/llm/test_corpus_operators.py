"""Toxicity, line dedup, n-gram join, web archives and the pipeline on small made-up rows."""

import base64
import hashlib
import io
import random
import re
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_rows import DOCUMENTS, documents
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import ngram_join, web_archive
from encore.llm.common import sent_if_small
from encore.llm.line_dedup import dedup_lines
from encore.llm.ngram_join import Similarity, similar_groups
from encore.llm.toxicity import label_model, score, train

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sol") for b in ("na", "li", "ster", "mop", "ve", "gra", "")]


def prose(chance, sentences=8):
    return "\n".join(" ".join(chance.choice(WORDS) for _ in range(chance.randrange(6, 14))).capitalize() + "."
                     for _ in range(sentences))


def test_toxicity_separates_held_out_texts(spark):
    # Made-up texts; "zorg" stands for an insult with many endings that no lexicon knows.
    chance = random.Random(1)
    rows, labels = [], []
    for i in range(300):
        text, toxic = prose(chance), i % 5 == 0
        if toxic and i % 2:
            text = text.replace(".", f" zorg{chance.choice('aeiou')}{chance.choice('lmn')} zorg{chance.choice('xyz')}.", 2)
        elif toxic:
            text += " You pathetic idiot."
        rows.append((i, text, i, None))
        labels.append((i, int(toxic)))
    table = documents(spark, rows + [(None, None, None, None), (900, None, 1, "a"), (901, "", 1, "a")])
    marks = spark.createDataFrame([r for r in labels if r[0] % 3] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = score(table, train(table, marks), score_column="size").collect()
    found = {r.doc_id: r.size for r in scored}
    assert len(scored) == 303 and all(0 <= s <= 1 for s in found.values()) and found[901] < 0.5
    held_out = [(found[i], toxic) for i, toxic in labels if i % 3 == 0]
    assert sum((s >= 0.7) == bool(toxic) for s, toxic in held_out) >= 0.95 * len(held_out)
    plain = train(table, marks.limit(0))
    assert plain.score("you are an idiot") > plain.score("you are a friend")


def test_label_model_recovers_classes_from_votes_alone():
    chance = np.random.default_rng(3)
    truth = chance.random(4_000) < 0.2
    votes = np.stack([chance.random(4_000) < np.where(truth, 0.5, 0.002) for _ in range(8)], axis=1).astype(float)
    posterior = label_model(votes, 0.2)
    assert ((posterior > 0.5) == truth).mean() > 0.95
    # Equal rows may be given once, so memory follows the different ones.
    distinct, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert len(distinct) < 400 and np.allclose(label_model(distinct, 0.2, counts=counts)[place], posterior)


def test_repeated_passages_stay_once_wherever_they_stand(spark):
    chance = random.Random(4)
    passage = " ".join(chance.choice(WORDS) for _ in range(60)) + "."
    many = prose(chance, 12)
    own = [prose(chance, 4) for _ in range(8)]
    rows = [(110 + i, f"{text}\n{passage}\n{own[-1 - i]}x" if i < 4 else f"{text}\n{many}", i, "Thank you.")
            for i, text in enumerate(own[:7])]
    rows += [(150, own[0] + "\nThank you.", 1, None), (151, own[1] + "x\nThank you.", 1, None)]
    cleaned = dedup_lines(documents(spark, rows + DOCUMENTS), removed_column="size").collect()
    texts = {r.doc_id: r.text for r in cleaned}
    assert len(cleaned) == len(rows) + len(DOCUMENTS)
    assert passage in texts[110] and not any(passage in texts[i] for i in (111, 112, 113))
    held = [len(set(many.split("\n")) & set(texts[i].split("\n"))) for i in (114, 115, 116)]
    assert held[0] == 12 and max(held[1:]) <= 4
    assert texts[151].endswith("Thank you.") and texts[3] is None and texts[4] == ""
    assert dedup_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("lines,words", [(2, 26), (4, 14), (5, 12), (7, 5)])
def test_passages_of_short_lines_go_whole_between_any_neighbours(spark, lines, words):
    chance = random.Random(lines)

    def line(n):
        return " ".join(f"{chance.choice(WORDS)}{chance.randrange(10_000)}" for _ in range(n))
    rows, own = [], {}
    for pair in range(12):
        passage = [line(words) for _ in range(lines)]
        for doc_id in (200 + pair, 300 + pair):
            before, after = [line(9), line(8)], [line(7), line(40)]
            own[doc_id] = "\n".join(before + (passage if doc_id < 300 else []) + after)
            rows.append((doc_id, "\n".join(before + passage + after), 1, None))
    for r in dedup_lines(documents(spark, rows)).collect():
        assert (r.text, r.removed_words) == (own[r.doc_id], lines * words if r.doc_id >= 300 else 0)


def test_passages_repeated_within_one_text_keep_their_first_place(spark):
    lines = [f"ten words number {i} " * 3 for i in range(20)]
    turns = [f"{word} " * 12 for word in ("one", "two", "three")]
    rows = [(i, "\n".join([line] * 9 + [f"end{i}"]), 1, None) for i, line in enumerate(lines)]
    texts = {r.doc_id: r.text for r in dedup_lines(documents(spark, rows + [(50, "\n".join(turns * 4), 1, None)])).collect()}
    assert texts[50] == "\n".join(turns)
    for i, line in enumerate(lines):
        assert texts[i] in ["\n".join([line] * n + [f"end{i}"]) for n in (1, 2, 3)]


def test_long_lists_are_not_broadcast_however_few_rows_hold_them(spark):
    rows = spark.range(3).select("id", F.sequence(F.lit(1), F.lit(40)).alias("spans"))
    assert sent_if_small(rows, 30, lists="spans") is rows
    assert sent_if_small(rows, 33, lists="spans") is not rows


def shingles_by_hand(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def groups_by_hand(rows, width, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        sets[doc_id] = shingles_by_hand(text, width)
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(i for i in sets if i is not None)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i) if i is not None else None) for i in sets}


@pytest.mark.parametrize("width,percent,block_rows", [(3, 90, 4_000), (5, 80, 4_000), (3, 80, 5)])
def test_similar_groups_match_comparing_all_pairs(spark, monkeypatch, width, percent, block_rows):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block_rows)
    chance = random.Random(width * percent)
    rows = list(DOCUMENTS)
    for base in range(6):
        words = prose(chance, chance.randrange(1, 30)).split()
        for copy in range(12):
            # Copies drift apart, so that some link only through others.
            words = list(words)
            for _ in range(chance.randrange(0, 3)):
                words[chance.randrange(len(words))] = chance.choice(WORDS)
            rows.append((100 * base + copy + 100, " ".join(words), copy, None))
    found = similar_groups(documents(spark, rows), Similarity(width, percent)).collect()
    wanted = groups_by_hand(rows, width, percent)
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == wanted[r.doc_id], r
        else:
            assert r.component_id is None
    assert similar_groups(documents(spark, [])).count() == 0


def test_no_task_gets_more_texts_when_a_block_hardly_links(spark, monkeypatch):
    chance, search, most = random.Random(9), ngram_join._search, []

    def counted(texts, members, similarity):
        task = [c for c in ("block", "piece", "batch") if c in members.columns]
        most.append(members.groupBy(task).count().agg(F.max("count")).first()[0])
        return search(texts, members, similarity)
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 10)
    monkeypatch.setattr(ngram_join, "_search", counted)
    template = [f"{chance.choice(WORDS)}{i}" for i in range(60)]
    rows = []
    for i in range(150):
        words = list(template)
        for _ in range(3):
            words[chance.randrange(len(words))] = f"own{chance.randrange(60)}"
        rows.append((i, " ".join(words), i, None))
    found = similar_groups(documents(spark, rows), Similarity(3, 80)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_hand(rows, 3, 80)
    assert len(most) == 2 and max(most) <= 50


def test_a_common_phrase_alone_brings_no_documents_together(spark, monkeypatch):
    search, searched = ngram_join._search, []

    def counted(texts, members, similarity):
        searched.append(members.count())
        return search(texts, members, similarity)
    monkeypatch.setattr(ngram_join, "_search", counted)
    phrase = " ".join(f"common{i}" for i in range(12))
    rows = [(i, " ".join(f"own{i}x{j}" for j in range(120)) + " " + phrase, i, None) for i in range(80)]
    found = similar_groups(documents(spark, rows), Similarity(3, 80)).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert searched == [0]


def test_archives_give_back_every_page(spark, scratch):
    pages = [(1, "http://a.example/", "<p>same</p>"), (2, "http://b.example/\r\nX: 1", "<p>same</p>"), (3, None, None),
             (4, "http://d.example/ü", ""), (5, "u", "<p>größer \U0001f600</p>\r\n\r\nrest"), (None, "u", "<p>same</p>"),
             (None, "v", "alone"), (6, "w", "x" * 3_000_000), (6, "w", "x" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = web_archive.read_archives(web_archive.write_archives(table, f"file:{scratch}/packages")).collect()
    full = defaultdict(int)
    for page_id, _, html in pages:
        full[html or ""] = max(full[html or ""], page_id or 0)
    wanted = Counter()
    for page_id, _, html in pages:
        body = (html or "").encode()
        keep = full[html or ""] or None
        again = page_id != keep
        wanted[page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
               "revisit" if again else "response", keep if again else None] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == wanted
    assert {bytes(r.payload) for r in found if r.page_id == 5} == {pages[4][2].encode()}
    assert web_archive.read_archives(web_archive.write_archives(table.limit(0), f"file:{scratch}/none")).count() == 0


def test_tasks_reading_archives_follow_their_bytes(spark, scratch):
    chance = random.Random(2)
    pages = spark.createDataFrame([(i, "u", prose(chance, 20)) for i in range(200)], "page_id long, url string, html string")
    packages = web_archive.write_archives(pages.coalesce(1), f"file:{scratch}/packages")
    found = web_archive.read_archives(packages, block_bytes=2_000, task_bytes=20_000)
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 200 and len(per_task) >= 5 and max(per_task) <= 60


def test_directory_reader_handles_zip64_and_comments():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as package:
        for i in range(66_000):
            package.writestr(f"f{i}", b"")
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        package.comment = b"a comment"
    members = web_archive.read_directory(data)
    assert len(members) == 66_001 and members["big"].stored
    assert data.getvalue()[members["big"].start:][:members["big"].size] == b"stored bytes"


def test_pipeline_stages_take_odd_rows_and_keep_clean_documents(spark, scratch):
    chance = random.Random(9)
    clean = [(1_000 + i, prose(chance, 12), i, "x") for i in range(30)]
    labels = spark.createDataFrame([(1_000 + i, 0) for i in range(30)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for rows in (DOCUMENTS + clean, []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, scratch)
            if name != "packing":
                assert result.columns == docs.columns
            docs = corpus_pipeline.stored(result, "test")
        assert {r.doc_id for r in docs.collect()} >= {r[0] for r in rows if (r[0] or 0) >= 1_000}


def test_short_repeats_from_different_documents_stay(spark):
    # Three lines of ten words that stand together only here; each is repeated in a document of its own.
    chance = random.Random(8)
    lines = [" ".join(chance.choice(WORDS) for _ in range(10)) + "." for _ in range(60)]
    texts = ["\n".join(lines[i:i + 3]) for i in range(0, 60, 3)]
    texts += [f"{prose(chance, 2)}\n{line}\n{prose(chance, 2)}" for line in lines]
    left = dedup_lines(documents(spark, [(i, t, i, None) for i, t in enumerate(reversed(texts))])).collect()
    assert {r.text for r in left} == set(texts) and sum(r.removed_words for r in left) == 0
