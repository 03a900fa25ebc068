"""Sharding, quality rules, exact dedup, BPE, token counts and packing against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from odd_rows import DOCUMENTS, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from encore.llm import bpe, packing, token_counts
from encore.llm.exact_dedup import exact_groups
from encore.llm.quality import clean_documents, quality, repeated_words
from encore.llm.sharding import assign_shards, permute, row_at


def token_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_a_bijection_with_an_inverse(n):
    places = permute(np.arange(n), n, seed=3)
    assert sorted(places) == list(range(n))
    assert list(row_at(places, n, seed=3)) == list(range(n))
    if n >= 1000:
        assert list(places) != list(permute(np.arange(n), n, seed=4))


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = documents(spark)
    placed = assign_shards(rows, ["doc_id", "text", "size"], 5, seed=1).collect()
    assert Counter((r.doc_id, r.text, r.size, r.row_number) for r in placed) == Counter(DOCUMENTS)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = assign_shards(rows.repartition(7), ["doc_id", "text", "size"], 5, seed=1).collect()
    key = lambda r: (str(r.doc_id), str(r.text), r.shard, r.slot)
    assert sorted(map(key, again)) == sorted(map(key, placed))
    assert assign_shards(rows.limit(0), ["doc_id"], 5).count() == 0


def repeated_by_hand(words, width=8):
    runs = Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    return len({i + j for i in range(len(words) - width + 1) if runs[tuple(words[i:i + width])] > 1
                for j in range(width)})


def test_repeated_words_match_a_plain_count():
    chance = random.Random(5)
    lists = [[chance.choice([b"a", b"b"]) for _ in range(chance.randrange(40))] for _ in range(200)] + [[]]
    assert list(repeated_words(lists)) == [repeated_by_hand(words) for words in lists]


def test_quality_measures_match_their_definitions(spark):
    judged = quality(documents(spark), result_column="size").select("doc_id", "text", "size.*").collect()
    assert len(judged) == len(DOCUMENTS)
    for r in judged:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, repeats = set(), 0
        for line in text.split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeats += line in seen
                seen.add(line)
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text)) and r.n_dup_lines == repeats
        assert r.n_repeat_words == repeated_by_hand(words)
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_failed_lines_go_and_mostly_failed_documents_with_them(spark):
    good = "This sentence is long enough to be kept and it ends just as sentences do."
    other = "Another line of ordinary prose follows here, again with a proper end and some more words."
    rows = [(1, f"Home | About | Contact\n{good}\n{other}\nWe use cookies.", 1, "a"),
            (2, "Home | About | News | Shop | Help | Jobs | Press | Legal | Terms | More | Even | Longer\n" + other, 2, "b"),
            (3, "THIS IS SHOUTED TEXT, ALL OF IT, AND NO ONE WANTS TO READ IT IN A CORPUS OF CLEAN PROSE!", 3, "c")]
    kept = clean_documents(documents(spark, rows)).collect()
    assert [tuple(r) for r in kept if r.doc_id == 1] == [(1, f"{good}\n{other}", 1, "a")]
    assert 3 not in {r.doc_id for r in kept}
    assert clean_documents(documents(spark, [])).count() == 0


def test_exact_groups_match_grouping_whole_texts(spark):
    chance = random.Random(2)
    prose = [" ".join(chance.choice(["Alpha.", "beta", "Gamma!", "delta", "É."]) for _ in range(1_500)) for _ in range(4)]
    rows = DOCUMENTS + [(20 + i, chance.choice(prose) + " " * chance.randrange(3), i, None) for i in range(12)]
    found = exact_groups(documents(spark, rows)).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, len(text or "")))
    wanted = Counter()
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (-m[1], m[0] is None, m[0] or 0))[0]
        for doc_id, _ in members:
            wanted[doc_id, keep, len(members), doc_id == keep, hashlib.sha256(bare.encode()).hexdigest()] += 1
    assert Counter(map(tuple, found)) == wanted
    assert exact_groups(documents(spark, [])).count() == 0


def test_bpe_round_trip_equals_the_tokenizer_library(spark):
    path = token_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    coded = bpe.round_trip(documents(spark), path, decoded_column="size").collect()
    assert len(coded) == len(DOCUMENTS)
    for r in coded:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.size) == (r.text or "").encode()
    assert bpe.round_trip(documents(spark, []), path).count() == 0


def test_bpe_merges_match_a_plain_merge_loop():
    chance = random.Random(7)
    ranks = {bytes([b]): b for b in range(256)}
    letters = [b"a", b"b", b"c"]
    for _ in range(60):
        token = chance.choice(letters) + chance.choice(letters)
        if token not in ranks:
            ranks[token] = len(ranks)
            letters.append(token)

    def merge(piece):
        if piece in ranks:
            return [ranks[piece]]
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while True:
            pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
            if not pairs:
                return [ranks[p] for p in parts]
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
    pieces = [bytes(chance.choice(b"abc") for _ in range(chance.randrange(1, 70))) for _ in range(400)]
    found = bpe.BytePairs(ranks).merge(pieces)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [merge(p) for p in pieces]


def test_unigram_counts_equal_the_tokenizer_library(spark):
    vocabulary, fallback = token_counts.read_vocabulary(token_file("piece_bpe_32k.model"))
    bytes_ = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    lowest = min(score for _, score in vocabulary)
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *((p, s) for p, s in vocabulary)], 0, False))
    counter = token_counts.UnigramCounter([("<unk>", 0.0), *vocabulary], byte_fallback=False)
    assert fallback and bytes_ and counter.unknown == lowest - 10
    for _, text, *_ in DOCUMENTS:
        if text and len(text) < 1_000:
            marked = "▁" + text.replace(" ", "▁")
            assert counter.count(text) == len(library.encode(marked, add_special_tokens=False).ids), text
    counted = token_counts.count_tokens(documents(spark), token_file("piece_bpe_32k.model"), count_column="size")
    found = {(r.doc_id, r.text): r.size for r in counted.collect()}
    assert found[3, None] == found[4, ""] == 0 and found[6, "one"] == counter.count("one") and len(counted.columns) == 4


def test_pieces_are_cut_from_the_tokenizer_ids(spark):
    library = Tokenizer.from_file(token_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    rows = packing.tokenize(documents(spark).withColumnRenamed("row_number", "piece"),
                            token_file("byte_bpe_50k.json")).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for doc_id, text, *_ in DOCUMENTS:
        if doc_id in (None, 7):
            continue
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == ids
        assert all(r.length == 2048 for r in own[1:]) and [r.piece for r in own] == list(range(len(own)))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and
                   r.ids == ids[r.start:r.start + r.length] for r in own)


def test_packing_leaves_no_gaps_and_nears_the_least_number(spark):
    chance = random.Random(11)
    lengths = [min(2048, 1 + int(chance.expovariate(1 / 700))) for _ in range(3_000)] + [2048] * 20
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "id long, length long, offset string")
    packed = packing.pack(pieces, ["id"]).collect()
    assert sorted((r.id, r.length) for r in packed) == list(enumerate(lengths))
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(lengths) // 2048) + 1
    assert packing.pack(pieces.limit(0), ["id"]).count() == 0
    with pytest.raises(Exception, match="piece lengths"):
        packing.pack(pieces.withColumn("length", F.lit(None).cast("long")), ["id"]).count()


def test_bin_completion_beats_best_fit_where_best_fit_wastes_room():
    # Capacity 10: {6, 4} leaves 3+3+2 and 2+... apart; a full solution exists with two sequences.
    counts = np.bincount([5, 3, 2, 4, 3, 3], minlength=11)
    assert sum(times for _, times in packing.bin_completion(counts, 10)) == 2
    for seed in range(40):
        chance = random.Random(seed)
        sizes = [chance.randrange(1, 11) for _ in range(7)]
        best = fewest_by_hand(sizes, 10)
        plan = packing.bin_completion(np.bincount(sizes, minlength=11), 10)
        assert sorted(x for filling, times in plan for _ in range(times) for x in filling) == sorted(sizes)
        assert sum(times for _, times in plan) == best


def test_bin_completion_mixes_fillings_around_equal_largest_pieces():
    sizes = [7] * 2 + [6] * 3 + [5] * 4 + [4] * 4
    plan = packing.bin_completion(np.bincount(sizes, minlength=18), 17)
    assert sorted(x for filling, times in plan for _ in range(times) for x in filling) == sorted(sizes)
    assert sum(times for _, times in plan) == 4


def test_every_undominated_filling_is_listed_once():
    for seed in range(30):
        chance = random.Random(seed)
        sizes = [chance.randrange(1, 12) for _ in range(9)]
        largest = max(sizes)
        found = [f for f in packing.fillings(np.bincount(sizes, minlength=21), 20, largest) if f]
        rest = sorted(sizes)[:-1]
        every = {tuple(sorted((rest[i] for i in range(8) if mask >> i & 1), reverse=True)) for mask in range(256)}
        fitting = [f for f in every if sum(f) <= 20 - largest]

        def covers(better, worse):
            """Whether the pieces of ``worse`` can be dealt onto those of ``better`` without overfilling one."""
            def deal(i, rooms):
                return i == len(worse) or any(room >= worse[i] and deal(i + 1, rooms[:j] + (room - worse[i],) + rooms[j + 1:])
                                              for j, room in enumerate(rooms))
            return deal(0, better)
        assert len(found) == len(set(found))
        assert {f[1:] for f in found} == {f for f in fitting if not any(f != g and covers(g, f) for g in fitting)}


def fewest_by_hand(sizes, capacity):
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= sizes[i]:
                place(i + 1, rooms[:j] + [room - sizes[i]] + rooms[j + 1:])
        place(i + 1, rooms + [capacity - sizes[i]])
    place(0, [])
    return best
