"""Removes every long run of words that stands anywhere else in the corpus.

A window is a run of ``window`` words. Equal windows must meet in one task without
comparing all texts, so each window is filed under a key that its words alone decide:
the smallest hash among its short word groups. Neighbouring windows mostly share it,
and together they form a passage of at most twice a window.

1. Keys are counted over all documents. A window whose key occurs once is unique, unless
   its passage repeats itself ("la la la"), which counts as two passages.
2. Passages with repeated keys are cut out, equal ones are counted once per task, and
   shards of them, chosen by key, each get a compressed FM-index.
3. Every passage runs through its shard's index by backward search. Where the match
   that ends in a word is at least a window long, it is reported.

A key with very many different passages (a common sentence in changing surroundings)
would make one shard grow with the corpus. The windows of such keys are filed each
under its own hash instead, which spreads them over all shards.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import free_name
from encore.llm.common import hash_each, hash_windows, scramble, sent_if_small, stored, text_slices
from encore.llm.fm_index import FMIndex
from encore.llm.key_filter import KeyFilter

#: Words in the groups whose smallest hash files a window.
GROUP_WORDS = 8
#: Different passages from which a key's windows are filed one by one.
MANY_PASSAGES = 20_000
#: Words that one FM-index holds, on average.
SHARD_WORDS = 1_000_000
#: Text that is read at once inside a task.
SLICE = 2_000_000
#: Words of a match that is tried first after a window failed, to rule out its neighbours too.
PROBE = 4
#: An odd number and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each range of values, equal for equal ranges at any place."""
    powers, inverses = (np.cumprod(np.full(len(hashes) + 1, base, dtype=np.uint64)) for base in (BASE, INVERSE))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers[:-1])])
    return scramble((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def find_passages(hashes: np.ndarray, edges: np.ndarray, window: int, spread: np.ndarray) -> tuple:
    """(starts, ends, keys) of the passages of several documents whose words lie one after another.

    ``edges`` are the places where documents begin and end; ``spread`` are the keys whose windows
    are filed one by one. Every window lies in exactly one passage.
    """
    count = len(hashes) - window + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    group = min(GROUP_WORDS, window)
    keys = sliding_min(hash_windows(hashes, group), window - group + 1)
    place = np.arange(count)
    inside = place + window <= np.repeat(edges[1:], np.diff(edges))[:count]
    alone = np.flatnonzero(np.isin(keys, spread)) if len(spread) else np.empty(0, dtype=np.int64)
    keys[alone] = hash_ranges(hashes, alone, alone + window)
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | ~inside[:-1]])
    new[alone] = True
    first = np.maximum.accumulate(np.where(new, place, 0))
    new |= (place - first) % window == 0
    starts = np.flatnonzero(new & inside)
    breaks = np.append(np.flatnonzero(new | ~inside), count)
    return starts, breaks[np.searchsorted(breaks, starts, side="right")] + window - 1, keys[starts]


def repeat_themselves(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Whether each passage holds one of its windows twice, as texts do that say a few words over and over."""
    out = np.zeros(len(starts), dtype=bool)
    if len(starts):
        place = np.arange(len(hashes) - window + 1)
        content = hash_ranges(hashes, place, place + window)
        # Equal windows of a passage are neighbours in this order: what lies between them is in the passage too.
        order = np.argsort(content, kind="stable")
        same = np.flatnonzero(content[order[1:]] == content[order[:-1]])
        passage = np.searchsorted(starts, order[same], side="right") - 1
        out[passage[(passage >= 0) & (order[same + 1] + window <= ends[passage])]] = True
    return out


def search(passages: list, copies: np.ndarray, window: int) -> tuple:
    """(passage, start, end) of word ranges made of windows that occur at least twice in ``passages``.

    ``passages`` are texts with single spaces, each at most two windows long; ``copies`` says how
    often each one occurs. A second copy stands for all further ones.
    """
    again = [p for p, n in zip(passages, copies) if n > 1]
    tokens = pa.array(" \n ".join([*passages, *again, ""]).split(" ")[:-1]).dictionary_encode()
    mark = tokens.dictionary.index("\n").as_py()
    symbols = tokens.indices.to_numpy().astype(np.int64) + 1
    symbols[symbols == mark + 1] = 0
    begin = np.concatenate([[0], np.flatnonzero(symbols == 0) + 1])[:len(passages) + 1]
    index = FMIndex(symbols, 2 * window)

    # ``last`` is the start of the last window not judged yet; ``goal`` is set while a short match is tried.
    who = np.arange(len(passages))
    last = np.diff(begin) - 1 - window
    end, goal = last + window, np.full(len(who), -1)
    at, low, high = end.copy(), np.zeros_like(end), np.full(len(who), index.length)
    found = []
    while len(who):
        at = at - 1
        low, high = index.extend(symbols[begin[who] + at], low, high)
        single, trying = high - low < 2, goal >= 0
        start = np.where(single, at + 1, at)
        whole = ~trying & (start <= last) & (single | (at == 0))
        found.append((who[whole], start[whole], end[whole]))
        failed = ~trying & single & (start > last)
        # A short range that occurs once rules out all windows that hold it.
        ruled_out = single & (trying | (failed & (end - at <= PROBE)))
        probe = failed & ~ruled_out
        passed = trying & ~single & (at == goal)
        last = np.where(whole, start - 1, np.where(ruled_out, end - window - 1, np.where(passed, last - 1, last)))
        fresh = whole | ruled_out | passed
        goal = np.where(probe, at, np.where(fresh, -1, goal))
        end = np.where(fresh, last + window, np.where(probe, at + PROBE, end))
        begun = fresh | probe
        at, low, high = np.where(begun, end, at), np.where(begun, 0, low), np.where(begun, index.length, high)
        left = last >= 0
        who, last, end, goal, at, low, high = (x[left] for x in (who, last, end, goal, at, low, high))
    return tuple(np.concatenate(part) for part in zip(*found))


def _documents(batches, window: int, spread: np.ndarray):
    """For each slice of texts: its words and their hashes, passages, and where each document's words begin."""
    for batch in batches:
        done = 0
        for texts in text_slices(batch["text"], SLICE):
            words = [(t or "").encode().split() for t in texts]
            edges = np.cumsum([0] + [len(w) for w in words])
            keys = batch["text_key"].slice(done, len(texts)).to_numpy(zero_copy_only=False)
            done += len(texts)
            flat = [word for own in words for word in own]
            hashes = hash_each(flat)
            starts, ends, found = find_passages(hashes, edges, window, spread)
            yield flat, hashes, edges, keys, starts, ends, found, hash_ranges(hashes, starts, ends)


def _counted(texts: DataFrame, window: int, spread: np.ndarray) -> DataFrame:
    """(key, n, kinds): how many passages each key has, and how many different ones.

    A passage that repeats itself counts twice in ``n``.

    Where there are ``spread`` keys, only the windows filed one by one in their place are counted.
    """
    def count(batches):
        for _, hashes, _, _, starts, ends, keys, content in _documents(batches, window, spread):
            times = 1 + repeat_themselves(hashes, starts, ends, window)
            if len(spread):
                times = times[keys == content]
                keys = content = content[keys == content]
            _, first, same = np.unique(content, return_index=True, return_inverse=True)
            counts = np.bincount(same, weights=times, minlength=len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view(np.int64)), pa.array(content[first].view(np.int64)), pa.array(counts)],
                ["key", "content", "n"])

    return (texts.mapInArrow(count, "key long, content long, n long").groupBy("key", "content").agg(F.sum("n").alias("n"))
            .groupBy("key").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")))


def _cut_out(texts: DataFrame, window: int, spread: np.ndarray, repeated: KeyFilter) -> DataFrame:
    """(key, words, texts, starts) of the passages whose key is repeated, equal ones of a slice once with all places."""
    def cut(batches):
        for words, _, edges, text_keys, starts, ends, keys, content in _documents(batches, window, spread):
            some = repeated.may_hold(keys)
            starts, ends, keys, content = starts[some], ends[some], keys[some], content[some]
            _, first, same = np.unique(content, return_index=True, return_inverse=True)
            order = np.argsort(same, kind="stable")
            document = np.searchsorted(edges, starts[order], side="right") - 1
            places = text_keys[document], (starts[order] - edges[document]).astype(np.int32)
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(same, minlength=len(first)))]).astype(np.int32))
            found = [b" ".join(words[a:b]) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view(np.int64)), pa.array(found, pa.string()),
                 *[pa.ListArray.from_arrays(offsets, pa.array(place)) for place in places]],
                ["key", "words", "texts", "starts"])

    return texts.mapInArrow(cut, "key long, words string, texts array<long>, starts array<int>")


def search_shard(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """The repeated word ranges (text_key, start, end) at all places of a shard's passages."""
    kind, words = pd.factorize(shard["words"])
    copies = np.bincount(kind, weights=shard["texts"].map(len)).astype(np.int64)
    passage, start, end = search(words.tolist(), copies, window)
    order = np.argsort(passage, kind="stable")
    edges = np.searchsorted(passage[order], np.arange(len(words) + 1))
    # Each place of a passage has all the ranges found in it.
    places = np.repeat(kind, shard["texts"].map(len))
    texts, starts = np.concatenate(shard["texts"].to_numpy()), np.concatenate(shard["starts"].to_numpy())
    ranges = np.diff(edges)[places]
    place = np.repeat(np.arange(len(places)), ranges)
    nth = np.arange(len(place)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    found = order[edges[places[place]] + nth]
    return pd.DataFrame({"text_key": texts[place], "start": starts[place] + start[found], "end": starts[place] + end[found]})


def remove_ranges(text: str, ranges: list) -> tuple:
    """(text, words removed): the words outside the ``ranges``, with single spaces between them."""
    words = text.encode().split()
    gone = np.zeros(len(words), dtype=bool)
    for r in ranges:
        gone[r["start"]:r["end"]] = True
    return b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode(), int(gone.sum())


def remove_repeats(documents: DataFrame, text_column: str = "text", window: int = 35,
                   removed_column: str = "removed_words", many_passages: int = MANY_PASSAGES,
                   shard_words: int = SHARD_WORDS) -> DataFrame:
    """The documents without the words of any ``window`` that occurs elsewhere, and how many went.

    Every occurrence goes, the first one too, and windows are judged on the texts as
    given. Words end at ASCII white space and are compared as they are. All rows come
    back: rows that repeat one text are copies of each other, and NULL, empty and shorter
    texts lose nothing. A text that loses words has single spaces between those it keeps;
    others are unchanged. Other columns stay; one called ``removed_column`` is replaced.
    """
    documents = documents.drop(removed_column)
    texts = documents.where(F.octet_length(text_column) >= 2 * window - 1).select(
        F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))

    spread = np.empty(0, dtype=np.uint64)
    counts = stored(_counted(texts, window, spread).where("n > 1"), "passage-keys")
    # Few keys can have so many passages: at most the corpus's passages divided by the limit.
    common = [row.key for row in counts.where(F.col("kinds") > many_passages).select("key").toLocalIterator()]
    if common:
        spread = np.sort(np.array(common, dtype=np.int64).view(np.uint64))
        alone = stored(_counted(texts, window, spread).where("n > 1"), "window-keys")
        counts = counts.where(F.col("kinds") <= many_passages).unionByName(alone)

    kinds = counts.agg(F.sum("kinds")).first()[0] or 0
    shards = -(-kinds * 2 * window // shard_words) or 1
    passages = _cut_out(texts, window, spread, KeyFilter.of(counts, "key"))
    repeats = passages.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards))).applyInPandas(
        lambda shard: search_shard(shard, window), "text_key long, start int, end int")
    key, spot = free_name(documents.columns, "text_key"), free_name(documents.columns, "ranges")
    ranges = stored(repeats.groupBy(F.col("text_key").alias(key)).agg(
        F.collect_set(F.struct("start", "end")).alias(spot)), "ranges")

    @F.pandas_udf("text string, words long")
    def without(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if r is None else remove_ranges(t, r) for t, r in zip(text, ranges)],
                            columns=["text", "words"])

    left, lost = free_name(documents.columns, "left"), F.col(spot).isNotNull()
    joined = documents.withColumn(key, F.xxhash64(text_column)).join(sent_if_small(ranges, lists=spot), key, "left")
    cut = joined.withColumn(left, F.when(lost, without(F.when(lost, F.col(text_column)), spot)))
    return cut.select(*[F.when(lost, F.col(f"{left}.text")).otherwise(F.col(c)).alias(c) if c == text_column else F.col(c)
                        for c in documents.columns], F.coalesce(f"{left}.words", F.lit(0)).alias(removed_column))
