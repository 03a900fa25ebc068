"""Packs tokenised documents into as few fixed-length sequences as it can.

Lengths are small whole numbers, so the whole corpus is described by how many
pieces have each length: at most ``capacity`` numbers, however large the corpus.
The bin completion search runs on those counts. Around the largest piece left it
enumerates the fillings of the sequence that no other filling dominates, applies
one some number of times, and goes on. Best-fit completion gives the first
solution; branches whose waste already rules out a better one are cut. A first
sweep looks only at the closest fillings, applied as often as the counts allow;
a second one leaves nothing out. The search ends at the least possible number of
sequences, when no branch is left, or after ``nodes`` steps of each sweep. Spark
then numbers the pieces of each length and looks up each one's place.
"""

import json
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import free_name
from encore.llm.bpe import PATTERN
from encore.operators.facts import dense_ids
from encore.sinks.scratch import cut_lineage

END_OF_DOCUMENT = 0


def closest_fillings(counts: np.ndarray, capacity: int, largest: int, most: int = 4) -> list:
    """A few ways to fill a sequence that holds ``largest``, least waste first.

    ``counts[l]`` pieces of length ``l`` are left, ``largest`` among them. One to
    three more pieces are combined; space left after that is filled with the best
    fitting pieces, so no filling leaves room for any piece.
    """
    counts = counts.copy()
    counts[largest] -= 1
    room = capacity - largest
    lengths = np.flatnonzero(counts[:room + 1])
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return [(largest,)]
    fit = np.zeros(room + 1, dtype=np.int64)
    fit[lengths] = lengths
    fit = np.maximum.accumulate(fit)
    first = lengths[::-1]
    second = fit[room - first]
    second = np.where((second == first) & (counts[first] < 2), fit[np.maximum(second - 1, 0)], second)
    third = fit[room - first - second]
    order = np.lexsort((-first, room - first - second - third))
    found, least = [], -1
    for i in order:
        filling, left, taken = [largest], room, {}
        for piece in (int(first[i]), int(second[i])):
            if piece and piece <= left and taken.get(piece, 0) < counts[piece]:
                filling.append(piece)
                left -= piece
                taken[piece] = taken.get(piece, 0) + 1
        best = int(fit[left])
        while best:
            if taken.get(best, 0) < counts[best]:
                filling.append(best)
                left -= best
                taken[best] = taken.get(best, 0) + 1
                best = int(fit[left])
            else:
                best = int(fit[best - 1])
        filling = tuple(sorted(filling, reverse=True))
        if filling not in [f for _, f in found] and (least < 0 or left <= least or len(found) < 2):
            found.append((left, filling))
            least = left if least < 0 else min(least, left)
        if len(found) == most or (found and i == order[min(len(order) - 1, 4 * most)]):
            break
    return [f for _, f in sorted(found, key=lambda x: x[0])]


def fillings(counts: np.ndarray, capacity: int, largest: int):
    """Every undominated way to fill a sequence that holds ``largest``, found as it is asked for.

    Sets of pieces come in order, longest pieces first; each dominated one gives
    None, so that a caller can count the steps.
    """
    left, at, chosen = capacity - largest, 0, []
    unused = counts[:left + 1].tolist()
    if largest <= left:
        unused[largest] -= 1
    lengths = [x for x in range(left, 0, -1) if unused[x] > 0]
    while True:
        while at < len(lengths):
            if lengths[at] <= left and unused[lengths[at]]:
                chosen.append(at)
                unused[lengths[at]] -= 1
                left -= lengths[at]
            else:
                at += 1
        pieces = [lengths[i] for i in chosen]
        yield None if dominated(pieces, [x for x in lengths if unused[x]], left) else (largest, *pieces)
        if not chosen:
            return
        # Without the last piece, and from there on only with shorter ones.
        at = chosen.pop()
        unused[lengths[at]] += 1
        left += lengths[at]
        at += 1


def dominated(pieces: list, unused: list, left: int) -> bool:
    """Whether an unused piece fits into the space ``left``, or does once it replaces pieces.

    It may replace a shorter piece, or several that are together no longer than
    itself: those fit wherever it would have gone, so nothing is lost by the change.
    """
    if not unused:
        return False
    if min(unused) <= left:
        return True
    # Bit n of each number stands for length n.
    single = several = 0
    for piece in pieces:
        several |= (several | single) << piece
        single |= 1 << piece
    spare = sum(1 << x for x in unused)
    return any((several << more | (single << more if more else 0)) & spare for more in range(left + 1))


def best_fit(counts: np.ndarray, capacity: int) -> list:
    """[(filling, times)] by completing the largest piece with the longest that still fit."""
    counts, plan = counts.copy(), []
    while counts.any():
        room, need = capacity, {}
        while room:
            fitting = np.flatnonzero(counts[:room + 1])
            fitting = [int(x) for x in fitting[::-1][:len(need) + 1] if counts[x] > need.get(int(x), 0)]
            if not fitting:
                break
            need[fitting[0]] = need.get(fitting[0], 0) + 1
            room -= fitting[0]
        times = min(int(counts[x]) // k for x, k in need.items())
        for x, k in need.items():
            counts[x] -= k * times
        plan.append((tuple(x for x, k in need.items() for _ in range(k)), times))
    return plan


def bin_completion(counts: np.ndarray, capacity: int, nodes: int = 20_000) -> list:
    """[(filling, times)] holding every counted piece in as few sequences as the search finds.

    ``counts[l]`` is the number of pieces of length ``l``, 0 < l <= capacity. Only
    ``nodes``, the steps of each sweep, can end the search before the fewest
    sequences are found.
    """
    fewest = -(-int((counts * np.arange(len(counts))).sum()) // capacity)
    plan = best_fit(counts, capacity)
    for choices in (_closest_choices, _all_choices):
        if sum(times for _, times in plan) > fewest:
            plan = _sweep(counts, capacity, plan, fewest, choices, nodes)
    return plan


def _most_times(left: np.ndarray, filling: tuple) -> int:
    return min(int(left[x]) // filling.count(x) for x in set(filling))


def _closest_choices(left: np.ndarray, capacity: int, largest: int):
    for filling in closest_fillings(left, capacity, largest):
        yield filling, _most_times(left, filling)


def _all_choices(left: np.ndarray, capacity: int, largest: int):
    """Each undominated filling, as often as the counts allow, half as often, and so on down to once."""
    for filling in fillings(left, capacity, largest):
        times = _most_times(left, filling) if filling else 1
        while times:
            yield filling, times
            times = times // 2 if filling else 0


def _sweep(counts: np.ndarray, capacity: int, plan: list, fewest: int, choices, nodes: int) -> list:
    """The best plan that a depth-first search over ``choices`` finds, or ``plan`` where none is better."""
    total, used = int((counts * np.arange(len(counts))).sum()), sum(times for _, times in plan)
    # A level is (pieces left, waste so far, what may be done next); ``done`` holds the step into each level.
    levels, done = [(counts, 0, choices(counts, capacity, int(np.flatnonzero(counts)[-1])))], []
    while levels and nodes and used > fewest:
        nodes -= 1
        left, waste, following = levels[-1]
        filling, times = next(following, (None, 0))
        if not times:
            levels.pop()
            done = done[:len(levels) - 1] if levels else []
            continue
        if filling is None:
            continue
        waste += times * (capacity - sum(filling))
        # Waste bound: another solution is better only with fewer sequences in all.
        if total + waste > (used - 1) * capacity:
            continue
        left = left - np.bincount(filling, minlength=len(left)) * times
        rest = np.flatnonzero(left)
        if len(rest):
            done.append((filling, times))
            levels.append((left, waste, choices(left, capacity, int(rest[-1]))))
        else:
            plan = [*done, (filling, times)]
            used = sum(times for _, times in plan)
    return plan


def places(plan: list) -> pd.DataFrame:
    """Where the pieces of each length go: runs of ranks with their first sequence and offset."""
    rows, used, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length in dict.fromkeys(filling):
            each = filling.count(length)
            rows.append((length, used.get(length, 0), sequence, each, offset))
            used[length] = used.get(length, 0) + each * times
            offset += each * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first_rank", "sequence", "each", "offset"],
                        dtype=np.int64).sort_values(["length", "first_rank"], ignore_index=True)


def pack(pieces: DataFrame, order_columns, capacity: int = 2048, length_column: str = "length",
         nodes: int = 20_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every piece; columns of those names are replaced.

    ``order_columns`` order the pieces of one length, which makes the result
    repeatable. Pieces of one sequence lie side by side from offset 0 without
    gaps. A length that is NULL, below 1 or above ``capacity`` fails the job. An
    empty input gives an empty result.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    valid = F.coalesce(F.col(length_column).between(1, capacity), F.lit(False))
    # At most ``capacity`` rows reach the driver.
    histogram = (pieces.groupBy(F.when(valid, F.col(length_column)).otherwise(
        F.raise_error(F.lit(f"piece lengths must lie between 1 and {capacity}"))).cast("long").alias("length"))
        .count().toPandas())
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[histogram["length"].to_numpy(dtype=np.int64)] = histogram["count"].to_numpy(dtype=np.int64)
    runs = places(bin_completion(counts, capacity, nodes))
    shorter = np.concatenate([[0], np.cumsum(counts)[:-1]])
    run_length, run_first = runs["length"].to_numpy(), runs["first_rank"].to_numpy()
    run_starts = shorter[run_length] + run_first
    run_sequence, run_each, run_offset = (runs[c].to_numpy() for c in ("sequence", "each", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(run_starts, number.to_numpy(), side="right") - 1
        nth, position = np.divmod(number.to_numpy() - run_starts[run], run_each[run])
        return pd.DataFrame({"sequence_id": run_sequence[run] + nth,
                             "offset": run_offset[run] + position * run_length[run]})

    number, spot = free_name(pieces.columns, "number"), free_name(pieces.columns, "spot")
    numbered = dense_ids(pieces, [length_column, *order_columns], number)
    return (numbered.withColumn(spot, place(number))
            .select(*pieces.columns, f"{spot}.sequence_id", f"{spot}.offset"))


def read_vocabulary(path: str) -> dict:
    """Token bytes -> id of a byte-level ``tokenizer.json``, special tokens left out.

    Such files write each byte as one printable character: printable Latin-1
    bytes as themselves, the others in order from U+0100.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in content.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()
            if token not in special}


@lru_cache(maxsize=2)
def _tokenizer(file_name: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(file_name, pat_str=PATTERN, special_tokens={},
                             mergeable_ranks=read_vocabulary(SparkFiles.get(file_name)))


PIECES = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])


def cut(ids: np.ndarray, capacity: int) -> list:
    """(start, end) of the pieces of one document: full ones, with the rest as the first piece."""
    rest = len(ids) % capacity
    edges = [0, *range(rest or capacity, len(ids) + 1, capacity)]
    return list(zip(edges[:-1], edges[1:]))


def tokenize(documents: DataFrame, tokenizer_file: str, text_column: str = "text",
             capacity: int = 2048, with_ids: bool = True) -> DataFrame:
    """One row per piece of each document: its place, length, checksum and token ids.

    A document is its tokens and an end-of-document id; NULL counts as an empty
    text. Only documents longer than ``capacity`` are cut. The text column gives
    way to ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit values) and, unless switched off, ``ids``.
    """
    documents.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]

    @F.arrow_udf("array<struct<piece int, start long, length long, ids_crc32 long, ids array<int>>>")
    def pieces(text: pa.Array) -> pa.Array:
        encoding, rows, ends = _tokenizer(name), [], [0]
        for value in text:
            ids = encoding.encode_to_numpy(value.as_py() or "", disallowed_special=())
            ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
            for i, (a, b) in enumerate(cut(ids, capacity)):
                part = ids[a:b]
                rows.append({"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(part.tobytes()),
                             "ids": part.astype(np.int32) if with_ids else None})
            ends.append(len(rows))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows, type=PIECES))

    cell = free_name(documents.columns, "cell")
    added = ["piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kept = [c for c in documents.columns if c not in (text_column, *added)]
    return (documents.select(*kept, F.explode(pieces(F.col(text_column))).alias(cell))
            .select(*kept, *[f"{cell}.{c}" for c in added]))
