"""Reproducible shuffle of a corpus into shards whose places can be computed.

Rows are numbered 0..n-1 in a fixed order. A Feistel network permutes those
numbers: it is a bijection on a power-of-four range, and numbers that land
outside 0..n-1 are encrypted again until they fall inside (cycle walking), which
gives a bijection on exactly n rows. The permuted number ``p`` fixes the place:
shard ``p % shards``, slot ``p // shards``. Shards thus differ by at most one
row, slots have no gaps, and both directions are computable from (row, n, seed)
without a table.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.names import free_name
from encore.llm.common import scramble
from encore.operators.facts import dense_ids

ROUNDS = 6


def _half_bits(n: int) -> int:
    return max(1, -(-max(n - 1, 1).bit_length() // 2))


def _feistel(values: np.ndarray, half: int, seed: int, backwards: bool) -> np.ndarray:
    mask = np.uint64((1 << half) - 1)
    left, right = values >> np.uint64(half), values & mask
    keys = scramble(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 63)) * np.uint64(ROUNDS + 1))
    for key in keys[::-1] if backwards else keys:
        if backwards:
            left, right = right ^ (scramble(left + key) & mask), left
        else:
            left, right = right, left ^ (scramble(right + key) & mask)
    return (left << np.uint64(half)) | right


def _walk(values, n: int, seed: int, backwards: bool) -> np.ndarray:
    half = _half_bits(n)
    out = _feistel(np.asarray(values, dtype=np.uint64), half, seed, backwards)
    outside = np.flatnonzero(out >= n)
    while len(outside):
        out[outside] = _feistel(out[outside], half, seed, backwards)
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def permute(rows, n: int, seed: int = 0) -> np.ndarray:
    """The shuffled place of each row number below ``n``."""
    return _walk(rows, n, seed, False)


def row_at(places, n: int, seed: int = 0) -> np.ndarray:
    """The row number that :func:`permute` sends to each place."""
    return _walk(places, n, seed, True)


def assign_shards(rows: DataFrame, order_columns, shards: int, seed: int = 0,
                  shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """Adds a shard and a slot to every row; columns of those names are replaced.

    Rows are numbered in the order of ``order_columns`` (NULLs first; rows equal
    in them take neighbouring numbers in some order), so the same rows, shard
    count and seed give the same places however the input is partitioned. Pass
    narrow rows (ids and sizes): they are sorted once. An empty input gives an
    empty result.
    """
    rows = rows.drop(shard_column, slot_column)
    number = free_name(rows.columns, "row_number")
    numbered = dense_ids(rows, order_columns, number)
    n = rows.count()

    @F.pandas_udf("long")
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), n, seed))

    spot = free_name(rows.columns, "place")
    return (numbered.withColumn(spot, place(number))
            .select(*rows.columns, (F.col(spot) % shards).cast("int").alias(shard_column),
                    F.floor(F.col(spot) / shards).cast("long").alias(slot_column)))
