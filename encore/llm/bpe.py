"""Byte-level BPE encoding and decoding by merge ranks.

A text is split by the tokenizer's pattern, and each piece is merged on its own:
again and again the neighbouring pair with the lowest rank, the leftmost of
equals. A segment tree over the byte positions of a piece holds, for every range,
the lowest (rank, position); its root names the next merge, and a merge updates
the leaves of the merged pair and its live neighbours in logarithmic steps. The
trees of many pieces of similar length lie side by side in one array, so a task
merges thousands of pieces per step.
"""

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import text_slices

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.int64(1) << np.int64(62)
#: Cells of the trees built at once, and pieces remembered by a task.
CELLS, REMEMBERED = 1 << 17, 1_000_000


class BytePairs:
    """An encoder and decoder for one rank table (token bytes -> id, ids being the ranks)."""

    def __init__(self, ranks: dict, pattern: str = PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = sorted((ranks[t[:i]] * self.size + ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs = np.array([p for p, _ in pairs] + [NONE], dtype=np.int64)
        self.pair_ranks = np.array([r for _, r in pairs] + [0], dtype=np.int64)
        self.known = {}

    def _keys(self, left, right, at, width):
        """Tree values of the pairs (left, right) starting at ``at``: rank first, then position."""
        wanted = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        found = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[found] == wanted, self.pair_ranks[found] * width + at, NONE)

    def merge(self, pieces: list) -> list:
        """Token ids of each piece (bytes), as little-endian unsigned 32-bit values."""
        out = [b""] * len(pieces)
        by_width = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif piece:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, places in by_width.items():
            step = max(1, CELLS // width)
            for start in range(0, len(places), step):
                part = places[start:start + step]
                for i, ids in zip(part, self._merge([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def _merge(self, pieces: list, width: int) -> list:
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8)
        live = np.arange(width) < lengths[:, None]
        # One spare column stands for "no neighbour": its token is never part of a pair.
        token = np.full((n, width + 1), -1, dtype=np.int64)
        token[:, :width] = np.where(live, self.of_byte[raw].reshape(n, width), -1)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        after[:, width] = width
        after[np.arange(n), lengths - 1] = width
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NONE, dtype=np.int64)
        tree[:, width:] = self._keys(token[:, :width], token[:, 1:], np.arange(width), width)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level = half
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            following = after[rows, gone]
            previous = before[rows, at]
            token[rows, at] = rank
            token[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            before[rows, width] = width
            inner = previous < width
            some, place = rows[inner], previous[inner]
            self._set(tree, np.concatenate([rows, rows, some]), np.concatenate([gone, at, place]), self._keys(
                np.concatenate([np.full(len(rows), -1), rank, token[some, place]]),
                np.concatenate([rank, token[rows, following], rank[inner]]),
                np.concatenate([gone, at, place]), width), width)
            rows = rows[tree[rows, 1] < NONE]
        kept = token[:, :width] >= 0
        ids = token[:, :width][kept].astype("<u4").tobytes()
        ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]) * 4
        return [ids[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    @staticmethod
    def _set(tree, rows, places, values, width):
        """Updates one leaf of each tree and the ranges above it."""
        flat, base, node = tree.reshape(-1), rows * tree.shape[1], places + width
        flat[base + node] = values
        while width > 1:
            left = base + (node & -2)
            node = node >> 1
            flat[base + node] = np.minimum(flat[left], flat[left + 1])
            width >>= 1

    def encode(self, texts: list) -> list:
        """Token ids of each text, as little-endian unsigned 32-bit values."""
        split = [self.split(text) if text else [] for text in texts]
        fresh = list({piece for pieces in split for piece in pieces if piece not in self.known})
        merged = zip(fresh, self.merge([p.encode("utf-8", "surrogatepass") for p in fresh]))
        known = self.known
        if len(known) < REMEMBERED:
            known.update(merged)
            return [b"".join([known[piece] for piece in pieces]) for pieces in split]
        new = dict(merged)
        return [b"".join([known.get(piece) or new[piece] for piece in pieces]) for pieces in split]

    def decode(self, ids) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids])


def read_ranks(path: str) -> dict:
    """Reads a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def _encoder(file_name: str, pattern: str) -> BytePairs:
    return BytePairs(read_ranks(SparkFiles.get(file_name)), pattern)


def _ship(spark: SparkSession, rank_file: str) -> str:
    """Sends the rank file to every executor; the name it has there."""
    spark.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rsplit("/", 1)[-1]


def encode_text(spark: SparkSession, rank_file: str, pattern: str = PATTERN):
    """A function from a text column to its token ids (array<int>); NULL and empty texts give no ids."""
    name = _ship(spark, rank_file)

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        encoder, found = _encoder(name, pattern), []
        for texts in text_slices(text):
            found += encoder.encode(texts)
        ends = np.cumsum([0] + [len(ids) // 4 for ids in found]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), dtype="<i4")))

    return encode


def decode_ids(spark: SparkSession, rank_file: str, pattern: str = PATTERN):
    """A function from a column of token ids to the bytes they stand for; NULL gives no bytes."""
    name = _ship(spark, rank_file)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        encoder, flat, start, out = _encoder(name, pattern), ids.flatten().to_numpy(), 0, []
        for length in ids.value_lengths().fill_null(0).to_pylist():
            out.append(encoder.decode(flat[start:start + length].tolist()))
            start += length
        return pa.array(out, type=pa.binary())

    return decode


def round_trip(documents: DataFrame, rank_file: str, text_column: str = "text",
               ids_column: str = "ids", decoded_column: str = "decoded") -> DataFrame:
    """Adds the token ids of each text and the bytes decoded from those ids.

    Rows are neither moved nor merged. Columns of the two names are replaced.
    """
    spark = documents.sparkSession
    encode, decode = encode_text(spark, rank_file), decode_ids(spark, rank_file)
    return (documents.withColumn(ids_column, encode(F.col(text_column)))
            .withColumn(decoded_column, decode(F.col(ids_column))))
