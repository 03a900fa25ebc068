"""Links documents whose word n-gram sets have a high Jaccard similarity, and groups them.

1. Every document becomes a set of hashed shingles. The set is cut into a few
   more parts than two similar sets can differ in, so similar documents share at
   least one whole part; the hashes of the parts are its signatures. Where they
   must share more, each set leaves out as many of its most frequent signatures
   as can't matter: the rarest shared one always stays, and common phrases no
   longer connect documents. Documents that share a signature that is left,
   directly or through others, form a block. No pair of similar documents lies
   in two blocks.
2. Within a block a T-occurrence search finds the documents that share the
   required number of shingles with a query: the short inverted lists are merged
   with a heap, the long ones are only probed for the candidates (DivideSkip).
   The exact similarity decides. Queries are documents outside the largest group
   found so far: a link that is still missing has such a document at one end.
3. Links and equal sets give the groups as connected components.

Blocks above ``BLOCK_ROWS`` documents are searched in pieces on several tasks, each
together with the block's first document. Documents that don't link to it then ask
in the other pieces that hold one of their signatures, a bounded batch at a time, so
no task's texts grow with the block.
"""

import heapq
from bisect import bisect_right
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import (LOWER_ASCII, connected_components, hash_windows, hash_words, scramble,
                               sent_if_small, slices, stored, text_slices)
from encore.llm.key_filter import KeyFilter

BLOCK_ROWS = 4_000
#: Partitions tried for a set that leaves too many parts of the one before empty.
SEEDS = 8
SIZE_BOUNDS = [1]
while SIZE_BOUNDS[-1] < 1 << 40:
    SIZE_BOUNDS.append(max(SIZE_BOUNDS[-1] + 1, int(SIZE_BOUNDS[-1] * 1.4)))


def shingle_sets(texts: list, width: int) -> list:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z, words end at ASCII space.

    A text with fewer words than ``width`` has its whole word sequence as its one
    shingle; without words the set is empty.
    """
    words = [(t or "").encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split() for t in texts]
    hashes, ends = hash_words(words)
    windows = hash_windows(hashes, width)
    out = []
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= width:
            out.append(np.unique(windows[start:end - width + 1]))
        else:
            out.append(hash_windows(hashes[start:end], end - start) + np.uint64(end - start)
                       if end > start else np.empty(0, dtype=np.uint64))
    return out


@dataclass(frozen=True)
class Similarity:
    """Documents link when 100 * intersection >= percent * union of their ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def needed(self, a, b):
        """Least intersection of two linked sets of these sizes."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def signatures(self, hashes: np.ndarray) -> list:
        """Series of values, each with a number of them to spare: (values, spare).

        Two linked, unequal sets have a series in common in which they share more
        values than either has to spare.

        Sets are compared within size classes; a set also belongs to a lower class
        that holds sets it can link to. In a class, linked sets differ in at most
        ``differ`` shingles. With more than ``differ`` filled parts a part equal in
        both is filled; if either set has fewer, both may, and both then use the
        next partition as well.
        """
        size, series = len(hashes), []
        own = bisect_right(SIZE_BOUNDS, size) - 1
        while size and own >= 0 and 100 * (SIZE_BOUNDS[own + 1] - 1) >= self.percent * size:
            differ = 2 * (SIZE_BOUNDS[own + 1] - 1) * (100 - self.percent) // (100 + self.percent)
            parts = differ + 2 + differ // 4
            for seed in range(SEEDS if differ else 0):
                mixed = scramble(hashes + np.uint64(1_000_003 * own + seed))
                part = ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
                sums = np.zeros(parts, dtype=np.uint64)
                np.add.at(sums, part, mixed)
                filled = np.flatnonzero(np.bincount(part, minlength=parts))
                series.append((scramble(sums[filled] + filled.astype(np.uint64)), max(len(filled) - differ - 1, 0)))
                if len(filled) > differ:
                    break
            else:
                if differ:
                    series.append((np.array([own], dtype=np.uint64), 0))
            own -= 1
        return series


class InvertedIndex:
    """Shingle -> documents holding it, for one block of documents."""

    def __init__(self, sets: list):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.owners = owners[order]
        self.shingles, starts = np.unique(shingles[order], return_index=True)
        self.edges = np.append(starts, len(order))

    def search(self, query: np.ndarray, similarity: Similarity) -> np.ndarray:
        """Documents linked to the ``query`` set, by DivideSkip."""
        if not len(query) or not len(self.shingles):
            return np.empty(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        least = -(-similarity.percent * len(query) // 100)
        if len(at) < least:
            return np.empty(0, dtype=np.int64)
        at = at[np.argsort(self.edges[at + 1] - self.edges[at], kind="stable")]
        lists = [self.owners[a:b] for a, b in zip(self.edges[at], self.edges[at + 1])]
        # A document in ``least`` lists is in at least one list besides the least - 1 longest.
        short, long = lists[:len(lists) - least + 1], lists[len(lists) - least + 1:]
        merged = heapq.merge(*[s.tolist() for s in short])
        found = [(document, sum(1 for _ in same)) for document, same in groupby(merged)]
        documents, shared = np.array(found, dtype=np.int64).reshape(-1, 2).T
        needed = similarity.needed(self.sizes[documents], len(query))
        for done, probed in enumerate(long):
            left = shared + len(long) - done >= needed
            documents, shared, needed = documents[left], shared[left], needed[left]
            if not len(documents):
                break
            place = np.minimum(np.searchsorted(probed, documents), len(probed) - 1)
            shared = shared + (probed[place] == documents)
        return documents[shared >= needed]


def block_links(sets: list, asking: np.ndarray, similarity: Similarity) -> tuple:
    """Links that connect a block as all its links would, and each document's group in it.

    Every document outside the largest group is a query once; the first one begins.
    ``asking`` marks documents that only ask and are not searched. Where there are
    any, the others have been linked among themselves before and don't ask.
    """
    index = InvertedIndex([np.empty(0, dtype=np.uint64) if only else s for s, only in zip(sets, asking)])
    group = np.arange(len(sets))
    asked = ~asking if asking.any() else np.zeros(len(sets), dtype=bool)
    links, query, largest = [], int(np.argmin(asked)), None
    while query is not None:
        asked[query] = True
        found = index.search(sets[query], similarity)
        fresh = found[group[found] != group[query]]
        if len(fresh):
            _, first = np.unique(group[fresh], return_index=True)
            links += [(query, int(fresh[i])) for i in first]
            group[np.isin(group, group[fresh])] = group[query]
        # Only groups change when links are found, so the largest one is looked up again then.
        if len(fresh) or largest is None:
            largest = np.bincount(group).argmax()
        left = np.flatnonzero(~asked & (group != largest))
        query = int(left[0]) if len(left) else None
    return links, group


def similar_groups(documents: DataFrame, similarity: Similarity = Similarity(), id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row; the component is the smallest id that links reach.

    An id is one document: rows that repeat it share its links. A row without
    words links with nothing and has its own id as component; a NULL id is not
    linked and has a NULL component. An empty input gives an empty result.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    @F.arrow_udf("struct<n long, set_key string, signatures array<long>, lengths array<int>, spare array<int>>")
    def profile(text: pa.Array) -> pa.Array:
        sizes, keys, series = [], [], []
        for texts in text_slices(text):
            for hashes in shingle_sets(texts, similarity.width):
                sizes.append(len(hashes))
                keys.append(f"{int(hashes.sum()):016x}{int(scramble(hashes).sum()):016x}" if len(hashes) else None)
                series.append(similarity.signatures(hashes))
        flat = [values.view(np.int64) for own in series for values, _ in own]
        ends = np.cumsum([0] + [sum(len(values) for values, _ in own) for own in series]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.string()),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(flat) if flat else np.empty(0, dtype=np.int64))),
             pa.array([[len(values) for values, _ in own] for own in series], pa.list_(pa.int32())),
             pa.array([[spare for _, spare in own] for own in series], pa.list_(pa.int32()))],
            ["n", "set_key", "signatures", "lengths", "spare"])

    profiles = stored(texts.select("id", profile("text").alias("p")).select("id", "p.*"), "shingles")
    known = profiles.where("id is not null and n > 0")

    equal = stored(known.groupBy("set_key", "n").agg(F.min("id").alias("first")), "sets")
    copies = known.join(equal, ["set_key", "n"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))

    rows = known.select("id", F.explode("signatures").alias("signature"))
    shared = stored(rows.groupBy("signature").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1"), "shared")
    # Most signatures are not shared; a filter of fixed size drops them before they are moved again.
    repeated = KeyFilter.of(shared, "signature")

    @F.arrow_udf("array<struct<signature long, series int, spare int>>")
    def in_filter(signatures: pa.Array, lengths: pa.Array, spare: pa.Array) -> pa.Array:
        values, lengths = signatures.flatten(), lengths.flatten().to_numpy(zero_copy_only=False)
        held = repeated.may_hold(values.to_numpy(zero_copy_only=False))
        before = np.concatenate([[0], np.cumsum(held)]).astype(np.int32)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(signatures).to_numpy(zero_copy_only=False))]).astype(np.int64)
        series = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[held]
        spare = np.repeat(spare.flatten().to_numpy(zero_copy_only=False), lengths)[held]
        return pa.ListArray.from_arrays(pa.array(before[ends]), pa.StructArray.from_arrays(
            [values.filter(pa.array(held)), pa.array(series, pa.int32()), pa.array(spare, pa.int32())], ["signature", "series", "spare"]))

    # The most frequent signatures of each series go, as many as it has to spare.
    place = F.row_number().over(Window.partitionBy("id", "series").orderBy(F.desc("documents"), "signature"))
    rare = stored(known.select("id", F.explode(in_filter("signatures", "lengths", "spare")).alias("s")).select("id", "s.*")
                  .join(shared, "signature").withColumn("place", place).where("place > spare").select("id", "signature"), "rare")
    first = rare.groupBy("signature").agg(F.min("id").alias("first"))
    near = rare.join(first, "signature").where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    blocks = connected_components(near)

    # One document stands for all with the same set.
    members = blocks.join(equal.select(F.col("first").alias("node")).distinct(), "node")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("leader")).where("size > 1")
    pieces = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    members = stored(members.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("block"), "leader", pieces.alias("pieces"),
        F.pmod(F.xxhash64("node"), pieces).cast("int").alias("piece")), "blocks")

    leaders = (members.where("pieces > 1 and id = leader")
               .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    searched = members.where("pieces = 1 or id != leader").unionByName(leaders).withColumns({"asks": F.lit(False), "batch": F.lit(0)})
    links = stored(_search(texts, stored(searched, "searched"), similarity), "links")
    loose = links.where("b is null").select(F.col("a").alias("id"))
    if not loose.isEmpty():
        again = _asking_batches(members.where("pieces > 1"), loose, rare)
        links = links.unionByName(_search(texts, stored(again, "asking"), similarity))
    groups = connected_components(links.where("b is not null").select("a", "b").unionByName(copies))
    return (profiles.select("id", "n").join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def _asking_batches(members: DataFrame, loose: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pieces of divided blocks, each once for every batch of ``loose`` documents that ask in it.

    Linked documents share a signature, so a document asks only in pieces that hold one of its own.
    """
    signed = stored(signatures.join(sent_if_small(members), "id").select("id", "signature", "block", "piece"), "signed")
    held = stored(signed.groupBy("signature").agg(F.collect_set("piece").alias("held")).where("size(held) > 1"), "held")
    asks = stored(signed.join(loose, "id", "left_semi").join(held, "signature")
                  .select("id", "block", F.col("piece").alias("own"), F.explode("held").alias("piece"))
                  .where("piece != own").select("id", "block", "piece").distinct(), "asks")
    batches = sent_if_small(stored(asks.groupBy("block", "piece").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("batches")), "batches"))
    searched = (members.join(batches, ["block", "piece"])
                .withColumns({"asks": F.lit(False), "batch": F.explode(F.sequence(F.lit(0), F.col("batches") - 1))}))
    asking = (asks.join(batches, ["block", "piece"]).join(members.select("id", "leader", "pieces"), "id")
              .withColumns({"asks": F.lit(True), "batch": F.pmod(F.xxhash64("id", "piece"), "batches").cast("int")}))
    return searched.unionByName(asking).drop("batches")


def _search(texts: DataFrame, members: DataFrame, similarity: Similarity) -> DataFrame:
    """Links (a, b) found in each batch of each piece; b is NULL for those apart from a divided block's leader."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["asks", "id"], ignore_index=True)
        leader = rows.index[rows["id"] == rows["leader"]]
        if len(leader):
            rows = pd.concat([rows.loc[leader], rows.drop(leader)], ignore_index=True)
        sets = []
        for start, end in slices(rows["text"].tolist()):
            sets += shingle_sets(rows["text"].iloc[start:end].tolist(), similarity.width)
        links, group = block_links(sets, rows["asks"].to_numpy(dtype=bool), similarity)
        ids = rows["id"].tolist()
        found = [(ids[a], ids[b]) for a, b in links]
        if rows["pieces"].iloc[0] > 1 and not rows["asks"].any():
            found += [(ids[i], None) for i in np.flatnonzero(group != group[0])]
        return pd.DataFrame({"a": pd.Series([a for a, _ in found], dtype="Int64"),
                             "b": pd.Series([b for _, b in found], dtype="Int64")})

    return (texts.join(sent_if_small(members), "id").groupBy("block", "piece", "batch")
            .applyInPandas(search, "a long, b long"))
