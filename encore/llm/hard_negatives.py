"""Mines hard negatives: rows of another label that score just below an anchor's positives.

Vectors are ordered along a Hilbert curve, so that near ones lie together, and stored in
Parquet blocks whose zone maps hold the smallest and largest value of every dimension.
Interval arithmetic on a zone map bounds the scores that an anchor can reach in a block.
An anchor first looks at the vectors around its own place; what it finds there and the
bounds decide which other blocks it must read.

Anchors and blocks meet in tiles of bounded size, so no task's memory grows with the table.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import stored

#: Vectors in a block with a zone map, in a stretch of blocks that one task reads, and anchors in a tile.
BLOCK_ROWS, STRETCH_ROWS, TILE_ANCHORS = 512, 131_072, 16_384
#: Stretches that a small table is divided into.
LEAST_STRETCHES = 24
#: Dimensions of the Hilbert curve, and bits of each: together they fit a long.
CURVE_DIMENSIONS, CURVE_BITS = 12, 5
#: Scores that are held at once inside a task.
HELD_SCORES = 4_000_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of the cells, given as rows of whole numbers below 2 ** ``bits``."""
    axes = [axis.astype(np.int64) for axis in cells.T]
    for level in reversed(range(1, bits)):
        high, below = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            flip = (axes[i] & high) != 0
            swap = np.where(flip, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(flip, axes[0] ^ below, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(1, bits):
        turn = np.where(axes[-1] & (1 << level), turn ^ ((1 << level) - 1), turn)
    keys = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> level) & 1
    return keys


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple:
    """Smallest and largest inner product of each anchor with any vector inside each block's intervals."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    largest = np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * anchors.shape[1]
    if largest < 2 ** 53:
        return anchors @ vectors.T
    if largest >= 2 ** 63:
        raise OverflowError("scores of these vectors don't fit 64 bits")
    return anchors.astype(np.int64) @ vectors.astype(np.int64).T


def pick(anchor: np.ndarray, ids: np.ndarray, found: np.ndarray, count: int) -> np.ndarray:
    """Positions of each anchor's ``count`` highest scores, ties by smaller id."""
    order = np.lexsort([ids, -found, anchor])
    starts = np.searchsorted(anchor[order], anchor[order])
    return order[np.arange(len(order)) - starts < count]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.empty((0, 0))


def _curve(vectors: DataFrame):
    """The curve key of the column ``vector``, over the dimensions in which the vectors differ most."""
    spread = (vectors.select(F.posexplode("vector").alias("dimension", "x")).groupBy("dimension")
              .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.stddev_pop("x").alias("spread"))
              .orderBy(F.col("spread").desc(), "dimension").limit(CURVE_DIMENSIONS).collect())
    used, low = [r.dimension for r in spread], np.array([r.low for r in spread])
    width = np.array([r.high - r.low for r in spread]) + 1

    @F.pandas_udf("long")
    def key(vector: pd.Series) -> pd.Series:
        cells = (_matrix(vector)[:, used] - low) / width * (1 << CURVE_BITS)
        return pd.Series(hilbert_keys(cells.astype(np.int64), CURVE_BITS) if used else np.zeros(len(vector), dtype=np.int64))

    return key("vector")


def _pack(frames):
    """Blocks of up to ``BLOCK_ROWS`` consecutive rows of a stretch, with their zone maps."""
    left, done = None, 0
    for frame in frames:
        left = frame if left is None else pd.concat([left, frame], ignore_index=True)
        while len(left) > BLOCK_ROWS:
            yield _block(left.iloc[:BLOCK_ROWS], done)
            left, done = left.iloc[BLOCK_ROWS:], done + 1
    if left is not None and len(left):
        yield _block(left, done)


def _block(rows: pd.DataFrame, number: int) -> pd.DataFrame:
    vectors, stretch = _matrix(rows["vector"]), int(rows["stretch"].iloc[0])
    return pd.DataFrame([{"block": (stretch << 32) + number, "stretch": stretch, "ids": rows["id"].to_numpy(),
                          "labels": rows["label"].to_numpy(), "vectors": vectors.ravel(),
                          "lows": vectors.min(axis=0, initial=np.inf), "highs": vectors.max(axis=0, initial=-np.inf)}])


def _windows(anchors: pd.DataFrame) -> tuple:
    """The lowest and highest scores of all windows, one row per anchor; windows it lacks hold nothing."""
    count = max(map(len, anchors["floors"]))
    lows, highs = np.full((len(anchors), count), np.inf), np.full((len(anchors), count), -np.inf)
    for row, (floors, ceilings) in enumerate(zip(anchors["floors"], anchors["ceilings"])):
        lows[row, :len(floors)], highs[row, :len(ceilings)] = floors, ceilings
    return lows, highs


def _choose(anchors: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """Blocks in which an anchor of the tile can have a score inside one of its windows."""
    needed = np.zeros(len(zones), dtype=bool)
    step = max(1, HELD_SCORES // max(len(zones), 1))
    for start in range(0, len(anchors) if len(zones) else 0, step):
        part = anchors.iloc[start:start + step]
        least, most = score_bounds(_matrix(part["vector"]), _matrix(zones["lows"]), _matrix(zones["highs"]))
        for low, high in zip(*(side.T for side in _windows(part))):
            needed |= ((most >= low[:, None]) & (least <= high[:, None])).any(axis=0)
    return pd.DataFrame({"tile": anchors["tile"].iloc[0] if needed.any() else 0, "block": zones["block"][needed]})


def _search(anchors: pd.DataFrame, blocks: pd.DataFrame, count: int, same_label: bool) -> pd.DataFrame:
    """The ``count`` highest scores in every window of the anchors of a tile."""
    found = [(np.empty(0, dtype=np.int64),) * 4]
    if len(anchors) and len(blocks):
        ids, labels = np.concatenate(blocks["ids"].to_numpy()), np.concatenate(blocks["labels"].to_numpy())
        vectors = np.concatenate(blocks["vectors"].to_numpy()).reshape(len(ids), -1)
        step = max(1, HELD_SCORES // len(ids))
        for start in range(0, len(anchors), step):
            part = anchors.iloc[start:start + step]
            own, label, (lows, highs) = part["id"].to_numpy(), part["label"].to_numpy(), _windows(part)
            table = scores(_matrix(part["vector"]), vectors)
            row, column = np.nonzero((table >= lows.min(axis=1)[:, None]) & (table <= highs.max(axis=1)[:, None])
                                     & ((label[:, None] == labels) == same_label) & (own[:, None] != ids))
            reached = table[row, column]
            for window in range(lows.shape[1]):
                some = np.flatnonzero((reached >= lows[row, window]) & (reached <= highs[row, window]))
                best = some[pick(row[some], ids[column[some]], reached[some], count)]
                found.append((own[row[best]], np.full(len(best), window), ids[column[best]], reached[best].astype(np.int64)))
    return pd.DataFrame(dict(zip(["anchor_id", "window", "id", "score"], map(np.concatenate, zip(*found)))))


def _best(anchors: DataFrame, blocks: DataFrame, count: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, id, score, rank): the ``count`` highest scores in every window of each anchor.

    ``anchors`` have the lowest and highest scores of their windows in ``floors`` and ``ceilings``.
    """
    last = blocks.agg(F.max("stretch")).first()[0] or 0

    def tiled(left: DataFrame, right: DataFrame, function, schema: str) -> DataFrame:
        # The number of tasks is given, as the rows are few and small for the work that they cause.
        left, right = (side.toDF(*side.columns).repartition(2 * last + 2, "tile", "stretch").groupBy("tile", "stretch")
                       for side in (left, right))
        return left.cogroup(right).applyInPandas(function, schema)

    def search(anchors: DataFrame, blocks: DataFrame) -> DataFrame:
        return tiled(anchors, blocks.drop("lows", "highs"), lambda a, b: _search(a, b, count, same_label),
                     "anchor_id long, window int, id long, score long")

    # Around their own places first: a score below the last one found there can't be among the best.
    near = search(anchors, blocks.join(anchors.select("tile", "stretch").distinct(), "stretch"))
    reached = (near.groupBy(F.col("anchor_id").alias("id"), "window").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
               .where(F.col("n") == count).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("window", F.col("least").cast("double")))).alias("reached")))
    raised = F.transform("floors", lambda low, window: F.greatest(low, F.coalesce(F.col("reached")[window], low)))
    asking = stored(anchors.drop("stretch").join(reached, "id", "left").withColumn("floors", raised).drop("reached"), "asking")
    asking = asking.withColumn("stretch", F.explode(F.sequence(F.lit(0), F.lit(last))))

    # Then every tile is held against the zone maps of all stretches, and reads the blocks they leave.
    zones = blocks.select("block", "stretch", "lows", "highs").join(asking.select("tile", "stretch").distinct(), "stretch")
    chosen = stored(tiled(asking, zones, _choose, "tile long, block long"), "chosen")
    ranked = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "id"))
    return stored(search(asking, blocks.join(chosen, "block")).withColumn("rank", ranked).where(F.col("rank") <= count), "best")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    A component counts as its value times ``scale``, rounded down, and a score is the inner
    product of two vectors. An anchor's positives are its best ``positives`` other rows of the
    same label. For each, the best ``negatives`` rows of other labels are returned whose score is
    ``least_percent`` to ``most_percent`` of the positive's. Ties go to the smaller id. Rows with a
    NULL id, label or vector, or a component that is NULL or not finite, take no part; of rows
    that repeat an id the smallest in (label, vector) counts. A shorter vector is filled up
    with zeros. Scores beyond 64 bits raise an error.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = stored(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).groupBy("id").agg(F.min(F.struct(
        "label", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"), "asks")).alias("row"))
        .select("id", F.xxhash64("row.label").alias("label"), "row.vector", "row.asks"), "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("longest")).first()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size.longest or 0) - F.size("vector"))))

    stretches = max(-(-size.rows // STRETCH_ROWS), min(LEAST_STRETCHES, -(-size.rows // BLOCK_ROWS)), 1)
    ordered = (rows.withColumn("place", _curve(rows)).repartitionByRange(stretches, "place", "id")
               .sortWithinPartitions("place", "id").withColumn("stretch", F.spark_partition_id()))
    blocks = stored(ordered.select("stretch", "id", "label", "vector").mapInPandas(
        _pack, "block long, stretch int, ids array<long>, labels array<long>, vectors array<double>, "
               "lows array<double>, highs array<double>"), "blocks")

    # Tiles follow the curve too: neighbouring stretches share one until it has its number of anchors.
    asking = rows.where("asks").drop("asks").join(blocks.select("stretch", F.explode("ids").alias("id")), "id")
    before = F.sum("n").over(Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    tiles = asking.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "stretch", F.floor(F.coalesce(before, F.lit(0)) / TILE_ANCHORS).alias("tile"))
    asking = stored(asking.join(tiles, "stretch"), "anchors")

    whole = asking.withColumns({"floors": F.array(F.lit(float("-inf"))), "ceilings": F.array(F.lit(float("inf")))})
    near = _best(whole, blocks, positives, True).select("anchor_id", (F.col("rank") - 1).alias("window"),
                                                        F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    limits = F.struct("window", *[rounded(F.col("positive_score") * percent / 100).cast("double").alias(name) for rounded, percent, name in (
        (F.ceil, least_percent, "floor"), (F.floor, most_percent, "ceiling"))])
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(limits)).alias("windows"))
    limited = asking.join(windows, "id").withColumns(
        {"floors": F.col("windows.floor"), "ceilings": F.col("windows.ceiling")}).drop("windows")
    far = _best(limited, blocks, negatives, False)
    return near.join(far, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
