"""Hard negatives against a search over all pairs, on small made-up vectors."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import hard_negatives as mining
from encore.llm.hard_negatives import hard_negatives, hilbert_keys, score_bounds

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, stretch int"


def expected(rows, positives=5, negatives=10):
    usable = {}
    for i, vector, label in sorted(((i, v, l) for i, v, l, *_ in rows if None not in (i, v, l)
                                    and all(x is not None and math.isfinite(x) for x in v)), key=lambda r: (r[0], r[2], r[1]), reverse=True):
        usable[i] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a, (label, vector) in usable.items():
        if a % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in usable.items() if i != a)
        for s, p, _ in [r for r in scores if r[2] == label][:positives]:
            fit = [(n, t) for t, n, other in scores if other != label and 30 * -s <= 100 * -t <= 90 * -s]
            out += [(a, p, k + 1, n, -s, -t) for k, (n, t) in enumerate(fit[:negatives])]
    return sorted(out)


def made_up_vectors(chance, count, dimensions):
    """Clusters, exact copies and coarse values, so that scores tie; then odd rows."""
    middle = chance.normal(size=(6, dimensions))
    rows = [(i, [round(x, 1) for x in (middle[i % 6] + chance.normal(size=dimensions) * 0.5).tolist()], int(chance.integers(3)), "a", i, None)
            for i in range(count)]
    rows += [(count + i, rows[i % 7][1], rows[i % 11][2], None, 1, 1) for i in range(30)]
    odd = [float("nan"), float("inf"), None]
    rows += [(5 * i, [x] + rows[0][1][1:], 1, "x", 1, 1) for i, x in enumerate(odd, 1_000)]
    return rows + [(None, rows[0][1], 1, "x", 1, 1), (6_000, None, 1, "x", 1, 1), (6_005, rows[0][1], None, "x", 1, 1),
                   (6_010, [], 1, "x", 1, 1), (6_015, [1.0], 2, "x", 1, 1), rows[5], (5, rows[6][1], 2, "x", 1, 1)]


@pytest.mark.parametrize("block,anchors", [(512, 16_384), (16, 20)])
def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, block, anchors):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    monkeypatch.setattr(mining, "TILE_ANCHORS", anchors)
    monkeypatch.setattr(mining, "HELD_SCORES", 1_000)
    rows = made_up_vectors(np.random.default_rng(3), 400, 5)
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(table.repartition(3), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == expected([(i, v and [x if x is None else float(np.float32(x)) for x in v], l)
                                                            for i, v, l, *_ in rows])


def test_tables_without_anchors_or_rows_give_nothing(spark):
    table = spark.createDataFrame(made_up_vectors(np.random.default_rng(3), 20, 3), SCHEMA)
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_the_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score_of_a_block():
    chance = np.random.default_rng(1)
    anchors, block = chance.integers(-9, 9, (20, 6)), chance.integers(-9, 9, (50, 6))
    low, high = score_bounds(anchors, block.min(axis=0)[None], block.max(axis=0)[None])
    assert (low <= anchors @ block.T).all() and (anchors @ block.T <= high).all()
