import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.llm import hard_negatives
from pricetide.llm.hard_negatives import bit_planes, from_planes, mine, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int, score double, shard string"


def expected(rows, every, positives=5, negatives=3):
    """Brute force over all rows with a label and whole vectors."""
    whole = {
        i: (label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, v, label in rows
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [(n, i) for n, i, other in ranked if other != label and -50 * p <= -100 * n <= -95 * p][:negatives]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(out)


def test_lookups_give_exact_products():
    r = np.random.default_rng(3)
    anchors, rows = r.integers(-500, 500, (5, 24)), r.integers(-512, 512, (40, 24))
    planes = bit_planes(rows, 10)
    assert (from_planes(planes) == rows).all()
    assert (scores(planes, subset_sums(anchors)) == rows @ anchors.T).all()


@pytest.mark.parametrize("cell_rows,dimensions,size", [(65_536, 16, 1.0), (40, 5, 3000.0)])
def test_equals_brute_force(spark, monkeypatch, cell_rows, dimensions, size):
    """Small cells give several shards and blocks; large components need 64-bit sums. One label holds most rows."""
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hard_negatives, "CANDIDATES_AT_ONCE", 50)
    r = random.Random(dimensions)
    rows = [(i, [r.gauss(0.2, 0.3) * size for _ in range(dimensions)], r.choice([0, 0, 0, 1, 2])) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 3) for i in range(30)]  # ties
    rows += [
        (500, None, 1), (550, [0.1] * (dimensions - 1) + [None], 1), (600, [math.nan] * dimensions, 0),
        (650, [math.inf] * dimensions, 0), (700, [0.3] * dimensions, None), (None, [0.3] * dimensions, 1),
        (750, [0.0] * dimensions, 1), (800, [], 2), (850, [0.5], 4),
    ]
    table = spark.createDataFrame([(*row, 0.5, "x") for row in rows + rows[:20]], SCHEMA)
    found = mine(table, F.col("vec_id") % 4 == 0).orderBy("anchor_id", "positive_id", "rank").collect()
    assert [tuple(row) for row in found] == sorted(expected(rows, 4))


def test_empty_table(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).collect() == []
