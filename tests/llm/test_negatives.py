"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from harmonia.llm import negatives
from harmonia.llm.negatives import hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<float>, label int, Row string, rank int"


def test_strassen_equals_plain_products():
    rng = np.random.default_rng(3)
    for m, k, n in [(1, 1, 1), (17, 33, 65), (40, 64, 100), (0, 5, 3), (129, 20, 31)]:
        a, b = rng.integers(-(2**40), 2**40, (m, k)), rng.integers(-(2**20), 2**20, (k, n))
        assert (strassen(a, b) == a @ b).all()


def made_up(seed: int, n: int) -> list[tuple]:
    """Vectors around a few centres, with ties, repeated ids and rows that take no part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (4, 6))
    rows = []
    for i in range(n):
        label = int(rng.integers(0, 4))
        vector = [float(np.float32(x)) for x in np.round(centres[label] + rng.normal(0, 0.15, 6), 1)]
        rows.append((i, vector, label))
    rows += [(10, rows[10][1], rows[10][2]), (20, rows[3][1], 1), (n, None, 1), (n + 1, [1.0, None], 1), (n + 2, [math.inf] * 6, 1),
             (n + 3, [math.nan] * 6, 1), (n + 4, rows[0][1], None), (None, rows[0][1], 1), (n + 5, [0.5, 0.5], 2), (n + 6, [], 3)]
    return [(*row, "x", 1) for row in rows]


def expected(rows, every):
    rows = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for at, (anchor, vector, label) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for k, (i, v, other) in enumerate(rows) if k != at)
        for score, positive, _ in [x for x in scored if x[2]][:5]:
            window = [x for x in scored if not x[2] and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)]
    return found


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 8)
    monkeypatch.setattr(negatives, "CANDIDATES", 50)
    for seed in (1, 2):
        rows = made_up(seed, 300)
        found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
        assert Counter(map(tuple, found.collect())) == Counter(expected(rows, 10))


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame(made_up(1, 20), SCHEMA), F.lit(None).cast("boolean")).count() == 0
