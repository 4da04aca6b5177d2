"""Exact integer products, and hard negatives against all pairs of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm.negatives import hard_negatives
from spendlake.llm.strassen import product


@pytest.mark.parametrize("shape", [(1, 1, 1), (0, 5, 3), (70, 65, 131), (33, 100, 40), (129, 64, 257)])
@pytest.mark.parametrize("size", [300, 1 << 28])
def test_products_are_exact(shape, size):
    draw = np.random.default_rng(3)
    m, k, n = shape
    a, b = draw.integers(-size, size, (m, k)), draw.integers(-size, size, (k, n))
    assert (product(a, b) == a @ b).all()


def mined(rows, every, window):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, v in usable:
        if anchor % every:
            continue
        scores = [(-sum(a * b for a, b in zip(v, w, strict=False)), i, own) for i, own, w in usable]
        for positive, positive_id in sorted((s, i) for s, i, own in scores if own == label and i != anchor)[:5]:
            close = sorted((s, i) for s, i, own in scores if own != label and window[0] * -positive <= 100 * -s <= window[1] * -positive)
            out += [(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(close[:5], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(11)
    rows = [(i, int(draw.integers(3)), [float(x) for x in np.round(draw.normal(0.3, 0.4, 9), 1)]) for i in range(300)]
    rows += [(300 + i, i % 4, [0.5] * 9) for i in range(200)]  # many ties
    odd = [(600, None, [1.0]), (610, 1, None), (620, 1, [1.0, None]), (630, 1, [math.nan]), (640, 1, [math.inf]), (650, 1, [2.0] * 3), (660, 1, []), (670, 9, [0.1] * 9), (None, 1, [1.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>").withColumn("part", F.lit("x")).repartition(3), rows + odd


@pytest.mark.parametrize("part_rows", [40, 10_000])
def test_same_as_all_pairs(vectors, part_rows):
    frame, rows = vectors
    narrowed = [(i, label, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0, part_rows=part_rows)
    assert sorted(map(tuple, found.collect())) == mined(narrowed, 10, (80, 100))


def test_no_rows(vectors):
    assert hard_negatives(vectors[0].limit(0), F.lit(True)).count() == 0
