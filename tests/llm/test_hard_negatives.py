"""Exact products, and mined negatives against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchyard.llm.hard_negatives import hard_negatives, strassen

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 65), (64, 64, 64), (101, 35, 129)])
def test_strassen_equals_plain_product(shape):
    m, n, k = shape
    rng = np.random.default_rng(sum(shape))
    a, b = rng.integers(-(2**40), 2**40, (m, k)), rng.integers(-(2**15), 2**15, (n, k))
    assert (strassen(a, b) == (a.astype(object) @ b.T.astype(object))).all()


def plain_search(rows, every, size=5):
    whole = {(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for i, v, label in whole:
        if i % every:
            continue
        scored = sorted({(-score(v, w), j, other) for j, w, other in whole})
        for p, j, _ in [x for x in scored if x[2] == label and x[1] != i][:size]:
            fitting = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:size]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fitting, 1)]
    return sorted(out)


def test_equals_plain_search_with_odd_rows(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(3, 12))
    rows = [(i, (0.3 * rng.normal(size=12) + centre[i % 3] + 0.5).tolist(), int(rng.integers(3)), "x") for i in range(400)]
    rows += [(1000 + i, rows[40][1], i % 3, None) for i in range(60)]  # one vector many times: ties
    rows += rows[:30]  # repeated rows
    rows += [
        (2000, None, 1, "x"),
        (2010, [1.0, None], 1, "x"),
        (2020, [float("nan"), 1.0], 1, "x"),
        (2030, [float("-inf")], 2, "x"),
        (2040, [0.5] * 12, None, "x"),
        (None, [0.5] * 12, 1, "x"),
        (2050, [], 1, "x"),
        (2060, [0.7, 0.9], 0, "x"),
        (2070, [0.25] * 12, 99, "x"),
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = plain_search(rows, 10)
    assert len(want) > 300
    for numbers in (1 << 22, 150):  # one block of anchors, and several
        found = hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_numbers=numbers)
        assert sorted(map(tuple, found.collect())) == want


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
