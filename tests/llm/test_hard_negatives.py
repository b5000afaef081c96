"""Hard-negative mining against brute force on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklens.llm import hard_negatives
from tracklens.llm.strassen import product

SCHEMA = "vec_id long, label int, embedding array<float>, score string, rank int"


def _rows() -> list[tuple]:
    # Made-up vectors: many alike, some of other lengths, null, or with unusable components.
    rng = random.Random(5)
    common = [rng.gauss(0, 1) for _ in range(40)]
    rows = [(i, i % 3, [x + rng.gauss(0, 0.6) for x in common]) for i in range(300)]
    rows += [(300 + i, i % 2, common) for i in range(60)]
    rows += [(400, 1, None), (401, None, common), (402, 1, [None] * 40), (403, 1, [math.nan] * 40), (404, 2, [-math.inf] * 40),
             (405, 0, []), (406, 1, common[:7]), (407, 2, common * 2), (None, 1, common), (10, 1, rows[10][2]), (10, 1, rows[10][2])]
    return [(*r, "s", 1) for r in rows]


def _expected(rows: list[tuple], every: int, positives: int, negatives: int) -> set[tuple]:
    usable: dict[int, tuple] = {}
    for i, label, vector, *_ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    found = set()
    for a in usable:
        if a % every == 0:
            ranked = sorted((-score(a, b), b) for b in usable if b != a)
            for p, positive in [x for x in ranked if usable[x[1]][0] == usable[a][0]][:positives]:
                hard = [(n, b) for n, b in ranked if usable[b][0] != usable[a][0] and -30 * p <= -100 * n <= -90 * p]
                found |= {(a, positive, k + 1, b, -p, -n) for k, (n, b) in enumerate(hard[:negatives])}
    return found


@pytest.mark.parametrize("part", [hard_negatives.PART, 5])
def test_matches_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(hard_negatives, "PART", part)
    rows = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    got = [tuple(r) for r in hard_negatives.hard_negatives(rows, F.col("vec_id") % 20 == 0, 4, 6).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(_rows(), 20, 4, 6)


def test_empty_tables_and_no_anchors(spark):
    for rows in ([], _rows()[:30]):
        found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == -1)
        assert found.count() == 0 and "negative_id" in found.columns


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 70), (200, 64, 131), (0, 40, 40), (90, 0, 90)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(2)
    for size in (300, 1 << 28):
        a, b = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
        assert (product(a, b) == a.astype(object) @ b.astype(object)).all() if shape[1] else not product(a, b).any()
