"""Hard negatives against brute force on small made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsync.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (9, 9, 9), (40, 33, 51), (64, 64, 64), (17, 64, 100)])
def test_products_are_exact(shape):
    pick = np.random.default_rng(1)
    a, b = pick.integers(-(2**27), 2**27, shape[:2]), pick.integers(-(2**27), 2**27, shape[1:])
    assert (hard_negatives.multiply(a, b) == a @ b).all()
    assert (hard_negatives.multiply(a.astype(object), b.astype(object)) == a @ b).all()


def brute_force(rows):
    whole = {}
    for name, vector, label in rows:
        if name is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[name] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])

    def score(a, b):
        return sum(x * y for x, y in zip(whole[a][1], whole[b][1]))

    out = set()
    for a in (x for x in whole if x % 5 == 0):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for p, positive in [x for x in ranked if whole[x[1]][0] == whole[a][0]][:5]:
            fits = [(n, b) for n, b in ranked if whole[b][0] != whole[a][0] and 50 * -p <= 100 * -n <= 95 * -p]
            out |= {(a, positive, k, b, -p, -n) for k, (n, b) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("tile", [2048, 7])
def test_negatives_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", tile)
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", tile)
    pick = random.Random(3)
    rows = [(i, [pick.choice([-0.5, 0.1, 0.3, 0.9, pick.random()]) for _ in range(pick.choice([6, 6, 6, 4]))], pick.choice([1, 1, 1, 2, 3])) for i in range(160)]
    rows += [(200 + 5 * i, [0.5] * 6, 1 + i % 3) for i in range(12)]  # ties
    rows += [(300, None, 1), (305, [0.1, None], 1), (310, [math.nan, 1.0], 1), (315, [math.inf], 1), (320, [1.0], None), (None, [1.0], 1), (325, [], 2)]
    rows.append((330, [3e6, -2e6, 1.0], 4))
    rows.append((331, [2e6, 1.0, 5e5], 4))
    table = spark.createDataFrame([(*x, "clash", 0) for x in [*rows, *rows[:20]]], SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    got = [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows) and len(got) > 100


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
