import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalake.llm import negatives


def plain(rows, every, positives=5, most=5):
    """Every anchor with every row, one by one."""
    good = {}
    for i, x, label in rows:
        if x is not None and label is not None and all(v is not None and math.isfinite(v) for v in x):
            good[i] = max(good.get(i, (-1, [])), (label, [math.floor(256 * v) for v in x]))
    out = []
    for a, (label, x) in good.items():
        if a % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, (other, y) in good.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            window = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, i, rank + 1, j, -p, -n) for rank, (n, j, _) in enumerate(window[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    some = [(i, [float(v) for v in (centres[i % 6] + rng.normal(size=12)).astype(np.float32)], int(i % 3)) for i in range(900)]
    same = [(i, some[0][1], i % 2) for i in range(900, 1500)]  # many copies of one vector
    odd = [(1500, None, 1), (1600, [0.0] * 12, 1), (1700, some[1][1], None), (1800, [math.nan] * 12, 0), (1900, [math.inf] * 12, 0), (2000, [None] * 12, 0)]
    return some + same + odd + some[:7] + [(3, some[9][1], 2)]


def mine(spark, rows, **more):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "vec_id long, embedding array<float>, label int, angles string, bin string")
    return negatives.mine_negatives(df, F.col("id") % 50 == 0, **more)


@pytest.mark.parametrize("bin_rows", [20_000, 130])
def test_negatives_equal_plain_search(spark, rows, bin_rows):
    assert sorted(map(tuple, mine(spark, rows, bin_rows=bin_rows).collect())) == plain(rows, 50) != []


def test_large_numbers_stay_exact(spark, rows):
    large = [(i, x and [None if v is None else v * 4096.0**2 / 64 for v in x], label) for i, x, label in rows[:300]]
    assert sorted(map(tuple, mine(spark, large).collect())) == plain(large, 50) != []


def test_bounds_hold(spark):
    rng = np.random.default_rng(9)
    vectors, asks, references = rng.normal(size=(400, 5)), rng.normal(size=(50, 5)) * 9, rng.normal(size=(4, 5))
    references /= np.linalg.norm(references, axis=1, keepdims=True)
    norms, norm = np.linalg.norm(vectors, axis=1), np.linalg.norm(asks, axis=1)
    near = vectors[np.argsort(vectors @ references[0])][:40]
    low, high = negatives._bounds(norm, negatives._angles(asks, norm, references), np.linalg.norm(near, axis=1), negatives._angles(near, np.linalg.norm(near, axis=1), references))
    scores = asks @ near.T
    assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all() and np.isfinite(norms).all()


def test_nothing_to_mine(spark, rows):
    assert mine(spark, rows[:0]).count() == 0
    assert mine(spark, [(1500, None, 1), (None, [1.0], 1)]).count() == 0
    assert mine(spark, [(50, [], 1), (51, [], 1), (52, [], 2)]).count() == 1
