import numpy as np
import pytest
from pyspark.sql import functions as F

from saltmarsh.llm import hard_negatives as module
from saltmarsh.llm.hard_negatives import encode, hard_negatives, intervals, rotations

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, every, positives=5, negatives=3):
    """Sort all other rows by score for every anchor."""
    whole = {i: (label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, label, _ in rows}
    out = set()
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-int(v @ vector), i) for i, (_, v) in whole.items() if i != anchor)
        for p, positive in [x for x in scores if whole[x[1]][0] == label][:positives]:
            hard = [(-s, i) for s, i in scores if whole[i][0] != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
            out |= {(anchor, positive, rank, i, -p, s) for rank, (s, i) in enumerate(hard, 1)}
    return out


def vectors(n, dims, seed):
    draw = np.random.default_rng(seed)
    made = draw.normal(size=(n, dims))
    made[n // 2 :] = made[: n - n // 2] + 0.2 * draw.normal(size=(n - n // 2, dims))
    made[:: 7] = made[0]  # a vector that many rows share: ties
    return made / np.linalg.norm(made, axis=1, keepdims=True)


@pytest.mark.parametrize("dims", [5, 64, 70])
def test_brute_force(spark, monkeypatch, dims):
    monkeypatch.setattr(module, "BLOCK_ROWS", 90)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 20)
    rows = [(i, v.tolist(), i % 5 if i % 3 else 1, "s") for i, v in enumerate(vectors(400, dims, dims))]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(rows, 10)


def test_intervals_always_hold():
    made = np.floor(256 * vectors(500, 33, 1))
    turns = rotations(33)
    lower, upper = intervals(made[:50], turns, *encode(made, turns))
    scores = made[:50] @ made.T
    assert (lower <= scores).all() and (scores <= upper).all()
    assert (upper - lower).mean() < 0.5 * np.abs(scores).max()


def test_odd_rows(spark):
    # Made-up rows: only 0, 1 and 2 can take part, and 2 stands for both of its rows.
    odd = [(3, None, 1, ""), (4, [1.0, None], 1, ""), (5, [1.0, float("nan")], 1, ""), (6, [float("inf"), 1.0], 1, ""), (7, [1.0, 1.0], None, ""), (None, [1.0, 1.0], 1, "")]
    rows = [(0, [1.0, 0.5], 1, ""), (1, [1.0], 1, ""), (2, [0.75], 2, ""), (2, [0.75], 2, ""), *odd]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(spark.createDataFrame(odd, SCHEMA), F.lit(True)).count() == 0
