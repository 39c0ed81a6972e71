"""Hard negatives against scores of all pairs in plain Python, and Strassen's products against NumPy's."""

import math

import numpy as np
import pytest

from crosswalk.llm import hard_negatives
from crosswalk.llm.hard_negatives import mine_hard_negatives, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, id string"


def brute(rows, anchors):
    rows = [r for r in dict.fromkeys(rows) if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    vector = {r[0]: [math.floor(256 * float(np.float32(x))) for x in r[2]] for r in rows}
    out = []
    for a, label, *_ in rows:
        if a not in anchors:
            continue
        score = {i: sum(x * y for x, y in zip(vector[a], vector[i])) for i in vector}
        ranked = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for p in [r[0] for r in ranked if r[1] == label and r[0] != a][:5]:
            near = [r[0] for r in ranked if r[1] != label and 30 * score[p] <= 100 * score[r[0]] <= 90 * score[p]][:10]
            out += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near)]
    return sorted(out)


def made_up(n, seed):
    """Vectors with ties, repeated rows, other lengths, and nulls and non-finite values in every column."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.2, (5, 40))
    rows = []
    for i in range(n):
        x = centres[rng.integers(5)] + rng.normal(0, rng.choice([0, 0.05, 0.2]), 40)
        rows.append((i, int(rng.integers(4)), tuple(float(np.float32(v)) for v in x)))
    vector = rows[0][2]
    odd = [(n, None, vector), (n + 1, 1, None), (n + 2, 1, (None, *vector[1:])), (n + 3, 1, (math.nan, *vector[1:])),
           (n + 4, 2, (math.inf, *vector[1:])), (n + 5, 2, vector[:7]), (n + 6, 0, ()), (None, 1, vector)]
    return [*rows, *odd, *rows[:5], *odd]


@pytest.mark.parametrize("block_bytes", [16_000_000, 5_000])
def test_equals_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    rows = made_up(400, 3)
    df = spark.createDataFrame([(*r, "r", "i") for r in rows], SCHEMA).repartition(5)
    got = mine_hard_negatives(df, df.where("vec_id % 10 = 0"))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = brute(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 500


def test_no_rows_and_no_anchors(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(df, df).count() == 0
    df = spark.createDataFrame([(1, 1, [0.5], "", "")], SCHEMA)
    assert mine_hard_negatives(df, df).count() == mine_hard_negatives(df, df.where("false")).count() == 0


def test_strassen_is_exact():
    rng = np.random.default_rng(5)
    for shape in [(1, 1, 1), (33, 65, 97), (130, 64, 131), (200, 201, 203)]:
        for most in (100, 1 << 25):
            a, b = rng.integers(-most, most, shape[:2]), rng.integers(-most, most, shape[1:])
            assert (strassen(a, b) == a @ b).all()
    with pytest.raises(OverflowError):
        strassen(np.full((2, 2), 1 << 40), np.full((2, 2), 1 << 40))
