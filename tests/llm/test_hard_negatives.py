"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cooplens.llm import hard_negatives, vector_search

ROWS = "vec_id long, embedding array<double>, label int"


def plain_negatives(rows, every, positives=5, negatives=3):
    whole = {i: (label, np.floor(256 * np.array(v, float))) for i, v, label in rows
             if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (label, vector) in whole.items():
        if a % every:
            continue
        scored = sorted((-int(vector @ v), i, lab) for i, (lab, v) in whole.items() if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, lab in scored if lab != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            out += [(a, p, n + 1, i, -minus, s) for n, (i, s) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("shard, block", [(16_384, 16_384), (90, 20)])
def test_negatives_equal_scoring_every_pair(spark, monkeypatch, shard, block):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(11)
    centres = rng.normal(0, 0.3, (4, 8)) + 0.1
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.15, 8)).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(i, rows[8][1], i % 3) for i in range(400, 460)]  # ties
    rows += [(500, None, 1), (503, [None] * 8, 1), (506, [float("nan")] * 8, 1), (509, rows[0][1], None),
             (None, rows[0][1], 1), (510, [0.0] * 8, 1), (513, (-np.array(rows[3][1])).tolist(), 77)]
    vectors = spark.createDataFrame(rows, ROWS).withColumns(
        {c: F.lit("own") for c in ("vector", "slot", "score", "is_anchor", "block", "shard")})
    got = sorted(map(tuple, hard_negatives.hard_negatives(vectors, F.col("vec_id") % 3 == 0).collect()))
    assert got == plain_negatives(rows, 3)
    assert len({r[:2] for r in got}) > 200


def test_few_rows_and_repeats(spark):
    vector = [1.0, 1.0]
    rows = [(0, vector, 1), (1, vector, 1), (2, [0.8, 0.8], 2), (2, [0.8, 0.8], 2), (0, vector, 1)]
    mined = lambda rows: hard_negatives.hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") == 0).collect()
    assert [tuple(r)[:4] for r in mined(rows)] == [(0, 1, 1, 2), (0, 1, 2, 2)]
    assert mined(rows[:1]) == mined(rows[:2]) == mined([]) == []


def test_first_places_break_ties_by_place():
    rng = np.random.default_rng(12)
    for n in (0, 1, 5, 300):
        scores = rng.integers(0, 9, n).astype(float)
        expected = sorted(range(n), key=lambda i: (-scores[i], i))[:7]
        assert hard_negatives.first_places(scores, 7).tolist() == expected
