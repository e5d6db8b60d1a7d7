"""Hard negatives against brute force, on invented rows with ties, repeats and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiderow.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def brute_force(rows, anchors, k=5, least=80):
    vectors = {i: (np.floor(np.array(v, float) * 256).astype(int), label) for i, v, label, _ in rows}
    for anchor in anchors:
        own, label = vectors[anchor]
        scores = sorted((-int(v @ own), i) for i, (v, _) in vectors.items() if i != anchor)
        for below, positive in [s for s in scores if vectors[s[1]][1] == label][:k]:
            window = [s for s in scores if vectors[s[1]][1] != label and least * -below <= 100 * -s[0] <= 100 * -below]
            yield from ((anchor, positive, rank, i, -below, -b) for rank, (b, i) in enumerate(window[:k], 1))


@pytest.mark.parametrize("small", [False, True])
def test_equal_to_brute_force(spark, monkeypatch, small):
    if small:  # many blocks of few rows
        monkeypatch.setattr(H, "BLOCK_BYTES", 8 * 6 * 64)
        monkeypatch.setattr(H, "PAIRS", 100)
    rng = np.random.default_rng(4)
    values = np.round(rng.normal(size=(400, 6)) + 1, 1).astype(np.float32)
    values[100:180] = values[100]  # a common vector: many ties
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "x") for i, v in enumerate(values)]
    odd = [(900, None, 0, "x"), (910, [1.0] * 6, None, "x"), (920, [float("nan")] * 6, 0, "x"), (930, [None] + [1.0] * 5, 0, "x"),
           (940, [float("inf")] * 6, 0, "x"), (950, [], 0, "x"), (960, [1.0], 0, "x"), (970, [1e30] * 6, 0, "x"), (None, [9.0] * 6, 1, "x")]
    table = spark.createDataFrame([*rows, *odd, *[rows[100]] * 300], SCHEMA)
    got = H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, range(0, 400, 10)))


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 3, "x"), (2, [1.0, 2.0], 4, "x")], SCHEMA)
    assert not H.hard_negatives(table, F.lit(True)).count()
    assert not H.hard_negatives(table.where("false"), F.lit(True)).count()
