"""Nearest vectors against all cosines. All vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import nearest


@pytest.mark.parametrize("block_numbers", [1 << 22, 12 * 90])
def test_nearest_vectors_equal_a_plain_search(spark, block_numbers):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 12))
    vectors[100:400] = vectors[100] + rng.normal(size=(300, 12)) * 1e-3      # a third is close
    vectors[400:600] = vectors[400]                                          # and some are equal
    vectors[7] *= 1e-200
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(vectors)]
    rows += [(i, v, None, 1) for i, v in [(910, None), (920, [0.0] * 12), (930, [float("nan")] + [1.0] * 11), (940, [None] * 12),
                                          (950, []), (None, [1.0] * 12), (960, [float("inf")] * 12)]] + rows[:30]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, rank int").repartition(5)
    found = nearest.nearest_vectors(table, F.col("vec_id") % 10 == 0, 5, block_numbers=block_numbers).collect()
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    got = {}
    for r in sorted(found):
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 900, 10))
    for q, hits in got.items():
        cosines = (unit * unit[q]).sum(axis=1)
        cosines[q] = -2
        want = np.lexsort((np.arange(900), -cosines))[:5]
        assert [h[:2] for h in hits] == [(i + 1, w) for i, w in enumerate(want)]
        assert np.allclose([h[2] for h in hits], cosines[want], rtol=0, atol=1e-14)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0]), (2, [-1.0, 1.0])], "vec_id long, embedding array<float>")
    found = nearest.nearest_vectors(table, F.col("vec_id") == 0, 5).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found)] == [(1, 1), (2, 2)]
    for rows in (table.where("false"), table.where("vec_id = 0")):
        assert nearest.nearest_vectors(rows, F.col("vec_id") == 0, 5).count() == 0


def test_error_bounds_hold():
    rng = np.random.default_rng(6)
    unit = rng.standard_t(2, size=(200, 1500))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    small = nearest.Quantised(unit)
    near, error = small.cosines(small, slice(0, 200), slice(0, 200))
    assert (np.abs(near - unit @ unit.T) <= error).all() and error.max() < 0.2
