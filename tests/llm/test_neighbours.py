"""Vector search against brute force on vectors made for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicksift.llm.neighbours import nearest_vectors


def brute_force(rows, k):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in good if i % 20 == 0):
        scores = sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


@pytest.mark.parametrize("shard_vectors", [700, 5000])
def test_recall_and_ranks(spark, shard_vectors):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    data = (centres[rng.integers(0, 12, 1500)] + 0.7 * rng.normal(size=(1500, 16))) * rng.uniform(0.5, 1.5, (1500, 1))
    data[200:600] = data[7]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(data)]
    rows += [(1500, None), (1520, [0.0] * 16), (1540, [float("nan")] * 16), (1560, [1.0, None]), (1580, [1.0, 2.0]), (1581, [2.0, 1.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=10, shard_vectors=shard_vectors).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    expected = brute_force(rows, 10)
    assert found.keys() == expected.keys() and all(len(found[q]) == len(expected[q]) for q in expected)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.95 * sum(map(len, expected.values()))
    truth = {i: np.array(v) for i, v in rows[:1500]}
    assert all(abs(s - truth[q] @ truth[i]) < 1e-9 for q in found if q < 1500 for i, s in found[q])


def test_a_very_long_vector_hides_no_others(spark):
    data = np.random.default_rng(5).normal(size=(400, 8))
    data[399] *= 1e6
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    expected = {q: {i for i, _ in best} for q, best in brute_force(rows, 10).items()}
    assert sum(len(found[q] & expected[q]) for q in expected) >= 0.95 * sum(map(len, expected.values()))


def test_few_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert nearest_vectors(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 1.0])], schema)
    assert [tuple(r) for r in nearest_vectors(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1.0)]
