"""Exact ranks, quantiles, ECOD and the stratified split against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from clicksift.operators.outliers import ecod_anomalies, ecod_scores, robust_scale, score_evidence
from clicksift.operators.pu import pu_class_weights, stratified_split
from clicksift.operators.ranks import cumulative_counts, exact_quantiles, value_counts
from clicksift.operators.sessions import FEATURES


def numpy_ecod(x: np.ndarray) -> np.ndarray:
    n = x.shape[0]
    le = (x[None, :, :] <= x[:, None, :]).sum(axis=1) / n
    ge = (x[None, :, :] >= x[:, None, :]).sum(axis=1) / n
    left, right = -np.log(le), -np.log(ge)
    m3 = ((x - x.mean(axis=0)) ** 3).sum(axis=0)
    auto = np.where(m3 < 0, left, right)
    return np.maximum.reduce([left.sum(axis=1), right.sum(axis=1), auto.sum(axis=1)])


def matrix(spark, x):
    rows = [(f"s{i:04d}", *map(float, r)) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "session_id string, " + ", ".join(f"{f} double" for f in FEATURES))


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(3)
    n = 400
    x = np.column_stack([
        rng.integers(1, 30, n), rng.exponential(100, n).round(3), rng.integers(1, 10, n), rng.gamma(2, 1, n),
        rng.integers(0, 3, n) / 2, rng.uniform(0, 1, n).round(2), rng.integers(0, 2, n), np.ones(n)])
    return x


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_cumulative_counts_are_exact(spark, buckets):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9]
    long = spark.createDataFrame([("k", float(v)) for v in vals] + [("j", 1.0)] * 3, "key string, value double")
    ranked = cumulative_counts(value_counts(long, "key", "value"), "key", "value", buckets)
    got = {(r.key, r.value): (r.cum_le, r.n) for r in ranked.collect()}
    for v in set(vals):
        assert got[("k", float(v))] == (sum(1 for u in vals if u <= v), len(vals))
    assert got[("j", 1.0)] == (3, 3)


def test_exact_quantiles_match_numpy(spark, data):
    long = spark.createDataFrame([("f", float(v)) for v in data[:, 1]], "key string, value double")
    got = {round(r.p, 2): r.q for r in exact_quantiles(long, "key", "value", [0.0, 0.25, 0.5, 0.98, 1.0], 8).collect()}
    for p, q in got.items():
        assert q == pytest.approx(np.quantile(data[:, 1], p), rel=1e-12)


def test_ecod_matches_numpy(spark, data):
    got = {r.session_id: r.ecod_score for r in ecod_scores(matrix(spark, data)).collect()}
    want = numpy_ecod(data)
    assert [got[f"s{i:04d}"] for i in range(len(data))] == pytest.approx(list(want), rel=1e-9, abs=1e-12)


def test_ecod_laws(spark, data):
    base = {r.session_id: r.ecod_score for r in ecod_scores(matrix(spark, data)).collect()}
    shifted = data.copy()
    shifted[:, 1] = shifted[:, 1] * 3 + 7
    moved = {r.session_id: r.ecod_score for r in ecod_scores(matrix(spark, shifted)).collect()}
    assert moved == pytest.approx(base)
    assert min(base.values()) >= 0


def test_anomaly_cutoff(spark, data):
    flags = ecod_anomalies(ecod_scores(matrix(spark, data)), 0.02).collect()
    scores = np.array([r.ecod_score for r in flags])
    cut = np.quantile(scores, 0.98)
    assert sum(r.ecod_is_anomaly for r in flags) == sum(round(s, 6) > round(cut, 6) for s in scores)
    assert sum(r.ecod_is_anomaly for r in flags) <= 0.02 * len(flags) + 1


def test_robust_scale_median_zero(spark, data):
    scaled = robust_scale(matrix(spark, data)).toPandas()
    for f in FEATURES:
        assert np.median(scaled[f]) == pytest.approx(0.0, abs=1e-12)
    assert (scaled["single_hit_session"] == 0).all()


def test_stratified_split_is_exact_and_repeatable(spark):
    rows = [(f"s{i}", 1 if i % 7 == 0 else 0) for i in range(503)] + [("lonely", 2)]
    df = spark.createDataFrame(rows, "session_id string, known_bot_by_ua int")
    a = {r.session_id: r.is_test for r in stratified_split(df).collect()}
    b = {r.session_id: r.is_test for r in stratified_split(df.repartition(5)).collect()}
    assert a == b and len(a) == len(rows)
    for cls in (0, 1, 2):
        members = [s for s, c in rows if c == cls]
        held = sum(a[s] for s in members)
        assert abs(held - 0.2 * len(members)) < 1


def test_pu_weights(spark):
    df = spark.createDataFrame([(f"s{i}", 1 if i < 5 else 0) for i in range(25)], "session_id string, known_bot_by_ua int")
    w = {r.session_id: r.weight for r in pu_class_weights(df).collect()}
    assert w["s0"] == 4.0 and w["s9"] == 1.0
    assert sum(v for k, v in w.items() if int(k[1:]) < 5) == 20


def test_constant_feature_adds_nothing(spark):
    x = np.column_stack([np.arange(10.0)] + [np.ones(10)] * 7)
    scores = {r.session_id: r.ecod_score for r in ecod_scores(matrix(spark, x)).collect()}
    only_first = numpy_ecod(x[:, :1])
    assert [scores[f"s{i:04d}"] for i in range(10)] == pytest.approx(list(only_first))


@pytest.mark.parametrize("buckets", [1, 5])
def test_ranks_of_many_keys(spark, buckets):
    rng = np.random.default_rng(4)
    rows = {(f"k{k}", float(v)) for k, v in zip(rng.integers(0, 1500, 6000), rng.normal(size=6000).round(1))} | {("big", float(v)) for v in range(500)}
    counts = spark.createDataFrame([(k, v, 2) for k, v in sorted(rows)], "key string, value double, cnt int")
    own = {}
    for key, value in sorted(rows):
        own.setdefault(key, []).append(value)
    assert len(own) > 1000
    for r in cumulative_counts(counts, "key", "value", buckets).collect():
        assert (r["cum_le"], r["n"]) == (2 * (own[r["key"]].index(r["value"]) + 1), 2 * len(own[r["key"]]))


def plain_evidence(x, i):
    """Feature, value, median and tail share of the main term of row ``i``'s largest sum."""
    le, ge = (x <= x[i]).mean(axis=0), (x >= x[i]).mean(axis=0)
    skewed_left = ((x - x.mean(axis=0)) ** 3).sum(axis=0) < 0
    sides = [le, ge, np.where(skewed_left, le, ge)]
    sums = [round(float(-np.log(share).sum()), 6) for share in sides]
    share = sides[sums.index(max(sums))]
    terms = [round(float(t), 6) for t in -np.log(share)]
    j = terms.index(max(terms))
    return FEATURES[j], x[i, j], float(np.median(x[:, j])), share[j]


def test_evidence_names_the_main_term(spark, data):
    rows = matrix(spark, data)
    found = {r["session_id"]: tuple(r)[1:] for r in score_evidence(rows, rows.where("session_id < 's0150'")).collect()}
    assert len(found) == 150
    for i in range(150):
        name, *numbers = plain_evidence(data, i)
        assert found[f"s{i:04d}"][0] == name
        assert found[f"s{i:04d}"][1:] == pytest.approx(tuple(numbers))
