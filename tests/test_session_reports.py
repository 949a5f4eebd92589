"""Reports on whole session tables against plain Python over the same sessions."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from clicksift.operators import outliers, sessions
from clicksift.operators.agents import cap_rows
from clicksift.plans import queries

from compare import AS_OF


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/odd"


@pytest.fixture(scope="module")
def features(spark, folder):
    return queries.session_features(spark, folder, AS_OF).collect()


@pytest.fixture(scope="module")
def scored(spark, folder):
    return queries._scored_labels(spark, folder, AS_OF).checkpoint()


def test_labels_follow_the_registry(spark, folder, features):
    known = {r["ua_key"] for r in queries.known_bot_keys(spark, folder).collect()}
    found = {r["session_id"]: r for r in queries.label_sessions(spark, folder, AS_OF).collect()}
    assert len(found) == len(features)
    for r in features:
        key = (r["useragent"] or "").strip(" ").lower()
        assert (found[r["session_id"]]["ua_key"], found[r["session_id"]]["known_bot_by_ua"]) == (key, int(key in known))
    assert {r["known_bot_by_ua"] for r in found.values()} == {0, 1}


def test_suspicious_sessions(spark, folder, features):
    long = sum(r["duration_seconds"] < 0 or r["duration_seconds"] > 9000 for r in features)
    assert tuple(queries.suspicious_sessions(spark, folder, AS_OF).first()) == (len(features), long)
    made_up = spark.createDataFrame([(-1.0,), (0.0,), (9000.0,), (9000.5,)], "duration_seconds double")
    assert tuple(sessions.suspicious_sessions(made_up).first()) == (4, 2)


def quantile(values, p):
    at = p * (len(values) - 1)
    low = int(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def test_profiles(spark, folder, features):
    exact = {r["feature"]: r for r in queries.profile_sessions(spark, folder, AS_OF).collect()}
    rough = {r["feature"]: r for r in queries.profile_sessions_approx(spark, folder, AS_OF).collect()}
    assert set(exact) == set(rough) == set(sessions.FEATURES)
    for name in sessions.FEATURES:
        values = sorted(float(r[name]) for r in features)
        expected = [len(values), statistics.mean(values), statistics.stdev(values), values[0], *[quantile(values, p) for p in (.25, .5, .75)], values[-1]]
        assert list(exact[name])[1:] == pytest.approx(expected)
        for value, p in zip(list(rough[name])[5:8], (.25, .5, .75), strict=True):
            below, up_to = sum(v < value for v in values), sum(v <= value for v in values)
            assert below - 1 <= p * len(values) <= up_to + 1


def test_top_anomalies(spark, scored):
    rows = sorted(scored.collect(), key=lambda r: (-r["ecod_score"], r["session_id"]))
    ids = lambda found: [r["session_id"] for r in found]
    assert ids(outliers.top_anomalies(scored, 15).collect()) == ids(rows[:15])
    people = [r for r in rows[:100] if not r["known_bot_by_ua"]]
    assert ids(outliers.unlabelled_top_anomalies(scored, 100, 15).collect()) == ids(people[:15])
    overlap = outliers.top_anomaly_overlap(scored, 100).first()
    assert {len(people), len(rows[:100]) - len(people)} <= set(overlap)


def test_bot_hits_by_category(spark, folder):
    verdicts = {r["User_agent"]: r for r in queries.classify_user_agents(spark, folder).collect()}
    hits = spark.read.parquet(f"{folder}/web_hits.parquet").select("_ridgeline.id", "_ridgeline.device.useragent").collect()
    own = {}
    for h in hits:
        if verdicts[h["useragent"]]["is_bot"]:
            own.setdefault(verdicts[h["useragent"]]["category"], []).append(h["id"])
    expected = sorted(((k, len(v), len(set(v) - {None}), len(v) / len(hits)) for k, v in own.items()), key=lambda r: (-r[1], r[0]))
    assert [tuple(r) for r in queries.bot_hits_by_category(spark, folder).collect()] == expected


def test_custom_categories_apply_to_bots_only(spark, folder):
    built_in = {r["User_agent"]: r for r in queries.classify_user_agents(spark, folder).collect()}
    for r in queries.custom_categorizer(spark, folder).collect():
        before = built_in[r["User_agent"]]
        assert tuple(r)[1:4] == tuple(before)[1:4]
        token = r["User_agent"].split("/")[0].strip(" ").lower() if r["is_bot"] and "/" in r["User_agent"] else ""
        assert r["category"] == token


def test_row_caps(spark):
    rows = spark.range(50)
    assert [cap_rows(rows, n).count() for n in (None, 0, 7, 80)] == [50, 0, 7, 50]
    with pytest.raises(ValueError):
        cap_rows(rows, -1)


def test_review_comes_with_evidence(spark, folder):
    review = {r["session_id"] for r in queries.behavioral_review(spark, folder, AS_OF).collect()}
    found = queries.review_evidence(spark, folder, AS_OF).collect()
    assert {r["session_id"] for r in found} == review and len(found) == len(review) > 0
    bought = {}
    for h in queries._session_hits(spark, folder, AS_OF).collect():
        bought[h["session_id"]] = bought.get(h["session_id"], 0) + (h["event_type"] == "purchase")
    assert all(r["n_purchases"] == bought[r["session_id"]] and 0 < r["tail_share"] <= 1 for r in found)
