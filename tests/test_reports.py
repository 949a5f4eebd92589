"""Reports without SQL beside them, checked by brute force in pandas: the
verdict reports, the sketch-based variants, and the session flag reports fed
with a fixed score column."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clicksift.functions.useragent import ua_key
from clicksift.operators import outliers, reports
from clicksift.operators.delivery import resent_hits
from clicksift.operators.ranks import approx_quantiles
from clicksift.plans import queries

from compare import AS_OF


@pytest.fixture(scope="module")
def verdicts(spark, tables_root):
    return queries._new_verdicts(spark, f"{tables_root}/odd", AS_OF)


def test_verdict_reports(spark, verdicts):
    v = verdicts.toPandas()
    bots = v[v.is_bot]
    rate = reports.bot_rate(verdicts).first()
    assert (rate.n_bots, rate.n_total) == (len(bots), len(v))
    assert rate.bot_pct == pytest.approx(100 * len(bots) / max(len(v), 1))
    cats = bots[bots.category != ""].groupby("category").size()
    got = [(r.category, r.n_user_agents) for r in reports.category_counts(verdicts).collect()]
    assert got == sorted(cats.items(), key=lambda kv: (-kv[1], kv[0]))
    combos = bots.groupby("detected_by").size()
    want = sorted(combos.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.detected_by, r.n_user_agents) for r in reports.detector_combinations(verdicts).collect()] == want
    disputed = v[(v.votes > 0) & (v.votes < 4)].sort_values(["votes", "User_agent"], kind="stable")
    got = [r.User_agent for r in reports.disputed_verdicts(verdicts).collect()]
    assert got == sorted(disputed.User_agent, key=lambda u: (int(disputed.set_index("User_agent").votes[u]),
                                                             u.encode("utf-8")))[:30]
    delta = reports.bot_delta(verdicts).collect()
    assert [r.User_agent for r in delta] == sorted(bots.User_agent, key=lambda u: u.encode("utf-8"))
    assert all(r.BOT_DETECTION == 1 for r in delta)
    assert [r.User_agent for r in reports.ranked_preview(reports.bot_delta(verdicts)).collect()] == \
        [r.User_agent for r in delta][:20]


def test_sample_non_bots_is_repeatable_and_uniform(spark, verdicts):
    a = [r.User_agent for r in reports.sample_non_bots(verdicts, seed=0).collect()]
    b = [r.User_agent for r in reports.sample_non_bots(verdicts.repartition(7), seed=0).collect()]
    assert a == b and len(a) == min(30, verdicts.where("not is_bot").count())
    assert not verdicts.where(F.col("User_agent").isin(a) & F.col("is_bot")).count()
    c = [r.User_agent for r in reports.sample_non_bots(verdicts, seed=1).collect()]
    assert set(a) != set(c)


def test_approx_distinct_within_ten_percent(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    got = {(r.site, r.day): r.approx_keys for r in queries.approx_distinct_user_agents(spark, folder).collect()}
    hits = queries.read_hits(spark, folder)
    exact = (hits.where(F.col("useragent").isNotNull())
             .withColumn("k", ua_key(F.col("useragent"))).where("k != ''")
             .groupBy("site", F.to_date("ts").alias("day")).agg(F.countDistinct("k").alias("n")).collect())
    for r in exact:
        assert abs(got[(r.site, r.day)] - r.n) <= 0.1 * r.n


def test_sketch_quantiles_are_values_of_close_rank(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.exponential(50, 20_000).round(2), np.zeros(5_000)])
    long = spark.createDataFrame(pd.DataFrame({"k": "x", "v": values}))
    got = {round(r.p, 2): r.q for r in approx_quantiles(long, "k", "v", [0.25, 0.5, 0.75, 0.98]).collect()}
    s = np.sort(values)
    n = len(s)
    for p, q in got.items():
        assert q in set(values)
        lo, hi = np.searchsorted(s, q, "left") + 1, np.searchsorted(s, q, "right")
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


def test_approx_anomaly_count_close_to_exact(spark, tables_root):
    scores = outliers.ecod_scores(queries.feature_matrix(spark, f"{tables_root}/sf0.01", AS_OF))
    exact = outliers.ecod_anomalies(scores).where("ecod_is_anomaly = 1").count()
    approx = outliers.ecod_anomalies_approx(scores).collect()
    n = len(approx)
    flagged = sum(r.ecod_is_anomaly for r in approx)
    rounded = pd.Series([round(r.ecod_score, 6) for r in approx])
    ties = int(rounded.value_counts().max())
    assert abs(flagged - exact) <= 0.001 * n + ties


def fixed_scores(spark):
    """Session labels, anomaly flags and probabilities made up for the test."""
    rows = [("s1", 1, 1, 0.95), ("s2", 0, 1, None), ("s3", 0, 0, 0.71), ("s4", 0, 0, 0.7),
            ("s5", 0, 1, 0.2), ("s6", 1, 0, 0.3), ("s7", 0, 0, 0.55), ("s8", 0, 0, None)]
    df = spark.createDataFrame(rows, "session_id string, known_bot_by_ua int, ecod_is_anomaly int, bot_proba double")
    return df.select("session_id", "known_bot_by_ua"), df.select("session_id", "ecod_is_anomaly"), \
        df.select("session_id", "bot_proba")


def test_flags_rates_and_sweep_with_fixed_scores(spark):
    labels, anomalies, proba = fixed_scores(spark)
    flags = reports.flag_behavioral_bots(labels, anomalies, proba)
    got = {r.session_id: r.flagged_behavioral_bot for r in flags.collect()}
    assert got == {"s1": False, "s2": True, "s3": True, "s4": False, "s5": True, "s6": False, "s7": False,
                   "s8": False}
    rate = reports.session_flag_rates(flags).first()
    assert (rate.n_sessions, rate.n_known, rate.n_anomalies, rate.n_disguised, rate.n_review) == (8, 2, 3, 1, 3)
    assert rate.known_share == 0.25 and rate.anomaly_share == 0.375
    sweep = {round(r.cutoff, 2): (r.n_known_above, r.n_unlabelled_above, r.n_review)
             for r in reports.threshold_sweep(flags).collect()}
    assert sweep[0.5] == (1, 3, 5) and sweep[0.7] == (1, 1, 3) and sweep[0.95] == (0, 0, 2)
    assert sorted(sweep) == [round(0.5 + 0.05 * i, 2) for i in range(10)]


def test_disguised_candidates_with_fixed_scores(spark):
    labels, _, proba = fixed_scores(spark)
    features = labels.select("session_id", "known_bot_by_ua", F.lit(1).cast("long").alias("n_hits"),
                             F.lit(0.0).alias("duration_seconds"), F.lit(0.0).alias("interaction_ratio"),
                             F.lit(1.0).alias("pages_per_hit"), F.lit("ua").alias("useragent"))
    scores = labels.select("session_id", F.lit(1.0).alias("ecod_score"))
    got = [r.session_id for r in reports.disguised_candidates(features, scores, proba).collect()]
    assert got == ["s3"]
    assert [r.session_id for r in reports.disguised_candidates(features, scores, proba, cutoff=0.5).collect()] == \
        ["s3", "s4", "s7"]


def test_resent_hits_are_dealt_to_more_tasks_as_deliveries_grow(spark):
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 3)
    once = spark.range(100).select(F.lit("web").alias("site"), F.col("id").alias("event_id"), at.alias("ingest_ts"))
    late = once.where("event_id < 7").withColumn("ingest_ts", F.col("ingest_ts") + F.expr("interval 5 seconds"))
    hits = once.unionByName(late).unionByName(late.where("event_id = 3"))
    found = resent_hits(hits, deliveries_per_task=10)
    assert found.rdd.getNumPartitions() == 11
    assert {(r.hit_id, r.deliveries, r.distinct_ingests, r.resend_delay_seconds) for r in found.collect()} == {
        (i, 3 if i == 3 else 2, 2, 5.0) for i in range(7)}
