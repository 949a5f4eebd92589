"""The disguised-bot job: sessions -> features -> outlier score + PU model.

    hits --lookback, identified--> canonical hits
         --bucketed windows--> sessionized hits --rollup--> sessions
         --features, registry label--> labelled sessions        [checkpointed]
             |--> ECOD score -> top-2% anomaly flag
             |--> stratified split -> weighted boosted trees -> bot_proba
         --> review flag: (anomaly or bot_proba > cut-off) and unlabelled
         --> review list, highest probability first (CSV)

The review list is for people; nothing in it is added to the registry.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.operators.agents import identified_hits
from clicksift.operators.outliers import ecod_anomalies, ecod_scores
from clicksift.operators.pu import BoostingParams, fit_pu_classifier, score_sessions, stored_classifier, stratified_split
from clicksift.operators.reports import flag_behavioral_bots
from clicksift.operators.sessions import (DEFAULT_GAP_SECONDS, FEATURE_COLUMNS, FEATURES, feature_matrix, gap_variance,
                                          label_sessions, session_features, session_rollup, sessionize)
from clicksift.plans.workspace import materialize
from clicksift.sinks.files import write_review
from clicksift.sources.hits import DEFAULT_FIELDS, HitFields, flatten_hits, lookback, utc_midnight
from clicksift.sources.registry import known_bot_keys

REVIEW_COLUMNS = FEATURE_COLUMNS + ["ua_key", "known_bot_by_ua", "ecod_score", "ecod_is_anomaly",
                                    "bot_proba", "flagged_behavioral_bot"]


def session_hits(raw_hits: DataFrame, as_of: dt.date, days: int = 3, gap: int = DEFAULT_GAP_SECONDS,
                 fields: HitFields = DEFAULT_FIELDS) -> DataFrame:
    """Identified hits of the lookback, sessionized (one row per hit)."""
    recent = identified_hits(lookback(raw_hits, as_of, days, fields.ts), fields.visitor_path)
    return sessionize(flatten_hits(recent, None, fields), gap)


def sessions_with_features(raw_hits: DataFrame, as_of: dt.date, days: int = 3,
                           gap: int = DEFAULT_GAP_SECONDS, fields: HitFields = DEFAULT_FIELDS) -> DataFrame:
    """One row per session: rollup and behavioural features."""
    return session_features(session_rollup(session_hits(raw_hits, as_of, days, gap, fields)))


def labelled_sessions(raw_hits: DataFrame, registry: DataFrame, as_of: dt.date, days: int = 3,
                      gap: int = DEFAULT_GAP_SECONDS, fields: HitFields = DEFAULT_FIELDS) -> DataFrame:
    """Sessions with features, ``ua_key`` and the registry label."""
    return label_sessions(sessions_with_features(raw_hits, as_of, days, gap, fields), known_bot_keys(registry))


class BehaviourModel:
    """The scoring branches of labelled sessions, each computed on first use
    so that a report reads only what it needs. The labelled sessions are
    checkpointed first: both branches and the final join read them.

    With ``store``, a folder, the classifier is kept there and fitted only when
    it has none for these sessions. With ``model`` nothing is fitted at all."""

    def __init__(self, labelled: DataFrame, contamination: float = 0.02,
                 params: BoostingParams = BoostingParams(), seed: int = 42, test_share: float = 0.2,
                 store: str | None = None, model: GBTClassificationModel | None = None):
        self.labelled = materialize(labelled)
        self.matrix = feature_matrix(self.labelled)
        self.contamination, self.params, self.seed, self.test_share = contamination, params, seed, test_share
        self.store = store
        if model is not None:
            self.model = model

    @cached_property
    def scores(self) -> DataFrame:
        return materialize(ecod_scores(self.matrix))

    @cached_property
    def anomalies(self) -> DataFrame:
        return ecod_anomalies(self.scores, self.contamination)

    @cached_property
    def split(self) -> DataFrame:
        return materialize(stratified_split(self.labelled, self.test_share, self.seed))

    @cached_property
    def model(self) -> GBTClassificationModel | None:
        if self.store is not None:
            return stored_classifier(self.store, self.matrix, self.split, self.params)
        return fit_pu_classifier(self.matrix, self.split, self.params)

    @cached_property
    def proba(self) -> DataFrame:
        return score_sessions(self.matrix, self.labelled, self.model)


def score_behaviour(labelled: DataFrame, contamination: float = 0.02,
                    params: BoostingParams = BoostingParams(), seed: int = 42,
                    test_share: float = 0.2, store: str | None = None,
                    model: GBTClassificationModel | None = None) -> BehaviourModel:
    """Outlier scores, anomaly flags and PU probabilities of labelled sessions."""
    return BehaviourModel(labelled, contamination, params, seed, test_share, store, model)


def review_list(m: BehaviourModel, cutoff: float = 0.7) -> DataFrame:
    """Unlabelled sessions flagged by either model, highest probability
    first, with every session, feature, label and score column."""
    flags = flag_behavioral_bots(m.labelled, m.anomalies, m.proba, cutoff)
    full = (m.labelled.join(m.anomalies.select("session_id", "ecod_score", "ecod_is_anomaly"), "session_id")
            .join(flags.select("session_id", "bot_proba", "flagged_behavioral_bot"), "session_id"))
    return (full.where(F.col("flagged_behavioral_bot"))
            .orderBy(F.desc_nulls_last("bot_proba"), F.asc("session_id"))
            .select(*REVIEW_COLUMNS))


def behavioral_review(raw_hits: DataFrame, registry: DataFrame, as_of: dt.date, days: int = 3,
                      gap: int = DEFAULT_GAP_SECONDS, contamination: float = 0.02, cutoff: float = 0.7,
                      params: BoostingParams = BoostingParams(), review_path: str | None = None,
                      fields: HitFields = DEFAULT_FIELDS, store: str | None = None,
                      model: GBTClassificationModel | None = None) -> DataFrame:
    """Run the whole disguised-bot job on one site's raw hits; with
    ``review_path`` the list is also written as one headed CSV file. ``store``
    and ``model`` are as in :class:`BehaviourModel`."""
    labelled = labelled_sessions(raw_hits, registry, as_of, days, gap, fields)
    review = review_list(score_behaviour(labelled, contamination, params, store=store, model=model), cutoff)
    if review_path:
        write_review(review, review_path)
    return review


def site_sessions(hits: DataFrame, registry: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Labelled sessions of canonical hits of several sites, each site's visitors
    on their own, with ``site`` and ``gap_variance``."""
    # Site names hold no slash, so the first one ends the site.
    own = F.concat_ws("/", "site", "visitor_id")
    cut = sessionize(hits.where(F.col("visitor_id").isNotNull()).withColumn("visitor_id", own), gap)
    labelled = label_sessions(session_features(session_rollup(cut)), known_bot_keys(registry))
    return labelled.join(gap_variance(cut), "session_id").withColumn("site", F.substring_index("visitor_id", "/", 1)).withColumn(
        "visitor_id", F.expr("substring(visitor_id, length(site) + 2)"))


def score_new_sessions(sessions: DataFrame, train_until: dt.date, store: str, params: BoostingParams = BoostingParams()) -> DataFrame:
    """Bot probabilities of the sessions that start on ``train_until`` (UTC) or
    later, by a classifier of all earlier ones, which is kept in ``store``.

    ``sessions`` are those of :func:`site_sessions`. Features are the usual eight
    and the variance of the time between hits, 0 where there is none. The
    probability is null if the earlier sessions have only one label."""
    sessions = materialize(sessions)
    features = [*FEATURES, "gap_variance"]
    matrix = feature_matrix(sessions, keep=("session_id", F.coalesce("gap_variance", F.lit(0.0)).alias("gap_variance")))
    later = F.col("session_start") >= F.lit(utc_midnight(train_until))
    split = sessions.select("session_id", "known_bot_by_ua", later.alias("is_test"))
    model = stored_classifier(store, matrix, split, params, features=features)
    new = sessions.where(later)
    scored = score_sessions(matrix, new, model, features=features)
    return new.join(scored.select("session_id", "bot_proba"), "session_id").select(
        "site", "visitor_id", "session_start", "n_hits", "known_bot_by_ua", "bot_proba")
