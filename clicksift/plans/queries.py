"""Ready-made reports over a folder of tables.

Each function takes a ``SparkSession`` and a folder holding the site hit
tables (``web_hits``, ``app_hits``, ``partner_hits``), ``bot_registry``,
``ua_rules`` and ``ua_list`` as ``<name>.parquet``, and returns a lazy
DataFrame (some steps that must finish before others, such as checkpoints
and model fits, run on the way).

Reports over a lookback also take their date
``as_of``: a 20-day lookback starts at midnight UTC 20 days before it. Jobs
that write (audits, the published delta, the review list) write into a new
folder under the application's checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksift.functions.useragent import keyword_vote
from clicksift.operators import agents, classify as cls, delivery, outliers, pu, reports, rule_audit, sessions, traffic
from clicksift.operators.classify import builtin_detectors, classify_rows
from clicksift.operators.joins import broadcast_if_small
from clicksift.plans import behaviour, discovery
from clicksift.plans.workspace import checkpoint_dir, materialize, run_folder
from clicksift.sinks.files import read_csv, write_csv_file, write_csv_folder, write_review
from clicksift.sinks.versions import current_version, publish_version
from clicksift.sources import hits as hit_source
from clicksift.sources.registry import known_bot_keys as registry_keys
from clicksift.sources.registry import read_registry as open_registry
from clicksift.sources.registry import registration_times
from clicksift.sources.signatures import read_signatures as split_signatures
from clicksift.sources.signatures import require_rules
from clicksift.sources.tables import TableDirectory
from clicksift.sources.uploads import user_agent_lines
from clicksift.streaming import pace
from clicksift.streaming import verdicts as streaming_verdicts

UA_DAYS = 20
SESSION_DAYS = 3


def tables(spark: SparkSession, folder: str) -> TableDirectory:
    return TableDirectory(spark, folder)


def _web(spark, folder) -> DataFrame:
    return tables(spark, folder).read("web_hits")


def _rules(spark, folder) -> DataFrame:
    return tables(spark, folder).read("ua_rules")


def _keys(spark, folder) -> DataFrame:
    return registry_keys(tables(spark, folder).read("bot_registry"))


def _all_hits(spark, folder) -> DataFrame:
    return hit_source.read_hits(tables(spark, folder))


# --- scans, sources and flags -------------------------------------------------

def read_hits(spark, folder):
    """Canonical hits of the three sites."""
    return _all_hits(spark, folder)


def cart_flag(spark, folder):
    """``site, hit_id, cart_add_flag`` with each site's comparison."""
    return hit_source.site_cart_flags(tables(spark, folder))


def profile_field(spark, folder):
    """Up to 10 distinct cart-add values per site, with the field's type."""
    t = tables(spark, folder)
    parts = [hit_source.profile_field(t.read(table), hit_source.DEFAULT_FIELDS.cart_path, site)
             for site, table in hit_source.SITE_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def read_user_agents_csv(spark, folder):
    """The non-null UA lines of the uploaded list."""
    return user_agent_lines(tables(spark, folder).read("ua_list"))


def known_bot_keys(spark, folder):
    return _keys(spark, folder)


def read_registry(spark, folder):
    return open_registry(tables(spark, folder), "bot_registry", prefix="bot_reg")


def read_signatures(spark, folder):
    """Usable signature rules, unchanged; the unusable ones are written
    aside (rule id, detector, pattern, reason) under the run folder."""
    usable, aside = split_signatures(_rules(spark, folder))
    require_rules(usable)
    write_csv_file(aside, run_folder(spark, "signatures") + "/quarantine.csv", ["rule_id"])
    return usable


# --- lookback and UA extraction -----------------------------------------------

def lookback(spark, folder, as_of: dt.date):
    return hit_source.lookback(_web(spark, folder), as_of, UA_DAYS)


def valid_user_agents(spark, folder):
    return agents.valid_user_agents(_web(spark, folder))


def identified_hits(spark, folder):
    return agents.identified_hits(_web(spark, folder))


def cap_rows(spark, folder):
    """A 1,000-row cap on the web hits (caps are off by default)."""
    return agents.cap_rows(_web(spark, folder), 1000)


def distinct_user_agents(spark, folder, as_of: dt.date):
    return agents.distinct_user_agents(_web(spark, folder), as_of, UA_DAYS)


def union_user_agents(spark, folder, as_of: dt.date):
    return agents.union_user_agents(tables(spark, folder), as_of, UA_DAYS)


def union_available(spark, folder, as_of: dt.date):
    """UAs over web, a missing kiosk table, app and partner."""
    out, _ = agents.union_available(tables(spark, folder), as_of, UA_DAYS,
                                    ["web_hits", "kiosk_hits", "app_hits", "partner_hits"])
    return out


def canonical_user_agents(spark, folder, as_of: dt.date):
    uas = agents.union_user_agents(tables(spark, folder), as_of, UA_DAYS)
    return agents.canonical_user_agents(uas)


def first_seen_user_agents(spark, folder, as_of: dt.date):
    by_source, _ = agents.union_available(tables(spark, folder), as_of, UA_DAYS)
    return agents.first_seen_user_agents(by_source, _keys(spark, folder))


def new_user_agents(spark, folder, as_of: dt.date):
    new = agents.new_user_agents(tables(spark, folder), _keys(spark, folder), as_of, UA_DAYS)
    return new.select("useragent")


def approx_distinct_user_agents(spark, folder):
    return reports.approx_distinct_user_agents(_all_hits(spark, folder))


def registered_bot_updates(spark, folder):
    """New versions of registered bots on the three sites, and which detectors know them by themselves."""
    updates = materialize(cls.spread(agents.registered_bot_updates(_all_hits(spark, folder), _keys(spark, folder))))
    return cls.classify_user_agents(updates, _rules(spark, folder)).select(
        "User_agent", "registered_as", "detected_by", "n_hits", "first_seen")


def exclude_bot_traffic(spark, folder):
    return agents.exclude_bot_traffic(_web(spark, folder), _keys(spark, folder))


def daily_clean_traffic(spark, folder):
    return reports.daily_clean_traffic(_all_hits(spark, folder), _keys(spark, folder))


def _clean_hits(spark, folder) -> DataFrame:
    hits = hit_source.read_hits(tables(spark, folder), extra=("ingest_ts",))
    return traffic.clean_hits(hits, _keys(spark, folder))


def publish_clean_hits(spark, folder):
    """The hits that reports count, stored by site and day as a new version of the table, and read back."""
    root = run_folder(spark, "clean-hits")
    publish_version(spark, root, lambda path: traffic.write_clean_hits(_clean_hits(spark, folder), path))
    return traffic.read_clean_hits(spark, current_version(spark, root))


def restate_traffic(spark, folder):
    """Every day's bot-free traffic as first reported and as known now."""
    t = tables(spark, folder)
    return traffic.restate_traffic(hit_source.read_hits(t, extra=("ingest_ts",)), registration_times(t.read("bot_registry")))


def conversion_report(spark, folder):
    """Bounce, basket and purchase rates per site and day, with and without registered bots."""
    hits = hit_source.read_hits(tables(spark, folder), extra=("ingest_ts",))
    return traffic.conversion_report(hits, _keys(spark, folder))


# --- classification -----------------------------------------------------------

def _web_user_agents(spark, folder, keep_null: bool) -> DataFrame:
    """Distinct raw web UAs, checkpointed so votes run once per string."""
    uas = _web(spark, folder).select(F.col(hit_source.DEFAULT_FIELDS.useragent_path).alias("User_agent"))
    if not keep_null:
        uas = uas.where(F.col("User_agent").isNotNull())
    return materialize(cls.spread(uas.distinct()))


def allowlist_match(spark, folder):
    return cls.allowlist_match(_web_user_agents(spark, folder, keep_null=False))


def keyword_detector(spark, folder):
    return cls.keyword_detector(_web_user_agents(spark, folder, keep_null=False))


def _rule_vote(spark, folder, detector: str) -> DataFrame:
    return cls.rule_detector(_web_user_agents(spark, folder, keep_null=False), _rules(spark, folder), detector)


def taxonomy_detector(spark, folder):
    return _rule_vote(spark, folder, "taxonomy")


def crawler_list_detector(spark, folder):
    return _rule_vote(spark, folder, "crawler_list")


def catalogue_detector(spark, folder):
    return _rule_vote(spark, folder, "catalogue")


def categorize_bots(spark, folder):
    return cls.categorize_bots(_web_user_agents(spark, folder, keep_null=False), _rules(spark, folder))


def classify_user_agents(spark, folder):
    uas = _web_user_agents(spark, folder, keep_null=True)
    return cls.classify_user_agents(uas, _rules(spark, folder))


def classify_hits(spark, folder):
    raw = _web(spark, folder).select("hit_id", "timestamp",
                                     F.col(hit_source.DEFAULT_FIELDS.useragent_path).alias("useragent"))
    out = classify_rows(raw, "useragent", _rules(spark, folder))
    return out.select("hit_id", "timestamp", "useragent", *cls.VERDICT_COLUMNS)


def long_ua(ua):
    """Custom detector: more than 1,000 characters."""
    return F.length(ua) > 1000


def client_token(ua):
    """Custom detector: starts with a client token such as ``curl/8``."""
    return ua.rlike("(?i)^[a-z0-9_-]+/[0-9]")


def custom_detectors(spark, folder):
    """Vote of three caller-supplied detectors with a threshold of two."""
    detectors = [("long_ua", long_ua), ("client_token", client_token), ("keyword", keyword_vote)]
    uas = _web_user_agents(spark, folder, keep_null=True)
    return cls.classify(uas, "User_agent", detectors, min_votes=2, categorizer=None)


def product_token(ua):
    """Custom categorizer: the product token before the first ``/``."""
    return F.when(F.instr(ua, "/") > 0, F.lower(F.trim(F.substring_index(ua, "/", 1)))).otherwise(F.lit(""))


def custom_categorizer(spark, folder):
    """Built-in detectors with the product token as category."""
    detectors, _ = builtin_detectors(_rules(spark, folder))
    uas = _web_user_agents(spark, folder, keep_null=True)
    return cls.classify(uas, "User_agent", detectors, 1, product_token)


def audit_rules(spark, folder):
    """What every usable signature rule catches on the three sites, and what no other rule would."""
    usable, _ = split_signatures(_rules(spark, folder))
    return rule_audit.audit_rules(_all_hits(spark, folder).select("useragent"), materialize(usable))


def crawled_pages(spark, folder):
    """The pages that each kind of bot takes on the three sites, and whether people read them too."""
    return traffic.crawled_pages(classify_rows(_all_hits(spark, folder), "useragent", _rules(spark, folder)))


def bot_hits_by_category(spark, folder):
    raw = _web(spark, folder).select(F.col(hit_source.DEFAULT_FIELDS.visitor_path).alias("visitor_id"),
                                     F.col(hit_source.DEFAULT_FIELDS.useragent_path).alias("useragent"))
    return reports.bot_hits_by_category(classify_rows(raw, "useragent", _rules(spark, folder)))


def _ua_list_verdicts(spark, folder) -> DataFrame:
    lines = user_agent_lines(tables(spark, folder).read("ua_list"))
    uas = materialize(cls.spread(lines.select(F.col("user_agent").alias("User_agent")).distinct()))
    return cls.classify_user_agents(uas, _rules(spark, folder))


def bot_delta(spark, folder):
    """The delta of the uploaded list's distinct UAs."""
    return reports.bot_delta(_ua_list_verdicts(spark, folder))


def classify_user_agent_file(spark, folder):
    """Verdict for every line of the uploaded list, written as a folder of CSV
    files, one per task, and read back."""
    lines = user_agent_lines(tables(spark, folder).read("ua_list"))
    out = (classify_rows(lines, "user_agent", _rules(spark, folder))
           .select("upload_row_id", F.col("user_agent").alias("User_agent"), *cls.VERDICT_COLUMNS))
    path = run_folder(spark, "file-audit") + "/verdicts"
    write_csv_folder(out, path)
    schema = T.StructType([T.StructField("upload_row_id", T.LongType()), T.StructField("User_agent", T.StringType()),
                           T.StructField("is_bot", T.BooleanType()), T.StructField("votes", T.IntegerType()),
                           T.StructField("detected_by", T.StringType()), T.StructField("category", T.StringType())])
    return read_csv(spark, path, schema)


# --- the declared-bot job and its reports ----------------------------------------

def _discovery(spark, folder, as_of: dt.date, **kw) -> discovery.DiscoveryRun:
    return discovery.discover_new_bots(tables(spark, folder), _rules(spark, folder), as_of,
                                       UA_DAYS, **kw)


def _new_verdicts(spark, folder, as_of: dt.date) -> DataFrame:
    return _discovery(spark, folder, as_of).verdicts


def discover_new_bots(spark, folder, as_of: dt.date):
    """The full job: audit and delta written under the run folder."""
    out = run_folder(spark, "discovery")
    run = _discovery(spark, folder, as_of, audit_path=f"{out}/audit.csv", publish_path=f"{out}/delta.csv")
    return run.delta


def delta_impact(spark, folder, as_of: dt.date):
    """How much of the last 20 days' traffic each newly found bot would take out of reports."""
    recent = hit_source.lookback(_all_hits(spark, folder), as_of, UA_DAYS, "ts")
    return traffic.delta_impact(recent, _discovery(spark, folder, as_of).delta)


def rebuild_registry(spark, folder):
    """The registry with one record per user agent and today's categories. The new
    table and the allowlisted records that it leaves out are written under the run folder."""
    rebuilt = discovery.rebuild_registry(tables(spark, folder).read("bot_registry"), _rules(spark, folder))
    out = run_folder(spark, "registry")
    rebuilt.records.write.parquet(f"{out}/bot_registry.parquet")
    rebuilt.allowlisted.write.parquet(f"{out}/allowlisted.parquet")
    return rebuilt.bots


def bot_rate(spark, folder, as_of: dt.date):
    return reports.bot_rate(_new_verdicts(spark, folder, as_of))


def category_counts(spark, folder, as_of: dt.date):
    return reports.category_counts(_new_verdicts(spark, folder, as_of))


def detector_combinations(spark, folder, as_of: dt.date):
    return reports.detector_combinations(_new_verdicts(spark, folder, as_of))


def disputed_verdicts(spark, folder, as_of: dt.date):
    return reports.disputed_verdicts(_new_verdicts(spark, folder, as_of))


def sample_non_bots(spark, folder, as_of: dt.date):
    return reports.sample_non_bots(_new_verdicts(spark, folder, as_of))


def volume_guard(spark, folder, as_of: dt.date):
    return reports.volume_guard(_discovery(spark, folder, as_of).delta)


def ranked_preview(spark, folder, as_of: dt.date):
    return reports.ranked_preview(_discovery(spark, folder, as_of).delta)


_VERDICT_SCHEMA = T.StructType([T.StructField("User_agent", T.StringType()), T.StructField("is_bot", T.BooleanType()),
                                T.StructField("votes", T.IntegerType()), T.StructField("detected_by", T.StringType()),
                                T.StructField("category", T.StringType())])
_DELTA_SCHEMA = T.StructType([T.StructField("User_agent", T.StringType()),
                              T.StructField("BOT_DETECTION", T.IntegerType()),
                              T.StructField("category", T.StringType())])


def write_audit(spark, folder, as_of: dt.date):
    """Every verdict of a run written as CSV, read back."""
    path = run_folder(spark, "audit") + "/audit.csv"
    run = _discovery(spark, folder, as_of, audit_path=path)
    if run.audit_path is None:
        return spark.createDataFrame([], _VERDICT_SCHEMA)
    return read_csv(spark, path, _VERDICT_SCHEMA)


def publish_delta(spark, folder, as_of: dt.date):
    """The delta published to a fixed path through a staging path, read back."""
    path = run_folder(spark, "publish") + "/delta.csv"
    run = _discovery(spark, folder, as_of, publish_path=path)
    if run.published_path is None:
        return spark.createDataFrame([], _DELTA_SCHEMA)
    return read_csv(spark, path, _DELTA_SCHEMA).orderBy("User_agent")


def update_registry(spark, folder, as_of: dt.date):
    """A copy of the registry with the delta's new keys appended, read back."""
    registry = run_folder(spark, "registry") + "/bot_registry.parquet"
    tables(spark, folder).read("bot_registry").write.parquet(registry)
    discovery.update_registry(spark.read.parquet(registry), _discovery(spark, folder, as_of).delta, target=registry)
    return spark.read.parquet(registry)


# --- sessions -----------------------------------------------------------------

def _session_hits(spark, folder, as_of: dt.date) -> DataFrame:
    return behaviour.session_hits(_web(spark, folder), as_of, SESSION_DAYS)


def hit_gaps(spark, folder, as_of: dt.date):
    s = _session_hits(spark, folder, as_of)
    return s.select(F.col("event_id").alias("hit_id"), "visitor_id", F.col("ts").alias("timestamp"), "gap_seconds")


def sessionize(spark, folder, as_of: dt.date):
    s = _session_hits(spark, folder, as_of)
    return s.select(F.col("event_id").alias("hit_id"), "visitor_id", F.col("ts").alias("timestamp"),
                    "new_session_flag", "session_id")


def session_rollup(spark, folder, as_of: dt.date):
    return sessions.session_rollup(_session_hits(spark, folder, as_of))


def session_features(spark, folder, as_of: dt.date):
    return sessions.session_features(sessions.session_rollup(_session_hits(spark, folder, as_of)))


def path_entropy(spark, folder, as_of: dt.date):
    return sessions.path_entropy(_session_hits(spark, folder, as_of))


def sequential_browsing(spark, folder, as_of: dt.date):
    """Per session of the last three days of web hits, how far it walks numbered pages one after another."""
    return sessions.sequential_browsing(_session_hits(spark, folder, as_of))


def gap_variance(spark, folder, as_of: dt.date):
    return sessions.gap_variance(_session_hits(spark, folder, as_of))


def session_gap_regularity(spark, folder, as_of: dt.date):
    """Per session of the last three days of web hits, how steady the pace is."""
    return sessions.session_gap_regularity(_session_hits(spark, folder, as_of))


def suspicious_sessions(spark, folder, as_of: dt.date):
    return sessions.suspicious_sessions(session_features(spark, folder, as_of))


def label_sessions(spark, folder, as_of: dt.date):
    return sessions.label_sessions(session_features(spark, folder, as_of), _keys(spark, folder))


def feature_matrix(spark, folder, as_of: dt.date):
    return sessions.feature_matrix(session_features(spark, folder, as_of))


def _matrix(spark, folder, as_of: dt.date) -> DataFrame:
    """The feature matrix, checkpointed: ranking reads it more than once."""
    return materialize(feature_matrix(spark, folder, as_of))


def _long_features(spark, folder, as_of: dt.date) -> DataFrame:
    return outliers.to_long(_matrix(spark, folder, as_of))


def profile_sessions(spark, folder, as_of: dt.date):
    return reports.profile_sessions(_long_features(spark, folder, as_of))


def profile_sessions_approx(spark, folder, as_of: dt.date):
    return reports.profile_sessions_approx(_long_features(spark, folder, as_of))


# --- outliers -----------------------------------------------------------------

def robust_scale(spark, folder, as_of: dt.date):
    return outliers.robust_scale(_matrix(spark, folder, as_of))


def robust_scale_approx(spark, folder, as_of: dt.date):
    return outliers.robust_scale_approx(_matrix(spark, folder, as_of))


def ecod_scores(spark, folder, as_of: dt.date):
    return outliers.ecod_scores(_matrix(spark, folder, as_of))


def ecod_anomalies(spark, folder, as_of: dt.date):
    return outliers.ecod_anomalies(materialize(ecod_scores(spark, folder, as_of)))


def ecod_anomalies_approx(spark, folder, as_of: dt.date):
    return outliers.ecod_anomalies_approx(materialize(ecod_scores(spark, folder, as_of)))


def _scored_labels(spark, folder, as_of: dt.date) -> DataFrame:
    labelled = materialize(label_sessions(spark, folder, as_of))
    scores = outliers.ecod_scores(sessions.feature_matrix(labelled))
    return labelled.join(scores, "session_id")


def top_anomalies(spark, folder, as_of: dt.date):
    ranked = outliers.top_anomalies(_scored_labels(spark, folder, as_of), 15)
    return ranked.select("session_id", "n_hits", "duration_seconds", "unique_pages", "interaction_ratio",
                         "known_bot_by_ua", "ecod_score", "useragent")


def unlabelled_top_anomalies(spark, folder, as_of: dt.date):
    ranked = outliers.unlabelled_top_anomalies(_scored_labels(spark, folder, as_of), 100, 15)
    return ranked.select("session_id", "n_hits", "duration_seconds", "interaction_ratio", "pages_per_hit",
                         "ecod_score", "useragent")


def top_anomaly_overlap(spark, folder, as_of: dt.date):
    return outliers.top_anomaly_overlap(_scored_labels(spark, folder, as_of), 100)


# --- the PU classifier and the behavioural job ----------------------------------

def _labelled(spark, folder, as_of: dt.date) -> DataFrame:
    return behaviour.labelled_sessions(_web(spark, folder), open_registry(tables(spark, folder)),
                                       as_of, SESSION_DAYS)


def _classifiers(spark) -> str:
    """Where the application keeps fitted classifiers, so that its reports share them."""
    return f"{checkpoint_dir(spark)}/clicksift-classifiers"


def _behaviour(spark, folder, as_of: dt.date) -> behaviour.BehaviourModel:
    return behaviour.score_behaviour(_labelled(spark, folder, as_of), store=_classifiers(spark))


def validate_behavioral_model(spark, folder, as_of: dt.date):
    """Per registered user agent, how many of its sessions a classifier finds that never saw it."""
    labelled = materialize(_labelled(spark, folder, as_of))
    return pu.leave_out_bots(labelled, materialize(sessions.feature_matrix(labelled)))


def score_new_sessions(spark, folder, train_until: dt.date):
    """Bot probabilities of all sites' sessions since ``train_until``, by a stored classifier of the earlier ones."""
    found = behaviour.site_sessions(_all_hits(spark, folder), open_registry(tables(spark, folder)))
    return behaviour.score_new_sessions(found, train_until, _classifiers(spark))


def stratified_split(spark, folder, as_of: dt.date):
    return pu.stratified_split(materialize(_labelled(spark, folder, as_of)))


def pu_class_weights(spark, folder, as_of: dt.date):
    split = materialize(pu.stratified_split(materialize(_labelled(spark, folder, as_of))))
    return pu.pu_class_weights(split.where(~F.col("is_test")))


def fit_pu_classifier(spark, folder, as_of: dt.date):
    """One row describing the fitted model."""
    m = _behaviour(spark, folder, as_of)
    train = pu.pu_class_weights(m.split.where(~F.col("is_test")))
    stats = train.agg(F.count(F.lit(1)).alias("n_train"),
                      F.count_if(F.col("known_bot_by_ua") == 1).alias("n_train_positive"),
                      F.max("weight").alias("positive_weight"))
    trees = len(m.model.trees) if m.model is not None else 0
    return stats.select("n_train", "n_train_positive", "positive_weight",
                        F.lit(trees).alias("n_trees"), F.lit(m.model is not None).alias("trained"))


def score_sessions(spark, folder, as_of: dt.date):
    return _behaviour(spark, folder, as_of).proba


def feature_importances(spark, folder, as_of: dt.date):
    return pu.feature_importances(spark, _behaviour(spark, folder, as_of).model)


def evaluate_pu_classifier(spark, folder, as_of: dt.date):
    m = _behaviour(spark, folder, as_of)
    return pu.evaluate_pu_classifier(spark, m.proba, m.split)


def disguised_candidates(spark, folder, as_of: dt.date):
    m = _behaviour(spark, folder, as_of)
    return reports.disguised_candidates(m.labelled, m.scores, m.proba)


def _flags(spark, folder, as_of: dt.date) -> DataFrame:
    m = _behaviour(spark, folder, as_of)
    return reports.flag_behavioral_bots(m.labelled, m.anomalies, m.proba)


def flag_behavioral_bots(spark, folder, as_of: dt.date):
    return _flags(spark, folder, as_of)


def session_flag_rates(spark, folder, as_of: dt.date):
    return reports.session_flag_rates(_flags(spark, folder, as_of))


def threshold_sweep(spark, folder, as_of: dt.date):
    return reports.threshold_sweep(_flags(spark, folder, as_of))


def behavioral_review(spark, folder, as_of: dt.date):
    """The review list, also written as CSV under the run folder."""
    m = _behaviour(spark, folder, as_of)
    review = materialize(behaviour.review_list(m))
    write_review(review, run_folder(spark, "review") + "/review.csv")
    return review

def review_evidence(spark, folder, as_of: dt.date):
    """What is unusual about each session of the review list, and whether it
    bought. The sessions' hits are written in time order under the run folder."""
    m = _behaviour(spark, folder, as_of)
    review = materialize(behaviour.review_list(m).select("session_id"))
    hits = materialize(_session_hits(spark, folder, as_of).join(broadcast_if_small(review), "session_id", "left_semi"))
    hits.orderBy("session_id", "ts", "event_id").write.parquet(run_folder(spark, "review") + "/hits.parquet")
    bought = hits.groupBy("session_id").agg(F.count_if(F.col("event_type") == "purchase").alias("n_purchases"))
    return outliers.score_evidence(m.matrix, review).join(bought, "session_id")


# --- streams --------------------------------------------------------------------
# Each stream consumes everything available (an "available now" trigger) with
# its checkpoint and sink in a new run folder, then returns what it committed.

def _run_stream(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- delivery quality -------------------------------------------------------------

def _deliveries(spark, folder) -> DataFrame:
    t = tables(spark, folder)
    parts = [t.read(table).select(F.lit(site).alias("site"), F.col("hit_id").alias("event_id"),
                                  F.col("timestamp").alias("ts"), "ingest_ts")
             for site, table in hit_source.SITE_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def resent_hits(spark, folder):
    """Hits delivered more than once, per site."""
    return delivery.resent_hits(_deliveries(spark, folder))


def arrival_lateness(spark, folder):
    """Arrival delay per site and day."""
    return delivery.arrival_lateness(_deliveries(spark, folder))


# --- registry hygiene and visitors ---------------------------------------------------

def registry_staleness(spark, folder, as_of: dt.date):
    """Registry records not seen on any site in the last 20 days."""
    start = hit_source.lookback_start(as_of, UA_DAYS)
    registry = tables(spark, folder).read("bot_registry")
    return reports.registry_staleness(registry, _all_hits(spark, folder), start)


def visitor_bot_share(spark, folder):
    """Per web visitor, the share of hits from declared and registered bot UAs."""
    raw = _web(spark, folder).select(F.col(hit_source.DEFAULT_FIELDS.visitor_path).alias("visitor_id"),
                                     F.col(hit_source.DEFAULT_FIELDS.useragent_path).alias("useragent"))
    classified = classify_rows(raw, "useragent", _rules(spark, folder))
    return reports.visitor_bot_share(classified, _keys(spark, folder))
