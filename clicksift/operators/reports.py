"""Reports over verdicts, deltas, hits and scored sessions.

Each report is one aggregate or one top-k over a DataFrame that is already
small (verdicts of new UAs, scored sessions) or that Spark reduces with
partial aggregation before the shuffle (hits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksift.functions.useragent import ua_key
from clicksift.operators.joins import broadcast_if_small
from clicksift.operators.ranks import approx_quantiles, cumulative_counts, quantiles_from_counts, value_counts
from clicksift.operators.sessions import FEATURES
from clicksift.sources.hits import utc_day

DELTA_WARNING_ROWS = 50_000
VERDICT_COLUMNS = ["User_agent", "is_bot", "votes", "detected_by", "category"]
DELTA_COLUMNS = ["User_agent", "BOT_DETECTION", "category"]


def bot_delta(verdicts: DataFrame) -> DataFrame:
    """The upload delta: bots only, ``BOT_DETECTION = 1``, fixed column
    order, sorted by UA (binary order)."""
    return (verdicts.where(F.col("is_bot"))
            .select("User_agent", F.lit(1).cast("int").alias("BOT_DETECTION"),
                    F.coalesce(F.col("category"), F.lit("")).alias("category"))
            .orderBy("User_agent"))


def bot_rate(verdicts: DataFrame) -> DataFrame:
    """Bots, total and percentage of a run's verdicts (0.0 with none)."""
    agg = verdicts.agg(F.count_if(F.col("is_bot")).alias("n_bots"), F.count(F.lit(1)).alias("n_total"))
    pct = F.lit(100.0) * F.col("n_bots") / F.greatest(F.col("n_total"), F.lit(1))
    return agg.select("n_bots", "n_total", pct.cast("double").alias("bot_pct"))


def category_counts(verdicts: DataFrame) -> DataFrame:
    """Bots per non-empty category, largest first, then by name."""
    return (verdicts.where(F.col("is_bot") & (F.coalesce(F.col("category"), F.lit("")) != ""))
            .groupBy("category").agg(F.count(F.lit(1)).alias("n_user_agents"))
            .orderBy(F.desc("n_user_agents"), F.asc("category")))


def detector_combinations(verdicts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent voter combinations among bots."""
    return (verdicts.where(F.col("is_bot"))
            .groupBy("detected_by").agg(F.count(F.lit(1)).alias("n_user_agents"))
            .orderBy(F.desc("n_user_agents"), F.asc("detected_by")).limit(top))


def volume_guard(delta: DataFrame, limit: int = DELTA_WARNING_ROWS) -> DataFrame:
    """``n_rows`` and ``status``: empty, normal, or over_limit above ``limit``."""
    n = delta.agg(F.count(F.lit(1)).alias("n_rows"))
    status = (F.when(F.col("n_rows") == 0, F.lit("empty"))
              .when(F.col("n_rows") > limit, F.lit("over_limit")).otherwise(F.lit("normal")))
    return n.select("n_rows", status.alias("status"))


def disputed_verdicts(verdicts: DataFrame, n_detectors: int = 4, top: int = 30) -> DataFrame:
    """Verdicts with some but not all votes, fewest votes first."""
    return (verdicts.where((F.col("votes") > 0) & (F.col("votes") < n_detectors))
            .orderBy(F.asc("votes"), F.asc("User_agent")).limit(top).select(*VERDICT_COLUMNS))


def sample_non_bots(verdicts: DataFrame, n: int = 30, seed: int = 0) -> DataFrame:
    """A repeatable uniform sample of ``n`` non-bot verdicts: order by a
    seeded hash of the UA and keep the first ``n`` (a top-k, no global sort)."""
    h = F.xxhash64(F.lit(seed), F.col("User_agent"))
    return (verdicts.where(~F.col("is_bot"))
            .orderBy(h, F.asc("User_agent")).limit(n).select(*VERDICT_COLUMNS))


def ranked_preview(delta: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` delta rows by UA."""
    return delta.orderBy("User_agent").limit(n).select(*DELTA_COLUMNS)


def _moments(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))


def _profile(long: DataFrame, quants: DataFrame) -> DataFrame:
    wide = quants.groupBy("feature").agg(
        F.max(F.when(F.round("p", 2) == 0.25, F.col("q"))).alias("q25"),
        F.max(F.when(F.round("p", 2) == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.round("p", 2) == 0.75, F.col("q"))).alias("q75"))
    return (_moments(long).join(wide, "feature")
            .select("feature", "n", "mean", "stddev", "min", "q25", "median", "q75", "max")
            .orderBy(F.array_position(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature"))))


def profile_sessions(long: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per feature
    of a long ``feature, value`` table."""
    ranked = cumulative_counts(value_counts(long, "feature", "value"), "feature", "value")
    return _profile(long, quantiles_from_counts(ranked, "feature", "value", [0.25, 0.5, 0.75]))


def profile_sessions_approx(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`profile_sessions` with sketch quartiles."""
    return _profile(long, approx_quantiles(long, "feature", "value", [0.25, 0.5, 0.75], accuracy))


def bot_hits_by_category(classified_hits: DataFrame, visitor_col: str = "visitor_id") -> DataFrame:
    """Hits and distinct visitors of declared bots per category, with their
    share of all hits. One aggregation groups bots by category and all other
    hits under null; the grand total is summed over those few groups."""
    bot = F.col("is_bot")
    grouped = classified_hits.groupBy(F.when(bot, F.coalesce(F.col("category"), F.lit(""))).alias("category")).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.countDistinct(F.when(bot, F.col(visitor_col))).alias("n_visitors"))
    total = F.sum("n_hits").over(Window.partitionBy())
    return (grouped.withColumn("share", (F.col("n_hits") / total).cast("double"))
            .where(F.col("category").isNotNull())
            .select("category", "n_hits", "n_visitors", "share")
            .orderBy(F.desc("n_hits"), F.asc("category")))


def daily_clean_traffic(hits: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Per site and UTC day of canonical hits: all hits, registered-bot hits,
    the rest, distinct visitors among the rest, and the bot share."""
    keys = broadcast_if_small(known_keys.select(F.col("ua_key").alias("__k"), F.lit(True).alias("__bot")))
    marked = (hits.withColumn("__k", ua_key(F.col("useragent")))
              .join(keys, "__k", "left")
              .withColumn("__bot", F.coalesce(F.col("__bot"), F.lit(False)))
              .withColumn("day", utc_day(F.col("ts"))))
    agg = marked.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("__bot")).alias("bot_hits"),
        F.countDistinct(F.when(~F.col("__bot"), F.col("visitor_id"))).alias("clean_visitors"))
    return agg.select("site", "day", "hits", "bot_hits", (F.col("hits") - F.col("bot_hits")).alias("clean_hits"),
                      "clean_visitors", (F.col("bot_hits") / F.col("hits")).cast("double").alias("bot_share"))


def approx_distinct_user_agents(hits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct UA keys per site and UTC day; 0 on days without any."""
    key = ua_key(F.col("useragent"))
    return (hits.groupBy("site", utc_day(F.col("ts")).alias("day"))
            .agg(F.approx_count_distinct(F.when(key != "", key), rsd).alias("approx_keys")))


def flag_behavioral_bots(labelled: DataFrame, anomalies: DataFrame, proba: DataFrame,
                         cutoff: float = 0.7, id_col: str = "session_id") -> DataFrame:
    """Review flag: (outlier or probability above the cut-off) and not a
    registered bot. A null probability is never above the cut-off."""
    joined = (labelled.select(id_col, "known_bot_by_ua")
              .join(anomalies.select(id_col, "ecod_is_anomaly"), id_col)
              .join(proba.select(id_col, "bot_proba"), id_col))
    above = F.coalesce(F.col("bot_proba") > cutoff, F.lit(False))
    flag = ((F.col("ecod_is_anomaly") == 1) | above) & (F.col("known_bot_by_ua") == 0)
    return joined.select(id_col, "known_bot_by_ua", "ecod_is_anomaly", "bot_proba",
                         flag.alias("flagged_behavioral_bot"))


def disguised_candidates(labelled: DataFrame, scores: DataFrame, proba: DataFrame,
                         cutoff: float = 0.7, id_col: str = "session_id") -> DataFrame:
    """Unlabelled sessions with a probability strictly above the cut-off,
    highest first."""
    joined = (labelled.join(scores.select(id_col, "ecod_score"), id_col)
              .join(proba.select(id_col, "bot_proba"), id_col))
    return (joined.where((F.col("known_bot_by_ua") == 0) & (F.col("bot_proba") > cutoff))
            .orderBy(F.desc("bot_proba"), F.asc(id_col))
            .select(id_col, "n_hits", "duration_seconds", "interaction_ratio", "pages_per_hit",
                    "bot_proba", "ecod_score", "useragent"))


def session_flag_rates(flags: DataFrame, cutoff: float = 0.7) -> DataFrame:
    """One summary row of a behavioural run."""
    unl = F.col("known_bot_by_ua") == 0
    agg = flags.agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("known_bot_by_ua") == 1).alias("n_known"),
        F.count_if(F.col("ecod_is_anomaly") == 1).alias("n_anomalies"),
        F.count_if(unl & F.coalesce(F.col("bot_proba") > cutoff, F.lit(False))).alias("n_disguised"),
        F.count_if(F.col("flagged_behavioral_bot")).alias("n_review"))

    def share(c: str):
        return F.when(F.col("n_sessions") > 0, F.col(c) / F.col("n_sessions")).otherwise(F.lit(0.0))

    return agg.select("n_sessions", "n_known", share("n_known").cast("double").alias("known_share"),
                      "n_anomalies", share("n_anomalies").cast("double").alias("anomaly_share"),
                      "n_disguised", "n_review")


def threshold_sweep(flags: DataFrame, cutoffs=None) -> DataFrame:
    """Counts above each probability cut-off (0.50, 0.55, ..., 0.95): one
    aggregate pass, one column group per cut-off, unpivoted to rows."""
    cutoffs = cutoffs or [round(0.5 + 0.05 * i, 2) for i in range(10)]
    unl = F.col("known_bot_by_ua") == 0
    known = F.col("known_bot_by_ua") == 1
    aggs = []
    for i, t in enumerate(cutoffs):
        above = F.coalesce(F.col("bot_proba") > t, F.lit(False))
        aggs += [F.count_if(known & above).alias(f"k{i}"), F.count_if(unl & above).alias(f"u{i}"),
                 F.count_if(unl & ((F.col("ecod_is_anomaly") == 1) | above)).alias(f"r{i}")]
    wide = flags.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(float(t)).alias("cutoff"), F.col(f"k{i}").alias("n_known_above"),
                                        F.col(f"u{i}").alias("n_unlabelled_above"),
                                        F.col(f"r{i}").alias("n_review"))
                               for i, t in enumerate(cutoffs)])).alias("r")
    return wide.select(rows).select("r.*")


def registry_staleness(registry: DataFrame, hits: DataFrame, stale_before, ua_path: str = "_ridgeline.BOT.user_agent") -> DataFrame:
    """Registry records whose UA key was last seen in the hits before
    ``stale_before`` (or never): candidates to age out of the registry.
    ``hits`` are canonical (``useragent, ts``); the last time per key comes
    from one partially aggregated pass."""
    last_seen = (hits.where(F.col("useragent").isNotNull())
                 .groupBy(ua_key(F.col("useragent")).alias("ua_key"))
                 .agg(F.max("ts").alias("last_seen")))
    records = registry.select("record_id", F.col(ua_path).alias("user_agent"), "uploaded_at",
                              ua_key(F.col(ua_path)).alias("ua_key"))
    return (records.where(F.col("ua_key").isNotNull() & (F.col("ua_key") != ""))
            .join(last_seen, "ua_key", "left")
            .where(F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(stale_before)))
            .select("record_id", "user_agent", "uploaded_at", "last_seen"))


def visitor_bot_share(classified_hits: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Per visitor: hits, hits whose UA the detectors call a bot, hits whose
    UA is registered, and the share of each. Visitors mixing browser and bot
    UAs stand out. One aggregation per visitor, partial before the shuffle."""
    keys = broadcast_if_small(known_keys.select(F.col("ua_key").alias("__k"), F.lit(True).alias("__registered")))
    marked = (classified_hits.where(F.col("visitor_id").isNotNull())
              .withColumn("__k", ua_key(F.col("useragent")))
              .join(keys, "__k", "left"))
    agg = marked.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("is_bot")).alias("declared_bot_hits"),
        F.count_if(F.coalesce(F.col("__registered"), F.lit(False))).alias("registered_bot_hits"),
        F.countDistinct("useragent").alias("user_agents"))
    return agg.select("visitor_id", "hits", "declared_bot_hits", "registered_bot_hits", "user_agents",
                      (F.col("declared_bot_hits") / F.col("hits")).alias("declared_share"),
                      (F.col("registered_bot_hits") / F.col("hits")).alias("registered_share"))
