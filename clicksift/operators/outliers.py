"""Unsupervised outlier scoring of sessions: robust scaling and ECOD.

ECOD (Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical
Cumulative Distribution Functions", IEEE TKDE 2022) scores a point by how far
into the tails of each feature's empirical distribution it lies. Per feature
``j`` and value ``x`` over ``n`` sessions:

    L_j = -ln(#{v <= x} / n)      R_j = -ln(#{v >= x} / n)
    A_j = L_j if the feature's third central moment is negative, else R_j
    score = max(sum_j L_j, sum_j R_j, sum_j A_j)

The tail counts come from exact cumulative counts (:mod:`.ranks`), computed
once per distinct value and joined back to the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.operators.ranks import (approx_quantiles, cumulative_counts, exact_quantiles,
                                       value_counts)
from clicksift.operators.joins import split_hot_join
from clicksift.operators.sessions import FEATURES
from clicksift.plans.workspace import materialize

SCORE_DECIMALS = 6


def to_long(matrix: DataFrame, features=FEATURES, id_col: str = "session_id") -> DataFrame:
    """``id, feature, value`` rows from a wide feature matrix."""
    return matrix.unpivot([id_col], list(features), "feature", "value")


def _scale(matrix: DataFrame, quants: DataFrame, features, id_col: str) -> DataFrame:
    # Three quantiles per feature: a bounded result read on the driver.
    q = {(r["feature"], round(r["p"], 2)): r["q"] for r in quants.collect()}
    cols = []
    for f in features:
        med = q.get((f, 0.5))
        iqr = (q.get((f, 0.75)) or 0.0) - (q.get((f, 0.25)) or 0.0)
        if med is None:
            cols.append(F.col(f).alias(f))
            continue
        iqr = 1.0 if iqr == 0 else iqr
        cols.append(((F.col(f) - F.lit(med)) / F.lit(iqr)).alias(f))
    return matrix.select(id_col, *cols)


def robust_scale(matrix: DataFrame, features=FEATURES, id_col: str = "session_id") -> DataFrame:
    """Centre each feature on its exact median and divide by its exact
    interquartile range (1 when the range is 0)."""
    quants = exact_quantiles(to_long(matrix, features, id_col), "feature", "value", [0.25, 0.5, 0.75])
    return _scale(matrix, quants, features, id_col)


def robust_scale_approx(matrix: DataFrame, features=FEATURES, id_col: str = "session_id",
                        accuracy: int = 10_000) -> DataFrame:
    """Robust scaling with sketch quantiles (rank error about n / accuracy)."""
    quants = approx_quantiles(to_long(matrix, features, id_col), "feature", "value",
                              [0.25, 0.5, 0.75], accuracy)
    return _scale(matrix, quants, features, id_col)


def ecod_tails(long: DataFrame) -> DataFrame:
    """Per feature and distinct value: ``L``, ``R``, ``A`` of ECOD and
    ``cnt``, the sessions with that value."""
    counts = value_counts(long, "feature", "value")
    ranked = cumulative_counts(counts, "feature", "value")
    n = F.col("n").cast("double")
    left = -F.log(F.col("cum_le") / n)
    right = -F.log((F.col("n") - F.col("cum_le") + F.col("cnt")) / n)
    # Sign of the third central moment, from the value counts.
    moments = counts.groupBy("feature").agg(
        (F.sum(F.col("cnt") * F.col("value")) / F.sum("cnt")).alias("__mean"))
    third = (counts.join(F.broadcast(moments), "feature")
             .groupBy("feature")
             .agg(F.sum(F.col("cnt") * F.pow(F.col("value") - F.col("__mean"), 3)).alias("__m3")))
    tails = ranked.select("feature", "value", "cnt", left.alias("L"), right.alias("R"))
    return (tails.join(F.broadcast(third), "feature")
            .withColumn("A", F.when(F.col("__m3") < 0, F.col("L")).otherwise(F.col("R")))
            .select("feature", "value", "cnt", "L", "R", "A"))


def ecod_scores(matrix: DataFrame, features=FEATURES, id_col: str = "session_id") -> DataFrame:
    """``id, ecod_score`` for every row of an unscaled feature matrix."""
    long = to_long(matrix, features, id_col)
    # Values shared by many sessions (0 s durations, 0/1 flags) are hot keys:
    # they are joined from a broadcast, the rest by a shuffle.
    tails = materialize(ecod_tails(long))
    per_row = split_hot_join(long, tails, ["feature", "value"], "cnt").groupBy(id_col).agg(
        F.sum("L").alias("sl"), F.sum("R").alias("sr"), F.sum("A").alias("sa"))
    score = F.greatest(F.col("sl"), F.col("sr"), F.col("sa"))
    # -ln(1) is -0.0; adding 0.0 normalises the sign of a zero score.
    return per_row.select(id_col, (score + F.lit(0.0)).alias("ecod_score"))


def score_evidence(matrix: DataFrame, chosen: DataFrame, features=FEATURES, id_col: str = "session_id") -> DataFrame:
    """What is most unusual about each of the ``chosen`` rows of a feature matrix.

    A score is the largest of three sums of tail terms (see :func:`ecod_tails`).
    ``main_feature`` has the largest term of that sum; ``feature_value`` is the
    row's value of it, ``feature_median`` the median of all rows, and ``tail_share``
    the share of rows at least as extreme on that side. Terms and sums are
    compared rounded to six decimals; ties go to the left tail, then the right,
    and to the earlier feature."""
    long = to_long(matrix, features, id_col)
    tails = materialize(ecod_tails(long))
    own = split_hot_join(long.join(chosen.select(id_col), id_col, "left_semi"), tails, ["feature", "value"], "cnt")
    order = F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature"))
    rounded = lambda c: F.round(c, SCORE_DECIMALS)
    # The greatest of these structs is the main term of its side.
    term = lambda side: F.struct(rounded(F.col(side)).alias("term"), (-order).alias("order"), "feature", "value", F.exp(-F.col(side)).alias("share"))
    sides = own.groupBy(id_col).agg(*[F.struct(rounded(F.sum(side)).alias("sum"), F.lit(-i).alias("order"), F.max(term(side)).alias("main")).alias(side)
                                      for i, side in enumerate(("L", "R", "A"))])
    main = F.greatest("L", "R", "A")["main"]
    medians = exact_quantiles(long, "feature", "value", [0.5]).select("feature", F.col("q").alias("feature_median"))
    return sides.select(id_col, main.alias("main")).select(id_col, "main.*").join(F.broadcast(medians), "feature").select(
        id_col, F.col("feature").alias("main_feature"), F.col("value").alias("feature_value"), "feature_median", F.col("share").alias("tail_share"))


def _flag(scores: DataFrame, cutoff: float | None, id_col: str) -> DataFrame:
    rounded = F.round(F.col("ecod_score"), SCORE_DECIMALS)
    if cutoff is None:
        flag = F.lit(0)
    else:
        flag = F.when(rounded > F.lit(round(float(cutoff), SCORE_DECIMALS)), 1).otherwise(0)
    return scores.select(id_col, "ecod_score", flag.cast("int").alias("ecod_is_anomaly"))


def ecod_cutoff(scores: DataFrame, contamination: float = 0.02) -> float | None:
    """The exact ``1 - contamination`` quantile of the scores (one number)."""
    if not 0 <= contamination <= 1:
        raise ValueError("contamination must lie in [0, 1]")
    long = scores.select(F.lit("ecod_score").alias("k"), F.col("ecod_score").alias("v"))
    row = exact_quantiles(long, "k", "v", [1 - contamination]).first()
    return None if row is None else row["q"]


def ecod_anomalies(scores: DataFrame, contamination: float = 0.02, id_col: str = "session_id") -> DataFrame:
    """Flag scores above the exact ``1 - contamination`` quantile (linear
    interpolation); scores compare rounded to six decimals. The cut-off is
    one number, computed by a distributed rank and applied as a literal."""
    return _flag(scores, ecod_cutoff(scores, contamination), id_col)


def ecod_anomalies_approx(scores: DataFrame, contamination: float = 0.02, id_col: str = "session_id",
                          accuracy: int = 10_000) -> DataFrame:
    """As :func:`ecod_anomalies` with a sketch cut-off: one of the scores
    whose rank is within ``n / accuracy`` of the exact position."""
    if not 0 <= contamination <= 1:
        raise ValueError("contamination must lie in [0, 1]")
    cut = scores.agg(F.percentile_approx("ecod_score", 1 - contamination, accuracy).alias("c")).first()["c"]
    return _flag(scores, cut, id_col)


def rank_by_score(df: DataFrame, id_col: str = "session_id"):
    """Sort keys: score rounded to six decimals descending, then id."""
    return [F.desc(F.round(F.col("ecod_score"), SCORE_DECIMALS)), F.asc(id_col)]


def top_anomalies(scored: DataFrame, k: int = 15, id_col: str = "session_id") -> DataFrame:
    """The ``k`` highest scores (a top-k, planned as TakeOrderedAndProject)."""
    return scored.orderBy(*rank_by_score(scored, id_col)).limit(k)


def unlabelled_top_anomalies(scored: DataFrame, top: int = 100, k: int = 15,
                             id_col: str = "session_id") -> DataFrame:
    """Of the ``top`` highest scores, the first ``k`` unlabelled sessions."""
    head = top_anomalies(scored, top, id_col)
    return head.where(F.col("known_bot_by_ua") == 0).orderBy(*rank_by_score(head, id_col)).limit(k)


def top_anomaly_overlap(scored: DataFrame, top: int = 100, id_col: str = "session_id") -> DataFrame:
    """How many of the ``top`` highest scores are registered bots."""
    head = top_anomalies(scored, top, id_col)
    return head.agg(F.count(F.lit(1)).alias("n_top"),
                    F.count_if(F.col("known_bot_by_ua") == 1).alias("n_known")).select(
        "n_top", "n_known", (F.col("n_top") - F.col("n_known")).alias("n_unlabelled"))
