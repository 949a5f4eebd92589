"""Positive-unlabelled (PU) classification of sessions.

Sessions whose UA is a registered bot are positives; every other session is
unlabelled, not human. Gradient-boosted trees learn to separate the two on
the eight behavioural features, with the positives weighted up so both sides
weigh the same. Unlabelled sessions that still score high behave like bots
while presenting a clean UA: the disguised-bot candidates.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import inf, nextafter
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksift.operators.ranks import cumulative_counts
from clicksift.operators.sessions import FEATURES
from clicksift.plans.workspace import materialize
from clicksift.sinks.versions import current_version, publish_version

LABEL = "known_bot_by_ua"


@dataclass(frozen=True)
class BoostingParams:
    max_depth: int = 4
    rounds: int = 200
    learning_rate: float = 0.1
    seed: int = 42


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42,
                     id_col: str = "session_id", features: list[str] = FEATURES) -> DataFrame:
    """``id, known_bot_by_ua, is_test``: within each class the sessions are
    ordered by a seeded hash of the id (ties by id) and the first
    ``round(test_share * class size)`` are held out. Exact per class, the
    same for the same seed and input, independent of partitioning."""
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie in [0, 1]")
    rows = labelled.select(F.col(LABEL).alias("cls"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("h"),
                           F.col(id_col), F.lit(1).alias("cnt"))
    ranked = cumulative_counts(rows, "cls", "h", order=[id_col])
    k = F.floor(F.lit(test_share) * F.col("n") + F.lit(0.5))
    return ranked.select(id_col, F.col("cls").cast("int").alias(LABEL), (F.col("cum_le") <= k).alias("is_test"))


def pu_class_weights(train: DataFrame, id_col: str = "session_id") -> DataFrame:
    """Weight 1 for unlabelled rows; positives share the unlabelled count:
    ``n_unlabelled / max(n_positive, 1)`` each."""
    counts = train.agg(F.count_if(F.col(LABEL) == 1).alias("pos"),
                       F.count_if(F.col(LABEL) == 0).alias("unl")).first()
    pos_weight = float(counts["unl"]) / max(int(counts["pos"]), 1)
    weight = F.when(F.col(LABEL) == 1, F.lit(pos_weight)).otherwise(F.lit(1.0))
    return train.select(id_col, F.col(LABEL).cast("int").alias(LABEL), weight.alias("weight"))


def _assemble(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(df)


# Above this many training rows, equal ones are merged after rounding.
MAX_EXACT_ROWS = 100_000
# Values that each class gives a feature to round to; boosting itself tells 32 apart.
VALUES_PER_CLASS = 16


def merge_similar(train: DataFrame, features: list[str] = FEATURES, values_per_class: int = VALUES_PER_CLASS) -> DataFrame:
    """``label, weight`` and features of ``train``, with one row for all rows that
    agree in label and rounded features; its weight is the sum of theirs.

    A feature is rounded to the nearest of its quantiles, which both classes give
    in equal number since they weigh the same. Trees cut halfway between two
    values, so a cut parts the original values as it does the rounded ones. The
    number of rows depends on the number of quantiles, hardly on that of sessions."""
    shares = [i / (values_per_class - 1) for i in range(values_per_class)]
    quantiles = train.groupBy("label").agg(*[F.percentile_approx(f, shares, 1_000).alias(f) for f in features]).collect()
    values = {f: sorted({v for row in quantiles for v in row[f]}) for f in features}
    varied = [f for f in features if len(values[f]) > 1]
    if varied:
        # A value halfway between two belongs to the lower one, as in the trees.
        cuts = [[-inf, *[nextafter((a + b) / 2, inf) for a, b in pairwise(values[f])], inf] for f in varied]
        train = Bucketizer(splitsArray=cuts, inputCols=varied, outputCols=[f"__{f}" for f in varied]).transform(train)
    rounded = [F.element_at(F.array(*map(F.lit, values[f])), F.col(f"__{f}").cast("int") + 1).alias(f) if f in varied
               else F.lit(values[f][0]).alias(f) for f in features]
    return train.select("label", "weight", *rounded).groupBy("label", *features).agg(F.sum("weight").alias("weight"))


def fit_pu_classifier(matrix: DataFrame, split: DataFrame, params: BoostingParams = BoostingParams(),
                      id_col: str = "session_id", features: list[str] = FEATURES) -> GBTClassificationModel | None:
    """Fit boosted trees on the training rows (``is_test`` false), weighted
    as in :func:`pu_class_weights`. Returns None when the training rows hold
    only one class, since there is nothing to separate. Boosting reads its rows
    many hundred times, so many rows go through :func:`merge_similar` first."""
    train_ids = split.where(~F.col("is_test"))
    weights = pu_class_weights(train_ids, id_col)
    counts = weights.agg(F.countDistinct(LABEL).alias("k"), F.count("*").alias("n")).first()
    if counts["k"] < 2:
        return None
    train = (matrix.join(weights, id_col)
             .withColumn("label", F.col(LABEL).cast("double")))
    if counts["n"] > MAX_EXACT_ROWS:
        train = materialize(merge_similar(train, features))
    gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                        maxDepth=params.max_depth, maxIter=params.rounds, stepSize=params.learning_rate,
                        seed=params.seed)
    return gbt.fit(_assemble(train, features))


def score_sessions(matrix: DataFrame, labels: DataFrame, model: GBTClassificationModel | None,
                   id_col: str = "session_id", features: list[str] = FEATURES) -> DataFrame:
    """``id, known_bot_by_ua, bot_proba`` for every session, training rows
    included; ``bot_proba`` is null when no model could be trained."""
    base = matrix.join(labels.select(id_col, LABEL), id_col)
    if model is None:
        return base.select(id_col, LABEL, F.lit(None).cast("double").alias("bot_proba"))
    scored = model.transform(_assemble(base, features))
    return scored.select(id_col, LABEL, vector_to_array("probability")[1].alias("bot_proba"))


def load_classifier(spark, path: str) -> GBTClassificationModel:
    """A classifier that its ``save`` method stored."""
    return GBTClassificationModel.load(path)


def stored_classifier(store: str, matrix: DataFrame, split: DataFrame, params: BoostingParams = BoostingParams(),
                      id_col: str = "session_id", features: list[str] = FEATURES) -> GBTClassificationModel | None:
    """The classifier of these training rows from the folder ``store``; it is
    fitted and stored there first if need be. Rows are told by a checksum, so a
    changed table, split or setting gets a classifier of its own."""
    spark = matrix.sparkSession
    rows = matrix.join(split.where(~F.col("is_test")).select(id_col, LABEL), id_col)
    sums = rows.agg(F.count("*"), *[F.sum(F.xxhash64(F.lit(seed), id_col, LABEL, *features).cast("decimal(38,0)")) for seed in (1, 2)]).first()
    root = f"{store}/{hashlib.sha256(repr((tuple(sums), params, features)).encode()).hexdigest()[:32]}"
    path = current_version(spark, root)
    if path is not None:
        return load_classifier(spark, path)
    model = fit_pu_classifier(matrix, split, params, id_col, features)
    if model is not None:
        publish_version(spark, root, model.save)
    return model


FOLDS = 5


def leave_out_bots(labelled: DataFrame, matrix: DataFrame, folds: int = FOLDS, params: BoostingParams = BoostingParams(),
                   cutoff: float = 0.7, id_col: str = "session_id") -> DataFrame:
    """Whether the classifier finds bots that it was never shown.

    The registered UA keys are dealt into ``folds`` groups. For each group a
    classifier learns from all other sessions and then scores the group's
    sessions and the unlabelled ones. One row per key: ``n_sessions``, how many
    of them score above ``cutoff`` (``n_found``, ``found_share``), and the share of
    unlabelled sessions that the same classifier scores as high
    (``unlabelled_share``). These three are null if no other key is registered or
    no session is unlabelled.

    ``labelled`` and ``matrix`` are read often, so pass materialized ones."""
    bots = labelled.where(F.col(LABEL) == 1)
    keys = bots.groupBy("ua_key").agg(F.count("*").alias("n_sessions"))
    ranked = materialize(cumulative_counts(
        keys.select(F.lit(0).alias("all"), F.xxhash64(F.lit(params.seed), "ua_key").alias("h"), "ua_key", "n_sessions", F.lit(1).alias("cnt")),
        "all", "h", order=["ua_key"]))
    n_keys, unlabelled = ranked.count(), labelled.where(F.col(LABEL) == 0)
    if n_keys < 2 or unlabelled.isEmpty():
        return ranked.select("ua_key", "n_sessions", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("n_found", "bigint"), ("found_share", "double"), ("unlabelled_share", "double"))])
    groups = ranked.select("ua_key", "n_sessions", (F.col("cum_le") % min(folds, n_keys)).alias("fold"))
    # An unlabelled session has no fold: it is in every training set.
    placed = materialize(labelled.select(id_col, LABEL, F.when(F.col(LABEL) == 1, F.col("ua_key")).alias("ua_key"))
                         .join(groups.select("ua_key", "fold"), "ua_key", "left"))

    def judge(fold: int) -> DataFrame:
        left_out = F.coalesce(F.col("fold") == fold, F.lit(False))
        model = fit_pu_classifier(matrix, placed.withColumn("is_test", left_out), params, id_col)
        scored = placed.where(left_out | F.col("fold").isNull())
        return score_sessions(matrix, scored, model, id_col).join(placed.select(id_col, "ua_key"), id_col).groupBy(
            F.lit(fold).alias("fold"), "ua_key").agg(F.count_if(F.col("bot_proba") > cutoff).alias("n_found"), F.count("*").alias("n"))

    # Boosting is a long row of small jobs; the folds' jobs run side by side.
    with ThreadPool(min(folds, n_keys)) as pool:
        judged = materialize(reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(labelled.sparkSession)(judge), range(min(folds, n_keys)))))
    share = F.col("n_found") / F.col("n")
    # One row per fold.
    others = judged.where(F.col("ua_key").isNull()).select("fold", share.alias("unlabelled_share"))
    found = judged.where(F.col("ua_key").isNotNull()).join(F.broadcast(others), "fold")
    return found.select("ua_key", F.col("n").alias("n_sessions"), "n_found", share.alias("found_share"), "unlabelled_share")


def feature_importances(spark, model: GBTClassificationModel | None) -> DataFrame:
    """One row per feature with its share of the trees' gain, largest first;
    all 0 when there is no model or no split."""
    if model is None:
        values = [0.0] * len(FEATURES)
    else:
        values = [float(v) for v in model.featureImportances.toArray()]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    df = spark.createDataFrame(list(zip(FEATURES, values)), schema)
    return df.orderBy(F.desc("importance"), F.asc("feature"))


def evaluate_pu_classifier(spark, scored: DataFrame, split: DataFrame,
                           id_col: str = "session_id") -> DataFrame:
    """Held-out rows: their count, their positives, and the area under the
    precision-recall curve (null without positives or without a model)."""
    test = scored.join(split.where(F.col("is_test")).select(id_col), id_col)
    stats = test.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(LABEL) == 1).alias("pos"),
                     F.count_if(F.col("bot_proba").isNull()).alias("nulls")).first()
    area = None
    if stats["pos"] > 0 and stats["nulls"] == 0 and stats["n"] > stats["pos"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_proba", labelCol="label",
                                                  metricName="areaUnderPR")
        area = float(evaluator.evaluate(test.withColumn("label", F.col(LABEL).cast("double"))))
    elif stats["pos"] > 0 and stats["nulls"] == 0:
        area = 1.0
    schema = T.StructType([T.StructField("n_test", T.LongType()),
                           T.StructField("n_test_positive", T.LongType()),
                           T.StructField("area_under_pr", T.DoubleType())])
    return spark.createDataFrame([(int(stats["n"]), int(stats["pos"]), area)], schema)
