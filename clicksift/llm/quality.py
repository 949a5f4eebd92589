"""A quality classifier: logistic regression over hashed word n-grams.

Words and pairs of neighbouring words are hashed into ``BUCKETS`` features.
The weights are learnt online with follow-the-regularised-leader updates: each
coordinate has its own learning rate and the L1 penalty keeps rare features
at zero. Such updates run one after another, so one task learns from a sample
of at most ``SAMPLE_DOCUMENTS`` labelled documents; scoring is a sparse dot
product in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.llm.words import BLANK_SEPARATED, hashed_words, mix

BUCKETS = 1 << 18
SAMPLE_DOCUMENTS = 10_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 1.0


class LinearModel(NamedTuple):
    bias: float
    weights: np.ndarray


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, last row (excluded), buckets, each one's document, and its value.

    A text's values have length 1, however long the text is."""
    for words in hashed_words(column, BLANK_SEPARATED, lower=False):
        document = words.documents()
        pair = document[1:] == document[:-1]
        # A word that follows itself is one feature, whatever the word.
        repeated = words.hashes[:-1] == words.hashes[1:]
        pairs = mix(np.where(repeated, np.uint64(0), words.hashes[:-1] * np.uint64(3) + words.hashes[1:]))[pair]
        size = words.last - words.first
        key = np.concatenate([document, document[1:][pair]]) * BUCKETS \
            + (np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64)
        key, count = np.unique(key, return_counts=True)
        document = key // BUCKETS
        norm = np.sqrt(np.bincount(document, count.astype(float) ** 2, size))
        yield words.first, words.last, key % BUCKETS, document, count / norm[document]


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", epochs: int = EPOCHS) -> LinearModel:
    """Learn from all rows of ``labelled``, a sample small enough for one task.

    Rows with a null label are left out; null texts count as empty. Without
    rows, every score is 0.5."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for first, last, bucket, document, value in _features(batch.column("text")):
                bounds = np.searchsorted(document, np.arange(last - first + 1))
                rows += [(bucket[a:b].astype(np.int32), value[a:b].astype(np.float32), labels[first + d])
                         for d, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True))]
        # The last coordinate is the bias.
        pull, squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
        order = np.random.default_rng(7)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                bucket, value, target = rows[i]
                at, x = np.append(bucket, BUCKETS), np.append(value, np.float32(1))
                weights = _weights(pull[at], squares[at])
                gradient = (1 / (1 + np.exp(-np.clip(weights @ x, -35, 35))) - target) * x
                grown = squares[at] + gradient ** 2
                pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * weights
                squares[at] = grown
        yield pa.RecordBatch.from_arrays([pa.array([_weights(pull, squares).astype("<f4").tobytes()], pa.binary())], ["weights"])

    sample = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("double").alias("label"))
    trained = (sample.where("label is not null").repartition(1).sortWithinPartitions("label", F.xxhash64("text"))
               .mapInArrow(learn, "weights binary").first())
    weights = np.frombuffer(trained["weights"], "<f4") if trained else np.zeros(BUCKETS + 1, np.float32)
    return LinearModel(float(weights[-1]), weights[:-1])


def _weights(pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The weights that the accumulated gradients stand for."""
    shrunk = np.sign(pull) * np.maximum(np.abs(pull) - L1, 0)
    return -shrunk / ((BETA + np.sqrt(squares)) / ALPHA + L2)


def score_quality(docs: DataFrame, model: LinearModel, text: str = "text") -> DataFrame:
    """``docs`` as a struct ``row``, with the probability ``score`` of a good label.

    Null and empty texts have no features; their score follows from the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.full(len(batch), shared.value.bias)
            for first, last, bucket, document, value in _features(batch.column("text")):
                sums[first:last] += np.bincount(document, shared.value.weights[bucket] * value, last - first)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(1 / (1 + np.exp(-sums)))], ["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(judge, rows.select("row").schema.add("score", "double"))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                    sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """At most ``sample_documents`` labelled documents, chosen by a hash of their key."""
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
              .orderBy(F.xxhash64("key"), "label").limit(sample_documents))
    return docs.join(F.broadcast(chosen), docs[key] == chosen["key"]).select(docs["text"], F.col("label").alias(label))
