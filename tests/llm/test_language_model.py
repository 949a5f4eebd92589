"""Stupid-backoff scores against a plain count over all pairs. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicksift.llm.language_model import BACKOFF, _most_frequent, score_fluency


def plain_scores(docs):
    words = {d: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for d, t in docs}
    single = Counter(w for own in words.values() for w in own)
    pairs = Counter(p for own in words.values() for p in zip(own, own[1:], strict=False))
    out = {}
    for d, own in words.items():
        mine = Counter(zip(own, own[1:], strict=False))
        logs = [math.log((pairs[a, b] - mine[a, b]) / single[a] if pairs[a, b] > mine[a, b]
                         else BACKOFF * single[b] / (sum(single.values()) + 1)) for a, b in zip(own, own[1:], strict=False)]
        out[d] = sum(logs) / len(logs) if logs else None
    return out


@pytest.mark.parametrize("options", [{}, {"common": 3}])
def test_scores_equal_plain_counts(spark, options):
    rng = random.Random(8)
    word = lambda: rng.choice("ABcdé") + rng.choice("xyz") * rng.randrange(3)
    docs = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 2, 30, 400])))) for i in range(80)] + [(90, None), (91, "one two"), (92, "one two")]
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").coalesce(2)
    found = {r["row"]["doc_id"]: r for r in score_fluency(frame, **options).collect()}
    expected = plain_scores(docs)
    assert found.keys() == expected.keys()
    for d, score in expected.items():
        assert found[d]["score"] == (None if score is None else pytest.approx(score, abs=1e-9))


def test_rare_words_are_told_apart(spark):
    """A pair that no other document has is no evidence of fluency, with more distinct words than are common."""
    docs = [(0, " ".join(f"w{i} w{i}" for i in range(70_000))), (1, "qa qb qc qd"), (2, "qa qb qc qd"), (3, "ra rb rc rd")]
    found = {r["row"]["doc_id"]: r["score"] for r in score_fluency(spark.createDataFrame(docs, "doc_id long, text string"), common=30_000).collect()}
    assert found[1] == found[2] == pytest.approx(math.log(1 / 2))
    assert found[3] == pytest.approx(math.log(BACKOFF / (140_000 + 12 + 1)))


def test_empty_tables(spark):
    frame = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert score_fluency(frame).first()["score"] is None
    assert score_fluency(frame.limit(0)).count() == 0


def test_frequent_words_are_chosen_before_they_are_collected(spark):
    """With 100 partitions of rare words, the driver gets about as many as are asked for."""
    counts = spark.range(0, 400_000, 1, 100).select(F.xxhash64("id").alias("word"), F.when(F.col("id") < 500, F.col("id") + 10).otherwise(1).alias("n"))
    found = _most_frequent(counts, 2000)
    assert 1500 < len(found.counts) < 2200
    assert list(found.counts[:500]) == list(range(509, 9, -1))
    assert len(_most_frequent(counts, 100).counts) < 110
    assert len(_most_frequent(counts.where("n > 1"), 2000).counts) == 500
    words = dict(zip(found.hashes.view("int64").tolist(), found.counts[found.ranks].tolist(), strict=True))
    assert all(words[r["word"]] == r["n"] for r in counts.where("n > 1").collect())
