"""Ranked search against scoring every document for every query. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clicksift.llm.lexical_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_ranking(docs, items, k):
    counts = {key: Counter(terms_of(text)) for key, text in docs}
    counts = {key: c for key, c in counts.items() if c}
    documents, length = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    out = []
    for item, text in items:
        scores = []
        for key, c in counts.items():
            m = 100 - 25 + (25 * sum(c.values()) * documents) // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms_of(text) if t in c)
            scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out, key=str)


def ranked(spark, docs, items, k=20, **options):
    documents = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, score string").repartition(3)
    found = rank_documents(documents, spark.createDataFrame(items, "item_id string, text string"), k, **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize(("bucket", "coordinates"), [(2048, 1 << 20), (7, 500)])
def test_ranking_equals_scoring_everything(spark, bucket, coordinates):
    sizes = {"bucket_documents": bucket, "group_coordinates": coordinates}
    rng = random.Random(4)
    vocabulary = [f"Wort{i}" for i in range(150)] + ["É", "é", "straße", "x9"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(vocabulary[min(int(rng.expovariate(.03)), 153)] for _ in range(n))
    docs = [(i, text(rng.choice([1, 3, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[i % 5][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, text(50_000))]
    items = [(str(i), text(rng.choice([1, 5, 40]))) for i in range(25)] + [("none", None), ("blank", " - "), ("rare", "nowhere"), (None, "wort1 WORT1")]
    assert ranked(spark, docs, items, **sizes) == plain_ranking(docs, items, 20)
    assert ranked(spark, docs, items, k=3, query_bytes=400, **sizes) == plain_ranking(docs, items, 3)


def test_nothing_to_search(spark):
    assert ranked(spark, [], [("a", "word")]) == []
    assert ranked(spark, [(1, "word")], []) == []


def test_documents_without_key_only_count(spark):
    with_key = ranked(spark, [(1, "one two"), (2, "two")], [("a", "one")])
    assert [r[2] for r in ranked(spark, [(1, "one two"), (None, "one")], [("a", "one")])] == [1]
    assert with_key[0][3] > ranked(spark, [(1, "one two"), (None, "one")], [("a", "one")])[0][3]
