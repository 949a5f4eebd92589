"""Benchmark search against a plain window-by-window scan. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from clicksift.llm.decontamination import cut_benchmark_text, find_benchmark_text
from clicksift.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        n = min(window, len(own))
        for k in range(len(own) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == own[k:k + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def test_index_finds_every_position():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 4, 3000)
    text[100:160] = text[400:460]
    index = FMIndex(text)
    for length in (1, 2, 5):
        phrases = rng.integers(1, 5, (40, length))
        which, position = index.find(phrases)
        expected = {(p, i) for p in range(40) for i in range(len(text) - length + 1)
                    if (text[i:i + length] == phrases[p]).all()}
        assert set(zip(which.tolist(), position.tolist(), strict=True)) == expected
        assert len(which) == len(expected)


def random_tables(spark, seed=3):
    rng = random.Random(seed)
    vocabulary = ["ab", "Ba", "é", "x1", "Öl", "the", "of"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(rng.choice([2, 4, 6, 9]))) for i in range(12)] + [(12, ""), (13, None), (None, "ab of"), (1, text(6))]
    docs = [(i, text(rng.choice([0, 3, 30, 200]))) for i in range(60)] + [(90, None), (91, items[3][1]), (91, items[3][1])]
    docs.append((92, "zz " * 20_000 + items[5][1]))
    return docs, items


def test_search_equals_plain_scan(spark):
    docs, items = random_tables(spark)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit("clash"))
    found = find_benchmark_text(table, spark.createDataFrame(items, "item_id long, text string"), window=4)
    got = sorted((r["row"]["doc_id"], r["n_words"], [w for s in r["spans"] for w in range(s["first"], s["last"] + 1)],
                  sorted(r["items"])) for r in found.collect())
    usable = [(i, t) for i, t in items if i is not None]
    assert got == sorted((d, *plain_search(t, usable, 4)) for d, t in docs)


def test_parts_give_the_same_result(spark):
    docs, items = random_tables(spark, 4)
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    rows = lambda df: sorted((r["row"]["doc_id"], r["spans"], sorted(r["items"])) for r in df.collect())
    assert rows(find_benchmark_text(docs, items, window=4, part_bytes=60)) == rows(find_benchmark_text(docs, items, window=4))


def test_cutting_removes_only_the_passage(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Vor é. {item.upper()}! Nach ü.", "a"), (2, "nothing here", None), (3, None, "b"), (4, "", "c")]
    cut = cut_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string, row string"),
                             spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert cut.columns == ["doc_id", "text", "row"]
    assert sorted(map(tuple, cut.collect()), key=lambda r: r[0]) == [
        (1, "Vor é. ! Nach ü.", "a"), (2, "nothing here", None), (3, None, "b"), (4, "", "c")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(docs, items).first()["spans"] == []
    assert find_benchmark_text(docs.limit(0), items).count() == 0
