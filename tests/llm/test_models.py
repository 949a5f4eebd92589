"""Language and quality models: held-out accuracy, odd rows and empty inputs. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from clicksift.llm.language import CELLS_BITS, LanguageFilter, fit_language_filter, identify_language
from clicksift.llm.quality import fit_quality, score_quality

SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "ung", "ver", "ö"], "cc": ["eau", "ille", "qué", "oi"]}


def text_of(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [(i, text_of(rng, lang, rng.choice([3, 40])), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]


def test_language_of_held_out_texts(spark, labelled):
    schema = "doc_id int, text string, lang string"
    model = fit_language_filter(spark.createDataFrame(labelled[:200], schema))
    found = identify_language(spark.createDataFrame(labelled[200:], schema), model).collect()
    assert sum(r["lang_pred"] == r["row"]["lang"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(spark, labelled):
    schema = "doc_id int, text string, lang string"
    model = fit_language_filter(spark.createDataFrame([*labelled, (1, None, "aa"), (2, "x", None)], schema))
    odd = [(1, None, "a"), (2, "", None), (3, "12 %% 34", None), (4, "q", None), (4, "schungver " * 50_000, None)]
    found = identify_language(spark.createDataFrame(odd, "doc_id int, text string, score string"), model).collect()
    assert [r["lang_pred"] for r in sorted(found, key=lambda r: (r["row"]["doc_id"], r["score"]))][:3] == ["und"] * 3
    assert [r["lang_pred"] in SYLLABLES for r in found if r["row"]["doc_id"] == 4] == [True, True]
    empty = spark.createDataFrame([], schema)
    assert identify_language(empty, model).count() == 0
    assert {r["lang_pred"] for r in identify_language(spark.createDataFrame(odd, schema), fit_language_filter(empty)).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, labelled):
    rng = random.Random(2)
    rows = [(t if good else " | ".join(t.upper().split()), good) for _, t, _ in labelled for good in [int(rng.random() < 0.7)]]
    schema = "text string, quality int"
    model = fit_quality(spark.createDataFrame([*rows[:200], ("x", None), (None, 1)], schema))
    found = score_quality(spark.createDataFrame(rows[200:], schema), model).collect()
    assert sum((r["score"] >= 0.5) == r["row"]["quality"] for r in found) >= 0.9 * len(found)


def test_quality_of_odd_texts(spark):
    empty = spark.createDataFrame([], "text string, quality int")
    odd = spark.createDataFrame([(None, 1), ("", 2), ("same", 3), ("same", 3)], "text string, row int")
    assert [r["score"] for r in score_quality(odd, fit_quality(empty)).collect()] == [0.5] * 4
    assert score_quality(empty, fit_quality(odd.withColumnRenamed("row", "quality").where("quality = 1"))).count() == 0


def test_language_handles_few_texts_at_a_time(spark, monkeypatch):
    sent, frame = [], type(spark.range(1))
    send = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, f, schema: sent.append((self.columns, f)) or send(self, f, schema))
    docs = spark.range(1).selectExpr("id", "'some text' AS text")
    identify_language(docs, LanguageFilter(["aa"], np.ones((1 << CELLS_BITS, 1), np.uint64), np.zeros(1)))
    (columns, judge), = sent
    assert columns == ["row", "lettered"]
    rows = pa.array([{"id": i, "text": None if i % 7 == 0 else "some text"} for i in range(1_200)])
    parts = list(judge([pa.RecordBatch.from_arrays([rows, pa.array([True] * 1_200)], columns)]))
    assert max(map(len, parts)) <= 500
    found = pa.Table.from_batches(parts).to_pydict()
    assert found["row"] == rows.to_pylist()
    assert found["score"] == [float(i % 7 > 0) for i in range(1_200)]
