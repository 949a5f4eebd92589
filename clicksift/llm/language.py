"""Language identification with language-bitmask n-gram filters.

Training keeps, for each language, the byte n-grams found in at least
``MIN_SHARE`` of its sampled documents. They go into one bit-sliced Bloom
filter: a table of bitmasks with one bit per language, where a single lookup
per hash function returns all languages that contain an n-gram.

A text is judged by the n-grams of its whole length. Each language's count
of hits is corrected for the hits that a filter as full as its own gives by
chance, and the language with the largest corrected count is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.llm.words import mix, text_blocks

GRAM_BYTES = 5
SAMPLE_DOCUMENTS = 1_500
MIN_SHARE = 0.01
CELLS_BITS = 20
HASHES = 2
# Documents judged and handed back at a time.
SLICE_ROWS = 500
UNKNOWN = "und"

_BLANK = 0x20
_FORM = np.full(256, _BLANK, np.uint8)
_FORM[0x61:0x7B] = np.arange(0x61, 0x7B)
_FORM[0x41:0x5B] = np.arange(0x61, 0x7B)
_FORM[0x80:] = np.arange(0x80, 0x100)


class LanguageFilter(NamedTuple):
    """``masks``: per cell, one row of 64-bit masks; ``chance``: each language's rate of false hits."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, last row (excluded), hashes of all n-grams, and each one's document.

    A-Z count as a-z; ASCII characters other than letters count as blanks. N-grams
    with two blanks in a row are left out, so tables and digits weigh nothing."""
    for first, last, data, offsets in text_blocks(column):
        form = _FORM[data]
        count = max(len(form) - GRAM_BYTES + 1, 0)
        packed = np.zeros(count, np.uint64)
        for i in range(GRAM_BYTES):
            packed |= form[i:i + count].astype(np.uint64) << np.uint64(8 * i)
        blank = form == _BLANK
        double = np.concatenate([[0], np.cumsum(blank[1:] & blank[:-1])])
        usable = double[GRAM_BYTES - 1:][:count] == double[:count]
        document = np.repeat(np.arange(last - first), np.diff(offsets))
        usable &= document[:count] == document[GRAM_BYTES - 1:]
        yield first, last, mix(packed[usable]), document[:count][usable]


def _padded(text):
    """Blanks around a text, so that its first and last word have n-grams of their own."""
    return F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    return [((grams >> np.uint64(i * CELLS_BITS)) & np.uint64((1 << CELLS_BITS) - 1)).astype(np.int64) for i in range(HASHES)]


def fit_language_filter(docs: DataFrame, text: str = "text", language: str = "lang",
                        sample_documents: int = SAMPLE_DOCUMENTS, min_share: float = MIN_SHARE) -> LanguageFilter:
    """Learn from about ``sample_documents`` labelled documents of each language.

    Rows without text or language teach nothing; without any, no language is known."""
    known = docs.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in docs.select(F.col(language).cast("string").alias("lang"))
             .dropna().groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {k: min(1.0, sample_documents / n) for k, n in sizes.items()}, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for first, last, grams, document in _grams(batch.column("text")):
                bounds = np.searchsorted(document, np.arange(last - first + 1))
                seen: dict[str, list[np.ndarray]] = {}
                for d in range(last - first):
                    seen.setdefault(names[first + d], []).append(np.unique(grams[bounds[d]:bounds[d + 1]]))
                for name, parts in seen.items():
                    distinct, docs_with = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(distinct), pa.string()), pa.array(distinct.view(np.int64)),
                         pa.array(docs_with, pa.int64())], ["lang", "gram", "docs"])

    counts = sample.withColumn("text", _padded(F.col("text"))).mapInArrow(count, "lang string, gram bigint, docs bigint")
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    expected = {name: min(sizes[name], sample_documents) for name in languages}
    frequent = F.create_map(*[F.lit(x) for name in languages for x in (name, max(2.0, min_share * expected[name]))]) \
        if languages else F.lit(None)
    kept = (counts.groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
            .where(F.col("docs") >= frequent[F.col("lang")]).groupBy("lang").agg(F.collect_list("gram").alias("grams"))
            .collect()) if languages else []
    masks = np.zeros((1 << CELLS_BITS, max(1, -(-len(languages) // 64))), np.uint64)
    for row in kept:
        slot, bit = divmod(languages.index(row["lang"]), 64)
        for cells in _cells(np.array(row["grams"], np.int64).view(np.uint64)):
            masks[cells, slot] |= np.uint64(1 << bit)
    fill = [((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
    return LanguageFilter(languages, masks, np.array(fill) ** HASHES)


def language_scores(column: pa.Array, model: LanguageFilter) -> tuple[np.ndarray, np.ndarray]:
    """Per text the number of the best language (0, the most frequent one, without any hit) and its
    share of all corrected hits, from 0 to 1."""
    best, score = np.zeros(len(column), np.int64), np.zeros(len(column))
    for first, last, grams, document in _grams(column):
        cells = _cells(grams)
        found = model.masks[cells[0]]
        for more in cells[1:]:
            found &= model.masks[more]
        total = np.bincount(document, minlength=last - first)
        hits = np.stack([np.bincount(document, (found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1), last - first)
                         for i in range(len(model.languages))])
        corrected = np.maximum(hits - total * model.chance[:, None], 0) / (1 - model.chance[:, None] + 1e-12)
        best[first:last] = corrected.argmax(axis=0)
        score[first:last] = corrected.max(axis=0) / np.maximum(corrected.sum(axis=0), 1e-12)
    return best, score


def identify_language(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """``docs`` as a struct ``row``, with ``lang_pred`` and ``score``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text if the model knows no language. Equal counts go to the
    language with more training documents, then by name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.languages or [UNKNOWN], pa.string())
        for part in (batch.slice(i, SLICE_ROWS) for batch in batches for i in range(0, len(batch), SLICE_ROWS)):
            best, score = np.zeros(len(part), np.int64), np.zeros(len(part))
            if shared.value.languages:
                # Whole rows hold their text already; a second column of texts would double what is sent.
                texts = pc.struct_field(part.column("row"), [place]).cast(pa.string()).fill_null("")
                best, score = language_scores(pc.binary_join_element_wise(" ", texts, " ", ""), shared.value)
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("lettered"), names.take(pa.array(best)),
                                              pa.array(score)], ["row", "lettered", "lang_pred", "score"])

    place = docs.columns.index(text)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    found = rows.mapInArrow(judge, rows.select("row", "lettered").schema.add("lang_pred", "string").add("score", "double"))
    return found.select("row", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
