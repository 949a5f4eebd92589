"""Finding and cutting benchmark passages in training documents.

Each shard of documents gets an FM-index (``fm_index``) over its words, and
every window of ``window`` consecutive benchmark words is searched in it. An
item with fewer words is one window. The located windows merge into spans to
be removed. Words that no benchmark item uses cannot lie in a window, so the
index holds only the passages between them.

Benchmarks are small next to a corpus. They are sent to the executors in
parts of at most ``PART_BYTES`` of text, one pass over the documents per part.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.llm.fm_index import FMIndex
from clicksift.llm.words import ALPHANUMERIC, Words, hashed_words

WINDOW = 10
PART_BYTES = 16 << 20
SHARD_BYTES = 2 << 20

_SPAN = "struct<first: bigint, last: bigint, start: bigint, end: bigint>"


class Phrases(NamedTuple):
    """Benchmark windows: ``vocabulary`` has the sorted word hashes; windows of
    one length are rows of word numbers (from 1) with the item each is from."""

    vocabulary: np.ndarray
    windows: list[tuple[np.ndarray, np.ndarray]]
    items: list[str]


def benchmark_phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    """The windows of ``items``, pairs of item id and text."""
    runs: dict[int, list[tuple[np.ndarray, int]]] = {}
    words: list[np.ndarray] = [np.zeros(0, np.uint64)]
    for block in hashed_words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC):
        for d in range(block.last - block.first):
            own = block.hashes[block.bounds[d]:block.bounds[d + 1]]
            if len(own):
                runs.setdefault(min(window, len(own)), []).append((own, block.first + d))
        words.append(block.hashes)
    vocabulary = np.unique(np.concatenate(words))
    windows = []
    for length, members in runs.items():
        cut = [np.lib.stride_tricks.sliding_window_view(own, length) for own, _ in members]
        source = np.repeat([item for _, item in members], [len(c) for c in cut])
        windows.append((np.searchsorted(vocabulary, np.concatenate(cut)) + 1, source))
    return Phrases(vocabulary, windows, [item for item, _ in items])


def locate_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, set[tuple[int, int]]]:
    """Flags of the words of ``words`` inside an occurrence, and the pairs (document, item) that occur."""
    hit = np.zeros(len(words.hashes) + 1, np.int64)
    pairs: set[tuple[int, int]] = set()
    if not len(words.hashes) or not phrases.windows:
        return hit[:-1] > 0, pairs
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == words.hashes
    document = words.documents()
    shortest = min(found.shape[1] for found, _ in phrases.windows)
    # Passages: runs of known words within one document, long enough for a window.
    opens = known.copy()
    opens[1:] &= ~known[:-1] | (document[1:] != document[:-1])
    closes = known.copy()
    closes[:-1] &= ~known[1:] | (document[1:] != document[:-1])
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long_enough = last - first >= shortest
    first, length = first[long_enough], (last - first)[long_enough]
    if not len(first):
        return hit[:-1] > 0, pairs
    ends = np.cumsum(length + 1)
    source = np.arange(ends[-1]) - np.repeat(ends - length - 1 - first, length + 1)
    text = at[np.minimum(source, len(at) - 1)] + 1
    text[ends - 1] = 0
    index = FMIndex(text)
    for windows, items in phrases.windows:
        which, position = index.find(windows)
        word = source[position]
        np.add.at(hit, word, 1)
        np.add.at(hit, word + windows.shape[1], -1)
        found = np.unique(document[word].astype(np.int64) * len(phrases.items) + items[which])
        pairs.update(zip((found // len(phrases.items)).tolist(), (found % len(phrases.items)).tolist(), strict=True))
    return np.cumsum(hit[:-1]) > 0, pairs


def _spans(words: Words, hit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hit words merged into spans: spans per document, and first word, last word, first byte, end byte."""
    document = words.documents()
    opens, closes = hit.copy(), hit.copy()
    edge = document[1:] != document[:-1]
    opens[1:] &= ~hit[:-1] | edge
    closes[:-1] &= ~hit[1:] | edge
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    owner = document[first]
    return (np.bincount(owner, minlength=words.last - words.first),
            [first - words.bounds[owner], last - words.bounds[owner],
             words.start[first] - words.offsets[owner], words.end[last] - words.offsets[owner]])


def _search_part(docs: DataFrame, items: list[tuple[str, str]], window: int) -> DataFrame:
    """Add the hits of one part of the benchmark to ``docs``: row, text, n_words, spans, items."""
    phrases = docs.sparkSession.sparkContext.broadcast(benchmark_phrases(items, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, counts, parts, found = [], [], [], batch.column("items").to_pylist()
            earlier = batch.column("spans").to_pylist()
            for words in hashed_words(batch.column("text"), ALPHANUMERIC, block_bytes=SHARD_BYTES):
                hit, pairs = locate_phrases(words, phrases.value)
                for d in range(words.last - words.first):
                    for span in earlier[words.first + d]:
                        hit[words.bounds[d] + span["first"]:words.bounds[d] + span["last"] + 1] = True
                for d, item in pairs:
                    found[words.first + d].append(phrases.value.items[item])
                n_words.append(np.diff(words.bounds))
                per_document, columns = _spans(words, hit)
                counts.append(per_document)
                parts.append(columns)
            if not counts:
                continue
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            fields = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*parts, strict=True)]
            spans = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                fields, ["first", "last", "start", "end"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(np.concatenate(n_words), pa.int64()), spans,
                 pa.array(found, pa.list_(pa.string()))], ["row", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(search, docs.schema)


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", keep: list[str] | None = None, window: int = WINDOW,
                        part_bytes: int = PART_BYTES) -> DataFrame:
    """Where documents contain benchmark windows: one row per document.

    Returns ``row`` (a struct of the ``keep`` columns, by default all),
    ``text``, ``n_words``, ``spans`` (merged, in order; ``first`` and ``last``
    count words, ``start`` and ``end`` UTF-8 bytes, the end excluded) and
    ``items`` (distinct ids, as strings, of the items with a window in the text).

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z. Null and empty texts have no words and no spans. Items without
    words or id match nothing; repeated items count once."""
    columns = docs.columns if keep is None else keep
    out = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(text).cast("string").alias("text"),
                      F.lit(0).cast("bigint").alias("n_words"), F.from_json(F.lit("[]"), f"array<{_SPAN}>").alias("spans"),
                      F.from_json(F.lit("[]"), "array<string>").alias("items"))
    part: list[tuple[str, str]] = []
    size = 0
    known = items.select(F.col(item_id).cast("string").alias("i"), F.col(item_text).alias("t")).dropna().distinct()
    for item in known.sort("i", "t").toLocalIterator():
        if part and size + len(item["t"]) > part_bytes:
            out, part, size = _search_part(out, part, window), [], 0
        part.append((item["i"], item["t"]))
        size += len(item["t"])
    return _search_part(out, part, window).withColumn("items", F.array_distinct("items"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the bytes of ``spans``; null stays null."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("bigint")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text).cast("bigint")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)


def cut_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every benchmark passage cut from the text column; rows and columns stay."""
    found = find_benchmark_text(docs, items, text=text, **options)
    return found.select(*[
        (without_spans(F.col("text"), F.col("spans")) if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
