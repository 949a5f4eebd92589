"""Ranked lexical search: the documents that match each query's words best.

A document is a vector with one impact per word, a query one of word weights;
their inner product is the score, in integers. Only words of queries count, so
vectors stay short. In every task, vectors are ordered by length and cut into
buckets. By the Cauchy-Schwarz inequality, no document of a bucket can score
more than the product of the query's length and the bucket's greatest length:
below the k-th best score so far, the bucket and all later ones are skipped.
Inside a bucket, the coordinates of the query's heaviest words are taken
exactly and the rest is bounded by the lengths that remain. Documents that may
still reach the k-th best score are scored in full.

Coordinates are scaled by the square root of the word's weight on both sides.
This leaves inner products as they are, but keeps frequent words, which hardly
count, from making vectors long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicksift.llm.words import ALPHANUMERIC, Words, hashed_words

#: Text of the queries that one pass over the documents answers.
QUERY_BYTES = 4 << 20
#: Coordinates of the documents that a task holds at once, and documents in a bucket.
GROUP_COORDINATES, BUCKET_DOCUMENTS = 1 << 20, 2048
#: A query's heaviest words, whose coordinates are looked up before bounding the rest.
FOCUS_WORDS = 6
#: Bounds are doubles; this much more than covers their rounding.
SLACK = 1 + 1e-9


class Queries(NamedTuple):
    """``terms`` and ``repeats`` hold each query's distinct words, as places in the sorted ``vocabulary`` of hashes."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def parse_queries(texts: list[str]) -> Queries:
    blocks = list(hashed_words(pa.array(texts, pa.large_string()), ALPHANUMERIC))
    vocabulary = np.unique(np.concatenate([b.hashes for b in blocks] or [np.zeros(0, np.uint64)]))
    found = [np.unique(np.searchsorted(vocabulary, b.hashes[b.bounds[d]:b.bounds[d + 1]]), return_counts=True)
             for b in blocks for d in range(b.last - b.first)]
    return Queries(vocabulary, [terms for terms, _ in found], [repeats for _, repeats in found])


def _counts(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents of the block, words of ``vocabulary`` and how often each document has each."""
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[at] == words.hashes
    pairs, times = np.unique(words.documents()[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), times


class Corpus(NamedTuple):
    """``documents`` with at least one word, all their ``words``, and each query word's ``weights``."""

    documents: int
    words: int
    weights: np.ndarray


def corpus_statistics(docs: DataFrame, text: str, vocabulary: np.ndarray) -> Corpus:
    """Count over all documents. What reaches the driver is one row per word of the queries."""
    size = len(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places hold the documents and their words.
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            for words in hashed_words(batch.column("text"), ALPHANUMERIC):
                totals[:size] += np.bincount(_counts(words, shared.value)[1], minlength=size)
                totals[size:] += np.count_nonzero(np.diff(words.bounds)), len(words.hashes)
        term = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(totals[term])], ["term", "n"])

    totals = np.zeros(size + 2, np.int64)
    for row in docs.select(F.col(text).alias("text")).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        totals[row["term"]] = row["n"]
    documents, words = int(totals[size]), int(totals[size + 1])
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in totals[:size]]
    return Corpus(documents, words, np.array(weights, np.int64))


class _Best:
    """The ``k`` best documents of every query so far, best first."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.keys = [np.zeros(0, np.int64)] * queries
        self.scores = [np.zeros(0, np.int64)] * queries
        #: Lower scores can't enter; equal ones may, by a smaller key.
        self.least = np.ones(queries, np.int64)

    def add(self, query: int, keys: np.ndarray, scores: np.ndarray) -> None:
        enters = scores >= self.least[query]
        keys = np.concatenate([self.keys[query], keys[enters]])
        scores = np.concatenate([self.scores[query], scores[enters]])
        order = np.lexsort((keys, -scores))[:self.k]
        self.keys[query], self.scores[query] = keys[order], scores[order]
        if len(order) == self.k:
            self.least[query] = scores[order[-1]]


class _Search:
    """Queries as scaled vectors, their heaviest coordinates first."""

    def __init__(self, queries: Queries, weights: np.ndarray, bucket_documents: int):
        self.root, self.size = np.sqrt(weights), bucket_documents
        self.factors, self.terms, lengths = [], [], []
        for terms, repeats in zip(queries.terms, queries.repeats, strict=True):
            order = np.argsort(-weights[terms] * repeats, kind="stable")
            self.terms.append(terms[order])
            self.factors.append((weights[terms] * repeats)[order])
            squares = (self.root[terms] * repeats)[order] ** 2
            lengths.append((math.sqrt(squares.sum()), math.sqrt(squares[FOCUS_WORDS:].sum())))
        self.length, self.rest = np.array(lengths).reshape(-1, 2).T

    def group(self, keys: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray, best: _Best) -> None:
        """Search documents numbered as in ``keys``; the other arrays hold their coordinates."""
        squares = (self.root[term] * impact) ** 2
        length = np.sqrt(np.bincount(document, squares, len(keys)))
        order = np.argsort(-length, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        # Coordinates by bucket and word, so that a word's documents in a bucket are one slice.
        at = place[document]
        where = np.lexsort((term, at // self.size))
        at, term, impact, squares = at[where], term[where], impact[where], squares[where]
        edges = np.searchsorted(at // self.size, np.arange(-(-len(keys) // self.size) + 1))
        for bucket, (first, last) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            members = order[bucket * self.size:(bucket + 1) * self.size]
            open_queries = np.flatnonzero(self.length * length[members[0]] * SLACK >= best.least)
            if not len(open_queries):
                return
            local = at[first:last] - bucket * self.size
            self._bucket(open_queries, keys[members], length[members], local, term[first:last], impact[first:last], squares[first:last], best)

    def _bucket(self, open_queries, keys, length, local, term, impact, squares, best) -> None:
        for query in open_queries:
            terms, factors = self.terms[query], self.factors[query]
            starts, ends = np.searchsorted(term, terms), np.searchsorted(term, terms, "right")
            score, left = np.zeros(len(keys), np.int64), length ** 2
            for start, end, factor in zip(starts[:FOCUS_WORDS], ends[:FOCUS_WORDS], factors, strict=False):
                score[local[start:end]] += factor * impact[start:end]
                left[local[start:end]] -= squares[start:end]
            # Subtracting leaves a rounding error of the whole length.
            left = np.sqrt(np.maximum(left, 0) + length ** 2 * 1e-12)
            hopeful = (score + self.rest[query] * left) * SLACK >= best.least[query]
            if not hopeful.any():
                continue
            for start, end, factor in zip(starts[FOCUS_WORDS:], ends[FOCUS_WORDS:], factors[FOCUS_WORDS:], strict=True):
                member = local[start:end]
                chosen = hopeful[member]
                score[member[chosen]] += factor * impact[start:end][chosen]
            best.add(query, keys[hopeful], score[hopeful])


def _rank_block(docs: DataFrame, rows: list, k: int, key: str, text: str, query_type, group_coordinates: int,
                bucket_documents: int) -> DataFrame:
    """The best documents for one block of queries, pairs of key and text."""
    queries = parse_queries([row["text"] for row in rows])
    if not len(queries.vocabulary):
        return docs.sparkSession.createDataFrame([], f"item {query_type.simpleString()}, rank int, doc long, score long")
    corpus = corpus_statistics(docs, text, queries.vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((queries, corpus))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus = shared.value
        engine, best = _Search(queries, corpus.weights, bucket_documents), _Best(len(queries.terms), k)
        held: list[tuple[np.ndarray, ...]] = []
        documents = coordinates = 0
        for batch in batches:
            keys = batch.column("doc").to_numpy()
            for words in hashed_words(batch.column("text"), ALPHANUMERIC):
                document, term, times = _counts(words, queries.vocabulary)
                own = np.diff(words.bounds)
                # Long documents count for less: m is 100 for one of average length.
                m = 100 - 25 + 25 * own * corpus.documents // max(corpus.words, 1)
                impact = 1_000_000_000 * times // (1000 * times + 12 * m[document])
                held.append((keys[words.first:words.last], document + documents, term, impact))
                documents, coordinates = documents + len(own), coordinates + len(term)
                if coordinates >= group_coordinates:
                    engine.group(*map(np.concatenate, zip(*held, strict=True)), best)
                    held, documents, coordinates = [], 0, 0
        if held:
            engine.group(*map(np.concatenate, zip(*held, strict=True)), best)
        found = np.repeat(np.arange(len(best.keys)), [len(own) for own in best.keys])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(np.concatenate(best.keys)), pa.array(np.concatenate(best.scores))], ["query", "doc", "score"])

    found = (docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")
             .mapInArrow(search, "query long, doc long, score long"))
    items = docs.sparkSession.createDataFrame([(i, row["item"]) for i, row in enumerate(rows)], f"query long, item {query_type.simpleString()}")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    # A block's queries are bounded by their text, so their keys are too.
    return best.join(F.broadcast(items), "query").select("item", "rank", "doc", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text", query_bytes: int = QUERY_BYTES,
                   group_coordinates: int = GROUP_COORDINATES, bucket_documents: int = BUCKET_DOCUMENTS) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: query key, ``rank`` from 1, document key, ``score``.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as
    a-z. Only scores above 0 are returned, equal ones by ascending key, an
    integer. Documents without a key count in the statistics alone. Null and
    empty texts match nothing. A repeated query is ranked each time. Queries are
    taken in blocks of ``query_bytes``; each block reads the documents twice."""
    options = k, key, text, queries.schema[query_key].dataType, group_coordinates, bucket_documents
    blocks, rows, size = [], [], 0
    for row in queries.select(F.col(query_key).alias("item"), F.coalesce(query_text, F.lit("")).alias("text")).toLocalIterator():
        if rows and size + len(row["text"]) > query_bytes:
            blocks.append(_rank_block(docs, rows, *options))
            rows, size = [], 0
        rows.append(row)
        size += len(row["text"])
    blocks.append(_rank_block(docs, rows, *options))
    return reduce(DataFrame.unionByName, blocks).select(
        F.col("item").alias(query_key), "rank", F.col("doc").alias(key), "score")
