"""Scoring documents with a stupid-backoff language model of the whole corpus.

A word that followed its predecessor in other documents too scores
``count(pair) / count(predecessor)``, any other ``BACKOFF`` times its own
share of all words. Words and pairs are told apart by 64-bit hashes, however
rare they are, and all their counts are exact.

Pairs of two ``FREQUENT`` words are few, but any of them may stand in every
document, so their counts are broadcast. Any other pair holds a word that
makes up less than ``1 / FREQUENT`` of the corpus. These pairs are exploded
and counted in partitions by pair. Each then needs the count of one of its
words: those of the ``COMMON`` words are broadcast, the others are joined.

A pair is one number, so that Spark can sort pairs by radix: two common words
are packed by their ranks, other pairs are a hash from which, given the first
word, the second is found again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.llm.words import ALPHANUMERIC, Words, hashed_words
from clicksift.plans.workspace import materialize

COMMON = 262_144
FREQUENT = 2048
BACKOFF = 0.4
BLOCK_BYTES = 2 << 20

# Set in all hashes of words: as signed numbers they are negative, and ranks are not.
_HASH = np.uint64(1 << 63)
# How far the first word of a pair is rotated; odd, so that repeated words don't cancel out.
_TURN = 21


class _Common(NamedTuple):
    """The most frequent words: hashes in ascending order, their ranks from 0, and the count at each rank."""

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    def pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each document's distinct pairs: the document in its block, both words, how often the pair occurs there.

        A common word is given by its rank, any other by its hash."""
        distinct, place = np.unique(words.hashes | _HASH, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        word = np.where(self.hashes[at] == distinct, self.ranks[at], distinct.view(np.int64))
        document = words.documents()
        inside = document[1:] == document[:-1]
        bits = len(distinct).bit_length()
        keys, times = np.unique((document[1:] << 2 * bits | place[:-1] << bits | place[1:])[inside], return_counts=True)
        last = (1 << bits) - 1
        return keys >> 2 * bits, word[keys >> bits & last], word[keys & last], times

    def frequent_cells(self, words: Words) -> np.ndarray:
        """``before * FREQUENT + word`` of every pair of two frequent words, repeats included."""
        some = self.ranks < FREQUENT
        hashes, ranks = self.hashes[some], self.ranks[some]
        word = words.hashes | _HASH
        at = np.minimum(np.searchsorted(hashes, word), len(hashes) - 1)
        rank = np.where(hashes[at] == word, ranks[at], -1)
        document = words.documents()
        both = (np.minimum(rank[1:], rank[:-1]) >= 0) & (document[1:] == document[:-1])
        return rank[:-1][both] * FREQUENT + rank[1:][both]


def _are_frequent(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (np.minimum(before, word) >= 0) & (np.maximum(before, word) < FREQUENT)


def _one_number(before: np.ndarray, word: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each pair as a number, and the first word where the number doesn't hold it.

    That word is 0 and the number not negative only where both words are common."""
    common = np.minimum(before, word) >= 0
    first = before.view(np.uint64)
    turned = (first << np.uint64(_TURN) | first >> np.uint64(64 - _TURN)).view(np.int64)
    return np.where(common, before << bits | word, word ^ turned), np.where(common, 0, before)


def _both_words(pair: Column, first: Column, bits: int) -> tuple[Column, Column]:
    """The two words that :func:`_one_number` made a pair of."""
    common = (first == 0) & (pair >= 0)
    turned = F.shiftleft(first, _TURN).bitwiseOR(F.shiftrightunsigned(first, 64 - _TURN))
    return (F.when(common, F.shiftright(pair, bits)).otherwise(first),
            F.when(common, pair.bitwiseAND(F.lit((1 << bits) - 1))).otherwise(pair.bitwiseXOR(turned)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column("text"), ALPHANUMERIC, block_bytes=BLOCK_BYTES):
            word, count = np.unique(words.hashes | _HASH, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count, pa.int64())], ["word", "n"])


def _most_frequent(counts: DataFrame, size: int) -> _Common:
    """About ``size`` of the most frequent words, at most a tenth more.

    Words are first counted by how frequent they are, in a few hundred classes.
    These show from which class on words are taken, so that only words that are
    taken reach the driver, whatever the number of partitions. Of the last
    class, a share is chosen by hash."""
    level = F.floor(8 * F.log2("n")).cast("int")
    left, least, share = size, 0, 1.0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        least, share = row["level"], min(left / row["words"], 1.0)
        left -= row["words"]
        if left <= 0:
            break
    chosen = (level > least) | ((level == least) & (F.pmod("word", F.lit(1 << 20)) <= int(share * (1 << 20))))
    rows = counts.where(chosen).select("word", "n").toArrow()
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    ranked = np.lexsort((word, -n))
    hashes = word[ranked].view(np.uint64)
    order = np.argsort(hashes)
    return _Common(hashes[order], order, n[ranked])


def score_fluency(docs: DataFrame, text: str = "text", keep: list[str] | None = None, common: int = COMMON) -> DataFrame:
    """The ``keep`` columns of ``docs`` (by default all) as a struct ``row``, with ``n_words`` and ``score``.

    ``score`` is the mean natural logarithm of the words' scores, from the
    second word on. A document's own pairs are no evidence for itself, so
    copies of it are, but it isn't. It is null for texts with fewer than two
    words, null texts included; ``n_words`` is then 0. Words are runs of
    letters, digits and non-ASCII characters; A-Z count as a-z. ``common``, the
    number of words whose counts are broadcast, doesn't change the scores.

    The input must give the same rows in the same order when read again, as files do."""
    spark = docs.sparkSession
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
                           F.coalesce(F.col(text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("node"))
    texts = numbered.select("node", "text")
    counts = materialize(texts.select("text").mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    known = _most_frequent(counts, common)
    if counts.isEmpty():
        return numbered.select("row", F.lit(0).cast("bigint").alias("n_words"), F.lit(None).cast("double").alias("score"))
    backoff = float(np.log(BACKOFF / (counts.agg(F.sum("n")).first()[0] + 1)))
    model = spark.sparkContext.broadcast(known)
    bits = len(known.counts).bit_length()

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENT * FREQUENT, np.int64)
        for batch in batches:
            for words in hashed_words(batch.column("text"), ALPHANUMERIC, block_bytes=BLOCK_BYTES):
                np.add.at(counts, model.value.frequent_cells(words), 1)
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(counts[cell])], ["cell", "n"])

    counted = (texts.select("text").mapInArrow(count_frequent, "cell bigint, n bigint")
               .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    cells = np.zeros(FREQUENT * FREQUENT, np.int64)
    cells[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    frequent = spark.sparkContext.broadcast(cells)

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What frequent pairs add to each document's sum, and the number of all its pairs."""
        logs = np.log(model.value.counts)
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            for words in hashed_words(batch.column("text"), ALPHANUMERIC, block_bytes=BLOCK_BYTES):
                owner, before, word, times = model.value.pairs(words)
                size = words.last - words.first
                n = np.bincount(owner, times, size)
                some = _are_frequent(before, word)
                owner, before, word, times = owner[some], before[some], word[some], times[some]
                elsewhere = frequent.value[before * FREQUENT + word] - times
                score = np.where(elsewhere > 0, np.log(np.maximum(elsewhere, 1)) - logs[before], backoff + logs[word])
                sums, some = np.bincount(owner, times * score, size), n > 0
                yield pa.RecordBatch.from_arrays([pa.array(nodes[words.first:words.last][some]), pa.array(sums[some].astype(float)),
                                                  pa.array(n[some].astype(np.int64))], ["node", "sum", "n"])

    def explode_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            for words in hashed_words(batch.column("text"), ALPHANUMERIC, block_bytes=BLOCK_BYTES):
                owner, before, word, times = model.value.pairs(words)
                rest = ~_are_frequent(before, word)
                pair, first = _one_number(before[rest], word[rest], bits)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(first), pa.array(nodes[words.first + owner[rest]]),
                                                  pa.array(times[rest].astype(np.int32))], ["pair", "first", "node", "times"])

    # A pair seen elsewhere needs the count of its first word, any other that of its second.
    seen = F.col("elsewhere") > 0
    before, word = _both_words(F.col("pair"), F.col("first"), bits)
    pairs = (texts.mapInArrow(explode_pairs, "pair bigint, first bigint, node bigint, times int")
             .withColumn("elsewhere", F.sum("times").over(Window.partitionBy("pair")) - F.col("times"))
             .select("node", "times", "elsewhere", F.when(seen, before).otherwise(word).alias("needed")))
    ranks = spark.createDataFrame(pa.table([pa.array(np.arange(len(known.counts))), pa.array(np.log(known.counts))], ["needed", "log"]))
    # A score is one part that is known here, plus or minus the logarithm of the count. Where a common word is
    # needed, both are added up by document at once. The name of the document, which is no word, then stands
    # for the word, so that these rows spread evenly in the join that the others need.
    sign = F.when(seen, -F.col("times")).otherwise(F.col("times"))
    here = F.col("times") * F.when(seen, F.log("elsewhere")).otherwise(F.lit(backoff))
    rare = F.col("needed") < 0
    parts = pairs.join(F.broadcast(ranks), "needed", "left").groupBy(
        "node", F.when(rare, F.col("needed")).otherwise(F.col("node")).alias("missing")).agg(
        F.sum(here + F.when(rare, 0.0).otherwise(sign * F.col("log"))).alias("sum"), F.sum(F.when(rare, sign)).alias("sign"))
    rest = parts.join(counts.select(F.col("word").alias("missing"), F.log("n").alias("log")), "missing", "left").select(
        "node", (F.col("sum") + F.coalesce(F.col("sign") * F.col("log"), F.lit(0.0))).alias("sum"), F.lit(0).cast("bigint").alias("n"))
    sums = (texts.mapInArrow(score_frequent, "node bigint, sum double, n bigint").unionByName(rest)
            .groupBy("node").agg((F.sum("sum") / F.sum("n")).alias("score"), (F.sum("n") + 1).alias("n_words")))
    return numbered.drop("text").join(sums, "node", "left").select("row", F.coalesce("n_words", F.lit(0)).alias("n_words"), "score")
