"""Deleting passages that a document shares with an earlier one.

Lines can be long paragraphs, so they are cut at the ends of sentences too: a
changed word costs its own sentence only. In what follows, such a sentence is a
line. A single short line says little, so lines are made rare: each is hashed
together with the lines after it until the run has ``PASSAGE_BYTES`` bytes.
Any common passage of that length starts with the same run in both
documents. A document is compared with the first document that holds one of
its runs, never with all of them, so copies cost one comparison each.

The two documents' lines are aligned by patience diff: lines that occur once
in both anchor the alignment, and the stretches between anchors are aligned
in turn. Aligned blocks of ``PASSAGE_BYTES`` or more are deleted from the
later document; so are passages that stand in another order and hence escape
the alignment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.llm.decontamination import without_spans
from clicksift.llm.words import hashed_words, mix, separators
from clicksift.operators.joins import split_hot_join
from clicksift.plans.workspace import materialize

#: A passage of 50 words has about 300 bytes, and whole sentences of this size in it.
PASSAGE_BYTES = 120
#: An earlier document is sent once for so many later ones that are compared with it.
PAIRS_PER_COPY = 1000

#: Line feeds and the marks ``. ! ?``.
_LINE = separators((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
_LINES = "node bigint, id bigint, lines array<bigint>, sizes array<int>, starts array<int>"
_ODD = 0x9E3779B97F4A7C15


def _runs(lines: np.ndarray, sizes: np.ndarray, until: np.ndarray | int, passage: int) -> np.ndarray:
    """For each line a hash of the shortest run of lines from it with ``passage`` bytes; 0 where its text ends before."""
    end = np.cumsum(sizes)
    last = np.searchsorted(end, end - sizes + passage)
    whole = last < until
    last = np.where(whole, last, 0)
    steps = np.arange(len(lines) + 1)
    power = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(lines), _ODD, np.uint64)]))
    inverse = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(lines), pow(_ODD, -1, 1 << 64), np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines * power[:-1])])
    value = mix((sums[last + 1] - sums[:-1]) * inverse[:-1] + (last - steps[:-1]).astype(np.uint64))
    return np.where(whole, value | np.uint64(1), np.uint64(0))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of every text: hashes, sizes and where they start."""
    for batch in batches:
        for block in hashed_words(batch.column("text"), _LINE, lower=False):
            lists = [pa.array(block.hashes.view(np.int64)), pa.array(block.end - block.start, pa.int32()),
                     pa.array(block.start - block.offsets[:-1][block.documents()], pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).slice(block.first, block.last - block.first) for c in ("node", "id")]
                + [pa.ListArray.from_arrays(pa.array(block.bounds, pa.int32()), values) for values in lists],
                ["node", "id", "lines", "sizes", "starts"])


def _list_runs(passage: int):
    """One row for each run. Runs are made anew wherever they are needed, which costs less than storing them."""

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, sizes = (batch.column(c).flatten().to_numpy() for c in ("lines", "sizes"))
            count = pc.list_value_length(batch.column("lines")).to_numpy()
            document = np.repeat(np.arange(len(count)), count)
            runs = _runs(lines.view(np.uint64), sizes, np.cumsum(count)[document], passage)
            whole = np.flatnonzero(runs)
            owner = pa.array(document[whole])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").take(owner), batch.column("id").take(owner), pa.array(runs[whole].view(np.int64))], ["node", "id", "run"])
    return runs_of


def patience_diff(later: list[int], earlier: list[int]) -> list[tuple[int, int]]:
    """Aligned lines as pairs of positions, ascending in both documents."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(later), 0, len(earlier))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and later[a] == earlier[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and later[a_end - 1] == earlier[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = {line for line, n in Counter(later[a:a_end]).items() if n == 1}
        once &= {line for line, n in Counter(earlier[b:b_end]).items() if n == 1}
        place = {line: i for i, line in enumerate(earlier[b:b_end], b) if line in once}
        anchors = _longest_rise([(i, place[line]) for i, line in enumerate(later[a:a_end], a) if line in once])
        found += anchors
        for (i, j), (i_end, j_end) in zip([(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)], strict=True):
            if anchors and i + 1 < i_end and j + 1 < j_end:
                todo.append((i + 1, i_end, j + 1, j_end))
    return sorted(found)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` that also ascends in its second positions."""
    tops: list[int] = []
    top_pairs: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(top_pairs[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [j]
        top_pairs[pile:pile + 1] = [n]
    out, n = [], top_pairs[-1] if top_pairs else -1
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


class _Body:
    """A document's lines and runs."""

    def __init__(self, body: pa.StructScalar, passage: int):
        self.lines, self.sizes = (body[name].values.to_numpy() for name in ("lines", "sizes"))
        self.runs = _runs(self.lines.view(np.uint64), self.sizes, len(self.lines), passage)


class _Earlier(_Body):
    """A document that later ones are compared with, prepared for looking up lines and runs."""

    def __init__(self, body: pa.StructScalar, passage: int):
        super().__init__(body, passage)
        self._lines, self._runs = np.argsort(self.lines, kind="stable"), np.argsort(self.runs, kind="stable")
        self._sorted_lines, self._sorted_runs = self.lines[self._lines], self.runs[self._runs]

    def among(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in ``lines`` and in this document of the lines that both have."""
        first, last = (np.searchsorted(self._sorted_lines, lines, side) for side in ("left", "right"))
        bounds = np.zeros(len(self.lines) + 1, np.int64)
        np.add.at(bounds, first, 1)
        np.add.at(bounds, last, -1)
        return np.flatnonzero(last > first), np.sort(self._lines[np.cumsum(bounds[:-1]) > 0])

    def places(self, runs: np.ndarray) -> np.ndarray:
        """The last position of each of ``runs``; -1 if it isn't here."""
        at = np.searchsorted(self._sorted_runs, runs, "right") - 1
        return np.where((at >= 0) & (runs != 0) & (self._sorted_runs[at] == runs), self._runs[at], -1)


def shared_lines(later: _Body, earlier: _Earlier, passage: int) -> list[int]:
    """The lines of ``later`` in passages of at least ``passage`` bytes that ``earlier`` has too."""
    lines, ends = later.lines, np.cumsum(later.sizes)
    new, old = earlier.among(lines)
    # Lines that only one document has align with nothing.
    pairs = [(int(new[i]), int(old[j])) for i, j in patience_diff(lines[new].tolist(), earlier.lines[old].tolist())]
    shared: set[int] = set()
    first = 0
    for n in range(1, len(pairs) + 1):
        if n == len(pairs) or pairs[n] != (pairs[n - 1][0] + 1, pairs[n - 1][1] + 1):
            start = pairs[first][0]
            if ends[pairs[n - 1][0]] - ends[start] + later.sizes[start] >= passage:
                shared.update(range(pairs[first][0], pairs[n - 1][0] + 1))
            first = n
    places = earlier.places(later.runs)
    for i in np.flatnonzero(places >= 0).tolist():
        if i in shared:
            continue
        j = int(places[i])
        while i < len(lines) and j < len(earlier.lines) and lines[i] == earlier.lines[j]:
            shared.add(i)
            i, j = i + 1, j + 1
    return sorted(shared)


def delete_shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", passage: int = PASSAGE_BYTES,
                           keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (by default all) as a struct ``row``, with the remaining ``text``, ``n_lines`` and ``n_deleted``.

    Lines end at line feeds and at the marks ``. ! ?``; empty ones don't count. The earlier of two
    documents is the one with the smaller ``doc_id`` (null before all, equal
    ids by their order in the table); it stays whole unless it shares
    passages with still earlier ones. Null and empty texts stay as they are;
    a repeated row loses all its text if that has ``passage`` bytes.

    The input must give the same rows in the same order when read again, as files do."""
    numbered = docs.withColumns({"__node": F.monotonically_increasing_id()}).select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), F.col(text).alias("text"),
        F.col(doc_id).cast("bigint").alias("id"), F.col("__node").alias("node"))
    lines = materialize(numbered.select("node", "id", F.coalesce("text", F.lit("")).alias("text"))
                        .mapInArrow(_hash_lines, _LINES))
    runs = lines.select("node", "id", "lines", "sizes").mapInArrow(_list_runs(passage), "node bigint, id bigint, run bigint")
    firsts = materialize(runs.groupBy("run").agg(F.min(F.struct("id", "node")).alias("first"), F.count("*").alias("n"))
                         .where("n > 1").select("run", F.col("first.node").alias("earlier"), "n"))
    pairs = materialize(split_hot_join(runs.select("node", "run"), firsts, ["run"], "n")
                        .where("earlier <> node").select("node", "earlier").distinct())
    body = F.struct("lines", "sizes")
    # A document that very many others are compared with is sent in several copies, each to its share of them.
    copies = materialize(pairs.groupBy("earlier").agg(F.count("*").alias("n")).withColumn("copies", F.ceil(F.col("n") / PAIRS_PER_COPY)))
    placed = split_hot_join(pairs, copies, ["earlier"], "n").select("node", "earlier", F.pmod(F.xxhash64("node"), "copies").alias("copy"))
    old = copies.join(lines.select(F.col("node").alias("earlier"), body.alias("old")), "earlier").select(
        "earlier", "old", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)).alias("copy"))
    both = placed.join(lines.select("node", body.alias("new")), "node").join(old, ["earlier", "copy"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, earlier = None, None
        for batch in batches:
            nodes, lines = [], []
            for i, (node, name) in enumerate(zip(batch.column("node").to_pylist(), batch.column("earlier").to_pylist(), strict=True)):
                # The join leaves comparisons with the same document next to each other.
                if name != known:
                    known, earlier = name, _Earlier(batch.column("old")[i], passage)
                found = shared_lines(_Body(batch.column("new")[i], passage), earlier, passage)
                nodes += [node] * len(found)
                lines += found
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(lines, pa.int32())], ["node", "line"])

    deleted = (both.select("node", "earlier", "new", "old").mapInArrow(align, "node bigint, line int")
               .groupBy("node").agg(F.array_sort(F.collect_set("line")).alias("deleted")))
    start = lambda i: F.get("starts", i)
    cut = (lines.select("node", "starts", F.size("starts").alias("n_lines")).join(deleted, "node", "left")
           .select("node", "n_lines", F.coalesce(F.size("deleted"), F.lit(0)).alias("n_deleted"), F.transform(
               "deleted", lambda i: F.struct(start(i).cast("bigint").alias("start"), start(i + 1).cast("bigint").alias("end"))).alias("spans")))
    to_end = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.coalesce(
        s["end"], F.octet_length("text").cast("bigint")).alias("end")))
    return (numbered.join(cut, "node").withColumn("spans", to_end)
            .select("row", F.when(F.col("n_deleted") > 0, without_spans(F.col("text"), F.col("spans"))).otherwise(F.col("text")).alias("text"),
                    "n_lines", "n_deleted"))
