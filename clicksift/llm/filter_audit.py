"""How filters interact: what each one removes, in every order of applying them.

A document's outcome is the mask of the filters that it fails. Spark counts the
masks of every part, at most ``2 ** filters`` rows a part. A count-weighted
decision diagram then holds them: each level tests one filter, equal branches
are one node, and a node weighs as much as the documents below it. Swapping two
adjacent levels turns the diagram into that of another order, and a sequence of
such swaps leads through all orders. In each, the path on which every filter
passes gives the steps: what leaves it at a level is removed there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: All orders are listed, so their number bounds the filters: 7 have 5,040 orders.
MAX_FILTERS = 7


def level_swaps(n: int) -> Iterator[int]:
    """Upper levels of adjacent swaps that lead through all orders of ``n`` levels, each once."""
    if n < 2:
        return
    upwards, downwards = range(n - 2, -1, -1), range(n - 1)
    # The last level travels to the top and back; between its journeys the others change once.
    yield from upwards
    on_top = True
    for level in level_swaps(n - 1):
        yield level + on_top
        yield from downwards if on_top else upwards
        on_top = not on_top


class Diagram:
    """The masks of one part, as levels of nodes.

    A node is a pair: the node of the next level if the filter passes, and that
    if it fails. ``weights`` has one vector of counts per node; the last level
    holds the counts alone."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        self.levels: list[list[tuple[int, int]]] = [[] for _ in range(filters)]
        self.weights: list[list[tuple[int, ...]]] = [[] for _ in range(filters + 1)]
        nothing = (0,) * len(next(iter(counts.values())))
        known: list[dict] = [{} for _ in range(filters + 1)]

        def node(level: int, mask: int) -> int:
            if level < filters:
                return self._node(level, known[level], (node(level + 1, mask), node(level + 1, mask | 1 << level)))
            weight = counts.get(mask, nothing)
            if weight not in known[level]:
                known[level][weight] = len(known[level])
                self.weights[level].append(weight)
            return known[level][weight]

        node(0, 0)

    def _node(self, level: int, known: dict[tuple[int, int], int], pair: tuple[int, int]) -> int:
        if pair not in known:
            known[pair] = len(known)
            self.levels[level].append(pair)
            below = self.weights[level + 1]
            self.weights[level].append(tuple(p + f for p, f in zip(below[pair[0]], below[pair[1]], strict=True)))
        return known[pair]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one. Only the nodes of these two change."""
        below, known = self.levels[level + 1], {}
        self.levels[level + 1], self.weights[level + 1] = [], []
        self.levels[level] = [tuple(self._node(level + 1, known, (below[passed][outcome], below[failed][outcome]))
                                    for outcome in (0, 1)) for passed, failed in self.levels[level]]
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with the counts that it keeps and removes on the all-pass path."""
        at = 0
        for level, tested in enumerate(self.order):
            passed, failed = self.levels[level][at]
            yield tested, self.weights[level + 1][passed], self.weights[level + 1][failed]
            at = passed


def _all_orders(part, counts: dict[int, tuple[int, ...]], names: list[str]) -> list[tuple]:
    """The steps of every order for one part."""
    diagram = Diagram(counts, len(names))
    runs = [(tuple(diagram.order), list(diagram.steps()))]
    for level in level_swaps(len(names)):
        diagram.swap(level)
        runs.append((tuple(diagram.order), list(diagram.steps())))
    fails, only, total = {}, {}, dict.fromkeys(range(len(names)), 0)
    for order, steps in runs:
        # Coming first, a filter removes all that fail it; coming last, those that fail no other.
        fails[order[0]], only[order[-1]] = steps[0][2][0], steps[-1][2][0]
        for tested, _, removed in steps:
            total[tested] += removed[0]
    return [(part, "".join(names[f] for f in order), i, kept[0], removed[0], fails[f] - removed[0], only[f], *removed[1:], total[f])
            for order, steps in sorted(runs) for i, (f, kept, removed) in enumerate(steps, 1)]


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, with what the step's filter does there.

    ``failures`` maps a filter's name to its failure condition, ``losses`` a
    column name to documents whose removal is counted in it. Columns: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing the filter, but
    removed before), ``unique_fails`` (failing no other filter), the losses, and
    ``shapley``, what the filter removes in all orders together.

    A null condition counts as passed, a null part as the empty string. Repeated
    rows count each; without rows there are no parts."""
    names = list(failures)
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters, got {len(names)}")
    mask = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    marked = docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"),
                         *[condition.alias(f"loss{i}") for i, condition in enumerate(losses.values())])
    counted = marked.groupBy("part", "mask").agg(
        F.array(F.count("*"), *[F.count_if(f"loss{i}") for i in range(len(losses))]).alias("counts"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "counts")).alias("masks"))
    columns = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                steps = _all_orders(row["part"], {m["mask"]: tuple(m["counts"]) for m in row["masks"]}, names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*steps, strict=True), kinds, strict=True)],
                    ["part", "filter_order", "step", *columns])

    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(columns)]
    return parts.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in columns))


def words_of(text: Column) -> Column:
    """The words of ``text``: maximal runs without blanks, tabs and line breaks."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def repeats_earlier(docs: DataFrame, key: str = "doc_id", digest: str = "digest") -> DataFrame:
    """``docs`` with ``repeated``: whether a row with a smaller key has the same digest.

    The join back is by key and digest, so that a text with very many copies
    stays spread. Rows without a key repeat nothing."""
    first = docs.groupBy(digest).agg(F.min(key).alias(key)).withColumn("first", F.lit(True))
    return docs.join(first, [key, digest], "left").select(
        *[docs[c] for c in docs.columns], (F.col("first").isNull() & docs[key].isNotNull()).alias("repeated"))
