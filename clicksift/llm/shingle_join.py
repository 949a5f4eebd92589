"""Joining near-duplicate documents on the Jaccard similarity of their word n-grams.

The join is exact. It never compares all documents, and no more than once the
copies of one text:

1. Every block of documents deals its shingles by hash to ``parts``. A part
   counts in how many documents each occurs, and returns those that occur in
   more than one. All other shingles can only add to a document's size.
2. A document's shingles are ordered by rarity. Two sets as similar as asked
   share one of the first few (the prefix). Documents that share prefix
   shingles form a neighbourhood; most documents have none.
3. Equal sets are one from here on. Each neighbourhood is joined through a
   prefix tree (``prefix_tree``). One with more than ``NEIGHBOURHOOD`` sets is
   cut into groups, and every pair of groups is joined by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.llm.components import connected_components
from clicksift.llm.prefix_tree import link_similar
from clicksift.llm.words import BLANK_SEPARATED, Words, hashed_words, mix, runs_of
from clicksift.plans.workspace import materialize

SHINGLE_WORDS = 5
PERCENT = 75
DOCUMENTS_PER_PART = 4096
BLOCK_BYTES = 2 << 20
NEIGHBOURHOOD = 4000

_DEALT = "block bigint, part int, owners array<int>, shingles array<bigint>, nodes array<bigint>, sizes array<bigint>, marks array<bigint>"
_RETURNED = "block bigint, owners array<int>, shingles array<bigint>, nodes array<bigint>, sizes array<bigint>, marks array<bigint>"
_SETS = "node bigint, size bigint, mark bigint, prefix array<bigint>, shingles array<bigint>"

#: A shingle travels as 15 bits for its number of documents, so that rare ones sort first, and 48 of its hash.
_HASH_BITS = 48


def _distinct_shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document of a block, in document order: owners and hashes.

    A text with fewer than ``n`` words is one shingle, one without words has none."""
    document = words.documents()
    runs = runs_of(words.hashes, n)
    whole = document[:len(runs)] == document[n - 1:] if len(runs) else np.zeros(0, bool)
    owners, shingles = [document[:len(runs)][whole]], [runs[whole]]
    counts = np.diff(words.bounds)
    for few in range(1, n):
        short = np.flatnonzero(counts == few)
        if len(short):
            at = words.bounds[short][:, None] + np.arange(few)
            value = np.full(len(short), few, np.uint64)
            for column in words.hashes[at].T:
                value = mix(value + column)
            owners.append(short)
            shingles.append(value)
    owner, shingle = np.concatenate(owners), np.concatenate(shingles)
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    return owner[new], shingle[new]


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))


def _deal(parts: int, n: int):
    """Blocks of documents to shingles by part; part -1 lists the block's documents themselves."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            for words in hashed_words(batch.column("text"), BLANK_SEPARATED, block_bytes=BLOCK_BYTES):
                owner, shingle = _distinct_shingles(words, n)
                count = words.last - words.first
                sizes = np.bincount(owner, minlength=count)
                marks = np.zeros(count, np.uint64)
                np.add.at(marks, owner, mix(shingle + np.uint64(1)))
                part = (shingle % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                # One more row carries the documents; it has no shingles.
                ends = np.concatenate([bounds, bounds[-1:]])
                own = np.concatenate([np.zeros(parts + 1, np.int64), [count]])
                block = nodes[words.first]
                dealt = pa.RecordBatch.from_arrays([
                    pa.array(np.full(parts + 1, block), pa.int64()),
                    pa.array(np.concatenate([np.arange(parts), [block % parts]]), pa.int32()),
                    _lists(owner[order], ends, pa.int32()), _lists(shingle[order].view(np.int64), ends, pa.int64()),
                    _lists(nodes[words.first:words.last], own, pa.int64()), _lists(sizes, own, pa.int64()),
                    _lists(marks.view(np.int64), own, pa.int64())],
                    ["block", "part", "owners", "shingles", "nodes", "sizes", "marks"])
                # Without empty rows there are never more rows than shingles, however many parts there are.
                yield dealt.filter(pa.array((np.diff(ends) > 0) | (np.diff(own) > 0)))
    return deal


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and how many each row has."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def _count_part(table: pa.Table) -> pa.Table:
    """Shingles that occur in several documents, marked with that number, back to their blocks."""
    shingles, lengths = _flat(table["shingles"])
    owners, _ = _flat(table["owners"])
    _, number, documents = np.unique(shingles, return_inverse=True, return_counts=True)
    documents = documents[number]
    repeated = documents > 1
    row = np.repeat(np.arange(len(lengths)), lengths)[repeated]
    kept = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(lengths)))])
    low = shingles[repeated].view(np.uint64) >> np.uint64(64 - _HASH_BITS)
    value = (np.minimum(documents[repeated], 32767).astype(np.uint64) << np.uint64(_HASH_BITS)) | low
    returned = pa.table([table["block"], _lists(owners[repeated], kept, pa.int32()), _lists(value.view(np.int64), kept, pa.int64()),
                         table["nodes"], table["sizes"], table["marks"]],
                        ["block", "owners", "shingles", "nodes", "sizes", "marks"])
    return returned.filter(pa.array((np.diff(kept) > 0) | (_flat(table["nodes"])[1] > 0)))


def _sets_of_block(percent: int):
    def gather(table: pa.Table) -> pa.Table:
        """The documents of a block: size, mark of the whole set, prefix and repeated shingles."""
        nodes, _ = _flat(table["nodes"])
        sizes, _ = _flat(table["sizes"])
        marks, _ = _flat(table["marks"])
        owners, _ = _flat(table["owners"])
        shingles, _ = _flat(table["shingles"])
        order = np.lexsort((shingles, owners))
        owners, shingles = owners[order], shingles[order]
        counts = np.bincount(owners, minlength=len(nodes))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        # Sets that link share at least percent of the larger one; all shingles found once come first.
        prefix = sizes - -(-percent * sizes // 100) + 1 - (sizes - counts)
        prefix = np.clip(prefix, 0, counts)
        rank = np.arange(len(owners)) - bounds[owners]
        near = prefix[owners] > 0
        first = rank < prefix[owners]
        return pa.table([
            pa.array(nodes), pa.array(sizes), pa.array(marks),
            _lists(shingles[first], np.concatenate([[0], np.cumsum(prefix)]), pa.int64()),
            _lists(shingles[near], np.concatenate([[0], np.cumsum(np.where(prefix > 0, counts, 0))]), pa.int64())],
            ["node", "size", "mark", "prefix", "shingles"])
    return gather


def _join_bucket(percent: int):
    def join(table: pa.Table) -> pa.Table:
        """Links of each document to the first of its class, for all neighbourhoods in a bucket."""
        shingles, lengths = _flat(table["shingles"])
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        nodes, sizes = table["node"].to_numpy(), table["size"].to_numpy()
        groups: dict[tuple[int, int, int], list[int]] = {}
        for i, key in enumerate(zip(*(table[c].to_pylist() for c in ("component", "one", "two")), strict=True)):
            groups.setdefault(key, []).append(i)
        found: list[tuple[int, int]] = []
        for rows in groups.values():
            rows.sort(key=lambda i: nodes[i])
            classes = link_similar([shingles[bounds[i]:bounds[i + 1]] for i in rows], [int(sizes[i]) for i in rows], percent)
            found += [(nodes[i], nodes[rows[c]]) for i, c in zip(rows, classes, strict=True) if rows[c] != i]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return join


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                      percent: int = PERCENT, neighbourhood: int = NEIGHBOURHOOD, keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (by default all) as a struct ``row``, with the text's number of distinct shingles and its class.

    Documents link when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    ``doc_id`` reachable by links, and ``first_row`` marks one row with it in each class.
    Words stand between blanks; A-Z count as a-z. Texts with fewer words are
    one shingle. Null and empty texts have no shingles and link with nothing.
    Repeated rows are documents of their own that link with each other; ids may repeat or be null.

    The input must give the same rows in the same order when read again, as files do."""
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), F.col(doc_id).alias("id"),
                           F.coalesce(F.col(text), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("node"))
    parts = max(8, docs.count() // DOCUMENTS_PER_PART)
    dealt = numbered.select("node", "text").mapInArrow(_deal(parts, words), _DEALT)
    returned = dealt.groupBy("part").applyInArrow(_count_part, _RETURNED)
    sets = materialize(returned.groupBy("block").applyInArrow(_sets_of_block(percent), _SETS))

    same = ["size", "mark"]
    equal = sets.where("size > 0").groupBy(*same).agg(F.min("node").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = materialize(sets.select("node", *same).join(equal, same).where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    single = sets.where("size(prefix) > 0").join(copies.select(F.col("a").alias("node")), "node", "left_anti")

    shared = single.select("node", F.explode("prefix").alias("shingle"))
    firsts = shared.groupBy("shingle").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = connected_components(shared.join(firsts, "shingle").select(F.col("node").alias("a"), F.col("first").alias("b")))
    near = materialize(near.unionByName(near.select(F.col("component").alias("node"), "component").distinct()))
    groups = near.groupBy("component").agg(F.ceil(F.count("*") / neighbourhood).cast("int").alias("groups"))
    own = F.pmod(F.xxhash64("node"), F.col("groups")).cast("int")
    members = (single.select("node", "size", "shingles").join(near.join(groups, "component"), "node")
               .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
               .select("node", "size", "shingles", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")))
    links = (members.withColumn("bucket", F.pmod(F.xxhash64("component", "one", "two"), F.lit(parts)))
             .groupBy("bucket").applyInArrow(_join_bucket(percent), "a bigint, b bigint"))
    classes = connected_components(links.unionByName(copies))

    placed = (numbered.drop("text").join(sets.select("node", "size"), "node").join(classes, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = placed.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("smallest"))
    return placed.join(smallest, "component").select(
        "row", F.col("size").alias("n_shingles"), F.col("smallest.id").alias("component_id"),
        (F.col("node") == F.col("smallest.node")).alias("first_row"))
