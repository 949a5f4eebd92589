"""Approximate search for the vectors with the largest inner products.

Vectors are parted by length into bands, so that a very long one cannot blur
the differences between short ones. Each band is spread over shards of about
``SHARD_VECTORS`` by hash, and each shard gets a graph of its own (``vector_graph``). Blocks of queries travel
to every shard, shards stay where they are, and the best results over all shards are kept. What is moved
is the queries times the number of shards; so shards are as large as a task can hold.
Equal vectors are one point of a graph, which carries as many of their ids as
a result can hold. One more coordinate gives all vectors of a shard the same length, so
that the nearest vectors are those with the largest inner products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.llm.vector_graph import build, search
from clicksift.plans.workspace import materialize

SHARD_VECTORS = 50_000
QUERY_BLOCK = 20_000
#: The longest vectors of a band are up to this many times as long as its shortest.
BAND_WIDTH = 16


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, dim)


def _band(vector: Column) -> Column:
    """The number of a vector's band; vectors of about length 1 are in the middle of band 0."""
    largest = F.array_max(F.transform(vector, F.abs))
    square = F.aggregate(vector, F.lit(0.0), lambda s, x: s + (x / largest) * (x / largest))
    return F.round((F.log(largest) + F.log(square) / 2) / float(np.log(BAND_WIDTH))).cast("int")


def _directions(vectors: np.ndarray) -> np.ndarray:
    """Each vector with length 1."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    """The vectors, scaled so that the longest has length 1, with a coordinate that gives all that length."""
    vectors = vectors / np.abs(vectors).max()
    vectors = vectors / np.linalg.norm(vectors, axis=1).max()
    rest = np.sqrt(np.maximum(1 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
                    shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """For each row where ``queries`` holds, its ``k`` best other rows found.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; equal scores are ranked by id. Null and zero
    vectors, and those with null or non-finite components, neither search nor
    are found. Vectors of different lengths don't meet. Rows with null ids are
    left out; rows with equal ids count as one row."""
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & usable(F.col("v")))
    rows = rows.withColumn("dim", F.size("v"))
    sizes = {r["band"]: r["count"] for r in rows.groupBy(_band(F.col("v")).alias("band")).count().collect()} or {0: 0}
    shards = {band: max(1, -(-n // shard_vectors)) for band, n in sizes.items()}
    shards_of = F.create_map(*[F.lit(x) for pair in shards.items() for x in pair])

    def merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The smallest ids of equal vectors of a batch, so that none is shuffled more often than a result needs."""
        for batch in batches:
            kept: dict[bytes, list[int]] = {}
            ids = batch.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            data = [np.asarray(v, float).tobytes() for v in batch.column("v").to_pylist()]
            for i in order:
                own = kept.setdefault(data[i], [])
                if len(own) <= k and (not own or own[-1] != ids[i]):
                    own.append(int(ids[i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([np.frombuffer(v) for v in kept], pa.list_(pa.float64())), pa.array(list(kept.values()), pa.list_(pa.int64()))],
                ["v", "ids"])

    def index(table: pa.Table) -> pa.Table:
        dim = table["dim"][0].as_py()
        order = np.random.default_rng(7).permutation(len(table))
        table = table.take(pa.array(order))
        graph, entry = build(_lengthened(_matrix(table["v"], dim)))
        return pa.table([table["dim"][:1], table["band"][:1], table["shard"][:1], pa.array([entry], pa.int32()), pa.array([graph.ravel()], pa.list_(pa.int32())),
                         pa.array([_matrix(table["v"], dim).ravel()], pa.list_(pa.float64())),
                         pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))], ["dim", "band", "shard", "entry", "graph", "points", "ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                dim, entry = row["dim"][0].as_py(), row["entry"][0].as_py()
                points, asked = (row[c].flatten().to_numpy().reshape(-1, dim) for c in ("points", "asked"))
                graph = row["graph"].flatten().to_numpy().reshape(len(points), -1).astype(np.int64)
                names, ids = row["askers"].flatten().to_numpy(), row["ids"][0].as_py()
                extended, wanted = _lengthened(points), np.column_stack([_directions(asked), np.zeros(len(asked))]).astype(np.float32)
                out: list[tuple[int, int, float]] = []
                for at in range(0, len(asked), 256):
                    found = search(extended, graph, entry, wanted[at:at + 256], beam=max(8 * k, 64))
                    score = np.where(found >= 0, np.einsum("qrd,qd->qr", points[found], asked[at:at + 256]), -np.inf)
                    best = np.argsort(-score, axis=1, kind="stable")[:, :k + 1]
                    for q in range(len(found)):
                        out += [(names[at + q], other, score[q, b]) for b in best[q] if found[q, b] >= 0
                                for other in ids[found[q, b]] if other != names[at + q]]
                query, other, score = zip(*out, strict=True) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(other, pa.int64()), pa.array(score, pa.float64())],
                                                 ["query_id", "vec_id", "score"])

    distinct = (rows.select("id", "v").mapInArrow(merge_equal, "v array<double>, ids array<bigint>").groupBy("v")
                .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids"))
                .withColumns({"dim": F.size("v"), "band": _band(F.col("v"))})
                .withColumn("shard", F.pmod(F.xxhash64("v"), shards_of[F.col("band")])))
    indexes = materialize(distinct.groupBy("dim", "band", "shard").applyInArrow(
        index, "dim int, band int, shard bigint, entry int, graph array<int>, points array<double>, ids array<array<bigint>>"))
    blocks = max(1, -(-sum(sizes.values()) // (20 * QUERY_BLOCK)))
    asked = (rows.where("asks").dropDuplicates(["id"]).groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("id", "v")).alias("q"))
             .select("dim", F.col("q.id").alias("askers"), F.flatten("q.v").alias("asked")))
    # One row of names per shard, without its vectors.
    home, tasks = ["dim", "band", "shard"], 2 * sum(shards.values())
    sent = asked.join(F.broadcast(indexes.select(*home)), "dim").repartition(tasks, *home)
    pairs = sent.join(indexes.repartition(tasks, *home), home)
    found = pairs.mapInArrow(ask, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
