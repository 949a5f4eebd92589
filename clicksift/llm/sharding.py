"""Consistent-hash sharding with bounded loads.

Each shard stands at ``VIRTUAL_NODES`` points of a ring of ``RING_POINTS``
points, and each key at one. A key belongs to the next shard clockwise. A
shard takes keys only up to its capacity; those beyond it walk on to the next
shard with room. So the loads are balanced by construction, and a key moves
only when its own shard or one before it on the walk changes.

Where keys overflow depends only on how many keys stand at each point. That
histogram never has more than ``RING_POINTS`` rows, so the walk runs on it;
documents then find their place by their point and their rank at the point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicksift.plans.workspace import materialize

RING_POINTS = 1 << 16
VIRTUAL_NODES = 256
#: Walk steps planned at once; after them the histogram is written and read again.
STEPS_PER_PLAN = 8


def ring(spark: SparkSession, shards: int, points: int = RING_POINTS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """For each ``point`` of the ring, the ``walk``: all shards in clockwise order from there."""
    nodes = (spark.range(shards * virtual_nodes, numPartitions=1)
             .select((F.col("id") % shards).cast("int").alias("shard"), (F.col("id") / shards).cast("long").alias("copy"))
             .select("shard", F.pmod(F.xxhash64(F.lit("node"), "shard", "copy"), F.lit(points)).alias("node")))
    grid = (spark.range(points, numPartitions=1)
            .select(F.col("id").alias("point"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    stands = nodes.select(F.col("node").alias("point"), "shard", F.col("node").alias("at")).distinct()
    own = Window.partitionBy("shard")
    onwards = own.orderBy(F.desc("point")).rowsBetween(Window.unboundedPreceding, 0)
    following = F.coalesce(F.min("at").over(onwards), F.min("at").over(own) + points)
    return (grid.join(F.broadcast(stands), ["point", "shard"], "left")
            .select("point", F.struct((following - F.col("point")).alias("ahead"), "shard").alias("next"))
            .groupBy("point").agg(F.array_sort(F.collect_list("next"))["shard"].alias("walk")))


def _arrived_before() -> Column:
    """The keys that came to a run's shard before the run."""
    earlier = Window.partitionBy("shard").orderBy("step", "point", "low").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("count").over(earlier), F.lit(0))


def _walk(runs: DataFrame, shards: int, capacity: Column) -> DataFrame:
    """One step: each shard keeps the runs that arrived first up to its capacity; the rest go on."""
    kept = F.least(F.col("count"), F.greatest(capacity - _arrived_before(), F.lit(0)))
    moved = F.col("step") + 1
    part = lambda step, low, count: F.struct(step.cast("int").alias("step"), low.alias("low"), count.alias("count"))
    return (runs.withColumn("kept", kept)
            .select("point", "walk", F.explode(F.array(
                part(F.col("step"), F.col("low"), F.col("kept")),
                part(moved, F.col("low") + F.col("kept"), F.col("count") - F.col("kept")))).alias("run"))
            .select("point", "walk", "run.*").where("count > 0")
            .withColumn("shard", F.element_at("walk", F.least(F.col("step"), F.lit(shards - 1)) + 1)))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", slack: float = 0.0,
                  points: int = RING_POINTS, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``docs`` as a struct ``row``, with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    A shard's capacity is its equal share of the rows times ``1 + slack``.
    Without slack the shards' row counts differ by one at most; with slack
    fewer keys leave their own shard, so that fewer move when ``shards``
    changes. Null is a key like any other, and rows with equal keys stand at
    one point of the ring, so keys should be nearly unique."""
    spark = docs.sparkSession
    hashed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(F.col(key)).alias("hash"))
    point = F.pmod("hash", F.lit(points)).alias("point")
    counts = hashed.select(point).groupBy("point").agg(F.count("*").alias("count"))
    runs = materialize(counts.join(ring(spark, shards, points, virtual_nodes), "point")
                       .select("point", "walk", F.lit(0).alias("step"), F.lit(0).cast("long").alias("low"), "count",
                               F.col("walk")[0].alias("shard")))
    total = runs.agg(F.sum("count")).first()[0] or 0
    share = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    for step in range(shards):
        runs = _walk(runs, shards, F.ceil(share * (1 + slack)))
        if step % STEPS_PER_PLAN == STEPS_PER_PLAN - 1:
            runs = materialize(runs)
    places = runs.select("point", "shard", "low", (F.col("low") + F.col("count")).alias("high"),
                         _arrived_before().alias("from"))
    ranked = hashed.select("row", point, (F.row_number().over(Window.partitionBy(point).orderBy("hash")) - 1).alias("rank"))
    return (ranked.join(F.broadcast(places), (ranked["point"] == places["point"])
                        & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
            .select("row", "shard", (F.col("from") + F.col("rank") - F.col("low")).alias("slot")))
