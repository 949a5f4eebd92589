"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.plans.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links`` (a, b) but the smallest ones.

    Large-star and small-star steps take turns: each node hands its larger,
    then its smaller neighbours to the smallest neighbour it knows, until
    every component is a star. The number of rounds grows with the logarithm
    of the graph's size, and the number of links never grows. Links of a node to
    itself and null ends are ignored."""
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = (both.join(smallest, "node").where("near > node")
                 .select(F.col("near").alias("node"), F.col("least").alias("near")).distinct())
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = (large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("near")), F.struct(F.col("near").alias("node"), F.col("least").alias("near"))))
            .alias("e")).select("e.*").where("node <> near").distinct())
        edges = materialize(small)
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first()
        if found == state:
            return edges.withColumnRenamed("near", "component")
        state = found
