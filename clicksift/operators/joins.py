"""A lookup join that is safe when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, and in clickstreams
one UA or one feature value can hold a third of all rows. The lookup side
here carries, per key, how many rows of the big side have it (the grouping
that builds the lookup counts them at no extra cost). Keys holding more than
``1 / hot_share`` of all rows are hot. There are at most ``hot_share`` of
them, so they are broadcast and joined map-side. The other keys shuffle,
and none of them holds more than that share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 1_000


def split_hot_join(big: DataFrame, lookup: DataFrame, on: list[str], weight: str,
                   hot_share: int = DEFAULT_HOT_SHARE) -> DataFrame:
    """``big LEFT JOIN lookup USING (on)``, with hot keys broadcast.

    ``lookup`` has one row per key and a ``weight`` column with the number of
    ``big`` rows of that key; it is read twice, so pass a materialized one.
    The ``weight`` column is not part of the result."""
    stats = lookup.agg(F.sum(weight).alias("t"), F.max(weight).alias("m")).first()
    total, largest = stats["t"] or 0, stats["m"] or 0
    cut = total / hot_share
    if largest <= cut:
        return big.join(lookup.drop(weight), on, "left")
    hot = lookup.where(F.col(weight) > cut).drop(weight)
    cold = lookup.where(F.col(weight) <= cut).drop(weight)
    marked = big.join(F.broadcast(hot.withColumn("__hot", F.lit(True))), on, "left")
    matched = marked.where(F.col("__hot")).drop("__hot")
    rest = marked.where(F.col("__hot").isNull()).select(*big.columns).join(cold, on, "left")
    return matched.unionByName(rest)


# Largest key table shipped to every executor. UA keys average 70-100
# characters, about 150 bytes each in a broadcast hash table, so a million
# keys stay under 200 MB.
MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Mark a key table for broadcast after checking its size; beyond
    ``max_rows`` it is left to a shuffle join (with adaptive skew handling).
    Broadcasting the keys keeps the big side, hot keys included, in place."""
    small = keys.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(keys) if small else keys
