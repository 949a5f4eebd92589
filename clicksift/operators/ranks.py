"""Exact ranks and quantiles without a single-partition window.

A window ordered over a whole column runs in one task. Here values are first
reduced to ``(key, value, count)``; each key's values are cut into ordered
buckets at approximate quantile edges; every bucket gets the total count of
the buckets before it from a small table; and a window partitioned by
``(key, bucket)`` adds the running count inside the bucket. The edges only
balance the work: the cumulative counts are exact.

With few keys, such as the features of a model, the edges turn into a
binary-search ``CASE`` expression. With more than ``MAX_KEYS`` they stay a table
that is joined to the values. The ranks are the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.plans.workspace import materialize

MAX_BUCKETS = 256
# Values per window partition that one task sorts comfortably.
ROWS_PER_BUCKET = 2_000_000
MAX_KEYS = 1_000


def _search(value: Column, edges: list, lo: int, hi: int) -> Column:
    # Smallest i in [lo, hi] with value <= edges[i]; hi means "after all".
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value <= F.lit(edges[mid]), _search(value, edges, lo, mid)).otherwise(
        _search(value, edges, mid + 1, hi))


def _bucket_expr(key: Column, value: Column, edges_by_key: dict) -> Column:
    expr = None
    for k, edges in edges_by_key.items():
        branch = _search(value, edges, 0, len(edges))
        cond = key == F.lit(k)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def value_counts(long: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value, cnt``: how often each value occurs per key."""
    return long.groupBy(key, value).agg(F.count(F.lit(1)).alias("cnt"))


def cumulative_counts(counts: DataFrame, key: str, value: str, buckets: int | None = None,
                      order: list[str] | None = None) -> DataFrame:
    """Add ``cum_le`` (rows of the key ordered at or before this row) and
    ``n`` (rows of the key) to ``key, value, cnt`` rows. ``order`` breaks
    ties among rows with equal values, so each row then gets its own
    position; without it, values must be distinct per key.

    ``buckets`` per key defaults to one per ~2 million rows of the largest key (at most 256);
    a single bucket needs no edges at all."""
    # The counts are read more than once (size, edges, ranks): compute them once.
    counts = materialize(counts)
    sizes = counts.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).agg(
        F.max("rows").alias("largest"), F.count(F.lit(1)).alias("keys")).first()
    if buckets is None:
        buckets = int(min(MAX_BUCKETS, max(1, -(-(sizes["largest"] or 0) // ROWS_PER_BUCKET))))
    if buckets == 1:
        with_bucket = counts.withColumn("__b", F.lit(0))
    else:
        edges = counts.groupBy(key).agg(
            F.array_distinct(F.percentile_approx(value, [i / buckets for i in range(1, buckets)], 10_000)).alias("__edges"))
        if sizes["keys"] <= MAX_KEYS:
            edges_by_key = {r[key]: sorted(r["__edges"] or []) for r in edges.collect()}
            with_bucket = counts.withColumn("__b", _bucket_expr(F.col(key), F.col(value), edges_by_key))
        else:
            below = F.size(F.filter("__edges", lambda e: e < F.col(value)))
            with_bucket = counts.join(edges, key).withColumn("__b", below).drop("__edges")
    totals = with_bucket.groupBy(key, "__b").agg(F.sum("cnt").alias("__t"))
    w = Window.partitionBy(key).orderBy("__b")
    offsets = (totals
               .withColumn("__off", F.coalesce(F.sum("__t").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0)))
               .withColumn("n", F.sum("__t").over(Window.partitionBy(key)))
               .select(key, "__b", "__off", "n"))
    # Keys x buckets rows at most: a size known before the join.
    few = sizes["keys"] <= MAX_KEYS
    joined = with_bucket.join(F.broadcast(offsets) if few else offsets, [key, "__b"])
    w_in = (Window.partitionBy(key, "__b").orderBy(value, *(order or []))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.withColumn("cum_le", F.col("__off") + F.sum("cnt").over(w_in))
            .drop("__b", "__off"))


def quantiles_from_counts(ranked: DataFrame, key: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation: the p-quantile is the value
    at 0-based position ``p * (n - 1)`` of the sorted values. Output
    ``key, p, q``; a handful of rows per key."""
    p = F.explode(F.array(*[F.lit(float(x)) for x in probs])).alias("p")
    pos = F.col("p") * (F.col("n") - 1)
    lo, hi = F.floor(pos), F.ceil(pos)
    first = F.col("cum_le") - F.col("cnt")

    def covers(r: Column) -> Column:
        return (first <= r) & (r < F.col("cum_le"))

    rows = (ranked.select(key, value, "cnt", "cum_le", "n", p)
            .where(covers(lo) | covers(hi))
            .select(key, "p", pos.alias("pos"), lo.alias("lo"),
                    F.when(covers(lo), F.col(value)).alias("v_lo"),
                    F.when(covers(hi), F.col(value)).alias("v_hi")))
    agg = rows.groupBy(key, "p").agg(F.first("pos").alias("pos"), F.first("lo").alias("lo"),
                                     F.max("v_lo").alias("v_lo"), F.max("v_hi").alias("v_hi"))
    q = F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    return agg.select(key, "p", q.alias("q"))


def exact_quantiles(long: DataFrame, key: str, value: str, probs: list[float],
                    buckets: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``key``."""
    ranked = cumulative_counts(value_counts(long, key, value), key, value, buckets)
    return quantiles_from_counts(ranked, key, value, probs)


def approx_quantiles(long: DataFrame, key: str, value: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: each is a value of the input
    whose rank is within ``n / accuracy`` of ``p * n``."""
    agg = long.groupBy(key).agg(F.percentile_approx(value, [float(x) for x in probs], accuracy).alias("qs"))
    return agg.select(key, F.posexplode("qs").alias("i", "q")).select(
        key, F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("i") + 1).alias("p"), "q")
