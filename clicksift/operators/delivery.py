"""Delivery quality of the hit tables: repeated deliveries and late arrival.

Collectors re-send hits and deliver some of them late. Reports that count
rows count repeats, and streaming jobs need a lateness that covers the real
delays; these two reports measure both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.sources.hits import utc_day

# Deliveries that one task groups by hit id; nearly every one is a group of its own.
DELIVERIES_PER_TASK = 250_000


def resent_hits(hits: DataFrame, deliveries_per_task: int = DELIVERIES_PER_TASK) -> DataFrame:
    """Per site and hit id delivered more than once: how many deliveries,
    how many of them differ in ingest time, and the delay between the first
    and the last delivery. Input: ``site, event_id, ingest_ts`` rows.

    The number of tasks grows with that of deliveries, so the memory of each doesn't."""
    tasks = hits.count() // deliveries_per_task + 1
    dealt = hits.select("site", F.col("event_id").alias("hit_id"), "ingest_ts").repartition(tasks, "site", "hit_id")
    per_hit = dealt.groupBy("site", "hit_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("ingest_ts").alias("distinct_ingests"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"))
    delay = (F.unix_micros("last_ingest") - F.unix_micros("first_ingest")) / F.lit(1_000_000.0)
    return (per_hit.where(F.col("deliveries") > 1)
            .select("site", "hit_id", "deliveries", "distinct_ingests", "first_ingest", "last_ingest",
                    delay.alias("resend_delay_seconds")))


def arrival_lateness(hits: DataFrame, late_seconds: int = 3600, accuracy: int = 10_000) -> DataFrame:
    """Per site and UTC event day: hits, hits arriving more than
    ``late_seconds`` after their event time, and sketch quantiles (median,
    90th, 99th percentile) and the maximum of the arrival delay in seconds.
    Input: ``site, ts, ingest_ts`` rows."""
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    rows = hits.select("site", utc_day(F.col("ts")).alias("day"), delay.alias("delay"))
    agg = rows.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("delay") > late_seconds).alias("late_hits"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("delay").alias("max_delay_seconds"))
    return agg.select("site", "day", "hits", "late_hits",
                      F.col("q")[0].alias("p50_delay_seconds"), F.col("q")[1].alias("p90_delay_seconds"),
                      F.col("q")[2].alias("p99_delay_seconds"), "max_delay_seconds")
