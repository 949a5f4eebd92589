"""Visitors who request pages faster than a person could, reported while they do.

Spark counts each visitor's hits in every clock minute as state. As soon as a
count passes the limit it is written, and again whenever it grows. Counts never
fall, so the largest one written is the current one, and a batch that is
written twice after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicksift.operators.agents import exclude_bot_traffic
from clicksift.plans.workspace import materialize
from clicksift.streaming.sessions import LATENESS_SECONDS

FAST_SCHEMA = "visitor_id string, minute timestamp, n_hits bigint"


def hits_per_minute(hits: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Hits of each visitor in each clock minute, in a batch or stream of canonical hits.

    Hits without a visitor id are left out. Rows that agree in all columns are one
    hit; a stream remembers 8 bytes, the visitor and the time of each until the
    watermark has passed it."""
    # A hash skips nulls, so it also takes in which columns are null.
    row = F.xxhash64(*hits.columns, *[F.isnull(c) for c in hits.columns])
    once = (hits.where(F.col("visitor_id").isNotNull()).select("visitor_id", "ts", row.alias("row"))
            .withWatermark("ts", f"{lateness_seconds} seconds").dropDuplicates(["visitor_id", "ts", "row"]))
    return once.groupBy("visitor_id", F.window("ts", "1 minute")).agg(F.count("*").alias("n_hits")).select(
        "visitor_id", F.col("window.start").alias("minute"), "n_hits")


def stream_fast_visitors(hits: DataFrame, known_keys: DataFrame, sink: str, checkpoint: str, max_hits: int = 20,
                         lateness_seconds: int = LATENESS_SECONDS, available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Report each minute in which an unregistered visitor has more than ``max_hits`` hits.

    The registry keys are read once, at the start. :func:`fast_visitors` reads the reports."""
    hits.sparkSession.createDataFrame([], FAST_SCHEMA).write.mode("ignore").parquet(sink)
    counts = hits_per_minute(exclude_bot_traffic(hits, materialize(known_keys), "useragent"), lateness_seconds)

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("n_hits") > max_hits).write.mode("append").parquet(sink)

    writer = counts.writeStream.outputMode("update").foreachBatch(report).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def fast_visitors(spark: SparkSession, sink: str) -> DataFrame:
    """One row per reported visitor and minute, with the hits counted so far."""
    return spark.read.schema(FAST_SCHEMA).parquet(sink).groupBy("visitor_id", "minute").agg(F.max("n_hits").alias("n_hits"))
