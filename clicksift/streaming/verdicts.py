"""Streaming classification: a verdict for every arriving hit, and
discovery of new bots as hits arrive.

Both run as ``foreachBatch`` streams, and Spark repeats a batch that a crash
interrupted. The signature catalogue and the registry are read once when the
stream starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicksift.functions.useragent import ua_key
from clicksift.operators.classify import VERDICT_COLUMNS, builtin_detectors, classify, classify_rows
from clicksift.plans.workspace import materialize
from clicksift.sources.tables import filesystem

HIT_VERDICT_SCHEMA = T.StructType([
    T.StructField("hit_id", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("useragent", T.StringType()), T.StructField("is_bot", T.BooleanType()),
    T.StructField("votes", T.IntegerType()), T.StructField("detected_by", T.StringType()),
    T.StructField("category", T.StringType())])

NEW_BOT_SCHEMA = T.StructType([
    T.StructField("ua_key", T.StringType()), T.StructField("User_agent", T.StringType()),
    T.StructField("is_bot", T.BooleanType()), T.StructField("category", T.StringType()),
    T.StructField("first_seen", T.TimestampType())])


def _start(stream: DataFrame, handler, checkpoint: str, output_mode: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _whole_outputs(spark: SparkSession, folders: str) -> list[str]:
    """Those of the folders matching ``folders`` that Spark has marked as completely written."""
    fs, marks = filesystem(spark, f"{folders}/_SUCCESS")
    return [str(mark.getPath().getParent()) for mark in fs.globStatus(marks) or []]


def stream_classify_hits(hits: DataFrame, rules: DataFrame, sink: str, checkpoint: str, min_votes: int = 1,
                         ua_col: str = "useragent", available_now: bool = False,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append ``hit_id, timestamp, useragent`` plus the verdict of every
    arriving hit to ``sink``. Each batch classifies its distinct UA strings
    once and joins the verdicts back.

    Every try at a batch writes to a new folder below that of the batch. A batch
    with a whole output isn't written again, and :func:`classified_hits` reads
    whole outputs only."""
    detectors, categorizer = builtin_detectors(rules)
    rows = hits.select("hit_id", "timestamp", F.col(ua_col).alias("useragent"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _whole_outputs(batch.sparkSession, f"{sink}/{batch_id}/*"):
            out = classify_rows(batch, "useragent", min_votes=min_votes, detectors=detectors,
                                categorizer=categorizer)
            out.select("hit_id", "timestamp", "useragent", *VERDICT_COLUMNS).write.parquet(f"{sink}/{batch_id}/{uuid.uuid4().hex}")

    return _start(rows, handle, checkpoint, "append", available_now, processing_time)


def classified_hits(spark: SparkSession, sink: str) -> DataFrame:
    """Every hit verdict so far, each once."""
    outputs = _whole_outputs(spark, f"{sink}/*/*")
    return spark.read.schema(HIT_VERDICT_SCHEMA).parquet(*outputs) if outputs else spark.createDataFrame([], HIT_VERDICT_SCHEMA)


def stream_new_bots(hits: DataFrame, known_keys: DataFrame, rules: DataFrame, sink: str, checkpoint: str,
                    min_votes: int = 1, available_now: bool = False,
                    processing_time: str | None = None) -> StreamingQuery:
    """Discover new bots as hits arrive (``useragent`` and ``timestamp``
    columns). A stateful aggregate keeps, per UA key outside the registry,
    its smallest spelling and first time seen; every batch classifies the
    keys whose entry changed and appends them to ``sink``. :func:`new_bots` reads
    the latest entry of each key. The registry is read once, at the start."""
    detectors, categorizer = builtin_detectors(rules)
    keyed = (hits.where(F.col("useragent").isNotNull())
             .select(ua_key(F.col("useragent")).alias("ua_key"), "useragent", "timestamp")
             .where(F.col("ua_key") != ""))
    new = keyed.join(materialize(known_keys.select("ua_key")), "ua_key", "left_anti")
    latest = new.groupBy("ua_key").agg(F.min("useragent").alias("User_agent"),
                                       F.min("timestamp").alias("first_seen"))

    hits.sparkSession.createDataFrame([], NEW_BOT_SCHEMA).write.mode("ignore").parquet(sink)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both minima only ever fall, so an entry that was written before is unchanged.
        seen = batch.sparkSession.read.schema(NEW_BOT_SCHEMA).parquet(sink)
        same = [batch[c].eqNullSafe(seen[c]) for c in ("ua_key", "User_agent", "first_seen")]
        verdicts = classify(batch.join(seen, same, "left_anti"), "User_agent", detectors, min_votes, categorizer)
        verdicts.select("ua_key", "User_agent", "is_bot", "category", "first_seen").write.mode("append").parquet(sink)

    return _start(latest, handle, checkpoint, "update", available_now, processing_time)


def new_bots(spark: SparkSession, sink: str) -> DataFrame:
    """One row per new bot key from the latest entry of the key: that with the smallest spelling and time."""
    rows = spark.read.schema(NEW_BOT_SCHEMA).parquet(sink)
    latest = rows.groupBy("ua_key").agg(F.min(F.struct("User_agent", "first_seen", "is_bot", "category")).alias("r"))
    return (latest.where(F.col("r.is_bot"))
            .select(F.col("r.User_agent").alias("User_agent"), F.col("r.category").alias("category"),
                    F.col("r.first_seen").alias("first_seen")))
