"""Sessions rebuilt from raw hits, their rollup and behavioural features.

Sessionization splits each visitor's hits at silences longer than ``gap``
whole seconds. A plain window partitioned by visitor would put all hits of
one visitor in one task, and the heaviest visitors are bots that may hold a
third of all hits. So only ordinary visitors get one. The timeline of each heavy
visitor (above ``heavy_visitor_hits`` hits, found by a pre-aggregated count) is
cut into short time buckets:

1. a window partitioned by ``(visitor, bucket)`` gives the gap to the previous
   hit inside the bucket and a running count of session starts;
2. one summary row per ``(visitor, bucket)`` (first and last second, starts
   inside) goes through a small window per visitor, which supplies the gap
   across the bucket edge and the number of sessions before the bucket;
3. the summary joins back on ``(visitor, bucket)``.

Each of these steps partitions by ``(visitor, bucket)`` or runs on the summaries, so a
hot visitor is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.functions.useragent import ua_key
from clicksift.operators.joins import broadcast_if_small
from clicksift.plans.workspace import materialize

DEFAULT_GAP_SECONDS = 1800
# Visitors above this many hits are windowed in time buckets of their own.
HEAVY_VISITOR_HITS = 100_000
HEAVY_BUCKET_SECONDS = 60
# At most this many of the heaviest visitors are bucketed: a top-k, so the
# broadcast list has a bound of its own. Which visitors are bucketed changes
# only how the work is spread, never the result.
MAX_HEAVY_VISITORS = 100_000

FEATURES = ["n_hits", "duration_seconds", "unique_pages", "hits_per_second_peak",
            "interaction_ratio", "pages_per_hit", "referrer_missing", "single_hit_session"]

ROLLUP_COLUMNS = ["session_id", "visitor_id", "n_hits", "session_start", "session_end",
                  "unique_pages", "n_clicks", "n_cart_adds", "useragent", "referrer"]
FEATURE_COLUMNS = ROLLUP_COLUMNS + ["duration_seconds", "hits_per_second_peak", "interaction_ratio",
                                    "pages_per_hit", "referrer_missing", "single_hit_session"]


def whole_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp with the fraction dropped."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def _with_sessions(hits: DataFrame, gap: int, flags: Column) -> DataFrame:
    """Add the new-session flag and the session id to hits with ``gap_seconds``;
    ``flags`` is the number of the visitor's sessions up to each hit."""
    starts = F.col("gap_seconds").isNull() | (F.col("gap_seconds") > gap)
    return (hits.withColumn("new_session_flag", F.when(starts, 1).otherwise(0).cast("int"))
            .withColumn("session_id", F.concat(F.col("visitor_id"), F.lit("_"), flags.cast("string"))))


def _in_one_window(hits: DataFrame, gap: int) -> DataFrame:
    """Sessions of visitors whose hits fit into one task each: a single shuffle."""
    order = Window.partitionBy("visitor_id").orderBy("ts", "event_id")
    sec = whole_seconds(F.col("ts"))
    return _with_sessions(hits.withColumn("gap_seconds", (sec - F.lag(sec).over(order)).cast("bigint")), gap, F.sum("new_session_flag").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def sessionize(hits: DataFrame, gap: int = DEFAULT_GAP_SECONDS, bucket_seconds: int | None = None,
               heavy_visitor_hits: int = HEAVY_VISITOR_HITS,
               heavy_bucket_seconds: int = HEAVY_BUCKET_SECONDS) -> DataFrame:
    """Add ``gap_seconds``, ``new_session_flag`` and ``session_id`` to
    canonical hits (``visitor_id, ts, event_id`` required, visitor not null).

    Per visitor, hits are ordered by ``ts`` then ``event_id``. The gap is the
    difference of whole epoch seconds to the previous hit, null on the first;
    a session starts on a null gap or one above ``gap``. Sessions are
    numbered from 1 per visitor: ``session_id = visitor_id || '_' || n``.

    ``bucket_seconds`` fixes one bucket width for every visitor; by default
    only visitors above ``heavy_visitor_hits`` hits are bucketed, by
    ``heavy_bucket_seconds``. The result is the same either way."""
    if gap < 0 or (bucket_seconds is not None and bucket_seconds <= 0) or heavy_bucket_seconds <= 0:
        raise ValueError("gap must be >= 0 and bucket widths > 0")
    if bucket_seconds is not None:
        return _in_buckets(hits, gap, bucket_seconds)
    heavy = materialize(hits.groupBy("visitor_id").count().where(F.col("count") > heavy_visitor_hits)
                        .orderBy(F.desc("count"), "visitor_id").limit(MAX_HEAVY_VISITORS).select("visitor_id"))
    if heavy.isEmpty():
        return _in_one_window(hits, gap)
    rest = hits.join(F.broadcast(heavy), "visitor_id", "left_anti")
    return _in_one_window(rest, gap).unionByName(
        _in_buckets(hits.join(F.broadcast(heavy), "visitor_id", "left_semi"), gap, heavy_bucket_seconds))


def _in_buckets(hits: DataFrame, gap: int, bucket_seconds: int) -> DataFrame:
    """Sessions of visitors whose hits are spread over many tasks, by time."""
    h = hits.withColumn("__sec", whole_seconds(F.col("ts"))).withColumn("__bucket", F.floor(F.col("__sec") / F.lit(bucket_seconds)))
    w_in = Window.partitionBy("visitor_id", "__bucket").orderBy("ts", "event_id")
    h = (h.withColumn("__in_gap", F.col("__sec") - F.lag("__sec").over(w_in))
         .withColumn("__in_flag", F.coalesce((F.col("__in_gap") > gap).cast("int"), F.lit(0)))
         .withColumn("__in_run", F.sum("__in_flag").over(
             w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    w_b = Window.partitionBy("visitor_id").orderBy("__bucket")
    summary = (h.groupBy("visitor_id", "__bucket")
               .agg(F.min("__sec").alias("__first_sec"), F.max("__sec").alias("__last_sec"),
                    F.sum("__in_flag").alias("__inner_flags"))
               .withColumn("__prev_last", F.lag("__last_sec").over(w_b))
               .withColumn("__first_gap", F.col("__first_sec") - F.col("__prev_last"))
               .withColumn("__first_flag", F.when(F.col("__prev_last").isNull()
                                                  | (F.col("__first_gap") > gap), 1).otherwise(0))
               .withColumn("__before", F.coalesce(F.sum(F.col("__first_flag") + F.col("__inner_flags"))
                                                  .over(w_b.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0)))
               .select("visitor_id", "__bucket", "__first_gap", "__first_flag", "__before"))
    joined = h.join(summary, ["visitor_id", "__bucket"])
    gap_seconds = F.coalesce(F.col("__in_gap"), F.col("__first_gap"))
    number = F.col("__before") + F.col("__first_flag") + F.col("__in_run")
    out = _with_sessions(joined.withColumn("gap_seconds", gap_seconds.cast("bigint")), gap, number)
    return out.drop("__sec", "__bucket", "__in_gap", "__in_flag", "__in_run",
                    "__first_gap", "__first_flag", "__before")


def hit_gaps(hits: DataFrame, **bucketing) -> DataFrame:
    """Canonical hits with ``gap_seconds``: whole seconds since the same
    visitor's previous hit (by time, then event id), null on the first."""
    return sessionize(hits, DEFAULT_GAP_SECONDS, **bucketing).drop("new_session_flag", "session_id")


def session_rollup(sessionized: DataFrame) -> DataFrame:
    """One row per session. ``useragent`` and ``referrer`` are the largest
    non-null strings (binary order); ``unique_pages`` counts distinct non-null
    URLs; clicks are ``event_type = 'click'`` exactly. Partial aggregation
    runs before the shuffle on ``session_id``."""
    return sessionized.groupBy("session_id", "visitor_id").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.countDistinct("page_url").alias("unique_pages"),
        F.count_if(F.col("event_type") == F.lit("click")).alias("n_clicks"),
        F.count_if(F.col("cart_add_flag")).alias("n_cart_adds"),
        F.max("useragent").alias("useragent"),
        F.max("referrer").alias("referrer"),
    ).select(*ROLLUP_COLUMNS)


def duration_seconds(start: Column, end: Column) -> Column:
    """End minus start in seconds, keeping microsecond fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)


def hits_per_second_peak(n_hits: Column, duration: Column) -> Column:
    """Hits per second over the session, at least one second long (a mean
    rate, whatever the name says)."""
    return n_hits.cast("double") / F.greatest(duration, F.lit(1.0))


def interaction_ratio(n_clicks: Column, n_cart_adds: Column, n_hits: Column) -> Column:
    """Clicks plus cart adds per hit; a hit can be both, so it reaches 2."""
    return (n_clicks + n_cart_adds).cast("double") / F.greatest(n_hits.cast("double"), F.lit(1.0))


def pages_per_hit(unique_pages: Column, n_hits: Column) -> Column:
    return unique_pages.cast("double") / F.greatest(n_hits.cast("double"), F.lit(1.0))


def referrer_missing(referrer: Column) -> Column:
    """No hit of the session had a referrer (null or ``''``)."""
    return F.coalesce(referrer, F.lit("")) == F.lit("")


def single_hit_session(n_hits: Column) -> Column:
    return n_hits == F.lit(1)


def session_features(rollup: DataFrame) -> DataFrame:
    """Rollup plus duration, mean hit rate, interaction ratio, page variety,
    missing referrer and single-hit flag; no division can fail."""
    c = F.col
    return (rollup
            .withColumn("duration_seconds", duration_seconds(c("session_start"), c("session_end")))
            .withColumn("hits_per_second_peak", hits_per_second_peak(c("n_hits"), c("duration_seconds")))
            .withColumn("interaction_ratio", interaction_ratio(c("n_clicks"), c("n_cart_adds"), c("n_hits")))
            .withColumn("pages_per_hit", pages_per_hit(c("unique_pages"), c("n_hits")))
            .withColumn("referrer_missing", referrer_missing(c("referrer")))
            .withColumn("single_hit_session", single_hit_session(c("n_hits")))
            .select(*FEATURE_COLUMNS))


def label_sessions(features: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Add ``ua_key`` (``''`` for a null UA) and ``known_bot_by_ua`` (1 when
    the key is a registry key). 0 means unlabelled, not human."""
    keyed = features.withColumn("ua_key", F.coalesce(ua_key(F.col("useragent")), F.lit("")))
    keys = broadcast_if_small(known_keys.select("ua_key", F.lit(1).alias("__known")))
    return (keyed.join(keys, "ua_key", "left")
            .withColumn("known_bot_by_ua", F.coalesce(F.col("__known"), F.lit(0)).cast("int"))
            .select(*FEATURE_COLUMNS, "ua_key", "known_bot_by_ua"))


def feature_matrix(features: DataFrame, keep=("session_id",)) -> DataFrame:
    """The eight model features as doubles in model order; booleans become
    1.0/0.0 and nulls 0.0."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    return features.select(*keep, *cols)


def path_entropy(sessionized: DataFrame) -> DataFrame:
    """Shannon entropy (bits) of each session's non-null URLs, counted per
    hit; 0.0 without URLs. Counts per (session, URL) are reduced before the
    per-session sum, so a long session never sits in one buffer."""
    per_url = sessionized.groupBy("session_id", "page_url").agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c").cast("double")
    has_url = F.col("page_url").isNotNull()
    agg = per_url.groupBy("session_id").agg(
        F.sum(F.when(has_url, c)).alias("n"),
        F.sum(F.when(has_url, c * F.log2(c))).alias("s"))
    entropy = F.when(F.col("n") > 0, F.log2(F.col("n")) - F.col("s") / F.col("n")).otherwise(F.lit(0.0))
    return agg.select("session_id", F.greatest(entropy, F.lit(0.0)).alias("path_entropy"))


def gap_variance(sessionized: DataFrame) -> DataFrame:
    """Per session, the number of gaps between its hits (first hit excluded)
    and their sample variance, null below two gaps."""
    inner = F.col("new_session_flag") == 0
    return sessionized.groupBy("session_id").agg(
        F.count_if(inner).alias("n_gaps"),
        F.var_samp(F.when(inner, F.col("gap_seconds").cast("double"))).alias("gap_variance"))


def session_gap_regularity(sessionized: DataFrame) -> DataFrame:
    """Per session, the number of gaps between its hits (first hit excluded),
    their mean in seconds, and their coefficient of variation (sample
    standard deviation over the mean). Scripted clients keep a steady pace
    whatever their speed, so a low value stands out where the raw variance
    only tracks the pace. The coefficient is null below two gaps or when the
    mean gap is zero."""
    inner = F.col("new_session_flag") == 0
    gap = F.when(inner, F.col("gap_seconds").cast("double"))
    agg = sessionized.groupBy("session_id").agg(
        F.count_if(inner).alias("n_gaps"), F.avg(gap).alias("mean_gap_seconds"), F.stddev_samp(gap).alias("__sd"))
    cv = F.when((F.col("n_gaps") >= 2) & (F.col("mean_gap_seconds") > 0), F.col("__sd") / F.col("mean_gap_seconds"))
    return agg.select("session_id", "n_gaps", "mean_gap_seconds", cv.alias("gap_cv"))


def page_number(url: Column) -> tuple[Column, Column]:
    """The prefix and the number of a numbered page, ``/product/12?x=1`` for
    example: the URL up to its last ``/``, and the 1 to 18 digits that make up
    the rest before any ``?`` or ``#``. Other URLs have neither."""
    form = r"^([^?#]*/)([0-9]{1,18})(?=[?#]|\z)"
    number = F.regexp_extract(url, form, 2)
    return (F.when(number != "", F.regexp_extract(url, form, 1)), F.when(number != "", number).cast("bigint"))


# Numbers per window partition when runs of page numbers are looked for.
NUMBERS_PER_RANGE = 10_000


def sequential_browsing(sessionized: DataFrame, numbers_per_range: int = NUMBERS_PER_RANGE) -> DataFrame:
    """Per session, how far it walks numbered pages one after another:
    ``n_numbered`` distinct numbered pages, ``longest_run``, the most numbers in
    unbroken succession under one prefix, and their ratio ``run_share``. All are
    0 without numbered pages. Order and repeats don't matter.

    Numbers of one run have the same difference to their rank. Ranks are taken
    within ranges of numbers, so that a crawler's session is spread over many
    tasks. Only runs that touch the end of a range can go on in the next one;
    these few are joined up in a second step."""
    prefix, number = page_number(F.col("page_url"))
    pages = sessionized.select("session_id", prefix.alias("prefix"), number.alias("number")).distinct()
    place = F.floor(F.col("number") / numbers_per_range)
    ranked = pages.withColumn("range", place).withColumn("rank", F.row_number().over(
        Window.partitionBy("session_id", "prefix", "range").orderBy("number")))
    runs = ranked.groupBy("session_id", "prefix", "range", (F.col("number") - F.col("rank")).alias("run")).agg(
        F.min("number").alias("first"), F.max("number").alias("last"))
    touches = (F.col("first") % numbers_per_range == 0) | ((F.col("last") + 1) % numbers_per_range == 0)
    # Every other run has a window of its own.
    own = Window.partitionBy("session_id", "prefix", "inner").orderBy("first")
    linked = (runs.withColumn("inner", F.when(~touches, F.col("first")))
              .withColumn("starts", (F.col("first") != F.coalesce(F.lag("last").over(own) + 1, F.lit(-1))).cast("int"))
              .withColumn("chain", F.sum("starts").over(own)))
    length = F.coalesce(F.sum(F.col("last") - F.col("first") + 1), F.lit(0))
    chains = linked.groupBy("session_id", "prefix", "inner", "chain").agg(length.alias("length"))
    return chains.groupBy("session_id").agg(
        F.sum("length").alias("n_numbered"), F.max("length").alias("longest_run")).withColumn(
        "run_share", F.coalesce(F.try_divide("longest_run", "n_numbered"), F.lit(0.0)))


def suspicious_sessions(features: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Counts all sessions and those with a negative duration or one above
    five times the gap (a sanity check; nothing is removed)."""
    bad = (F.col("duration_seconds") < 0) | (F.col("duration_seconds") > 5 * gap)
    return features.agg(F.count(F.lit(1)).alias("n_sessions"), F.count_if(bad).alias("n_suspicious"))
