"""Traffic without registered bots: the stored hit table and reports on it.

Hits are counted per user-agent key before they meet the registry wherever the
report allows it, so that a busy crawler is a few rows in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.functions.useragent import ua_key
from clicksift.operators.agents import exclude_bot_traffic
from clicksift.operators.joins import broadcast_if_small
from clicksift.operators.sessions import DEFAULT_GAP_SECONDS, sessionize
from clicksift.sources.hits import HIT_COLUMNS, utc_day

# Rows of one file of the stored table: a few hundred MB.
ROWS_PER_FILE = 5_000_000


def single_deliveries(hits: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Canonical hits with ``day``, and one row for rows that agree in all
    canonical columns (nulls are equal), with the earliest ``ingest_ts``.

    Rows leave grouped by site and day for writing. Each day is cut into as many
    parts as it fills files, so the one shuffle serves both the grouping and
    the layout, and a busy day is many tasks."""
    dated = hits.withColumn("day", utc_day(F.col("ts")))
    # One row per site and day.
    files = dated.groupBy("site", "day").agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
    place = F.pmod(F.xxhash64("event_id", "visitor_id", "ts"), F.col("files")).alias("part")
    columns = [*HIT_COLUMNS, "day"]
    placed = dated.join(F.broadcast(files), ["site", "day"]).select(*columns, "ingest_ts", place)
    return (placed.repartition("site", "day", "part").groupBy("part", *columns)
            .agg(F.min("ingest_ts").alias("ingest_ts")).drop("part"))


def clean_hits(hits: DataFrame, known_keys: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """The hits that reports count: no registered bots, repeated deliveries once."""
    return single_deliveries(exclude_bot_traffic(hits, known_keys, "useragent"), rows_per_file)


def write_clean_hits(clean: DataFrame, folder: str) -> None:
    """Store clean hits by site and day, so that a report on some days reads only those."""
    clean.write.partitionBy("site", "day").parquet(folder)


def read_clean_hits(spark, folder: str) -> DataFrame:
    """The table that :func:`write_clean_hits` stored."""
    schema = ("event_id bigint, visitor_id string, ts timestamp, event_type string, page_url string, useragent string, "
              "referrer string, cart_add_flag boolean, ingest_ts timestamp, site string, day date")
    return spark.read.schema(schema).parquet(folder).select(*HIT_COLUMNS, "day", "ingest_ts")


def restate_traffic(hits: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per site and UTC day, the bot-free hits as first reported and as known now.

    A day is reported at the midnight that ends it: from the hits that had
    arrived, without the keys registered by then. ``registrations`` has each
    ``ua_key`` with the time ``registered_at``. Columns: ``reported_hits``,
    ``excluded_since`` (registered later), ``late_hits`` (arrived later),
    ``restated_hits`` and the relative ``change``, null if nothing was reported."""
    report = F.timestamp_micros((F.unix_date("day").cast("bigint") + 1) * 86_400_000_000)
    counted = (hits.select("site", utc_day(F.col("ts")).alias("day"), ua_key("useragent").alias("ua_key"), "ingest_ts")
               .groupBy("site", "day", "ua_key", (F.col("ingest_ts") < report).alias("in_time")).agg(F.count("*").alias("n")))
    known = counted.join(registrations, "ua_key", "left")
    clean, n = F.col("registered_at").isNull(), F.col("n")
    reported = F.col("in_time") & (clean | (F.col("registered_at") >= report))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    out = known.groupBy("site", "day").agg(
        total(reported).alias("reported_hits"), total(reported & ~clean).alias("excluded_since"),
        total(~F.col("in_time") & clean).alias("late_hits"), total(clean).alias("restated_hits"))
    return out.withColumn("change", F.try_divide("restated_hits", "reported_hits") - 1)


def delta_impact(hits: DataFrame, delta: DataFrame) -> DataFrame:
    """What each row of a delta would take out of ``hits``: hits, visitors,
    basket additions and purchases, and its share of all hits; most hits first."""
    total = hits.count()
    bots = broadcast_if_small(delta.select("User_agent", "category", ua_key("User_agent").alias("ua_key")))
    taken = hits.withColumn("ua_key", ua_key("useragent")).join(bots, "ua_key").groupBy("User_agent", "category").agg(
        F.count("*").alias("n_hits"), F.countDistinct("visitor_id").alias("n_visitors"),
        F.count_if("cart_add_flag").alias("n_cart_adds"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"))
    return taken.withColumn("hit_share", F.col("n_hits") / F.lit(total)).orderBy(F.desc("n_hits"), "User_agent")


def conversion_report(hits: DataFrame, known_keys: DataFrame, gap: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Sessions, their length, and bounce, basket and purchase rates, per site
    and UTC day on which sessions start: for ``all`` traffic and for the ``clean``
    traffic without registered bots, each with sessions of its own."""
    single = single_deliveries(hits.where(F.col("visitor_id").isNotNull()))
    both = single.withColumn("traffic", F.lit("all")).unionByName(
        exclude_bot_traffic(single, known_keys, "useragent").withColumn("traffic", F.lit("clean")))
    # Neither name holds a slash, so visitors of different sites and kinds of traffic stay apart.
    own = F.concat_ws("/", "traffic", "site", "visitor_id")
    cut = sessionize(both.withColumn("visitor_id", own), gap)
    sessions = cut.groupBy("session_id", "site", "traffic").agg(
        F.count("*").alias("n"), utc_day(F.min("ts")).alias("day"), F.bool_or("cart_add_flag").alias("cart"),
        F.bool_or(F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("bought"))
    share = lambda condition: F.avg(condition.cast("double"))
    return sessions.groupBy("site", "day", "traffic").agg(
        F.count("*").alias("sessions"), F.avg("n").alias("hits_per_session"), share(F.col("n") == 1).alias("bounce_rate"),
        share(F.col("cart")).alias("cart_rate"), share(F.col("bought")).alias("purchase_rate"))


def page_of(url: Column) -> Column:
    """A URL without its query string and fragment."""
    return F.regexp_extract(url, "^[^?#]*", 0)


def crawled_pages(classified: DataFrame) -> DataFrame:
    """The pages that bots take, per site, page and bot category: their hits and
    user agents, the last hit, and the page's hits by everyone else.

    ``classified`` are canonical hits with a verdict. All counts of a page come
    from one grouping by page, category and user agent."""
    rows = classified.where(F.col("page_url").isNotNull()).select(
        "site", page_of(F.col("page_url")).alias("page"), F.when(F.col("is_bot"), F.col("category")).alias("category"),
        F.when(F.col("is_bot"), ua_key("useragent")).alias("ua_key"), "ts")
    agents = rows.groupBy("site", "page", "category", "ua_key").agg(F.count("*").alias("n"), F.max("ts").alias("last"))
    kinds = agents.groupBy("site", "page", "category").agg(
        F.sum("n").alias("n_hits"), F.count("ua_key").alias("n_user_agents"), F.max("last").alias("last_hit"))
    # A page has as many of these rows as there are categories, so they can be one list.
    pages = kinds.groupBy("site", "page").agg(
        F.coalesce(F.sum(F.when(F.col("category").isNull(), F.col("n_hits"))), F.lit(0)).alias("other_hits"),
        F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", "n_hits", "n_user_agents", "last_hit"))).alias("bots"))
    return pages.select("site", "page", "other_hits", F.inline("bots")).select(
        "site", "page", "category", "n_hits", "n_user_agents", "last_hit", "other_hits")
