"""User-agent extraction: recent distinct UAs, canonical spellings, new UAs.

The pipeline is ``lookback -> union of raw UAs -> valid keys -> anti-join
with the registry -> one spelling per key``. Every step stays a DataFrame:
no UA list or registry set is ever collected.
"""

from __future__ import annotations

import datetime as dt
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.functions.useragent import ua_key
from clicksift.operators.joins import broadcast_if_small
from clicksift.sources.hits import DEFAULT_FIELDS, SITE_TABLES, HitFields, lookback, lookback_start

LOG = logging.getLogger(__name__)


def valid_user_agents(hits: DataFrame, ua_path: str = DEFAULT_FIELDS.useragent_path) -> DataFrame:
    """Rows whose UA is not null and whose key is not ``''`` (so ``''`` and
    runs of spaces go, tabs and no-break spaces stay)."""
    key = ua_key(F.col(ua_path))
    return hits.where(F.col(ua_path).isNotNull() & (key != ""))


def identified_hits(hits: DataFrame, visitor_path: str = DEFAULT_FIELDS.visitor_path) -> DataFrame:
    """Rows that carry a visitor id (an empty id counts as one)."""
    return hits.where(F.col(visitor_path).isNotNull())


def distinct_user_agents(hits: DataFrame, as_of: dt.date, days: int = 20,
                         ua_path: str = DEFAULT_FIELDS.useragent_path) -> DataFrame:
    """Distinct non-null raw UA strings within the lookback, compared exactly."""
    recent = lookback(hits, as_of, days)
    return (recent.select(F.col(ua_path).alias("useragent"))
            .where(F.col("useragent").isNotNull()).distinct())


def union_user_agents(tables, as_of: dt.date, days: int = 20, table_names=None,
                      fields: HitFields = DEFAULT_FIELDS) -> DataFrame:
    """Distinct raw UAs over several hit tables. Each table is projected to
    its UA column before the union, so a single distinct (with map-side
    partial aggregation) serves all tables."""
    lookback_start(as_of, days)
    names = list(table_names or SITE_TABLES.values())
    parts = [lookback(tables.read(n), as_of, days).select(F.col(fields.useragent_path).alias("useragent"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("useragent").isNotNull()).distinct()


def union_available(tables, as_of: dt.date, days: int = 20, table_names=None,
                    fields: HitFields = DEFAULT_FIELDS) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Distinct raw UAs over the readable tables of an ordered list, with
    ``source_index`` = the smallest list position of a table that has the
    string. Returns the frame and the skipped ``(table, reason)`` pairs;
    fails when no table can be read."""
    lookback_start(as_of, days)
    names = list(table_names or SITE_TABLES.values())
    parts, skipped = [], []
    for i, name in enumerate(names):
        try:
            raw = tables.read(name)
            part = lookback(raw, as_of, days).select(
                F.col(fields.useragent_path).alias("useragent"), F.lit(i).alias("source_index"))
        except (PySparkException, Py4JJavaError) as exc:
            reason = str(exc).splitlines()[0]
            LOG.warning("skipping unreadable table %s: %s", name, reason)
            skipped.append((name, reason))
            continue
        parts.append(part)
    if not parts:
        raise RuntimeError(f"no readable hit table among {names}: {skipped}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = (out.where(F.col("useragent").isNotNull())
              .groupBy("useragent").agg(F.min("source_index").cast("int").alias("source_index")))
    return result, skipped


def canonical_user_agents(uas: DataFrame, ua_col: str = "useragent") -> DataFrame:
    """One row per non-empty UA key with the smallest raw spelling (binary
    order). Expects distinct strings, so the string aggregate is small."""
    return (uas.select(ua_key(F.col(ua_col)).alias("ua_key"), F.col(ua_col).alias("useragent"))
            .where(F.col("ua_key").isNotNull() & (F.col("ua_key") != ""))
            .groupBy("ua_key").agg(F.min("useragent").alias("useragent")))


def first_seen_user_agents(uas_by_source: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Fallback spelling choice: each new key takes the smallest spelling
    found in the earliest listed table that has the key. Input has
    ``useragent, source_index``."""
    keyed = (uas_by_source.select(ua_key(F.col("useragent")).alias("ua_key"), "useragent", "source_index")
             .where(F.col("ua_key").isNotNull() & (F.col("ua_key") != "")))
    new = keyed.join(broadcast_if_small(known_keys), "ua_key", "left_anti")
    first = new.groupBy("ua_key").agg(F.min(F.struct("source_index", "useragent")).alias("m"))
    return first.select("ua_key", F.col("m.useragent").alias("useragent"),
                        F.col("m.source_index").cast("int").alias("source_index"))


def new_user_agents(tables, known_keys: DataFrame, as_of: dt.date, days: int = 20,
                    table_names=None, fields: HitFields = DEFAULT_FIELDS) -> DataFrame:
    """Recent UAs whose key is not in the registry, one spelling per key:
    ``ua_key, useragent``. The distinct raw strings are reduced to keys, the
    registry keys are removed with a left anti-join (broadcast after a size
    check, a shuffle join beyond it) and the smallest spelling is kept."""
    uas = union_user_agents(tables, as_of, days, table_names, fields)
    canon = canonical_user_agents(uas)
    return canon.join(broadcast_if_small(known_keys), "ua_key", "left_anti")


def ua_family(key: Column) -> Column:
    """A UA key without its version numbers: ``curl/8.6.2`` and ``curl/8.10`` are both ``curl/#``."""
    return F.regexp_replace(key, "[0-9][0-9.]*", "#")


def registered_bot_updates(hits: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Unregistered UAs that differ from a registered one only in version numbers.

    ``hits`` have ``useragent`` and ``ts``. One row per UA key: ``User_agent``, its
    smallest spelling; ``registered_as``, the family's smallest registered key;
    its hits and the first of them."""
    seen = (hits.select(ua_key(F.col("useragent")).alias("ua_key"), "useragent", "ts").where(F.col("ua_key") != "")
            .groupBy("ua_key").agg(F.min("useragent").alias("User_agent"), F.count("*").alias("n_hits"), F.min("ts").alias("first_seen")))
    families = known_keys.groupBy(ua_family(F.col("ua_key")).alias("family")).agg(F.min("ua_key").alias("registered_as"))
    new = seen.join(known_keys.select("ua_key"), "ua_key", "left_anti")
    return new.withColumn("family", ua_family(F.col("ua_key"))).join(families, "family").select(
        "User_agent", "registered_as", "n_hits", "first_seen")


def exclude_bot_traffic(hits: DataFrame, known_keys: DataFrame,
                        ua_path: str = DEFAULT_FIELDS.useragent_path) -> DataFrame:
    """Hits whose UA key is not a registry key; hits with a null or blank UA
    stay. A left anti-join on the key; the key table is broadcast after a
    size check, so the hits (hot UAs included) are never shuffled for it."""
    keyed = hits.withColumn("__ua_key", ua_key(F.col(ua_path)))
    keys = broadcast_if_small(known_keys.select(F.col("ua_key").alias("__ua_key")))
    return keyed.join(keys, "__ua_key", "left_anti").drop("__ua_key")


def cap_rows(df: DataFrame, n: int | None = None) -> DataFrame:
    """Optional row cap, off by default. A workaround for services that
    truncate results; it forces a single final partition, so leave it off."""
    if n is None:
        return df
    if n < 0:
        raise ValueError("row cap must be non-negative")
    return df.limit(n)
