"""The declared-bot job: new UAs on the sites -> detector vote -> delta.

    hit tables --lookback--> distinct raw UAs (per table, skipping unreadable)
              --key, smallest spelling--> candidates
              --left anti-join registry keys--> new UAs   [checkpointed]
              --vote--> verdicts                           [checkpointed]
              --> audit CSV, delta, volume guard, atomic publish

The only shuffles are the UA distinct, the per-key aggregate and the anti-
join; the regex vote runs once per candidate, after the checkpoint, so the
optimiser cannot push it back onto raw hits.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksift.functions.useragent import ua_key
from clicksift.operators.agents import canonical_user_agents, first_seen_user_agents, union_available
from clicksift.operators.joins import broadcast_if_small
from clicksift.operators.classify import ALLOWLISTED, Categorizer, Detector, builtin_detectors, classify, spread
from clicksift.operators.reports import DELTA_WARNING_ROWS, VERDICT_COLUMNS, bot_delta
from clicksift.plans.workspace import materialize
from clicksift.sinks.files import publish, write_audit, write_csv_file
from clicksift.sinks.versions import publish_version
from clicksift.sources.hits import DEFAULT_FIELDS, SITE_TABLES, HitFields
from clicksift.sources.registry import known_bot_keys, read_registry

LOG = logging.getLogger(__name__)


@dataclass
class DiscoveryRun:
    """What one run produced and did."""

    candidates: DataFrame
    verdicts: DataFrame
    delta: DataFrame
    n_candidates: int
    n_delta: int
    status: str
    skipped: list = field(default_factory=list)
    audit_path: str | None = None
    published_path: str | None = None
    version_path: str | None = None


def candidate_user_agents(tables, known_keys: DataFrame, as_of: dt.date, days: int = 20,
                          table_names=None, fields: HitFields = DEFAULT_FIELDS,
                          spelling: str = "smallest") -> tuple[DataFrame, list]:
    """New UAs (``ua_key, User_agent``) over the readable tables, and the
    skipped tables. ``spelling='smallest'`` keeps the smallest raw spelling
    of a key; ``'first_seen'`` takes it from the earliest listed table."""
    by_source, skipped = union_available(tables, as_of, days, table_names, fields)
    if spelling == "first_seen":
        new = first_seen_user_agents(by_source, known_keys).select("ua_key", "useragent")
    elif spelling == "smallest":
        new = canonical_user_agents(by_source.select("useragent")).join(broadcast_if_small(known_keys), "ua_key",
                                                                        "left_anti")
    else:
        raise ValueError(f"unknown spelling rule {spelling!r}")
    return new.select("ua_key", F.col("useragent").alias("User_agent")), skipped


def discover_new_bots(tables, rules: DataFrame, as_of: dt.date, days: int = 20, min_votes: int = 1,
                      table_names=None, registry: DataFrame | None = None,
                      detectors: list[Detector] | None = None, categorizer: Categorizer | None = None,
                      audit_path: str | None = None, publish_path: str | None = None, publish_root: str | None = None,
                      dry_run: bool = False, warn_rows: int = DELTA_WARNING_ROWS,
                      fields: HitFields = DEFAULT_FIELDS, spelling: str = "smallest") -> DiscoveryRun:
    """Run the whole declared-bot job.

    Writes an audit of every candidate's verdict when there are candidates
    and ``audit_path`` is set; publishes the delta to ``publish_path``
    through a staging path unless it is empty or this is a dry run, and under
    ``publish_root`` as a new version (:mod:`clicksift.sinks.versions`); warns
    (and still publishes) above ``warn_rows`` rows."""
    registry = registry if registry is not None else read_registry(tables)
    keys = known_bot_keys(registry)
    candidates, skipped = candidate_user_agents(tables, keys, as_of, days,
                                                table_names or list(SITE_TABLES.values()), fields, spelling)
    candidates = materialize(spread(candidates))
    n_candidates = candidates.count()
    if detectors is None:
        detectors, default_categorizer = builtin_detectors(rules)
        categorizer = categorizer or default_categorizer
    verdicts = materialize(classify(candidates, "User_agent", detectors, min_votes, categorizer)
                           .select(*VERDICT_COLUMNS))
    delta = bot_delta(verdicts)
    n_delta = delta.count()
    status = "empty" if n_delta == 0 else ("over_limit" if n_delta > warn_rows else "normal")
    if status == "over_limit":
        LOG.warning("delta has %d rows, above the %d-row warning level; publishing anyway",
                    n_delta, warn_rows)
    run = DiscoveryRun(candidates, verdicts, delta, n_candidates, n_delta, status, skipped)
    if audit_path and n_candidates > 0:
        run.audit_path = write_audit(verdicts, audit_path)
    if publish_path and not dry_run and n_delta > 0:
        publish(delta, publish_path, order_by=["User_agent"])
        run.published_path = publish_path
    if publish_root and not dry_run and n_delta > 0:
        run.version_path = publish_version(delta.sparkSession, publish_root,
                                           lambda path: write_csv_file(delta, path, ["User_agent"]), "delta.csv")
    LOG.info("%d candidates, %d new bots (%s)%s", n_candidates, n_delta, status,
             "; dry run" if dry_run else "")
    return run


def registry_records(delta: DataFrame, registry: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """New registry records for delta rows whose key is not registered yet.
    ``record_id`` derives from the key, so applying a delta twice adds the
    same records once."""
    keys = known_bot_keys(registry)
    fresh = (delta.withColumn("ua_key", ua_key(F.col("User_agent")))
             .where(F.col("ua_key").isNotNull() & (F.col("ua_key") != ""))
             .join(keys, "ua_key", "left_anti")
             .groupBy("ua_key").agg(F.min(F.struct("User_agent", "category")).alias("d")))
    uploaded = F.lit(run_time) if run_time is not None else F.current_timestamp()
    return _records(fresh.select("ua_key", "d.*", uploaded.cast("timestamp").alias("uploaded_at")))


def _records(bots: DataFrame) -> DataFrame:
    """Registry records for rows of ``ua_key, User_agent, category, uploaded_at``."""
    bot = F.struct(F.col("User_agent").alias("user_agent"), F.lit(1).cast("int").alias("BOT_DETECTION"),
                   F.coalesce(F.col("category"), F.lit("")).alias("category"))
    return bots.select(
        F.concat(F.lit("auto-"), F.substring(F.sha2(F.col("ua_key"), 256), 1, 32)).alias("record_id"),
        F.struct(bot.alias("BOT")).alias("_ridgeline"), "uploaded_at")


def update_registry(registry: DataFrame, delta: DataFrame, target: str | None = None,
                    run_time: dt.datetime | None = None) -> DataFrame:
    """The registry after adding the delta's new keys. With ``target`` (the
    registry's Parquet path), the new records are appended there; a second
    application of the same delta finds no new key and writes nothing."""
    new = registry_records(delta, registry, run_time)
    if target is not None:
        new = materialize(new)
        if new.count() > 0:
            new.write.mode("append").parquet(target)
    return registry.unionByName(new.select(*registry.columns), allowMissingColumns=False)


@dataclass
class RebuiltRegistry:
    """``bots`` has one row per key, ``records`` the same as a registry table;
    ``allowlisted`` are the old records that were left out."""

    bots: DataFrame
    records: DataFrame
    allowlisted: DataFrame


def rebuild_registry(registry: DataFrame, rules: DataFrame) -> RebuiltRegistry:
    """One record per UA key, with the smallest spelling, the earliest upload
    and today's category: that of the taxonomy rules, else the last one that any
    record of the key had. ``votes`` counts the detectors that know the UA.

    Keys of allowlisted devices and apps are set aside, since registering them
    hides people from reports. The old registry is only read."""
    bot = F.col("_ridgeline.BOT")
    stated = F.when(bot["category"] != "", F.struct("uploaded_at", "record_id", bot["category"].alias("category")))
    keyed = registry.withColumn("ua_key", ua_key(bot["user_agent"])).where(F.col("ua_key") != "")
    merged = materialize(spread(keyed.groupBy("ua_key").agg(
        F.min(bot["user_agent"]).alias("User_agent"), F.min("uploaded_at").alias("uploaded_at"),
        F.max(stated)["category"].alias("stated"))))
    detectors, categorizer = builtin_detectors(rules)
    judged = materialize(classify(merged, "User_agent", detectors, 1, categorizer))
    allowed = F.col("detected_by") == ALLOWLISTED
    bots = judged.where(~allowed).withColumn(
        "category", F.coalesce(F.when(F.col("category") != "", F.col("category")), "stated", F.lit("")))
    return RebuiltRegistry(
        bots.select("User_agent", F.lit(1).alias("BOT_DETECTION"), "category", "votes", "uploaded_at"), _records(bots),
        keyed.join(judged.where(allowed).select("ua_key"), "ua_key", "left_semi").select(*registry.columns))
