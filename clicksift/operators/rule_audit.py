"""Which signature rules match which user agents, and what each rule adds.

A detector's vote needs only one answer per user agent (UA), so its rules are
folded into a few patterns. An audit needs every matching pair. Testing all
rules on all UAs would take 1,500 searches a UA. Instead each rule is indexed by
three letters that its matches must contain. UAs are joined to the index on
their own three-letter pieces, and only these candidates are searched for.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.functions.rules import required_literal, split_top_level
from clicksift.functions.useragent import UNICODE_NOCASE, allowlisted, keyword_vote
from clicksift.plans.workspace import materialize

PIECE = 3
#: Letters that a search without regard to case takes for s, k, i and i.
_FOLDED = ("ſKİı", "skii")


def index_rules(patterns: list[tuple[int, str]]) -> list[tuple[str, int, str]]:
    """``piece, rule id, pattern`` of every rule, once for each of its top-level
    alternatives. The piece is the one that fewest rules contain. Rules that may
    match without certain text have the empty piece."""
    needed = [(rule, pattern, required_literal(part)) for rule, pattern in patterns for part in split_top_level(pattern)]
    pieces = [{text[i:i + PIECE] for i in range(len(text) - PIECE + 1)} for _, _, text in needed]
    known = Counter(piece for own in pieces for piece in own)
    return [(min(own, key=lambda p: (known[p], p), default=""), rule, pattern)
            for (rule, pattern, _), own in zip(needed, pieces)]


def _pieces(ua: Column) -> Column:
    """The distinct pieces of a UA, and the empty one."""
    text = F.lower(F.translate(ua, *_FOLDED))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE + 1, F.lit(1)))
    return F.array_union(F.transform(starts, lambda i: F.substring(text, i, F.lit(PIECE))), F.array(F.lit("")))


def matching_rules(uas: DataFrame, rules: DataFrame, ua_col: str = "useragent") -> DataFrame:
    """``uas`` with one row per usable rule of ``rules`` that matches the UA, and its ``rule_id``.

    UAs that no rule matches and null UAs are left out. ``rules`` is a
    catalogue, read whole, so its index is small enough for every task."""
    spark = uas.sparkSession
    index = index_rules([(r["rule_id"], r["pattern"]) for r in rules.select("rule_id", "pattern").collect()])
    table = spark.createDataFrame(index, "__piece string, rule_id bigint, __pattern string")
    candidates = uas.withColumn("__piece", F.explode(_pieces(F.col(ua_col)))).join(F.broadcast(table), "__piece")
    found = candidates.where(F.regexp_like(ua_col, F.concat(F.lit(UNICODE_NOCASE), "__pattern")))
    # A rule with several alternatives can be a candidate more than once.
    return found.select(*uas.columns, "rule_id").distinct()


def audit_rules(useragents: DataFrame, rules: DataFrame, ua_col: str = "useragent") -> DataFrame:
    """What every usable rule catches, and what it alone catches.

    ``useragents`` has one row per hit. Returns ``rule_id, detector``, the
    distinct UAs that the rule matches (``n_user_agents``) with their hits
    (``n_hits``), and the same for UAs that no other rule of any detector and no
    fixed keyword matches (``n_only``, ``n_only_hits``). Allowlisted UAs count
    nowhere. Rules that match nothing have zeros."""
    counted = useragents.where(F.col(ua_col).isNotNull()).groupBy(ua_col).agg(F.count("*").alias("hits"))
    cores = useragents.sparkSession.sparkContext.defaultParallelism
    # Written first, so that no regex is searched for in every hit.
    distinct = materialize(counted.repartition(2 * cores, ua_col)).where(~allowlisted(F.col(ua_col)))
    matches = matching_rules(distinct, rules, ua_col).groupBy(ua_col, "hits").agg(F.collect_list("rule_id").alias("found"))
    alone = (F.size("found") == 1) & ~keyword_vote(F.col(ua_col))
    caught = matches.select(F.explode("found").alias("rule_id"), "hits", alone.alias("alone")).groupBy("rule_id").agg(
        F.count("*").alias("n_user_agents"), F.sum("hits").alias("n_hits"),
        F.count_if("alone").alias("n_only"), F.sum(F.when(F.col("alone"), F.col("hits"))).alias("n_only_hits"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_user_agents", "n_hits", "n_only", "n_only_hits")]
    return rules.join(caught, "rule_id", "left").select("rule_id", "detector", *counts)
