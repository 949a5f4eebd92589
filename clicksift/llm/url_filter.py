"""URL filtering by rules and by empirical-Bayes host reputation.

A rule names a host and the start of a path, and fits that host with all its
subdomains. Pages that no rule fits are judged by their host's reputation:
the share of its pages that a rule blocks, shrunk towards the share of its
registered domain, that towards the share of its suffix, and that towards the
share of all pages. So a host that is mostly blocked is blocked whole, and one
with a few blocked pages isn't. Each step is a beta-binomial update: the level
above gives the prior, worth ``strength`` pages, where the strength follows
from how far rates differ between hosts. A page is blocked when even the lower
bound of its host's posterior rate is above ``max_block_rate``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksift.operators.joins import split_hot_join
from clicksift.plans.workspace import materialize

MAX_BLOCK_RATE = 0.5
#: Standard deviations between the posterior mean and its bound.
CAUTION = 1.64
#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr",
                 "gov.uk", "net.au", "org.au", "org.uk")


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits; null if none does."""
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    as_struct = lambda r: F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    return F.coalesce(*[F.when(fits(r), as_struct(r)) for r in ordered],
                      F.lit(None).cast("struct<name: string, verdict: string>"))


def host_reputation(hosts: DataFrame) -> DataFrame:
    """The posterior of each host's rate of blocked pages.

    ``hosts`` has one row per ``host``, with the numbers of its ``pages`` and of
    those that are ``blocked``. Adds ``rate`` and ``block_bound``, the lower
    bound. Hosts without pages get their domain's rate, and so on; without any
    page the rate of all is 0."""
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    levels = hosts.withColumn("suffix", F.when(last(2).isin(*LONG_SUFFIXES), last(2)).otherwise(last(1)))
    levels = levels.withColumn("domain", F.when(F.col("suffix") == last(2), last(3)).otherwise(last(2)))
    counts = [F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")]
    overall = levels.agg(*counts, F.sum(F.try_divide(F.col("blocked") * F.col("blocked"), "pages")).alias("square")).first()
    pages, blocked = overall["pages"] or 0, overall["blocked"] or 0
    mean = blocked / pages if pages else 0.0
    # Method of moments: the more rates vary between hosts, the less the level above counts.
    spread = (overall["square"] or 0.0) / pages - mean * mean if pages else 0.0
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread > 0 else 10.0
    posterior = lambda prior, level: ((F.col(f"{level}_blocked") + strength * prior) / (F.col(f"{level}_pages") + strength))
    named = lambda df, level: df.withColumnsRenamed({"pages": f"{level}_pages", "blocked": f"{level}_blocked"})
    domains = levels.groupBy("suffix", "domain").agg(*counts)
    suffixes = named(domains.groupBy("suffix").agg(*counts), "suffix").withColumn("suffix_rate", posterior(F.lit(mean), "suffix"))
    domains = named(domains, "domain").join(suffixes.select("suffix", "suffix_rate"), "suffix") \
        .withColumn("domain_rate", posterior(F.col("suffix_rate"), "domain"))
    rated = named(levels, "host").join(domains.select("suffix", "domain", "domain_rate"), ["suffix", "domain"]) \
        .withColumn("rate", posterior(F.col("domain_rate"), "host"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("host_pages") + strength + 1))
    return rated.select("host", "rate", F.greatest(F.col("rate") - CAUTION * deviation, F.lit(0.0)).alias("block_bound"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", max_block_rate: float = MAX_BLOCK_RATE) -> DataFrame:
    """``pages`` as a struct ``row``, with ``host``, ``path``, ``rule``, ``verdict`` and ``block_bound``.

    ``rule`` is the name of the longest fitting rule, else null. Null urls and
    those without ``://`` have an empty host and path and are judged like
    pages of one unknown host."""
    parsed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"),
                          host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parsed.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    hosts = materialize(ruled.groupBy("host").agg(
        F.count("*").alias("pages"), F.count(F.when(F.col("fit.verdict") == "block", 1)).alias("blocked")))
    known = materialize(host_reputation(hosts).join(hosts.select("host", "pages"), "host"))
    judged = split_hot_join(ruled, known, ["host"], "pages")
    own = F.when(F.col("block_bound") > max_block_rate, "block").otherwise("allow")
    return judged.select("row", "host", "path", F.col("fit.name").alias("rule"),
                         F.coalesce("fit.verdict", own).alias("verdict"), "block_bound")
