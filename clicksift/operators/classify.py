"""User-agent classification: allowlist, detector vote, threshold, category.

A detector is a name and a function from a UA ``Column`` to a boolean
``Column``. The built-in four are the taxonomy, crawler-list and catalogue
rule sets plus the fixed keyword pattern. The whole verdict is one projection
of built-in expressions, so it runs on the executors inside generated code;
:func:`classify_rows` evaluates each distinct string once and joins the
verdicts back to every row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksift.functions.useragent import allowlisted, keyword_vote
from clicksift.operators.joins import split_hot_join
from clicksift.plans.workspace import materialize
from clicksift.sources.signatures import rule_matchers

Detector = tuple[str, Callable[[Column], Column]]
Categorizer = Callable[[Column], Column]

VERDICT_COLUMNS = ["is_bot", "votes", "detected_by", "category"]
#: What ``detected_by`` holds for exempt devices and apps.
ALLOWLISTED = "allowlist"
DETECTOR_ORDER = ("taxonomy", "crawler_list", "catalogue", "keyword")


def builtin_detectors(rules: DataFrame) -> tuple[list[Detector], Categorizer]:
    """The four built-in detectors, in voting order, and the taxonomy
    categorizer, all built from the signature catalogue."""
    matchers = rule_matchers(rules)
    detectors = [
        ("taxonomy", matchers["taxonomy"].vote),
        ("crawler_list", matchers["crawler_list"].vote),
        ("catalogue", matchers["catalogue"].vote),
        ("keyword", keyword_vote),
    ]
    return detectors, matchers["taxonomy"].category


def python_detector(func: Callable[[str], bool]) -> Callable[[Column], Column]:
    """Adapt a plain ``str -> bool`` function into a detector. It runs as an
    Arrow-batched pandas UDF; an exception or a null result is no vote."""

    @F.pandas_udf(T.BooleanType())
    def _vote(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return False
            try:
                return bool(func(v))
            except Exception:
                return False
        return s.map(one).astype(bool)

    return _vote


def python_categorizer(func: Callable[[str], str]) -> Categorizer:
    """Adapt a plain ``str -> str`` function into a categorizer; an exception
    or a null result gives ``''``."""

    @F.pandas_udf(T.StringType())
    def _category(s: pd.Series) -> pd.Series:
        def one(v):
            if v is None:
                return ""
            try:
                out = func(v)
            except Exception:
                return ""
            return "" if out is None else str(out)
        return s.map(one)

    return _category


def classify(df: DataFrame, ua_col: str, detectors: list[Detector], min_votes: int = 1,
             categorizer: Categorizer | None = None) -> DataFrame:
    """Add ``is_bot, votes, detected_by, category`` to every row of ``df``.

    Allowlisted UAs get ``(false, 0, 'allowlist', '')``; a null UA gets
    ``(false, 0, '', '')``. Otherwise ``votes`` counts the detectors that
    match, ``detected_by`` names them in detector order (also below the
    threshold), ``is_bot`` is ``votes >= min_votes`` and ``category`` comes
    from the categorizer for bots only. A detector that yields null does not
    vote. ``min_votes`` is not validated: 0 makes every UA a bot."""
    ua = F.col(ua_col)
    flag_names = [f"__vote_{i}" for i in range(len(detectors))]
    # The flags are materialised as columns first; the optimiser will not
    # inline a regex search into each of its several uses.
    flagged = df.select("*", *[F.coalesce(fn(ua), F.lit(False)).alias(n)
                                for (_, fn), n in zip(detectors, flag_names)],
                        allowlisted(ua).alias("__allow"))
    flags = [F.col(n) for n in flag_names]
    raw_votes = reduce(lambda a, b: a + b, [f.cast("int") for f in flags], F.lit(0))
    raw_by = (F.concat_ws(",", *[F.when(f, F.lit(name)) for (name, _), f in zip(detectors, flags)])
              if detectors else F.lit(""))
    null_ua, allow = ua.isNull(), F.col("__allow")
    is_bot = (F.when(null_ua | allow, F.lit(False))
              .otherwise(raw_votes >= F.lit(min_votes)))
    votes = F.when(null_ua | allow, F.lit(0)).otherwise(raw_votes).cast("int")
    detected_by = (F.when(null_ua, F.lit("")).when(allow, F.lit(ALLOWLISTED))
                   .otherwise(raw_by))
    out = flagged.select(*df.columns, is_bot.alias("is_bot"), votes.alias("votes"),
                         detected_by.alias("detected_by"))
    if categorizer is None:
        category = F.lit("")
    else:
        category = F.when(F.col("is_bot"), F.coalesce(categorizer(ua), F.lit(""))).otherwise(F.lit(""))
    return out.withColumn("category", category)


def allowlist_match(uas: DataFrame, ua_col: str = "User_agent") -> DataFrame:
    """Add ``allowlisted``: the UA names a real device or app."""
    return uas.withColumn("allowlisted", allowlisted(F.col(ua_col)))


def keyword_detector(uas: DataFrame, ua_col: str = "User_agent") -> DataFrame:
    """Add ``keyword_vote``: the fixed keyword pattern is found."""
    return uas.withColumn("keyword_vote", keyword_vote(F.col(ua_col)))


def rule_detector(uas: DataFrame, rules: DataFrame, detector: str, ua_col: str = "User_agent") -> DataFrame:
    """Add ``<detector>_vote``: some usable rule of that rule set matches."""
    matcher = rule_matchers(rules)[detector]
    return uas.withColumn(f"{detector}_vote", matcher.vote(F.col(ua_col)))


def taxonomy_detector(uas: DataFrame, rules: DataFrame, ua_col: str = "User_agent") -> DataFrame:
    return rule_detector(uas, rules, "taxonomy", ua_col)


def crawler_list_detector(uas: DataFrame, rules: DataFrame, ua_col: str = "User_agent") -> DataFrame:
    return rule_detector(uas, rules, "crawler_list", ua_col)


def catalogue_detector(uas: DataFrame, rules: DataFrame, ua_col: str = "User_agent") -> DataFrame:
    return rule_detector(uas, rules, "catalogue", ua_col)


def categorize_bots(uas: DataFrame, rules: DataFrame, ua_col: str = "User_agent") -> DataFrame:
    """Add ``category``: that of the best matching taxonomy rule, or ``''``."""
    matcher = rule_matchers(rules)["taxonomy"]
    return uas.withColumn("category", matcher.category(F.col(ua_col)))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over two tasks per core. Regex votes cost far
    more CPU than their input's bytes suggest, and adaptive execution would
    otherwise pack a few megabytes of distinct UAs into a single task."""
    n = max(2 * df.sparkSession.sparkContext.defaultParallelism, 1)
    return df.repartition(n)


def classify_user_agents(uas: DataFrame, rules: DataFrame, min_votes: int = 1,
                         ua_col: str = "User_agent") -> DataFrame:
    """Verdicts with the built-in detectors and the taxonomy categorizer."""
    detectors, categorizer = builtin_detectors(rules)
    return classify(uas, ua_col, detectors, min_votes, categorizer)


def classify_rows(df: DataFrame, ua_col: str, rules: DataFrame | None = None, min_votes: int = 1,
                  detectors: list[Detector] | None = None,
                  categorizer: Categorizer | None = None) -> DataFrame:
    """Give every row the verdict of its raw UA string while evaluating each
    distinct string once: group by the raw string (counting its rows),
    classify each group once, and join the verdicts back. Null UAs get the
    null verdict. Other columns pass through.

    The verdicts are checkpointed, then joined with :func:`split_hot_join`:
    a UA that carries a large share of the rows (a busy crawler) is joined
    map-side from a broadcast of the few such UAs, and the rest shuffle.
    The join key leads with a 64-bit hash of the UA: most UAs share the
    prefix ``Mozilla/5.0 (``, which would make a sort compare whole strings."""
    if detectors is None:
        detectors, categorizer = builtin_detectors(rules)
    ua = F.col(ua_col)
    keys = [F.xxhash64(ua).alias("__h"), F.coalesce(ua, F.lit("")).alias("__k"), ua.isNull().alias("__null")]
    counted = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
               .withColumn("__ua", F.when(~F.col("__null"), F.col("__k"))))
    verdicts = classify(spread(counted), "__ua", detectors, min_votes, categorizer).drop("__ua")
    verdicts = materialize(verdicts)
    rows = df.select("*", *keys)
    joined = split_hot_join(rows, verdicts, ["__h", "__k", "__null"], "__rows")
    return joined.drop("__h", "__k", "__null")


def classify_hits(hits: DataFrame, rules: DataFrame, ua_col: str = "useragent", min_votes: int = 1) -> DataFrame:
    """Every hit with the verdict of its raw UA (see :func:`classify_rows`)."""
    return classify_rows(hits, ua_col, rules, min_votes)
