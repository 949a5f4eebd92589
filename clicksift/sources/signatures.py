"""The signature rule catalogue: validation, quarantine and loading.

A rule is usable when its pattern is non-empty and compiles as a Java regular
expression. Compilation is checked on the executors with ``try_reflect`` on
``java.util.regex.Pattern.compile``, which yields null instead of failing, so
one bad pattern never fails a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksift.functions.rules import Rule, RuleMatcher
from clicksift.functions.useragent import UNICODE_NOCASE

DETECTORS = ("taxonomy", "crawler_list", "catalogue")

RULE_COLUMNS = ["rule_id", "detector", "priority", "pattern", "category"]


def _compiles(pattern: F.Column) -> F.Column:
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"),
                         F.concat(F.lit(UNICODE_NOCASE), pattern)).isNotNull()


def _problem(pattern: F.Column) -> F.Column:
    return (F.when(pattern.isNull(), F.lit("null pattern"))
            .when(pattern == "", F.lit("empty pattern"))
            .when(~_compiles(pattern), F.lit("invalid regular expression")))


def read_signatures(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the catalogue into usable rules (unchanged) and quarantined ones
    (``rule_id, detector, pattern, reason``). Duplicates stay."""
    checked = rules.select(*RULE_COLUMNS, _problem(F.col("pattern")).alias("reason"))
    usable = checked.where(F.col("reason").isNull()).select(*RULE_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "rule_id", "detector", "pattern", "reason")
    return usable, quarantine


def require_rules(usable: DataFrame, detectors=DETECTORS) -> None:
    """Fail when one of ``detectors`` is left with no usable rule."""
    present = {r.detector for r in usable.where(F.col("detector").isin(list(detectors)))
               .select("detector").distinct().collect()}
    missing = [d for d in detectors if d not in present]
    if missing:
        raise ValueError(f"no usable rule left for detector(s) {missing}")


def read_signature_csv(spark: SparkSession, path: str, detector: str = "catalogue") -> DataFrame:
    """Load a published ``n,regex_pattern`` catalogue file as rules of one
    detector; the line number doubles as priority. Values are not trimmed."""
    schema = T.StructType([T.StructField("n", T.LongType()),
                           T.StructField("regex_pattern", T.StringType())])
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(schema).csv(path))
    return raw.select(F.col("n").alias("rule_id"), F.lit(detector).alias("detector"),
                      F.col("n").cast("int").alias("priority"),
                      F.regexp_replace("regex_pattern", "\r$", "").alias("pattern"),
                      F.lit(None).cast("string").alias("category"))


def rule_matchers(rules: DataFrame, detectors=DETECTORS) -> dict[str, RuleMatcher]:
    """Validate the catalogue and build one matcher per detector in a single
    pass over the rules. A catalogue is configuration of a fixed size, so it
    is read whole. Fails only when a detector is left with no usable rule."""
    usable, _ = read_signatures(rules)
    rows = (usable.where(F.col("detector").isin(list(detectors)))
            .select("detector", "rule_id", "priority", "pattern", "category")
            .collect())
    by_detector: dict[str, list[Rule]] = {name: [] for name in detectors}
    for r in rows:
        by_detector[r.detector].append(Rule(int(r.rule_id), int(r.priority), r.pattern, r.category))
    matchers = {}
    for name in detectors:
        if not by_detector[name]:
            raise ValueError(f"detector {name!r} has no usable rule")
        matchers[name] = RuleMatcher(by_detector[name])
    return matchers
