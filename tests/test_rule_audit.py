"""The rule audit against testing every rule on every user agent."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from clicksift.functions.rules import required_literal
from clicksift.functions.useragent import UNICODE_NOCASE, allowlisted, keyword_vote
from clicksift.operators.rule_audit import audit_rules
from clicksift.plans import queries
from clicksift.sources.hits import read_hits
from clicksift.sources.signatures import read_signatures
from clicksift.sources.tables import TableDirectory


def plain_audit(hits, rules):
    """Rule by rule, each searched for in every distinct string."""
    counts = {r["useragent"]: r["count"] for r in hits.where("useragent is not null").where(~allowlisted(F.col("useragent"))).groupBy("useragent").count().collect()}
    spark = hits.sparkSession
    uas = spark.createDataFrame([(u,) for u in counts], "ua string").coalesce(1).cache()
    rows = rules.collect()
    caught = {r["rule_id"]: set() for r in rows}
    for start in range(0, len(rows), 100):
        part = rows[start:start + 100]
        for found in uas.select("ua", *[F.col("ua").rlike(UNICODE_NOCASE + r["pattern"]).alias(f"r{i}") for i, r in enumerate(part)]).collect():
            for i, r in enumerate(part):
                if found[i + 1]:
                    caught[r["rule_id"]].add(found["ua"])
    keywords = {r["ua"] for r in uas.where(keyword_vote(F.col("ua"))).collect()}
    times = {}
    for own in caught.values():
        for ua in own:
            times[ua] = times.get(ua, 0) + 1
    out = {}
    for r in rows:
        own = caught[r["rule_id"]]
        only = {u for u in own if times[u] == 1 and u not in keywords}
        out[r["rule_id"]] = (r["detector"], len(own), sum(counts[u] for u in own), len(only), sum(counts[u] for u in only))
    return out


def as_dict(df):
    rows = df.collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_every_rule_of_the_catalogue(spark, tables_root):
    tables = TableDirectory(spark, f"{tables_root}/odd")
    found = as_dict(queries.audit_rules(spark, f"{tables_root}/odd"))
    assert found == plain_audit(read_hits(tables), read_signatures(tables.read("ua_rules"))[0])
    assert sum(r[1] > 0 for r in found.values()) > 10 and any(r[3] > 0 for r in found.values())


def test_unusual_patterns(spark):
    patterns = ["b+cde?f", "(?:ab|cd)ef", "x|yz|long name", r"\d{3}", r"go\-fetch/\d", "[^]a]bcd", "^start", " pad ", "sky", "SKIN",
                r"\x61bc", r"(.)\1zz", "(?i)ABC", "(?=.*q)uvw", "a{2}bcd", r"\Qa.b\E", "éclair", "x.*y.*zap", "dup", "dup", r"tail\.$"]
    rules = spark.createDataFrame([(i, "catalogue", p) for i, p in enumerate(patterns)], "rule_id long, detector string, pattern string")
    texts = ["bcdf", "bbcdef", "cdef", "yz", "LONG name", "a123", "Go-Fetch/2", "zbcd", "]bcd", "start", "restart", "a pad b", "ſKy", "SKİN",
             "skın", "abc", "aazz", "q uvw", "uvw q", "uvw", "aabcd", "abcd", "a.b", "axb", "ÉCLAIR", "x1y2zap", "dup", "my.tail.", "", "x", None, "CUBOT dup", "dup bot"]
    hits = spark.createDataFrame([(t,) for i, t in enumerate(texts) for _ in range(i % 3 + 1)], "useragent string")
    found = as_dict(audit_rules(hits, rules))
    assert found == plain_audit(hits, rules)
    assert found[patterns.index("sky")][1] == 1 and found[patterns.index("SKIN")][1] == 2


@pytest.mark.parametrize(("pattern", "text"), [
    ("Zentrix/\\d", "zentrix/"), ("ab+cde", "cde"), ("abc?d", "ab"), ("(?:abc)de", "de"), ("[a-z]+x", "x"), ("a\\.b", "a.b"), ("\\x41bc", ""), ("ab{0,2}cde", "cde"), ("^$", "")])
def test_required_text(pattern, text):
    assert required_literal(pattern) == text
    assert re.compile(pattern)
