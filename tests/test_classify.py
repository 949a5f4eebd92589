"""User-agent classification: allowlist, votes, threshold, voters, category.

The small rule table is made up for the tests, and the UA strings are
generated from it.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicksift.functions.rules import RuleMatcher, Rule, combined_patterns, literal_prefix
from clicksift.functions.useragent import keyword_vote
from clicksift.operators.classify import (builtin_detectors, classify, classify_rows, classify_user_agents,
                                          python_detector)
from clicksift.sources.signatures import read_signatures, rule_matchers

RULE_SCHEMA = "rule_id bigint, detector string, priority int, pattern string, category string"

# A tiny catalogue, made up for the tests: seven agents in three categories,
# plus general rules for each rule set.
TEST_RULES = [(n, "taxonomy", 10 + n, f"sample-agent-{n}x", f"Kind {n % 3}") for n in range(1, 8)] + [
    (8, "taxonomy", 900, "bot", "Crawler"),
    (9, "crawler_list", 100, "^curl/", None),
    (10, "catalogue", 500, "(?=.*probe)uptime", None),
]

# Made up for the tests: every named agent of the rules above in three spellings,
# one client per kind of keyword, and browsers and phones that are no bots.
NAMED = {f"{start}{pattern}/{n}": category for n, (_, _, _, pattern, category) in enumerate(TEST_RULES[:7], 1)
         for start in ("", "Sample/5.0 (like ", "X ")}
KEYWORDED = [f"{word}/{n}.0 (made-up)" for n, word in enumerate(
    ["examplecrawler", "samplespider", "python-requests", "okhttp", "wget", "HeadlessChrome", "Lighthouse"], 1)]
HUMANS = [f"Browser/{n}.{m} (Desktop; en)" for n in (1, 22) for m in (0, 7)]
CUBOTS = [f"Browser/{n}.0 (Phone; CUBOT{separator}X{n})" for n, separator in enumerate("_ ", 1)]


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(TEST_RULES, RULE_SCHEMA)


def verdicts(spark, rules, uas, min_votes=1):
    df = spark.createDataFrame([(u,) for u in uas], "User_agent string")
    return {r.User_agent: r for r in classify_user_agents(df, rules, min_votes).collect()}


def test_bots_humans_and_allowlist(spark, rules):
    bots = [*NAMED, *KEYWORDED]
    out = verdicts(spark, rules, bots + HUMANS + CUBOTS)
    assert [u for u in bots if not out[u].is_bot] == []
    assert [u for u in HUMANS if out[u].is_bot] == []
    for u in CUBOTS:
        assert (out[u].is_bot, out[u].votes, out[u].detected_by, out[u].category) == (False, 0, "allowlist", "")


def test_categories(spark, rules):
    out = verdicts(spark, rules, [*NAMED, *HUMANS])
    assert {u: out[u].category for u in NAMED} == NAMED
    assert {out[u].category for u in HUMANS} == {""}


def test_keyword_detector_alone(spark):
    df = spark.createDataFrame([("python-requests/2.31",), ("Go-http-client/2.0",), ("okhttp/4.12",),
                                ("Mozilla/5.0 Chrome/120",), (None,)], "ua string")
    got = [r.v for r in df.select(keyword_vote(F.col("ua")).alias("v")).collect()]
    assert got == [True, True, True, False, False]


def test_threshold_voters_and_category_below_threshold(spark, rules):
    ua = "curl/8.4.0"
    out = verdicts(spark, rules, [ua], min_votes=3)[ua]
    assert (out.is_bot, out.votes, out.detected_by, out.category) == (False, 2, "crawler_list,keyword", "")
    assert verdicts(spark, rules, [ua], min_votes=2)[ua].is_bot


def test_allowlist_wins_over_detectors(spark, rules):
    ua = "CUBOT curl/7.1 sample-agent-1x robot  vacuum"
    out = verdicts(spark, rules, [ua])[ua]
    assert (out.is_bot, out.votes, out.detected_by) == (False, 0, "allowlist")


def test_null_and_repeats(spark, rules):
    df = spark.createDataFrame([(None,), ("curl/1",), ("curl/1",)], "User_agent string")
    rows = classify_user_agents(df, rules).collect()
    assert len(rows) == 3
    null = [r for r in rows if r.User_agent is None][0]
    assert (null.is_bot, null.votes, null.detected_by, null.category) == (False, 0, "", "")


def test_min_votes_zero_flags_everything_but_allowlist(spark, rules):
    out = verdicts(spark, rules, [HUMANS[0], CUBOTS[0]], min_votes=0)
    assert out[HUMANS[0]].is_bot and not out[CUBOTS[0]].is_bot


def test_raising_min_votes_never_adds_a_bot(spark, rules):
    uas = [*NAMED, *KEYWORDED, *HUMANS, *CUBOTS]
    previous = None
    for k in range(0, 6):
        bots = {u for u, r in verdicts(spark, rules, uas, k).items() if r.is_bot}
        if previous is not None:
            assert bots <= previous
        previous = bots


def test_signature_quarantine(spark):
    rows = [(1, "catalogue", 1, "qubit[", None), (2, "catalogue", 1, "", None), (3, "catalogue", 1, " pad", None),
            (4, "catalogue", 1, "^anchored", None), (5, "catalogue", 1, "a,b", None),
            (6, "catalogue", 1, "(?=.*x)y", None), (7, "catalogue", 1, "dup", None), (8, "catalogue", 1, "dup", None)]
    usable, aside = read_signatures(spark.createDataFrame(rows, RULE_SCHEMA))
    assert sorted(r.rule_id for r in usable.collect()) == [3, 4, 5, 6, 7, 8]
    reasons = {r.rule_id: r.reason for r in aside.collect()}
    assert reasons == {1: "invalid regular expression", 2: "empty pattern"}
    kept = {r.rule_id: r.pattern for r in usable.collect()}
    assert kept[3] == " pad"


def test_rule_shapes_match_as_regexes(spark):
    rules = [Rule(1, 1, " pad"), Rule(2, 1, "^anchored"), Rule(3, 1, "a,b"), Rule(4, 1, "(?=.*probe)uptime"),
             Rule(5, 1, "left|right"), Rule(6, 1, "MIXED")]
    m = RuleMatcher(rules)
    cases = {"x pad": True, "pad": False, "anchored x": True, "x anchored": False, "a,b": True,
             "uptime probe": True, "uptime": False, "far right": True, "mixed case": True, "none": False}
    df = spark.createDataFrame([(k,) for k in cases], "ua string")
    got = {r.ua: r.v for r in df.select("ua", m.vote(F.col("ua")).alias("v")).collect()}
    assert got == cases


def test_literal_prefix_split():
    assert literal_prefix("Zentrixbot") == ("zentrixbot", "")
    assert literal_prefix("go-http-client/\\d") == ("go-http-client/", "\\d")
    assert literal_prefix("crawl(er)?\\b") == ("crawl", "(er)?\\b")
    assert literal_prefix("abc?") == ("ab", "c?")
    assert literal_prefix("^curl/") == ("", "^curl/")
    assert literal_prefix("node-fetch|got\\(") == ("", "node-fetch|got\\(")


def test_folded_patterns_equal_rule_by_rule_search(spark, tables_root):
    """Brute force: the folded votes and categories equal a search with each
    rule alone, over the real catalogue and every distinct web UA."""
    folder = f"{tables_root}/sf0.01"
    raw_rules = spark.read.parquet(f"{folder}/ua_rules.parquet")
    usable, _ = read_signatures(raw_rules)
    rules = usable.collect()
    uas = (spark.read.parquet(f"{folder}/web_hits.parquet")
           .select(F.col("_ridgeline.device.useragent").alias("ua")).where("ua is not null").distinct())
    matchers = rule_matchers(raw_rules)
    exprs = [matchers[d].vote(F.col("ua")).alias(d) for d in matchers]
    exprs.append(matchers["taxonomy"].category(F.col("ua")).alias("category"))
    one_by_one = [F.coalesce(F.col("ua").rlike("(?iU)" + r.pattern), F.lit(False)).alias(f"r{i}")
                  for i, r in enumerate(rules)]
    rows = uas.select("ua", *exprs, *one_by_one).collect()
    for row in rows:
        hits = [rules[i] for i in range(len(rules)) if row[f"r{i}"]]
        for d in matchers:
            assert row[d] == any(r.detector == d for r in hits), (d, row.ua)
        tax = sorted((r.priority, r.rule_id, r.category or "") for r in hits if r.detector == "taxonomy")
        assert row.category == (tax[0][2] if tax else ""), row.ua


def test_combined_patterns_split_below_size_limit():
    pats = [f"token{i:05d}x" for i in range(3000)]
    out = combined_patterns(pats, max_chars=5000)
    assert len(out) > 1 and all(len(p) < 8000 for p in out)


def test_classify_rows_keeps_every_row(spark, rules):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(["curl/1", "curl/1", None, "Chrome"])],
                               "id int, ua string")
    out = classify_rows(df, "ua", rules).orderBy("id").collect()
    assert [r.id for r in out] == [0, 1, 2, 3]
    assert out[0].votes == out[1].votes and out[0].is_bot
    assert (out[2].is_bot, out[2].detected_by) == (False, "")


def test_python_detector_failure_is_no_vote(spark):
    def fragile(ua: str) -> bool:
        if "boom" in ua:
            raise RuntimeError("detector failure made up for the test")
        return ua.startswith("x")

    df = spark.createDataFrame([("xa",), ("boom",), ("y",), (None,)], "ua string")
    out = classify(df, "ua", [("fragile", python_detector(fragile))], 1).collect()
    assert [(r.ua, r.votes) for r in out] == [("xa", 1), ("boom", 0), ("y", 0), (None, 0)]


def test_builtin_detector_order(spark, rules):
    names = [n for n, _ in builtin_detectors(rules)[0]]
    assert names == ["taxonomy", "crawler_list", "catalogue", "keyword"]


def test_both_category_searches_agree(spark, tables_root):
    """The one-regex first-run search equals the search by halves, and a
    rule set with a lookbehind takes the halves path."""
    from clicksift.functions.rules import _first_run_by_halves, _first_run_by_length, position_safe
    folder = f"{tables_root}/sf0.01"
    matcher = rule_matchers(spark.read.parquet(f"{folder}/ua_rules.parquet"))["taxonomy"]
    runs = matcher._runs()
    uas = (spark.read.parquet(f"{folder}/web_hits.parquet")
           .select(F.col("_ridgeline.device.useragent").alias("ua")).distinct())
    ua = F.col("ua")
    rows = uas.select(F.coalesce(_first_run_by_length(ua, runs), F.lit("")).alias("a"),
                      F.coalesce(_first_run_by_halves(ua, runs), F.lit("")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert not position_safe("(?<=x)bot") and position_safe("^curl/")
    lookbehind = RuleMatcher([Rule(1, 1, "(?<=;)bot", "A"), Rule(2, 2, "bot", "B")])
    df = spark.createDataFrame([("x;bot",), ("xbot",), ("none",)], "ua string")
    assert [r.c for r in df.select(lookbehind.category(F.col("ua")).alias("c")).collect()] == ["A", "B", ""]


def test_search_rewrites_keep_every_answer(spark):
    """Trimmed leading repeats, grouped anchors and gated trees answer every
    search exactly as the patterns one by one."""
    import random
    from clicksift.functions.rules import any_match, trimmed_for_search
    patterns = ["[a-z]+-scout/", "\\w*bot", ".+probe", "^curl/", "^CURL/\\d", "x*", " pad", "ab|^cd", "[0-9]+x"]
    assert trimmed_for_search("[a-z]+-scout/") == "[a-z]-scout/" and trimmed_for_search("x*") == "x*"
    rng = random.Random(5)
    alphabet = "abcdxyz-/ 019PROBEscout"
    strings = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(400)]
    strings += ["curl/8", "CURL/9", "my-scout/1", "cd", "zcd", "-scout/", "probe", "xprobe", " pad", "9x"]
    df = spark.createDataFrame([(s,) for s in strings], "ua string")
    ua = F.col("ua")
    cols = [any_match(ua, patterns).alias("all")] + [
        F.coalesce(ua.rlike("(?iU)" + p), F.lit(False)).alias(f"p{i}") for i, p in enumerate(patterns)]
    for row in df.select("ua", *cols).collect():
        assert row["all"] == any(row[f"p{i}"] for i in range(len(patterns))), row.ua
