"""Sessionization, rollup and features against hand-made edge cases and a
brute-force per-visitor loop."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from clicksift.operators.sessions import (gap_variance, path_entropy, session_features, sequential_browsing,
                                          session_gap_regularity, session_rollup, sessionize)

from compare import AS_OF

SCHEMA = ("event_id bigint, visitor_id string, ts timestamp, event_type string, page_url string, "
          "useragent string, referrer string, cart_add_flag boolean")
T0 = dt.datetime(2026, 12, 1, 0, 0, 0)


def hit(i, v, seconds, event="view", url="/p", ua="ua", ref=None, cart=False):
    return (i, v, T0 + dt.timedelta(seconds=seconds), event, url, ua, ref, cart)


def by_id(df):
    return {r.event_id: r for r in df.collect()}


@pytest.mark.parametrize("bucket", [3600, 60, 7, None])
def test_gap_edges(spark, bucket):
    rows = [hit(1, "a", 0), hit(2, "a", 1800), hit(3, "a", 3600.9), hit(4, "a", 5401.95), hit(5, "a", 5401.95),
            hit(6, "b", 100), hit(7, "b", 100)]
    out = by_id(sessionize(spark.createDataFrame(rows, SCHEMA), 1800, bucket))
    assert [out[i].gap_seconds for i in range(1, 8)] == [None, 1800, 1800, 1801, 0, None, 0]
    assert [out[i].new_session_flag for i in range(1, 8)] == [1, 0, 0, 1, 0, 1, 0]
    assert [out[i].session_id for i in range(1, 8)] == ["a_1", "a_1", "a_1", "a_2", "a_2", "b_1", "b_1"]


def test_ties_after_long_gap_share_the_new_session(spark):
    rows = [hit(1, "a", 0), hit(3, "a", 9000), hit(2, "a", 9000)]
    out = by_id(sessionize(spark.createDataFrame(rows, SCHEMA)))
    assert out[2].session_id == out[3].session_id == "a_2"
    assert (out[2].new_session_flag, out[3].new_session_flag) == (1, 0)


def brute_force(rows, gap):
    out = {}
    for v in sorted({r[1] for r in rows}):
        mine = sorted([r for r in rows if r[1] == v], key=lambda r: (r[2], r[0]))
        n, prev = 0, None
        for r in mine:
            sec = math.floor((r[2] - dt.datetime(1970, 1, 1)).total_seconds())
            g = None if prev is None else sec - prev
            flag = 1 if g is None or g > gap else 0
            n += flag
            out[r[0]] = (g, flag, f"{v}_{n}")
            prev = sec
    return out


@pytest.mark.parametrize("bucketing", [{"bucket_seconds": 3600}, {"bucket_seconds": 31}, {},
                                       {"heavy_visitor_hits": 100, "heavy_bucket_seconds": 300},
                                       {"heavy_visitor_hits": 10, "heavy_bucket_seconds": 7}])
def test_random_timelines_match_brute_force(spark, bucketing):
    rng = random.Random(7)
    rows, i = [], 0
    # One hot visitor with steady traffic across many buckets, and a few
    # sparse ones; some timestamps carry fractions.
    for v, n, spread in [("hot", 1500, 86400), ("v1", 40, 20000), ("v2", 25, 200000), ("v3", 3, 10)]:
        for _ in range(n):
            i += 1
            rows.append(hit(i, v, round(rng.uniform(0, spread), rng.choice([0, 0, 3]))))
    got = by_id(sessionize(spark.createDataFrame(rows, SCHEMA), 1800, **bucketing))
    want = brute_force(rows, 1800)
    assert {k: (r.gap_seconds, r.new_session_flag, r.session_id) for k, r in got.items()} == want


def test_rollup_and_features(spark):
    rows = [hit(1, "a", 0, "click", "/x", "ua-b", None, True),
            hit(2, "b", 0, "view", "/1", "ua-a", None),
            hit(3, "b", 10.5, "Click", "/1", "ua-c", ""),
            hit(4, "b", 20, "click", None, None, "x")]
    feats = {r.session_id: r for r in session_features(session_rollup(sessionize(
        spark.createDataFrame(rows, SCHEMA)))).collect()}
    a, b = feats["a_1"], feats["b_1"]
    assert (a.n_hits, a.duration_seconds, a.hits_per_second_peak, a.interaction_ratio) == (1, 0.0, 1.0, 2.0)
    assert a.single_hit_session and a.referrer_missing
    assert (b.n_hits, b.unique_pages, b.n_clicks, b.useragent, b.referrer) == (3, 1, 1, "ua-c", "x")
    assert not b.referrer_missing and b.duration_seconds == 20.0


def test_path_entropy_and_gap_variance(spark):
    rows = [hit(1, "a", 0, url="a"), hit(2, "a", 1, url="a"), hit(3, "a", 2, url="b"), hit(4, "a", 4, url="b"),
            hit(5, "b", 0, url="a"), hit(6, "b", 1, url="a"),
            hit(7, "c", 0, url=None), hit(8, "c", 5, url=None)]
    s = sessionize(spark.createDataFrame(rows, SCHEMA))
    ent = {r.session_id: r.path_entropy for r in path_entropy(s).collect()}
    assert ent == {"a_1": 1.0, "b_1": 0.0, "c_1": 0.0}
    gv = {r.session_id: (r.n_gaps, r.gap_variance) for r in gap_variance(s).collect()}
    assert gv["a_1"] == (3, pytest.approx(1 / 3))
    assert gv["b_1"] == (1, None)


def test_gap_regularity(spark):
    """Steady, uneven, single-gap and zero-gap sessions, and a visitor split in two."""
    rows = [hit(1, "a", 0), hit(2, "a", 10), hit(3, "a", 20), hit(4, "a", 30),
            hit(5, "b", 0), hit(6, "b", 1), hit(7, "b", 11),
            hit(8, "c", 0), hit(9, "c", 5),
            hit(10, "d", 0), hit(11, "d", 0), hit(12, "d", 0),
            hit(13, "e", 0), hit(14, "e", 4000), hit(15, "e", 4002), hit(16, "e", 4006)]
    got = {r.session_id: (r.n_gaps, r.mean_gap_seconds, r.gap_cv)
           for r in session_gap_regularity(sessionize(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got["a_1"] == (3, 10.0, 0.0)
    sd = ((1 - 5.5) ** 2 + (10 - 5.5) ** 2) ** 0.5
    assert got["b_1"] == (2, 5.5, pytest.approx(sd / 5.5))
    assert got["c_1"] == (1, 5.0, None)
    assert got["d_1"] == (2, 0.0, None)
    assert got["e_1"] == (0, None, None)
    assert got["e_2"] == (2, 3.0, pytest.approx(2 ** 0.5 / 3))


def test_hit_counts_add_up(spark, tables_root):
    from clicksift.plans import queries
    folder = f"{tables_root}/odd"
    hits = queries.sessionize(spark, folder, AS_OF)
    sessions = queries.session_rollup(spark, folder, AS_OF)
    assert sessions.agg(F.sum("n_hits")).first()[0] == hits.count()


def test_reports_equal_a_loop_over_visitors(spark, tables_root):
    """Sessions of a whole snapshot, rebuilt visitor by visitor in plain Python."""
    from clicksift.plans import behaviour, queries
    folder = f"{tables_root}/odd"
    web = spark.read.parquet(f"{folder}/web_hits.parquet")
    rows = behaviour.session_hits(web, AS_OF, queries.SESSION_DAYS).collect()
    want = brute_force([(r.event_id, r.visitor_id, r.ts) for r in rows], 1800)
    # Hits delivered twice keep their id, so only the session is compared by id.
    assert {r.event_id: r.session_id for r in rows} == {i: session for i, (_, _, session) in want.items()}
    sessions = {}
    for r in rows:
        sessions.setdefault(r.session_id, []).append(r)
    rollup = {r.session_id: r for r in queries.session_rollup(spark, folder, AS_OF).collect()}
    features = {r.session_id: r for r in queries.session_features(spark, folder, AS_OF).collect()}
    variance = {r.session_id: r for r in queries.gap_variance(spark, folder, AS_OF).collect()}
    assert rollup.keys() == features.keys() == sessions.keys()
    for name, hits in sessions.items():
        pages = {h.page_url for h in hits if h.page_url is not None}
        assert (rollup[name].n_hits, rollup[name].unique_pages) == (len(hits), len(pages))
        assert features[name].single_hit_session == (len(hits) == 1)
        gaps = [h.gap_seconds for h in hits if not h.new_session_flag and h.gap_seconds is not None]
        if len(gaps) > 1:
            mean = sum(gaps) / len(gaps)
            assert variance[name].gap_variance == pytest.approx(sum((g - mean) ** 2 for g in gaps) / (len(gaps) - 1))


def test_bursts_and_wrong_clocks_do_not_move_the_lookback(spark, scratch):
    from clicksift.plans import queries
    days = [dt.datetime(2026, 11, 20, 12), dt.datetime(2026, 11, 25, 12), dt.datetime(2026, 11, 26, 12), dt.datetime(2026, 12, 15, 12), dt.datetime(2030, 1, 1)]
    # Hits made up for the test: one crawler burst, long before the report date.
    spark.createDataFrame([(t,) for t in days + days[:1] * 100], "timestamp timestamp").write.parquet(f"{scratch}/web_hits.parquet")
    got = sorted(r["timestamp"] for r in queries.lookback(spark, scratch, AS_OF).collect())
    assert got == days[2:]


def plain_runs(urls):
    """Distinct numbered pages and the longest unbroken run of numbers under one prefix."""
    pages = set()
    for url in urls:
        found = re.fullmatch(r"(.*/)([0-9]{1,18})", re.split(r"[?#]", url or "", maxsplit=1)[0], re.DOTALL)
        if found:
            pages.add((found[1], int(found[2])))
    longest = 0
    for prefix, number in pages:
        length = 1
        while (prefix, number + length) in pages:
            length += 1
        longest = max(longest, length)
    return len(pages), longest, longest / len(pages) if pages else 0.0


@pytest.mark.parametrize("numbers_per_range", [1, 3, 10_000])
def test_sequential_browsing_equals_plain_search(spark, numbers_per_range):
    rng = random.Random(2)
    rows = [("example", u) for u in ["/p/7", "/p/9", "/p/8?x=1", "/p/8", "/c/10"]]
    rows += [("none", u) for u in [None, "", "/p/", "/p/1x", "/p/1/", "12", "/p?/5", "/p/5\n", "/p/" + "1" * 19, "/p/\u0661"]]
    rows += [("odd", u) for u in ["/p/007", "/p/8#a", "/P/9", "/p/999999999999999999", "/p/0", "/p/1", "/a\nb/2"]]
    rows += [(f"s{rng.randrange(20)}", f"/{rng.choice('ab')}/{rng.randrange(40)}") for _ in range(500)]
    rows += [("crawler", f"/item/{n}") for n in range(1995, 2995)]
    found = sequential_browsing(spark.createDataFrame(rows, "session_id string, page_url string"), numbers_per_range)
    sessions = {s for s, _ in rows}
    assert {r["session_id"]: tuple(r)[1:] for r in found.collect()} == {
        s: plain_runs([u for own, u in rows if own == s]) for s in sessions}
    assert plain_runs([u for s, u in rows if s == "example"]) == (4, 3, 0.75)
