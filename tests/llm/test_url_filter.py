"""URL rules and host reputation. All hosts are made up for the tests."""

from __future__ import annotations

import math

import pytest

from clicksift.llm.url_filter import Rule, host_reputation, judge_urls

RULES = [Rule("com", "/", "allow"), Rule("a.com", "/x/", "block"), Rule("www.a.com", "/x/", "allow"), Rule("net", "/y/", "block")]


def test_longest_rule_wins(spark):
    urls = {
        "http://A.com/x/1?q#f": ("a.com", "/x/1", "a.com/x/", "block"), "https://b.A.COM/x/": ("b.a.com", "/x/", "a.com/x/", "block"),
        "http://www.a.com/x/2": ("www.a.com", "/x/2", "www.a.com/x/", "allow"), "http://xa.com/x/": ("xa.com", "/x/", "com/", "allow"),
        "http://a.com?x": ("a.com", "", None, "allow"), "s://q.net/Y/": ("q.net", "/Y/", None, "allow"),
        "http://a.org/://b.com/x/": ("a.org", "/://b.com/x/", None, "allow"), "a.com/x/": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://é.com#": ("é.com", "", None, "allow"),
    }
    frame = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, host string")
    found = {r["row"]["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(frame, RULES).collect()}
    assert found == urls


def test_reputation_shrinks_to_the_level_above(spark):
    hosts = [("bad.x.net", 400, 390), ("new.x.net", 0, 0), ("good.y.net", 500, 1), ("one.y.net", 1, 1), ("z.org", 0, 0), ("", 0, 0)]
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(hosts, "host string, pages long, blocked long")).collect()}
    rate = {h: r["rate"] for h, r in found.items()}
    assert rate["bad.x.net"] > 0.9 and rate["good.y.net"] < 0.05
    assert rate["new.x.net"] > rate["z.org"] > rate["good.y.net"]
    assert rate["good.y.net"] < rate["one.y.net"] < 1
    assert all(0 <= r["block_bound"] <= r["rate"] <= 1 for r in found.values())


def plain_bounds(hosts):
    """Beta-binomial shrinking, one host at a time; ``hosts`` maps a host to its pages and its blocked pages."""
    part = lambda host, n: ".".join(host.split(".")[-n:])
    total = lambda level, name: [sum(own[i] for host, own in hosts.items() if part(host, level) == name) for i in (0, 1)]
    pages, blocked = (sum(own[i] for own in hosts.values()) for i in (0, 1))
    mean = blocked / pages
    spread = sum(b * b / n for n, b in hosts.values()) / pages - mean ** 2
    strength = min(max(mean * (1 - mean) / spread - 1, 1), 1000)
    out = {}
    for host, (n, b) in hosts.items():
        rate = mean
        for own, bad in (total(1, part(host, 1)), total(2, part(host, 2)), (n, b)):
            rate = (bad + strength * rate) / (own + strength)
        out[host] = max(rate - 1.64 * math.sqrt(rate * (1 - rate) / (n + strength + 1)), 0)
    return out


def test_bad_hosts_are_blocked_outside_the_rules(spark):
    """Both ``.net`` hosts have blocked pages, but only one has mostly such."""
    blocked = {"bad.net": (220, 200), "some.net": (300, 60), "www.some.net": (4, 1), "fine.com": (200, 0), "other.org": (50, 0)}
    urls = [f"http://{host}/{'y' if i < bad else 'z'}/{i}" for host, (n, bad) in blocked.items() for i in range(n)]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    found = judge_urls(frame, RULES).collect()
    assert {r["host"]: r["block_bound"] for r in found} == pytest.approx(plain_bounds(blocked))
    outside = {(r["host"], r["verdict"]) for r in found if r["rule"] is None}
    assert outside == {("bad.net", "block"), ("some.net", "allow"), ("www.some.net", "allow"), ("other.org", "allow")}
    assert judge_urls(frame.limit(0), RULES).count() == 0
