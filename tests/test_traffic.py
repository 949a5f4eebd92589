"""The stored clean hits and the reports on bot-free traffic, by their laws and by plain loops."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicksift.operators import traffic
from clicksift.operators.classify import classify_rows
from clicksift.plans import queries
from clicksift.plans.discovery import rebuild_registry
from clicksift.sinks.versions import current_version, publish_version
from clicksift.sources.hits import lookback, profile_field, read_hits
from clicksift.sources.registry import known_bot_keys
from clicksift.sources.tables import TableDirectory

from compare import AS_OF


@pytest.fixture(scope="module")
def odd(spark, tables_root):
    return TableDirectory(spark, f"{tables_root}/odd")


@pytest.mark.parametrize("rows_per_file", [50, 5_000_000])
def test_rerun_replaces_the_stored_table(spark, odd, scratch, rows_per_file):
    hits = read_hits(odd, extra=("ingest_ts",))
    root, keys = f"{scratch}/clean", known_bot_keys(odd.read("bot_registry"))
    stored = []
    for delivered in (hits, hits.unionByName(hits.withColumn("ingest_ts", F.expr("ingest_ts + INTERVAL 1 DAY")))):
        clean = traffic.clean_hits(delivered, keys, rows_per_file)
        publish_version(spark, root, lambda path, clean=clean: traffic.write_clean_hits(clean, path))
        stored.append(sorted(traffic.read_clean_hits(spark, current_version(spark, root)).collect(), key=str))
    assert stored[0] == stored[1] and len(stored[0]) > 1000
    table = traffic.read_clean_hits(spark, current_version(spark, root))
    day = stored[0][0]["day"]
    one = table.where((F.col("site") == "web") & (F.col("day") == day)).select(F.input_file_name().alias("f")).distinct().collect()
    assert one and all(f"site=web/day={day}" in r["f"] for r in one)
    assert "PartitionFilters: [isnotnull(day" in table.where(F.col("day") == day)._jdf.queryExecution().toString()


def test_a_failed_run_leaves_the_current_version(spark, scratch):
    root = f"{scratch}/out"
    assert current_version(spark, root) is None
    first = publish_version(spark, root, lambda path: spark.range(3).write.parquet(path))
    with pytest.raises(ZeroDivisionError):
        publish_version(spark, root, lambda path: spark.range(5).write.parquet(path) or 1 / 0)
    assert current_version(spark, root) == first
    with open(f"{root}/current-000007", "w"):
        pass  # a pointer that is being written
    assert current_version(spark, root) == first
    second = publish_version(spark, root, lambda path: spark.range(4).write.parquet(path))
    assert current_version(spark, root) == second and os.path.exists(first)


def test_discovery_publishes_versions(spark, odd, scratch):
    from clicksift.plans.discovery import discover_new_bots
    for _ in range(2):
        run = discover_new_bots(odd, odd.read("ua_rules"), AS_OF, publish_root=f"{scratch}/delta")
        assert run.version_path == current_version(spark, f"{scratch}/delta")
        with open(run.version_path, encoding="utf-8") as file:
            assert file.readline() == "User_agent,BOT_DETECTION,category\n"


def test_restated_traffic_is_todays_clean_traffic(spark, tables_root):
    folder = f"{tables_root}/odd"
    restated = {(r["site"], r["day"]): r for r in queries.restate_traffic(spark, folder).collect()}
    clean = {(r["site"], r["day"]): r["clean_hits"] for r in queries.daily_clean_traffic(spark, folder).collect()}
    assert {key: r["restated_hits"] for key, r in restated.items()} == clean
    assert all(r["restated_hits"] == r["reported_hits"] - r["excluded_since"] + r["late_hits"] for r in restated.values())
    assert any(r["late_hits"] for r in restated.values())


def test_report_time_edges(spark):
    day, midnight = dt.datetime(2026, 12, 1, 12), dt.datetime(2026, 12, 2)
    before = midnight - dt.timedelta(microseconds=1)
    rows = [("web", day, ua, ingest) for ua in ("old", "exact", "human", None) for ingest in (before, midnight)]
    hits = spark.createDataFrame(rows, "site string, ts timestamp, useragent string, ingest_ts timestamp")
    known = spark.createDataFrame([("old", before), ("exact", midnight)], "ua_key string, registered_at timestamp")
    assert tuple(traffic.restate_traffic(hits, known).first())[2:] == (3, 1, 2, 4, 4 / 3 - 1)
    known = spark.createDataFrame([("human", before)], "ua_key string, registered_at timestamp")
    late = hits.where("useragent = 'human' or ingest_ts = timestamp'2026-12-02'")
    assert tuple(traffic.restate_traffic(late, known).first())[2:] == (0, 0, 3, 3, None)


def test_delta_impact_equals_plain_counts(spark, odd, tables_root):
    found = queries.delta_impact(spark, f"{tables_root}/odd", AS_OF).collect()
    hits = lookback(read_hits(odd), AS_OF, 20, "ts").collect()
    own = defaultdict(list)
    for h in hits:
        own[None if h["useragent"] is None else h["useragent"].strip(" ").lower()].append(h)
    assert found and [(-r["n_hits"], r["User_agent"]) for r in found] == sorted((-r["n_hits"], r["User_agent"]) for r in found)
    for r in found:
        taken = own[r["User_agent"].strip(" ").lower()]
        assert (r["n_hits"], r["n_visitors"], r["n_cart_adds"], r["n_purchases"]) == (
            len(taken), len({h["visitor_id"] for h in taken} - {None}), sum(h["cart_add_flag"] for h in taken),
            sum(h["event_type"] == "purchase" for h in taken))
        assert r["hit_share"] == pytest.approx(len(taken) / len(hits))


def test_rebuilt_registry_is_stable(spark, odd):
    old, rules = odd.read("bot_registry"), odd.read("ua_rules")
    rebuilt = rebuild_registry(old, rules)
    again = rebuild_registry(rebuilt.records, rules)
    assert sorted(again.bots.collect()) == sorted(rebuilt.bots.collect())
    assert again.allowlisted.count() == 0
    keys = lambda df: {r[0] for r in known_bot_keys(df).collect()}
    assert keys(rebuilt.records) | keys(rebuilt.allowlisted) == keys(old)
    assert not keys(rebuilt.records) & keys(rebuilt.allowlisted)


def test_rebuilt_records_by_hand(spark, odd):
    # Made-up records of one bot that no rule knows, one that a keyword finds, and a phone.
    day = lambda n: dt.datetime(2026, 1, n)
    records = [("1", "  Qrstuv/1", 0, "Old", day(2)), ("2", "QRSTUV/1", 1, "New", day(3)), ("3", "qrstuv/1", 1, "", day(4)), ("4", "qrstuv/1 ", 1, None, day(1)),
               ("5", "curl/8", 1, None, day(5)), ("6", "CUBOT X", 1, "Phone", day(6)), ("7", None, 1, "x", day(7)), ("8", "  ", 1, "x", day(8))]
    registry = spark.createDataFrame(records, "record_id string, ua string, flag int, category string, uploaded_at timestamp").select(
        "record_id", F.struct(F.struct(F.col("ua").alias("user_agent"), F.col("flag").alias("BOT_DETECTION"), "category").alias("BOT")).alias("_ridgeline"), "uploaded_at")
    rebuilt = rebuild_registry(registry, odd.read("ua_rules"))
    rows = {r["User_agent"]: r for r in rebuilt.bots.collect()}
    assert set(rows) == {"  Qrstuv/1", "curl/8"}
    assert tuple(rows["  Qrstuv/1"])[1:] == (1, "New", 0, day(1))
    assert rows["curl/8"]["votes"] > 0
    assert [r["record_id"] for r in rebuilt.allowlisted.collect()] == ["6"]


def test_crawled_pages_equal_plain_counts(spark, odd, tables_root):
    hits = classify_rows(read_hits(odd), "useragent", odd.read("ua_rules")).where("page_url is not null").collect()
    bots, others = defaultdict(list), defaultdict(int)
    for h in hits:
        page = h["site"], h["page_url"].split("?")[0].split("#")[0]
        if h["is_bot"]:
            bots[(*page, h["category"])].append(h)
        else:
            others[page] += 1
    expected = {key: (len(own), len({h["useragent"].strip(" ").lower() for h in own}), max(h["ts"] for h in own), others[key[:2]])
                for key, own in bots.items()}
    found = queries.crawled_pages(spark, f"{tables_root}/odd").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected)


def test_field_values_are_in_their_own_order(spark):
    raw = spark.createDataFrame([(n,) for n in [10, 2, None, 1, 10, *range(20, 40)]], "n int")
    rows = profile_field(raw, "n", "web").collect()
    assert [r["value"] for r in rows] == [None, "1", "2", "10", *map(str, range(20, 26))]
    assert {r["type"] for r in rows} == {"int"}


def test_new_versions_of_registered_bots(spark, odd, tables_root):
    hits = read_hits(odd).collect()
    known = {r["ua_key"] for r in known_bot_keys(odd.read("bot_registry")).collect()}
    family = lambda key: re.sub("[0-9][0-9.]*", "#", key)
    registered = {}
    for key in sorted(known, key=str.encode, reverse=True):
        registered[family(key)] = key
    expected = {}
    for h in hits:
        key = (h["useragent"] or "").strip(" ").lower()
        if key and key not in known and family(key) in registered:
            expected.setdefault(key, []).append(h)
    found = queries.registered_bot_updates(spark, f"{tables_root}/odd").collect()
    assert len(found) == len(expected) > 0
    for r in found:
        key = r["User_agent"].strip(" ").lower()
        own = expected[key]
        assert r["User_agent"] == min((h["useragent"] for h in own), key=str.encode)
        assert (r["registered_as"], r["n_hits"], r["first_seen"]) == (registered[family(key)], len(own), min(h["ts"] for h in own))
