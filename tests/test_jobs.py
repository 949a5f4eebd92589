"""Whole jobs and sinks: CSV round trips, atomic publication, registry
updates, the volume guard and the PU model's quality."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicksift.operators import pu, reports
from clicksift.operators.pu import BoostingParams
from clicksift.operators.sessions import FEATURES, feature_matrix
from clicksift.plans import behaviour, discovery, queries
from clicksift.sinks.files import publish, read_csv, write_csv_file
from clicksift.sources.hits import read_hits
from clicksift.sources.registry import RegistryNotFound, resolve_registry_name
from clicksift.sources.tables import TableDirectory

from compare import AS_OF

VERDICT = T.StructType([T.StructField("User_agent", T.StringType()), T.StructField("is_bot", T.BooleanType()),
                        T.StructField("votes", T.IntegerType()), T.StructField("detected_by", T.StringType()),
                        T.StructField("category", T.StringType())])


def test_csv_round_trip(spark, scratch):
    rows = [('  padded, "quoted"  ', True, 2, "taxonomy,keyword", "AI Assistant"),
            ("Ñandú Δέλτα İstanbul", False, 0, "", ""),
            ("multi\nline", False, 0, "allowlist", ""),
            ("", False, 0, "", "")]
    df = spark.createDataFrame(rows, VERDICT)
    path = write_csv_file(df, f"{scratch}/audit.csv")
    assert os.path.isfile(path)
    assert sorted(read_csv(spark, path, VERDICT).collect()) == sorted(df.collect())
    with open(path, encoding="utf-8") as fh:
        assert fh.readline().strip() == "User_agent,is_bot,votes,detected_by,category"


def test_publish_replaces_whole(spark, scratch):
    path = f"{scratch}/delta.csv"
    schema = "User_agent string, BOT_DETECTION int, category string"
    publish(spark.createDataFrame([("a", 1, "")], schema), path)
    moved = publish(spark.createDataFrame([("b", 1, "x"), ("c", 1, "")], schema), path)
    assert sorted(r.User_agent for r in read_csv(spark, path, spark.createDataFrame([], schema).schema).collect()) \
        == ["b", "c"]
    assert moved and os.path.exists(moved)
    assert not [n for n in os.listdir(scratch) if "_staging" in n]


def test_volume_guard_levels(spark):
    def status(n):
        df = spark.range(n).select(F.col("id").cast("string").alias("User_agent"))
        return reports.volume_guard(df, 50_000).first().status
    assert (status(0), status(50_000), status(50_001)) == ("empty", "normal", "over_limit")


def test_registry_resolution(spark, scratch):
    for name in ["bot_registry_v2", "bots_2024", "bots_2025", "pct%_table"]:
        spark.createDataFrame([(1,)], "a int").write.parquet(f"{scratch}/{name}.parquet")
    t = TableDirectory(spark, scratch)
    assert resolve_registry_name(t, "bot_registry", "bot_reg") == "bot_registry_v2"
    with pytest.raises(RegistryNotFound, match="bots_2024"):
        resolve_registry_name(t, "bot_registry", "bots_")
    with pytest.raises(RegistryNotFound):
        resolve_registry_name(t, "bot_registry", "zzz")
    with pytest.raises(RegistryNotFound):
        resolve_registry_name(t, "bot_registry", "%")
    assert resolve_registry_name(t, "bot_registry", "pct%") == "pct%_table"


def copy_tables(spark, src, dst):
    for name in ["web_hits", "app_hits", "partner_hits", "bot_registry", "ua_rules"]:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")


def test_discovery_then_registry_update_finds_nothing_new(spark, tables_root, scratch):
    copy_tables(spark, f"{tables_root}/odd", scratch)
    t = TableDirectory(spark, scratch)
    rules = t.read("ua_rules")
    as_of = AS_OF
    out = f"{scratch}/out"
    run = discovery.discover_new_bots(t, rules, as_of, 20, audit_path=f"{out}/audit.csv",
                                      publish_path=f"{out}/delta.csv")
    assert run.n_delta > 0 and run.status == "normal"
    assert os.path.isfile(f"{out}/audit.csv") and os.path.isfile(f"{out}/delta.csv")
    keys = run.delta.select(F.lower(F.trim("User_agent")).alias("k"))
    assert keys.distinct().count() == run.n_delta
    before = t.read("bot_registry").count()
    discovery.update_registry(t.read("bot_registry"), run.delta, target=t.path("bot_registry"))
    assert t.read("bot_registry").count() == before + run.n_delta
    discovery.update_registry(t.read("bot_registry"), run.delta, target=t.path("bot_registry"))
    assert t.read("bot_registry").count() == before + run.n_delta
    again = discovery.discover_new_bots(t, rules, as_of, 20, publish_path=f"{out}/delta2.csv")
    assert again.n_delta == 0 and not os.path.exists(f"{out}/delta2.csv")


def test_dry_run_and_missing_tables(spark, tables_root, scratch):
    folder = f"{tables_root}/odd"
    t = TableDirectory(spark, folder)
    as_of = AS_OF
    run = discovery.discover_new_bots(t, t.read("ua_rules"), as_of, 20, dry_run=True,
                                      publish_path=f"{scratch}/delta.csv",
                                      table_names=["web_hits", "kiosk_hits"])
    assert run.n_delta > 0 and not os.path.exists(f"{scratch}/delta.csv")
    assert [name for name, _ in run.skipped] == ["kiosk_hits"]
    with pytest.raises(RuntimeError):
        discovery.discover_new_bots(t, t.read("ua_rules"), as_of, 20, table_names=["kiosk_hits"])
    with pytest.raises(ValueError):
        discovery.discover_new_bots(t, t.read("ua_rules"), as_of, 0)


def test_lookback_cutoff_is_inclusive(spark):
    from clicksift.sources.hits import lookback
    cut = dt.datetime(2026, 11, 26, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, cut), (2, cut - dt.timedelta(microseconds=1))], "id int, timestamp timestamp")
    assert [r.id for r in lookback(df, dt.date(2026, 12, 16), 20).collect()] == [1]


def test_pu_model_separates_registered_bots(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    t = TableDirectory(spark, folder)
    as_of = AS_OF
    labelled = behaviour.labelled_sessions(t.read("web_hits"), t.read("bot_registry"), as_of, 10)
    m = behaviour.score_behaviour(labelled, params=BoostingParams(rounds=20))
    scored = m.proba.join(m.split, ["session_id", "known_bot_by_ua"])
    means = {r.known_bot_by_ua: r.m for r in scored.groupBy("known_bot_by_ua").agg(F.avg("bot_proba").alias("m"))
             .collect()}
    assert means[1] > means[0]
    held = scored.where("is_test and known_bot_by_ua = 1")
    assert held.where("bot_proba > 0.5").count() >= 0.7 * held.count()
    review = behaviour.review_list(m)
    assert review.where("known_bot_by_ua = 1").count() == 0
    anomalies = m.anomalies.join(m.labelled.select("session_id", "known_bot_by_ua"), "session_id")
    unlabelled_outliers = anomalies.where("ecod_is_anomaly = 1 and known_bot_by_ua = 0").select("session_id")
    assert unlabelled_outliers.join(review, "session_id", "left_anti").count() == 0


@pytest.fixture(scope="module")
def labelled(spark, tables_root):
    t = TableDirectory(spark, f"{tables_root}/sf0.01")
    return behaviour.labelled_sessions(t.read("web_hits"), t.read("bot_registry"), AS_OF, 10).checkpoint()


def test_stored_classifier_is_fitted_once(spark, labelled, scratch, monkeypatch):
    few = BoostingParams(rounds=3)
    first = behaviour.score_behaviour(labelled, params=few, store=scratch)
    expected = sorted(first.proba.collect())

    def fit(*args, **options):
        raise AssertionError("fitted again")

    monkeypatch.setattr(pu, "fit_pu_classifier", fit)
    monkeypatch.setattr(behaviour, "fit_pu_classifier", fit)
    again = behaviour.score_behaviour(labelled, params=few, store=scratch)
    assert sorted(again.proba.collect()) == expected
    assert pu.feature_importances(spark, again.model).collect() == pu.feature_importances(spark, first.model).collect()
    assert pu.evaluate_pu_classifier(spark, again.proba, again.split).first()["area_under_pr"] > 0.5
    given = behaviour.score_behaviour(labelled, model=first.model)
    review = lambda m: behaviour.review_list(m).select("session_id", "bot_proba").collect()
    assert review(given) == review(again) != []
    with pytest.raises(AssertionError, match="fitted again"):
        behaviour.score_behaviour(labelled.where("n_hits > 1"), params=few, store=scratch).model


def test_many_training_rows_are_merged(spark, monkeypatch):
    names = ["size", "pace", "same"]
    high = F.col("id") % 10 == 0
    rows = spark.range(20_000).select(
        F.col("id").cast("string").alias("session_id"), high.cast("int").alias("known_bot_by_ua"), F.lit(False).alias("is_test"),
        (F.rand(1) + F.when(high, 0.9).otherwise(0.0)).alias("size"), F.rand(2).alias("pace"), F.lit(1.0).alias("same")).checkpoint()
    train = rows.withColumns({"label": F.col("known_bot_by_ua").cast("double"), "weight": F.lit(0.5)})
    merged = pu.merge_similar(train, names, values_per_class=8).groupBy("label").agg(F.count("*"), F.sum("weight")).collect()
    assert {r[0]: r[2] for r in merged} == {0.0: 9_000, 1.0: 1_000}
    assert all(r[1] <= 16 * 16 for r in merged)
    seen = []
    fit = pu.GBTClassifier.fit
    monkeypatch.setattr(pu.GBTClassifier, "fit", lambda self, data: seen.append(data.count()) or fit(self, data))
    monkeypatch.setattr(pu, "MAX_EXACT_ROWS", 10_000)
    matrix = rows.select("session_id", *names)
    model = pu.fit_pu_classifier(matrix, rows.select("session_id", "known_bot_by_ua", "is_test"), BoostingParams(rounds=3), features=names)
    assert seen[0] < 2_500
    scored = pu.score_sessions(matrix, rows, model, features=names).join(rows.select("session_id", "size"), "session_id")
    low, top = (scored.where(c).agg(F.min("bot_proba"), F.max("bot_proba")).first() for c in ("size < 0.8", "size > 1.1"))
    assert low[1] < 0.5 < top[0]


def test_importances_add_up(spark, labelled):
    m = behaviour.score_behaviour(labelled, params=BoostingParams(rounds=3))
    found = pu.feature_importances(spark, m.model).collect()
    assert {r["feature"] for r in found} == set(FEATURES)
    assert sum(r["importance"] for r in found) == pytest.approx(1)
    assert [r["importance"] for r in found] == sorted((r["importance"] for r in found), reverse=True)


def test_one_class_trains_nothing(spark, labelled, scratch):
    people = labelled.where("known_bot_by_ua = 0")
    m = behaviour.score_behaviour(people, store=scratch)
    assert m.model is None
    assert m.proba.where("bot_proba is not null").count() == 0 < m.proba.count()
    assert pu.evaluate_pu_classifier(spark, m.proba, m.split).first()["area_under_pr"] is None


def test_left_out_bots_are_found_by_their_behaviour(spark, labelled):
    matrix = feature_matrix(labelled).checkpoint()
    found = pu.leave_out_bots(labelled, matrix, folds=3, params=BoostingParams(rounds=5)).collect()
    known = {r["ua_key"]: r["n"] for r in labelled.where("known_bot_by_ua = 1").groupBy("ua_key").agg(F.count("*").alias("n")).collect()}
    assert {r["ua_key"]: r["n_sessions"] for r in found} == known
    assert all(r["found_share"] == r["n_found"] / r["n_sessions"] <= 1 for r in found)
    assert sum(r["n_found"] for r in found) / sum(known.values()) > sum(r["unlabelled_share"] for r in found) / len(found)
    one = labelled.where(F.col("ua_key").isin(next(iter(known))) | (F.col("known_bot_by_ua") == 0))
    assert [tuple(r)[2:] for r in pu.leave_out_bots(one, matrix).collect()] == [(None, None, None)]


def test_new_sessions_are_scored_by_earlier_ones(spark, tables_root, scratch):
    t = TableDirectory(spark, f"{tables_root}/odd")
    sessions = behaviour.site_sessions(read_hits(t), t.read("bot_registry")).checkpoint()
    day, few = dt.date(2026, 12, 13), BoostingParams(rounds=3)
    found = behaviour.score_new_sessions(sessions, day, scratch, few).collect()
    later = sessions.where("session_start >= timestamp'2026-12-13'")
    assert len(found) == later.count() == len({(r["site"], r["visitor_id"], r["session_start"]) for r in found})
    fewer = behaviour.score_new_sessions(sessions.where("session_start < timestamp'2026-12-13' or n_hits > 2"), day, scratch, few).collect()
    assert fewer and set(fewer) < set(found)
    means = [sum(own) / len(own) for own in ([r["bot_proba"] for r in found if r["known_bot_by_ua"] == k] for k in (0, 1))]
    assert means[0] < means[1]


def test_arrival_lateness_against_exact_counts(spark, tables_root):
    import numpy as np
    folder = f"{tables_root}/odd"
    got = {(r.site, r.day): r for r in queries.arrival_lateness(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/web_hits.parquet").select(
        ((F.unix_micros("ingest_ts") - F.unix_micros("timestamp")) / 1e6).alias("d"),
        F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int")).alias("day"))
    for day, group in raw.toPandas().groupby("day"):
        row = got[("web", day)]
        delays = np.sort(group["d"].to_numpy())
        assert row.hits == len(delays) and row.late_hits == int((delays > 3600).sum())
        assert row.max_delay_seconds == pytest.approx(delays[-1])
        rank = np.searchsorted(delays, row.p90_delay_seconds, side="right")
        assert abs(rank - 0.9 * len(delays)) <= 0.01 * len(delays) + 1


def test_signature_and_upload_csv_files(spark, scratch):
    from clicksift.sources.signatures import read_signature_csv, read_signatures
    from clicksift.sources.uploads import read_user_agents_csv
    # A catalogue file in the published layout, made up for the test: CRLF
    # line ends, a quoted pattern with a comma, a pattern with an outer space.
    path = f"{scratch}/patterns.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('n,regex_pattern\r\n1, leadingspace\r\n2,"a,b"\r\n3,^anchored/\\d\r\n4,bad[\r\n')
    rules = read_signature_csv(spark, path)
    got = {r.rule_id: r.pattern for r in rules.collect()}
    assert got == {1: " leadingspace", 2: "a,b", 3: "^anchored/\\d", 4: "bad["}
    usable, aside = read_signatures(rules)
    assert [r.rule_id for r in aside.collect()] == [4]
    uploads = f"{scratch}/uas.csv"
    with open(uploads, "w", encoding="utf-8") as fh:
        fh.write('user_agent,hits\n" padded ",1\n"with ""quote"", and comma",2\n,3\ncurl/8,4\ncurl/8,5\n')
    lines = [r.user_agent for r in read_user_agents_csv(spark, uploads).collect()]
    assert sorted(lines) == sorted([" padded ", 'with "quote", and comma', "curl/8", "curl/8"])
    with pytest.raises(ValueError):
        read_user_agents_csv(spark, uploads, column="ua")


def test_visitor_bot_share_against_pandas(spark, tables_root):
    from clicksift.functions.useragent import ua_key
    from clicksift.operators.classify import classify_user_agents
    folder = f"{tables_root}/odd"
    got = {r.visitor_id: r for r in queries.visitor_bot_share(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/web_hits.parquet").select(
        F.col("_ridgeline.id").alias("visitor_id"), F.col("_ridgeline.device.useragent").alias("ua"))
    rules = spark.read.parquet(f"{folder}/ua_rules.parquet")
    verdicts = classify_user_agents(raw.select(F.col("ua").alias("User_agent")).distinct(), rules).toPandas()
    keys = set(r.ua_key for r in queries.known_bot_keys(spark, folder).collect())
    hits = raw.withColumn("k", ua_key(F.col("ua"))).toPandas()
    bot = {row.User_agent: row.is_bot for row in verdicts.itertuples() if row.User_agent is not None}
    hits = hits[hits.visitor_id.notna()]
    for visitor, group in hits.groupby("visitor_id"):
        row = got[visitor]
        assert row.hits == len(group)
        assert row.declared_bot_hits == sum(bool(bot.get(u, False)) for u in group.ua if u is not None)
        assert row.registered_bot_hits == sum(k in keys for k in group.k if k is not None)
        assert row.user_agents == group.ua.dropna().nunique()
    assert len(got) == hits.visitor_id.nunique()


def test_damaged_table_is_skipped(spark, tables_root, scratch):
    """A file that is not valid Parquet (made up for the test) is reported, and the other tables are read."""
    import shutil
    from clicksift.operators.agents import union_available
    from clicksift.sources.tables import TableDirectory
    shutil.copy(f"{tables_root}/odd/web_hits.parquet", f"{scratch}/web_hits.parquet")
    with open(f"{scratch}/app_hits.parquet", "w") as f:
        f.write("not a table")
    found, skipped = union_available(TableDirectory(spark, scratch), dt.date(2026, 12, 16), 20, ["web_hits", "app_hits"])
    assert found.count() > 0 and [name for name, _ in skipped] == ["app_hits"]


def test_registry_grows_once(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    before = spark.read.parquet(f"{folder}/bot_registry.parquet").count()
    after = queries.update_registry(spark, folder, AS_OF)
    assert after.count() == before + queries.discover_new_bots(spark, folder, AS_OF).count()
    assert after.select("record_id").distinct().count() == after.count()


def test_days_without_user_agents_count_zero(spark):
    from clicksift.operators.reports import approx_distinct_user_agents
    hits = spark.createDataFrame([("web", dt.datetime(2026, 12, 1), None), ("web", dt.datetime(2026, 12, 2), "a")],
                                 "site string, ts timestamp, useragent string")
    assert {r["day"].day: r["approx_keys"] for r in approx_distinct_user_agents(hits).collect()} == {1: 0, 2: 1}
