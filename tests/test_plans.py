"""Physical plans: what must hold for the jobs to scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicksift.plans import queries

from compare import AS_OF, run_query


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_paths_run_no_python(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    for name in ["classify_hits", "classify_user_agents", "session_features", "ecod_scores", "daily_clean_traffic"]:
        text = plan(run_query(getattr(queries, name), spark, folder))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_lookback_reaches_the_scan(spark, tables_root):
    text = plan(queries.lookback(spark, f"{tables_root}/sf0.001", AS_OF))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_sessions_never_window_over_a_whole_heavy_visitor(spark, tables_root):
    from clicksift.operators.sessions import sessionize
    from clicksift.sources.hits import flatten_hits

    hits = flatten_hits(spark.read.parquet(f"{tables_root}/sf0.001/web_hits.parquet")).where("visitor_id is not null")
    text = plan(sessionize(hits, heavy_visitor_hits=100))
    # Heavy visitors are told apart map-side: the window by visitor gets the hits of all others only.
    joins = [line for line in text.splitlines() if "BroadcastHashJoin" in line]
    assert any("LeftAnti" in j for j in joins) and any("LeftSemi" in j for j in joins)
    windows = [line for line in text.splitlines() if "Window [" in line]
    # Windows over heavy visitors' hits are partitioned by (visitor, time bucket); only the
    # per-bucket summaries are windowed by visitor alone.
    over_hits = [w for w in windows if "lag(__sec" in w or "__in_flag" in w]
    assert over_hits and all("__bucket" in w for w in over_hits)


def test_sessions_of_ordinary_visitors_shuffle_once(spark, tables_root):
    text = plan(queries.sessionize(spark, f"{tables_root}/sf0.001", AS_OF))
    assert text.count("Exchange hashpartitioning") == 1 and "Join" not in text


def test_scan_reads_only_needed_columns(spark, tables_root):
    text = plan(queries.distinct_user_agents(spark, f"{tables_root}/sf0.001", AS_OF))
    assert "ReadSchema: struct<timestamp:timestamp,_ridgeline:struct<device:struct<useragent:string>>>" in text


def test_results_do_not_depend_on_partitioning(spark, tables_root):
    from clicksift.operators.sessions import session_rollup, sessionize
    from clicksift.sources.hits import flatten_hits
    raw = spark.read.parquet(f"{tables_root}/odd/web_hits.parquet")
    flat = flatten_hits(raw).where(F.col("visitor_id").isNotNull())
    a = sorted(session_rollup(sessionize(flat)).collect())
    b = sorted(session_rollup(sessionize(flat.repartition(13, "event_id"))).collect())
    assert a == b


def test_hot_keys_join_from_a_broadcast(spark):
    from clicksift.operators.joins import split_hot_join
    big = spark.createDataFrame([("hot", i) for i in range(3000)] + [(f"k{i}", i) for i in range(500)]
                                + [("gone", 1)], "key string, i int")
    lookup = (big.groupBy("key").count().withColumnRenamed("count", "w")
              .withColumn("label", F.concat(F.lit("L-"), F.col("key"))).where("key != 'gone'"))
    got = split_hot_join(big, lookup, ["key"], "w", hot_share=100)
    want = big.join(lookup.drop("w"), ["key"], "left")
    assert sorted(got.collect()) == sorted(want.collect())
    assert "BroadcastHashJoin" in plan(got)


def test_key_tables_broadcast_only_under_their_limit(spark):
    """Under the row limit the key side is broadcast; over it the join
    shuffles. Both give the same rows, null and repeated keys included."""
    from clicksift.operators.joins import broadcast_if_small
    hits = spark.createDataFrame([(i, k) for i, k in enumerate(["a", "b", "a", None, "c", "zz", "a"])],
                                 "id int, k string")
    keys = spark.createDataFrame([(k,) for k in ["a", "b", "c", "d", "e"]], "k string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = hits.join(broadcast_if_small(keys, max_rows=5), "k", "left_anti")
        large = hits.join(broadcast_if_small(keys, max_rows=4), "k", "left_anti")
        assert "BroadcastHashJoin" in plan(small)
        assert "BroadcastHashJoin" not in plan(large)
        assert sorted(r.id for r in small.collect()) == sorted(r.id for r in large.collect()) == [3, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_session_pace_reports_aggregate_before_the_shuffle(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    for name in ["gap_variance", "session_gap_regularity"]:
        text = plan(run_query(getattr(queries, name), spark, folder))
        assert "partial_" in text and "Exchange hashpartitioning(session_id" in text, name
        assert "EvalPython" not in text, name
