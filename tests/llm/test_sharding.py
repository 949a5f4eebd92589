"""Sharding: even loads, gapless slots, and limited movement when a shard is added."""

from __future__ import annotations

from collections import Counter

import pytest

from clicksift.llm.sharding import assign_shards


def placed(frame, shards, **options):
    return {r["row"]["doc_id"]: (r["shard"], r["slot"]) for r in assign_shards(frame, shards, **options).collect()}


@pytest.mark.parametrize("shards", [1, 3, 8, 11])
def test_counts_and_slots_are_even(spark, shards):
    places = placed(spark.range(1003).withColumnRenamed("id", "doc_id"), shards, points=512, virtual_nodes=16)
    assert len(places) == 1003
    counts = Counter(s for s, _ in places.values())
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == shards
    for shard, count in counts.items():
        assert sorted(slot for s, slot in places.values() if s == shard) == list(range(count))


def test_few_keys_move_when_a_shard_is_added(spark):
    frame = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = placed(frame, 8, slack=0.25), placed(frame, 9, slack=0.25)
    moved = sum(before[k][0] != after[k][0] for k in before)
    assert moved < 0.2 * len(before)
    stray = sum(before[k][0] != after[k][0] and after[k][0] != 8 for k in before)
    assert stray < 0.05 * len(before)


def test_odd_rows(spark):
    rows = [(None, "a", 1), (None, "a", 1), (5, None, 2), (5, "", 2), (6, "x", 3)]
    frame = spark.createDataFrame(rows, "doc_id long, shard string, point int")
    out = assign_shards(frame, 2).collect()
    assert sorted(map(str, (tuple(r["row"]) for r in out))) == sorted(map(str, rows))
    assert sorted(Counter(r["shard"] for r in out).values()) == [2, 3]
    assert assign_shards(frame.limit(0), 3).count() == 0
