"""The similarity join against all pairs of small tables. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from clicksift.llm.components import connected_components
from clicksift.llm.shingle_join import similar_documents


def shingles(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def classes(nodes, links):
    leader = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(leader[a], leader[b])
            changed |= leader[a] != low or leader[b] != low
            leader[a] = leader[b] = low
    return leader


def all_pairs(docs):
    sets = {d: shingles(t) for d, t in docs}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]]
    leader = classes(sets, links)
    return {d: (len(sets[d]), leader[d]) for d in sets}


def near_copies(seed, count):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "Cd", "é", "f,", "g"]) + str(rng.randrange(60))
    bases = [[word() for _ in range(rng.choice([4, 12, 60, 150]))] for _ in range(6)]
    passage = [word() for _ in range(30)]
    docs = []
    for i in range(count):
        text = list(rng.choice(bases)) if rng.random() < 0.8 else [word() for _ in range(40)] + passage
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            text[rng.randrange(len(text))] = word()
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(text)))
    return [*docs, (count, None), (count + 1, ""), (count + 2, " \n"), (count + 3, "one"), (count + 4, "ONE ")]


@pytest.mark.parametrize(("seed", "neighbourhood"), [(1, 4000), (2, 4000), (3, 9)])
def test_join_equals_all_pairs(spark, seed, neighbourhood):
    docs = near_copies(seed, 150)
    frame = spark.createDataFrame([(t, d, "x") for d, t in docs], "text string, doc_id long, size string").repartition(3)
    frame.write.mode("overwrite").parquet(path := f"{spark.sparkContext.getCheckpointDir()}/near-{seed}")
    found = similar_documents(spark.read.parquet(path), neighbourhood=neighbourhood).collect()
    assert {r["row"]["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(docs)
    assert len(found) == len(docs) and sum(r["first_row"] for r in found) == len({r["component_id"] for r in found})


def test_repeated_and_null_ids(spark):
    docs = [(7, "a b c d e f g"), (7, "a b c d e f g"), (None, "A b c d e f g"), (3, "z"), (None, None), (5, "w " * 30_000)]
    found = similar_documents(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((str(r["row"]["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == [
        ("3", 1, "3"), ("5", 1, "5"), ("7", 3, "7"), ("7", 3, "7"), ("None", 0, "None"), ("None", 3, "7")]
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(35)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = classes({n for link in links for n in link}, links)
    assert found == {n: c for n, c in expected.items() if n != c}
