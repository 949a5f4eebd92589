"""The filter audit against plain filtering, one order at a time. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from math import factorial

from pyspark.sql import functions as F

from clicksift.llm.filter_audit import audit_filters, level_swaps
from clicksift.llm.queries import filter_interactions

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def plain_audit(rows, names):
    """``rows`` are (part, names of failed filters, good, toxic)."""
    out = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        totals = dict.fromkeys(names, 0)
        for order in itertools.permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                totals[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in own) - len(gone), sum(r[1] == {name} for r in own),
                    sum(bool(r[2]) for r in gone), sum(bool(r[3]) for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(totals[order[step - 1]])
    return {key: tuple(values) for key, values in out.items()}


def as_dict(df):
    rows = df.select(*COLUMNS).collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_swaps_visit_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for level in level_swaps(n):
            order[level:level + 2] = order[level + 1], order[level]
            seen.add(tuple(order))
        assert len(seen) == factorial(n) == 1 + len(list(level_swaps(n)))


def test_every_order_equals_plain_filtering(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), [rng.choice([True, False, False, None]) for _ in range(4)], rng.random() < .5, rng.choice([True, None]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "source string, f array<boolean>, good boolean, toxic boolean")
    found = audit_filters(df, {n: F.col("f")[i] for i, n in enumerate("WXYZ")}, F.col("source"),
                          {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    plain = [(p or "", {n for n, fails in zip("WXYZ", f) if fails}, g, t) for p, f, g, t in rows]
    assert as_dict(found) == plain_audit(plain, "WXYZ")


def test_query_equals_plain_filtering(spark, scratch):
    rng = random.Random(8)
    words = ["lorem", "Ipsum", "dolor", "SIT", "amet\t", "a|b", "µµ", "x y"]
    texts = [None, "", " ", "one", "A" * 3, "word " * 250, "\v".join(f"w{i}" for i in range(200)), "wide " * 200_000]
    texts += [" ".join(rng.choices(words, [9, 1, 9, .2, 9, .1, 9, 9], k=rng.choice([5, 199, 200, 400]))) for _ in range(40)]
    texts += [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.choice([150, 300]))) for _ in range(40)]
    docs = [(i, t, rng.choice(["s1", "s2", None]), "extra") for i, t in enumerate(texts + texts[::2] + texts[:20])]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(docs), 2)]
    spark.createDataFrame(docs, "doc_id long, text string, source string, digest string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    marked, seen, known = [], set(), {i: (q, t) for i, q, t in labels}
    for i, text, source, _ in docs:
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(own) < 200, "B": 100 * len(set(own)) < 50 * len(own), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        quality, toxic = known.get(i, (None, None))
        marked.append((source or "", {n for n, fails in tests.items() if fails}, quality == 1, toxic == 1))
    found = as_dict(filter_interactions(spark, scratch))
    assert len(found) == 3 * 120 * 5
    assert found == plain_audit(marked, "ABCDE")


def test_no_documents_have_no_parts(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert filter_interactions(spark, scratch).count() == 0
