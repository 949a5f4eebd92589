"""The secret scan against Python's regular expressions, and on planted random strings.

All texts, names and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from clicksift.llm.queries import scan_secrets
from clicksift.llm.secret_scan import find_secrets, randomness, running_totals

ASSIGN = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
FORMS = [("assign", ASSIGN, lambda m: len(m[1]) >= 12), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
         ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16)]


def plain_spans(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, form, fits) in enumerate(FORMS) for m in form.finditer(text or "") if fits(m)]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def made_up_texts(rng):
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    pieces = ["password", "Token", "API_KEY", "apikey", "secret", '"', "'", " ", "  ", ":", "=", "é", "🔑", "\n", "AKIA", ".", "ſecret", "deadbeef"]
    texts = []
    for _ in range(300):
        make = [lambda: rng.choice(pieces), lambda: some("0123456789abcdef", rng.choice([4, 15, 16, 17, 40])),
                lambda: some(string.ascii_uppercase + string.digits, rng.choice([3, 13, 14, 16])), lambda: some(string.ascii_letters + "+/=.-_", rng.choice([2, 11, 12, 30]))]
        texts.append("".join(rng.choice(make)() for _ in range(rng.choice([3, 20, 60]))))
    return texts


def test_forms_equal_plain_search(spark, scratch):
    rng = random.Random(6)
    texts = [None, "", "token=short secret = abcdefghijklmnop", "token: secret = abcdefghijklmnop"] + made_up_texts(rng)
    texts += ["0123456789abcdef " * 3000, "🔑" * 100_000 + "passwd=0123456789ABCDEF", texts[-1], texts[-1]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in scan_secrets(spark, scratch).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans, row = plain_spans(text), found[i]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s[0] == kind for s in spans) for kind, _, _ in FORMS]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [s for s in row["spans"].split(",") if s and not s.startswith("random")] == [s for s in listed.split(",") if s]


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_running_totals(spark):
    rows = [([],), ([5],), (list(range(2000)),)]
    for (values,), (totals,) in zip(rows, spark.createDataFrame(rows, "v array<long>").select(running_totals(F.col("v"), 7)).collect(), strict=True):
        assert totals == [sum(values[:i + 1]) for i in range(len(values))]


def test_random_strings_are_told_from_names(spark):
    rng = random.Random(9)
    words = "get user account session by identifier and create report list from remote archive with default settings for every customer".split()
    names = ["".join(w.capitalize() for w in rng.choices(words, k=rng.choice([4, 7, 9]))) for _ in range(700)]
    names += [rng.choice("_-/").join(rng.choices(words, k=rng.choice([4, 8]))) for _ in range(700)]
    names = [n for n in names if len(n) >= 20]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.choice([40, 64]))) for _ in range(200)]
    rows = [(i, f"ein {run} é", i >= len(names)) for i, run in enumerate(names + keys)]
    found = find_secrets(spark.createDataFrame(rows, "id long, text string, planted boolean"), keep=["planted"])
    reported = {r["planted"]: r["share"] for r in found.groupBy("row.planted").agg(F.avg((F.size("spans") > 0).cast("int")).alias("share")).collect()}
    assert reported[True] > 0.9
    assert reported[False] < 0.01


def test_short_and_one_sided_runs_have_defined_probabilities(spark):
    runs = ["a" * 20, "ab" * 10, "0" * 300, "Zz9+/_-" * 5, "-" * 25]
    for row in spark.createDataFrame([(r,) for r in runs], "run string").select(randomness(F.col("run")).alias("r")).select("r.*").collect():
        assert 0 <= row["fit"] < 0.01
        assert 0 <= row["ordinary"] <= 1
