"""Finding secrets: by their form, and by how random they look.

Three forms are searched for directly: assignments to a name such as
``password``, access key ids, and long runs of hexadecimal digits. Every other
long run of letters, digits and ``+ / _ -`` goes through tests of randomness.
Its encoding is the smallest usual alphabet with all its characters. If the
run is a random secret, then

* its characters are equally frequent (chi-squared test),
* it changes between the lower and the upper half of the alphabet as often as
  chance has it (runs test), and
* neighbouring characters don't depend on each other (serial correlation).

A run must stand all three tests. Short words stand them too, so each run also
gets the probability that ordinary text of its length repeats characters as
rarely. These probabilities go through the Benjamini-Hochberg procedure, for
each class of lengths on its own, so that of the runs reported in a class only
a small share is ordinary text, however many words the corpus has.

All steps are built-in Spark expressions. The text is read once; afterwards a
document is its spans and the few runs that were tested.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksift.plans.workspace import materialize

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]"
HEXADECIMAL = "[0-9a-f]"
#: The kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED, MIN_ACCESS_KEY, MIN_HEXADECIMAL, MIN_RANDOM = 12, 18, 16, 20
LONG_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}+" % MIN_RANDOM

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Usual alphabets, smallest first; base64 comes with both pairs of extra characters.
ENCODINGS = (DIGITS, DIGITS + UPPER[:6], LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
             UPPER + LOWER, DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/_-")

#: A random run fails the three tests together with this probability.
MISSED_SHARE = 0.01
#: At most this share of the reported runs of a length class is expected to be ordinary text.
FALSE_SHARE = 0.01
#: Two characters of English prose are equal 1.73 times as often as random ones, and in identifiers of mixed case
#: with probability 0.05; there, 35 of 100 characters differ from the one before in being a capital, small letter or digit.
TEXT_REPEATS, MIXED_REPEATS, TEXT_CHANGES = 1.73, 0.05, 0.35
LENGTH_CLASSES = (28, 40, 64, 128)


def running_totals(values: Column, block: int = 512) -> Column:
    """The sum up to each element of an array of longs.

    Blocks are summed on their own first: appending copies an array, which would
    take quadratic time over one with many elements."""

    def totals(array: Column, start: Column) -> Column:
        first = F.struct(start.alias("sum"), F.array().cast("array<bigint>").alias("out"))
        step = lambda acc, x: F.struct((acc["sum"] + x).alias("sum"), F.array_append(acc["out"], acc["sum"] + x).alias("out"))
        return F.aggregate(array, first, step, lambda acc: acc["out"])

    zero = F.lit(0).cast("bigint")
    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(block))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda i: F.slice(values, i, F.lit(block)))
    sums = F.transform(blocks, lambda b: F.aggregate(b, zero, lambda acc, x: acc + x))
    return F.flatten(F.zip_with(blocks, totals(sums, zero), lambda b, end: totals(
        b, end - F.aggregate(b, zero, lambda acc, x: acc + x))))


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, leftmost first and without overlaps: ``start``, ``end`` and ``found``.

    Positions count code points from 0, the end is excluded. Each match is
    extracted with the text before it, from where the last one ended, so that
    lengths give positions. Texts without a match are searched once."""
    stretch = F.lit(rf"(?s)\G.*?({pattern})")
    none = F.array().cast("array<struct<start: bigint, end: bigint, found: string>>")
    lengths = F.transform(F.regexp_extract_all(text, stretch, F.lit(0)), lambda s: F.length(s).cast("bigint"))
    match = lambda end, found: F.struct((end - F.length(found)).alias("start"), end.alias("end"), found.alias("found"))
    return F.when(text.rlike(pattern), F.zip_with(running_totals(lengths), F.regexp_extract_all(text, stretch, F.lit(1)), match)).otherwise(none)


def normal_tail(z: Column) -> Column:
    """The probability of more than ``z`` standard deviations, by the logistic approximation of the normal distribution."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def _alphabet(run: Column) -> Column:
    """The smallest of ``ENCODINGS`` with all characters of ``run``."""
    within = lambda letters: run.rlike("^[" + letters.replace("-", r"\-") + "]*$")
    ordered = sorted(ENCODINGS, key=len)
    return F.coalesce(*[F.when(within(letters), F.lit(letters)) for letters in ordered])


def randomness(run: Column) -> Column:
    """``fit``, how well ``run`` agrees with random characters, and ``ordinary``,
    the probability that ordinary text repeats characters as rarely and changes as often between kinds of characters.

    ``fit`` is the least probability of the three tests, times three."""

    def test(run: Column, letters: Column) -> Column:
        n, k = F.length(run).cast("double"), F.length(letters).cast("double")
        characters = F.filter(F.split(run, ""), lambda c: c != "")
        times = F.transform(F.array_distinct(characters), lambda c: (n - F.length(F.replace(run, c, F.lit("")))))
        equal_pairs = F.aggregate(times, F.lit(0.0), lambda acc, c: acc + c * (c - 1)) / 2
        pairs = n * (n - 1) / 2
        # n and the number of equal pairs give the chi-squared statistic; this is its distance from the mean.
        uniform = (equal_pairs - pairs / k) / F.sqrt(pairs / k * (1 - 1 / k))
        repeats = pairs * F.greatest(TEXT_REPEATS / k, F.lit(MIXED_REPEATS))
        # Letters of unequal frequency make the number of equal pairs vary more, the longer the text is.
        rare = (repeats - equal_pairs) / F.sqrt(repeats * (1 + 0.03 * n))

        places = F.transform(characters, lambda c: F.instr(letters, c).cast("double"))
        upper = F.transform(places, lambda p: (p > k / 2).cast("double"))
        following = lambda a: F.slice(a, F.lit(2), F.greatest(F.size(a) - 1, F.lit(0)))
        leading = lambda a: F.slice(a, F.lit(1), F.greatest(F.size(a) - 1, F.lit(0)))
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)
        changes = total(F.zip_with(leading(upper), following(upper), lambda a, b: F.abs(a - b)))
        above = total(upper)
        expected = 2 * above * (n - above) / n
        runs = F.abs(changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))

        mean = total(places) / n
        centred = F.transform(places, lambda p: p - mean)
        spread = total(F.transform(centred, lambda p: p * p))
        together = total(F.zip_with(leading(centred), following(centred), lambda a, b: a * b))
        serial = F.when(spread > 0, F.abs(together / spread + 1 / n) * F.sqrt(n)).otherwise(F.lit(99.0))
        classes = F.transform(characters, lambda c: F.when(c.between("a", "z"), "a").when(c.between("A", "Z"), "A").when(c.between("0", "9"), "0").otherwise(c))
        turns = total(F.zip_with(leading(classes), following(classes), lambda a, b: (a != b).cast("double")))
        restless = (turns - TEXT_CHANGES * (n - 1)) / F.sqrt(TEXT_CHANGES * (1 - TEXT_CHANGES) * (n - 1))
        ordinary = F.when(turns > 0, (rare + restless) / math.sqrt(2)).otherwise(rare)
        fit = 3 * F.least(normal_tail(uniform), 2 * normal_tail(runs), 2 * normal_tail(serial))
        return F.struct(fit.alias("fit"), normal_tail(ordinary).alias("ordinary"))

    # One-element arrays name the alphabet, so that it is found once.
    return F.transform(F.array(_alphabet(run)), lambda letters: test(run, letters))[0]


def _evidence(ordinary: Column) -> Column:
    """A probability on a scale of 0 to 200, in quarters of its natural logarithm, rounded towards 0."""
    return F.least(F.floor(-4 * F.ln(ordinary)), F.lit(200)).cast("int")


def least_evidence(tests: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """The evidence from which on runs are reported, by length class (Benjamini-Hochberg).

    ``tests`` has ``length_class`` and ``evidence`` of every tested run. Classes
    in which nothing can be reported are left out. At most 201 rows a class
    are ranked, however many runs there are."""
    counts = tests.groupBy("length_class", "evidence").agg(F.count("*").alias("n"))
    own = Window.partitionBy("length_class")
    ranked = counts.select("length_class", "evidence", F.sum("n").over(own).alias("tested"),
                           F.sum("n").over(own.orderBy(F.desc("evidence"))).alias("reported"))
    fine = ranked.where(F.exp(-F.col("evidence") / 4) * F.col("tested") <= false_share * F.col("reported"))
    return {r["length_class"]: r["least"] for r in fine.groupBy("length_class").agg(F.min("evidence").alias("least")).collect()}


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None, false_share: float = FALSE_SHARE) -> DataFrame:
    """Every document as ``row`` (a struct of the ``keep`` columns, by default all) with its ``spans``.

    A span has ``start`` and ``end`` in code points, the end excluded, and its
    ``kind``, one of ``KINDS``; spans are ordered by start, then kind. Spans of
    one kind never overlap. A run with an access key or hexadecimal digits of
    sufficient length is not tested again; an assigned value is, so that it
    can be listed as random too. Null and empty texts have no spans."""
    columns = docs.columns if keep is None else keep
    text = F.coalesce(F.col(text), F.lit(""))
    span = lambda s, kind: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"))
    spans = lambda found, kind: F.transform(found, lambda s: span(s, kind))
    assigned = F.filter(located(text, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["found"], ASSIGNMENT, 1)) >= MIN_ASSIGNED)
    access = located(text, ACCESS_KEY + "{%d,}" % (MIN_ACCESS_KEY - 4))
    digits = located(text, HEXADECIMAL + "{%d,}" % MIN_HEXADECIMAL)
    runs = F.filter(located(text, LONG_RUN), lambda s: ~s["found"].rlike(f"{ACCESS_KEY}{{14,}}|{HEXADECIMAL}{{16,}}"))

    def tested(run: Column) -> Column:
        length_class = sum(((F.length(run["found"]) >= n).cast("int") for n in LENGTH_CLASSES), F.lit(0))
        return F.transform(F.array(randomness(run["found"])), lambda r: F.struct(
            span(run, "random").alias("span"), length_class.alias("length_class"), _evidence(r["ordinary"]).alias("evidence"),
            (r["fit"] >= MISSED_SHARE).alias("fits")))[0]

    found = materialize(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.concat(spans(assigned, "assign"), spans(access, "access"), spans(digits, "hex")).alias("formal"),
        F.transform(runs, tested).alias("tests")))
    least = least_evidence(found.select(F.inline("tests")), false_share)
    reported = lambda t: t["fits"] & F.coalesce(*[F.when(t["length_class"] == c, t["evidence"] >= e) for c, e in least.items()], F.lit(False))
    every = F.array_sort(F.concat("formal", F.transform(F.filter("tests", reported), lambda t: t["span"])))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return found.select("row", F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), kinds[s["kind"]].alias("kind"))).alias("spans"))
