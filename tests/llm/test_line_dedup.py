"""Passage deletion. All texts are made up for the tests."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest

from clicksift.llm.line_dedup import delete_shared_passages, patience_diff


def run(spark, docs, **options):
    frame = spark.createDataFrame(docs, "doc_id long, text string, spans string").coalesce(2)
    return {r["row"]["doc_id"]: (r["text"], r["n_deleted"]) for r in delete_shared_passages(frame, **options).collect()}


def line(rng):
    return " ".join(rng.choice("abcdefghij") * rng.randrange(1, 6) for _ in range(12))


@pytest.mark.parametrize("seed", range(20))
def test_alignment_is_valid_and_finds_unique_blocks(seed):
    rng = random.Random(seed)
    earlier = [rng.randrange(40) for _ in range(rng.choice([0, 5, 60]))]
    later = [rng.randrange(40) for _ in range(5)] + earlier[3:30] + [99] + earlier[35:]
    pairs = patience_diff(later, earlier)
    assert all(later[i] == earlier[j] for i, j in pairs)
    assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:], strict=False))
    distinct = list(range(50))
    changed = distinct[:20] + [77, 78] + distinct[25:]
    blocks = SequenceMatcher(None, changed, distinct, autojunk=False).get_matching_blocks()
    assert patience_diff(changed, distinct) == [(b.a + k, b.b + k) for b in blocks for k in range(b.size)]


def test_passages_leave_later_documents_only(spark):
    rng = random.Random(1)
    own = {i: [line(rng) for _ in range(4)] for i in range(6)}
    passage, short = [line(rng) + "é" for _ in range(5)], "short line"
    docs = [(i, "\n".join([short, *own[i][:2], *passage, *own[i][2:]]), None) for i in range(6)]
    docs.append((20, "\n".join([*passage[3:], own[0][0], *passage[:3], "tail"]), "moved"))
    docs.append((30, docs[2][1], "copy"))
    found = run(spark, docs, passage=60)
    assert found[0] == (docs[0][1], 0)
    for i in range(1, 6):
        assert found[i][0].splitlines() == [short, *own[i]] and found[i][1] == 5
    # The one line that is shared by itself is shorter than a passage.
    assert found[20][0].splitlines() == [own[0][0], "tail"] and found[30][0] == ""


def test_every_long_repeat_goes(spark):
    rng = random.Random(2)
    pool = [line(rng) for _ in range(30)]
    docs = [(i, "\n\n".join(rng.choices(pool, k=rng.randrange(1, 8)) + [f"own {i}"]), "") for i in range(40)]
    found = run(spark, docs, passage=10)
    seen: set[str] = set()
    for i, text, _ in docs:
        lines = [x for x in text.split("\n") if x]
        expected = [x for x in lines if x not in seen]
        assert [x for x in found[i][0].split("\n") if x and x in pool] == [x for x in expected if x in pool]
        seen.update(x for x in lines if x in pool)


def test_odd_rows(spark):
    long = "x" * 500
    found = run(spark, [(1, None, "a"), (2, "", "b"), (3, "\n\n", "c"), (4, long, "d"), (5, long + "\n" + "y" * 9, "e"), (None, long, "f")])
    assert found == {1: (None, 0), 2: ("", 0), 3: ("\n\n", 0), None: (long, 0), 4: ("", 1), 5: ("y" * 9, 1)}
    assert run(spark, []) == {}


def test_a_changed_word_costs_its_own_sentence(spark):
    rng = random.Random(3)
    sentences = [line(rng) + rng.choice(".!?") for _ in range(12)]
    changed = [*sentences[:5], sentences[5].replace(" ", " new ", 1), *sentences[6:]]
    found = run(spark, [(1, " ".join(sentences), ""), (2, " ".join(changed), "")])
    assert found[1] == (" ".join(sentences), 0)
    assert found[2][0].strip() == changed[5] and found[2][1] == 11


def test_very_long_texts_and_many_copies(spark):
    rng = random.Random(4)
    long = "\n".join(line(rng) for _ in range(30_000))
    found = run(spark, [(0, long, ""), (1, long + "\nown", ""), *[(i, long[:500], "") for i in range(2, 2500)]])
    assert found[0] == (long, 0) and found[1] == ("own", 30_000)
    assert all(len(found[i][0]) < 120 for i in range(2, 2500))
