"""Packing: exact round trip of all ids, capacity, padding and balance. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicksift.llm.packing import balanced_pieces, pack_documents

CAPACITY = 64


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(lengths, pieces, capacity):
    used, covered = defaultdict(list), defaultdict(list)
    for p in pieces:
        used[p.sequence].append((p.offset, p.length))
        covered[p.document].append((p.start, p.length))
    for spans in [*used.values(), *covered.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
    assert all(sum(n for _, n in s) <= capacity for s in used.values())
    assert [sum(n for _, n in covered[d]) for d in range(len(lengths))] == lengths
    assert len(used) == -(-sum(lengths) // capacity)


@pytest.mark.parametrize("seed", range(6))
def test_places_are_gapless_and_full(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 5, 20, 40, 64, 65, 128, 300]) for _ in range(rng.choice([1, 7, 200]))]
    check_places(lengths, balanced_pieces(lengths, CAPACITY), CAPACITY)


def test_costs_are_balanced():
    lengths = [40] * 10 + [10] * 20
    cost = defaultdict(float)
    for p in balanced_pieces(lengths, CAPACITY):
        cost[p.sequence] += p.length + p.length ** 2 / CAPACITY
    assert max(cost.values()) - min(cost.values()) < 40


def test_all_ids_come_back(spark, tokenizer_path):
    texts = ["Hello, it's  MADE up!\n\tÉa é ß Σας ΣΑΣ", None, "", "   ", "x" * 3000, "word " * 5000, "<|endoftext|>a b",
             "same text", "same text", "Été, ÉTÉ!! İx J\u030c É e\u0301 n\u0303o. Ǆ ᾼ ﬁ don't, it's. x's% ,, a,b. ..."
             " <|ENDOFTEXT|> <|endoftext|>, ß! 中文, 中。", "1234 don't stop　now   a\u0085b \x1cq"]
    docs = [(i, t, 0) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, start int").repartition(3)
    rows = pack_documents(frame, tokenizer_path, capacity=CAPACITY, batch_tokens=500).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    back = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert len(back[r["doc_id"]]) == 4 * r["start"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        back[r["doc_id"]] += r["ids"]
    for i, text in enumerate(texts):
        assert np.frombuffer(back[i], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], i
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in sequences.values():
        assert sum(n for _, n in spans) <= CAPACITY
        assert [o for o, _ in sorted(spans)] == [sum(n for p, n in spans if p < o) for o, _ in sorted(spans)]


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0
