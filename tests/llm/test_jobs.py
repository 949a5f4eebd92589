"""The ready-made corpus jobs on a whole table with odd rows: what they derive from their operators' results."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from clicksift.llm import queries


@pytest.fixture(scope="module")
def folder(tables_root):
    return f"{tables_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r["doc_id"]: r for r in queries.read(spark, folder, "documents").collect()}


def by_id(df):
    rows = df.collect()
    out = {r["doc_id"]: r for r in rows}
    assert len(out) == len(rows)
    return out


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_shards_follow_their_law(spark, folder, docs):
    found = by_id(queries.shard_documents(spark, folder))
    assert found.keys() == docs.keys()
    slots = defaultdict(list)
    for i, r in found.items():
        text = (docs[i]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_contamination_digests(spark, folder, docs):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item in queries.read(spark, folder, "benchmark").collect():
        own = words(item["text"])
        for k in range(max(len(own) - 9, min(len(own), 1))):
            windows[tuple(own[k:k + 10])].add(str(item["item_id"]))
    sizes = {len(w) for w in windows}
    for i, r in by_id(queries.find_contamination(spark, folder)).items():
        own, hit, items = words(docs[i]["text"]), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[tuple(own[k:k + n])]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(own), len(hit), len(items), digest, bool(hit))


def test_models_are_judged_on_held_out_documents(spark, folder, docs):
    language, quality = by_id(queries.predict_language(spark, folder)), by_id(queries.predict_quality(spark, folder))
    assert language.keys() == quality.keys() == docs.keys()
    assert all(r["held_out"] == is_held_out(i) and 0 <= r["score"] <= 1 for rows in (language, quality) for i, r in rows.items())
    assert all(r["predicted"] == int(r["score"] >= 0.3) for r in quality.values())
    right = [r["lang_pred"] == docs[i]["lang"] for i, r in language.items() if r["held_out"] and docs[i]["lang"] and re.search("[a-z]{3}", docs[i]["text"] or "")]
    assert sum(right) > 0.9 * len(right) > 50
    labels = {r["doc_id"]: r["quality"] for r in queries.read(spark, folder, "labels").collect() if r["quality"] is not None and is_held_out(r["doc_id"])}
    good, bad = ([quality[i]["score"] for i, q in labels.items() if q == label and i in quality] for label in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_packed_pieces_hold_every_token_once(spark, folder, docs):
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.pack_sequences(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    assert pieces.keys() == docs.keys()
    for i, own in pieces.items():
        ids, at = [*tokenizer.encode(docs[i]["text"] or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(own, key=lambda r: r["start"]):
            part = ids[at:at + r["length"]]
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(np.array(part, "<u4").tobytes()))
            at += r["length"]
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    assert sum(r["length"] for own in pieces.values() for r in own) > 0.95 * 2048 * len(sequences)


def test_copies_share_a_class(spark, folder, docs):
    found = by_id(queries.near_duplicates(spark, folder))
    assert found.keys() == docs.keys()
    first = {}
    for i in sorted(docs):
        text = docs[i]["text"]
        assert found[i]["component_id"] <= i == found[i]["component_id"] or found[i]["n_shingles"] > 0
        if text and text.split():
            assert found[i]["component_id"] == found[first.setdefault(text, i)]["component_id"]
    assert max(Counter(r["component_id"] for r in found.values()).values()) > 1


def test_other_jobs_cover_their_tables(spark, folder, docs):
    deleted, scores = by_id(queries.delete_repeated_passages(spark, folder)), by_id(queries.score_documents(spark, folder))
    assert deleted.keys() == scores.keys() == docs.keys()
    assert deleted[min(docs)]["text"] == docs[min(docs)]["text"]
    assert all((r["score"] is None) == (r["n_words"] < 2) for r in scores.values())
    pages = queries.read(spark, folder, "pages")
    verdicts = queries.filter_urls(spark, folder).collect()
    assert len(verdicts) == pages.count() and {r["verdict"] for r in verdicts} == {"allow", "block"}
    ranks = defaultdict(list)
    for r in queries.search_vectors(spark, folder).collect():
        assert r["query_id"] % 20 == 0 and r["vec_id"] != r["query_id"]
        ranks[r["query_id"]].append((r["rank"], -r["score"], r["vec_id"]))
    assert ranks
    for own in ranks.values():
        own.sort()
        assert [r[0] for r in own] == list(range(1, 21)) and [r[1:] for r in own] == sorted(r[1:] for r in own)
