"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(6)
    sentence = lambda: " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") * rng.randrange(1, 9) for _ in range(30)) + "."
    texts = {i: "\n".join(sentence() for _ in range(4)) for i in range(20)}
    item = sentence()
    texts[20] = f"{sentence()}\n{item} end"
    texts[21] = texts[3]
    texts[22] = texts[4] + "\nmore"
    texts[23] = " ".join(["x", *texts[5].split("\n")])
    texts |= {24: "12 34", 25: None, 26: ""}
    spark.createDataFrame([(i, t, "aa", "s", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(kept[0]) == set(range(24))
    assert set(kept[1]) == set(range(24)) - {21} and kept[1][22].strip() == "more"
    assert set(kept[2]) == set(range(23)) - {21}
    assert item[:-1] not in kept[3][20] and kept[3][20].endswith(" end")
    assert all(kept[3][i] == texts[i] for i in range(20))
    pieces = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == set(kept[3])
