"""Ready-made jobs over a folder of corpus tables.

Each function takes a ``SparkSession`` and a folder holding ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding) as ``<name>.parquet``, and applies one
operator to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.llm.decontamination import find_benchmark_text
from clicksift.llm.filter_audit import audit_filters, repeats_earlier, text_digest, words_of
from clicksift.llm.language import fit_language_filter, identify_language
from clicksift.llm.language_model import score_fluency
from clicksift.llm.lexical_search import rank_documents
from clicksift.llm.line_dedup import delete_shared_passages
from clicksift.llm.neighbours import nearest_vectors
from clicksift.llm.packing import pack_documents
from clicksift.llm.quality import fit_quality, labelled_sample, score_quality
from clicksift.llm.secret_scan import KINDS, find_secrets
from clicksift.llm.sharding import assign_shards
from clicksift.llm.shingle_join import similar_documents
from clicksift.llm.url_filter import Rule, judge_urls


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file of the packing job, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2,048, one row per piece."""
    return pack_documents(read(spark, folder, "documents"), word_tokenizer(), with_ids=False).drop("ids")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words inside benchmark windows of 10 words and the items they come from."""
    found = find_benchmark_text(read(spark, folder, "documents").select("doc_id", "text"),
                                read(spark, folder, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def held_out() -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    docs = read(spark, folder, "documents")
    model = fit_language_filter(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


GOOD_QUALITY = 0.3


def predict_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from the labels of documents that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(labelled_sample(docs, read(spark, folder, "labels").where(~held_out())))
    found = score_quality(docs, model).select("row.doc_id", "score")
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to eight shards on a consistent-hash ring; row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, shards=8).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
             Rule("net", "/es/", "block"), Rule("net", "/fr/", "block")]


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict: that of the longest fitting rule, else its host's reputation,
    which rests on how many of the host's pages the rules block."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict", "block_bound")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near-duplicates: five-word shingles, Jaccard similarity 0.75 or more."""
    found = similar_documents(read(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"])
    return found.select("row.doc_id", "n_shingles", "component_id")


def delete_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that it shares with an earlier one."""
    found = delete_shared_passages(read(spark, folder, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "text", "n_lines", "n_deleted")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by inner product, of every vector whose id is divisible by 20."""
    return nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well every document's word order agrees with that of all other documents."""
    return score_fluency(read(spark, folder, "documents"), keep=["doc_id"]).select("row.doc_id", "n_words", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from every source, alone and in each order.

    A: under 200 words; B: under half of the words distinct; C: over 2 % capital
    letters; D: code or markup characters; E: the text of an earlier document."""
    text = F.coalesce("text", F.lit(""))
    words = words_of(text)
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", text_digest(text).alias("digest"), (F.size(words) < 200).alias("A"),
        (2 * F.size(F.array_distinct(words)) < F.size(words)).alias("B"),
        (100 * capitals.cast("bigint") > 2 * F.length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D"))
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("bad"))
    marked = repeats_earlier(docs).withColumnRenamed("repeated", "E").join(labels, "doc_id", "left")
    return audit_filters(marked, {f: F.col(f) for f in "ABCDE"}, F.col("source"),
                         {"good_lost": F.col("good"), "toxic_lost": F.col("bad")})


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=20)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The passwords, keys and random-looking strings in every document, counted and listed by their place."""
    found = find_secrets(read(spark, folder, "documents"), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    formal = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("row.doc_id", *[of_kind(kind) for kind in KINDS[:3]],
                        F.sha2(listed(formal).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
