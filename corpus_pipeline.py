"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and is written as
Parquet before the next one starts, so that a lost executor costs at most
the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksift.llm.decontamination import cut_benchmark_text
from clicksift.llm.language import UNKNOWN, fit_language_filter, identify_language
from clicksift.llm.line_dedup import delete_shared_passages
from clicksift.llm.packing import pack_documents
from clicksift.llm.queries import held_out, read, word_tokenizer
from clicksift.llm.shingle_join import similar_documents
from clicksift.plans.workspace import run_folder


def _with_text(row: DataFrame, columns: list[str]) -> DataFrame:
    """The document columns of ``row``, with ``text`` in place of the old one and its length."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return row.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    found = identify_language(docs, fit_language_filter(docs.where(~held_out())))
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones; those that consist of such passages go."""
    found = delete_shared_passages(docs).where("n_deleted = 0 or trim(text) <> ''")
    return _with_text(found, docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return similar_documents(docs).where("first_row").select("row.*")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with every benchmark passage cut out."""
    cut = cut_benchmark_text(docs, read(spark, folder, "benchmark"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences of 2,048."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language", known_language),
    ("passages", without_repeated_passages),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    out = run_folder(spark, "corpus")
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
