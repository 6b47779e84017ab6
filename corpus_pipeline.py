"""Preparing a corpus for training: from raw documents to packed token sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on all rows that the stage before it kept. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import language, mixing, packing, repeats, similar
from rowsmith.session import new_work_dir

# Small sources are repeated at most this often, and every document is used at least once.
MAX_REPETITION = 1.5


def _with_others(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one named ``others``, where no new column can clash with them."""
    others = (F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in used)
    return docs.select(*used, F.struct(F.lit(0), *others).alias("others"))


def _given(docs: DataFrame, *used: str) -> list[Column]:
    """The columns of ``docs``, taken from a frame that ``_with_others`` started."""
    return [F.col(c) if c in used else F.col(f"others.c{i}").alias(c) for i, c in enumerate(docs.columns)]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language: empty ones and long ones with hardly any known word."""
    used = ("text", "lang", "source")
    judged = language.identify_language(_with_others(docs, *used), declared="lang", host="source")
    return judged.where("language is not null").select(_given(docs, *used))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of its rows, one stays for each different text. Rows without ``doc_id`` are in no group and all stay.
    """
    first = similar.link_similar(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
    once = docs.join(first.where("copies = 1"), "doc_id", "left_semi").select(docs.columns)
    repeated = docs.join(first.where("copies > 1"), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return once.union(repeated).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents of which nothing is left go."""
    used = ("doc_id", "text", "n_chars")
    cut = repeats.remove_repeats(_with_others(docs, *used), whole_characters=True)
    text = F.when(F.col("n_spans") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    left = cut.withColumn("text", text).where(F.length("text") > 0)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(_given(docs, *used))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones dominate less."""
    return mixing.mix_documents(docs, max_repetition=MAX_REPETITION)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 1024, one row per piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage over ``documents``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    work = new_work_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
