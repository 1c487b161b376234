"""Corpus preparation: from raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns it was given; the last returns the packed token pieces. ``run`` writes
every stage's result as Parquet into a new shared folder and hands it on.
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from raterollup.llm import jaccard, language, leaks, packing, repeats, sift


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't among ``keys``; only those that may be are shuffled."""
    marked = F.coalesce(sift.may_hold(keys, "doc_id"), F.lit(False))
    return docs.where(~marked).unionByName(docs.where(marked).join(keys.distinct(), "doc_id", "left_anti"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, null and empty ones among them. Repeated rows are judged alike."""
    return docs.where(language.identify(F.col("text"), language.learn(docs))["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    A null or empty text is no copy of any other, so it stays, and so do rows that repeat the kept id.
    """
    return without(docs, jaccard.near_duplicates(docs).where("doc_id != component").select("doc_id"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too; drop what has nothing left.

    Other texts stay as they are, null and empty ones too. Rows that repeat an id aren't later documents.
    """
    into = max(docs.columns, key=len) + "_cut"  # a name that no column has
    cut = repeats.cut(docs, repeats.repeats(docs, 50), 50, into=into).where(f"{into}.n_removed = 0 or {into}.n_removed < {into}.n_words")
    shorter = {"text": F.col(f"{into}.text"), "n_chars": F.length(f"{into}.text").cast("long")}
    changed = F.col(f"{into}.n_removed") > 0
    return cut.select(*[F.when(changed, shorter[c]).otherwise(F.col(c)).alias(c) if c in shorter else F.col(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none; repeated rows go together."""
    return without(docs, leaks.find(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences. A null or empty text is one end token, repeated rows are packed each."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    keep, docs = sift.Tables(spark, "pipeline"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir))
    return docs
