"""The corpus operators applied to whole tables, each a function of the session and a data folder.

The folder holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from raterollup.llm import align, chat, contrast, jaccard, language, leaks, licenses, manifest, packing, repeats, resample, search, warc
from raterollup.operators.storage import run_folder

#: Columns of a document, in the order in which its digest takes them.
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    learned = language.learn(docs.where("not held_out and lang is not null"))
    return docs.select("doc_id", "held_out", language.identify(F.col("text"), learned).alias("found")).select("doc_id", "held_out", "found.*")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in a new shared folder and report what reading them back gives."""
    folder = run_folder(spark, "archive")
    warc.write(table(spark, data_dir, "pages"), folder)
    return warc.read(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, at 85 % of shared four-word shingles."""
    found = jaccard.near_duplicates(table(spark, data_dir, "documents"), n=4, percent=85)
    return found.withColumnRenamed("component", "component_id")


def target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_loss_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a model of good documents predicts each document than a model of all of them."""
    return contrast.score(table(spark, data_dir, "documents"), target_keys(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that stand in documents, word for word or nearly so."""
    return leaks.find(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every hundredth document, the k documents that match its text best."""
    docs = table(spark, data_dir, "documents")
    return search.top(docs, docs.where("doc_id % 100 = 0"), k)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as tokens, packed into as few sequences of 4096 as can be."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(table(spark, data_dir, "documents"), tokenizer).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows that an earlier document holds too."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = repeats.cut(docs, repeats.repeats(docs, 13), 13).select("doc_id", "cut.*")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, data_dir: str, share: float = 0.75) -> DataFrame:
    """The share of all documents drawn to match the good ones."""
    return resample.sample(resample.weights(table(spark, data_dir, "documents"), target_keys(spark, data_dir)), share)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license statements of every document: where they stand and which licenses they name."""
    return license_summary(licenses.scan(table(spark, data_dir, "documents")))


def license_summary(found: DataFrame) -> DataFrame:
    """Counts, first and last place of the phrases, and the labels; the score is the share of words inside a statement."""
    return found.withColumn("base", F.filter("matches", lambda m: m["phrase"])).selectExpr(
        "doc_id", "n_words", "cast(size(base) as long) as n_base", "array_min(base.first) as first_word", "array_max(base.first) as last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') as base_labels", "array_join(array_sort(array_distinct(matches.label)), ',') as labels",
        "coalesce(covered / nullif(n_words, 0), 0D) as score", "matches",
    )


def verified_documents(docs: DataFrame) -> DataFrame:
    """Every document's proof that it belongs to the table, and whether its present values still fit.

    A column ``now_<name>`` holds what the value of column ``<name>`` has become; without one it is unchanged.
    """
    present = [F.col(f"now_{c}") if f"now_{c}" in docs.columns else F.col(c) for c in DOCUMENT]
    leaves = docs.select("doc_id", "lang", manifest.leaf(*map(F.col, DOCUMENT)).alias("leaf"), manifest.leaf(*present).alias("present"))
    proved = manifest.prove(leaves, "lang", "doc_id").withColumn("folded_root", manifest.folded("present"))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.path_digest().alias("proof_sha256"), "folded_root", F.expr("folded_root = root").alias("verified"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training, then read back: digests of its turns and of the texts to be learned."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    back = chat.read(chat.render(turns, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align.align(table(spark, data_dir, "documents"), *files).withColumnRenamed("groups", "groups_sha256")
