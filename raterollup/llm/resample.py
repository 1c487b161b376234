"""Importance resampling: pick the documents that look most like a target corpus.

Two generative models over hashed words and word pairs are counted, one on the
target texts and one on all texts. A document's log importance weight is the log
ratio of its probabilities, brought to a common length so that long texts don't
dominate. Adding Gumbel noise and taking the largest k samples without replacement
in proportion to the weights.

Defined results: a null or empty text has weight 0 in logs. The noise depends on
key, text and seed only, so a rerun draws the same sample, and repeated rows are
drawn or left together. Ties at the edge are broken by the key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from raterollup.llm import sift
from raterollup.llm import words as W

#: Hash buckets, as a power of two; a model is an array of this length.
BITS = 16
#: The number of words and pairs that a weight stands for.
LENGTH = 1000
#: Bins that the ranks are counted in at a time.
BINS = 4096


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair of a column, and the text each belongs to."""
    found = W.split(texts, W.SPACED_LOWER)
    one = W.hashes(found)
    two = W.shingles(one, 2)
    doc = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    inside = doc[1:] == doc[:-1]
    return (np.concatenate((one, two[inside])) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate((doc, doc[1:][inside]))


def _counts(docs: DataFrame) -> np.ndarray:
    def count(batches):
        total = np.zeros(1 << BITS, np.int64)
        for piece in W.pieces(batches, "text"):
            total += np.bincount(_features(piece.column("text"))[0], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    partial = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
    return partial.treeReduce(np.add, depth=3) if partial.getNumPartitions() else np.zeros(1 << BITS, np.int64)


def weights(docs: DataFrame, target: DataFrame, smoothing: float = 1.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log importance weight of every document; ``target`` holds the keys of the target documents."""
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    wanted = target.select(F.col(key).alias("id")).distinct()
    raw, good = _counts(docs), _counts(docs.where(sift.may_hold(wanted)).join(wanted, "id", "left_semi"))
    prior = (raw + 1) / (raw.sum() + len(raw))  # the target model falls back to the raw one where it saw little
    ratio = np.log((good + smoothing * len(raw) * prior) / (good.sum() + smoothing * len(raw))) - np.log(prior)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bucket, doc = _features(batch.column("text"))
        features = np.bincount(doc, minlength=batch.num_rows)
        weight = np.bincount(doc, ratio[bucket], minlength=batch.num_rows) * LENGTH / np.maximum(features, 1)
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(features), pa.array(weight), batch.column("noise")], ["id", "features", "weight", "noise"])

    seeded = docs.withColumn("noise", F.xxhash64("id", "text"))
    return W.map_texts(seeded, work, f"id {kind}, features long, weight double, noise long").withColumnRenamed("id", key)


def _edge(drawn: DataFrame, k: int) -> tuple[float, int]:
    """The ``k``-th largest rank_key, and how many of the rows that have it belong to the largest ``k``.

    Each pass counts the rows in bins of equal width and goes on with the bin that holds the
    edge, until all values there are equal. A pass returns at most ``BINS`` + 1 rows.
    """
    low, high = drawn.agg(F.min("rank_key"), F.max("rank_key")).first()
    while low < high:
        place = F.floor((F.col("rank_key") - low) / (high - low) * BINS).alias("bin")
        found = drawn.where(F.col("rank_key").between(low, high)).groupBy(place).agg(F.count("*").alias("n"), F.min("rank_key").alias("low"), F.max("rank_key").alias("high"))
        for row in sorted(found.collect(), key=lambda row: -row.bin):
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.high
    return low, k


def sample(weighted: DataFrame, share: float, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """The largest ``share`` of rows by weight plus Gumbel noise, found by counting, not by one big sort."""
    uniform = (F.pmod(F.xxhash64("noise", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keep = sift.Tables(weighted.sparkSession, "resample")
    drawn = keep(weighted.withColumn("rank_key", F.col("weight") - F.log(-F.log(uniform))).drop("noise"))
    k = round(share * drawn.count())
    if not k:
        return drawn.limit(0)
    edge, left = _edge(drawn, k)
    last = None
    for last, copies in drawn.where(F.col("rank_key") == edge).groupBy(key).count().orderBy(key).toLocalIterator():
        left -= copies
        if left <= 0:
            break
    first = F.col(key).isNull() if last is None else F.col(key).isNull() | (F.col(key) <= F.lit(last))
    return drawn.where((F.col("rank_key") > edge) | ((F.col("rank_key") == edge) & first))
