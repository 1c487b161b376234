"""Passages that repeat across documents, found by seed and extend.

1. Each text is winnowed: of every run of neighbouring short word sequences the
   one with the least hash is an anchor. A passage of at least ``length`` words
   holds an anchor that every other place with that passage holds too.
2. Anchors that occur in one document only are dropped; the others are seeds.
3. Around each seed the match is extended both ways, window by window. Windows
   that an earlier document (one with a smaller key) holds too are repeats, and
   adjacent ones join to maximal repeats.

No pair of documents is ever formed: anchors and windows are grouped by their
hashes, and each group only yields its least key. Groups are aggregated before they
are shuffled, and the places of a very common passage are joined to its one row, a
join that Spark can split over many tasks.

Defined results: words are runs of characters other than ASCII white space, with
case and punctuation. A null or empty text, or one with fewer words than a window,
has no repeats. Of equal documents the one with the smallest key stays whole.
Repeated rows with one key count as one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from raterollup.llm import sift
from raterollup.llm import words as W

#: Words in an anchor, at most.
SEED = 6


def _least(x: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least of each ``width`` neighbours, by the first of them."""
    out, have = x, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[: len(out) - step], out[step:])
        have += step
    return out


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """The places that hold the least value of some run of ``width`` neighbours."""
    if len(grams) < width:
        return np.zeros(0, np.int64)
    least = _least(grams, width)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_least(np.concatenate((edge, least, edge)), width, np.maximum) == grams)


def _inside(first: np.ndarray, total: int, n: int) -> np.ndarray:
    """For each of ``total`` runs of ``n`` words whether it stays in one text."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(total) + n <= ends[:total]


def _anchors(docs: DataFrame, length: int, kind: str, among: np.ndarray | None = None) -> DataFrame:
    """The anchors of each text and where they stand; with a bitmap ``among`` only those that it may hold."""
    n = min(SEED, length)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = W.split(batch.column("text"))
        grams = W.shingles(W.hashes(found), n)
        grams[~_inside(found.first, len(grams), n)] = np.iinfo(np.uint64).max
        at = winnow(grams, length - n + 1)
        at = at[grams[at] != np.iinfo(np.uint64).max]
        if among is not None:
            at = at[sift.marked(among, (grams[at] & np.uint64((1 << sift.BITS) - 1)).astype(np.int64))]
        doc = np.searchsorted(found.first, at, side="right") - 1
        return pa.RecordBatch.from_arrays([pa.array(grams[at].view(np.int64)), batch.column("id").take(pa.array(doc)), pa.array(at - found.first[doc], pa.int32())], ["anchor", "id", "at"])

    return W.map_texts(docs, work, f"anchor long, id {kind}, at int")


def _wholes(docs: DataFrame, kind: str) -> DataFrame:
    """The number of words and a digest of the whole word sequence."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = W.split(batch.column("text"))
        hashed, other, first = W.hashes(found), W.hashes(found, seed=2), found.first.tolist()
        digests = [hashlib.blake2b(hashed[a:b].tobytes() + other[a:b].tobytes(), digest_size=16).digest() for a, b in zip(first, first[1:])]
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(found.first), pa.int32()), pa.array(digests, pa.binary())], ["id", "n", "digest"])

    return W.map_texts(docs, work, f"id {kind}, n int, digest binary")


def _windows(seeded: DataFrame, length: int, kind: str) -> DataFrame:
    """The windows that hold a seed: two hashes, the key and the first word."""
    n = min(SEED, length)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = W.split(batch.column("text"))
        hashed = W.hashes(found)
        runs = W.shingles(hashed, length)
        seeds = batch.column("seeds")
        at = seeds.flatten().to_numpy() + np.repeat(found.first[:-1], np.diff(seeds.offsets.to_numpy()))
        begins = np.repeat(found.first[:-1], np.diff(seeds.offsets.to_numpy()))
        change = np.zeros(len(hashed) + 2, np.int64)
        np.add.at(change, np.maximum(at - (length - n), begins), 1)
        np.add.at(change, at + 1, -1)
        at = np.flatnonzero((np.cumsum(change)[: len(runs)] > 0) & _inside(found.first, len(runs), length))
        doc = np.searchsorted(found.first, at, side="right") - 1
        other = (W.shingles(hashed, length, seed=5)[at] >> np.uint64(33)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(runs[at].view(np.int64)), pa.array(other), batch.column("id").take(pa.array(doc)), pa.array(at - found.first[doc], pa.int32())], ["one", "two", "id", "at"]
        )

    return W.map_texts(seeded, work, f"one long, two int, id {kind}, at int")


def _shared(places: DataFrame, *by: str) -> DataFrame:
    """The values of ``by`` that occur in more than one document, with the least key among these."""
    return places.groupBy(*by).agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").drop("most")


def repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document with repeats: ``id`` and ``starts``, the first words of its repeated windows."""
    keep, kind = sift.Tables(docs.sparkSession, "repeats"), docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    wholes = _wholes(docs, kind).where(F.col("n") >= length)
    copies = keep(wholes.join(keep(wholes.groupBy("digest").agg(F.min("id").alias("first"))), "digest").where("id > first").select("id", "n").distinct())
    shared = keep(_shared(_anchors(docs, length, kind), "anchor").select("anchor"))
    low_bits = F.col("anchor").bitwiseAND((1 << sift.BITS) - 1).cast("int")
    places = _anchors(docs, length, kind, sift.bitmap(shared, low_bits)).join(shared, "anchor", "left_semi")
    seeds = keep(places.groupBy("id").agg(F.collect_list("at").alias("seeds")).join(copies, "id", "left_anti"))
    windows = keep(_windows(docs.where(sift.may_hold(seeds)).join(seeds, "id"), length, kind))
    later = windows.join(keep(_shared(windows, "one", "two")), ["one", "two"]).where("id > least")
    found = later.groupBy("id").agg(F.collect_set("at").alias("starts"))
    return keep(found.union(copies.select("id", F.expr(f"sequence(0, n - {length})"))))


def cut(docs: DataFrame, found: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", into: str = "cut") -> DataFrame:
    """``docs`` with a column ``into``: a struct of the text without its repeats, and the words it had and lost.

    Text without repeats stays as it is, to the byte. A column named ``into`` is
    replaced. Only documents that may have repeats are shuffled, and go to Python. Each text is cut once, also where
    a filter on ``into`` follows; Spark would put a deterministic function into the filter as well.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def shorten(texts, starts):
        import pandas as pd

        kept, words, removed = [], [], []
        for value, own in zip(texts, starts):
            split = W.split(pa.array([value], pa.string()))
            n = len(split.begin)
            words.append(n)
            if own is None or not len(own):
                kept.append(value)
                removed.append(0)
                continue
            gone = np.zeros(n + 1, np.int64)
            np.add.at(gone, np.asarray(own), 1)
            np.add.at(gone, np.asarray(own) + length, -1)
            gone = np.concatenate(([False], np.cumsum(gone)[:n] > 0, [False]))
            begins, ends = np.flatnonzero(gone[1:] & ~gone[:-1]), np.flatnonzero(gone[:-1] & ~gone[1:])
            at, parts, raw = 0, [], split.raw.tobytes()
            for a, b in zip(begins.tolist(), ends.tolist()):
                parts.append(raw[at : split.begin[a]])
                at = int(split.begin[b]) if b < n else len(raw)
            kept.append(b"".join([*parts, raw[at:]]).decode("utf-8", "replace"))
            removed.append(int(gone.sum()))
        return pd.DataFrame({"text": kept, "n_words": words, "n_removed": removed})

    docs = docs.drop(into)
    affected = sift.may_hold(found.withColumnRenamed("id", key), key)
    marked = docs.withColumn("__affected", affected)
    joined = marked.where("__affected").join(found.select(F.col("id").alias("__id"), F.col("starts").alias("__starts")), F.col(key) == F.col("__id"), "left").drop("__id")
    shorter = joined.withColumn(into, shorten.asNondeterministic()(F.col(text), F.col("__starts"))).drop("__starts")
    words = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    whole = marked.where("not coalesce(__affected, false)").withColumn(into, F.struct(F.col(text).alias("text"), words.alias("n_words"), F.lit(0).cast("long").alias("n_removed")))
    return shorter.unionByName(whole).drop("__affected")
