"""Benchmark items that leaked into documents. Spark SQL functions only.

1. Every place in a document that shares a word sequence with an item gives a
   window of the item's size, laid so that the shared words coincide. No other
   window can be similar to an item.
2. Each window and item gets a 64-bit SimHash, where a word sequence votes with
   its number of letters. Fingerprints are cut into four blocks of 16 bits. Two
   that differ in at most 15 bits differ in at most 3 in some block, so items are
   indexed under every block value that near: all pairs within the radius meet.
3. The weighted Jaccard similarity of the word sequences verifies each pair.

Defined results: words are runs of letters and digits of any script, in lower
case. A null or empty text has no leaks, and an item of fewer words than a
sequence is never found. In a document shorter than an item the whole document
is the window. Repeated rows of either table give one result. Items with one id but
different texts are looked for each, and an item without an id is reported with a null. Documents without a key are left out.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from raterollup.llm import sift

RADIUS = 15
_BLOCKS, _BLOCK_BITS = 4, 16


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), "")


def _starts(words: str, n: int) -> str:
    return f"if(size({words}) >= {n}, sequence(0, size({words}) - {n}), cast(array() as array<int>))"


def _weighted(words: str, n: int) -> Column:
    """The distinct word sequences: hash and weight."""
    part = f"slice({words}, i + 1, {n})"
    return F.expr(f"array_distinct(transform({_starts(words, n)}, i -> struct(xxhash64({part}) as h, length(array_join({part}, '')) as w)))")


def _fingerprint(sequences: str) -> Column:
    vote = f"aggregate({sequences}, 0L, (sum, s) -> sum + if(shiftright(s.h, b) & 1 = 1, s.w, -s.w))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if({vote} > 0, shiftleft(1L, b), 0L))")


def _block(fingerprint: str, near: int) -> Column:
    """The blocks of a fingerprint, each with the values that differ in at most ``near`` bits."""
    value = f"shiftright({fingerprint}, {_BLOCK_BITS} * k) & {(1 << _BLOCK_BITS) - 1}"
    masks = f"filter(sequence(0L, {(1 << _BLOCK_BITS) - 1}L), m -> bit_count(m) <= {near})" if near else "array(0L)"
    return F.expr(f"flatten(transform(sequence(0, {_BLOCKS - 1}), k -> transform({masks}, m -> struct(k as k, ({value}) ^ m as v))))")


def find(docs: DataFrame, items: DataFrame, n: int = 5, least: float = 0.8, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """A row per document and item found in it: the best window, its similarity and its fingerprint's distance."""
    keep = sift.Tables(docs.sparkSession, "leaks")
    items = items.select(F.col(item_key).alias("name"), _words(item_text).alias("words")).where(F.size("words") >= n)
    items = items.withColumn("item", F.xxhash64("name", "words")).select("item", "name", F.size("words").alias("size"), _weighted("words", n).alias("own"), F.expr(f"transform({_starts('words', n)}, i -> xxhash64(slice(words, i + 1, {n})))").alias("all"))
    items = keep(items.dropDuplicates(["item"]).withColumn("print", _fingerprint("own")))
    wanted = keep(items.select("size", F.posexplode("all").alias("at", "h")).distinct())

    split = docs.select(F.col(key).alias("id"), _words(text).alias("words"))
    runs = split.select("id", F.size("words").alias("n"), F.posexplode(F.expr(f"transform({_starts('words', n)}, i -> xxhash64(slice(words, i + 1, {n})))")).alias("place", "h"))
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("at"), F.col("n") - F.col("size")))
    places = keep(runs.join(wanted, "h").select("id", "size", start.alias("start")).distinct())

    windows = split.join(places, "id").select("id", "size", "start", F.slice("words", F.col("start") + 1, F.col("size")).alias("words"))
    windows = keep(windows.select("id", "size", "start", _weighted("words", n).alias("seen")).dropDuplicates(["id", "size", "start"]).withColumn("seen_print", _fingerprint("seen")))
    index = keep(items.select("item", "size", "print", F.explode(_block("print", RADIUS // _BLOCKS)).alias("block")))  # written, so that Spark knows its size
    probes = windows.select("id", "size", "start", "seen_print", F.explode(_block("seen_print", 0)).alias("block"))
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("seen_print")))
    near = probes.join(index, ["size", "block"]).withColumn("distance", distance).where(F.col("distance") <= RADIUS).select("id", "size", "start", "item", "distance").distinct()
    total = lambda array: F.expr(f"aggregate({array}, 0L, (sum, s) -> sum + s.w)")
    similarity = total("array_intersect(own, seen)") / total("array_union(own, seen)")
    pairs = near.join(windows, ["id", "size", "start"]).join(items.select("item", "own"), "item").withColumn("similarity", similarity).where(F.col("similarity") >= least)
    best = pairs.join(items.select("item", "name"), "item").groupBy("id", "item").agg(F.first("name").alias("name"), F.max(F.struct("similarity", (-F.col("start")).alias("back"), "size", "distance")).alias("x"))
    return best.select(
        F.col("id").alias(key), F.col("name").alias("item_id" if key != "item_id" else "benchmark_item_id"), (-F.col("x.back")).alias("first_word"),
        (F.col("x.size") - F.col("x.back") - 1).alias("last_word"), "x.similarity", "x.distance",
    )
