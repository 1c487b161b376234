"""Packing of tokenised documents into training sequences by a grouping genetic algorithm.

Documents become token pieces that fit a sequence. The pieces are dealt into
groups of bounded size, and several islands evolve packings of each group. A
crossover injects whole well-filled sequences of one parent into the other,
removes sequences with duplicates and best-fits the displaced pieces. Between
epochs the islands of a group exchange their best packings. What is left in each
group's emptiest sequence is dealt anew, until one group remains.

Defined results: a null text is an empty one, which is a single end token.
Repeated rows are packed each. The same input gives the same packing.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from raterollup.llm import parts as P
from raterollup.llm import sift
from raterollup.llm import words as W

#: Pieces that one island packs, about, and the least number of full sequences that a group's tokens make on average.
GROUP = 2048
FULL = 4
ISLANDS = 3
EPOCHS = 2


def encoded(texts: pa.Array, tokenizer: str, end_token: int) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts, each followed by the end token, as little-endian 32-bit integers, and where the texts end."""
    found = P.split(texts)
    ids, lengths = P.whole(found, *P.memory(tokenizer, ()).tokens(found))
    ends = np.cumsum(lengths)
    return np.insert(ids, ends, end_token).astype("<u4"), ends + np.arange(1, len(ends) + 1)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_token: int, key: str, text: str) -> DataFrame:
    """A row per piece: id, piece, start, length, ids_crc32. Only documents longer than ``capacity`` are cut."""
    kind = docs.schema[key].dataType.simpleString()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, ends = encoded(batch.column("text"), tokenizer, end_token)
        sizes = np.diff(ends, prepend=0)
        count = -(-sizes // capacity)
        source, piece = np.repeat(np.arange(len(sizes)), count), P.runs(np.zeros(len(count), np.int64), count)
        start = piece * capacity
        length = np.minimum(sizes[source] - start, capacity)
        begin = (ends - sizes)[source] + start
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
        columns = [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
        return pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(source)), *columns], ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return W.map_texts(rows, work, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(items: list[int], lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Put each item into the fullest bin that has room, largest items first; opens bins as needed."""
    rooms = sorted((capacity - sum(lengths[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(rooms, (lengths[i], -1))
        if at < len(rooms):
            room, k = rooms.pop(at)
        else:
            room, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        insort(rooms, (room - lengths[i], k))
    return bins


def crossover(one: list[list[int]], two: list[list[int]], lengths: list[int], capacity: int, dice: random.Random) -> list[list[int]]:
    """Inject some of the fullest bins of ``two`` into ``one``."""
    full = sorted(two, key=lambda b: -sum(lengths[i] for i in b))[: max(1, len(two) // 2)]
    injected = dice.sample(full, max(1, len(full) // 2))
    taken = {i for b in injected for i in b}
    kept = [b for b in one if taken.isdisjoint(b)]
    displaced = [i for b in one if not taken.isdisjoint(b) for i in b if i not in taken]
    return best_fit(displaced, lengths, [list(b) for b in injected + kept], capacity)


def evolve(lengths: list[int], elites: list[list[list[int]]], seed: int, capacity: int, population: int = 6, generations: int = 30) -> list[list[int]]:
    """The best packing of one island; it stops as soon as no packing can have fewer bins."""
    bound, dice = -(-sum(lengths) // capacity), random.Random(seed)
    worth = lambda bins: (len(bins), -sum(sum(lengths[i] for i in b) ** 2 for b in bins))
    everyone = elites or [best_fit(list(range(len(lengths))), lengths, [], capacity)]
    best = min(everyone, key=worth)
    if len(best) == bound:
        return best
    while len(everyone) < population:
        start = dice.sample(range(len(lengths)), len(lengths) // 4)
        some: list[list[int]] = []
        for i in start:  # next-fit of a random quarter, for variety
            if not some or sum(lengths[j] for j in some[-1]) + lengths[i] > capacity:
                some.append([])
            some[-1].append(i)
        everyone.append(best_fit(sorted(set(range(len(lengths))) - set(start)), lengths, some, capacity))
    for _ in range(generations):
        one, two = dice.sample(everyone, 2)
        everyone = sorted([*everyone, crossover(one, two, lengths, capacity, dice)], key=worth)[:population]
        if len(everyone[0]) == bound:
            break
    return min(everyone, key=worth)


def _packed(items: DataFrame, capacity: int) -> DataFrame:
    """Adds ``bin`` to items (group, id, piece, length), by evolving each group on several islands."""

    @F.pandas_udf("array<int>")
    def island(lengths, elites, seed):
        out = []
        for own, best, k in zip(lengths, elites, seed):
            start = []
            for bins in best:
                found: dict[int, list[int]] = {}
                for i, b in enumerate(bins):
                    found.setdefault(int(b), []).append(i)
                start.append(list(found.values()))
            place = np.zeros(len(own), np.int32)
            for b, members in enumerate(evolve([int(x) for x in own], start, int(k), capacity)):
                place[members] = b
            out.append(place)
        return pd.Series(out)

    groups = items.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("length", "id", "piece"))).alias("items"))
    state = groups.withColumn("elites", F.array().cast("array<array<int>>"))
    for epoch in range(EPOCHS):
        islands = state.select("group", "items", "elites", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))).alias("island"))
        packed = islands.select("group", "items", island("items.length", "elites", F.col("island") + epoch * ISLANDS).alias("bins"))
        state = packed.groupBy("group").agg(F.first("items").alias("items"), F.array_sort(F.collect_list(F.struct(F.array_max("bins").alias("most"), "bins"))).alias("best"))
        state = state.select("group", "items", F.col("best.bins").alias("elites"))
    pairs = state.select("group", F.explode(F.arrays_zip("items", F.col("elites")[0].alias("bin"))).alias("x"))
    return pairs.select("group", "x.items.*", F.col("x.bin").alias("bin"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_token: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per piece: id, piece, start, length, ids_crc32, sequence_id and offset in the sequence."""
    keep = sift.Tables(docs.sparkSession, "packing")
    found = keep(pieces(docs, tokenizer, capacity, end_token, key, text).withColumn("row", F.monotonically_increasing_id()))
    rest = found.where(F.col("length") < capacity).select(F.col("row").alias("id"), "piece", "length")
    size = lambda items: items.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    placed, level, (count, tokens) = None, 0, size(rest)
    while count:
        groups = min(-(-count // GROUP), max(1, tokens // (FULL * capacity)))  # so some group fills more than the sequence dealt anew
        packed = keep(_packed(rest.withColumn("group", F.pmod(F.xxhash64("id", F.lit(level)), F.lit(groups))), capacity))
        if groups > 1:  # the emptiest sequence of each group is dealt anew
            fill = packed.groupBy("group", "bin").agg(F.sum("length").alias("fill")).groupBy("group").agg(F.min_by("bin", F.struct("fill", "bin")).alias("bin"))
            rest = keep(packed.join(fill, ["group", "bin"], "left_semi").select("id", "piece", "length"))
            packed, (count, tokens) = packed.join(fill, ["group", "bin"], "left_anti"), size(rest)
        else:
            count = 0
        named = packed.select(F.col("id").alias("row"), F.struct(F.lit(level).alias("level"), "group", "bin").alias("place"))
        placed, level = named if placed is None else placed.union(named), level + 1
    whole = found.where(F.col("length") == capacity).select("row", F.struct(F.lit(-1).alias("level"), F.col("row").alias("group"), F.lit(0).alias("bin")).alias("place"))
    return _offsets(found.join(whole if placed is None else placed.union(whole), "row"))


def _offsets(found: DataFrame) -> DataFrame:
    """Lay the pieces of each sequence end to end; a sequence is named by its first piece."""
    from pyspark.sql import Window

    by = Window.partitionBy("place").orderBy("row")
    before = F.coalesce(F.sum("length").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return found.select("id", "piece", "start", "length", "ids_crc32", F.first("row").over(by).alias("sequence_id"), before.alias("offset"))
