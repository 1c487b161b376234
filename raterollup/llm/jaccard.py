"""Near duplicates: an exact join of documents by the Jaccard distance of their shingle sets.

The join works in the metric space of shingle sets, in three steps:

1. Documents with equal sets are one point.
2. The first regions belong to single shingles as pivots. Unrelated texts are all
   at distance 1 from each other, so documents can't serve as pivots for the whole
   space. A point lies in the region of its rarest shingle, and within the window
   of as many next-rarest ones as two points in reach can differ by. Two points first
   meet in the region of their rarest common shingle. All that is rarer in one of them
   is missing in the other, so in the smaller one little may be rarer: it is *early*
   there. Regions without an early point hold no links.
3. Within a region, documents are the pivots. Each point goes to the cells of the
   pivots near it, and also to those that the triangle inequality can't rule out
   for a partner. Cells are divided again until they are small, or hold one
   component only.

Regions and cells are worked on inside tasks, a bounded part of one at a time. A task returns
only links that connect what wasn't connected there, so a group of copies yields no more
links than it has members. At first each point is looked at in its fullest region only. That
connects most groups, and their other regions need no look. Before whole sets are sent to the
regions, small sketches are: how many shingles a set has in each of 256 classes bounds what two
sets can share, and points without any partner within that bound stay behind.

Rarity is read off a count sketch of fixed size over all shingles. It only orders
shingles, so its errors cost time, never links.

Defined results: words are runs of characters other than ASCII white space, A-Z
folded. A text with fewer words than a shingle has its whole sequence as one
shingle. A null, empty or blank text has an empty set and is linked with nothing.
Repeated rows are copies of each other; a null key never names a component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import zstandard
from pyspark.sql import DataFrame, Window

from raterollup.llm import sift
from raterollup.llm import words as W

#: Counters of the rarity sketch, as a power of two (8 MB); hot shingles stand out
#: from the average load, so raise it when the corpus has trillions of words.
SKETCH_BITS = 20
#: Regions of at most this many points are joined pair by pair, and tasks hold about this many shingles at a time.
SMALL, HELD = 2048, 1 << 20
#: Tasks' counters added up in one go.
ADDED = 8
#: Classes in a sketch, and bytes of a hash by which sets are compared.
CLASSES, WIDTH = 256, 6


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """For each text its distinct shingles as sorted 64-bit hashes."""
    found = W.split(texts, W.SPACED_LOWER)
    hashed = W.hashes(found)
    runs, first, out = W.shingles(hashed, n), found.first.tolist(), []
    for a, b in zip(first, first[1:]):
        if b - a >= n:
            out.append(np.unique(runs[a : b - n + 1]))
        else:
            out.append(W.shingles(hashed[a:b], b - a, seed=b - a) if b > a else hashed[:0])
    return out


def _rarity(docs: DataFrame, n: int, keep: sift.Tables) -> np.ndarray:
    """How many shingles fall on each counter, over all documents.

    The tasks' counters are written before they are added up, so that no task needs two Python workers at once.
    They are added ``ADDED`` at a time by the same workers that count; an RDD's functions would need others beside them.
    """

    def packed(total: np.ndarray) -> pa.Array:
        return pa.array([zstandard.compress(total.tobytes(), 1)], pa.binary())

    def count(batches):
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for piece in W.pieces(batches, "text"):
            runs = W.shingles(W.hashes(W.split(piece.column("text"), W.SPACED_LOWER)), n)
            total += np.bincount((runs >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([packed(total)], ["counts"])

    def add(key: tuple[pa.Scalar], some: pa.Table) -> pa.Table:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for own in some.column("counts"):
            total += np.frombuffer(zstandard.decompress(own.as_py()), np.int64)
        return pa.table([pa.array([key[0].as_py()], pa.int32()), packed(total)], ["part", "counts"])

    sums = keep(docs.select("text").mapInArrow(count, "counts binary").select(F.spark_partition_id().alias("part"), "counts"))
    left = sums.count()
    while left > 1:
        left = -(-left // ADDED)
        sums = sums.withColumn("part", F.pmod("part", F.lit(left))).groupBy("part").applyInArrow(add, "part int, counts binary")
    whole = sums.first()
    return np.frombuffer(zstandard.decompress(whole.counts), np.int64) if whole else np.zeros(1 << SKETCH_BITS, np.int64)


def _points(docs: DataFrame, n: int, percent: int, kind: str, keep: sift.Tables) -> DataFrame:
    """A row per document: size and digest of its set, and the pivots of the first regions it belongs to, rarest first."""
    level = np.minimum(_rarity(docs, n, keep), (1 << 19) - 1).astype(np.uint64) << np.uint64(44)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), n)
        pivots, digests, sketches = [], [], []
        for own in sets:
            reach = len(own) + (-percent * len(own) // 100) + 1 if len(own) else 0  # all but the least overlap, and one
            rank = level[own >> np.uint64(64 - SKETCH_BITS)] | (own & np.uint64((1 << 44) - 1))
            pivots.append(np.sort(np.partition(rank, reach - 1)[:reach] if 0 < reach < len(own) else rank))
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
            counts = np.bincount((own & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
            sketches.append(counts.astype(np.uint8).tobytes() if len(own) and counts.max() < 256 else None)
        flat = np.concatenate(pivots).view(np.int64) if pivots else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), W.lists(flat, np.array([len(p) for p in pivots]), pa.int64()), pa.array(sketches, pa.binary())],
            ["id", "n", "digest", "pivots", "sketch"],
        )

    return W.map_texts(docs, work, f"id {kind}, n long, digest binary, pivots array<long>, sketch binary")


def _sets(docs: DataFrame, members: DataFrame, n: int, kind: str) -> DataFrame:
    """The whole shingle sets of the documents among ``members``, and of few others, as ``WIDTH`` bytes of each hash."""
    bits = sift.bitmap(members)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        kept = batch.filter(pa.array(sift.marked(bits, batch.column("slot").to_numpy())))
        if not kept.num_rows:
            return None
        sets = shingle_sets(kept.column("text"), n)
        short = [own.view(np.uint8).reshape(-1, 8)[:, :WIDTH].tobytes() for own in sets]
        return pa.RecordBatch.from_arrays([kept.column("id"), pa.array(short, pa.binary())], ["id", "shingles"])

    return W.map_texts(docs.withColumn("slot", sift.slot("id")), work, f"id {kind}, shingles binary")


def _overlaps(points: pa.Table) -> Callable[[int], np.ndarray]:
    """A function from the number of a point to the share of the union that each point's set has in common with its own."""
    sets = points.column("shingles").to_pylist()
    sizes = np.array([len(own) // WIDTH for own in sets])
    every = np.zeros((int(sizes.sum()), 8), np.uint8)
    every[:, :WIDTH] = np.frombuffer(b"".join(sets), np.uint8).reshape(-1, WIDTH)
    found = pa.array(every.view(np.uint64).reshape(-1)).dictionary_encode()
    which, starts = found.indices.to_numpy(), np.cumsum(sizes) - sizes

    def shared(k: int) -> tuple[np.ndarray, np.ndarray]:
        own = np.zeros(len(found.dictionary), np.int64)
        own[which[starts[k] : starts[k] + sizes[k]]] = 1
        both = np.add.reduceat(own[which], starts)
        return both, sizes + sizes[k] - both

    return shared


def _worked(percent: int, edge: float = 0.5) -> Callable[[pa.Table], pa.Table]:
    """A function that links the points of a region, or of a part of it, and deals them to the cells of the region's pivots.

    Only pivots that are far from each other get a cell. A point within ``edge`` of a pivot has
    all its partners within ``edge`` and the radius, so cells reach that far. Points further than
    ``edge`` from every such pivot stay together in an outer cell. The pivots themselves are done.
    """
    reach = edge + 1 - percent / 100 + 1e-9

    def work(points: pa.Table) -> pa.Table:
        points = points.sort_by("id")
        ids, early, pivotal = (points.column(c).combine_chunks() for c in ("id", "early", "pivotal"))
        early, pivots = early.to_numpy(zero_copy_only=False), np.flatnonzero(pivotal.to_numpy(zero_copy_only=False))
        divide, shared = points.column("divide")[0].as_py(), _overlaps(points)
        names, component = np.unique(points.column("component").to_numpy(), return_inverse=True)
        before = component.copy()
        near, nearest = [], np.full(len(ids), np.inf)
        for k in pivots:
            other = component != component[k]
            if not divide and not other.any():
                continue
            both, union = shared(k)
            hits = np.flatnonzero(other & (early | early[k]) & (100 * both >= percent * union))
            component[np.isin(component, np.append(component[hits], component[k]))] = min(component[hits].min(initial=component[k]), component[k])
            distance = 1 - both / union
            if divide and not (distance[pivots[pivots < k]] <= reach).any():
                near += [(k, int(i)) for i in np.flatnonzero(distance <= reach)]
                nearest = np.minimum(nearest, distance)
        pairs = np.unique(np.stack([component, before], axis=1)[component != before], axis=0)
        rest = np.ones(len(ids), bool)
        rest[pivots] = False
        cells = np.array([x for x in near if rest[x[1]]], np.int64).reshape(-1, 2)
        outer = np.flatnonzero(rest & (nearest > edge)) if divide else np.zeros(0, np.int64)
        named = pa.array(names, ids.type)
        one = pa.concat_arrays([named.take(pa.array(pairs[:, 0])), ids.take(pa.array(cells[:, 0])), pa.nulls(len(outer), ids.type)])
        two = pa.concat_arrays([named.take(pa.array(pairs[:, 1])), ids.take(pa.array(np.concatenate([cells[:, 1], outer])))])
        own = np.concatenate([np.zeros(len(pairs), bool), early[cells[:, 1]], early[outer]])
        region = pa.array(np.full(len(two), points.column("region")[0].as_py(), np.int64))
        return pa.table([region, one, two, pa.array(np.arange(len(two)) < len(pairs)), pa.array(own)], ["region", "a", "b", "link", "early"])

    return work


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, small: int = SMALL, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: the key, ``n_shingles``, and ``component``, the least key that links lead to.

    Two documents are linked when their sets of ``n``-word shingles overlap by at
    least ``percent`` of their union. ``small`` only trades rounds for pairs.
    """
    keep, kind = sift.Tables(docs.sparkSession, "near-duplicates"), docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    points = keep(_points(docs, n, percent, kind, keep))
    distinct = points.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.first("pivots").alias("pivots"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    spread = distinct.where("id is not null").select(F.posexplode("pivots").alias("rarer", "region"), "id", "n")
    spread = spread.select("region", "id", "n", (100 * (F.col("n") - F.col("rarer")) >= percent * (F.col("n") + F.col("rarer"))).alias("early"))
    by_size = Window.partitionBy("region").orderBy("n", F.desc("early"))  # a partner's set is nearly as large, so only neighbours in size matter
    smaller = F.when(F.col("early"), F.lag("n").over(by_size)).otherwise(F.max(F.when(F.col("early"), F.col("n"))).over(by_size))
    fits = (100 * smaller >= percent * F.col("n")) | (F.col("early") & (100 * F.col("n") >= percent * F.lead("n").over(by_size)))
    regions = keep(spread.withColumn("fits", fits).where("fits").select("region", "id", "early"))
    regions = keep(_crowded(regions, first=True))
    sketches = keep(distinct.select("id", "n", "sketch"))
    regions = keep(_promising(regions, sketches, percent))
    sets = keep(_sets(docs, regions, n, kind))
    labels, pivots, home = None, 16, regions.groupBy("id").agg(F.max_by("region", F.struct("points", "region")).alias("region"))
    now = regions.join(home, ["id", "region"], "left_semi")  # first a look at each point in its fullest region, which connects most groups
    while not regions.isEmpty():
        if home is None:
            now = keep(_promising(now, sketches, percent))
        found = keep(_compared(now, sets, pivots, small, percent, kind, divide=home is None))
        labels = _linked(found.where("link").select("a", "b"), labels, keep)
        if home is None:
            regions = found.where("not link").select(F.xxhash64("region", F.coalesce("a", F.lit(-1))).alias("region"), F.col("b").alias("id"), "early")
            pivots *= 16
        now = regions = keep(_crowded(regions.select("region", "id", "early"), labels))
        home = None
    first = keep(points.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")))
    out = points.select("id", "n", "digest").join(first, "digest", "left")
    if labels is not None:
        out = out.join(labels.withColumnRenamed("id", "first"), "first", "left")
    else:
        out = out.withColumn("component", F.col("first"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component"))


def _promising(regions: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The points that may be linked with one of another component in their region, going by sizes and sketches.

    Regions of more than ``SMALL`` points stay as they are.
    """
    columns = ["region", "id", "early", "points", "component", "pivotal"]

    def work(points: pa.Table) -> pa.Table:
        sketches = points.column("sketch").combine_chunks()
        unknown = sketches.is_null().to_numpy(zero_copy_only=False)
        counts = np.frombuffer(b"".join(x or bytes(CLASSES) for x in sketches.to_pylist()), np.uint8).reshape(-1, CLASSES)
        size, early, pivotal = (points.column(c).to_numpy() for c in ("n", "early", "pivotal"))
        component, keep = np.unique(points.column("component").to_numpy(), return_inverse=True)[1], np.zeros(len(size), bool)
        for k in np.flatnonzero(pivotal):
            other = np.flatnonzero((component != component[k]) & (early | early[k]) & (100 * np.minimum(size, size[k]) >= percent * np.maximum(size, size[k])))
            shared = np.minimum(counts[other], counts[k]).sum(axis=1, dtype=np.int64)
            partners = other[unknown[other] | unknown[k] | (100 * shared >= percent * (size[other] + size[k] - shared))]
            keep[partners] = True
            keep[k] |= len(partners) > 0
        return points.filter(pa.array(keep)).select(columns)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in regions.select(*columns).schema)
    few = regions.where(F.col("points") <= SMALL).join(sketches, "id").select(*columns, "n", "sketch")
    return few.groupBy("region").applyInArrow(work, schema).union(regions.where(F.col("points") > SMALL).select(*columns))


def _compared(regions: DataFrame, sets: DataFrame, pivots: int, small: int, percent: int, kind: str, divide: bool) -> DataFrame:
    """Links between components (a, b), and for large regions also their cells, if wanted: pivot a, point b.

    Small regions take every pivotal point for a pivot. Of the others a few are chosen, and
    stand in each part of their region.
    """
    sized = regions.join(sets.select("id", (F.octet_length("shingles") / WIDTH).alias("n")), "id")
    few = (F.col("points") <= small) & (F.col("parts") <= 4)
    parts = sized.groupBy("region").agg(F.ceil(F.sum("n") / HELD).cast("int").alias("parts"))
    placed = regions.join(parts, "region")
    chosen = placed.where(~few & F.col("pivotal")).groupBy("region", F.pmod(F.hash("id"), F.lit(pivots))).agg(F.min("id").alias("id")).select("region", "id", F.lit(True).alias("chosen"))
    dealt = placed.join(chosen, ["region", "id"], "left").withColumn("chosen", F.coalesce("chosen", few & F.col("pivotal")))
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.when(few, F.array(F.lit(0))).when(F.col("chosen"), everywhere).otherwise(F.array(F.pmod(F.hash("id", F.lit(1)), "parts")))
    rows = dealt.select("region", F.explode(part).alias("part"), "id", "early", "component", F.col("chosen").alias("pivotal"), (~few & F.lit(divide)).alias("divide"))
    return rows.join(sets.where(sift.may_hold(regions)), "id").groupBy("region", "part").applyInArrow(_worked(percent), f"region long, a {kind}, b {kind}, link boolean, early boolean")


def _linked(links: DataFrame, labels: DataFrame | None, keep: sift.Tables) -> DataFrame | None:
    """The components (id, component) after ``links`` (a, b) between components are added."""
    if links.isEmpty():
        return labels
    merged = sift.components(links, keep)
    if labels is None:
        return merged
    moved = labels.join(merged.select(F.col("id").alias("component"), F.col("component").alias("to")), "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return keep(moved.union(merged.join(labels, "id", "left_anti").select("id", "component")))


def _crowded(regions: DataFrame, labels: DataFrame | None = None, first: bool = False) -> DataFrame:
    """The rows of regions that still hold points of two components or more, one of them early.

    Adds the number of points there, each point's component, and whether it can be a
    pivot. Pairs within a component need no test, nor do pairs without an early point.
    So pivots are either the early points or those outside the region's major component,
    whichever are fewer. Of regions with the same points one is enough: near copies
    share many rare shingles, and so as many regions. Of the ``first`` regions that with the
    rarest shingle stays, where every point is early that is so in any of the others. Later
    regions have no such order, so there the same points must be early too.
    """
    if not first:
        regions = regions.distinct()
    if labels is not None:
        regions = regions.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    else:
        regions = regions.withColumn("component", F.col("id"))
    member = ["id"] if first else ["id", "early"]
    prints = (F.bit_xor(F.xxhash64(*member, F.lit(k))).alias(f"print{k}") for k in (1, 2))
    sizes = regions.groupBy("region", "component").agg(F.count("*").alias("own"), F.count_if("early").alias("early"), *prints)
    counted = sizes.groupBy("region").agg(
        F.sum("own").alias("points"), F.sum("early").alias("n_early"), F.count("*").alias("components"), F.max(F.struct("own", "component")).alias("top"),
        *(F.bit_xor(f"print{k}").alias(f"print{k}") for k in (1, 2)),
    )
    different = counted.where("components > 1").groupBy("points", "print1", "print2").agg(F.min_by(F.struct("region", "top", "n_early"), "region").alias("x")).select("points", "x.*")
    crowded = regions.join(different.where("n_early > 0"), "region")
    outside = F.col("component") != F.col("top.component")
    return crowded.select("region", "id", "early", "points", "component", F.when(F.col("n_early") <= F.col("points") - F.col("top.own"), F.col("early")).otherwise(outside).alias("pivotal"))
