"""The nearest neighbours of every point of a table, exactly, without comparing all pairs.

Points are dealt into cells of about ``CELL`` points by median cuts. The neighbours inside its
own cell bound how far a point has to look, and only cells that reach so close are searched.
Points at one place are one point with the first few of its keys, as no other can be listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raterollup.operators.storage import cut_lineage

#: Points in a cell, about, and points from which the cuts are chosen. These decide on speed only.
CELL, SAMPLE = 1000, 20_000


def _cuts(points: np.ndarray, cells: int) -> list[tuple[int, int, float]]:
    """A tree of cuts: (node, axis, value), where node n has the children 2n and 2n + 1."""
    todo, out = [(1, points, cells)], []
    while todo:
        node, own, parts = todo.pop()
        if parts < 2 or len(own) < 2:
            continue
        axis = int(np.ptp(own, axis=0).argmax())
        value = float(np.median(own[:, axis]))
        low = own[:, axis] <= value
        if low.all():
            continue
        out.append((node, axis, value))
        todo += [(2 * node, own[low], parts // 2), (2 * node + 1, own[~low], parts - parts // 2)]
    return sorted(out)


def _matrix(table: pa.Table | pa.RecordBatch, column: str = "at") -> np.ndarray:
    values = pa.chunked_array([table.column(column)]) if isinstance(table, pa.RecordBatch) else table.column(column)
    flat = np.concatenate([np.zeros(0), *[c.flatten().to_numpy() for c in values.chunks]])
    return flat.reshape(len(values), -1) if len(values) else flat.reshape(0, 1)


def _apart(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    return np.sqrt(((many - one) ** 2).sum(axis=1))


def nearest(df: DataFrame, key: str, at: str, k: int) -> DataFrame:
    """A row per key and rank: the other keys with the ``k`` smallest distances, ties by key.

    ``at`` is an array of coordinates, and keys are unique.
    """
    kind = df.schema[key].dataType.simpleString()
    place = df.select(F.col(key).alias("key"), F.col(at).alias("at"))
    first = place.withColumn("n", F.row_number().over(Window.partitionBy("at").orderBy("key"))).where(F.col("n") <= k + 1)
    points = cut_lineage(first.groupBy("at").agg(F.array_sort(F.collect_list("key")).alias("keys")))
    count = points.count()
    some = points.select("at").sample(min(1.0, SAMPLE / max(1, count)), 1).limit(2 * SAMPLE).toArrow()
    cuts = _cuts(_matrix(some), -(-count // CELL))

    def deal(batches):
        for batch in batches:
            own, node = _matrix(batch), np.ones(batch.num_rows, np.int64)
            for cut, axis, value in cuts:
                here = node == cut
                node[here] = 2 * cut + (own[here, axis] > value)
            yield pa.RecordBatch.from_arrays([pa.array(node), *batch.columns], ["cell", "at", "keys"])

    cells = cut_lineage(points.mapInArrow(deal, f"cell long, at array<double>, keys array<{kind}>"))
    sides = cells.select("cell", F.posexplode("at").alias("axis", "x")).groupBy("cell", "axis").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    boxes = sides.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("axis", "low", "high"))).alias("s")).select("cell", "s.low", "s.high").toArrow()
    names, low, high = boxes.column("cell").to_numpy(), _matrix(boxes, "low"), _matrix(boxes, "high")

    def look(own: pa.Table) -> pa.Table:
        """The cells that each point has to search."""
        where, keys = _matrix(own), pa.compute.list_value_length(own.column("keys")).to_numpy()
        source, target = [], []
        for i, x in enumerate(where):
            apart = _apart(x, where)
            order = np.argsort(apart)
            enough = np.searchsorted(np.cumsum(keys[order]), k + 1)
            reach = apart[order[enough]] if enough < len(order) else np.inf
            near = names[np.sqrt((np.maximum(0, np.maximum(low - x, x - high)) ** 2).sum(axis=1)) <= reach * (1 + 1e-9)]
            source.append(np.full(len(near), i))
            target.append(near)
        return pa.table([pa.array(np.concatenate(target)), own.column("at").take(pa.array(np.concatenate(source)))], ["cell", "at"])

    def search(asked: pa.Table, own: pa.Table) -> pa.Table:
        """The nearest keys of a cell for each point that asks."""
        where, keys, out = _matrix(own), own.column("keys").to_pylist(), []
        for x in _matrix(asked):
            apart = _apart(x, where)
            close = np.flatnonzero(apart <= np.partition(apart, k)[k]) if len(apart) > k + 1 else range(len(apart))
            found = sorted((float(apart[i]), name) for i in close for name in keys[i])[: k + 1]
            out.append([{"distance": d, "key": name} for d, name in found])
        return pa.table([asked.column("at"), pa.array(out, pa.list_(pa.struct([("distance", pa.float64()), ("key", own.schema.field("keys").type.value_type)])))], ["at", "found"])

    asked = cells.groupBy("cell").applyInArrow(look, "cell long, at array<double>")
    answers = asked.groupBy("cell").cogroup(cells.groupBy("cell")).applyInArrow(search, f"at array<double>, found array<struct<distance: double, key: {kind}>>")
    best = answers.groupBy("at").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["key"] != F.col("key")), 1, k)
    ranked = place.join(best, "at").select("key", F.posexplode(others).alias("rank", "x"))
    return ranked.select(F.col("key").alias(key), (F.col("rank") + 1).alias("rank"), F.col("x.key").alias("peer"), "x.distance")
