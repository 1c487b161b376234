"""Helpers for linking documents: a bitmap that spares shuffling texts, and connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, SparkSession

from raterollup.operators.storage import run_folder

#: The bitmap has 2^BITS places (2 MB) whatever the number of keys. When many keys
#: fill it, more rows pass for nothing; the joins that follow are exact either way.
BITS = 24
_BLOCK = 15
#: Bytes of the batches in which rows go to Python.
BATCH_BYTES = 4 << 20


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Unless the session has a limit of its own, ``BATCH_BYTES`` is the limit of a batch here."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    own = spark.conf.get(name, None)
    if own is None:
        spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(name)


class Tables:
    """Cuts lineage: writes each frame once as Parquet into a new shared folder and reads it back.

    The files outlive lost executors, and Spark knows their sizes when it plans joins. While a frame
    is written, rows go to Python in batches of about ``BATCH_BYTES``. Spark and the Python worker
    each hold a whole batch, and it may be 64 MB of long texts otherwise.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, name), 0

    def __call__(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        with _small_batches(self.spark):
            df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def slot(key: str | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << BITS)).cast("int")


def bitmap(keys: DataFrame, at: Column | None = None) -> np.ndarray:
    """Marks the slot of every key, that of ``id`` unless ``at`` gives another. A fixed 2 MB comes to the Spark driver."""
    at = slot("id") if at is None else at
    rows = keys.select(F.shiftright(at, _BLOCK).alias("block"), at.bitwiseAND((1 << _BLOCK) - 1).cast("long").alias("bit"))
    out = np.zeros((1 << (BITS - _BLOCK), 1 << (_BLOCK - 3)), np.uint8)
    for row in rows.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def may_hold(keys: DataFrame, key: str = "id") -> Column:
    """True for every row whose ``key`` is among ``keys``, and for few others.

    Spark tests the bits itself. A Python function would take a second worker, and its memory, in
    each task that goes on to work on the rows in Python.
    """
    table = pa.table([pa.array([bitmap(keys, slot(key)).view(np.int8)], pa.list_(pa.int8()))], ["bits"])
    bits, at = keys.sparkSession.createDataFrame(table).scalar(), slot(key)
    return F.getbit(F.get(bits, F.shiftright(at, 3)), at.bitwiseAND(7)) == 1


def components(links: DataFrame, keep: Tables) -> DataFrame:
    """The least reachable id for each id in ``links`` (columns a, b): columns id, component.

    Each round every label moves to its least neighbour and the links are
    rewritten to the new labels, so chains shrink by half and stars in one round.
    """
    links = keep(links.select("a", "b").where("a != b").distinct())
    labels = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("component", F.col("id"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = keep(both.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("to")).select("component", F.least("component", "to").alias("to")))
        labels = keep(labels.join(moves, "component", "left").select("id", F.coalesce("to", "component").alias("component")))
        every = links.union(moves.where("component != to").select("component", "to"))
        for end in ("a", "b"):
            every = every.join(moves.select(F.col("component").alias(end), "to"), end, "left").withColumn(end, F.coalesce("to", end)).drop("to").select("a", "b")
        links = keep(every.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels
