"""Global row numbers, deciles and ranks without moving all rows into one task.

``Window.orderBy(...)`` without a partition key plans ``Exchange SinglePartition``:
every row goes through one task. ``global_row_number`` instead sorts with a
range-partitioned shuffle, tags each row with its partition and position
(``monotonically_increasing_id``), checkpoints that tagged table so both uses
below read identical rows, and adds each partition's offset from a table of
per-partition counts (one row per partition, so its broadcast is bounded by the
partition count, not by the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterollup.operators.storage import cut_lineage

_LOCAL_BITS = 33


def global_row_number(
    df: DataFrame, order: list[Column], name: str = "row_number", total_name: str | None = None
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbers
    to be deterministic. ``total_name`` also adds the number of rows.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_n_all"),
    )
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint")
    )
    if total_name:
        out = out.withColumn(total_name, F.col("_n_all").cast("bigint"))
    return out.drop("_mid", "_pid", "_local", "_offset", "_n_all")


def ntile_of(row_number: Column, total: Column, buckets: int) -> Column:
    """NTILE bucket of a 1-based row number among ``total`` rows.

    With ``q = total // buckets`` and ``r = total % buckets`` the first ``r``
    buckets hold ``q + 1`` rows and the others ``q``, filled from bucket 1.
    """
    q = F.floor(total / F.lit(buckets)).cast("bigint")
    r = (total % F.lit(buckets)).cast("bigint")
    big = r * (q + F.lit(1))
    return F.when(
        row_number <= big, F.floor((row_number - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    ).otherwise(r + F.floor((row_number - big - F.lit(1)) / F.greatest(q, F.lit(1))) + F.lit(1)).cast("int")


def ntile(df: DataFrame, value: str, order: list[Column], buckets: int = 10, name: str = "bucket") -> DataFrame:
    """Buckets 1..``buckets`` by ascending ``order`` among rows whose ``value`` is not NULL.

    Rows with a NULL ``value`` get a NULL bucket and are not counted.
    """
    ranked = global_row_number(df.where(F.col(value).isNotNull()), order, "_rn", "_total")
    ranked = ranked.withColumn(name, ntile_of(F.col("_rn"), F.col("_total"), buckets)).drop("_rn", "_total")
    missing = df.where(F.col(value).isNull()).withColumn(name, F.lit(None).cast("int"))
    return ranked.unionByName(missing)


def rank_small(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Row-number rank for tables bounded by a small domain (states, groups).

    Uses a single-partition window, which is fine only because the input has
    one row per state (tens of rows) no matter how large the survey grows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
