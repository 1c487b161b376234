"""Data-quality audits of keyed tables: key counts, repeats, reserved codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from raterollup.functions.cleaning import SENTINEL_CODES
from raterollup.functions.ratios import count_if, quote


#: Places in the bitmap of repeated keys, as a power of two, and those in each of its rows; 2 MB whatever the number of keys.
_PLACES, _ROW = 24, 15


def key_audit(df: DataFrame, key: str, bad_row: Column, label: str) -> DataFrame:
    """One row: rows, distinct non-NULL keys, NULL keys, repeated keys, exact repeated rows, bad rows.

    Rows are counted per key first, which reads and shuffles little. Only rows whose key may
    be repeated are then compared as a whole (NULL equal to NULL). They are told by a
    bitmap of fixed size, which lets few others pass, and these have no copy.
    """
    place = F.pmod(F.xxhash64("_k"), F.lit(1 << _PLACES))
    per_key = df.select(F.col(key).alias("_k"), bad_row.alias("_bad")).groupBy("_k").agg(F.count("*").alias("_rows"), F.count_if("_bad").alias("_bad"))
    counts = per_key.agg(
        F.sum("_rows").alias("rows"), F.count("_k").alias("keys"), F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))).alias("null_keys"),
        count_if(F.col("_k").isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"), F.sum("_bad").alias("bad_keys"),
    )
    marked = per_key.where("_rows > 1").select(F.shiftright(place, _ROW).alias("_row"), place.bitwiseAND((1 << _ROW) - 1).alias("_bit"))
    bitmap = marked.groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    at = df.withColumn("_k", F.col(key)).withColumn("_at", place).drop("_k").withColumn("_row", F.shiftright("_at", _ROW))
    byte = "conv(hex(substring(_bits, cast(shiftright(_at & 32767, 3) AS int) + 1, 1)), 16, 10)"
    may_repeat = at.join(F.broadcast(bitmap), "_row").where(f"shiftright(cast({byte} AS int), cast(_at & 7 AS int)) % 2 = 1")
    copies = may_repeat.groupBy(*df.columns).agg((F.count("*") - 1).alias("_more")).agg(F.sum("_more").alias("repeated_rows"))
    names = ("rows", "keys", "null_keys", "repeated_keys", "repeated_rows", "bad_keys")
    both = counts.unionByName(copies, allowMissingColumns=True)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names]).select(F.lit(label).alias("table_name"), "*")


def code_audit(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Per column: rows, NULLs, reserved codes, other negatives, -9 cells.

    Each row is unfolded into its cells, which are counted by column. So the generated code
    is short enough to be compiled whatever the number of columns, and every task
    sends a row per column to the shuffle. A table without rows has counts of 0.
    """
    codes = ", ".join(f"{c}D" for c in SENTINEL_CODES)
    cells = df.selectExpr(f"posexplode(array({', '.join(map(quote, columns))})) AS (_at, _v)")
    counts = cells.groupBy("_at").agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(_v IS NULL) AS n_null"),
        F.expr(f"count_if(_v < 0 AND _v IN ({codes})) AS n_sentinel"),
        F.expr(f"count_if(_v < 0 AND NOT _v IN ({codes})) AS n_other_negative"),
        F.expr("count_if(_v = -9.0D) AS n_minus9"),
    )
    names = df.sparkSession.range(1).selectExpr(f"posexplode(array({', '.join(map(sql_text, columns))})) AS (_at, column_name)")
    found = ("n_rows", "n_null", "n_sentinel", "n_other_negative", "n_minus9")
    return names.join(F.broadcast(counts), "_at", "left").select(
        F.lit(label).alias("table_name"), "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in found]
    )


def sql_text(value: str) -> str:
    """A SQL string literal holding ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_columns(df: DataFrame, skip: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType) and f.name not in skip]
