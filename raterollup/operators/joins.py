"""N-way merge of per-school frames on one key, and key lists as tables.

Chaining ``full`` outer joins loses the hash partitioning after every join
(either side's key may be NULL), so n frames cost about 2n shuffles. Two plans
keep it to one shuffle per frame:

* ``union``: stack the frames (missing columns NULL) and group once by the key;
  each column takes its first non-NULL value. One exchange in total. Valid when
  each column comes from a single frame and rows sharing a key are copies.
* ``spine``: group the keys of all frames once (with presence flags), then left
  join each frame, already grouped by the key, to that spine. Every frame is
  shuffled once with only its own columns and the joins are co-partitioned, so
  no further exchange is planned. Better for very wide frames.

Both return one row per distinct non-NULL key with a boolean ``in_<name>``
column per frame.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_table(spark: SparkSession, values: Iterable[str] | DataFrame, column: str) -> DataFrame:
    """A one-column table of distinct key texts, from a Python list or a DataFrame.

    A long list (say, every school of a state) should come as a DataFrame: it then
    stays distributed and never passes through the Spark driver. A DataFrame's
    first column is taken when it has no column named ``column``.
    """
    if isinstance(values, DataFrame):
        source = F.col(column) if column in values.columns else F.col(values.columns[0])
        return values.select(source.cast("string").alias(column)).where(F.col(column).isNotNull()).distinct()
    rows = [(v,) for v in dict.fromkeys(values)]
    return spark.createDataFrame(rows, f"{column} string").where(F.col(column).isNotNull()).distinct()


def _presence(name: str) -> str:
    return f"in_{name}"


def merge_on_key(
    frames: dict[str, DataFrame],
    key: str,
    plan: str = "spine",
    unique: frozenset[str] | set[str] = frozenset(),
    key_sets: dict[str, DataFrame] | None = None,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """One row per distinct non-NULL key over all frames; see module notes for plans.

    ``columns`` names the value columns wanted, all by default. A frame without any of
    them only supplies keys and its presence flag, and isn't joined.

    Frames named in ``unique`` are known to hold one row per key and are joined
    without a de-duplicating aggregate (spine plan only). ``key_sets`` may give,
    for a frame, a cheaper frame with the same set of keys (repeats allowed);
    the spine then takes that frame's keys from it (spine plan only).
    """
    key_sets = key_sets or {}
    if plan not in ("union", "spine"):
        raise ValueError(f"unknown plan {plan!r}")
    if columns is not None:
        key_sets = {**frames, **key_sets}
        frames = {name: df.select(key, *[c for c in df.columns if c != key and c in columns]) for name, df in frames.items()}
    names = list(frames)
    seen: dict[str, str] = {}
    for name, df in frames.items():
        for c in df.columns:
            if c == key:
                continue
            if c in seen:
                raise ValueError(f"column {c} appears in both {seen[c]} and {name}")
            seen[c] = name
    flags = [_presence(n) for n in names]

    if plan == "union":
        parts = []
        for name, df in frames.items():
            parts.append(
                df.where(F.col(key).isNotNull()).select(
                    "*", *[F.lit(n == name).alias(_presence(n)) for n in names]
                )
            )
        stacked = parts[0]
        for p in parts[1:]:
            stacked = stacked.unionByName(p, allowMissingColumns=True)
        value_cols = [c for c in seen]
        return stacked.groupBy(key).agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in value_cols],
            *[F.max(f).alias(f) for f in flags],
        )

    keys = None
    for name, df in frames.items():
        source = key_sets.get(name, df)
        k = source.where(F.col(key).isNotNull()).select(key, *[F.lit(n == name).alias(_presence(n)) for n in names])
        keys = k if keys is None else keys.unionByName(k)
    spine = keys.groupBy(key).agg(*[F.max(f).alias(f) for f in flags])
    out = spine
    for name, df in frames.items():
        values = [c for c in df.columns if c != key]
        if not values:
            continue
        one = df.where(F.col(key).isNotNull())
        if name not in unique:
            one = one.groupBy(key).agg(*[F.first(c).alias(c) for c in values])
        out = out.join(one, on=key, how="left")
    return out.select(key, *seen.keys(), *flags)
