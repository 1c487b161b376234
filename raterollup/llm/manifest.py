"""A content-addressed manifest of a table: proofs that single rows belong to it, unchanged.

Every row is a leaf, the SHA-256 of its values. The leaves of each group, in key order, are
hashed two by two, level by level, to the group's root, and the groups' roots likewise to the
root of the table. The DAG is stored as records from a digest to the nodes that it covers
``SPAN`` levels below, so equal parts are stored once.

Requests for leaves descend from the root. At each record the next digits of a leaf's rank
select the way down, and the nodes beside it are collected as a segment of the path. Requests
for leaves under the same node travel as one until they part, so the upper records aren't
joined to every request. At the leaves the segments are reversed: proofs lead upwards.

Defined results: a null value is hashed as ``-``. A null group is a group of its own and comes
first, as does a null key within its group. Repeated rows are a leaf each. An empty table has
no leaves and no root.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from raterollup.llm import sift
from raterollup.operators.ranking import global_row_number

#: Levels that a record spans; it holds up to 2^SPAN digests.
SPAN = 10

_PATH = "array<struct<second: boolean, digest: string>>"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` standing for ``value``, which is worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


# All levels of a record, from its children up: each node is the hash of two below it, or of a last one left over.
_ABOVE = "transform(sequence(0, shiftright(size(x) - 1, 1)), i -> sha2(concat(x[2 * i], coalesce(get(x, 2 * i + 1), '')), 256))"
_LEVELS = f"aggregate(sequence(1, height), array(children), (done, _) -> array_append(done, {_let('x', 'done[size(done) - 1]', _ABOVE)}))"
# What stands beside the way to child d, from the top level down; ``second`` tells whether the way leads through the second of two.
_BESIDE = "transform(sequence(height - 1, 0, -1), l -> struct(shiftright(d, l) % 2 = 1 AS second, get(levels[l], shiftright(d, l) ^ 1) AS digest))"


def leaf(*values: Column) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(start: str, path: str = "path") -> Column:
    """The root that a leaf digest and its path lead to."""
    return F.expr(f"aggregate({path}, {start}, (node, s) -> sha2(concat(if(s.second, s.digest, ''), node, if(s.second, '', coalesce(s.digest, ''))), 256))")


def path_digest(path: str = "path") -> Column:
    """One digest for all nodes of a path."""
    return F.sha2(F.array_join(F.col(f"{path}.digest"), ""), 256)


def _store(nodes: DataFrame, keep: sift.Tables) -> tuple[DataFrame | None, DataFrame]:
    """The records above ``nodes`` (group, rank, size of the group, digest), and each group's root."""
    records, tops = None, nodes.where("size = 1").select("group", "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        pages = nodes.where("size > 1").groupBy("group", "size", F.shiftright("rank", SPAN).alias("rank")).agg(F.array_sort(F.collect_list(F.struct(F.col("rank").alias("at"), "digest"))).alias("below"))
        height = F.when(F.col("size") > 1 << SPAN, SPAN).otherwise(F.length(F.bin(F.col("size") - 1)))
        pages = pages.select("group", "rank", F.shiftright(F.col("size") - 1, SPAN).alias("size") + 1, height.alias("height"), F.col("below.digest").alias("children")).toDF("group", "rank", "size", "height", "children")
        pages = keep(pages.withColumn("digest", F.expr(f"{_LEVELS}[height][0]")))
        own = pages.select("digest", "height", "children")
        records = own if records is None else records.union(own)
        nodes = pages.select("group", "rank", "size", "digest")
        tops, most = tops.union(nodes.where("size = 1").select("group", "digest")), ((most - 1) >> SPAN) + 1
    return records if records is None else keep(records.dropDuplicates(["digest"])), tops


def _descend(records: DataFrame | None, tops: DataFrame, requests: DataFrame, most: int) -> DataFrame:
    """For each of ``requests`` (group, rank, asked) the group's top and the path from the root down to the leaf.

    ``tops`` (group, size, top, path) says where the groups begin and what path leads there.
    """
    out = requests.join(tops.where("size = 1"), "group").select("asked", "top", "path")
    if records is None:
        return out
    depth, at = F.ceil((F.length(F.bin(F.col("size") - 1))) / SPAN), None
    for layer in reversed(range(-(-(most - 1).bit_length() // SPAN))):
        begin = tops.where((F.col("size") > 1) & (depth == layer + 1)).select("group", F.lit(0).cast("long").alias("page"), F.col("top").alias("digest"), "top", "path")
        at = begin if at is None else at.union(begin)
        wanted = requests if layer == 0 else requests.select("group", F.shiftright("rank", SPAN * layer).alias("rank")).distinct().withColumn("asked", F.lit(None))
        digit = F.col("rank").bitwiseAND((1 << SPAN) - 1).cast("int")
        together = wanted.groupBy("group", F.shiftright("rank", SPAN).alias("page")).agg(F.collect_list(F.struct(digit.alias("digit"), "asked")).alias("wanted"))
        met = at.join(together, ["group", "page"]).join(records, "digest").withColumn("levels", F.expr(_LEVELS))
        beside = _let("d", "w.digit", f"concat(path, {_BESIDE})")
        parted = met.selectExpr("group", "page", "top", f"inline(transform(wanted, w -> struct(w.digit AS digit, w.asked AS asked, children[w.digit] AS digest, {beside} AS path)))")
        at = parted.select("group", (F.shiftleft("page", SPAN) + F.col("digit")).alias("page"), "digest", "top", "path", *(["asked"] if layer == 0 else []))
    return out.union(at.select("asked", "top", "path"))


def prove(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """The rows with ``subroot`` (the group's root), ``root`` and ``path``, the nodes beside the way from the leaf to the root."""
    keep, columns = sift.Tables(rows.sparkSession, "manifest"), rows.columns
    named = keep(rows.select(F.col(group).alias("by"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*columns).alias("asked")))
    placed = global_row_number(named, [F.col(c).asc_nulls_first() for c in ("by", "key", "digest")], "place")
    groups = global_row_number(placed.groupBy("by").agg(F.min("place").alias("first"), F.count("*").alias("size")), [F.col("first")], "number")
    groups = keep(groups.select(F.col("by").alias("same"), "first", "size", (F.col("number") - 1).alias("group")))
    leaves = keep(placed.join(groups, F.col("by").eqNullSafe(F.col("same"))).select("group", (F.col("place") - F.col("first")).alias("rank"), "size", "digest", "asked"))
    records, subroots = _store(leaves.drop("asked"), keep)
    n, most = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(1))).first()
    one, all_groups = F.lit(0).cast("long").alias("group"), F.lit(n).cast("long").alias("size")
    subroots = keep(subroots.join(groups, "group").select("group", "size", F.col("digest").alias("top")))
    above, root = _store(subroots.select(one, F.col("group").alias("rank"), all_groups, F.col("top").alias("digest")), keep)
    start = root.select("group", all_groups, F.col("digest").alias("top"), F.array().cast(_PATH).alias("path"))
    ways = _descend(above, start, subroots.select(one, F.col("group").alias("rank"), F.struct("group", "size", "top").alias("asked")), n)
    found = _descend(records, keep(ways.select("asked.*", "path")), leaves.select("group", "rank", "asked"), most)
    digest = (root.first() or [None, None])[1]
    return found.select("asked.*", F.col("top").alias("subroot"), F.lit(digest).cast("string").alias("root"), F.reverse("path").alias("path"))
