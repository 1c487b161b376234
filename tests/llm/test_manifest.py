import hashlib

import pytest
import pyspark.sql.functions as F

from raterollup.llm import manifest, queries


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root over the leaves and, for each of them, the nodes beside its way up."""
    level, beside, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for leaf, i in enumerate(at):
            if (i ^ 1) < len(level):
                beside[leaf].append(level[i ^ 1])
            at[leaf] = i // 2
        level = [h(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], beside


def expected(rows):
    leaf = lambda *values: h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    groups = {}
    for k, group, text in rows:
        groups.setdefault(group, []).append((k is not None, k or 0, leaf(k, group, text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = [tree([x[2] for x in sorted(groups[g])]) for g in names]
    root, outer = tree([top for top, _ in inner])
    return sorted((x[2], top, root, h(*own, *upper)) for g, (top, paths), upper in zip(names, inner, outer) for x, own in zip(sorted(groups[g]), paths))


@pytest.mark.parametrize("span", [1, 2, 10])
@pytest.mark.parametrize("counts", [{"a": 1}, {"a": 2}, {None: 9, "é": 1, "a": 4, "b": 17, "z": 3}, {None: 3, "": 3}])
def test_roots_and_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, span, counts):
    monkeypatch.setattr(manifest, "SPAN", span)
    rows = [(None if k == 5 else k, group, None if k % 3 == 0 else "té" * k) for group, n in counts.items() for k in range(n)]
    docs = spark.createDataFrame(rows[::-1] + rows[:1], "doc_id long, lang string, text string")
    found = manifest.prove(docs.select("*", manifest.leaf(*map(F.col, docs.columns)).alias("leaf"), F.lit(1).alias("size")), "lang", "doc_id")
    assert found.columns == ["doc_id", "lang", "text", "leaf", "size", "subroot", "root", "path"]
    assert sorted(map(tuple, found.select("leaf", "subroot", "root", manifest.path_digest()).collect())) == expected(rows + rows[:1])
    assert found.where(manifest.folded("leaf") == F.col("root")).count() == len(rows) + 1
    assert found.where(manifest.folded("sha2('other', 256)") == F.col("root")).count() == 0


def test_many_equal_rows_share_their_records(spark):
    rows = spark.range(5000).select(F.lit(1).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("lang"), F.lit("x").alias("text"))
    found = manifest.prove(rows.withColumn("leaf", manifest.leaf(*map(F.col, rows.columns))), "lang", "doc_id")
    assert found.where(manifest.folded("leaf") == F.col("root")).count() == 5000


def test_an_empty_table_has_no_leaves(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.prove(rows, "lang", "doc_id").collect() == []


def test_changed_values_are_found(spark):
    rows = [(k, "t", "a", "s", None if k == 3 else 1, k % 2 if k != 3 else None) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, now_n_chars long")
    found = {r.doc_id: r.verified for r in queries.verified_documents(docs).collect()}
    assert found == {k: k % 2 == 1 or k == 3 for k in range(40)}
