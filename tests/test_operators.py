"""Key merge plans, distributed ranking and statistics against brute-force versions."""

import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from raterollup.operators import stats
from raterollup.operators.joins import merge_on_key
from raterollup.operators.ranking import global_row_number, ntile


def test_merge_plans_agree_and_drop_null_keys(spark):
    a = spark.createDataFrame([("1", 1.0), ("2", 2.0), (None, 9.0)], "k string, x double")
    b = spark.createDataFrame([("2", "b"), ("3", "c"), ("3", "c")], "k string, y string")
    for plan in ("union", "spine"):
        got = sorted(tuple(r) for r in merge_on_key({"a": a, "b": b}, "k", plan=plan).collect())
        assert got == [("1", 1.0, None, True, False), ("2", 2.0, "b", True, True), ("3", None, "c", False, True)]


def test_spine_key_sets_give_the_same_rows(spark):
    a = spark.createDataFrame([("1", 1.0), ("2", 2.0), (None, 9.0)], "k string, x double")
    b = spark.createDataFrame([("2", "b"), ("3", "c")], "k string, y string")
    b_keys = spark.createDataFrame([("3",), ("2",), ("3",), (None,)], "k string")
    plain = sorted(tuple(r) for r in merge_on_key({"a": a, "b": b}, "k", unique={"b"}).collect())
    keyed = merge_on_key({"a": a, "b": b}, "k", unique={"b"}, key_sets={"b": b_keys})
    assert sorted(tuple(r) for r in keyed.collect()) == plain


def test_spine_plan_is_co_partitioned(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        frames = {
            n: spark.range(100).select(F.col("id").cast("string").alias("k"), (F.col("id") * i).alias(f"v{i}"))
            for i, n in enumerate(["a", "b", "c"])
        }
        plan = merge_on_key(frames, "k", plan="spine")._jdf.queryExecution().executedPlan().toString()
        # One exchange for the key spine (plus its partial aggregate) and one per de-duplicated frame.
        assert plan.count("Exchange hashpartitioning") == 4
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_ntile_bucket_sizes_and_nulls(spark):
    rows = [(f"{i:03d}", float(i % 7)) for i in range(23)] + [("999", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = ntile(df, "v", [F.col("v"), F.col("k")], 10, "b").collect()
    sizes = [sum(1 for r in out if r["b"] == b) for b in range(1, 11)]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]
    assert [r["b"] for r in out if r["k"] == "999"] == [None]


def test_global_row_number_matches_window(spark):
    random.seed(7)
    rows = [(str(i), float(random.randint(0, 50))) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    order = [F.col("v").desc(), F.col("k")]
    got = {r["k"]: r["rn"] for r in global_row_number(df, order, "rn").collect()}
    want = {r["k"]: r["rn"] for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_least_squares_fixture(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.5), (3.0, 5.0), (None, 1.0)], "x double, y double")
    r = stats.least_squares(df, "y", "x").first()
    assert r["n"] == 3
    assert math.isclose(r["slope"], 1.5) and math.isclose(r["intercept"], 5 / 6)
    assert math.isclose(r["r2"], 0.870967741935, rel_tol=1e-9)


def test_correlation_matrix_against_numpy(spark):
    rng = np.random.default_rng(3)
    n = 60
    x = rng.normal(size=n)
    y = x * 0.5 + rng.normal(size=n)
    z = np.full(n, 2.0)
    rows = []
    for i in range(n):
        xi = None if i % 9 == 0 else float(x[i])
        yi = float("inf") if i % 11 == 0 else float(y[i])
        rows.append((xi, yi, float(z[i])))
    df = spark.createDataFrame(rows, "x double, y double, z double")
    m = {(r["var_x"], r["var_y"]): (r["r"], r["n"]) for r in stats.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert len(m) == 9
    keep = [i for i in range(n) if i % 9 != 0 and i % 11 != 0]
    want = np.corrcoef(x[keep], y[keep])[0, 1]
    assert math.isclose(m[("x", "y")][0], want, rel_tol=1e-9) and m[("x", "y")][1] == len(keep)
    assert m[("y", "x")] == m[("x", "y")]
    assert m[("x", "x")][0] == 1.0
    # Zero variance: undefined, not an error.
    assert m[("x", "z")][0] is None and m[("z", "z")][0] is None


def test_joint_least_squares_against_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3)) * [1, 1000, 0.01] + [5, 1e6, 0]
    y = x @ [2, 0.003, -50] + rng.normal(size=200) + 7
    rows = [(*map(float, r), float(v)) for r, v in zip(x, y)] + [(None, 1.0, 1.0, 1.0), (1.0, float("inf"), 1.0, 1.0), (1.0, 1.0, 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double").repartition(4)
    found = stats.joint_least_squares(df, "y", ["a", "b", "c"]).collect()
    full = np.column_stack([np.ones(200), x])
    beta, sse = np.linalg.lstsq(full, y, rcond=None)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(full.T @ full)) * sse[0] / 196)
    assert [r.term for r in found] == ["intercept", "a", "b", "c"]
    assert np.allclose([r.estimate for r in found], beta, rtol=1e-6) and np.allclose([r.std_error for r in found], errors, rtol=1e-4)
    assert np.isclose(found[0].r2, 1 - sse[0] / ((y - y.mean()) ** 2).sum()) and found[0].n == 200
    scaled = stats.joint_least_squares(df.withColumn("b", F.col("b") * 1e-9), "y", ["a", "b", "c"]).collect()
    assert np.allclose([r.t for r in scaled], [r.t for r in found]) and np.isclose(scaled[2].estimate, found[2].estimate * 1e9)


def test_joint_least_squares_without_unique_estimates(spark):
    df = spark.createDataFrame([(float(k), 2.0 * k + 1, float(k * k), 3.0 * k) for k in range(9)], "a double, b double, c double, y double")
    fit = lambda rows, *factors: [tuple(r)[1:] for r in stats.joint_least_squares(rows, "y", list(factors)).collect()]
    assert fit(df, "a", "b") == [(None, None, None, 9, None)] * 3
    assert fit(df.limit(0), "a", "c") == [(None, None, None, 0, None)] * 3
    assert fit(df.withColumn("b", F.lit(0.1)), "a", "b") == [(None, None, None, 9, None)] * 3
    few = fit(df.where("a < 3"), "a", "c")  # as many rows as terms: no errors
    assert np.allclose([r[0] for r in few], [0, 3, 0], atol=1e-9) and all(r[1:] == (None, None, 3, 1.0) for r in few)
    flat = fit(df.withColumn("y", F.lit(4.0)), "a", "c")
    assert np.allclose([r[0] for r in flat], [4, 0, 0]) and all(r[2:] == (None, 9, None) for r in flat)
