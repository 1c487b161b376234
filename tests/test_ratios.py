"""The ratio contract: missing, zero denominators, infinities and NaN."""

import math

from pyspark.sql import functions as F

from raterollup.functions.ratios import null_if_pos_inf, per_thousand, ratio, ratio_sql, relative_gap_sql, sum0

INF = float("inf")


def _one(spark, expr, a, b):
    df = spark.createDataFrame([(a, b)], "a double, b double")
    return df.select(expr(F.col("a"), F.col("b")).alias("v")).first()["v"]


def relative_gap(a, b):
    return F.expr(relative_gap_sql("a", "b"))


def test_ratio_cases(spark):
    assert _one(spark, ratio, 1.0, 4.0) == 0.25
    assert _one(spark, ratio, 3.0, 0.0) == INF
    assert _one(spark, ratio, -3.0, 0.0) == -INF
    assert _one(spark, ratio, 0.0, 0.0) is None
    assert _one(spark, ratio, None, 0.0) is None
    assert _one(spark, ratio, 2.0, None) is None
    assert _one(spark, ratio, INF, INF) is None
    assert _one(spark, ratio, float("nan"), 0.0) is None
    assert _one(spark, ratio, INF, 2.0) == INF


def test_rate_and_gap(spark):
    assert _one(spark, per_thousand, 4.0, 100.0) == 40.0
    assert _one(spark, per_thousand, 1.0, 0.0) == INF
    # (Inf - Inf) / Inf is NaN in IEEE arithmetic and must come out as NULL.
    assert _one(spark, relative_gap, INF, INF) is None
    assert math.isclose(_one(spark, relative_gap, 50.0, 40.0), 0.25)
    assert _one(spark, relative_gap, 0.0, 0.0) is None


def test_filters_never_see_nan(spark):
    # A NaN would sort above every number and pass "> 1"; the contract turns it into NULL.
    df = spark.createDataFrame([(INF, INF), (2.0, 1.0)], "a double, b double")
    kept = df.where(relative_gap(F.col("a"), F.col("b")) > 0.5).count()
    assert kept == 1


def test_sum0_and_pos_inf(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert df.agg(sum0(F.col("x")).alias("s")).first()["s"] == 0.0
    df = spark.createDataFrame([(INF,), (-INF,), (1.0,)], "x double")
    got = [r["v"] for r in df.select(null_if_pos_inf(F.col("x")).alias("v")).collect()]
    assert got == [None, -INF, 1.0]


def test_sql_text_stays_short_and_agrees(spark):
    # Ratios of ratios repeat their operands' whole text, so each may stand there only twice.
    assert ratio_sql("left_side", "right_side").count("left_side") == ratio_sql("left_side", "right_side").count("right_side") == 2
    values = [None, float("nan"), -INF, -2.0, -0.0, 0.0, 3.0, INF]
    df = spark.createDataFrame([(a, b) for a in values for b in values], "a double, b double")

    def want(a, b):
        if a is None or b is None or math.isnan(a) or math.isnan(b):
            return None
        if b == 0:
            return None if a == 0 else math.copysign(INF, a)
        return None if math.isinf(a) and math.isinf(b) else a / b

    for row in df.select("a", "b", ratio(F.col("a"), F.col("b")).alias("one"), F.expr(ratio_sql("a", "b")).alias("two")).collect():
        assert row.one == row.two == want(row.a, row.b), row
