"""Reserved-code and key audits against brute-force counts over the same rows."""

import math

import pandas as pd

from raterollup.functions.cleaning import SENTINEL_CODES
from raterollup.operators.audit import code_audit


def _brute(frame: pd.DataFrame, table: str, columns: list[str]) -> dict:
    out = {}
    for c in columns:
        v = frame[c]
        neg = v.notna() & (v < 0) & ~v.isin(SENTINEL_CODES)
        out[(table, c)] = (len(frame), int(v.isna().sum()), int(v.isin(SENTINEL_CODES).sum()), int(neg.sum()), int((v == -9.0).sum()))
    return out


def test_code_audit_odd_values_and_names(spark):
    # Built for the test: NULL, NaN, every reserved code, other negatives, and a column name with a quote.
    rows = [(-9.0, None), (-3.0, float("nan")), (-1.0, -11.0), (None, -0.5), (-9.0, 2.0), (0.0, -8.0)]
    df = spark.createDataFrame(rows, "a double, `it's` double")
    got = {r["column_name"]: r.asDict() for r in code_audit(df, ["a", "it's"], "t'1").collect()}
    assert got["a"] == {"table_name": "t'1", "column_name": "a", "n_rows": 6, "n_null": 1, "n_sentinel": 3, "n_other_negative": 1, "n_minus9": 2}
    b = got["it's"]
    assert (b["n_rows"], b["n_null"], b["n_sentinel"], b["n_other_negative"], b["n_minus9"]) == (6, 1, 2, 1, 0)


def test_key_audit_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from raterollup.operators.audit import key_audit

    # Built for the test: copies, a NULL key, NaN, -0.0 next to 0.0, NULL values, a NULL bad flag.
    nan = float("nan")
    rows = [
        ("100", 1.0, "a"), ("100", 1.0, "a"), ("100", 2.0, "a"),
        ("200", nan, None), ("200", nan, None), ("200", -0.0, "b"), ("200", 0.0, "b"),
        (None, 5.0, "c"), (None, 5.0, "c"), (None, None, None),
        ("x9", 3.0, "d"), ("x9", 3.0, "d"), ("300", None, "e"),
    ]
    df = spark.createDataFrame(rows, "k string, v double, s string")
    bad = F.when(F.col("k").isNotNull(), ~F.col("k").startswith("1") & ~F.col("k").startswith("2") & ~F.col("k").startswith("3"))
    got = key_audit(df, "k", bad, "t").first().asDict()

    def norm(r):
        k, v, s = r
        v = "nan" if v is not None and math.isnan(v) else (0.0 if v == 0 else v)
        return (k, v, s)

    keys = [r[0] for r in rows]
    distinct = {norm(r) for r in rows}
    want = {
        "table_name": "t",
        "rows": len(rows),
        "keys": len({k for k in keys if k is not None}),
        "null_keys": sum(k is None for k in keys),
        "repeated_keys": sum(1 for k in {k for k in keys if k is not None} if keys.count(k) > 1),
        "repeated_rows": len(rows) - len(distinct),
        "bad_keys": sum(1 for k in keys if k is not None and k[0] not in "123"),
    }
    assert got == want


def test_reserved_codes_are_counted_by_column(spark):
    nan = float("nan")
    df = spark.createDataFrame([(-9.0, None), (-3.0, -1.0), (nan, -9.0), (4.0, -0.0)], "a double, `it's b` double")
    want = [("t", "a", 4, 0, 2, 0, 1), ("t", "it's b", 4, 1, 1, 1, 1)]
    assert sorted(map(tuple, code_audit(df, df.columns, "t").collect())) == want
    assert sorted(map(tuple, code_audit(df.where("a > 1e9 AND a < 0"), df.columns, "t").collect())) == [("t", "a", 0, 0, 0, 0, 0), ("t", "it's b", 0, 0, 0, 0, 0)]
