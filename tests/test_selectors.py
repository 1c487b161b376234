"""Selector algebra resolves against the schema only, ignoring case, keeping first-match order."""

import pytest

from raterollup.functions.selectors import contains, ends_with, family_sum_sql, matches, named, resolve, starts_with

COLUMNS = ["REFERRALS_TOTAL", "REFERRALS_TOTAL_PER_THOUSAND", "REFERRALS_DISABLED_PCT", "PCT_FREE_LUNCH", "FREE_LUNCH", "tot_enr_x"]


@pytest.fixture
def frame(spark):
    return spark.createDataFrame([tuple(1.0 for _ in COLUMNS)], ", ".join(f"{c} double" for c in COLUMNS))


def test_algebra(frame):
    sel = starts_with("REFERRALS_") & ~ends_with("_PER_THOUSAND") & ~ends_with("_PCT")
    assert resolve(frame, sel) == ["REFERRALS_TOTAL"]
    assert resolve(frame, ~starts_with("PCT_") & ends_with("_LUNCH")) == ["FREE_LUNCH"]
    assert resolve(frame, contains("TOT_ENR_")) == ["tot_enr_x"]
    assert resolve(frame, matches(r"_pct$") | named("FREE_LUNCH")) == ["REFERRALS_DISABLED_PCT", "FREE_LUNCH"]


def test_first_match_order_without_duplicates(frame):
    got = resolve(frame, ends_with("_LUNCH"), starts_with("REFERRALS_"), contains("LUNCH"))
    assert got == ["PCT_FREE_LUNCH", "FREE_LUNCH", "REFERRALS_TOTAL", "REFERRALS_TOTAL_PER_THOUSAND", "REFERRALS_DISABLED_PCT"]


def test_family_sum_propagates_null_and_rejects_typos(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (1.0, None, 5.0)], "X_REF_BL_M double, X_REF_BL_F double, X_REF_IDEA_BL_M double")
    got = [r["s"] for r in df.selectExpr(f"{family_sum_sql(df, 'REF_BL_')} AS s").collect()]
    assert got == [3.0, None]
    with pytest.raises(ValueError):
        family_sum_sql(df, "REF_XX_")
