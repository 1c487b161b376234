"""District rankings, correlations and lines on twenty made-up districts whose numbers lie on lines."""

import pytest

from fixtures import ENROLLMENT, REFERRALS, identity, write_lines, write_table
from raterollup.plans import exports, models


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """District k has 100 k pupils, 10 k referrals and 21 - k officers per thousand, and k percent with free or reduced meals."""
    d = str(tmp_path_factory.mktemp("districts"))
    own = {k: identity(f"01000{k:02d}00001", "ALPHA", f"01000{k:02d}", f"S{k}") for k in range(1, 21)}
    write_table(spark, d, "enrollment", [{**r, "TOT_ENR_M": 100 * k} for k, r in own.items()], ENROLLMENT)
    write_table(spark, d, "referrals_arrests", [{**r, "TOT_DISCWODIS_REF_M": k * k} for k, r in own.items()], REFERRALS)
    flags = [{**r, "SCH_GRADE_G12": "Yes" if k % 2 else "No", "SCH_STATUS_ALT": "No"} for k, r in own.items()]
    write_table(spark, d, "school_characteristics", flags, [], ["SCH_GRADE_G12", "SCH_STATUS_ALT"])
    staff = [{**r, "SCH_FTESECURITY_LEO": k * (21 - k) / 10, "SCH_NAME": "Renamed" if k == 3 else r["SCH_NAME"]} for k, r in own.items()]
    write_table(spark, d, "school_support", staff, ["SCH_FTESECURITY_LEO"])
    lost = identity("019999900001", "ALPHA", "0199999", "not enrolled")
    for table in ("corporal_punishment", "expulsions", "restraint_seclusion"):
        write_table(spark, d, table, [lost] if table == "expulsions" else [own[1]], [])
    lines = [f'S,Alpha,ALPHA,S{k},="{r["COMBOKEY"]}",D,="{r["LEAID"]}",100,0,0,0,{k}' for k, r in own.items()]
    write_lines(spark, d, [("meals.csv", n, line) for n, line in enumerate([""] * 7 + lines, 1)])
    return d


def test_largest_districts(spark, folder, scratch):
    rows = exports.top_decile_largest_districts(spark, folder, 5, scratch).collect()
    assert [(r["rank"], r["LEAID"], r["LEA_STATE_NAME"], r["ENROLLMENT_TOTAL"], r["REFERRALS_TOTAL"]) for r in rows] == [
        (1, "0100020", "ALPHA", 2000, 400), (2, "0100019", "ALPHA", 1900, 361),
    ]


@pytest.mark.parametrize("query, n", [(models.district_correlation_matrix, 20), (models.school_correlation_matrix, 20), (models.grade12_correlation_matrix, 10)])
def test_correlations(spark, folder, scratch, query, n):
    found = {(r["var_x"], r["var_y"]): (r["r"], r["n"]) for r in query(spark, folder, scratch).collect()}
    rate, meals, officers = "REFERRALS_TOTAL_PER_THOUSAND", "PCT_FREE_AND_REDUCED_PRICE_LUNCH", "FTE_LEO_PER_THOUSAND"
    assert len(found) == 144
    assert found[rate, meals] == found[meals, rate] == (pytest.approx(1), n) and found[rate, officers] == (pytest.approx(-1), n)
    text = spark.read.option("header", True).csv(f"{scratch}/{query.__name__}/run-*/csv")
    assert text.count() == 12 and float(text.where(f"variable = '{meals}'").first()[officers]) == pytest.approx(-1)


def test_factors_on_one_line_have_no_estimates_of_their_own(spark, folder):
    line = models.district_rate_regression(spark, folder).first()
    assert (line["n"], line["slope"], line["r2"]) == (20, pytest.approx(1000), pytest.approx(1))
    assert {tuple(r)[1:] for r in models.district_rate_factors(spark, folder).collect()} == {(None, None, None, 20, None)}
