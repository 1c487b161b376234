"""Arrest rates, grade spans and the officer line on hand-built schools with worked answers."""

import pytest

from fixtures import ENROLLMENT, REFERRALS, identity, write_table
from raterollup.plans import rates

GRADES = [f"SCH_GRADE_{g}" for g in ("PS", "G01", "G06", "G09", "G12")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("rates"))
    a, b = identity("010000100001", "ALPHA", "0100001", "A"), identity("010000200002", "ALPHA", "0100002", "B")
    lost = identity("020000300003", "BETA", "0200003", "not enrolled")
    write_table(spark, d, "enrollment", [{**a, "TOT_ENR_M": 100, "TOT_IDEAENR_M": 10}, {**b, "TOT_ENR_M": 300, "TOT_504ENR_F": 10}], ENROLLMENT)
    arrests = ["TOT_DISCWDIS_ARR_IDEA_M", "SCH_DISCWDIS_ARR_504_F"]
    first = {**a, "TOT_DISCWODIS_ARR_M": 1, "TOT_DISCWDIS_ARR_IDEA_M": 1, "TOT_DISCWODIS_REF_M": 2}
    second = {**b, "TOT_DISCWODIS_ARR_M": -9, "SCH_DISCWDIS_ARR_504_F": None, "TOT_DISCWODIS_REF_M": 3}
    write_table(spark, d, "referrals_arrests", [first, first, second, {**lost, "TOT_DISCWODIS_ARR_F": 4}], REFERRALS + arrests)
    flags = [{**a, "SCH_GRADE_PS": "Yes", "SCH_GRADE_G06": "Yes", "SCH_GRADE_G12": "yes"}, {**b, "SCH_GRADE_G09": "Yes"}]
    write_table(spark, d, "school_characteristics", flags, [], [*GRADES, "SCH_STATUS_ALT"])
    write_table(spark, d, "school_support", [{**a, "SCH_FTESECURITY_LEO": 1}, {**b, "SCH_FTESECURITY_LEO": 0}], ["SCH_FTESECURITY_LEO"])
    return d


def test_arrests_at_every_level(spark, folder):
    got = {(r.level, r.LEA_STATE_NAME, r.LEAID, r.COMBOKEY): tuple(r)[4:] for r in rates.arrest_rates(spark, folder).collect()}
    inf = float("inf")
    assert got[("school", "ALPHA", "0100001", "010000100001")] == (2, 1, 100, 10, 20, 100, 4)
    assert got[("school", "ALPHA", "0100002", "010000200002")] == (None, None, 300, 10, None, None, None)
    assert got[("school", None, None, "020000300003")] == (4, 0, None, None, None, None, None)
    assert got[("state", "ALPHA", None, None)] == (2, 1, 400, 20, 5, 50, 9)
    assert got[("state", None, None, None)] == got[("district", None, None, None)] == (4, 0, 0, 0, inf, None, None)
    assert got[("national", None, None, None)][:5] == (6, 1, 400, 20, 15)
    assert len(got) == 3 + 2 + 3 + 1


def test_arrest_rates_read_no_district_names(spark, folder):
    assert "LEA_NAME#" not in rates.arrest_rates(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_arrests_of_odd_schools(spark, scratch):
    """Rows without a key don't count; a district has the state of its smallest key, even if that is NULL."""
    a, b, c = (identity(f"01000010000{k}", state, "0100001", "A") for k, state in ((1, "BETA"), (2, "ALPHA"), (3, "ALPHA")))
    d, none = identity("020000100001", "GAMMA", "0200001", "D"), {**a, "COMBOKEY": None}
    enrolled = [{**x, "TOT_ENR_M": 100} for x in (b, a, c, none, {**d, "LEA_STATE_NAME": None}, {**d, "COMBOKEY": "020000100002"})]
    write_table(spark, scratch, "enrollment", enrolled, ENROLLMENT)
    arrests = ["TOT_DISCWDIS_ARR_IDEA_M", "SCH_DISCWDIS_ARR_504_F"]
    write_table(spark, scratch, "referrals_arrests", [{**x, "TOT_DISCWODIS_ARR_M": 1} for x in (a, a, none)], REFERRALS + arrests)
    rows = rates.arrest_rates(spark, scratch).where("level != 'school'").collect()
    got = {(r.level, r.LEA_STATE_NAME, r.LEAID): (r.ARRESTS_TOTAL, r.ENROLLMENT_TOTAL) for r in rows}
    districts = {("district", "BETA", "0100001"): (1, 300), ("district", None, "0200001"): (0, 200)}
    states = {("state", "ALPHA", None): (0, 200), ("state", "BETA", None): (1, 100), ("state", "GAMMA", None): (0, 100), ("state", None, None): (0, 100)}
    assert len(rows) == len(got) and got == {("national", None, None): (1, 500)} | districts | states


def test_grade_spans(spark, folder):
    rows = rates.school_rates_by_grade_span(spark, folder).where("group_name = 'TOTAL'").collect()
    got = {(r.lowest_grade, r.highest_grade): (r.n_schools, r.referrals, r.enrollment, r.per_thousand) for r in rows}
    assert got == {("PS", "G06"): (1, 2, 100, 20), ("G09", "G09"): (1, 3, 300, 10), (None, None): (1, 0, 0, None)}


def test_line_through_districts(spark, folder):
    got = {r.LEA_STATE_NAME: tuple(r)[1:] for r in rates.state_officer_density_vs_rate(spark, folder).collect()}
    assert got["ALPHA"] == pytest.approx((2.5, 12.5, 2, 1, 10, 1))
    assert got[None] == (None, None, 0, None, None, None)
