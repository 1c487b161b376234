"""Rates of disciplinary actions on hand-built schools with worked answers."""

import pytest

from fixtures import ENROLLMENT, identity, write_table
from raterollup.plans import actions

INF = float("inf")


def columns(table):
    return [f"{family}{s}" for a in actions.ACTIONS if a.table == table for family in (a.other, a.idea) if family for s in "MF"]


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("actions"))
    a, b = identity("010000100001", "ALPHA", "0100001", "A"), identity("010000100002", "ALPHA", "0100001", "B")
    lost = identity("020000300003", "BETA", "0200003", "not enrolled")
    write_table(spark, d, "enrollment", [{**a, "TOT_ENR_M": 100, "TOT_IDEAENR_M": 15, "TOT_504ENR_F": 5}, {**b, "TOT_ENR_F": 100, "TOT_IDEAENR_F": 5, "TOT_504ENR_F": None}], ENROLLMENT)
    arrests = [{**a, "TOT_DISCWODIS_ARR_M": 2, "TOT_DISCWDIS_ARR_IDEA_F": 1}] * 2 + [{**lost, "TOT_DISCWODIS_ARR_M": 1, "TOT_DISCWODIS_REF_M": None}]
    write_table(spark, d, "referrals_arrests", arrests, columns("referrals_arrests"))
    write_table(spark, d, "suspensions", [{**a, "TOT_DISCWODIS_ISS_M": 4, "TOT_DISCWODIS_ISS_F": 4}, {**b, "TOT_DISCWODIS_ISS_M": -9}], columns("suspensions"))
    write_table(spark, d, "restraint_seclusion", [{**a, "SCH_RS_NONIDEA_PHYS_M": 9, "SCH_RS_IDEA_PHYS_F": 3}, b], columns("restraint_seclusion"))
    for table in ("expulsions", "corporal_punishment"):
        write_table(spark, d, table, [a], columns(table))
    found = actions.discipline_action_rates(spark, d).collect()
    assert len(found) == 11 * (1 + 3 - 1 + 2)
    return {tuple(r)[:4]: tuple(r)[4:] for r in found}


def test_worked_rates_at_every_level(rows):
    # Pupils: school A has 100, of them 15 under IDEA and 5 under 504; in B those under 504 are unknown.
    assert rows["district", "ALPHA", "0100001", "ARR"] == (2, 80, 25, 1, 20, 50, 1)
    assert rows["state", "ALPHA", None, "ARR"] == (2, 80, 25, 1, 20, 50, 1)
    assert rows["national", None, None, "ARR"] == (3, 80, 37.5, 1, 20, 50, pytest.approx(1 / 3))
    assert rows["district", "ALPHA", "0100001", "PHYS"] == (9, 180, 50, 3, 20, 150, 2)


def test_actions_not_counted_under_idea_have_no_rate_there(rows):
    assert rows["national", None, None, "ISS"] == (8, 80, 100, None, 20, None, None)


def test_schools_without_enrolment(rows):
    assert rows["state", None, None, "ARR"] == rows["district", None, None, "ARR"] == (1, 0, INF, 0, 0, None, None)
    assert rows["state", None, None, "REF"] == (0, 0, None, 0, 0, None, None)
