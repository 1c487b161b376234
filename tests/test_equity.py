"""Disparity, concentration, chance and staff on hand-built schools; peers against a comparison of all districts."""

import math
import random
import time

import pytest
from pyspark.sql import functions as F

from fixtures import ENROLLMENT, REFERRALS, identity, write_table
from raterollup.operators import nearest
from raterollup.operators.stats import false_discovery_rates
from raterollup.plans import districts, equity

ROLES = list(equity.SUPPORT_ROLES.values())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two schools of ALPHA, one of BETA, and one that isn't enrolled."""
    d = str(tmp_path_factory.mktemp("equity"))
    a, b = identity("010000100001", "ALPHA", "0100001", "A"), identity("010000100002", "ALPHA", "0100001", "B")
    c, lost = identity("020000200003", "BETA", "0200002", "C"), identity("030000300004", "GAMMA", "0300003", "L")
    write_table(spark, d, "enrollment", [
        {**a, "TOT_ENR_M": 100, "SCH_ENR_BL_M": 80, "SCH_ENR_WH_M": 20}, {**b, "TOT_ENR_M": 100, "SCH_ENR_BL_M": 20, "SCH_ENR_WH_M": 79},
        {**c, "TOT_ENR_M": 50, "SCH_ENR_WH_M": -9, "SCH_ENR_BL_F": None},
    ], ENROLLMENT)
    referred = {**a, "TOT_DISCWODIS_REF_M": 10, "SCH_DISCWODIS_REF_BL_M": 9, "SCH_DISCWODIS_REF_WH_M": 1}
    write_table(spark, d, "referrals_arrests", [
        referred, referred, {**b, "TOT_DISCWODIS_REF_M": 2, "SCH_DISCWODIS_REF_BL_M": 1, "SCH_DISCWODIS_REF_WH_M": 1}, c, {**lost, "TOT_DISCWODIS_REF_M": 3},
    ], REFERRALS)
    staff = {"SCH_FTESECURITY_LEO": 1}
    write_table(spark, d, "school_support", [
        {**a, **staff, "SCH_FTESERVICES_NUR": 1}, {**b, **staff, "SCH_FTECOUNSELORS": -9, "SCH_FTESERVICES_NUR": None}, {**c, "SCH_FTECOUNSELORS": 0}, {**lost, **staff},
    ], ["SCH_FTESECURITY_LEO", *ROLES])
    write_table(spark, d, "suspensions", [], [f"{x}_{s}" for s in "MF" for x in ("TOT_DISCWODIS_ISS", *[f"SCH_DISCWODIS_ISS_{g}" for g in ("WH", "HI", "BL", "AS", "AM", "HP", "TR")])])
    return d


def test_disparity_is_split(spark, folder):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in equity.disparity_within_schools(spark, folder).collect()}
    assert len(found) == 8 * 3
    # Black pupils: 10 referrals of 100 pupils; at their schools' rates 80 * 10 % + 20 * 2 % = 8.4 would come out.
    black = (2, 10, 100, pytest.approx(8.4), pytest.approx(0.1 / 0.06), pytest.approx(10 / 8.4), pytest.approx(0.084 / 0.06))
    assert found["national", None, "BLACK"] == found["state", "ALPHA", "BLACK"] == black
    assert found["state", "BETA", "BLACK"] == (0, 0, 0, 0, None, None, None)


def test_few_schools_account_for_half(spark, folder):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in equity.referral_concentration(spark, folder).collect()}
    assert found == {("national", None): (4, 3, 15, 1, 0.25), ("state", "ALPHA"): (2, 2, 12, 1, 0.5), ("state", "BETA"): (1, 0, 0, 0, 0), ("state", None): (1, 1, 3, 1, 1)}
    assert equity.referral_concentration(spark, folder, 0.81).where("level = 'national'").first()["n_top"] == 2


def test_officers_but_no_support(spark, folder):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in equity.officers_without_support_staff(spark, folder).collect()}
    assert len(found) == 5 * 3
    assert found["national", None, "NURSE"] == (3, 1, 200, 0, 0) and found["state", "ALPHA", "COUNSELOR"] == (2, 2, 200, 200, 1)
    assert found["state", None, "ALL"] == (1, 1, 0, 0, None) and found["national", None, "ALL"] == (3, 1, 200, 0, 0)


def test_chance(spark, folder):
    for hits, draws, chance in [(1, 1, 0.5), (9, 12, 0.3), (3, 40, 0.2), (40, 40, 0.9), (700, 1000, 0.69), (650, 1000, 0.69)]:
        exact = math.fsum(math.comb(draws, i) * chance**i * (1 - chance) ** (draws - i) for i in range(hits, draws + 1))
        assert math.isclose(equity.binomial_tail(hits, draws, chance), exact, rel_tol=1e-9)
    assert equity.binomial_tail(0, 5, 0.1) == 1 and equity.binomial_tail(5000, 10_000, 0.01) < 1e-300
    found = {tuple(r)[:2]: tuple(r)[2:] for r in equity.district_disparity_test(spark, folder).collect()}
    assert set(found) == {("0100001", "BLACK"), ("0100001", "WHITE")}
    assert found["0100001", "BLACK"][:5] == (10, 12, 0.5, 6, pytest.approx(79 / 4096)) and found["0100001", "BLACK"][5] == pytest.approx(79 / 2048)


def test_false_discovery_rates_against_a_plain_list(spark):
    dice = random.Random(2)
    values = [round(dice.random() ** 3, 2) for _ in range(400)]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(values)], "i long, p double").repartition(6)
    found = {r.i: r.q for r in false_discovery_rates(rows, "p", "q").collect()}
    rate = lambda p: len(values) * p / sum(x <= p for x in values)
    assert all(math.isclose(found[i], min(rate(x) for x in values if x >= p)) for i, p in enumerate(values))


def test_false_discovery_rates_of_many_values(spark):
    """The work grows with the number of different p-values, not with its square."""
    n, began = 150_000, time.monotonic()
    rows = spark.range(n).selectExpr("id", f"pow((id + 1) / {n}, 2) AS p").coalesce(1)
    least = false_discovery_rates(rows, "p", "q").selectExpr("count(*) AS n", f"max(abs(q - (id + 1) / {n})) AS off").first()
    assert least.n == n and least.off < 1e-9 and time.monotonic() - began < 60


@pytest.mark.parametrize("cell", [7, 1000])
def test_neighbours_against_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(nearest, "CELL", cell)
    dice = random.Random(4)
    points = {f"{i:03d}": [dice.choice([0.0, 1.0, dice.random()]), dice.gauss(0, 1) if i % 3 else 0.5] for i in range(150)}
    found = {}
    for r in nearest.nearest(spark.createDataFrame(list(points.items()), "k string, at array<double>"), "k", "at", 4).collect():
        found.setdefault(r.k, {})[r["rank"]] = (r.distance, r.peer)
    for name, at in points.items():
        every = sorted((math.sqrt(sum((a - b) ** 2 for a, b in zip(at, other))), x) for x, other in points.items() if x != name)[:4]
        assert [found[name][i + 1][1] for i in range(4)] == [x for _, x in every]
        assert all(math.isclose(found[name][i + 1][0], d, abs_tol=1e-12) for i, (d, _) in enumerate(every))


def test_fact_sheets(spark, folder, scratch):
    sheets = {r["LEAID"]: r for r in districts.district_fact_sheets(spark, folder, scratch).collect()}
    alpha = sheets["0100001"]
    assert set(sheets) == {"0100001", "0200002"} and alpha["LEA_NAME"] == "DISTRICT 0100001"
    assert [g["group_name"] for g in alpha["groups"]] == ["TOTAL", "WHITE", "HISPANIC", "BLACK", "ASIAN", "NATIVE", "PACIFIC", "TWO_OR_MORE", "DISABLED"]
    assert tuple(alpha["groups"][0]) == ("TOTAL", 12, 200, 60, 60, 48) and tuple(alpha["groups"][3]) == ("BLACK", 10, 100, 100, 100, 100)
    assert [tuple(s) for s in alpha["schools"]] == [("010000100001", "A", 100, 10, 100), ("010000100002", "B", 100, 2, 20)]
    assert spark.read.json(f"{scratch}/district_fact_sheets/*/json").count() == 2


def test_peers_on_real_tables(spark, small_dir):
    found = districts.peer_districts(spark, small_dir, 3)
    ranks = found.groupBy("LEAID").agg(F.sort_array(F.collect_list("rank")).alias("ranks")).select("ranks").distinct().collect()
    assert [r["ranks"] for r in ranks] == [[1, 2, 3]] and found.where("LEAID = PEER_LEAID or distance < 0").count() == 0
