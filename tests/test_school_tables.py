"""School metrics and roll-ups on a hand-built five-school fixture with known answers."""

import math

import pytest

from fixtures import ENROLLMENT, REFERRALS, TEXT_FLAGS, identity, mf, write_lines, write_table
from raterollup.plans import levels, questions, schools

INF = float("inf")
HEADER = ",".join(
    ["Institution", "Region", "Region", "Name", "Institution ID", "Agency", "Agency ID", "Pupils All Grades",
     "Free Meal Eligible", "Direct Certification", "Reduced-price Meal Eligible", "Free and Reduced Meal Pupils"]
)


def _pairs(prefix, m, f):
    a, b = mf(prefix)
    return {a: m, b: f}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("schools"))
    s1 = identity("010000100001", "ALPHA", "0100001", "S1")
    s2 = identity("010000100002", "ALPHA", "0100001", "S2")
    s3 = identity("020000200003", "BETA", "0200002", "S3")
    s5 = identity("020000200005", "BETA", "0200002", "S5")
    enr = [
        {**s1, **_pairs("TOT_ENR_", 60, 40), **_pairs("SCH_ENR_WH_", 30, 20), **_pairs("SCH_ENR_BL_", 30, 20),
         **_pairs("SCH_504ENR_BL_", 5, 5), **_pairs("TOT_IDEAENR_", 6, 4), **_pairs("TOT_504ENR_", 5, 5)},
        {**s2},
        {**s3, **_pairs("TOT_ENR_", 50, 50), **_pairs("SCH_ENR_WH_", 50, 50)},
        {**s5, **_pairs("TOT_ENR_", 100, 100), **_pairs("SCH_ENR_WH_", 100, 100)},
    ]
    write_table(spark, d, "enrollment", enr, ENROLLMENT)
    ref = [
        {**s1, **_pairs("TOT_DISCWODIS_REF_", 1, 1), **_pairs("TOT_DISCWDIS_REF_IDEA_", 1, 0), **_pairs("SCH_DISCWDIS_REF_504_", 1, 0),
         **_pairs("SCH_DISCWODIS_REF_WH_", 1, 0), **_pairs("SCH_DISCWODIS_REF_BL_", 0, 1), **_pairs("SCH_DISCWDIS_REF_IDEA_BL_", 1, 0)},
        {**s2, **_pairs("TOT_DISCWODIS_REF_", 1, 0), **_pairs("SCH_DISCWODIS_REF_WH_", 1, 0)},
        {**s3},
        {**s5, **_pairs("TOT_DISCWODIS_REF_", -9, 2), **_pairs("SCH_DISCWODIS_REF_WH_", -9, 2)},
    ]
    # The repeated row must count once.
    write_table(spark, d, "referrals_arrests", ref + [ref[0]], REFERRALS)
    chars = [{**s1, "SCH_STATUS_ALT": "Yes", "SCH_GRADE_G12": "Yes"}, {**s2, "SCH_STATUS_ALT": "No"},
             {**s3, "SCH_STATUS_ALT": "yes"}, {**s5, "SCH_STATUS_ALT": "No"}]
    write_table(spark, d, "school_characteristics", chars, [], TEXT_FLAGS)
    write_table(spark, d, "school_support", [{**s1, "SCH_FTESECURITY_LEO": 1.5}, {**s5, "SCH_FTESECURITY_LEO": -9.0}], ["SCH_FTESECURITY_LEO"])
    for t in ("corporal_punishment", "expulsions", "restraint_seclusion"):
        write_table(spark, d, t, [s1], [])
    # S4 appears only in the meal export; it has no state or district.
    lines = ["p1", "p2", "p3", "p4", "", "p6", HEADER,
             'S1,Alpha,ALPHA,S1,="010000100001",D,="0100001",100,20,10,20,40',
             'S4,Gamma,GAMMA,S4,="030000300004",D,="0300003",50,5,30,5,†',
             "", "note"]
    write_lines(spark, d, [("meals_a.csv", i + 1, s) for i, s in enumerate(lines)])
    return d


def test_school_rates(spark, folder):
    rows = {r["COMBOKEY"]: r for r in schools.school_referral_rates(spark, folder).collect()}
    assert set(rows) == {"010000100001", "010000100002", "020000200003", "020000200005"}
    s1, s2, s3, s5 = (rows[k] for k in ("010000100001", "010000100002", "020000200003", "020000200005"))
    assert (s1["ENROLLMENT_TOTAL"], s1["REFERRALS_TOTAL"], s1["REFERRALS_DISABLED"], s1["ENROLLMENT_DISABLED"]) == (100, 4, 2, 20)
    assert s1["REFERRALS_TOTAL_PER_THOUSAND"] == 40 and s1["REFERRALS_DISABLED_PER_THOUSAND"] == 100
    assert math.isclose(s1["PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND"], 1.5)
    assert s2["REFERRALS_TOTAL_PER_THOUSAND"] == INF and s2["REFERRALS_DISABLED_PER_THOUSAND"] is None
    assert s3["REFERRALS_TOTAL_PER_THOUSAND"] == 0 and s3["REFERRALS_DISABLED_PCT"] is None
    assert s5["REFERRALS_TOTAL"] == 2 and s5["REFERRALS_TOTAL_PER_THOUSAND"] == 10


def test_group_rates(spark, folder):
    g = {(r["COMBOKEY"], r["group_name"]): r for r in schools.school_group_rates(spark, folder).collect()}
    black = g[("010000100001", "BLACK")]
    assert black["enrollment_excl_504"] == 40 and black["per_thousand"] == 50 and math.isclose(black["pct_diff"], 0.25)
    assert g[("010000100001", "WHITE")]["per_thousand"] == 20
    assert g[("010000100002", "WHITE")]["pct_diff"] is None  # Inf - Inf


def test_rollups_recompute_ratios(spark, folder):
    nat = levels.national_rollup(spark, folder).first()
    assert nat["n_schools"] == 5 and nat["ENROLLMENT_TOTAL"] == 400 and nat["REFERRALS_TOTAL"] == 7
    assert nat["REFERRALS_TOTAL_PER_THOUSAND"] == 17.5
    assert nat["ALT_SCH"] == 1 and nat["ENROLLMENT_ALT_SCHOOLS"] == 100 and nat["FTE_LEO"] == 1.5
    states = {r["LEA_STATE_NAME"]: r for r in levels.state_rollup(spark, folder).collect()}
    assert set(states) == {"ALPHA", "BETA", None}
    assert states[None]["n_schools"] == 1 and states[None]["ENROLLMENT_TOTAL"] == 0
    assert states[None]["REFERRALS_TOTAL_PER_THOUSAND"] is None
    assert states["ALPHA"]["REFERRALS_TOTAL_PER_THOUSAND"] == 50
    levels_all = levels.all_levels_rollup(spark, folder).collect()
    got = {(r["level"], r["LEA_STATE_NAME"], r["LEAID"]) for r in levels_all if r["level"] != "district"}
    assert got == {("national", None, None), ("state", "ALPHA", None), ("state", "BETA", None), ("state", None, None)}
    assert all(r["ok"] for r in levels.rollup_reconcile(spark, folder).collect())
    assert all(r["ok"] for r in levels.level_consistency_check(spark, folder).collect())


def test_lunch_fallback_and_lookup(spark, folder):
    m = {r["COMBOKEY"]: r for r in schools.school_lunch_shares(spark, folder).collect()}
    assert m["010000100001"]["DIRECT_CERT_FLAG"] is False and m["010000100001"]["PCT_FREE_AND_REDUCED_PRICE_LUNCH"] == 0.4
    s4 = m["030000300004"]
    assert s4["DIRECT_CERT_FLAG"] is True and s4["FREE_AND_REDUCED_PRICE_LUNCH"] == 30 and s4["PCT_FREE_AND_REDUCED_PRICE_LUNCH"] == 0.6
    got = schools.schools_in_key_list(spark, folder, ["030000300004", "030000300004", "999999999999"]).collect()
    assert [(r["COMBOKEY"], r["LEA_STATE_NAME"]) for r in got] == [("030000300004", None)]
    keys = spark.createDataFrame([("030000300004",), ("030000300004",), ("010000100002",), (None,)], "k string")
    got = schools.schools_in_key_list(spark, folder, keys).collect()
    assert sorted(r["COMBOKEY"] for r in got) == ["010000100002", "030000300004"]
    assert schools.school_lookup(spark, folder, "10000100001").count() == 0  # leading zero matters


def test_districts_by_ids_list_or_frame(spark, folder):
    as_list = questions.districts_by_ids(spark, folder, ["0200002", "0200002", "200002", "9999999"]).collect()
    assert [r["LEAID"] for r in as_list] == ["0200002"]
    ids = spark.createDataFrame([("0100001",), ("0200002",), ("0100001",)], "LEAID string")
    as_frame = questions.districts_by_ids(spark, folder, ids).collect()
    assert sorted(r["LEAID"] for r in as_frame) == ["0100001", "0200002"]


def test_questions(spark, folder):
    alt = {r["ALT_SCH"]: r for r in questions.alt_vs_regular_rates(spark, folder).collect()}
    assert alt[1.0]["n_schools"] == 1 and alt[1.0]["REFERRALS_TOTAL_PER_THOUSAND"] == 40
    assert alt[0.0]["n_schools"] == 2 and alt[0.0]["REFERRALS_TOTAL"] == 3
    d = questions.district_enrollment_decile(spark, folder).collect()
    assert {r["LEAID"]: r["decile"] for r in d} == {None: 1, "0100001": 2, "0200002": 3}


def test_written_levels_give_the_same_rows(spark, folder, scratch):
    rows = levels.schools(spark, folder)
    direct = {
        "national": levels.national_rollup(spark, folder).collect(),
        "state": sorted(levels.state_rollup(spark, folder).collect(), key=str),
        "district": sorted(levels.district_rollup(spark, folder).collect(), key=str),
    }
    table = levels.all_levels_table(rows)
    table.write.parquet(f"{scratch}/levels")
    written = spark.read.parquet(f"{scratch}/levels")
    with levels.reuse_levels(folder, written):
        assert levels.levels_of(spark, folder, ()).columns == levels.level_table(rows, ()).columns
        assert levels.levels_of(spark, folder, ("LEAID",)).columns == levels.level_table(rows, ("LEAID",)).columns
        assert levels.national_rollup(spark, folder).collect() == direct["national"]
        assert sorted(levels.state_rollup(spark, folder).collect(), key=str) == direct["state"]
        assert sorted(levels.district_rollup(spark, folder).collect(), key=str) == direct["district"]
        assert all(r["diff"] == 0 for r in levels.rollup_reconcile(spark, folder).collect())


def test_level_tables_export_matches_direct_roll_ups(spark, folder, scratch):
    from raterollup.plans import exports

    summary = {r["output"]: r for r in exports.level_tables_export(spark, folder, scratch).collect()}
    rows = levels.schools(spark, folder)
    for name, keys in (("national", ()), ("state", ("LEA_STATE_NAME",))):
        want = exports.level_layout(levels.level_table(rows, keys), keys)
        got = spark.read.parquet(summary[name]["path"])
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        assert summary[name]["rows"] == want.count()
    district = spark.read.parquet(summary["district"]["path"])
    assert district.count() == levels.district_rollup(spark, folder).count()


def test_lookups_by_name_and_key(spark, folder):
    assert tuple(questions.state_lookup(spark, folder, "ALPHA").first()) == ("ALPHA", 100, 5, 50, 100, 50, 40)
    assert questions.state_lookup(spark, folder, "alpha").count() == 0
    found = questions.district_name_search(spark, folder, "ALPHA", "district 0").collect()
    assert [tuple(r) for r in found] == [("0100001", "DISTRICT 0100001", 0.4, 0.2, 0.4, 0.5)]
    found = questions.district_name_regex(spark, folder, "^DISTRICT 02").collect()
    assert [tuple(r)[:5] for r in found] == [("0200002", "BETA", "DISTRICT 0200002", 300, 2)]
    assert questions.district_name_regex(spark, folder, "^district").count() == 0
    found = questions.districts_without_alt_ranked(spark, folder, "BETA").collect()
    assert [tuple(r)[:3] for r in found] == [(1, "0200002", "DISTRICT 0200002")] and math.isclose(found[0][3], 20 / 3)
    assert questions.districts_without_alt_ranked(spark, folder, "ALPHA").count() == 0
    row = schools.school_lookup(spark, folder, "010000100001").first()
    assert tuple(row) == ("010000100001", "ALPHA", "0100001", "S1", 100, 4, 40, 1, 1.5, 0.4)


def test_districts_carry_their_state_at_every_level(spark, folder):
    rows = levels.all_levels_rollup(spark, folder).where("level = 'district'").collect()
    assert {(r["LEAID"], r["LEA_STATE_NAME"]) for r in rows} == {("0100001", "ALPHA"), ("0200002", "BETA"), (None, None)}
    groups = levels.level_group_rates(spark, folder).where("level = 'district' and group_name = 'BLACK'").collect()
    assert {(r["LEAID"], r["LEA_STATE_NAME"], r["referrals"]) for r in groups} == {("0100001", "ALPHA", 2), ("0200002", "BETA", 0), (None, None, 0)}


def test_wide_table_holds_all_columns(spark, folder):
    rows = {r["COMBOKEY"]: r for r in schools.school_wide_table(spark, folder).collect()}
    assert len(rows) == 5
    s5, s4 = rows["020000200005"], rows["030000300004"]
    assert (s5["LEA_STATE_NAME"], s5["TOT_ENR_M"], s5["TOT_DISCWODIS_REF_M"], s5["TOT_DISCWODIS_REF_F"], s5["SCH_STATUS_ALT"]) == ("BETA", 100, 0, 2, "No")
    assert (s4["LEA_STATE_NAME"], s4["TOT_ENR_M"], s4["FREE_AND_REDUCED_PRICE_LUNCH"], s4["in_meals"], s4["in_enrollment"]) == (None, None, 30, True, False)


def test_only_needed_sources_are_joined(spark, folder):
    plan = schools.school_coverage(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter, (COMBOKEY") == 1


def test_exports_for_charts_and_display(spark, folder, scratch):
    from raterollup.plans import exports

    rows = exports.chart_export(spark, folder, scratch).collect()
    assert [(r["STATE"], r["SCHOOL"]) for r in rows] == [("ALPHA", "S1"), ("ALPHA", "S2"), ("BETA", "S3"), ("BETA", "S5"), (None, None)]
    first = rows[0].asDict()
    assert (first["DISTRICT"], first["REFERRALS_TOTAL"], first["REFERRALS_TOTAL_PER_THOUSAND"], first["PCT_ENROLLMENT_BLACK"]) == ("DISTRICT 0100001", 4, 40, 0.5)
    shown = exports.formatted_state_export(spark, folder, scratch).collect()
    assert [tuple(r) for r in shown] == [("ALPHA", "100", "5", "50.0", "100.0", "100.0%"), ("BETA", "300", "2", "6.7", None, "0.0%"), (None, "0", "0", None, None, None)]
