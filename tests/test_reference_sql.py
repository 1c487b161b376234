"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from compare import compare, duck
from raterollup.plans import cleaning, levels, models, questions, schools
from raterollup.plans.reference_sql import reference_sql

QUERIES = {
    "national_rollup": levels.national_rollup,
    "state_rollup": levels.state_rollup,
    "district_rollup": levels.district_rollup,
    "all_levels_rollup": levels.all_levels_rollup,
    "level_group_rates": levels.level_group_rates,
    "district_labels": levels.district_labels,
    "school_referral_rates": schools.school_referral_rates,
    "school_referral_rates_sentinel_null": schools.school_referral_rates_sentinel_null,
    "school_group_rates": schools.school_group_rates,
    "school_lunch_shares": schools.school_lunch_shares,
    "school_coverage": schools.school_coverage,
    "school_flags_staff": schools.school_flags_staff,
    "enrollment_source_gap": schools.enrollment_source_gap,
    "meal_export_parse": cleaning.meal_export_parse,
    "meal_line_rejects": cleaning.meal_line_rejects,
    "enrollment_clean": cleaning.enrollment_clean,
    "referrals_clean": cleaning.referrals_clean,
    "lunch_share_over_one": questions.lunch_share_over_one,
    "alt_school_totals": questions.alt_school_totals,
    "alt_vs_regular_rates": questions.alt_vs_regular_rates,
    "state_alt_rates": questions.state_alt_rates,
    "lunch_share_coverage": questions.lunch_share_coverage,
    "fallback_states": questions.fallback_states,
    "national_group_shares": questions.national_group_shares,
    "states_share_disproportion": questions.states_share_disproportion,
    "states_rate_above_total": questions.states_rate_above_total,
    "states_double_black_share": questions.states_double_black_share,
    "states_ranked_native_disparity": questions.states_ranked_native_disparity,
    "states_ranked_disabled_share": questions.states_ranked_disabled_share,
    "states_alt_share_ranked": questions.states_alt_share_ranked,
    "state_group_rate_leaders": questions.state_group_rate_leaders,
    "district_group_outliers": questions.district_group_outliers,
    "school_disproportion_share": questions.school_disproportion_share,
    "school_disproportion_by_state": questions.school_disproportion_by_state,
    "district_enrollment_decile": questions.district_enrollment_decile,
    "rate_by_enrollment_decile": questions.rate_by_enrollment_decile,
    "large_districts_without_officers": questions.large_districts_without_officers,
    "model_inputs_district": models.model_inputs_district,
    "model_inputs_school": models.model_inputs_school,
    "rate_by_lunch_decile": models.rate_by_lunch_decile,
    "district_rate_regression": models.district_rate_regression,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data_root, folder, name):
    d = data_root / folder
    if not d.exists():
        pytest.skip(f"{d} not present")
    got = QUERIES[name](spark, str(d)).toPandas()
    want = duck(str(d)).execute(reference_sql()[name]).df()
    assert compare(got, want) == []
