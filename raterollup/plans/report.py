"""One run of the whole analysis: parse, join, derive, roll up, answer, export.

The school rows are built once and written to the run folder; every roll-up,
question and export of the run reads that written table, so the eight-source
merge is computed once per run and a lost executor recomputes from the
written table rather than from the raw files. The national, state and
district sums are likewise written once (one GROUPING SETS pass), and the
state and district questions read that small table instead of aggregating
every school row again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from raterollup.operators.storage import run_folder, write_parquet
from raterollup.plans import audits, cleaning, exports, levels, models, questions, school


# Questions answered from the written school and level tables.
ANSWERS = (
    levels.all_levels_rollup, levels.level_group_rates, levels.rollup_reconcile,
    questions.alt_vs_regular_rates, questions.state_alt_rates, questions.national_group_shares,
    questions.states_share_disproportion, questions.states_rate_above_total, questions.states_double_black_share,
    questions.states_ranked_native_disparity, questions.states_ranked_disabled_share, questions.states_alt_share_ranked,
    questions.school_disproportion_share, questions.lunch_share_coverage, questions.lunch_share_over_one, questions.alt_school_totals,
    questions.large_districts_without_officers, questions.fallback_states, questions.district_group_outliers,
    questions.rate_by_enrollment_decile, models.district_rate_regression, models.district_rate_factors,
)
# Steps that write their own files.
EXPORTS = (
    models.district_correlation_matrix, models.school_correlation_matrix, models.grade12_correlation_matrix,
    exports.top_decile_largest_districts, exports.chart_export, exports.formatted_state_export,
)


def discipline_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every step and write every export; returns one row per output (name, folder, columns, rows).

    A stopped run's folder as ``out_dir`` continues that run.
    """
    folder = run_folder(spark, "discipline_report_run", out_dir)

    def answer(question: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return write_parquet(question(spark, data_dir), f"{folder}/answers/{question.__name__}")

    records = cleaning.written_records(spark, data_dir, folder)
    outputs = {"meal_export_parse": records} | {step.__name__: step(spark, data_dir, out_dir=folder) for step in (cleaning.enrollment_clean, cleaning.referrals_clean)}
    outputs |= {q.__name__: answer(q) for q in (audits.survey_key_audit, audits.sentinel_audit)}
    with school.reuse_meal_records(data_dir, records), levels.written_levels(spark, data_dir, folder) as (rows, table):
        outputs |= {"schools": rows, "levels": table} | {q.__name__: answer(q) for q in ANSWERS}
        outputs |= {step.__name__: step(spark, data_dir, out_dir=folder) for step in EXPORTS}
        tables = exports.level_tables_export(spark, data_dir, folder)
    return exports.written_summary(outputs).unionByName(tables).orderBy("output")
