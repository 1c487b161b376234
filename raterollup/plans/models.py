"""Model inputs (twelve variables, +Infinity removed), correlation matrices and a regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.ratios import null_if_pos_inf, per_thousand, sum0
from raterollup.operators import stats
from raterollup.operators.storage import run_folder, write_csv, write_parquet
from raterollup.plans import levels
from raterollup.sources.survey import GROUPS, KEY

RATE_VARIABLES = (
    "REFERRALS_TOTAL_PER_THOUSAND",
    "REFERRALS_DISABLED_PER_THOUSAND",
    *[f"REFERRALS_{n}_EXCL_504_PER_THOUSAND" for _, n in GROUPS],
)
DISTRICT_VARIABLES = ("PCT_FREE_AND_REDUCED_PRICE_LUNCH", "PCT_ENROLLMENT_ALT_SCHOOLS", "FTE_LEO_PER_THOUSAND", *RATE_VARIABLES)
SCHOOL_VARIABLES = ("PCT_FREE_AND_REDUCED_PRICE_LUNCH", "ALT_SCH", "FTE_LEO_PER_THOUSAND", *RATE_VARIABLES)


def model_inputs_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """District table of the twelve model variables with +Infinity as NULL."""
    d = levels.district_table(spark, data_dir)
    return d.select(
        levels.STATE, levels.DISTRICT, "LEA_NAME", *[null_if_pos_inf(F.col(c)).alias(c) for c in DISTRICT_VARIABLES]
    )


def model_inputs_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """School table of the twelve model variables with +Infinity as NULL; identity from enrollment."""
    s = levels.schools(spark, data_dir)
    return s.select(
        levels.STATE, KEY, "SCH_NAME", "SCH_GRADE_G12", *[null_if_pos_inf(F.col(c)).alias(c) for c in SCHOOL_VARIABLES]
    )


def _matrix(spark: SparkSession, inputs: DataFrame, variables: tuple[str, ...], name: str, out_dir: str | None) -> DataFrame:
    long = stats.correlation_matrix(inputs, list(variables))
    folder = run_folder(spark, name, out_dir)
    written = write_parquet(long.coalesce(1), f"{folder}/long")
    # The exported CSV keeps the variable names as a column (a matrix has row labels).
    write_csv(stats.wide_matrix(written, list(variables)), f"{folder}/csv", single_file=True)
    return written.orderBy("_xi", "_yi").select("var_x", "var_y", "r", "n")


def district_correlation_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlations among the twelve district variables; written as CSV."""
    return _matrix(spark, model_inputs_district(spark, data_dir), DISTRICT_VARIABLES, "district_correlation_matrix", out_dir)


def school_correlation_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlations among the twelve school variables; written as CSV."""
    return _matrix(spark, model_inputs_school(spark, data_dir), SCHOOL_VARIABLES, "school_correlation_matrix", out_dir)


def grade12_correlation_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``school_correlation_matrix`` over schools offering grade 12 (flag exactly 'Yes')."""
    inputs = model_inputs_school(spark, data_dir).where(F.col("SCH_GRADE_G12") == "Yes")
    return _matrix(spark, inputs, SCHOOL_VARIABLES, "grade12_correlation_matrix", out_dir)


def district_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of district referral rate on free-and-reduced meal share, with fit statistics."""
    return stats.least_squares(
        model_inputs_district(spark, data_dir), "REFERRALS_TOTAL_PER_THOUSAND", "PCT_FREE_AND_REDUCED_PRICE_LUNCH"
    )


def district_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """District referral rates explained by poverty, alternative schools and officers together, to tell their effects apart."""
    return stats.joint_least_squares(model_inputs_district(spark, data_dir), "REFERRALS_TOTAL_PER_THOUSAND", list(DISTRICT_VARIABLES[:3]))


def rate_by_lunch_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral rate of districts grouped by deciles of their free-and-reduced meal share."""
    from raterollup.plans.questions import district_deciles

    share = "PCT_FREE_AND_REDUCED_PRICE_LUNCH"
    d = levels.district_table(spark, data_dir).select(
        levels.DISTRICT, null_if_pos_inf(F.col(share)).alias(share), "REFERRALS_TOTAL", "ENROLLMENT_TOTAL"
    )
    dec = district_deciles(d, share).where(F.col("decile").isNotNull())
    s = dec.groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_districts"),
        F.min(share).alias("min_share"),
        F.max(share).alias("max_share"),
        sum0(F.col("REFERRALS_TOTAL")).alias("REFERRALS_TOTAL"),
        sum0(F.col("ENROLLMENT_TOTAL")).alias("ENROLLMENT_TOTAL"),
    )
    return s.select(
        "*", per_thousand(F.col("REFERRALS_TOTAL"), F.col("ENROLLMENT_TOTAL")).alias("REFERRALS_TOTAL_PER_THOUSAND")
    )
