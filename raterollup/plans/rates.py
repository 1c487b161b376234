"""Rates beyond the referral metrics: arrests at every level, grade spans, officers against referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.ratios import per_thousand_sql, relative_gap_sql, sum0_sql
from raterollup.functions.selectors import family_sum_sql
from raterollup.operators.joins import merge_on_key
from raterollup.plans import school
from raterollup.plans.levels import DISTRICT, STATE, by_level
from raterollup.sources.survey import GROUPS, KEY, Tables

ARREST_COUNTS = ("ARRESTS_TOTAL", "ARRESTS_DISABLED", "ENROLLMENT_TOTAL", "ENROLLMENT_DISABLED")
GRADES = ("PS", "G01", "G06", "G09", "G12")


def arrest_counts(tables: Tables) -> DataFrame:
    """Per row of the referral table: arrests of all pupils and of disabled pupils."""
    r = tables.survey("referrals_arrests")
    disabled = ("TOT_DISCWDIS_ARR_IDEA_", "SCH_DISCWDIS_ARR_504_")
    return r.selectExpr(
        KEY,
        f"{family_sum_sql(r, 'TOT_DISCWODIS_ARR_', *disabled)} AS ARRESTS_TOTAL",
        f"{family_sum_sql(r, *disabled)} AS ARRESTS_DISABLED",
    )


def arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrests per thousand pupils by school, district, state and nation, from one aggregation.

    A school's own counts stay NULL where they are unknown; sums above skip them.
    """
    tables = Tables(spark, data_dir)
    enrolled = school.enrollment_counts(tables).select(KEY, STATE, DISTRICT, "ENROLLMENT_TOTAL", "ENROLLMENT_DISABLED")
    rows = merge_on_key({"enrollment": enrolled, "arrests": arrest_counts(tables)}, KEY, unique=frozenset({"enrollment"}))
    rows = rows.withColumn("LEA_NAME", F.lit(None).cast("string"))  # the rates have no names, so none are read or shuffled
    sums = by_level(rows, [F.sum(c).alias(c) for c in ARREST_COUNTS], schools=True)
    counts = [f"CASE WHEN level = 'school' THEN {c} ELSE coalesce({c}, 0.0D) END AS {c}" for c in ARREST_COUNTS]
    rated = sums.selectExpr("level", STATE, DISTRICT, KEY, *counts).selectExpr(
        "*",
        *[f"{per_thousand_sql(f'ARRESTS_{x}', f'ENROLLMENT_{x}')} AS ARRESTS_{x}_PER_THOUSAND" for x in ("TOTAL", "DISABLED")],
    )
    gap = relative_gap_sql("ARRESTS_DISABLED_PER_THOUSAND", "ARRESTS_TOTAL_PER_THOUSAND")
    return rated.selectExpr("*", f"{gap} AS PCT_DIFF_ARRESTS_DISABLED_PER_THOUSAND")


def school_rates_by_grade_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral rates of all pupils and each group, for schools by the lowest and highest grade they offer."""
    rows = school.school_rows(spark, data_dir, ("enrollment", "referrals", "characteristics")).drop("SCH_GRADE_G12")
    offers = [f"CASE WHEN SCH_GRADE_{g} = 'Yes' THEN '{g}' END" for g in GRADES]
    flags = Tables(spark, data_dir).read("school_characteristics").selectExpr(
        KEY, f"coalesce({', '.join(offers)}) AS lowest_grade", f"coalesce({', '.join(reversed(offers))}) AS highest_grade"
    )
    spans = flags.groupBy(KEY).agg(F.first(F.struct("lowest_grade", "highest_grade")).alias("span"))
    names = [("TOTAL", "REFERRALS_TOTAL", "ENROLLMENT_TOTAL")]
    names += [(n, f"REFERRALS_{n}_EXCL_504", f"ENROLLMENT_{n}_EXCL_504") for _, n in GROUPS]
    names += [("DISABLED", "REFERRALS_DISABLED", "ENROLLMENT_DISABLED")]
    sums = rows.join(spans, KEY, "left").groupBy("span.lowest_grade", "span.highest_grade").agg(
        F.count("*").alias("n_schools"), *[F.expr(f"{sum0_sql(c)} AS {c}") for _, *pair in names for c in pair]
    )
    items = ", ".join(f"'{n}', {r}, {e}" for n, r, e in names)
    long = sums.selectExpr("lowest_grade", "highest_grade", "n_schools", f"stack({len(names)}, {items}) AS (group_name, referrals, enrollment)")
    rate = f"{per_thousand_sql('referrals', 'enrollment')} AS per_thousand"
    return long.selectExpr("lowest_grade", "highest_grade", "group_name", "n_schools", "referrals", "enrollment", rate)


def state_officer_density_vs_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: officers and referrals per thousand pupils, and the line through its districts.

    Only districts with two finite rates count, each once. The line is NULL where all
    of them have the same officer rate.
    """
    rows = school.school_rows(spark, data_dir, ("enrollment", "referrals", "support"))
    counts = ("FTE_LEO", "REFERRALS_TOTAL", "ENROLLMENT_TOTAL")
    districts = rows.groupBy(STATE, DISTRICT).agg(*[F.expr(f"{sum0_sql(c)} AS {c}") for c in counts])
    officers, referrals = (per_thousand_sql(c, "ENROLLMENT_TOTAL") for c in counts[:2])
    finite = f"{DISTRICT} IS NOT NULL AND abs({officers}) < double('Infinity') AND abs({referrals}) < double('Infinity')"
    points = districts.selectExpr("*", f"CASE WHEN {finite} THEN {officers} END AS x", f"CASE WHEN {finite} THEN {referrals} END AS y")
    sums = points.groupBy(STATE).agg(
        *[F.sum(c).alias(c) for c in counts], F.count("x").alias("n_districts"),
        *[F.expr(f"{f}(y, x) AS {f}") for f in ("regr_slope", "regr_intercept", "regr_r2")],
        F.expr("min(x) < max(x) AS x_varies"), F.expr("min(y) < max(y) AS y_varies"),
    )
    return sums.selectExpr(
        STATE, f"{officers} AS FTE_LEO_PER_THOUSAND", f"{referrals} AS REFERRALS_TOTAL_PER_THOUSAND", "n_districts",
        "CASE WHEN x_varies THEN regr_slope END AS slope", "CASE WHEN x_varies THEN regr_intercept END AS intercept",
        "CASE WHEN x_varies AND y_varies THEN regr_r2 END AS r2",
    )
