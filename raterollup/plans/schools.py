"""School-level queries: coverage, wide table, rates, group rates, meal shares, flags, look-ups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.operators.joins import key_table, merge_on_key
from raterollup.plans import school
from raterollup.sources.survey import KEY, SHARED_ATTRIBUTES, Tables

RATE_COLUMNS = (
    KEY,
    "LEAID",
    "ENROLLMENT_TOTAL",
    "REFERRALS_TOTAL",
    "REFERRALS_DISABLED",
    "ENROLLMENT_DISABLED",
    "REFERRALS_TOTAL_PER_THOUSAND",
    "REFERRALS_DISABLED_PER_THOUSAND",
    "REFERRALS_DISABLED_PCT",
    "PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND",
)
GROUP_RATE_COLUMNS = (
    "group_name",
    "referrals",
    "enrollment",
    "enrollment_excl_504",
    "per_thousand",
    "referral_share",
    "enrollment_share",
    "pct_diff",
)
LOOKUP_COLUMNS = (
    KEY,
    "LEA_STATE_NAME",
    "LEAID",
    "SCH_NAME",
    "ENROLLMENT_TOTAL",
    "REFERRALS_TOTAL",
    "REFERRALS_TOTAL_PER_THOUSAND",
    "ALT_SCH",
    "FTE_LEO",
    "PCT_FREE_AND_REDUCED_PRICE_LUNCH",
)
PRESENCE = tuple(f"in_{s}" for s in school.ALL_SOURCES)

RATE_SOURCES = ("enrollment", "referrals")


def school_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per school key of the eight sources: identity from enrollment and per-source presence."""
    identity = ("LEA_STATE_NAME", "LEAID", "LEA_NAME", "SCH_NAME")
    rows = school.school_rows(spark, data_dir, columns=identity)
    n = sum((F.col(f).cast("int") for f in PRESENCE[1:]), F.col(PRESENCE[0]).cast("int"))
    return rows.select(KEY, *identity, *PRESENCE, n.cast("int").alias("n_sources"))


def school_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the eight sources in one row per school, reserved codes recoded to 0.

    Shared identity columns are kept from enrollment only; the other tables
    contribute their own columns. Referral rows are de-duplicated, the rest
    are one row per key. The meal export contributes its counts after the
    direct-certification fallback, the fallback flag and the shares.
    """
    t = Tables(spark, data_dir)
    frames = {"enrollment": t.survey("enrollment")}
    for short, table in school.SOURCES.items():
        if short in ("enrollment", "meals"):
            continue
        frames[short] = t.survey(table).drop(*[c for c in SHARED_ATTRIBUTES if c != KEY])
    frames["meals"] = school.lunch_shares(t)
    key_sets = {"meals": school.meal_keys(t)}
    return merge_on_key(frames, KEY, plan="spine", unique=school.UNIQUE_SOURCES, key_sets=key_sets)


def school_referral_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school of enrollment or referrals: enrolment, referrals, rates per thousand, disabled disparity."""
    return school.school_metrics(spark, data_dir, RATE_SOURCES).select(*RATE_COLUMNS)


def school_referral_rates_sentinel_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``school_referral_rates`` but reserved codes count as missing, not zero."""
    return school.school_metrics(spark, data_dir, RATE_SOURCES, sentinel_to=None).select(*RATE_COLUMNS)


def school_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school and student group: referrals, enrolment, rate, shares and disparity to the total rate."""
    return school.group_rows(school.school_rows(spark, data_dir, RATE_SOURCES), (KEY,)).select(KEY, *GROUP_RATE_COLUMNS)


def school_lunch_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school of the meal exports: counts with the direct-certification fallback, flag and shares."""
    return school.lunch_shares(Tables(spark, data_dir)).select(
        KEY, *school.LUNCH_COUNTS, "DIRECT_CERT_FLAG", *school.LUNCH_SHARES
    )


def school_flags_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school: alternative-school flag, grade-12 flag, officers and officers per thousand pupils."""
    rows = school.school_metrics(spark, data_dir, ("enrollment", "characteristics", "support"))
    return rows.select(KEY, "ALT_SCH", "SCH_GRADE_G12", "FTE_LEO", "FTE_LEO_PER_THOUSAND")


def school_lookup(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    """One school's identity and headline metrics by its 12-digit key (zero or one row)."""
    rows = school.school_metrics(spark, data_dir)
    return rows.where(F.col(KEY) == F.lit(key)).select(*LOOKUP_COLUMNS)


def schools_in_key_list(spark: SparkSession, data_dir: str, keys: Iterable[str] | DataFrame) -> DataFrame:
    """Look-up rows for every listed key that names a school; repeats in the list do not repeat rows.

    ``keys`` is a list of texts or, for a long list, a DataFrame of keys. It
    becomes a one-column table joined as a semi join, which Spark broadcasts
    when it is small.
    """
    wanted = key_table(spark, keys, KEY)
    rows = school.school_metrics(spark, data_dir)
    return rows.join(wanted, KEY, "left_semi").select(*LOOKUP_COLUMNS)


def enrollment_source_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey enrolment against the meal export's pupil count, for schools in both."""
    from raterollup.functions.ratios import no_nan, ratio

    rows = school.school_metrics(spark, data_dir, ("enrollment", "meals")).where(
        F.col("in_enrollment") & F.col("in_meals")
    )
    diff = no_nan(F.col("ENROLLMENT_TOTAL_NCES") - F.col("ENROLLMENT_TOTAL"))
    return rows.select(
        KEY,
        "ENROLLMENT_TOTAL",
        "ENROLLMENT_TOTAL_NCES",
        diff.alias("diff"),
        ratio(diff, F.col("ENROLLMENT_TOTAL")).alias("rel_diff"),
    )
