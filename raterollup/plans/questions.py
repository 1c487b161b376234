"""Analysis questions asked of the school and level tables.

Every question reads the same school rows (all eight sources, identity from
enrollment) or the roll-ups built from them. Comparisons follow the ratio
contract: NULL compares false, +Infinity is above every finite value but not
above +Infinity, and NaN never occurs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.ratios import count_if, no_nan, per_thousand, ratio, sum0
from raterollup.operators.joins import key_table
from raterollup.operators.ranking import global_row_number, ntile, rank_small
from raterollup.plans import levels, school
from raterollup.plans.schools import RATE_SOURCES
from raterollup.sources.survey import KEY

STATE = levels.STATE
DISTRICT = levels.DISTRICT

SHARE_COLUMNS = (
    "REFERRALS_DISABLED_PCT",
    "PCT_ENROLLMENT_DISABLED",
    "REFERRALS_BLACK_EXCL_504_PCT",
    "PCT_ENROLLMENT_BLACK",
)


ALT_COLUMNS = (STATE, "ALT_SCH", "REFERRALS_TOTAL", "ENROLLMENT_TOTAL")


def _state_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-level group rows with the state's total rate."""
    states = levels.levels_of(spark, data_dir, (STATE,))
    return school.group_rows(states, (STATE, "REFERRALS_TOTAL_PER_THOUSAND"))


# ------------------------------------------------------------ national / alt schools


def alt_school_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National number of alternative schools and their pupils."""
    rows = levels.schools(spark, data_dir, columns=("ALT_SCH", "ENROLLMENT_TOTAL"))
    return rows.agg(
        sum0(F.col("ALT_SCH")).alias("ALT_SCH"),
        sum0(F.when(F.col("ALT_SCH") == 1, F.col("ENROLLMENT_TOTAL"))).alias("ENROLLMENT_ALT_SCHOOLS"),
    )


def _alt_split(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    sums = (
        rows.where(F.col("ALT_SCH").isin(0.0, 1.0))
        .groupBy(*keys, "ALT_SCH")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_schools"),
            sum0(F.col("REFERRALS_TOTAL")).alias("REFERRALS_TOTAL"),
            sum0(F.col("ENROLLMENT_TOTAL")).alias("ENROLLMENT_TOTAL"),
        )
    )
    return sums.select(
        "*", per_thousand(F.col("REFERRALS_TOTAL"), F.col("ENROLLMENT_TOTAL")).alias("REFERRALS_TOTAL_PER_THOUSAND")
    )


def alt_vs_regular_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """National referral totals and rates of alternative versus other schools."""
    return _alt_split(levels.schools(spark, data_dir, columns=ALT_COLUMNS), ())


def state_alt_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: referral rate in alternative schools against other schools."""
    return _alt_split(levels.schools(spark, data_dir, columns=ALT_COLUMNS), (STATE,)).select(
        STATE, "ALT_SCH", "n_schools", "REFERRALS_TOTAL", "ENROLLMENT_TOTAL", "REFERRALS_TOTAL_PER_THOUSAND"
    )


def national_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """National share of referrals against share of enrolment, per student group."""
    national = levels.levels_of(spark, data_dir, ())
    g = school.group_rows(national, ())
    return g.select(
        "group_name",
        "referral_share",
        "enrollment_share",
        no_nan(F.col("referral_share") - F.col("enrollment_share")).alias("gap"),
        "per_thousand",
        "pct_diff",
    )


def lunch_share_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools with a free-and-reduced meal share, and those using the fallback, out of all schools."""
    rows = levels.schools(spark, data_dir, columns=("PCT_FREE_AND_REDUCED_PRICE_LUNCH", "DIRECT_CERT_FLAG"))
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_schools"),
        count_if(F.col("PCT_FREE_AND_REDUCED_PRICE_LUNCH").isNotNull()).cast("bigint").alias("n_with_share"),
        count_if(F.col("DIRECT_CERT_FLAG")).cast("bigint").alias("n_fallback"),
    )


def lunch_share_over_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools whose free-and-reduced meal share exceeds one (Infinity included)."""
    columns = ("ENROLLMENT_TOTAL_NCES", "FREE_AND_REDUCED_PRICE_LUNCH", "PCT_FREE_AND_REDUCED_PRICE_LUNCH", "DIRECT_CERT_FLAG")
    shares = levels.schools(spark, data_dir, ("meals",), columns)
    return shares.where(F.col("PCT_FREE_AND_REDUCED_PRICE_LUNCH") > 1).select(KEY, *columns)


def school_disproportion_rows(spark: SparkSession, data_dir: str, min_enrolled: float) -> DataFrame:
    g = school.group_rows(levels.schools(spark, data_dir, RATE_SOURCES), (STATE, "REFERRALS_TOTAL_PER_THOUSAND"))
    eligible = F.col("enrollment") >= F.lit(float(min_enrolled))
    return g.select(
        STATE,
        "group_name",
        eligible.alias("_eligible"),
        (eligible & (F.col("per_thousand") > F.col("REFERRALS_TOTAL_PER_THOUSAND"))).alias("_over"),
    )


def _share_counts(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    s = df.groupBy(*keys).agg(
        count_if(F.col("_eligible")).cast("bigint").alias("eligible"),
        count_if(F.col("_over")).cast("bigint").alias("disproportionate"),
    )
    return s.select(
        "*",
        F.when(F.col("eligible") > 0, F.col("disproportionate") / F.col("eligible")).alias("share"),
    )


def school_disproportion_share(spark: SparkSession, data_dir: str, min_enrolled: float = 10) -> DataFrame:
    """Share of schools with at least ``min_enrolled`` pupils of a group that refer it above the total rate."""
    return _share_counts(school_disproportion_rows(spark, data_dir, min_enrolled), ("group_name",))


def school_disproportion_by_state(spark: SparkSession, data_dir: str, min_enrolled: float = 10) -> DataFrame:
    """``school_disproportion_share`` per state (schools absent from enrollment: NULL state)."""
    return _share_counts(school_disproportion_rows(spark, data_dir, min_enrolled), (STATE, "group_name"))


# ------------------------------------------------------------ states


def states_share_disproportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: states whose share of referrals exceeds their share of enrolment."""
    g = _state_groups(spark, data_dir)
    return g.groupBy("group_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_states"),
        count_if(F.col("referral_share") > F.col("enrollment_share")).cast("bigint").alias("n_over"),
    )


def states_rate_above_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: states whose group rate per thousand exceeds the state's total rate."""
    g = _state_groups(spark, data_dir)
    return g.groupBy("group_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_states"),
        count_if(F.col("per_thousand") > F.col("REFERRALS_TOTAL_PER_THOUSAND")).cast("bigint").alias("n_above"),
    )


def states_double_black_share(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """States where Black pupils' share of referrals is more than ``factor`` times their enrolment share."""
    g = _state_groups(spark, data_dir).where(F.col("group_name") == "BLACK")
    g = g.where(F.col("referral_share") > F.lit(factor) * F.col("enrollment_share"))
    return g.select(
        STATE,
        ratio(F.col("referral_share") - F.col("enrollment_share"), F.col("enrollment_share")).alias("PCT_DIFF"),
        F.col("referral_share").alias("REFERRALS_BLACK_EXCL_504_PCT"),
        F.col("enrollment_share").alias("PCT_ENROLLMENT_BLACK"),
    )


def _desc_then_name(value: str, name: str = STATE) -> list[Column]:
    return [F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()]


def states_ranked_native_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by the relative gap between the Native referral rate and the total rate."""
    g = _state_groups(spark, data_dir).where(F.col("group_name") == "NATIVE")
    g = g.select(
        STATE,
        F.col("enrollment").alias("ENROLLMENT_NATIVE"),
        F.col("enrollment_share").alias("PCT_ENROLLMENT_NATIVE"),
        F.col("pct_diff").alias("PCT_DIFF"),
        F.col("per_thousand").alias("REFERRALS_NATIVE_EXCL_504_PER_THOUSAND"),
        "REFERRALS_TOTAL_PER_THOUSAND",
    )
    return rank_small(g, _desc_then_name("PCT_DIFF")).select("rank", *g.columns)


def states_ranked_disabled_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by disabled pupils' share of referrals, beside their share of enrolment."""
    s = levels.levels_of(spark, data_dir, (STATE,)).select(
        STATE, "REFERRALS_DISABLED_PCT", "PCT_ENROLLMENT_DISABLED"
    )
    return rank_small(s, _desc_then_name("REFERRALS_DISABLED_PCT")).select("rank", *s.columns)


def states_alt_share_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by the share of pupils enrolled in alternative schools."""
    s = levels.levels_of(spark, data_dir, (STATE,)).select(
        STATE, "PCT_ENROLLMENT_ALT_SCHOOLS", "ENROLLMENT_ALT_SCHOOLS", "ENROLLMENT_TOTAL"
    )
    return rank_small(s, _desc_then_name("PCT_ENROLLMENT_ALT_SCHOOLS")).select("rank", *s.columns)


def state_lookup(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """One state's roll-up row with its rates, by exact state name."""
    rows = levels.schools(spark, data_dir).where(F.col(STATE) == F.lit(state))
    s = levels.level_table(rows, (STATE,))
    return s.select(
        STATE,
        "ENROLLMENT_TOTAL",
        "REFERRALS_TOTAL",
        "REFERRALS_TOTAL_PER_THOUSAND",
        "REFERRALS_DISABLED_PER_THOUSAND",
        "REFERRALS_BLACK_EXCL_504_PER_THOUSAND",
        "REFERRALS_WHITE_EXCL_504_PER_THOUSAND",
    )


def fallback_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with schools whose meal figures fall back to direct certification."""
    rows = levels.schools(spark, data_dir, columns=(STATE, "DIRECT_CERT_FLAG"))
    s = rows.groupBy(STATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_schools"),
        count_if(F.col("DIRECT_CERT_FLAG")).cast("bigint").alias("n_fallback"),
    )
    return s.where(F.col("n_fallback") > 0).select("*", (F.col("n_fallback") / F.col("n_schools")).alias("fallback_share"))


def state_group_rate_leaders(
    spark: SparkSession, data_dir: str, k: int = 5, min_enrolled: float = 1000
) -> DataFrame:
    """Per group, the ``k`` states with the highest group referral rate among states with enough pupils."""
    from pyspark.sql import Window

    g = _state_groups(spark, data_dir).where(
        F.col(STATE).isNotNull() & (F.col("enrollment_excl_504") >= F.lit(float(min_enrolled)))
    )
    # Partitioned by the eight groups, each holding at most one row per state.
    w = Window.partitionBy("group_name").orderBy(F.col("per_thousand").desc_nulls_last(), F.col(STATE).asc())
    return (
        g.select("*", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("group_name", "rank", STATE, "per_thousand", "enrollment_excl_504", "pct_diff")
    )


# ------------------------------------------------------------ districts


def _districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.district_table(spark, data_dir)


def district_name_search(spark: SparkSession, data_dir: str, state: str, phrase: str) -> DataFrame:
    """Districts of one state whose name matches ``phrase`` ignoring case, with disability and Black shares."""
    d = _districts(spark, data_dir).where(
        (F.col(STATE) == F.lit(state)) & F.col("LEA_NAME").rlike(f"(?iu){phrase}")
    )
    return d.select(DISTRICT, "LEA_NAME", *SHARE_COLUMNS)


def district_name_regex(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    """Districts anywhere whose name matches a case-sensitive pattern."""
    d = _districts(spark, data_dir).where(F.col("LEA_NAME").rlike(pattern))
    return d.select(DISTRICT, STATE, "LEA_NAME", "ENROLLMENT_TOTAL", "REFERRALS_TOTAL", "REFERRALS_TOTAL_PER_THOUSAND")


def districts_by_ids(spark: SparkSession, data_dir: str, ids: Iterable[str] | DataFrame) -> DataFrame:
    """Roll-up rows of the listed district ids (exact text match; repeats do not repeat rows).

    ``ids`` is a list of texts or a DataFrame of ids; either way a semi join.
    """
    wanted = key_table(spark, ids, DISTRICT)
    d = _districts(spark, data_dir).join(wanted, DISTRICT, "left_semi")
    return d.select(DISTRICT, STATE, "LEA_NAME", "ENROLLMENT_TOTAL", "REFERRALS_TOTAL", "REFERRALS_TOTAL_PER_THOUSAND", "FTE_LEO")


def districts_without_alt_ranked(spark: SparkSession, data_dir: str, state: str) -> DataFrame:
    """Districts of one state with no alternative school, ranked by total referral rate."""
    d = _districts(spark, data_dir).where((F.col(STATE) == F.lit(state)) & (F.col("ALT_SCH") == 0))
    d = d.select(DISTRICT, "LEA_NAME", "REFERRALS_TOTAL_PER_THOUSAND", *SHARE_COLUMNS)
    ranked = global_row_number(
        d, [F.col("REFERRALS_TOTAL_PER_THOUSAND").desc_nulls_last(), F.col(DISTRICT).asc_nulls_last()], "rank"
    )
    return ranked.select(F.col("rank").cast("int"), *d.columns)


def district_group_outliers(
    spark: SparkSession, data_dir: str, factor: float = 2.0, min_enrolled: float = 10
) -> DataFrame:
    """District groups whose referral rate is more than ``factor`` times the district's total rate."""
    d = levels.levels_of(spark, data_dir, (DISTRICT,))
    g = school.group_rows(d, (DISTRICT, "REFERRALS_TOTAL_PER_THOUSAND"))
    g = g.where(
        (F.col("enrollment_excl_504") >= F.lit(float(min_enrolled)))
        & (F.col("per_thousand") > F.lit(float(factor)) * F.col("REFERRALS_TOTAL_PER_THOUSAND"))
    )
    return g.select(DISTRICT, "group_name", "per_thousand", "REFERRALS_TOTAL_PER_THOUSAND", "enrollment_excl_504", "referrals")


def district_deciles(districts: DataFrame, value: str, name: str = "decile") -> DataFrame:
    """Decile of ``value`` (ascending, ties by LEAID, NULL LEAID last) over districts; decile 10 largest."""
    return ntile(districts, value, [F.col(value).asc(), F.col(DISTRICT).asc_nulls_last()], 10, name)


def district_enrollment_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district's enrolment decile, largest districts in decile 10."""
    d = _districts(spark, data_dir).select(DISTRICT, "ENROLLMENT_TOTAL")
    return district_deciles(d, "ENROLLMENT_TOTAL").select(DISTRICT, "ENROLLMENT_TOTAL", "decile")


def rate_by_enrollment_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral rate and officer density per district enrolment decile."""
    d = _districts(spark, data_dir).select(DISTRICT, "ENROLLMENT_TOTAL", "REFERRALS_TOTAL", "FTE_LEO")
    dec = district_deciles(d, "ENROLLMENT_TOTAL").where(F.col("decile").isNotNull())
    s = dec.groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_districts"),
        sum0(F.col("ENROLLMENT_TOTAL")).alias("ENROLLMENT_TOTAL"),
        sum0(F.col("REFERRALS_TOTAL")).alias("REFERRALS_TOTAL"),
        sum0(F.col("FTE_LEO")).alias("FTE_LEO"),
    )
    return s.select(
        "*",
        per_thousand(F.col("REFERRALS_TOTAL"), F.col("ENROLLMENT_TOTAL")).alias("REFERRALS_TOTAL_PER_THOUSAND"),
        per_thousand(F.col("FTE_LEO"), F.col("ENROLLMENT_TOTAL")).alias("FTE_LEO_PER_THOUSAND"),
    )


def top_decile_rows(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    d = _districts(spark, data_dir).select(DISTRICT, "LEA_NAME", STATE, "ENROLLMENT_TOTAL", "FTE_LEO", "REFERRALS_TOTAL")
    top = district_deciles(d, "ENROLLMENT_TOTAL").where(F.col("decile") == 10)
    order = [F.col("ENROLLMENT_TOTAL").desc_nulls_last(), F.col(DISTRICT).asc_nulls_last()]
    # Top-k: a distributed TakeOrderedAndProject; the rank is numbered over the k kept rows only.
    best = top.orderBy(*order).limit(k)
    return rank_small(best, order).select("rank", DISTRICT, "LEA_NAME", STATE, "ENROLLMENT_TOTAL", "FTE_LEO", "REFERRALS_TOTAL")


def large_districts_without_officers(spark: SparkSession, data_dir: str, decile: int = 10) -> DataFrame:
    """Districts of one enrolment decile that report no law-enforcement officers."""
    d = _districts(spark, data_dir).select(DISTRICT, "ENROLLMENT_TOTAL", "FTE_LEO")
    dec = district_deciles(d, "ENROLLMENT_TOTAL").where(F.col("decile") == decile)
    return dec.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_districts"),
        count_if(F.col("FTE_LEO") == 0).cast("bigint").alias("n_zero_leo"),
        sum0(F.when(F.col("FTE_LEO") == 0, F.col("ENROLLMENT_TOTAL"))).alias("enrollment_zero_leo"),
    )
