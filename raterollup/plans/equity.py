"""How unequal referrals are: within and between schools, beyond chance, and how few schools account for them."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from raterollup.functions.cleaning import recode_sentinel
from raterollup.functions.ratios import count_if, ratio, ratio_sql, sum0
from raterollup.operators.stats import false_discovery_rates
from raterollup.operators.storage import run_folder, write_parquet
from raterollup.plans import school
from raterollup.plans.levels import DISTRICT, STATE
from raterollup.plans.schools import RATE_SOURCES
from raterollup.sources.survey import GROUP_NAMES, KEY, Tables

# Staff who support pupils: the name of the role and its column.
SUPPORT_ROLES = {
    "COUNSELOR": "SCH_FTECOUNSELORS",
    "NURSE": "SCH_FTESERVICES_NUR",
    "PSYCHOLOGIST": "SCH_FTESERVICES_PSY",
    "SOCIAL_WORKER": "SCH_FTESERVICES_SOC",
}


def nation_and_states(rows: DataFrame, name: str, names: tuple[str, ...], sums: list[Column]) -> DataFrame:
    """``sums`` for each value of column ``name``, nationally and by state, from one aggregation.

    Each of ``names`` has a national row even if no row has it. Such a row stands in with
    NULLs, so ``sums`` must skip these.
    """
    stand_ins = rows.sparkSession.createDataFrame([(n,) for n in names], f"{name} string")
    both = rows.withColumn("_real", F.lit(True)).unionByName(stand_ins, allowMissingColumns=True)
    grouped = both.groupingSets([[name], [STATE, name]], STATE, name).agg(F.grouping(STATE).alias("_nation"), F.max("_real").alias("_real"), *sums)
    level = F.when(F.col("_nation") == 1, "national").otherwise("state").alias("level")
    return grouped.where("_nation = 1 or _real").select(level, STATE, name, *grouped.columns[4:])


def _enrolled_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row per enrolled school and group: referrals and pupils of the group and of all, all NULL unless all are known."""
    rows = school.school_rows(spark, data_dir, RATE_SOURCES).where("in_enrollment")
    groups = school.group_rows(rows, (STATE, DISTRICT, "REFERRALS_TOTAL", "ENROLLMENT_TOTAL"))
    numbers = {"referrals": "referrals", "enrollment": "enrollment_excl_504", "all_referrals": "REFERRALS_TOTAL", "all_pupils": "ENROLLMENT_TOTAL"}
    known = f"{' + '.join(numbers.values())} IS NOT NULL"
    return groups.select(STATE, DISTRICT, "group_name", *[F.expr(f"CASE WHEN {known} THEN {c} END").alias(name) for name, c in numbers.items()])



def disparity_within_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each group's referral disparity into treatment within schools and attendance at schools that refer more.

    If every school referred the group at its total rate, ``expected_referrals`` would come out.
    """
    rows, used = _enrolled_groups(spark, data_dir), F.col("all_pupils") > 0
    counts = {"referrals": F.col("referrals"), "enrollment": F.col("enrollment"), "expected_referrals": F.expr("try_divide(enrollment * all_referrals, all_pupils)")}
    totals = {"_all_referrals": F.col("all_referrals"), "_all_pupils": F.col("all_pupils")}
    sums = [count_if(used).cast("bigint").alias("n_schools"), *[sum0(F.when(used, c)).alias(name) for name, c in (counts | totals).items()]]
    out = nation_and_states(rows, "group_name", GROUP_NAMES, sums)
    total = ratio_sql("_all_referrals", "_all_pupils")
    return out.selectExpr(
        "level", STATE, "group_name", "n_schools", *counts,
        f"{ratio_sql(ratio_sql('referrals', 'enrollment'), total)} AS rate_ratio",
        f"{ratio_sql('referrals', 'expected_referrals')} AS within_schools",
        f"{ratio_sql(ratio_sql('expected_referrals', 'enrollment'), total)} AS between_schools",
    )


def binomial_tail(hits: float, draws: float, chance: float) -> float:
    """Probability of at least ``hits`` in ``draws`` independent draws.

    The side of the distribution without its peak is added up, starting at its largest term.
    """
    if hits <= 0:
        return 1.0
    upper = hits > draws * chance
    at = hits if upper else hits - 1
    log = math.lgamma(draws + 1) - math.lgamma(at + 1) - math.lgamma(draws - at + 1) + at * math.log(chance) + (draws - at) * math.log1p(-chance)
    term = total = 1.0
    odds = chance / (1 - chance)
    while term > total * 1e-17 and 0 <= at <= draws:
        term *= (draws - at) / (at + 1) * odds if upper else at / (draws - at + 1) / odds
        total += term
        at += 1 if upper else -1
    side = math.exp(log + math.log(total))
    return min(1.0, side if upper else max(0.0, 1 - side))


@F.pandas_udf(DoubleType())
def _tail(hits: pd.Series, draws: pd.Series, chance: pd.Series) -> pd.Series:
    return pd.Series([binomial_tail(*x) for x in zip(hits, draws, chance)], dtype=float)


def district_disparity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which districts refer a group more often than chance explains, with the expected share of false finds.

    The p-value supposes that referrals hit pupils of the group as often as others.
    """
    sums = _enrolled_groups(spark, data_dir).groupBy(DISTRICT, "group_name").agg(*[F.sum(c).alias(c) for c in ("referrals", "enrollment", "all_referrals", "all_pupils")])
    whole = "referrals = floor(referrals) and all_referrals = floor(all_referrals)"
    tested = sums.where(f"enrollment > 0 and enrollment < all_pupils and all_referrals >= 1 and referrals between 0 and all_referrals and {whole}")
    share = F.col("enrollment") / F.col("all_pupils")
    rows = tested.select(DISTRICT, "group_name", "referrals", F.col("all_referrals").alias("total_referrals"), share.alias("enrollment_share"), (F.col("all_referrals") * share).alias("expected_referrals"))
    rows = rows.withColumn("p_value", _tail("referrals", "total_referrals", "enrollment_share"))
    rows = write_parquet(rows, f"{run_folder(spark, 'district_disparity_test')}/tested")  # read twice, but merged from all schools once
    return false_discovery_rates(rows, "p_value", "q_value")


def referral_concentration(spark: SparkSession, data_dir: str, share: float = 0.5) -> DataFrame:
    """How few schools account for ``share`` of all referrals, nationally and by state.

    Schools are counted by their number of referrals first. Only these counts, a row for each
    different number, are put in order.
    """
    rows = school.school_rows(spark, data_dir, RATE_SOURCES, columns=(STATE, "REFERRALS_TOTAL")).where("REFERRALS_TOTAL >= 0")
    rows = rows.select(STATE, "REFERRALS_TOTAL", F.lit(True).alias("real")).unionByName(spark.createDataFrame([(0.0,)], "REFERRALS_TOTAL double"), allowMissingColumns=True)
    sizes = rows.groupingSets([["REFERRALS_TOTAL"], [STATE, "REFERRALS_TOTAL"]], STATE, "REFERRALS_TOTAL").agg(F.grouping(STATE).alias("nation"), F.count("real").alias("n"))
    own = Window.partitionBy("nation", STATE)
    more = own.orderBy(F.desc("REFERRALS_TOTAL")).rowsBetween(Window.unboundedPreceding, -1)
    referred = F.col("n") * F.col("REFERRALS_TOTAL")
    placed = sizes.select(
        "*", (F.sum(referred).over(own) * share).alias("wanted"), F.coalesce(F.sum(referred).over(more), F.lit(0.0)).alias("above"), F.coalesce(F.sum("n").over(more), F.lit(0)).alias("schools_above")
    )
    reached = F.when((F.col("above") < F.col("wanted")) & (F.col("above") + referred >= F.col("wanted")), F.col("schools_above") + F.ceil((F.col("wanted") - F.col("above")) / F.col("REFERRALS_TOTAL")))
    out = placed.groupBy("nation", STATE).agg(
        F.sum("n").alias("n_schools"), F.coalesce(F.sum(F.when(F.col("REFERRALS_TOTAL") > 0, F.col("n"))), F.lit(0)).alias("n_referring"),
        F.sum(referred).alias("REFERRALS_TOTAL"), F.coalesce(F.max(reached), F.lit(0)).cast("bigint").alias("n_top"),
    )
    level = F.when(F.col("nation") == 1, "national").otherwise("state").alias("level")
    return out.where("nation = 1 or n_schools > 0").select(level, STATE, "n_schools", "n_referring", "REFERRALS_TOTAL", "n_top", ratio(F.col("n_top"), F.col("n_schools")).alias("pct_top"))


def officers_without_support_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools and pupils with law-enforcement officers but without a counselor, nurse, psychologist or social worker."""
    tables = Tables(spark, data_dir)
    staff = tables.read("school_support").where("SCH_FTESECURITY_LEO > 0")
    lacks = {role: F.coalesce(recode_sentinel(F.col(c)) == 0, F.lit(False)) for role, c in SUPPORT_ROLES.items()}
    every = F.lit(True)
    for x in lacks.values():
        every = every & x
    roles = F.explode(F.array(*[F.struct(F.lit(role).alias("missing_role"), x.alias("lacking")) for role, x in (lacks | {"ALL": every}).items()])).alias("role")
    pupils = school.enrollment_counts(tables).select(KEY, STATE, F.col("ENROLLMENT_TOTAL").alias("pupils"))
    rows = staff.select(KEY, roles).select(KEY, "role.*").join(pupils, KEY, "left")
    sums = [
        F.count("lacking").alias("n_schools"), count_if(F.col("lacking")).alias("n_lacking"),
        sum0(F.col("pupils")).alias("pupils"), sum0(F.when(F.col("lacking"), F.col("pupils"))).alias("pupils_lacking"),
    ]
    out = nation_and_states(rows, "missing_role", (*SUPPORT_ROLES, "ALL"), sums)
    return out.withColumn("pct_pupils_lacking", ratio(F.col("pupils_lacking"), F.col("pupils")))
