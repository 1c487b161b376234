"""Districts one by one: their peers, and a fact sheet for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.ratios import per_thousand, sum0_sql
from raterollup.operators.nearest import nearest
from raterollup.operators.storage import run_folder, write_json, write_parquet
from raterollup.plans import levels, school
from raterollup.plans.levels import DISTRICT, LABELS, STATE
from raterollup.plans.schools import RATE_SOURCES
from raterollup.sources.survey import GROUP_NAMES, GROUPS, KEY

RATE = "REFERRALS_TOTAL_PER_THOUSAND"
# What makes districts alike: size, poverty, and who their pupils are.
MEASURES = (
    "CASE WHEN ENROLLMENT_TOTAL > 0 THEN ln(ENROLLMENT_TOTAL) END",
    "PCT_FREE_AND_REDUCED_PRICE_LUNCH",
    "try_divide(ENROLLMENT_DISABLED, ENROLLMENT_TOTAL)",
    "try_divide(ENROLLMENT_BLACK, ENROLLMENT_TOTAL)",
)


def peer_districts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` districts most like each district, with both referral rates.

    Measures are divided by their spread over all districts, so their units don't matter.
    """
    rows = levels.district_table(spark, data_dir).where(f"{DISTRICT} IS NOT NULL")
    rows = write_parquet(rows.selectExpr(DISTRICT, RATE, *[f"{m} AS m{i}" for i, m in enumerate(MEASURES)]), f"{run_folder(spark, 'peer_districts')}/measures")
    names = [f"m{i}" for i in range(len(MEASURES))]
    rows = rows.where(" AND ".join(f"abs({m}) < double('Infinity')" for m in names))
    spread = rows.agg(*[F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias(m) for m in names]).first()
    used = [F.col(m) / spread[m] for m in names if spread[m]] or [F.lit(0.0)]
    peers = nearest(rows.select(DISTRICT, F.array(*used).alias("at")), DISTRICT, "at", k)
    rates = rows.select(F.col(DISTRICT).alias("peer"), F.col(RATE).alias(f"PEER_{RATE}"))
    found = peers.join(rows.select(DISTRICT, RATE), DISTRICT).join(rates, "peer")
    return found.select(DISTRICT, F.col("rank").cast("int"), F.col("peer").alias("PEER_LEAID"), "distance", RATE, f"PEER_{RATE}")


def district_fact_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A nested document per district: its rates beside those of its state and the nation, and all its schools; also as JSON."""
    rows = school.with_rates(school.school_rows(spark, data_dir, RATE_SOURCES)).where("in_enrollment")
    counts = {"TOTAL": ("REFERRALS_TOTAL", "ENROLLMENT_TOTAL")} | {n: (f"REFERRALS_{n}_EXCL_504", f"ENROLLMENT_{n}_EXCL_504") for _, n in GROUPS}
    counts |= {GROUP_NAMES[-1]: ("REFERRALS_DISABLED", "ENROLLMENT_DISABLED")}
    folder = run_folder(spark, "district_fact_sheets", out_dir)
    sums = write_parquet(levels.by_level(rows, [F.expr(f"{sum0_sql(c)} AS {c}") for pair in counts.values() for c in pair]), f"{folder}/sums")
    rates = {n: per_thousand(F.col(r), F.col(e)) for n, (r, e) in counts.items()}
    above = lambda level, *keys: sums.where(F.col("level") == level).select(*keys, F.array(*rates.values()).alias(level))
    nation = above("national").first()
    groups = F.array(*[
        F.struct(
            F.lit(n).alias("group_name"), F.col(r).alias("referrals"), F.col(e).alias("enrollment"), rates[n].alias("per_thousand"),
            F.col("state")[i].alias("state_per_thousand"), F.lit(nation["national"][i]).cast("double").alias("national_per_thousand"),
        )
        for i, (n, (r, e)) in enumerate(counts.items())
    ])
    own = F.struct(KEY, "SCH_NAME", "ENROLLMENT_TOTAL", "REFERRALS_TOTAL", RATE)
    lists = rows.groupBy(DISTRICT).agg(F.array_sort(F.collect_list(own)).alias("schools"))
    districts = sums.where("level = 'district'").join(above("state", STATE), STATE, "left").select(DISTRICT, *LABELS, groups.alias("groups"))
    sheets = write_parquet(districts.join(lists, DISTRICT), f"{folder}/sheets")
    write_json(sheets, f"{folder}/json")
    return sheets
