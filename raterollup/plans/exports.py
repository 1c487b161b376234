"""Published layouts of the school and level tables, chart export, display formats, CSV sinks.

Layouts are ordered column names built from the metric and group names, so the
order doesn't depend on the table and a renamed column fails loudly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.formats import percent, thousands
from raterollup.functions.ratios import per_thousand
from raterollup.operators.storage import run_folder, write_csv, write_parquet, written_at
from raterollup.plans import levels, school
from raterollup.plans.questions import top_decile_rows
from raterollup.sources.survey import GROUPS, KEY

# Measures by student group: referrals leave out pupils under programme 504, enrolment has both.
PUPIL_GROUPS = tuple(name for _, name in GROUPS)
WITHOUT_504 = tuple(f"{name}_EXCL_504" for name in PUPIL_GROUPS)
REFERRED = ("DISABLED", *WITHOUT_504)
ENROLLED = ("DISABLED", *PUPIL_GROUPS)

REFERRAL_COUNTS = tuple(f"REFERRALS_{x}" for x in ("TOTAL", *REFERRED))
REFERRAL_RATES = tuple(f"{x}_PER_THOUSAND" for x in REFERRAL_COUNTS)
REFERRAL_SHARES = tuple(f"REFERRALS_{x}_PCT" for x in REFERRED)
RATE_GAPS = tuple(f"PCT_DIFF_REFERRALS_{x}_PER_THOUSAND" for x in REFERRED)
ENROLLMENT_SHARES = tuple(f"PCT_ENROLLMENT_{x}" for x in ENROLLED)

SCHOOL_HEAD = (
    "LEA_STATE_NAME", "LEAID", "LEA_NAME", "SCHID", "SCH_NAME", KEY, "JJ",
    "SCH_GRADE_G12", "ALT_SCH", "FTE_LEO_PER_THOUSAND", "FTE_LEO",
    "DIRECT_CERT_FLAG", "PCT_DIRECT_CERT_LUNCH", "PCT_FREE_LUNCH", "PCT_REDUCED_PRICE_LUNCH",
    "PCT_FREE_AND_REDUCED_PRICE_LUNCH", *school.LUNCH_COUNTS,
)

SCHOOL_LAYOUT = (
    *SCHOOL_HEAD,
    *REFERRAL_RATES,
    *REFERRAL_SHARES,
    *(f"ENROLLMENT_{x}_PER_THOUSAND" for x in ("TOTAL_NCES", *ENROLLED)),
    *(f"ENROLLMENT_{x}" for x in ("TOTAL", *ENROLLED, *WITHOUT_504)),
    *RATE_GAPS,
    *REFERRAL_COUNTS,
    *ENROLLMENT_SHARES,
)

LEVEL_ENROLLMENT = tuple(f"ENROLLMENT_{x}" for x in ("ALT_SCHOOLS", "TOTAL_NCES", "TOTAL", *ENROLLED, *WITHOUT_504))
LEVEL_LAYOUT = (
    *REFERRAL_RATES,
    *REFERRAL_SHARES,
    *(f"{x}_PER_THOUSAND" for x in LEVEL_ENROLLMENT if x != "ENROLLMENT_TOTAL"),
    "PCT_ENROLLMENT_ALT_SCHOOLS", *RATE_GAPS, *ENROLLMENT_SHARES,
    *REFERRAL_COUNTS,
    *LEVEL_ENROLLMENT,
    "ALT_SCH", "FTE_LEO", "FTE_LEO_PER_THOUSAND",
    *(x for x in school.LUNCH_COUNTS if x != "ENROLLMENT_TOTAL_NCES"),
    *school.LUNCH_SHARES,
)

CHART_LAYOUT = (
    "STATE", "DISTRICT", "SCHOOL",
    *REFERRAL_COUNTS,
    *REFERRAL_RATES,
    *(f"ENROLLMENT_{x}" for x in ("TOTAL", *ENROLLED)),
    *ENROLLMENT_SHARES,
)


def with_enrollment_rates(df: DataFrame) -> DataFrame:
    """``<ENROLLMENT_x>_PER_THOUSAND`` for every enrolment count except the total, over the total."""
    counts = [c for c in df.columns if c.startswith("ENROLLMENT_") and c != "ENROLLMENT_TOTAL" and not c.endswith("_PER_THOUSAND")]
    return df.select("*", *[per_thousand(F.col(c), F.col("ENROLLMENT_TOTAL")).alias(f"{c}_PER_THOUSAND") for c in counts])


def school_layout(rows: DataFrame) -> DataFrame:
    df = with_enrollment_rates(rows)
    return df.select(*SCHOOL_LAYOUT)


def level_layout(table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    df = with_enrollment_rates(table)
    return df.select(*keys, *LEVEL_LAYOUT)


def chart_layout(rows: DataFrame) -> DataFrame:
    df = rows.select(
        F.col("LEA_STATE_NAME").alias("STATE"), F.col("LEA_NAME").alias("DISTRICT"), F.col("SCH_NAME").alias("SCHOOL"), "*"
    )
    return df.select(*CHART_LAYOUT)


def _export(df: DataFrame, folder: str, name: str, order: list[str]) -> DataFrame:
    """Parquet (typed) and CSV (with header) copies of one table, rows in key order."""
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order]) if order else df.coalesce(1)
    written = write_parquet(ordered, f"{folder}/{name}")
    write_csv(written, f"{folder}/{name}_csv")
    return written


def written_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """A row per written table: its name, folder, columns and rows."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("output"), F.lit(written_at(df)).alias("path"), F.lit(len(df.columns)).alias("columns"), "rows"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def level_tables_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the school, national, state and district tables in their published layouts.

    Returns one row per written table (name, folder, columns, rows). Each run writes a new
    folder with the same content; a stopped run's folder as ``out_dir`` continues that run.
    """
    folder = run_folder(spark, "level_tables_export", out_dir)
    with levels.written_levels(spark, data_dir, f"{folder}/_work") as (rows, _):
        tables = {"school": _export(school_layout(rows), folder, "school", [KEY])}
        for name, keys in (("national", ()), ("state", (levels.STATE,)), ("district", (levels.DISTRICT,))):
            shown = level_layout(levels.levels_of(spark, data_dir, keys), levels.level_columns(keys))
            tables[name] = _export(shown, folder, name, list(keys))
    return written_summary(tables)


def chart_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Schools in the chart tool's layout (state, district, school, referrals, rates, enrolment, shares), as CSV."""
    folder = run_folder(spark, "chart_export", out_dir)
    order = [F.col(c).asc_nulls_last() for c in ("LEA_STATE_NAME", "LEA_NAME", "SCH_NAME", KEY)]  # the key spreads schools without identity
    written = write_parquet(chart_layout(levels.schools(spark, data_dir).orderBy(*order)), f"{folder}/schools")
    write_csv(written, f"{folder}/schools_csv")
    return written


def formatted_state_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """State table for display: grouped whole counts, rates with one decimal, shares as percent; CSV."""
    s = levels.levels_of(spark, data_dir, (levels.STATE,))
    shown = s.select(
        levels.STATE,
        thousands(F.col("ENROLLMENT_TOTAL"), 0).alias("ENROLLMENT_TOTAL"),
        thousands(F.col("REFERRALS_TOTAL"), 0).alias("REFERRALS_TOTAL"),
        thousands(F.col("REFERRALS_TOTAL_PER_THOUSAND"), 1).alias("REFERRALS_TOTAL_PER_THOUSAND"),
        thousands(F.col("REFERRALS_DISABLED_PER_THOUSAND"), 1).alias("REFERRALS_DISABLED_PER_THOUSAND"),
        percent(F.col("PCT_ENROLLMENT_ALT_SCHOOLS"), 1).alias("PCT_ENROLLMENT_ALT_SCHOOLS"),
    )
    folder = run_folder(spark, "formatted_state_export", out_dir)
    return _export(shown, folder, "states", [levels.STATE])


def top_decile_largest_districts(spark: SparkSession, data_dir: str, k: int = 30, out_dir: str | None = None) -> DataFrame:
    """The ``k`` largest districts of the top enrolment decile, written as one CSV with a header."""
    folder = run_folder(spark, "top_decile_largest_districts", out_dir)
    written = write_parquet(top_decile_rows(spark, data_dir, k).coalesce(1), f"{folder}/table")
    write_csv(written.orderBy("rank"), f"{folder}/csv", single_file=True)
    return written.orderBy("rank")
