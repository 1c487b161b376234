"""School-level tables: one row per school key, metrics derived from count families.

Each survey table contributes a narrow per-school frame of derived counts
(family sums are row-wise, so they are computed before any shuffle and only a
few columns travel). The contributions are merged on COMBOKEY in one pass (see
``operators.joins.merge_on_key``). Identity (state, district, names) comes from
enrollment only: a school missing there keeps NULL identity and forms the NULL
group of the roll-ups.
"""

from __future__ import annotations

import contextlib
import contextvars

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.cleaning import recode_sentinel, yes_no_flag
from raterollup.functions.ratios import per_thousand_sql, quote, ratio_sql, relative_gap_sql
from raterollup.functions.selectors import family_sum_sql
from raterollup.operators.joins import merge_on_key
from raterollup.sources import meals
from raterollup.sources.survey import GROUPS, KEY, Tables

IDENTITY = ("LEA_STATE", "LEA_STATE_NAME", "LEAID", "LEA_NAME", "SCHID", "SCH_NAME", "JJ")

# Short source names used for presence flags (in_<name>), mapped to stored tables.
SOURCES = {
    "enrollment": "enrollment",
    "referrals": "referrals_arrests",
    "characteristics": "school_characteristics",
    "support": "school_support",
    "corporal": "corporal_punishment",
    "expulsions": "expulsions",
    "restraint": "restraint_seclusion",
    "meals": "lunch_lines",
}
ALL_SOURCES = tuple(SOURCES)

# Sources holding one row per school key: the survey tables promise no repeated
# rows and that rows sharing a key are copies, and the meal shares are grouped
# by key when parsed. Only referrals can repeat a row, so only it is de-duplicated.
UNIQUE_SOURCES = frozenset(ALL_SOURCES) - {"referrals"}

LUNCH_COUNTS = (
    "ENROLLMENT_TOTAL_NCES",
    "FREE_LUNCH",
    "DIRECT_CERT_LUNCH",
    "REDUCED_PRICE_LUNCH",
    "FREE_AND_REDUCED_PRICE_LUNCH",
)
LUNCH_SHARES = (
    "PCT_DIRECT_CERT_LUNCH",
    "PCT_FREE_LUNCH",
    "PCT_REDUCED_PRICE_LUNCH",
    "PCT_FREE_AND_REDUCED_PRICE_LUNCH",
)


def enrollment_counts(tables: Tables, sentinel_to: float | None = 0.0, identity: bool = True) -> DataFrame:
    """Per enrollment row: identity and enrolment family sums (total, disabled, each group, without 504)."""
    e = tables.survey("enrollment", sentinel_to)
    exprs = [KEY]
    if identity:
        exprs += list(IDENTITY)
    exprs += [
        f"{family_sum_sql(e, 'TOT_ENR_')} AS ENROLLMENT_TOTAL",
        f"{family_sum_sql(e, 'TOT_IDEAENR_', 'TOT_504ENR_')} AS ENROLLMENT_DISABLED",
    ]
    for code, name in GROUPS:
        enrolled = family_sum_sql(e, f"SCH_ENR_{code}_")
        exprs.append(f"{enrolled} AS ENROLLMENT_{name}")
        exprs.append(f"({enrolled} - {family_sum_sql(e, f'SCH_504ENR_{code}_')}) AS ENROLLMENT_{name}_EXCL_504")
    return e.selectExpr(*exprs)


def referral_counts(tables: Tables, sentinel_to: float | None = 0.0) -> DataFrame:
    """Per referrals row: total, disabled (IDEA + 504) and per-group referrals without 504."""
    r = tables.survey("referrals_arrests", sentinel_to)
    exprs = [
        KEY,
        f"{family_sum_sql(r, 'TOT_DISCWODIS_REF_', 'TOT_DISCWDIS_REF_IDEA_', 'SCH_DISCWDIS_REF_504_')} AS REFERRALS_TOTAL",
        f"{family_sum_sql(r, 'TOT_DISCWDIS_REF_IDEA_', 'SCH_DISCWDIS_REF_504_')} AS REFERRALS_DISABLED",
    ]
    for code, name in GROUPS:
        exprs.append(f"{family_sum_sql(r, f'REF_{code}_', f'REF_IDEA_{code}_')} AS REFERRALS_{name}_EXCL_504")
    return r.selectExpr(*exprs)


def characteristics_flags(tables: Tables) -> DataFrame:
    c = tables.read("school_characteristics")
    return c.select(KEY, yes_no_flag(F.col("SCH_STATUS_ALT")).alias("ALT_SCH"), F.col("SCH_GRADE_G12"))


def support_staff(tables: Tables, sentinel_to: float | None = 0.0) -> DataFrame:
    s = tables.read("school_support")
    return s.select(KEY, recode_sentinel(F.col("SCH_FTESECURITY_LEO"), sentinel_to).alias("FTE_LEO"))


def keys_only(tables: Tables, table: str) -> DataFrame:
    return tables.read(table).select(KEY)


_RECORDS: contextvars.ContextVar[dict[str, DataFrame]] = contextvars.ContextVar("meal_records", default={})


@contextlib.contextmanager
def reuse_meal_records(data_dir: str, records: DataFrame):
    """Within the block, the meal exports of ``data_dir`` are read from ``records``, their written parse."""
    token = _RECORDS.set({**_RECORDS.get(), data_dir.rstrip("/"): records})
    try:
        yield records
    finally:
        _RECORDS.reset(token)


def meal_records(tables: Tables) -> DataFrame:
    written = _RECORDS.get().get(tables.data_dir)
    return meals.parsed_lines(tables.read("lunch_lines")) if written is None else written


def meal_keys(tables: Tables) -> DataFrame:
    written = _RECORDS.get().get(tables.data_dir)
    return meals.record_keys(tables.read("lunch_lines")) if written is None else written.select(KEY)


def lunch_shares(tables: Tables) -> DataFrame:
    """One row per school key of the meal exports, with the direct-certification fallback.

    Several differing rows for a key: the one from the smallest (file_name, line_no).
    The flag is decided before the fallback overwrites the free-and-reduced count.
    """
    parsed = meal_records(tables).where(F.col(KEY).isNotNull())
    first = parsed.groupBy(KEY).agg(
        F.min_by(F.struct(*[F.col(c) for c in LUNCH_COUNTS]), F.struct("file_name", "line_no")).alias("_v")
    )
    v = first.select(KEY, *[F.col(f"_v.{c}").alias(c) for c in LUNCH_COUNTS])
    flag = F.col("FREE_AND_REDUCED_PRICE_LUNCH").isNull() & F.col("DIRECT_CERT_LUNCH").isNotNull()
    v = v.select(
        KEY,
        "ENROLLMENT_TOTAL_NCES",
        "FREE_LUNCH",
        "DIRECT_CERT_LUNCH",
        "REDUCED_PRICE_LUNCH",
        F.coalesce(F.col("FREE_AND_REDUCED_PRICE_LUNCH"), F.col("DIRECT_CERT_LUNCH")).alias(
            "FREE_AND_REDUCED_PRICE_LUNCH"
        ),
        flag.alias("DIRECT_CERT_FLAG"),
    )
    return v.selectExpr(
        "*",
        *[
            f"{ratio_sql(count, 'ENROLLMENT_TOTAL_NCES')} AS PCT_{count}"
            for count in ("DIRECT_CERT_LUNCH", "FREE_LUNCH", "REDUCED_PRICE_LUNCH", "FREE_AND_REDUCED_PRICE_LUNCH")
        ],
    )


def contributions(
    tables: Tables, sources: tuple[str, ...] = ALL_SOURCES, sentinel_to: float | None = 0.0
) -> dict[str, DataFrame]:
    out: dict[str, DataFrame] = {}
    for s in sources:
        if s == "enrollment":
            out[s] = enrollment_counts(tables, sentinel_to)
        elif s == "referrals":
            out[s] = referral_counts(tables, sentinel_to)
        elif s == "characteristics":
            out[s] = characteristics_flags(tables)
        elif s == "support":
            out[s] = support_staff(tables, sentinel_to)
        elif s == "meals":
            out[s] = lunch_shares(tables)
        elif s in SOURCES:
            out[s] = keys_only(tables, SOURCES[s])
        else:
            raise ValueError(f"unknown source {s!r}")
    return out


COUNT_COLUMNS = (
    ("ENROLLMENT_TOTAL", "enrollment"),
    ("ENROLLMENT_DISABLED", "enrollment"),
    *[(f"ENROLLMENT_{n}", "enrollment") for _, n in GROUPS],
    *[(f"ENROLLMENT_{n}_EXCL_504", "enrollment") for _, n in GROUPS],
    ("REFERRALS_TOTAL", "referrals"),
    ("REFERRALS_DISABLED", "referrals"),
    *[(f"REFERRALS_{n}_EXCL_504", "referrals") for _, n in GROUPS],
    ("ALT_SCH", "characteristics"),
    ("FTE_LEO", "support"),
    *[(c, "meals") for c in LUNCH_COUNTS],
)


def school_rows(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = ALL_SOURCES,
    sentinel_to: float | None = 0.0,
    plan: str = "spine",
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """One row per school key found in any of ``sources``, every count column present.

    Columns of sources not merged are typed NULLs, so derived metrics can be
    written once for every key universe. With ``columns`` only these are there, besides
    the key and the presence flags, and only the sources that hold them are joined.
    """
    tables = Tables(spark, data_dir)
    key_sets = {"meals": meal_keys(tables)} if "meals" in sources else {}
    merged = merge_on_key(
        contributions(tables, sources, sentinel_to), KEY, plan=plan, unique=UNIQUE_SOURCES, key_sets=key_sets, columns=columns
    )
    if columns is not None:
        return merged
    present = set(merged.columns)
    fill: list[Column] = []
    if "enrollment" not in sources:
        fill += [F.lit(None).cast("string").alias(c) for c in IDENTITY]
    for c, _src in COUNT_COLUMNS:
        if c not in present:
            fill.append(F.lit(None).cast("double").alias(c))
    for c, dtype in (("SCH_GRADE_G12", "string"), ("DIRECT_CERT_FLAG", "boolean"), *[(s, "double") for s in LUNCH_SHARES]):
        if c not in present:
            fill.append(F.lit(None).cast(dtype).alias(c))
    for s in ALL_SOURCES:
        if f"in_{s}" not in present:
            fill.append(F.lit(False).alias(f"in_{s}"))
    return merged.select("*", *fill) if fill else merged


def with_rates(df: DataFrame) -> DataFrame:
    """Rates, shares and disparities from the count columns (schools or summed levels)."""
    stage1 = [
        f"{per_thousand_sql('REFERRALS_TOTAL', 'ENROLLMENT_TOTAL')} AS REFERRALS_TOTAL_PER_THOUSAND",
        f"{per_thousand_sql('REFERRALS_DISABLED', 'ENROLLMENT_DISABLED')} AS REFERRALS_DISABLED_PER_THOUSAND",
        f"{ratio_sql('REFERRALS_DISABLED', 'REFERRALS_TOTAL')} AS REFERRALS_DISABLED_PCT",
        f"{ratio_sql('ENROLLMENT_DISABLED', 'ENROLLMENT_TOTAL')} AS PCT_ENROLLMENT_DISABLED",
        f"{per_thousand_sql('FTE_LEO', 'ENROLLMENT_TOTAL')} AS FTE_LEO_PER_THOUSAND",
    ]
    for _, n in GROUPS:
        stage1 += [
            f"{per_thousand_sql(f'REFERRALS_{n}_EXCL_504', f'ENROLLMENT_{n}_EXCL_504')} AS REFERRALS_{n}_EXCL_504_PER_THOUSAND",
            f"{ratio_sql(f'REFERRALS_{n}_EXCL_504', 'REFERRALS_TOTAL')} AS REFERRALS_{n}_EXCL_504_PCT",
            f"{ratio_sql(f'ENROLLMENT_{n}', 'ENROLLMENT_TOTAL')} AS PCT_ENROLLMENT_{n}",
        ]
    s1 = df.selectExpr("*", *stage1)
    stage2 = [
        f"{relative_gap_sql('REFERRALS_DISABLED_PER_THOUSAND', 'REFERRALS_TOTAL_PER_THOUSAND')} AS PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND"
    ]
    for _, n in GROUPS:
        stage2.append(
            f"{relative_gap_sql(f'REFERRALS_{n}_EXCL_504_PER_THOUSAND', 'REFERRALS_TOTAL_PER_THOUSAND')} "
            f"AS PCT_DIFF_REFERRALS_{n}_EXCL_504_PER_THOUSAND"
        )
    return s1.selectExpr("*", *stage2)


def school_metrics(
    spark: SparkSession,
    data_dir: str,
    sources: tuple[str, ...] = ALL_SOURCES,
    sentinel_to: float | None = 0.0,
    plan: str = "spine",
) -> DataFrame:
    """School rows of ``sources`` with every rate, share and disparity."""
    return with_rates(school_rows(spark, data_dir, sources, sentinel_to, plan))


def group_rows(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Long form: ``keep`` columns x the eight groups, with per-group rates.

    Race groups: referrals without 504, enrolment and enrolment without 504.
    DISABLED: disabled referrals, and disabled enrolment for both enrolment columns.
    Built with an in-row ``stack``, so no shuffle.
    """
    items = []
    for _, n in GROUPS:
        items += [f"'{n}'", f"REFERRALS_{n}_EXCL_504", f"ENROLLMENT_{n}", f"ENROLLMENT_{n}_EXCL_504"]
    items += ["'DISABLED'", "REFERRALS_DISABLED", "ENROLLMENT_DISABLED", "ENROLLMENT_DISABLED"]
    kept = [quote(k) for k in keep]
    exploded = df.selectExpr(
        *kept,
        "REFERRALS_TOTAL AS _refs",
        "ENROLLMENT_TOTAL AS _enr",
        f"stack({len(GROUPS) + 1}, {', '.join(items)}) AS (group_name, referrals, enrollment, enrollment_excl_504)",
    )
    s1 = exploded.selectExpr(
        "*",
        f"{per_thousand_sql('referrals', 'enrollment_excl_504')} AS per_thousand",
        f"{ratio_sql('referrals', '_refs')} AS referral_share",
        f"{ratio_sql('enrollment', '_enr')} AS enrollment_share",
        f"{per_thousand_sql('_refs', '_enr')} AS _total_rate",
    )
    return s1.selectExpr(
        *kept,
        "group_name",
        "referrals",
        "enrollment",
        "enrollment_excl_504",
        "per_thousand",
        "referral_share",
        "enrollment_share",
        f"{relative_gap_sql('per_thousand', '_total_rate')} AS pct_diff",
    )
