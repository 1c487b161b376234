"""National, state and district roll-ups that re-derive every ratio from summed counts.

Ratios are never averaged: counts are summed per level (NULL skipped, 0 when
all NULL) and the school-level rate formulas are applied to the sums. The
three levels can be computed in one pass with GROUPING SETS (one Expand, one
partial aggregate, one shuffle) and told apart by ``level``, so a NULL state or
district group never collides with the national row.
"""

from __future__ import annotations

import contextlib
import contextvars

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.ratios import ratio_sql, sum0, sum0_sql
from raterollup.operators.storage import write_parquet
from raterollup.plans import school
from raterollup.sources.survey import GROUPS, KEY, Tables

STATE = "LEA_STATE_NAME"
DISTRICT = "LEAID"
LABELS = (STATE, "LEA_NAME")

# Counts summed at every level, in the order of the published roll-up tables.
SUMMED = (
    "ENROLLMENT_TOTAL",
    "REFERRALS_TOTAL",
    "REFERRALS_DISABLED",
    "ENROLLMENT_DISABLED",
    *[f"ENROLLMENT_{n}" for _, n in GROUPS],
    *[f"ENROLLMENT_{n}_EXCL_504" for _, n in GROUPS],
    *[f"REFERRALS_{n}_EXCL_504" for _, n in GROUPS],
    "ALT_SCH",
    "FTE_LEO",
    *school.LUNCH_COUNTS,
)

# Output columns of the roll-up tables (after the level keys).
ROLLUP_COLUMNS = (
    "n_schools",
    "ENROLLMENT_TOTAL",
    "REFERRALS_TOTAL",
    "REFERRALS_DISABLED",
    "ENROLLMENT_DISABLED",
    "ENROLLMENT_BLACK",
    "ENROLLMENT_BLACK_EXCL_504",
    "REFERRALS_BLACK_EXCL_504",
    "ALT_SCH",
    "ENROLLMENT_ALT_SCHOOLS",
    "FTE_LEO",
    "ENROLLMENT_TOTAL_NCES",
    "FREE_AND_REDUCED_PRICE_LUNCH",
    "REFERRALS_TOTAL_PER_THOUSAND",
    "REFERRALS_DISABLED_PER_THOUSAND",
    "REFERRALS_BLACK_EXCL_504_PER_THOUSAND",
    "PCT_DIFF_REFERRALS_DISABLED_PER_THOUSAND",
    "PCT_DIFF_REFERRALS_BLACK_EXCL_504_PER_THOUSAND",
    "PCT_ENROLLMENT_ALT_SCHOOLS",
    "FTE_LEO_PER_THOUSAND",
    "PCT_FREE_AND_REDUCED_PRICE_LUNCH",
)

# Counts whose level sums must equal the sum over their schools.
RECONCILED = ("n_schools", *ROLLUP_COLUMNS[1:13])


_MATERIALIZED: contextvars.ContextVar[dict[str, DataFrame]] = contextvars.ContextVar("school_rows", default={})
_LEVELS: contextvars.ContextVar[dict[str, DataFrame]] = contextvars.ContextVar("level_rows", default={})


@contextlib.contextmanager
def reuse_schools(data_dir: str, rows: DataFrame):
    """Within the block, ``schools(spark, data_dir)`` returns ``rows`` (a written school table).

    A run that answers many questions builds the school rows once, writes them,
    and lets every roll-up and question read the written table.
    """
    token = _MATERIALIZED.set({**_MATERIALIZED.get(), data_dir: rows})
    try:
        yield rows
    finally:
        _MATERIALIZED.reset(token)


@contextlib.contextmanager
def reuse_levels(data_dir: str, table: DataFrame):
    """Within the block, ``levels_of`` reads ``table`` (a written ``all_levels_table``).

    State and district questions then scan a table of one row per state and
    district instead of re-aggregating every school row for each question.
    """
    token = _LEVELS.set({**_LEVELS.get(), data_dir: table})
    try:
        yield table
    finally:
        _LEVELS.reset(token)


@contextlib.contextmanager
def written_levels(spark: SparkSession, data_dir: str, folder: str):
    """Write the school rows and the three-level table under ``folder`` and reuse both in the block.

    Yields ``(rows, table)``. When both are already reused (an enclosing run
    wrote them), nothing is written and the enclosing tables are yielded.
    """
    rows = _MATERIALIZED.get().get(data_dir)
    table = _LEVELS.get().get(data_dir)
    if rows is not None and table is not None:
        yield rows, table
        return
    rows = write_parquet(schools(spark, data_dir), f"{folder}/schools")
    table = write_parquet(all_levels_table(rows), f"{folder}/levels")
    with reuse_schools(data_dir, rows), reuse_levels(data_dir, table):
        yield rows, table


def schools(
    spark: SparkSession, data_dir: str, sources: tuple[str, ...] = school.ALL_SOURCES, columns: tuple[str, ...] | None = None
) -> DataFrame:
    """The school rows every roll-up starts from: all schools of ``sources``, identity from enrollment.

    A question that names the ``columns`` it needs joins only the sources that hold them,
    and may get more columns than these.
    """
    reused = _MATERIALIZED.get().get(data_dir)
    if reused is None:
        rows = school.school_rows(spark, data_dir, sources, columns=columns)
        return school.with_rates(rows) if columns is None else rows
    return reused if sources == school.ALL_SOURCES else reused.where(" OR ".join(f"in_{s}" for s in sources))


def all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``all_levels_table`` of the school rows, or the written one inside ``reuse_levels``."""
    written = _LEVELS.get().get(data_dir)
    return written if written is not None else all_levels_table(schools(spark, data_dir))


LEVEL_OF_KEYS = {(): "national", (STATE,): "state", (DISTRICT,): "district"}


def level_columns(keys: tuple[str, ...]) -> tuple[str, ...]:
    """The columns that name a level's rows; districts have labels too."""
    return (DISTRICT, *LABELS) if keys == (DISTRICT,) else keys


def levels_of(spark: SparkSession, data_dir: str, keys: tuple[str, ...]) -> DataFrame:
    """``level_table`` of the school rows for ``keys`` (national, state or district).

    Inside ``reuse_levels`` the rows come from the written three-level table,
    with the same columns in the same order.
    """
    written = _LEVELS.get().get(data_dir)
    if written is None:
        return level_table(schools(spark, data_dir), keys)
    rest = [c for c in written.columns if c not in ("level", DISTRICT, *LABELS)]
    return written.where(F.col("level") == F.lit(LEVEL_OF_KEYS[keys])).select(*level_columns(keys), *rest)


def sum_aggregates() -> list[Column]:
    return [
        F.expr("count(1) AS n_schools"),
        *[F.expr(f"{sum0_sql(c)} AS {c}") for c in SUMMED],
        F.expr(f"{sum0_sql('CASE WHEN ALT_SCH = 1 THEN ENROLLMENT_TOTAL END')} AS ENROLLMENT_ALT_SCHOOLS"),
    ]


def with_level_rates(sums: DataFrame) -> DataFrame:
    out = school.with_rates(sums)
    return out.selectExpr(
        "*",
        f"{ratio_sql('ENROLLMENT_ALT_SCHOOLS', 'ENROLLMENT_TOTAL')} AS PCT_ENROLLMENT_ALT_SCHOOLS",
        *[
            f"{ratio_sql(c, 'ENROLLMENT_TOTAL_NCES')} AS PCT_{c}"
            for c in ("FREE_AND_REDUCED_PRICE_LUNCH", "FREE_LUNCH", "REDUCED_PRICE_LUNCH", "DIRECT_CERT_LUNCH")
        ],
    )


def level_table(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Summed counts and re-derived rates per combination of ``keys`` (empty: one national row)."""
    labels = [district_label()] if DISTRICT in keys else []
    sums = rows.groupBy(*keys).agg(*labels, *sum_aggregates())
    return with_level_rates(sums.select(*keys, *(["_label.*"] if labels else []), *sums.columns[len(keys) + len(labels) :]))


def district_labels_of(enrollment: DataFrame) -> DataFrame:
    """Per non-NULL LEAID: state and name of its smallest COMBOKEY, schools, distinct names."""
    return (
        enrollment.where(F.col(DISTRICT).isNotNull())
        .groupBy(DISTRICT)
        .agg(
            F.min_by(F.struct(STATE, "LEA_NAME"), F.col(KEY)).alias("_first"),
            F.count_distinct(KEY).alias("n_schools"),
            F.count_distinct("LEA_NAME").alias("n_names"),
        )
        .select(
            DISTRICT,
            F.col(f"_first.{STATE}").alias(STATE),
            F.col("_first.LEA_NAME").alias("LEA_NAME"),
            F.col("n_schools").cast("bigint"),
            F.col("n_names").cast("bigint"),
        )
    )


def district_label() -> Column:
    """Aggregate: state and name of the enrolled school with the smallest key, which label its district."""
    enrolled = F.when(F.col("in_enrollment") & F.col(DISTRICT).isNotNull(), F.col(KEY))
    return F.min_by(F.struct(*LABELS), enrolled).alias("_label")


def by_level(rows: DataFrame, sums: list[Column], schools: bool = False) -> DataFrame:
    """``sums`` for the nation, each state and each district, from one aggregation over GROUPING SETS.

    Adds ``level`` and the districts' labels. ``schools`` adds a row for each school too.
    """
    keys = [STATE, DISTRICT, KEY] if schools else [STATE, DISTRICT]
    sets = {"national": [], "state": [STATE], "district": [DISTRICT]} | ({"school": keys} if schools else {})
    grouped = rows.groupingSets(list(sets.values()), *keys).agg(F.grouping_id(*keys).alias("_without"), district_label(), *sums)
    without = {name: sum(1 << k for k, c in enumerate(reversed(keys)) if c not in own) for name, own in sets.items()}
    level = F.element_at(F.create_map(*[F.lit(x) for name, code in without.items() for x in (code, name)]), F.col("_without").cast("int"))
    state = F.when(F.col("_without") == without["district"], F.col(f"_label.{STATE}")).otherwise(F.col(STATE))
    name = F.when(F.col("_without") == without["district"], F.col("_label.LEA_NAME"))
    return grouped.select(level.alias("level"), state.alias(STATE), *keys[1:], name.alias("LEA_NAME"), *grouped.columns[len(keys) + 2 :])


def all_levels_table(rows: DataFrame) -> DataFrame:
    """National, state and district sums with their rates."""
    return with_level_rates(by_level(rows, sum_aggregates()))


# ---------------------------------------------------------------- queries


def national_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """National totals of counts with every rate re-derived from the summed counts."""
    return levels_of(spark, data_dir, ()).select(*ROLLUP_COLUMNS)


def state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """State totals; schools absent from enrollment form the NULL state group."""
    return levels_of(spark, data_dir, (STATE,)).select(STATE, *ROLLUP_COLUMNS)


def district_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full district roll-up (all count and rate columns) with district labels."""
    return levels_of(spark, data_dir, (DISTRICT,))


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """District totals labelled with the state and name of the district's first school."""
    return district_table(spark, data_dir).select(DISTRICT, STATE, "LEA_NAME", *ROLLUP_COLUMNS)


def all_levels_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """National, state and district roll-ups in one result, told apart by ``level``."""
    return all_levels(spark, data_dir).select("level", STATE, DISTRICT, *ROLLUP_COLUMNS)


def level_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level row and student group: summed referrals and enrolment, rate, shares, disparity."""
    levels = all_levels(spark, data_dir)
    return school.group_rows(levels, ("level", STATE, DISTRICT))


def district_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label row per district, taken from its smallest school key."""
    return district_labels_of(Tables(spark, data_dir).read("enrollment")).select(
        DISTRICT, STATE, "LEA_NAME", "n_schools", "n_names"
    )


def rollup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state and district row against sums recomputed from its own schools.

    The level values come from the GROUPING SETS roll-up; the school sums from
    a separate plain aggregation of the school rows, joined null-safely on the
    group key, so a faulty roll-up would show a non-zero diff.
    """
    rows = schools(spark, data_dir)
    metrics = ("ENROLLMENT_TOTAL", "REFERRALS_TOTAL", "ALT_SCH", "ENROLLMENT_ALT_SCHOOLS")
    levels = all_levels(spark, data_dir).where(F.col("level") != "national")
    level_long = levels.select(
        "level",
        F.when(F.col("level") == "state", F.col(STATE)).otherwise(F.col(DISTRICT)).alias("group_key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("level_value")) for m in metrics])).alias("_m"),
    ).select("level", "group_key", "_m.*")
    detail = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("state").alias("level"), F.col(STATE).alias("group_key")),
                F.struct(F.lit("district").alias("level"), F.col(DISTRICT).alias("group_key")),
            )
        ).alias("_k"),
        F.col("ENROLLMENT_TOTAL"),
        F.col("REFERRALS_TOTAL"),
        F.col("ALT_SCH"),
        F.when(F.col("ALT_SCH") == 1, F.col("ENROLLMENT_TOTAL")).alias("ENROLLMENT_ALT_SCHOOLS"),
    ).select("_k.*", *metrics)
    sums = detail.groupBy("level", "group_key").agg(*[sum0(F.col(m)).alias(m) for m in metrics])
    sums_long = sums.select(
        "level",
        "group_key",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("school_sum")) for m in metrics])).alias("_m"),
    ).select(F.col("level").alias("_level"), F.col("group_key").alias("_key"), F.col("_m.metric").alias("_metric"), "_m.school_sum")
    joined = level_long.join(
        sums_long,
        (level_long["level"] == sums_long["_level"])
        & level_long["group_key"].eqNullSafe(sums_long["_key"])
        & (level_long["metric"] == sums_long["_metric"]),
        "left",
    )
    school_sum = F.coalesce(F.col("school_sum"), F.lit(0.0))
    diff = F.col("level_value") - school_sum
    return joined.select(
        "level",
        "group_key",
        "metric",
        F.col("level_value").cast("double"),
        school_sum.alias("school_sum"),
        diff.alias("diff"),
        (diff == 0).alias("ok"),
    )


def level_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """State rows and district rows each add up to the national row, for every summed count."""
    levels = all_levels(spark, data_dir)
    totals = levels.groupBy("level").agg(*[F.sum(F.col(m).cast("double")).alias(m) for m in RECONCILED])
    long = totals.select(
        "level",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in RECONCILED])).alias("_m"),
    ).select("level", "_m.metric", "_m.v")
    nat = long.where(F.col("level") == "national").select(F.col("metric").alias("_metric"), F.col("v").alias("national"))
    other = long.where(F.col("level") != "national")
    j = other.join(F.broadcast(nat), other["metric"] == nat["_metric"], "left")
    diff = F.col("v") - F.col("national")
    return j.select(
        "level",
        "metric",
        F.col("v").alias("level_total"),
        "national",
        diff.alias("diff"),
        (F.abs(diff) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.col("national")))).alias("ok"),
    )
