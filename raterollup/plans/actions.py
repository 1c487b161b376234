"""Rates of every disciplinary action, for pupils served under IDEA against other pupils."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raterollup.functions.ratios import per_thousand_sql, relative_gap_sql, sum0_sql
from raterollup.functions.selectors import family_sum_sql
from raterollup.operators.joins import merge_on_key
from raterollup.plans.levels import DISTRICT, LABELS, STATE, by_level
from raterollup.sources.survey import KEY, Tables


class Action(NamedTuple):
    """An action, the table that counts it, and its count families; ``others`` names the pupils that the first counts."""

    name: str
    table: str
    other: str
    idea: str | None
    others: str = "NEITHER"


def _action(name: str, table: str, idea: bool = True) -> Action:
    return Action(name, table, f"TOT_DISCWODIS_{name}_", f"TOT_DISCWDIS_{name}_IDEA_" if idea else None)


# Suspensions and expulsions without services aren't counted for pupils under IDEA.
# Restraint and seclusion count pupils under programme 504 among the others.
ACTIONS = (
    _action("ISS", "suspensions", idea=False),
    _action("SINGOOS", "suspensions", idea=False),
    _action("MULTOOS", "suspensions", idea=False),
    _action("EXPWE", "expulsions"),
    _action("EXPWOE", "expulsions", idea=False),
    _action("CORP", "corporal_punishment"),
    _action("REF", "referrals_arrests"),
    _action("ARR", "referrals_arrests"),
    *[Action(x, "restraint_seclusion", f"SCH_RS_NONIDEA_{x}_", f"SCH_RS_IDEA_{x}_", "NOT_IDEA") for x in ("MECH", "PHYS", "SECL")],
)


def _pupils(tables: Tables) -> DataFrame:
    e = tables.survey("enrollment")
    everyone, idea, plan = (family_sum_sql(e, f) for f in ("TOT_ENR_", "TOT_IDEAENR_", "TOT_504ENR_"))
    return e.selectExpr(KEY, *LABELS, DISTRICT, f"{idea} AS IDEA", f"{everyone} - {idea} AS NOT_IDEA", f"{everyone} - {idea} - {plan} AS NEITHER")


def _counts(tables: Tables, table: str) -> DataFrame:
    df, out = tables.survey(table), [KEY]
    for a in ACTIONS:
        if a.table == table:
            out += [f"{family_sum_sql(df, a.other)} AS other_{a.name}"] + ([f"{family_sum_sql(df, a.idea)} AS idea_{a.name}"] if a.idea else [])
    return df.selectExpr(*out)


def discipline_action_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action and national, state and district row: counts, pupils and rates of both groups, and their gap.

    Each table contributes its few sums per school; they are merged and rolled up in one
    aggregation, and only its result is turned into a row per action.
    """
    tables = Tables(spark, data_dir)
    frames = {"enrollment": _pupils(tables)} | {t: _counts(tables, t) for t in dict.fromkeys(a.table for a in ACTIONS)}
    rows = merge_on_key(frames, KEY, unique=frozenset(frames) - {"referrals_arrests"})
    names = [c for df in frames.values() for c in df.columns if c not in (KEY, DISTRICT, *LABELS)]
    sums = by_level(rows, [F.expr(f"{sum0_sql(c)} AS {c}") for c in names])
    items = [f"'{a.name}', other_{a.name}, {a.others}, {f'idea_{a.name}' if a.idea else 'CAST(NULL AS DOUBLE)'}, IDEA" for a in ACTIONS]
    long = sums.selectExpr("level", STATE, DISTRICT, f"stack({len(items)}, {', '.join(items)}) AS (measure, other_count, other_pupils, idea_count, idea_pupils)")
    rated = long.selectExpr(
        "level", STATE, DISTRICT, "measure", "other_count", "other_pupils", f"{per_thousand_sql('other_count', 'other_pupils')} AS other_per_thousand",
        "idea_count", "idea_pupils", f"{per_thousand_sql('idea_count', 'idea_pupils')} AS idea_per_thousand",
    )
    return rated.selectExpr("*", f"{relative_gap_sql('idea_per_thousand', 'other_per_thousand')} AS pct_diff")
