"""Cleaning rules for survey counts, text flags and spreadsheet-exported text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Reserved negative codes of the survey files (not applicable, suppressed, ...).
SENTINEL_CODES = (-3.0, -5.0, -6.0, -8.0, -9.0, -11.0)

# Null tokens of the meal export: not applicable, failed review, withheld.
MEAL_NULL_TOKENS = ("†", "–", "‡")

SCHOOL_KEY_PATTERN = r"^[0-9]{12}\z"


def recode_sentinel(c: Column, to: float | None = 0.0) -> Column:
    """Reserved codes become ``to`` (0.0 by default, NULL with ``to=None``)."""
    target = F.lit(to).cast("double") if to is not None else F.lit(None).cast("double")
    return F.when(c.isin(*SENTINEL_CODES), target).otherwise(c)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def recode_sentinel_sql(col: str, to: float | None = 0.0) -> str:
    """SQL text of ``recode_sentinel`` for a quoted column reference."""
    target = f"CAST({to} AS DOUBLE)" if to is not None else "CAST(NULL AS DOUBLE)"
    codes = ", ".join(str(c) for c in SENTINEL_CODES)
    return f"(CASE WHEN {col} < 0 AND {col} IN ({codes}) THEN {target} ELSE {col} END)"


def recode_sentinels(df: DataFrame, to: float | None = 0.0, columns: Iterable[str] | None = None) -> DataFrame:
    """Recode reserved codes in every numeric column (or the given ones) in one projection."""
    targets = set(numeric_columns(df) if columns is None else columns)

    def q(c: str) -> str:
        return "`" + c.replace("`", "``") + "`"

    return df.selectExpr(*[f"{recode_sentinel_sql(q(c), to)} AS {q(c)}" if c in targets else q(c) for c in df.columns])


def yes_no_flag(c: Column) -> Column:
    """'Yes' -> 1.0, 'No' -> 0.0, anything else (other spellings, NULL) -> NULL."""
    return F.when(c == "Yes", F.lit(1.0)).when(c == "No", F.lit(0.0))


def strip_spreadsheet_wrapper(c: Column) -> Column:
    """Remove a leading ``="`` and a trailing ``"`` (the guard that keeps leading zeros)."""
    return F.regexp_replace(c, r'^="|"$', "")


def is_school_key(c: Column) -> Column:
    """True when the key is exactly 12 ASCII digits."""
    return F.coalesce(c.rlike(SCHOOL_KEY_PATTERN), F.lit(False))


def parse_count(c: Column) -> Column:
    """Text number with thousands commas -> double; null tokens, empty and junk -> NULL."""
    return F.when(c.isNull() | c.isin(*MEAL_NULL_TOKENS) | (c == ""), F.lit(None).cast("double")).otherwise(
        F.regexp_replace(c, ",", "").try_cast("double")
    )


def null_tokens_to_null(c: Column) -> Column:
    return F.when(c.isin(*MEAL_NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


__all__ = [
    "SENTINEL_CODES",
    "MEAL_NULL_TOKENS",
    "recode_sentinel",
    "recode_sentinels",
    "numeric_columns",
    "yes_no_flag",
    "strip_spreadsheet_wrapper",
    "is_school_key",
    "parse_count",
    "null_tokens_to_null",
]
