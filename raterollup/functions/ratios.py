"""Ratios with one explicit contract for missing, zero-denominator and NaN values.

Spark runs with ANSI mode on, where ``x / 0`` raises. Survey analyses, however,
need the arithmetic of the original analysis: a positive count over zero pupils
is an infinite rate, ``0 / 0`` is missing, and NaN (from ``Inf - Inf``) must
never leak out, because Spark orders NaN above every number and a filter such
as ``rate > total`` would keep it.

``ratio(a, b)``:

* NULL if ``a`` or ``b`` is NULL (or NaN);
* ``b == 0``: ``+Infinity`` for ``a > 0``, ``-Infinity`` for ``a < 0``, NULL for ``a == 0``;
* otherwise ``a / b``, with a NaN result turned into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def null_double() -> Column:
    return F.lit(None).cast("double")


def no_nan(c: Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(c.cast("double"), null_double())


def ratio(a: Column, b: Column) -> Column:
    a, b = a.cast("double"), b.cast("double")
    return no_nan(F.when(b == 0, a * F.lit(INF)).otherwise(F.try_divide(a, b)))  # 0 * Infinity is NaN


def per_thousand(a: Column, b: Column) -> Column:
    """Rate per 1,000: ``1000 * ratio(a, b)``."""
    return ratio(a, b) * F.lit(1000.0)


def null_if_pos_inf(c: Column) -> Column:
    """``+Infinity`` becomes NULL (``-Infinity`` and finite values are kept)."""
    return F.when(c == F.lit(INF), null_double()).otherwise(c)


def null_if_infinite(c: Column) -> Column:
    """Both infinities and NaN become NULL."""
    c = no_nan(c)
    return F.when(F.abs(c) == F.lit(INF), null_double()).otherwise(c)


def sum0(c: Column) -> Column:
    """NULL-skipping sum that is 0 when every input is NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


# SQL-text twins of the expressions above. Plans that derive dozens of columns
# pass these to ``selectExpr`` so a whole projection is built in one JVM call
# instead of one call per operator node; the semantics are identical.

INF_SQL = "CAST('Infinity' AS DOUBLE)"
NULL_DOUBLE_SQL = "CAST(NULL AS DOUBLE)"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ratio_sql(a: str, b: str) -> str:
    a, b = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    return f"nanvl(CASE WHEN {b} = 0 THEN {a} * {INF_SQL} ELSE try_divide({a}, {b}) END, {NULL_DOUBLE_SQL})"


def per_thousand_sql(a: str, b: str) -> str:
    return f"({ratio_sql(a, b)} * 1000.0D)"


def relative_gap_sql(x: str, base: str) -> str:
    """Relative disparity ``(x - base) / base`` under the ratio contract."""
    return ratio_sql(f"(CAST({x} AS DOUBLE) - CAST({base} AS DOUBLE))", base)


def sum0_sql(x: str) -> str:
    return f"coalesce(sum({x}), 0.0D)"
