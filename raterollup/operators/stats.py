"""Pairwise-complete Pearson correlation matrices and least squares, in one aggregation each.

All use the co-moment aggregates ``regr_count/regr_sxx/regr_syy/regr_sxy``,
which skip a row when either value is NULL – exactly pairwise-complete
semantics. Non-finite values are turned into NULL first. Unlike ``corr``,
nothing divides by a zero variance: such a correlation is NULL.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raterollup.functions.ratios import null_if_infinite, ratio
from raterollup.operators.storage import cut_lineage


def _finite(name: str) -> Column:
    return null_if_infinite(F.col(name).cast("double"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long matrix (var_x, var_y, r, n): every ordered pair incl. the diagonal, in column order.

    Each row is stacked in place into one (pair, x, y) row per unordered pair
    and the co-moments are aggregated by pair: the partial aggregate holds one
    small buffer per pair, so every task sends at most p(p+1)/2 rows to the
    shuffle whatever the input size, and the generated code stays compact.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    finite = df.selectExpr(*[f"{_finite_sql(c)} AS _v{k}" for k, c in enumerate(columns)])
    items = ", ".join(f"{i}, {j}, _v{i}, _v{j}" for i, j in pairs)
    stacked = finite.selectExpr(f"stack({len(pairs)}, {items}) AS (_i, _j, _x, _y)")
    moments = stacked.groupBy("_i", "_j").agg(
        F.expr("regr_count(_y, _x) AS n"),
        F.expr("regr_sxx(_y, _x) AS sxx"),
        F.expr("regr_syy(_y, _x) AS syy"),
        F.expr("regr_sxy(_y, _x) AS sxy"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    defined = (n >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(defined, F.when(F.col("_i") == F.col("_j"), F.lit(1.0)).otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    cells = moments.select("_i", "_j", r.alias("r"), n.alias("n"))
    # Mirror the upper triangle (a one-row-per-pair table) into the full matrix.
    mirrored = cells.select(
        F.explode(
            F.array(
                F.struct(F.col("_i").alias("_xi"), F.col("_j").alias("_yi")),
                F.struct(F.col("_j").alias("_xi"), F.col("_i").alias("_yi")),
            )
        ).alias("_p"),
        "r",
        "n",
    ).select("_p._xi", "_p._yi", "r", "n").dropDuplicates(["_xi", "_yi"])
    names = F.array(*[F.lit(c) for c in columns])
    return mirrored.select(
        F.element_at(names, F.col("_xi") + 1).alias("var_x"),
        F.element_at(names, F.col("_yi") + 1).alias("var_y"),
        "r",
        "n",
        "_xi",
        "_yi",
    )


def _finite_sql(name: str) -> str:
    v = f"nanvl(CAST(`{name}` AS DOUBLE), CAST(NULL AS DOUBLE))"
    return f"(CASE WHEN abs({v}) = CAST('Infinity' AS DOUBLE) THEN CAST(NULL AS DOUBLE) ELSE {v} END)"


def wide_matrix(long: DataFrame, columns: list[str]) -> DataFrame:
    """The matrix as a table with a ``variable`` column and one column per variable."""
    return (
        long.groupBy(F.col("var_x").alias("variable"), "_xi")
        .pivot("var_y", columns)
        .agg(F.first("r"))
        .orderBy("_xi")
        .drop("_xi")
    )


def least_squares(df: DataFrame, y: str, x: str) -> DataFrame:
    """OLS fit of ``y`` on ``x`` over rows where both are finite; one row of estimates and fit statistics."""
    fy, fx = _finite(y), _finite(x)
    s = df.agg(
        F.regr_count(fy, fx).alias("n"),
        F.regr_sxx(fy, fx).alias("sxx"),
        F.regr_syy(fy, fx).alias("syy"),
        F.regr_sxy(fy, fx).alias("sxy"),
        F.regr_avgx(fy, fx).alias("mx"),
        F.regr_avgy(fy, fx).alias("my"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    sxx, syy, sxy = F.col("sxx"), F.col("syy"), F.col("sxy")
    fit = (n >= 2) & (sxx > 0)
    slope = F.when(fit, sxy / sxx)
    intercept = F.when(fit, F.col("my") - (sxy / sxx) * F.col("mx"))
    r2 = F.when(fit & (syy > 0), (sxy * sxy) / (sxx * syy))
    sse = F.greatest(syy - (sxy * sxy) / sxx, F.lit(0.0))
    resid = F.when(fit & (n >= 3), F.sqrt(sse / (n - F.lit(2))))
    s1 = s.select(
        n.alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
        resid.alias("residual_se"),
        F.when(fit & (n >= 3), resid / F.sqrt(sxx)).alias("slope_se"),
        F.when(fit & (n >= 3), resid * F.sqrt(F.lit(1.0) / n + (F.col("mx") * F.col("mx")) / sxx)).alias("intercept_se"),
    )
    return s1.select(
        "*",
        F.when(F.col("slope_se").isNotNull(), ratio(F.col("slope"), F.col("slope_se"))).alias("slope_t"),
        F.when(F.col("intercept_se").isNotNull(), ratio(F.col("intercept"), F.col("intercept_se"))).alias("intercept_t"),
    )


#: A factor counts as a combination of others when less than this share of its variance is its own.
NOT_UNIQUE = 1e-11


def joint_least_squares(df: DataFrame, y: str, factors: list[str]) -> DataFrame:
    """OLS fit of ``y`` on all ``factors`` together, a row per term: estimate, its error and t, n and r2.

    Only rows where everything is finite count. One aggregation finds the means and
    co-moments, and a handful of numbers come to the Spark driver for the solution. It
    works on factors divided by their spread, so their units don't matter. If the
    estimates aren't unique, only ``term`` and ``n`` are given.
    """
    names = [y, *factors]
    rows = df.select(*[_finite(c).alias(f"v{k}") for k, c in enumerate(names)]).dropna()
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    found = rows.agg(
        F.count("*").alias("n"), *[F.avg(f"v{k}").alias(f"mean{k}") for k in range(len(names))],
        *[F.expr(f"regr_sxy(v{i}, v{j})").alias(f"s{i}_{j}") for i, j in pairs],
    ).first()
    n, terms = found["n"], ["intercept", *factors]
    means, moments = np.array([found[f"mean{k}"] for k in range(len(names))], float), np.zeros((len(names), len(names)))
    for i, j in pairs:
        moments[i, j] = moments[j, i] = found[f"s{i}_{j}"] or 0.0
    syy, sxy, sxx, spread = moments[0, 0], moments[0, 1:], moments[1:, 1:], np.sqrt(np.diag(moments)[1:])
    values = [(None, None, None)] * len(terms)
    r2 = None
    if n > len(factors) and (spread > 0).all() and np.linalg.eigvalsh(sxx / np.outer(spread, spread))[0] > NOT_UNIQUE:
        inverse = np.linalg.inv(sxx / np.outer(spread, spread)) / np.outer(spread, spread)
        slopes = inverse @ sxy
        rest = syy - slopes @ sxy
        sse = rest if rest > 1e-14 * syy else 0.0  # a perfect fit leaves only rounding errors
        estimates = np.append(means[0] - slopes @ means[1:], slopes)
        scale = np.append(1 / n + means[1:] @ inverse @ means[1:], np.diag(inverse))
        free = n - len(terms)
        errors = np.sqrt(sse / free * scale).tolist() if free > 0 else [None] * len(terms)
        values = [(b, e, b / e if e else None) for b, e in zip(estimates.tolist(), errors)]
        r2 = float(1 - sse / syy) if syy > 0 else None
    out = [(term, *value, n, r2) for term, value in zip(terms, values)]
    return df.sparkSession.createDataFrame(out, "term string, estimate double, std_error double, t double, n bigint, r2 double")


def false_discovery_rates(df: DataFrame, p: str, name: str) -> DataFrame:
    """Adds ``name``: the smallest share of false finds at which a row counts as one, by Benjamini and Hochberg.

    Different p-values are counted and put in order over many partitions. Ranks and the
    minimum over all larger p-values are found within partitions first, then a row per
    partition carries them on.
    """
    values = cut_lineage(df.groupBy(F.col(p).alias("_p")).agg(F.count("*").alias("_n")).orderBy("_p").withColumn("_part", F.spark_partition_id()))
    smaller = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    larger = Window.orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    own = Window.partitionBy("_part").orderBy("_p")
    parts = values.groupBy("_part").agg(F.sum("_n").alias("_own"))
    parts = parts.select("_part", F.coalesce(F.sum("_own").over(smaller), F.lit(0)).alias("_before"), F.sum("_own").over(Window.partitionBy()).alias("_all"))
    ranked = values.join(F.broadcast(parts), "_part").withColumn("_rate", F.col("_all") * F.col("_p") / (F.col("_before") + F.sum("_n").over(own)))
    after = ranked.groupBy("_part").agg(F.min("_rate").alias("_least")).select("_part", F.min("_least").over(larger).alias("_after"))
    falling = Window.partitionBy("_part").orderBy(F.desc("_p")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.min("_rate").over(falling)  # a frame that ends at the last row would be read anew for every row
    rates = ranked.withColumn("_here", here).join(F.broadcast(after), "_part").select("_p", F.least("_here", "_after", F.lit(1.0)).alias(name))
    return df.join(rates, F.col(p) == F.col("_p")).drop("_p")
