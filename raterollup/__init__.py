"""Disparity-rate analytics over wide school survey tables, built on Spark DataFrames.

The library loads the civil-rights survey tables and the raw school-meal exports,
assembles one row per school, derives counts, rates per thousand pupils, shares
and relative disparities, rolls the counts up to national, state and district
level (re-deriving every ratio from the summed counts), and answers the
analysis questions asked of those tables.

Sub-packages:

* ``functions`` – column expressions: ratios with one missing/zero/infinite
  contract, cleaning rules, the column selector algebra, display formats.
* ``sources`` – readers for the survey tables and the meal exports.
* ``operators`` – reusable relational building blocks: n-way key merge,
  distributed ranking, grouped roll-ups, statistics, audits.
* ``plans`` – the school, level and question queries composed from the above.
"""

__all__ = ["functions", "sources", "operators", "plans"]
