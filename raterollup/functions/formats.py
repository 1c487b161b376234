"""Display formats applied only at export time; stored tables keep raw doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raterollup.functions.ratios import null_if_infinite


def thousands(c: Column, digits: int = 0) -> Column:
    """'12,345' (digits=0) or '1,234.5' (digits=1); NULL and infinities -> NULL."""
    return F.format_number(null_if_infinite(c), digits)


def percent(c: Column, digits: int = 1) -> Column:
    """Share as percent text: 0.045 -> '4.5%'; NULL and infinities -> NULL."""
    v = null_if_infinite(c)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_number(v * F.lit(100.0), digits), F.lit("%"))
    )
