"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c, lower=None, upper=None) -> Column:
    """Clamp to [lower, upper]; NULL stays NULL (unlike ``least(greatest())``)."""
    c = _col(c)
    out = c
    if lower is not None and upper is not None:
        out = F.when(c < lower, F.lit(lower)).when(c > upper, F.lit(upper)).otherwise(c)
    elif lower is not None:
        out = F.when(c < lower, F.lit(lower)).otherwise(c)
    elif upper is not None:
        out = F.when(c > upper, F.lit(upper)).otherwise(c)
    return out


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero (``F.round`` semantics), for report columns only."""
    return F.round(_col(c), digits)


def safe_ratio(num, den) -> Column:
    """num / den as double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
