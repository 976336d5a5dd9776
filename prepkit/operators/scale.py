"""Min-max scaling with ranges fitted on all rows or on a subset (training rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """{column: (min, max)} in one aggregate."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x), F.max(x)]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[2 * i], row[2 * i + 1]) for i, c in enumerate(cols)}


def apply_minmax(df: DataFrame, ranges: dict[str, tuple]) -> DataFrame:
    """x' = (x - min) / (max - min) as double; a zero range divides by 1.

    So a constant column becomes 0 on the rows it was fitted on, and rows
    outside the fitted range fall outside 0-1.  NULL stays NULL.
    """
    out = {}
    for c, (lo, hi) in ranges.items():
        if lo is None:
            out[c] = F.col(c).cast("double")
            continue
        span = (hi - lo) if hi != lo else 1.0
        out[c] = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(span))
    return df.withColumns(out)


def minmax_scale(df: DataFrame, cols: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Scale ``cols`` with ranges from ``fit_on`` (default: the table itself)."""
    return apply_minmax(df, fit_minmax(fit_on if fit_on is not None else df, cols))
