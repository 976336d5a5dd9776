"""Profiling aggregates: shapes, missing cells, duplicates, frequencies,
summary statistics, correlations and the numbers behind distribution charts.

Each operator is one or two aggregates with partial (map-side) aggregation;
results are small tables, one row per column, category or bin.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.numeric import safe_ratio
from prepkit.operators.quantiles import exact_quantiles


def table_shape(df: DataFrame, stage: str, columns: int | None = None) -> DataFrame:
    """(stage, rows, columns) of one table."""
    ncols = len(df.columns) if columns is None else columns
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(stage).alias("stage"), "rows", F.lit(ncols).cast("int").alias("columns"))


def missing_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, missing, share, rank): NULL cells per column, largest first."""
    cols = cols or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("missing"))
                      for i, c in enumerate(cols)])
    long = wide.select("__rows", F.explode(cells).alias("cell")).select("__rows", "cell.*")
    w = Window.orderBy(F.col("missing").desc(), F.col("column").asc())
    return long.select(
        "column", "missing", safe_ratio("missing", "__rows").alias("share"),
        F.row_number().over(w).cast("int").alias("rank"))


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """(rows, distinct_rows, duplicate_rows, repeated_ids) in one chain.

    Distinct rows are grouped per key, so the key statistics come from the
    same shuffle; no join is needed.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(key).agg(F.sum("copies").alias("rows"),
                                       F.count(F.lit(1)).alias("distinct_rows"))
    out = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col("distinct_rows") > 1).cast("bigint").alias("repeated_ids"))
    return out.select("rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"), "repeated_ids")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, count, rank) over non-NULL values, largest first, ties by value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col(col).asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """(label, code, count, percent, baseline_accuracy) per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    whole = Window.partitionBy()
    total = F.sum("count").over(whole)
    percent = F.round(F.lit(100.0) * F.col("count") / total, 1)
    return (counts.withColumn("code", (F.row_number().over(Window.orderBy(label)) - 1).cast("int"))
                  .withColumn("percent", percent)
                  .withColumn("baseline_accuracy", F.max("percent").over(whole))
                  .select(label, "code", "count", "percent", "baseline_accuracy"))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, count, mean, std, min, q25, q50, q75, max) with exact quartiles."""
    spark = df.sparkSession
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x), F.avg(x), F.stddev_samp(x), F.min(x), F.max(x)]
    row = df.agg(*aggs).collect()[0]
    qs = {(q.column, q.p): q.value for q in exact_quantiles(df, cols, [0.25, 0.5, 0.75])}
    rows = []
    for i, c in enumerate(cols):
        n, mean, std, lo, hi = row[5 * i: 5 * i + 5]
        std = std if n is not None and n >= 2 and std is not None and not math.isnan(std) else None
        rows.append((c, int(n), mean, std, lo, qs[(c, 0.25)], qs[(c, 0.5)], qs[(c, 0.75)], hi))
    return spark.createDataFrame(rows, "column string, count bigint, mean double, std double, "
                                       "min double, q25 double, q50 double, q75 double, max double")


def correlation_matrix(df: DataFrame, cols: list[str], digits: int | None = 2) -> DataFrame:
    """(a, b, r): Pearson r over rows where both are present; NULL if constant.

    One aggregate of the centred co-moments of every pair (``regr_sxy`` and
    friends skip rows with a NULL on either side).  The diagonal and both
    orders of each pair are emitted from the same numbers, so r(a, b) equals
    r(b, a) exactly.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
            k = len(pairs)
            aggs += [F.regr_sxy(ya, xb).alias(f"sxy{k}"), F.regr_sxx(ya, xb).alias(f"sxx{k}"),
                     F.regr_syy(ya, xb).alias(f"syy{k}"), F.regr_count(ya, xb).alias(f"n{k}")]
            pairs.append((a, b, k))
    wide = df.agg(*aggs)
    cells = []
    for a, b, k in pairs:
        den = F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}"))
        # least/greatest skip NULLs, so clamp only where r is defined.
        r = F.when((F.col(f"n{k}") >= 2) & (den > 0),
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"sxy{k}") / den)))
        r = F.round(r, digits) if digits is not None else r
        cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r")))
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def histogram(df: DataFrame, col: str, bins: int = 15) -> DataFrame:
    """(bin, low, high, count): equal-width bins from min to max, empty bins kept.

    Bin i covers [lo + i w, lo + (i + 1) w); the last also holds the maximum.
    A zero range is widened by 0.5 each side.  No rows without values.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    st = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    if st["lo"] is None:
        return spark.createDataFrame([], "bin int, low double, high double, count bigint")
    lo, hi = st["lo"], st["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    idx = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("low"),
                         (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("high"))
    return (edges.join(F.broadcast(counts), "bin", "left")
                 .select("bin", "low", "high", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def kernel_density(df: DataFrame, col: str, points: int = 200, bins: int = 15) -> DataFrame:
    """(point, x, density, expected_count): Gaussian KDE on an even grid.

    Bandwidth s * n^(-1/5) (Scott's rule, s the sample standard deviation).
    Values are first counted per distinct value (map-side); each distinct
    value then generates its kernel term for every grid point (a
    parameter-sized literal list, so no join) and the terms are summed per
    point with partial aggregation, leaving 200 rows per task.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                F.min(x).alias("lo"), F.max(x).alias("hi")).collect()[0]
    n, s = st["n"], st["s"]
    empty = spark.createDataFrame([], "point int, x double, density double, expected_count double")
    if n is None or n < 2 or s is None or s == 0 or math.isnan(s):
        return empty
    lo, hi = st["lo"], st["hi"]
    h = s * n ** (-1.0 / 5.0)
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    norm = n * h * math.sqrt(2.0 * math.pi)
    per_value = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    points_arr = F.array(*[F.struct(F.lit(i).alias("point"), F.lit(g).alias("x")) for i, g in enumerate(grid)])
    kernel = F.col("c") * F.exp(F.lit(-0.5) * F.pow((F.col("g.x") - F.col("v")) / F.lit(h), 2))
    sums = (per_value.select("v", "c", F.explode(points_arr).alias("g"))
                     .groupBy(F.col("g.point").alias("point"), F.col("g.x").alias("x"))
                     .agg(F.sum(kernel).alias("k")))
    scale = n * (hi - lo) / bins
    return sums.select("point", "x", (F.col("k") / F.lit(norm)).alias("density"),
                       (F.col("k") / F.lit(norm) * F.lit(scale)).alias("expected_count"))


def box_stats(df: DataFrame, col: str, stage: str, k: float = 1.5) -> DataFrame:
    """(stage, q1, median, q3, whisker_low, whisker_high, beyond) of one column."""
    spark = df.sparkSession
    qs = {q.p: q.value for q in exact_quantiles(df, [col], [0.25, 0.5, 0.75])}
    q1, med, q3 = qs[0.25], qs[0.5], qs[0.75]
    schema = ("stage string, q1 double, median double, q3 double, whisker_low double, "
              "whisker_high double, beyond bigint")
    if q1 is None:
        return spark.createDataFrame([(stage, None, None, None, None, None, 0)], schema)
    lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    x = F.col(col).cast("double")
    inside = (x >= F.lit(lower)) & (x <= F.lit(upper))
    return df.agg(
        F.lit(stage).alias("stage"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
        F.lit(q3).alias("q3"), F.min(F.when(inside, x)).alias("whisker_low"),
        F.max(F.when(inside, x)).alias("whisker_high"),
        F.count_if((x < F.lit(lower)) | (x > F.lit(upper))).alias("beyond"))


def min_max_mean(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    """{column: (min, max, mean)} in one aggregate."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x), F.max(x), F.avg(x)]
    row = df.agg(*aggs).collect()[0]
    return {c: tuple(row[3 * i: 3 * i + 3]) for i, c in enumerate(cols)}
