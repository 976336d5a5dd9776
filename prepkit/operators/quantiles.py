"""Exact interpolated quantiles that scale past one task's memory.

``F.percentile`` is exact but merges every distinct value into one buffer
per group, which does not survive billions of distinct doubles, while
``percentile_approx`` is bounded but only approximate.  This operator uses
the second to get the answer of the first.  Linear interpolation at position
``(n - 1) p`` needs the values at two neighbouring ranks.  Each pass over the
table counts the values below and inside a bracket that holds both, and
takes approximate quantiles of those inside; two of them, safely to the left
and to the right, are the next and much narrower bracket.  When few different
values can be left inside, the last pass counts each of them.

No task sorts or holds a bracket's values, however skewed they are, and
only those few counts reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10000
#: Different values of a bracket that are brought to the driver at most, besides its ends.
KEPT_VALUES = 20_000


@dataclass(frozen=True)
class Quantile:
    column: str
    p: float
    value: float | None
    n: int


def _targets(n: int, p: float) -> tuple[int, int, float]:
    pos = (n - 1) * p
    r0 = int(math.floor(pos))
    r1 = min(r0 + 1, n - 1)
    return r0, r1, pos - r0


def _stacked(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per non-null cell: (ci, v) with ci the column's position."""
    cells = F.array(*[F.struct(F.lit(i).alias("ci"), F.col(c).cast("double").alias("v"))
                      for i, c in enumerate(cols)])
    return (df.select(F.explode(cells).alias("cell"))
              .select("cell.ci", "cell.v")
              .where(F.col("v").isNotNull()))


def _pick(df: DataFrame, cols: list[str], brackets: list[dict]) -> dict[int, dict[int, float]]:
    """Values at the requested ranks, for each bracket; {bracket id: {rank: value}}."""
    spark = df.sparkSession
    schema = T.StructType([
        T.StructField("bid", T.IntegerType()), T.StructField("ci", T.IntegerType()),
        T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
        T.StructField("r0", T.LongType()), T.StructField("r1", T.LongType()),
    ])
    rows = [(b["bid"], b["ci"], b["lo"], b["hi"], b["r0"], b["r1"]) for b in brackets]
    # One row per (column, probability): bounded by the caller's parameters.
    bdf = F.broadcast(spark.createDataFrame(rows, schema))
    cells = _stacked(df, cols).join(bdf, "ci")
    below = F.col("lo").isNotNull() & (F.col("v") < F.col("lo"))
    inside = (F.col("lo").isNull() | (F.col("v") >= F.col("lo"))) & \
             (F.col("hi").isNull() | (F.col("v") <= F.col("hi")))
    grouped = (cells.where(below | inside)
                    .select("bid", "r0", "r1", below.alias("below"),
                            F.when(below, F.lit(None).cast("double")).otherwise(F.col("v")).alias("v"))
                    .groupBy("bid", "r0", "r1", "below", "v").count())
    out: dict[int, dict[int, float]] = {b["bid"]: {} for b in brackets}
    end = dict.fromkeys(out, 0)
    for r in sorted(grouped.collect(), key=lambda r: (not r["below"], r["v"] or 0.0)):
        start, end[r["bid"]] = end[r["bid"]], end[r["bid"]] + r["count"]
        if not r["below"]:
            out[r["bid"]] |= {rank: r["v"] for rank in (r["r0"], r["r1"]) if start <= rank < end[r["bid"]]}
    return out


def _between(cols: list[str], bracket: dict) -> tuple[Column, Column]:
    """Whether a value comes up to the low end, and the values between the ends.

    Values equal to an end don't count as between, however many they are.
    """
    x = F.col(cols[bracket["ci"]]).cast("double")
    above = F.lit(True) if bracket["lo"] is None else x > F.lit(bracket["lo"])
    return ~above, F.when(above & (F.lit(True) if bracket["hi"] is None else x < F.lit(bracket["hi"])), x)


def _narrow(df: DataFrame, cols: list[str], brackets: list[dict], accuracy: int) -> None:
    """Moves the brackets' ends closer to their ranks; ``between`` is how many rows can then lie between them."""
    counts = df.agg(*[agg for b in brackets for upto, x in [_between(cols, b)] for agg in (F.count_if(upto), F.count(x))]).first()
    wanted = []
    for i, b in enumerate(brackets):
        before, b["between"] = counts[2 * i], counts[2 * i + 1]
        last = max(b["between"] - 1, 1)
        ends = [min(max((b["r0"] - before) / last - 4 / accuracy, 0.0), 1.0), min(max((b["r1"] - before) / last + 4 / accuracy, 0.0), 1.0)]
        if b["between"] > KEPT_VALUES:
            wanted.append((b, ends, F.percentile_approx(_between(cols, b)[1], ends, accuracy)))
    if wanted:
        points = df.agg(*[agg for _, _, agg in wanted]).first()
        for (b, (low, high), _), (lo, hi) in zip(wanted, points):
            b |= {"lo": lo if low > 0 else b["lo"], "hi": hi if high < 1 else b["hi"],
                  "between": int(b["between"] * (high - low + 2 / accuracy))}


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                    accuracy: int = DEFAULT_ACCURACY) -> list[Quantile]:
    """Quantiles interpolated at position (n - 1) p over non-null values; exact."""
    if not cols:
        return []
    # The first ends follow from the probabilities alone.
    margin = 4 / accuracy
    ends = [e for p in probs for e in (max(p - margin, 0.0), min(p + margin, 1.0))]
    values = [F.col(c).cast("double") for c in cols]
    first = df.agg(*[agg for x in values for agg in (F.count(x), F.percentile_approx(x, ends, accuracy))]).first()
    brackets, meta = [], []
    for i, c in enumerate(cols):
        n, points = first[2 * i], first[2 * i + 1]
        for j, p in enumerate(probs):
            if n == 0:
                meta.append((c, p, n, None))
                continue
            r0, r1, frac = _targets(n, p)
            meta.append((c, p, n, (len(brackets), r0, r1, frac)))
            # With few rows the next rank can lie further off than the margin.
            lo, hi = (None, None) if n <= KEPT_VALUES else (
                points[2 * j] if ends[2 * j] > 0 else None, points[2 * j + 1] if ends[2 * j + 1] < 1 else None)
            brackets.append({"bid": len(brackets), "ci": i, "lo": lo, "hi": hi, "r0": r0, "r1": r1,
                             "between": n if n <= KEPT_VALUES else int(n * (ends[2 * j + 1] - ends[2 * j] + 2 / accuracy))})
    while wide := [b for b in brackets if b["between"] > KEPT_VALUES]:
        _narrow(df, cols, wide, accuracy)
    picked = _pick(df, cols, brackets) if brackets else {}
    result = []
    for c, p, n, t in meta:
        if t is None:
            result.append(Quantile(c, p, None, n))
            continue
        bid, r0, r1, frac = t
        v0, v1 = picked[bid][r0], picked[bid][r1]
        value = v0 + frac * (v1 - v0) if frac else v0
        result.append(Quantile(c, p, value, n))
    return result


def quantile_map(df: DataFrame, cols: list[str], probs: list[float], **kw) -> dict:
    """{(column, p): value} form of :func:`exact_quantiles`."""
    return {(q.column, q.p): q.value for q in exact_quantiles(df, cols, probs, **kw)}


def quantiles_frame(df: DataFrame, cols: list[str], probs: list[float], **kw) -> DataFrame:
    """(column, p, value, n) rows of :func:`exact_quantiles` as a DataFrame."""
    rows = [(q.column, float(q.p), q.value, q.n) for q in exact_quantiles(df, cols, probs, **kw)]
    return df.sparkSession.createDataFrame(rows, "column string, p double, value double, n bigint")
