"""Synthetic columns and fault injection, as distributed jobs.

Every random choice is a hash of a seed and the row's values, so results
are reproducible whatever the partitioning.  Faults hit the rows with the
smallest draws, one seed per column so the choices are independent; equal
rows are numbered first, so that each has its own draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.hashing import normal01, row_hash, uniform01
from prepkit.operators.running import with_rank
from prepkit.session import new_work_dir


#: Bits of the draws that one pass tells apart; it brings back a count for each of their values at most.
PASS_BITS = 16
#: Hashes of repeated rows that are sent to every task at most; more are joined by a shuffle.
SENT_HASHES = 2_000_000
_SIGN = -(2 ** 63)


def number_copies(df: DataFrame, out: str = "__copy") -> DataFrame:
    """Adds a number from 0 that tells equal rows apart, so that each can have a draw of its own.

    Of all rows only a hash is shuffled, once; only rows that repeat are moved and sorted, across tasks if they are many.
    """
    spark = df.sparkSession
    hashed = df.withColumn("__row", row_hash("copies", *df.columns))
    folder = new_work_dir(spark, "repeated")
    hashed.groupBy("__row").count().where("count > 1").select("__row").write.parquet(folder)
    repeated = spark.read.schema("__row long").parquet(folder)
    if repeated.count() <= SENT_HASHES:
        repeated = F.broadcast(repeated)
    single = hashed.join(repeated, "__row", "left_anti").withColumn(out, F.lit(0).cast("long"))
    several = with_rank(hashed.join(repeated, "__row", "left_semi"), ["__row"], ["__row"], out)
    return single.unionByName(several).drop("__row")


def pick_flags(df: DataFrame, k: int, seeds: dict[str, str]) -> dict[str, Column]:
    """For each name a condition that holds for exactly min(k, n) rows, those with the smallest draws of its seed.

    Rows must be distinct.  Every pass over ``df`` counts the draws of all seeds by their next bits and so narrows
    down each k-th draw; conditions then compare a row's draw with it.
    """
    draws = {name: row_hash(seed, *df.columns) for name, seed in seeds.items()}
    # Per name: the bits known so far, and how many of the rows that begin with them are to be taken.
    known, rest = {name: 0 for name in draws}, {name: k for name in draws}
    found: dict[str, Column] = {}
    for low in range(64 - PASS_BITS, -1, -PASS_BITS):
        open_ = [name for name in draws if name not in found]
        if not open_ or k <= 0:
            break
        parts = []
        for name in open_:
            place = draws[name].bitwiseXOR(F.lit(_SIGN))  # So that the smallest draw has the smallest bits.
            mine = F.shiftrightunsigned(F.shiftrightunsigned(place, low), PASS_BITS) == known[name]
            parts.append(F.when(mine, F.struct(F.lit(name).alias("name"), F.shiftrightunsigned(place, low).alias("bits"))))
        counts = df.select(F.explode(F.array_compact(F.array(*parts))).alias("part")).groupBy("part.name", "part.bits").count()
        rows = sorted(counts.collect(), key=lambda r: (r["bits"] < 0, r["bits"]))
        for name in open_:
            for r in (r for r in rows if r["name"] == name):
                known[name] = r["bits"]
                if rest[name] <= r["count"]:
                    break
                rest[name] -= r["count"]
            else:
                found[name] = F.lit(True)  # Fewer rows than asked for.
                continue
            if rest[name] == r["count"] or low == 0:
                last = ((r["bits"] + 1 << low) - 1) % 2 ** 64
                last = last - 2 ** 64 if last >= 2 ** 63 else last
                found[name] = draws[name] <= F.lit(last ^ _SIGN).cast("long")
    return {name: found.get(name, F.lit(False)) for name in draws}


def inject_nulls(df: DataFrame, cols: list[str], fraction: float, seed) -> DataFrame:
    """Blank exactly floor(fraction * n) cells of each column, chosen independently."""
    df = number_copies(df)
    flags = pick_flags(df, int(df.count() * fraction), {c: f"{seed}:null:{c}" for c in cols})
    return df.withColumns({c: F.when(flags[c], F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c in cols}).drop("__copy")


def inject_case_noise(df: DataFrame, col: str, k: int, seed) -> DataFrame:
    """Lower-case the text of exactly k rows."""
    df = number_copies(df)
    flag = pick_flags(df, k, {col: f"{seed}:case:{col}"})[col]
    return df.withColumn(col, F.when(flag, F.lower(col)).otherwise(F.col(col))).drop("__copy")


def inject_duplicates(df: DataFrame, k: int, seed) -> DataFrame:
    """Append one exact copy of each of k rows."""
    df = number_copies(df)
    flag = pick_flags(df, k, {"copied": f"{seed}:dup"})["copied"]
    return df.unionByName(df.where(flag)).drop("__copy")


def inject_outliers(df: DataFrame, col: str, k: int, factor: float, seed) -> DataFrame:
    """Multiply the value of exactly k rows by ``factor``; NULL stays NULL."""
    df = number_copies(df)
    flag = pick_flags(df, k, {col: f"{seed}:outlier:{col}"})[col]
    return df.withColumn(col, F.when(flag, F.col(col) * F.lit(factor)).otherwise(F.col(col))).drop("__copy")


def add_linear_target(df: DataFrame, out: str, intercept: float, weights: dict, noise_sd: float,
                      floor: float | None, seed, key_cols: list[str], offset_col: str | None = None,
                      digits: int = 2) -> DataFrame:
    """out = max(floor, round(intercept + sum(w * x) + offset + N(0, sd), digits))."""
    m = F.lit(float(intercept))
    for c, w in weights.items():
        m = m + F.lit(float(w)) * F.col(c)
    if offset_col:
        m = m + F.col(offset_col)
    y = F.round(m + F.lit(float(noise_sd)) * normal01(f"{seed}:target", *key_cols), digits)
    if floor is not None:
        y = F.greatest(F.lit(float(floor)), y)
    return df.withColumn(out, y)


def add_logistic_label(df: DataFrame, out: str, intercept: float, weights: dict, noise_sd: float,
                       seed, key_cols: list[str], yes="Yes", no="No") -> DataFrame:
    """Bernoulli label with log-odds intercept + sum(w * x) + N(0, sd)."""
    z = F.lit(float(intercept))
    for c, w in weights.items():
        z = z + F.lit(float(w)) * F.col(c)
    z = z + F.lit(float(noise_sd)) * normal01(f"{seed}:logit", *key_cols)
    u = uniform01(f"{seed}:draw", *key_cols)
    return df.withColumn(out, F.when(u < F.lit(1.0) / (F.lit(1.0) + F.exp(-z)), F.lit(yes)).otherwise(F.lit(no)))


def generate_table(spark, n: int, seed, start_id: int = 1, categories: dict | None = None,
                   uniform_ints: dict | None = None, normals: dict | None = None,
                   weighted: dict | None = None) -> DataFrame:
    """n rows with a sequential ID and independent synthetic columns.

    ``uniform_ints``: {col: (low, high_exclusive)}; ``normals``: {col: (mean, sd)};
    ``categories``: {col: [values]} drawn uniformly; ``weighted``:
    {col: [(value, weight), ...]}.  Draws hash the row ID, so any range of
    IDs can be generated independently on any cluster.
    """
    df = spark.range(start_id, start_id + n).withColumnRenamed("id", "ID")
    cols = {}
    for c, (lo, hi) in (uniform_ints or {}).items():
        cols[c] = (F.lit(lo) + F.floor(uniform01(f"{seed}:{c}", "ID") * F.lit(hi - lo))).cast("long")
    for c, (mu, sd) in (normals or {}).items():
        cols[c] = F.lit(float(mu)) + F.lit(float(sd)) * normal01(f"{seed}:{c}", "ID")
    for c, values in (categories or {}).items():
        idx = F.floor(uniform01(f"{seed}:{c}", "ID") * F.lit(len(values))).cast("int")
        cols[c] = F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)
    for c, pairs in (weighted or {}).items():
        total = float(sum(w for _, w in pairs))
        u = uniform01(f"{seed}:{c}", "ID") * F.lit(total)
        expr, acc = None, 0.0
        for v, w in pairs:
            acc += w
            expr = F.when(u < F.lit(acc), F.lit(v)) if expr is None else expr.when(u < F.lit(acc), F.lit(v))
        cols[c] = expr.otherwise(F.lit(pairs[-1][0]))
    return df.withColumns(cols)
