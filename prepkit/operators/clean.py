"""Cleaning operators: deduplication, text normalisation, imputation, capping.

Fitting operators (medians, modes, fences) run one aggregate each and bring
back only the fitted values, which later steps apply as literals.  Applying
a lazy one-row aggregate instead would re-run the upstream plan at every
step of the chain.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.numeric import clamp
from prepkit.functions.text import normalize_text
from prepkit.operators.quantiles import quantile_map
from prepkit.session import new_work_dir


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of each row equal in every column (NULL equal to NULL).

    A hash aggregate on all columns: copies collapse on the map side before
    the shuffle, so even a group of copies holding a large share of the
    table costs one row per task.
    """
    return df.dropDuplicates()


def normalize_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip Unicode white space and title-case each run of letters."""
    return df.withColumns({c: normalize_text(c) for c in cols})


def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for even counts)."""
    qm = quantile_map(df, cols, [0.5])
    return {c: qm[(c, 0.5)] for c in cols}


def mode_frame(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mode, count): most frequent non-null value, smallest on a tie.

    Columns are stacked into (column, value) pairs and counted in one
    partially aggregated shuffle; a hot value collapses on the map side.
    Columns with no value still get a row, with a NULL mode.
    """
    spark = df.sparkSession
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    counts = (df.select(F.explode(cells).alias("cell")).select("cell.*")
                .where(F.col("value").isNotNull())
                .groupBy("column", "value").count())
    w = Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value").asc())
    best = (counts.withColumn("rn", F.row_number().over(w)).where("rn = 1")
                  .select("column", F.col("value").alias("mode"), "count"))
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    return names.join(best, "column", "left")


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, tuple[str | None, int]]:
    """{column: (mode, count)} as in :func:`mode_frame`."""
    rows = mode_frame(df, cols).collect()
    return {r["column"]: (r["mode"], r["count"] or 0) for r in rows}


def missing_cells(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """NULL cells per column in one aggregate."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0]
    return {c: int(row[c]) for c in cols}


def impute(df: DataFrame, fills: dict) -> DataFrame:
    """Fill NULLs with fitted values; numeric fills keep their fraction (double)."""
    out = {}
    for c, v in fills.items():
        if v is None:
            continue
        if isinstance(v, (int, float)):
            out[c] = F.coalesce(F.col(c).cast("double"), F.lit(float(v)))
        else:
            out[c] = F.coalesce(F.col(c), F.lit(v))
    return df.withColumns(out) if out else df


@dataclass(frozen=True)
class Fences:
    q1: float | None
    q3: float | None
    k: float = 1.5

    @property
    def iqr(self):
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self):
        return None if self.q1 is None else self.q1 - self.k * self.iqr

    @property
    def upper(self):
        return None if self.q3 is None else self.q3 + self.k * self.iqr


def fit_fences(df: DataFrame, col: str, k: float = 1.5) -> Fences:
    """Interquartile fences from exact Q1 and Q3 at position (n - 1) p."""
    qm = quantile_map(df, [col], [0.25, 0.75])
    return Fences(qm[(col, 0.25)], qm[(col, 0.75)], k)


def outside(col: str, fences: Fences):
    """Strictly below the lower or above the upper fence; NULL is never outside."""
    if fences.q1 is None:
        return F.lit(False)
    c = F.col(col)
    return F.coalesce((c < F.lit(fences.lower)) | (c > F.lit(fences.upper)), F.lit(False))


def cap(df: DataFrame, col: str, fences: Fences, out: str | None = None) -> DataFrame:
    """Clamp a column to the unrounded fences, keeping every row and NULLs."""
    if fences.q1 is None:
        return df.withColumn(out or col, F.col(col))
    return df.withColumn(out or col, clamp(col, fences.lower, fences.upper))


@dataclass
class CleanRun:
    """A cleaning run: its stages and every fitted value, for reports."""

    raw: DataFrame
    deduplicated: DataFrame
    normalized: DataFrame
    imputed: DataFrame
    clean: DataFrame
    medians: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    missing_before: dict = field(default_factory=dict)
    fences: Fences | None = None


def clean_table(raw: DataFrame, text_cols: list[str], median_cols: list[str],
                mode_cols: list[str], cap_col: str, k: float = 1.5) -> CleanRun:
    """Deduplicate, normalise text, impute medians and modes, cap one column.

    Order matters: deduplication runs before normalisation (rows differing
    only in spelling both stay), medians and modes are fitted on the
    deduplicated rows, and the fences on the imputed values.  The
    deduplicated rows are written once to the shared work folder, so the
    fits and every later action scan only the columns they need and none
    repeats the deduplication's shuffle.
    """
    spark = raw.sparkSession
    folder = new_work_dir(spark, "deduplicated")
    deduplicate(raw).write.parquet(folder)
    dedup = spark.read.schema(raw.schema).parquet(folder)
    missing_before = missing_cells(dedup, median_cols + mode_cols)
    medians = fit_medians(dedup, median_cols) if median_cols else {}
    modes = fit_modes(dedup, mode_cols) if mode_cols else {}
    normalized = normalize_columns(dedup, text_cols)
    fills = medians | {c: m for c, (m, _) in modes.items()}
    imputed = impute(normalized, fills)
    fences = fit_fences(imputed, cap_col, k)
    clean = cap(imputed, cap_col, fences)
    return CleanRun(raw, dedup, normalized, imputed, clean, medians, modes, missing_before, fences)
