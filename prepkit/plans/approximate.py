"""Approximate statistics for tables too large for exact answers.

Each states its error: ``percentile_approx`` with accuracy 10,000 has a
rank error of at most n / 10,000 (0.01% of n), and ``approx_count_distinct``
with a relative standard deviation of 0.5% stays within 3% with
overwhelming probability.  All are single partially aggregated passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.text import normalize_text
from prepkit.operators import clean as C
from prepkit.plans import employee as E

PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
ACCURACY = 10000


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw salary quantiles with rank error at most n / 10,000."""
    raw = E.raw_rows(spark, tables_dir)
    arr = raw.agg(F.percentile_approx("MonthlySalary", PROBS, ACCURACY).alias("q"))
    cells = F.array(*[F.struct(F.lit(p).alias("p"), F.element_at("q", i + 1).alias("value"))
                      for i, p in enumerate(PROBS)])
    return arr.select(F.explode(cells).alias("c")).select(
        F.col("c.p").alias("p"), F.col("c.value").alias("value"))


def approx_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences of the imputed salary from approximate quartiles, counts exact given them."""
    run = E.clean_run(spark, tables_dir)
    x = F.col(E.CAP_COLUMN)
    q = run.imputed.agg(F.percentile_approx(x, [0.25, 0.75], ACCURACY).alias("q")).collect()[0]["q"]
    if q is None:
        q1 = q3 = None
    else:
        q1, q3 = q
    f = C.Fences(q1, q3)
    if q1 is None:
        return spark.createDataFrame([(None, None, None, None, None, 0, 0)],
                                     "q1 double, q3 double, iqr double, lower double, upper double, "
                                     "outliers_low bigint, outliers_high bigint")
    return run.imputed.agg(
        F.lit(q1).alias("q1"), F.lit(q3).alias("q3"), F.lit(f.iqr).alias("iqr"),
        F.lit(f.lower).alias("lower"), F.lit(f.upper).alias("upper"),
        F.count_if(x < F.lit(f.lower)).alias("outliers_low"),
        F.count_if(x > F.lit(f.upper)).alias("outliers_high"))


def approx_distinct_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised city: exact rows and an estimate of distinct employees (0.5% rsd)."""
    raw = E.raw_rows(spark, tables_dir)
    return raw.groupBy(normalize_text("City").alias("City")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("EmployeeID", rsd=0.005).alias("distinct_employees"))
