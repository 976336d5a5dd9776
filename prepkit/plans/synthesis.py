"""Synthetic-data and fault-injection jobs on the employee table.

They build test inputs of any size from the real tables: faults planted
into the clean rows (exact counts, reproducible for a seed), targets
re-drawn from a known linear or logistic law, or a whole synthetic table
as large as the extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import synth as SY
from prepkit.operators.lookup import lookup
from prepkit.plans import employee as E

SEED = 42


def inject_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank exactly floor(0.06 n) cells of Age, YearsExperience, MonthlySalary, Department."""
    clean = E.clean_rows(spark, tables_dir)
    return SY.inject_nulls(clean, ["Age", "YearsExperience", "MonthlySalary", "Department"], 0.06, SEED)


def inject_case_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case City on exactly floor(0.055 n) clean rows."""
    clean = E.clean_rows(spark, tables_dir)
    return SY.inject_case_noise(clean, "City", int(clean.count() * 0.055), SEED)


def inject_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append exact copies of floor(n / 60) clean rows."""
    clean = E.clean_rows(spark, tables_dir)
    return SY.inject_duplicates(clean, clean.count() // 60, SEED)


def inject_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiply the salary of max(1, floor(n / 100)) clean rows by 4.5."""
    clean = E.clean_rows(spark, tables_dir)
    return SY.inject_outliers(clean, "MonthlySalary", max(1, clean.count() // 100), 4.5, SEED)


def add_linear_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary re-drawn as 32000 + 950 exp + 2200 score + offset + N(0, 4000), floor 20000.

    Equal rows have noise of their own each.
    """
    clean = SY.number_copies(E.clean_rows(spark, tables_dir), "__copy")
    offsets = E.table(spark, tables_dir, "department_offsets")
    with_off = lookup(clean, "Department", offsets, "Department", "salary_offset", out="__offset")
    out = SY.add_linear_target(with_off, "MonthlySalary", 32000.0,
                               {"YearsExperience": 950.0, "PerformanceScore": 2200.0}, 4000.0, 20000.0,
                               SEED, [*E.ALL_COLUMNS, "__copy"], offset_col="__offset")
    return out.select(*E.ALL_COLUMNS)


def add_logistic_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attrition re-drawn with log-odds -1.3 - 0.65 (score - 3) - 0.09 (exp - 8) + N(0, 0.65).

    Equal rows have draws of their own each.
    """
    clean = SY.number_copies(E.clean_rows(spark, tables_dir), "__copy")
    base = clean.withColumn("__s", F.col("PerformanceScore") - 3).withColumn("__e", F.col("YearsExperience") - 8)
    out = SY.add_logistic_label(base, "Attrition", -1.3, {"__s": -0.65, "__e": -0.09}, 0.65, SEED,
                                [*E.ALL_COLUMNS, "__copy"])
    return out.select(*E.ALL_COLUMNS)


def synthesize_employee_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A synthetic employee table as large as the extract, with its categories.

    Ages are uniform integers 21-59 (upper bound exclusive 60), experience
    uniform 0-34, performance 1-5, salary normal around the extract's mean
    and spread (floor 20000); department and city are uniform over the
    clean categories; attrition is 22% Yes, 78% No.
    """
    clean = E.clean_rows(spark, tables_dir)
    st = clean.agg(F.count(F.lit(1)).alias("n"), F.avg("MonthlySalary").alias("mu"),
                   F.stddev_samp("MonthlySalary").alias("sd")).collect()[0]
    depts = [r[0] for r in clean.select("Department").distinct().orderBy("Department").collect()]
    cities = [r[0] for r in clean.select("City").distinct().orderBy("City").collect()]
    gen = SY.generate_table(
        spark, int(st["n"]), SEED, start_id=1001,
        uniform_ints={"Age": (21, 60), "YearsExperience": (0, 35), "PerformanceScore": (1, 6)},
        normals={"MonthlySalary": (st["mu"] or 0.0, st["sd"] or 0.0)},
        categories={"Gender": ["Female", "Male"], "Department": depts, "City": cities},
        weighted={"Attrition": [("Yes", 0.22), ("No", 0.78)]})
    return gen.select(
        F.col("ID").alias("EmployeeID"), F.col("Age").cast("double"), "Gender", "Department", "City",
        F.col("YearsExperience").cast("double"),
        F.greatest(F.lit(20000.0), F.round("MonthlySalary", 2)).alias("MonthlySalary"),
        F.col("PerformanceScore").cast("int"), "Attrition")
