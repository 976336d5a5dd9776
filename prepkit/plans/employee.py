"""The employee table: its column roles and the shared cleaning run.

Every employee job starts from :func:`raw_rows` (the typed scan) or
:func:`clean_run` (deduplicate, normalise City, impute, cap salary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators.clean import CleanRun, clean_table
from prepkit.sources.tables import EMPLOYEE_COLUMNS, read_employee_records, read_named_table

KEY = "EmployeeID"
LOAD_TIME = "extracted_at"
ROW_ID = [KEY, LOAD_TIME]
TEXT_COLUMNS = ["City"]
MEDIAN_COLUMNS = ["Age", "YearsExperience", "MonthlySalary"]
MODE_COLUMNS = ["Department"]
CAP_COLUMN = "MonthlySalary"
NUMERIC_COLUMNS = ["Age", "YearsExperience", "MonthlySalary", "PerformanceScore"]
BINARY_COLUMNS = ["Gender", "Attrition"]
ONE_HOT = [("Department", "Dept"), ("City", "City")]
LABEL = "Attrition"
TARGET = "MonthlySalary"
ALL_COLUMNS = EMPLOYEE_COLUMNS


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw extract, typed, NaN as NULL."""
    return read_employee_records(spark, tables_dir)


def clean_run(spark: SparkSession, tables_dir: str) -> CleanRun:
    """Run the cleaning steps on the raw extract and keep every fitted value."""
    return clean_table(raw_rows(spark, tables_dir), TEXT_COLUMNS, MEDIAN_COLUMNS,
                       MODE_COLUMNS, CAP_COLUMN)


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_run(spark, tables_dir).clean


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_named_table(spark, tables_dir, name)
