"""Typed scans.

A scan declares its schema instead of inferring it, so a file whose columns
cannot be read as the declared types fails the job rather than silently
returning rows of another shape.  NaN is turned into SQL NULL on the way in,
making NULL the only missing value downstream (aggregates would otherwise
count NaN as a value, and as the largest one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.session import table_path

EMPLOYEE_SCHEMA = T.StructType([
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Department", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("YearsExperience", T.DoubleType()),
    T.StructField("MonthlySalary", T.DoubleType()),
    T.StructField("PerformanceScore", T.IntegerType()),
    T.StructField("Attrition", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
])
EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEE_SCHEMA.fields]
NUMERIC_MISSING_COLUMNS = ["Age", "YearsExperience", "MonthlySalary"]

CLASSIFIER_SCORES_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("actual", T.IntegerType()),
    T.StructField("predicted", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])
REGRESSOR_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("EmployeeID", T.LongType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
])
MODEL_CATALOG_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("declared_order", T.IntegerType()),
    T.StructField("params", T.StringType()),
])
MODEL_WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])
DEPARTMENT_OFFSETS_SCHEMA = T.StructType([
    T.StructField("Department", T.StringType()),
    T.StructField("salary_offset", T.DoubleType()),
    T.StructField("cost_center", T.StringType()),
])

SCHEMAS = {
    "employee_records": EMPLOYEE_SCHEMA,
    "classifier_scores": CLASSIFIER_SCORES_SCHEMA,
    "regressor_predictions": REGRESSOR_PREDICTIONS_SCHEMA,
    "model_catalog": MODEL_CATALOG_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
    "department_offsets": DEPARTMENT_OFFSETS_SCHEMA,
}


def nan_to_null(df: DataFrame, cols=None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def _check_schema(df: DataFrame, schema: T.StructType, path: str) -> None:
    got = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in got:
            raise ValueError(f"{path}: column {field.name} is missing")
        if got[field.name] != field.dataType:
            raise ValueError(
                f"{path}: column {field.name} has type {got[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan a table with a declared schema.

    For Parquet the file's own schema is checked against the declared one
    before any row is read (a mismatch raises); for text formats the schema
    is imposed and malformed records fail the job (``mode=FAILFAST``).
    The declared column order is applied.
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "parquet":
        df = reader.parquet(path)
        if schema is not None:
            _check_schema(df, schema, path)
            df = df.select(*[f.name for f in schema.fields])
        return df
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("mode", "FAILFAST").format(fmt).load(path)


def read_named_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of Parquet tables, schema checked."""
    return read_table(spark, table_path(tables_dir, name), SCHEMAS.get(name))


def read_employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw employee extract with its declared schema, NaN turned into NULL."""
    df = read_named_table(spark, tables_dir, "employee_records")
    return nan_to_null(df, NUMERIC_MISSING_COLUMNS)
