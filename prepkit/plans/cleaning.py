"""Cleaning jobs on the employee extract.

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.functions.text import is_lowercase, normalize_text
from prepkit.operators import clean as C
from prepkit.operators.lookup import lookup
from prepkit.plans import employee as E
from prepkit.session import new_work_dir


def read_employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw extract with its declared schema; NaN becomes NULL."""
    return E.raw_rows(spark, tables_dir)


def clean_employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated, City-normalised, imputed and salary-capped rows."""
    return E.clean_rows(spark, tables_dir)


def department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department after cleaning: records, mean capped salary, attrition rate."""
    clean = E.clean_rows(spark, tables_dir)
    return clean.groupBy("Department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("MonthlySalary").alias("mean_salary"),
        F.avg((F.col("Attrition") == "Yes").cast("double")).alias("attrition_rate"))


def attrition_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised city: records, attrition rate and mean capped salary.

    The city distribution is skewed (one city holds a large share); the
    grouping is partially aggregated on the map side, so the hot city costs
    one row per task in the shuffle.
    """
    clean = E.clean_rows(spark, tables_dir)
    return clean.groupBy("City").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg((F.col("Attrition") == "Yes").cast("double")).alias("attrition_rate"),
        F.avg("MonthlySalary").alias("mean_salary"))


def deduplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw row once (all ten columns, NULL equal to NULL)."""
    return C.deduplicate(E.raw_rows(spark, tables_dir))


def normalize_city_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with City stripped and title-cased per run of letters."""
    return C.normalize_columns(E.raw_rows(spark, tables_dir), ["City"])


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column, fill_value, filled) for the median-imputed columns."""
    run = E.clean_run(spark, tables_dir)
    rows = [(c, run.medians[c], run.missing_before[c]) for c in E.MEDIAN_COLUMNS]
    return spark.createDataFrame(rows, "column string, fill_value double, filled bigint")


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column, fill_value, filled) for the mode-imputed Department."""
    run = E.clean_run(spark, tables_dir)
    rows = [(c, run.modes[c][0], run.missing_before[c]) for c in E.MODE_COLUMNS]
    return spark.createDataFrame(rows, "column string, fill_value string, filled bigint")


def _fence_counts(df: DataFrame, col: str, fences: C.Fences) -> tuple[int, int]:
    if fences.q1 is None:
        return 0, 0
    x = F.col(col)
    row = df.agg(F.count_if(x < F.lit(fences.lower)), F.count_if(x > F.lit(fences.upper))).collect()[0]
    return int(row[0]), int(row[1])


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences of the imputed salary and the number of values outside them."""
    run = E.clean_run(spark, tables_dir)
    f = run.fences
    low, high = _fence_counts(run.imputed, E.CAP_COLUMN, f)
    return spark.createDataFrame(
        [(f.q1, f.q3, f.iqr, f.lower, f.upper, low, high)],
        "q1 double, q3 double, iqr double, lower double, upper double, "
        "outliers_low bigint, outliers_high bigint")


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed salary before and after clamping to the fences, per row."""
    run = E.clean_run(spark, tables_dir)
    before = run.imputed.select(*E.ROW_ID, F.col(E.CAP_COLUMN).alias("salary_before"))
    return C.cap(before, "salary_before", run.fences, out=E.CAP_COLUMN)


def salary_outliers_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: salaries outside the global fences, before capping."""
    run = E.clean_run(spark, tables_dir)
    f, x = run.fences, F.col(E.CAP_COLUMN)
    below = x < F.lit(f.lower) if f.q1 is not None else F.lit(False)
    above = x > F.lit(f.upper) if f.q1 is not None else F.lit(False)
    return (run.imputed.groupBy("Department")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if(below).alias("below"),
                    F.count_if(above).alias("above"))
               .withColumn("share", (F.col("below") + F.col("above")) / F.col("rows")))


def department_offset_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row with its department's salary offset; unknown departments fail."""
    clean = E.clean_rows(spark, tables_dir)
    offsets = E.table(spark, tables_dir, "department_offsets")
    return lookup(clean, "Department", offsets, "Department", "salary_offset").select(
        *E.ROW_ID, "Department", "salary_offset")


def top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-paid clean records with a total order (ties by key, time)."""
    clean = E.clean_rows(spark, tables_dir)
    order = [F.col("MonthlySalary").desc(), F.col("EmployeeID").asc(), F.col("extracted_at").asc()]
    top = clean.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "EmployeeID",
                      "extracted_at", "Department", "City", "MonthlySalary")


def filter_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose Age is missing."""
    return E.raw_rows(spark, tables_dir).where(F.col("Age").isNull())


def filter_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose City has a cased letter and no upper- or title-case letter."""
    return E.raw_rows(spark, tables_dir).where(is_lowercase("City"))


def flag_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw salary flagged when strictly outside the raw salaries' fences."""
    raw = E.raw_rows(spark, tables_dir)
    fences = C.fit_fences(raw, E.CAP_COLUMN)
    return raw.select(*E.ROW_ID, E.CAP_COLUMN, C.outside(E.CAP_COLUMN, fences).alias("is_outlier"))


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two extracts (before and from 2026-01-01 UTC) stacked, every row kept."""
    raw = E.raw_rows(spark, tables_dir)
    cut = F.lit("2026-01-01 00:00:00+00:00").cast("timestamp")
    a = raw.where(F.col("extracted_at") < cut)
    b = raw.where(~(F.col("extracted_at") < cut))
    return a.unionByName(b)


def distinct_city_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw City spelling after deduplication, its normalised form and rows."""
    dedup = C.deduplicate(E.raw_rows(spark, tables_dir))
    counts = dedup.groupBy(F.col("City").alias("raw_city")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_city", normalize_text("raw_city").alias("clean_city"), "rows")


def current_employee_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per employee: each column's newest known value, however late its record arrived.

    Where records of the same time disagree, the greatest value wins.
    """
    raw = C.normalize_columns(E.raw_rows(spark, tables_dir), E.TEXT_COLUMNS)
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct(E.LOAD_TIME, c)))[c].alias(c)
              for c in E.ALL_COLUMNS if c not in E.ROW_ID]
    return raw.groupBy(E.KEY).agg(*newest, F.max(E.LOAD_TIME).alias(E.LOAD_TIME)).select(*E.ALL_COLUMNS)


def quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that break a rule, with the offending columns as ``violations``.

    Accepted and quarantined rows are written as two tables, ``accepted`` and ``quarantined``, below one work folder;
    a missing value breaks no rule, as cleaning fills it.
    """
    def whole(col: str, least: int, most: int):
        return F.col(col).between(least, most) & (F.col(col) == F.floor(col))

    departments = E.table(spark, tables_dir, "department_offsets").select(F.col("Department").alias("_known")).distinct()
    rules = {
        "Age": whole("Age", 21, 59),
        "Gender": F.col("Gender").isin("Female", "Male"),
        "Department": F.col("_known").isNotNull() | F.col("Department").isNull(),
        "YearsExperience": whole("YearsExperience", 0, 35),
        "MonthlySalary": F.col("MonthlySalary") >= 20_000,
        "PerformanceScore": F.col("PerformanceScore").between(1, 5),
        "Attrition": F.col("Attrition").isin("No", "Yes"),
    }
    broken = F.array_compact(F.array(*[F.when(~rules[c], F.lit(c)) for c in E.ALL_COLUMNS if c in rules]))
    checked = E.raw_rows(spark, tables_dir).join(departments, F.col("Department") == F.col("_known"), "left") \
        .select(*E.ALL_COLUMNS, broken.alias("violations"))
    folder = new_work_dir(spark, "quarantine_invalid_records")
    checked.where(F.size("violations") == 0).drop("violations").write.parquet(f"{folder}/accepted")
    checked.where(F.size("violations") > 0).write.parquet(f"{folder}/quarantined")
    return spark.read.schema(checked.schema).parquet(f"{folder}/quarantined")
