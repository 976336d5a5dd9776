"""Profiling jobs: data-quality counts, distributions and before/after reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepkit.functions.text import is_lowercase
from prepkit.operators import clean as C
from prepkit.operators import profile as P
from prepkit.operators.quantiles import quantiles_frame
from prepkit.plans import employee as E
from prepkit.plans.preparation import PREPARED_ORDER, prepare
from prepkit.session import new_work_dir


def profile_raw_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(metric, subject, value): shape, missing cells, duplicates, lower-case cities."""
    raw = E.raw_rows(spark, tables_dir)
    cols = raw.columns
    st = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_lowercase("City")).alias("lower"),
                 *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    dup = P.duplicate_count(raw, E.KEY).collect()[0]
    rows = [("rows", "table", st["rows"]), ("columns", "table", len(cols)),
            ("duplicate_rows", "table", dup["duplicate_rows"])]
    rows += [("missing", c, st[f"m{i}"]) for i, c in enumerate(cols)]
    rows.append(("lowercase_city", "City", st["lower"]))
    return spark.createDataFrame(rows, "metric string, subject string, value bigint")


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns at each stage: raw, deduplicated, model-ready, scaled."""
    raw = E.raw_rows(spark, tables_dir)
    ready = prepare(spark, tables_dir, scaled=False)
    n_raw = raw.count()
    n_dedup = ready.run.deduplicated.count()
    ready_cols = len(PREPARED_ORDER) - 4 + len(ready.indicator_names)
    scaled_cols = len(PREPARED_ORDER) - 4 + sum(len(ready.categories[c]) for c, _ in E.ONE_HOT)
    rows = [("raw", n_raw, len(raw.columns)), ("deduplicated", n_dedup, len(raw.columns)),
            ("model_ready", n_dedup, ready_cols), ("scaled", n_dedup, scaled_cols)]
    return spark.createDataFrame(rows, "stage string, rows bigint, columns int")


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(column, missing, share, rank) of the raw extract, largest first."""
    return P.missing_counts(E.raw_rows(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, duplicate rows and IDs on more than one distinct row."""
    return P.duplicate_count(E.raw_rows(spark, tables_dir), E.KEY)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and rank of each raw Department value, NULL left out."""
    return P.value_counts(E.raw_rows(spark, tables_dir), "Department")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each attrition class after cleaning and the majority baseline."""
    return P.class_balance(E.clean_rows(spark, tables_dir), E.LABEL)


def exact_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles of the numeric columns of the deduplicated rows.

    These columns are written once, so that the passes over them don't repeat the deduplication.
    """
    numeric = C.deduplicate(E.raw_rows(spark, tables_dir)).select(*E.NUMERIC_COLUMNS)
    folder = new_work_dir(spark, "deduplicated")
    numeric.write.parquet(folder)
    return quantiles_frame(spark.read.schema(numeric.schema).parquet(folder), E.NUMERIC_COLUMNS, [0.25, 0.5, 0.75])


def column_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent raw value of each text column after deduplication."""
    dedup = C.deduplicate(E.raw_rows(spark, tables_dir))
    return C.mode_frame(dedup, ["Department", "Gender", "Attrition", "City"])


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the clean numerics."""
    return P.describe(E.clean_rows(spark, tables_dir), E.NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of clean numeric columns, 2 decimals."""
    return P.correlation_matrix(E.clean_rows(spark, tables_dir), E.NUMERIC_COLUMNS)


def histogram_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15 equal-width bins of raw monthly salary, empty bins kept."""
    return P.histogram(E.raw_rows(spark, tables_dir), "MonthlySalary", 15)


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian KDE of raw monthly salary on 200 points, scaled to the histogram."""
    return P.kernel_density(E.raw_rows(spark, tables_dir), "MonthlySalary", 200, 15)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of salary before (imputed) and after capping."""
    run = E.clean_run(spark, tables_dir)
    return P.box_stats(run.imputed, E.CAP_COLUMN, "before").unionByName(
        P.box_stats(run.clean, E.CAP_COLUMN, "after"))


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per imputed column before and after imputation, with a total."""
    run = E.clean_run(spark, tables_dir)
    cols = ["Age", "Department", "YearsExperience", "MonthlySalary"]
    after = C.missing_cells(run.clean, cols)
    rows = [(c, run.missing_before[c], after[c]) for c in cols]
    rows.append(("total", sum(r[1] for r in rows), sum(r[2] for r in rows)))
    return spark.createDataFrame(rows, "column string, missing_before bigint, missing_after bigint")


def scaling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and mean of each scaled feature before and after scaling, 2 decimals."""
    prep = prepare(spark, tables_dir, scaled=True)
    before = P.min_max_mean(prep.run.clean, E.NUMERIC_COLUMNS)
    after = P.min_max_mean(prep.base, E.NUMERIC_COLUMNS)
    rows = [(c, *before[c], *after[c]) for c in E.NUMERIC_COLUMNS]
    df = spark.createDataFrame(rows, "column string, min_before double, max_before double, "
                                     "mean_before double, min_after double, max_after double, "
                                     "mean_after double")
    return df.select("column", *[F.round(c, 2).alias(c) for c in df.columns[1:]])


def issue_sample(spark: SparkSession, tables_dir: str, each: int = 2) -> DataFrame:
    """A few raw rows showing the data problems, then ordinary rows, at most 3 * each.

    Only the first ``each`` rows per reason are needed, so every reason is a
    top-k (``TakeOrderedAndProject``), never a sort of the whole table.
    """
    raw = E.raw_rows(spark, tables_dir)
    keys = ["EmployeeID", "extracted_at"]
    order = [F.col(c).asc_nulls_first() for c in keys + [c for c in E.ALL_COLUMNS if c not in keys]]
    reasons = [("missing_age", F.col("Age").isNull()), ("lowercase_city", is_lowercase("City")),
               ("first_rows", F.lit(True))]
    # Each reason's own first positions; a position taken by an earlier
    # reason is dropped later, not refilled.
    parts = [raw.where(cond).orderBy(*order).limit(each)
                .withColumn("priority", F.lit(i)).withColumn("reason", F.lit(name))
             for i, (name, cond) in enumerate(reasons)]
    cand = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # Exact copies are separate positions: number copies within their group.
    copy_w = Window.partitionBy(*E.ALL_COLUMNS, "priority").orderBy("priority")
    cand = cand.withColumn("copy", F.row_number().over(copy_w))
    first = Window.partitionBy(*E.ALL_COLUMNS, "copy").orderBy("priority")
    cand = cand.withColumn("first_priority", F.min("priority").over(first)) \
               .where(F.col("priority") == F.col("first_priority"))
    return cand.orderBy("priority", *order, "copy").select("reason", *E.ALL_COLUMNS)
