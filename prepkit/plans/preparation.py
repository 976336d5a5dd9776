"""Preparation jobs: encoding, scaling and the two model-ready tables.

The scaled table one-hot encodes every department and city and min-max
scales the four numeric columns; the model-ready table leaves out the first
category of each group (as linear models need) and keeps values unscaled.
Both are written as CSV with one ``Dept_<key>`` / ``City_<key>`` column per
indicator, and a metrics report of the run is written as JSON.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.operators import clean as C
from prepkit.operators import encode as EN
from prepkit.operators import scale as SC
from prepkit.operators.models import numbers
from prepkit.plans import employee as E
from prepkit.session import new_work_dir, session_setting
from prepkit.sources.sinks import read_csv, write_csv, write_json_report
from prepkit.sources.tables import EMPLOYEE_SCHEMA

PREPARED_ORDER = ["EmployeeID", "extracted_at", "Age", "Gender", "YearsExperience",
                  "MonthlySalary", "PerformanceScore", "Attrition", "Dept_indicators",
                  "City_indicators"]
#: The scalar features, and the array column that holds the indicators.
SCALARS = ["Age", "Gender", "YearsExperience", "MonthlySalary", "PerformanceScore", "Attrition"]
INDICATORS = "indicators"


@dataclass
class Prepared:
    run: C.CleanRun
    codes: dict
    categories: dict
    specs: list  # [(prefix, keys)] of the indicator maps, keys in code-point order
    base: DataFrame  # encoded and scaled, source Department and City still present
    ranges: dict | None
    scaled: bool

    @property
    def table(self) -> DataFrame:
        """Map form: PREPARED_ORDER columns."""
        out = self.base
        for (col, _), (prefix, keys) in zip(E.ONE_HOT, self.specs):
            out = out.withColumn(f"{prefix}_indicators", EN.indicator_map(col, keys))
        return out.select(*PREPARED_ORDER)

    @property
    def indicator_names(self) -> list[str]:
        return EN.indicator_columns(self.specs)

    @property
    def feature_columns(self) -> list[str]:
        """Names of the written columns without key and load time, in order."""
        return SCALARS + self.indicator_names

    @property
    def compact(self) -> DataFrame:
        """``base`` with all indicators in one array column, so that no category's text becomes a column name."""
        return self.base.withColumn(INDICATORS, F.concat(
            *[EN.indicators(col, keys) for (col, _), (_, keys) in zip(E.ONE_HOT, self.specs)]))

    def flat(self) -> DataFrame:
        """Written form: one INT column per indicator.  Names may differ in case only, so pick columns by position."""
        return self.compact.select(*PREPARED_ORDER[:-2], *[
            F.get(INDICATORS, F.lit(i)).alias(name) for i, name in enumerate(self.indicator_names)])


def prepare(spark: SparkSession, tables_dir: str, scaled: bool) -> Prepared:
    """Clean, label-encode, one-hot encode and (optionally) scale the extract."""
    run = E.clean_run(spark, tables_dir)
    return encode(run, run.clean, scaled)


def encode(run: C.CleanRun, clean: DataFrame, scaled: bool) -> Prepared:
    """Encode and (optionally) scale the clean rows of a run; other columns of ``clean`` are carried along."""
    cats = EN.fit_categories(clean, E.BINARY_COLUMNS + [c for c, _ in E.ONE_HOT])
    codes = {c: cats[c] for c in E.BINARY_COLUMNS}
    base = EN.label_encode(clean, codes)
    specs = [(p, cats[c] if scaled else cats[c][1:]) for c, p in E.ONE_HOT]
    ranges = None
    if scaled:
        ranges = SC.fit_minmax(clean, E.NUMERIC_COLUMNS)
        base = SC.apply_minmax(base, ranges)
    return Prepared(run, codes, cats, specs, base, ranges, scaled)


def _flat_schema(prep: Prepared) -> T.StructType:
    """Schema to read the written form by position; indicators are named by their place."""
    ptype = T.DoubleType() if prep.scaled else T.IntegerType()
    fields = [T.StructField("EmployeeID", T.LongType()), T.StructField("extracted_at", T.TimestampType()),
              T.StructField("Age", T.DoubleType()), T.StructField("Gender", T.IntegerType()),
              T.StructField("YearsExperience", T.DoubleType()), T.StructField("MonthlySalary", T.DoubleType()),
              T.StructField("PerformanceScore", ptype), T.StructField("Attrition", T.IntegerType())]
    fields += [T.StructField(f"i{i}", T.IntegerType()) for i in range(len(prep.indicator_names))]
    return T.StructType(fields)


def metrics_report(spark: SparkSession, prep: Prepared) -> DataFrame:
    """(section, subject, metric, value, text) statistics of a preparation run."""
    run = prep.run
    raw_rows = run.raw.count()
    f = run.fences
    classes = prep.codes["Attrition"]
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(C.outside(E.CAP_COLUMN, f)).alias("outliers")]
    aggs += [F.count_if(F.col("Attrition") == F.lit(v)).alias(f"c{i}") for i, v in enumerate(classes)]
    st = run.imputed.agg(*aggs).collect()[0]
    clean_rows = st["rows"]
    columns = len(PREPARED_ORDER) - 4 + len(prep.indicator_names)
    rows = [("shape", "raw", "rows", float(raw_rows), None),
            ("shape", "raw", "duplicates", float(raw_rows - clean_rows), None),
            ("shape", "clean", "rows", float(clean_rows), None),
            ("shape", "clean", "columns", float(columns), None)]
    for c in E.MEDIAN_COLUMNS:
        rows.append(("impute", c, "missing_before", float(run.missing_before[c]), None))
        rows.append(("impute", c, "fill", run.medians[c], None))
    for c in E.MODE_COLUMNS:
        rows.append(("impute", c, "missing_before", float(run.missing_before[c]), None))
        rows.append(("impute", c, "fill", None, run.modes[c][0]))
    for name, v in (("q1", f.q1), ("q3", f.q3), ("lower", f.lower), ("upper", f.upper)):
        rows.append(("outliers", E.CAP_COLUMN, name, v, None))
    rows.append(("outliers", E.CAP_COLUMN, "count", float(st["outliers"]), None))
    best = None
    for i, v in enumerate(classes):
        count = st[f"c{i}"]
        pct = _round_half_up(100.0 * count / clean_rows, 1) if clean_rows else None
        rows.append(("balance", v, "count", float(count), None))
        rows.append(("balance", v, "percent", pct, None))
        best = pct if best is None or (pct is not None and pct > best) else best
    rows.append(("balance", E.LABEL, "baseline_accuracy", best, None))
    return spark.createDataFrame(
        rows, "section string, subject string, metric string, value double, text string")


def _round_half_up(x: float, digits: int) -> float:
    from decimal import Decimal, ROUND_HALF_UP
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def _write_prepared(spark: SparkSession, prep: Prepared, job: str) -> DataFrame:
    """Write the flat CSV and the metrics report; return the table read back."""
    out = new_work_dir(spark, job)
    with session_setting(spark, "spark.sql.caseSensitive", "true"):
        write_csv(prep.flat(), f"{out}/table")
    write_json_report(metrics_report(spark, prep), f"{out}/metrics")
    back = read_csv(spark, f"{out}/table", _flat_schema(prep))
    places = iter(back.columns[len(PREPARED_ORDER) - 2:])
    maps = [EN.keyed(F.array(*[next(places) for _ in keys]), keys).alias(f"{prefix}_indicators")
            for prefix, keys in prep.specs]
    return back.select(*PREPARED_ORDER[:-2], *maps)


def prepare_scaled_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully one-hot encoded, min-max scaled table, written as CSV (read back)."""
    return _write_prepared(spark, prepare(spark, tables_dir, scaled=True), "prepare_scaled")


def prepare_model_ready_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unscaled table with the first category of each group dropped, written as CSV."""
    return _write_prepared(spark, prepare(spark, tables_dir, scaled=False), "prepare_model_ready")


def preparation_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning and encoding statistics as one long table, written as JSON."""
    prep = prepare(spark, tables_dir, scaled=False)
    report = metrics_report(spark, prep)
    out = new_work_dir(spark, "preparation_metrics_report")
    write_json_report(report, out)
    return report


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and Attrition of the clean rows as 0-based codes in sorted order."""
    clean = E.clean_rows(spark, tables_dir)
    codes = EN.fit_categories(clean, E.BINARY_COLUMNS)
    return EN.label_encode(clean, codes).select(*E.ROW_ID, "Gender", "Attrition")


def label_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value-to-code table of Gender, Attrition, Department and City."""
    clean = E.clean_rows(spark, tables_dir)
    return EN.label_mapping(clean, E.BINARY_COLUMNS + [c for c, _ in E.ONE_HOT])


def _one_hot_job(spark: SparkSession, tables_dir: str, drop_first: bool) -> DataFrame:
    run = E.clean_run(spark, tables_dir)
    base = run.normalized
    cats = EN.fit_categories(base, [c for c, _ in E.ONE_HOT])
    return EN.one_hot(base, E.ONE_HOT, cats, drop_first=drop_first).select(
        *E.ROW_ID, "Dept_indicators", "City_indicators")


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department and City indicator maps before imputation, all categories kept."""
    return _one_hot_job(spark, tables_dir, drop_first=False)


def one_hot_drop_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`one_hot_encode` without the first sorted category of each column."""
    return _one_hot_job(spark, tables_dir, drop_first=True)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four numeric columns of the clean rows scaled to 0-1 over all rows."""
    clean = E.clean_rows(spark, tables_dir)
    return SC.minmax_scale(clean, E.NUMERIC_COLUMNS).select(*E.ROW_ID, *E.NUMERIC_COLUMNS)


def holdout_flags(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    """Add ``is_test``: the row's EmployeeID occurs in the held-out score table.

    The held-out IDs grow with the data, so they are joined by key; AQE turns
    the join into a broadcast only when the runtime size is small enough.
    """
    ids = E.table(spark, tables_dir, "classifier_scores").select("EmployeeID").distinct() \
           .withColumn("is_test", F.lit(True))
    return df.join(ids, "EmployeeID", "left").withColumn(
        "is_test", F.coalesce(F.col("is_test"), F.lit(False)))


def minmax_scale_fit_on_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges learned on training rows only, applied to training and test rows."""
    clean = holdout_flags(spark, tables_dir, E.clean_rows(spark, tables_dir))
    ranges = SC.fit_minmax(clean.where(~F.col("is_test")), E.NUMERIC_COLUMNS)
    return SC.apply_minmax(clean, ranges).select(*E.ROW_ID, "is_test", *E.NUMERIC_COLUMNS)


def assemble(prep: Prepared, label: str) -> DataFrame:
    """(EmployeeID, extracted_at, label, features, feature_names) of a prepared table."""
    names = [c for c in prep.feature_columns if c != label]
    return prep.compact.select(
        *E.ROW_ID, F.col(label).alias("label"), numbers(prep.compact, [c for c in SCALARS if c != label] + [INDICATORS])
        .alias("features"), F.lit(names).alias("feature_names"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model-ready column but key, load time and Attrition in one array."""
    prep = prepare(spark, tables_dir, scaled=False)
    return assemble(prep, E.LABEL)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-ready table without its key and load-time columns."""
    prep = prepare(spark, tables_dir, scaled=False)
    return prep.table.drop(*E.ROW_ID)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First rows of the scaled table by key and load time, rounded to 3 decimals."""
    prep = prepare(spark, tables_dir, scaled=True)
    order = [F.col(c).asc() for c in ["EmployeeID", "extracted_at", "Age", "Gender", "YearsExperience",
                                      "MonthlySalary", "PerformanceScore", "Attrition"]]
    head = prep.base.select(*PREPARED_ORDER[:-2]).orderBy(*order).limit(n)
    from pyspark.sql import Window
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "EmployeeID", "extracted_at", F.round("Age", 3).alias("Age"), "Gender",
        F.round("YearsExperience", 3).alias("YearsExperience"),
        F.round("MonthlySalary", 3).alias("MonthlySalary"),
        F.round("PerformanceScore", 3).alias("PerformanceScore"), "Attrition")


def export_csv_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saves the raw extract as a CSV snapshot and returns it as read back from there.

    Text keeps its padding, quotes and line breaks; only an empty string may come back as NULL.
    """
    path = write_csv(E.raw_rows(spark, tables_dir), new_work_dir(spark, "export_csv_snapshot"))
    return read_csv(spark, path, EMPLOYEE_SCHEMA)
