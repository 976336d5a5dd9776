"""Jobs on small tables built here: equal rows, odd names and text that CSV has to quote."""

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from prepkit.operators import encode, synth
from prepkit.plans import approximate, modeling, preparation, profiling
from prepkit.sources.tables import EMPLOYEE_SCHEMA


def employee(number, day=1, city="Oslo", age=30.0):
    return (number, age, "Female", "Sales", city, 3.0, 1000.5, 3, "No",
            datetime.datetime(2025, 1, day, 1, 2, 3, 45, tzinfo=datetime.timezone.utc))


@pytest.fixture
def extract(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, EMPLOYEE_SCHEMA).write.parquet(str(tmp_path / "employee_records.parquet"))
        return str(tmp_path)
    return write


def test_issue_sample_takes_an_employees_earliest_rows(spark, extract):
    rows = [employee(1, 9, age=20.0), employee(1, 3, age=50.0), employee(1, 6, age=40.0), employee(2, 1)]
    got = profiling.issue_sample(spark, extract(rows)).collect()
    assert [(r["reason"], r["EmployeeID"], r["Age"]) for r in got] == [("first_rows", 1, 50.0), ("first_rows", 1, 40.0)]


def test_csv_snapshot_keeps_text(spark, extract):
    cities = ["  padded \t", 'quo"te', "a,b", "line\nbreak", "carriage\r\nreturn", "Łódź", "back\\slash", "plain"]
    rows = [employee(i, city=c) for i, c in enumerate(cities)] + [employee(9, age=None)]
    folder = extract(rows)
    got = preparation.export_csv_snapshot(spark, folder).collect()
    assert Counter(got) == Counter(spark.read.parquet(f"{folder}/employee_records.parquet").collect())


def test_prepared_tables_keep_awkward_category_names(spark, extract):
    cities = ["St. Albans", "Line\nBreak", "Quo\"Te", "A,B", "Oslo"] * 6
    rows = [employee(i, 1 + i % 9, city, 20.0 + i % 13) for i, city in enumerate(cities)]
    rows = [(*r[:3], ("Sales", "sales", "HR")[r[0] % 3], *r[4:8], ("No", "Yes")[r[0] % 2], r[9]) for r in rows]
    folder = extract(rows)
    for job in (preparation.prepare_scaled_employees, preparation.prepare_model_ready_employees):
        first = job is preparation.prepare_model_ready_employees
        for r in job(spark, folder).collect():
            city, department = cities[r["EmployeeID"]], rows[r["EmployeeID"]][3]
            assert {k for k, v in r["City_indicators"].items() if v} == {city} - ({"A,B"} if first else set())
            assert {k for k, v in r["Dept_indicators"].items() if v} == {department} - ({"HR"} if first else set())
    assert modeling.knn_classify_stratified(spark, folder).count() == 6


def test_quantiles_of_an_empty_table_are_null(spark, extract):
    got = approximate.approx_salary_quantiles(spark, extract([])).collect()
    assert [r["value"] for r in got] == [None] * 7


def test_faults_are_planted_exactly_among_equal_rows(spark):
    df = spark.createDataFrame([("Oslo", 2.0)] * 300 + [("Rome", 3.0)] * 20, "city string, pay double")
    assert synth.inject_nulls(df, ["city", "pay"], 0.1, 1).select(F.count_if(F.col("city").isNull()), F.count_if(F.col("pay").isNull())).first() == (32, 32)
    assert synth.inject_case_noise(df, "city", 30, 1).where("city = lower(city)").count() == 30
    assert synth.inject_duplicates(df, 30, 1).count() == 350
    assert synth.inject_outliers(df, "pay", 30, 10.0, 1).where("pay > 10").count() == 30


def test_many_categories_can_be_encoded(spark):
    df = spark.range(10_001).select(F.concat(F.lit("c"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("city"))
    codes = encode.fit_categories(df, ["city"])
    assert encode.label_encode(df, codes).agg(F.countDistinct("city"), F.max("city")).first() == (10_001, 10_000)
