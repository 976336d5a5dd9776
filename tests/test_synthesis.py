"""Draws of equal rows, and exact choices among many of them."""

import pytest
from pyspark.sql import functions as F

from prepkit.operators import synth as SY
from prepkit.operators.running import in_ranges, running_sums, with_rank
from prepkit.plans import synthesis
from prepkit.session import table_path


def test_equal_rows_are_hit_one_by_one(spark):
    df = spark.range(900).select(F.when(F.col("id") < 800, 1.0).otherwise(F.col("id").cast("double")).alias("x"), F.lit("Town").alias("city"))
    results = [SY.inject_nulls(df.repartition(n), ["x", "city"], 0.1, 42).cache() for n in (1, 5)]
    assert results[0].where("x is null").count() == results[0].where("city is null").count() == 90
    assert 1 < 100 - results[0].where("x > 1").count() < 30  # Expected: 10 of the 100 rows that don't repeat.
    assert results[0].exceptAll(results[1]).isEmpty()
    assert SY.inject_duplicates(df, 2000, 1).count() == 1800
    assert SY.inject_duplicates(df, 0, 1).count() == 900


@pytest.mark.parametrize("sent", [0, 100])
def test_only_repeated_rows_are_moved_to_number_copies(spark, monkeypatch, sent):
    monkeypatch.setattr(SY, "SENT_HASHES", sent)
    df = spark.range(600).select(F.greatest("id", F.lit(50)).alias("x"))
    numbered = SY.number_copies(df)
    assert sorted(r["__copy"] for r in numbered.where("x = 50").collect()) == list(range(51))
    assert numbered.where("x > 50 and __copy = 0").count() == 549
    if sent:
        # Unique rows stay where they are: no sort-merge join and no sort of the table.
        plan = numbered._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftAnti" in plan and "strategy=broadcast" in plan


@pytest.mark.parametrize("k", [1, 7, 4999, 5000])
def test_exactly_k_rows_for_every_seed(spark, k):
    df = spark.range(5000)
    flags = SY.pick_flags(df, k, {"a": "1", "b": "2"})
    got = df.agg(F.count_if(flags["a"]).alias("a"), F.count_if(flags["b"]).alias("b"), F.count_if(flags["a"] & flags["b"]).alias("both")).first()
    assert (got["a"], got["b"]) == (k, k) and (k > 7 or got["both"] < k)


@pytest.mark.parametrize("job, column", [("add_linear_target", "MonthlySalary"), ("add_logistic_label", "Attrition")])
def test_equal_records_get_their_own_noise(spark, data_root, tmp_path, job, column):
    one = spark.read.parquet(table_path(f"{data_root}/sf0.001", "employee_records")).where("City = initcap(City) and Age is not null").limit(1)
    # Made up for the test: spellings that are equal once they are cleaned.
    spaces = F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.repeat(F.lit(" "), i))
    one.withColumn("space", F.explode(spaces)).withColumn("City", F.concat("City", "space")).drop("space") \
        .write.parquet(table_path(str(tmp_path), "employee_records"))
    spark.read.parquet(table_path(f"{data_root}/sf0.001", "department_offsets")).write.parquet(table_path(str(tmp_path), "department_offsets"))
    out = getattr(synthesis, job)(spark, str(tmp_path))
    assert out.count() == 40 and out.select(column).distinct().count() == (40 if column == "MonthlySalary" else 2)


def test_running_sums_cross_partitions(spark):
    df = spark.range(2000).select((F.col("id") % 2).alias("g"), F.col("id").alias("at"), (F.col("id") % 5).alias("x"))
    got = running_sums(in_ranges(df.repartition(8), ["g"], "at"), ["g"], "at", ["x"]).collect()
    for g in (0, 1):
        rows, total = sorted((r for r in got if r["g"] == g), key=lambda r: r["at"]), 0
        for r, after in zip(rows, [*rows[1:], None]):
            assert r["x_before"] == total and (r["following"] and r["following"]["at"]) == (after and after["at"])
            total += r["x"]
    ranks = with_rank(df.select("g", F.lit(1).alias("same")), ["g"], ["same"], "rank").groupBy("g").agg(
        F.count_distinct("rank").alias("n"), F.max("rank").alias("top")).collect()
    assert [(r["n"], r["top"]) for r in ranks] == [(1000, 999)] * 2


@pytest.mark.parametrize("job", ["inject_case_noise", "inject_nulls", "inject_outliers", "add_logistic_label", "add_linear_target"])
def test_unique_rows_are_not_moved_to_draw_for_them(spark, data_root, job):
    plan = getattr(synthesis, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution()
    assert "LeftAnti" in plan.optimizedPlan().toString()
    numbering = plan.executedPlan().toString().split("LeftAnti")[0]
    assert "SortMergeJoin" not in numbering and "BroadcastHashJoin" in numbering
