"""Models and splits checked against NumPy solutions and brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.operators import knn as KNN
from prepkit.operators import synth as SY


def _table(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    x1 = rng.integers(0, 10, n) / 9.0
    x2 = rng.random(n).round(3)
    c = rng.integers(0, 3, n)
    z = -0.5 + 2.0 * x1 - 1.5 * x2 + 0.8 * (c == 1)
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = [(int(i), float(a), float(b), int(cc == 1), int(cc == 2), int(t), float(3 + 2 * a - b + rng.normal()))
            for i, (a, b, cc, t) in enumerate(zip(x1, x2, c, y))]
    df = spark.createDataFrame(rows, "id bigint, x1 double, x2 double, c1 int, c2 int, y int, t double")
    return df, np.column_stack([x1, x2, c == 1, c == 2]).astype(float), y, np.array([r[-1] for r in rows])


def _brute_knn(train, test, k):
    out = {}
    for tid, tx, _ in test:
        d = sorted((float(((np.array(tx) - np.array(x)) ** 2).sum()), i, y) for i, x, y in train)
        out[tid] = sum(y for _, _, y in d[:k]) / min(k, len(d))
    return out


@pytest.mark.parametrize("n_train", [5, 60, 3000])
def test_knn_matches_brute_force(spark, n_train):
    rng = np.random.default_rng(n_train)
    def rows(n, start):
        out = []
        for i in range(n):
            num = [float(v) for v in np.round(rng.random(2) * 4) / 4]  # coarse lattice: many ties
            cat = [int(v) for v in (rng.integers(0, 3) == np.arange(1, 3))]
            out.append((start + i, num + cat, int(rng.integers(0, 2))))
        return out
    train, test = rows(n_train, 0), rows(40, 10 ** 6)
    schema = "id bigint, a double, b double, c1 int, c2 int, y int"
    tdf = spark.createDataFrame([(i, *x, y) for i, x, y in train], schema)
    qdf = spark.createDataFrame([(i, *x, y) for i, x, y in test], schema)
    got = {r.id: r.score for r in KNN.knn_scores(tdf, qdf, ["id"], ["a", "b"], ["c1", "c2"], "y", k=7).collect()}
    assert got == pytest.approx(_brute_knn(train, test, 7))


def test_knn_searches_the_neighbouring_blocks(spark, monkeypatch):
    monkeypatch.setattr(KNN, "BLOCK_ROWS", 90)
    rng = np.random.default_rng(3)
    points = [(i, *rng.random(2).round(2).tolist(), int(rng.integers(0, 2)), int(rng.integers(0, 2))) for i in range(1200)]
    # Many equal rows, more than a block holds, and test rows of a kind that no training row has.
    points += [(i, 0.5, 0.5, 1, i % 2) for i in range(1200, 1600)]
    test = points[::9] + [(i, 0.1, 0.9, 2, 0) for i in range(2000, 2150)]
    train = [p for p in points if p[0] % 9]
    df = [spark.createDataFrame([(i, a, b, [int(c == 1), int(c == 2)], y) for i, a, b, c, y in rows],
                                "id bigint, a double, b double, marks array<int>, y int") for rows in (train, test)]
    got = {r.id: r.score for r in KNN.knn_scores(*df, ["id"], ["a", "b"], ["marks"], "y", k=7).collect()}
    as_numbers = [[(i, [a, b, c == 1, c == 2], y) for i, a, b, c, y in rows] for rows in (train, test)]
    assert got == pytest.approx(_brute_knn(*[[(i, [float(v) for v in x], y) for i, x, y in rows] for rows in as_numbers], 7))


def test_knn_scores_each_of_the_test_rows_that_share_an_id(spark):
    train = spark.createDataFrame([(i, float(i), 0, int(i >= 5)) for i in range(10)], "id bigint, a double, c int, y int")
    test = spark.createDataFrame([(7, 0.0, 0, 0), (7, 9.0, 0, 1)], train.schema)
    got = KNN.knn_scores(train, test, ["id"], ["a"], ["c"], "y", k=3)
    assert sorted((r.id, r.actual, r.score) for r in got.collect()) == [(7, 0, 0.0), (7, 1, 1.0)]


def test_injections_are_exact(spark):
    df = spark.range(500).select("id", (F.col("id") * 1.5).alias("x"), F.lit("Town").alias("city"))
    nulls = SY.inject_nulls(df, ["x", "city"], 0.06, 42)
    assert nulls.where(F.col("x").isNull()).count() == 30
    assert nulls.where(F.col("city").isNull()).count() == 30
    assert SY.inject_case_noise(df, "city", 27, 42).where(F.col("city") == "town").count() == 27
    dup = SY.inject_duplicates(df, 8, 42)
    assert dup.count() == 508 and dup.distinct().count() == 500
    out = SY.inject_outliers(df, "x", 5, 4.5, 42)
    changed = out.join(df.withColumnRenamed("x", "x0"), ["id", "city"]).where(F.col("x") != F.col("x0"))
    assert changed.count() == 5
    assert changed.where(F.abs(F.col("x") - 4.5 * F.col("x0")) > 1e-9).count() == 0
