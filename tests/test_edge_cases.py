"""Small hand-built inputs for the places where obvious Spark calls differ."""

import math

import pytest
from pyspark.sql import functions as F

from prepkit.functions.numeric import clamp
from prepkit.functions.text import is_lowercase, normalize_text
from prepkit.operators import clean as C
from prepkit.operators import profile as P
from prepkit.operators.quantiles import exact_quantiles


def test_interpolated_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    qs = {q.p: q.value for q in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])}
    assert qs == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_quantiles_match_numpy_on_many_values(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    vals = np.round(rng.lognormal(10, 0.5, 20000), 2)
    vals[::97] = vals[5]  # repeated values
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {q.p: q.value for q in exact_quantiles(df, ["x"], probs, accuracy=100)}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)


def test_quantiles_of_skewed_values_take_several_narrow_brackets(spark, monkeypatch):
    import numpy as np
    from prepkit.operators import quantiles
    monkeypatch.setattr(quantiles, "KEPT_VALUES", 20)
    rng = np.random.default_rng(9)
    vals = np.r_[np.exp(rng.normal(0, 60, 6000)), np.full(3000, 1.5), -np.exp(rng.normal(0, 60, 500))]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").repartition(3)
    probs = [0.0, 0.01, 0.05, 0.3, 0.5, 0.6667, 0.999, 1.0]
    got = [q.value for q in exact_quantiles(df, ["x"], probs, accuracy=200)]
    vals.sort()
    for p, value in zip(probs, got):
        at = (len(vals) - 1) * p
        low, high = vals[int(at)], vals[min(int(at) + 1, len(vals) - 1)]
        assert value == pytest.approx(low + (at - int(at)) * (high - low), rel=1e-12)


def test_all_null_and_empty_columns(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5])[0].value is None
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(empty, ["x"], [0.5])[0].value is None


def test_integer_column_median_keeps_fraction(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    med = C.fit_medians(df, ["x"])
    filled = C.impute(df, med).collect()
    assert sorted(r.x for r in filled) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_mode_ties_pick_smallest(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", "c", None, None, None]], "s string")
    assert C.fit_modes(df, ["s"]) == {"s": ("a", 2)}


def test_text_normalisation(spark):
    # Awkward city spellings made up for the test.
    df = spark.createDataFrame([("o'fallon",), ("winston-salem",), ("\tnew york\n",), (None,),
                                (" kirk-on-tarne ",), ("ØSTMARK",)], "c string")
    got = [r[0] for r in df.select(normalize_text("c")).collect()]
    assert got == ["O'Fallon", "Winston-Salem", "New York", None, "Kirk-On-Tarne", "Østmark"]


def test_lowercase_predicate(spark):
    df = spark.createDataFrame([("østmark",), (" port x",), ("  ",), ("O'varra",), (None,)], "c string")
    assert [r[0] for r in df.select(is_lowercase("c")).collect()] == [True, True, False, False, False]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(None,), (0.0,), (9.0,), (3.0,)], "x double")
    assert [r[0] for r in df.select(clamp("x", 1.0, 5.0)).collect()] == [None, 1.0, 5.0, 3.0]


def test_correlation_skips_nulls_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (None, 9.0, 5.0), (4.0, 4.0, 5.0)],
                               "a double, b double, c double")
    r = {(x.a, x.b): x.r for x in P.correlation_matrix(df, ["a", "b", "c"], digits=None).collect()}
    assert r[("a", "b")] == pytest.approx(0.928571, abs=1e-6)
    assert r[("a", "c")] is None and r[("c", "c")] is None
    assert r[("a", "a")] == pytest.approx(1.0)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = P.histogram(df, "x", 15).collect()
    assert len(rows) == 15 and sum(r["count"] for r in rows) == 2


def _pred(spark, rows):
    return spark.createDataFrame(rows, "model string, EmployeeID bigint, actual int, predicted int, score double")


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x")], "k bigint, v string")
    r = P.duplicate_count(df, "k").collect()[0]
    assert (r.rows, r.distinct_rows, r.duplicate_rows, r.repeated_ids) == (3, 2, 1, 1)
    assert C.deduplicate(df).count() == 2
