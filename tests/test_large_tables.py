"""What keeps the work on large tables in proportion to their rows."""

import numpy as np
import pyarrow as pa
import pytest

from prepkit.operators import encode as EN
from prepkit.operators import knn as KNN
from prepkit.plans import modeling, profiling


@pytest.mark.parametrize("drop_first", [False, True])
def test_indicator_maps_are_made_once_for_each_category(spark, drop_first):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("new",)], "town string")
    out = EN.one_hot(df, [("town", "Town")], {"town": ["a", "b"]}, drop_first=drop_first, drop_source=False)
    got = {r["town"]: r["Town_indicators"] for r in out.collect()}
    whole = {"a": {"a": 1, "b": 0}, "b": {"a": 0, "b": 1}, None: {"a": 0, "b": 0}, "new": {"a": 0, "b": 0}}
    assert got == {town: {k: v for k, v in marks.items() if k == "b" or not drop_first} for town, marks in whole.items()}
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_quantile_passes_read_deduplicated_columns(spark, data_root, monkeypatch):
    read = []
    monkeypatch.setattr(profiling, "quantiles_frame", lambda df, cols, probs: read.append(df))
    profiling.exact_quantiles(spark, f"{data_root}/sf0.001")
    assert "Aggregate" not in read[0]._jdf.queryExecution().optimizedPlan().toString()


def test_neighbour_search_sorts_only_the_nearest_rows(monkeypatch):
    x = np.random.default_rng(1).random((5000, 4))
    points = pa.table({"tid0": np.arange(5000), "y": np.zeros(5000), "num": pa.array(list(x)), "cell": [""] * 5000,
                       "place": np.arange(5000)})
    sorted_rows, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_rows.append(len(keys[0]) if len(keys) == 3 else 0) or lexsort(keys))
    q, row, _ = KNN._nearest(points, points.slice(0, 320), ["tid0"], 7)
    assert sum(sorted_rows) == 7 * 320
    nearest = np.argsort(((x[:320, None] - x) ** 2).sum(axis=2), axis=1)[:, :7]
    assert [set(row[q == i]) for i in range(320)] == [set(r) for r in nearest]


def test_models_read_only_the_columns_they_need(spark, data_root):
    table = modeling.classification_data(spark, f"{data_root}/sf0.001").table
    files = table.inputFiles()
    assert files and all(file.endswith(".parquet") for file in files)
    stored = spark.read.parquet(*files)
    assert "clean" not in stored.columns and stored.count() == table.count()
