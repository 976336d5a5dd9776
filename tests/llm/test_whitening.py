import random

import numpy as np
import pytest

from prepkit.llm import whitening


def _rows(count, size):
    rng = random.Random(5)
    return [(i, [rng.randrange(-60, 60) + 1_000_000 + (i % 7) * j for j in range(size)]) for i in range(count)]


@pytest.mark.parametrize("block_rows, block_columns", [(whitening.BLOCK_ROWS, whitening.BLOCK_COLUMNS), (16, 3)])
def test_matches_numpy(spark, monkeypatch, block_rows, block_columns):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(whitening, "BLOCK_COLUMNS", block_columns)
    rows = _rows(150, 8)
    odd = [(900, None), (901, []), (902, [1] * 7), (903, [None] * 8), (None, rows[3][1]), (5, rows[5][1])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, v array<long>, row int, at string")
    out = whitening.whiten(df.repartition(3), vector_col="v", components=5).toPandas()

    x = np.array([v for _, v in rows] + [rows[3][1], rows[5][1]])
    centred = x - x.mean(axis=0)
    variance, axes = np.linalg.eigh(centred.T @ centred / len(x))
    variance, axes = variance[::-1], axes[:, ::-1]
    assert len(out) == 5 * len(x) and set(out["n"]) == {len(x)} and out["identity_error"].max() < 1e-9
    single = out[(out["vec_id"] != 5) & out["vec_id"].notna()]
    want = np.delete(np.abs(centred @ axes[:, :5] / np.sqrt(variance[:5])), [5, len(x) - 2, len(x) - 1], axis=0)
    got = single.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), want)
    shares = out.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(shares, variance[:5] / variance.sum())
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert single.drop_duplicates("vec_id").set_index("vec_id")["deviation"].sort_index().tolist() == \
        np.delete(exact, [5, len(x) - 2, len(x) - 1]).tolist()


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [i % 5, 7, 2 * (i % 5)]) for i in range(20)]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<int>")).toPandas()
    assert set(out["component"]) == {1} and len(out) == 20


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]])
def test_nothing_to_whiten(spark, rows):
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>"))
    assert out.collect() == [] and out.columns[:2] == ["vec_id", "component"]
