import math
import random

import pytest

from prepkit.llm import topk


@pytest.mark.parametrize("block_rows", [topk.BLOCK_ROWS, 60])
def test_matches_brute_force(spark, tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.2) + (i % 5 == j) for j in range(8)]) for i in range(400)]
    rows += [(i, rows[20][1]) for i in range(400, 440)]
    odd = [(500, None), (520, []), (540, [None] * 8), (560, [float("nan")] * 8), (580, [float("inf")] * 8), (None, rows[0][1])]
    spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, row int") \
        .write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = {r["vec_id"]: [math.floor(64 * x) for x in r["embedding"]] for r in
             spark.read.parquet(str(tmp_path / "embeddings.parquet")).where("vec_id < 450").collect()}
    expected = []
    for q in whole:
        if q % 20 == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:20])]
    assert sorted(map(tuple, topk.nearest_embeddings(spark, str(tmp_path)).collect())) == sorted(expected)


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1, 2]), (0, [1, 2]), (3, [5])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, topk.top_k(few, "vec_id = 0", 5).collect())) == [(0, 1, 0, 5), (0, 1, 0, 5), (0, 2, 3, 5), (0, 2, 3, 5)]
    assert topk.top_k(few.limit(0), "vec_id = 0", 5).count() == 0
