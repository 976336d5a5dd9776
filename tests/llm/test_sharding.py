import zlib
from collections import Counter, defaultdict

import pytest

from prepkit.llm import sharding


@pytest.mark.parametrize("cell_rows", [sharding.CELL_ROWS, 50])
def test_shards_are_even_gapless_and_mixed(spark, tmp_path, monkeypatch, cell_rows):
    monkeypatch.setattr(sharding, "CELL_ROWS", cell_rows)
    rows = [(i, f"text {i}", "big" if i % 3 else f"s{i % 7}", 1) for i in range(1203)]
    rows += [(5000, "same", "copies", 1)] * 300 + [(5001, None, None, 1), (None, "é", "big", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, shard int").write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.shard_documents(spark, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)

    slots, sources = defaultdict(list), defaultdict(Counter)
    source = {i: s for i, _, s, _ in rows}
    for r in got:
        slots[r["shard"]].append(r["slot"])
        sources[source[r["doc_id"]]][r["shard"]] += 1
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for name, shards in sources.items():
        # A cut is off by half a row per source at most, of which a source has its part.
        expected = sum(shards.values()) / 40
        slack = 2 + expected * 40 / len(rows) * len(sources)
        assert all(abs(shards[i] - expected) <= slack for i in range(40)), name
    again = sharding.shard_documents(spark, str(tmp_path)).collect()
    assert Counter(again) == Counter(got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string")
    from pyspark.sql import functions as F
    assert sharding.interleave(docs, F.col("source"), [F.col("doc_id")], 4).count() == 0


def test_any_column_names_and_very_many_rows(spark):
    from pyspark.sql import functions as F
    names = ["rows", "cell", "copies", "before", "rank", "row", "fraction", "place", "n", "shard"]
    docs = spark.range(30).select("id", *[(F.col("id") * i).alias(c) for i, c in enumerate(names)])
    got = sharding.interleave(docs, F.lit("one"), [F.col("id")], 4).collect()
    assert sorted((r["id"], r["rank"], r["cell"]) for r in got) == [(i, 4 * i, i) for i in range(30)]
    assert sorted(Counter(r["shard"] for r in got).values()) == [7, 7, 8, 8]
