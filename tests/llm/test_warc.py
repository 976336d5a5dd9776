import base64
import hashlib
import random

from pyspark.sql import functions as F

from prepkit.llm import warc


def test_round_trip_and_revisits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 7)
    html = ["<p>é 漢</p>", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "x" * 300_000, "", None, "\r\n\r\n", "two\r\n\r\n"]
    rows = [(i, f"http://h{i % 3}.example.org/{i % 5}?q#f", html[i % len(html)]) for i in range(60)]
    rows += [(100, None, "only"), (None, "http://b.example.org/", "nobody's"), (None, "http://a.example.org/ x", html[0]), (101, "u", "pair"), (101, "u", "pair")]
    spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, latest string").write.parquet(str(tmp_path / "pages.parquet"))
    expected, last = [], {}
    for i, _, h in rows:
        last[h or ""] = max(last.get(h or "", -1), -1 if i is None else i)
    for i, _, h in rows:
        data = (h or "").encode()
        first = last[h or ""] == (-1 if i is None else i)
        expected.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "response" if first else "revisit", None if first else last[h or ""]))
    got = warc.archived_pages(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(expected, key=repr)
    order = [(r["url_key"], r["captured_at"], -1 if r["page_id"] is None else r["page_id"]) for r in got]
    assert order == sorted(order)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(0, 9):
        runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(0, 9))) for _ in range(k)]
        assert list(warc.merge_runs(runs, lambda x: x)) == sorted(x for run in runs for x in run)


def test_url_key_and_empty_table(spark, tmp_path):
    keys = spark.createDataFrame([("HTTPS://www.News.Example.org/A?b=1#c",), (None,)], "url string").select(warc.url_key(F.col("url"))).collect()
    assert [r[0] for r in keys] == ["org,example,news)/a?b=1", ")"]
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archived_pages(spark, str(tmp_path)).count() == 0
