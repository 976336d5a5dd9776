import hashlib
import random
import re

from prepkit.llm import decontaminate


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        d, hit, found = words(text), set(), set()
        for item_id, item in items:
            w = words(item)
            size = min(len(w), 10)
            for window in {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else ():
                for i in range(len(d) - size + 1):
                    if tuple(d[i:i + size]) == window:
                        hit.update(range(i, i + size))
                        if item_id is not None:
                            found.add(str(item_id))
        out.append((doc_id, len(d), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=repr)


def write(spark, folder, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as start", "'x' as words") \
        .write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")


def test_hits_match_brute_force(spark, tmp_path, monkeypatch):
    rng = random.Random(11)
    vocabulary = ["a", "b", "É", "é", "c3", "the", "漢字", "of"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([10, 11, 14, 30])))) for i in range(8)]
    items += [(8, items[0][1]), (8, items[0][1]), (None, items[1][1]), (9, None), (10, ""), (11, "..."), (12, "Rare-pair"), (13, "seven words that no other text has")]
    docs = [(i, "; ".join(rng.choice(vocabulary) for _ in range(rng.randrange(0, 80)))) for i in range(30)]
    for i in range(40):
        item = words(rng.choice(items[:8])[1])
        start = rng.randrange(0, len(item))
        docs.append((100 + i, " ".join([docs[i % 30][1], *item[start:start + rng.choice([7, 9, 10, 12, 40])], "end"])))
    docs += [(200, None), (201, ""), (202, "..."), (203, "a rare pair, a RARE pair"), (204, "rare"), (205, "Seven words that no other text has"),
             (None, items[2][1]), (100, docs[30][1])]
    write(spark, tmp_path, docs, items)
    for limit, block in ((decontaminate.BROADCAST_BYTES, decontaminate.BLOCK_WORDS), (decontaminate.BROADCAST_BYTES, 7), (0, 20)):
        monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", limit)
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        got = sorted((tuple(r) for r in decontaminate.contaminated_documents(spark, str(tmp_path)).collect()), key=repr)
        assert got == brute_force(docs, items)


def test_empty_tables_and_removal(spark, tmp_path):
    text = "one two three four five six seven eight nine ten eleven"
    write(spark, tmp_path, [(1, text)], [])
    assert decontaminate.contaminated_documents(spark, str(tmp_path)).first()["n_hit"] == 0
    docs = spark.createDataFrame([(1, text), (2, text[4:]), (3, text[8:]), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, text)], "item_id long, text string")
    kept = decontaminate.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4]
    assert decontaminate.remove_contaminated(docs.limit(0), items).count() == 0
