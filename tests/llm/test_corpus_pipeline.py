import random

import corpus_pipeline

# Invented words; the "rude" ones stand in for insults.
RUDE = ["grumbolt", "snarfle", "blixten"]


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    plain = ["".join(rng.choice("aeiou") + rng.choice("nrtslmd") for _ in range(rng.randrange(1, 5))) for _ in range(400)]

    def text(n=60):
        return [rng.choice(plain) for _ in range(n)]

    clean = {i: text() for i in range(240)}
    toxic = {i: text() for i in range(1000, 1060)}
    for words in toxic.values():
        for _ in range(6):
            words[rng.randrange(60)] = rng.choice(RUDE)
    copies = {2000 + i: clean[i][:-1] + ["changed"] for i in range(20)} | {3000: clean[0]}
    item = text(30)
    leaks = {4000 + i: text(20) + item[i:i + 12] + text(20) for i in range(10)}
    docs = [(i, " ".join(words)) for i, words in (clean | toxic | copies | leaks).items()] + [(5000, None), (5001, "")]
    spark.createDataFrame([(*row, "web", "x") for row in docs], "doc_id long, text string, source string, words string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in toxic)) for i, _ in docs[:300]], "doc_id long, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in out) == [*range(240), 5000, 5001]
    given = dict(docs)
    assert all(r["text"] == given[r["doc_id"]] and (r["n_tokens"] > 0) == bool(r["text"]) for r in out)
