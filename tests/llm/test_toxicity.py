import random

import pyarrow as pa
import pytest

from prepkit.llm import toxicity

# Invented words; the "rude" ones stand in for insults.
RUDE = ["grumbolt", "snarfle", "blixten"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeiou") + rng.choice("nrtslmd") for _ in range(rng.randrange(1, 5))) for _ in range(300)]
    rows = []
    for i in range(400):
        words = [rng.choice(plain) for _ in range(40)]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words[rng.randrange(40)] = rng.choice(RUDE) + rng.choice(["", ",", "!", "ing"])
        rows.append((i, " ".join(words), int(toxic), plain[0]))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, id string")


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit(corpus, corpus.where("doc_id % 3 != 0"))


def test_held_out_accuracy(corpus, model):
    scored = toxicity.score(corpus, model).join(corpus, "doc_id").where("doc_id % 3 = 0").collect()
    right = sum((r["toxicity"] >= toxicity.TOXIC_SCORE) == r["toxic"] for r in scored)
    assert right / len(scored) > 0.98


def test_disguised_words_are_seen(spark, model):
    written = ["grumb0lt", "gruuuumbolt", "g r u m b o l t", "a g r u m b o l t", "5n4rfle", "s.n.a.r.f.l.e", "BL1XTEN!", "$narf1e", "bl*xten"]
    clean = ["", None, " ", "route 66 a b c d", "x" * 100_000, "1234567890" * 50, "mail me@example.com", "a1b2c3d4e5", "!!!", "é è à ç é"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(written + clean)] + [(None, "a")], "doc_id long, text string")
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, model).collect()}
    assert [t for i, t in enumerate(written) if got[i] < 0.5] == []
    assert [t for i, t in enumerate(clean) if got[i + len(written)] > 0.1] == []


def test_removal_keeps_columns_and_clean_rows(corpus, model):
    kept = toxicity.remove_toxic(corpus, model)
    assert kept.schema == corpus.schema
    rows = kept.collect()
    assert sum(r["toxic"] for r in rows) <= 2 and sum(1 - r["toxic"] for r in rows) >= 318


def test_no_labels_and_no_rows(corpus):
    model = toxicity.fit(corpus.limit(3), corpus.limit(0))
    assert {r["toxicity"] for r in toxicity.score(corpus.limit(3), model).collect()} == {0.0}
    assert toxicity.score(corpus.limit(0), toxicity.fit(corpus.limit(0), corpus.limit(0))).count() == 0


def test_tasks_keep_a_bounded_number_of_words():
    # Made-up words, all different.
    texts = [" ".join(f"w{i}x{j}" for j in range(100)) for i in range(2000)]
    batches = [pa.record_batch({"text": texts[i:i + 50], "toxic": [0] * 50}) for i in range(0, 2000, 50)]
    counted = list(toxicity._count_features(iter(batches)))
    assert max(len(b) for b in counted) < 130_000
    assert sum(n for b in counted for f, n in zip(b["feature"].to_pylist(), b["clean"].to_pylist()) if f.endswith(" ")) == 200_000
