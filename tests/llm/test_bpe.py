import hashlib
import os
import random
import struct

import pytest
import tiktoken

from prepkit.llm import bpe

ODD_TEXTS = [None, "", " ", "   ", "a  b \n \n c", " x 　 y", "it's we'll 'S", "漢字 한국 😀‍😀 é", "½Ⅷ٣ 12 3",
             "\x00\x1c \x1f|", "<|endoftext|>", "x" * 5000, "ab " * 3000, "\r\n\t end "]


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks),
                             special_tokens={}).encode_ordinary


def unpack(packed):
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def test_random_texts_match_tiktoken(ranks, expected, monkeypatch):
    monkeypatch.setattr(bpe, "STEP_LIMIT", 3000)
    monkeypatch.setattr(bpe, "TEXT_LIMIT", 200)
    encoder, decoder, rng = bpe.Encoder(ranks), bpe.Decoder(ranks), random.Random(3)
    parts = ["aaa", "  ", "\n", "é", "ß", "ing", "the", "0", "٣", "\t", "-", "...", "ñ", "Ω", "字", "한", "😀", "́", "　"]
    for text in ODD_TEXTS + ["".join(rng.choice(parts) if rng.random() < 0.6 else chr(rng.randrange(1, 0x2FFF))
                                     for _ in range(rng.randrange(1, 50))) for _ in range(3000)]:
        packed = encoder.encode(text)
        assert unpack(packed) == expected(text or "")
        assert decoder.decode(packed, chunk=3) == (text or "")


def test_streaming_holds_back_incomplete_characters(ranks):
    decoder, single = bpe.Decoder(ranks), bpe.parse_ranks(ranks)
    ids = [[single[bytes([b])]] for b in "a😀é".encode()]
    assert list(decoder.stream(ids)) == ["a", "", "", "", "😀", "", "é", ""]
    assert "".join(decoder.stream(ids[:3])) == "a�"


def test_digests_and_clashing_columns(spark, tmp_path, expected):
    texts = ODD_TEXTS + ["same", "same"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "no id", None, None)],
                                 "doc_id long, text string, ids string, decoded int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in bpe.token_digests(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = expected(text or "")
        assert got[i]["n_tokens"] == len(ids)
        assert got[i]["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    tokenized = bpe.tokenize(docs)
    assert tokenized.columns == [*docs.columns, "token_ids", "n_tokens"]
    assert {r["doc_id"]: r["n_tokens"] for r in tokenized.collect()} == {i: r["n_tokens"] for i, r in got.items()}
    assert bpe.tokenize(docs.limit(0)).count() == 0


def test_each_text_is_encoded_once(spark, tmp_path, capsys):
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    bpe.token_digests(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("EvalPython") == plan.count("round_trip(") == 1


def test_tokenizer_tables_are_freed_when_a_task_ends(spark):
    def tables(batches):
        import gc
        for batch in batches:
            batch["n"] = sum(type(x).__name__ in ("Encoder", "Transducer") for x in gc.get_objects())
            yield batch

    docs = spark.createDataFrame([("some words",)] * 8, "text string").repartition(4)
    assert bpe.tokenize(docs).agg({"n_tokens": "sum"}).first()[0] > 0
    left = spark.range(8).repartition(4).selectExpr("id as n").mapInPandas(tables, "n long")
    assert {r["n"] for r in left.collect()} == {0}
