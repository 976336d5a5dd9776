"""Toxicity scores that see through disguised spelling.

A disguised word is taken as a plain one sent over a noisy channel that swaps
letters for look-alikes, repeats them or puts marks or spaces between them.
Viterbi decoding finds the most likely plain word under a character trigram
model, and the restored word is what gets scored.

What marks a toxic text is learnt from labelled ones: whole words and word
beginnings whose share of toxic texts is high even at the lower end of its
confidence interval.  Each toxic text then speaks for its strongest marks alone,
and marks that few texts need are dropped; otherwise the copies of one toxic text
would turn all its rare words into marks.  A text's score is the chance that at least one of its
marked words is meant as such.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.session import checkpoint_root, table_path

#: Labelled texts that the marks are learnt from, at most; those with the smallest hash of their id.
TRAINING_ROWS = 20_000
#: Word beginnings of these lengths can be marks besides whole words.
BEGINNINGS = (4, 5, 6)
#: Width of the confidence interval in standard errors, and the least share that makes a mark.
CONFIDENCE, LEAST_SHARE = 2.0, 0.5
#: A text speaks for the marks whose share is at least this part of its strongest one's.
NEAR_STRONGEST = 0.9
#: Score from which a text counts as toxic.
TOXIC_SCORE = 0.7
#: Letters that a sign can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou"}
SEPARATORS = ".-_*~'"
_SWAP, _DROP = math.log(0.2), math.log(0.3)
_DISGUISED = re.compile(r"[^\W\d_].*[\d@$!|+(€*._~-]|[\d@$!|+(€*._~-].*[^\W\d_]|([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")
_EDGES = " \t\r\n.,;:?\"'()[]{}<>#%&/\\"
_CACHE_LIMIT = 100_000

# Trigrams count 28 kinds of characters: 0 between words, a to z, and all other letters.
_KINDS = 28
_KIND_OF_BYTE = np.zeros(256, np.int32)
_KIND_OF_BYTE[128:] = 27
for _i in range(26):
    _KIND_OF_BYTE[[65 + _i, 97 + _i]] = _i + 1


def _kind(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_KINDS ** 3, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            # Slices overlap by two bytes, so that no trigram is lost or counted twice.
            for i in range(0, len(data), 1 << 20):
                k = _KIND_OF_BYTE[np.frombuffer(data[i:i + (1 << 20) + 2], np.uint8)]
                total += np.bincount((k[:-2] * _KINDS + k[1:-1]) * _KINDS + k[2:], minlength=_KINDS ** 3)
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])


def _features(word: str) -> list[str]:
    """What a word can be known by: all of it (with a closing mark) and its beginnings."""
    return [word + " ", *[word[:n] for n in BEGINNINGS if len(word) >= n]]


def _text_features(text: str | None) -> set[str]:
    words = {w.strip(_EDGES + "!") for w in set((text or "").lower().split())}
    return {f for w in words if w for f in _features(w)}


def _strongest_marks(batches: Iterator[pa.RecordBatch], strength: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        strongest = []
        for text in batch.column("text"):
            marks = {f: strength[f] for f in _text_features(text.as_py()) if f in strength}
            least = NEAR_STRONGEST * max(marks.values(), default=0)
            strongest += [f for f, share in marks.items() if share >= least]
        yield pa.record_batch([pa.array(strongest, pa.string())], names=["feature"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        names = list(counts[0] | counts[1])
        out = pa.record_batch([pa.array(names, pa.string()), pa.array([counts[1][f] for f in names], pa.int64()),
                               pa.array([counts[0][f] for f in names], pa.int64())], names=["feature", "toxic", "clean"])
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            counts[toxic].update(_text_features(text.as_py()))
            if len(counts[0]) + len(counts[1]) > _CACHE_LIMIT:
                yield flush()
    yield flush()


@dataclass
class ToxicityModel:
    """Marks with their share of toxic texts, and log-probabilities of a character after two others."""

    marks: dict[str, float]
    trigrams: np.ndarray


def _lower_share(toxic: Column, clean: Column) -> Column:
    """Lower end of Wilson's confidence interval of the toxic share."""
    n, z2 = toxic + clean, CONFIDENCE ** 2
    share = toxic / n
    return (share + z2 / (2 * n) - CONFIDENCE * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))) / (1 + z2 / n)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learns the character model from all texts and the marks from labelled ones.

    ``labels`` has one 0/1 label per id; rows with a NULL id or label are left out, and an id labelled both ways
    counts as toxic.  At most TRAINING_ROWS labels are used.  Without labels nothing is a mark.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = np.full(_KINDS ** 3, 0.1)
    for r in texts.select("text").mapInArrow(_count_trigrams, "trigram long, n long") \
            .groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[r["trigram"]] += r["n"]

    sample = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic")) \
        .orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    labelled = texts.join(F.broadcast(sample), "id").select("text", "toxic").checkpoint()
    found = labelled.mapInArrow(_count_features, "feature string, toxic long, clean long") \
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .where(F.col("toxic") > F.col("clean")) \
        .withColumn("share", _lower_share(F.col("toxic"), F.col("clean"))).where(F.col("share") >= LEAST_SHARE).checkpoint()
    strength = {r["feature"]: r["share"] for r in found.collect()}
    needed = labelled.where("toxic = 1") \
        .mapInArrow(lambda batches: _strongest_marks(batches, strength), "feature string") \
        .groupBy("feature").agg(F.count("*").alias("needed")).join(found, "feature") \
        .where(_lower_share(F.col("needed"), F.col("clean")) >= LEAST_SHARE)
    marks = {r["feature"]: r["share"] for r in needed.select("feature", "share").collect()}

    # Disguise is used for marked words: they weigh as much as the whole corpus.
    marked = np.zeros(_KINDS ** 3)
    for feature in marks:
        kinds = [0, 0, *map(_kind, feature.rstrip()), *([0] if feature.endswith(" ") else [])]
        for a, b, c in zip(kinds, kinds[1:], kinds[2:]):
            marked[(a * _KINDS + b) * _KINDS + c] += 1
    mixed = (counts / counts.sum() + marked / max(1, marked.sum())).reshape(_KINDS, _KINDS, _KINDS)
    return ToxicityModel(marks, np.log(mixed / mixed.sum(axis=2, keepdims=True)))


def restore(word: str, trigrams: np.ndarray) -> str:
    """The plain word most likely behind a disguised one (Viterbi over the last two characters)."""
    ways = {(0, 0): (0.0, "")}
    before = ""
    for sign in word:
        options = [(letter, _SWAP) for letter in LOOK_ALIKES.get(sign, "")]
        if sign.isalpha():
            options.append((sign, 0.0))
        if sign in SEPARATORS or sign == before or not options:
            options.append(("", _DROP))
        reached: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (likely, plain) in ways.items():
            for letter, cost in options:
                c = _kind(letter) if letter else None
                state = (b, c) if letter else (a, b)
                way = (likely + cost + (trigrams[a, b, c] if letter else 0.0), plain + letter)
                if state not in reached or way > reached[state]:
                    reached[state] = way
        ways, before = reached, sign
    return max((likely + trigrams[a, b, 0], plain) for (a, b), (likely, plain) in ways.items())[1]


class _WordShares(dict):
    """Toxic share per written word, 0 if it isn't marked; remembered for words seen lately."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def plain(self, word: str) -> float:
        return max((self.model.marks.get(f, 0.0) for f in _features(word)), default=0.0)

    def __missing__(self, written: str) -> float:
        if len(self) > _CACHE_LIMIT:
            self.clear()
        word = written.strip(_EDGES)
        share = self.plain(word.rstrip("!"))
        if not share and _DISGUISED.search(word):
            share = self.plain(restore(word, self.model.trigrams))
        self[written] = share
        return share

    def spaced(self, letters: str) -> float:
        """Share of the best word in a run of single letters, which may start with other short words."""
        plain = restore("".join(letters.split()), self.model.trigrams)
        return max(self.plain(plain[i:]) for i in range(max(1, len(plain) - 2)))


def _score_texts(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    shares = _WordShares(model)
    for batch in batches:
        scores, words = [], []
        for text in batch.column("text"):
            text = (text.as_py() or "").lower()
            found = {w: shares[w] for w in filter(shares.__getitem__, set(text.split()))}
            for run in _SPACED.findall(text):
                if share := shares.spaced(run):
                    found[run] = share
            scores.append(1 - math.prod(1 - share for share in found.values()))
            words.append(sorted(found))
        yield pa.record_batch([*[batch.column(i) for i in range(batch.num_columns - 1)], pa.array(scores, pa.float64()),
                               pa.array(words, pa.list_(pa.string()))],
                              names=[*batch.schema.names[:-1], "toxicity", "toxic_words"])


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``toxicity`` (0 to 1) and ``toxic_words`` (as written, lower-cased), one row per input row.

    NULL and empty texts score 0.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _score_texts(batches, shared.value),
                           f"id {kind}, toxicity double, toxic_words array<string>").withColumnRenamed("id", id_col)


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores TOXIC_SCORE or more; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.record_batch([batch.column(text_col)], names=["text"])
            toxicity = next(_score_texts(iter([text]), shared.value)).column("toxicity").to_numpy()
            yield batch.filter(pa.array(toxicity < TOXIC_SCORE))

    return docs.mapInArrow(keep_clean, docs.schema)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_documents(docs: DataFrame, spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """A model for ``docs`` from the rows of ``labels`` that aren't held out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return fit(docs, labels.where(~_held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all ``documents``; the labels of a third of the ids are held out for measuring."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    scored = score(docs, fit_documents(docs, spark, tables_dir))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
