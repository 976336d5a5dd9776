"""Prepares a text corpus for training: drops toxic texts, near duplicates and benchmark leaks, then tokenizes.

Each stage's result is written as a table and read back by the next, so a lost
executor costs part of one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from prepkit.llm import bpe, decontaminate, near_dup, toxicity
from prepkit.session import new_work_dir, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from ``labels``, doesn't reject."""
    return toxicity.remove_toxic(docs, toxicity.fit_documents(docs, spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near_dup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their whole texts."""
    return bpe.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the tables between them lie below the shared checkpoint folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
