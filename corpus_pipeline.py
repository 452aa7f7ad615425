"""From raw documents to token ids: quality, near-duplicates, repeated passages, benchmark leaks, encoding.

Each stage works on what the one before kept. Its result is written to the folder that all
executors share and read again, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendara.llm import decontamination, jaccard_join, pieces, quality_rules, substring_dedup
from tendara.llm.workspace import Workspace


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return substring_dedup.drop_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", drop_repeats),
    ("benchmark leaks", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with Workspace(spark) as work:
        for number, (_, stage) in enumerate(STAGES):
            docs = work.save(stage(spark, docs, folder), f"stage-{number}", keep=number == len(STAGES) - 1)
    return docs
