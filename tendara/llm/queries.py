"""The operators applied to whole corpus tables: functions of (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendara.llm import (archive, decontamination, jaccard_join, language_model, licences, packing, pieces, quality_rules,
                         substring_dedup, url_rules, whitening)
from tendara.llm.url_rules import PrefixRule

URL_RULES = (
    PrefixRule("allow", "com", "/"),
    PrefixRule("block", "example.com", "/en/"),
    PrefixRule("allow", "www.example.com", "/en/"),
    PrefixRule("block", "net", "/es/"),
    PrefixRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, and which copies go."""
    return substring_dedup.repeated_passages(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from the archives written for it."""
    return archive.archive_and_read(_table(spark, folder, "pages"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of documents that are licence notices, with the licence family."""
    return licences.licence_notices(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids of the model in the folder that TOKENIZER_DIR names."""
    return pieces.encode_texts(_table(spark, folder, "documents"), pieces.read_model())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them, by a checksum of the id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(_table(spark, folder, "documents"), held_out)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document is in."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete embedding on the leading components of all of them, one row for each component."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    rows = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "x"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "x.whitened", "x.explained", "identity_error")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the token sequences that all of them are packed into, with a checksum of its ids."""
    return packing.with_checksums(packing.pack(_table(spark, folder, "documents"), packing.read_tokenizer()))
