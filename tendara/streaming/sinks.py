"""Micro-batch output that survives a stop: each batch's result counts once, and only if it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendara.sources.commits import CommitLog


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch's result, unless an earlier attempt of the batch committed it.

    Output is deterministic per batch (the batch's input and the earlier batches' output fix it),
    so the committed copy equals what this attempt would write.
    """
    CommitLog(df.sparkSession, folder).write_once(f"{batch_id:012d}", df.withColumn("batch_id", F.lit(batch_id).cast("long")))


def read_batches(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """Committed results with their ``batch_id``, of batches before ``before`` if given; None if there are none."""
    log = CommitLog(spark, folder)
    names = [name for name in log.names() if before is None or int(name) < before]
    return spark.read.parquet(*map(log.path, names)) if names else None
