"""Streaming page-view counter per target and hour of event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendara.functions.body import BODY, parse_body, string_value, text
from tendara.plans.changes import VIEW_KINDS
from tendara.streaming.source import FILES_PER_RANGE, log_stream
from tendara.streaming.sinks import read_batches, write_batch

# Views up to two hours behind the latest one count. Spark drops rows at the watermark itself, so it lies a second further back.
ALLOWED_DELAY = "2 hours 1 second"


def view_count_updates(stream: DataFrame, window: str = "1 hour", delay: str = ALLOWED_DELAY) -> DataFrame:
    """Window counts of view events: retries dropped within the watermark, events
    behind the watermark dropped, counts emitted as they change."""
    first = (stream.withWatermark("ts", delay)
             .dropDuplicatesWithinWatermark(["request_id"]))
    views = (first.filter(F.col("kind") == "view").withColumn(BODY, parse_body("body"))
             .select("ts", "request_id", string_value("kind").alias("target_kind"), text("target_id").alias("target_id"))
             .filter(F.col("target_kind").isin(*VIEW_KINDS) & F.col("target_id").isNotNull()))
    return (views.groupBy(F.window("ts", window).start.alias("window_start"), "target_kind", "target_id")
            .agg(F.count(F.lit(1)).alias("views")))


def run_view_counter(spark: SparkSession, source: str, checkpoint: str, out: str,
                     window: str = "1 hour", delay: str = ALLOWED_DELAY, files_per_trigger: int = FILES_PER_RANGE) -> None:
    """Run the counter over everything available, writing each batch's updated
    windows under its id (once, if the batch is replayed)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    query = (view_count_updates(log_stream(spark, source, files_per_trigger), window, delay).writeStream
             .outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()


def current_view_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every window across the written batches."""
    rows = read_batches(spark, out)
    if rows is None:
        return spark.createDataFrame([], "window_start timestamp, target_kind string, target_id string, views long")
    return (rows.groupBy("window_start", "target_kind", "target_id")
            .agg(F.max_by("views", "batch_id").alias("views")))
