"""Streaming RFQ state from quote and award requests.

A request is late when its ts is more than a day behind the largest ts of
the rows received before it (a prefix maximum in arrival order, carried
across batches); late requests are ignored. The rest are kept in
an event table, and each micro-batch recomputes the state of the RFQs it
touched from the stored tables and all kept events of those RFQs (the state
of an RFQ depends only on its own events). State rows are written under the
batch id; the current state is the latest row per RFQ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendara.functions.body import BODY, parse_body, text
from tendara.operators.ranking import max_before
from tendara.plans.changes import rfq_lifecycle_state
from tendara.sources.change_log import first_received
from tendara.sources.tables import Tables
from tendara.streaming.source import log_stream
from tendara.streaming.sinks import read_batches, write_batch

STATE_COLUMNS = ["rfq_id", "status", "quote_count", "lowest_price", "awarded_response_id"]
LOG_COLUMNS = ["request_id", "kind", "ts", "received_at", "actor_user_id", "body"]


def state_batch(t: Tables, batch: DataFrame, batch_id: int, out: str, lateness: str = "1 day") -> None:
    spark = batch.sparkSession
    prior_max = None
    marks = read_batches(spark, f"{out}/marks", batch_id)
    if marks is not None:
        prior_max = marks.agg(F.max("max_ts")).first()[0]
    reqs = first_received(batch)
    seen = read_batches(spark, f"{out}/seen", batch_id)
    if seen is not None:
        reqs = reqs.join(seen.select("request_id"), "request_id", "left_anti")
    # Used twice in this batch (seen ids, kept events); recomputing it is exact if a copy is lost.
    reqs = reqs.persist()
    write_batch(reqs.select("request_id"), f"{out}/seen", batch_id)
    # Largest ts among rows received before each row: earlier batches, then this
    # batch in arrival order (a distributed prefix maximum). Bodies stay out of this sort.
    rows = max_before(batch.select("request_id", "ts", "received_at"), [F.col("received_at").asc(), F.col("request_id").asc()],
                      "ts", "_before")
    if prior_max is not None:
        rows = rows.withColumn("_before", F.greatest(F.col("_before"), F.lit(prior_max)))
    write_batch(rows.agg(F.max("ts").alias("max_ts")), f"{out}/marks", batch_id)
    kept = (reqs.filter(F.col("kind").isin("quote", "award"))
            .join(rows.groupBy("request_id", "received_at").agg(F.min("_before").alias("_before")),
                  ["request_id", "received_at"])
            .filter(F.col("_before").isNull() | (F.col("ts") >= F.col("_before") - F.expr(f"INTERVAL {lateness}")))
            .select(*LOG_COLUMNS))
    kept = kept.withColumn(BODY, parse_body("body")).withColumn("rfq_id", text("rfqId")).drop(BODY)
    write_batch(kept, f"{out}/events", batch_id)
    reqs.unpersist()
    # Read back what was just written, so the batch's lineage is not recomputed per use.
    events = read_batches(spark, f"{out}/events", batch_id + 1)
    touched = events.filter((F.col("batch_id") == batch_id) & F.col("rfq_id").isNotNull()).select("rfq_id").distinct()
    events = events.join(touched, "rfq_id", "left_semi").select(*LOG_COLUMNS)
    # Only the touched RFQs can change; their state depends on their own rows only.
    # Kept events are distinct requests already.
    sub = t.replace(rfqs=t.rfqs.join(touched.withColumnRenamed("rfq_id", "id"), "id", "left_semi"),
                    rfq_responses=t.rfq_responses.join(touched, "rfq_id", "left_semi")).with_requests(events)
    write_batch(rfq_lifecycle_state(sub), f"{out}/state", batch_id)


def run_rfq_state(spark: SparkSession, t: Tables, source: str, checkpoint: str, out: str) -> None:
    query = (log_stream(spark, source).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda b, i: state_batch(t, b, i, out))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_rfq_state(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    """The latest state of every RFQ; RFQs no kept event touched keep their stored state."""
    empty = spark.createDataFrame([], t.change_requests.schema)
    base = rfq_lifecycle_state(t.replace(change_requests=empty))
    updates = read_batches(spark, f"{out}/state")
    if updates is None:
        return base
    latest = updates.groupBy("rfq_id").agg(F.max_by(F.struct(*STATE_COLUMNS[1:]), "batch_id").alias("_s")).select(
        "rfq_id", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS[1:]])
    return base.join(latest, "rfq_id", "left_anti").unionByName(latest).select(*STATE_COLUMNS)
