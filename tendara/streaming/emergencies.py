"""Streaming intake of emergency requests, exactly once across restarts.

Each micro-batch keeps the first arrival of every request, drops requests an
earlier batch already took, validates the rest, numbers them after the stored
emergencies and the earlier batches (by arrival), sets deadlines, and writes
emergencies and notices under the batch id. A replayed batch sees only earlier
batches, so what it has committed already is what it would write again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendara.functions import rules
from tendara.functions.body import BODY, parse_body, text, truthy
from tendara.functions.money import sequence_number
from tendara.operators.ranking import number_rows
from tendara.plans.scoring import effective_urgency, sla_deadline
from tendara.sources.change_log import first_received
from tendara.streaming.source import log_stream
from tendara.streaming.sinks import read_batches, write_batch

EMERGENCY_COLUMNS = ["request_id", "erq_number", "requester_user_id", "contact_name", "contact_phone", "pillar",
                     "description", "urgency", "plant_down", "deadline", "status", "created_at"]


def intake_batch(batch: DataFrame, batch_id: int, stored_count: int, out: str) -> None:
    """Process one micro-batch of raw log rows."""
    spark = batch.sparkSession
    reqs = first_received(batch).filter(F.col("kind") == "emergency")
    seen = read_batches(spark, f"{out}/seen", batch_id)
    if seen is not None:
        reqs = reqs.join(seen.select("request_id"), "request_id", "left_anti")
    reqs = reqs.persist()
    write_batch(reqs.select("request_id"), f"{out}/seen", batch_id)
    accepted = reqs.withColumn(BODY, parse_body("body")).filter(rules.accepted(rules.rules_for("emergency")))
    done = read_batches(spark, f"{out}/emergencies", batch_id)
    before = stored_count + (done.count() if done is not None else 0)
    ranked = number_rows(accepted, [F.col("received_at").asc(), F.col("request_id").asc()], name="_k")
    urgency = effective_urgency()
    rows = ranked.select(
        "request_id", sequence_number("ERQ", F.year("ts").cast("string"), F.col("_k") + F.lit(before)).alias("erq_number"),
        F.col("actor_user_id").alias("requester_user_id"), text("contactName").alias("contact_name"),
        text("contactPhone").alias("contact_phone"), text("pillar").alias("pillar"),
        text("description").alias("description"), urgency.alias("urgency"), truthy("plantDown").alias("plant_down"),
        sla_deadline(urgency, F.col("ts")).alias("deadline"), F.lit("new").alias("status"),
        F.col("ts").alias("created_at"))
    write_batch(rows, f"{out}/emergencies", batch_id)
    notices = rows.select("request_id", F.lit("emergency_submitted").alias("type"), F.lit("whatsapp").alias("channel"),
                          F.col("requester_user_id").alias("user_id"), F.lit("pending").alias("status"),
                          F.format_string("Emergency request %s", "erq_number").alias("subject"),
                          F.format_string("%s needs %s support, urgency %s.", "contact_name", "pillar", "urgency")
                          .alias("body"),
                          F.to_json(F.struct("erq_number", "urgency", "deadline")).alias("metadata"))
    write_batch(notices, f"{out}/notices", batch_id)
    reqs.unpersist()


def run_emergency_intake(spark: SparkSession, source: str, checkpoint: str, out: str, stored_count: int) -> None:
    """Run the intake over everything available."""
    query = (log_stream(spark, source).writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda b, i: intake_batch(b, i, stored_count, out))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def accepted_emergencies(spark: SparkSession, out: str) -> DataFrame:
    """All emergencies taken in so far."""
    return read_batches(spark, f"{out}/emergencies").select(*EMERGENCY_COLUMNS)
