"""The site's raw request log: one request per request_id, typed by kind.

The log holds retries (same request_id and body, later received_at), exact
repeats and late arrivals. A request counts once, through its earliest
received row; ties are broken by (body, kind, ts, actor), nulls first, so the
choice never depends on file order and reruns give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendara.functions.body import BODY, is_object, parse_body
from tendara.sources.commits import CommitLog
from tendara.sources.request_fields import typed_requests
from tendara.sources.schemas import REQUEST_KINDS

FIRST_ROW_ORDER = ("received_at", "body", "kind", "ts", "actor_user_id")


def first_received(log: DataFrame) -> DataFrame:
    """One row per request_id: its earliest received row.

    A min over a struct is a plain aggregate with a map-side partial step, so
    retries collapse before the shuffle and no request group is gathered whole.
    """
    first = F.min(F.struct(*FIRST_ROW_ORDER)).alias("_first")
    return (log.select("request_id", *FIRST_ROW_ORDER)
            .groupBy("request_id").agg(first)
            .select("request_id", *[F.col(f"_first.{c}").alias(c) for c in FIRST_ROW_ORDER]))


def requests_of(log: DataFrame, kind: str) -> DataFrame:
    """Distinct requests of one kind (exact, case-sensitive) with the parsed body `v`.

    The kind is decided by each request's first row, so the filter follows the
    de-duplication.
    """
    return (first_received(log).filter(F.col("kind") == kind)
            .withColumn(BODY, parse_body("body")))


REQUEST_STORE_DDL = ("request_id STRING, ts TIMESTAMP, received_at TIMESTAMP, actor_user_id STRING, body STRING, "
                     "kind STRING")


def write_requests(log: DataFrame, path: str) -> None:
    """Write the first received row of every request, partitioned by kind.

    Each task writes its own files per kind (no repartition), so the busiest
    kind is not funnelled through one task.
    """
    (first_received(log).select("request_id", "ts", "received_at", "actor_user_id", "body", "kind")
     .write.partitionBy("kind").parquet(path))


def read_requests(spark, path: str) -> DataFrame:
    """The request store; a filter on kind reads only that kind's folder."""
    return (spark.read.schema(REQUEST_STORE_DDL).parquet(path)
            .select("request_id", "kind", "ts", "received_at", "actor_user_id", "body"))


def ingest_change_requests(log: DataFrame) -> DataFrame:
    """Status of every distinct request: ok, unknown_kind or malformed.

    unknown_kind: kind is not exactly one of the site's kinds ('View' is
    unknown). malformed: body is null or not a JSON object. '{}' is ok.
    """
    reqs = first_received(log)
    status = (F.when(~F.col("kind").isin(*REQUEST_KINDS), F.lit("unknown_kind"))
              .when(~is_object("body"), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    return reqs.select("request_id", "kind", "ts", "received_at", "actor_user_id",
                       status.alias("status"))


def write_ingested(log: DataFrame, out_root: str) -> None:
    """Ingest the log into `out_root`: typed ok requests, one part per kind, and a quarantine.

    Parts: `store` (the first received row of every request, partitioned by kind, written by one
    de-duplication), `typed-<kind>` (ok requests of each kind with typed body columns, read from
    that kind's rows in the store) and `quarantine` (malformed and unknown-kind requests with their
    status). Each part is committed when it is complete. After a stop, the same call goes on with
    the parts that are missing; the output depends only on the log.
    """
    spark = log.sparkSession
    done = CommitLog(spark, out_root)
    if done.get("store") is None:
        first = first_received(log).select("request_id", "ts", "received_at", "actor_user_id", "body", "kind")
        done.write_once("store", first, partition_by=("kind",))
    store = read_requests(spark, done.path("store"))
    status = (F.when(~F.col("kind").isin(*REQUEST_KINDS), F.lit("unknown_kind"))
              .when(~is_object("body"), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    done.write_once("quarantine", store.withColumn("status", status).filter(F.col("status") != "ok"))
    for kind in REQUEST_KINDS:
        ok = store.filter((F.col("kind") == kind) & is_object("body")).withColumn(BODY, parse_body("body"))
        done.write_once(f"typed-{kind}", typed_requests(ok, kind))


def ingested_part(spark: SparkSession, out_root: str, part: str) -> str:
    """The folder of a committed part of `write_ingested`."""
    return CommitLog(spark, out_root).path(part)


# Reference SQL (DuckDB): the first received row of every request, as a CTE body.
def first_requests_sql(source: str = "change_requests") -> str:
    return f"""
SELECT request_id, kind, ts, received_at, actor_user_id, body,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at NULLS FIRST, body NULLS FIRST,
                               kind NULLS FIRST, ts NULLS FIRST, actor_user_id NULLS FIRST) AS rn
  FROM {source})
WHERE rn = 1
"""


FIRST_REQUESTS_SQL = first_requests_sql()

INGEST_CHANGE_REQUESTS_SQL = f"""
WITH req AS ({FIRST_REQUESTS_SQL})
SELECT request_id, kind, ts, received_at, actor_user_id,
       CASE WHEN kind NOT IN ('view', 'login', 'quote', 'rfq', 'profile', 'user', 'score', 'expert',
                              'certification', 'emergency', 'award', 'feedback', 'lead', 'subscription',
                              'manufacturer', 'assignment', 'verification', 'cancellation', 'project')
            THEN 'unknown_kind'
            WHEN obj IS NULL THEN 'malformed' ELSE 'ok' END AS status
FROM req
"""
