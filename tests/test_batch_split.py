"""Applying the log in two halves (split in application order) gives the same
tables as applying it at once."""

import tempfile

from pyspark.sql import functions as F

from tendara.plans import batch
from tendara.sources.tables import Tables

# Columns each change job writes, per table (ids are hashes of requests, so new rows match too).
CHECKED = {
    "rfqs": ["id", "status", "responses_count", "rfq_number"],
    "rfq_responses": ["id", "status", "price_sar"],
    "emergency_rfqs": ["id", "status", "assigned_supplier_id", "erq_number"],
    "companies": ["id", "verified", "verified_by", "iktva_score", "name_en", "city", "website", "cr_number"],
    "users": ["id", "email", "last_login"],
    "projects": ["id", "views_count", "reference_id"],
    "subscriptions": ["id", "status", "cancelled_at"],
    "supplier_profiles": ["id", "views_count", "founding_year", "description_en", "profile_score"],
    "supplier_certifications": ["id", "standard"],
    "supplier_pillars": ["id", "pillar", "is_primary", "sub_categories"],
}


def _rows(tables, name):
    return sorted(tuple(r) for r in tables[name].select(*CHECKED[name]).collect())


def test_two_halves_equal_one_batch(spark, sf001):
    t = Tables(spark, sf001)
    log = t.change_requests
    # Every row of a request goes to the half of its earliest ts; the halves split at the median ts.
    first_ts = log.groupBy("request_id").agg(F.min("ts").alias("_t0"))
    cut = first_ts.agg(F.percentile_approx(F.unix_micros("_t0"), 0.5).alias("m")).first().m
    tagged = log.join(first_ts, "request_id").withColumn("_h", F.unix_micros("_t0") < F.lit(cut))
    first_half = tagged.filter("_h").select(*log.columns)
    second_half = tagged.filter("NOT _h").select(*log.columns)

    whole, _ = batch.apply_change_batch(t)
    tables1, _ = batch.apply_change_batch(t.replace(change_requests=first_half))
    # The first batch's tables are written and read back, as the next batch would see them.
    folder = tempfile.mkdtemp(prefix="tendara-split-")
    snapshot = {}
    for name in CHECKED:
        tables1[name].write.parquet(f"{folder}/{name}")
        snapshot[name] = spark.read.schema(tables1[name].schema).parquet(f"{folder}/{name}")
    t1 = t.replace(**snapshot, change_requests=second_half)
    tables2, _ = batch.apply_change_batch(t1)
    for name in CHECKED:
        assert _rows(tables2, name) == _rows(whole, name), name
