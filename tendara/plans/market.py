"""Anonymised statistics of the market for industrial services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.operators.medians import median_per_group
from tendara.sources.tables import Tables

GROUP = ["pillar", "month"]


def price_statistics(t: Tables) -> DataFrame:
    """Demand, award rate, quoted prices and reply times per service category and month of the RFQ.

    Only quotes with a price count. The reply time of an RFQ is the time to its earliest quote.
    """
    rfqs = t.rfqs.filter(F.col("pillar").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("rfq_id"), "pillar", F.to_date(F.date_trunc("month", "created_at")).alias("month"),
        "created_at", "status")
    priced = t.rfq_responses.filter(F.col("price_sar").isNotNull())
    quotes = priced.select(F.col("id").alias("response_id"), "rfq_id", "supplier_company_id", "price_sar").join(
        rfqs.select("rfq_id", *GROUP), "rfq_id")
    first = priced.groupBy("rfq_id").agg(F.min("submitted_at").alias("_first"))
    hours = (F.unix_micros("_first") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    replies = rfqs.join(first, "rfq_id").select("rfq_id", *GROUP, hours.alias("_hours"))

    demand = rfqs.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rfqs"), F.count_if(F.col("status") == "awarded").alias("_awarded"))
    offers = quotes.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("quotes"))
    # Distinct suppliers first, so that no task holds all suppliers of a category.
    suppliers = (quotes.filter(F.col("supplier_company_id").isNotNull()).select(*GROUP, "supplier_company_id").distinct()
                 .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("suppliers")))
    return (demand.join(offers, GROUP, "left").join(suppliers, GROUP, "left")
            .join(median_per_group(quotes, GROUP, "price_sar", "response_id", "median_price"), GROUP, "left")
            .join(median_per_group(replies, GROUP, "_hours", "rfq_id", "median_hours_to_quote"), GROUP, "left")
            .select(*GROUP, "rfqs", (F.col("_awarded") / F.col("rfqs")).alias("award_rate"),
                    F.coalesce("quotes", F.lit(0)).cast("long").alias("quotes"),
                    F.coalesce("suppliers", F.lit(0)).cast("long").alias("suppliers"),
                    "median_price", "median_hours_to_quote"))


# Reference SQL (DuckDB).
PRICE_STATISTICS_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM rfqs
           WHERE pillar IS NOT NULL AND created_at IS NOT NULL),
q AS (SELECT r.pillar, r.month, r.id AS rfq_id, r.created_at, q.supplier_company_id, q.price_sar, q.submitted_at
      FROM rfq_responses q JOIN r ON r.id = q.rfq_id WHERE q.price_sar IS NOT NULL),
f AS (SELECT pillar, month, rfq_id, (epoch_us(min(submitted_at)) - epoch_us(min(created_at))) / 3600000000.0 AS hours
      FROM q GROUP BY ALL),
d AS (SELECT pillar, month, count(*) AS rfqs, count(*) FILTER (WHERE status = 'awarded') / count(*) AS award_rate
      FROM r GROUP BY ALL),
o AS (SELECT pillar, month, count(*) AS quotes, count(DISTINCT supplier_company_id) AS suppliers,
             median(CAST(price_sar AS DOUBLE)) AS median_price FROM q GROUP BY ALL),
h AS (SELECT pillar, month, median(hours) AS median_hours_to_quote FROM f GROUP BY ALL)
SELECT d.pillar, d.month, d.rfqs, d.award_rate, coalesce(o.quotes, 0) AS quotes, coalesce(o.suppliers, 0) AS suppliers,
       o.median_price, h.median_hours_to_quote
FROM d LEFT JOIN o USING (pillar, month) LEFT JOIN h USING (pillar, month)
"""
