"""RFQ and quote reports: inboxes, detail, dashboards, quote ranking, documents, invoices.

Quotes are aggregated per RFQ before they meet the RFQ table, so a popular
RFQ or a hot supplier is combined map-side instead of fanned out by joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.functions.money import sequence_number, vat, with_vat
from tendara.functions.text import contains_ci
from tendara.operators.nesting import empty_if_null, nest, restrict
from tendara.operators.ownership import owner_company
from tendara.operators.ranking import first_per_key, number_rows, page_rows, top_n_per_key
from tendara.sources.tables import Tables


def _newest_first(key: str) -> list[Column]:
    return [F.col("created_at").desc_nulls_first(), F.col(key).asc()]


def rfq_inbox(t: Tables, pillar: str | None = None, page: int = 1,
              limit: int | None = None) -> DataFrame:
    """Open RFQs (optionally of one pillar) with the buyer company's name, newest first.
    RFQs without a matching buyer company drop out."""
    rfqs = t.rfqs.filter(F.col("status") == "open")
    if pillar is not None:
        rfqs = rfqs.filter(F.col("pillar") == pillar)
    buyers = t.companies.select(F.col("id").alias("buyer_company_id"), F.col("name_en").alias("buyer_name"))
    rows = rfqs.join(buyers, "buyer_company_id").select(
        F.col("id").alias("rfq_id"), "rfq_number", "title", "pillar", "buyer_name", "budget_sar",
        "delivery_date", "created_at")
    return page_rows(rows, _newest_first("rfq_id"), page, limit)


def buyer_rfqs(t: Tables, keys: DataFrame | None = None, status: str | None = None,
               pillar: str | None = None, region: str | None = None) -> DataFrame:
    """Each owner's RFQs through their company, newest first, numbered per owner.
    Region filters the delivery location as a case-insensitive substring."""
    rfqs = t.rfqs
    if status is not None:
        rfqs = rfqs.filter(F.col("status") == status)
    if pillar is not None:
        rfqs = rfqs.filter(F.col("pillar") == pillar)
    if region is not None:
        rfqs = rfqs.filter(contains_ci("delivery_location", region))
    owners = restrict(owner_company(t.companies), keys, "user_id").withColumnRenamed(
        "company_id", "buyer_company_id")
    rows = owners.join(rfqs, "buyer_company_id").select(
        "user_id", F.col("id").alias("rfq_id"), "rfq_number", "title", "status", "pillar",
        "responses_count", "created_at")
    return number_rows(rows, _newest_first("rfq_id"), within=["user_id"])


def rfq_detail(t: Tables, keys: DataFrame | None = None, with_quotes: bool = True) -> DataFrame:
    """Every RFQ with a buyer company, with all its quotes (sorted by id), each
    naming the quoting supplier company. `with_quotes=False` gives empty lists,
    as for anonymous readers."""
    names = t.companies.select(F.col("id"), F.col("name_en"))
    rfqs = restrict(t.rfqs, keys, "id").join(names.withColumnsRenamed({"id": "buyer_company_id", "name_en": "buyer_name"}),
                       "buyer_company_id").select(F.col("id").alias("rfq_id"), "title", "status", "buyer_name")
    if not with_quotes:
        return rfqs.withColumn("quotes", F.array().cast(
            "array<struct<response_id:string,supplier_name:string,price_sar:decimal(12,2),"
            "lead_time_days:int,status:string,submitted_at:timestamp>>"))
    quotes = restrict(t.rfq_responses, keys, "rfq_id").join(
        names.withColumnsRenamed({"id": "supplier_company_id", "name_en": "supplier_name"}),
        "supplier_company_id", "left")
    nested = nest(quotes, "rfq_id", {"response_id": "id", "supplier_name": "supplier_name",
                                      "price_sar": "price_sar", "lead_time_days": "lead_time_days",
                                      "status": "status", "submitted_at": "submitted_at"},
                  "quotes", distinct=False)
    return rfqs.join(nested, "rfq_id", "left").select("rfq_id", "title", "status", "buyer_name",
                                                      empty_if_null("quotes"))


def _quotes_per_rfq(t: Tables) -> DataFrame:
    return t.rfq_responses.filter(F.col("rfq_id").isNotNull()).groupBy("rfq_id").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.min("price_sar").alias("lowest_price"),
        F.max(F.when(F.col("status") == "awarded", F.col("supplier_company_id"))).alias("awarded_supplier_id"))


def buyer_rfq_stats(t: Tables) -> DataFrame:
    """Per buyer company in rfqs: RFQs in total, open and awarded, and quotes received."""
    quotes = _quotes_per_rfq(t).select("rfq_id", "quote_count")
    rfqs = t.rfqs.filter(F.col("buyer_company_id").isNotNull()).select(
        F.col("id").alias("rfq_id"), "buyer_company_id", "status")
    return (rfqs.join(quotes, "rfq_id", "left").groupBy("buyer_company_id").agg(
        F.count(F.lit(1)).alias("total_rfqs"),
        F.count_if(F.col("status") == "open").alias("open_rfqs"),
        F.count_if(F.col("status") == "awarded").alias("awarded_rfqs"),
        F.coalesce(F.sum("quote_count"), F.lit(0)).cast("long").alias("quotes_received")))


def supplier_rfq_stats(t: Tables, statuses: tuple[str, ...] = ("open",)) -> DataFrame:
    """Per supplier company, over the inbox (RFQs with a status in `statuses` and a
    matching buyer company): inbox total, awarded and open, and RFQs it answered."""
    companies = t.companies.select("id", "type")
    inbox = (t.rfqs.filter(F.col("status").isin(*statuses))
             .join(companies.select(F.col("id").alias("buyer_company_id")), "buyer_company_id", "left_semi")
             .select(F.col("id").alias("rfq_id"), "status"))
    totals = inbox.agg(F.count(F.lit(1)).alias("inbox_total"),
                       F.count_if(F.col("status") == "awarded").alias("inbox_awarded")
                       ).withColumn("_one", F.lit(1))
    answered = (t.rfq_responses.select("rfq_id", "supplier_company_id")
                .join(inbox.select("rfq_id"), "rfq_id", "left_semi")
                .groupBy("supplier_company_id").agg(F.count_distinct("rfq_id").alias("answered")))
    suppliers = companies.filter(F.col("type") == "supplier").select(
        F.col("id").alias("supplier_company_id"), F.lit(1).alias("_one"))
    return (suppliers.join(F.broadcast(totals), "_one").join(answered, "supplier_company_id", "left")
            .select("supplier_company_id", "inbox_total", "inbox_awarded",
                    (F.col("inbox_total") - F.col("inbox_awarded")).alias("inbox_open"),
                    F.coalesce(F.col("answered"), F.lit(0)).cast("long").alias("answered")))


def quote_summary(t: Tables) -> DataFrame:
    """Per RFQ: number of quotes, lowest price and the awarded supplier."""
    return (t.rfqs.select(F.col("id").alias("rfq_id")).join(_quotes_per_rfq(t), "rfq_id", "left")
            .select("rfq_id", F.coalesce(F.col("quote_count"), F.lit(0)).alias("quote_count"),
                    "lowest_price", "awarded_supplier_id"))


def _quote_order() -> list[Column]:
    return [F.col("price_sar").asc_nulls_last(), F.col("submitted_at").asc_nulls_last(),
            F.col("response_id").asc()]


def rank_quotes(t: Tables) -> DataFrame:
    """Rank quotes in each RFQ by price, then time, then id; flag the first as the
    lowest price unless it is the awarded quote."""
    quotes = t.rfq_responses.select(F.col("id").alias("response_id"), "rfq_id", "price_sar",
                                    "submitted_at", "status")
    ranked = number_rows(quotes, _quote_order(), name="quote_rank", within=["rfq_id"])
    return ranked.select("response_id", "rfq_id", "quote_rank",
                         ((F.col("quote_rank") == 1) & ~F.col("status").eqNullSafe("awarded"))
                         .alias("lowest_price_flag"))


def _chosen_quotes(t: Tables, awarded_only: bool) -> DataFrame:
    """Per RFQ the first awarded quote by (price nulls last, time nulls last, id),
    else (unless `awarded_only`) its first quote."""
    q = t.rfq_responses.filter(F.col("rfq_id").isNotNull())
    if awarded_only:
        q = q.filter(F.col("status") == "awarded")
    order = [~F.col("status").eqNullSafe("awarded"), F.col("price_sar").isNull(), F.col("price_sar"),
             F.col("submitted_at").isNull(), F.col("submitted_at"), F.col("response_id")]
    return first_per_key(q.withColumnRenamed("id", "response_id"), ["rfq_id"], order,
                         ["response_id", "price_sar", "supplier_company_id", "lead_time_days"])


def price_documents(t: Tables) -> DataFrame:
    """RFQ document figures for every RFQ: chosen quote, subtotal, VAT, total, number."""
    chosen = _chosen_quotes(t, awarded_only=False)
    subtotal = F.coalesce(F.col("price_sar"), F.lit(0)).cast("decimal(12,2)")
    return (t.rfqs.select(F.col("id").alias("rfq_id")).join(chosen, "rfq_id", "left")
            .select("rfq_id", "response_id", subtotal.alias("subtotal"), vat(subtotal).alias("vat"),
                    with_vat(subtotal).alias("total"),
                    F.concat(F.lit("RFQ-"), F.upper(F.substring("rfq_id", 1, 8))).alias("document_number")))


# The largest total a DECIMAL(10,2) invoice column can hold.
MAX_INVOICE_TOTAL = "99999999.99"


def issue_invoices(t: Tables, as_of: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """An invoice with 15% VAT for every awarded RFQ's first awarded quote;
    totals too large to store are rejected, the rest numbered INV-<year>-k by rfq id."""
    chosen = _chosen_quotes(t, awarded_only=True).filter(F.col("price_sar").isNotNull())
    rows = (t.rfqs.filter(F.col("status") == "awarded").select(F.col("id").alias("rfq_id"))
            .join(chosen, "rfq_id")
            .select("rfq_id", "response_id", "supplier_company_id",
                    F.col("price_sar").cast("decimal(12,2)").alias("subtotal"),
                    vat(F.col("price_sar")).alias("vat"), with_vat(F.col("price_sar")).alias("total")))
    rows = rows.withColumn("status", F.when(F.col("total") > F.lit(MAX_INVOICE_TOTAL).cast("decimal(13,2)"),
                                            F.lit("rejected")).otherwise(F.lit("issued")))
    issued = number_rows(rows.filter(F.col("status") == "issued"), [F.col("rfq_id").asc()], name="_k")
    issued = issued.withColumn("invoice_number", sequence_number("INV", str(as_of.year), F.col("_k"))).drop("_k")
    rejected = rows.filter(F.col("status") == "rejected").withColumn(
        "invoice_number", F.lit(None).cast("string"))
    return issued.unionByName(rejected).select(
        "rfq_id", "response_id", "supplier_company_id", "invoice_number", "subtotal", "vat", "total", "status")


def refused_invoices(invoices: DataFrame) -> DataFrame:
    """Awards that `issue_invoices` gave no invoice, with the reason."""
    return invoices.filter(F.col("status") == "rejected").select(
        "rfq_id", "response_id", "total", F.lit(f"the total exceeds {MAX_INVOICE_TOTAL}, the most an invoice can hold").alias("reason"))


def invoice_history(t: Tables, keys: DataFrame | None = None, n: int = 24,
                    as_of: dt.date = dt.date(2026, 10, 1)) -> DataFrame:
    """Each invoicing company's n latest issued invoices, newest first.

    Invoices come from issue_invoices; the invoicing company is the awarded
    supplier, and an invoice's time is its quote's submission time.
    """
    inv = issue_invoices(t, as_of).filter(F.col("status") == "issued")
    times = t.rfq_responses.select(F.col("id").alias("response_id"), F.col("submitted_at").alias("issued_at"))
    rows = restrict(inv.join(times, "response_id", "left").withColumnRenamed("supplier_company_id", "company_id")
                    .filter(F.col("company_id").isNotNull()), keys, "company_id")
    top = top_n_per_key(rows, ["company_id"], [F.col("issued_at").desc_nulls_last(),
                                               F.col("invoice_number").desc()], n)
    return top.select("company_id", "invoice_number", "rfq_id", "subtotal", "vat", "total", "issued_at",
                      "position")


# Reference SQL (DuckDB) for the standard RFQ reports.

OWNER_COMPANY_CTE = """
SELECT owner_user_id AS user_id, id AS company_id FROM (
  SELECT owner_user_id, id, row_number() OVER (PARTITION BY owner_user_id ORDER BY created_at ASC NULLS LAST, id) AS rn
  FROM companies WHERE owner_user_id IS NOT NULL) WHERE rn = 1
"""

RFQ_INBOX_VALVES_SQL = """
SELECT r.id AS rfq_id, r.rfq_number, r.title, r.pillar, c.name_en AS buyer_name, r.budget_sar,
       r.delivery_date, r.created_at,
       CAST(row_number() OVER (ORDER BY r.created_at DESC NULLS FIRST, r.id) AS INTEGER) AS position
FROM rfqs r JOIN companies c ON c.id = r.buyer_company_id
WHERE r.status = 'open' AND r.pillar = 'valves'
"""

BUYER_RFQS_SQL = f"""
WITH oc AS ({OWNER_COMPANY_CTE})
SELECT oc.user_id, r.id AS rfq_id, r.rfq_number, r.title, r.status, r.pillar, r.responses_count, r.created_at,
       CAST(row_number() OVER (PARTITION BY oc.user_id ORDER BY r.created_at DESC NULLS FIRST, r.id) AS INTEGER) AS position
FROM oc JOIN rfqs r ON r.buyer_company_id = oc.company_id
"""

RFQ_DETAIL_SQL = """
WITH q AS (
  SELECT q.rfq_id, list({'response_id': q.id, 'supplier_name': c.name_en, 'price_sar': q.price_sar,
                         'lead_time_days': q.lead_time_days, 'status': q.status, 'submitted_at': q.submitted_at}
                        ORDER BY q.id) AS quotes
  FROM rfq_responses q LEFT JOIN companies c ON c.id = q.supplier_company_id
  WHERE q.rfq_id IS NOT NULL GROUP BY q.rfq_id
)
SELECT r.id AS rfq_id, r.title, r.status, b.name_en AS buyer_name, coalesce(q.quotes, []) AS quotes
FROM rfqs r JOIN companies b ON b.id = r.buyer_company_id LEFT JOIN q ON q.rfq_id = r.id
"""

BUYER_RFQ_STATS_SQL = """
SELECT r.buyer_company_id, count(*) AS total_rfqs, count(*) FILTER (WHERE r.status = 'open') AS open_rfqs,
       count(*) FILTER (WHERE r.status = 'awarded') AS awarded_rfqs,
       CAST(coalesce(sum(q.n), 0) AS BIGINT) AS quotes_received
FROM rfqs r LEFT JOIN (SELECT rfq_id, count(*) AS n FROM rfq_responses GROUP BY 1) q ON q.rfq_id = r.id
WHERE r.buyer_company_id IS NOT NULL GROUP BY r.buyer_company_id
"""

SUPPLIER_RFQ_STATS_OPEN_SQL = """
WITH inbox AS (SELECT r.id, r.status FROM rfqs r WHERE r.status IN ('open')
               AND r.buyer_company_id IN (SELECT id FROM companies)),
tot AS (SELECT count(*) AS inbox_total, count(*) FILTER (WHERE status = 'awarded') AS inbox_awarded FROM inbox),
ans AS (SELECT supplier_company_id, count(DISTINCT rfq_id) AS answered FROM rfq_responses
        WHERE rfq_id IN (SELECT id FROM inbox) GROUP BY 1)
SELECT c.id AS supplier_company_id, tot.inbox_total, tot.inbox_awarded,
       tot.inbox_total - tot.inbox_awarded AS inbox_open, coalesce(ans.answered, 0) AS answered
FROM companies c, tot LEFT JOIN ans ON ans.supplier_company_id = c.id
WHERE c.type = 'supplier'
"""

QUOTE_SUMMARY_SQL = """
SELECT r.id AS rfq_id, coalesce(q.n, 0) AS quote_count, q.lowest_price, q.awarded_supplier_id
FROM rfqs r LEFT JOIN (
  SELECT rfq_id, count(*) AS n, min(price_sar) AS lowest_price,
         max(supplier_company_id) FILTER (WHERE status = 'awarded') AS awarded_supplier_id
  FROM rfq_responses GROUP BY 1) q ON q.rfq_id = r.id
"""

RANK_QUOTES_SQL = """
SELECT id AS response_id, rfq_id, quote_rank,
       quote_rank = 1 AND status IS DISTINCT FROM 'awarded' AS lowest_price_flag
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY rfq_id ORDER BY price_sar ASC NULLS LAST,
                                         submitted_at ASC NULLS LAST, id) AS INTEGER) AS quote_rank
      FROM rfq_responses)
"""

PRICE_DOCUMENTS_SQL = """
WITH ch AS (
  SELECT rfq_id, id AS response_id, price_sar FROM (
    SELECT *, row_number() OVER (PARTITION BY rfq_id ORDER BY (status = 'awarded') IS NOT TRUE,
                                 price_sar ASC NULLS LAST, submitted_at ASC NULLS LAST, id) AS rn
    FROM rfq_responses WHERE rfq_id IS NOT NULL) WHERE rn = 1
), d AS (
  SELECT r.id AS rfq_id, ch.response_id, CAST(coalesce(ch.price_sar, 0) AS DECIMAL(12,2)) AS subtotal
  FROM rfqs r LEFT JOIN ch ON ch.rfq_id = r.id
)
SELECT rfq_id, response_id, subtotal, CAST(round(subtotal * 0.15, 2) AS DECIMAL(12,2)) AS vat,
       CAST(subtotal + CAST(round(subtotal * 0.15, 2) AS DECIMAL(12,2)) AS DECIMAL(13,2)) AS total,
       'RFQ-' || upper(substr(rfq_id, 1, 8)) AS document_number
FROM d
"""

ISSUE_INVOICES_SQL = """
WITH ch AS (
  SELECT rfq_id, id AS response_id, supplier_company_id, price_sar FROM (
    SELECT *, row_number() OVER (PARTITION BY rfq_id ORDER BY price_sar ASC NULLS LAST,
                                 submitted_at ASC NULLS LAST, id) AS rn
    FROM rfq_responses WHERE status = 'awarded' AND rfq_id IS NOT NULL) WHERE rn = 1
), d AS (
  SELECT r.id AS rfq_id, ch.response_id, ch.supplier_company_id, CAST(ch.price_sar AS DECIMAL(12,2)) AS subtotal,
         CAST(round(ch.price_sar * 0.15, 2) AS DECIMAL(12,2)) AS vat
  FROM rfqs r JOIN ch ON ch.rfq_id = r.id WHERE r.status = 'awarded' AND ch.price_sar IS NOT NULL
), e AS (
  SELECT *, CAST(subtotal + vat AS DECIMAL(13,2)) AS total,
         CASE WHEN subtotal + vat > 99999999.99 THEN 'rejected' ELSE 'issued' END AS status FROM d
)
SELECT rfq_id, response_id, supplier_company_id,
       CASE WHEN status = 'issued' THEN 'INV-2026-' || lpad(CAST(row_number() OVER (PARTITION BY status ORDER BY rfq_id) AS VARCHAR), 5, '0') END AS invoice_number,
       subtotal, vat, total, status
FROM e
"""
