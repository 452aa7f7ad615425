"""Printable quotations and tax invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.functions.money import vat, with_vat
from tendara.plans.rfq import _chosen_quotes
from tendara.sources.tables import Tables

NO_NAME = "—"

# What a document shows of its row, in order: label and column.
LINES = (("Buyer", "buyer_name"), ("Supplier", "supplier_name"), ("Lead time (days)", "lead_time_days"),
         ("Subtotal (SAR)", "subtotal"), ("VAT 15% (SAR)", "vat"), ("Total (SAR)", "total"))


def quote_and_invoice_documents(t: Tables, year: int = 2026) -> DataFrame:
    """A quotation for every quote on a known RFQ and an invoice for every awarded RFQ's first awarded quote."""
    rfqs = t.rfqs.select(F.col("id").alias("rfq_id"), "buyer_company_id", F.col("status").alias("_rfq_status"))
    quoted = t.rfq_responses.select(F.col("id").alias("response_id"), "rfq_id", "supplier_company_id", "lead_time_days",
                                    "price_sar").join(rfqs, "rfq_id")
    awarded = _chosen_quotes(t, awarded_only=True).join(rfqs.filter(F.col("_rfq_status") == "awarded"), "rfq_id")
    short = lambda prefix, length: F.concat(F.lit(prefix), F.upper(F.substring("rfq_id", 1, length)))
    rows = (quoted.withColumn("doc_type", F.lit("quote")).withColumn("document_number", short("RFQ-", 8))
            .unionByName(awarded.withColumn("doc_type", F.lit("invoice")).withColumn("document_number", short(f"INV-{year}-", 6))))
    names = t.companies.select("id", "name_en")
    for side in ("buyer", "supplier"):
        found = names.select(F.col("id").alias(f"{side}_company_id"), F.nullif("name_en", F.lit("")).alias("_name"))
        rows = rows.join(found, f"{side}_company_id", "left").withColumn(
            f"{side}_name", F.coalesce("_name", F.lit(NO_NAME))).drop("_name")
    subtotal = F.coalesce("price_sar", F.lit(0)).cast("decimal(12,2)")
    return rows.select("doc_type", "response_id", "rfq_id", "document_number", "buyer_name", "supplier_name",
                       "lead_time_days", subtotal.alias("subtotal"), vat(subtotal).alias("vat"),
                       with_vat(subtotal).alias("total"))


def escaped(text: Column) -> Column:
    """Text that a page shows as it is, whatever characters it has."""
    for plain, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def printable(documents: DataFrame) -> DataFrame:
    """Each document's keys and its `page` in HTML."""
    show = lambda column: escaped(F.coalesce(F.col(column).cast("string"), F.lit(NO_NAME)))
    title = F.when(F.col("doc_type") == "invoice", F.lit("Tax invoice ")).otherwise(F.lit("Quotation "))
    table = [part for label, column in LINES
             for part in (F.lit(f"<tr><th>{label}</th><td>"), show(column), F.lit("</td></tr>\n"))]
    page = F.concat(F.lit('<!DOCTYPE html>\n<html lang="en"><meta charset="utf-8">\n<h1>'), title, show("document_number"),
                    F.lit("</h1>\n<table>\n"), *table, F.lit("</table>\n</html>\n"))
    return documents.select("doc_type", "response_id", "document_number", page.alias("page"))


# Reference SQL (DuckDB).
QUOTE_AND_INVOICE_DOCUMENTS_SQL = """
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY rfq_id ORDER BY price_sar NULLS LAST, submitted_at NULLS LAST, id) AS k
  FROM rfq_responses WHERE status = 'awarded'
), d AS (
  SELECT 'quote' AS doc_type, q.id AS response_id, r.id AS rfq_id, 'RFQ-' || upper(substr(r.id, 1, 8)) AS document_number,
         r.buyer_company_id, q.supplier_company_id, q.lead_time_days, coalesce(q.price_sar, 0) AS subtotal
  FROM rfqs r JOIN rfq_responses q ON q.rfq_id = r.id
  UNION ALL
  SELECT 'invoice', a.id, r.id, 'INV-2026-' || upper(substr(r.id, 1, 6)), r.buyer_company_id, a.supplier_company_id,
         a.lead_time_days, coalesce(a.price_sar, 0)
  FROM rfqs r JOIN a ON a.rfq_id = r.id AND a.k = 1 WHERE r.status = 'awarded'
)
SELECT doc_type, response_id, rfq_id, document_number, coalesce(nullif(b.name_en, ''), '—') AS buyer_name,
       coalesce(nullif(s.name_en, ''), '—') AS supplier_name, lead_time_days, subtotal, round(subtotal * 0.15, 2) AS vat,
       subtotal + round(subtotal * 0.15, 2) AS total
FROM d LEFT JOIN companies b ON b.id = d.buyer_company_id LEFT JOIN companies s ON s.id = d.supplier_company_id
"""
