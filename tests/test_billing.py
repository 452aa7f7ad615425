"""Billing, market statistics and documents against reference SQL and row-by-row models."""

import datetime as dt
import decimal

import pytest

from tendara.plans import alerts, billing, documents, market, rfq
from tendara.sources.schemas import TABLE_DDL
from tendara.sources.tables import Tables
from tests.conftest import assert_same, rows_of_duck, rows_of_spark

CASES = {
    "alert_emergency_suppliers": (alerts.alert_emergency_suppliers, alerts.ALERT_EMERGENCY_SUPPLIERS_SQL),
    "reconcile_payments": (billing.reconcile_payments, billing.RECONCILE_PAYMENTS_SQL),
    "revenue_movements": (billing.revenue_movements, billing.REVENUE_MOVEMENTS_SQL),
    "price_statistics": (market.price_statistics, market.PRICE_STATISTICS_SQL),
    "documents": (documents.quote_and_invoice_documents, documents.QUOTE_AND_INVOICE_DOCUMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference_sql(spark, sf001, duck, name):
    plan, sql = CASES[name]
    assert_same(plan(Tables(spark, sf001)), duck, sql)


def test_billing_run_is_complete_and_not_repeated(spark, sf001, duck):
    t = Tables(spark, sf001)
    invoices = billing.bill_subscriptions(t)
    assert rows_of_spark(invoices.drop("invoice_number", "plan_name")) == rows_of_duck(duck, billing.BILL_SUBSCRIPTIONS_SQL)
    numbers = [r[0] for r in invoices.select("invoice_number").collect()]
    stored = {r[0] for r in t.billing_ledger.select("invoice_number").collect()}
    assert len(set(numbers)) == len(numbers) > 0 and not stored & set(numbers)
    entries = billing.ledger_entries(invoices)
    assert entries.count() == len(numbers)
    assert billing.bill_subscriptions(t.replace(billing_ledger=t.billing_ledger.union(entries))).count() == 0


def ledger(spark, rows):
    """Made-up ledger rows, with null in all columns that aren't given."""
    schema = spark.createDataFrame([], TABLE_DDL["billing_ledger"]).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_each_run_of_failures_downgrades(spark, sf001):
    day = lambda n: dt.datetime(2026, 1, 1, 12) + dt.timedelta(days=n)
    tries = {
        "again": [(0, "failed"), (1, "failed"), (2, "failed"), (3, "paid"), (10, "failed"), (11, "failed"), (12, "failed")],
        "slow": [(0, "failed"), (4, "failed"), (8, "failed"), (12, "failed")],
        "week": [(0, "failed"), (3, "failed"), (7, "failed"), (7, "paid")],
        "between": [(0, "failed"), (1, "failed"), (2, "paid"), (3, "failed")],
    }
    rows = [dict(id=i, entry="invoice", company_id=f"c-{i}", amount_sar=decimal.Decimal(10)) for i in tries]
    rows += [dict(id=f"{i}-{k}", entry="payment", invoice_id=i, status=s, created_at=day(d), amount_sar=decimal.Decimal(10))
             for i, attempts in tries.items() for k, (d, s) in enumerate(attempts)]
    found = billing.failed_payment_downgrades(Tables(spark, sf001).replace(billing_ledger=ledger(spark, rows)))
    assert {(r.company_id, r.downgraded_at, r.cleared_at, r.downgraded) for r in found.collect()} == {
        ("c-again", day(2), day(3), False), ("c-again", day(12), None, True)}


def test_texts_in_documents_are_escaped(spark):
    row = spark.sql("""SELECT 'quote' doc_type, 'r' response_id, 'RFQ-1' document_number, 'A & B <b>' buyer_name,
                       '&lt;' supplier_name, CAST(NULL AS INT) lead_time_days, 1.00 subtotal, 0.15 vat, 1.15 total""")
    page = documents.printable(row).first().page
    assert "<td>A &amp; B &lt;b&gt;</td>" in page and "<td>&amp;lt;</td>" in page and "<td>—</td>" in page


def test_refused_invoices_have_a_reason(spark, sf001):
    t = Tables(spark, sf001)
    award = t.rfq_responses.filter("status = 'awarded' AND price_sar IS NOT NULL").join(
        t.rfqs.filter("status = 'awarded'").selectExpr("id AS rfq_id"), "rfq_id", "left_semi").first()
    dear = t.rfq_responses.filter(f"rfq_id = '{award.rfq_id}'").selectExpr(
        "* EXCEPT (price_sar)", "CAST(99000000 AS DECIMAL(12,2)) AS price_sar")
    refused = rfq.refused_invoices(rfq.issue_invoices(t.replace(rfq_responses=dear))).collect()
    assert [(r.rfq_id, "exceeds 99999999.99" in r.reason) for r in refused] == [(award.rfq_id, True)]


def test_each_alerted_supplier_has_a_pending_notice(spark, sf001):
    t = Tables(spark, sf001)
    found = alerts.alert_emergency_suppliers(t)
    notices = alerts.emergency_notices(t, found).collect()
    assert sorted(n.company_id for n in notices) == sorted(r.company_id for r in found.collect())
    assert {n.status for n in notices} <= {"pending"}
