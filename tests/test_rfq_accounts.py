"""RFQ, account and admin reports against their reference SQL."""

import pytest

from tendara.plans import accounts, rfq
from tendara.sources import change_log
from tendara.sources.tables import Tables
from tests.conftest import assert_same

CASES = [
    (lambda t: rfq.rfq_inbox(t, pillar="valves"), rfq.RFQ_INBOX_VALVES_SQL),
    (rfq.buyer_rfqs, rfq.BUYER_RFQS_SQL),
    (rfq.rfq_detail, rfq.RFQ_DETAIL_SQL),
    (rfq.buyer_rfq_stats, rfq.BUYER_RFQ_STATS_SQL),
    (rfq.supplier_rfq_stats, rfq.SUPPLIER_RFQ_STATS_OPEN_SQL),
    (rfq.quote_summary, rfq.QUOTE_SUMMARY_SQL),
    (rfq.rank_quotes, rfq.RANK_QUOTES_SQL),
    (rfq.price_documents, rfq.PRICE_DOCUMENTS_SQL),
    (rfq.issue_invoices, rfq.ISSUE_INVOICES_SQL),
    (accounts.emergency_queue, accounts.EMERGENCY_QUEUE_SQL),
    (accounts.score_history, accounts.SCORE_HISTORY_SQL),
    (accounts.plan_catalog, accounts.PLAN_CATALOG_SQL),
    (accounts.current_subscription, accounts.CURRENT_SUBSCRIPTION_SQL),
    (accounts.account_view, accounts.ACCOUNT_VIEW_SQL),
    (accounts.resolve_emails, accounts.RESOLVE_EMAILS_SQL),
    (accounts.platform_stats, accounts.PLATFORM_STATS_SQL),
    (accounts.recent_users, accounts.RECENT_USERS_SQL),
    (accounts.owner_companies, accounts.OWNER_COMPANY_SQL),
    (accounts.pending_suppliers, accounts.PENDING_SUPPLIERS_SQL),
    (lambda t: change_log.ingest_change_requests(t.change_requests), change_log.INGEST_CHANGE_REQUESTS_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[sql.strip().split()[0] + str(i) for i, (_, sql) in enumerate(CASES)])
def test_against_reference_sql(spark, sf001, duck, plan, sql):
    assert_same(plan(Tables(spark, sf001)), duck, sql)


def test_builtin_plans_when_none_active(spark, sf001):
    from pyspark.sql import functions as F
    t = Tables(spark, sf001)
    none_active = t.replace(subscription_plans=t.subscription_plans.withColumn("is_active", F.lit(False)))
    slugs = [r.slug for r in accounts.plan_catalog(none_active).orderBy("position").collect()]
    assert slugs == ["free", "verified", "priority", "enterprise"]
    stored = [r.slug for r in accounts.plan_catalog(t).collect()]
    assert "verified" not in stored
