"""Reports without a fixed output checked against plain models of their purpose."""

from tendara.plans import changes, rfq
from tendara.sources.tables import Tables


def test_supplier_reviews_newest_ten(spark, sf001):
    t = Tables(spark, sf001)
    users = {r.id: r.full_name for r in t.users.select("id", "full_name").collect()}
    reviews = [r for r in changes.published_reviews(t).collect()
               if r.target_type == "supplier" and r.reviewer_user_id in users]
    by_target = {}
    for r in reviews:
        by_target.setdefault(r.target_id, []).append(r)
    want = set()
    for target, rows in by_target.items():
        rows.sort(key=lambda r: (-r.created_at.timestamp(), r.review_id))
        want |= {(target, r.review_id, i + 1) for i, r in enumerate(rows[:10])}
    got = {(r.supplier_company_id, r.review_id, r.position) for r in changes.supplier_reviews(t).collect()}
    assert got == want


def test_invoice_history_is_top_24_per_company(spark, sf001):
    t = Tables(spark, sf001)
    hist = rfq.invoice_history(t).collect()
    issued = rfq.issue_invoices(t).filter("status = 'issued' AND supplier_company_id IS NOT NULL")
    per_company = {r.supplier_company_id: r["count"] for r in issued.groupBy("supplier_company_id").count().collect()}
    counts = {}
    for r in hist:
        counts[r.company_id] = counts.get(r.company_id, 0) + 1
    assert counts == {c: min(n, 24) for c, n in per_company.items()}
    assert all(1 <= r.position <= 24 for r in hist)
