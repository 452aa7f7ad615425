"""The whole log applied as one batch: updated tables keep their shape and keys,
and every request gets one outcome."""

from pyspark.sql import functions as F

from tendara.plans import batch, changes
from tendara.sources.tables import Tables


def test_apply_change_batch(spark, sf001):
    t = Tables(spark, sf001)
    tables, outcomes = batch.apply_change_batch(t)
    assert outcomes.count() == outcomes.select("request_id").distinct().count()
    assert outcomes.count() == t.change_requests.select("request_id").distinct().count()
    for name in ("users", "companies", "supplier_profiles", "supplier_certifications", "rfqs", "rfq_responses",
                 "emergency_rfqs", "projects", "subscriptions"):
        df = tables[name]
        assert df.columns == t.table(name).columns, name
        assert df.count() == df.select("id").distinct().count(), f"{name} ids repeat"
        assert df.count() >= t.table(name).count(), name
    new_rfqs = changes.create_rfqs(t).count()
    assert tables["rfqs"].count() == t.rfqs.count() + new_rfqs
    # Companies created earlier in the batch let their owners' later quotes through.
    tb = t.with_batch_owners(batch.batch_owners(t))
    assert tables["rfq_responses"].count() == t.rfq_responses.count() + changes.submit_quotes(tb).count()
    assert changes.submit_quotes(tb).count() >= changes.submit_quotes(t).count()
    awarded = {r.rfq_id for r in changes.award_rfqs(t).select("rfq_id").distinct().collect()}
    statuses = {r.id: r.status for r in tables["rfqs"].filter(F.col("id").isin(*awarded)).collect()}
    assert set(statuses.values()) <= {"awarded"}
    verified = {r.company_id for r in changes.verify_companies(t).collect()}
    assert all(r.verified for r in tables["companies"].filter(F.col("id").isin(*verified)).collect())
    applied = outcomes.filter("outcome = 'applied'").count()
    assert 0 < applied < outcomes.count()
