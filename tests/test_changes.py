"""Change jobs against plain row-by-row models of the same requests."""

import json

from tendara.plans import changes
from tendara.sources.change_log import first_received
from tendara.sources.tables import Tables


def _requests(t, kind):
    rows = first_received(t.change_requests).filter(f"kind = '{kind}'").collect()
    return sorted(rows, key=lambda r: (r.ts, r.request_id))


def _body(r):
    try:
        b = json.loads(r.body) if r.body is not None else {}
    except ValueError:
        return {}
    return b if isinstance(b, dict) else {}


def _truthy(v):
    return v not in (None, "", 0, False) and v is not False


def test_register_users_matches_sequential_model(spark, sf001):
    import re
    t = Tables(spark, sf001)
    stored = {r.email for r in t.users.select("email").collect()}
    taken, accepted = set(stored), {}
    for r in _requests(t, "user"):
        b = _body(r)
        if not all(_truthy(b.get(k)) for k in ("email", "role", "nameEn")):
            continue
        if b["role"] not in ("buyer", "supplier", "expert", "investor"):
            continue
        email = str(b["email"])
        if not re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", email):
            continue
        if email.lower() in taken:
            continue
        taken.add(email.lower())
        accepted[r.request_id] = email.lower()
    got = {r.request_id: r.email for r in changes.register_users(t).collect()}
    assert got == accepted


def test_verify_companies_last_accepted_wins(spark, sf001):
    t = Tables(spark, sf001)
    admins = {r.id for r in t.users.filter("role = 'admin'").select("id").collect()}
    companies = {r.id for r in t.companies.select("id").collect()}
    want = {}
    for r in _requests(t, "verification"):
        cid = _body(r).get("id")
        if r.actor_user_id in admins and cid in companies:
            want[cid] = (r.ts, r.actor_user_id)
    got = {r.company_id: (r.verified_at, r.verified_by) for r in changes.verify_companies(t).collect()}
    assert got == want


def test_quotes_refused_after_award(spark, sf001):
    t = Tables(spark, sf001)
    awards = {}
    for r in changes.accepted_awards(t).collect():
        key = (r.ts, r.request_id)
        awards[r.rfq_id] = min(awards.get(r.rfq_id, key), key)
    for q in changes.submit_quotes(t).collect():
        first = awards.get(q.rfq_id)
        assert first is None or (q.submitted_at, q.request_id) < first


def test_lifecycle_counts_add_accepted_quotes(spark, sf001):
    t = Tables(spark, sf001)
    state = {r.rfq_id: r for r in changes.rfq_lifecycle_state(t).collect()}
    stored = {}
    for r in t.rfq_responses.select("rfq_id").collect():
        stored[r.rfq_id] = stored.get(r.rfq_id, 0) + 1
    added = {}
    for r in changes.submit_quotes(t).collect():
        added[r.rfq_id] = added.get(r.rfq_id, 0) + 1
    assert len(state) == t.rfqs.count()
    for rfq_id, row in state.items():
        assert row.quote_count == stored.get(rfq_id, 0) + added.get(rfq_id, 0)
