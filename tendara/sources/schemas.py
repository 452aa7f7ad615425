"""Declared schemas of the marketplace tables, as Spark DDL.

Ids are UUID-shaped strings, timestamps are UTC instants, money is SAR in
fixed-point decimals. Numbers the site stores as text (employee counts,
revenue bands, tender deadlines such as `Q1 2027`) stay strings.
"""

from __future__ import annotations

TABLE_DDL: dict[str, str] = {
    "users": (
        "id STRING, email STRING, phone STRING, whatsapp STRING, full_name STRING, role STRING, "
        "language STRING, email_verified BOOLEAN, phone_verified BOOLEAN, is_active BOOLEAN, "
        "last_login TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "companies": (
        "id STRING, owner_user_id STRING, type STRING, name_en STRING, name_ar STRING, "
        "cr_number STRING, vat_number STRING, iktva_score DECIMAL(5,2), aramco_approved BOOLEAN, "
        "sabic_approved BOOLEAN, city STRING, region STRING, address STRING, "
        "national_address STRING, website STRING, logo_url STRING, is_active BOOLEAN, "
        "verified BOOLEAN, verified_at TIMESTAMP, verified_by STRING, created_at TIMESTAMP, "
        "updated_at TIMESTAMP"),
    "supplier_profiles": (
        "id STRING, company_id STRING, priority_tier STRING, country_of_origin STRING, "
        "founding_year INT, employee_count STRING, annual_revenue_sar STRING, "
        "emergency_capable BOOLEAN, emergency_response_hr INT, description_en STRING, "
        "description_ar STRING, profile_complete BOOLEAN, profile_score INT, views_count INT, "
        "rfq_count INT, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "supplier_pillars": (
        "id STRING, supplier_id STRING, pillar STRING, sub_categories ARRAY<STRING>, "
        "iktva_score DECIMAL(5,2), is_primary BOOLEAN, created_at TIMESTAMP"),
    "supplier_certifications": (
        "id STRING, supplier_id STRING, standard STRING, issuing_body STRING, "
        "certificate_no STRING, issued_date DATE, expiry_date DATE, document_url STRING, "
        "verified BOOLEAN, created_at TIMESTAMP"),
    "subscription_plans": (
        "id STRING, name STRING, slug STRING, price_sar DECIMAL(10,2), "
        "vat_amount_sar DECIMAL(10,2), billing_cycle STRING, features STRING, max_products INT, "
        "max_rfqs_per_month INT, emergency_access BOOLEAN, analytics_access BOOLEAN, "
        "is_active BOOLEAN, created_at TIMESTAMP"),
    "subscriptions": (
        "id STRING, company_id STRING, plan_id STRING, status STRING, started_at TIMESTAMP, "
        "current_period_start TIMESTAMP, current_period_end TIMESTAMP, cancelled_at TIMESTAMP, "
        "cancel_reason STRING, moyasar_subscription_id STRING, created_at TIMESTAMP, "
        "updated_at TIMESTAMP"),
    "rfqs": (
        "id STRING, rfq_number STRING, buyer_company_id STRING, buyer_user_id STRING, "
        "pillar STRING, title STRING, description STRING, quantity STRING, "
        "delivery_location STRING, delivery_date DATE, budget_sar DECIMAL(12,2), "
        "iktva_required DECIMAL(5,2), standards_required ARRAY<STRING>, "
        "attachments ARRAY<STRING>, status STRING, responses_count INT, created_at TIMESTAMP, "
        "updated_at TIMESTAMP"),
    "rfq_responses": (
        "id STRING, rfq_id STRING, supplier_company_id STRING, supplier_user_id STRING, "
        "price_sar DECIMAL(12,2), lead_time_days INT, iktva_score DECIMAL(5,2), notes STRING, "
        "attachments ARRAY<STRING>, status STRING, submitted_at TIMESTAMP"),
    "emergency_rfqs": (
        "id STRING, erq_number STRING, requester_user_id STRING, requester_company STRING, "
        "plant_name STRING, plant_city STRING, contact_name STRING, contact_phone STRING, "
        "contact_whatsapp STRING, pillar STRING, description STRING, urgency STRING, "
        "plant_down BOOLEAN, quantity STRING, location STRING, deadline TIMESTAMP, "
        "status STRING, assigned_supplier_id STRING, assigned_at TIMESTAMP, "
        "resolved_at TIMESTAMP, resolution_notes STRING, created_at TIMESTAMP"),
    "projects": (
        "id STRING, reference_id STRING, title STRING, client STRING, sector STRING, "
        "location STRING, estimated_value_sar DECIMAL(14,2), deadline STRING, "
        "iktva_target DECIMAL(5,2), status STRING, tags ARRAY<STRING>, source_name STRING, "
        "source_url STRING, notes STRING, added_by STRING, is_published BOOLEAN, "
        "views_count INT, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "change_requests": (
        "request_id STRING, kind STRING, ts TIMESTAMP, received_at TIMESTAMP, "
        "actor_user_id STRING, body STRING"),
    "expert_profiles": (
        "id STRING, user_id STRING, title STRING, specializations ARRAY<STRING>, "
        "years_experience INT, certifications ARRAY<STRING>, aramco_badge BOOLEAN, "
        "sabic_badge BOOLEAN, available BOOLEAN, day_rate_sar DECIMAL(10,2), "
        "location_city STRING, cv_url STRING, linkedin_url STRING, bio_en STRING, bio_ar STRING, "
        "verified BOOLEAN, views_count INT, created_at TIMESTAMP, updated_at TIMESTAMP"),
    "billing_ledger": (
        "id STRING, entry STRING, company_id STRING, status STRING, amount_sar DECIMAL(10,2), "
        "created_at TIMESTAMP, subscription_id STRING, invoice_number STRING, zatca_status STRING, "
        "issue_date DATE, supply_date DATE, due_date DATE, subtotal_sar DECIMAL(10,2), "
        "vat_amount_sar DECIMAL(10,2), line_items STRING, invoice_id STRING, currency STRING, "
        "payment_method STRING, paid_at TIMESTAMP, refunded_at TIMESTAMP, refund_reason STRING"),
    "supplier_outreach": (
        "no BIGINT, country STRING, priority_tier STRING, pillar STRING, company_name STRING, "
        "specialization STRING, city_region STRING, certifications STRING, reference_source STRING, "
        "website STRING, contact_status STRING, notes STRING"),
}

# The marketplace tables in load order, without the directories and ledgers that single jobs read.
TABLE_NAMES: tuple[str, ...] = tuple(
    name for name in TABLE_DDL if name not in ("expert_profiles", "billing_ledger", "supplier_outreach"))

# The site's enumerated domains, as its schema's CHECK constraints list them.
USER_ROLES = ("buyer", "supplier", "expert", "investor", "admin")
COMPANY_TYPES = ("supplier", "buyer", "epc", "investor")
PRIORITY_TIERS = ("P1", "P2")
PILLARS = ("valves", "parts", "machining", "3dprint", "tpi", "rental")
URGENCIES = ("critical", "urgent", "standard")
SUBSCRIPTION_STATUSES = ("active", "cancelled", "past_due", "trialing", "pending")
RFQ_STATUSES = ("open", "closed", "awarded", "cancelled")
QUOTE_STATUSES = ("submitted", "shortlisted", "awarded", "rejected")
EMERGENCY_STATUSES = ("new", "assigned", "responding", "resolved")
PROJECT_STATUSES = ("Open", "Tendering", "Upcoming", "Closed")

# The request kinds the site logs.
REQUEST_KINDS = (
    "view", "login", "quote", "rfq", "profile", "user", "score", "expert", "certification",
    "emergency", "award", "feedback", "lead", "subscription", "manufacturer", "assignment",
    "verification", "cancellation", "project",
)

# Column defaults of the site's schema; `now` stands for the time of the change.
TABLE_DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"language": "en", "email_verified": False, "phone_verified": False, "is_active": True,
              "created_at": "now", "updated_at": "now"},
    "companies": {"aramco_approved": False, "sabic_approved": False, "is_active": True, "verified": False,
                  "created_at": "now", "updated_at": "now"},
    "supplier_profiles": {"priority_tier": "P1", "country_of_origin": "Saudi Arabia", "emergency_capable": False,
                          "profile_complete": False, "profile_score": 0, "views_count": 0, "rfq_count": 0,
                          "created_at": "now", "updated_at": "now"},
    "supplier_pillars": {"sub_categories": [], "is_primary": False, "created_at": "now"},
    "supplier_certifications": {"verified": False, "created_at": "now"},
    "subscription_plans": {"billing_cycle": "monthly", "features": "{}", "emergency_access": False,
                           "analytics_access": False, "is_active": True, "created_at": "now"},
    "subscriptions": {"status": "active", "started_at": "now", "created_at": "now", "updated_at": "now"},
    "rfqs": {"standards_required": [], "attachments": [], "status": "open", "responses_count": 0,
             "created_at": "now", "updated_at": "now"},
    "expert_profiles": {"specializations": [], "certifications": [], "aramco_badge": False, "sabic_badge": False,
                        "available": True, "verified": False, "views_count": 0, "created_at": "now", "updated_at": "now"},
    "rfq_responses": {"attachments": [], "status": "submitted", "submitted_at": "now"},
    "emergency_rfqs": {"plant_down": False, "status": "new", "created_at": "now"},
    "projects": {"status": "Open", "tags": [], "is_published": True, "views_count": 0, "created_at": "now",
                 "updated_at": "now"},
}
