"""Accounts, plans, subscriptions and admin dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.functions.body import BODY, parse_body, text
from tendara.functions.text import is_false, is_true
from tendara.operators.nesting import restrict
from tendara.operators.ownership import owner_company
from tendara.operators.ranking import first_per_key, number_rows, page_rows, top_n_per_key
from tendara.sources.change_log import FIRST_REQUESTS_SQL
from tendara.sources.tables import Tables

# Plans are a short fixed catalogue; anything larger is not broadcast.
MAX_BROADCAST_PLANS = 10_000


def bounded_plans(t: Tables) -> DataFrame:
    """subscription_plans, broadcast only after its row count is checked small."""
    plans = t.subscription_plans
    if plans.limit(MAX_BROADCAST_PLANS + 1).count() <= MAX_BROADCAST_PLANS:
        return F.broadcast(plans)
    return plans


def emergency_queue(t: Tables, keys: DataFrame | None = None, n: int = 50) -> DataFrame:
    """The n newest emergency requests of any status (undated first), or only those
    in `keys`, with positions."""
    rows = restrict(t.emergency_rfqs, keys, "id").select(F.col("id").alias("emergency_id"), "erq_number", "urgency", "status",
                                   "plant_city", "created_at", "deadline")
    return page_rows(rows, [F.col("created_at").desc_nulls_first(), F.col("emergency_id").asc()], 1, n)


def score_history(t: Tables, keys: DataFrame | None = None, n: int = 20) -> DataFrame:
    """Each signed-in user's (or each user in `keys`) n latest local-content score requests."""
    scores = restrict(t.requests("score").filter(F.col("actor_user_id").isNotNull()), keys, "actor_user_id")
    top = top_n_per_key(scores.select(F.col("actor_user_id").alias("user_id"), "request_id", "ts"),
                        ["user_id"], [F.col("ts").desc(), F.col("request_id").asc()], n)
    return top.select("user_id", "request_id", "ts", "position")


# The site's built-in plan list, shown when no stored plan is active:
# (id, name, slug, price_sar, vat_amount_sar, billing_cycle, max_products, max_rfqs_per_month,
#  emergency_access, analytics_access).
BUILTIN_PLANS = [
    ("plan-free", "Free", "free", "0", "0", "monthly", 3, 3, False, False),
    ("plan-verified", "Verified Supplier", "verified", "490", "73.5", "monthly", 20, 25, False, False),
    ("plan-priority", "Priority P1", "priority", "1490", "223.5", "monthly", 100, 100, True, True),
    ("plan-enterprise", "Enterprise", "enterprise", None, None, "annual", -1, -1, True, True),
]
BUILTIN_PLANS_DDL = ("id STRING, name STRING, slug STRING, price_sar STRING, vat_amount_sar STRING, "
                     "billing_cycle STRING, max_products INT, max_rfqs_per_month INT, emergency_access BOOLEAN, "
                     "analytics_access BOOLEAN")


def catalogue_plans(t: Tables) -> DataFrame:
    """Active stored plans, or the built-in list when none is active."""
    cols = ["id", "name", "slug", "price_sar", "vat_amount_sar", "billing_cycle", "max_products",
            "max_rfqs_per_month", "emergency_access", "analytics_access"]
    active = t.subscription_plans.filter(is_true("is_active")).select(*cols)
    builtin = t.spark.createDataFrame(BUILTIN_PLANS, BUILTIN_PLANS_DDL).select(
        "id", "name", "slug", F.col("price_sar").cast("decimal(10,2)").alias("price_sar"),
        F.col("vat_amount_sar").cast("decimal(10,2)").alias("vat_amount_sar"), *cols[5:])
    any_active = active.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 0).select(F.lit(1).alias("_k"))
    fallback = builtin.withColumn("_k", F.lit(1)).join(F.broadcast(any_active), "_k", "left_anti").drop("_k")
    return active.unionByName(fallback)


def plan_catalog(t: Tables) -> DataFrame:
    """Active plans with VAT-inclusive totals (null VAT as 0), cheapest first;
    the built-in list stands in when no stored plan is active."""
    plans = catalogue_plans(t).select(
        F.col("id").alias("plan_id"), "slug", "name", "price_sar", "vat_amount_sar",
        (F.col("price_sar") + F.coalesce(F.col("vat_amount_sar"), F.lit(0).cast("decimal(10,2)")))
        .cast("decimal(11,2)").alias("total_sar"))
    return number_rows(plans, [F.col("price_sar").asc_nulls_last(), F.col("plan_id").asc()])


def _latest_subscriptions(t: Tables, statuses: tuple[str, ...]) -> DataFrame:
    """Per company the newest subscription with a status in `statuses` and a known
    plan (null created_at counts as newest; then smallest id), with the plan slug."""
    plans = bounded_plans(t).select(F.col("id").alias("plan_id"), F.col("slug").alias("plan_slug"))
    subs = (t.subscriptions.filter(F.col("status").isin(*statuses) & F.col("company_id").isNotNull())
            .join(plans, "plan_id"))
    order = [F.col("created_at").isNotNull(), -F.unix_micros("created_at"), F.col("id")]
    return first_per_key(subs, ["company_id"], order,
                         ["id", "status", "plan_slug", "current_period_end"])


def current_subscription(t: Tables, keys: DataFrame | None = None,
                         statuses: tuple[str, ...] = ("active", "trialing")) -> DataFrame:
    """Each company's (or each company in `keys`) current subscription and plan,
    falling back to the free plan."""
    latest = _latest_subscriptions(t, statuses)
    companies = restrict(t.companies.select(F.col("id").alias("company_id")), keys, "company_id")
    return (companies.join(latest, "company_id", "left")
            .select("company_id", F.col("id").alias("subscription_id"), "status",
                    F.when(F.col("id").isNull(), F.lit("free")).otherwise(F.col("plan_slug")).alias("plan_slug"),
                    "current_period_end"))


def account_view(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Each user (or each user in `keys`) with their company, its supplier profile and
    its active subscription."""
    owners = owner_company(t.companies)
    companies = t.companies.select(F.col("id").alias("company_id"), F.struct(
        F.col("id"), F.col("name_en"), F.col("type"), F.col("verified")).alias("company"))
    profiles = first_per_key(
        t.supplier_profiles.filter(F.col("company_id").isNotNull()), ["company_id"], [F.col("id")],
        ["id", "priority_tier", "profile_score"]).select(
        "company_id", F.struct(F.col("id").alias("profile_id"), "priority_tier", "profile_score").alias("supplier"))
    subs = _latest_subscriptions(t, ("active",)).select(
        "company_id", F.struct("id", "plan_slug", "status").alias("subscription"))
    users = restrict(t.users.select(F.col("id").alias("user_id"), "email", "full_name", "role"), keys, "user_id")
    return (users.join(owners, "user_id", "left").join(companies, "company_id", "left")
            .join(profiles, "company_id", "left").join(subs, "company_id", "left")
            .select("user_id", "email", "full_name", "role", "company", "supplier", "subscription"))


def resolve_emails(t: Tables, emails: DataFrame | None = None) -> DataFrame:
    """Every lower-cased email used to log in (or those in `emails`), resolved to its
    user (exact stored match) with the active flag and the user's company
    approvals and score."""
    if emails is None:
        logins = (t.change_requests.filter(F.col("kind") == "login").select("body").distinct()
                  .withColumn(BODY, parse_body("body")))
        emails = logins.select(F.lower(text("email")).alias("email"))
    else:
        emails = emails.select(F.lower(F.col(emails.columns[0])).alias("email"))
    emails = emails.filter(F.col("email").isNotNull()).distinct()
    users = t.users.select("email", F.col("id").alias("user_id"), "is_active")
    owners = owner_company(t.companies)
    companies = t.companies.select(F.col("id").alias("company_id"), "aramco_approved", "sabic_approved",
                                   "iktva_score")
    return (emails.join(users, "email").join(owners, "user_id", "left")
            .join(companies, "company_id", "left")
            .select("email", "user_id", "is_active", "company_id", "aramco_approved", "sabic_approved",
                    "iktva_score"))


AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def platform_stats(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row: users created in the 30 days before as_of, supplier companies, open
    RFQs, new emergencies and published tenders."""
    since = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 30 DAYS")
    parts = [
        t.users.agg(F.count_if(F.col("created_at") > since).alias("new_users")),
        t.companies.agg(F.count_if(F.col("type") == "supplier").alias("supplier_companies")),
        t.rfqs.agg(F.count_if(F.col("status") == "open").alias("open_rfqs")),
        t.emergency_rfqs.agg(F.count_if(F.col("status") == "new").alias("new_emergencies")),
        t.projects.agg(F.count_if(is_true("is_published")).alias("published_projects")),
    ]
    out = parts[0].withColumn("_one", F.lit(1))
    for part in parts[1:]:
        out = out.join(F.broadcast(part.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def recent_users(t: Tables, n: int = 100) -> DataFrame:
    """The n newest user rows, one per owned company (or one with null company fields)."""
    companies = t.companies.filter(F.col("owner_user_id").isNotNull()).select(
        F.col("owner_user_id").alias("user_id"), F.col("id").alias("company_id"),
        F.col("name_en").alias("company_name"), F.col("verified").alias("company_verified"))
    rows = t.users.select(F.col("id").alias("user_id"), "email", "full_name", "role", "created_at").join(
        companies, "user_id", "left")
    order = [F.col("created_at").desc_nulls_first(), F.col("user_id").asc(),
             F.col("company_id").asc_nulls_first()]
    return page_rows(rows, order, 1, n).select(
        "user_id", "email", "full_name", "role", "created_at", "company_id", "company_name",
        "company_verified", "position")


def owner_companies(t: Tables) -> DataFrame:
    """The one company each owner acts through."""
    return owner_company(t.companies)


def pending_suppliers(t: Tables) -> DataFrame:
    """Unverified supplier companies with a profile and an existing owner, newest first."""
    companies = t.companies.filter(is_false("verified") & (F.col("type") == "supplier")).select(
        F.col("id").alias("company_id"), "name_en", "city", "cr_number", "owner_user_id", "created_at")
    profiles = t.supplier_profiles.filter(F.col("company_id").isNotNull()).select(
        "company_id", "priority_tier", "profile_score")
    users = t.users.select(F.col("id").alias("owner_user_id"), F.col("email").alias("owner_email"),
                           F.col("full_name").alias("owner_name"))
    rows = companies.join(profiles, "company_id").join(users, "owner_user_id")
    return number_rows(rows, [F.col("created_at").desc_nulls_first(), F.col("company_id").asc()]).select(
        "company_id", "name_en", "city", "cr_number", "owner_email", "owner_name", "priority_tier",
        "profile_score", "created_at", "position")


# Reference SQL (DuckDB) for the standard account and admin reports.

EMERGENCY_QUEUE_SQL = """
SELECT id AS emergency_id, erq_number, urgency, status, plant_city, created_at, deadline,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INTEGER) AS position
FROM emergency_rfqs ORDER BY created_at DESC NULLS FIRST, id LIMIT 50
"""

PLAN_CATALOG_SQL = """
SELECT id AS plan_id, slug, name, price_sar, vat_amount_sar,
       CAST(price_sar + coalesce(vat_amount_sar, 0) AS DECIMAL(11,2)) AS total_sar,
       CAST(row_number() OVER (ORDER BY price_sar ASC NULLS LAST, id) AS INTEGER) AS position
FROM subscription_plans WHERE is_active
"""

def _latest_subscription_cte(statuses: str) -> str:
    return f"""
SELECT company_id, id, status, slug AS plan_slug, current_period_end FROM (
  SELECT s.*, p.slug, row_number() OVER (PARTITION BY s.company_id ORDER BY s.created_at DESC NULLS FIRST, s.id) AS rn
  FROM subscriptions s JOIN subscription_plans p ON p.id = s.plan_id
  WHERE s.status IN ({statuses}) AND s.company_id IS NOT NULL) WHERE rn = 1
"""


CURRENT_SUBSCRIPTION_SQL = f"""
WITH ls AS ({_latest_subscription_cte("'active', 'trialing'")})
SELECT c.id AS company_id, ls.id AS subscription_id, ls.status,
       CASE WHEN ls.id IS NULL THEN 'free' ELSE ls.plan_slug END AS plan_slug, ls.current_period_end
FROM companies c LEFT JOIN ls ON ls.company_id = c.id
"""

OWNER_COMPANY_SQL = """
SELECT owner_user_id AS user_id, id AS company_id FROM (
  SELECT owner_user_id, id, row_number() OVER (PARTITION BY owner_user_id ORDER BY created_at ASC NULLS LAST, id) AS rn
  FROM companies WHERE owner_user_id IS NOT NULL) WHERE rn = 1
"""

ACCOUNT_VIEW_SQL = f"""
WITH oc AS ({OWNER_COMPANY_SQL}),
ls AS ({_latest_subscription_cte("'active'")}),
sp AS (SELECT company_id, id, priority_tier, profile_score FROM (
         SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY id) AS rn FROM supplier_profiles
         WHERE company_id IS NOT NULL) WHERE rn = 1)
SELECT u.id AS user_id, u.email, u.full_name, u.role,
       CASE WHEN c.id IS NOT NULL THEN {{'id': c.id, 'name_en': c.name_en, 'type': c.type, 'verified': c.verified}} END AS company,
       CASE WHEN sp.id IS NOT NULL THEN {{'profile_id': sp.id, 'priority_tier': sp.priority_tier, 'profile_score': sp.profile_score}} END AS supplier,
       CASE WHEN ls.id IS NOT NULL THEN {{'id': ls.id, 'plan_slug': ls.plan_slug, 'status': ls.status}} END AS subscription
FROM users u LEFT JOIN oc ON oc.user_id = u.id LEFT JOIN companies c ON c.id = oc.company_id
LEFT JOIN sp ON sp.company_id = oc.company_id LEFT JOIN ls ON ls.company_id = oc.company_id
"""

PLATFORM_STATS_SQL = """
SELECT (SELECT count(*) FROM users WHERE created_at > TIMESTAMPTZ '2026-10-01 00:00:00+00' - INTERVAL 30 DAY) AS new_users,
       (SELECT count(*) FROM companies WHERE type = 'supplier') AS supplier_companies,
       (SELECT count(*) FROM rfqs WHERE status = 'open') AS open_rfqs,
       (SELECT count(*) FROM emergency_rfqs WHERE status = 'new') AS new_emergencies,
       (SELECT count(*) FROM projects WHERE is_published) AS published_projects
"""

RECENT_USERS_SQL = """
SELECT u.id AS user_id, u.email, u.full_name, u.role, u.created_at, c.id AS company_id,
       c.name_en AS company_name, c.verified AS company_verified,
       CAST(row_number() OVER (ORDER BY u.created_at DESC NULLS FIRST, u.id, c.id ASC NULLS FIRST) AS INTEGER) AS position
FROM users u LEFT JOIN companies c ON c.owner_user_id = u.id
ORDER BY position LIMIT 100
"""

PENDING_SUPPLIERS_SQL = """
SELECT c.id AS company_id, c.name_en, c.city, c.cr_number, u.email AS owner_email, u.full_name AS owner_name,
       p.priority_tier, p.profile_score, c.created_at,
       CAST(row_number() OVER (ORDER BY c.created_at DESC NULLS FIRST, c.id) AS INTEGER) AS position
FROM companies c JOIN supplier_profiles p ON p.company_id = c.id JOIN users u ON u.id = c.owner_user_id
WHERE c.verified = false AND c.type = 'supplier'
"""

SCORE_HISTORY_SQL = f"""
WITH req AS ({FIRST_REQUESTS_SQL})
SELECT user_id, request_id, ts, position FROM (
  SELECT actor_user_id AS user_id, request_id, ts,
         CAST(row_number() OVER (PARTITION BY actor_user_id ORDER BY ts DESC, request_id) AS INTEGER) AS position
  FROM req WHERE kind = 'score' AND actor_user_id IS NOT NULL) WHERE position <= 20
"""

RESOLVE_EMAILS_SQL = f"""
WITH em AS (SELECT DISTINCT lower(json_extract_string(obj, '$.email')) AS email
       FROM (SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
             FROM change_requests WHERE kind = 'login')
       WHERE json_extract_string(obj, '$.email') IS NOT NULL),
oc AS ({OWNER_COMPANY_SQL})
SELECT em.email, u.id AS user_id, u.is_active, oc.company_id, c.aramco_approved, c.sabic_approved, c.iktva_score
FROM em JOIN users u ON u.email = em.email LEFT JOIN oc ON oc.user_id = u.id
LEFT JOIN companies c ON c.id = oc.company_id
"""
