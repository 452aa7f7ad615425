"""Notices to suppliers whose plan entitles them to emergency requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.functions.text import is_true
from tendara.plans.accounts import bounded_plans
from tendara.sources.tables import Tables


def alert_emergency_suppliers(t: Tables) -> DataFrame:
    """Verified suppliers and how many new emergencies there are in their service categories.

    An emergency has one category, so the emergencies are counted per category and those few
    counts are added up per supplier; no supplier is paired with single emergencies.
    """
    waiting = t.emergency_rfqs.filter(F.col("status") == "new").groupBy("pillar").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col("urgency") == "critical").alias("_critical"),
        F.min("deadline").alias("_next"))
    plans = bounded_plans(t).filter(is_true("emergency_access")).select(F.col("id").alias("plan_id"))
    entitled = t.subscriptions.filter(F.col("status").isin("active", "trialing")).join(plans, "plan_id", "left_semi").select("company_id")
    companies = (t.companies.filter((F.col("type") == "supplier") & is_true("is_active") & is_true("verified"))
                 .select(F.col("id").alias("company_id")).join(entitled, "company_id", "left_semi"))
    profiles = t.supplier_profiles.filter(is_true("emergency_capable")).select(F.col("id").alias("supplier_id"), "company_id")
    served = (t.supplier_pillars.select("supplier_id", "pillar").join(profiles, "supplier_id")
              .join(companies, "company_id", "left_semi").select("company_id", "pillar").distinct())
    return served.join(waiting, "pillar").groupBy("company_id").agg(
        F.sum("_all").alias("emergencies"), F.sum("_critical").alias("critical"), F.min("_next").alias("next_deadline"))


def emergency_notices(t: Tables, alerts: DataFrame) -> DataFrame:
    """A pending notice to the owner of each alerted company."""
    owners = t.companies.select(F.col("id").alias("company_id"), F.col("owner_user_id").alias("user_id"))
    return alerts.join(owners, "company_id").select(
        "company_id", "user_id", F.lit("emergency_alert").alias("type"), F.lit("whatsapp").alias("channel"),
        F.format_string("%d new emergency requests", "emergencies").alias("subject"),
        F.format_string("%d of them are critical.", "critical").alias("body"), F.lit("pending").alias("status"))


# Reference SQL (DuckDB), from single pairs of supplier and emergency.
ALERT_EMERGENCY_SUPPLIERS_SQL = """
SELECT company_id, count(*) AS emergencies, count(*) FILTER (WHERE urgency = 'critical') AS critical,
       min(deadline) AS next_deadline
FROM (
  SELECT DISTINCT c.id AS company_id, e.id, e.urgency, e.deadline
  FROM emergency_rfqs e JOIN supplier_pillars x ON x.pillar = e.pillar
  JOIN supplier_profiles p ON p.id = x.supplier_id AND p.emergency_capable
  JOIN companies c ON c.id = p.company_id AND c.type = 'supplier' AND c.is_active AND c.verified
  WHERE e.status = 'new' AND EXISTS (
    SELECT 1 FROM subscriptions s JOIN subscription_plans q ON q.id = s.plan_id
    WHERE s.company_id = c.id AND s.status IN ('active', 'trialing') AND q.emergency_access))
GROUP BY company_id
"""
