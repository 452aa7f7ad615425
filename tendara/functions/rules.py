"""Acceptance rules of every request kind, as ordered (reason, passes) column pairs.

"Required" follows the site: a field is missing when absent, null, '', 0 or
false; ' ' and '0' as text are present. The first failing rule of a request
is its reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendara.functions.body import json_type, nonempty_list, number, string_value, text, truthy

# Address shapes the site checks: strict on sign-up, looser on the expo lead form.
SIGNUP_EMAIL = r"^[^\s@]+@[^\s@]+\.[^\s@]+\z"
LEAD_EMAIL = r"\S+@\S+\.\S+"

SIGNUP_ROLES = ("buyer", "supplier", "expert", "investor")
URGENCIES = ("critical", "urgent", "standard")
MANUFACTURER_CATEGORIES = ("casting", "forging", "materials")
REVIEW_TYPES = ("supplier_rating", "expert_rating")


def _required(*names: str) -> list[tuple[str, Column]]:
    return [(f"missing {n}", truthy(n)) for n in names]


def urgency_ok() -> Column:
    """Urgency absent, or exactly one of the three levels."""
    return json_type("urgency").isNull() | F.coalesce(string_value("urgency").isin(*URGENCIES), F.lit(False))


def rating_ok() -> Column:
    """Rating is a number from 1 to 5."""
    r = number("rating")
    return F.coalesce((r >= 1) & (r <= 5), F.lit(False))


def feedback_type() -> Column:
    """Feedback type, 'platform_rating' when absent."""
    return F.when(json_type("type").isNull(), F.lit("platform_rating")).otherwise(text("type"))


def rules_for(kind: str, actor_role: Column | None = None) -> list[tuple[str, Column]]:
    """Ordered rules of one request kind. `actor_role` is the acting user's role
    (needed for quotes). Kinds without rules accept every request."""
    actor = F.col("actor_user_id").isNotNull()
    if kind == "user":
        return _required("email", "role", "nameEn") + [
            ("invalid role", F.coalesce(string_value("role").isin(*SIGNUP_ROLES), F.lit(False))),
            ("invalid email", F.coalesce(text("email").rlike(SIGNUP_EMAIL), F.lit(False)))]
    if kind == "rfq":
        return _required("title", "description", "pillar")
    if kind == "quote":
        role = actor_role if actor_role is not None else F.lit(None).cast("string")
        return [("actor is not a supplier", F.coalesce(role == "supplier", F.lit(False)))] + _required("priceSar")
    if kind == "award":
        return _required("responseId")
    if kind == "emergency":
        return _required("contactName", "contactPhone", "pillar", "description") + [
            ("invalid urgency", urgency_ok())]
    if kind == "expert":
        return _required("title", "yearsExperience") + [
            ("missing specializations", nonempty_list("specializations"))]
    if kind == "manufacturer":
        return [("invalid category", F.coalesce(string_value("category").isin(*MANUFACTURER_CATEGORIES),
                                                F.lit(False)))] + _required(
            "companyName", "contactName", "email", "phone")
    if kind == "project":
        return _required("title", "client", "sector")
    if kind == "certification":
        return _required("standard")
    if kind == "subscription":
        return _required("planSlug")
    if kind == "feedback":
        review = F.coalesce(feedback_type().isin(*REVIEW_TYPES), F.lit(False))
        return [("invalid rating", rating_ok()),
                ("review needs target and actor",
                 ~review | (truthy("targetId") & truthy("targetType") & actor))]
    if kind == "lead":
        return _required("name", "company", "email", "role", "interest") + [
            ("invalid email", F.coalesce(text("email").rlike(LEAD_EMAIL), F.lit(False)))]
    return []


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The reason of the first failing rule, NULL when all pass."""
    out = F.lit(None).cast("string")
    for reason, ok in reversed(rules):
        out = F.when(~ok, F.lit(reason)).otherwise(out)
    return out


def accepted(rules: list[tuple[str, Column]]) -> Column:
    """All rules pass."""
    out = F.lit(True)
    for _, ok in rules:
        out = out & ok
    return out
