"""Which company an owner acts through, and which supplier profile that gives them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.operators.ranking import first_per_key


def owner_company(companies: DataFrame) -> DataFrame:
    """One row per owner (user_id, company_id): their company with the smallest
    created_at (null last), then smallest id. Type and active flag do not matter."""
    owned = companies.filter(F.col("owner_user_id").isNotNull()).select(
        F.col("owner_user_id").alias("user_id"), F.col("id").alias("company_id"), "created_at")
    return first_per_key(owned, ["user_id"],
                         [F.col("created_at").isNull(), F.col("created_at"), F.col("company_id")],
                         ["company_id"])


def owner_profile_ids(companies: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per owner with a profile (user_id, company_id, profile_id).

    The owner's company is the first of their owned companies that has a
    supplier profile, by (created_at nulls last, id).
    """
    with_profile = (companies.filter(F.col("owner_user_id").isNotNull())
                    .select(F.col("owner_user_id").alias("user_id"), F.col("id").alias("company_id"),
                            "created_at")
                    .join(profiles.filter(F.col("company_id").isNotNull())
                          .select("company_id", F.col("id").alias("profile_id")), "company_id"))
    return first_per_key(with_profile, ["user_id"],
                         [F.col("created_at").isNull(), F.col("created_at"), F.col("company_id"),
                          F.col("profile_id")],
                         ["company_id", "profile_id"])
