"""The supplier outreach list as companies, profiles, pillars and certifications.

The list has a row per company and service, so a company may be on it several times. The tier
is the first two characters of its text (`P1 — Saudi First`), the pillar its number 1-6 in the
site's pillar order (`Pillar 1 — Valves`), and certifications are split on pipes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendara.operators.ranking import first_per_key
from tendara.sources.schemas import PILLARS, TABLE_DDL


def read_supplier_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the list from a CSV file with a header and the columns of the stored table."""
    return (spark.read.option("header", "true").option("encoding", "UTF-8").option("enforceSchema", "true")
            .schema(TABLE_DDL["supplier_outreach"]).csv(path))


def _row_id(table: str, *parts) -> F.Column:
    return F.sha2(F.concat_ws("|", F.lit(table), *parts), 256).substr(1, 32)


def import_supplier_list(rows: DataFrame, entities: DataFrame) -> dict[str, DataFrame]:
    """New companies with a profile, and all their pillars and certifications.

    `entities` (no, entity_id) says which rows are one supplier; rows without an entity, such as
    those of suppliers that have an account, aren't imported, nor are rows without a name. A
    supplier's lowest row gives its company, profile and primary pillar. Ids are hashes of the
    entity, so importing a list twice yields the same ids instead of duplicates.
    """
    number = F.regexp_extract(F.col("pillar"), r"^\s*Pillar\s*([1-6])\b", 1).try_cast("int")
    tier = F.upper(F.substring(F.trim("priority_tier"), 1, 2))
    listed = rows.filter(F.trim("company_name") != "").join(entities.select("no", "entity_id"), "no").select(
        "entity_id", "no", F.trim("company_name").alias("name_en"), F.trim("city_region").alias("city"),
        F.nullif(F.trim("website"), F.lit("")).alias("website"),
        F.when(tier.isin("P1", "P2"), tier).otherwise(F.lit("P1")).alias("priority_tier"),
        F.try_element_at(F.array(*[F.lit(p) for p in PILLARS]), number).alias("pillar"),
        F.col("country").alias("country_of_origin"), F.col("specialization").alias("description_en"), "certifications")
    profile = _row_id("supplier_profiles", "entity_id")
    first = first_per_key(listed, ["entity_id"], ["no"],
                          ["name_en", "city", "website", "priority_tier", "country_of_origin", "description_en"])
    first = first.withColumn("company_id", _row_id("companies", "entity_id"))
    companies = first.select(F.col("company_id").alias("id"), F.lit("supplier").alias("type"), "name_en", "city",
                             "website", F.lit(True).alias("is_active"), F.lit(False).alias("verified"))
    profiles = first.select(profile.alias("id"), "company_id", "priority_tier", "country_of_origin", "description_en")

    offered = listed.filter(F.col("pillar").isNotNull()).groupBy("entity_id", "pillar").agg(F.min("no").alias("no"))
    primary = first_per_key(offered, ["entity_id"], ["no", "pillar"], ["pillar"]).withColumnRenamed("pillar", "_primary")
    pillars = offered.join(primary, "entity_id").select(
        _row_id("supplier_pillars", "entity_id", "pillar").alias("id"), profile.alias("supplier_id"), "pillar",
        (F.col("pillar") == F.col("_primary")).alias("is_primary"), F.array().cast("array<string>").alias("sub_categories"))
    certs = (listed.select("entity_id", F.explode(F.split("certifications", r"\|")).alias("standard"))
             .withColumn("standard", F.trim("standard")).filter(F.col("standard") != "").distinct()
             .select(_row_id("supplier_certifications", "entity_id", "standard").alias("id"),
                     profile.alias("supplier_id"), "standard", F.lit(False).alias("verified")))
    return {"companies": companies, "supplier_profiles": profiles, "supplier_pillars": pillars,
            "supplier_certifications": certs}


def imported_suppliers(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per imported supplier: company, tier, pillars and certifications."""
    def held(table: str, column: str, name: str) -> DataFrame:
        return tables[table].groupBy(F.col("supplier_id")).agg(F.sort_array(F.collect_set(column)).alias(name))

    none = F.array().cast("array<string>")
    return (tables["companies"].select(F.col("id").alias("company_id"), "name_en", "city")
            .join(tables["supplier_profiles"].select(F.col("id").alias("supplier_id"), "company_id", "priority_tier"),
                  "company_id")
            .join(held("supplier_pillars", "pillar", "pillars"), "supplier_id", "left")
            .join(held("supplier_certifications", "standard", "certifications"), "supplier_id", "left")
            .select("company_id", "name_en", "city", "priority_tier", F.coalesce("pillars", none).alias("pillars"),
                    F.coalesce("certifications", none).alias("certifications")))
