"""Which directory accounts and outreach-list rows are the same legal entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.operators.components import smallest_reachable
from tendara.sources.tables import Tables

ACCOUNT, LISTED = "companies", "supplier_outreach"


def _plain(text: Column) -> Column:
    """Lower-cased, without white space at both ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(text), r"(?U)^\s+|\s+$", ""), F.lit(""))


def resolve_supplier_entities(t: Tables) -> DataFrame:
    """One row per supplier account and outreach row with its entity and the entity's size.

    Records are linked by a shared website, or a shared name and city, and links chain. The
    records that share a value are each linked to the smallest of them, never to each other.
    """
    accounts = t.companies.filter(F.col("type") == "supplier").select(
        F.lit(ACCOUNT).alias("source"), F.col("id").alias("record_id"), F.col("name_en").alias("name"), "city", "website")
    listed = t.supplier_outreach.select(
        F.lit(LISTED).alias("source"), F.col("no").cast("string").alias("record_id"),
        F.col("company_name").alias("name"), F.col("city_region").alias("city"), "website")
    records = accounts.unionByName(listed)
    site = F.nullif(F.regexp_replace(_plain(F.col("website")), r"^www\.", ""), F.lit(""))
    name, city = _plain(F.col("name")), _plain(F.col("city"))
    shared = F.array(F.when(site.isNotNull(), F.array(site)),
                     F.when(name.isNotNull() & city.isNotNull(), F.array(name, city)))
    node = F.struct("record_id", "source")
    held = records.select(node.alias("a"), F.explode(shared).alias("_value")).filter(F.col("_value").isNotNull())
    links = held.join(held.groupBy("_value").agg(F.min("a").alias("b")), "_value").select("a", "b")
    roots = smallest_reachable(links)
    found = (records.select(node.alias("node"), "source", "record_id").join(roots, "node", "left")
             .select("source", "record_id", F.coalesce("root", "node").alias("_root")))
    sizes = found.groupBy("_root").agg(F.count(F.lit(1)).alias("records"))
    return found.join(sizes, "_root").select("source", "record_id", F.col("_root.record_id").alias("entity_id"), "records")


def repeated_accounts(entities: DataFrame) -> DataFrame:
    """Entities that hold more than one account, with their number of accounts."""
    return (entities.filter(F.col("source") == ACCOUNT).groupBy("entity_id").agg(F.count(F.lit(1)).alias("accounts"))
            .filter(F.col("accounts") > 1))


def listed_with_account(entities: DataFrame) -> DataFrame:
    """Outreach rows whose supplier has an account already."""
    owners = entities.filter(F.col("source") == ACCOUNT).select("entity_id").distinct()
    return entities.filter(F.col("source") == LISTED).join(owners, "entity_id", "left_semi").select(
        F.col("record_id").cast("long").alias("no"), "entity_id")


def listed_without_account(entities: DataFrame) -> DataFrame:
    """Outreach rows that can be imported, with their entity."""
    owners = entities.filter(F.col("source") == ACCOUNT).select("entity_id").distinct()
    return entities.filter(F.col("source") == LISTED).join(owners, "entity_id", "left_anti").select(
        F.col("record_id").cast("long").alias("no"), "entity_id")
