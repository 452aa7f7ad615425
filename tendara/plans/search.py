"""Directory search and detail: suppliers, their owners' views, and tenders.

All searches answer for every key at once: a filter set gives the whole
ranked result with a `position` column (page n of size k is positions
k(n-1)+1 .. kn), or a single page when `limit` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.functions.text import contains_ci, is_true
from tendara.operators.nesting import empty_if_null, nest, restrict
from tendara.operators.ownership import owner_profile_ids
from tendara.operators.ranking import number_rows, page_rows
from tendara.sources.tables import Tables

def supplier_order() -> list:
    """Tier ascending, verified and profile score descending; nulls last on
    ascending keys and first on descending ones; company id breaks ties."""
    return [F.col("tier").asc_nulls_last(), F.col("verified").desc_nulls_first(),
            F.col("profile_score").desc_nulls_first(), F.col("company_id").asc_nulls_last()]


def supplier_base(t: Tables, pillar: str | None = None, city: str | None = None,
                  tier: str | None = None, aramco: bool = False, sabic: bool = False,
                  emergency: bool = False, search: str | None = None) -> DataFrame:
    """Active supplier companies joined to their profile, with the optional filters ANDed.

    Pillar filters by membership (semi-join); city, name and description are
    case-insensitive substrings; tier is upper-cased; the three flags filter
    only when true. A null field fails the filter that tests it.
    """
    companies = t.companies.filter(is_true("is_active") & (F.col("type") == "supplier"))
    if city is not None:
        companies = companies.filter(contains_ci("city", city))
    if aramco:
        companies = companies.filter(is_true("aramco_approved"))
    if sabic:
        companies = companies.filter(is_true("sabic_approved"))
    profiles = t.supplier_profiles.filter(F.col("company_id").isNotNull())
    if tier is not None:
        profiles = profiles.filter(F.col("priority_tier") == tier.upper())
    if emergency:
        profiles = profiles.filter(is_true("emergency_capable"))
    if pillar is not None:
        with_pillar = t.supplier_pillars.filter(F.col("pillar") == pillar).select(
            F.col("supplier_id").alias("id"))
        profiles = profiles.join(with_pillar, "id", "left_semi")
    base = companies.select(F.col("id").alias("company_id"), F.col("name_en").alias("name"),
                            "city", "verified").join(
        profiles.select("company_id", F.col("id").alias("profile_id"),
                        F.col("priority_tier").alias("tier"), "profile_score", "description_en"),
        "company_id")
    if search is not None:
        base = base.filter(contains_ci("name", search) | contains_ci("description_en", search))
    return base


def _pillar_sets(t: Tables, keep: DataFrame | None = None, categories: bool = False) -> DataFrame:
    fields = {"pillar": "pillar", "primary": "is_primary"}
    if categories:
        fields["categories"] = "sub_categories"
    pillars = t.supplier_pillars
    if keep is not None:
        pillars = pillars.join(keep, "supplier_id", "left_semi")
    return nest(pillars, "supplier_id", fields, "pillars").withColumnRenamed("supplier_id", "profile_id")


def _certification_sets(t: Tables, fields: dict, keep: DataFrame | None = None,
                        distinct: bool = True) -> DataFrame:
    certs = t.supplier_certifications
    if keep is not None:
        certs = certs.join(keep, "supplier_id", "left_semi")
    return (nest(certs, "supplier_id", fields, "certifications", distinct=distinct)
            .withColumnRenamed("supplier_id", "profile_id"))


def supplier_search(t: Tables, pillar: str | None = None, city: str | None = None,
                    tier: str | None = None, aramco: bool = False, sabic: bool = False,
                    emergency: bool = False, search: str | None = None,
                    page: int = 1, limit: int | None = None) -> DataFrame:
    """Faceted supplier search, ranked by tier, verification and profile score.

    Each kept supplier carries all of its distinct {pillar, primary} entries
    (not only the searched pillar) and distinct {standard, verified}
    certifications. Children are aggregated per profile, restricted to the
    kept profiles, before they are joined back.
    """
    base = supplier_base(t, pillar, city, tier, aramco, sabic, emergency, search)
    ranked = page_rows(base, supplier_order(), page, limit)
    keep = ranked.select(F.col("profile_id").alias("supplier_id"))
    pillars = _pillar_sets(t, keep)
    certs = _certification_sets(t, {"standard": "standard", "verified": "verified"}, keep)
    return (ranked.join(pillars, "profile_id", "left").join(certs, "profile_id", "left")
            .select("company_id", "name", "city", "tier", "verified", "profile_score",
                    empty_if_null("pillars"), empty_if_null("certifications"), "position"))


def supplier_count(t: Tables, **filters) -> DataFrame:
    """Number of suppliers matching a filter set before paging (one row, `total`)."""
    return supplier_base(t, **filters).agg(F.count(F.lit(1)).alias("total"))


def _suppliers_with_profile(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    companies = restrict(t.companies.filter(F.col("type") == "supplier").select(
        F.col("id").alias("company_id"), F.col("name_en").alias("name"), "city", "verified"), keys, "company_id")
    profiles = t.supplier_profiles.filter(F.col("company_id").isNotNull()).select(
        "company_id", F.col("id").alias("profile_id"), F.col("priority_tier").alias("tier"),
        "founding_year", F.col("description_en").alias("description"))
    return companies.join(profiles, "company_id")


def supplier_detail(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Every supplier company with a profile (or those in `keys`), active or not, with
    pillars (and their categories) and distinct certifications {standard,
    issuing_body, expiry_date, verified}."""
    base = _suppliers_with_profile(t, keys)
    keep = None if keys is None else base.select(F.col("profile_id").alias("supplier_id"))
    pillars = _pillar_sets(t, keep, categories=True)
    certs = _certification_sets(t, {"standard": "standard", "issuing_body": "issuing_body",
                                    "expiry_date": "expiry_date", "verified": "verified"}, keep)
    return (base.join(pillars, "profile_id", "left").join(certs, "profile_id", "left")
            .select("company_id", "name", "city", "verified", "tier", "founding_year",
                    "description", empty_if_null("pillars"), empty_if_null("certifications")))


def supplier_documents(t: Tables) -> DataFrame:
    """One nested document per supplier company with a profile: name, tier,
    description, distinct pillars and distinct {standard, verified} certifications."""
    base = _suppliers_with_profile(t)
    pillars = _pillar_sets(t)
    certs = _certification_sets(t, {"standard": "standard", "verified": "verified"})
    return (base.join(pillars, "profile_id", "left").join(certs, "profile_id", "left")
            .select("company_id", "name", "tier", "description",
                    empty_if_null("pillars"), empty_if_null("certifications")))


def export_supplier_documents(t: Tables, path: str) -> DataFrame:
    """Write the supplier documents as JSON lines, null fields written as null.

    The target folder must not exist yet; nothing already there is replaced.
    """
    docs = supplier_documents(t)
    docs.write.option("ignoreNullFields", "false").json(path)
    return docs


def owner_profile(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Each owner's (or each user in `keys`) view of their supplier profile, with
    pillars and every certification."""
    owners = restrict(owner_profile_ids(t.companies, t.supplier_profiles), keys, "user_id")
    companies = t.companies.select(F.col("id").alias("company_id"), F.col("name_en").alias("name"),
                                   "cr_number", "vat_number")
    profiles = t.supplier_profiles.select(F.col("id").alias("profile_id"), "description_en",
                                          "description_ar", "profile_score", "profile_complete")
    pillars = _pillar_sets(t, categories=True)
    certs = _certification_sets(
        t, {"id": "id", "standard": "standard", "issuing_body": "issuing_body",
            "certificate_no": "certificate_no", "issued_date": "issued_date",
            "expiry_date": "expiry_date", "verified": "verified"}, distinct=False)
    return (owners.join(companies, "company_id").join(profiles, "profile_id")
            .join(pillars, "profile_id", "left").join(certs, "profile_id", "left")
            .select("user_id", "company_id", "name", "cr_number", "vat_number", "description_en",
                    "description_ar", "profile_score", "profile_complete",
                    empty_if_null("pillars"), empty_if_null("certifications")))


def owner_certifications(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Every owner's (or each user in `keys`) certifications, latest issue first,
    undated last, numbered per owner."""
    owners = restrict(owner_profile_ids(t.companies, t.supplier_profiles), keys, "user_id")
    certs = t.supplier_certifications.select(
        F.col("supplier_id").alias("profile_id"), F.col("id").alias("certification_id"),
        "standard", "issuing_body", "issued_date", "expiry_date", "verified")
    rows = owners.select("user_id", "profile_id").join(certs, "profile_id")
    ranked = number_rows(rows, [F.col("issued_date").desc_nulls_last(),
                                F.col("certification_id").asc()], within=["user_id"])
    return ranked.select("user_id", "certification_id", "standard", "issuing_body", "issued_date",
                         "expiry_date", "verified", "position")


def project_order() -> list:
    """Newest first (undated first), then project id."""
    return [F.col("created_at").desc_nulls_first(), F.col("project_id").asc()]


def project_search(t: Tables, sector: str | None = None, status: str | None = None,
                   client: str | None = None, search: str | None = None,
                   page: int = 1, limit: int | None = None) -> DataFrame:
    """Published tenders, newest first. Sector and status are exact, client a
    case-insensitive substring; search covers title and client (substring) and
    tags (an exact element)."""
    p = t.projects.filter(is_true("is_published"))
    if sector is not None:
        p = p.filter(F.col("sector") == sector)
    if status is not None:
        p = p.filter(F.col("status") == status)
    if client is not None:
        p = p.filter(contains_ci("client", client))
    if search is not None:
        p = p.filter(contains_ci("title", search) | contains_ci("client", search)
                     | F.coalesce(F.array_contains("tags", search), F.lit(False)))
    p = p.select(F.col("id").alias("project_id"), "reference_id", "title", "client", "sector",
                 "status", "estimated_value_sar", "created_at")
    return page_rows(p, project_order(), page, limit)


def expert_search(t: Tables, specialization: str | None = None, city: str | None = None, available: bool = False,
                  aramco: bool = False, search: str | None = None, page: int = 1, limit: int | None = None) -> DataFrame:
    """Verified experts with their names, badge holders first, then by years of
    experience (unknown ones first). Specialization is an exact element, city a
    case-insensitive substring; search covers name, biography and title."""
    # The report shows when the user joined, not when the profile was made.
    e = t.expert_profiles.drop("created_at").filter(is_true("verified"))
    if specialization is not None:
        e = e.filter(F.array_contains("specializations", specialization))
    if city is not None:
        e = e.filter(contains_ci("location_city", city))
    if available:
        e = e.filter(is_true("available"))
    if aramco:
        e = e.filter(is_true("aramco_badge"))
    users = t.users.select(F.col("id").alias("user_id"), F.col("full_name").alias("name"), "created_at")
    e = e.join(users, "user_id")
    if search is not None:
        e = e.filter(contains_ci("name", search) | contains_ci("bio_en", search) | contains_ci("title", search))
    e = e.select(F.col("id").alias("expert_id"), "name", "title", "specializations", "years_experience", "certifications",
                 "aramco_badge", "sabic_badge", "day_rate_sar", "location_city", "bio_en", "views_count", "created_at")
    order = [F.col("aramco_badge").desc_nulls_first(), F.col("years_experience").desc_nulls_first(), F.col("expert_id").asc()]
    return page_rows(e, order, page, limit)


def project_detail(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Detail rows of every published tender (or those in `keys`)."""
    return restrict(t.projects.filter(is_true("is_published")), keys, "id").select(
        F.col("id").alias("project_id"), "reference_id", "title", "client", "sector", "location",
        "estimated_value_sar", "deadline", "iktva_target", "status", "tags", "source_name",
        "source_url")


def sector_stats(t: Tables) -> DataFrame:
    """Tender count and total value per sector over all published tenders,
    largest total first (an all-null total sorts last)."""
    agg = (t.projects.filter(is_true("is_published")).groupBy("sector")
           .agg(F.count(F.lit(1)).alias("tender_count"),
                F.sum("estimated_value_sar").cast("decimal(24,2)").alias("total_value")))
    return number_rows(agg, [F.col("total_value").desc_nulls_last(), F.col("sector").asc_nulls_last()])


# Reference SQL (DuckDB, tables registered under their names) stating what the
# standard searches return; the tests compare the Spark plans with them.

SUPPLIER_SEARCH_VALVES_JUBAIL_SQL = """
WITH base AS (
  SELECT c.id AS company_id, c.name_en AS name, c.city, p.priority_tier AS tier, c.verified,
         p.profile_score, p.id AS profile_id
  FROM companies c JOIN supplier_profiles p ON p.company_id = c.id
  WHERE c.is_active AND c.type = 'supplier' AND c.city ILIKE '%jubail%'
    AND EXISTS (SELECT 1 FROM supplier_pillars sp WHERE sp.supplier_id = p.id AND sp.pillar = 'valves')
),
pil AS (
  SELECT supplier_id, list({'pillar': pillar, 'primary': is_primary}
                           ORDER BY pillar NULLS FIRST, is_primary NULLS FIRST) AS pillars
  FROM (SELECT DISTINCT supplier_id, pillar, is_primary FROM supplier_pillars) GROUP BY supplier_id
),
cer AS (
  SELECT supplier_id, list({'standard': standard, 'verified': verified}
                           ORDER BY standard NULLS FIRST, verified NULLS FIRST) AS certifications
  FROM (SELECT DISTINCT supplier_id, standard, verified FROM supplier_certifications) GROUP BY supplier_id
)
SELECT b.company_id, b.name, b.city, b.tier, b.verified, b.profile_score,
       coalesce(pil.pillars, []) AS pillars, coalesce(cer.certifications, []) AS certifications,
       CAST(row_number() OVER (ORDER BY b.tier ASC NULLS LAST, b.verified DESC NULLS FIRST,
                               b.profile_score DESC NULLS FIRST, b.company_id) AS INTEGER) AS position
FROM base b LEFT JOIN pil ON pil.supplier_id = b.profile_id
            LEFT JOIN cer ON cer.supplier_id = b.profile_id
"""

SUPPLIER_COUNT_P2_EMERGENCY_VALVE_SQL = """
SELECT count(*) AS total
FROM companies c JOIN supplier_profiles p ON p.company_id = c.id
WHERE c.is_active AND c.type = 'supplier' AND p.priority_tier = 'P2' AND p.emergency_capable
  AND (c.name_en ILIKE '%valve%' OR p.description_en ILIKE '%valve%')
"""

SUPPLIER_DETAIL_SQL = """
WITH pil AS (
  SELECT supplier_id, list({'pillar': pillar, 'primary': is_primary, 'categories': sub_categories}
                           ORDER BY pillar NULLS FIRST, is_primary NULLS FIRST, sub_categories NULLS FIRST) AS pillars
  FROM (SELECT DISTINCT supplier_id, pillar, is_primary, sub_categories FROM supplier_pillars) GROUP BY 1
),
cer AS (
  SELECT supplier_id, list({'standard': standard, 'issuing_body': issuing_body, 'expiry_date': expiry_date, 'verified': verified}
                           ORDER BY standard NULLS FIRST, issuing_body NULLS FIRST, expiry_date NULLS FIRST, verified NULLS FIRST) AS certifications
  FROM (SELECT DISTINCT supplier_id, standard, issuing_body, expiry_date, verified FROM supplier_certifications) GROUP BY 1
)
SELECT c.id AS company_id, c.name_en AS name, c.city, c.verified, p.priority_tier AS tier,
       p.founding_year, p.description_en AS description,
       coalesce(pil.pillars, []) AS pillars, coalesce(cer.certifications, []) AS certifications
FROM companies c JOIN supplier_profiles p ON p.company_id = c.id
LEFT JOIN pil ON pil.supplier_id = p.id LEFT JOIN cer ON cer.supplier_id = p.id
WHERE c.type = 'supplier'
"""

OWNER_PROFILE_SQL = """
WITH cand AS (
  SELECT c.owner_user_id AS user_id, c.id AS company_id, p.id AS profile_id,
         row_number() OVER (PARTITION BY c.owner_user_id ORDER BY c.created_at ASC NULLS LAST, c.id, p.id) AS rn
  FROM companies c JOIN supplier_profiles p ON p.company_id = c.id
  WHERE c.owner_user_id IS NOT NULL
),
pil AS (
  SELECT supplier_id, list({'pillar': pillar, 'primary': is_primary, 'categories': sub_categories}
                           ORDER BY pillar NULLS FIRST, is_primary NULLS FIRST, sub_categories NULLS FIRST) AS pillars
  FROM (SELECT DISTINCT supplier_id, pillar, is_primary, sub_categories FROM supplier_pillars) GROUP BY 1
),
cer AS (
  SELECT supplier_id, list({'id': id, 'standard': standard, 'issuing_body': issuing_body,
                            'certificate_no': certificate_no, 'issued_date': issued_date,
                            'expiry_date': expiry_date, 'verified': verified} ORDER BY id) AS certifications
  FROM supplier_certifications GROUP BY 1
)
SELECT k.user_id, k.company_id, c.name_en AS name, c.cr_number, c.vat_number, p.description_en,
       p.description_ar, p.profile_score, p.profile_complete,
       coalesce(pil.pillars, []) AS pillars, coalesce(cer.certifications, []) AS certifications
FROM cand k JOIN companies c ON c.id = k.company_id JOIN supplier_profiles p ON p.id = k.profile_id
LEFT JOIN pil ON pil.supplier_id = k.profile_id LEFT JOIN cer ON cer.supplier_id = k.profile_id
WHERE k.rn = 1
"""

OWNER_CERTIFICATIONS_SQL = """
WITH cand AS (
  SELECT c.owner_user_id AS user_id, p.id AS profile_id,
         row_number() OVER (PARTITION BY c.owner_user_id ORDER BY c.created_at ASC NULLS LAST, c.id, p.id) AS rn
  FROM companies c JOIN supplier_profiles p ON p.company_id = c.id
  WHERE c.owner_user_id IS NOT NULL
)
SELECT k.user_id, s.id AS certification_id, s.standard, s.issuing_body, s.issued_date, s.expiry_date,
       s.verified,
       CAST(row_number() OVER (PARTITION BY k.user_id ORDER BY s.issued_date DESC NULLS LAST, s.id) AS INTEGER) AS position
FROM cand k JOIN supplier_certifications s ON s.supplier_id = k.profile_id
WHERE k.rn = 1
"""

PROJECT_SEARCH_OIL_GAS_VALVES_SQL = """
SELECT id AS project_id, reference_id, title, client, sector, status, estimated_value_sar, created_at,
       CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS INTEGER) AS position
FROM projects
WHERE is_published AND sector = 'Oil & Gas'
  AND (title ILIKE '%valves%' OR client ILIKE '%valves%' OR coalesce(list_contains(tags, 'valves'), false))
"""

EXPERT_SEARCH_VALVES_JUBAIL_SQL = """
SELECT e.id AS expert_id, u.full_name AS name, title, specializations, years_experience, certifications, aramco_badge,
       sabic_badge, day_rate_sar, location_city, bio_en, views_count, u.created_at,
       CAST(row_number() OVER (ORDER BY aramco_badge DESC NULLS FIRST, years_experience DESC NULLS FIRST, e.id) AS INTEGER)
         AS position
FROM expert_profiles e JOIN users u ON u.id = e.user_id
WHERE e.verified AND available AND list_contains(specializations, 'valves') AND location_city ILIKE '%jubail%'
  AND (full_name ILIKE '%valve%' OR bio_en ILIKE '%valve%' OR title ILIKE '%valve%')
"""

PROJECT_DETAIL_SQL = """
SELECT id AS project_id, reference_id, title, client, sector, location, estimated_value_sar, deadline,
       iktva_target, status, tags, source_name, source_url
FROM projects WHERE is_published
"""

SECTOR_STATS_SQL = """
SELECT sector, count(*) AS tender_count, CAST(sum(estimated_value_sar) AS DECIMAL(24,2)) AS total_value,
       CAST(row_number() OVER (ORDER BY sum(estimated_value_sar) DESC NULLS LAST, sector) AS INTEGER) AS position
FROM projects WHERE is_published GROUP BY sector
"""

EXPORT_SUPPLIER_DOCUMENTS_SQL = """
WITH pil AS (
  SELECT supplier_id, list({'pillar': pillar, 'primary': is_primary}
                           ORDER BY pillar NULLS FIRST, is_primary NULLS FIRST) AS pillars
  FROM (SELECT DISTINCT supplier_id, pillar, is_primary FROM supplier_pillars) GROUP BY 1
),
cer AS (
  SELECT supplier_id, list({'standard': standard, 'verified': verified}
                           ORDER BY standard NULLS FIRST, verified NULLS FIRST) AS certifications
  FROM (SELECT DISTINCT supplier_id, standard, verified FROM supplier_certifications) GROUP BY 1
)
SELECT c.id AS company_id, c.name_en AS name, p.priority_tier AS tier, p.description_en AS description,
       coalesce(pil.pillars, []) AS pillars, coalesce(cer.certifications, []) AS certifications
FROM companies c JOIN supplier_profiles p ON p.company_id = c.id
LEFT JOIN pil ON pil.supplier_id = p.id LEFT JOIN cer ON cer.supplier_id = p.id
WHERE c.type = 'supplier'
"""
