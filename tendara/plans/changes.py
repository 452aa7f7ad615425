"""Applying the logged change requests to the snapshot tables.

Every job takes the whole log and gives the same result as applying its
requests one at a time in (ts, request_id) order. The sequential rules reduce
to per-key aggregates, so no job replays a key's history in one task:

* unique insert (sign-ups, tender reference ids): the first valid request per
  key that is not already stored;
* patch (profiles): per field, the last request that sent a non-null value;
* overwrite (experts, assignments, verifications, cancellations): the last
  accepted request per key;
* guarded append (quotes): a quote is accepted while the RFQ is open, i.e.
  before the first accepted award ordered ahead of it.

`max_by`/`min` over (ts, request_id) structs combine map-side, so a hot key
(the procurement desk's requests, the hot supplier's quotes) is reduced before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendara.functions import rules
from tendara.functions.body import (BODY, iso_date, json_type, null_unless_truthy, number,
                                    present, string_list, string_value, text, truthy, value_truthy,
                                    variant_list)
from tendara.functions.scoring import profile_score
from tendara.operators.nesting import restrict
from tendara.operators.ownership import owner_company, owner_profile_ids
from tendara.operators.ranking import first_per_key, top_n_per_key
from tendara.plans.accounts import bounded_plans
from tendara.plans.scoring import SCORE_LOCAL_CONTENT_SQL as _SCORE_SQL
from tendara.plans.scoring import SCORE_PROFILES_SQL as SCORE_PROFILES_SQL_REF
from tendara.plans.scoring import (accepted_emergency_requests, accepted_rfq_requests, effective_urgency,
                                   local_content_scores, numbered, sla_deadline)
from tendara.sources.request_sql import (in_set, j_date, j_list, j_num, j_present, j_string, j_text, j_truthy,
                                         j_type, required, requests_cte)
from tendara.sources.tables import Tables


def _order() -> Column:
    """The application order of requests."""
    return F.struct("ts", "request_id")


def last_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last row per key in (ts, request_id) order, as an aggregate."""
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), _order()).alias("_last")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_last.{c}").alias(c) for c in columns])


def first_in_order(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The first row per key in (ts, request_id) order, as an aggregate."""
    return first_per_key(df, [key], [F.col("ts"), F.col("request_id")], columns)


_SINCE_TYPE = "struct<ts:timestamp,request_id:string>"


def owners_at(t: Tables) -> DataFrame:
    """Actors and the company they act through (actor_user_id, company_id,
    profile_id, _since): stored owners from the start (_since NULL), and owners
    of companies created earlier in the same batch from their creating request."""
    stored = owner_company(t.companies).select(F.col("user_id").alias("actor_user_id"), "company_id",
                                               F.lit(None).cast("string").alias("profile_id"),
                                               F.lit(None).cast(_SINCE_TYPE).alias("_since"))
    if t.batch_owners is None:
        return stored
    return stored.unionByName(t.batch_owners.select("actor_user_id", "company_id", "profile_id", "_since"))


def owned_by_then() -> Column:
    """The ownership row applies to the request: stored, or created before it."""
    return F.col("_since").isNull() | (_order() > F.col("_since"))


def _actor_roles(t: Tables) -> DataFrame:
    return t.users.select(F.col("id").alias("actor_user_id"), F.col("role").alias("actor_role"))


# ---------------------------------------------------------------- accounts

def register_users(t: Tables) -> DataFrame:
    """Accepted sign-ups: valid requests whose lower-cased email is neither stored
    (exactly) nor taken by an earlier accepted request."""
    reqs = t.requests("user")
    valid = reqs.filter(rules.accepted(rules.rules_for("user"))).select(
        "request_id", "ts", F.lower(text("email")).alias("email"), string_value("role").alias("role"),
        text("nameEn").alias("full_name"),
        F.when(truthy("companyName") & string_value("role").isin("supplier", "buyer", "investor"),
               text("companyName")).alias("company_name"))
    fresh = valid.join(t.users.select("email"), "email", "left_anti")
    firsts = first_in_order(fresh, "email", ["request_id", "role", "full_name", "company_name"])
    return firsts.select("request_id", "email", "role", "full_name", "company_name",
                         (F.col("company_name").isNotNull() & (F.col("role") == "supplier")).alias("has_profile"))


def record_logins(t: Tables) -> DataFrame:
    """Latest successful login time of every active user with one."""
    logins = t.requests("login").filter(F.col("actor_user_id").isNotNull())
    active = t.users.filter(F.col("is_active").eqNullSafe(True)).select(F.col("id").alias("actor_user_id"))
    return (logins.join(active, "actor_user_id", "left_semi").groupBy("actor_user_id")
            .agg(F.max("ts").alias("last_login")).withColumnRenamed("actor_user_id", "user_id"))


def users_with_logins(t: Tables) -> DataFrame:
    """The users table with last_login replaced for users who logged in."""
    new = record_logins(t).withColumnRenamed("user_id", "id")
    return (t.users.join(new.withColumnRenamed("last_login", "_new_login"), "id", "left")
            .withColumn("last_login", F.coalesce("_new_login", "last_login")).drop("_new_login"))


# ---------------------------------------------------------------- supplier profiles

# Profile request fields and the stored columns they patch, with their types.
PROFILE_FIELDS = {
    "company_name": ("companyName", "string"),
    "city": ("city", "string"),
    "website": ("website", "string"),
    "cr_number": ("crNumber", "string"),
    "founding_year": ("foundingYear", "int"),
    "description_en": ("descriptionEn", "string"),
}


def _field_value(name: str, kind: str) -> Column:
    return number(name, "int") if kind == "int" else text(name)


def patch_supplier_profiles(t: Tables) -> DataFrame:
    """Per actor: the patched company and profile fields and the completeness
    score of their last request's own body."""
    reqs = t.requests("profile").filter(F.col("actor_user_id").isNotNull())
    cols = [F.col("actor_user_id"), F.col("ts"), F.col("request_id"),
            profile_score().alias("_score")]
    for out, (field, kind) in PROFILE_FIELDS.items():
        cols += [_field_value(field, kind).alias(out), present(field).alias(f"_has_{out}")]
    rows = reqs.select(*cols)
    aggs = [F.max_by(F.col("_score"), _order()).alias("profile_score")]
    for out in PROFILE_FIELDS:
        aggs.append(F.max_by(F.col(out), F.when(F.col(f"_has_{out}"), _order())).alias(f"_sent_{out}"))
        aggs.append(F.max(F.col(f"_has_{out}")).alias(f"_any_{out}"))
    patched = rows.groupBy("actor_user_id").agg(*aggs).withColumnRenamed("actor_user_id", "user_id")
    owners = owner_company(t.companies)
    companies = t.companies.select(F.col("id").alias("company_id"), F.col("name_en").alias("_old_company_name"),
                                   F.col("city").alias("_old_city"), F.col("website").alias("_old_website"),
                                   F.col("cr_number").alias("_old_cr_number"))
    profiles = first_per_key(t.supplier_profiles.filter(F.col("company_id").isNotNull()), ["company_id"],
                             [F.col("id")], ["founding_year", "description_en"]).select(
        "company_id", F.col("founding_year").alias("_old_founding_year"),
        F.col("description_en").alias("_old_description_en"))
    merged = (patched.join(owners, "user_id", "left").join(companies, "company_id", "left")
              .join(profiles, "company_id", "left"))
    out = [F.col("user_id"), F.col("company_id")]
    for name in PROFILE_FIELDS:
        old = F.col(f"_old_{name}")
        if name == "company_name":
            old = F.when(F.col("company_id").isNull(), F.lit("My Company")).otherwise(old)
        out.append(F.when(F.col(f"_any_{name}"), F.col(f"_sent_{name}")).otherwise(old).alias(name))
    out += [F.col("profile_score"), (F.col("profile_score") >= 70).alias("profile_complete")]
    return merged.select(*out)


def replace_pillars(t: Tables) -> DataFrame:
    """Per actor, the entries of their last non-empty pillar list, which replace
    the profile's pillars."""
    reqs = t.requests("profile").filter(F.col("actor_user_id").isNotNull())
    lists = reqs.select("actor_user_id", "ts", "request_id", variant_list("pillars").alias("_pillars")).filter(
        F.size("_pillars") > 0)
    last = lists.groupBy("actor_user_id").agg(F.max_by("_pillars", _order()).alias("_pillars"))
    entries = last.select(F.col("actor_user_id").alias("user_id"), F.explode("_pillars").alias("_e"))
    e = F.col("_e")
    return entries.select(
        "user_id", F.try_variant_get(e, "$.pillar", "string").alias("pillar"),
        value_truthy(F.variant_get(e, "$.isPrimary", "variant")).alias("is_primary"),
        F.coalesce(F.when(F.schema_of_variant(F.variant_get(e, "$.categories", "variant")).startswith("ARRAY"),
                          F.try_variant_get(e, "$.categories", "array<string>")),
                   F.array().cast("array<string>")).alias("sub_categories"))


def add_certifications(t: Tables) -> DataFrame:
    """Certifications appended, unverified, to the sending owner's profile."""
    reqs = t.requests("certification").filter(
        F.col("actor_user_id").isNotNull() & rules.accepted(rules.rules_for("certification")))
    owners = owner_profile_ids(t.companies, t.supplier_profiles).select(
        F.col("user_id").alias("actor_user_id"), "profile_id", F.lit(None).cast(_SINCE_TYPE).alias("_since"))
    if t.batch_owners is not None:
        owners = owners.unionByName(t.batch_owners.select("actor_user_id", "profile_id", "_since"))
    return reqs.join(owners, "actor_user_id").filter(owned_by_then()).select(
        "request_id", F.col("profile_id").alias("supplier_id"), text("standard").alias("standard"),
        text("issuingBody").alias("issuing_body"), text("certificateNo").alias("certificate_no"),
        iso_date("issuedDate").alias("issued_date"), iso_date("expiryDate").alias("expiry_date"),
        F.lit(False).alias("verified"))


# Manufacturer category to pillar, and the lists forming its sub-categories.
MANUFACTURER_PILLARS = {"casting": "machining", "forging": "machining", "materials": "parts"}
MANUFACTURER_LISTS = {"casting": ("castingProcesses", "materials"),
                      "forging": ("forgingTypes", "materials"),
                      "materials": ("productLines", "grades")}


def list_or_empty(name: str) -> Column:
    """A list field as text elements, [] when absent or not a list."""
    return F.coalesce(string_list(name), F.array().cast("array<string>"))


def register_manufacturers(t: Tables) -> DataFrame:
    """Per accepted registration: the company it updates (or creates), its pillar
    and sub-categories."""
    reqs = t.requests("manufacturer").filter(
        rules.accepted(rules.rules_for("manufacturer")))
    category = string_value("category")
    pillar = F.create_map(*[x for k, v in MANUFACTURER_PILLARS.items() for x in (F.lit(k), F.lit(v))])
    subs = F.lit(None).cast("array<string>")
    for cat, (a, b) in MANUFACTURER_LISTS.items():
        subs = F.when(category == cat, F.concat(list_or_empty(a), list_or_empty(b))).otherwise(subs)
    rows = reqs.select("request_id", "ts", "actor_user_id", F.try_element_at(pillar, category).alias("pillar"),
                       subs.alias("sub_categories"))
    owners = owner_company(t.companies).withColumnRenamed("user_id", "actor_user_id")
    rows = rows.join(owners, "actor_user_id", "left")
    signed_new = rows.filter(F.col("actor_user_id").isNotNull() & F.col("company_id").isNull())
    creators = first_in_order(signed_new, "actor_user_id", ["request_id"]).select(
        "request_id", F.lit(True).alias("_creates"))
    rows = rows.join(creators, "request_id", "left")
    new_company = (F.col("actor_user_id").isNull() | F.coalesce(F.col("_creates"), F.lit(False)))
    return rows.select("request_id", "company_id", "pillar", "sub_categories", new_company.alias("new_company"))


# Stored fields of an expert submission; the expert report leaves the last three out.
EXPERT_FIELDS = ["title", "specializations", "years_experience", "certifications", "aramco_badge", "sabic_badge",
                 "available", "day_rate_sar", "location_city", "bio_en", "cv_url", "linkedin_url", "bio_ar"]


def expert_submissions(t: Tables) -> DataFrame:
    """Valid expert submissions with EXPERT_FIELDS, the lower-cased email, and whether they can open an account."""
    reqs = t.requests("expert").filter(rules.accepted(rules.rules_for("expert")))
    fields = [
        text("title").alias("title"), string_list("specializations").alias("specializations"),
        number("yearsExperience", "int").alias("years_experience"),
        list_or_empty("certifications").alias("certifications"),
        F.when(present("aramcoBadge"), truthy("aramcoBadge")).otherwise(F.lit(False)).alias("aramco_badge"),
        F.when(present("sabicBadge"), truthy("sabicBadge")).otherwise(F.lit(False)).alias("sabic_badge"),
        F.when(present("available"), truthy("available")).otherwise(F.lit(True)).alias("available"),
        null_unless_truthy(number("dayRateSar", "decimal(10,2)"), "dayRateSar").alias("day_rate_sar"),
        text("locationCity").alias("location_city"), text("bioEn").alias("bio_en"), text("cvUrl").alias("cv_url"),
        text("linkedinUrl").alias("linkedin_url"), text("bioAr").alias("bio_ar")]
    return reqs.select("request_id", "ts", "actor_user_id", F.lower(text("email")).alias("_email"),
                       (truthy("email") & truthy("fullName")).alias("_account"), text("fullName").alias("full_name"),
                       null_unless_truthy(text("phone"), "phone").alias("phone"), *fields)


def upsert_experts(t: Tables) -> DataFrame:
    """Expert profiles after the submissions: one row per user (or created user)
    from their last accepted submission; verification is not granted here."""
    rows, names = expert_submissions(t), EXPERT_FIELDS[:-3]
    signed = last_per_key(rows.filter(F.col("actor_user_id").isNotNull()), "actor_user_id", names).withColumn(
        "user_id", F.col("actor_user_id"))
    anonymous = (rows.filter(F.col("actor_user_id").isNull() & F.col("_account"))
                 .join(t.users.select(F.col("email").alias("_email")), "_email", "left_anti"))
    created = first_in_order(anonymous, "_email", names).withColumn("user_id", F.lit(None).cast("string"))
    return signed.select("user_id", *names).unionByName(created.select("user_id", *names)).withColumn(
        "verified", F.lit(False))


# ---------------------------------------------------------------- RFQs and quotes

def create_rfqs(t: Tables) -> DataFrame:
    """New open RFQs from accepted requests, numbered after the stored RFQs."""
    reqs = numbered(accepted_rfq_requests(t), t.rfqs, "RFQ", name="rfq_number")
    owners = owners_at(t).select("actor_user_id", F.col("company_id").alias("_company"), "_since")
    return reqs.join(owners, "actor_user_id", "left").withColumn(
        "buyer_company_id", F.when(owned_by_then(), F.col("_company"))).select(
        "request_id", "rfq_number", F.col("actor_user_id").alias("buyer_user_id"), "buyer_company_id",
        text("title").alias("title"), text("description").alias("description"), text("pillar").alias("pillar"),
        null_unless_truthy(number("budgetSar", "decimal(12,2)"), "budgetSar").alias("budget_sar"),
        null_unless_truthy(number("iktvaRequired", "decimal(5,2)"), "iktvaRequired").alias("iktva_required"),
        iso_date("deliveryDate").alias("delivery_date"),
        list_or_empty("standardsRequired").alias("standards_required"),
        F.lit("open").alias("status"), F.lit(0).alias("responses_count"), F.col("ts").alias("created_at"))


def accepted_awards(t: Tables) -> DataFrame:
    """Accepted award requests: the response is a stored quote of the named RFQ and
    the actor owns that RFQ's buyer company. Columns: request_id, ts, rfq_id, response_id."""
    reqs = t.requests("award").filter(rules.accepted(rules.rules_for("award")))
    awards = reqs.select("request_id", "ts", "actor_user_id", text("rfqId").alias("rfq_id"),
                         text("responseId").alias("response_id"))
    quotes = t.rfq_responses.select(F.col("id").alias("response_id"), F.col("rfq_id").alias("_quote_rfq"))
    rfqs = t.rfqs.select(F.col("id").alias("rfq_id"), "buyer_company_id")
    buyers = t.companies.select(F.col("id").alias("buyer_company_id"), F.col("owner_user_id").alias("_owner"))
    return (awards.join(quotes, "response_id").filter(F.col("_quote_rfq") == F.col("rfq_id"))
            .join(rfqs, "rfq_id").join(buyers, "buyer_company_id")
            .filter(F.col("_owner") == F.col("actor_user_id"))
            .select("request_id", "ts", "rfq_id", "response_id"))


def award_rfqs(t: Tables) -> DataFrame:
    """Quote statuses after the awards: the last accepted award per RFQ wins, the
    RFQ's other quotes are rejected and the RFQ becomes awarded."""
    winners = last_per_key(accepted_awards(t), "rfq_id", ["response_id"]).withColumnRenamed(
        "response_id", "_winner")
    quotes = t.rfq_responses.select(F.col("id").alias("response_id"), "rfq_id")
    return quotes.join(winners, "rfq_id").select(
        "response_id", "rfq_id",
        F.when(F.col("response_id") == F.col("_winner"), F.lit("awarded")).otherwise(F.lit("rejected")).alias("status"),
        F.lit("awarded").alias("rfq_status"))


def _quote_requests(t: Tables) -> DataFrame:
    """Quote requests that pass the request rules and come from a supplier owning a company."""
    reqs = t.requests("quote").join(_actor_roles(t), "actor_user_id", "left")
    reqs = reqs.filter(rules.accepted(rules.rules_for("quote", F.col("actor_role"))))
    owners = owners_at(t).select("actor_user_id", F.col("company_id").alias("supplier_company_id"), "_since")
    return reqs.join(owners, "actor_user_id").filter(owned_by_then()).drop("_since")


def accepted_quotes(t: Tables, awards: DataFrame | None = None) -> DataFrame:
    """Quotes accepted while their RFQ is open: stored status open and no accepted
    award ordered before the quote."""
    awards = accepted_awards(t) if awards is None else awards
    first_award = awards.groupBy("rfq_id").agg(F.min(_order()).alias("_first_award"))
    open_rfqs = t.rfqs.filter(F.col("status") == "open").select(F.col("id").alias("rfq_id"))
    quotes = _quote_requests(t).withColumn("rfq_id", text("rfqId")).join(open_rfqs, "rfq_id", "left_semi")
    return (quotes.join(first_award, "rfq_id", "left")
            .filter(F.col("_first_award").isNull() | (_order() < F.col("_first_award"))))


def submit_quotes(t: Tables) -> DataFrame:
    """Accepted quotes, appended as submitted."""
    return accepted_quotes(t).select(
        "request_id", "rfq_id", "supplier_company_id", F.col("actor_user_id").alias("supplier_user_id"),
        number("priceSar", "decimal(12,2)").alias("price_sar"),
        null_unless_truthy(number("leadTimeDays", "int"), "leadTimeDays").alias("lead_time_days"),
        null_unless_truthy(number("iktvaScore", "decimal(5,2)"), "iktvaScore").alias("iktva_score"),
        text("notes").alias("notes"), F.lit("submitted").alias("status"), F.col("ts").alias("submitted_at"))


def rfqs_with_quote_counts(t: Tables) -> DataFrame:
    """The rfqs table with accepted quotes added to responses_count."""
    added = submit_quotes(t).groupBy("rfq_id").agg(F.count(F.lit(1)).alias("_added"))
    return (t.rfqs.join(added.withColumnRenamed("rfq_id", "id"), "id", "left")
            .withColumn("responses_count", (F.coalesce("responses_count", F.lit(0))
                                            + F.coalesce("_added", F.lit(0))).cast("int")).drop("_added"))


def rfq_lifecycle_state(t: Tables) -> DataFrame:
    """Final state of every RFQ after the logged quotes and awards."""
    awards = accepted_awards(t)
    last_award = last_per_key(awards, "rfq_id", ["response_id"]).withColumnRenamed("response_id", "_last_award")
    new_quotes = submit_quotes(t).groupBy("rfq_id").agg(F.count(F.lit(1)).alias("_new"),
                                                        F.min("price_sar").alias("_new_min"))
    stored = t.rfq_responses.filter(F.col("rfq_id").isNotNull()).groupBy("rfq_id").agg(
        F.count(F.lit(1)).alias("_stored"), F.min("price_sar").alias("_stored_min"),
        F.min(F.when(F.col("status") == "awarded", F.col("id"))).alias("_stored_award"))
    rfqs = t.rfqs.select(F.col("id").alias("rfq_id"), F.col("status").alias("_status"))
    joined = rfqs.join(stored, "rfq_id", "left").join(new_quotes, "rfq_id", "left").join(last_award, "rfq_id", "left")
    return joined.select(
        "rfq_id",
        F.when(F.col("_last_award").isNotNull(), F.lit("awarded")).otherwise(F.col("_status")).alias("status"),
        (F.coalesce("_stored", F.lit(0)) + F.coalesce("_new", F.lit(0))).cast("long").alias("quote_count"),
        F.least("_stored_min", "_new_min").cast("decimal(12,2)").alias("lowest_price"),
        F.coalesce("_last_award", "_stored_award").alias("awarded_response_id"))


# ---------------------------------------------------------------- emergencies

def create_emergencies(t: Tables) -> DataFrame:
    """Accepted emergency requests as new rows, numbered after the stored ones."""
    reqs = numbered(accepted_emergency_requests(t), t.emergency_rfqs, "ERQ", name="erq_number")
    urgency = effective_urgency()
    return reqs.select(
        "request_id", "erq_number", F.col("actor_user_id").alias("requester_user_id"),
        text("contactName").alias("contact_name"), text("contactPhone").alias("contact_phone"),
        text("pillar").alias("pillar"), text("description").alias("description"), urgency.alias("urgency"),
        truthy("plantDown").alias("plant_down"), sla_deadline(urgency, F.col("ts")).alias("deadline"),
        F.lit("new").alias("status"), F.col("ts").alias("created_at"))


def _admin_requests(t: Tables, kind: str) -> DataFrame:
    admins = t.users.filter(F.col("role") == "admin").select(F.col("id").alias("actor_user_id"))
    return t.requests(kind).join(admins, "actor_user_id", "left_semi")


def assign_emergencies(t: Tables) -> DataFrame:
    """Emergencies assigned by admins: the last accepted assignment wins."""
    reqs = _admin_requests(t, "assignment").select(
        "request_id", "ts", text("id").alias("emergency_id"),
        F.when(present("supplierId"), text("supplierId")).alias("assigned_supplier_id"))
    reqs = reqs.join(t.emergency_rfqs.select(F.col("id").alias("emergency_id")), "emergency_id", "left_semi")
    companies = t.companies.select(F.col("id").alias("assigned_supplier_id"), F.lit(True).alias("_known"))
    reqs = reqs.join(companies, "assigned_supplier_id", "left").filter(
        F.col("assigned_supplier_id").isNull() | F.col("_known"))
    last = last_per_key(reqs, "emergency_id", ["assigned_supplier_id", "ts"])
    return last.select("emergency_id", F.lit("assigned").alias("status"), "assigned_supplier_id",
                       F.col("ts").alias("assigned_at"))


# ---------------------------------------------------------------- admin and accounts

def verify_companies(t: Tables) -> DataFrame:
    """Companies verified by admins, with the time and admin of the last verification."""
    reqs = _admin_requests(t, "verification").select("request_id", "ts", "actor_user_id",
                                                     text("id").alias("company_id"))
    reqs = reqs.join(t.companies.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    last = last_per_key(reqs, "company_id", ["ts", "actor_user_id"])
    return last.select("company_id", F.lit(True).alias("verified"), F.col("ts").alias("verified_at"),
                       F.col("actor_user_id").alias("verified_by"))


def add_projects(t: Tables) -> DataFrame:
    """Tenders added by admins; the first valid request per new reference id wins."""
    reqs = _admin_requests(t, "project").filter(rules.accepted(rules.rules_for("project")))
    rows = reqs.filter(present("referenceId")).select(
        "request_id", "ts", text("referenceId").alias("reference_id"), text("title").alias("title"),
        text("client").alias("client"), text("sector").alias("sector"),
        F.when(json_type("status").isNull(), F.lit("Open")).otherwise(text("status")).alias("status"),
        null_unless_truthy(number("estimatedValueSar", "decimal(14,2)"), "estimatedValueSar").alias("estimated_value_sar"),
        null_unless_truthy(number("iktvaTarget", "decimal(5,2)"), "iktvaTarget").alias("iktva_target"),
        F.when(json_type("tags").isNull(), F.array().cast("array<string>")).otherwise(string_list("tags"))
        .alias("tags"), F.col("actor_user_id").alias("added_by"))
    fresh = rows.join(t.projects.select("reference_id"), "reference_id", "left_anti")
    cols = ["request_id", "title", "client", "sector", "status", "estimated_value_sar", "iktva_target", "tags",
            "added_by", "ts"]
    firsts = first_in_order(fresh, "reference_id", cols)
    return firsts.select("request_id", "reference_id", "title", "client", "sector", "status",
                         "estimated_value_sar", "iktva_target", "tags", F.lit(True).alias("is_published"),
                         "added_by", F.col("ts").alias("created_at"))


def record_scores(t: Tables) -> DataFrame:
    """Each scoring owner's company with the score of their last saved request."""
    reqs = t.requests("score").filter(F.col("actor_user_id").isNotNull())
    scored = local_content_scores(reqs).withColumnRenamed("user_id", "actor_user_id")
    owned = scored.join(owners_at(t).select("actor_user_id", "company_id", "_since"), "actor_user_id").filter(
        owned_by_then())
    last = last_per_key(owned, "actor_user_id", ["score", "ts", "company_id"])
    return last.select(
        "company_id", F.col("actor_user_id").alias("user_id"),
        F.round(F.col("score").cast("decimal(20,10)"), 2).try_cast("decimal(5,2)").alias("iktva_score"),
        F.col("ts").alias("scored_at"))


def score_log(t: Tables) -> DataFrame:
    """Saved score calculations of signed-in users: inputs (the body) and result."""
    reqs = t.requests("score").filter(F.col("actor_user_id").isNotNull())
    return local_content_scores(reqs).select(
        "request_id", "user_id", F.to_json(F.col(BODY)).alias("inputs"), "manpower", "goods_services",
        "technology", "sustainability", "capital", "score", "band", F.col("ts").alias("created_at"))


def create_subscriptions(t: Tables) -> DataFrame:
    """Subscriptions started from plan requests: free plans active, others pending,
    for one calendar month (clamped to month end)."""
    reqs = t.requests("subscription").filter(
        F.col("actor_user_id").isNotNull() & truthy("planSlug"))
    plans = bounded_plans(t).filter(F.col("is_active").eqNullSafe(True)).select(
        F.col("slug").alias("plan_slug"), "price_sar")
    owners = owners_at(t).select("actor_user_id", "company_id", "_since")
    rows = (reqs.withColumn("plan_slug", text("planSlug")).join(plans, "plan_slug").join(owners, "actor_user_id")
            .filter(owned_by_then()))
    return rows.select(
        "request_id", "company_id", "plan_slug",
        F.when((F.col("price_sar") == 0) & (F.col("plan_slug") != "enterprise"), F.lit("active"))
        .otherwise(F.lit("pending")).alias("status"),
        F.col("ts").alias("current_period_start"),
        (F.col("ts") + F.make_ym_interval(F.lit(0), F.lit(1))).alias("current_period_end"))


def cancel_subscriptions(t: Tables) -> DataFrame:
    """Subscriptions cancelled by an owner of their company; the last request's time."""
    reqs = t.requests("cancellation").filter(F.col("actor_user_id").isNotNull()).select(
        "request_id", "ts", "actor_user_id", text("id").alias("subscription_id"))
    owned = (t.subscriptions.select(F.col("id").alias("subscription_id"), "company_id")
             .join(t.companies.select(F.col("id").alias("company_id"), F.col("owner_user_id").alias("actor_user_id")),
                   "company_id").select("subscription_id", "actor_user_id"))
    accepted = reqs.join(owned, ["subscription_id", "actor_user_id"], "left_semi")
    last = last_per_key(accepted, "subscription_id", ["ts"])
    return last.select("subscription_id", F.lit("cancelled").alias("status"), F.col("ts").alias("cancelled_at"))


def route_feedback(t: Tables) -> DataFrame:
    """Feedback with a valid rating: signed-in supplier/expert ratings become
    published reviews, all other feedback an in-app notice."""
    reqs = t.requests("feedback").filter(rules.accepted(rules.rules_for("feedback")))
    review = F.coalesce(rules.feedback_type().isin(*rules.REVIEW_TYPES), F.lit(False))
    return reqs.select(
        "request_id", F.when(review, F.lit("review")).otherwise(F.lit("notice")).alias("route"),
        F.col("actor_user_id").alias("reviewer_user_id"),
        F.when(review, text("targetType")).alias("target_type"), F.when(review, text("targetId")).alias("target_id"),
        number("rating", "int").alias("rating"), F.when(review, F.lit(True)).alias("is_published"))


# ---------------------------------------------------------------- page views

VIEW_KINDS = ("supplier_list", "supplier_detail", "project")


def view_events(t: Tables) -> DataFrame:
    """Distinct page-view requests with their target: request_id, ts, target_kind, target_id."""
    reqs = t.requests("view")
    return reqs.select("request_id", "ts", "received_at", string_value("kind").alias("target_kind"),
                       text("target_id").alias("target_id")).filter(
        F.col("target_kind").isin(*VIEW_KINDS) & F.col("target_id").isNotNull())


def apply_view_counts(t: Tables) -> DataFrame:
    """New view counters of the supplier profiles and tenders that were viewed."""
    views = view_events(t)
    per_target = views.groupBy("target_kind", "target_id").agg(F.count(F.lit(1)).alias("views"))
    supplier = (per_target.filter(F.col("target_kind") != "project").groupBy("target_id")
                .agg(F.sum("views").alias("views")))
    profiles = t.supplier_profiles.select(F.col("id").alias("row_id"), F.col("company_id").alias("target_id"),
                                          "views_count")
    p = profiles.join(supplier, "target_id").select(
        F.lit("supplier_profiles").alias("table_name"), "row_id",
        (F.coalesce("views_count", F.lit(0)) + F.col("views")).cast("int").alias("views_count"))
    projects = t.projects.select(F.col("id").alias("target_id"), "views_count")
    j = projects.join(per_target.filter(F.col("target_kind") == "project"), "target_id").select(
        F.lit("projects").alias("table_name"), F.col("target_id").alias("row_id"),
        (F.coalesce("views_count", F.lit(0)) + F.col("views")).cast("int").alias("views_count"))
    return p.unionByName(j)


def view_counts_by_window(t: Tables, window: str = "1 hour") -> DataFrame:
    """Views per target and tumbling window of event time."""
    views = view_events(t)
    return (views.groupBy(F.window("ts", window).start.alias("window_start"), "target_kind", "target_id")
            .agg(F.count(F.lit(1)).alias("views")))


def published_reviews(t: Tables) -> DataFrame:
    """Reviews created from signed-in supplier and expert ratings."""
    reqs = t.requests("feedback").filter(rules.accepted(rules.rules_for("feedback")))
    review = F.coalesce(rules.feedback_type().isin(*rules.REVIEW_TYPES), F.lit(False))
    return reqs.filter(review).select(
        F.col("request_id").alias("review_id"), F.col("actor_user_id").alias("reviewer_user_id"),
        text("targetType").alias("target_type"), text("targetId").alias("target_id"),
        number("rating", "int").alias("rating"), text("title").alias("title"), text("comment").alias("comment"),
        F.lit(True).alias("is_published"), F.col("ts").alias("created_at"))


def supplier_reviews(t: Tables, keys: DataFrame | None = None, n: int = 10) -> DataFrame:
    """The n newest published reviews of each supplier company with the reviewer's
    name; reviews whose reviewer is not a stored user drop out."""
    reviews = restrict(published_reviews(t).filter(F.col("target_type") == "supplier"), keys, "target_id")
    names = t.users.select(F.col("id").alias("reviewer_user_id"), F.col("full_name").alias("reviewer_name"))
    rows = reviews.join(names, "reviewer_user_id").withColumnRenamed("target_id", "supplier_company_id")
    return top_n_per_key(rows, ["supplier_company_id"], [F.col("created_at").desc(), F.col("review_id").asc()], n
                         ).select("supplier_company_id", "review_id", "rating", "title", "comment", "reviewer_name",
                                  "created_at", "position")


# Reference SQL (DuckDB) stating what the change jobs return, written from the
# row-at-a-time rules.

_OWNER_COMPANY_SQL = """
SELECT owner_user_id AS user_id, id AS company_id FROM (
  SELECT owner_user_id, id, row_number() OVER (PARTITION BY owner_user_id ORDER BY created_at ASC NULLS LAST, id) AS rn
  FROM companies WHERE owner_user_id IS NOT NULL) WHERE rn = 1
"""

_OWNER_PROFILE_SQL = """
SELECT user_id, company_id, profile_id FROM (
  SELECT c.owner_user_id AS user_id, c.id AS company_id, p.id AS profile_id,
         row_number() OVER (PARTITION BY c.owner_user_id ORDER BY c.created_at ASC NULLS LAST, c.id, p.id) AS rn
  FROM companies c JOIN supplier_profiles p ON p.company_id = c.id WHERE c.owner_user_id IS NOT NULL) WHERE rn = 1
"""

REGISTER_USERS_SQL = f"""
WITH v AS (
  SELECT request_id, ts, lower({j_text('email')}) AS email, {j_string('role')} AS role, {j_text('nameEn')} AS full_name,
         CASE WHEN {j_truthy('companyName')} AND {in_set(j_string('role'), ('supplier', 'buyer', 'investor'))}
              THEN {j_text('companyName')} END AS company_name
  FROM ({requests_cte('user')})
  WHERE {required('email', 'role', 'nameEn')} AND {in_set(j_string('role'), ('buyer', 'supplier', 'expert', 'investor'))}
    AND regexp_full_match({j_text('email')}, '[^\\s@]+@[^\\s@]+\\.[^\\s@]+')),
f AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY ts, request_id) AS rn
      FROM v WHERE email NOT IN (SELECT email FROM users))
SELECT request_id, email, role, full_name, company_name,
       company_name IS NOT NULL AND role = 'supplier' AS has_profile
FROM f WHERE rn = 1
"""

RECORD_LOGINS_SQL = f"""
SELECT actor_user_id AS user_id, max(ts) AS last_login FROM ({requests_cte('login')})
WHERE actor_user_id IN (SELECT id FROM users WHERE is_active) GROUP BY actor_user_id
"""

ADD_CERTIFICATIONS_SQL = f"""
WITH op AS ({_OWNER_PROFILE_SQL})
SELECT r.request_id, op.profile_id AS supplier_id, {j_text('standard')} AS standard,
       {j_text('issuingBody')} AS issuing_body, {j_text('certificateNo')} AS certificate_no,
       {j_date('issuedDate')} AS issued_date, {j_date('expiryDate')} AS expiry_date, false AS verified
FROM ({requests_cte('certification')}) r JOIN op ON op.user_id = r.actor_user_id
WHERE {j_truthy('standard')}
"""

CREATE_RFQS_SQL = f"""
WITH oc AS ({_OWNER_COMPANY_SQL}),
r AS (SELECT * FROM ({requests_cte('rfq')})
      WHERE actor_user_id IS NOT NULL AND {required('title', 'description', 'pillar')})
SELECT r.request_id,
       'RFQ-' || CAST(year(r.ts) AS VARCHAR) || '-' ||
       lpad(CAST((SELECT count(*) FROM rfqs) + row_number() OVER (ORDER BY r.ts, r.request_id) AS VARCHAR), 5, '0') AS rfq_number,
       r.actor_user_id AS buyer_user_id, oc.company_id AS buyer_company_id,
       {j_text('title', 'r.obj')} AS title, {j_text('description', 'r.obj')} AS description,
       {j_text('pillar', 'r.obj')} AS pillar,
       CASE WHEN {j_truthy('budgetSar', 'r.obj')} THEN {j_num('budgetSar', 'DECIMAL(12,2)', 'r.obj')} END AS budget_sar,
       CASE WHEN {j_truthy('iktvaRequired', 'r.obj')} THEN {j_num('iktvaRequired', 'DECIMAL(5,2)', 'r.obj')} END AS iktva_required,
       {j_date('deliveryDate', 'r.obj')} AS delivery_date,
       coalesce({j_list('standardsRequired', 'r.obj')}, []) AS standards_required,
       'open' AS status, 0 AS responses_count, r.ts AS created_at
FROM r LEFT JOIN oc ON oc.user_id = r.actor_user_id
"""

def _accepted_awards_sql(source: str = "change_requests") -> str:
    return f"""
SELECT a.request_id, a.ts, a.rfq_id, a.response_id FROM (
  SELECT request_id, ts, actor_user_id, {j_text('rfqId')} AS rfq_id, {j_text('responseId')} AS response_id
  FROM ({requests_cte('award', source)}) WHERE {j_truthy('responseId')}) a
JOIN rfq_responses q ON q.id = a.response_id AND q.rfq_id = a.rfq_id
JOIN rfqs f ON f.id = a.rfq_id JOIN companies c ON c.id = f.buyer_company_id
WHERE c.owner_user_id = a.actor_user_id
"""


_ACCEPTED_AWARDS_SQL = _accepted_awards_sql()


def _accepted_quotes_sql(source: str = "change_requests") -> str:
    return f"""
WITH oc AS ({_OWNER_COMPANY_SQL}), aw AS ({_accepted_awards_sql(source)}),
q AS (SELECT r.*, {j_text('rfqId', 'r.obj')} AS rfq_id FROM ({requests_cte('quote', source)}) r
      JOIN users u ON u.id = r.actor_user_id WHERE u.role = 'supplier' AND {j_truthy('priceSar', 'r.obj')})
SELECT q.*, oc.company_id AS supplier_company_id FROM q JOIN oc ON oc.user_id = q.actor_user_id
WHERE q.rfq_id IN (SELECT id FROM rfqs WHERE status = 'open')
  AND NOT EXISTS (SELECT 1 FROM aw WHERE aw.rfq_id = q.rfq_id
                  AND (aw.ts < q.ts OR (aw.ts = q.ts AND aw.request_id < q.request_id)))
"""


def _submit_quotes_sql(source: str = "change_requests") -> str:
    return f"""
SELECT request_id, rfq_id, supplier_company_id, actor_user_id AS supplier_user_id,
       {j_num('priceSar', 'DECIMAL(12,2)')} AS price_sar,
       CASE WHEN {j_truthy('leadTimeDays')} THEN {j_num('leadTimeDays', 'INTEGER')} END AS lead_time_days,
       CASE WHEN {j_truthy('iktvaScore')} THEN {j_num('iktvaScore', 'DECIMAL(5,2)')} END AS iktva_score,
       {j_text('notes')} AS notes, 'submitted' AS status, ts AS submitted_at
FROM ({_accepted_quotes_sql(source)})
"""


SUBMIT_QUOTES_SQL = _submit_quotes_sql()

AWARD_RFQS_SQL = f"""
WITH w AS (SELECT rfq_id, response_id AS winner FROM (
  SELECT *, row_number() OVER (PARTITION BY rfq_id ORDER BY ts DESC, request_id DESC) AS rn
  FROM ({_ACCEPTED_AWARDS_SQL})) WHERE rn = 1)
SELECT q.id AS response_id, q.rfq_id, CASE WHEN q.id = w.winner THEN 'awarded' ELSE 'rejected' END AS status,
       'awarded' AS rfq_status
FROM rfq_responses q JOIN w ON w.rfq_id = q.rfq_id
"""

def rfq_lifecycle_state_sql(source: str = "change_requests") -> str:
    """State of every RFQ after the quote and award requests of `source`."""
    return f"""
WITH w AS (SELECT rfq_id, response_id AS winner FROM (
  SELECT *, row_number() OVER (PARTITION BY rfq_id ORDER BY ts DESC, request_id DESC) AS rn
  FROM ({_accepted_awards_sql(source)})) WHERE rn = 1),
nq AS (SELECT rfq_id, count(*) AS n, min(price_sar) AS p FROM ({_submit_quotes_sql(source)}) GROUP BY rfq_id),
sq AS (SELECT rfq_id, count(*) AS n, min(price_sar) AS p, min(id) FILTER (WHERE status = 'awarded') AS aw
       FROM rfq_responses GROUP BY rfq_id)
SELECT r.id AS rfq_id, CASE WHEN w.winner IS NOT NULL THEN 'awarded' ELSE r.status END AS status,
       CAST(coalesce(sq.n, 0) + coalesce(nq.n, 0) AS BIGINT) AS quote_count,
       CAST(CASE WHEN sq.p IS NULL THEN nq.p WHEN nq.p IS NULL THEN sq.p ELSE least(sq.p, nq.p) END AS DECIMAL(12,2)) AS lowest_price,
       coalesce(w.winner, sq.aw) AS awarded_response_id
FROM rfqs r LEFT JOIN w ON w.rfq_id = r.id LEFT JOIN nq ON nq.rfq_id = r.id LEFT JOIN sq ON sq.rfq_id = r.id
"""


RFQ_LIFECYCLE_STATE_SQL = rfq_lifecycle_state_sql()

_URGENCY = (f"(CASE WHEN {j_type('urgency')} IS NULL THEN 'urgent' "
            f"WHEN {j_string('urgency')} IN ('critical', 'urgent', 'standard') THEN {j_string('urgency')} END)")

CREATE_EMERGENCIES_SQL = f"""
WITH e AS (SELECT *, {_URGENCY} AS u FROM ({requests_cte('emergency')})
           WHERE {required('contactName', 'contactPhone', 'pillar', 'description')}
             AND ({j_type('urgency')} IS NULL OR {in_set(j_string('urgency'), ('critical', 'urgent', 'standard'))}))
SELECT request_id,
       'ERQ-' || CAST(year(ts) AS VARCHAR) || '-' ||
       lpad(CAST((SELECT count(*) FROM emergency_rfqs) + row_number() OVER (ORDER BY ts, request_id) AS VARCHAR), 5, '0') AS erq_number,
       actor_user_id AS requester_user_id, {j_text('contactName')} AS contact_name,
       {j_text('contactPhone')} AS contact_phone, {j_text('pillar')} AS pillar, {j_text('description')} AS description,
       u AS urgency, {j_truthy('plantDown')} AS plant_down,
       ts + to_hours(CASE u WHEN 'critical' THEN 2 WHEN 'urgent' THEN 24 ELSE 72 END) AS deadline,
       'new' AS status, ts AS created_at
FROM e
"""

ASSIGN_EMERGENCIES_SQL = f"""
WITH a AS (SELECT request_id, ts, {j_text('id')} AS emergency_id,
                  CASE WHEN {j_present('supplierId')} THEN {j_text('supplierId')} END AS sup
           FROM ({requests_cte('assignment')})
           WHERE actor_user_id IN (SELECT id FROM users WHERE role = 'admin')),
ok AS (SELECT * FROM a WHERE emergency_id IN (SELECT id FROM emergency_rfqs)
       AND (sup IS NULL OR sup IN (SELECT id FROM companies)))
SELECT emergency_id, 'assigned' AS status, sup AS assigned_supplier_id, ts AS assigned_at FROM (
  SELECT *, row_number() OVER (PARTITION BY emergency_id ORDER BY ts DESC, request_id DESC) AS rn FROM ok) WHERE rn = 1
"""

VERIFY_COMPANIES_SQL = f"""
WITH a AS (SELECT request_id, ts, actor_user_id, {j_text('id')} AS company_id FROM ({requests_cte('verification')})
           WHERE actor_user_id IN (SELECT id FROM users WHERE role = 'admin'))
SELECT company_id, true AS verified, ts AS verified_at, actor_user_id AS verified_by FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY ts DESC, request_id DESC) AS rn
  FROM a WHERE company_id IN (SELECT id FROM companies)) WHERE rn = 1
"""

ADD_PROJECTS_SQL = f"""
WITH a AS (SELECT * FROM ({requests_cte('project')})
           WHERE actor_user_id IN (SELECT id FROM users WHERE role = 'admin')
             AND {required('title', 'client', 'sector')} AND {j_present('referenceId')}),
f AS (SELECT *, {j_text('referenceId')} AS reference_id FROM a),
g AS (SELECT *, row_number() OVER (PARTITION BY reference_id ORDER BY ts, request_id) AS rn FROM f
      WHERE reference_id NOT IN (SELECT reference_id FROM projects))
SELECT request_id, reference_id, {j_text('title')} AS title, {j_text('client')} AS client, {j_text('sector')} AS sector,
       CASE WHEN {j_type('status')} IS NULL THEN 'Open' ELSE {j_text('status')} END AS status,
       CASE WHEN {j_truthy('estimatedValueSar')} THEN {j_num('estimatedValueSar', 'DECIMAL(14,2)')} END AS estimated_value_sar,
       CASE WHEN {j_truthy('iktvaTarget')} THEN {j_num('iktvaTarget', 'DECIMAL(5,2)')} END AS iktva_target,
       CASE WHEN {j_type('tags')} IS NULL THEN [] ELSE {j_list('tags')} END AS tags,
       true AS is_published, actor_user_id AS added_by, ts AS created_at
FROM g WHERE rn = 1
"""

CREATE_SUBSCRIPTIONS_SQL = f"""
WITH oc AS ({_OWNER_COMPANY_SQL}),
s AS (SELECT *, {j_text('planSlug')} AS slug FROM ({requests_cte('subscription')})
      WHERE actor_user_id IS NOT NULL AND {j_truthy('planSlug')})
SELECT s.request_id, oc.company_id, s.slug AS plan_slug,
       CASE WHEN p.price_sar = 0 AND p.slug <> 'enterprise' THEN 'active' ELSE 'pending' END AS status,
       s.ts AS current_period_start, s.ts + INTERVAL 1 MONTH AS current_period_end
FROM s JOIN subscription_plans p ON p.slug = s.slug AND p.is_active JOIN oc ON oc.user_id = s.actor_user_id
"""

CANCEL_SUBSCRIPTIONS_SQL = f"""
WITH c AS (SELECT request_id, ts, actor_user_id, {j_text('id')} AS subscription_id
           FROM ({requests_cte('cancellation')}) WHERE actor_user_id IS NOT NULL),
ok AS (SELECT c.* FROM c JOIN subscriptions s ON s.id = c.subscription_id
       JOIN companies co ON co.id = s.company_id AND co.owner_user_id = c.actor_user_id)
SELECT subscription_id, 'cancelled' AS status, max(ts) AS cancelled_at FROM (SELECT DISTINCT * FROM ok)
GROUP BY subscription_id
"""

ROUTE_FEEDBACK_SQL = f"""
WITH f AS (SELECT *, coalesce(CASE WHEN {j_type('type')} IS NULL THEN 'platform_rating' ELSE {j_text('type')} END
                              IN ('supplier_rating', 'expert_rating'), false) AS is_review
           FROM ({requests_cte('feedback')})
           WHERE coalesce({j_num('rating')} BETWEEN 1 AND 5, false))
SELECT request_id, CASE WHEN is_review THEN 'review' ELSE 'notice' END AS route, actor_user_id AS reviewer_user_id,
       CASE WHEN is_review THEN {j_text('targetType')} END AS target_type,
       CASE WHEN is_review THEN {j_text('targetId')} END AS target_id,
       {j_num('rating', 'INTEGER')} AS rating, CASE WHEN is_review THEN true END AS is_published
FROM f
WHERE NOT is_review OR ({j_truthy('targetId')} AND {j_truthy('targetType')} AND actor_user_id IS NOT NULL)
"""

_VIEWS_SQL = f"""
SELECT request_id, ts, {j_string('kind')} AS target_kind, {j_text('target_id')} AS target_id
FROM ({requests_cte('view')})
WHERE {j_string('kind')} IN ('supplier_list', 'supplier_detail', 'project') AND {j_text('target_id')} IS NOT NULL
"""

APPLY_VIEW_COUNTS_SQL = f"""
WITH v AS ({_VIEWS_SQL}),
sv AS (SELECT target_id, count(*) AS n FROM v WHERE target_kind <> 'project' GROUP BY 1),
pv AS (SELECT target_id, count(*) AS n FROM v WHERE target_kind = 'project' GROUP BY 1)
SELECT 'supplier_profiles' AS table_name, p.id AS row_id, CAST(coalesce(p.views_count, 0) + sv.n AS INTEGER) AS views_count
FROM supplier_profiles p JOIN sv ON sv.target_id = p.company_id
UNION ALL
SELECT 'projects', p.id, CAST(coalesce(p.views_count, 0) + pv.n AS INTEGER) FROM projects p JOIN pv ON pv.target_id = p.id
"""

VIEW_COUNTS_BY_WINDOW_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, target_kind, target_id, count(*) AS views
FROM ({_VIEWS_SQL}) GROUP BY ALL
"""

RECORD_SCORES_SQL = f"""
WITH oc AS ({_OWNER_COMPANY_SQL}),
sc AS (SELECT s.request_id, s.user_id, s.score, r.ts FROM ({_SCORE_SQL}) s
       JOIN ({requests_cte('score')}) r ON r.request_id = s.request_id WHERE s.user_id IS NOT NULL),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, request_id DESC) AS rn
                        FROM sc) WHERE rn = 1)
SELECT oc.company_id, last.user_id, CAST(round(CAST(last.score AS DECIMAL(20,10)), 2) AS DECIMAL(5,2)) AS iktva_score,
       last.ts AS scored_at
FROM last JOIN oc ON oc.user_id = last.user_id
"""

# Quote and award requests that are not late: ts no more than a day behind the
# largest ts among the rows received before them (the streaming rule).
ON_TIME_QUOTES_AND_AWARDS_SQL = """
(SELECT request_id, kind, ts, received_at, actor_user_id, body FROM (
   SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at NULLS FIRST, body NULLS FIRST,
                                kind NULLS FIRST, ts NULLS FIRST, actor_user_id NULLS FIRST, before NULLS FIRST) AS rn
   FROM (SELECT *, max(ts) OVER (ORDER BY received_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS before FROM change_requests))
 WHERE rn = 1 AND kind IN ('quote', 'award') AND (before IS NULL OR ts >= before - INTERVAL 1 DAY))
"""

STREAM_RFQ_STATE_SQL = rfq_lifecycle_state_sql(ON_TIME_QUOTES_AND_AWARDS_SQL)


def _create_emergencies_sql(order: str) -> str:
    return CREATE_EMERGENCIES_SQL.replace("OVER (ORDER BY ts, request_id)", f"OVER (ORDER BY {order})")


STREAM_EMERGENCY_INTAKE_SQL = _create_emergencies_sql("received_at, request_id")

_RULE_SQL = {
    "user": [("missing email", j_truthy("email")), ("missing role", j_truthy("role")),
             ("missing nameEn", j_truthy("nameEn")),
             ("invalid role", in_set(j_string("role"), ("buyer", "supplier", "expert", "investor"))),
             ("invalid email", f"coalesce(regexp_full_match({j_text('email')}, '[^\\s@]+@[^\\s@]+\\.[^\\s@]+'), false)")],
    "rfq": [(f"missing {f}", j_truthy(f)) for f in ("title", "description", "pillar")],
    "quote": [("actor is not a supplier", "coalesce(u.role = 'supplier', false)"), ("missing priceSar", j_truthy("priceSar"))],
    "award": [("missing responseId", j_truthy("responseId"))],
    "emergency": [(f"missing {f}", j_truthy(f)) for f in ("contactName", "contactPhone", "pillar", "description")]
    + [("invalid urgency", f"({j_type('urgency')} IS NULL OR {in_set(j_string('urgency'), ('critical', 'urgent', 'standard'))})")],
    "expert": [("missing title", j_truthy("title")), ("missing yearsExperience", j_truthy("yearsExperience")),
               ("missing specializations",
                f"coalesce({j_type('specializations')} = 'ARRAY' AND json_array_length(obj, '$.specializations') > 0, false)")],
    "manufacturer": [("invalid category", in_set(j_string("category"), ("casting", "forging", "materials")))]
    + [(f"missing {f}", j_truthy(f)) for f in ("companyName", "contactName", "email", "phone")],
    "project": [(f"missing {f}", j_truthy(f)) for f in ("title", "client", "sector")],
    "certification": [("missing standard", j_truthy("standard"))],
    "subscription": [("missing planSlug", j_truthy("planSlug"))],
    "feedback": [("invalid rating", f"coalesce({j_num('rating')} BETWEEN 1 AND 5, false)"),
                 ("review needs target and actor",
                  f"(NOT coalesce((CASE WHEN {j_type('type')} IS NULL THEN 'platform_rating' ELSE {j_text('type')} END)"
                  f" IN ('supplier_rating', 'expert_rating'), false) OR ({j_truthy('targetId')} AND "
                  f"{j_truthy('targetType')} AND r.actor_user_id IS NOT NULL))")],
    "lead": [(f"missing {f}", j_truthy(f)) for f in ("name", "company", "email", "role", "interest")]
    + [("invalid email", f"coalesce(regexp_matches({j_text('email')}, '\\S+@\\S+\\.\\S+'), false)")],
}


def _validate_requests_sql() -> str:
    kinds = []
    for kind, checks in _RULE_SQL.items():
        whens = " ".join(f"WHEN NOT ({cond}) THEN '{reason}'" for reason, cond in checks)
        kinds.append(f"WHEN '{kind}' THEN (CASE {whens} END)")
    reason = f"(CASE r.kind {' '.join(kinds)} END)"
    return f"""
SELECT r.request_id, r.kind, {reason} IS NULL AS accepted, {reason} AS reason
FROM ({requests_cte()}) r LEFT JOIN users u ON u.id = r.actor_user_id
"""


VALIDATE_REQUESTS_SQL = _validate_requests_sql()


def _latest_present(field: str, value: str) -> str:
    return f"""(SELECT actor_user_id, v FROM (
  SELECT actor_user_id, {value} AS v, row_number() OVER (PARTITION BY actor_user_id ORDER BY ts DESC, request_id DESC) AS rn
  FROM r WHERE {j_present(field)}) WHERE rn = 1)"""


PATCH_SUPPLIER_PROFILES_SQL = f"""
WITH r AS (SELECT * FROM ({requests_cte('profile')}) WHERE actor_user_id IS NOT NULL),
oc AS ({_OWNER_COMPANY_SQL}),
sc AS (SELECT s.user_id, s.profile_score FROM (
         SELECT p.*, r.ts, row_number() OVER (PARTITION BY p.user_id ORDER BY r.ts DESC, p.request_id DESC) AS rn
         FROM ({SCORE_PROFILES_SQL_REF}) p JOIN r ON r.request_id = p.request_id) s WHERE rn = 1),
prof AS (SELECT company_id, founding_year, description_en FROM (
         SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY id) AS rn FROM supplier_profiles
         WHERE company_id IS NOT NULL) WHERE rn = 1),
a AS (SELECT DISTINCT actor_user_id FROM r),
n AS {_latest_present('companyName', j_text('companyName'))},
ci AS {_latest_present('city', j_text('city'))},
w AS {_latest_present('website', j_text('website'))},
cr AS {_latest_present('crNumber', j_text('crNumber'))},
fy AS {_latest_present('foundingYear', j_num('foundingYear', 'INTEGER'))},
de AS {_latest_present('descriptionEn', j_text('descriptionEn'))}
SELECT a.actor_user_id AS user_id, oc.company_id,
       CASE WHEN n.actor_user_id IS NOT NULL THEN n.v WHEN oc.company_id IS NULL THEN 'My Company' ELSE c.name_en END AS company_name,
       CASE WHEN ci.actor_user_id IS NOT NULL THEN ci.v ELSE c.city END AS city,
       CASE WHEN w.actor_user_id IS NOT NULL THEN w.v ELSE c.website END AS website,
       CASE WHEN cr.actor_user_id IS NOT NULL THEN cr.v ELSE c.cr_number END AS cr_number,
       CASE WHEN fy.actor_user_id IS NOT NULL THEN fy.v ELSE prof.founding_year END AS founding_year,
       CASE WHEN de.actor_user_id IS NOT NULL THEN de.v ELSE prof.description_en END AS description_en,
       sc.profile_score, sc.profile_score >= 70 AS profile_complete
FROM a LEFT JOIN oc ON oc.user_id = a.actor_user_id LEFT JOIN companies c ON c.id = oc.company_id
LEFT JOIN prof ON prof.company_id = oc.company_id LEFT JOIN sc ON sc.user_id = a.actor_user_id
LEFT JOIN n ON n.actor_user_id = a.actor_user_id LEFT JOIN ci ON ci.actor_user_id = a.actor_user_id
LEFT JOIN w ON w.actor_user_id = a.actor_user_id LEFT JOIN cr ON cr.actor_user_id = a.actor_user_id
LEFT JOIN fy ON fy.actor_user_id = a.actor_user_id LEFT JOIN de ON de.actor_user_id = a.actor_user_id
"""

REPLACE_PILLARS_SQL = f"""
WITH r AS (SELECT * FROM ({requests_cte('profile')}) WHERE actor_user_id IS NOT NULL
           AND {j_type('pillars')} = 'ARRAY' AND json_array_length(obj, '$.pillars') > 0),
last AS (SELECT actor_user_id, obj FROM (
           SELECT *, row_number() OVER (PARTITION BY actor_user_id ORDER BY ts DESC, request_id DESC) AS rn FROM r)
         WHERE rn = 1),
e AS (SELECT actor_user_id, unnest(json_extract(obj, '$.pillars[*]')) AS el FROM last)
SELECT actor_user_id AS user_id, json_extract_string(el, '$.pillar') AS pillar, {j_truthy('isPrimary', 'el')} AS is_primary,
       coalesce({j_list('categories', 'el')}, []) AS sub_categories
FROM e
"""

REGISTER_MANUFACTURERS_SQL = f"""
WITH r AS (SELECT *, {j_string('category')} AS cat FROM ({requests_cte('manufacturer')})
           WHERE {in_set(j_string('category'), ('casting', 'forging', 'materials'))}
             AND {required('companyName', 'contactName', 'email', 'phone')}),
oc AS ({_OWNER_COMPANY_SQL}),
x AS (SELECT r.*, oc.company_id FROM r LEFT JOIN oc ON oc.user_id = r.actor_user_id),
cr AS (SELECT request_id FROM (SELECT request_id, row_number() OVER (PARTITION BY actor_user_id ORDER BY ts, request_id) AS rn
       FROM x WHERE actor_user_id IS NOT NULL AND company_id IS NULL) WHERE rn = 1)
SELECT request_id, company_id, CASE WHEN cat = 'materials' THEN 'parts' ELSE 'machining' END AS pillar,
       CASE cat WHEN 'casting' THEN list_concat(coalesce({j_list('castingProcesses')}, []), coalesce({j_list('materials')}, []))
                WHEN 'forging' THEN list_concat(coalesce({j_list('forgingTypes')}, []), coalesce({j_list('materials')}, []))
                ELSE list_concat(coalesce({j_list('productLines')}, []), coalesce({j_list('grades')}, [])) END AS sub_categories,
       actor_user_id IS NULL OR request_id IN (SELECT request_id FROM cr) AS new_company
FROM x
"""

_EXPERT_FIELDS_SQL = f"""{j_text('title')} AS title, {j_list('specializations')} AS specializations,
       {j_num('yearsExperience', 'INTEGER')} AS years_experience, coalesce({j_list('certifications')}, []) AS certifications,
       CASE WHEN {j_present('aramcoBadge')} THEN {j_truthy('aramcoBadge')} ELSE false END AS aramco_badge,
       CASE WHEN {j_present('sabicBadge')} THEN {j_truthy('sabicBadge')} ELSE false END AS sabic_badge,
       CASE WHEN {j_present('available')} THEN {j_truthy('available')} ELSE true END AS available,
       CASE WHEN {j_truthy('dayRateSar')} THEN {j_num('dayRateSar', 'DECIMAL(10,2)')} END AS day_rate_sar,
       {j_text('locationCity')} AS location_city, {j_text('bioEn')} AS bio_en"""

UPSERT_EXPERTS_SQL = f"""
WITH r AS (SELECT * FROM ({requests_cte('expert')})
           WHERE {required('title', 'yearsExperience')} AND {j_type('specializations')} = 'ARRAY'
             AND json_array_length(obj, '$.specializations') > 0),
v AS (SELECT request_id, ts, actor_user_id, lower({j_text('email')}) AS em,
             {required('email', 'fullName')} AS acct, {_EXPERT_FIELDS_SQL} FROM r),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY actor_user_id ORDER BY ts DESC, request_id DESC) AS rn
                     FROM v WHERE actor_user_id IS NOT NULL) WHERE rn = 1),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY em ORDER BY ts, request_id) AS rn
                     FROM v WHERE actor_user_id IS NULL AND acct AND em NOT IN (SELECT email FROM users)) WHERE rn = 1)
SELECT actor_user_id AS user_id, title, specializations, years_experience, certifications, aramco_badge, sabic_badge,
       available, day_rate_sar, location_city, bio_en, false AS verified FROM s
UNION ALL
SELECT NULL, title, specializations, years_experience, certifications, aramco_badge, sabic_badge,
       available, day_rate_sar, location_city, bio_en, false FROM a
"""
