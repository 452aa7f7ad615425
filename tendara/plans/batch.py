"""One ordered batch of logged requests of every kind applied to the snapshot.

`apply_change_batch` runs every change job over the same log and returns the
updated tables together with each distinct request's outcome: `applied` when
its job accepted it, else `rejected` with the first failed request rule, or
the job's own guard (for example a quote on a closed RFQ). `commit_change_batch`
writes them as one new version: all tables change, or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendara.functions import rules
from tendara.functions.body import present, text, truthy
from tendara.operators.ownership import owner_company, owner_profile_ids
from tendara.plans import changes, scoring
from tendara.sources.commits import VersionedTables
from tendara.sources.defaults import apply_defaults
from tendara.sources.request_fields import typed_requests
from tendara.sources.tables import Tables


# Why a job refuses a request that its kind's rules accept.
GUARDS = {
    "user": "the email is in use",
    "expert": "not signed in, and no email that is free with a full name",
    "quote": "the sender has no company, or the RFQ isn't open",
    "award": "the quote isn't on this RFQ, or the RFQ isn't the sender's",
    "certification": "the sender has no supplier profile",
    "project": "the sender isn't an admin, or the reference id is missing or in use",
    "subscription": "not a plan on offer, or the sender has no company",
    "cancellation": "not a subscription of the sender's company",
    "verification": "the sender isn't an admin, or there is no such company",
    "assignment": "the sender isn't an admin, or there is no such emergency or company",
    "login": "the account isn't active",
    "profile": "not signed in",
    "score": "not signed in",
    "view": "no page that counts views",
}

# Sent fields that new rows store as they are, besides those that their job's report shows.
SENT_FIELDS = {
    "user": {"phone": "phone"},
    "rfq": {"quantity": "quantity", "delivery_location": "deliveryLocation"},
    "emergency": {"requester_company": "requesterCompany", "plant_name": "plantName", "plant_city": "plantCity",
                  "contact_whatsapp": "contactWhatsapp", "quantity": "quantity", "location": "location"},
    "project": {"location": "location", "deadline": "deadline", "source_name": "sourceName", "source_url": "sourceUrl",
                "notes": "notes"},
    "certification": {},
    "subscription": {},
}
# Of these, the site stores an empty text as NULL.
EMPTY_AS_NULL = ("phone", "contactWhatsapp", "quantity", "location")


def _with_sent(t: Tables, kind: str, new: DataFrame) -> DataFrame:
    """Rows made by requests of a kind, with the other fields that were sent and the request's ts."""
    def value(name: str) -> F.Column:
        null_if_empty = name in EMPTY_AS_NULL and kind in ("user", "emergency")
        return changes.null_unless_truthy(text(name), name) if null_if_empty else text(name)

    sent = t.requests(kind).select("request_id", "ts", *[value(name).alias(column) for column, name in SENT_FIELDS[kind].items()])
    return new.join(sent, "request_id")


def account_claims(t: Tables) -> DataFrame:
    """request_id of every sign-up or expert application that opens an account: the first one with its email."""
    signups = t.requests("user").filter(rules.accepted(rules.rules_for("user"))).select(
        F.lower(text("email")).alias("email"), "ts", "request_id")
    experts = changes.expert_submissions(t).filter(F.col("actor_user_id").isNull() & F.col("_account")).select(
        F.col("_email").alias("email"), "ts", "request_id")
    fresh = signups.unionByName(experts).join(t.users.select("email"), "email", "left_anti")
    return changes.first_in_order(fresh, "email", ["request_id"]).select("request_id")


def _signups(t: Tables) -> DataFrame:
    """Sign-ups that open an account, with all fields sent."""
    return t.shared("signups", lambda: _with_sent(t, "user", changes.register_users(t).join(account_claims(t), "request_id", "left_semi")))


def _new_experts(t: Tables) -> DataFrame:
    """Applications that open an expert's account."""
    anonymous = changes.expert_submissions(t).filter(F.col("actor_user_id").isNull() & F.col("_account"))
    return anonymous.join(account_claims(t), "request_id", "left_semi")


def applied_requests(t: Tables) -> DataFrame:
    """request_id of every request some change job accepted."""
    parts = [
        _signups(t).select("request_id"), _new_experts(t).select("request_id"),
        t.requests("lead").filter(rules.accepted(rules.rules_for("lead"))).select("request_id"),
        scoring.accepted_rfq_requests(t).select("request_id"),
        changes.submit_quotes(t).select("request_id"),
        changes.accepted_awards(t).select("request_id"),
        changes.add_certifications(t).select("request_id"),
        changes.register_manufacturers(t).select("request_id"),
        scoring.accepted_emergency_requests(t).select("request_id"),
        changes.add_projects(t).select("request_id"),
        changes.create_subscriptions(t).select("request_id"),
        changes.route_feedback(t).select("request_id"),
        changes.view_events(t).select("request_id"),
        changes.score_log(t).select("request_id"),
    ]
    admins = t.users.filter(F.col("role") == "admin").select(F.col("id").alias("actor_user_id"))
    parts.append(t.requests("verification").join(admins, "actor_user_id", "left_semi")
                 .join(t.companies.select(F.col("id").alias("_id")), text("id") == F.col("_id"), "left_semi")
                 .select("request_id"))
    parts.append(t.requests("assignment").join(admins, "actor_user_id", "left_semi")
                 .join(t.emergency_rfqs.select(F.col("id").alias("_id")), text("id") == F.col("_id"), "left_semi")
                 .select("request_id"))
    active = t.users.filter(F.col("is_active").eqNullSafe(True)).select(F.col("id").alias("actor_user_id"))
    parts.append(t.requests("login").join(active, "actor_user_id", "left_semi").select("request_id"))
    parts.append(t.requests("profile").filter(F.col("actor_user_id").isNotNull()).select("request_id"))
    owned = (t.subscriptions.select(F.col("id").alias("_sub"), "company_id")
             .join(t.companies.select(F.col("id").alias("company_id"), F.col("owner_user_id").alias("_owner")),
                   "company_id"))
    parts.append(t.requests("cancellation").join(
        owned, (text("id") == F.col("_sub")) & (F.col("actor_user_id") == F.col("_owner")), "left_semi")
        .select("request_id"))
    parts.append(changes.expert_submissions(t).filter(F.col("actor_user_id").isNotNull()).select("request_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def change_outcomes(t: Tables) -> DataFrame:
    """Outcome of every distinct logged request: applied or rejected, with a reason."""
    validated = scoring.validate_requests(t)
    guard = F.try_element_at(F.create_map(*[F.lit(x) for pair in GUARDS.items() for x in pair]), F.col("kind"))
    applied = applied_requests(t).withColumn("_applied", F.lit(True))
    known = t.first_requests().select("request_id")
    return (known.join(validated, "request_id", "left").join(applied, "request_id", "left").select(
        "request_id", "kind",
        F.when(F.col("_applied"), F.lit("applied")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(F.col("_applied"), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("reason"), guard, F.lit("unknown kind"))).alias("reason")))


def apply_change_batch(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Updated tables and per-request outcomes for one batch of the log.

    The log is de-duplicated and written by kind once; every job then reads
    its own kind's partition. Besides the snapshot tables, the result holds
    the rows of the tables the site writes but the snapshot lacks: the
    notification outbox, reviews, expert profiles and the score log.
    """
    t = t.ingested()
    # Small tables that many of the plans below need.
    t = t.with_shared(targets=actor_companies(t), signups=_signups(t))
    t = t.with_batch_owners(batch_owners(t))
    tables = {
        "users": updated_users(t), "companies": updated_companies(t),
        "supplier_profiles": updated_supplier_profiles(t), "supplier_pillars": updated_supplier_pillars(t),
        "supplier_certifications": updated_supplier_certifications(t), "rfqs": updated_rfqs(t),
        "rfq_responses": updated_rfq_responses(t), "emergency_rfqs": updated_emergency_rfqs(t),
        "projects": updated_projects(t), "subscriptions": updated_subscriptions(t),
        "notifications": scoring.build_notifications(t), "reviews": changes.published_reviews(t),
        "expert_profiles": updated_expert_profiles(t), "iktva_calculations": changes.score_log(t),
        "leads": typed_requests(t.requests("lead").filter(rules.accepted(rules.rules_for("lead"))), "lead"),
    }
    return tables, change_outcomes(t)


def commit_change_batch(t: Tables, store: VersionedTables) -> int:
    """Apply the log and write all updated tables and `request_outcomes` as the store's next version."""
    tables, outcomes = apply_change_batch(t)
    return store.commit({**tables, "request_outcomes": outcomes})


# ---------------------------------------------------------------- updated tables

def new_id(table: str, key: str = "request_id") -> F.Column:
    """Id of a row a request creates: a hash of the table and the request, so a
    rerun creates the same ids instead of duplicates."""
    return F.sha2(F.concat_ws("|", F.lit(table), F.col(key)), 256).substr(1, 32)


def appended(base: DataFrame, new: DataFrame, table: str) -> DataFrame:
    """`base` with `new` rows added; columns `new` lacks take the schema's defaults."""
    return base.unionByName(apply_defaults(new, table).select(*base.columns))


def _last_writes(writes: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the last written value of each field across all writers, in
    (ts, request_id) order. `writes` columns: key, field, value, ts, request_id."""
    order = F.struct("ts", "request_id")
    aggs = []
    for f in fields:
        hit = F.col("field") == f
        aggs += [F.max_by(F.col("value"), F.when(hit, order)).alias(f"_v_{f}"),
                 F.max(hit).alias(f"_w_{f}")]
    return writes.groupBy(key).agg(*aggs)


def _apply_writes(base: DataFrame, key_col: str, last: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Overwrite `fields` (field name -> column) of `base` where a write happened."""
    out = base.join(last.withColumnRenamed(last.columns[0], key_col), key_col, "left")
    for f, col in fields.items():
        dtype = dict(base.dtypes)[col]
        out = out.withColumn(col, F.when(F.col(f"_w_{f}").eqNullSafe(True), F.col(f"_v_{f}").cast(dtype))
                             .otherwise(F.col(col)))
    return out.select(*base.columns)


def updated_users(t: Tables) -> DataFrame:
    """Users with new login times, plus accounts from accepted sign-ups and expert applications."""
    experts = _new_experts(t).select("request_id", F.col("_email").alias("email"), "full_name", "phone", F.lit("expert").alias("role"), "ts")
    new = _signups(t).select("request_id", "email", "full_name", "phone", "role", "ts").unionByName(experts)
    return appended(changes.users_with_logins(t), new.withColumn("id", new_id("users")), "users")


def updated_expert_profiles(t: Tables) -> DataFrame:
    """Expert profiles overwritten by their users' last submission, and new, unverified ones."""
    fields = changes.EXPERT_FIELDS
    signed = changes.expert_submissions(t).filter(F.col("actor_user_id").isNotNull()).withColumn("user_id", F.col("actor_user_id"))
    sent = signed.unionByName(_new_experts(t).withColumn("user_id", new_id("users")))
    order = F.struct("ts", "request_id")
    last = sent.groupBy("user_id").agg(F.max_by(F.struct("ts", *fields), order).alias("_last"), F.min("ts").alias("ts"))
    both = t.expert_profiles.join(last.drop("ts"), "user_id", "left")
    stored = both.select(*[F.when(F.col("_last").isNotNull(), F.col(f"_last.{'ts' if c == 'updated_at' else c}")).otherwise(F.col(c)).alias(c)
                           if c in (*fields, "updated_at") else F.col(c) for c in t.expert_profiles.columns])
    new = last.join(t.expert_profiles.select("user_id"), "user_id", "left_anti").select(
        new_id("expert_profiles", "user_id").alias("id"), "user_id", "ts", F.col("_last.ts").alias("updated_at"), *[F.col(f"_last.{c}").alias(c) for c in fields])
    return appended(stored, new, "expert_profiles")


def _accepted_manufacturers(t: Tables) -> DataFrame:
    return t.requests("manufacturer").filter(rules.accepted(rules.rules_for("manufacturer")))


def actor_companies(t: Tables) -> DataFrame:
    """The company each profile or manufacturer request applies to.

    Columns: request_id, company_id, creates (the request creates the company),
    and for creating requests the new company's first name. A signed-in actor
    acts through their owned company; one without acts through the company
    their first such request creates. An anonymous manufacturer request
    always creates its own company.
    """
    owners = owner_company(t.companies).select(F.col("user_id").alias("actor_user_id"), "company_id")
    profile = t.requests("profile").filter(F.col("actor_user_id").isNotNull()).select(
        "request_id", "ts", "actor_user_id",
        F.coalesce(F.when(truthy("companyName"), text("companyName")), F.lit("My Company")).alias("_name"))
    makers = _accepted_manufacturers(t).select("request_id", "ts", "actor_user_id",
                                               text("companyName").alias("_name"))
    signed = profile.unionByName(makers.filter(F.col("actor_user_id").isNotNull()))
    owned = signed.join(owners, "actor_user_id")
    homeless = signed.join(owners, "actor_user_id", "left_anti")
    creators = changes.first_in_order(homeless, "actor_user_id", ["request_id", "_name"]).select(
        "actor_user_id", F.col("request_id").alias("_creator"), "_name")
    created = homeless.join(creators.select("actor_user_id", "_creator"), "actor_user_id").select(
        "request_id", F.sha2(F.concat_ws("|", F.lit("companies"), "_creator"), 256).substr(1, 32).alias("company_id"),
        (F.col("request_id") == F.col("_creator")).alias("creates"))
    created = created.join(creators.select(F.col("_creator").alias("request_id"), "_name"), "request_id", "left")
    anonymous = makers.filter(F.col("actor_user_id").isNull()).select(
        "request_id", new_id("companies").alias("company_id"), F.lit(True).alias("creates"), "_name")
    return (owned.select("request_id", "company_id", F.lit(False).alias("creates"), F.lit(None).cast("string").alias("_name"))
            .unionByName(created).unionByName(anonymous))


def _targets(t: Tables) -> DataFrame:
    return t.shared("targets", lambda: actor_companies(t))


def batch_owners(t: Tables) -> DataFrame:
    """Owners of the companies (with their new P1 profiles) that signed-in actors'
    profile or manufacturer requests create, from the creating request on."""
    creating = _targets(t).filter("creates").join(
        t.requests("profile").select("request_id", "ts", "actor_user_id")
        .unionByName(_accepted_manufacturers(t).select("request_id", "ts", "actor_user_id")), "request_id")
    return creating.filter(F.col("actor_user_id").isNotNull()).select(
        "actor_user_id", "company_id",
        F.sha2(F.concat_ws("|", F.lit("supplier_profiles"), "company_id"), 256).substr(1, 32).alias("profile_id"),
        F.struct("ts", "request_id").alias("_since"))


def _company_writes(t: Tables, targets: DataFrame) -> DataFrame:
    """Field writes to companies: (company_id, field, value, ts, request_id)."""
    profile = t.requests("profile").join(targets, "request_id")
    writes = None
    for col, name in {"name_en": "companyName", "city": "city", "region": "region", "address": "address", "website": "website",
                      "cr_number": "crNumber", "vat_number": "vatNumber"}.items():
        w = profile.filter(present(name)).select("company_id", F.lit(col).alias("field"),
                                                 text(name).alias("value"), "ts", "request_id")
        writes = w if writes is None else writes.unionByName(w)
    makers = _accepted_manufacturers(t).join(targets, "request_id")
    for col, name in {"name_en": "companyName", "city": "city", "website": "website"}.items():
        writes = writes.unionByName(makers.select("company_id", F.lit(col).alias("field"),
                                                  text(name).alias("value"), "ts", "request_id"))
    declared = makers.filter(truthy("iktvaScore")).select(
        "company_id", F.lit("iktva_score").alias("field"),
        changes.number("iktvaScore", "decimal(5,2)").cast("string").alias("value"), "ts", "request_id")
    scores = (changes.local_content_scores(t.requests("score").filter(F.col("actor_user_id").isNotNull()))
              .withColumnRenamed("user_id", "actor_user_id")
              .join(changes.owners_at(t).select("actor_user_id", "company_id", "_since"), "actor_user_id")
              .filter(changes.owned_by_then())
              .select("company_id", F.lit("iktva_score").alias("field"),
                      F.round(F.col("score").cast("decimal(20,10)"), 2).try_cast("decimal(5,2)").cast("string")
                      .alias("value"), "ts", "request_id"))
    writes = writes.unionByName(declared).unionByName(scores)
    return writes.unionByName(_update_times(profile)).unionByName(_update_times(makers)).unionByName(_update_times(scores))


def _update_times(requests: DataFrame) -> DataFrame:
    """The time of each request as a write to its company's updated_at."""
    return requests.select("company_id", F.lit("updated_at").alias("field"), F.col("ts").cast("string").alias("value"), "ts", "request_id")


COMPANY_FIELDS = ["name_en", "city", "region", "address", "website", "cr_number", "vat_number", "iktva_score", "updated_at"]


def updated_companies(t: Tables) -> DataFrame:
    """Companies after sign-ups, profile edits and manufacturer registrations
    (new companies; last writer per field across all kinds), scores,
    declared scores and verifications."""
    targets = _targets(t)
    last = _last_writes(_company_writes(t, targets), "company_id", COMPANY_FIELDS)
    verified = changes.verify_companies(t).select(F.col("company_id").alias("id"), F.col("verified_at").alias("_va"),
                                                  F.col("verified_by").alias("_vb"))
    signups = _signups(t).filter(F.col("company_name").isNotNull())
    from_signups = signups.select(new_id("companies").alias("id"), new_id("users").alias("owner_user_id"),
                                  F.col("role").alias("type"), F.col("company_name").alias("name_en"), "ts")
    creating = targets.filter("creates").join(
        t.requests("profile").select("request_id", "ts", "actor_user_id")
        .unionByName(_accepted_manufacturers(t).select("request_id", "ts", "actor_user_id")), "request_id")
    from_requests = creating.select(F.col("company_id").alias("id"), F.col("actor_user_id").alias("owner_user_id"),
                                    F.lit("supplier").alias("type"), F.col("_name").alias("name_en"), "ts")
    new = from_signups.unionByName(from_requests)
    companies = appended(t.companies, new, "companies")
    companies = _apply_writes(companies, "id", last, {f: f for f in COMPANY_FIELDS})
    return (companies.join(verified, "id", "left")
            .withColumn("verified", F.when(F.col("_va").isNotNull(), F.lit(True)).otherwise(F.col("verified")))
            .withColumn("verified_at", F.coalesce("_va", "verified_at"))
            .withColumn("verified_by", F.coalesce("_vb", "verified_by"))
            .select(*t.companies.columns))


PROFILE_FIELDS = ["founding_year", "employee_count", "annual_revenue_sar", "emergency_response_hr", "description_en", "description_ar",
                  "emergency_capable", "profile_score", "profile_complete", "updated_at"]


def _profile_of_company(t: Tables, targets: DataFrame) -> DataFrame:
    """company_id -> profile_id: the stored profile, else a new one for the company."""
    stored = changes.first_per_key(t.supplier_profiles.filter(F.col("company_id").isNotNull()), ["company_id"],
                                   [F.col("id")], ["id"]).withColumnRenamed("id", "profile_id")
    touched = targets.select("company_id").distinct()
    return (touched.join(stored, "company_id", "left")
            .withColumn("_new", F.col("profile_id").isNull())
            .withColumn("profile_id", F.coalesce(
                "profile_id", F.sha2(F.concat_ws("|", F.lit("supplier_profiles"), "company_id"), 256).substr(1, 32))))


def updated_supplier_profiles(t: Tables) -> DataFrame:
    """Profiles patched by profile edits and manufacturer registrations (last
    writer per field), with view counters, and P1 profiles for companies that
    had none (new sign-up suppliers included)."""
    targets = _targets(t)
    profile = t.requests("profile").join(targets, "request_id")
    makers = _accepted_manufacturers(t).join(targets, "request_id")
    writes = [
        *[profile.filter(present(name)).select("company_id", F.lit(col).alias("field"), value.cast("string").alias("value"), "ts", "request_id")
          for col, name, value in (
              ("founding_year", "foundingYear", changes.number("foundingYear", "int")), ("employee_count", "employeeCount", text("employeeCount")),
              ("annual_revenue_sar", "annualRevenue", text("annualRevenue")),
              ("emergency_response_hr", "emergencyResponseHr", changes.number("emergencyResponseHr", "int")),
              ("description_en", "descriptionEn", text("descriptionEn")), ("description_ar", "descriptionAr", text("descriptionAr")))],
        _update_times(profile), _update_times(makers),
        profile.filter(present("emergencyCapable")).select("company_id", F.lit("emergency_capable").alias("field"),
                                                          truthy("emergencyCapable").cast("string").alias("value"),
                                                          "ts", "request_id"),
        profile.select("company_id", F.lit("profile_score").alias("field"),
                       changes.profile_score().cast("string").alias("value"), "ts", "request_id"),
        profile.select("company_id", F.lit("profile_complete").alias("field"),
                       (changes.profile_score() >= 70).cast("string").alias("value"), "ts", "request_id"),
        makers.select("company_id", F.lit("description_en").alias("field"), text("description").alias("value"),
                      "ts", "request_id"),
        makers.select("company_id", F.lit("emergency_capable").alias("field"),
                      F.when(present("emergencyCapable"), truthy("emergencyCapable")).cast("string").alias("value"),
                      "ts", "request_id"),
    ]
    all_writes = writes[0]
    for w in writes[1:]:
        all_writes = all_writes.unionByName(w)
    last = _last_writes(all_writes, "company_id", PROFILE_FIELDS)
    mapping = _profile_of_company(t, targets)
    views = changes.apply_view_counts(t).filter(F.col("table_name") == "supplier_profiles").select(
        F.col("row_id").alias("id"), F.col("views_count").alias("_views"))
    fresh_company = mapping.filter("_new").join(
        targets.filter("creates").select("company_id").distinct().withColumn("_c", F.lit(True)), "company_id", "left")
    created_at = targets.join(t.requests("profile").select("request_id", "ts").unionByName(
        _accepted_manufacturers(t).select("request_id", "ts")), "request_id").groupBy("company_id").agg(
        F.min("ts").alias("ts"))
    # A profile created in the batch counts the views of its company that come after it.
    created_key = targets.join(t.requests("profile").select("request_id", "ts").unionByName(
        _accepted_manufacturers(t).select("request_id", "ts")), "request_id").groupBy("company_id").agg(
        F.min(F.struct("ts", "request_id")).alias("_created"))
    later_views = (changes.view_events(t).filter(F.col("target_kind") != "project")
                   .join(created_key.withColumnRenamed("company_id", "target_id"), "target_id")
                   .filter(F.struct("ts", "request_id") > F.col("_created"))
                   .groupBy(F.col("target_id").alias("company_id")).agg(F.count(F.lit(1)).cast("int").alias("views_count")))
    new_profiles = (fresh_company.join(created_at, "company_id").join(later_views, "company_id", "left")
                    .select(F.col("profile_id").alias("id"), "company_id", F.lit("P1").alias("priority_tier"), "ts",
                            F.coalesce("views_count", F.lit(0)).alias("views_count")))
    signups = _signups(t).filter(F.col("has_profile"))
    from_signups = signups.select(new_id("supplier_profiles").alias("id"), new_id("companies").alias("company_id"),
                                  F.lit("P1").alias("priority_tier"), "ts", F.lit(0).alias("views_count"))
    profiles = appended(t.supplier_profiles, new_profiles.unionByName(from_signups), "supplier_profiles")
    profiles = _apply_writes(profiles, "company_id", last, {f: f for f in PROFILE_FIELDS})
    last_view = changes.view_events(t).filter(F.col("target_kind") != "project").groupBy(F.col("target_id").alias("company_id")).agg(F.max("ts").alias("_viewed"))
    return (profiles.join(views, "id", "left").withColumn("views_count", F.coalesce("_views", "views_count"))
            .join(last_view, "company_id", "left").withColumn("updated_at", F.greatest("updated_at", "_viewed"))
            .select(*t.supplier_profiles.columns))


def updated_supplier_pillars(t: Tables) -> DataFrame:
    """Pillars after profile edits (a non-empty list replaces the set) and
    manufacturer registrations after the last replacement (a new pillar is
    added as primary, an existing one takes the new sub-categories)."""
    targets = _targets(t)
    mapping = _profile_of_company(t, targets).select("company_id", "profile_id")
    order = F.struct("ts", "request_id")
    lists = (t.requests("profile").join(targets, "request_id").join(mapping, "company_id")
             .select("profile_id", "ts", "request_id", changes.variant_list("pillars").alias("_list"))
             .filter(F.size("_list") > 0))
    last_list = lists.groupBy("profile_id").agg(F.max_by("_list", order).alias("_list"),
                                                F.max(order).alias("_replaced_at"))
    replaced = last_list.select("profile_id", "_replaced_at.ts", F.explode("_list").alias("_e")).select(
        "profile_id", F.col("ts").alias("created_at"), F.try_variant_get("_e", "$.pillar", "string").alias("pillar"),
        changes.value_truthy(F.variant_get("_e", "$.isPrimary", "variant")).alias("is_primary"),
        F.coalesce(F.when(F.schema_of_variant(F.variant_get("_e", "$.categories", "variant")).startswith("ARRAY"),
                          F.try_variant_get("_e", "$.categories", "array<string>")),
                   F.array().cast("array<string>")).alias("sub_categories"))
    stored = t.supplier_pillars.join(last_list.select(F.col("profile_id").alias("supplier_id")), "supplier_id",
                                     "left_anti").select(F.col("supplier_id").alias("profile_id"), "pillar",
                                                         "is_primary", "sub_categories", "id", "iktva_score",
                                                         "created_at")
    base = stored.unionByName(replaced, allowMissingColumns=True).withColumn("_in_base", F.lit(True))
    category = changes.string_value("category")
    subs = F.lit(None).cast("array<string>")
    for cat, (a, b) in changes.MANUFACTURER_LISTS.items():
        subs = F.when(category == cat, F.concat(changes.list_or_empty(a), changes.list_or_empty(b))).otherwise(subs)
    pillar = F.when(category == "materials", F.lit("parts")).otherwise(F.lit("machining"))
    upserts = (_accepted_manufacturers(t).join(targets, "request_id").join(mapping, "company_id")
               .select("profile_id", "ts", "request_id", pillar.alias("pillar"), subs.alias("_subs"))
               .join(last_list.select("profile_id", "_replaced_at"), "profile_id", "left")
               .filter(F.col("_replaced_at").isNull() | (F.struct("ts", "request_id") > F.col("_replaced_at")))
               .groupBy("profile_id", "pillar").agg(F.max_by("_subs", order).alias("_subs"),
                                                    F.min("ts").alias("_added_at")))
    merged = base.join(upserts, ["profile_id", "pillar"], "full")
    out = merged.select(
        F.coalesce("id", F.sha2(F.concat_ws("|", F.lit("supplier_pillars"), "profile_id", "pillar"), 256)
                   .substr(1, 32)).alias("id"),
        F.col("profile_id").alias("supplier_id"), "pillar",
        F.coalesce("_subs", "sub_categories").alias("sub_categories"), "iktva_score",
        F.when(F.col("_in_base").isNull(), F.lit(True)).otherwise(F.col("is_primary")).alias("is_primary"),
        F.coalesce("created_at", "_added_at").alias("created_at"))
    # Every column is there, so no default is taken.
    return apply_defaults(out, "supplier_pillars", as_of=F.col("created_at")).select(*t.supplier_pillars.columns)


def updated_supplier_certifications(t: Tables) -> DataFrame:
    """Certifications with the owners' submitted ones and the standards listed
    by manufacturer registrations appended, unverified."""
    new = _with_sent(t, "certification", changes.add_certifications(t)).withColumn("id", new_id("supplier_certifications"))
    targets = _targets(t)
    mapping = _profile_of_company(t, targets).select("company_id", "profile_id")
    listed = (_accepted_manufacturers(t).join(targets, "request_id").join(mapping, "company_id")
              .select("request_id", "ts", "profile_id", F.posexplode(changes.list_or_empty("certifications"))
                      .alias("_pos", "standard"))
              .filter(F.col("standard").isNotNull() & (F.col("standard") != ""))
              .select(F.sha2(F.concat_ws("|", F.lit("supplier_certifications"), "request_id", F.col("_pos").cast("string")),
                             256).substr(1, 32).alias("id"), F.col("profile_id").alias("supplier_id"), "standard",
                      F.lit(False).alias("verified"), "ts"))
    return appended(appended(t.supplier_certifications, new, "supplier_certifications"), listed,
                    "supplier_certifications")


def updated_rfqs(t: Tables) -> DataFrame:
    """RFQs with new requests, raised response counters and awarded statuses."""
    awarded = changes.award_rfqs(t).select(F.col("rfq_id").alias("id"), F.col("rfq_status").alias("_awarded")).distinct()
    rfqs = (changes.rfqs_with_quote_counts(t).join(awarded, "id", "left")
            .withColumn("status", F.coalesce("_awarded", "status")))
    touched = (changes.submit_quotes(t).select("rfq_id", F.col("submitted_at").alias("ts"))
               .unionByName(changes.accepted_awards(t).select("rfq_id", "ts")).groupBy(F.col("rfq_id").alias("id")).agg(F.max("ts").alias("_touched")))
    rfqs = rfqs.join(touched, "id", "left").withColumn("updated_at", F.greatest("updated_at", "_touched")).select(*t.rfqs.columns)
    new = _with_sent(t, "rfq", changes.create_rfqs(t)).withColumn("id", new_id("rfqs"))
    return appended(rfqs, new, "rfqs")


def updated_rfq_responses(t: Tables) -> DataFrame:
    """Quotes with award statuses and the accepted new quotes.

    A new quote is accepted only before its RFQ's first award, so any award on
    its RFQ comes later and rejects it (awards name stored quotes only).
    """
    awards = changes.award_rfqs(t)
    statuses = awards.select(F.col("response_id").alias("id"), F.col("status").alias("_s"))
    quotes = (t.rfq_responses.join(statuses, "id", "left").withColumn("status", F.coalesce("_s", "status"))
              .select(*t.rfq_responses.columns))
    awarded = awards.select("rfq_id").distinct().withColumn("_awarded", F.lit(True))
    new = (changes.submit_quotes(t).withColumn("ts", F.col("submitted_at")).withColumn("id", new_id("rfq_responses")).join(awarded, "rfq_id", "left")
           .withColumn("status", F.when(F.col("_awarded"), F.lit("rejected")).otherwise(F.col("status")))
           .drop("_awarded"))
    return appended(quotes, new, "rfq_responses")


def updated_emergency_rfqs(t: Tables) -> DataFrame:
    """Emergencies with assignments applied and the accepted new requests."""
    assigned = changes.assign_emergencies(t).select(F.col("emergency_id").alias("id"), F.lit(True).alias("_a"),
                                                    F.col("assigned_supplier_id").alias("_sup"),
                                                    F.col("assigned_at").alias("_at"))
    rows = (t.emergency_rfqs.join(assigned, "id", "left")
            .withColumn("status", F.when(F.col("_a"), F.lit("assigned")).otherwise(F.col("status")))
            .withColumn("assigned_supplier_id", F.when(F.col("_a"), F.col("_sup")).otherwise(F.col("assigned_supplier_id")))
            .withColumn("assigned_at", F.when(F.col("_a"), F.col("_at")).otherwise(F.col("assigned_at")))
            .select(*t.emergency_rfqs.columns))
    new = _with_sent(t, "emergency", changes.create_emergencies(t)).withColumn("id", new_id("emergency_rfqs"))
    return appended(rows, new, "emergency_rfqs")


def updated_projects(t: Tables) -> DataFrame:
    """Tenders with view counters and the admins' new tenders."""
    views = changes.apply_view_counts(t).filter(F.col("table_name") == "projects").select(
        F.col("row_id").alias("id"), F.col("views_count").alias("_views"))
    rows = (t.projects.join(views, "id", "left").withColumn("views_count", F.coalesce("_views", "views_count"))
            .select(*t.projects.columns))
    new = _with_sent(t, "project", changes.add_projects(t)).withColumn("id", new_id("projects"))
    return appended(rows, new, "projects")


def updated_subscriptions(t: Tables) -> DataFrame:
    """Subscriptions with cancellations applied and the new ones started."""
    cancelled = changes.cancel_subscriptions(t).select(F.col("subscription_id").alias("id"),
                                                       F.col("cancelled_at").alias("_c"))
    rows = (t.subscriptions.join(cancelled, "id", "left")
            .withColumn("status", F.when(F.col("_c").isNotNull(), F.lit("cancelled")).otherwise(F.col("status")))
            .withColumn("cancelled_at", F.coalesce("_c", "cancelled_at")).withColumn("updated_at", F.greatest("updated_at", "_c")).select(*t.subscriptions.columns))
    plans = t.subscription_plans.select(F.col("slug").alias("plan_slug"), F.col("id").alias("plan_id"))
    new = _with_sent(t, "subscription", changes.create_subscriptions(t).join(plans, "plan_slug")).withColumn("id", new_id("subscriptions"))
    return appended(rows, new, "subscriptions")
