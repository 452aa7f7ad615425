"""Standard reports: each takes (spark, folder of the tables) and returns a DataFrame.

These fix the parameters the site's pages use by default (for example the
supplier search for the `valves` pillar in Jubail) and run the plan over the
whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendara.plans import (accounts, alerts, batch, billing, changes, directory, documents, integrity, market, policies, rfq,
                           scoring, search)
from tendara.sources import change_log, supplier_list
from tendara.sources import tables as table_source
from tendara.sources.commits import VersionedTables
from tendara.sources.tables import Tables
from tendara.streaming import emergencies, rfq_state, source, views


def _stored(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables, written together as one version to a new folder and read back."""
    store = VersionedTables(spark, source.scratch_folder(spark, name))
    store.commit(tables)
    return store.read()


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return table_source.load_tables(spark, root)


def supplier_search(spark: SparkSession, root: str) -> DataFrame:
    return search.supplier_search(Tables(spark, root), pillar="valves", city="jubail")


def supplier_count(spark: SparkSession, root: str) -> DataFrame:
    return search.supplier_count(Tables(spark, root), tier="p2", emergency=True, search="valve")


def supplier_detail(spark: SparkSession, root: str) -> DataFrame:
    return search.supplier_detail(Tables(spark, root))


def owner_profile(spark: SparkSession, root: str) -> DataFrame:
    return search.owner_profile(Tables(spark, root))


def owner_certifications(spark: SparkSession, root: str) -> DataFrame:
    return search.owner_certifications(Tables(spark, root))


def project_search(spark: SparkSession, root: str) -> DataFrame:
    return search.project_search(Tables(spark, root), sector="Oil & Gas", search="valves")


def project_detail(spark: SparkSession, root: str) -> DataFrame:
    return search.project_detail(Tables(spark, root))


def sector_stats(spark: SparkSession, root: str) -> DataFrame:
    return search.sector_stats(Tables(spark, root))


def rfq_inbox(spark: SparkSession, root: str) -> DataFrame:
    return rfq.rfq_inbox(Tables(spark, root), pillar="valves")


def buyer_rfqs(spark: SparkSession, root: str) -> DataFrame:
    return rfq.buyer_rfqs(Tables(spark, root))


def rfq_detail(spark: SparkSession, root: str) -> DataFrame:
    return rfq.rfq_detail(Tables(spark, root))


def buyer_rfq_stats(spark: SparkSession, root: str) -> DataFrame:
    return rfq.buyer_rfq_stats(Tables(spark, root))


def supplier_rfq_stats(spark: SparkSession, root: str) -> DataFrame:
    return rfq.supplier_rfq_stats(Tables(spark, root))


def quote_summary(spark: SparkSession, root: str) -> DataFrame:
    return rfq.quote_summary(Tables(spark, root))


def rank_quotes(spark: SparkSession, root: str) -> DataFrame:
    return rfq.rank_quotes(Tables(spark, root))


def price_documents(spark: SparkSession, root: str) -> DataFrame:
    return rfq.price_documents(Tables(spark, root))


def issue_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices of all awards, stored with the awards that were refused one and why."""
    invoices = rfq.issue_invoices(Tables(spark, root))
    return _stored(spark, "invoices", {"invoices": invoices, "refused": rfq.refused_invoices(invoices)})["invoices"]


def invoice_history(spark: SparkSession, root: str) -> DataFrame:
    return rfq.invoice_history(Tables(spark, root))


def emergency_queue(spark: SparkSession, root: str) -> DataFrame:
    return accounts.emergency_queue(Tables(spark, root))


def score_history(spark: SparkSession, root: str) -> DataFrame:
    return accounts.score_history(Tables(spark, root))


def plan_catalog(spark: SparkSession, root: str) -> DataFrame:
    return accounts.plan_catalog(Tables(spark, root))


def current_subscription(spark: SparkSession, root: str) -> DataFrame:
    return accounts.current_subscription(Tables(spark, root))


def account_view(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_view(Tables(spark, root))


def resolve_emails(spark: SparkSession, root: str) -> DataFrame:
    return accounts.resolve_emails(Tables(spark, root))


def platform_stats(spark: SparkSession, root: str) -> DataFrame:
    return accounts.platform_stats(Tables(spark, root))


def recent_users(spark: SparkSession, root: str) -> DataFrame:
    return accounts.recent_users(Tables(spark, root))


def owner_company(spark: SparkSession, root: str) -> DataFrame:
    return accounts.owner_companies(Tables(spark, root))


def pending_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return accounts.pending_suppliers(Tables(spark, root))


def ingest_change_requests(spark: SparkSession, root: str) -> DataFrame:
    return change_log.ingest_change_requests(Tables(spark, root).change_requests)


def score_local_content(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_local_content(Tables(spark, root))


def benchmark_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.benchmark_scores(Tables(spark, root))


def score_profiles(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_profiles(Tables(spark, root))


def sla_deadlines(spark: SparkSession, root: str) -> DataFrame:
    return scoring.sla_deadlines(Tables(spark, root))


def assign_numbers(spark: SparkSession, root: str) -> DataFrame:
    return scoring.assign_numbers(Tables(spark, root))


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    return scoring.validate_requests(Tables(spark, root))


def build_notifications(spark: SparkSession, root: str) -> DataFrame:
    return scoring.build_notifications(Tables(spark, root))


def register_users(spark: SparkSession, root: str) -> DataFrame:
    return changes.register_users(Tables(spark, root))


def record_logins(spark: SparkSession, root: str) -> DataFrame:
    return changes.record_logins(Tables(spark, root))


def patch_supplier_profiles(spark: SparkSession, root: str) -> DataFrame:
    return changes.patch_supplier_profiles(Tables(spark, root))


def replace_pillars(spark: SparkSession, root: str) -> DataFrame:
    return changes.replace_pillars(Tables(spark, root))


def add_certifications(spark: SparkSession, root: str) -> DataFrame:
    return changes.add_certifications(Tables(spark, root))


def register_manufacturers(spark: SparkSession, root: str) -> DataFrame:
    return changes.register_manufacturers(Tables(spark, root))


def upsert_experts(spark: SparkSession, root: str) -> DataFrame:
    return changes.upsert_experts(Tables(spark, root))


def create_rfqs(spark: SparkSession, root: str) -> DataFrame:
    return changes.create_rfqs(Tables(spark, root))


def submit_quotes(spark: SparkSession, root: str) -> DataFrame:
    return changes.submit_quotes(Tables(spark, root))


def award_rfqs(spark: SparkSession, root: str) -> DataFrame:
    return changes.award_rfqs(Tables(spark, root))


def rfq_lifecycle_state(spark: SparkSession, root: str) -> DataFrame:
    return changes.rfq_lifecycle_state(Tables(spark, root))


def create_emergencies(spark: SparkSession, root: str) -> DataFrame:
    return changes.create_emergencies(Tables(spark, root))


def assign_emergencies(spark: SparkSession, root: str) -> DataFrame:
    return changes.assign_emergencies(Tables(spark, root))


def verify_companies(spark: SparkSession, root: str) -> DataFrame:
    return changes.verify_companies(Tables(spark, root))


def add_projects(spark: SparkSession, root: str) -> DataFrame:
    return changes.add_projects(Tables(spark, root))


def record_scores(spark: SparkSession, root: str) -> DataFrame:
    return changes.record_scores(Tables(spark, root))


def create_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return changes.create_subscriptions(Tables(spark, root))


def cancel_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return changes.cancel_subscriptions(Tables(spark, root))


def route_feedback(spark: SparkSession, root: str) -> DataFrame:
    return changes.route_feedback(Tables(spark, root))


def apply_view_counts(spark: SparkSession, root: str) -> DataFrame:
    return changes.apply_view_counts(Tables(spark, root))


def view_counts_by_window(spark: SparkSession, root: str) -> DataFrame:
    return changes.view_counts_by_window(Tables(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_constraints(Tables(spark, root))


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    return integrity.cascade_delete(Tables(spark, root))


def match_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return policies.match_suppliers(Tables(spark, root))


def unresponsive_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return policies.unresponsive_suppliers(Tables(spark, root))


def sla_report(spark: SparkSession, root: str) -> DataFrame:
    return policies.sla_report(Tables(spark, root))


def stale_certifications(spark: SparkSession, root: str) -> DataFrame:
    return policies.stale_certifications(Tables(spark, root))


def plan_usage(spark: SparkSession, root: str) -> DataFrame:
    return policies.plan_usage(Tables(spark, root))


def retention_due(spark: SparkSession, root: str) -> DataFrame:
    return policies.retention_due(Tables(spark, root))


# The stored log is replayed to the streams as this many arrival-ordered files
# (one micro-batch each); results do not depend on the split.
REPLAY_CHUNKS = 4


def stream_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Replays the log as arriving files through the streaming counter."""
    folder = source.scratch_folder(spark, "view-counts")
    arrivals = source.replay_log(Tables(spark, root).change_requests, folder, chunks=REPLAY_CHUNKS)
    views.run_view_counter(spark, arrivals, f"{folder}/checkpoint", f"{folder}/out")
    return views.current_view_counts(spark, f"{folder}/out")


def stream_emergency_intake(spark: SparkSession, root: str) -> DataFrame:
    """Replays the log as arriving files through the emergency intake."""
    t = Tables(spark, root)
    folder = source.scratch_folder(spark, "emergency-intake")
    arrivals = source.replay_log(t.change_requests, folder, chunks=REPLAY_CHUNKS)
    emergencies.run_emergency_intake(spark, arrivals, f"{folder}/checkpoint", f"{folder}/out",
                                     t.emergency_rfqs.count())
    return emergencies.accepted_emergencies(spark, f"{folder}/out")


def stream_rfq_state(spark: SparkSession, root: str) -> DataFrame:
    """Replays the log as arriving files through the RFQ state stream."""
    t = Tables(spark, root)
    folder = source.scratch_folder(spark, "rfq-state")
    arrivals = source.replay_log(t.change_requests, folder, chunks=REPLAY_CHUNKS)
    rfq_state.run_rfq_state(spark, t, arrivals, f"{folder}/checkpoint", f"{folder}/out")
    return rfq_state.current_rfq_state(spark, t, f"{folder}/out")


def supplier_reviews(spark: SparkSession, root: str) -> DataFrame:
    return changes.supplier_reviews(Tables(spark, root))


def expert_search(spark: SparkSession, root: str) -> DataFrame:
    """Available valve experts around Jubail, badge holders first."""
    return search.expert_search(Tables(spark, root), specialization="valves", city="jubail", available=True, search="valve")


def export_supplier_documents(spark: SparkSession, root: str) -> DataFrame:
    """Writes the supplier documents as JSON lines and reads them back."""
    folder = source.scratch_folder(spark, "supplier-documents")
    docs = search.export_supplier_documents(Tables(spark, root), folder)
    return spark.read.schema(docs.schema).json(folder)


def apply_change_batch(spark: SparkSession, root: str) -> DataFrame:
    """Applies the whole log as one batch and writes all updated tables; the outcome of every request, read back."""
    store = VersionedTables(spark, source.scratch_folder(spark, "change-batch"))
    batch.commit_change_batch(Tables(spark, root), store)
    return store.read()["request_outcomes"]


def bill_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Invoices for all months without one, stored with their ledger entries."""
    invoices = billing.bill_subscriptions(Tables(spark, root))
    stored = _stored(spark, "billing", {"invoices": invoices, "billing_ledger": billing.ledger_entries(invoices)})
    return stored["invoices"].select("subscription_id", "billing_date", "company_id", "invoice_number", "subtotal",
                                     "vat", "total")


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """What is open on every invoice, stored with the corrected invoices and the payments of no invoice."""
    t = Tables(spark, root)
    settled = billing.reconcile_payments(t)
    return _stored(spark, "reconciliation", {
        "settled": settled, "invoices": billing.corrected_invoices(t, settled),
        "unmatched_payments": billing.unmatched_payments(t)})["settled"]


def failed_payment_downgrades(spark: SparkSession, root: str) -> DataFrame:
    return billing.failed_payment_downgrades(Tables(spark, root))


def revenue_movements(spark: SparkSession, root: str) -> DataFrame:
    return billing.revenue_movements(Tables(spark, root))


def price_statistics(spark: SparkSession, root: str) -> DataFrame:
    return market.price_statistics(Tables(spark, root))


def quote_and_invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    """The figures of all quotations and invoices, stored with their printable pages."""
    rows = documents.quote_and_invoice_documents(Tables(spark, root))
    return _stored(spark, "documents", {"documents": rows, "pages": documents.printable(rows)})["documents"]


def resolve_supplier_entities(spark: SparkSession, root: str) -> DataFrame:
    """The entity of every supplier record, stored with the entities that need a look."""
    entities = directory.resolve_supplier_entities(Tables(spark, root))
    return _stored(spark, "entities", {
        "entities": entities, "repeated_accounts": directory.repeated_accounts(entities),
        "listed_with_account": directory.listed_with_account(entities)})["entities"]


def import_supplier_list(spark: SparkSession, root: str) -> DataFrame:
    """Imports the suppliers of the outreach list that have no account yet."""
    t = Tables(spark, root)
    new = directory.listed_without_account(directory.resolve_supplier_entities(t))
    tables = supplier_list.import_supplier_list(t.supplier_outreach, new)
    return supplier_list.imported_suppliers(_stored(spark, "supplier-list", tables))


def alert_emergency_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers to alert to new emergencies, stored with a pending notice for each."""
    t = Tables(spark, root)
    found = alerts.alert_emergency_suppliers(t)
    return _stored(spark, "alerts", {"alerts": found, "notices": alerts.emergency_notices(t, found)})["alerts"]
