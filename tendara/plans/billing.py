"""Subscription billing over the ledger of invoices and payment attempts.

The ledger holds both kinds of entry. Payments are summed per invoice before they
meet the invoices, so an invoice with many attempts is never gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendara.functions.money import sequence_number, vat
from tendara.operators.ranking import number_rows
from tendara.plans.accounts import bounded_plans
from tendara.sources.schemas import TABLE_DDL
from tendara.sources.tables import Tables, ddl_struct

AS_OF = dt.date(2026, 10, 1)

# Days that a customer has to pay an invoice.
PAYMENT_DAYS = 15

# The largest amount that the ledger's DECIMAL(10,2) columns hold.
MAX_LEDGER_AMOUNT = "99999999.99"


def _entries(t: Tables, entry: str) -> DataFrame:
    return t.billing_ledger.filter(F.col("entry") == entry)


def _monthly_plans(t: Tables) -> DataFrame:
    """Plans that cost something every month, offered or not."""
    return bounded_plans(t).filter((F.col("billing_cycle") == "monthly") & (F.col("price_sar") > 0)).select(
        F.col("id").alias("plan_id"), F.col("name").alias("plan_name"), "price_sar")


def bill_subscriptions(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """An invoice for every month of an active paid subscription that has none up to `as_of`.

    A subscription is billed on its starting day of every month, or on the last day of a
    shorter month. Void invoices don't count as billed. Numbers go on from the year's
    largest in the ledger.
    """
    start = F.to_date("started_at")
    months = (as_of.year - F.year("_start")) * 12 + (as_of.month - F.month("_start"))
    dates = F.transform(F.sequence(F.lit(0), months), lambda i: F.add_months(F.col("_start"), i))
    active = t.subscriptions.filter((F.col("status") == "active") & (start <= F.lit(as_of))).select(
        F.col("id").alias("subscription_id"), "company_id", "plan_id", start.alias("_start"))
    due = (active.join(_monthly_plans(t), "plan_id").withColumn("billing_date", F.explode(dates))
           .filter(F.col("billing_date") <= F.lit(as_of)))
    billed = _entries(t, "invoice").filter(~F.col("status").eqNullSafe("void")).select(
        "subscription_id", F.col("supply_date").alias("billing_date"))
    missing = due.join(billed, ["subscription_id", "billing_date"], "left_anti")

    number = F.regexp_extract("invoice_number", rf"^INV-{as_of.year}-(\d{{1,17}})$", 1).try_cast("long")
    last = t.billing_ledger.agg(F.coalesce(F.max(number), F.lit(0))).scalar()
    numbered = number_rows(missing, [F.col("billing_date").asc(), F.col("subscription_id").asc()], name="_k")
    subtotal = F.col("price_sar").cast("decimal(10,2)")
    tax = vat(subtotal).cast("decimal(10,2)")
    return numbered.select(
        "subscription_id", "billing_date", "company_id",
        sequence_number("INV", str(as_of.year), F.col("_k") + last).alias("invoice_number"),
        subtotal.alias("subtotal"), tax.alias("vat"), (subtotal + tax).cast("decimal(12,2)").alias("total"), "plan_name")


def ledger_entries(invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Invoices of `bill_subscriptions` as unpaid ledger rows, each with its line item.

    The id is a hash of subscription and date, so billing a month twice gives the same id.
    Totals that the ledger's columns can't hold are left out.
    """
    item = F.struct(F.concat("plan_name", F.lit(" plan")).alias("description"), F.lit(1).alias("qty"),
                    F.col("subtotal").alias("unit_price"), "vat")
    values = {
        "id": F.sha2(F.concat_ws("|", F.lit("invoice"), "subscription_id", F.col("billing_date").cast("string")), 256)
        .substr(1, 32),
        "entry": F.lit("invoice"), "company_id": F.col("company_id"), "status": F.lit("unpaid"),
        "amount_sar": F.col("total"), "created_at": F.lit(as_of), "subscription_id": F.col("subscription_id"),
        "invoice_number": F.col("invoice_number"), "zatca_status": F.lit("pending"), "issue_date": F.lit(as_of),
        "supply_date": F.col("billing_date"), "due_date": F.date_add(F.lit(as_of), PAYMENT_DAYS),
        "subtotal_sar": F.col("subtotal"), "vat_amount_sar": F.col("vat"), "line_items": F.to_json(F.array(item)),
    }
    schema = ddl_struct(invoices.sparkSession, TABLE_DDL["billing_ledger"])
    return invoices.filter(F.col("total") <= F.lit(MAX_LEDGER_AMOUNT).cast("decimal(10,2)")).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def reconcile_payments(t: Tables) -> DataFrame:
    """What is paid and open on every invoice, and the status that follows from it.

    Instalments add up; refunded and pending payments add nothing. Void invoices stay void.
    """
    paid = F.sum(F.when(F.col("status") == "paid", F.col("amount_sar")))
    payments = (_entries(t, "payment").filter(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
                .agg(paid.alias("_paid"), F.count_if(F.col("status") == "failed").alias("_failed")))
    invoices = _entries(t, "invoice").select(F.col("id").alias("invoice_id"), "company_id",
                                             F.col("amount_sar").alias("total_sar"), F.col("status").alias("_stored"))
    settled = invoices.join(payments, "invoice_id", "left").withColumn(
        "paid_sar", F.coalesce("_paid", F.lit(0)).cast("decimal(20,2)")).withColumn(
        "balance_sar", (F.col("total_sar") - F.col("paid_sar")).cast("decimal(20,2)"))
    status = (F.when(F.col("_stored") == "void", F.lit("void")).when(F.col("balance_sar") <= 0, F.lit("paid"))
              .otherwise(F.lit("unpaid")))
    return settled.select("invoice_id", "company_id", "total_sar", "paid_sar", "balance_sar",
                          F.coalesce("_failed", F.lit(0)).cast("long").alias("failed_attempts"), status.alias("status"),
                          (~F.col("_stored").eqNullSafe(status)).alias("changed"))


def corrected_invoices(t: Tables, settled: DataFrame) -> DataFrame:
    """The ledger's invoices with the status that `reconcile_payments` found."""
    invoices = _entries(t, "invoice")
    status = settled.select(F.col("invoice_id").alias("id"), F.col("status").alias("_status")).distinct()
    return invoices.join(status, "id").withColumn("status", F.col("_status")).select(*invoices.columns)


def unmatched_payments(t: Tables) -> DataFrame:
    """Payments whose invoice isn't in the ledger or isn't named."""
    return _entries(t, "payment").join(_entries(t, "invoice").select(F.col("id").alias("invoice_id")), "invoice_id",
                                       "left_anti").select(*t.billing_ledger.columns)


def failed_payment_downgrades(t: Tables, window_days: int = 7, attempts: int = 3) -> DataFrame:
    """Companies that failed payments put on the free plan, and when a payment ended that.

    A paid attempt closes a run of attempts on its invoice and starts the next. Within a run,
    the failure that makes `attempts` of them in `window_days` days downgrades the company, so
    an invoice can downgrade it again after a payment. One row per downgrade: company_id,
    invoice_id, subscription_id and plan_slug (what is lost), downgraded_at, cleared_at (null
    while it lasts), downgraded (still in force).
    """
    tries = _entries(t, "payment").filter(
        F.col("invoice_id").isNotNull() & F.col("created_at").isNotNull() & F.col("status").isin("paid", "failed")
    ).select("invoice_id", F.col("created_at").alias("_at"), (F.col("status") == "failed").alias("_failed"))
    # A payment at the very time of a failure isn't later than it, so it comes first.
    earlier = Window.partitionBy("invoice_id").orderBy("_at", "_failed").rowsBetween(Window.unboundedPreceding, -1)
    runs = tries.withColumn("_run", F.coalesce(F.count_if(~F.col("_failed")).over(earlier), F.lit(0)))
    recent = (Window.partitionBy("invoice_id", "_run").orderBy(F.unix_micros("_at"))
              .rangeBetween(-window_days * 86_400_000_000, 0))
    tripped = F.col("_failed") & (F.count_if("_failed").over(recent) >= attempts)
    downgrades = (runs.withColumn("_tripped", tripped).groupBy("invoice_id", "_run")
                  .agg(F.min(F.when(F.col("_tripped"), F.col("_at"))).alias("downgraded_at"),
                       F.max(F.when(~F.col("_failed"), F.col("_at"))).alias("cleared_at"))
                  .filter(F.col("downgraded_at").isNotNull()))
    invoices = _entries(t, "invoice").select(F.col("id").alias("invoice_id"), "company_id", "subscription_id")
    plans = bounded_plans(t).select(F.col("id").alias("plan_id"), F.col("slug").alias("plan_slug"))
    held = t.subscriptions.select(F.col("id").alias("subscription_id"), "plan_id").join(plans, "plan_id")
    return (downgrades.join(invoices, "invoice_id").join(held, "subscription_id", "left")
            .select("company_id", "invoice_id", "subscription_id", "plan_slug", "downgraded_at", "cleared_at",
                    F.col("cleared_at").isNull().alias("downgraded")))


def _money(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")


def revenue_movements(t: Tables, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2026, 9, 1)) -> DataFrame:
    """Recurring revenue at every month's end and what moved it since the month before.

    Every month of a subscription also counts as the next month's `before`, so that one sum
    per company and month has both sides and no month has to be joined to the one before it.
    """
    month_end = lambda m: F.add_months(m, 1).cast("timestamp")
    every = F.sequence(F.add_months(F.lit(first), -1), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    live = F.filter(every, lambda m: (F.col("started_at") < month_end(m))
                    & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") >= month_end(m))))
    counted = F.col("company_id").isNotNull() & F.col("started_at").isNotNull() & ~F.coalesce(
        F.col("status").isin("pending", "trialing"), F.lit(False))
    revenue = (t.subscriptions.filter(counted).join(_monthly_plans(t), "plan_id")
               .select("company_id", "price_sar", F.explode(live).alias("_live")))
    nothing = F.lit(0).cast("decimal(10,2)")
    sides = F.array(F.struct(F.col("_live").alias("month"), F.col("price_sar").alias("now"), nothing.alias("before")),
                    F.struct(F.add_months("_live", 1).alias("month"), nothing.alias("now"),
                             F.col("price_sar").alias("before")))
    companies = (revenue.select("company_id", F.inline(sides)).filter(F.col("month").between(F.lit(first), F.lit(last)))
                 .groupBy("company_id", "month").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    now, before = F.col("now"), F.col("before")
    moved = companies.groupBy("month").agg(
        _money(before).alias("opening"), _money(F.when(before == 0, now)).alias("gained"),
        _money(F.when((before > 0) & (now > before), now - before)).alias("upgraded"),
        _money(F.when((now > 0) & (now < before), before - now)).alias("downgraded"),
        _money(F.when(now == 0, before)).alias("lost"), _money(now).alias("closing"),
        F.count_if(now > 0).alias("companies"))
    months = t.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    amounts = ("opening", "gained", "upgraded", "downgraded", "lost", "closing")
    return months.join(moved, "month", "left").select(
        "month", *[F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c) for c in amounts],
        F.coalesce("companies", F.lit(0)).cast("long").alias("companies"))


# Reference SQL (DuckDB). Invoice numbers aren't compared, as any unused ones will do.

BILL_SUBSCRIPTIONS_SQL = """
WITH s AS (
  SELECT s.id AS subscription_id, s.company_id, CAST(s.started_at AS DATE) AS d, p.price_sar
  FROM subscriptions s JOIN subscription_plans p ON p.id = s.plan_id
  WHERE s.status = 'active' AND p.billing_cycle = 'monthly' AND p.price_sar > 0
    AND CAST(s.started_at AS DATE) <= DATE '2026-10-01'
), due AS (
  SELECT *, CAST(d + to_months(CAST(i AS INTEGER)) AS DATE) AS billing_date FROM s, range(0, 1500) r(i)
  WHERE d + to_months(CAST(i AS INTEGER)) <= DATE '2026-10-01'
)
SELECT subscription_id, billing_date, company_id, price_sar AS subtotal,
       CAST(round(price_sar * 0.15, 2) AS DECIMAL(10,2)) AS vat, price_sar + round(price_sar * 0.15, 2) AS total
FROM due WHERE NOT EXISTS (
  SELECT 1 FROM billing_ledger b WHERE b.entry = 'invoice' AND b.subscription_id = due.subscription_id
  AND b.supply_date = due.billing_date AND b.status IS DISTINCT FROM 'void')
"""

RECONCILE_PAYMENTS_SQL = """
WITH r AS (
  SELECT i.id AS invoice_id, i.company_id, i.amount_sar AS total_sar, i.status AS stored,
         coalesce(sum(p.amount_sar) FILTER (WHERE p.status = 'paid'), 0) AS paid_sar,
         count(*) FILTER (WHERE p.status = 'failed') AS failed_attempts
  FROM billing_ledger i LEFT JOIN billing_ledger p ON p.invoice_id = i.id AND p.entry = 'payment'
  WHERE i.entry = 'invoice' GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN stored = 'void' THEN 'void' WHEN total_sar <= paid_sar THEN 'paid' ELSE 'unpaid' END AS status FROM r
)
SELECT invoice_id, company_id, total_sar, paid_sar, total_sar - paid_sar AS balance_sar, failed_attempts, status,
       status IS DISTINCT FROM stored AS changed FROM s
"""

REVENUE_MOVEMENTS_SQL = """
WITH months AS (SELECT CAST(DATE '2023-12-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS month FROM range(0, 34) r(i)),
live AS (
  SELECT m.month, s.company_id, sum(p.price_sar) AS amount
  FROM subscriptions s JOIN subscription_plans p ON p.id = s.plan_id
  JOIN months m ON s.started_at < m.month + INTERVAL 1 MONTH
       AND (s.cancelled_at IS NULL OR s.cancelled_at >= m.month + INTERVAL 1 MONTH)
  WHERE s.company_id IS NOT NULL AND p.billing_cycle = 'monthly' AND p.price_sar > 0
    AND (s.status IS NULL OR s.status NOT IN ('pending', 'trialing')) GROUP BY ALL
), pairs AS (
  SELECT coalesce(n.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month,
         coalesce(n.amount, 0) AS now, coalesce(b.amount, 0) AS before
  FROM live n FULL JOIN live b ON b.company_id = n.company_id AND b.month + INTERVAL 1 MONTH = n.month
)
SELECT m.month, coalesce(sum(before), 0) AS opening, coalesce(sum(now) FILTER (WHERE before = 0), 0) AS gained,
       coalesce(sum(now - before) FILTER (WHERE before > 0 AND now > before), 0) AS upgraded,
       coalesce(sum(before - now) FILTER (WHERE now > 0 AND now < before), 0) AS downgraded,
       coalesce(sum(before) FILTER (WHERE now = 0), 0) AS lost, coalesce(sum(now), 0) AS closing,
       count(*) FILTER (WHERE now > 0) AS companies
FROM months m LEFT JOIN pairs ON pairs.month = m.month WHERE m.month >= DATE '2024-01-01' GROUP BY m.month
"""
