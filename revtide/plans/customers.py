"""Customer revenue profiles and account linking, using the latest record for each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.functions.conditions import sum_where
from revtide.functions.money import to_cents
from revtide.operators.graphs import connected_components
from revtide.operators.skew import lookup
from revtide.sources.billing import BillingSource, Source

INVOICE_TOTALS = (
    "invoice_count",
    "invoiced_cents",
    "discount_cents",
    "collected_cents",
)


def customer_revenue_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lifetime subscription, billing and payment failure metrics for each customer.

    Metrics are aggregated by invoice, then by subscription, then by customer, so every join is
    one-to-one and nothing is double counted.
    """
    billing = BillingSource(spark, source)
    rollup_aggs = [
        *(F.sum(name).alias(name) for name in INVOICE_TOTALS),
        F.max("last_paid_date").alias("last_paid_date"),
        F.sum("failed_payments").alias("failed_payments"),
    ]
    per_subscription = (
        _compute_invoice_metrics(billing).groupBy("subscription_id").agg(*rollup_aggs)
    )
    recency_key = "IF(start_date IS NULL, NULL, struct(start_date, subscription_id))"
    per_customer = (
        billing.current("subscriptions")
        .join(per_subscription, "subscription_id", "left")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS subscription_count"),
            F.expr("count_if(status = 'active') AS active_count"),
            F.expr("min(start_date) AS first_start_date"),
            F.expr(f"max_by(plan_id, {recency_key}) AS latest_plan_id"),
            *rollup_aggs,
        )
    )
    customers = billing.raw("customers").select("customer_id").distinct()
    zero_fill_cols = [
        "subscription_count",
        "active_count",
        *INVOICE_TOTALS,
        "failed_payments",
    ]
    return customers.join(per_customer, "customer_id", "left").fillna(0, zero_fill_cols)


def linked_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts linked by a shared email or address, directly or transitively.

    This prevents repeat sign-ups from being counted as new customers. Matching ignores case and
    leading or trailing spaces. The group id is the lowest customer id in the group.
    """
    billing = BillingSource(spark, source)
    contacts = _normalize_contacts(billing.current("customers"))
    # Link each account to the lowest id with the same contact to avoid generating all pairs.
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("low"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    staged_contacts = _normalize_contacts(billing.staged("customers"))
    edges = lookup(
        contacts, shared_contacts, ["kind", "contact"], sample_from=staged_contacts
    )
    non_root_members = connected_components(
        edges.selectExpr("customer_id AS high", "low").filter("high > low")
    ).selectExpr("node AS customer_id", "component AS group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    members = (
        billing.raw("customers")
        .select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(group_id, customer_id) AS group_id")
    )
    return lookup(
        members, group_sizes, ["group_id"], "left", sample_from=non_root_members
    ).selectExpr("customer_id", "group_id", "coalesce(group_size, 1) AS group_size")


def _compute_invoice_metrics(billing: BillingSource) -> DataFrame:
    is_successful = F.expr("payment_status = 'success'")
    payments = (
        billing.current("payments")
        .groupBy("invoice_id")
        .agg(
            sum_where(is_successful, to_cents("amount_paid")).alias("collected_cents"),
            F.max(F.when(is_successful, F.col("payment_date"))).alias("last_paid_date"),
            F.expr("count_if(payment_status = 'failed') AS failed_payments"),
        )
    )
    discounts = (
        billing.current("line_items")
        .filter("line_type = 'discount'")
        .groupBy("invoice_id")
        .agg(F.sum(-to_cents("balance_adjustment")).alias("discount_cents"))
    )
    return (
        billing.current("invoices")
        .withColumns(
            {"invoice_count": F.lit(1), "invoiced_cents": to_cents("amount_due")}
        )
        .join(payments, "invoice_id", "left")
        .join(discounts, "invoice_id", "left")
    )


def _normalize_contacts(customers: DataFrame) -> DataFrame:
    """Unpivot to one row per account and non-empty email or address, trimmed and lowercased."""
    unpivot_expr = "stack(2, 'email', email, 'address', address) AS (kind, contact)"
    return (
        customers.selectExpr("customer_id", unpivot_expr)
        .withColumn("contact", F.lower(F.trim("contact")))
        .filter("contact != ''")
    )
