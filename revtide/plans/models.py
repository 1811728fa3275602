"""Intermediate models for drilling down from mart totals to individual subscriptions.

All loaded rows are used, including duplicates and superseded versions; ``check_model_grain``
reports where this double-counts revenue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revtide.defaults import AS_OF
from revtide.operators import revenue
from revtide.operators.revenue import YearlyAnchor
from revtide.plans.staging import publish_view
from revtide.sources.billing import BillingSource, Source


def subscription_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Publish subscriptions joined with their plan's product, price, tier and billing frequency.

    This view is the base of every revenue model. Subscriptions on unknown plans are excluded.
    """
    return publish_view(
        "subscription_plans", BillingSource(spark, source).staged_subscription_plans()
    )


def month_spine(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Expand each subscription into one row per covered calendar month, without proration."""
    sub_plans = BillingSource(spark, source).staged_subscription_plans()
    return revenue.build_month_spine(sub_plans, as_of, YearlyAnchor.SAME_MONTH).drop(
        "anchor_month"
    )


def billing_anchor_spine(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Map each covered subscription month to the anchor month in which it is invoiced.

    The anchor is the same month for monthly plans and the latest anniversary month for yearly plans.
    """
    sub_plans = BillingSource(spark, source).staged_subscription_plans()
    return revenue.build_month_spine(sub_plans, as_of, YearlyAnchor.ANNIVERSARY).select(
        "subscription_id",
        "customer_id",
        "plan_id",
        "billing_type",
        "billing_month",
        "anchor_month",
    )


def invoice_months(spark: SparkSession, source: Source) -> DataFrame:
    """Add the booking month to each invoice."""
    return revenue.with_invoice_month(BillingSource(spark, source).staged("invoices"))


def invoice_collections(spark: SparkSession, source: Source) -> DataFrame:
    """Sum successful payments per invoice id, whether or not that invoice was loaded."""
    return revenue.cash_per_invoice(BillingSource(spark, source).staged("payments"))


def collected_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoices that have a successful payment, with their collected total and month."""
    billing = BillingSource(spark, source)
    paid_invoices = revenue.get_paid_invoices(
        billing.staged("invoices"), billing.staged("payments")
    )
    return revenue.with_invoice_month(paid_invoices.drop("amount_due"))


def subscription_mrr(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Publish list-price and invoiced MRR per subscription and month.

    A yearly invoice applies to its invoice month only. Net MRR is null in months with no invoice.
    """
    detail = _build_mrr_detail(
        BillingSource(spark, source), as_of, YearlyAnchor.SAME_MONTH
    )
    return publish_view("subscription_mrr", detail)


def subscription_mrr_anniversary(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Publish ``subscription_mrr`` with yearly invoices amortized over the subscription year."""
    detail = _build_mrr_detail(
        BillingSource(spark, source), as_of, YearlyAnchor.ANNIVERSARY
    )
    return publish_view("subscription_mrr_anniversary", detail)


def subscription_collections(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Publish the cash collected per subscription and month.

    Payments are attributed to the invoice month, regardless of the payment date.
    """
    detail = _build_collection_detail(
        BillingSource(spark, source), as_of, YearlyAnchor.SAME_MONTH
    )
    return publish_view("subscription_collections", detail)


def subscription_collections_anniversary(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Publish ``subscription_collections`` with yearly payments spread over their year."""
    detail = _build_collection_detail(
        BillingSource(spark, source), as_of, YearlyAnchor.ANNIVERSARY
    )
    return publish_view("subscription_collections_anniversary", detail)


def _build_mrr_detail(
    billing: BillingSource, as_of: date, yearly_anchor: YearlyAnchor
) -> DataFrame:
    sub_plans = billing.staged_subscription_plans()
    invoices = billing.staged("invoices")
    return revenue.compute_monthly_mrr(sub_plans, invoices, as_of, yearly_anchor)


def _build_collection_detail(
    billing: BillingSource, as_of: date, yearly_anchor: YearlyAnchor
) -> DataFrame:
    sub_plans = billing.staged_subscription_plans()
    invoices = billing.staged("invoices")
    payments = billing.staged("payments")
    return revenue.compute_monthly_collections(
        sub_plans, invoices, payments, as_of, yearly_anchor
    )
