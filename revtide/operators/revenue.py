"""Revenue models at subscription-month grain.

All functions take staged tables and count every input row, including duplicates.
"""

from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtide.functions.calendar import explode_range, first_day, month_index
from revtide.functions.lifecycle import stop_date
from revtide.functions.money import monthly_amount, months_per_bill
from revtide.operators.skew import (
    skew_safe_left_join,
    join_lookup_table,
    splittable_join,
)

SUBSCRIPTION_COLUMNS = (
    "customer_id",
    "subscription_id",
    "plan_id",
    "start_date",
    "end_date",
    "cancel_date",
    "status",
)
PLAN_COLUMNS = ("product_id", "plan_price", "plan_name", "billing_type")
ANCHOR_KEYS = ["subscription_id", "anchor_month"]
MONTH_DETAIL_COLUMNS = (
    "subscription_id",
    "customer_id",
    "plan_id",
    "product_id",
    "plan_name",
    "billing_type",
    "billing_month",
    "status",
    "invoice_id",
    "invoice_status",
)


class YearlyAnchor(StrEnum):
    """Which months a yearly invoice is allocated to, at one twelfth of its amount each."""

    SAME_MONTH = "same_month"
    """Only the invoice month."""

    ANNIVERSARY = "anniversary"
    """The whole subscription year, provided the invoice is dated in that year's first month."""


def months_per_invoice(yearly_anchor: YearlyAnchor) -> Column:
    """Return the number of months one invoice is allocated to, or null for an unknown cadence."""
    if YearlyAnchor(yearly_anchor) is YearlyAnchor.ANNIVERSARY:
        return months_per_bill()
    return F.when(months_per_bill().isNotNull(), 1)


def get_anchor_month(month: Column, yearly_anchor: YearlyAnchor) -> Column:
    """Return the invoice month that covers ``month``, or null for an unknown cadence."""
    return month - (month - F.col("first_month")) % months_per_invoice(yearly_anchor)


def attach_plans(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the plan's product, price, tier and cadence; drop subscriptions on unknown plans."""
    joined = join_lookup_table(subscriptions, plans, ["plan_id"])
    return joined.selectExpr(*SUBSCRIPTION_COLUMNS, *PLAN_COLUMNS)


def with_covered_months(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Add ``first_month`` and ``last_month``, and drop subscriptions that cover no month.

    Both bounds are inclusive, with no proration. ``as_of`` is only the default for a null stop
    date; it does not truncate subscriptions that stop later.
    """
    month_bounds = {
        "first_month": month_index("start_date"),
        "last_month": month_index(F.coalesce(stop_date(), F.lit(as_of))),
    }
    return subscriptions.withColumns(month_bounds).filter("first_month <= last_month")


def build_month_spine(
    sub_plans: DataFrame, as_of: date, yearly_anchor: YearlyAnchor
) -> DataFrame:
    """Build one row per subscription and covered ``billing_month``, with its ``anchor_month``."""
    return (
        with_covered_months(sub_plans, as_of)
        .withColumn("month", explode_range(F.col("first_month"), F.col("last_month")))
        .withColumn("billing_month", first_day("month"))
        .withColumn(
            "anchor_month", first_day(get_anchor_month(F.col("month"), yearly_anchor))
        )
        .drop("first_month", "last_month", "month")
    )


def with_invoice_month(invoices: DataFrame) -> DataFrame:
    """Add ``invoice_month``, the invoice date truncated to the first day of the month."""
    return invoices.withColumn("invoice_month", F.trunc("invoice_date", "month"))


def join_on_anchor(spine: DataFrame, monthly_billing: DataFrame) -> DataFrame:
    """Left-join each spine row to the one billing row for its subscription and anchor month."""
    return spine.join(
        monthly_billing.withColumnRenamed("invoice_month", "anchor_month"),
        ANCHOR_KEYS,
        "left",
    )


def cash_per_invoice(payments: DataFrame) -> DataFrame:
    """Sum successful payments per invoice ID, so payment retries cannot cause join fan-out."""
    return (
        payments.filter("payment_status = 'success' AND invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(F.sum("amount_paid").alias("collected_amount"))
    )


def get_paid_invoices(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the invoices with a successful payment, each with its ``collected_amount``."""
    return splittable_join(invoices, cash_per_invoice(payments), ["invoice_id"])


def compute_monthly_mrr(
    sub_plans: DataFrame, invoices: DataFrame, as_of: date, yearly_anchor: YearlyAnchor
) -> DataFrame:
    """Compute list-price and invoiced MRR per subscription-month and matching invoice."""
    return _join_spine_to_invoices(sub_plans, invoices, as_of, yearly_anchor).select(
        *MONTH_DETAIL_COLUMNS,
        monthly_amount(F.col("plan_price")).alias("gross_monthly_amount"),
        monthly_amount(F.col("amount_due")).alias("net_monthly_amount"),
    )


def compute_monthly_collections(
    sub_plans: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    as_of: date,
    yearly_anchor: YearlyAnchor,
) -> DataFrame:
    """Compute collected MRR per subscription-month and matching paid invoice."""
    paid_invoices = get_paid_invoices(invoices, payments)
    return _join_spine_to_invoices(
        sub_plans, paid_invoices, as_of, yearly_anchor
    ).select(
        *MONTH_DETAIL_COLUMNS,
        monthly_amount(F.col("collected_amount")).alias("collected_monthly_amount"),
    )


def _join_spine_to_invoices(
    sub_plans: DataFrame, invoices: DataFrame, as_of: date, yearly_anchor: YearlyAnchor
) -> DataFrame:
    """Left-join the month spine to the invoices dated in each row's anchor month.

    The month is part of the join key, so cost scales with the output size. The join is lazy:
    defining it reads no data.
    """
    keyed_invoices = with_invoice_month(invoices).withColumnRenamed(
        "invoice_month", "anchor_month"
    )
    return skew_safe_left_join(
        build_month_spine(sub_plans, as_of, yearly_anchor), keyed_invoices, ANCHOR_KEYS
    )
