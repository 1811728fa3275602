"""Revenue leakage from list price to collected cash, using the latest record for each id."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.operators.revenue import YearlyAnchor, with_covered_months
from revtide.operators.skew import join_lookup_table
from revtide.operators.totals import mrr_by_plan, per_invoice_month
from revtide.sources.billing import BillingSource, Source


def revenue_leakage_bridge(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Bridge list-price MRR to invoiced and then collected MRR, by cause, per month and plan.

    Adjustments are signed, so each total is the previous total plus the adjustments between them.
    Unlike ``discount_impact``, this separates actual discounts from unbilled or double-billed
    months. Yearly invoices are amortized over 12 months. A negative invoice is a credit:
    ``credit_unrefunded`` is its outstanding balance, and ``refunded`` includes only refunds in
    excess of the credit.
    """
    billing = BillingSource(spark, source)
    measures = {
        "invoices": F.lit(1),
        "discounts": "discounts",
        "net": "amount_due",
        "unpaid": F.expr("least(charged - greatest(amount_due, 0), 0)"),
        "overpaid": F.expr("greatest(charged - greatest(amount_due, 0), 0)"),
        "credit_unrefunded": F.expr("greatest(refunded - least(amount_due, 0), 0)"),
        "refunded": F.expr("least(refunded - least(amount_due, 0), 0)"),
    }
    billed_amounts = per_invoice_month(
        _compute_invoice_metrics(billing), measures
    ).withColumn("billed", F.lit(1))
    covered_subscriptions = with_covered_months(
        billing.current_subscription_plans(), as_of
    )
    plans = billing.staged("plans")
    totals = mrr_by_plan(
        covered_subscriptions, billed_amounts, plans, YearlyAnchor.ANNIVERSARY
    )
    # Like all measures, invoice and billed-month counts are divided by 12 for yearly plans.
    duplicate_billing_expr = "(invoices_mrr - billed_mrr) * plan_price"
    return (
        join_lookup_table(totals, plans.select("plan_id", "plan_price"), ["plan_id"])
        .fillna(0.0)
        .selectExpr(
            "billing_month",
            "plan_id",
            f"gross_mrr - {duplicate_billing_expr} AS gross_mrr",
            "invoices_mrr * plan_price - gross_mrr AS unbilled",
            f"{duplicate_billing_expr} AS billed_again",
            "discounts_mrr AS discounts",
            "net_mrr - discounts_mrr - invoices_mrr * plan_price AS other_adjustments",
            "net_mrr",
            "unpaid_mrr AS unpaid",
            "overpaid_mrr AS overpaid",
            "credit_unrefunded_mrr AS credit_unrefunded",
            "refunded_mrr AS refunded",
        )
        .withColumn(
            "collected_mrr",
            F.expr("net_mrr + unpaid + overpaid + credit_unrefunded + refunded"),
        )
    )


def _compute_invoice_metrics(billing: BillingSource) -> DataFrame:
    payment_totals = (
        billing.current("payments")
        .filter("payment_status = 'success'")
        .groupBy("invoice_id")
        .agg(
            F.expr("sum(greatest(amount_paid, 0)) AS charged"),
            F.expr("sum(least(amount_paid, 0)) AS refunded"),
        )
    )
    discounts = (
        billing.current("line_items")
        .filter("line_type = 'discount'")
        .groupBy("invoice_id")
        .agg(F.sum("balance_adjustment").alias("discounts"))
    )
    return (
        billing.current("invoices")
        .join(payment_totals, "invoice_id", "left")
        .join(discounts, "invoice_id", "left")
        .fillna(0.0, ["amount_due", "charged", "refunded"])
    )
