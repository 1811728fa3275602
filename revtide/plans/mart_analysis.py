"""Analyses of the MRR marts. As in the marts, source rows are not deduplicated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import explode_range, first_day, month_index
from revtide.operators.movements import classify_movements, build_movement_waterfall
from revtide.operators.revenue import YearlyAnchor, with_covered_months
from revtide.operators.rows import union_all
from revtide.operators.skew import lookup
from revtide.operators.totals import mrr_by_plan, per_invoice_month
from revtide.plans.marts import compute_gross_totals, compute_plan_totals
from revtide.sources.billing import BillingSource, Source

DIMENSIONS = {"product": "product_id", "plan": "plan_id", "cadence": "billing_type"}


def mrr_rollup(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    yearly_anchor: YearlyAnchor = YearlyAnchor.SAME_MONTH,
) -> DataFrame:
    """Roll up gross, net and collected MRR to company, product, plan and billing cadence levels."""
    totals = compute_plan_totals(
        BillingSource(spark, source), as_of, yearly_anchor, with_cash=True
    )
    grouping_sets = [
        ["billing_month"],
        *(["billing_month", column] for column in DIMENSIONS.values()),
    ]
    level_cases = " ".join(
        f"WHEN grouping({column}) = 0 THEN '{level}'"
        for level, column in DIMENSIONS.items()
    )
    measures = ("gross_mrr", "net_mrr", "collected_mrr")
    return (
        totals.groupingSets(grouping_sets, "billing_month", *DIMENSIONS.values())
        .agg(
            F.expr(f"CASE {level_cases} ELSE 'company' END AS level"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select("billing_month", "level", *DIMENSIONS.values(), *measures)
    )


def discount_impact(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute MRR lost to discounts per month and plan, as list price minus the invoiced amount.

    Yearly invoices are amortized over 12 months. A missing invoice also shows up as a discount.
    """
    return (
        compute_plan_totals(
            BillingSource(spark, source),
            as_of,
            YearlyAnchor.ANNIVERSARY,
            with_cash=False,
        )
        .select("billing_month", "plan_id", "gross_mrr", "net_mrr")
        .fillna(0.0)
        .withColumn("discount_mrr", F.expr("gross_mrr - net_mrr"))
    )


def revenue_at_risk(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute MRR that was invoiced but not collected, per month and plan.

    Yearly invoices are amortized over 12 months. Overpayment produces a negative value.
    """
    return (
        compute_plan_totals(
            BillingSource(spark, source),
            as_of,
            YearlyAnchor.ANNIVERSARY,
            with_cash=True,
        )
        .select("billing_month", "plan_id", "net_mrr", "collected_mrr")
        .fillna(0.0)
        .withColumn("at_risk_mrr", F.expr("net_mrr - collected_mrr"))
    )


def mrr_reconciliation(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile each product's monthly change in gross MRR against its booked movements.

    The residual is usually nonzero: both plans are counted in the month of a plan change, and churn
    is booked a month before gross MRR drops.
    """
    billing = BillingSource(spark, source)
    gross_totals = compute_gross_totals(billing, as_of)
    movements = build_movement_waterfall(
        classify_movements(billing.staged_subscription_plans())
    )
    monthly_totals = (
        union_all([gross_totals, movements.filter("billing_month IS NOT NULL")])
        .groupBy("product_id", month_index("billing_month").alias("booked_month"))
        .agg(
            F.sum("gross_mrr").alias("gross"),
            F.sum("net_mrr_movement").alias("movement"),
        )
        .fillna(0.0, ["gross", "movement"])
    )
    product_window = Window.partitionBy("product_id")
    next_booked_month = F.lead("booked_month").over(
        product_window.orderBy("booked_month")
    )
    previous_gross = F.lag("gross_mrr", 1, 0.0).over(product_window.orderBy("month"))
    return (
        monthly_totals.withColumn(
            "until", F.coalesce(next_booked_month - 1, "booked_month")
        )
        .withColumn("month", explode_range(F.col("booked_month"), F.col("until")))
        .withColumn("gross_mrr", F.expr("IF(month = booked_month, gross, 0D)"))
        .select(
            "product_id",
            first_day("month").alias("billing_month"),
            "gross_mrr",
            (F.col("gross_mrr") - previous_gross).alias("gross_change"),
            F.expr("IF(month = booked_month, movement, 0D) AS net_mrr_movement"),
        )
        .withColumn("unexplained", F.expr("gross_change - net_mrr_movement"))
    )


def collected_mrr_restatement(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Split collected MRR into amounts loaded by month-end close and late-arriving restatements."""
    billing = BillingSource(spark, source)
    payment_totals = (
        billing.raw("payments")
        .filter("payment_status = 'success'")
        .groupBy("invoice_id", month_index("loaded_at").alias("load_month"))
        .agg(F.sum("amount_paid").alias("cash"))
    )
    is_loaded_by_close = F.col("load_month") <= month_index("invoice_date")
    collected_amounts = per_invoice_month(
        lookup(billing.staged("invoices"), payment_totals, ["invoice_id"]),
        {
            "timely": F.when(is_loaded_by_close, F.col("cash")),
            "late": F.when(~is_loaded_by_close, F.col("cash")),
            "collected": "cash",
        },
    )
    covered_subscriptions = with_covered_months(
        billing.staged_subscription_plans(), as_of
    )
    return (
        mrr_by_plan(
            covered_subscriptions,
            collected_amounts,
            billing.staged("plans"),
            YearlyAnchor.SAME_MONTH,
        )
        .withColumnsRenamed({"timely_mrr": "at_close", "late_mrr": "restated"})
        .select("billing_month", "plan_id", "at_close", "restated", "collected_mrr")
        .fillna(0.0)
    )
