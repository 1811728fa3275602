"""Materialized MRR marts: gross, net and collected revenue by month and plan.

A mart has a row for every month covered by a subscription on the plan, including future months.
Source rows are not deduplicated. An amount is null, not 0, when nothing was billed or collected.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import first_day, month_end
from revtide.functions.money import monthly_amount
from revtide.operators.revenue import (
    YearlyAnchor,
    join_on_anchor,
    build_month_spine,
    with_covered_months,
)
from revtide.operators.totals import (
    MART_KEYS,
    aggregate_billed_amounts,
    mrr_by_plan,
    aggregate_by_invoice_month,
)
from revtide.sources.billing import BillingSource, Source
from revtide.storage.tables import Warehouse


def compute_plan_totals(
    billing: BillingSource, as_of: date, yearly_anchor: YearlyAnchor, with_cash: bool
) -> DataFrame:
    """Aggregate gross and net MRR by month and plan, plus collected MRR if ``with_cash`` is set."""
    covered_subs = with_covered_months(billing.staged_subscription_plans(), as_of)
    payments = billing.staged("payments") if with_cash else None
    billed = aggregate_billed_amounts(billing.staged("invoices"), payments)
    return mrr_by_plan(covered_subs, billed, billing.staged("plans"), yearly_anchor)


def compute_gross_totals(billing: BillingSource, as_of: date) -> DataFrame:
    """Aggregate gross MRR, which only requires joining the few months with multiple invoices."""
    covered_subs = with_covered_months(billing.staged_subscription_plans(), as_of)
    multi_invoice_months = aggregate_by_invoice_month(
        billing.staged("invoices"), {}
    ).filter("invoice_count > 1")
    return mrr_by_plan(
        covered_subs,
        multi_invoice_months,
        billing.staged("plans"),
        YearlyAnchor.SAME_MONTH,
    )


def gross_mrr_mart(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write list-price MRR by month and plan, and return it in ascending month order.

    A subscription is counted once per invoice in the month, or once if it has no invoice.
    """
    totals = compute_gross_totals(BillingSource(spark, source), as_of)
    return _write_mart(totals, "gross_mrr", target, "gross_mrr_mart").orderBy(
        "billing_month"
    )


def net_mrr_mart(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write invoiced MRR after discounts by month and plan, and return it in ascending month order.

    A yearly invoice contributes one twelfth of its amount, in the invoice month only.
    """
    totals = compute_plan_totals(
        BillingSource(spark, source), as_of, YearlyAnchor.SAME_MONTH, with_cash=False
    )
    return _write_mart(totals, "net_mrr", target, "net_mrr_mart").orderBy(
        "billing_month"
    )


def net_mrr_anniversary(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write invoiced MRR with each yearly invoice amortized over its subscription year."""
    totals = compute_plan_totals(
        BillingSource(spark, source), as_of, YearlyAnchor.ANNIVERSARY, with_cash=False
    )
    return _write_mart(totals, "net_mrr", target, "net_mrr_anniversary").orderBy(
        "billing_month"
    )


def collected_mrr_mart(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write collected MRR by month and plan, and return it in descending month order.

    Successful payments are attributed to the invoice month, at one twelfth for yearly invoices.
    """
    totals = compute_plan_totals(
        BillingSource(spark, source), as_of, YearlyAnchor.SAME_MONTH, with_cash=True
    )
    mart = _write_mart(totals, "collected_mrr", target, "collected_mrr_mart")
    return mart.orderBy(F.desc("billing_month"))


def collected_mrr_anniversary(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write collected MRR with each yearly payment amortized over its subscription year."""
    totals = compute_plan_totals(
        BillingSource(spark, source), as_of, YearlyAnchor.ANNIVERSARY, with_cash=True
    )
    mart = _write_mart(totals, "collected_mrr", target, "collected_mrr_anniversary")
    return mart.orderBy(F.desc("billing_month"))


def subscription_revenue_fact(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    months: Sequence[date] = (),
) -> DataFrame:
    """Write gross, net and collected MRR with exactly one row per subscription and month.

    Uses the latest row per id and amortizes yearly amounts over the subscription year. The table is
    partitioned by month; if ``months`` is given, only those partitions are overwritten.
    """
    billing = BillingSource(spark, source)
    spine = build_month_spine(
        billing.current_subscription_plans(), as_of, YearlyAnchor.ANNIVERSARY
    )
    invoices = billing.current("invoices")
    partition_months = sorted({month.replace(day=1) for month in months}) or None
    if partition_months:
        spine = spine.filter(F.col("billing_month").isin(partition_months))
        invoice_date = F.col("invoice_date")
        invoices = invoices.filter(
            invoice_date.between(
                month_end(partition_months[0], -12), month_end(partition_months[-1])
            )
        )
    billed = aggregate_billed_amounts(
        invoices,
        billing.current("payments"),
        unique_invoices=True,
        sample_from=(billing.raw("invoices"), billing.raw("payments")),
    )
    billed = billed.withColumn("invoice_month", first_day("invoice_month"))
    fact = join_on_anchor(spine, billed).select(
        "subscription_id",
        "billing_month",
        "customer_id",
        "plan_id",
        "product_id",
        monthly_amount(F.col("plan_price")).alias("gross_mrr"),
        monthly_amount(F.col("net")).alias("net_mrr"),
        monthly_amount(F.col("collected")).alias("collected_mrr"),
    )
    warehouse = Warehouse(spark, target)
    table = warehouse.table("subscription_revenue_fact", partition_by="billing_month")
    return table.replace(fact, partition_months).read()


def _write_mart(
    totals: DataFrame, measure: str, target: str | None, table_name: str
) -> DataFrame:
    return Warehouse(totals.sparkSession, target).store(
        table_name, totals.select(*MART_KEYS, measure)
    )
