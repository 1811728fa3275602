"""MRR by month and plan, computed without exploding each subscription into months.

Aggregating the detail models would shuffle one row per subscription and month, and join every
duplicate of a subscription to each of its invoices. Here both sides are pre-aggregated to counts
and sums, so the rows per subscription are bounded by the date range. A plan's covered months are
derived from start and stop counts alone.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtide.functions.calendar import explode_range, first_day, month_index
from revtide.functions.money import monthly_amount, months_per_bill
from revtide.operators.intervals import explode_periods, compute_interval_totals
from revtide.operators.revenue import (
    YearlyAnchor,
    cash_per_invoice,
    months_per_invoice,
    with_covered_months,
)
from revtide.operators.rows import union_all
from revtide.operators.sizing import repartition_and_aggregate, estimate_num_partitions
from revtide.operators.skew import (
    find_hot_keys,
    repartition_and_join,
    lookup,
    join_lookup_table,
    splittable_join,
)

MART_KEYS = ("billing_month", "product_id", "plan_id", "plan_name", "billing_type")
BILLED_KEYS = ("subscription_id", "invoice_month", "invoice_count")


def per_invoice_month(
    invoices: DataFrame, amounts: Mapping[str, Column | str]
) -> DataFrame:
    """Count invoices and sum each of ``amounts`` by subscription and month index."""
    return (
        invoices.dropna(subset=["subscription_id", "invoice_date"])
        .groupBy("subscription_id", month_index("invoice_date").alias("invoice_month"))
        .agg(
            F.count("*").alias("invoice_count"),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
    )


def aggregate_by_invoice_month(
    invoices: DataFrame,
    amounts: Mapping[str, Column | str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`per_invoice_month` with a partition count scaled to the input size."""
    aggregate = partial(per_invoice_month, amounts=amounts)
    tasks = estimate_num_partitions(invoices)
    return repartition_and_aggregate(
        invoices, ["subscription_id"], aggregate, tasks, sample_from
    )


def aggregate_billed_amounts(
    invoices: DataFrame,
    payments: DataFrame | None = None,
    unique_invoices: bool = False,
    sample_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Sum invoices (``net``) and, if given, payments (``collected``) by subscription and month.

    Set ``unique_invoices`` when invoice ids are known to be unique, to skip hot-key detection on
    them. If the inputs are expensive to compute, pass their raw source tables as ``sample_from``.
    """
    raw_invoices, raw_payments = sample_from or (invoices, payments)
    if payments is None:
        return aggregate_by_invoice_month(invoices, {"net": "amount_due"}, raw_invoices)
    tasks = estimate_num_partitions(invoices, payments)
    cash = repartition_and_aggregate(
        payments, ["invoice_id"], cash_per_invoice, tasks, raw_payments
    )
    if unique_invoices:
        invoices_with_cash = repartition_and_join(
            invoices, cash, ["invoice_id"], tasks, "left"
        )
    else:
        invoices_with_cash = lookup(invoices, cash, ["invoice_id"], "left", tasks=tasks)
    amounts = {"net": "amount_due", "collected": "collected_amount"}
    return aggregate_by_invoice_month(invoices_with_cash, amounts, raw_invoices)


def build_paid_spans(
    coverage_df: DataFrame,
    billed_df: DataFrame,
    yearly_anchor: YearlyAnchor,
    *extra_cols: str,
) -> DataFrame:
    """Join monthly invoice totals to the subscription months they cover.

    Each row covers ``invoice_month`` through ``paid_through`` and represents ``copies``
    subscription rows with the same covered months and ``extra_cols``.
    """
    period = months_per_invoice(yearly_anchor).alias("period")
    # Partition by a superset of the join key to keep this aggregation out of the join stage.
    keys = ["subscription_id", "first_month", "last_month"]

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, period, *extra_cols).agg(F.count("*").alias("copies"))

    spans = repartition_and_aggregate(
        coverage_df, keys, count_duplicates, estimate_num_partitions(coverage_df)
    )
    return (
        repartition_and_join(
            spans,
            billed_df,
            ["subscription_id"],
            estimate_num_partitions(coverage_df, billed_df),
        )
        .filter("invoice_month BETWEEN first_month AND last_month")
        .filter("(invoice_month - first_month) % period = 0")
        .withColumn(
            "paid_through", F.expr("least(invoice_month + period - 1, last_month)")
        )
    )


def mrr_by_plan(
    coverage_df: DataFrame,
    billed_df: DataFrame,
    plans: DataFrame,
    yearly_anchor: YearlyAnchor,
) -> DataFrame:
    """Return one row per covered month and plan, with ``gross_mrr`` and ``<amount>_mrr`` columns.

    ``coverage_df`` comes from ``with_covered_months`` and ``billed_df`` from
    :func:`per_invoice_month`. As in the detail models, a month with multiple invoices counts the
    list price once per invoice, and amounts are null where nothing was billed.
    """
    amount_cols = [name for name in billed_df.columns if name not in BILLED_KEYS]
    active_counts = compute_interval_totals(
        coverage_df, ["plan_id"], F.col("first_month"), F.col("last_month") + 1
    )
    list_price_counts = explode_periods(
        active_counts.filter("live > 0"), "month"
    ).selectExpr("plan_id", "month", "live AS list_prices")
    invoiced_months = build_paid_spans(
        coverage_df, billed_df, yearly_anchor, "plan_id"
    ).select(
        "plan_id",
        explode_range(F.col("invoice_month"), F.col("paid_through")).alias("month"),
        F.expr("copies * (invoice_count - 1) AS list_prices"),
        *(F.expr(f"copies * {name} AS {name}") for name in amount_cols),
    )
    totals = (
        union_all([list_price_counts, invoiced_months])
        .groupBy("plan_id", "month")
        .agg(*(F.sum(name).alias(name) for name in ["list_prices", *amount_cols]))
        .withColumn("billing_month", first_day("month"))
    )
    return join_lookup_table(totals, plans, ["plan_id"]).select(
        *MART_KEYS,
        monthly_amount(F.expr("list_prices * plan_price")).alias("gross_mrr"),
        *(monthly_amount(F.col(name)).alias(f"{name}_mrr") for name in amount_cols),
    )


def count_detail_rows(
    sub_plans: DataFrame, invoices: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Count both detail models' rows per subscription and month without building the models.

    Returns one row per month interval, from ``begin`` to ``end`` (exclusive), over which the counts
    are constant. ``mrr_rows`` is the monthly row count for ``compute_monthly_mrr`` and
    ``collection_rows`` for ``compute_monthly_collections``. Yearly invoices count in their
    invoice month.
    """
    paid_ids = cash_per_invoice(payments).selectExpr("invoice_id", "1 AS paid")
    candidates = splittable_join(
        _filter_multi_invoice_months(invoices), paid_ids, ["invoice_id"], "left"
    )
    multi_invoice_months = (
        per_invoice_month(candidates, {"paid": "paid"})
        .filter("invoice_count > 1")
        .selectExpr("*", "invoice_month AS first_month", "invoice_month AS last_month")
    )
    interval_totals = compute_interval_totals(
        union_all([with_covered_months(sub_plans, as_of), multi_invoice_months]),
        ["subscription_id"],
        F.col("first_month"),
        F.col("last_month") + 1,
        copies=F.col("plan_id").isNotNull().cast("int"),
        billable=months_per_bill().isNotNull().cast("int"),
        surplus=F.expr("invoice_count - 1"),
        paid_surplus=F.expr("paid - 1"),
    )
    return interval_totals.filter("copies > 0").selectExpr(
        "subscription_id",
        "begin",
        "end",
        "copies + billable * surplus AS mrr_rows",
        "copies + billable * paid_surplus AS collection_rows",
    )


def _filter_multi_invoice_months(invoices: DataFrame) -> DataFrame:
    """Filter out subscription months with a single invoice, which removes nearly all rows."""
    keys = ["subscription_id", "month"]
    keyed_df = invoices.withColumn("month", month_index("invoice_date")).dropna(
        subset=keys
    )
    hot_keys = find_hot_keys(keyed_df, keys)
    non_skewed_df, *skewed_dfs = (
        [keyed_df] if hot_keys is None else hot_keys.split(keyed_df)
    )
    has_multiple = F.count("*").over(Window.partitionBy(*keys)) > 1
    return union_all(
        [
            non_skewed_df.withColumn("several", has_multiple).filter("several"),
            *skewed_dfs,
        ]
    )
