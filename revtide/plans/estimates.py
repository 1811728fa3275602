"""Distinct counts and quantiles from mergeable sketches and histograms, to reduce shuffling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import explode_range, first_day, month_index_from_date
from revtide.functions.payments import is_successful_positive_payment
from revtide.operators.profiles import SKETCH_PRECISION, compute_approximate_profile
from revtide.operators.revenue import with_covered_months, with_invoice_month
from revtide.operators.rows import union_all
from revtide.sources.billing import BillingSource, Source
from revtide.sources.schemas import LOADED_TABLES

PERCENTILES = (50, 90, 99)


def approx_paying_customers(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct paying customers for each month and its trailing 12 months.

    Each month has one row per product, plus a company-wide row with a null product. An HLL sketch
    is built once per range of covered months, and all customer counts merge those sketches.
    """
    as_of_month = month_index_from_date(as_of)
    range_sketches = (
        with_covered_months(
            BillingSource(spark, source).current_subscription_plans(), as_of
        )
        .filter("customer_id IS NOT NULL AND product_id IS NOT NULL AND plan_price > 0")
        .groupBy(
            "product_id",
            "first_month",
            F.expr(f"least(last_month, {as_of_month}) AS until"),
        )
        .agg(
            F.expr("count(*) AS subscriptions"),
            F.expr(f"hll_sketch_agg(customer_id, {SKETCH_PRECISION}) AS customers"),
        )
    )
    last_trailing_month = F.expr(f"least(until + 11, {as_of_month})")
    per_product = (
        range_sketches.withColumn(
            "month", explode_range(F.col("first_month"), last_trailing_month)
        )
        .groupBy("month", "product_id")
        .agg(
            F.expr("sum(IF(month <= until, subscriptions, 0)) AS subscriptions"),
            F.expr("hll_union_agg(IF(month <= until, customers, NULL)) AS in_month"),
            F.expr("hll_union_agg(customers) AS in_year"),
        )
    )
    return (
        per_product.groupingSets(
            [["month", "product_id"], ["month"]], "month", "product_id"
        )
        .agg(
            F.expr("sum(subscriptions) AS subscription_count"),
            F.expr("hll_union_agg(IF(subscriptions > 0, in_month, NULL)) AS in_month"),
            F.expr("hll_union_agg(in_year) AS in_year"),
        )
        .filter("subscription_count > 0")
        .select(
            first_day("month").alias("billing_month"),
            "product_id",
            "subscription_count",
            F.hll_sketch_estimate("in_month").alias("month_customers"),
            F.hll_sketch_estimate("in_year").alias("year_customers"),
        )
    )


def approx_days_to_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute percentiles of days from invoice to payment, by month and payment method.

    Delays are whole days, so a histogram is as compact as a quantile sketch and is exact.
    """
    billing = BillingSource(spark, source)
    invoices = with_invoice_month(billing.current("invoices"))
    group_keys = ["invoice_month", "payment_method"]
    histogram = (
        billing.current_joined("payments", invoices, "invoice_id")
        .filter(is_successful_positive_payment())
        .groupBy(*group_keys, F.datediff("payment_date", "invoice_date").alias("days"))
        .agg(F.count("*").alias("payments"))
        .filter("days IS NOT NULL")
    )
    group_window = Window.partitionBy(*group_keys)
    window_counts = {
        "reached": F.sum("payments").over(group_window.orderBy("days")),
        "total": F.sum("payments").over(group_window),
    }
    percentile_exprs = (
        f"min(IF(reached * 100 >= total * {percentile}, days, NULL)) AS p{percentile}_days"
        for percentile in PERCENTILES
    )
    return (
        histogram.withColumns(window_counts)
        .groupBy(*group_keys)
        .agg(
            F.sum("payments").alias("payment_count"),
            F.max("days").alias("max_days"),
            *map(F.expr, percentile_exprs),
        )
    )


def approx_source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the large sources: row, null and approximate distinct counts."""
    billing = BillingSource(spark, source)
    return union_all(
        compute_approximate_profile(billing.raw(table)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in LOADED_TABLES
    )
