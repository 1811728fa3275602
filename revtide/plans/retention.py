"""Customer-level MRR reports: waterfalls, retention, cohorts, growth and concentration.

Reports use the latest row per id and end at the as-of month.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import first_day, month_index_from_date
from revtide.functions.conditions import sum_where
from revtide.functions.money import (
    monthly_amount,
    list_price_mrr,
    round_to_four_decimals,
)
from revtide.operators.customer_mrr import (
    compute_customer_mrr_intervals,
    get_paying_subscriptions,
)
from revtide.operators.intervals import explode_periods, compute_interval_totals
from revtide.operators.revenue import YearlyAnchor, with_covered_months
from revtide.operators.rows import top_n_per_key, latest_rows
from revtide.operators.skew import join_lookup_table
from revtide.operators.totals import aggregate_billed_amounts, build_paid_spans
from revtide.sources.billing import BillingSource, Source
from revtide.storage.scratch import materialize


def customer_mrr_waterfall(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Build the monthly opening-to-closing MRR waterfall, separating reactivation from new MRR.

    Changes are netted per customer, so the waterfall always reconciles.
    """
    intervals = compute_customer_mrr_intervals(
        _get_covered_subscriptions(BillingSource(spark, source), as_of)
    )
    monthly_mrr = explode_periods(
        intervals, "month", through=month_index_from_date(as_of)
    ).withColumn("opening", F.expr("IF(month = begin, previous_mrr, mrr)"))
    movement_rules = {
        "new_mrr": "month = cohort",
        "reactivation_mrr": "month > cohort AND opening = 0",
        "expansion_mrr": "opening > 0 AND mrr > opening",
        "contraction_mrr": "mrr > 0 AND mrr < opening",
        "churned_mrr": "mrr = 0",
    }
    abs_change = F.expr("abs(mrr - opening)")
    return (
        monthly_mrr.groupBy("month")
        .agg(
            F.sum("opening").alias("opening_mrr"),
            *(
                sum_where(F.expr(condition), abs_change).alias(name)
                for name, condition in movement_rules.items()
            ),
            F.sum("mrr").alias("closing_mrr"),
        )
        .select(
            first_day("month").alias("billing_month"),
            "opening_mrr",
            *movement_rules,
            "closing_mrr",
        )
    )


def net_collected_movements(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Break down monthly changes in invoiced and collected MRR, netted per customer.

    Yearly invoices are amortized over the subscription year. Changes are signed.
    """
    billing = BillingSource(spark, source)
    invoices = billing.current("invoices")
    payments = billing.current("payments")
    raw_dfs = (billing.raw("invoices"), billing.raw("payments"))
    spans = build_paid_spans(
        _get_covered_subscriptions(billing, as_of).filter("customer_id IS NOT NULL"),
        aggregate_billed_amounts(
            invoices, payments, unique_invoices=True, sample_from=raw_dfs
        ),
        YearlyAnchor.ANNIVERSARY,
        "customer_id",
        "billing_type",
    )
    bases = ("net", "collected")
    intervals = compute_interval_totals(
        spans,
        ["customer_id"],
        F.col("invoice_month"),
        F.col("paid_through") + 1,
        **{basis: monthly_amount(F.col(basis)) for basis in bases},
    ).withColumns({basis: round_to_four_decimals(F.col(basis)) for basis in bases})
    customer_window = Window.partitionBy("customer_id").orderBy("begin")
    movements = (
        intervals.withColumns(
            {
                f"old_{basis}": F.lag(basis, 1, 0.0).over(customer_window)
                for basis in bases
            }
        )
        .filter(F.col("begin") <= month_index_from_date(as_of))
        .selectExpr(
            "begin",
            """stack(2, 'net', old_net, net, 'collected', old_collected, collected)
               AS (basis, before, after)""",
        )
        .filter("before != after")
    )
    movement_rules = {
        "started": "before = 0",
        "stopped": "after = 0",
        "increased": "before != 0 AND after != 0 AND after > before",
        "decreased": "before != 0 AND after != 0 AND after < before",
    }
    change = F.expr("after - before")
    return (
        movements.groupBy("basis", "begin")
        .agg(
            *(
                sum_where(F.expr(condition), change).alias(name)
                for name, condition in movement_rules.items()
            )
        )
        .select("basis", first_day("begin").alias("billing_month"), *movement_rules)
    )


def revenue_retention(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly revenue and customer retention for customers paying twelve months earlier.

    Net retention includes expansion; gross retention caps each customer at their prior-year MRR.
    """
    # Emit each subscription twice: unshifted for current MRR, and 12 months later as the baseline.
    shifted_subs = get_paying_subscriptions(
        _get_covered_subscriptions(BillingSource(spark, source), as_of)
    ).withColumn("shift", F.expr("explode(array(0, 12))"))
    intervals = compute_interval_totals(
        shifted_subs,
        ["customer_id"],
        F.expr("first_month + shift"),
        F.expr("last_month + shift + 1"),
        mrr=F.expr("IF(shift = 0, worth, 0D)"),
        base=F.expr("IF(shift = 0, 0D, worth)"),
    ).withColumns(
        {name: round_to_four_decimals(F.col(name)) for name in ("mrr", "base")}
    )
    return (
        explode_periods(
            intervals.filter("base > 0"), "month", through=month_index_from_date(as_of)
        )
        .groupBy("month")
        .agg(
            first_day("month").alias("billing_month"),
            F.expr("count(*) AS base_customers"),
            F.expr("sum(base) AS base_mrr"),
            F.expr("sum(mrr) / sum(base) AS net_retention"),
            F.expr("sum(least(mrr, base)) / sum(base) AS gross_retention"),
            F.expr("count_if(mrr > 0) / count(*) AS customer_retention"),
        )
        .drop("month")
    )


def cohort_retention(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly customer and MRR retention for cohorts defined by first paying month."""
    intervals = compute_customer_mrr_intervals(
        _get_covered_subscriptions(BillingSource(spark, source), as_of)
    )
    cohort_totals = (
        explode_periods(intervals, "month", through=month_index_from_date(as_of))
        .groupBy("cohort", "month")
        .agg(
            F.expr("count(*) AS cohort_size"),
            F.expr("count_if(mrr > 0) AS paying_customers"),
            F.expr("sum(mrr) AS mrr"),
        )
    )
    initial_mrr = F.first("mrr").over(Window.partitionBy("cohort").orderBy("month"))
    return cohort_totals.select(
        first_day("cohort").alias("cohort_month"),
        F.expr("month - cohort AS months_since"),
        "cohort_size",
        "paying_customers",
        "mrr",
        F.expr("paying_customers / cohort_size AS customer_retention"),
        (F.col("mrr") / initial_mrr).alias("mrr_retention"),
    )


def mrr_growth(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Report MRR, annual run rate, paying customers and growth by product and month."""
    gross_mrr = list_price_mrr()
    intervals = compute_interval_totals(
        _get_covered_subscriptions(BillingSource(spark, source), as_of).filter(
            "product_id IS NOT NULL"
        ),
        ["product_id", "customer_id"],
        F.col("first_month"),
        F.col("last_month") + 1,
        worth=gross_mrr,
        priced=(gross_mrr > 0).cast("int"),
    )
    monthly_mrr = (
        explode_periods(intervals, "month", through=month_index_from_date(as_of))
        .groupBy("product_id", "month")
        .agg(
            F.expr("sum(IF(priced > 0, worth, 0D)) AS mrr"),
            F.expr(
                "count_if(priced > 0 AND customer_id IS NOT NULL) AS paying_customers"
            ),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("month")
    return monthly_mrr.select(
        "product_id",
        first_day("month").alias("billing_month"),
        "mrr",
        F.expr("mrr * 12 AS arr"),
        "paying_customers",
        F.expr("try_divide(mrr, paying_customers) AS mrr_per_customer"),
        F.try_divide("mrr", F.lag("mrr", 1).over(product_window)).alias("month_ratio"),
        F.try_divide("mrr", F.lag("mrr", 12).over(product_window)).alias("year_ratio"),
    )


def top_customers_by_mrr(
    spark: SparkSession, source: Source, as_of: date = AS_OF, top_n: int = 20
) -> DataFrame:
    """Rank each month's top customers by MRR and report their share of total MRR."""
    billing = BillingSource(spark, source)
    as_of_month = month_index_from_date(as_of)
    intervals = compute_customer_mrr_intervals(
        _get_covered_subscriptions(billing, as_of)
    ).filter("mrr > 0")
    monthly_mrr = explode_periods(intervals, "month", as_of_month)
    totals = monthly_mrr.groupBy("month").agg(F.sum("mrr").alias("total"))
    rank_order = [F.desc("mrr"), "customer_id"]
    # Safe to prefilter: a month's top N customers are also top N among those with the same interval.
    candidates = top_n_per_key(intervals, ["begin", "end"], rank_order, top_n)
    top_customers = materialize(
        top_n_per_key(
            explode_periods(candidates, "month", as_of_month),
            ["month"],
            rank_order,
            top_n,
        )
        .join(totals, "month")
        .selectExpr(
            "month",
            "position AS mrr_rank",
            "customer_id",
            "mrr",
            "mrr / total AS share",
        )
    )
    customer_records = join_lookup_table(
        billing.raw("customers"), top_customers, ["customer_id"], "left_semi"
    )
    cumulative_window = Window.partitionBy("month").orderBy("mrr_rank")
    return top_customers.join(
        latest_rows(customer_records, "customer_id"), "customer_id", "left"
    ).select(
        first_day("month").alias("billing_month"),
        "mrr_rank",
        "customer_id",
        "customer_name",
        "mrr",
        "share",
        F.sum("share").over(cumulative_window).alias("cumulative_share"),
    )


def _get_covered_subscriptions(billing: BillingSource, as_of: date) -> DataFrame:
    return with_covered_months(billing.current_subscription_plans(), as_of)
