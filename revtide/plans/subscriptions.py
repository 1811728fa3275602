"""Subscription lifecycle reports, based on the latest record for each subscription id."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import (
    EPOCH,
    explode_range,
    first_day,
    month_index,
    month_index_from_date,
)
from revtide.functions.lifecycle import is_not_ended_by, stop_date, ended_by_plan_change
from revtide.functions.money import list_price_mrr
from revtide.operators.intervals import (
    explode_periods,
    find_overlapping_intervals,
    compute_interval_totals,
)
from revtide.sources.billing import BillingSource, Source


def daily_mrr(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Report daily active subscriptions and list-price MRR per plan.

    The stop date is exclusive, so a plan change is not double-counted.
    """
    subscription_plans = BillingSource(spark, source).current_subscription_plans()
    interval_totals = compute_interval_totals(
        subscription_plans.withColumn("worth", list_price_mrr()),
        ["plan_id", "worth"],
        F.unix_date("start_date"),
        F.unix_date(stop_date()),
    )
    return explode_periods(
        interval_totals, "day", through=(as_of - EPOCH).days
    ).selectExpr(
        "plan_id",
        "date_from_unix_date(day) AS report_date",
        "IF(day = begin, started, 0) AS started",
        "IF(day = begin, stopped, 0) AS stopped",
        "live AS live_subscriptions",
        "live * worth AS mrr",
    )


def plan_churn_rate(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly churn per plan: the share of opening subscriptions cancelled that month."""
    stop_month = month_index(stop_date())
    open_months = explode_range(
        month_index("start_date") + 1,
        F.least(stop_month, F.lit(month_index_from_date(as_of))),
    )
    end_statuses = ("cancelled", "upgraded", "downgraded")
    return (
        BillingSource(spark, source)
        .current_subscription_plans()
        .withColumn("stop_month", stop_month)
        .withColumn("month", open_months)
        .groupBy("plan_id", "month")
        .agg(
            first_day("month").alias("billing_month"),
            F.expr("count(*) AS opening"),
            *(
                F.expr(f"count_if(month = stop_month AND status = '{s}') AS {s}")
                for s in end_statuses
            ),
        )
        .withColumn("churn_rate", F.expr("cancelled / opening"))
        .drop("month")
    )


def subscription_survival(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each plan's Kaplan-Meier survival curve by subscription duration in days.

    Cancellation is the event; plan changes and active subscriptions are censored.
    """
    is_cancelled = F.expr("status = 'cancelled'") & (stop_date() <= as_of)
    duration = F.datediff(F.least(stop_date(), F.lit(as_of)), "start_date")
    exit_counts = (
        BillingSource(spark, source)
        .current_subscription_plans()
        .filter(duration >= 0)
        .groupBy("plan_id", duration.alias("duration_days"))
        .agg(
            F.count("*").alias("exits"), F.count_if(is_cancelled).alias("cancellations")
        )
    )
    plan_window = Window.partitionBy("plan_id")
    at_risk = F.sum("exits").over(plan_window.orderBy(F.desc("duration_days")))
    survival = F.product(F.expr("1 - cancellations / at_risk"))
    return (
        exit_counts.select(
            "plan_id", "duration_days", at_risk.alias("at_risk"), "cancellations"
        )
        .filter("cancellations > 0")
        .withColumn("survival", survival.over(plan_window.orderBy("duration_days")))
    )


def yearly_renewals(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count the yearly terms that were renewed, switched or lost, by plan and renewal month."""
    is_renewed = is_not_ended_by(F.col("closes"))
    return (
        BillingSource(spark, source)
        .current_subscription_plans()
        .filter("billing_type = 'yearly'")
        .withColumn("term", explode_range(F.lit(1), as_of.year - F.year("start_date")))
        .withColumn("closes", F.expr("add_months(start_date, 12 * term)"))
        .filter(is_not_ended_by(F.expr("add_months(start_date, 12 * (term - 1))")))
        .filter(F.col("closes") <= as_of)
        .groupBy("plan_id", F.trunc("closes", "month").alias("renewal_month"))
        .agg(
            F.count("*").alias("terms_due"),
            F.count_if(is_renewed).alias("renewed"),
            F.count_if(~is_renewed & ended_by_plan_change()).alias("switched"),
            F.count_if(~is_renewed & ~ended_by_plan_change()).alias("lost"),
            F.avg(is_renewed.cast("int")).alias("renewal_rate"),
            (F.count_if(is_renewed) * F.max("plan_price")).alias("renewed_value"),
        )
    )


def free_to_paid_conversion(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute free-to-paid conversion rate and time to convert, by product and signup month."""
    signups = (
        BillingSource(spark, source)
        .current_subscription_plans()
        .dropna(subset=["customer_id", "product_id"])
        .filter(F.col("start_date") <= as_of)
        .groupBy("customer_id", "product_id")
        .agg(
            F.expr("min(IF(plan_price = 0, start_date, NULL)) AS free_start"),
            F.expr("min(IF(plan_price > 0, start_date, NULL)) AS paid_start"),
        )
        .withColumn("delay", F.datediff("paid_start", "free_start"))
        .filter("free_start IS NOT NULL AND coalesce(delay, 0) >= 0")
    )
    return signups.groupBy(
        "product_id", F.trunc("free_start", "month").alias("signup_month")
    ).agg(
        F.expr("count(*) AS signups"),
        F.expr("count(delay) AS converted"),
        F.expr("count_if(delay <= 90) AS converted_in_90_days"),
        F.expr("count(delay) / count(*) AS conversion_rate"),
        F.expr("avg(delay) AS mean_days"),
    )


def overlapping_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Find subscriptions that overlap another for the same customer and product.

    Overlaps may indicate double billing. Stop dates are exclusive, so a subscription that stops on
    the day another starts does not overlap it.
    """
    keys = ["customer_id", "product_id"]
    intervals = (
        BillingSource(spark, source)
        .current_subscription_plans()
        .select("subscription_id", *keys, "start_date", stop_date().alias("stop_date"))
    )
    return find_overlapping_intervals(
        intervals, keys, F.unix_date("start_date"), F.unix_date("stop_date")
    ).selectExpr(
        "subscription_id",
        *keys,
        "overlap_count",
        "date_from_unix_date(first_overlap) AS first_overlap_date",
    )
