"""Payment failure analysis: retry recovery, outage detection and involuntary churn.

Uses the latest record for each id.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.functions.conditions import sum_where
from revtide.functions.money import to_cents, monthly_price
from revtide.operators.ordered import with_lag_lead
from revtide.operators.skew import find_hot_keys
from revtide.sources.billing import BillingSource, Source

# Streaks of this many failures or more are reported in a single bucket.
MAX_CONSECUTIVE_FAILURES = 5


def payment_retry_recovery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retry success rates by number of prior consecutive failures and payment method."""
    billing = BillingSource(spark, source)
    attempts = (
        billing.current("payments")
        .filter("payment_status IN ('success', 'failed')")
        .dropna(subset=["invoice_id", "payment_date"])
        .withColumn("failed", F.expr("payment_status = 'failed'"))
        .drop("payment_status")
    )
    lag_offsets = range(1, MAX_CONSECUTIVE_FAILURES + 1)
    failure_lags = {f"failed_{offset}": ("failed", -offset) for offset in lag_offsets}
    attempts_with_lags = with_lag_lead(
        attempts,
        ["invoice_id"],
        ["payment_date", "payment_id"],
        {**failure_lags, "previous_date": ("payment_date", -1)},
        hot=find_hot_keys(
            billing.raw("payments").dropna(subset=["invoice_id"]), ["invoice_id"]
        ),
    )
    streak_cases = " ".join(
        f"WHEN failed_{n} IS NOT TRUE THEN {n - 1}" for n in lag_offsets
    )
    streak_length = F.expr(f"CASE {streak_cases} ELSE {MAX_CONSECUTIVE_FAILURES} END")
    return (
        attempts_with_lags.filter("failed_1")
        .groupBy(streak_length.alias("prior_failures"), "payment_method")
        .agg(
            F.expr("count(*) AS retries"),
            F.expr("count_if(NOT failed) AS recovered"),
            sum_where(~F.col("failed"), to_cents("amount_paid")).alias(
                "recovered_cents"
            ),
            F.expr("count_if(NOT failed) / count(*) AS recovery_rate"),
            F.expr("avg(datediff(payment_date, previous_date)) AS mean_wait_days"),
        )
    )


def payment_outage_days(
    spark: SparkSession, source: Source, baseline_days: int = 28, threshold: float = 5.0
) -> DataFrame:
    """List days when the payment failure rate was at least twice the trailing baseline.

    Such spikes suggest a provider outage rather than customer issues. ``z_score`` measures excess
    failures in binomial standard deviations; values below ``threshold`` are treated as noise. Only
    the first attempt per invoice and day is counted, as retries tend to fail for the same reason.
    """
    daily_counts = (
        BillingSource(spark, source)
        .current("payments")
        .filter("payment_status IN ('success', 'failed')")
        .dropna(subset=["invoice_id", "payment_date"])
        .groupBy("invoice_id", "payment_date")
        .agg(F.expr("min_by(payment_status = 'failed', payment_id) AS failed"))
        .groupBy("payment_date")
        .agg(F.expr("count(*) AS attempts"), F.expr("count_if(failed) AS failures"))
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    baseline_window = Window.orderBy(F.unix_date("payment_date")).rangeBetween(
        -baseline_days, -1
    )
    # Laplace smoothing (one extra failure and success) keeps the rate strictly between 0 and 1.
    baseline_rate = (F.sum("failures").over(baseline_window) + 1) / (
        F.sum("attempts").over(baseline_window) + 2
    )
    stddev_expr = "sqrt(attempts * usual_rate * (1 - usual_rate))"
    return (
        daily_counts.withColumns(
            {"failure_rate": F.expr("failures / attempts"), "usual_rate": baseline_rate}
        )
        .withColumn(
            "z_score", F.expr(f"(failures - attempts * usual_rate) / {stddev_expr}")
        )
        .filter(F.col("z_score") >= threshold)
        .filter("failure_rate >= 2 * usual_rate")
    )


def involuntary_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Split churned MRR by whether the last payment attempt before cancellation failed."""
    billing = BillingSource(spark, source)
    cancelled_subscriptions = billing.current_subscription_plans().filter(
        "status = 'cancelled' AND cancel_date IS NOT NULL"
    )
    invoices = billing.current_joined(
        "invoices", cancelled_subscriptions, "subscription_id"
    )
    last_failed_expr = (
        "max_by(payment_status = 'failed', struct(payment_date, payment_id))"
    )
    last_attempts = (
        billing.current_joined("payments", invoices, "invoice_id")
        .filter(
            "payment_status IN ('success', 'failed') AND payment_date <= cancel_date"
        )
        .groupBy("subscription_id")
        .agg(F.expr(f"IF({last_failed_expr}, 'involuntary', 'voluntary') AS cause"))
    )
    return (
        cancelled_subscriptions.join(last_attempts, "subscription_id", "left")
        .fillna({"cause": "never_charged"})
        .groupBy(
            "plan_id", F.trunc("cancel_date", "month").alias("billing_month"), "cause"
        )
        .agg(
            F.count("*").alias("cancellations"),
            F.sum(monthly_price(F.col("plan_price"))).alias("churned_mrr"),
        )
    )
