"""Invoice-to-cash reports: settlement, receivables aging, deferred revenue and billing forecasts.

All reports use the latest record for each id. Payments can be heavily skewed toward one invoice,
so they are aggregated before any join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import first_day, month_end, month_index
from revtide.functions.conditions import sum_where
from revtide.functions.money import to_cents
from revtide.operators.schedule import bills_due, with_billing_period
from revtide.operators.skew import splittable_join
from revtide.sources.billing import BillingSource, Source

AGING_BUCKETS = {
    "cents_0_30": "age <= 30",
    "cents_31_60": "age BETWEEN 31 AND 60",
    "cents_61_90": "age BETWEEN 61 AND 90",
    "cents_over_90": "age > 90",
}


def invoice_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each positive invoice with its payments to get the amount paid and settlement date.

    The settlement date is the first day on which cumulative successful payments at end of day cover
    the amount due; a later refund does not change it. ``status_conflict`` flags invoices whose
    status contradicts their payments.
    """
    billing = BillingSource(spark, source)
    invoices = billing.current("invoices").withColumn(
        "due_cents", to_cents("amount_due")
    )
    cumulative_window = Window.partitionBy("invoice_id").orderBy(
        F.asc_nulls_last("payment_date")
    )
    daily_payments = (
        billing.current("payments")
        .groupBy("invoice_id", "payment_date")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count_if(payment_status = 'failed') AS failures"),
            sum_where(
                F.expr("payment_status = 'success'"), to_cents("amount_paid")
            ).alias("paid"),
        )
        .withColumn("paid_so_far", F.sum("paid").over(cumulative_window))
    )
    marked_paid = (
        "CASE invoice_status WHEN 'paid' THEN true WHEN 'past_due' THEN false END"
    )
    return (
        invoices.filter("due_cents > 0")
        .join(daily_payments, "invoice_id", "left")
        .groupBy(
            "invoice_id",
            "due_cents",
            "invoice_date",
            F.expr(f"{marked_paid} AS marked_paid"),
        )
        .agg(
            F.expr("coalesce(sum(attempts), 0) AS attempts"),
            F.expr("coalesce(sum(failures), 0) AS failed_attempts"),
            F.expr("coalesce(sum(paid), 0) AS paid_cents"),
            F.expr(
                "min(IF(paid_so_far >= due_cents, payment_date, NULL)) AS settled_date"
            ),
        )
        .selectExpr(
            "* EXCEPT (invoice_date, marked_paid)",
            "datediff(settled_date, invoice_date) AS days_to_settle",
            """CASE WHEN paid_cents <= 0 THEN 'unpaid'
                    WHEN paid_cents < due_cents THEN 'partial'
                    WHEN paid_cents = due_cents THEN 'paid'
                    ELSE 'overpaid' END AS state""",
            "coalesce(marked_paid != (paid_cents >= due_cents), false) AS status_conflict",
        )
    )


def receivables_aging(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate outstanding balances by customer and aging bucket.

    Overpayment on one invoice does not offset another. Invoices without a known customer are
    grouped under a null ``customer_id``.
    """
    billing = BillingSource(spark, source)
    payment_totals = (
        _get_successful_payments(billing)
        .filter(F.col("payment_date") <= as_of)
        .groupBy("invoice_id")
        .agg(F.sum(to_cents("amount_paid")).alias("received"))
    )
    subscription_balances = (
        billing.current("invoices")
        .withColumn("age", F.datediff(F.lit(as_of), "invoice_date"))
        .join(payment_totals, "invoice_id", "left")
        .withColumn("balance", to_cents("amount_due") - F.expr("coalesce(received, 0)"))
        .filter("age >= 0 AND balance > 0")
        .groupBy("subscription_id")
        .agg(
            F.count("*").alias("open_invoices"),
            F.min("invoice_date").alias("oldest"),
            *(
                sum_where(F.expr(cond), "balance").alias(bucket)
                for bucket, cond in AGING_BUCKETS.items()
            ),
        )
    )
    return (
        subscription_balances.join(
            billing.current("subscriptions"), "subscription_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            F.sum("open_invoices").alias("open_invoices"),
            F.min("oldest").alias("oldest_invoice_date"),
            *(F.sum(bucket).alias(bucket) for bucket in AGING_BUCKETS),
        )
        .withColumn("total_cents", F.expr(" + ".join(AGING_BUCKETS)))
    )


def cash_collection_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cash collected for each monthly invoice cohort, by months since invoicing."""
    billing = BillingSource(spark, source)
    monthly_payments = (
        _get_successful_payments(billing)
        .filter("payment_date IS NOT NULL")
        .groupBy("invoice_id", month_index("payment_date").alias("paid_in"))
        .agg(
            F.count("*").alias("payments"), F.sum(to_cents("amount_paid")).alias("cash")
        )
    )
    invoices = billing.current("invoices").filter("invoice_date IS NOT NULL")
    is_first_row = (
        F.row_number().over(Window.partitionBy("invoice_id").orderBy("paid_in")) == 1
    )
    cohort_totals = (
        invoices.withColumn("month", month_index("invoice_date"))
        .join(monthly_payments, "invoice_id", "left")
        .withColumn("invoiced", F.when(is_first_row, to_cents("amount_due")))
        .groupBy("month", F.expr("paid_in - month AS lag_months"))
        .agg(*(F.sum(name).alias(name) for name in ("payments", "cash", "invoiced")))
    )
    cohort_window = Window.partitionBy("month")
    return (
        cohort_totals.select(
            first_day("month").alias("invoice_month"),
            "lag_months",
            F.col("payments").alias("payment_count"),
            F.col("cash").alias("cash_cents"),
            F.sum("cash")
            .over(cohort_window.orderBy("lag_months"))
            .alias("cumulative_cents"),
            F.sum("invoiced").over(cohort_window).alias("invoiced_cents"),
        )
        .filter("lag_months IS NOT NULL")
        .withColumn(
            "collected_share", F.try_divide("cumulative_cents", "invoiced_cents")
        )
    )


def deferred_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Amortize yearly invoices over twelve months into recognized revenue and deferred balance."""
    billing = BillingSource(spark, source)
    yearly_subscriptions = billing.current_subscription_plans().filter(
        "billing_type = 'yearly'"
    )
    return (
        billing.current_joined("invoices", yearly_subscriptions, "subscription_id")
        .dropna(subset=["invoice_date", "amount_due"])
        .groupBy("plan_id", F.trunc("invoice_date", "month").alias("invoice_month"))
        .agg(F.sum("amount_due").alias("amount"))
        .withColumn("age", F.expr("explode(sequence(0, 11))"))
        .groupBy("plan_id", F.add_months("invoice_month", "age").alias("billing_month"))
        .agg(
            F.expr("sum(IF(age = 0, amount, 0D)) AS billed"),
            F.expr("sum(amount) / 12 AS earned"),
            F.expr("sum(amount * (11 - age)) / 12 AS deferred_balance"),
        )
    )


def billing_outlook(
    spark: SparkSession, source: Source, as_of: date = AS_OF, horizon_months: int = 12
) -> DataFrame:
    """Forecast upcoming billings by plan and month, at list price.

    Uses the start and end dates already recorded and assumes no further churn or growth.
    Unlike MRR, this shows the cash timing of yearly renewals.
    """
    schedules = with_billing_period(
        BillingSource(spark, source).current_subscription_plans()
    )
    return (
        bills_due(schedules, through=month_end(as_of, horizon_months))
        .filter(F.col("due_date") > as_of)
        .groupBy("plan_id", F.trunc("due_date", "month").alias("billing_month"))
        .agg(F.count("*").alias("bills_due"), F.sum("plan_price").alias("list_amount"))
    )


def duplicate_charges(
    spark: SparkSession, source: Source, within_days: int = 3, max_instalments: int = 4
) -> DataFrame:
    """List invoices that are overpaid because of duplicate charges.

    A charge is a duplicate if it follows one of the same amount by at most ``within_days``, and that
    amount matches, to the cent, the invoice total or one of up to ``max_instalments`` equal
    instalments. This excludes small payments on a running account. ``refund_cents`` is the
    outstanding refund amount.
    """
    billing = BillingSource(spark, source)
    previous_date = F.lag("payment_date").over(
        Window.partitionBy("invoice_id", "amount").orderBy("payment_date")
    )
    is_within_window = (
        F.datediff("payment_date", previous_date) <= within_days
    ).eqNullSafe(True)
    charges = (
        _get_successful_payments(billing)
        .groupBy("invoice_id", to_cents("amount_paid").alias("amount"), "payment_date")
        .agg(F.count("*").alias("times"), F.count("payment_date").alias("dated"))
        .withColumn(
            "again",
            F.greatest(F.col("dated") - 1 + is_within_window.cast("int"), F.lit(0)),
        )
    )
    invoices = billing.current("invoices").withColumn(
        "due_cents", to_cents("amount_due")
    )
    instalment_counts = range(1, max_instalments + 1)
    is_instalment = " OR ".join(
        f"abs(amount * {n} - due_cents) < {n}" for n in instalment_counts
    )
    return (
        splittable_join(charges, invoices.filter("due_cents > 0"), ["invoice_id"])
        .withColumn("again", F.expr(f"IF(amount > 0 AND ({is_instalment}), again, 0)"))
        .groupBy("invoice_id", "subscription_id", "due_cents")
        .agg(
            F.expr("sum(amount * times) AS paid_cents"),
            F.expr("sum(again) AS repeats"),
            F.expr(
                "least(sum(amount * again), sum(amount * times) - due_cents) AS refund_cents"
            ),
        )
        .filter("refund_cents > 0")
    )


def _get_successful_payments(billing: BillingSource) -> DataFrame:
    return billing.current("payments").filter("payment_status = 'success'")
