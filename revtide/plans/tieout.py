"""Reconciliation of raw invoices and successful payments to the marts, without deduplication."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import month_index
from revtide.functions.lifecycle import stop_date
from revtide.functions.money import months_per_bill
from revtide.operators.skew import join_lookup_table, splittable_join
from revtide.sources.billing import BillingSource, Source

# Reasons an amount can be excluded from a mart, in evaluation order.
EXCLUSION_REASONS = (
    "no_invoice",
    "undated_invoice",
    "no_subscription",
    "unknown_plan",
    "other_cadence",
    "month_not_covered",
)


def mart_source_tieout(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile the net and collected marts to their sources, showing booked and excluded amounts.

    Joins fan out: a payment is booked once per combination of matching invoice row and subscription
    row covering that invoice's month. Rows are grouped by source month and outcome. An unbooked
    row's outcome is the exclusion reason that eliminated its last candidate match.
    ``booked_amount`` sums to each mart's total. Matches are counted without expanding the fan-out.
    """
    billing = BillingSource(spark, source)
    invoices = _trace_invoices(billing, as_of)
    match_counts = (F.sum(cadence).alias(cadence) for cadence in ("monthly", "yearly"))
    invoice_matches = invoices.groupBy("invoice_id").agg(
        F.max("hurdle").alias("hurdle"), *match_counts
    )
    payments = (
        billing.staged("payments")
        .filter("payment_status = 'success'")
        .groupBy("invoice_id", F.trunc("payment_date", "month").alias("source_month"))
        .agg(F.count("*").alias("rows"), F.sum("amount_paid").alias("amount"))
        .join(invoice_matches, "invoice_id", "left")
    )
    return _aggregate_outcomes(invoices, "net").unionByName(
        _aggregate_outcomes(payments, "collected")
    )


def _trace_invoices(billing: BillingSource, as_of: date) -> DataFrame:
    """Return each invoice row with its subscription match counts by billing cadence.

    ``hurdle`` is the index in ``EXCLUSION_REASONS`` of the last check the row reaches.
    """
    exclusion_conditions = {
        "undated_invoice": "invoice_date IS NULL",
        "no_subscription": "spans IS NULL",
        "unknown_plan": "NOT exists(spans, span -> span.known_plan IS TRUE)",
        "other_cadence": "NOT exists(spans, span -> span.period IS NOT NULL)",
        "month_not_covered": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {EXCLUSION_REASONS.index(reason)}"
        for reason, condition in exclusion_conditions.items()
    )

    def build_match_count_sql(period: int) -> str:
        covers_month = f"span.period = {period} AND month BETWEEN span.first_month AND span.last_month"
        return f"aggregate(spans, 0L, (total, span) -> total + IF({covers_month}, span.count, 0))"

    invoices = billing.staged("invoices").withColumn(
        "month", month_index("invoice_date")
    )
    with_spans = splittable_join(
        invoices, _count_coverage_spans(billing, as_of), ["subscription_id"], "left"
    )
    return with_spans.selectExpr(
        "invoice_id",
        "trunc(invoice_date, 'month') AS source_month",
        "1L AS rows",
        "amount_due AS amount",
        f"CASE {when_clauses} END AS hurdle",
        f"{build_match_count_sql(1)} AS monthly",
        f"{build_match_count_sql(12)} AS yearly",
    )


def _count_coverage_spans(billing: BillingSource, as_of: date) -> DataFrame:
    """Collect an array of row counts by cadence and month range for each subscription id.

    Aggregating before ``collect_list`` bounds the array size.
    """
    plans = billing.staged("plans").withColumn("known_plan", F.lit(True))
    return (
        join_lookup_table(billing.staged("subscriptions"), plans, ["plan_id"], "left")
        .groupBy(
            "subscription_id",
            "known_plan",
            months_per_bill().alias("period"),
            month_index("start_date").alias("first_month"),
            month_index(F.coalesce(stop_date(), F.lit(as_of))).alias("last_month"),
        )
        .count()
        .groupBy("subscription_id")
        .agg(F.expr("collect_list(struct(* EXCEPT (subscription_id))) AS spans"))
    )


def _aggregate_outcomes(traced_df: DataFrame, mart: str) -> DataFrame:
    outcome = (
        F.when(F.expr("monthly + yearly > 1"), "booked_repeatedly")
        .when(F.expr("monthly = 1"), "booked_monthly")
        .when(F.expr("yearly = 1"), "booked_yearly")
        .otherwise(F.lit(list(EXCLUSION_REASONS))[F.col("hurdle")])
    )
    return (
        traced_df.fillna(0, ["hurdle", "monthly", "yearly", "amount"])
        .groupBy(F.lit(mart).alias("mart"), "source_month", outcome.alias("outcome"))
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(amount) AS source_amount"),
            F.expr("sum(amount * (monthly + yearly / 12)) AS booked_amount"),
        )
    )
