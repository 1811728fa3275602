"""Default risk scoring: predict which new invoices will receive no payment within their term."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.defaults import SCORING_CUTOFF
from revtide.functions.payments import (
    PAYMENT_TERM_DAYS,
    is_successful_positive_payment,
    is_within_payment_term,
)
from revtide.learning.classifier import predict_probability
from revtide.operators.skew import lookup
from revtide.sources.billing import BillingSource, Source
from revtide.storage.scratch import materialize

# Matches email addresses of a company's finance department rather than an individual.
COMPANY_EMAIL_PATTERN = r"(?i)^\s*(billing|accounts|finance|invoices)\b"

# Maps each invoice event type to the first date on which it is available for scoring.
EVENT_DATE_EXPRESSIONS = {
    "issued": "invoice_date",
    "paid_at_once": "IF(failed_on <= paid_on, NULL, paid_on + 1)",
    "declined": "failed_on + 1",
    "paid_in_time": "IF(defaults, NULL, paid_on + 1)",
    "missed": f"IF(defaults, invoice_date + {PAYMENT_TERM_DAYS + 1}, NULL)",
}

# The smoothing constant in each denominator shrinks the rates of customers with little history.
FEATURES = {
    "log_amount": "log1p(amount_due)",
    "log_invoices": "log1p(issued)",
    "company": "is_company",
    "paid_in_advance": "paid_on < invoice_date",
    "declined_in_advance": "failed_on < invoice_date",
    "missed_share": "missed / (missed + paid_in_time + 3)",
    "declined_share": "declined / (declined + paid_at_once + 3)",
    "evidence": "(declined + paid_at_once) / (declined + paid_at_once + 3)",
}


def invoice_default_scores(
    spark: SparkSession, source: Source, cutoff: date = SCORING_CUTOFF
) -> DataFrame:
    """Estimate the probability that each invoice issued after the cutoff goes unpaid for 30 days.

    The model is trained on invoices whose payment term ended by the cutoff. Features cover the
    amount, the customer, and the customer's payment history up to the day before the invoice date.
    """
    invoices_df = materialize(_get_invoice_outcomes(BillingSource(spark, source)))
    invoice_date = F.col("invoice_date")
    is_outcome_known = invoice_date <= cutoff - timedelta(days=PAYMENT_TERM_DAYS)
    examples_df = lookup(
        invoices_df.filter(is_outcome_known | (invoice_date > cutoff)),
        _build_payment_history(invoices_df),
        ["customer_id", "invoice_date"],
        "left",
    ).withColumn("outcome", F.when(is_outcome_known, F.col("defaults")))
    scores_df = predict_probability(
        examples_df, ["invoice_id", "invoice_date", "amount_due"], FEATURES
    )
    return scores_df.withColumnsRenamed(
        {"amount_due": "total_due", "probability": "default_probability"}
    )


def _get_invoice_outcomes(billing: BillingSource) -> DataFrame:
    """Join invoices that have a date and positive amount to their customer and payment outcome."""
    customers_df = billing.current("customers").select(
        "customer_id", F.col("email").rlike(COMPANY_EMAIL_PATTERN).alias("is_company")
    )
    subscriptions_df = billing.current_joined(
        "subscriptions", customers_df, "customer_id", "left"
    ).select("subscription_id", "customer_id", "is_company")
    payment_dates_df = (
        billing.current("payments")
        .groupBy("invoice_id")
        .agg(
            F.min(
                F.when(is_successful_positive_payment(), F.col("payment_date"))
            ).alias("paid_on"),
            F.expr(
                "min(IF(payment_status = 'failed', payment_date, NULL)) AS failed_on"
            ),
        )
    )
    invoices_df = (
        billing.current("invoices")
        .filter("amount_due > 0 AND invoice_date IS NOT NULL")
        .drop("invoice_status")
        .join(payment_dates_df, "invoice_id", "left")
        .withColumn("defaults", ~is_within_payment_term("paid_on").eqNullSafe(True))
    )
    return lookup(
        invoices_df,
        subscriptions_df,
        ["subscription_id"],
        "left",
        billing.raw("invoices"),
    )


def _build_payment_history(invoices_df: DataFrame) -> DataFrame:
    """Return cumulative counts of each event type per customer as of each invoice date."""
    stack_args = ", ".join(
        f"'{event}', {sql}" for event, sql in EVENT_DATE_EXPRESSIONS.items()
    )
    running_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        invoices_df.selectExpr(
            "customer_id",
            "invoice_date",
            f"stack({len(EVENT_DATE_EXPRESSIONS)}, {stack_args})",
        )
        .toDF("customer_id", "invoice_date", "kind", "known_on")
        .dropna()
        .groupBy("customer_id", F.greatest("known_on", "invoice_date").alias("day"))
        .agg(
            *(
                F.expr(f"count_if(kind = '{event}') AS {event}")
                for event in EVENT_DATE_EXPRESSIONS
            )
        )
        .withColumn("is_invoice_day", F.expr("issued > 0"))
        .withColumns(
            {
                event: F.sum(event).over(running_window)
                for event in EVENT_DATE_EXPRESSIONS
            }
        )
        .filter("is_invoice_day")
        .selectExpr("customer_id", "day AS invoice_date", *EVENT_DATE_EXPRESSIONS)
    )
