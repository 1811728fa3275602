"""Predicates for determining whether an invoice was paid on time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYMENT_TERM_DAYS = 30


def is_successful_positive_payment() -> Column:
    """Return whether a payment succeeded, excluding refunds and zero-amount charges."""
    return F.expr("payment_status = 'success' AND amount_paid > 0")


def is_within_payment_term(payment_date_col: str) -> Column:
    """Return whether a payment is dated on or before the end of its invoice's payment term."""
    return F.datediff(payment_date_col, "invoice_date") <= PAYMENT_TERM_DAYS
