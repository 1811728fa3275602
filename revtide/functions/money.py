"""Column expressions for rounding monetary amounts and normalising them to monthly values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero and treating null as 0."""
    return F.expr(
        f"coalesce(CAST({amount} * 100 + signum({amount}) * 0.5D AS BIGINT), 0L)"
    )


def round_to_four_decimals(amount: Column) -> Column:
    """Round to four decimal places so that totals compare equal despite floating-point error."""
    return F.floor(amount * 10_000 + 0.5) / 10_000.0


def months_per_bill() -> Column:
    """Return the billing period in months, or null for an unknown ``billing_type``."""
    return F.expr("CASE billing_type WHEN 'monthly' THEN 1 WHEN 'yearly' THEN 12 END")


def monthly_amount(amount: Column) -> Column:
    """Convert a billed amount to MRR, returning null for an unknown billing type."""
    return amount / months_per_bill()


def monthly_price(price: Column) -> Column:
    """Divide yearly prices by 12 and treat all other billing types as monthly."""
    return price / F.coalesce(months_per_bill(), F.lit(1))


def list_price_mrr() -> Column:
    """Return list-price MRR, or 0 unless the price is positive and the billing type is known."""
    return F.greatest(monthly_amount(F.col("plan_price")), F.lit(0.0))
