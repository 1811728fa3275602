"""Billing schedules: the expected billing dates for each subscription."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.functions.calendar import explode_range, month_index, month_index_from_date
from revtide.functions.lifecycle import is_not_ended_by, stop_date
from revtide.functions.money import months_per_bill


def with_billing_period(sub_plans: DataFrame) -> DataFrame:
    """Add the billing ``period`` in months, dropping rows with a null period or start date."""
    return sub_plans.withColumn("period", months_per_bill()).dropna(
        subset=["period", "start_date"]
    )


def bills_due(subscriptions: DataFrame, through: date) -> DataFrame:
    """Return one row per subscription and ``due_date``, up to and including ``through``.

    Bills are due on the start date, then every ``period`` months until the subscription stops.
    """
    last_month = F.least(
        month_index(stop_date()), F.lit(month_index_from_date(through))
    )
    elapsed_months = F.greatest(last_month - month_index("start_date"), F.lit(0))
    last_bill_index = (elapsed_months / F.col("period")).cast("int")
    return (
        subscriptions.withColumn("bill", explode_range(F.lit(0), last_bill_index))
        .withColumn("due_date", F.expr("add_months(start_date, bill * period)"))
        .filter(F.expr("bill = 0") | is_not_ended_by(F.col("due_date")))
        .filter(F.col("due_date") <= through)
        .drop("bill")
    )
