"""List-price MRR per customer over time.

Only the months in which a customer's subscriptions start or stop are shuffled, not every month
they cover. Each customer has at most one row per month, regardless of subscription count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtide.functions.money import list_price_mrr, round_to_four_decimals
from revtide.operators.intervals import compute_interval_totals


def get_paying_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions with a customer and positive list-price MRR, added as ``worth``."""
    with_mrr = subscriptions.withColumn("worth", list_price_mrr())
    return with_mrr.filter("customer_id IS NOT NULL AND worth > 0")


def compute_customer_mrr_intervals(subscriptions: DataFrame) -> DataFrame:
    """Return the month intervals ``[begin, end)`` in which a customer's ``mrr`` is constant.

    ``subscriptions`` must include ``first_month`` and ``last_month``. Intervals are contiguous
    from the customer's first paying month, its ``cohort``. ``previous_mrr`` is the MRR of the
    preceding interval.
    """
    segments = compute_interval_totals(
        get_paying_subscriptions(subscriptions),
        ["customer_id"],
        F.col("first_month"),
        F.col("last_month") + 1,
        mrr=F.col("worth"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("begin")
    return (
        segments.withColumn(
            "mrr", round_to_four_decimals(F.expr("IF(live > 0, mrr, 0D)"))
        )
        .select(
            "customer_id",
            "begin",
            "end",
            "mrr",
            F.lag("mrr", 1, 0.0).over(customer_window).alias("previous_mrr"),
            F.expr("min(IF(mrr > 0, begin, NULL))")
            .over(customer_window)
            .alias("cohort"),
        )
        .filter("cohort IS NOT NULL")
    )
