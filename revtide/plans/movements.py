"""MRR movement events and the monthly waterfall by plan.

Uses all subscription rows on a known plan, without deduplication. Returning customers are
classified as new; ``customer_mrr_waterfall`` reports reactivation separately.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.operators.movements import (
    PriceBasis,
    build_churn_events,
    classify_movements,
    build_movement_waterfall,
    build_start_events,
)
from revtide.operators.rows import OCCURRENCES, expand_occurrences
from revtide.sources.billing import BillingSource, Source
from revtide.storage.tables import Warehouse


def movement_events(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write one row per new, churn, expansion or contraction event."""
    events = classify_movements(
        BillingSource(spark, source).staged_subscription_plans()
    )
    return Warehouse(spark, target).store("movement_events", expand_occurrences(events))


def movement_events_normalized(spark: SparkSession, source: Source) -> DataFrame:
    """Return movement events, comparing plans on normalized monthly prices."""
    sub_plans = BillingSource(spark, source).staged_subscription_plans()
    return expand_occurrences(classify_movements(sub_plans, PriceBasis.MONTHLY))


def new_mrr(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscriptions with no predecessor, at their monthly price in their start month."""
    return _get_start_events(BillingSource(spark, source), "new_mrr").drop(OCCURRENCES)


def churned_mrr(spark: SparkSession, source: Source) -> DataFrame:
    """Return cancelled subscriptions, at their monthly price in the cancellation month."""
    return build_churn_events(
        BillingSource(spark, source).staged_subscription_plans()
    ).drop(OCCURRENCES)


def expansion_mrr(spark: SparkSession, source: Source) -> DataFrame:
    """Return upgrades to a higher-priced plan, attributing the price increase to the new plan."""
    return expand_occurrences(
        _get_start_events(BillingSource(spark, source), "expansion_mrr")
    )


def contraction_mrr(spark: SparkSession, source: Source) -> DataFrame:
    """Return downgrades to a lower-priced plan, attributing the price decrease to the new plan."""
    return expand_occurrences(
        _get_start_events(BillingSource(spark, source), "contraction_mrr")
    )


def mrr_movements_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the movement events and the monthly MRR waterfall by plan derived from them.

    ``movement_event_counts`` stores identical events as one row with an ``occurrences`` count.
    """
    warehouse = Warehouse(spark, target)
    event_counts = classify_movements(
        BillingSource(spark, source).staged_subscription_plans()
    )
    events = warehouse.store("movement_event_counts", event_counts)
    return warehouse.store("mrr_movements_mart", build_movement_waterfall(events))


def mrr_movements_normalized(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the MRR waterfall, comparing plans on normalized monthly prices.

    Switching from 30 a month to 480 a year adds 10 of MRR. Plans without a price contribute 0.
    """
    sub_plans = BillingSource(spark, source).staged_subscription_plans()
    events = classify_movements(sub_plans, PriceBasis.MONTHLY).fillna(
        {"movement_amount": 0.0}
    )
    return Warehouse(spark, target).store(
        "mrr_movements_normalized", build_movement_waterfall(events)
    )


def _get_start_events(billing: BillingSource, movement_type: str) -> DataFrame:
    events = build_start_events(billing.staged_subscription_plans())
    return events.filter(F.col("movement_type") == movement_type)
