"""MRR movements: new business, churn, and expansion or contraction from plan changes."""

from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtide.functions.conditions import first_matching_label
from revtide.functions.lifecycle import ended_by_plan_change
from revtide.functions.money import monthly_price
from revtide.operators.rows import OCCURRENCES, get_occurrences
from revtide.operators.sizing import repartition_and_aggregate, estimate_num_partitions
from revtide.operators.skew import lookup

MOVEMENT_TYPES = ("new_mrr", "churned_mrr", "expansion_mrr", "contraction_mrr")


class PriceBasis(StrEnum):
    """How the old and new prices are compared in a plan change."""

    LIST = "list"
    """Compare raw list prices, then divide the difference by 12 if the new plan is yearly."""

    MONTHLY = "monthly"
    """Convert both prices to monthly first, so billing cadence changes are measured accurately."""


def classify_movements(
    sub_plans: DataFrame, price_basis: PriceBasis = PriceBasis.LIST
) -> DataFrame:
    """Convert subscriptions to MRR movement events, each with an ``occurrences`` count."""
    return build_start_events(sub_plans, price_basis).unionByName(
        build_churn_events(sub_plans)
    )


def build_start_events(
    sub_plans: DataFrame, price_basis: PriceBasis = PriceBasis.LIST
) -> DataFrame:
    """Build new, expansion and contraction events, dated in each subscription's start month.

    A subscription's predecessors are the same customer's subscriptions that end on its start date.
    With no predecessor it is new. Otherwise each cheaper upgraded predecessor counts as an
    expansion, and each more expensive downgraded one as a contraction. Predecessors are
    pre-aggregated by status and price rather than joined pairwise, so each subscription produces
    only a few rows even if its customer has thousands of changes in a day.
    """
    use_list_price = PriceBasis(price_basis) is PriceBasis.LIST
    monthly_plan_price = monthly_price(F.col("plan_price"))
    price = F.col("plan_price") if use_list_price else monthly_plan_price

    def count_predecessors(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            "customer_id",
            F.col("end_date").alias("start_date"),
            F.when(ended_by_plan_change(), F.col("status")).alias("old_status"),
            F.when(ended_by_plan_change(), price).alias("old_price"),
        )
        return grouped.agg(F.sum(get_occurrences(df)).alias("predecessors"))

    is_aggregated = OCCURRENCES in sub_plans.columns
    num_partitions = None if is_aggregated else estimate_num_partitions(sub_plans)
    ended_subscriptions = sub_plans.dropna(subset=["customer_id", "end_date"])
    predecessors = repartition_and_aggregate(
        ended_subscriptions, ["customer_id"], count_predecessors, num_partitions
    )
    is_new = F.col("predecessors").isNull()
    price_delta = price - F.col("old_price")
    movement_type = first_matching_label(
        {
            "new_mrr": is_new,
            "expansion_mrr": F.expr("old_status = 'upgraded'") & (price_delta > 0),
            "contraction_mrr": F.expr("old_status = 'downgraded'") & (price_delta < 0),
        }
    )
    abs_mrr_delta = (
        monthly_price(F.abs(price_delta)) if use_list_price else F.abs(price_delta)
    )
    # Pre-aggregated input has few rows per customer and day, so the join needs no skew handling.
    join_fn = DataFrame.join if is_aggregated else partial(lookup, tasks=num_partitions)
    start_events = _select_events(
        join_fn(sub_plans, predecessors, ["customer_id", "start_date"], "left"),
        day="start_date",
        movement_type=movement_type,
        amount=F.when(is_new, monthly_plan_price).otherwise(abs_mrr_delta),
        occurrences=get_occurrences(sub_plans) * F.expr("coalesce(predecessors, 1L)"),
    )
    return start_events.filter("movement_type IS NOT NULL")


def build_churn_events(sub_plans: DataFrame) -> DataFrame:
    """Build one event per cancellation, for the full monthly price in the cancellation month."""
    return _select_events(
        sub_plans.filter("status = 'cancelled'"),
        day="cancel_date",
        movement_type=F.lit("churned_mrr"),
        amount=monthly_price(F.col("plan_price")),
        occurrences=get_occurrences(sub_plans),
    )


def build_movement_waterfall(events: DataFrame) -> DataFrame:
    """Aggregate events by month and plan, with one column per movement type plus the net movement.

    A type's column is null only if every event in the group is of that type and has a null amount.
    """
    weighted_amount = f"movement_amount * {OCCURRENCES}"
    agg_exprs = (
        f"sum(IF(movement_type = '{t}', {weighted_amount}, 0D)) AS {t}"
        for t in MOVEMENT_TYPES
    )
    return (
        events.withColumn(OCCURRENCES, get_occurrences(events))
        .groupBy("billing_month", "product_id", "plan_id", "billing_type")
        .agg(*map(F.expr, agg_exprs))
        .withColumn(
            "net_mrr_movement",
            F.expr("new_mrr + expansion_mrr - churned_mrr - contraction_mrr"),
        )
    )


def _select_events(
    df: DataFrame, day: str, movement_type: Column, amount: Column, occurrences: Column
) -> DataFrame:
    return df.select(
        "customer_id",
        "subscription_id",
        "plan_id",
        F.trunc(day, "month").alias("billing_month"),
        "product_id",
        "plan_name",
        "billing_type",
        movement_type.alias("movement_type"),
        amount.alias("movement_amount"),
        occurrences.alias(OCCURRENCES),
    )
