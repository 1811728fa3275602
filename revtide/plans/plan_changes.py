"""Plan migrations, subscription chains and lifetime value, using the latest row per id."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import month_index_from_date
from revtide.functions.money import monthly_price
from revtide.operators.graphs import find_roots
from revtide.operators.markov import solve_discounted_values
from revtide.operators.revenue import with_covered_months
from revtide.operators.skew import lookup
from revtide.operators.succession import find_plan_switches, with_predecessor
from revtide.sources.billing import BillingSource, Source
from revtide.storage.scratch import materialize


def plan_migration_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate switch counts, mean days to switch and MRR change for each pair of plans."""
    sub_plans = BillingSource(spark, source).current_subscription_plans()
    mrr_change = F.col("successor.monthly_price") - monthly_price(F.col("plan_price"))
    return (
        find_plan_switches(sub_plans, prefer_same_product=True)
        .groupBy(
            F.expr("plan_id AS from_plan_id"), F.expr("successor.plan_id AS to_plan_id")
        )
        .agg(
            F.expr("count(*) AS switches"),
            F.expr("count(DISTINCT customer_id) AS customers"),
            F.expr("avg(datediff(end_date, start_date)) AS mean_days"),
            F.sum(mrr_change).alias("mrr_change"),
        )
    )


def subscription_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Trace each subscription back through its plan changes to its root subscription."""
    billing = BillingSource(spark, source)
    linked_subs = materialize(
        with_predecessor(
            billing.current("subscriptions"), billing.raw("subscriptions")
        ).select("subscription_id", "predecessor_id", "plan_id", "start_date")
    )
    roots = linked_subs.filter("predecessor_id IS NULL").selectExpr(
        "subscription_id AS root_id",
        "plan_id AS root_plan_id",
        "start_date AS root_start_date",
    )
    edges = linked_subs.filter("predecessor_id IS NOT NULL").selectExpr(
        "subscription_id AS node", "predecessor_id AS parent"
    )
    node_roots = find_roots(edges).withColumnRenamed("root", "root_id")
    descendants = lookup(node_roots, roots, ["root_id"]).join(edges, "node")
    return descendants.selectExpr(
        "node AS subscription_id", "parent AS predecessor_id", *roots.columns, "depth"
    ).union(roots.selectExpr("root_id", "NULL", *roots.columns, "0"))


def plan_lifetime_value(
    spark: SparkSession,
    source: Source,
    as_of: date = AS_OF,
    monthly_discount: float = 0.99,
) -> DataFrame:
    """Estimate subscriber lifetime value per plan as expected discounted future revenue.

    Each past subscription-month is one observed Markov transition: stay, switch plans or churn.
    A plan's value is its monthly price plus the discounted expected value of the next state.
    """
    billing = BillingSource(spark, source)
    as_of_month = month_index_from_date(as_of)
    sub_plans = billing.current_subscription_plans()
    transition_counts = (
        with_covered_months(sub_plans, as_of)
        .filter(f"first_month < {as_of_month}")
        .groupBy("plan_id")
        .agg(
            F.expr(f"sum(least(last_month + 1, {as_of_month}) - first_month) AS moves"),
            F.expr(f"sum(least(last_month, {as_of_month}) - first_month) AS stays"),
        )
    )
    switches = (
        with_covered_months(
            find_plan_switches(sub_plans, prefer_same_product=False), as_of
        )
        .filter(f"last_month < {as_of_month}")
        .groupBy("plan_id", F.expr("successor.plan_id AS next_state"))
        .agg(F.expr("count(*) AS taken"))
    )
    self_transitions = transition_counts.selectExpr(
        "plan_id", "plan_id AS next_state", "stays AS taken"
    )
    transitions = materialize(
        billing.staged("plans")
        .join(transition_counts, "plan_id", "left")
        .join(switches.unionByName(self_transitions), "plan_id", "left")
        .select(
            F.col("plan_id").alias("state"),
            F.coalesce(monthly_price(F.col("plan_price")), F.lit(0.0)).alias("reward"),
            "next_state",
            F.expr("taken / moves AS probability"),
            F.expr("coalesce(moves, 0) AS moves"),
        )
    )
    return (
        solve_discounted_values(transitions, monthly_discount)
        .join(transitions.select("state", "moves").distinct(), "state")
        .selectExpr("state AS plan_id", "moves", "value AS lifetime_value")
    )
