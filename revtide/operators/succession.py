"""Link subscriptions that ended in a plan change to their successors.

There is no foreign key, so the link is inferred: the same customer starts one subscription on the
day another ends. Candidates are pruned before the join to avoid a many-to-many fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.functions.lifecycle import ended_by_plan_change
from revtide.functions.money import monthly_price
from revtide.operators.rows import top_n_per_key
from revtide.operators.skew import lookup


def find_plan_switches(sub_plans: DataFrame, prefer_same_product: bool) -> DataFrame:
    """Return upgraded and downgraded subscriptions that have a ``successor``.

    The successor is a struct of subscription_id, plan_id, product_id and monthly_price. The
    candidate with the lowest id is chosen; ``prefer_same_product`` ranks same-product ones first.
    """
    # Keep two per product because the first may be the ending subscription itself.
    candidates = top_n_per_key(
        sub_plans.dropna(subset=["customer_id", "start_date"]),
        ["customer_id", "start_date", "product_id"],
        ["subscription_id"],
        2,
    )
    price = monthly_price(F.col("plan_price")).alias("monthly_price")
    candidate_struct = F.struct("subscription_id", "plan_id", "product_id", price)
    candidate_lists = candidates.groupBy(
        "customer_id", F.col("start_date").alias("end_date")
    ).agg(F.sort_array(F.collect_list(candidate_struct)).alias("starters"))
    ranked_sql = "filter(starters, s -> s.subscription_id != subscription_id)"
    if prefer_same_product:
        ranked_sql = f"concat(filter({ranked_sql}, s -> s.product_id = product_id), {ranked_sql})"
    return (
        lookup(
            sub_plans.filter(ended_by_plan_change()),
            candidate_lists,
            ["customer_id", "end_date"],
        )
        .withColumn("successor", F.expr(f"get({ranked_sql}, 0)"))
        .filter("successor IS NOT NULL")
        .drop("starters")
    )


def with_predecessor(
    subscriptions: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add ``predecessor_id``, the subscription that each one replaced.

    This is the lowest id among the customer's earlier subscriptions that ended in a plan change
    on this subscription's start date.
    """
    predecessors = (
        subscriptions.filter(ended_by_plan_change())
        .filter("start_date < end_date")
        .groupBy("customer_id", F.col("end_date").alias("start_date"))
        .agg(F.min("subscription_id").alias("predecessor_id"))
    )
    return lookup(
        subscriptions, predecessors, ["customer_id", "start_date"], "left", sample_from
    )
