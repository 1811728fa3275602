"""Expected discounted reward for each state of a Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.operators.skew import splittable_join
from revtide.storage.tables import create_scratch_table

TOLERANCE = 1e-12


def solve_discounted_values(transitions: DataFrame, discount: float) -> DataFrame:
    """Solve ``value = reward + discount * expected value of the next state`` for each ``state``.

    ``transitions`` has state, reward, next_state and probability columns, with at least one row
    per state. Any probability mass not assigned to a next state exits the chain.

    The working table holds the discounted n-step transition probabilities and, in rows with a null
    ``next_state``, the reward accumulated over those steps. Each self-join doubles n, so a
    discount of 0.99 takes twelve iterations regardless of the size of the chain.
    """
    if not 0 <= discount < 1:
        raise ValueError(
            f"the discount factor must be at least 0 and below 1: {discount}"
        )
    rewards = transitions.groupBy("state").agg(F.max("reward").alias("weight"))
    discounted_transitions = transitions.dropna(subset=["next_state"]).select(
        "state", "next_state", (discount * F.col("probability")).alias("weight")
    )
    n_step_weights = discounted_transitions.unionByName(
        rewards, allowMissingColumns=True
    )
    scratch_table = create_scratch_table(transitions.sparkSession)
    n_step_discount = discount
    while n_step_discount > TOLERANCE:
        left_weights = n_step_weights.selectExpr(
            "state", "next_state AS via", "weight AS chance"
        )
        joined = splittable_join(
            left_weights, n_step_weights.withColumnRenamed("state", "via"), ["via"]
        )
        n_step_weights = scratch_table.replace(
            joined.selectExpr("state", "next_state", "chance * weight AS weight")
            .union(n_step_weights.filter("next_state IS NULL"))
            .groupBy("state", "next_state")
            .agg(F.sum("weight").alias("weight"))
        ).read()
        n_step_discount *= n_step_discount
    return n_step_weights.filter("next_state IS NULL").selectExpr(
        "state", "weight AS value"
    )
