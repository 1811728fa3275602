"""Uplift analysis of the effect of discounts on retention and revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.lifecycle import is_not_ended_by, stop_date
from revtide.operators.revenue import cash_per_invoice
from revtide.sources.billing import BillingSource, Source
from revtide.storage.scratch import materialize

STRATUM_KEYS = ["plan_id", "start_quarter"]
OUTCOMES = ("retention", "lifetime_days", "revenue", "given_away")
# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def discount_retention_uplift(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each discount's effect on retention and revenue, and whether it is profitable.

    Subscriptions that had the discount at signup are compared with those that had none at signup,
    stratified by plan and start quarter. Discounts granted later are only counted in
    ``later_grants``, because attributing outcomes to them would introduce survivorship bias.

    Each ``*_uplift`` is the mean difference per subscription up to ``as_of``, reported with its
    standard error. Outcomes are retention (not cancelled), lifetime in days, cash collected, and
    list price not invoiced. Revenue is net of the discount, so ``verdict`` uses revenue alone. The
    comparison is observational, so any remaining confounding is attributed to the discount.
    """
    billing = BillingSource(spark, source)
    stratum_stats_df = materialize(
        _with_signup_discounts(billing, _get_subscription_outcomes(billing, as_of))
        .groupBy("discount_id", *STRATUM_KEYS)
        .agg(
            F.count("*").alias("size"),
            *(F.avg(name).alias(name) for name in OUTCOMES),
            *(F.var_samp(name).alias(f"{name}_variance") for name in OUTCOMES),
        )
    )
    controls_df = stratum_stats_df.filter("discount_id IS NULL AND size > 1").select(
        *STRATUM_KEYS, F.struct("*").alias("control")
    )
    effects_df = (
        stratum_stats_df.filter("discount_id IS NOT NULL")
        .join(controls_df, STRATUM_KEYS)
        .groupBy("discount_id")
        .agg(
            F.sum("size").alias("subscriptions"),
            *(
                estimate
                for name in OUTCOMES
                for estimate in _estimate_treatment_effect(name)
            ),
        )
    )
    margin_of_error = f"{CONFIDENCE_Z_SCORE} * revenue_error"
    verdict_sql = f"""CASE WHEN subscriptions = 0 THEN 'no_evidence'
                       WHEN revenue_uplift > {margin_of_error} THEN 'pays_back'
                       WHEN revenue_uplift < -{margin_of_error} THEN 'loses_money'
                       ELSE 'inconclusive' END"""
    return (
        billing.staged("discounts")
        .select("discount_id", "discount_code")
        .join(effects_df, "discount_id", "left")
        .join(_count_excluded_grants(billing), "discount_id", "left")
        .fillna({"subscriptions": 0, "later_grants": 0})
        .withColumn("verdict", F.expr(verdict_sql))
    )


def _estimate_treatment_effect(outcome: str) -> list[Column]:
    """Return the mean difference across strata, weighted by treated count, and its standard error."""
    control_var = f"control.{outcome}_variance"
    treatment_var = f"coalesce({outcome}_variance, {control_var})"
    weighted_var = f"size * ({treatment_var} + {control_var} * size / control.size)"
    return [
        F.expr(
            f"sum(size * ({outcome} - control.{outcome})) / sum(size) AS {outcome}_uplift"
        ),
        F.expr(f"sqrt(sum({weighted_var})) / sum(size) AS {outcome}_error"),
    ]


def _get_subscription_outcomes(billing: BillingSource, as_of: date) -> DataFrame:
    cutoff = F.lit(as_of)
    cash_df = cash_per_invoice(
        billing.current("payments").filter(F.col("payment_date") <= cutoff)
    )
    invoice_totals_df = (
        billing.current("invoices")
        .filter(F.col("invoice_date") <= cutoff)
        .join(cash_df, "invoice_id", "left")
        .groupBy("subscription_id")
        .agg(
            F.count("amount_due").alias("invoices"),
            F.sum("amount_due").alias("invoiced"),
            F.sum("collected_amount").alias("received"),
        )
    )
    is_retained = is_not_ended_by(cutoff) | ~F.col("status").eqNullSafe("cancelled")
    return (
        billing.current_subscription_plans()
        .withColumn(
            "lifetime_days", F.datediff(F.least(stop_date(), cutoff), "start_date")
        )
        .filter("plan_price > 0 AND lifetime_days >= 0")
        .join(invoice_totals_df, "subscription_id", "left")
        .withColumns(
            {
                "start_quarter": F.trunc("start_date", "quarter"),
                "retention": is_retained.cast("double"),
                "revenue": F.expr("coalesce(received, 0D)"),
                "given_away": F.expr("coalesce(invoices * plan_price - invoiced, 0D)"),
            }
        )
    )


def _count_excluded_grants(billing: BillingSource) -> DataFrame:
    """Count each discount's post-signup grants (``later_grants``), which are not evaluated."""
    start_dates_df = billing.current("subscriptions").select(
        "subscription_id", "start_date"
    )
    grants_df = billing.current_joined(
        "subscription_discounts", start_dates_df, "subscription_id"
    )
    later_grant_count = F.expr("count_if(applied_date > start_date) AS later_grants")
    return grants_df.groupBy("discount_id").agg(later_grant_count)


def _with_signup_discounts(
    billing: BillingSource, subscriptions_df: DataFrame
) -> DataFrame:
    """Return one row per subscription and signup discount, with a null discount if it had none."""
    grants_df = (
        billing.current("subscription_discounts")
        .groupBy("subscription_id", "discount_id")
        .agg(F.min("applied_date").alias("applied_date"))
        .withColumnRenamed("subscription_id", "holder")
    )
    join_condition = F.expr("holder = subscription_id AND applied_date <= start_date")
    return subscriptions_df.join(grants_df, join_condition, "left")
