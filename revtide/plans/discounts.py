"""Discount costs, eligibility and pricing audits, using the latest record for each id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.functions.conditions import explode_matching_labels, sum_where
from revtide.operators.intervals import OPEN_END_SENTINEL, find_overlapping_intervals
from revtide.operators.rows import union_all
from revtide.operators.skew import join_lookup_table, splittable_join
from revtide.sources.billing import BillingSource, Source

GRANT_KEYS = ["subscription_id", "discount_id"]
COST_PER_USE = """
    CASE WHEN discount_value IS NULL OR plan_price IS NULL THEN 0D
         WHEN discount_type = 'percentage' THEN discount_value * plan_price / 100
         WHEN discount_type = 'fixed' THEN least(discount_value, plan_price)
         ELSE 0D END"""
PRICE_TOLERANCE = 0.01


def discount_eligibility_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List discount grants that violate date, plan or product rules, or overlap another grant."""
    billing = BillingSource(spark, source)
    subscription_plans = join_lookup_table(
        billing.current("subscriptions"), billing.staged("plans"), ["plan_id"], "left"
    ).selectExpr(
        "subscription_id",
        "plan_id AS held_plan",
        "product_id AS held_product",
        "true AS held",
    )
    grants = billing.current_joined(
        "subscription_discounts", subscription_plans, "subscription_id", "left"
    )
    discounts = billing.staged("discounts").withColumn("offered", F.lit(True))
    rules = {
        "unknown_subscription": F.expr("held IS NULL"),
        "unknown_discount": F.expr("offered IS NULL"),
        "outside_validity": F.expr(
            "applied_date < discount_valid_from OR applied_date > discount_valid_to"
        ),
        "wrong_plan": F.expr("plan_id != held_plan"),
        "wrong_product": F.expr("product_id != held_product"),
        "expiry_before_applied": F.expr("expiry_date < applied_date"),
    }
    grant_id = F.col("subscription_discount_id").alias("sub_discount_id")
    ineligible_grants = join_lookup_table(
        grants, discounts, ["discount_id"], "left"
    ).select(grant_id, explode_matching_labels(rules).alias("rule"), *GRANT_KEYS)
    stacked_grants = find_overlapping_intervals(
        billing.current("subscription_discounts"),
        ["subscription_id"],
        F.unix_date("applied_date"),
        F.unix_date("expiry_date") + 1,
    ).select(grant_id, F.lit("stacked").alias("rule"), *GRANT_KEYS)
    return ineligible_grants.unionByName(stacked_grants)


def discount_code_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of each discount code per invoice month, based on list prices.

    A recurring grant applies to every invoice in its period, a one-off grant only to the first.
    Stacked grants are counted separately, and eligibility is not checked.
    """
    billing = BillingSource(spark, source)
    monthly_uses = (
        _count_daily_discount_uses(billing)
        .groupBy(*GRANT_KEYS, F.trunc("invoice_date", "month").alias("invoice_month"))
        .agg(F.expr("sum(on_each * invoices + on_first) AS uses"))
    )
    prices = billing.current_subscription_plans().select(
        "subscription_id", "plan_price"
    )
    return (
        join_lookup_table(
            monthly_uses.join(prices, "subscription_id"),
            billing.staged("discounts"),
            ["discount_id"],
        )
        .groupBy("discount_id", "invoice_month", "discount_code")
        .agg(
            F.expr("sum(uses) AS uses"),
            F.expr("count(*) AS subscription_count"),
            F.expr(f"sum(uses * {COST_PER_USE}) AS cost"),
        )
    )


def invoice_price_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List invoices whose line items do not match their plan price and discount grants.

    Charge lines should sum to the plan price, and discount lines to the value of the applicable
    grants, capped at that price. The tolerance is one cent. ``overbilled`` is negative when the
    customer was underbilled. Invoices without a date, line items or a priced plan cannot be
    validated and are skipped.
    """
    billing = BillingSource(spark, source)
    prices = billing.current_subscription_plans().select(
        "subscription_id", "plan_id", "plan_price"
    )
    daily_uses = _count_daily_discount_uses(billing).join(prices, "subscription_id")
    expected_discounts = (
        join_lookup_table(
            daily_uses, billing.staged("discounts").drop("plan_id"), ["discount_id"]
        )
        .groupBy("subscription_id", "invoice_date", "first_invoice")
        .agg(
            *(
                F.expr(f"sum({name} * {COST_PER_USE}) AS {name}")
                for name in ("on_each", "on_first")
            )
        )
    )
    line_type = F.col("line_type")
    amount = F.col("balance_adjustment")
    line_totals = (
        billing.current("line_items")
        .groupBy("invoice_id")
        .agg(
            sum_where(line_type == "charge", amount).alias("charged"),
            sum_where(line_type == "discount", -amount).alias("discount_given"),
        )
    )
    invoices = (
        billing.current("invoices")
        .dropna(subset=["invoice_date"])
        .join(line_totals, "invoice_id")
    )
    priced_invoices = splittable_join(invoices, prices.dropna(), ["subscription_id"])
    discount_expr = "coalesce(on_each + IF(invoice_id = first_invoice, on_first, 0), 0)"

    def build_mismatch_expr(actual: str, expected: str) -> str:
        return f"round(abs({actual} - {expected}), 6) > {PRICE_TOLERANCE}D"

    return (
        splittable_join(
            priced_invoices,
            expected_discounts,
            ["subscription_id", "invoice_date"],
            "left",
        )
        .withColumn("discount_due", F.expr(f"least({discount_expr}, plan_price)"))
        .selectExpr(
            *("invoice_id", "subscription_id", "plan_id", "plan_price"),
            *("charged", "discount_due", "discount_given"),
            f"{build_mismatch_expr('charged', 'plan_price')} AS wrong_price",
            f"{build_mismatch_expr('discount_given', 'discount_due')} AS wrong_discount",
            "charged - discount_given - (plan_price - discount_due) AS overbilled",
        )
        .filter("wrong_price OR wrong_discount")
    )


def _count_daily_discount_uses(billing: BillingSource) -> DataFrame:
    """Count grant-invoice pairs per subscription, discount and day without materializing them.

    ``on_each`` counts grants that apply to all of the day's ``invoices``, and ``on_first`` those
    that apply only to ``first_invoice``. Each subscription-discount pair is scanned in descending
    date order. Recurring grants increment a running total on their last day and decrement it the
    day before their first; a one-off grant matches the first invoice day on or after its start.
    """
    periods = _build_grant_periods(billing)
    invoice_days = (
        billing.current("invoices")
        .filter("invoice_date IS NOT NULL")
        .groupBy("subscription_id", F.unix_date("invoice_date").alias("day"))
        .agg(F.count("*").alias("invoices"), F.min("invoice_id").alias("first_invoice"))
        .join(periods.select(*GRANT_KEYS).distinct(), "subscription_id")
    )
    recurring_deltas = periods.filter("recurs").selectExpr(
        *GRANT_KEYS,
        "stack(2, last_day, grants, first_day - 1, -grants) AS (day, change)",
    )
    one_off_grants = periods.filter("NOT recurs").selectExpr(
        *GRANT_KEYS, "first_day AS day", "last_day", "grants"
    )
    day_desc_window = Window.partitionBy(*GRANT_KEYS).orderBy(F.desc("day"))
    timeline = union_all([invoice_days, recurring_deltas, one_off_grants]).withColumns(
        {
            "level": F.sum("change").over(day_desc_window),
            "invoice_day": F.expr("min(IF(invoices > 0, day, NULL))").over(
                day_desc_window
            ),
        }
    )
    return (
        timeline.groupBy(
            *GRANT_KEYS, F.date_from_unix_date("invoice_day").alias("invoice_date")
        )
        .agg(
            *(F.max(name).alias(name) for name in ("invoices", "first_invoice")),
            sum_where(F.expr("invoices > 0"), "level").alias("on_each"),
            sum_where(F.expr("invoice_day <= last_day"), "grants").alias("on_first"),
        )
        .filter("on_each + on_first > 0")
    )


def _build_grant_periods(billing: BillingSource) -> DataFrame:
    """Count grants per subscription, known discount and period, and flag recurring discounts."""
    periods = (
        billing.current("subscription_discounts")
        .groupBy(
            *GRANT_KEYS,
            F.expr("unix_date(applied_date) AS first_day"),
            F.expr(
                f"coalesce(unix_date(expiry_date), {OPEN_END_SENTINEL}) AS last_day"
            ),
        )
        .agg(F.count("*").alias("grants"))
        .filter("first_day <= last_day")
    )
    recurrence_flags = billing.staged("discounts").selectExpr(
        "discount_id", "is_recurring IS TRUE AS recurs"
    )
    return join_lookup_table(periods, recurrence_flags, ["discount_id"])
