"""Audits for data quality issues that the declared assertions miss.

All audits use the latest record for each id.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.conditions import explode_matching_labels, first_matching_label
from revtide.functions.lifecycle import ended_by_plan_change
from revtide.functions.money import to_cents
from revtide.operators.ordered import with_range_partitioned_running_total
from revtide.operators.rows import spread
from revtide.operators.schedule import bills_due, with_billing_period
from revtide.operators.sizing import repartition_and_aggregate, estimate_num_partitions
from revtide.operators.skew import lookup, join_lookup_table
from revtide.sources.billing import BillingSource, Source


def check_subscription_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """List subscriptions whose plan, dates or status distort MRR, one row per rule violation."""
    billing = BillingSource(spark, source)
    subscriptions = billing.current("subscriptions")
    start_counts = subscriptions.groupBy(
        "customer_id", F.col("start_date").alias("end_date")
    ).agg(F.count("*").alias("starts"))
    raw_df = billing.raw("subscriptions")
    joined_df = lookup(
        subscriptions, start_counts, ["customer_id", "end_date"], "left", raw_df
    )
    # A subscription that starts and ends on the same day matches itself, so exclude that match.
    no_successor = F.expr("coalesce(starts, 0) <= IF(start_date = end_date, 1, 0)")
    rules = {
        "unknown_plan": F.expr("plan_id IS NOT NULL AND known_plan IS NULL"),
        "end_before_start": F.expr("end_date < start_date"),
        "cancel_before_start": F.expr("cancel_date < start_date"),
        "cancel_after_end": F.expr("cancel_date > end_date"),
        "cancelled_without_date": F.expr(
            "status = 'cancelled' AND cancel_date IS NULL"
        ),
        "cancel_date_not_cancelled": F.expr(
            "status != 'cancelled' AND cancel_date IS NOT NULL"
        ),
        "switch_without_successor": ended_by_plan_change() & no_successor,
    }
    plans = billing.staged("plans").selectExpr("plan_id", "true AS known_plan")
    return join_lookup_table(joined_df, plans, ["plan_id"], "left").select(
        "subscription_id", explode_matching_labels(rules).alias("rule"), "customer_id"
    )


def invoice_line_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """List invoices with missing line items or mismatched totals, and orphaned line items."""
    billing = BillingSource(spark, source)
    invoices = billing.current("invoices").withColumn(
        "due_cents", to_cents("amount_due")
    )
    line_totals = (
        billing.current("line_items")
        .filter("invoice_id IS NOT NULL")
        .groupBy("invoice_id")
        .agg(
            F.sum(to_cents("balance_adjustment")).alias("line_cents"),
            F.count("*").alias("line_count"),
        )
    )
    issues = {
        "no_lines": F.expr("line_count IS NULL"),
        "no_invoice": F.expr("due_cents IS NULL"),
        "mismatch": F.expr("due_cents != line_cents"),
    }
    return (
        invoices.join(line_totals, "invoice_id", "full")
        .withColumn("issue", first_matching_label(issues))
        .filter("issue IS NOT NULL")
        .select("invoice_id", "issue", "due_cents", "line_cents", "line_count")
        .fillna(0)
        .withColumn("difference_cents", F.expr("due_cents - line_cents"))
    )


def billing_gaps(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """List subscription months where the actual and expected invoice counts differ.

    An invoice is expected on the start date, then every month or year until the subscription ends.
    """
    billing = BillingSource(spark, source)
    keys = ["subscription_id"]
    raw_invoices = billing.raw("invoices")
    tasks = estimate_num_partitions(raw_invoices, billing.raw("subscriptions"))
    schedules = spread(
        with_billing_period(billing.current_subscription_plans()), keys, tasks
    )
    expected_invoices = bills_due(schedules, through=as_of).selectExpr(
        "subscription_id", "due_date AS day", "true AS is_due"
    )
    actual_invoices = billing.current("invoices", tasks).selectExpr(
        "subscription_id", "invoice_date AS day", "false AS is_due"
    )

    def find_mismatches(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(
                "subscription_id", F.trunc("day", "month").alias("billing_month")
            )
            .agg(
                F.expr("count_if(is_due) AS bills_due"),
                F.expr("count_if(NOT is_due) AS invoices_found"),
            )
            .filter("bills_due != invoices_found")
        )

    events = expected_invoices.unionByName(actual_invoices).filter(
        F.col("day") <= as_of
    )
    gaps = repartition_and_aggregate(
        events, keys, find_mismatches, tasks, sample_from=raw_invoices
    )
    return gaps.join(schedules, "subscription_id").selectExpr(
        "subscription_id",
        "billing_month",
        "plan_id",
        "plan_price",
        "bills_due",
        "invoices_found",
        """CASE WHEN invoices_found = 0 THEN 'unbilled'
                WHEN bills_due = 0 THEN 'unexpected'
                ELSE 'repeated' END AS issue""",
    )


def invoice_audit_sample(
    spark: SparkSession, source: Source, interval_cents: int = 200_000
) -> DataFrame:
    """Draw a deterministic monetary-unit sample of invoices, weighted by amount.

    Positive invoice amounts are accumulated in id order. Selection points start at half an interval
    and repeat every interval. An invoice is selected if its range of the running total contains one.
    """
    invoices = (
        BillingSource(spark, source)
        .current("invoices")
        .withColumn("due_cents", to_cents("amount_due"))
        .filter("due_cents > 0")
        .select("invoice_id", "subscription_id", "invoice_date", "due_cents")
    )
    running_totals = with_range_partitioned_running_total(
        invoices, [], ["invoice_id"], F.col("due_cents"), "running_cents"
    )

    def count_points_sql(total_sql: str) -> str:
        return f"({total_sql} + {interval_cents // 2}) DIV {interval_cents}"

    hits_sql = f"{count_points_sql('running_cents')} - {count_points_sql('running_cents - due_cents')}"
    return running_totals.withColumn("marks", F.expr(hits_sql)).filter("marks > 0")
