"""Anomaly detection for invoices and payments that pass validation.

Each record has a few deviation features, which are bucketed. A feature's surprisal is the negative
log of its empirical tail probability within the record's peer group, and the anomaly score is the
sum of these surprisals, in bits (based on Li et al., "ECOD: Unsupervised Outlier Detection Using
Empirical Cumulative Distribution Functions", 2022).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.functions.lifecycle import stop_date
from revtide.operators.ordered import with_range_partitioned_running_total
from revtide.operators.rows import union_all
from revtide.operators.skew import lookup, join_lookup_table, splittable_join
from revtide.sources.billing import BillingSource, Source
from revtide.sources.validation import has_invalid_enum_value, has_missing_value
from revtide.storage.scratch import materialize

# Each feature is a signed deviation from the expected value. Nulls are treated as 0.
INVOICE_FEATURES = {
    "percent_over_list_price": "100 * (amount_due - plan_price) / greatest(abs(plan_price), 1)",
    "percent_lines_over_total": "100 * (line_total - amount_due) / greatest(abs(amount_due), 1)",
    "extra_lines": "line_count - 1",
    "days_off_billing_day": """datediff(invoice_date, add_months(
        start_date, INT(rint(datediff(invoice_date, start_date) / 30.4375))))""",
    "days_after_stop": "greatest(datediff(invoice_date, stop_date), 0)",
}
PAYMENT_FEATURES = {
    "percent_over_invoice": """100 * (abs(amount_paid) - abs(amount_due))
        / greatest(abs(amount_due), 1)""",
    "days_after_invoice": "datediff(payment_date, invoice_date)",
    "extra_payments": "payment_count - 1",
}


def billing_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score and rank every invoice and payment that passes the declared assertions.

    Peer groups are defined by plan for invoices and by status for payments, with refunds in a
    separate group. ``main_reason`` is the highest-surprisal feature and ``deviation`` is its value.
    ``anomaly_rank`` is 1 for the most anomalous record of each type. Ties are broken by descending
    absolute deviation, and records tied on both share a rank.
    """
    billing = BillingSource(spark, source)
    ranking_actions = [
        partial(
            _rank_anomalies, _get_valid_invoices(billing), "invoice", INVOICE_FEATURES
        ),
        partial(
            _rank_anomalies, _get_valid_payments(billing), "payment", PAYMENT_FEATURES
        ),
    ]
    return union_all(run_concurrently(spark, ranking_actions))


def _get_valid_invoices(billing: BillingSource) -> DataFrame:
    plans_df = billing.staged("plans").withColumn(
        "peers", F.col("plan_id").cast("string")
    )
    subscriptions_df = (
        join_lookup_table(
            billing.current("subscriptions"), plans_df, ["plan_id"], "left"
        )
        .fillna({"peers": "unknown plan"})
        .withColumn("stop_date", stop_date())
    )
    totals_df = (
        billing.current("line_items")
        .groupBy("invoice_id")
        .agg(
            F.sum("balance_adjustment").alias("line_total"),
            F.count("*").alias("line_count"),
        )
    )
    valid_df = (
        billing.current("invoices")
        .dropna()
        .join(totals_df, "invoice_id", "left")
        .fillna(0)
    )
    return lookup(
        valid_df,
        subscriptions_df,
        ["subscription_id"],
        sample_from=billing.raw("invoices"),
    )


def _get_valid_payments(billing: BillingSource) -> DataFrame:
    staged_df = billing.staged("payments")
    is_valid = (
        ~has_missing_value("payments") & ~has_invalid_enum_value("payments")
    ).alias("valid")
    valid_df = (
        staged_df.select("*", is_valid)
        .drop("payment_method")
        .groupBy("payment_id")
        .agg(F.expr("any_value(struct(*)) AS payment"), F.expr("count(*) AS loads"))
        .filter("loads = 1 AND payment.valid")
        .select("payment.*")
    )
    payment_counts_df = staged_df.groupBy("invoice_id").agg(
        F.countDistinct("payment_id").alias("payment_count")
    )
    invoices_df = billing.current("invoices").join(payment_counts_df, "invoice_id")
    joined_df = lookup(valid_df, invoices_df, ["invoice_id"], sample_from=staged_df)
    return joined_df.withColumn(
        "peers", F.expr("IF(amount_paid < 0, 'refund', payment_status)")
    )


def _rank_anomalies(rows: DataFrame, kind: str, traits: dict[str, str]) -> DataFrame:
    deviation_exprs = (
        f"coalesce(round(DOUBLE({sql}), 2), 0) AS exact_{name}"
        for name, sql in traits.items()
    )
    deviations_df = rows.selectExpr(
        f"{kind}_id AS record_id", "peers", *deviation_exprs
    )
    bucketed_df = materialize(
        deviations_df.withColumns(
            {c: F.expr(_bucketize_sql(f"exact_{c}")) for c in traits}
        )
    )
    keys = ["peers", *traits]
    scores_df = materialize(
        _score_bucket_combinations(bucketed_df.groupBy(*keys).count(), list(traits))
    )
    when_clauses = " ".join(f"WHEN '{name}' THEN exact_{name}" for name in traits)
    scored_records_df = (
        join_lookup_table(bucketed_df, scores_df, keys)
        .withColumn("deviation", F.expr(f"CASE main_reason {when_clauses} END"))
        .withColumns(
            {"by_score": -F.col("anomaly_score"), "by_size": -F.abs("deviation")}
        )
    )
    sort_cols = ["by_score", "by_size"]
    cumulative_counts_df = with_range_partitioned_running_total(
        scored_records_df.groupBy(sort_cols).count(),
        [],
        sort_cols,
        F.col("count"),
        "through",
    )
    return splittable_join(
        scored_records_df, cumulative_counts_df, sort_cols
    ).selectExpr(
        f"'{kind}' AS record_type",
        "record_id",
        "anomaly_score",
        "through - count + 1 AS anomaly_rank",
        "main_reason",
        "deviation",
    )


def _bucketize_sql(value: str) -> str:
    """Return SQL that rounds a value towards 0 to a power of two, to limit cardinality."""
    return (
        f"IF(abs({value}) >= 1, signum({value}) * pow(2, floor(log2(abs({value})))), 0)"
    )


def _score_bucket_combinations(counts_df: DataFrame, traits: list[str]) -> DataFrame:
    """Score each observed bucket combination. Cardinality stays low regardless of record count."""
    stack_args = ", ".join(f"'{name}', {name}" for name in traits)
    row_count = F.sum("count")
    window = Window.partitionBy("peers", "trait")
    lower_tail = row_count.over(window.orderBy("band"))
    upper_tail = row_count.over(window.orderBy(F.desc("band")))
    return (
        counts_df.selectExpr(
            "*", f"stack({len(traits)}, {stack_args}) AS (trait, band)"
        )
        .withColumn(
            "surprise", F.log2(row_count.over(window) / F.least(lower_tail, upper_tail))
        )
        .groupBy("peers", *traits)
        .agg(
            F.expr("round(sum(surprise), 6) AS anomaly_score"),
            F.expr("max(struct(surprise, trait)).trait AS main_reason"),
        )
    )
