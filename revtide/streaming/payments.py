"""Streaming jobs that process payment attempts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.functions.conditions import first_matching_label
from revtide.sources.billing import Folders
from revtide.sources.schemas import get_schema_ddl
from revtide.sources.validation import get_rejection_rules
from revtide.storage.scratch import cached
from revtide.storage.tables import Warehouse
from revtide.streaming.runner import (
    is_batch_applied,
    open_stream,
    run_distinct_stream,
    run_stream,
    upsert_latest,
    with_additions,
)

FAILURE_WINDOW_DAYS = 7
RETRY_GAP_DAYS = 7


def stream_payment_ingest(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Validate incoming payments and upsert the latest valid row for each payment.

    Invalid rows go to ``payment_quarantine`` with a rejection reason and never replace a valid row.
    """
    warehouse = Warehouse(spark, target)
    valid_table = warehouse.keyed_table(
        "valid_payments", "payment_id", get_schema_ddl("payments")
    )
    quarantine_table = warehouse.table("payment_quarantine", partition_by="batch_id")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        valid_df = batch.filter("reason IS NULL").drop("reason")
        invalid_df = batch.filter("reason IS NOT NULL").withColumn(
            "batch_id", F.lit(batch_id)
        )
        write_quarantine = partial(quarantine_table.replace, invalid_df, [batch_id])
        run_concurrently(
            spark, [partial(upsert_latest, valid_table, valid_df), write_quarantine]
        )

    payments = open_stream(warehouse, source, "payments")
    labeled_df = payments.withColumn(
        "reason", first_matching_label(get_rejection_rules("payments"))
    )
    run_stream(labeled_df, warehouse, "payment_ingest", apply_batch)
    return valid_table.read()


def stream_payment_failure_rate(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Maintain the failure rate per payment method over seven-day windows that slide daily.

    An attempt that is reloaded unchanged is counted only once.
    """
    warehouse = Warehouse(spark, target)
    rates_table = warehouse.table(
        "payment_failure_rate",
        "window_start date, payment_method string, attempts bigint, failures bigint, "
        "failure_rate double",
    )

    def apply_batch(attempts: DataFrame, batch_id: int) -> None:
        if is_batch_applied(rates_table, batch_id):
            return
        counts = with_additions(
            rates_table.read().drop("failure_rate"),
            _count_attempts_by_window(attempts),
            ["window_start", "payment_method"],
        )
        failure_rates = counts.withColumn("failure_rate", F.expr("failures / attempts"))
        rates_table.replace(failure_rates, batch_id=batch_id)

    attempts = (
        open_stream(warehouse, source, "payments")
        .filter("payment_date IS NOT NULL AND payment_status IN ('success', 'failed')")
        .selectExpr(
            "payment_id",
            "payment_date",
            "payment_method",
            "payment_status = 'failed' AS failed",
        )
    )
    run_distinct_stream(attempts, warehouse, "payment_failure_rate", apply_batch)
    return rates_table.read()


def stream_retry_sessions(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Sessionize each invoice's failed payments, allowing at most a week between failures.

    A late-arriving failure can extend a session or merge two sessions.
    """
    warehouse = Warehouse(spark, target)
    sessions_table = warehouse.keyed_table(
        "retry_sessions",
        "invoice_id",
        "invoice_id bigint, first_date date, last_date date, failures bigint",
    )

    def apply_batch(failures: DataFrame, batch_id: int) -> None:
        if is_batch_applied(sessions_table, batch_id):
            return
        daily_spans = failures.groupBy(
            "invoice_id", F.col("payment_date").alias("first_date")
        ).agg(F.max("payment_date").alias("last_date"), F.count("*").alias("failures"))
        with cached(daily_spans):
            sessions_table.merge(
                daily_spans,
                lambda df: _merge_failure_spans(df.unionByName(daily_spans)),
                batch_id=batch_id,
            )

    failures = (
        open_stream(warehouse, source, "payments")
        .filter("payment_status = 'failed'")
        .select("payment_id", "invoice_id", "payment_date")
        .dropna()
    )
    run_distinct_stream(failures, warehouse, "retry_sessions", apply_batch)
    return sessions_table.read()


def _count_attempts_by_window(attempts: DataFrame) -> DataFrame:
    """Assign daily counts to sliding windows, pre-aggregating to avoid exploding every attempt."""
    return (
        attempts.groupBy("payment_date", "payment_method")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        .withColumn(
            "offset", F.expr(f"explode(sequence(0, {FAILURE_WINDOW_DAYS - 1}))")
        )
        .withColumn("window_start", F.date_sub("payment_date", "offset"))
        .drop("payment_date", "offset")
    )


def _merge_failure_spans(spans: DataFrame) -> DataFrame:
    """Merge each invoice's failure spans that overlap or fall within the retry gap.

    An invoice has at most one stored and one new span per day, regardless of its payment count.
    """
    window = Window.partitionBy("invoice_id").orderBy("first_date", "last_date")
    prev_max_date = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = F.expr(
        f"IF(datediff(first_date, reached) <= {RETRY_GAP_DAYS}, NULL, first_date)"
    )
    return (
        spans.withColumn("reached", prev_max_date)
        .withColumn("opened", F.max(session_start).over(window))
        .groupBy("invoice_id", F.col("opened").alias("first_date"))
        .agg(F.max("last_date").alias("last_date"), F.sum("failures").alias("failures"))
    )
