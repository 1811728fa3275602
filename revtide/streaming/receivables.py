"""Reconcile the invoice and payment streams to find unpaid invoices."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.defaults import AS_OF
from revtide.functions.payments import (
    PAYMENT_TERM_DAYS,
    is_successful_positive_payment,
    is_within_payment_term,
)
from revtide.operators.rows import OCCURRENCES, union_all
from revtide.sources.billing import Folders
from revtide.storage.tables import COMPACT_CODEC, Warehouse
from revtide.streaming.runner import (
    merge_counts_idempotently,
    open_stream,
    run_stream,
    upsert_latest,
    upsert_with_changes,
)

INVOICE_SCHEMA = (
    "invoice_id bigint, subscription_id bigint, invoice_date date, total_due double"
)
OUTCOME_SCHEMA = "invoice_id bigint, paid_on date, failed_on date"
ATTEMPT_SCHEMA = f"payment_id bigint, {OUTCOME_SCHEMA}"
LOADED_AT_FIELD = "loaded_at timestamp_ntz"


def stream_unpaid_invoices(
    spark: SparkSession, source: Folders, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Maintain a table of invoices that received no payment within thirty days.

    Both streams are upserted into tables of latest rows, payments are also counted per invoice and
    day, and the invoices affected by a batch are re-evaluated from those counts. As a result, a
    payment may arrive before its invoice, a late-arriving payment retracts an entry, and a reversed
    payment restores it. A stream-stream join could not handle the last two cases.
    """
    warehouse = Warehouse(spark, target, COMPACT_CODEC)
    invoices_table = warehouse.keyed_table(
        "state/invoices", "invoice_id", f"{INVOICE_SCHEMA}, {LOADED_AT_FIELD}"
    )
    attempts_table = warehouse.keyed_table(
        "state/attempts",
        "payment_id",
        f"{ATTEMPT_SCHEMA}, {LOADED_AT_FIELD}, {OCCURRENCES} bigint",
    )
    daily_counts_table = warehouse.keyed_table(
        "state/invoice_days", "invoice_id", f"{OUTCOME_SCHEMA}, {OCCURRENCES} bigint"
    )
    unpaid_table = warehouse.keyed_table(
        "unpaid_invoices", "invoice_id", f"{INVOICE_SCHEMA}, failed_attempts bigint"
    )
    outcomes = open_stream(warehouse, source, "payments").select(
        "payment_id",
        "invoice_id",
        F.when(is_successful_positive_payment(), F.col("payment_date")).alias(
            "paid_on"
        ),
        F.expr("IF(payment_status = 'failed', payment_date, NULL) AS failed_on"),
        "loaded_at",
    )

    def upsert_payments(attempts: DataFrame, batch_id: int) -> DataFrame:
        # An update can move a payment off an invoice, which only the superseded row identifies.
        changes = upsert_with_changes(attempts_table, attempts, batch_id).drop(
            "payment_id", "loaded_at"
        )
        has_invoice_outcome = (
            "invoice_id IS NOT NULL AND coalesce(paid_on, failed_on) IS NOT NULL"
        )
        outcome_changes = changes.filter(has_invoice_outcome)
        merge_counts_idempotently(daily_counts_table, outcome_changes, batch_id)
        return outcome_changes

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        invoices = batch.filter("payment_id IS NULL").drop(
            "payment_id", "paid_on", "failed_on"
        )
        attempts = batch.filter("payment_id IS NOT NULL").select(*outcomes.columns)
        steps = [
            partial(upsert_latest, invoices_table, invoices),
            partial(upsert_payments, attempts, batch_id),
        ]
        _, outcome_changes = run_concurrently(spark, steps)
        affected_ids = (
            invoices.select("invoice_id")
            .union(outcome_changes.select("invoice_id"))
            .distinct()
        )
        unpaid_df = _find_overdue_invoices(
            invoices_table.matching(affected_ids),
            daily_counts_table.matching(affected_ids),
        )
        unpaid_table.merge(
            affected_ids,
            lambda df: df.join(affected_ids, "invoice_id", "anti").unionByName(
                unpaid_df
            ),
        )

    combined_stream = union_all(
        [open_stream(warehouse, source, "invoices").drop("invoice_status"), outcomes]
    )
    run_stream(combined_stream, warehouse, "unpaid_invoices", apply_batch)
    # The table also holds invoices still within their term, as they can fall due without new data.
    is_overdue = F.col("invoice_date") <= as_of - timedelta(days=PAYMENT_TERM_DAYS)
    return unpaid_table.read().filter(is_overdue)


def _find_overdue_invoices(invoices: DataFrame, attempts: DataFrame) -> DataFrame:
    first_payments = attempts.groupBy("invoice_id").agg(
        F.min("paid_on").alias("paid_on")
    )
    failures = attempts.filter("failed_on IS NOT NULL").drop("paid_on")
    failures_in_term = F.when(
        is_within_payment_term("failed_on"), F.col(OCCURRENCES)
    ).otherwise(0)
    return (
        invoices.filter("total_due > 0 AND invoice_date IS NOT NULL")
        .join(first_payments, "invoice_id", "left")
        .filter(~is_within_payment_term("paid_on").eqNullSafe(True))
        .join(failures, "invoice_id", "left")
        .groupBy("invoice_id", "subscription_id", "invoice_date", "total_due")
        .agg(F.sum(failures_in_term).alias("failed_attempts"))
    )
