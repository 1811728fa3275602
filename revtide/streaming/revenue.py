"""Streaming jobs that incrementally update MRR from payments and subscription changes."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.defaults import AS_OF
from revtide.functions.calendar import first_day, month_index, month_index_from_date
from revtide.functions.money import months_per_bill
from revtide.operators.intervals import compute_interval_totals
from revtide.operators.movements import build_churn_events, build_start_events
from revtide.operators.revenue import cash_per_invoice, with_covered_months
from revtide.operators.rows import OCCURRENCES, with_occurrences, union_all
from revtide.operators.skew import lookup, join_lookup_table
from revtide.sources.billing import BillingSource, Folders
from revtide.sources.schemas import get_schema_ddl
from revtide.storage.scratch import materialize
from revtide.storage.tables import KeyedTable, Warehouse
from revtide.streaming.runner import (
    merge_counts_idempotently,
    is_batch_applied,
    open_stream,
    run_stream,
    compute_upsert_changes,
    upsert_latest,
    with_additions,
    merge_counts,
)

BOOKING_KEYS = ("billing_month", "plan_id")
DAY_KEYS = ["customer_id", "day"]
MOVEMENT_KEYS = ("billing_month", "plan_id", "movement_type")
PLAN_DETAILS_SCHEMA = (
    "product_id bigint, plan_name string, plan_price double, billing_type string"
)


def stream_collected_mrr(
    spark: SparkSession, source: Folders, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Update collected MRR by month and plan as payments arrive, however old the billing month.

    Each invoice's cash and bookings are stored by invoice ID, so a batch reads only the affected
    ranges. Invoices, subscriptions and plans are read only when their files have changed. Such a
    run restates the totals, which picks up payments that arrived before their invoice.
    """
    billing = BillingSource(spark, source)
    warehouse = Warehouse(spark, target)
    booking_schema = "billing_month date, plan_id bigint"
    totals_table = warehouse.table(
        "live_collected_mrr", f"{booking_schema}, collected_mrr double"
    )
    bookings_table = warehouse.keyed_table(
        "state/invoice_bookings",
        "invoice_id",
        f"invoice_id bigint, {booking_schema}, share double",
    )
    cash_table = warehouse.keyed_table(
        "state/invoice_cash", "invoice_id", "invoice_id bigint, collected_amount double"
    )
    files_version = billing.files_version("invoices", "subscriptions", "plans")
    input_version = [files_version, month_index_from_date(as_of)]

    def refresh_stale_tables() -> None:
        if (
            files_version is None
            or bookings_table.notes().get("basis") != input_version
        ):
            _overwrite_changed_ranges(
                bookings_table,
                _build_invoice_bookings(billing, as_of),
                basis=input_version,
            )
        has_state = totals_table.exists() or cash_table.exists()
        if has_state and (
            files_version is None or totals_table.notes().get("basis") != input_version
        ):
            restated_totals = _aggregate_booked_cash(
                cash_table.read(), bookings_table.read()
            )
            totals_table.replace(
                restated_totals, basis=input_version, **cash_table.notes()
            )

    def apply_batch(payments: DataFrame, batch_id: int) -> None:
        cash = cash_per_invoice(payments.filter("amount_paid IS NOT NULL"))

        def update_totals() -> None:
            booked_cash = _aggregate_booked_cash(
                cash, bookings_table.read(bookings_table.ranges_of(cash))
            )
            updated_totals = with_additions(
                totals_table.read(), booked_cash, BOOKING_KEYS
            )
            totals_table.replace(updated_totals, basis=input_version, batch_id=batch_id)

        def update_invoice_cash() -> None:
            add_cash = partial(with_additions, additions=cash, keys=["invoice_id"])
            cash_table.merge(cash, add_cash, batch_id=batch_id)

        steps = ((totals_table, update_totals), (cash_table, update_invoice_cash))
        run_concurrently(
            spark,
            [step for table, step in steps if not is_batch_applied(table, batch_id)],
        )

    payments, _ = run_concurrently(
        spark,
        [partial(open_stream, warehouse, source, "payments"), refresh_stale_tables],
    )
    run_stream(payments, warehouse, "collected_mrr", apply_batch)
    return totals_table.read()


def stream_mrr_movements(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Update MRR movements as subscriptions change, retracting events that no longer apply.

    Starts and ends are stored as counts per customer and day. For each day affected by a batch,
    the previous events are subtracted from the totals and the current ones are added. Rows keep
    the plan details from when they arrived, so a retraction exactly cancels the original event.
    """
    warehouse = Warehouse(spark, target)
    plans = (
        BillingSource(spark, source)
        .staged("plans")
        .withColumn("known_plan", F.lit(True))
    )
    subscriptions_table = warehouse.keyed_table(
        "state/movement_subscriptions",
        "subscription_id",
        f"{get_schema_ddl('subscriptions')}, {PLAN_DETAILS_SCHEMA}, known_plan boolean",
    )
    daily_counts_table = warehouse.keyed_table(
        "state/customer_days",
        "customer_id",
        "customer_id bigint, day date, start_date date, end_date date, status string, "
        f"plan_id bigint, {PLAN_DETAILS_SCHEMA}, {OCCURRENCES} bigint",
    )
    changes_table = warehouse.table("state/movement_revision")
    totals_table = warehouse.table(
        "live_mrr_movements",
        "billing_month date, plan_id bigint, movement_type string, event_count bigint, "
        "amount double",
    )

    def apply_changes(batch_id: int) -> None:
        changes = changes_table.read()
        if not is_batch_applied(totals_table, batch_id):
            updated_totals = with_additions(
                totals_table.read(),
                _compute_event_deltas(changes, daily_counts_table),
                MOVEMENT_KEYS,
            )
            totals_table.replace(
                updated_totals.filter("event_count > 0"), batch_id=batch_id
            )
        merge_counts_idempotently(
            daily_counts_table,
            _build_start_and_end_rows(changes).dropna(subset=DAY_KEYS),
            batch_id,
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = join_lookup_table(batch, plans, ["plan_id"], "left")
        # Each step reads the previous state of the next step's table, so it must commit first.
        if not is_batch_applied(changes_table, batch_id):
            changes_table.replace(
                compute_upsert_changes(subscriptions_table, batch).filter("known_plan"),
                batch_id=batch_id,
            )
        run_concurrently(
            spark,
            [
                partial(apply_changes, batch_id),
                partial(upsert_latest, subscriptions_table, batch),
            ],
        )

    subscriptions = open_stream(warehouse, source, "subscriptions")
    run_stream(subscriptions, warehouse, "mrr_movements", apply_batch)
    return totals_table.read()


def _build_invoice_bookings(billing: BillingSource, as_of: date) -> DataFrame:
    """Return the month and plan each invoice's cash is booked to, and the ``share`` booked."""
    subscriptions = with_covered_months(billing.staged_subscription_plans(), as_of)
    active_intervals = compute_interval_totals(
        subscriptions.withColumn("period", months_per_bill()).filter(
            "period IS NOT NULL"
        ),
        ["subscription_id", "plan_id", "period"],
        F.col("first_month"),
        F.col("last_month") + 1,
    ).filter("live > 0")
    invoices = billing.staged("invoices").withColumn(
        "month", month_index("invoice_date")
    )
    return (
        lookup(invoices, active_intervals, ["subscription_id"])
        .filter("month >= begin AND month < end")
        .groupBy("invoice_id", first_day("month").alias("billing_month"), "plan_id")
        .agg(F.expr("sum(live) / max(period) AS share"))
    )


def _aggregate_booked_cash(cash: DataFrame, bookings: DataFrame) -> DataFrame:
    collected_mrr = F.expr("sum(collected_amount * share) AS collected_mrr")
    return bookings.join(cash, "invoice_id").groupBy(*BOOKING_KEYS).agg(collected_mrr)


def _overwrite_changed_ranges(
    table: KeyedTable, df: DataFrame, **notes: object
) -> None:
    """Sync the table to the distinct rows in ``df``, rewriting only the ranges that differ."""
    if not table.exists():
        table.merge(df, lambda _: df, **notes)
        return
    changes = materialize(
        merge_counts(with_occurrences(df), with_occurrences(table.read(), -1))
    )

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        return merge_counts(with_occurrences(existing_df), changes).drop(OCCURRENCES)

    table.merge(changes, apply_changes, **notes)


def _build_start_and_end_rows(subscriptions: DataFrame) -> DataFrame:
    """Split each subscription into a start row with plan details and an end row without them."""
    common_cols = ["customer_id", "plan_price", OCCURRENCES]
    plan_cols = ["plan_id", "product_id", "plan_name", "billing_type"]
    starts = subscriptions.selectExpr(
        *common_cols, "start_date AS day", "start_date", *plan_cols
    )
    ends = subscriptions.selectExpr(
        *common_cols, "end_date AS day", "end_date", "status"
    )
    return union_all([starts, ends.dropna(subset=DAY_KEYS)])


def _compute_event_deltas(
    changes: DataFrame, daily_counts_table: KeyedTable
) -> DataFrame:
    """Return the events that ``changes`` adds (positive counts) or retracts (negative counts)."""
    daily_changes = _build_start_and_end_rows(changes)
    old_counts = daily_counts_table.matching(daily_changes, "day")

    def to_deltas(events: DataFrame, sign: int) -> DataFrame:
        count_expr = f"{sign} * {OCCURRENCES}"
        amount_expr = f"{count_expr} * movement_amount AS amount"
        return events.filter("plan_id IS NOT NULL").selectExpr(
            *MOVEMENT_KEYS, f"{count_expr} AS event_count", amount_expr
        )

    def to_start_events(counts: DataFrame) -> DataFrame:
        return build_start_events(counts.withColumn("subscription_id", F.lit(None)))

    new_counts = merge_counts(old_counts, daily_changes)
    return union_all(
        [
            to_deltas(to_start_events(new_counts), 1),
            to_deltas(to_start_events(old_counts), -1),
            to_deltas(build_churn_events(changes), 1),
        ]
    )
