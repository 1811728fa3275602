"""Tests that streams handle restarts and replays, and retract results invalidated by late data."""

import pytest

from revtide.jobs import discover_jobs
from revtide.storage.tables import Warehouse
from revtide.streaming.payments import stream_payment_ingest, stream_retry_sessions
from revtide.streaming.receivables import stream_unpaid_invoices
from revtide.streaming.revenue import stream_collected_mrr, stream_mrr_movements
from tests.small_firm import BILLING_ROWS
from tests.support import assert_rows_equal, append_source_files, stop_before_commit

STREAMED_TABLES = {
    "stream_payment_ingest": ["payments"],
    "stream_payment_failure_rate": ["payments"],
    "stream_retry_sessions": ["payments"],
    "stream_collected_mrr": ["payments"],
    "stream_mrr_movements": ["subscriptions"],
    "stream_unpaid_invoices": ["invoices", "payments"],
    "stream_load_monitor": ["subscriptions", "invoices", "payments"],
}


def delete_last_commit(warehouse_dir):
    """Delete the latest checkpoint commit to simulate a crash after the tables were written."""
    last_commit = max(
        warehouse_dir.glob("checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "table",
    ["live_mrr_movements", "state/movement_subscriptions", "state/customer_days"],
)
def test_late_prior_subscription_retracts_new_mrr(spark, tmp_path, monkeypatch, table):
    source_dir = tmp_path / "source"
    warehouse_dir = tmp_path / "warehouse"
    old_subscription = (1, 7, 2, "2024-01-05", "2024-03-05", "upgraded", None)
    new_subscription = (2, 7, 3, "2024-03-05", None, "active", None)
    source = append_source_files(
        source_dir, plans=BILLING_ROWS["plans"], subscriptions=[new_subscription]
    )
    initial_movement = ("2024-03-01", 3, "new_mrr", 1, 60.0)
    assert_rows_equal(
        stream_mrr_movements(spark, source, warehouse_dir), [initial_movement]
    )

    append_source_files(source_dir, subscriptions=[old_subscription])
    with stop_before_commit(monkeypatch, table):
        stream_mrr_movements(spark, source, warehouse_dir)
    assert_rows_equal(
        stream_mrr_movements(spark, source, warehouse_dir),
        [
            ("2024-01-01", 2, "new_mrr", 1, 30.0),
            ("2024-03-01", 3, "expansion_mrr", 1, 30.0),
        ],
    )


def test_reassigned_payment_updates_both_invoices(spark, tmp_path, monkeypatch):
    source_dir = tmp_path / "source"
    warehouse_dir = tmp_path / "warehouse"
    large_id = 50_000_000
    invoices = [
        (1, 9, "2025-03-01", 20, "paid"),
        (large_id, 9, "2025-03-01", 30, "paid"),
    ]
    payment = ("2025-03-31", 20, "Debit", "success")
    source = append_source_files(
        source_dir, invoices=invoices, payments=[(5, 1, *payment, "2025-04-01")]
    )
    assert_rows_equal(
        stream_unpaid_invoices(spark, source, warehouse_dir).select("invoice_id"),
        [(large_id,)],
    )

    append_source_files(source_dir, payments=[(5, large_id, *payment, "2025-09-01")])
    with stop_before_commit(monkeypatch, "unpaid_invoices"):
        stream_unpaid_invoices(spark, source, warehouse_dir)
    assert_rows_equal(
        stream_unpaid_invoices(spark, source, warehouse_dir).select("invoice_id"),
        [(1,)],
    )


def test_late_failed_payment_merges_two_retry_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*failure_days):
        failures = [
            (day, 1, f"2025-03-{day:02d}", 5, "Debit", "failed") for day in failure_days
        ]
        source = append_source_files(tmp_path / "source", payments=failures)
        return stream_retry_sessions(spark, source, tmp_path / "warehouse")

    assert ingest_and_get_sessions(1, 15, 23).count() == 3
    expected_sessions = [
        (1, "2025-03-01", "2025-03-15", 3),
        (1, "2025-03-23", "2025-03-23", 1),
    ]
    assert_rows_equal(ingest_and_get_sessions(8, 15), expected_sessions)


def test_invalid_payments_are_quarantined_without_overwriting_valid_rows(
    spark, tmp_path
):
    source_dir = tmp_path / "source"
    warehouse_dir = tmp_path / "warehouse"
    append_source_files(
        source_dir, payments=[(1, 4, "2025-03-01", -5, "N/A", "success", "2025-03-01")]
    )
    append_source_files(
        source_dir,
        payments=[(1, 4, "2025-03-01", 9, "Credit ", "success", "2025-03-02")],
    )
    source = append_source_files(
        source_dir, payments=[(2, None, "2025-03-01", 9, "Cash", "success")]
    )

    valid_df = stream_payment_ingest(spark, source, warehouse_dir)

    assert_rows_equal(valid_df.select("payment_id", "amount_paid"), [(1, -5.0)])
    quarantine_df = Warehouse(spark, warehouse_dir).table("payment_quarantine").read()
    assert_rows_equal(
        quarantine_df.select("payment_id", "reason"),
        [(1, "bad_value"), (2, "missing_value")],
    )


@pytest.mark.parametrize("table", ["live_collected_mrr", "state/invoice_cash"])
def test_payment_is_counted_when_invoice_arrives_in_later_run(
    spark, tmp_path, monkeypatch, table
):
    source_dir = tmp_path / "source"
    warehouse_dir = tmp_path / "warehouse"
    payment = (1, 11, "2024-01-02", 30, "Debit", "success")
    source = append_source_files(
        source_dir, **BILLING_ROWS | {"invoices": [], "payments": [payment]}
    )
    assert_rows_equal(stream_collected_mrr(spark, source, warehouse_dir), [])

    append_source_files(source_dir, payments=[payment])
    with stop_before_commit(monkeypatch, table):
        stream_collected_mrr(spark, source, warehouse_dir)
    append_source_files(source_dir, invoices=[(11, 1, "2024-01-01", 30, "paid")])
    assert_rows_equal(
        stream_collected_mrr(spark, source, warehouse_dir), [("2024-01-01", 2, 60.0)]
    )
