"""Incremental merges must match a full rebuild regardless of batching, replays or interruptions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from revtide.plans import snapshots
from revtide.sources.billing import BillingSource
from revtide.storage.tables import Warehouse
from tests.support import assert_matches_sql, append_source_files, stop_before_commit


def test_merge_is_order_independent_and_idempotent(spark, messy_source, tmp_path):
    raw_df = BillingSource(spark, messy_source).raw("subscriptions")
    table = snapshots.current_subscriptions_table(Warehouse(spark, tmp_path))
    for year in (2026, 2024, 2025, 2023, 2024):
        snapshots.merge_subscriptions(table, raw_df.filter(F.year("loaded_at") == year))
    assert_matches_sql(table.read(), "upsert_current_subscriptions", messy_source)


def test_interrupted_upsert_resumes_from_uncommitted_year(
    spark, messy_source, tmp_path, monkeypatch
):
    with stop_before_commit(monkeypatch, "current_subscriptions", after=2):
        snapshots.upsert_current_subscriptions(spark, messy_source, tmp_path)
    committed_df = snapshots.current_subscriptions_table(
        Warehouse(spark, tmp_path)
    ).read()
    assert committed_df.agg(F.max(F.year("loaded_at"))).first()[0] == 2024

    original_merge = snapshots.merge_subscriptions
    merged_years = []

    def merge_spy(table, batch_df, **kwargs):
        merged_years.append(batch_df.first().loaded_at.year)
        original_merge(table, batch_df, **kwargs)

    monkeypatch.setattr(snapshots, "merge_subscriptions", merge_spy)
    result_df = snapshots.upsert_current_subscriptions(spark, messy_source, tmp_path)
    assert merged_years == [2025, 2026]
    assert_matches_sql(result_df, "upsert_current_subscriptions", messy_source)


@pytest.mark.parametrize("split_year", [2020, 2024, 2030])
def test_history_is_idempotent_and_independent_of_batch_split(
    spark, messy_source, tmp_path, split_year
):
    raw_df = BillingSource(spark, messy_source).raw("customers")
    split_time = datetime(split_year, 3, 1)
    initial_source = {"customers": raw_df.filter("loaded_at < '2025-10-01'")}
    snapshots.customer_history_snapshot(spark, initial_source, tmp_path, split_time)
    history_df = snapshots.customer_history_snapshot(
        spark, messy_source, tmp_path, split_time
    )
    assert_matches_sql(history_df, "customer_history_snapshot", messy_source)

    table = snapshots.customer_history_table(Warehouse(spark, tmp_path))
    snapshots.merge_customer_history(table, raw_df.filter("year(loaded_at) = 2024"))
    assert_matches_sql(table.read(), "customer_history_snapshot", messy_source)


def test_history_includes_late_arriving_rows(spark, tmp_path):
    def make_customer(customer_id, payment_method, loaded_at):
        return customer_id, "Name", "mail@example.com", None, payment_method, loaded_at

    unchanged_rows = [
        make_customer(1, "Credit", "2025-02-01"),
        make_customer(1, "Credit", "2025-06-01"),
    ]
    late_rows = [
        make_customer(1, "Debit", "2025-04-01"),
        make_customer(2, "Debit", "2024-03-01"),
    ]
    for rows in (unchanged_rows, late_rows):
        source = append_source_files(tmp_path / "source", customers=rows)
        history_df = snapshots.customer_history_snapshot(
            spark, source, tmp_path / "warehouse"
        )
    assert assert_matches_sql(history_df, "customer_history_snapshot", source) == 4
