"""Tests that the quarantine job resolves versions and duplicates in one pass, even for hot keys."""

from revtide.plans.quarantine import quarantine_billing_rows
from tests.support import assert_matches_sql, create_isolated_session, write_source
from tests.usage import measured

PAYMENT_FIELDS = ("2024-01-10", 30, "Debit", "success")


def test_rows_are_shuffled_once_by_primary_key_and_once_by_foreign_key(spark, tmp_path):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = create_isolated_session(spark, conf)
    payments = [(n, n, *PAYMENT_FIELDS) for n in range(5_000)]
    source = write_source(tmp_path, payments=payments + payments[:1])
    with measured(session) as metrics:
        rejected_df = quarantine_billing_rows(session, source)
    assert_matches_sql(rejected_df, "quarantine_billing_rows", source)
    assert 0 < metrics.shuffled_rows < 2.1 * len(payments)


def test_hot_key_is_deduplicated_to_one_latest_row(skewed_spark, tmp_path):
    load_dates = ["2025-01-01"] * 5 + ["2025-02-01"] + ["2025-03-01"] * 4
    payments = [(1, 1, *PAYMENT_FIELDS, loaded_at) for loaded_at in load_dates] + [
        (2, 1, *PAYMENT_FIELDS)
    ] * 2
    source = write_source(tmp_path, payments=payments)
    rejected_df = quarantine_billing_rows(skewed_spark, source)
    assert assert_matches_sql(rejected_df, "quarantine_billing_rows", source) == 12
