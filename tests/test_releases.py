"""Tests for catalog publishing, source freshness checks, and persisted movement events."""

from datetime import datetime

from revtide.cli import main
from revtide.plans.freshness import FreshnessLimits
from revtide.plans.movements import movement_events
from revtide.plans.releases import build_if_fresh, publish_revenue_catalog
from revtide.storage.tables import Warehouse
from tests.small_firm import BILLING_ROWS, billing_rows_with
from tests.support import (
    assert_rows_equal,
    append_source_files,
    to_tuples,
    write_source,
)


def test_views_reflect_source_changes_but_tables_require_rebuild(spark, tmp_path):
    def query_totals():
        session = spark.newSession()
        amount_columns = {
            "subscription_mrr": "net_monthly_amount",
            "net_mrr_mart": "net_mrr",
            "own": "n",
        }
        return [
            session.sql(f"SELECT sum({c}) FROM live.{t}").first()[0]
            for t, c in amount_columns.items()
        ]

    source = append_source_files(tmp_path / "source", **BILLING_ROWS)
    publish_revenue_catalog(spark, source, tmp_path / "warehouse", "live")
    spark.sql("CREATE VIEW live.own AS SELECT 7 AS n")
    append_source_files(
        tmp_path / "source", invoices=[(91, 9, "2024-04-15", 60, "paid")]
    )
    assert query_totals() == [364, 304, 7]
    publish_revenue_catalog(spark, source, tmp_path / "warehouse", "live")
    assert query_totals() == [364, 364, 7]


def test_stale_source_blocks_only_downstream_tables(spark, tmp_path):
    limits = [FreshnessLimits.parse(spec) for spec in ("payments=1:2", "invoices=1:30")]
    source = write_source(tmp_path / "source", **BILLING_ROWS)
    now = datetime(2026, 1, 1)
    report_df = build_if_fresh(
        spark, source, tmp_path / "warehouse", now=now, limits=limits
    )
    assert_rows_equal(
        report_df.filter("action IS NOT NULL").selectExpr(
            "* EXCEPT (row_count)", "row_count > 0"
        ),
        [
            ("movement_events", "pass", "built", True),
            ("mrr_movements_mart", "pass", "built", True),
            ("gross_mrr_mart", "warn", "built", True),
            ("net_mrr_mart", "warn", "built", True),
            ("collected_mrr_mart", "error", "held", None),
        ],
    )


def test_empty_sources_can_be_exempted_on_the_command_line(spark, tmp_path):
    command = [
        "source_freshness",
        "--source",
        write_source(tmp_path, **BILLING_ROWS),
        "--limits",
    ]
    assert main([*command, "line_items=exempt"]) == 1
    assert main([*command, "line_items=exempt", "subscription_discounts=exempt"]) == 0


def test_persisted_events_have_one_row_per_duplicate_predecessor(spark, tmp_path):
    source = write_source(
        tmp_path,
        **billing_rows_with(subscriptions=BILLING_ROWS["subscriptions"][2:3] * 2),
    )
    returned_df = movement_events(spark, source, tmp_path / "warehouse")
    stored_df = Warehouse(spark, tmp_path / "warehouse").table("movement_events").read()
    assert_rows_equal(stored_df, to_tuples(returned_df))
    assert (
        stored_df.filter(
            "subscription_id = 4 AND movement_type = 'expansion_mrr'"
        ).count()
        == 3
    )
