"""End-to-end build tests: published outputs, reruns and data quality gates."""

import pytest

from revtide.plans import build
from revtide.plans.quarantine import PARENT_TABLES, quarantine_billing_rows
from revtide.sources.billing import BillingSource
from revtide.sources.schemas import TABLES, get_id_column
from revtide.storage.tables import Warehouse
from tests.small_firm import AS_OF, BILLING_ROWS
from tests.support import (
    assert_rows_equal,
    create_isolated_session,
    to_tuples,
    write_source,
)


@pytest.fixture
def clean(tmp_path):
    return write_source(tmp_path / "clean", **BILLING_ROWS)


def test_build_publishes_twelve_views(spark, clean):
    session = create_isolated_session(spark, {})
    build.build_revenue_marts(session, clean, as_of=AS_OF)
    views = {row.viewName for row in session.sql("SHOW VIEWS").collect()}
    detail_views = {
        "subscription_plans",
        "subscription_mrr",
        "subscription_collections",
    }
    assert views == detail_views | {f"stg_{table}" for table in TABLES}
    assert session.table("subscription_mrr").count() == 36


def test_quarantine_preserves_all_rows_and_overwrites_on_rerun(
    spark, clean, messy_source, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    billing = BillingSource(spark, messy_source)
    quarantine_billing_rows(spark, clean, warehouse.folder)
    quarantine_billing_rows(spark, messy_source, warehouse.folder)
    for table in PARENT_TABLES:
        accepted_df = warehouse.table(f"clean/{table}").read()
        rejected_df = warehouse.table(f"quarantine/{table}").read().drop("reason")
        assert_rows_equal(
            accepted_df.unionByName(rejected_df), to_tuples(billing.raw(table))
        )
        assert (
            accepted_df.select(get_id_column(table)).distinct().count()
            == accepted_df.count()
            > 0
        )
