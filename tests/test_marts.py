"""Tests for the marts and their detail models against hand-calculated values."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revtide.plans import marts, models, movements, staging
from revtide.sources.schemas import MissingColumnError
from revtide.storage.tables import Warehouse
from tests.small_firm import AS_OF, BILLING_ROWS, billing_rows_with
from tests.support import assert_rows_equal, make_raw_table, to_tuples, write_source

MONTHS = [date(2023 + month // 12, month % 12 + 1, 1) for month in range(4, 18)]
COMPANY_TOTALS = {
    marts.gross_mrr_mart: [*[40] * 8, 90, 120, 150, 240, 230, 140],
    marts.net_mrr_mart: [40, *[None] * 7, 50, 54, 30, 60, 70, None],
    marts.collected_mrr_mart: [40, *[None] * 7, 50, 54, None, None, 50, None],
    marts.net_mrr_anniversary: [*[40] * 8, 90, 114, 90, 120, 70, 70],
    marts.collected_mrr_anniversary: [*[40] * 8, 90, 114, 60, 60, 50, 50],
}
EVENTS_ON_EITHER_BASIS = [
    (2, "2023-05-01", "new_mrr", 40.0),
    (1, "2024-01-01", "new_mrr", 30.0),
    (8, "2024-01-01", "new_mrr", 20.0),
    (3, "2024-02-01", "new_mrr", 30.0),
    (6, "2024-03-01", "new_mrr", 30.0),
    (1, "2024-03-01", "churned_mrr", 30.0),
    (4, "2024-04-01", "expansion_mrr", 30.0),
    (5, "2024-05-01", "contraction_mrr", 60.0),
]
EVENT_COLUMNS = ("subscription_id", "billing_month", "movement_type", "movement_amount")


@pytest.fixture(scope="module")
def firm(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("firm"), **BILLING_ROWS)


@pytest.mark.parametrize("job", COMPANY_TOTALS, ids=lambda job: job.__name__)
def test_company_totals_and_month_order(spark, firm, job):
    mart_df = job(spark, firm, as_of=AS_OF)
    totals_df = mart_df.groupBy("billing_month").agg(F.sum(mart_df.columns[-1]))
    assert sorted(to_tuples(totals_df)) == list(
        zip(MONTHS, COMPANY_TOTALS[job], strict=True)
    )
    months = [row.billing_month for row in mart_df.collect()]
    assert months == sorted(months, reverse="collected" in job.__name__)


def test_list_prices_misstate_billing_interval_changes(spark, firm):
    events_df = movements.movement_events(spark, firm).select(*EVENT_COLUMNS)
    assert_rows_equal(
        events_df, [*EVENTS_ON_EITHER_BASIS, (7, "2024-05-01", "expansion_mrr", 37.5)]
    )


def test_normalized_prices_report_billing_interval_changes_correctly(spark, firm):
    events_df = movements.movement_events_normalized(spark, firm).select(*EVENT_COLUMNS)
    interval_changes = [
        (7, "2024-05-01", "expansion_mrr", 10.0),
        (9, "2024-04-01", "expansion_mrr", 40.0),
    ]
    assert_rows_equal(events_df, [*EVENTS_ON_EITHER_BASIS, *interval_changes])


def test_yearly_plan_months_anchor_to_latest_anniversary(spark, firm):
    spine_df = models.billing_anchor_spine(spark, firm, AS_OF).filter(
        "subscription_id = 2"
    )
    anchor_months = [*["2023-05-01"] * 12, *["2024-05-01"] * 2]
    assert_rows_equal(
        spine_df.select("billing_month", "anchor_month"),
        zip(MONTHS, anchor_months, strict=True),
    )


def test_month_spine_bounds(spark, tmp_path):
    subscriptions = [
        (1, 1, 2, "2024-07-01", None, "active", None),
        (2, 1, 2, "2024-03-01", "2024-02-28", "active", None),
        (3, 1, 2, None, "2024-02-28", "active", None),
        (4, 1, 2, "2024-03-20", "2024-03-10", "active", None),
        (5, 1, 2, "2024-06-01", "2024-06-02", "cancelled", "2024-07-01"),
    ]
    source = write_source(
        tmp_path, plans=BILLING_ROWS["plans"], subscriptions=subscriptions
    )
    spine_df = models.month_spine(spark, source, AS_OF).select(
        "subscription_id", "billing_month"
    )
    assert_rows_equal(
        spine_df, [(4, "2024-03-01"), (5, "2024-06-01"), (5, "2024-07-01")]
    )


def test_second_invoice_in_month_doubles_gross_mrr(spark, tmp_path):
    source = write_source(
        tmp_path, **billing_rows_with(invoices=[(14, 1, "2024-01-20", 5, "paid")])
    )
    mart_df = marts.gross_mrr_mart(spark, source, as_of=AS_OF)
    assert (
        mart_df.filter("plan_id = 2 AND billing_month = '2024-01-01'").first().gross_mrr
        == 60
    )


def test_duplicates_on_both_join_sides_are_counted_without_row_explosion(spark):
    num_copies = 200_000
    tables = {
        name: spark.createDataFrame(make_raw_table(name, BILLING_ROWS[name]))
        for name in BILLING_ROWS
    }
    for name in ("subscriptions", "invoices"):
        copy_index = F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
        tables[name] = tables[name].limit(1).withColumn("copy", copy_index)
    assert marts.net_mrr_mart(spark, tables).first().net_mrr == 30 * num_copies**2


def test_rebuild_overwrites_only_selected_month_partitions(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    initial_source = write_source(tmp_path / "before", **BILLING_ROWS)
    initial_rows = to_tuples(
        marts.subscription_revenue_fact(spark, initial_source, target, AS_OF)
    )
    last_customer_only = BILLING_ROWS | {
        "subscriptions": BILLING_ROWS["subscriptions"][7:]
    }
    updated_source = write_source(tmp_path / "after", **last_customer_only)
    march = date(2024, 3, 1)
    empty_month = date(2023, 7, 1)

    updated_df = marts.subscription_revenue_fact(
        spark, updated_source, target, AS_OF, months=[march, empty_month]
    )

    rebuilt_row = (8, march, 5, 4, 1, 20.0, 20.0, 20.0)
    assert_rows_equal(
        updated_df,
        [
            rebuilt_row,
            *(row for row in initial_rows if row[1] not in (march, empty_month)),
        ],
    )
    march_df = Warehouse(spark, target).table("subscription_revenue_fact").read([march])
    assert_rows_equal(march_df, [rebuilt_row])
    assert len(march_df.inputFiles()) == 1


def test_missing_column_raises_error(spark, tmp_path):
    plans = make_raw_table("plans", BILLING_ROWS["plans"]).drop_columns("recurring")
    pq.write_table(plans, tmp_path / "plans.parquet")
    for source in (tmp_path, {"plans": spark.createDataFrame(plans)}):
        with pytest.raises(MissingColumnError, match="recurring"):
            staging.stage_plans(spark, source)
