"""Tests that larger inputs increase the task count, not the task size, without changing results."""

import re
from datetime import timedelta

import pytest

from revtide.jobs import discover_jobs
from revtide.operators.sizing import (
    TASK_BYTES_SETTING,
    repartition_and_aggregate,
    estimate_num_partitions,
)
from revtide.plans.freshness import FreshnessLimits
from revtide.plans.releases import freshness_gated_build, publish_revenue_catalog
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    create_isolated_session,
    to_tuples,
    write_source,
)
from tests.usage import measured

NUM_INVOICES = 6_000
NUM_SUBSCRIPTIONS = 6_000
SUBSCRIPTION_JOBS = [
    "mrr_rollup",
    "build_revenue_marts",
    "collected_mrr_anniversary",
    "collected_mrr_mart",
    "revenue_at_risk",
]


@pytest.fixture(scope="module")
def even_source(tmp_path_factory) -> str:
    ids, day = range(NUM_INVOICES), "2025-12-10"
    return write_source(
        tmp_path_factory.mktemp("even"),
        plans=[(2, 1, "Pro", 30, "monthly")],
        subscriptions=[(n, n, 2, day, None, "active", None) for n in range(200)],
        invoices=[(n, n % 200, day, 30, "paid") for n in ids],
        payments=[(n, n, day, 30, "Debit", "success") for n in [*ids, 7]],
    )


@pytest.fixture(scope="module")
def many_subscriptions(tmp_path_factory) -> str:
    start_date, end_date = "2025-11-10", "2025-12-10"
    return write_source(
        tmp_path_factory.mktemp("subscriptions"),
        plans=[(2, 1, "Pro", 30, "monthly")],
        subscriptions=[
            (n, n, 2, start_date, end_date, "upgraded", None)
            for n in range(NUM_SUBSCRIPTIONS)
        ],
        invoices=[(n, n, start_date, 30, "paid") for n in range(20)],
        payments=[(n, n, start_date, 30, "Debit", "success") for n in range(10)],
    )


def test_build_with_stale_payments_still_distributes_invoices_across_tasks(
    spark, tmp_path
):
    day = "2025-12-10"
    source = write_source(
        tmp_path,
        plans=[(2, 1, "Pro", 30, "monthly")],
        subscriptions=[(1, 1, 2, day, None, "active", None)],
        invoices=[(n, n, day, 30, "paid") for n in range(NUM_INVOICES)],
        payments=[(1, 1, day, 30, "Debit", "success")],
    )
    session = create_isolated_session(spark, {TASK_BYTES_SETTING: "8000"})
    hour = timedelta(hours=1)
    limits = [FreshnessLimits("payments", warn_after=hour, error_after=2 * hour)]
    with measured(session) as metrics:
        runs = to_tuples(freshness_gated_build(session, source, limits=limits))
    assert (2, "net_mrr_mart", "pass", "built", 1) in runs
    assert (2, "collected_mrr_mart", "error", "held", 1) in runs
    assert 0 < metrics.rows_per_task < NUM_INVOICES / 2


def test_published_view_aggregates_and_joins_payments_in_separate_stages(
    spark, even_source, tmp_path
):
    publish_revenue_catalog(spark, even_source, tmp_path, "sized")
    plan = get_physical_plan(
        create_isolated_session(spark, LARGE_DATA_CONF).table(
            "sized.subscription_collections"
        )
    )
    assert re.search(
        r"Exchange .*\n.*HashAggregate.*functions=\[sum\(amount_paid", plan
    )


def test_partition_count_scales_with_largest_table(spark):
    session = create_isolated_session(spark, {TASK_BYTES_SETTING: "800"})
    small_df, medium_df, large_df = (
        session.range(num_rows) for num_rows in (100, 10_000, 60_000)
    )
    assert [
        estimate_num_partitions(small_df),
        estimate_num_partitions(small_df, medium_df),
        estimate_num_partitions(large_df, medium_df),
    ] == [None, 100, 600]


def test_hot_key_is_partially_aggregated_before_shuffle(spark):
    skewed_df = spark.range(400_000).selectExpr("IF(id < 100, id, NULL) AS key")
    with measured(spark) as metrics:
        counts_df = repartition_and_aggregate(
            skewed_df, ["key"], lambda df: df.groupBy("key").count(), 5
        )
        assert dict(to_tuples(counts_df)) == dict.fromkeys(range(100), 1) | {
            None: 399_900
        }
    assert 0 < metrics.shuffled_rows < 1_000


@pytest.mark.parametrize("task_bytes", ["500", "2500"])
@pytest.mark.parametrize(
    "name", ["billing_gaps", "mrr_rollup", "net_collected_movements"]
)
def test_task_size_does_not_change_results_with_hot_keys_duplicates_and_nulls(
    spark, messy_source, name, task_bytes
):
    coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    session = create_isolated_session(
        spark, LARGE_DATA_CONF | coalesce_conf | {TASK_BYTES_SETTING: task_bytes}
    )
    assert (
        assert_matches_sql(
            discover_jobs()[name](session, messy_source), name, messy_source
        )
        > 0
    )
