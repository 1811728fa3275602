"""Tests for physical plan properties that cannot be verified from query results."""

import inspect
import re

import pytest

from revtide.defaults import AS_OF
from revtide.jobs import discover_jobs
from revtide.operators.revenue import YearlyAnchor
from revtide.plans.marts import compute_plan_totals
from revtide.sources.billing import BillingSource
from revtide.sources.schemas import TABLES
from tests.support import get_physical_plan, create_isolated_session

REPORTS = {
    name: job
    for name, job in discover_jobs().items()
    if job.__module__.startswith("revtide.plans")
    and "target" not in inspect.signature(job).parameters
}
DETAIL_MODELS = [
    name for name in REPORTS if re.match("subscription_(mrr|collections)", name)
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_no_python_workers_and_no_cross_joins(spark, messy_source, name):
    plan = get_physical_plan(REPORTS[name](spark, messy_source))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_older_versions_are_dropped_before_shuffle(spark, messy_source):
    plan = get_physical_plan(BillingSource(spark, messy_source).current("payments"))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("name", DETAIL_MODELS)
def test_detail_models_join_on_subscription_and_month(spark, messy_source, name):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = get_physical_plan(REPORTS[name](session, messy_source))
    joins = re.findall(r"SortMergeJoin \[subscription_id.*", plan)
    assert joins and all(
        re.match(r"\w+ \[subscription_id#\w+, anchor_month#", j) for j in joins
    )


@pytest.mark.parametrize("name", DETAIL_MODELS)
def test_detail_models_reuse_month_spine_exchange(spark, messy_source, name):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    plan = get_physical_plan(
        REPORTS[name](create_isolated_session(spark, conf), messy_source)
    )
    assert re.search(r"ReusedExchange .*billing_month", plan)


@pytest.mark.parametrize("name", DETAIL_MODELS)
def test_defining_view_reads_no_rows(spark, messy_source, name):
    billing = BillingSource(spark, messy_source)
    unreadable_tables = {
        table: billing.raw(table).where("raise_error('read') IS NULL")
        for table in TABLES
    }
    assert "billing_month" in REPORTS[name](spark, unreadable_tables).columns


def test_marts_push_down_filters_and_prune_columns(spark, messy_source):
    totals_df = compute_plan_totals(
        BillingSource(spark, messy_source), AS_OF, YearlyAnchor.SAME_MONTH, True
    )
    plan = get_physical_plan(totals_df, "formatted")
    assert "EqualTo(payment_status,success)" in plan
    columns_read = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search(
        "loaded_at|payment_date|invoice_status|customer_id", columns_read
    )
