"""Tests for data quality assertions on user-supplied tables and source freshness thresholds."""

from datetime import datetime, timedelta, timezone

from revtide.operators.assertions import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    UniqueCombination,
    count_failures,
)
from revtide.plans.freshness import source_freshness, source_load_gaps
from revtide.plans.verdicts import get_overall_status
from revtide.sources.schemas import COLUMNS
from tests.support import (
    assert_rows_equal,
    make_df,
    create_isolated_session,
    write_source,
)

TICK = timedelta(microseconds=1)


def make_rows_loaded_at(table, *timestamps):
    return [
        (1, *[None] * (len(COLUMNS[table]) - 2), loaded_at) for loaded_at in timestamps
    ]


def test_null_and_duplicate_handling_per_assertion_type(spark):
    rows = [(1, "it's", "x"), (1, "it's", "x"), (2, "a\\b", None), (None, "", None)]
    rows += [(None, "", None), (None, None, ""), (7, "odd", "y"), (7, "odd", "z")]
    models = {
        "child": make_df(spark, "id bigint, code string, note string", rows),
        "parent": make_df(spark, "id bigint", [(1,), (1,), (2,), (None,)]),
    }
    expected_failures = {
        NotNull("child", "id"): 3,
        Unique("child", "id"): 2,
        UniqueCombination("child", "id,code,note"): 2,
        AcceptedValues("child", "code", ("it's", "a\\b")): 2,
        Relationship("child", "id", parent="parent"): 2,
        Relationship("parent", "id", parent="child"): 0,
    }
    report_df = count_failures(models, list(expected_failures)).select(
        "model", "check_name", "failures"
    )
    assert_rows_equal(
        report_df,
        [(rule.model, rule.check_name, n) for rule, n in expected_failures.items()],
    )


def test_freshness_has_microsecond_precision_across_dst_change(spark, tmp_path):
    now = datetime(2025, 3, 9, 12)
    day = timedelta(days=1)
    cases = {
        "customers": (day, 86_400, "pass"),
        "subscriptions": (day + TICK, 86_400, "warn"),
        "invoices": (7 * day, 604_800, "warn"),
        "payments": (7 * day + TICK, 604_800, "error"),
        "line_items": (timedelta(seconds=-1.5), -1, "pass"),
    }
    source = write_source(
        tmp_path,
        **{t: make_rows_loaded_at(t, now - case[0]) for t, case in cases.items()},
    )
    session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    tz_aware_now = (now + timedelta(hours=2)).replace(
        tzinfo=timezone(timedelta(hours=2))
    )

    report_df = source_freshness(session, source, tz_aware_now)

    expected = [(table, *case[1:]) for table, case in cases.items()]
    never_loaded = ("subscription_discounts", None, "error")
    assert_rows_equal(report_df.drop("max_loaded_at"), [*expected, never_loaded])
    assert get_overall_status(report_df) == "error"
    assert get_overall_status(report_df.filter("status != 'error'")) == "warn"


def test_load_gap_of_exactly_one_day_is_not_reported(spark, tmp_path):
    first = datetime(2025, 1, 1, 9)
    second = first + timedelta(days=1)
    third = first + timedelta(days=2) + TICK
    source = write_source(
        tmp_path, invoices=make_rows_loaded_at("invoices", first, second, third, third)
    )
    assert_rows_equal(
        source_load_gaps(spark, source),
        [("invoices", second, third, 86_400, "warn", 2)],
    )
