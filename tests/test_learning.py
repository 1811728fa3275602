"""Tests for the ML and estimation jobs: holdout accuracy, data leakage, and synthetic effects."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from revtide.learning.anomalies import billing_anomaly_scores
from revtide.learning.forecast import mrr_forecast
from revtide.learning.invoice_scores import invoice_default_scores
from revtide.learning.segments import customer_segments
from revtide.learning.subscription_scores import (
    churn_risk_scores,
    upgrade_propensity_scores,
)
from revtide.learning.uplift import discount_retention_uplift
from revtide.plain_sql import load_plain_sql
from revtide.sources.billing import BillingSource
from revtide.sources.schemas import TABLES
from tests.small_firm import BILLING_ROWS
from tests.support import assert_rows_equal, run_sql, to_tuples, write_source

SUBSCRIPTIONS_SQL = f"({load_plain_sql('latest_subscription_plans')})"
INVOICES_SQL = f"({load_plain_sql('latest_invoices')})"
NOT_ENDED_FILTER = (
    "coalesce(cancel_date, end_date, DATE '9999-01-01') > DATE '2025-06-30'"
)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def override_source_columns(spark, source, **overrides):
    """Return the source tables with the given columns replaced by SQL expressions."""
    billing = BillingSource(spark, source)
    return {
        table: billing.raw(table).withColumns(
            {column: F.expr(sql) for column, sql in overrides.get(table, {}).items()}
        )
        for table in TABLES
    }


@pytest.mark.parametrize(
    "job, status, least_area, most_bias",
    [
        (churn_risk_scores, "cancelled", 0.7, 0.03),
        (upgrade_propensity_scores, "upgraded", 0.72, 0.02),
    ],
)
def test_subscription_scores_predict_next_six_months(
    spark, sample_source, job, status, least_area, most_bias
):
    labels_sql = f"""
        SELECT subscription_id, (status = '{status}' AND stop_date <= '2025-12-31') IS TRUE AS seen
        FROM {SUBSCRIPTIONS_SQL} WHERE start_date <= '2025-06-30' AND {NOT_ENDED_FILTER} ORDER BY 1"""
    labels_pdf = run_sql(labels_sql, sample_source).to_pandas()
    scores_pdf = job(spark, sample_source).orderBy("subscription_id").toPandas()
    assert list(scores_pdf.subscription_id) == list(labels_pdf.subscription_id)
    assert roc_auc(scores_pdf.iloc[:, -1], labels_pdf.seen) >= least_area
    assert abs(scores_pdf.iloc[:, -1].mean() - labels_pdf.seen.mean()) <= most_bias


@pytest.mark.parametrize("job", [churn_risk_scores, upgrade_propensity_scores])
def test_subscription_scores_ignore_data_after_cutoff(spark, messy_source, job):
    starts_after_cutoff = "start_date > DATE '2025-06-30'"
    modified_source = override_source_columns(
        spark,
        messy_source,
        subscriptions={
            "status": f"IF({NOT_ENDED_FILTER}, 'upgraded', status)",
            "cancel_date": f"IF({NOT_ENDED_FILTER}, NULL, cancel_date)",
            "end_date": f"IF({NOT_ENDED_FILTER}, DATE '2025-07-01', end_date)",
            "customer_id": f"IF({starts_after_cutoff}, 2, customer_id)",
        },
        invoices={"invoice_status": "'void'"},
        payments={
            "payment_status": "IF(payment_date > '2025-06-30', 'failed', payment_status)"
        },
    )
    scores = to_tuples(job(spark, messy_source))
    assert len({row[-1] for row in scores}) > 10
    assert all(0 <= row[-1] <= 1 for row in scores)
    assert_rows_equal(job(spark, modified_source), scores)


def test_default_scores_predict_unpaid_invoices(spark, sample_source):
    unpaid_ids = run_sql(load_plain_sql("stream_unpaid_invoices"), sample_source)[
        "invoice_id"
    ]
    scores_pdf = invoice_default_scores(spark, sample_source).toPandas()
    eval_pdf = scores_pdf[scores_pdf.invoice_date <= date(2025, 11, 30)]
    defaulted = eval_pdf.invoice_id.isin(unpaid_ids.to_pylist())
    assert roc_auc(eval_pdf.default_probability, defaulted) >= 0.67
    assert abs(eval_pdf.default_probability.mean() - defaulted.mean()) <= 0.02


def test_default_scores_ignore_payments_on_or_after_invoice_date(spark, messy_source):
    modified_source = override_source_columns(
        spark,
        messy_source,
        payments={
            "payment_status": "IF(payment_date >= '2025-10-01', 'failed', payment_status)"
        },
        invoices={"invoice_status": "'void'"},
        subscriptions={"status": "'cancelled'", "cancel_date": "DATE '2025-11-01'"},
    )
    scores_df = invoice_default_scores(spark, messy_source)
    new_invoices_sql = f"""SELECT invoice_id, invoice_date, total_due FROM {INVOICES_SQL}
                       WHERE total_due > 0 AND invoice_date >= '2025-07-01'"""
    assert_rows_equal(
        scores_df.drop("default_probability"),
        to_tuples(run_sql(new_invoices_sql, messy_source)),
    )
    unaffected_filter = "invoice_date <= '2025-10-01'"
    rescored_df = invoice_default_scores(spark, modified_source)
    assert_rows_equal(
        rescored_df.where(unaffected_filter),
        to_tuples(scores_df.where(unaffected_filter)),
    )


def test_forecast_error_is_within_tolerance(spark, sample_source):
    pdf = mrr_forecast(spark, sample_source).toPandas()
    assert (
        pdf.forecast_mrr - pdf.actual_mrr
    ).abs().sum() <= 0.08 * pdf.actual_mrr.sum()


def test_forecast_has_exact_actuals_and_ignores_data_after_cutoff(spark, messy_source):
    actuals_sql = f"""
        SELECT product_id, month::DATE, coalesce(sum(worth) FILTER (
            start_date <= last_day(month) AND coalesce(stop_date > last_day(month), true)), 0)
        FROM (SELECT DISTINCT product_id FROM plans WHERE product_id IS NOT NULL)
        LEFT JOIN {SUBSCRIPTIONS_SQL} USING (product_id),
             generate_series(DATE '2025-07-01', DATE '2025-12-01', INTERVAL 1 MONTH) months(month)
        GROUP BY ALL"""
    forecast_df = mrr_forecast(spark, messy_source)
    assert_rows_equal(
        forecast_df.drop("forecast_mrr"), to_tuples(run_sql(actuals_sql, messy_source))
    )
    overrides = {
        column: f"IF({NOT_ENDED_FILTER}, NULL, {column})"
        for column in ("cancel_date", "end_date")
    }
    overrides["start_date"] = "IF(start_date > DATE '2025-06-30', NULL, start_date)"
    rerun_df = mrr_forecast(
        spark, override_source_columns(spark, messy_source, subscriptions=overrides)
    )
    assert_rows_equal(
        rerun_df.drop("actual_mrr"), to_tuples(forecast_df.drop("actual_mrr"))
    )


def test_segments_explain_most_of_the_variance(spark, sample_source):
    features_sql = f"""
        SELECT customer_id, count(*), avg(total_due), avg(if(invoice_status = 'past_due', 1, 0))
        FROM {INVOICES_SQL} JOIN ({load_plain_sql("latest_subscriptions")}) USING (subscription_id)
        WHERE total_due > 0 AND customer_id IS NOT NULL GROUP BY ALL"""
    segments_df = customer_segments(spark, sample_source)
    assert_rows_equal(
        segments_df.drop("segment"), to_tuples(run_sql(features_sql, sample_source))
    )
    pdf = segments_df.toPandas()
    features = np.log1p(pdf[["invoice_count", "mean_due"]]).assign(
        share=pdf.past_due_share
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(pdf.segment).transform("mean")
    assert set(pdf.segment) == set(range(5))
    assert features.invoice_count.groupby(pdf.segment).mean().idxmax() == 4
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()


def test_identical_customers_share_one_segment(spark, tmp_path):
    subscriptions = [(n, n, 2, "2024-01-01", None, "active", None) for n in range(3)]
    invoices = [(n, n, "2024-01-01", 30, "paid") for n in range(3)]
    source = write_source(tmp_path, subscriptions=subscriptions, invoices=invoices)
    assert [row.segment for row in customer_segments(spark, source).collect()] == [
        0,
        0,
        0,
    ]


def test_injected_anomalies_rank_first_and_invalid_records_are_excluded(
    skewed_spark, tmp_path
):
    ids, day = range(1, 61), "2024-01-10"
    totals = dict.fromkeys(ids, 30) | {7: 3_000}
    payments = [(n, n, day, totals[n], "Credit", "success") for n in ids]
    source = write_source(
        tmp_path,
        plans=BILLING_ROWS["plans"],
        subscriptions=[(n, n, 2, day, None, "active", None) for n in ids],
        invoices=[
            *((n, n, day, totals[n], "paid") for n in ids),
            (90, 999, day, 30, "paid"),
            (91, 1, day, None, "paid"),
        ],
        line_items=[(n, n, 2, totals[n], "Pro", "charge") for n in ids],
        payments=[
            *payments,
            (70, 3, "2025-06-01", 30, "Credit", "success"),
            (90, 999, day, 30, "Credit", "success"),
            (91, 1, day, 30, "Cash", "success"),
            *[(92, 1, day, 30, "Credit", "success")] * 2,
        ],
    )
    scores_pdf = billing_anomaly_scores(skewed_spark, source).toPandas()
    assert len(scores_pdf) == 121 and scores_pdf.record_id.max() == 70
    top_ranked_pdf = scores_pdf[scores_pdf.anomaly_rank == 1].sort_values("record_type")
    assert top_ranked_pdf[
        ["record_type", "record_id", "main_reason"]
    ].to_numpy().tolist() == [
        ["invoice", 7, "percent_over_list_price"],
        ["payment", 70, "days_after_invoice"],
    ]
    rank_counts = scores_pdf.groupby(["record_type", "anomaly_rank"]).size()
    assert rank_counts["invoice"].to_dict() == {1: 1, 2: 59}
    assert rank_counts["payment"].to_dict() == {1: 1, 2: 1, 3: 1, 4: 58}


def test_outlier_payments_outrank_refunds_and_duplicate_loads_do_not_affect_other_scores(
    spark, tmp_path
):
    day, amounts = "2024-01-10", dict.fromkeys(range(300), 30) | {7: 300, 8: 310}
    amounts |= dict.fromkeys(range(300, 306), -30)
    payments = [
        (n, n, day, amount, "Credit", "success") for n, amount in amounts.items()
    ]
    invoices = [(n, n, day, 30, "paid") for n in amounts]
    duplicate_payment = (999, *payments[1][1:])

    def compute_scores(num_loads):
        tables = {
            "invoices": invoices,
            "payments": payments + [duplicate_payment] * num_loads,
        }
        return billing_anomaly_scores(
            spark, write_source(tmp_path / str(num_loads), **tables)
        )

    ranked = sorted(to_tuples(compute_scores(2)), key=lambda row: row[3])
    assert [row[1] for row in ranked[:3]] == [1, 8, 7] and {
        row[3] for row in ranked[3:]
    } == {
        4,
        301,
    }
    assert_rows_equal(compute_scores(150), ranked)


def test_training_window_is_configurable(spark, tmp_path):
    old_subscriptions = [
        (n, n, 2, "2015-01-01", None, "cancelled", "2015-08-01") for n in range(8)
    ]
    new_subscription = (9, 9, 2, "2025-06-01", None, "active", None)
    source = write_source(
        tmp_path,
        plans=BILLING_ROWS["plans"],
        subscriptions=[*old_subscriptions, new_subscription],
    )
    assert_rows_equal(
        churn_risk_scores(spark, source, training_snapshots=20), [(9, 9, 2, 0.9)]
    )


def test_uplift_recovers_synthetic_effect_despite_selection_bias(spark, tmp_path):
    """Discount 1 adds 30 points of retention. Discount 2 has no effect but is confounded by plan."""
    rng, start = random.Random(4), date(2025, 1, 10)
    tables = defaultdict(list)
    for n in range(4_000):
        plan_id, price, base_retention = rng.choice([(2, 30, 0.2), (3, 60, 0.65)])
        discount_id = rng.choices([None, 1, 2], [4, 2, 5 if plan_id == 3 else 1])[0]
        is_retained = rng.random() < base_retention + 0.3 * (discount_id == 1)
        outcome = (
            ("active", None)
            if is_retained
            else ("cancelled", start + timedelta(days=20))
        )
        tables["subscriptions"].append((n, n, plan_id, start, None, *outcome))
        if discount_id:
            tables["subscription_discounts"].append((n, n, discount_id, start, None))
        elif is_retained:
            tables["subscription_discounts"].append((n, n, 3, date(2025, 9, 1), None))
        for month in range(6 if is_retained else 1):
            date_and_amount = (
                start.replace(month=month + 1),
                price * (0.8 if discount_id else 1),
            )
            tables["invoices"].append((n * 6 + month, n, *date_and_amount, "paid"))
            tables["payments"].append(
                (n * 6 + month, n * 6 + month, *date_and_amount, "Debit", "success")
            )
    discounts = [
        (n, f"D{n}", "percentage", 20, None, None, None, None, True) for n in (1, 2, 3)
    ]
    source = write_source(
        tmp_path, plans=BILLING_ROWS["plans"], discounts=discounts, **tables
    )

    effective, ineffective, applied_late = sorted(
        discount_retention_uplift(spark, source).collect()
    )

    assert effective.retention_uplift == pytest.approx(
        0.3, abs=3 * effective.retention_error
    )
    assert ineffective.retention_uplift == pytest.approx(
        0, abs=3 * ineffective.retention_error
    )
    assert ineffective.retention_error < 0.025 and ineffective.given_away_uplift > 0
    assert (effective.verdict, ineffective.verdict) == ("pays_back", "loses_money")
    assert applied_late.verdict == "no_evidence"


@pytest.mark.parametrize(
    "job",
    [
        churn_risk_scores,
        invoice_default_scores,
        mrr_forecast,
        customer_segments,
        billing_anomaly_scores,
        discount_retention_uplift,
    ],
)
def test_jobs_handle_empty_and_messy_sources(spark, messy_source, tmp_path, job):
    assert job(spark, write_source(tmp_path)).collect() == []
    assert job(spark, messy_source).collect()


def test_subscriptions_are_scored_without_training_data(spark, tmp_path):
    new_subscription = (1, None, 2, "2025-06-01", None, "active", None)
    source = write_source(
        tmp_path, plans=BILLING_ROWS["plans"], subscriptions=[new_subscription]
    )
    assert_rows_equal(churn_risk_scores(spark, source), [(1, None, 2, 0.5)])


def test_constant_training_features_yield_base_rate_even_for_unseen_plan(
    spark, tmp_path
):
    outcomes = [("cancelled", "2025-02-01"), *[("active", None)] * 3]
    training_rows = [
        (n, n, 2, "2024-12-01", None, *outcome) for n, outcome in enumerate(outcomes)
    ]
    new_subscription = (9, 9, 5, "2025-06-01", None, "active", None)
    source = write_source(
        tmp_path,
        plans=BILLING_ROWS["plans"],
        subscriptions=[*training_rows, new_subscription],
    )
    scores = [
        row.churn_probability for row in churn_risk_scores(spark, source).collect()
    ]
    assert scores == pytest.approx([0.25] * 4, abs=1e-4)
