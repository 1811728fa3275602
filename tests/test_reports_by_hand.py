"""Tests for the retention, cash and discount reports against hand-calculated values."""

from datetime import date, timedelta

import pytest
from revtide.plans import cash, discounts, retention
from revtide.plans.failures import payment_outage_days
from revtide.plans.leakage import revenue_leakage_bridge
from revtide.plans.tieout import mart_source_tieout
from tests.small_firm import AS_OF, BILLING_ROWS, billing_rows_with
from tests.support import assert_rows_equal, write_source


@pytest.fixture(scope="module")
def firm(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("firm"), **BILLING_ROWS)


@pytest.fixture(scope="module")
def two_customers(tmp_path_factory):
    """Write a source where customer 1 has an MRR of 30, then 90 in its upgrade month, then 60.
    Customer 2 has an MRR of 20 for two months, churns, and reactivates for one month at 30.
    """
    subscriptions = [
        (1, 1, 2, "2024-11-01", "2025-10-15", "upgraded", None),
        (2, 1, 3, "2025-10-15", None, "active", None),
        (3, 2, 4, "2024-12-01", None, "cancelled", "2025-01-20"),
        (4, 2, 2, "2025-11-01", None, "cancelled", "2025-11-30"),
    ]
    invoices = [(1, 1, "2024-11-01", 30, "paid"), (2, 1, "2024-12-01", 24, "past_due")]
    payments = [(1, 1, "2025-03-01", 30, "Debit", "success")]
    tables = BILLING_ROWS | {
        "subscriptions": subscriptions,
        "invoices": invoices,
        "payments": payments,
    }
    return write_source(tmp_path_factory.mktemp("two_customers"), **tables)


@pytest.fixture(scope="module")
def discounted(tmp_path_factory):
    """Write a source where subscription 1 has a 20% discount from February onward, plus a
    one-time discount of 5 that was never applied to an invoice."""
    discount_rows = [
        (1, "FIFTH", "percentage", 20, "2024-01-01", "2024-12-31", None, None, True),
        (2, "FIVE", "fixed", 5, "2023-01-01", "2023-12-31", None, 3, False),
    ]
    subscription_discounts = [
        (1, 1, 1, "2024-01-20", None),
        (2, 1, 2, "2024-02-02", None),
    ]
    line_items = [(n, n, 2, 30, "Pro", "charge") for n in (12, 13)] + [
        (11, 11, 2, 31, "Pro", "charge")
    ]
    line_items += [(10 + n, n, None, -6, "Offer", "discount") for n in (12, 13)]
    tables = billing_rows_with(
        discounts=discount_rows,
        subscription_discounts=subscription_discounts,
        line_items=line_items,
    )
    return write_source(tmp_path_factory.mktemp("discounted"), **tables)


def test_customer_waterfall(spark, two_customers):
    waterfall_df = retention.customer_mrr_waterfall(spark, two_customers)
    assert_rows_equal(
        waterfall_df.filter("opening_mrr != closing_mrr OR reactivation_mrr > 0"),
        [
            ("2024-11-01", 0.0, 30.0, 0.0, 0.0, 0.0, 0.0, 30.0),
            ("2024-12-01", 30.0, 20.0, 0.0, 0.0, 0.0, 0.0, 50.0),
            ("2025-02-01", 50.0, 0.0, 0.0, 0.0, 0.0, 20.0, 30.0),
            ("2025-10-01", 30.0, 0.0, 0.0, 60.0, 0.0, 0.0, 90.0),
            ("2025-11-01", 90.0, 0.0, 30.0, 0.0, 30.0, 0.0, 90.0),
            ("2025-12-01", 90.0, 0.0, 0.0, 0.0, 0.0, 30.0, 60.0),
        ],
    )


def test_retention_after_a_year(spark, two_customers):
    assert_rows_equal(
        retention.revenue_retention(spark, two_customers),
        [
            ("2025-11-01", 1, 30.0, 2.0, 1.0, 1.0),
            ("2025-12-01", 2, 50.0, 1.2, 0.6, 0.5),
        ],
    )
    cohorts_df = retention.cohort_retention(spark, two_customers)
    assert_rows_equal(
        cohorts_df.filter("cohort_month = '2024-12-01' AND months_since > 10").drop(
            "cohort_month"
        ),
        [(11, 1, 1, 30.0, 1.0, 1.5), (12, 1, 0, 0.0, 0.0, 0.0)],
    )


def test_growth_and_concentration(spark, two_customers):
    november_filter = "billing_month = '2025-11-01'"
    growth_df = retention.mrr_growth(spark, two_customers).filter(november_filter)
    assert_rows_equal(growth_df, [(1, "2025-11-01", 90.0, 1080.0, 2, 45.0, 1.0, 3.0)])
    assert_rows_equal(
        retention.top_customers_by_mrr(spark, two_customers)
        .filter(november_filter)
        .drop("billing_month"),
        [
            (1, 1, "Customer 1", 60.0, 2 / 3, 2 / 3),
            (2, 2, "Customer 2", 30.0, 1 / 3, 1.0),
        ],
    )


def test_invoiced_and_collected_movements(spark, two_customers):
    assert_rows_equal(
        retention.net_collected_movements(spark, two_customers),
        [
            ("net", "2024-11-01", 30.0, 0.0, 0.0, 0.0),
            ("net", "2024-12-01", 0.0, 0.0, 0.0, -6.0),
            ("net", "2025-01-01", 0.0, -24.0, 0.0, 0.0),
            ("collected", "2024-11-01", 30.0, 0.0, 0.0, 0.0),
            ("collected", "2024-12-01", 0.0, -30.0, 0.0, 0.0),
        ],
    )


def test_settlement_and_aging(spark, firm):
    assert_rows_equal(
        cash.invoice_settlement(spark, firm).filter("invoice_id IN (11, 12, 13, 71)"),
        [
            (11, 3000, 2, 1, 3000, "2024-02-02", 32, "paid", False),
            (12, 2400, 2, 0, 2400, "2024-02-09", 8, "paid", False),
            (13, 3000, 1, 1, 0, None, None, "unpaid", False),
            (71, 48000, 1, 0, 24000, None, None, "partial", False),
        ],
    )
    assert_rows_equal(
        cash.receivables_aging(spark, firm, as_of=date(2024, 5, 31)),
        [
            (1, 1, "2024-03-01", 0, 0, 0, 3000, 3000),
            (3, 1, "2024-04-05", 0, 6000, 0, 0, 6000),
            (4, 1, "2024-05-01", 24000, 0, 0, 0, 24000),
        ],
    )


def test_collection_lag_and_deferred_revenue(spark, firm):
    assert_rows_equal(
        cash.cash_collection_lag(spark, firm).filter("invoice_month = '2024-01-01'"),
        [
            ("2024-01-01", 0, 1, 24000, 24000, 27000, 8 / 9),
            ("2024-01-01", 1, 1, 3000, 27000, 27000, 1.0),
        ],
    )
    assert_rows_equal(
        cash.deferred_revenue(spark, firm).filter("billing_month = '2024-05-01'"),
        [(4, "2024-05-01", 0.0, 20.0, 140.0), (5, "2024-05-01", 840.0, 70.0, 770.0)],
    )


def test_billing_outlook_includes_yearly_renewals(spark, firm):
    outlook_df = cash.billing_outlook(spark, firm, as_of=AS_OF).filter(
        "list_amount > 0"
    )
    months = [date(2024 + month // 12, month % 12 + 1, 1) for month in range(6, 18)]
    assert_rows_equal(
        outlook_df,
        [(5, "2025-05-01", 2, 960.0), *((3, month, 1, 60.0) for month in months)],
    )


def test_duplicate_charges_are_flagged_but_installments_are_not(spark, tmp_path):
    charges_by_invoice = {
        1: [(1, 30), (2, 30)],
        2: [(1, 15), (1, 15)],
        3: [(1, 15), (20, 15), (20, 15), (25, -5)],
        4: [(day, 2) for day in range(1, 29)],
        5: [(1, 30), (28, 30)],
    }
    charge_rows = [
        (invoice_id, date(2024, 2, day), amount)
        for invoice_id, charges in charges_by_invoice.items()
        for day, amount in charges
    ]
    source = write_source(
        tmp_path,
        invoices=[
            (invoice_id, 9, "2024-02-01", 30, "paid")
            for invoice_id in charges_by_invoice
        ],
        payments=[
            (n, *charge, "Debit", "success") for n, charge in enumerate(charge_rows)
        ],
    )
    expected = [(1, 9, 3000, 6000, 1, 3000), (3, 9, 3000, 4000, 1, 1000)]
    assert_rows_equal(cash.duplicate_charges(spark, source), expected)


def test_credit_note_is_not_counted_as_overpayment(spark, tmp_path):
    totals = [-30, -30, 30]
    paid_by_invoice = {2: -20, 3: 35}
    source = write_source(
        tmp_path,
        plans=BILLING_ROWS["plans"],
        subscriptions=BILLING_ROWS["subscriptions"][:1],
        invoices=[
            (n, 1, date(2024, n, 1), total, "paid") for n, total in enumerate(totals, 1)
        ],
        payments=[
            (n, n, "2024-03-05", amount, "Debit", "success")
            for n, amount in paid_by_invoice.items()
        ],
    )
    columns = [
        "net_mrr",
        "unpaid",
        "overpaid",
        "credit_unrefunded",
        "refunded",
        "collected_mrr",
    ]
    assert_rows_equal(
        revenue_leakage_bridge(spark, source).selectExpr(
            *(f"int({column})" for column in columns)
        ),
        [(-30, 0, 0, 30, 0, 0), (-30, 0, 0, 10, 0, -20), (30, 0, 5, 0, 0, 35)],
    )


def test_outage_is_flagged_but_single_invoice_retries_are_not(spark, tmp_path):
    attempts = [
        (20 * day + n, day, n < (16 if day == 35 else 2))
        for day in range(40)
        for n in range(20)
    ]
    attempts += [(20 * 30, 30, True)] * 40
    payments = [
        (
            n,
            invoice_id,
            date(2024, 1, 1) + timedelta(day),
            5,
            "Debit",
            "failed" if failed else "success",
        )
        for n, (invoice_id, day, failed) in enumerate(attempts)
    ]
    outages_df = payment_outage_days(spark, write_source(tmp_path, payments=payments))
    assert_rows_equal(
        outages_df.select("payment_date", "attempts", "failures"),
        [("2024-02-05", 20, 16)],
    )


def test_discount_costs_and_eligibility(spark, discounted):
    assert_rows_equal(
        discounts.discount_code_cost(spark, discounted),
        [
            (1, "2024-02-01", "FIFTH", 1, 1, 6.0),
            (1, "2024-03-01", "FIFTH", 1, 1, 6.0),
            (2, "2024-03-01", "FIVE", 1, 1, 5.0),
        ],
    )
    assert_rows_equal(
        discounts.discount_eligibility_audit(spark, discounted).select(
            "sub_discount_id", "rule"
        ),
        [(1, "stacked"), (2, "stacked"), (2, "outside_validity"), (2, "wrong_plan")],
    )


def test_price_audit_detects_incorrect_charge_and_missing_discount(spark, discounted):
    assert_rows_equal(
        discounts.invoice_price_audit(spark, discounted),
        [
            (11, 1, 2, 30.0, 31.0, 0.0, 0.0, True, False, 1.0),
            (13, 1, 2, 30.0, 30.0, 11.0, 6.0, False, True, 5.0),
        ],
    )


def test_tieout_reconciles_every_invoice(spark, tmp_path):
    unmatched_invoices = [
        (91, 1, "2024-09-01", 7, "paid"),
        (92, 99, "2024-01-01", 8, "paid"),
    ]
    tables = billing_rows_with(
        invoices=unmatched_invoices, subscriptions=BILLING_ROWS["subscriptions"][2:3]
    )
    net_df = mart_source_tieout(spark, write_source(tmp_path, **tables)).filter(
        "mart = 'net'"
    )
    assert_rows_equal(
        net_df.groupBy("outcome").sum(),
        [
            ("booked_monthly", 4, 144.0, 144.0),
            ("booked_yearly", 4, 1560.0, 130.0),
            ("booked_repeatedly", 1, 30.0, 60.0),
            ("month_not_covered", 1, 7.0, 0.0),
            ("no_subscription", 1, 8.0, 0.0),
        ],
    )
