"""SQL definitions of the twelve catalog views, which persist across sessions.

The views return the same rows as ``plans.staging`` and ``plans.models``. They are not
materialized, so they reflect later source loads without a rebuild.
"""

from datetime import date

from revtide.operators.revenue import (
    MONTH_DETAIL_COLUMNS,
    PLAN_COLUMNS,
    SUBSCRIPTION_COLUMNS,
)
from revtide.sources.billing import COLUMN_RENAMES, BillingSource
from revtide.sources.schemas import COLUMNS, LOADED_AT, TABLES

_SUBSCRIPTION_PLANS_SQL = f"""
SELECT {", ".join(SUBSCRIPTION_COLUMNS + PLAN_COLUMNS)}
FROM {{database}}.subscriptions JOIN {{database}}.plans USING (plan_id)"""

_MONTHS_CTE = """
WITH spans AS (
    SELECT *, trunc(start_date, 'month') AS first_month,
           trunc(coalesce(cancel_date, end_date, DATE '{as_of}'), 'month') AS last_month
    FROM {database}.subscription_plans
), months AS (
    SELECT spans.*, add_months(first_month, age) AS billing_month,
           CASE billing_type WHEN 'monthly' THEN 1 WHEN 'yearly' THEN 12 END AS months_per_bill
    FROM spans
    LATERAL VIEW explode(sequence(0, int(months_between(last_month, first_month)))) AS age
    WHERE first_month <= last_month
), billed AS (
    SELECT * EXCEPT (subscription_id), subscription_id AS payer,
           trunc(invoice_date, 'month') AS invoice_month
    FROM {database}.invoices
)"""
_INVOICE_JOIN_CONDITION = (
    "payer = subscription_id AND invoice_month = billing_month AND months_per_bill > 0"
)

_SUBSCRIPTION_MRR_SQL = f"""{_MONTHS_CTE}
SELECT {", ".join(MONTH_DETAIL_COLUMNS)},
       plan_price / months_per_bill AS gross_monthly_amount,
       amount_due / months_per_bill AS net_monthly_amount
FROM months LEFT JOIN billed ON {_INVOICE_JOIN_CONDITION}"""

# As in ``splittable_join``, the extra hash key keeps the payment aggregation out of the join stage.
_SUBSCRIPTION_COLLECTIONS_SQL = f"""{_MONTHS_CTE}, paid AS (
    SELECT * FROM billed JOIN (
        SELECT invoice_id AS paid_id, sum(amount_paid) AS collected_amount
        FROM {{database}}.payments WHERE payment_status = 'success' GROUP BY invoice_id
    ) ON invoice_id = paid_id AND xxhash64(invoice_id) = xxhash64(paid_id)
)
SELECT {", ".join(MONTH_DETAIL_COLUMNS)},
       collected_amount / months_per_bill AS collected_monthly_amount
FROM months LEFT JOIN paid ON {_INVOICE_JOIN_CONDITION}"""

MODEL_VIEWS = {
    "subscription_plans": _SUBSCRIPTION_PLANS_SQL,
    "subscription_mrr": _SUBSCRIPTION_MRR_SQL,
    "subscription_collections": _SUBSCRIPTION_COLLECTIONS_SQL,
}


def build_view_sql(
    billing: BillingSource, name: str, database: str, as_of: date
) -> str:
    """Build the query for a staging view (named after its source table) or a model view."""
    if name not in TABLES:
        return MODEL_VIEWS[name].format(database=database, as_of=as_of)
    renames = COLUMN_RENAMES.get(name, {})
    select_exprs = (
        f"CAST({column} AS {dtype}) AS {renames.get(column, column)}"
        for column, dtype in COLUMNS[name].items()
        if column != LOADED_AT
    )
    return f"SELECT {', '.join(select_exprs)} FROM {billing.lasting_name(name)}"
