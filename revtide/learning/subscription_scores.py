"""Six-month churn risk and upgrade propensity scoring for active subscriptions.

Training data comes from snapshots taken every six months. In each, an active subscription gets
point-in-time features and is labelled with its outcome as of the next snapshot. The snapshot at the
cutoff is unlabelled and used for scoring, so no data dated after the cutoff leaks into a score.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.defaults import SCORING_CUTOFF
from revtide.functions.calendar import month_index
from revtide.functions.lifecycle import is_not_ended_by, stop_date
from revtide.functions.money import monthly_price
from revtide.learning.classifier import predict_probability
from revtide.operators.skew import join_lookup_table, splittable_join
from revtide.sources.billing import BillingSource, Source
from revtide.sources.schemas import ACCEPTED_VALUES
from revtide.storage.scratch import materialize

HORIZON_MONTHS = 6
TRAINING_SNAPSHOTS = 6

KNOWN_PAYMENT_METHODS = ACCEPTED_VALUES["customers"]["payment_method"]

CATEGORICAL_FEATURES = {
    "product": "product_id",
    "tier": "plan_name",
    "cadence": "billing_type",
    "method": f"IF(payment_method IN {KNOWN_PAYMENT_METHODS}, payment_method, 'other')",
}
# The smoothing constant in each denominator shrinks the rates of customers with little history.
NUMERIC_FEATURES = {
    "log_price": "log1p(greatest(monthly_price, 0))",
    "log_tenure": "log1p(tenure)",
    "renewal_ahead": f"billing_type = 'yearly' AND tenure % 12 + {HORIZON_MONTHS} >= 12",
    "log_subscriptions": "ln(started[snapshot])",
    "cancelled_share": "cancelled[snapshot] / (started[snapshot] + 2)",
    "upgraded_share": "upgraded[snapshot] / (started[snapshot] + 2)",
    "downgraded_share": "downgraded[snapshot] / (started[snapshot] + 2)",
}
PAYMENT_FEATURES = {
    "failure_share": "failures[snapshot] / (attempts[snapshot] + 4)",
    "payment_evidence": "attempts[snapshot] / (attempts[snapshot] + 4)",
}


def churn_risk_scores(
    spark: SparkSession,
    source: Source,
    cutoff: date = SCORING_CUTOFF,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Estimate each active subscription's churn probability within six months of the cutoff.

    Features cover plan, tenure, upcoming renewal, and the customer's full history of plan
    changes, cancellations and failed payments. The model is trained on outcomes from the last
    ``training_snapshots`` six-month periods.
    """
    history = _SubscriptionSnapshots(
        BillingSource(spark, source), cutoff, training_snapshots
    )
    customers_df = history.customer_records().join(
        history.payment_records(), "customer_id", "left"
    )
    scores_df = history.score(
        customers_df, "cancelled", NUMERIC_FEATURES | PAYMENT_FEATURES
    )
    return scores_df.withColumnRenamed("probability", "churn_probability")


def upgrade_propensity_scores(
    spark: SparkSession,
    source: Source,
    cutoff: date = SCORING_CUTOFF,
    training_snapshots: int = TRAINING_SNAPSHOTS,
) -> DataFrame:
    """Estimate each active subscription's upgrade probability within six months of the cutoff.

    Features cover plan, tenure and the customer's full history of plan changes and cancellations.
    The model is trained on outcomes from the last ``training_snapshots`` six-month periods.
    """
    history = _SubscriptionSnapshots(
        BillingSource(spark, source), cutoff, training_snapshots
    )
    scores_df = history.score(history.customer_records(), "upgraded", NUMERIC_FEATURES)
    return scores_df.withColumnRenamed("probability", "upgrade_probability")


class _SubscriptionSnapshots:
    """Subscriptions started by the cutoff, as of the cutoff and ``num_snapshots`` earlier dates."""

    def __init__(self, billing: BillingSource, cutoff: date, num_snapshots: int):
        self._billing = billing
        self._cutoff = cutoff
        self._snapshots = num_snapshots
        started_df = billing.current("subscriptions").filter(
            F.col("start_date") <= cutoff
        )
        self._begun = materialize(started_df)

    def score(
        self, customers_df: DataFrame, status: str, numeric_exprs: dict[str, str]
    ) -> DataFrame:
        subscriptions_df = splittable_join(
            self._begun, customers_df, ["customer_id"], "left"
        )
        as_of, horizon_end = (
            F.expr(_snapshot_date_sql(self._cutoff, f"snapshot - {n}")) for n in (0, 1)
        )
        label = F.col("status").eqNullSafe(status) & ~is_not_ended_by(horizon_end)
        examples_df = (
            join_lookup_table(
                subscriptions_df, self._billing.staged("plans"), ["plan_id"]
            )
            .withColumn("snapshot", F.expr(f"explode(sequence(0, {self._snapshots}))"))
            .filter((F.col("start_date") <= as_of) & is_not_ended_by(as_of))
            .withColumns(
                {
                    "tenure": month_index(as_of) - month_index("start_date"),
                    "monthly_price": monthly_price(F.col("plan_price")),
                    "outcome": F.when(F.col("snapshot") > 0, label),
                }
            )
        )
        keep_cols = ["subscription_id", "customer_id", "plan_id"]
        return predict_probability(
            examples_df, keep_cols, numeric_exprs, CATEGORICAL_FEATURES
        )

    def customer_records(self) -> DataFrame:
        """Return each customer's payment method and subscription start/stop counts per snapshot."""
        stop_dates = {
            status: F.when(F.col("status") == status, stop_date())
            for status in ("cancelled", "upgraded", "downgraded")
        }
        counts_df = self._counts_by_snapshot(
            self._begun, started=F.col("start_date"), **stop_dates
        )
        methods_df = self._billing.current("customers").select(
            "customer_id", "payment_method"
        )
        return counts_df.join(methods_df, "customer_id", "left")

    def payment_records(self) -> DataFrame:
        """Return each customer's payment attempt and failure counts as of each snapshot."""
        invoices_df = (
            self._billing.current_joined("invoices", self._begun, "subscription_id")
            .filter(F.col("invoice_date") <= self._cutoff)
            .select("invoice_id", "customer_id")
        )
        payments_df = self._billing.current_joined(
            "payments", invoices_df, "invoice_id"
        )
        return self._counts_by_snapshot(
            payments_df.filter("amount_paid > 0"),
            attempts=F.col("payment_date"),
            failures=F.expr("IF(payment_status = 'failed', payment_date, NULL)"),
        )

    def _counts_by_snapshot(self, rows: DataFrame, **event_dates: Column) -> DataFrame:
        """Return cumulative counts per customer and event type, as arrays indexed by snapshot."""
        date_exprs = [
            _snapshot_date_sql(self._cutoff, str(i)) for i in range(self._snapshots + 1)
        ]

        def count_events(event: str) -> Column:
            counts_sql = ", ".join(
                f"count_if({event} <= {as_of})" for as_of in date_exprs
            )
            return F.expr(f"array({counts_sql}) AS {event}")

        return (
            rows.withColumns(event_dates)
            .groupBy("customer_id")
            .agg(*map(count_events, event_dates))
        )


def _snapshot_date_sql(cutoff: date, offset: str) -> str:
    """Return SQL for the date ``offset`` horizons before the cutoff, preserving month ends."""
    return f"add_months(DATE '{cutoff}' + 1, -{HORIZON_MONTHS} * ({offset})) - 1"
