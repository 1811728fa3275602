"""Month-end MRR forecasting by product."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.defaults import SCORING_CUTOFF
from revtide.functions.calendar import first_day, month_index, month_index_from_date
from revtide.functions.lifecycle import stop_date
from revtide.functions.money import list_price_mrr
from revtide.operators.intervals import explode_periods, compute_interval_totals
from revtide.sources.billing import BillingSource, Source

# Use a full year so that seasonality does not bias the trend.
TREND_MONTHS = 12


def mrr_forecast(
    spark: SparkSession,
    source: Source,
    cutoff: date = SCORING_CUTOFF,
    horizon_months: int = 6,
) -> DataFrame:
    """Forecast each product's month-end MRR after the cutoff and return it alongside actuals.

    Uses the drift method: extrapolates from the last observed month end using the average monthly
    change over the past year, or over the product's lifetime if that is shorter.
    """
    cutoff_month = month_index_from_date(cutoff + timedelta(days=1)) - 1
    mrr_df = _compute_month_end_mrr(
        BillingSource(spark, source),
        cutoff_month - TREND_MONTHS,
        cutoff_month + horizon_months,
    )
    revenue_month = f"IF(month <= {cutoff_month} AND mrr > 0, month, NULL)"
    product_window = Window.partitionBy("product_id")
    baseline_cols = {
        "level": F.expr(f"max(IF(month = {cutoff_month}, mrr, NULL))").over(
            product_window
        ),
        "base": F.expr(f"min_by(mrr, {revenue_month})").over(product_window),
        "base_month": F.expr(f"min({revenue_month})").over(product_window),
    }
    drift = f"coalesce(try_divide(level - base, {cutoff_month} - base_month), 0D)"
    return (
        mrr_df.withColumns(baseline_cols)
        .filter(f"month > {cutoff_month}")
        .select(
            "product_id",
            first_day("month").alias("billing_month"),
            F.col("mrr").alias("actual_mrr"),
            F.expr(
                f"greatest(level + {drift} * (month - {cutoff_month}), 0D) AS forecast_mrr"
            ),
        )
    )


def _compute_month_end_mrr(
    billing: BillingSource, start_month: int, end_month: int
) -> DataFrame:
    """Compute the list-price MRR active at each month end for every product that has a plan."""
    totals_df = compute_interval_totals(
        billing.current_subscription_plans().withColumn("worth", list_price_mrr()),
        ["product_id", "worth"],
        month_index("start_date"),
        month_index(stop_date()),
    )
    mrr_df = explode_periods(totals_df, "month", end_month).selectExpr(
        "product_id", "month", "live * worth"
    )
    month_spine_df = billing.staged("plans").selectExpr(
        "product_id",
        f"explode(sequence({start_month}, {end_month})) AS month",
        "0D AS mrr",
    )
    return (
        month_spine_df.union(mrr_df)
        .filter(f"product_id IS NOT NULL AND month >= {start_month}")
        .groupBy("product_id", "month")
        .agg(F.sum("mrr").alias("mrr"))
    )
