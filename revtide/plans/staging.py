"""Staging views that rename raw columns for reporting, without filtering or deduplicating rows."""

from pyspark.sql import DataFrame, SparkSession

from revtide.sources.billing import BillingSource, Source


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def publish_staging_view(billing: BillingSource, table: str) -> DataFrame:
    return publish_view(f"stg_{table}", billing.staged(table))


def stage_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the customers as the view ``stg_customers``."""
    return publish_staging_view(BillingSource(spark, source), "customers")


def stage_products(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the product catalog as the view ``stg_products``."""
    return publish_staging_view(BillingSource(spark, source), "products")


def stage_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the plans, with their prices and billing frequencies, as the view ``stg_plans``."""
    return publish_staging_view(BillingSource(spark, source), "plans")


def stage_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the subscriptions as the view ``stg_subscriptions``."""
    return publish_staging_view(BillingSource(spark, source), "subscriptions")


def stage_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the invoices as the view ``stg_invoices``."""
    return publish_staging_view(BillingSource(spark, source), "invoices")


def stage_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the payment attempts as the view ``stg_payments``."""
    return publish_staging_view(BillingSource(spark, source), "payments")


def stage_line_items(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the invoice line items as the view ``stg_line_items``."""
    return publish_staging_view(BillingSource(spark, source), "line_items")


def stage_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the discount catalog as the view ``stg_discounts``."""
    return publish_staging_view(BillingSource(spark, source), "discounts")


def stage_subscription_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the subscription discounts as the view ``stg_subscription_discounts``."""
    return publish_staging_view(BillingSource(spark, source), "subscription_discounts")
