"""Snapshot tables maintained by incrementally merging source loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.defaults import AS_OF
from revtide.functions.calendar import utc_timestamp_literal
from revtide.operators.history import build_scd2_history
from revtide.sources.billing import BillingSource, Source
from revtide.sources.schemas import get_schema_ddl
from revtide.storage.tables import KeyedTable, Warehouse

TRACKED_COLUMNS = (
    "customer_name",
    "customer_email",
    "customer_address",
    "payment_method",
)
HISTORY_SCHEMA = (
    f"customer_id bigint, version int, {', '.join(f'{name} string' for name in TRACKED_COLUMNS)}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)
START_OF_YEAR = datetime(AS_OF.year, 1, 1)


def current_subscriptions_table(warehouse: Warehouse) -> KeyedTable:
    schema = f"{get_schema_ddl('subscriptions')}, first_loaded_at timestamp_ntz"
    return warehouse.keyed_table("current_subscriptions", "subscription_id", schema)


def merge_subscriptions(table: KeyedTable, batch: DataFrame, **notes: object) -> None:
    """Upsert raw subscription rows. The merge is idempotent and accepts out-of-order batches."""
    incoming_df = batch.withColumn("first_loaded_at", F.col("loaded_at"))

    def upsert(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy("subscription_id")
            .agg(
                F.max_by(F.struct(*batch.columns), "loaded_at").alias("latest"),
                F.min("first_loaded_at").alias("first_loaded_at"),
            )
            .select("latest.*", "first_loaded_at")
        )

    table.merge(batch, upsert, **notes)


def upsert_current_subscriptions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert each subscription's current state, merging one batch per load year.

    Merged row counts per year are checkpointed in the table metadata, so a restart resumes at the
    unfinished year and later runs merge only the years whose row count has changed.
    """
    raw_df = BillingSource(spark, source).raw("subscriptions")
    table = current_subscriptions_table(Warehouse(spark, target))
    merged_counts = table.notes().get("rows_by_year", {})
    for year, row_count in sorted(
        raw_df.groupBy(F.year("loaded_at")).count().collect()
    ):
        if merged_counts.get(str(year)) != row_count:
            merged_counts[str(year)] = row_count
            year_start = utc_timestamp_literal(datetime(year, 1, 1))
            year_end = utc_timestamp_literal(datetime.max.replace(year=year))
            batch = raw_df.filter(F.col("loaded_at").between(year_start, year_end))
            merge_subscriptions(table, batch, rows_by_year=merged_counts)
    return table.read()


def customer_history_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("customer_history", "customer_id", HISTORY_SCHEMA)


def merge_customer_history(
    table: KeyedTable, batch: DataFrame, **notes: object
) -> None:
    """Merge raw rows into the SCD Type 2 history, closing the versions they supersede.

    New rows must be later than those already merged. Replaying merged rows is a no-op.
    """
    incoming_df = batch.withColumnRenamed("loaded_at", "valid_from")

    def update_history(existing_df: DataFrame) -> DataFrame:
        combined_df = existing_df.select(*incoming_df.columns).unionByName(incoming_df)
        return build_scd2_history(combined_df, "customer_id", TRACKED_COLUMNS)

    table.merge(batch, update_history, **notes)


def customer_history_snapshot(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    first_load_before: datetime = START_OF_YEAR,
) -> DataFrame:
    """Maintain an SCD Type 2 history of customer details for point-in-time reporting.

    The initial load uses rows loaded before ``first_load_before``. The rest are then merged, and
    their latest load time becomes the next run's watermark. If late-arriving rows are found at or
    before the watermark, all rows are merged again.
    """
    raw_df = BillingSource(spark, source).raw("customers")
    loaded_at = F.col("loaded_at")
    table = customer_history_table(Warehouse(spark, target))

    def merge_incrementally(df: DataFrame) -> None:
        checkpoint = table.notes()
        within_watermark = loaded_at <= F.lit(checkpoint.get("through")).cast(
            "timestamp_ntz"
        )
        stats_df = df.agg(
            F.count_if(within_watermark), F.count("*"), F.max(loaded_at).cast("string")
        )
        count_at_watermark, total_count, new_watermark = stats_df.first()
        if count_at_watermark and count_at_watermark == checkpoint["row_count"]:
            df = df.filter(~within_watermark)
        merge_customer_history(table, df, through=new_watermark, row_count=total_count)

    if not table.exists():
        merge_incrementally(
            raw_df.filter(loaded_at < utc_timestamp_literal(first_load_before))
        )
    merge_incrementally(raw_df)
    return table.read()
