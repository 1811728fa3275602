"""Monitoring for the data loads that feed MRR."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.operators.rows import union_all
from revtide.sources.billing import Folders
from revtide.sources.validation import has_missing_value
from revtide.storage.tables import Warehouse
from revtide.streaming.runner import SMALL_STATE_CONF, open_stream, run_stream

# SQL expression for the date of a row's latest event, by table.
BUSINESS_DATES = {
    "subscriptions": "greatest(start_date, end_date, cancel_date)",
    "invoices": "invoice_date",
    "payments": "payment_date",
}
LATE_AFTER_DAYS = 7


def stream_load_monitor(
    spark: SparkSession, source: Folders, target: str | None = None
) -> DataFrame:
    """Track total, incomplete and late row counts and the latest load time per table and day."""
    warehouse = Warehouse(spark, target)
    metrics_table = warehouse.table(
        "load_monitor",
        "table_name string, load_date date, row_count bigint, incomplete_rows bigint, "
        "late_rows bigint, max_loaded_at timestamp_ntz",
    )
    loads = union_all(
        open_stream(warehouse, source, table).select(
            F.lit(table).alias("table_name"),
            "loaded_at",
            has_missing_value(table).alias("incomplete"),
            F.expr(business_date).alias("business_date"),
        )
        for table, business_date in BUSINESS_DATES.items()
    )
    is_late = F.datediff("load_date", "business_date") > LATE_AFTER_DAYS
    daily_metrics = (
        loads.withColumn("load_date", F.col("loaded_at").cast("date"))
        .groupBy("table_name", "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("incomplete").alias("incomplete_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.max("loaded_at").alias("max_loaded_at"),
        )
    )

    def apply_batch(metrics: DataFrame, batch_id: int) -> None:
        metrics_table.replace(metrics, batch_id=batch_id)

    # The state is only one row per table and day, so each batch can rewrite it in full.
    run_stream(
        daily_metrics,
        warehouse,
        "load_monitor",
        apply_batch,
        "complete",
        SMALL_STATE_CONF,
    )
    return metrics_table.read()
