"""Source freshness checks. By default, warn after a day without loads and error after a week."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.defaults import NOW
from revtide.functions.calendar import utc_timestamp_literal
from revtide.operators.rows import union_all
from revtide.sources.billing import BillingSource, Source
from revtide.sources.schemas import LOADED_TABLES

WARN_AFTER = timedelta(days=1)
ERROR_AFTER = timedelta(days=7)


@dataclass(frozen=True)
class FreshnessLimits:
    """Freshness thresholds for one source table, or an exemption from the check."""

    table: str
    warn_after: timedelta = WARN_AFTER
    error_after: timedelta = ERROR_AFTER
    exempt: bool = False

    def __post_init__(self):
        if self.table not in LOADED_TABLES:
            raise ValueError(
                f"only sources with a load time have limits, and not {self.table}"
            )

    @classmethod
    def parse(cls, text: str) -> "FreshnessLimits":
        """Parse ``invoices=2:4`` (warning and error thresholds in hours) or ``invoices=exempt``."""
        table, _, hours = text.partition("=")
        if hours == "exempt":
            return cls(table, exempt=True)
        warn_after, error_after = (
            timedelta(hours=float(value)) for value in hours.split(":")
        )
        return cls(table, warn_after, error_after)


def source_freshness(
    spark: SparkSession,
    source: Source,
    now: datetime = NOW,
    limits: Sequence[FreshnessLimits] = (),
) -> DataFrame:
    """Report the time since each source was last loaded and its freshness status.

    ``limits`` overrides the default thresholds per source, e.g. ``invoices=2:4`` (hours) or
    ``payments=exempt``. An empty source is reported as an error. Use
    ``revtide.plans.verdicts.get_overall_status`` to get the most severe status.
    """
    billing = BillingSource(spark, source)
    overrides = {limit.table: limit for limit in limits}
    age = utc_timestamp_literal(now) - F.max("loaded_at")

    def check_freshness(limit: FreshnessLimits) -> DataFrame:
        status = _classify_freshness(age, limit.warn_after, limit.error_after)
        return billing.raw(limit.table).select(
            F.lit(limit.table).alias("table_name"),
            F.max("loaded_at").alias("max_loaded_at"),
            age.cast("bigint").alias("age_seconds"),
            (F.lit("exempt") if limit.exempt else status).alias("status"),
        )

    return union_all(
        check_freshness(overrides.get(table, FreshnessLimits(table)))
        for table in LOADED_TABLES
    )


def source_load_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List past load gaps that exceeded the default thresholds, with their backlog row counts."""
    billing = BillingSource(spark, source)
    loads = union_all(
        billing.raw(table).selectExpr(f"'{table}' AS table_name", "loaded_at")
        for table in LOADED_TABLES
    )
    # A gap longer than a day always runs from one day's last load to a later day's first load.
    daily_bounds = loads.groupBy("table_name", F.col("loaded_at").cast("date")).agg(
        F.min("loaded_at").alias("gap_end"), F.max("loaded_at").alias("last_load")
    )
    previous_load = F.lag("last_load").over(
        Window.partitionBy("table_name").orderBy("gap_end")
    )
    gap_duration = F.col("gap_end") - F.col("gap_start")
    gaps = daily_bounds.withColumn("gap_start", previous_load).filter(
        gap_duration > F.lit(WARN_AFTER)
    )
    # Safe to broadcast: there is at most one gap per table and calendar day.
    return (
        loads.withColumnRenamed("loaded_at", "gap_end")
        .join(F.broadcast(gaps), ["table_name", "gap_end"])
        .groupBy("table_name", "gap_start", "gap_end")
        .agg(
            gap_duration.cast("bigint").alias("gap_seconds"),
            _classify_freshness(gap_duration).alias("status"),
            F.count("*").alias("backlog_rows"),
        )
    )


def _classify_freshness(
    age: Column,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> Column:
    return (
        F.when(age <= F.lit(min(warn_after, error_after)), "pass")
        .when(age <= F.lit(error_after), "warn")
        .otherwise("error")
    )
