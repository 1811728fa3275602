"""Refreshing the net MRR mart from newly loaded rows instead of rebuilding it.

Raw rows are only ever added, and the mart is a sum over pairs of a subscription-month and an
invoice. A refresh therefore adds the pairs in which either half is new.
"""

from datetime import date, datetime, time, timedelta
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.defaults import AS_OF
from revtide.functions.calendar import (
    month_end,
    month_index_from_date,
    utc_timestamp_literal,
)
from revtide.operators.revenue import YearlyAnchor, attach_plans, with_covered_months
from revtide.operators.rows import union_all
from revtide.operators.skew import splittable_join
from revtide.operators.totals import MART_KEYS, aggregate_billed_amounts, mrr_by_plan
from revtide.sources.billing import BillingSource, Source, stage
from revtide.storage.tables import Warehouse

MART = "incremental_net_mrr"
# Append-only source tables, mapped to their effective date columns.
DATE_COLUMNS = {"subscriptions": "start_date", "invoices": "invoice_date"}
MAX_BROADCAST_IDS = 1_000_000


class IncrementalLoad(NamedTuple):
    """A source's staged rows, split at the watermark of the last refresh.

    ``figures`` holds statistics for the new rows: row count, subscription id range and date bounds.
    """

    seen: DataFrame
    new: DataFrame
    whole: DataFrame
    figures: Row
    progress: dict[str, Any]

    @property
    def seen_rows(self) -> int:
        return self.progress["rows"] - self.figures.rows


def incremental_net_mrr(
    spark: SparkSession, source: Source, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally refresh the net MRR mart, bootstrapping it as of a quarter ago if missing.

    The result matches a full rebuild: late-arriving invoices restate earlier months, and open-ended
    subscriptions are extended to the new as-of date.
    """
    billing = BillingSource(spark, source)
    warehouse = Warehouse(spark, target)
    if not warehouse.table(MART).exists():
        quarter_ago = month_end(as_of, -3)
        load_cutoff = datetime.combine(quarter_ago + timedelta(days=1), time())
        refresh_net_mrr(billing, warehouse, quarter_ago, loaded_before=load_cutoff)
    return refresh_net_mrr(billing, warehouse, as_of)


def refresh_net_mrr(
    billing: BillingSource,
    warehouse: Warehouse,
    as_of: date,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Merge the rows loaded since the last refresh into the stored net MRR mart.

    Watermarks are committed with the mart to prevent double counting. Falls back to a full rebuild
    when an incremental update would be incorrect: the plans have changed, the as-of date has moved
    back, or the row count of the already processed data has changed.
    """
    table = warehouse.table(MART)
    previous_state = table.notes()
    watermarks = previous_state.get("loads", {})
    split_tasks = [
        partial(
            _split_at_watermark, billing, name, watermarks.get(name, {}), loaded_before
        )
        for name in DATE_COLUMNS
    ]
    plans = billing.staged("plans")
    *split_results, plans_version = run_concurrently(
        warehouse.spark, [*split_tasks, partial(billing.fingerprint, "plans")]
    )
    loads = dict(zip(DATE_COLUMNS, split_results, strict=True))
    subscriptions, invoices = loads.values()
    if (
        previous_state.get("plans") == plans_version
        and previous_state["as_of"] <= as_of.isoformat()
        and all(
            load.seen_rows == watermarks[name]["rows"] for name, load in loads.items()
        )
    ):
        previous_as_of = date.fromisoformat(previous_state["as_of"])
        mart_parts = [
            table.read(),
            *_compute_mrr_deltas(subscriptions, invoices, plans, previous_as_of, as_of),
        ]
        mart = (
            union_all(mart_parts)
            .groupBy(*MART_KEYS)
            .agg(F.sum("net_mrr").alias("net_mrr"))
        )
    else:
        if watermarks:
            loads = {
                name: _split_at_watermark(billing, name, {}, loaded_before)
                for name in DATE_COLUMNS
            }
        mart = _compute_net_mrr(
            _get_covered_subscriptions(subscriptions.whole, plans, as_of),
            invoices.whole,
            plans,
        )
    new_watermarks = {name: load.progress for name, load in loads.items()}
    return table.replace(
        mart, as_of=as_of.isoformat(), plans=plans_version, loads=new_watermarks
    ).read()


def _compute_mrr_deltas(
    subscriptions: IncrementalLoad,
    invoices: IncrementalLoad,
    plans: DataFrame,
    previous_as_of: date,
    as_of: date,
) -> list[DataFrame]:
    """Compute MRR deltas: new invoices for existing subscription-months, all invoices for new ones.

    Deltas with no new input are skipped, which avoids scanning the other table.
    """
    deltas = []
    if invoices.figures.rows:
        affected_subscriptions = _get_covered_subscriptions(
            _filter_affected_subscriptions(subscriptions.seen, invoices),
            plans,
            previous_as_of,
        )
        deltas.append(_compute_net_mrr(affected_subscriptions, invoices.new, plans))
    if (earliest_start := subscriptions.figures.earliest) is not None:
        candidate_invoices = invoices.whole.filter(
            F.col("invoice_date") >= earliest_start.replace(day=1)
        )
        new_subscriptions = _get_covered_subscriptions(subscriptions.new, plans, as_of)
        deltas.append(
            _compute_net_mrr(
                new_subscriptions,
                _filter_affected_subscriptions(candidate_invoices, subscriptions),
                plans,
            )
        )
    if month_index_from_date(as_of) > month_index_from_date(previous_as_of):
        open_subscriptions = subscriptions.seen.filter(
            "cancel_date IS NULL AND end_date IS NULL"
        )
        first_new_month = F.greatest(
            "first_month", F.lit(month_index_from_date(previous_as_of) + 1)
        )
        extended_subscriptions = _get_covered_subscriptions(
            open_subscriptions, plans, as_of
        ).withColumn("first_month", first_new_month)
        later_invoices = invoices.whole.filter(
            F.col("invoice_date") > month_end(previous_as_of)
        )
        deltas.append(_compute_net_mrr(extended_subscriptions, later_invoices, plans))
    return deltas


def _filter_affected_subscriptions(df: DataFrame, load: IncrementalLoad) -> DataFrame:
    """Semi-join on the new rows' subscription ids, broadcasting small loads to avoid a shuffle."""
    affected_ids = load.new.select("subscription_id")
    df = df.filter(
        F.col("subscription_id").between(load.figures.lowest, load.figures.highest)
    )
    if load.figures.rows <= MAX_BROADCAST_IDS:
        return df.join(F.broadcast(affected_ids), "subscription_id", "left_semi")
    return splittable_join(
        df, affected_ids.distinct(), ["subscription_id"], "left_semi"
    )


def _split_at_watermark(
    billing: BillingSource,
    table: str,
    mark: dict[str, Any],
    loaded_before: datetime | None,
) -> IncrementalLoad:
    """Split a source table into processed and new rows at the watermark ``mark``.

    Only recently modified files are scanned for new rows. The total count comes from file footers.
    """
    raw, loaded_at = billing.raw(table), F.col("loaded_at")
    use_file_mtime = isinstance(billing.locate(table), str) and loaded_before is None
    file_mtime = (
        F.unix_millis("_metadata.file_modification_time")
        if use_file_mtime
        else F.lit(0)
    )
    if loaded_before is not None:
        raw = raw.filter(loaded_at < utc_timestamp_literal(loaded_before))
    is_processed = F.lit(False)
    if mark.get("through") is not None:
        is_processed = loaded_at <= utc_timestamp_literal(
            datetime.fromisoformat(mark["through"])
        )
    new_rows = raw.filter(~is_processed & (file_mtime >= mark.get("modified", 0)))
    stats = new_rows.agg(
        F.count("*").alias("rows"),
        F.min("subscription_id").alias("lowest"),
        F.max("subscription_id").alias("highest"),
        F.min(DATE_COLUMNS[table]).alias("earliest"),
        F.max(loaded_at).cast("string").alias("through"),
        F.max(file_mtime).alias("modified"),
    )
    stats, total_rows = run_concurrently(raw.sparkSession, [stats.first, raw.count])
    new_watermark = (
        {"through": stats.through, "modified": stats.modified} if stats.rows else mark
    )
    staged_dfs = (stage(table, df) for df in (raw.filter(is_processed), new_rows, raw))
    return IncrementalLoad(*staged_dfs, stats, {**new_watermark, "rows": total_rows})


def _get_covered_subscriptions(
    subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    return with_covered_months(attach_plans(subscriptions, plans), as_of)


def _compute_net_mrr(
    covered_subscriptions: DataFrame, invoices: DataFrame, plans: DataFrame
) -> DataFrame:
    totals = mrr_by_plan(
        covered_subscriptions,
        aggregate_billed_amounts(invoices),
        plans,
        YearlyAnchor.SAME_MONTH,
    )
    return totals.select(*MART_KEYS, "net_mrr")
