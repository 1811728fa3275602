"""Validate raw billing rows and split them into clean and quarantine tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.functions.conditions import first_matching_label
from revtide.operators.rows import OCCURRENCES, expand_occurrences, spread, union_all
from revtide.operators.sizing import estimate_num_partitions
from revtide.operators.skew import find_hot_keys, lookup
from revtide.sources.billing import BillingSource, Source
from revtide.sources.schemas import get_id_column
from revtide.sources.validation import get_rejection_rules
from revtide.storage.tables import COMPACT_CODEC, Warehouse

# Tables to validate, in dependency order, mapped to the tables their foreign keys reference.
PARENT_TABLES = {
    "subscriptions": ("plans", "customers"),
    "invoices": ("subscriptions",),
    "payments": ("invoices",),
}


def quarantine_billing_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split subscriptions, invoices and payments into valid and rejected rows.

    Writes ``clean/<table>``, with unique ids and no orphans, and ``quarantine/<table>``, with all
    other rows in full. Returns the rejected rows with the first matching reason: superseded,
    repeated, missing_value, bad_value or orphan. Rejections cascade to child rows as orphans.
    """
    billing = BillingSource(spark, source)
    warehouse = Warehouse(spark, target, COMPACT_CODEC)
    scratch = Warehouse(spark, compression=COMPACT_CODEC)
    customer_ids = billing.raw("customers").select("customer_id").distinct()
    valid_dfs = {"plans": billing.raw("plans"), "customers": customer_ids}
    outputs = {}
    for table, parents in PARENT_TABLES.items():
        raw_df = billing.raw(table)
        flagged_df = scratch.store(
            table,
            _with_rejection_reason(
                table, raw_df, {name: valid_dfs[name] for name in parents}
            ),
        )
        valid_dfs[table] = flagged_df.filter("reason IS NULL").select(*raw_df.columns)
        outputs[f"clean/{table}"] = valid_dfs[table]
        outputs[f"quarantine/{table}"] = flagged_df.filter("reason IS NOT NULL")
    run_concurrently(
        spark, (partial(warehouse.store, *output) for output in outputs.items())
    )

    def read_rejections(table: str) -> DataFrame:
        rejected_df = warehouse.table(f"quarantine/{table}").read()
        row_id = f"{get_id_column(table)} AS row_id"
        return rejected_df.selectExpr(
            f"'{table}' AS table_name", row_id, "loaded_at", "reason"
        )

    return union_all(map(read_rejections, PARENT_TABLES))


def _with_rejection_reason(
    table: str, raw_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a rejection ``reason`` column to the raw rows, null for valid rows."""
    df = _flag_duplicates(raw_df, get_id_column(table))
    for name, parent_df in parents.items():
        join_key = get_id_column(name)
        parent_ids = parent_df.selectExpr(join_key, f"true AS in_{name}")
        df = lookup(df, parent_ids, [join_key], "left", sample_from=raw_df)
    is_orphan = F.expr(" OR ".join(f"in_{name} IS NULL" for name in parents))
    reason = F.coalesce(
        "surplus",
        first_matching_label({**get_rejection_rules(table), "orphan": is_orphan}),
    )
    return df.select(*raw_df.columns, reason.alias("reason"))


def _flag_duplicates(raw_df: DataFrame, key: str) -> DataFrame:
    """Add ``surplus``: null for one latest row per key, otherwise 'superseded' or 'repeated'."""
    hot_keys = find_hot_keys(raw_df, [key])
    non_skewed_df, *skewed_dfs = (
        [raw_df] if hot_keys is None else hot_keys.split(raw_df)
    )
    recency_window = Window.partitionBy(key).orderBy(F.desc("loaded_at"))
    duplicate_rules = {
        "superseded": F.rank().over(recency_window) > 1,
        "repeated": F.row_number().over(recency_window) > 1,
    }
    flagged_df = spread(
        non_skewed_df, [key], estimate_num_partitions(raw_df)
    ).withColumn("surplus", first_matching_label(duplicate_rules))
    return union_all(
        [flagged_df, *(_flag_hot_key_duplicates(df, key) for df in skewed_dfs)]
    )


def _flag_hot_key_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Flag duplicates by aggregation, since a window over a hot key would overload one task."""
    latest_row_expr = F.expr("max_by(struct(*), loaded_at) AS latest")
    latest_df = df.groupBy(key).agg(latest_row_expr).select("latest.*")
    duplicate_counts = (
        lookup(df, latest_df.selectExpr(key, "loaded_at AS latest_load"), [key])
        .groupBy(*df.columns, F.expr("loaded_at = latest_load AS is_latest"))
        .agg(F.expr(f"count(*) AS {OCCURRENCES}"))
        .selectExpr(
            *df.columns,
            "IF(is_latest, 'repeated', 'superseded') AS surplus",
            f"{OCCURRENCES} - IF(is_latest, 1, 0) AS {OCCURRENCES}",
        )
    )
    return union_all([latest_df, expand_occurrences(duplicate_counts)])
