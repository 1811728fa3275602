"""End-to-end build, from the nine raw sources to the materialized marts."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.defaults import AS_OF
from revtide.functions.conditions import sql_text
from revtide.operators.assertions import count_failures
from revtide.operators.movements import classify_movements, build_movement_waterfall
from revtide.operators.revenue import YearlyAnchor
from revtide.operators.rows import expand_occurrences, union_all
from revtide.operators.totals import MART_KEYS
from revtide.plans import models
from revtide.plans.marts import compute_plan_totals
from revtide.plans.quality import ASSERTIONS, audited_models, row_weight
from revtide.plans.staging import publish_staging_view
from revtide.plans.views import build_view_sql
from revtide.sources.billing import BillingSource, Source
from revtide.sources.schemas import TABLES
from revtide.storage.scratch import materialize
from revtide.storage.tables import Warehouse

EVENTS_MODEL = "movement_events"
WATERFALL_MODEL = "mrr_movements_mart"

# Each mart's label and primary metric column.
MARTS = {
    "gross_mrr_mart": ("gross", "gross_mrr"),
    "net_mrr_mart": ("net", "net_mrr"),
    "collected_mrr_mart": ("collected", "collected_mrr"),
    WATERFALL_MODEL: ("movements", "net_mrr_movement"),
}
MATERIALIZED_MODELS = (EVENTS_MODEL, *MARTS)

# Each model's upstream dependencies. A model depends only on earlier layers.
LAYERS: tuple[dict[str, tuple[str, ...]], ...] = (
    dict.fromkeys(TABLES, ()),
    {"subscription_plans": ("subscriptions", "plans")},
    {
        "subscription_mrr": ("subscription_plans", "invoices"),
        "subscription_collections": ("subscription_plans", "invoices", "payments"),
        EVENTS_MODEL: ("subscription_plans",),
    },
    {
        "gross_mrr_mart": ("subscription_mrr",),
        "net_mrr_mart": ("subscription_mrr",),
        "collected_mrr_mart": ("subscription_collections",),
        WATERFALL_MODEL: (EVENTS_MODEL,),
    },
)
MODEL_DEPENDENCIES = {
    model: inputs for layer in LAYERS for model, inputs in layer.items()
}

OUTCOME_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "status": pa.string(),
        "failed_checks": pa.int64(),
        "row_count": pa.int64(),
    }
)


def build_revenue_marts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    run_id: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish all views, write the movement events and four marts, and return the marts' union.

    Data is not cleaned, and invalid values never fail the build. Each table is replaced atomically,
    so an interrupted build is safe to rerun. A rerun with the same ``run_id`` skips completed
    tables. If ``database`` is given, all models are registered in it.
    """
    billing = BillingSource(spark, source)
    warehouse = Warehouse(spark, target)
    _publish_views(spark, billing, MODEL_DEPENDENCIES, as_of)
    metadata = {"run_id": run_id, "as_of": as_of.isoformat()}
    pending_models = [
        name
        for name in MATERIALIZED_MODELS
        if run_id is None or warehouse.table(name).notes() != metadata
    ]
    materialize_tables(billing, warehouse, as_of, pending_models, metadata)
    _publish_in_catalog(billing, warehouse, MODEL_DEPENDENCIES, as_of, database)

    def read_mart_metric(name: str, label: str, metric_col: str) -> DataFrame:
        keys = ("billing_month", "product_id", "plan_id", "billing_type")
        mart = warehouse.table(name).read()
        return mart.selectExpr(f"'{label}' AS mart", *keys, f"{metric_col} AS amount")

    return union_all(read_mart_metric(name, *spec) for name, spec in MARTS.items())


def tested_build(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    database: str | None = None,
) -> DataFrame:
    """Build and test each layer in order, skipping models downstream of a failed assertion.

    Returns each model's status, failed assertion count and row count. A model is 'skipped' if a
    dependency did not pass, and a skipped table keeps its existing data. If ``database`` is given,
    the models that were built are registered in it.
    """
    billing = BillingSource(spark, source)
    warehouse = Warehouse(spark, target)
    outcomes: dict[str, dict[str, Any]] = {}
    for layer in LAYERS:
        runnable = [
            model
            for model, inputs in layer.items()
            if all(outcomes[name]["status"] == "passed" for name in inputs)
        ]
        outcomes |= {model: {"model": model, "status": "skipped"} for model in layer}
        if runnable:
            _publish_views(spark, billing, runnable, as_of)
            materialize_tables(
                billing, warehouse, as_of, runnable, {"as_of": as_of.isoformat()}
            )
            _publish_in_catalog(billing, warehouse, runnable, as_of, database)
            test_results = _test_models(billing, warehouse, as_of, runnable).collect()
            outcomes |= {row.model: row.asDict() for row in test_results}
    return spark.createDataFrame(
        pa.Table.from_pylist(list(outcomes.values()), OUTCOME_SCHEMA)
    )


def _publish_views(
    spark: SparkSession, billing: BillingSource, names: Collection[str], as_of: date
) -> None:
    """Publish the models in ``names`` that are views."""
    raw_tables = {table: billing.raw(table) for table in TABLES}
    for table in TABLES:
        if table in names:
            publish_staging_view(billing, table)
    if "subscription_plans" in names:
        models.subscription_plans(spark, raw_tables)
    if "subscription_mrr" in names:
        models.subscription_mrr(spark, raw_tables, as_of)
    if "subscription_collections" in names:
        models.subscription_collections(spark, raw_tables, as_of)


def _publish_in_catalog(
    billing: BillingSource,
    warehouse: Warehouse,
    names: Collection[str],
    as_of: date,
    database: str | None,
) -> None:
    """Register models as persistent catalog objects. ``names`` must be in dependency order."""
    if not database:
        return
    spark = warehouse.spark
    location = sql_text(warehouse.path("catalog"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    for name in names:
        if name in MATERIALIZED_MODELS:
            warehouse.table(name).publish_as(f"{database}.{name}")
        else:
            query = build_view_sql(billing, name, database, as_of)
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def materialize_tables(
    billing: BillingSource,
    warehouse: Warehouse,
    as_of: date,
    names: Collection[str],
    metadata: Mapping[str, Any],
) -> None:
    """Write the models in ``names`` that are tables, in dependency order."""

    def write_table(name: str, df: DataFrame) -> None:
        warehouse.table(name).replace(df, **metadata)

    def write_movement_tables() -> None:
        if EVENTS_MODEL in names:
            events = classify_movements(billing.staged_subscription_plans())
            write_table(EVENTS_MODEL, expand_occurrences(events))
        if WATERFALL_MODEL in names:
            write_table(
                WATERFALL_MODEL,
                build_movement_waterfall(warehouse.table(EVENTS_MODEL).read()),
            )

    def write_revenue_marts() -> None:
        metrics = {
            name: MARTS[name][1]
            for name in names
            if name in MARTS and name != WATERFALL_MODEL
        }
        if not metrics:
            return
        include_cash = "collected_mrr" in metrics.values()
        totals = materialize(
            compute_plan_totals(billing, as_of, YearlyAnchor.SAME_MONTH, include_cash)
        )
        marts = {
            name: totals.select(*MART_KEYS, metric) for name, metric in metrics.items()
        }
        run_concurrently(
            warehouse.spark, (partial(write_table, *mart) for mart in marts.items())
        )

    run_concurrently(warehouse.spark, [write_movement_tables, write_revenue_marts])


def _test_models(
    billing: BillingSource, warehouse: Warehouse, as_of: date, names: Collection[str]
) -> DataFrame:
    """Return one row per model with its status, failed assertion count and row count."""
    assertions = [assertion for assertion in ASSERTIONS if assertion.model in names]
    dfs = audited_models(billing, assertions, as_of)
    dfs |= {
        name: warehouse.table(name).read()
        for name in MATERIALIZED_MODELS
        if name in names
    }

    def count_rows(name: str) -> DataFrame:
        row_count_sql = f"coalesce(sum({row_weight(dfs[name])}), 0) AS size"
        return dfs[name].selectExpr(
            f"'{name}' AS model", row_count_sql, "0L AS failures"
        )

    results = [count_rows(name) for name in names]
    if assertions:
        results.append(count_failures(dfs, assertions))
    return (
        union_all(results)
        .groupBy("model")
        .agg(
            F.expr("count_if(failures > 0) AS failed_checks"),
            F.expr("sum(size) AS row_count"),
        )
        .withColumn("status", F.expr("IF(failed_checks > 0, 'failed', 'passed')"))
    )
