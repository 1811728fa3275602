"""Publish builds to a catalog for analysts, and gate builds on source freshness."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.defaults import AS_OF, NOW
from revtide.operators.rows import union_all
from revtide.plans import build, freshness
from revtide.plans.build import MODEL_DEPENDENCIES, MATERIALIZED_MODELS
from revtide.plans.freshness import FreshnessLimits
from revtide.plans.verdicts import STATUSES_BY_SEVERITY
from revtide.sources.billing import BillingSource, Folders, Source
from revtide.sources.schemas import TABLES
from revtide.storage.tables import Warehouse

# Thresholds for the financial close: invoices must be current, but subscription discounts may lag.
CLOSING_FRESHNESS_LIMITS = (
    FreshnessLimits(
        "invoices", warn_after=timedelta(hours=2), error_after=timedelta(hours=4)
    ),
    FreshnessLimits("subscription_discounts", exempt=True),
)
FRESHNESS_GATE_SCHEMA = pa.schema(
    dict.fromkeys(["table_name", "freshness", "action"], pa.string())
    | {"row_count": pa.int64()}
)


def publish_revenue_catalog(
    spark: SparkSession,
    source: Folders,
    target: str | None = None,
    database: str = "revenue",
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the twelve views, the events and the four marts to a database, and profile them.

    Other database objects are unchanged. Returns each column's row count, null count and sum,
    queried by name from a new session to verify that nothing depends on the build session.
    """
    build.build_revenue_marts(spark, source, target, as_of, database=database)
    new_session = spark.newSession()
    profiles = union_all(
        _profile_model(new_session, database, model) for model in MODEL_DEPENDENCIES
    )
    return spark.createDataFrame(profiles.toArrow())


def build_if_fresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    now: datetime = NOW,
    limits: Sequence[FreshnessLimits] = (),
) -> DataFrame:
    """Rebuild the materialized tables whose sources are fresh enough, and skip the rest.

    ``limits`` is passed to ``source_freshness``. Each table inherits its worst upstream status and
    is skipped on 'error'. Returns the status and post-run row count of each source and table.
    """
    billing = BillingSource(spark, source)
    warehouse = Warehouse(spark, target)
    raw_dfs = {table: billing.raw(table) for table in TABLES}
    freshness_df = freshness.source_freshness(spark, raw_dfs, now, limits)
    statuses = dict(freshness_df.select("table_name", "status").collect())
    for model, dependencies in MODEL_DEPENDENCIES.items():
        worst_status = max(
            (statuses[name] for name in dependencies),
            key=STATUSES_BY_SEVERITY.index,
            default="exempt",
        )
        statuses.setdefault(model, worst_status)

    actions = {
        name: "held" if statuses[name] == "error" else "built"
        for name in MATERIALIZED_MODELS
    }
    fresh_models = [name for name in MATERIALIZED_MODELS if actions[name] == "built"]
    build.materialize_tables(
        billing, warehouse, as_of, fresh_models, {"as_of": as_of.isoformat()}
    )

    tables = {name: warehouse.table(name) for name in MATERIALIZED_MODELS}
    existing_dfs = raw_dfs | {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    counts = run_concurrently(spark, [df.count for df in existing_dfs.values()])
    row_counts = dict(zip(existing_dfs, counts, strict=True))
    table_names = [*TABLES, *MATERIALIZED_MODELS]
    columns = [
        table_names,
        *(
            [mapping.get(name) for name in table_names]
            for mapping in (statuses, actions, row_counts)
        ),
    ]
    return spark.createDataFrame(pa.table(columns, schema=FRESHNESS_GATE_SCHEMA))


def freshness_gated_build(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    as_of: date = AS_OF,
    now: datetime = NOW,
    limits: Sequence[FreshnessLimits] = CLOSING_FRESHNESS_LIMITS,
) -> DataFrame:
    """Run ``build_if_fresh`` with the default limits, then with ``limits``, and return both results.

    Shows which tables a change of freshness policy would skip, and their resulting row counts.
    """
    folder = Warehouse(spark, target).folder
    runs = (
        build_if_fresh(spark, source, folder, as_of, now, run_limits)
        for run_limits in ((), limits)
    )
    numbered_runs = enumerate(runs, start=1)
    return union_all(
        run.select(F.lit(number).alias("run_number"), "*")
        for number, run in numbered_runs
    )


def _profile_model(session: SparkSession, database: str, model: str) -> DataFrame:
    qualified_name = f"{database}.{model}"
    df = session.table(qualified_name)
    table_type = (
        "view"
        if session.catalog.getTable(qualified_name).tableType == "VIEW"
        else "table"
    )
    stats_sql = ", ".join(
        f"""struct('{column}' AS column_name, '{table_type}' AS kind, count(*) AS row_count,
                   count(*) - count({column}) AS null_count,
                   {f"sum({column})" if data_type == "double" else "double(NULL)"} AS total)"""
        for column, data_type in df.dtypes
    )
    stats_df = df.selectExpr(f"array({stats_sql}) AS columns")
    return stats_df.selectExpr(f"'{model}' AS model", "inline(columns)")
