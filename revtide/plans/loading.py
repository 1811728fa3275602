"""Ingestion of source data from landing files into raw warehouse tables."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.concurrency import run_concurrently
from revtide.operators.profiles import compute_exact_profile
from revtide.operators.rows import union_all
from revtide.sources.billing import BillingSource, Source
from revtide.sources.landing import (
    FILE_FORMATS,
    read_landing_files,
    write_landing_files,
)
from revtide.sources.schemas import TABLES
from revtide.storage.files import SharedPath
from revtide.storage.scratch import create_scratch_folder
from revtide.storage.tables import COMPACT_CODEC, Warehouse


def load_table(
    warehouse: Warehouse, table: str, file_format: str, folder: str
) -> DataFrame:
    """Overwrite the raw table with the contents of its landing folder and return it."""
    landing_df = read_landing_files(warehouse.spark, table, file_format, folder)
    return warehouse.store(f"raw_{file_format}/{table}", landing_df)


def load_landing_folder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Load one landing subfolder of CSV or JSON files per table and profile the loaded data."""
    warehouse = Warehouse(spark, target, COMPACT_CODEC)
    load_tasks = (
        partial(load_table, warehouse, t, file_format, f"{source}/{t}") for t in TABLES
    )
    return compute_exact_profile(
        dict(zip(TABLES, run_concurrently(spark, load_tasks), strict=True))
    )


def load_source_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export all sources as CSV and JSON, load both into raw tables, and profile every column.

    The profiles for both formats must match the originals, which verifies that the round trip
    through landing files is lossless. Reloading is idempotent because it overwrites the tables.
    """
    billing = BillingSource(spark, source)
    warehouse = Warehouse(spark, target, COMPACT_CODEC)

    def export_and_load(table: str, file_format: str) -> DataFrame:
        folder = f"{create_scratch_folder(spark)}/{table}"
        write_landing_files(billing.raw(table), file_format, folder, gzipped=True)
        loaded_df = load_table(warehouse, table, file_format, folder)
        SharedPath(spark, folder).remove()
        return loaded_df

    table_format_pairs = list(product(TABLES, FILE_FORMATS))
    results = run_concurrently(
        spark, (partial(export_and_load, *pair) for pair in table_format_pairs)
    )
    loaded_tables = dict(zip(table_format_pairs, results, strict=True))
    return union_all(
        compute_exact_profile(
            {table: loaded_tables[table, file_format] for table in TABLES}
        ).select(F.lit(file_format).alias("file_format"), "*")
        for file_format in FILE_FORMATS
    )
