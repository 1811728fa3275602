"""Read the billing tables in raw, staged (renamed) or current (deduplicated) form."""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from revtide.operators.revenue import attach_plans
from revtide.operators.rows import latest_rows
from revtide.operators.sizing import repartition_and_aggregate
from revtide.operators.skew import get_input_bytes, lookup
from revtide.sources.schemas import (
    COLUMNS,
    LOADED_AT,
    LOADED_TABLES,
    get_id_column,
    require_columns,
    get_schema_ddl,
)
from revtide.storage.files import SharedPath
from revtide.storage.tables import StoredTable

# A folder holds a table as ``<table>.parquet``, or as ``<table>`` if another job stored it there.
# ``catalog:<database>`` can replace a folder. Folders are searched in order for the first match.
Folders = str | PathLike | Sequence[str | PathLike]
Source = Folders | Mapping[str, DataFrame]
CATALOG_PREFIX = "catalog:"

# Raw column names mapped to reporting column names, per table.
COLUMN_RENAMES = {
    "customers": {"customer_email": "email", "customer_address": "address"},
    "plans": {"recurring": "billing_type"},
    "invoices": {"total_due": "amount_due"},
    "line_items": {
        "amount": "balance_adjustment",
        "description": "adjustment_description",
    },
    "discounts": {"valid_from": "discount_valid_from", "valid_to": "discount_valid_to"},
    "subscription_discounts": {"sub_discount_id": "subscription_discount_id"},
}


class CatalogTable(NamedTuple):
    name: str


def stage(table: str, raw_df: DataFrame) -> DataFrame:
    """Apply the reporting column names and drop the load timestamp, without cleaning the data."""
    return raw_df.withColumnsRenamed(COLUMN_RENAMES.get(table, {})).drop(LOADED_AT)


class BillingSource:
    """Reader for one source's billing tables. Each table is opened lazily on first access."""

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """Return all loaded rows in the declared schema. Raise if a column is missing."""
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def staged(self, table: str) -> DataFrame:
        """Return all rows with reporting column names, including duplicates and older versions."""
        return stage(table, self.raw(table))

    def current(self, table: str, tasks: int | None = None) -> DataFrame:
        """Return the most recently loaded row for each id, with reporting column names.

        ``tasks`` optionally sets the number of partitions used for deduplication.
        """
        if table not in LOADED_TABLES:
            return self.staged(table)
        key = get_id_column(table)
        latest_df = repartition_and_aggregate(
            self.raw(table), [key], partial(latest_rows, key=key), tasks
        )
        return stage(table, latest_df)

    def current_joined(
        self, table: str, parent_df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join the table's current rows to ``parent_df`` on a potentially skewed key."""
        return lookup(
            self.current(table), parent_df, [key], how, sample_from=self.raw(table)
        )

    def staged_subscription_plans(self) -> DataFrame:
        """Join all loaded subscription rows to their plans, dropping rows with an unknown plan."""
        return attach_plans(self.staged("subscriptions"), self.staged("plans"))

    def current_subscription_plans(self) -> DataFrame:
        """Join each subscription's latest row to its plan, dropping rows with an unknown plan."""
        return attach_plans(self.current("subscriptions"), self.staged("plans"))

    def fingerprint(self, table: str) -> int:
        """Return a content hash to detect changes in a reference table with no load timestamp."""
        hash_expr = "coalesce(bit_xor(xxhash64(to_json(struct(*)))), 0)"
        return self.raw(table).selectExpr(hash_expr).first()[0]

    def files_version(self, *tables: str) -> str | None:
        """Hash the tables' file metadata to detect changes; return None if a table has no files."""
        digest = hashlib.sha256()
        for table in tables:
            files = sorted(self.raw(table).inputFiles())
            location = self.locate(table)
            if not files:
                return None
            modified_at = (
                isinstance(location, str)
                and SharedPath(self._spark, location).modified_at()
            )
            digest.update(
                repr((files, get_input_bytes(self.raw(table)), modified_at)).encode()
            )
        return digest.hexdigest()

    def lasting_name(self, table: str) -> str:
        """Return a SQL identifier for the table that is valid across sessions."""
        location = self._find(table)
        if isinstance(location, DataFrame):
            raise ValueError(
                f"{table} is given as a DataFrame, which no other session can read"
            )
        if isinstance(location, CatalogTable):
            return location.name
        path = (
            location.current_folder() if isinstance(location, StoredTable) else location
        )
        return f"parquet.`{SharedPath(self._spark, path)}`"

    def locate(self, table: str) -> str | DataFrame:
        """Return the table's Parquet path, or a DataFrame if it is not stored as plain files."""
        location = self._find(table)
        if isinstance(location, CatalogTable):
            return self._spark.table(location.name)
        return location.read() if isinstance(location, StoredTable) else location

    def _find(self, table: str) -> str | CatalogTable | StoredTable | DataFrame:
        if isinstance(self._source, Mapping):
            return self._source[table]
        folders = (
            [self._source] if isinstance(self._source, str | PathLike) else self._source
        )
        for folder in folders:
            if (location := self._look_in(str(folder), table)) is not None:
                return location
        raise FileNotFoundError(f"no table {table} in {self._source}")

    def _look_in(
        self, folder: str, table: str
    ) -> str | CatalogTable | StoredTable | None:
        if folder.startswith(CATALOG_PREFIX):
            name = f"{folder.removeprefix(CATALOG_PREFIX)}.{table}"
            return CatalogTable(name) if self._spark.catalog.tableExists(name) else None
        path = f"{folder.rstrip('/')}/{table}"
        if SharedPath(self._spark, f"{path}.parquet").exists():
            return f"{path}.parquet"
        stored_table = StoredTable(self._spark, path)
        return stored_table if stored_table.exists() else None

    def _open(self, table: str) -> DataFrame:
        columns = COLUMNS[table]
        path_or_df = self.locate(table)
        if isinstance(path_or_df, DataFrame):
            require_columns(table, path_or_df.columns)
            return path_or_df.selectExpr(
                *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in columns.items())
            )
        df = (
            self._spark.read.schema(get_schema_ddl(table))
            .parquet(path_or_df)
            .selectExpr(*columns)
        )
        if not columns.keys() <= _read_first_file_columns(df):
            require_columns(table, self._spark.read.parquet(path_or_df).columns)
        return df


def _read_first_file_columns(df: DataFrame) -> set[str]:
    """Read column names from the first Parquet file's footer without running a Spark job.

    The result matches Spark's schema inference, excluding partition columns.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return set()
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(files[0])
    )
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return {schema.getFieldName(i) for i in range(schema.getFieldCount())}
