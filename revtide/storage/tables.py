"""Parquet tables that can be overwritten while they are being read.

Spark's overwrite mode deletes a table before writing the new one, so a job that fails in
between loses the data, and a job cannot read the table it is overwriting. Here every write
goes to a new ``snapshot=N`` folder and is committed only once its manifest exists. The manifest
also stores the writer's metadata (``notes``), such as the last batch applied, so data and
progress are committed atomically. A table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Collection
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revtide.functions.conditions import sql_text
from revtide.storage.files import SharedPath
from revtide.storage.scratch import create_scratch_folder

log = logging.getLogger(__name__)

SNAPSHOT_PREFIX = "snapshot="
MANIFEST_FILE = "_manifest.json"

RANGE_BYTES_SETTING = "spark.revtide.rangeBytes"
DEFAULT_RANGE_BYTES = 32 << 20
MIN_ID = -(2**63)
# Estimated size of one value, used to size data that has not been written yet.
VALUE_BYTES = 8
# Ranges are hash-partitioned across tasks, so use more tasks than ranges to limit collisions.
TASKS_PER_RANGE = 2

# The Parquet codec for tables as large as their source, where size matters more than speed.
COMPACT_CODEC = "zstd"


class StoredTable:
    """A table that is overwritten in full, or per partition if ``partition_by`` is given.

    With a ``schema`` (DDL string) the table reads as empty until its first write. ``compression``
    overrides the session's Parquet codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: str | None = None,
        compression: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._partition_by = partition_by
        self._compression = compression
        self._written_here: set[str] = set()
        self._listed: list[str] = []

    def exists(self) -> bool:
        return bool(self._manifest())

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit."""
        return self._manifest().get("notes", {})

    def partitions(self) -> set[str]:
        """Return the partition values of all non-empty partitions."""
        return set(self._manifest().get("folders", ()))

    def partition_bytes(self, partitions: Collection[Any]) -> dict[Any, int]:
        """Return the stored size in bytes of each given partition, omitting empty ones."""
        folders = self._manifest()["folders"]
        return {
            p: self._at(folders[str(p)]).size() for p in partitions if str(p) in folders
        }

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the committed rows, scanning only ``partitions`` if given."""
        manifest = self._manifest()
        if not manifest:
            if self._schema is None:
                raise FileNotFoundError(f"no table has been stored at {self.path}")
            return self._spark.read.schema(self._schema).parquet()
        folders = manifest["folders"]
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        schema = StructType.fromJson(manifest["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        paths = sorted(f"{self.path}/{folders[partition]}" for partition in selected)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Any] | None = None,
        gathered: bool = False,
        **notes: Any,
    ) -> "StoredTable":
        """Atomically overwrite the whole table, or only the given partitions, with ``rows``.

        Set ``gathered`` to skip the shuffle if ``rows`` is already clustered by partition.
        """
        previous_folders = self._manifest().get("folders", {})
        snapshot = _next_snapshot_name(self._snapshots())
        folders = self._write(rows, snapshot, gathered)
        self._listed = [*self._listed, snapshot]
        self._written_here.update(folders.values())
        if partitions is not None:
            replaced = set(map(str, partitions))
            if unexpected := folders.keys() - replaced:
                raise ValueError(
                    f"rows lie outside the partitions to replace: {sorted(unexpected)}"
                )
            folders |= {
                p: previous_folders[p] for p in previous_folders.keys() - replaced
            }
        schema = rows.schema.jsonValue()
        manifest = {
            "snapshot": snapshot,
            "schema": schema,
            "folders": folders,
            "notes": notes,
        }
        self._at(snapshot, MANIFEST_FILE).publish_text(json.dumps(manifest))
        log.info("committed %s/%s %s", self.path, snapshot, notes)
        self._drop_own_folders(keep={*folders.values(), *previous_folders.values()})
        return self

    def current_folder(self) -> str:
        """Return the path of an unpartitioned table's current snapshot."""
        return str(self._at(self._manifest()["folders"][""]))

    def publish_as(self, name: str) -> None:
        """Register an unpartitioned table's current snapshot as an external catalog table.

        An existing view or external table with that name is replaced. A managed table owns its
        files, so it is never dropped and publishing fails instead.
        """
        spark = self._spark
        schema = self.read().schema
        folder = self.current_folder()
        table_type = (
            spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType
        )
        if table_type == "EXTERNAL" and spark.table(name).schema == schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(folder)}")
            return
        if table_type in ("VIEW", "EXTERNAL"):
            spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
        spark.catalog.createTable(name, folder, "parquet", schema)

    def outdated_snapshots(self) -> list[str]:
        """Return the paths of older, unreferenced snapshots that the table's owner may delete."""
        manifest = self._manifest()
        in_use = {
            folder.partition("/")[0] for folder in manifest.get("folders", {}).values()
        }
        older = (
            s
            for s in self._at().children(SNAPSHOT_PREFIX)
            if s < manifest.get("snapshot", "")
        )
        return [
            f"{self.path}/{snapshot}" for snapshot in older if snapshot not in in_use
        ]

    def _write(self, rows: DataFrame, snapshot: str, gathered: bool) -> dict[str, str]:
        """Write a new snapshot and return a mapping of partition value to folder."""
        path = f"{self.path}/{snapshot}"
        partition_col = self._partition_by
        if partition_col is None:
            rows.write.parquet(path, compression=self._compression)
            return {"": snapshot}
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rows = rows if gathered else rows.hint("rebalance", partition_col)
        rows.write.partitionBy(partition_col).parquet(
            path, compression=self._compression
        )
        folder_names = self._at(snapshot).children(f"{partition_col}=")
        return {name.partition("=")[2]: f"{snapshot}/{name}" for name in folder_names}

    def _drop_own_folders(self, keep: set[str]) -> None:
        """Delete stale folders written by this instance. Data from other runs is never deleted."""
        for folder in self._written_here - keep:
            self._at(folder).remove()
        self._written_here &= keep

    def _manifest(self) -> dict[str, Any]:
        for snapshot in reversed(self._snapshots()):
            manifest_path = self._at(snapshot, MANIFEST_FILE)
            if manifest_path.exists():
                return json.loads(manifest_path.read_text())
        return {}

    def _snapshots(self) -> list[str]:
        """List the snapshot folders in order. The listing is cached until the latest changes."""
        cached = self._listed
        if (
            not cached
            or not self._at(cached[-1]).exists()
            or self._at(_next_snapshot_name(cached)).exists()
        ):
            self._listed = self._at().children(SNAPSHOT_PREFIX)
        return self._listed

    def _at(self, *parts: str) -> SharedPath:
        return SharedPath(self._spark, "/".join([self.path, *parts]))


def _next_snapshot_name(snapshots: list[str]) -> str:
    last_version = int(snapshots[-1].removeprefix(SNAPSHOT_PREFIX)) if snapshots else 0
    return f"{SNAPSHOT_PREFIX}{last_version + 1:09d}"


class KeyedTable:
    """A table range-partitioned on an integer key, so merges rewrite only the affected ranges.

    A range is identified by its lower bound and extends to the next range. Ranges larger than
    ``spark.revtide.rangeBytes`` are split, so merge cost scales with the batch rather than the
    table. IDs usually increase over time, so a load of recent rows affects only a few ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: str,
        compression: str | None = None,
    ):
        self.key = key
        storage_schema = f"{schema}, id_range bigint"
        self._table = StoredTable(spark, path, storage_schema, "id_range", compression)
        self._range_bytes = int(
            spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
        )

    def exists(self) -> bool:
        return self._table.exists()

    def notes(self) -> dict[str, Any]:
        return self._table.notes()

    def read(self, ranges: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only those in ``ranges`` as returned by :meth:`ranges_of`."""
        return self._table.read(ranges).drop("id_range")

    def matching(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Return the stored rows that match ``rows`` on the table key and ``extra_keys``."""
        keys = [self.key, *extra_keys]
        return self.read(self.ranges_of(rows)).join(
            rows.select(keys).distinct(), keys, "left_semi"
        )

    def merge(
        self,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Rewrite the ranges containing the keys in ``keys_df`` with ``merge_fn(existing_df)``."""
        ranges = self.ranges_of(keys_df)
        self._replace(merge_fn(self.read(ranges)), ranges, notes)
        self._split_oversized(ranges, notes)

    def fold(
        self,
        batch: DataFrame,
        merge_fn: Callable[[DataFrame, list[str]], DataFrame],
        **notes: Any,
    ) -> None:
        """Merge a batch that has no hot keys, using one shuffle where :meth:`merge` needs two.

        ``merge_fn`` receives the union of the stored rows and the batch, plus the columns it must
        group or window by and preserve. A range the batch would overflow is split before writing.
        """
        ranges = self._ranges_with_room(batch)
        rows = (
            self.read(ranges)
            .unionByName(batch, allowMissingColumns=True)
            .withColumn("id_range", self._range_among(ranges))
            .repartition(max(TASKS_PER_RANGE * len(ranges), 1), "id_range")
        )
        self._table.replace(
            merge_fn(rows, ["id_range", self.key]), ranges, gathered=True, **notes
        )
        self._split_oversized(ranges, notes)

    def ranges_of(self, rows: DataFrame) -> list[int]:
        """Return the ranges that contain the keys in ``rows``."""
        ranges = self._ranges()
        if len(ranges) == 1:
            return ranges
        ranges_df = (
            rows.dropna(subset=[self.key]).select(self._range_among(ranges)).distinct()
        )
        return sorted(row[0] for row in ranges_df.collect())

    def _ranges(self) -> list[int]:
        return sorted({MIN_ID, *map(int, self._table.partitions())})

    def _ranges_with_room(self, batch: DataFrame) -> list[int]:
        """Like :meth:`ranges_of`, but split any range where the batch alone exceeds the limit."""
        keys_df = batch.select(
            self.key, self._range_among(self._ranges()).alias("id_range")
        )
        counts = keys_df.groupBy("id_range").count().collect()
        sizes = {
            start: count * len(batch.columns) * VALUE_BYTES for start, count in counts
        }
        splits = self._cuts(
            sizes, lambda ranges: keys_df.filter(F.col("id_range").isin(*ranges))
        )
        return sorted(set(sizes).union(*splits.values())) or self.ranges_of(batch)

    def _split_oversized(self, ranges: list[int], notes: dict[str, Any]) -> None:
        while splits := self._cuts(
            self._table.partition_bytes(ranges), self._table.read
        ):
            ranges = sorted(set(splits).union(*splits.values()))
            self._replace(self.read(splits), ranges, notes)

    def _replace(
        self, rows: DataFrame, ranges: list[int], notes: dict[str, Any]
    ) -> None:
        self._table.replace(
            rows.withColumn("id_range", self._range_among(ranges)), ranges, **notes
        )

    def _range_among(self, ranges: list[int]) -> Column:
        """Binary search the ascending ``ranges`` for the last one starting at or below the key."""
        bounds_str = F.lit(" ".join(map(str, ranges or [MIN_ID])))
        bounds = F.split(bounds_str, " ").cast("array<bigint>")
        steps = F.lit([1 << bit for bit in range(len(ranges).bit_length(), -1, -1)])

        def advance(idx: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, idx + step) <= F.col(self.key), idx + step
            ).otherwise(idx)

        return F.get(
            bounds, F.aggregate(steps, F.lit(0), advance) if len(ranges) > 1 else 0
        )

    def _cuts(
        self, sizes: dict[int, int], read_ranges: Callable[[Collection[int]], DataFrame]
    ) -> dict[int, set[int]]:
        """Return split points that divide each oversized range into parts of half the size limit.

        An ID with enough rows to fill a part gets its own range.
        """
        oversized = {
            start: size for start, size in sizes.items() if size > self._range_bytes
        }
        if not oversized:
            return {}
        num_parts = 2 * max(oversized.values()) // self._range_bytes
        fractions = [i / num_parts for i in range(num_parts)]
        quantiles = F.percentile_approx(self.key, fractions, accuracy=100 * num_parts)
        key_stats = (
            read_ranges(oversized).groupBy("id_range").agg(quantiles, F.max(self.key))
        )
        splits = {
            start: {
                max(upper, lower + 1)
                for lower, upper in pairwise(ids)
                if lower < max_id
            }
            for start, ids, max_id in key_stats.collect()
        }
        return {start: ids for start, ids in splits.items() if ids}


class Warehouse:
    """The root folder for a job's tables. Defaults to a scratch folder if no target is given."""

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self._compression = compression
        self.folder = (
            str(target).rstrip("/") if target else create_scratch_folder(spark)
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, schema: str | None = None, partition_by: str | None = None
    ) -> StoredTable:
        return StoredTable(
            self.spark, self.path(name), schema, partition_by, self._compression
        )

    def keyed_table(self, name: str, key: str, schema: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), key, schema, self._compression)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table in full and return a DataFrame that reads the stored rows."""
        return self.table(name).replace(rows).read()


def create_scratch_table(spark: SparkSession) -> StoredTable:
    """Create a table to overwrite on each iteration or batch, retaining the last two snapshots."""
    return Warehouse(spark).table("rows")
