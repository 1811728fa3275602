"""Helpers for reading a billing table as a stream and applying each micro-batch exactly once."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtide.operators.rows import (
    OCCURRENCES,
    with_occurrences,
    top_n_per_key,
    latest_rows,
)
from revtide.operators.skew import find_hot_keys
from revtide.sources.billing import BillingSource, Folders
from revtide.sources.schemas import get_schema_ddl
from revtide.storage.files import SharedPath
from revtide.storage.tables import KeyedTable, StoredTable, Warehouse

# Process a backlog in at least this many batches, so an interruption does not lose all progress.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000
CHUNKS_PER_EXPORT = 2 * BACKLOG_BATCHES

# State with one entry per day needs few state stores, regardless of the session's partition count.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_settings_lock = threading.Lock()


def open_stream(warehouse: Warehouse, source: Folders, table: str) -> DataFrame:
    """Read a raw table as a file stream with its declared schema.

    A folder is streamed in place. A single file is treated as a complete export: it is split
    into chunks in the warehouse once and replayed from there.
    """
    spark = warehouse.spark
    billing = BillingSource(warehouse.spark, source)
    raw_df = billing.raw(table)
    folder = billing.locate(table)
    if isinstance(folder, DataFrame):
        raise ValueError(
            f"only Parquet files can be streamed, and {table} is not given as such"
        )
    if SharedPath(spark, folder).is_file():
        folder = _split_into_chunks(raw_df, warehouse.path(f"replay/{table}"))
    num_files = SharedPath(spark, folder).count_children()
    files_per_batch = min(
        max(math.ceil(num_files / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return (
        reader.option("maxFileAge", "36500d")
        .parquet(folder)
        .selectExpr(*raw_df.columns)
    )


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all available batches, resuming from the job's checkpoint in the warehouse.

    Spark replays the last batch after an interruption, so ``apply_batch`` must be idempotent.
    ``settings`` apply to this query only.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(availableNow=True)
        .foreachBatch(apply_batch)
    )
    with _override_settings(warehouse.spark, settings or {}):
        query = writer.start()
    query.awaitTermination()


def run_distinct_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame, int], None],
) -> None:
    """Like :func:`run_stream`, but deduplicate rows across batches, keeping the first occurrence.

    The stream's first column must be an ID. A state table keyed on it records each row's first
    batch ID, which does not change on replay. Unlike ``dropDuplicates``, this combines duplicates
    map-side, before the shuffle.
    """
    schema = f"{stream.schema.toDDL()}, first_batch bigint"
    seen_table = warehouse.keyed_table(f"state/{name}_seen", stream.columns[0], schema)

    def deduplicate_and_apply(batch: DataFrame, batch_id: int) -> None:
        tagged_df = batch.withColumn("first_batch", F.lit(batch_id))
        first_batch = F.min("first_batch").alias("first_batch")
        seen_table.merge(
            batch,
            lambda df: df.unionByName(tagged_df)
            .groupBy(batch.columns)
            .agg(first_batch),
        )
        new_df = seen_table.read(seen_table.ranges_of(batch)).filter(
            F.col("first_batch") == batch_id
        )
        apply_batch(new_df.drop("first_batch"), batch_id)

    run_stream(stream, warehouse, name, deduplicate_and_apply)


def is_batch_applied(table: StoredTable | KeyedTable, batch_id: int) -> bool:
    """Return whether the table's commit metadata records this ``batch_id`` or a later one."""
    return table.notes().get("batch_id", -1) >= batch_id


def drain_batch(batch: DataFrame) -> None:
    """Write a replayed batch to the noop sink, as Spark commits state only if the batch is read."""
    batch.write.format("noop").mode("append").save()


def with_additions(
    totals: DataFrame, additions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``additions`` to the running totals, summing every column not in ``keys``."""
    sums = (F.sum(name).alias(name) for name in totals.columns if name not in keys)
    return totals.unionByName(additions).groupBy(*keys).agg(*sums)


def upsert_latest(table: KeyedTable, batch: DataFrame, **notes: object) -> None:
    """Idempotently upsert raw rows, keeping the most recently loaded row for each key."""

    def keep_latest(df: DataFrame, keys: list[str]) -> DataFrame:
        return top_n_per_key(df, keys, [F.desc("loaded_at")], 1).drop("position")

    table.fold(_deduplicate_hot_keys(batch, table.key), keep_latest, **notes)


def upsert_with_changes(
    table: KeyedTable, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently upsert a batch and return the changed rows.

    ``occurrences`` is -1 for superseded rows and 1 for added rows. The table also stores that
    column, null for unchanged rows. A superseded row remains as a tombstone until its range is
    next written, so replaying the batch returns the same changes.
    """

    def mark_changes(df: DataFrame, keys: list[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(F.desc("loaded_at"), "is_new")
        delta_expr = "CASE WHEN wins AND is_new THEN 1L WHEN NOT wins AND is_new IS NULL THEN -1L END"
        return (
            df.filter(f"{OCCURRENCES} IS DISTINCT FROM -1")
            .withColumn("wins", F.row_number().over(window) == 1)
            .filter("wins OR is_new IS NULL")
            .withColumn(OCCURRENCES, F.expr(delta_expr))
            .drop("wins", "is_new")
        )

    if not is_batch_applied(table, batch_id):
        incoming_df = with_occurrences(
            _deduplicate_hot_keys(batch, table.key)
        ).withColumn("is_new", F.lit(True))
        table.fold(incoming_df, mark_changes, batch_id=batch_id)
    return table.read(table.ranges_of(batch)).dropna(subset=[OCCURRENCES])


def compute_upsert_changes(table: KeyedTable, batch: DataFrame) -> DataFrame:
    """Return the rows that an upsert would remove (``occurrences`` -1) and add (1)."""
    existing_df = table.matching(batch)
    upserted_df = latest_rows(existing_df.unionByName(batch), table.key)
    return with_occurrences(upserted_df).unionByName(with_occurrences(existing_df, -1))


def merge_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Sum the ``occurrences`` of otherwise identical rows and drop those that net to zero."""
    keys = [name for name in counts.columns if name != OCCURRENCES]
    return with_additions(counts, changes, keys).filter(f"{OCCURRENCES} != 0")


def merge_counts_idempotently(
    table: KeyedTable, changes: DataFrame, batch_id: int
) -> None:
    """Merge a batch's changes into a table of row counts, unless the batch was already applied."""
    if not is_batch_applied(table, batch_id):
        table.merge(
            changes, lambda counts: merge_counts(counts, changes), batch_id=batch_id
        )


def _deduplicate_hot_keys(batch: DataFrame, key: str) -> DataFrame:
    """Keep only the latest row for each key that has too many rows for a single task."""
    hot_keys = find_hot_keys(batch, [key])
    if hot_keys is None:
        return batch
    regular_df, hot_df = hot_keys.split(batch)
    return regular_df.unionByName(latest_rows(hot_df, key))


def _split_into_chunks(raw_df: DataFrame, folder: str) -> str:
    commit_marker = SharedPath(raw_df.sparkSession, f"{folder}/complete")
    if not commit_marker.exists():
        attempt_id = uuid.uuid4().hex
        rows_per_chunk = max(math.ceil(raw_df.count() / CHUNKS_PER_EXPORT), 1)
        raw_df.write.option("maxRecordsPerFile", rows_per_chunk).parquet(
            f"{folder}/{attempt_id}"
        )
        commit_marker.publish_text(attempt_id)
    return f"{folder}/{commit_marker.read_text()}"


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config so that a query can copy it at startup."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
