"""Joins that handle data skew.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is rare here: one side has usually just been aggregated on the join key. There are two
workarounds. :func:`lookup` detects hot keys in a sample and salts only those, which eagerly runs a
small job. :func:`splittable_join` reshuffles both sides instead and stays lazy, as views require.
Both affect only partitioning, never the join result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.operators.rows import get_shuffle_partitions, spread, union_all

HOT_KEY_ROWS_SETTING = "spark.revtide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 100
# Hot keys are bucketed into slots by this many leading hash bits, which bounds the hot-key table's
# size. A key that hashes between two hot keys in the same slot is also salted, which is harmless.
SLOT_BITS = 22
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 4
MAX_BROADCAST_BYTES = 8 << 20
HOT_KEY_CACHE_SIZE = 64

_hot_key_cache: WeakKeyDictionary[SparkSession, dict[tuple, pa.Table]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, stored as a hash range and salt count per ``slot``."""

    fingerprint: Column
    slots: DataFrame

    def with_salts(self, rows: DataFrame) -> DataFrame:
        """Add ``salts``, the number of salt buckets for the row's key, or null if it is not hot."""
        is_hot = self.fingerprint.between(F.col("first_hot"), F.col("last_hot"))
        return (
            rows.withColumn("slot", _hash_to_slot(self.fingerprint))
            .join(F.broadcast(self.slots), "slot", "left")
            .withColumn("salts", F.when(is_hot, F.col("salts")))
            .drop("slot", "first_hot", "last_hot")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into (non-skewed, skewed) DataFrames by whether the key is hot."""
        tagged_df = self.with_salts(rows)
        return tuple(
            tagged_df.filter(f"salts IS {check}").drop("salts")
            for check in ("NULL", "NOT NULL")
        )


def get_table_sizes(rows: DataFrame) -> list[int]:
    """Return each input table's stored size in bytes. Unknown sizes are reported as very large."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(scans.apply(i).computeStats().sizeInBytes()) for i in range(scans.size())
    ]


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total stored input size in bytes. Unknown sizes are reported as very large."""
    return sum(get_table_sizes(rows))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find keys with roughly ``spark.revtide.hotKeyRows`` rows or more, or None if there are none.

    Null keys are treated like any other key. Results are cached per session, input and keys.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    key_hash = _hash_keys(rows, keys)
    hashes_df = rows.select(key_hash.alias("fingerprint"))
    cache_key = (
        hashes_df.semanticHash(),
        get_input_bytes(rows),
        threshold,
        get_shuffle_partitions(rows),
    )
    session_cache = _hot_key_cache.setdefault(spark, {})
    if (salt_counts := session_cache.get(cache_key)) is None:
        if len(session_cache) >= HOT_KEY_CACHE_SIZE:
            session_cache.clear()
        salt_counts = session_cache[cache_key] = _count_salts(
            hashes_df, threshold
        ).toArrow()
    return (
        HotKeys(key_hash, spark.createDataFrame(salt_counts))
        if salt_counts.num_rows
        else None
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a ``table`` with few rows per key, salting any hot keys.

    ``how`` must be inner, left, left_semi or left_anti. If ``rows`` is expensive to compute, pass
    its raw source table as ``sample_from`` to detect hot keys there instead. ``tasks`` sets the
    minimum number of join partitions.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep the table's unmatched rows: {how}")
    source_df = rows if sample_from is None else sample_from
    keeps_null_keys = how in ("left", "left_anti")
    hot_keys = find_hot_keys(
        source_df if keeps_null_keys else source_df.dropna(subset=keys), keys
    )
    if hot_keys is None:
        return repartition_and_join(rows, table, keys, tasks, how)
    return _salted_join(rows, table, keys, how, hot_keys, tasks)


def repartition_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tasks: int | None,
    how: str = "inner",
) -> DataFrame:
    """Join non-skewed inputs in at least ``tasks`` partitions, or let Spark decide if None."""
    return spread(left, keys, tasks).join(spread(right, keys, tasks), list(keys), how)


def splittable_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can always split skewed partitions, however many there are.

    AQE splits partitions of ``rows``, and also those of ``table`` in an inner join. Adding the key
    hash as a join key stops Spark from sharing the join's partitioning with upstream or downstream
    operators.
    """
    key_hash = _hash_keys(rows, keys)
    rows, table = (df.withColumn("fingerprint", key_hash) for df in (rows, table))
    return rows.join(table, [*keys, "fingerprint"], how).drop("fingerprint")


def join_lookup_table(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a stored lookup table that is usually small, such as plans, without triggering a job.

    Broadcasts the table if its file size is within the limit; otherwise uses a splittable join.
    """
    if get_input_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    return splittable_join(rows, table, keys, how)


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join inputs that may be skewed on either side, without triggering a job.

    AQE cannot split the right side of a left outer join, so matches come from an inner join.
    Rows with a null key bypass the shuffle. The inner and anti joins then read the same rows of
    ``left``, which lets Spark reuse one exchange for both.
    """
    keys_not_null = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    keyed_df = left.filter(keys_not_null)
    unmatched_df = splittable_join(
        keyed_df, right.select(*keys).distinct(), keys, "left_anti"
    )
    return union_all(
        [
            splittable_join(keyed_df, right, keys),
            unmatched_df,
            left.filter(~keys_not_null),
        ]
    )


def _hash_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, casting so hashes match across DataFrames with different key types."""
    types = dict(rows.dtypes)
    return F.expr(
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {types[key]})' for key in keys)})"
    )


def _hash_to_slot(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - SLOT_BITS).cast("int")


def _count_salts(hashes_df: DataFrame, threshold: int) -> DataFrame:
    min_samples = min(threshold, SAMPLED_ROWS_PER_HOT_KEY)
    tasks = F.least(
        F.ceil(F.max("count") / min_samples), F.lit(get_shuffle_partitions(hashes_df))
    )
    return (
        hashes_df.sample(min_samples / threshold, seed=0)
        .groupBy("fingerprint")
        .count()
        .filter(F.col("count") >= min_samples)
        .groupBy(_hash_to_slot(F.col("fingerprint")).alias("slot"))
        .agg(
            F.min("fingerprint").alias("first_hot"),
            F.max("fingerprint").alias("last_hot"),
            (SALTS_PER_TASK * tasks).cast("int").alias("salts"),
        )
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys,
    tasks: int | None,
) -> DataFrame:
    """Salt the hot keys in ``rows``, replicate the matching ``table`` rows per salt, and join.

    The salt is derived from the row id and input partition id, which distributes even identical
    rows. Unlike a random salt, it is deterministic across task retries.
    """
    row_id = next(
        (f"`{c}`" for c, dtype in rows.dtypes if dtype == "bigint" and c not in keys),
        "0",
    )
    row_salt = F.expr(
        f"coalesce((pmod(hash({row_id}), salts) + spark_partition_id()) % salts, 0)"
    )
    all_salts = F.expr("explode(sequence(0, coalesce(salts, 1) - 1))")
    salted_df = hot.with_salts(rows).withColumn("salt", row_salt).drop("salts")
    replicated_df = hot.with_salts(table).withColumn("salt", all_salts).drop("salts")
    return repartition_and_join(
        salted_df, replicated_df, [*keys, "salt"], tasks, how
    ).drop("salt")
