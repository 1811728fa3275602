"""Helpers to repartition, union, rank, deduplicate and replicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weight column: the number of identical rows that a row represents.
OCCURRENCES = "occurrences"

MAX_OCCURRENCES_PER_CHUNK = 100_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Repartition by key into ``tasks`` partitions that AQE will not coalesce; no-op if None."""
    return rows if tasks is None else rows.repartition(tasks, *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based ``position``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so even a hot key
    with a third of all rows shuffles only ``n`` of them from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {n}")


def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the latest ``loaded_at``."""
    return top_n_per_key(rows, [key], [F.desc("loaded_at")], 1).drop("position")


def with_occurrences(rows: DataFrame, weight: int = 1) -> DataFrame:
    """Set each row's ``occurrences`` to ``weight``. A negative weight retracts rows from totals."""
    return rows.withColumn(OCCURRENCES, F.expr(f"{weight}L"))


def get_occurrences(rows: DataFrame) -> Column:
    """Return the row weight: the ``occurrences`` column if present, otherwise a literal 1."""
    return F.expr(OCCURRENCES if OCCURRENCES in rows.columns else "1L")


def expand_occurrences(
    rows: DataFrame, chunk: int = MAX_OCCURRENCES_PER_CHUNK
) -> DataFrame:
    """Replicate each row ``occurrences`` times.

    Counts above ``chunk`` are first split into chunks and repartitioned across the cluster.
    """
    chunks = (
        rows.filter(f"{OCCURRENCES} > {chunk}")
        .withColumn(
            "dealt", F.expr(f"explode(sequence(0L, {OCCURRENCES} - 1, {chunk}L))")
        )
        .repartition(get_shuffle_partitions(rows))
        .withColumn(OCCURRENCES, F.expr(f"least({OCCURRENCES} - dealt, {chunk})"))
        .drop("dealt")
    )
    return (
        rows.filter(f"{OCCURRENCES} <= {chunk}")
        .unionByName(chunks)
        .withColumn(
            "copy", F.expr(f"explode(array_repeat(0, CAST({OCCURRENCES} AS INT)))")
        )
        .drop("copy", OCCURRENCES)
    )
