"""Shuffles whose partition count scales with the input size to keep per-task memory bounded.

Adaptive query execution (AQE) coalesces partitions by compressed size. A row of ids and dates
compresses to a few bytes but takes tens of bytes in a hash table, so a coalesced partition can end
up with millions of groups.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from revtide.operators.rows import get_shuffle_partitions, spread, union_all
from revtide.operators.skew import find_hot_keys, get_table_sizes

TASK_BYTES_SETTING = "spark.revtide.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20
# Shuffle blocks get tiny above this task count. Only a higher session setting overrides the cap.
MAX_TASKS = 20_000
UNKNOWN_SIZE = 2**63 - 1


def estimate_num_partitions(*dfs: DataFrame) -> int | None:
    """Estimate the shuffle partition count from the size of the largest input table.

    Allocates one partition per ``spark.revtide.taskBytes``, and enough to use all cores.
    Returns None if the table fits in a single task. Does not trigger a Spark job.
    """
    spark = dfs[0].sparkSession
    shuffle_partitions = get_shuffle_partitions(dfs[0])
    max_bytes = max(size for df in dfs for size in get_table_sizes(df))
    if max_bytes >= UNKNOWN_SIZE:
        return shuffle_partitions
    needed = math.ceil(
        max_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )
    if needed <= 1:
        return None
    lower = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    upper = max(shuffle_partitions, MAX_TASKS)
    return min(max(needed, lower), upper)


def repartition_and_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    tasks: int | None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a high-cardinality aggregation (about one group per row) in ``tasks`` partitions.

    ``aggregate`` must group by at least ``keys``. Non-skewed keys are repartitioned first, since
    map-side aggregation would save little. Hot keys, detected as in ``lookup``, are partially
    aggregated before the shuffle.
    """
    if tasks is None:
        return aggregate(df)
    hot_keys = find_hot_keys(df if sample_from is None else sample_from, keys)
    non_skewed_df, *skewed_dfs = [df] if hot_keys is None else hot_keys.split(df)
    return union_all(map(aggregate, [spread(non_skewed_df, keys, tasks), *skewed_dfs]))
