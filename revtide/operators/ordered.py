"""Skew-safe window functions for groups that may be too large for one task.

Regular groups use a plain window. Groups listed in ``hot`` (see ``find_hot_keys``) are
range-partitioned and windowed per range, exchanging only boundary rows or subtotals between ranges.
``order_by`` must be unique within a group, and the keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revtide.operators.rows import get_shuffle_partitions
from revtide.operators.skew import HotKeys
from revtide.storage.scratch import materialize


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    offset_specs: Mapping[str, tuple[str, int]],
    hot: HotKeys | None,
) -> DataFrame:
    """Add lag and lead columns. ``{"before": ("amount", -1)}`` adds the previous row's amount."""

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: (F.lead if offset > 0 else F.lag)(column, abs(offset)).over(window)
            for name, (column, offset) in offset_specs.items()
        }

    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    if hot is None:
        return df.withColumns(build_offset_columns(key_window))

    range_window = Window.partitionBy(*keys, "range").orderBy(*order_by)
    max_offset = max(abs(offset) for _, offset in offset_specs.values())

    def is_near_boundary(distance: int) -> Column:
        lag_range = F.lag("range", distance)
        lead_range = F.lead("range", distance)
        return (
            lag_range.over(range_window).isNull()
            | lead_range.over(range_window).isNull()
        )

    regular_df, hot_df = hot.split(df)
    partitioned = _repartition_by_range_id(
        _assign_range_ids(hot_df, keys, order_by)
    ).withColumns(
        {
            **build_offset_columns(range_window),
            "cut_off": is_near_boundary(max_offset),
            "border": is_near_boundary(2 * max_offset),
        }
    )
    boundary_rows = (
        partitioned.filter("border")
        .withColumns(build_offset_columns(key_window))
        .filter("cut_off")
    )
    hot_result = (
        partitioned.filter("NOT cut_off")
        .unionByName(boundary_rows)
        .drop("range", "cut_off", "border")
    )
    return regular_df.withColumns(build_offset_columns(key_window)).unionByName(
        hot_result
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_column: str,
    hot: HotKeys | None,
) -> DataFrame:
    """Add a per-group running total of a non-null ``amount``, including the current row."""
    running_total = _cumulative_sum(amount, keys, order_by)
    if hot is None:
        return df.withColumn(output_column, running_total)
    regular_df, hot_df = hot.split(df)
    hot_result = with_range_partitioned_running_total(
        hot_df, keys, order_by, amount, output_column
    )
    return regular_df.withColumn(output_column, running_total).unionByName(hot_result)


def with_range_partitioned_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add a running total over a few hot keys, or over the whole table if ``keys`` is empty."""
    partitioned = _assign_range_ids(df, keys, order_by)
    cumulative_subtotal = _cumulative_sum(F.col("subtotal"), keys, ["range"])
    range_offsets = (
        partitioned.groupBy(*keys, "range")
        .agg(F.sum(amount).alias("subtotal"))
        .select(
            *keys, "range", (cumulative_subtotal - F.col("subtotal")).alias("carried")
        )
    )
    # Ranges are contiguous, so the broadcast has at most one row per range plus one per hot key.
    return (
        _repartition_by_range_id(partitioned)
        .join(F.broadcast(range_offsets), [*keys, "range"])
        .withColumn(
            output_column,
            F.col("carried") + _cumulative_sum(amount, [*keys, "range"], order_by),
        )
        .drop("range", "carried")
    )


def _cumulative_sum(
    amount: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _assign_range_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign IDs to evenly sized ranges. Bounds are sampled, so materialize to keep IDs stable."""
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    return materialize(partitioned)


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Partition directly by range ID, since hashing would distribute the ranges unevenly."""
    return df.repartitionById(get_shuffle_partitions(df), "range")
