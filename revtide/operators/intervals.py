"""Sweep-line aggregation and overlap detection for intervals.

Intervals are half-open, ``[start, stop)``. Both bounds are integers (day or month indexes), and a
null ``stop`` means open-ended. Endpoints are aggregated before any window function runs, so a
window partition has at most one row per day or month, however many intervals its key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtide.functions.calendar import explode_range
from revtide.operators.skew import lookup

OPEN_END_SENTINEL = 2**31 - 1


def compute_interval_totals(
    rows: DataFrame, keys: Sequence[str], start: Column, stop: Column, **amounts: Column
) -> DataFrame:
    """Split each key's timeline at interval endpoints and compute totals for each segment.

    A segment spans ``[begin, end)``, with a null ``end`` for the last one. ``started`` and
    ``stopped`` count the intervals that start and stop at ``begin``, ``live`` counts the active
    intervals, and each of ``amounts`` is summed over the active intervals.
    """
    amount_columns = [
        F.coalesce(amount, F.lit(0)).alias(name) for name, amount in amounts.items()
    ]
    deltas = (
        _explode_endpoints(rows, [*keys, *amount_columns], start, stop)
        .groupBy(*keys, "begin")
        .agg(
            F.expr("count_if(sign > 0) AS started"),
            F.expr("count_if(sign < 0) AS stopped"),
            *(F.expr(f"sum(sign * {name}) AS {name}") for name in amounts),
        )
    )
    ordered_window = Window.partitionBy(*keys).orderBy("begin")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    return deltas.withColumns(
        {
            "end": F.lead("begin").over(ordered_window),
            "live": F.expr("sum(started - stopped)").over(cumulative_window),
            **{name: F.sum(name).over(cumulative_window) for name in amounts},
        }
    )


def explode_periods(
    segments: DataFrame, output_column: str, through: int | None = None
) -> DataFrame:
    """Explode each segment into one row per period. Open-ended segments require ``through``."""
    last_period = F.col("end") - 1
    if through is not None:
        last_period = F.least(last_period, F.lit(through))
    return segments.withColumn(
        output_column, explode_range(F.col("begin"), last_period)
    )


def find_overlapping_intervals(
    rows: DataFrame, keys: Sequence[str], start: Column, stop: Column
) -> DataFrame:
    """Return the intervals that overlap another with the same key, without a pairwise self-join.

    Adds ``overlap_count`` and ``first_overlap``, the earliest overlapping point. An interval
    overlaps every other interval that starts before it stops, except those that have stopped by
    its start. Rows must be distinct; rows with a null key are ignored.
    """
    rows = rows.dropna(subset=list(keys))
    stop = F.coalesce(stop, F.lit(OPEN_END_SENTINEL))
    key_window = Window.partitionBy(*keys)
    asc_window = key_window.orderBy("begin")
    desc_window = key_window.orderBy(F.desc("begin"))
    timeline = compute_interval_totals(rows, keys, start, stop).select(
        *keys,
        "begin",
        (F.sum("started").over(asc_window) - F.col("started")).alias("started_before"),
        F.sum("stopped").over(asc_window).alias("stopped_by"),
        F.expr("min(IF(live > 1, begin, NULL))").over(desc_window).alias("next_shared"),
    )
    return (
        lookup(
            _explode_endpoints(rows, rows.columns, start, stop),
            timeline,
            [*keys, "begin"],
        )
        .groupBy(*rows.columns)
        .agg(
            F.expr(
                "sum(IF(sign > 0, -stopped_by, started_before)) - 1 AS overlap_count"
            ),
            F.min("next_shared").alias("first_overlap"),
        )
        .filter("overlap_count > 0")
    )


def _explode_endpoints(
    rows: DataFrame,
    passthrough_columns: Sequence[Column | str],
    start: Column,
    stop: Column,
) -> DataFrame:
    """Emit a row per endpoint of each non-empty interval: ``sign`` +1 at start, -1 at any stop."""
    endpoints = F.stack(F.lit(2), start, F.lit(1), stop, F.lit(-1)).alias(
        "begin", "sign"
    )
    non_empty = rows.filter(start < F.coalesce(stop, F.lit(OPEN_END_SENTINEL)))
    return non_empty.select(*passthrough_columns, endpoints).filter("begin IS NOT NULL")
