"""Assign each piece a sequence and an offset.

The plan has exactly one slot for each piece of a given length, so the n-th piece of that length is
assigned the n-th slot. Only the histogram and the plan, both bounded by the capacity, are collected
to the driver.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from revtide.llm.batches import parse_arrow_schema
from revtide.llm.packing.patterns import Families, Pattern, complete_plan, fit_patterns
from revtide.llm.shipping import ship_library
from revtide.operators.rows import get_shuffle_partitions
from revtide.storage.scratch import materialize

_FITTED_PATTERNS_SCHEMA = pa.schema(
    {"pattern": pa.list_(pa.int64()), "repeats": pa.float64()}
)
_SLOTS_SCHEMA = (
    "length long, first long, slots long, per_sequence long, sequence long, offset long"
)


def pack_pieces(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. ``keys`` breaks
    ties between pieces of equal length; rows with duplicate or null keys still get their own slot.
    Rows with a null or out-of-range length are not packed and get nulls in both columns.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    plan = _build_packing_plan(pieces, capacity)
    slots = spark.createDataFrame(
        pa.Table.from_pylist(
            _build_slot_ranges(plan), parse_arrow_schema(_SLOTS_SCHEMA)
        )
    )
    ranked = _rank_within_length(pieces, keys)
    slot_index = F.col("rank") - F.col("first")
    join_condition = (
        (ranked["length"] == slots["length"])
        & (slot_index >= 0)
        & (slot_index < F.col("slots"))
    )
    return ranked.join(F.broadcast(slots), join_condition, "left").select(
        "row.*",
        F.expr("sequence + (rank - first) div per_sequence").alias("sequence_id"),
        (F.col("offset") + slot_index % F.col("per_sequence") * slots["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and piece start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id", concatenated_ids.alias("ids"), F.expr("parts.offset AS offsets")
    )


def _build_packing_plan(pieces: DataFrame, capacity: int) -> list[tuple[Pattern, int]]:
    ship_library(pieces.sparkSession)
    length = F.col("length")
    families = Families.for_capacity(capacity)
    counts = (
        pieces.where(length.between(1, capacity)).groupBy("length").count().toArrow()
    )
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
    family_id = F.least(length % families.modulus, F.pmod(-length, families.modulus))
    fitted_patterns = (
        pieces.sparkSession.createDataFrame(counts)
        .withColumn("family", family_id.cast("int"))
        .repartitionById(
            min(families.modulus, get_shuffle_partitions(pieces)), "family"
        )
        .groupBy("family")
        .applyInArrow(
            lambda table: _fit_pattern_family(table, families.filled),
            from_arrow_schema(_FITTED_PATTERNS_SCHEMA),
        )
        .collect()
    )
    return complete_plan(
        histogram, sorted((tuple(row.pattern), row.repeats) for row in fitted_patterns)
    )


def _fit_pattern_family(counts: pa.Table, target_length: int) -> pa.Table:
    counts = counts.sort_by("length")
    fitted_patterns = fit_patterns(
        counts["length"].to_numpy(), counts["count"].to_numpy(), target_length
    )
    return pa.table(
        [list(fitted_patterns), list(fitted_patterns.values())],
        schema=_FITTED_PATTERNS_SCHEMA,
    )


def _build_slot_ranges(plan: list[tuple[Pattern, int]]) -> list[dict[str, int]]:
    """Return the rank range and starting sequence and offset for each length in each pattern."""
    slot_ranges = []
    next_rank = Counter()
    sequence_id = 0
    for pattern, repeats in plan:
        offset = 0
        for length, count in Counter(pattern).items():
            rank_range = {
                "length": length,
                "first": next_rank[length],
                "slots": count * repeats,
            }
            slot_ranges.append(
                {
                    **rank_range,
                    "per_sequence": count,
                    "sequence": sequence_id,
                    "offset": offset,
                }
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return slot_ranges


def _rank_within_length(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank rows from 0 within each length, salting the window partitions to avoid skew."""
    salt = F.pmod(F.xxhash64(*keys), get_shuffle_partitions(pieces)).alias("salt")
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    salt_offsets = (
        pieces.groupBy("length", salt)
        .count()
        .withColumn("before", F.sum("count").over(cumulative_window) - F.col("count"))
    )
    salted_window = Window.partitionBy("length", "salt").orderBy(
        *(F.col("row")[key] for key in keys)
    )
    rank = F.col("before") + F.row_number().over(salted_window) - 1
    return (
        pieces.select("length", salt, F.struct("*").alias("row"))
        .join(salt_offsets, ["length", "salt"], "left")
        .select("length", "row", rank.alias("rank"))
    )
