"""Exact nearest neighbours by integer inner product, tiled by query block and candidate shard."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtide.llm import ragged
from revtide.llm.search.impact_index import ImpactIndex
from revtide.llm.shipping import ship_library
from revtide.storage.scratch import materialize

SHARD_ROWS, BLOCK_QUERIES = 8_192, 2_048
# Below this squared norm, no inner product can overflow 63 bits.
MAX_SQUARED_NORM = 2.0**62


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 64,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as (query_id, rank, vec_id, score), ranked from 1.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to floor(scale * x), and shorter vectors are zero-padded. Self-matches are excluded,
    ties go to the smaller id, and all candidates are returned if there are fewer than ``k``.

    A row is dropped if its id or vector is null, a component is null or non-finite, or its norm is
    large enough to overflow a score. Rows are deduplicated by id, keeping the greatest vector.

    Each task searches one candidate shard for one query block. Both are hash-partitioned by id, so
    duplicate vectors cause no skew and memory is bounded. Each search emits at most ``k`` rows per
    query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(candidates.sparkSession)
    shards_df, n_shards = _pack_vectors(
        _quantize_vectors(candidates, scale), shard_rows
    )
    blocks_df, n_blocks = _pack_vectors(
        _quantize_vectors(queries, scale), block_queries
    )
    block_expr, shard_expr = (
        f"explode(sequence(0, {n - 1}))" for n in (n_blocks, n_shards)
    )
    tiles = [
        shards_df.selectExpr("part AS shard", f"{block_expr} AS block", "rows"),
        blocks_df.selectExpr(
            f"{shard_expr} AS shard", "part AS block", "rows AS queries"
        ),
    ]
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        tiles[0]
        .join(tiles[1].hint("merge"), ["shard", "block"])
        .mapInArrow(
            partial(_search_shards, k), "query_id long, vec_id long, score long"
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # The norm filter also drops null and NaN components: nulls propagate to the sum, and Spark
    # orders NaN above every number.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        df.filter(F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(F.transform(scaled, lambda x: F.floor(x).cast("int"))).alias("vector")
        )
    )


def _pack_vectors(df: DataFrame, rows_per_bucket: int) -> tuple[DataFrame, int]:
    """Hash vectors into buckets of about the given size; return (part, rows) and bucket count."""
    df = materialize(df)
    n_buckets = max(1, -(-df.count() // rows_per_bucket))
    bucket = F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int").alias("part")
    return (
        df.groupBy(bucket).agg(F.collect_list(F.struct("*")).alias("rows")),
        n_buckets,
    )


def _search_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, block in zip(batch["rows"], batch["queries"], strict=True):
            sides = shard.values, block.values
            n_dims = max(
                side.field("vector").value_lengths().to_numpy().max() for side in sides
            )
            index = ImpactIndex(*_unpack_vectors(shard.values, n_dims))
            for matches in index.search(*_unpack_vectors(block.values, n_dims), k):
                yield pa.record_batch(matches._asdict())


def _unpack_vectors(rows: pa.StructArray, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    components, offsets = ragged.from_lists(rows.field("vector"))
    vectors = np.zeros((len(rows), n_dims), np.int64)
    vectors[np.arange(n_dims) < np.diff(offsets)[:, None]] = components
    return rows.field("vec_id").to_numpy(), vectors
