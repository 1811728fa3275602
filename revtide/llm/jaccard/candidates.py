"""Verify candidate sets that share a signature, without materializing every candidate pair.

Each set is grouped by its *anchor*, the lowest-rarity set that it shares a signature with. Groups
are partitioned into cells of bounded size, and two cells that share a signature are verified as one
batch. Every pair of sets belongs to exactly one pair of cells, so none is missed or duplicated.

Input sets have the schema (node, size, rarity, tokens, signatures).
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm import ragged
from revtide.llm.jaccard.prefixes import meets_threshold
from revtide.operators.skew import splittable_join
from revtide.storage.scratch import materialize

# Target cell size in tokens and in sets, whichever is reached first.
CELL_TOKENS, CELL_SETS = 1 << 16, 128
TOKENS_PER_PRODUCT = 1 << 14

_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_all_edges(sets: DataFrame, threshold: Fraction, scratch_dir: str) -> DataFrame:
    """Return every pair of nodes that meets the threshold as (high, low, similarity)."""
    grouped = materialize(
        _with_anchors(sets).withColumn("settled", F.lit(False)), scratch_dir
    )
    return _verify_candidates(
        grouped, threshold, scratch_dir, thin=lambda *edges: edges
    )


def find_spanning_edges(
    sets: DataFrame, threshold: Fraction, scratch_dir: str
) -> DataFrame:
    """Return (high, low) edges with the same connected components as the full similarity graph.

    Sets that match their anchor are marked ``settled``: they are already connected through it and
    need not be compared with each other. Near-duplicates of one original thus take linear time.
    """
    anchors = sets.selectExpr(
        "node AS anchor", "size AS anchor_size", "tokens AS anchor_tokens"
    )
    overlap = F.size(F.array_intersect("tokens", "anchor_tokens")).cast("long")
    matches_anchor = meets_threshold(
        overlap, F.col("size"), F.col("anchor_size"), threshold
    )
    grouped = materialize(
        splittable_join(_with_anchors(sets), anchors, ["anchor"])
        .withColumn("settled", F.expr("node = anchor") | matches_anchor)
        .drop("anchor_size", "anchor_tokens"),
        scratch_dir,
    )
    anchor_edges = grouped.filter("settled AND node != anchor").selectExpr(
        "greatest(node, anchor) AS high", "least(node, anchor) AS low"
    )
    return anchor_edges.union(
        _verify_candidates(grouped, threshold, scratch_dir, thin=_to_star_edges).drop(
            "similarity"
        )
    )


def _with_anchors(sets: DataFrame) -> DataFrame:
    """Assign an anchor to each set, dropping unshared signatures and sets that share none."""
    postings = sets.select("node", "rarity", F.explode("signatures").alias("signature"))
    shared_signatures = (
        postings.groupBy("signature")
        .agg(
            F.expr("min_by(node, rarity) AS anchor"),
            F.min("rarity").alias("least"),
            F.count("*").alias("sets"),
        )
        .filter("sets > 1")
    )
    node_anchors = (
        splittable_join(postings.drop("rarity"), shared_signatures, ["signature"])
        .groupBy("node")
        .agg(
            F.expr("min_by(anchor, least) AS anchor"),
            F.collect_list("signature").alias("signatures"),
        )
    )
    return sets.select("node", "size", "tokens").join(node_anchors, "node")


def _verify_candidates(
    grouped: DataFrame,
    threshold: Fraction,
    scratch_dir: str,
    thin: Callable[..., _Edges],
) -> DataFrame:
    grouped = grouped.withColumn("group", F.expr("2 * anchor + int(settled)"))
    cell_fraction = F.greatest(F.size("tokens") / CELL_TOKENS, F.lit(1 / CELL_SETS))
    cell_counts = grouped.groupBy("group").agg(
        F.ceil(F.sum(cell_fraction)).alias("parts")
    )
    with_counts = splittable_join(grouped, cell_counts, ["group"])
    members = materialize(
        with_counts.withColumn("part", F.expr("pmod(hash(node), parts)")), scratch_dir
    )
    cells = members.groupBy("group", "part").agg(
        F.collect_list(F.struct("node", "size", "tokens")).alias("sets")
    )
    other_cells = cells.toDF("other_group", "other_part", "other_sets")

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["sets"], batch["other_sets"], strict=True)
            edges = [
                thin(*_compute_edges(left.values, right.values, threshold))
                for left, right in pairs
            ]
            columns = [np.concatenate(column) for column in zip(*edges, strict=True)]
            yield pa.record_batch(columns, names=["high", "low", "similarity"])

    pairs = splittable_join(_cell_pairs(members), cells, ["group", "part"])
    pairs = splittable_join(pairs, other_cells, ["other_group", "other_part"])
    candidate_sets = pairs.select("sets", "other_sets")
    return candidate_sets.mapInArrow(
        verify_batches, "high long, low long, similarity double"
    )


def _cell_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs of cells that share a signature, excluding pairs within a settled group.

    Cells are joined to groups first, which avoids a quadratic self-join in a large settled group.
    """
    signature = F.explode("signatures").alias("signature")
    postings = members.select(signature, "group", "part", "settled").distinct()
    other_postings = postings.selectExpr(
        "signature", "group AS other_group", "part AS other_part"
    )
    return (
        postings.join(other_postings.drop("other_part").distinct(), "signature")
        .filter("group < other_group OR group = other_group AND NOT settled")
        .join(other_postings, ["signature", "other_group"])
        .filter("group < other_group OR part <= other_part")
        .select("group", "part", "other_group", "other_part")
        .distinct()
    )


def _compute_edges(
    cell: pa.StructArray, other: pa.StructArray, threshold: Fraction
) -> _Edges:
    nodes = cell.field("node").to_numpy()
    other_nodes = other.field("node").to_numpy()
    sizes = cell.field("size").to_numpy()[:, None]
    other_sizes = other.field("size").to_numpy()
    overlaps = _compute_intersection_sizes(cell.field("tokens"), other.field("tokens"))
    is_match = meets_threshold(overlaps, sizes, other_sizes, threshold)
    if nodes[0] in other_nodes:
        is_match &= nodes[:, None] < other_nodes
    rows, columns = np.nonzero(is_match)
    similarities = (overlaps / (sizes + other_sizes - overlaps))[is_match]
    endpoints = nodes[rows], other_nodes[columns]
    return np.maximum(*endpoints), np.minimum(*endpoints), similarities


def _compute_intersection_sizes(
    sets: pa.ListArray, other_sets: pa.ListArray
) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying the two incidence matrices."""
    sides = [ragged.from_lists(sets), ragged.from_lists(other_sets)]
    common = np.intersect1d(
        *(ragged.distinct(tokens) for tokens, _ in sides), assume_unique=True
    )
    overlaps = np.zeros((len(sets), len(other_sets)), np.int64)
    for start in range(0, len(common), TOKENS_PER_PRODUCT):
        left, right = (
            _build_incidence_matrix(*side, common[start:][:TOKENS_PER_PRODUCT])
            for side in sides
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _build_incidence_matrix(
    tokens: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    column_indices = np.searchsorted(vocabulary, tokens).clip(max=len(vocabulary) - 1)
    in_vocabulary = vocabulary[column_indices] == tokens
    matrix = np.zeros((len(offsets) - 1, len(vocabulary)), np.float32)
    matrix[
        ragged.parent_indices(offsets)[in_vocabulary], column_indices[in_vocabulary]
    ] = 1
    return matrix


def _to_star_edges(high: np.ndarray, low: np.ndarray, _: np.ndarray) -> _Edges:
    """Replace the edges with one from each node to the minimum node of its connected component."""
    nodes, endpoints = np.unique(np.stack([high, low]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, endpoints, roots[endpoints[::-1]])
        roots = roots[roots]
    non_root = nodes != nodes[roots]
    return nodes[non_root], nodes[roots][non_root], np.full(non_root.sum(), np.nan)
