"""An impact-ordered index over integer vectors with score-at-a-time query evaluation.

Based on Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006). A *segment*
lists the rows that share a quantised impact in one dimension. Segments are scanned in descending
impact order, updating the score accumulators for a batch of queries. A row's score can still change
by at most the norm of its residual (unscanned part) times the query norm. The scan terminates early
once this bound puts all but a few rows below the exact scores of the current top k. The remaining
candidates are then rescored exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from revtide.llm import ragged

MAX_IMPACT = 63
QUERY_BATCH_SIZE = 128
RESCORE_BATCH_SIZE = 1 << 13
# Stop scanning once at most CANDIDATES_PER_RESULT * k candidates remain per query, on average.
CANDIDATES_PER_RESULT = 12
# Widens the bounds enough to cover double-precision rounding error.
_TOLERANCE = 1e-9


class ImpactLevel(NamedTuple):
    """The (dimension, impact, rows) segments of one impact magnitude, and the residual norms."""

    segments: list[tuple[int, int, np.ndarray]]
    unread_norms: np.ndarray


class Matches(NamedTuple):
    query_id: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


class ImpactIndex:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """Build the index. Ids must be unique and every inner product must fit in 63 bits."""
        self._ids, self._vectors = ids, vectors
        self._step = max(1, -(-int(np.abs(vectors).max(initial=0)) // MAX_IMPACT))
        self._norms = _norms(vectors)
        self.levels = list(
            self._levels(np.sign(vectors) * (np.abs(vectors) // self._step))
        )

    def _levels(self, impacts: np.ndarray) -> Iterator[ImpactLevel]:
        residuals = self._vectors.copy()
        magnitudes = np.abs(impacts).astype(np.int8)
        norms = self._norms.copy()
        yield ImpactLevel([], norms + _TOLERANCE * self._norms)
        for magnitude in ragged.distinct(magnitudes[magnitudes > 0])[::-1].tolist():
            rows, dims = np.nonzero(magnitudes == magnitude)
            signed_impacts = impacts[rows, dims]
            residuals[rows, dims] -= self._step * signed_impacts
            updated_rows = ragged.distinct(rows)
            norms[updated_rows] = _norms(residuals[updated_rows])
            keys = 2 * dims + (signed_impacts > 0)
            order = np.argsort(keys, kind="stable")
            groups = np.split(order, ragged.run_offsets(keys[order])[1:-1])
            segments = [
                (dims[idx[0]], int(signed_impacts[idx[0]]), rows[idx]) for idx in groups
            ]
            yield ImpactLevel(segments, norms + _TOLERANCE * self._norms)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[Matches]:
        """Yield each query's top k rows, excluding self-matches and breaking ties by smaller id."""
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            ids, batch = (
                arr[start : start + QUERY_BATCH_SIZE] for arr in (query_ids, queries)
            )
            is_candidate, _ = self.possible_members(ids, batch, k)
            query_idx, row_idx = np.nonzero(is_candidate)
            scores = self._rescore(batch, query_idx, row_idx)
            order = np.lexsort((self._ids[row_idx], -scores, query_idx))
            offsets = ragged.run_offsets(query_idx)
            top_k = order[
                ragged.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
            ]
            yield Matches(
                ids[query_idx[top_k]], self._ids[row_idx[top_k]], scores[top_k]
            )

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a mask of each query's top-k candidates and the number of levels scanned."""
        query_norms = _norms(queries)
        score_bound = max(
            MAX_IMPACT, query_norms.max() * max(1, self._norms.max() / self._step)
        )
        dtype = np.min_scalar_type(-int(score_bound * (1 + _TOLERANCE)) - 2)
        weights = np.ascontiguousarray(queries.T, dtype)
        accumulators = np.zeros((len(self._ids), len(queries)), dtype)

        def get_candidate_mask(level: ImpactLevel, n_queries: int) -> np.ndarray:
            scores = np.multiply(
                accumulators[:, :n_queries].T, float(self._step), order="C"
            )
            margins = query_norms[:n_queries, None] * level.unread_norms
            is_self_match = query_ids[:n_queries, None] == self._ids
            scores[is_self_match] = -np.inf
            return (
                scores + margins >= self._floors(queries, scores, k)
            ) & ~is_self_match

        max_candidates = CANDIDATES_PER_RESULT * k
        for levels_scanned, level in enumerate(self.levels, start=1):
            for dim, impact, rows in level.segments:
                accumulators[rows] += impact * weights[dim]
            # The termination check scans all accumulators, so try it on two queries first.
            if get_candidate_mask(level, 2).sum() <= 2 * max_candidates:
                is_candidate = get_candidate_mask(level, len(queries))
                if is_candidate.sum() <= max_candidates * len(queries):
                    return is_candidate, levels_scanned
        return get_candidate_mask(self.levels[-1], len(queries)), len(self.levels)

    def _floors(
        self, queries: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's pruning threshold: the lowest exact score in its current top k."""
        if len(self._ids) <= k:
            return np.array(-np.inf)
        top_k = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        scores = self._rescore(
            queries, np.repeat(np.arange(len(partial_scores)), k), top_k.ravel()
        )
        return scores.reshape(-1, k).min(axis=1, keepdims=True)

    def _rescore(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(row_idx), np.int64)
        for start in range(0, len(row_idx), RESCORE_BATCH_SIZE):
            batch = slice(start, start + RESCORE_BATCH_SIZE)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self._vectors[row_idx[batch]]
            )
        return scores


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
