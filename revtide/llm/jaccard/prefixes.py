"""Prefix filtering: any two sets that meet the threshold share at least one signature.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are ordered
from rare to frequent. At most n - ceil(t * n) tokens of a set of size n can be missing from a
matching set, so a prefix that tolerates that many mismatches must overlap the other set's prefix.
A rare token is selective on its own. Frequent tokens are only indexed in combinations of k from one
class: all of those combinations fail to match only if at most k - 1 of the class's tokens match,
so the prefix is extended by that many tokens to compensate.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

# Tokens in at least 2**4 documents are indexed in pairs, and those in at least 2**10 in triples.
COMBINATION_BANDS = (4, 10)
# Each class is hash-partitioned so that about this many prefix tokens combine with each other.
TOKENS_PER_SUBCLASS = 2

_SPARE_PER_SUBCLASS = sum(range(len(COMBINATION_BANDS) + 1))
_NON_NEGATIVE_MASK = (1 << 63) - 1


def meets_threshold(overlap, size, other_size, threshold: Fraction):
    """Check that Jaccard similarity >= threshold using integer math. Accepts numbers or columns."""
    return threshold.denominator * overlap >= threshold.numerator * (
        size + other_size - overlap
    )


def signatures(
    tokens: np.ndarray, bands: np.ndarray, size: int, threshold: Fraction
) -> list[int]:
    """Return the signatures of a set of ``size`` tokens, given those it shares with other sets.

    ``bands`` holds the log2 of each token's document frequency. Tokens unique to this set sort
    first, where they count against the mismatch budget and need no signature. The number of
    subclasses depends on the smaller set of a pair, so signatures are generated for every size
    that a matching set may have.
    """
    order = np.lexsort((tokens, bands))
    arities = (
        1 + np.searchsorted(COMBINATION_BANDS, bands[order], side="right")
    ).tolist()
    min_overlap = ceil(threshold * size)
    mismatch_budget = len(tokens) - min_overlap
    size_levels = range(min_overlap.bit_length() - 1, size.bit_length())
    unique_signatures = set()
    for num_subclasses in {
        _count_subclasses(1 << level, threshold) for level in size_levels
    }:
        unique_signatures.update(
            _generate_prefix_signatures(
                tokens[order].tolist(), arities, mismatch_budget, num_subclasses
            )
        )
    return list(unique_signatures)


def _count_subclasses(size: int, threshold: Fraction) -> int:
    """Return the subclass count, or 0 (index single tokens) if there are too few spare tokens."""
    target_count = max(1, int(size * (1 - threshold)) // TOKENS_PER_SUBCLASS)
    max_count = (ceil(threshold * size) - 1) // _SPARE_PER_SUBCLASS
    return min(target_count, max_count) if 2 * max_count >= target_count else 0


def _generate_prefix_signatures(
    tokens: Sequence[int],
    arities: Sequence[int],
    mismatch_budget: int,
    num_subclasses: int,
) -> Iterator[int]:
    tokens_by_subclass = defaultdict(list)
    for token, arity in zip(tokens, arities, strict=True):
        if mismatch_budget < 0:
            return
        if arity == 1 or not num_subclasses:
            yield token
            mismatch_budget -= 1
        else:
            subclass_tokens = tokens_by_subclass[arity, token % num_subclasses]
            yield from (
                (token + sum(others)) & _NON_NEGATIVE_MASK
                for others in combinations(subclass_tokens, arity - 1)
            )
            subclass_tokens.append(token)
            mismatch_budget -= len(subclass_tokens) >= arity
