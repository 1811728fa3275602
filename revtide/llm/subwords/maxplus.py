"""Parallel Viterbi decoding of a long text, using per-chunk transfer matrices.

The *state* at a chunk boundary is the piece that covers the last character before it. A chunk's
matrix holds the best path weight from each entry state to each exit state. Matrix multiplication is
associative in the (max, +) semiring, so a tree reduction determines the state at every boundary,
and each chunk can then be backtracked independently.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np

from revtide.llm.subwords.model import SPACE_MARK, PieceModel

_WORD_START = f"(?<=[^{SPACE_MARK}])(?={SPACE_MARK})"
_WHOLE_WORDS = re.compile(f"{_WORD_START}.*{_WORD_START}", re.DOTALL)


class State(NamedTuple):
    start: int
    end: int
    piece: str
    weight: float


NO_PIECE = State(0, 0, "", 0.0)


@dataclass(frozen=True)
class Transfer:
    """A transfer matrix ``weights[entry, exit]``, with per-exit ``ranks`` to order tied entries.

    The ranks preserve the tokenizer's tie-breaking across chunks: comparing paths from the end, the
    one with the longer piece at the first difference wins and has the lower rank.
    """

    weights: np.ndarray
    ranks: np.ndarray

    def then(self, other: "Transfer") -> tuple["Transfer", np.ndarray]:
        """Return the max-plus product and the best intermediate state for each (entry, exit)."""
        path_weights = self.weights[:, :, None] + other.weights[None]
        weights = path_weights.max(axis=1)
        backpointers = np.where(
            path_weights == weights[:, None], other.ranks[None], inf
        ).argmin(axis=1)
        entries, exits = np.indices(backpointers.shape)
        sort_keys = (
            other.ranks[backpointers, exits] * len(weights)
            + self.ranks[entries, backpointers]
        )
        return (
            Transfer(weights, sort_keys.argsort(axis=0).argsort(axis=0)),
            backpointers,
        )


@dataclass(frozen=True)
class Chunk:
    """A chunk of normalized text whose ``window`` has ``lead`` and ``trail`` context characters."""

    window: str
    lead: int
    trail: int

    def entries(self, model: PieceModel) -> list[State]:
        return _enumerate_states(model, self.window, self.lead)

    def exits(self, model: PieceModel) -> list[State]:
        return _enumerate_states(model, self.window, len(self.window) - self.trail)

    def transfer(self, model: PieceModel) -> Transfer:
        """Compute the chunk's transfer matrix, up to an additive constant."""
        chunk = self._without_whole_words() if model.splits_at_words else self
        exits = chunk.exits(model)
        paths = [
            _find_best_paths(model, chunk.window, entry, exits)
            for entry in chunk.entries(model)
        ]
        weights = np.array([[weight for weight, _ in row] for row in paths])
        splits_by_exit = (
            [splits for _, splits in column] for column in zip(*paths, strict=True)
        )
        ranked_entries = [
            sorted(range(len(paths)), key=splits.__getitem__)
            for splits in splits_by_exit
        ]
        return Transfer(weights, np.argsort(ranked_entries, axis=1).T)

    def _without_whole_words(self) -> "Chunk":
        """Drop interior words: all paths split between words, so they add a constant weight."""
        match = _WHOLE_WORDS.search(
            self.window, self.lead + 1, len(self.window) - self.trail
        )
        if match is None:
            return self
        return Chunk(
            self.window[: match.start()] + self.window[match.end() :],
            self.lead,
            self.trail,
        )


def split_into_chunks(model: PieceModel, text: str, chunk_chars: int) -> list[Chunk]:
    """Split text into chunks; the longest piece sets the minimum size and the context per side."""
    max_piece_len = model.longest
    starts = range(
        0, max(1, len(text) - max_piece_len), max(chunk_chars, max_piece_len)
    )
    return [
        Chunk(
            text[max(0, start - max_piece_len) : stop + max_piece_len],
            min(start, max_piece_len),
            min(len(text) - stop, max_piece_len),
        )
        for start, stop in zip(starts, [*starts[1:], len(text)], strict=True)
    ]


def find_boundary_states(transfers: Sequence[Transfer]) -> list[int]:
    """Return the best path's state index before the first chunk and after each chunk."""
    levels = []
    while len(transfers) > 1:
        products = [
            left.then(right)
            for left, right in zip(transfers[::2], transfers[1::2], strict=False)
        ]
        levels.append([backpointers for _, backpointers in products])
        transfers = [
            *(product for product, _ in products),
            *transfers[2 * len(products) :],
        ]
    states = [0, int(transfers[0].weights[0].argmax())]
    for level in reversed(levels):
        parent_states, states = states, []
        for i, backpointers in enumerate(level):
            states += [
                parent_states[i],
                int(backpointers[parent_states[i], parent_states[i + 1]]),
            ]
        states += parent_states[len(level) :]
    return states


def _enumerate_states(model: PieceModel, window: str, boundary: int) -> list[State]:
    """List pieces covering the character before a boundary. Adjacent chunks get the same order."""
    offset = max(0, boundary - model.longest)
    edges = model.edges(window[offset : boundary + model.longest])
    candidates = (
        State(offset + pos + 1 - length, offset + pos + 1, piece, weight)
        for pos, (piece, length, weight) in edges
    )
    return [state for state in candidates if state.start < boundary <= state.end] or [
        NO_PIECE
    ]


def _find_best_paths(
    model: PieceModel, window: str, entry: State, exits: list[State]
) -> list[tuple[float, list[int]]]:
    """Return the best path from ``entry`` to each exit as (weight, split positions in reverse)."""
    weights, last_pieces = model.best_paths(window[entry.end :], entry.piece)
    paths = []
    for state in exits:
        pos = state.start - entry.end
        if (
            pos < 0
            or weights[pos] == -inf
            or not model.may_follow(last_pieces[pos], state.piece)
        ):
            paths.append((-inf, []))
            continue
        weight, splits = weights[pos] + state.weight, []
        while pos:
            pos -= len(last_pieces[pos])
            splits.append(entry.end + pos)
        paths.append((weight, [*splits, entry.start]))
    return paths
