"""Classify each block of a page as main text or boilerplate, using the other blocks as context.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020). A block is represented by the sum of its hashed tag path embeddings, concatenated with the
mean of its hashed word embeddings. Embeddings are zero-initialised, so features not seen in
training contribute nothing.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revtide.llm import ragged
from revtide.llm.extraction.blocks import Block, extract_leaf_blocks
from revtide.llm.extraction.lstm import BiLstm, Step
from revtide.llm.optimizer import Adam, sigmoid
from revtide.llm.words import Words

BLOCK_SEPARATOR = "\n\n"
PATH_WIDTH, WORD_WIDTH, UNITS = 16, 4, 16
# Maximum vocabulary size and minimum frequency. Only the most frequent cues and words are embedded.
MAX_VECTORS, MIN_USES = 4_096, 3
PAGES_PER_STEP, LEARNING_RATE = 48, 0.03


class Bags(NamedTuple):
    """The embedding table row indices and pooling weight of each block."""

    rows: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray

    def take(self, block_indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.offsets)[block_indices]
        rows = self.rows[ragged.concat_ranges(self.offsets[block_indices], sizes)]
        return Bags(rows, ragged.lengths_to_offsets(sizes), self.weights[block_indices])


@dataclass(frozen=True)
class HashedVectors:
    """An embedding table keyed by ``hashes``, which are sorted in ascending order."""

    hashes: np.ndarray
    vectors: np.ndarray
    averaged: bool

    @classmethod
    def initial(
        cls, tokens: Words, embedding_dim: int, averaged: bool
    ) -> "HashedVectors":
        hashes, counts = np.unique(tokens.hashes(), return_counts=True)
        top_indices = np.argsort(-counts, kind="stable")[:MAX_VECTORS]
        vocabulary = np.sort(hashes[top_indices[counts[top_indices] >= MIN_USES]])
        return cls(
            vocabulary, np.zeros((len(vocabulary), embedding_dim), np.float32), averaged
        )

    def bags(self, tokens: Words) -> Bags:
        indices = pc.index_in(tokens.vocabulary_hashes(), pa.array(self.hashes))
        rows = indices.fill_null(-1).to_numpy()[tokens.codes]
        weights = (
            1 / np.maximum(tokens.counts, 1)
            if self.averaged
            else np.ones(len(tokens.counts))
        )
        return Bags(
            rows[rows >= 0],
            ragged.lengths_to_offsets(rows >= 0)[tokens.offsets],
            weights[:, None],
        )

    def forward(self, bags: Bags) -> np.ndarray:
        sums = _scatter_add_rows(
            ragged.parent_indices(bags.offsets),
            self.vectors[bags.rows],
            len(bags.weights),
        )
        return (sums * bags.weights).astype(np.float32)

    def backward(self, bags: Bags, grad_outputs: np.ndarray) -> np.ndarray:
        grad_rows = np.repeat(
            grad_outputs * bags.weights, np.diff(bags.offsets), axis=0
        )
        return _scatter_add_rows(bags.rows, grad_rows, len(self.vectors))


@dataclass(frozen=True)
class BlockLabeller:
    paths: HashedVectors
    words: HashedVectors
    lstm: BiLstm
    output: np.ndarray

    def probabilities(self, pages: Sequence[Sequence[Block]]) -> np.ndarray:
        """Return each block's probability of being main text, flattened in page order."""
        cues, words = _extract_cues_and_words(pages)
        offsets = ragged.lengths_to_offsets([len(page) for page in pages])
        states = self.states(self.paths.bags(cues), self.words.bags(words), offsets)
        return sigmoid(states @ self.output)

    def states(
        self,
        paths: Bags,
        words: Bags,
        offsets: np.ndarray,
        tape: list[Step] | None = None,
    ) -> np.ndarray:
        inputs = np.hstack([self.paths.forward(paths), self.words.forward(words)])
        return self.lstm.forward(inputs, offsets, tape)


def fit_labeller(
    examples: Iterable[tuple[str, str]], steps: int = 400
) -> BlockLabeller:
    """Train on (html, main text) pairs. A block is positive if it matches a block of the main text.

    If the examples contain no blocks, the resulting labeller keeps everything.
    """
    pages, labels = [], []
    for html, main_text in examples:
        main_blocks = set(main_text.split(BLOCK_SEPARATOR))
        if blocks := extract_leaf_blocks(html):
            pages.append(blocks)
            labels += [block.text in main_blocks for block in blocks]
    cues, words = _extract_cues_and_words(pages)
    rng = np.random.default_rng(0)
    model = BlockLabeller(
        HashedVectors.initial(cues, PATH_WIDTH, averaged=False),
        HashedVectors.initial(words, WORD_WIDTH, averaged=True),
        BiLstm.initial(PATH_WIDTH + WORD_WIDTH, UNITS, rng),
        rng.normal(0, 0.5, 2 * UNITS).astype(np.float32),
    )
    bags = (model.paths.bags(cues), model.words.bags(words))
    labels = np.array(labels, np.float32)
    offsets = ragged.lengths_to_offsets([len(page) for page in pages])
    optimizer = Adam(
        [
            model.paths.vectors,
            model.words.vectors,
            model.lstm.weights,
            model.lstm.biases,
            model.output,
        ]
    )
    for step in range(steps if pages else 0):
        page_indices = rng.integers(len(pages), size=PAGES_PER_STEP)
        sizes = np.diff(offsets)[page_indices]
        blocks = ragged.concat_ranges(offsets[page_indices], sizes)
        paths, words = (feature_bags.take(blocks) for feature_bags in bags)
        gradients = _compute_gradients(
            model, paths, words, ragged.lengths_to_offsets(sizes), labels[blocks]
        )
        optimizer.step(gradients, LEARNING_RATE * (1 - step / steps))
    return model


def _compute_gradients(
    model: BlockLabeller,
    paths: Bags,
    words: Bags,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss, in the optimizer's parameter order."""
    tape = []
    states = model.states(paths, words, offsets, tape)
    grad_logits = (sigmoid(states @ model.output) - labels) / len(labels)
    grad_inputs, *grad_lstm = model.lstm.backward(
        tape, np.outer(grad_logits, model.output)
    )
    grad_paths = model.paths.backward(paths, grad_inputs[:, :PATH_WIDTH])
    grad_words = model.words.backward(words, grad_inputs[:, PATH_WIDTH:])
    return [grad_paths, grad_words, *grad_lstm, grad_logits @ states]


def _extract_cues_and_words(pages: Sequence[Sequence[Block]]) -> tuple[Words, Words]:
    blocks = [block for page in pages for block in page]
    cues = pa.array([block.cues for block in blocks], pa.list_(pa.string()))
    texts = pa.array([block.text for block in blocks], pa.string())
    return Words.of_lists(cues), Words.split(pc.ascii_lower(texts))


def _scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, output_size: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, column, output_size) for column in rows.T], axis=1
    )
