"""Forward and backward passes of a bidirectional LSTM over batches of variable-length sequences."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from revtide.llm.optimizer import sigmoid

_DIRECTIONS = np.array([[0], [1]])
_HEADINGS = np.array([[1], [-1]])


class Step(NamedTuple):
    """Activations saved at one time step, for both directions and all active sequences."""

    rows: np.ndarray
    joined: np.ndarray
    gates: np.ndarray
    fresh: np.ndarray
    old_memory: np.ndarray
    shown: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """``weights[direction]`` maps (input, hidden state) to three gates and a candidate cell state."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def initial(cls, input_size: int, units: int, rng: np.random.Generator) -> "BiLstm":
        weights = rng.normal(
            0, (input_size + units) ** -0.5, (2, input_size + units, 4 * units)
        )
        return cls(weights.astype(np.float32), np.zeros((2, 1, 4 * units), np.float32))

    @property
    def units(self) -> int:
        return self.weights.shape[2] // 4

    def forward(
        self, inputs: np.ndarray, offsets: np.ndarray, tape: list[Step] | None = None
    ) -> np.ndarray:
        """Return the concatenated forward and backward hidden states of each row.

        ``tape`` records the activations needed by :meth:`backward`. Sequences are sorted by
        descending length and leave the batch as they end, so no padding is needed.
        """
        units, lengths = self.units, np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        start_rows = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        outputs = np.zeros((len(inputs), 2, units), inputs.dtype)
        hidden = cell = np.zeros((2, len(lengths), units), inputs.dtype)
        for step, batch_size in enumerate(batch_sizes):
            rows = start_rows[:, :batch_size] + step * _HEADINGS
            combined = np.concatenate([inputs[rows], hidden[:, :batch_size]], axis=2)
            logits = combined @ self.weights + self.biases
            gates = sigmoid(logits[..., :-units])
            candidate = np.tanh(logits[..., -units:])
            input_gate, forget_gate, output_gate = self._each(gates)
            prev_cell = cell[:, :batch_size]
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            outputs[rows, _DIRECTIONS] = hidden = output_gate * cell_tanh
            if tape is not None:
                tape.append(
                    Step(rows, combined, gates, candidate, prev_cell, cell_tanh)
                )
        return outputs.reshape(len(inputs), 2 * units)

    def backward(
        self, tape: list[Step], grad_outputs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate ``grad_outputs`` and return the input, weight and bias gradients."""
        units, dtype = self.units, grad_outputs.dtype
        grad_outputs = grad_outputs.reshape(-1, 2, units)
        grad_inputs = np.zeros(
            (len(grad_outputs), 2, self.weights.shape[1] - units), dtype
        )
        grad_weights = np.zeros_like(self.weights)
        grad_biases = np.zeros_like(self.biases)
        grad_hidden_next, grad_cell_next = np.zeros((2, *tape[0].shown.shape), dtype)
        for rows, combined, gates, candidate, prev_cell, cell_tanh in reversed(tape):
            batch_size, (input_gate, forget_gate, output_gate) = rows.shape[
                1
            ], self._each(gates)
            grad_hidden = (
                grad_outputs[rows, _DIRECTIONS] + grad_hidden_next[:, :batch_size]
            )
            grad_cell = (
                grad_hidden * output_gate * (1 - cell_tanh * cell_tanh)
                + grad_cell_next[:, :batch_size]
            )
            grad_gates = np.concatenate(
                [grad_cell * candidate, grad_cell * prev_cell, grad_hidden * cell_tanh],
                2,
            )
            grad_candidate = grad_cell * input_gate * (1 - candidate * candidate)
            grad_logits = np.concatenate(
                [grad_gates * gates * (1 - gates), grad_candidate], axis=2
            )
            grad_weights += combined.mT @ grad_logits
            grad_biases += grad_logits.sum(axis=1, keepdims=True)
            grad_combined = grad_logits @ self.weights.mT
            grad_inputs[rows, _DIRECTIONS] = grad_combined[..., :-units]
            grad_hidden_next[:, :batch_size] = grad_combined[..., -units:]
            grad_cell_next[:, :batch_size] = grad_cell * forget_gate
        return grad_inputs.sum(axis=1), grad_weights, grad_biases

    def _each(self, gates: np.ndarray) -> tuple[np.ndarray, ...]:
        units = self.units
        return gates[..., :units], gates[..., units:-units], gates[..., -units:]
