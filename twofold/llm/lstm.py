"""A small bidirectional LSTM in NumPy that predicts log-odds for each element of a sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from twofold.llm.arrays import counts_to_offsets, parent_indices, concat_ranges

Weights = dict[str, np.ndarray]


def initialize_weights(n_inputs: int, width: int, rng: np.random.Generator) -> Weights:
    """Initialize a ReLU input layer, one LSTM per direction and an output layer over all three."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, (2 * width) ** -0.5, shape)

    # Gate order: input, forget, output, candidate. A forget bias of 1 helps retain state early on.
    gate_bias = np.zeros((2, 1, 4 * width))
    gate_bias[..., width : 2 * width] = 1
    weights = {
        "embed": sample_normal(n_inputs, width),
        "embed_bias": np.zeros(width),
        "gates": sample_normal(2, width, 4 * width),
        "recurrent": sample_normal(2, width, 4 * width),
        "gate_bias": gate_bias,
        "read": sample_normal(3, width),
        "read_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over variable-length sequences concatenated row-wise in ``inputs``.

    Rows are regrouped by time step, longest sequence first. Each step is then one matrix product
    over the sequences that are still active, in both directions, with no padding.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, lengths: np.ndarray):
        self._weights, self._inputs = weights, inputs
        sequence_ids = parent_indices(lengths)
        time_steps = concat_ranges(0, lengths)
        forward_rows = np.lexsort((sequence_ids, -lengths[sequence_ids], time_steps))
        self._rows = np.stack(
            [
                forward_rows,
                forward_rows
                + (lengths[sequence_ids] - 1 - 2 * time_steps)[forward_rows],
            ]
        )
        self._bounds = counts_to_offsets(np.bincount(time_steps)).tolist()

        self._embedded = np.maximum(
            inputs @ weights["embed"] + weights["embed_bias"], 0
        )
        self._gates = (
            self._embedded[self._rows] @ weights["gates"] + weights["gate_bias"]
        )
        self._cells = np.zeros((2, *self._embedded.shape), self._embedded.dtype)
        self._states = np.zeros_like(self._cells)
        for current, previous in self._steps():
            self._advance(current, previous)

        self.log_odds = self._embedded @ weights["read"][2] + weights["read_bias"]
        for rows, states, output_weights in zip(
            self._rows, self._states, weights["read"]
        ):
            self.log_odds[rows] += states @ output_weights

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss by backpropagation through time."""
        weights = self._weights
        d_logits = (_sigmoid(self.log_odds) - labels) / len(labels)
        d_states = d_logits[self._rows][..., None] * weights["read"][:2, None]
        d_cells = np.zeros_like(self._cells)
        d_gates = np.zeros_like(self._gates)
        previous_states = np.zeros_like(self._states)
        for current, previous in reversed(list(self._steps())):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[:, current]
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[:, current]
            )
            tanh_cell = np.tanh(self._cells[:, current])
            d_cell = d_cells[:, current] + d_states[:, current] * output_gate * (
                1 - tanh_cell**2
            )
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_output_gate[:] = (
                d_states[:, current] * tanh_cell * output_gate * (1 - output_gate)
            )
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            if previous:
                d_forget_gate[:] = (
                    d_cell * self._cells[:, previous] * forget_gate * (1 - forget_gate)
                )
                d_cells[:, previous] = d_cell * forget_gate
                d_states[:, previous] += d_gates[:, current] @ weights["recurrent"].mT
                previous_states[:, current] = self._states[:, previous]

        d_embedded = np.outer(d_logits, weights["read"][2])
        for rows, d_lstm_inputs in zip(self._rows, d_gates @ weights["gates"].mT):
            d_embedded[rows] += d_lstm_inputs
        d_embedded *= self._embedded > 0
        d_output_weights = [
            d_logits[rows] @ states for rows, states in zip(self._rows, self._states)
        ]
        return {
            "embed": self._inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "gates": self._embedded[self._rows].mT @ d_gates,
            "recurrent": previous_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "read": np.stack([*d_output_weights, d_logits @ self._embedded]),
            "read_bias": d_logits.sum(keepdims=True),
        }

    def _steps(self) -> Iterator[tuple[slice, slice | None]]:
        """Yield row slices for each time step and for the same sequences at the previous step."""
        previous_start = None
        for start, end in pairwise(self._bounds):
            previous = (
                None
                if previous_start is None
                else slice(previous_start, previous_start + end - start)
            )
            yield slice(start, end), previous
            previous_start = start

    def _advance(self, current: slice, previous: slice | None) -> None:
        gates = self._gates[:, current]
        if previous:
            gates += self._states[:, previous] @ self._weights["recurrent"]
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
        sigmoid_gates = gates[..., : 3 * input_gate.shape[-1]]
        sigmoid_gates[:] = _sigmoid(sigmoid_gates)
        cell = input_gate * np.tanh(candidate, out=candidate)
        if previous:
            cell += forget_gate * self._cells[:, previous]
        self._cells[:, current], self._states[:, current] = cell, output_gate * np.tanh(
            cell
        )


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019)."""

    def __init__(self, weights: Weights, decay: float):
        self.weights = weights
        self._decay = decay
        self._steps = 0
        self._moments = {
            name: np.zeros_like([param, param]) for name, param in weights.items()
        }

    def step(self, gradients: Weights, rate: float) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = bias_correction * first_moment / (np.sqrt(second_moment) + 1e-8)
            self.weights[name] -= rate * (update + self._decay * self.weights[name])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    width = gates.shape[-1] // 4
    return [gates[..., start : start + width] for start in range(0, 4 * width, width)]
