"""A small bidirectional LSTM for binary sequence labelling, implemented in NumPy."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from landweave.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_bounds,
)
from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)


class BiLstm:
    """A dense embedding layer, forward and backward LSTMs, and a sigmoid output over all three.

    Inputs are concatenated sequences and their lengths. They are processed as a packed batch, longest
    first, so no padding is needed and a very long sequence adds only the cost of its own elements.
    """

    def __init__(
        self, input_size: int, hidden: int = 32, seed: int = 0, dtype: type = np.float32
    ):
        rng = np.random.default_rng(seed)
        gate_bias = np.zeros((2, 1, 4 * hidden))
        gate_bias[..., hidden : 2 * hidden] = 1
        initial_weights = {
            "embed": rng.normal(0, 0.1, (input_size, hidden)),
            "embed_bias": np.zeros(hidden),
            "feed": rng.normal(0, hidden**-0.5, (2, hidden, 4 * hidden)),
            "recur": rng.normal(0, 0.5 * hidden**-0.5, (2, hidden, 4 * hidden)),
            "gate_bias": gate_bias,
            "out": rng.normal(0, 0.1, (3, hidden)),
            "out_bias": np.zeros(1),
        }
        self.hidden = hidden
        self.weights = {
            name: values.astype(dtype) for name, values in initial_weights.items()
        }

    def predict(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each sequence element."""
        return self._forward(features, *_build_step_schedule(lengths))[0]

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, ...]],
        steps: int,
        learning_rate: float = 0.01,
    ) -> "BiLstm":
        """Run one Adam step per (features, lengths, labels) batch, with the learning rate decaying linearly to zero."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in zip(range(steps), batches):
            for name, grad in self.gradients(*batch).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    learning_rate
                    * (1 - step / steps)
                    * exp_avg[name]
                    / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                )
        return self

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the summed cross-entropy by backpropagation through time. NaN labels are masked out."""
        weights, (order, steps), tape = self.weights, _build_step_schedule(lengths), []
        probs, layers = self._forward(features, order, steps, tape)
        d_logits = np.nan_to_num(probs - labels).astype(layers.dtype)
        d_layers = d_logits[:, None] * weights["out"][:, None, :]
        d_states = d_layers[[[1], [2]], order]
        d_gates = np.zeros((2, len(labels), 4 * self.hidden), layers.dtype)
        prev_states = np.zeros_like(d_states)
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), self.hidden), layers.dtype
        )
        for (start, stop), (
            state,
            cell,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            cell_tanh,
        ) in zip(steps[::-1], tape[::-1]):
            n_active = stop - start
            d_state = d_states[:, start:stop] + d_state_next[:, :n_active]
            d_cell = d_cell_next[:, :n_active] + d_state * out_gate * (1 - cell_tanh**2)
            gate_grads = [
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * cell * forget_gate * (1 - forget_gate),
                d_state * cell_tanh * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ]
            d_gates[:, start:stop], prev_states[:, start:stop] = (
                np.concatenate(gate_grads, axis=2),
                state,
            )
            d_state_next[:, :n_active] = d_gates[:, start:stop] @ weights[
                "recur"
            ].swapaxes(1, 2)
            d_cell_next[:, :n_active] = d_cell * forget_gate
        for direction in range(2):
            d_layers[0, order[direction]] += (
                d_gates[direction] @ weights["feed"][direction].T
            )
        d_embedded = d_layers[0] * (1 - layers[0] ** 2)
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "feed": layers[0][order].swapaxes(1, 2) @ d_gates,
            "recur": prev_states.swapaxes(1, 2) @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "out": d_logits @ layers,
            "out_bias": d_logits.sum(keepdims=True),
        }

    def _forward(
        self,
        features: np.ndarray,
        order: np.ndarray,
        steps: list,
        tape: list | None = None,
    ) -> tuple:
        weights, hidden = self.weights, self.hidden
        layers = np.zeros((3, len(features), hidden), weights["embed"].dtype)
        layers[0] = np.tanh(features @ weights["embed"] + weights["embed_bias"])
        state = cell = np.zeros((2, steps[0][1] if steps else 0, hidden), layers.dtype)
        for start, stop in steps:
            indices = order[:, start:stop]
            state = state[:, : stop - start]
            cell = cell[:, : stop - start]
            preactivations = (
                layers[0][indices] @ weights["feed"]
                + state @ weights["recur"]
                + weights["gate_bias"]
            )
            gates = _sigmoid(preactivations[..., : 3 * hidden])
            candidate = np.tanh(preactivations[..., 3 * hidden :])
            in_gate = gates[..., :hidden]
            forget_gate = gates[..., hidden : 2 * hidden]
            out_gate = gates[..., 2 * hidden :]
            next_cell = forget_gate * cell + in_gate * candidate
            cell_tanh = np.tanh(next_cell)
            if tape is not None:
                tape.append(
                    (state, cell, in_gate, forget_gate, out_gate, candidate, cell_tanh)
                )
            state, cell = out_gate * cell_tanh, next_cell
            layers[[[1], [2]], indices] = state
        return (
            _sigmoid(
                np.einsum("lnh,lh->n", layers, weights["out"]) + weights["out_bias"]
            ),
            layers,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _build_step_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the time-major element indices for each direction, and each time step's (start, stop) bounds in them."""
    longest_first = np.argsort(-lengths, kind="stable")
    sequence_ids = longest_first[parent_indices(lengths[longest_first])]
    time_steps = concat_ranges(np.zeros_like(lengths), lengths[longest_first])
    by_time = np.argsort(time_steps, kind="stable")
    offsets = sizes_to_offsets(lengths)
    order = np.array(
        [offsets[sequence_ids] + time_steps, offsets[sequence_ids + 1] - 1 - time_steps]
    )[:, by_time]
    return order, list(pairwise(find_run_bounds(time_steps[by_time]).tolist()))
