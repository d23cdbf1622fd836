"""A GRU for next-symbol prediction, with a class-factored (two-level hierarchical) softmax.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``. Its probability is
P(class) * P(member | class), so a prediction costs two small softmaxes instead of a large one.
Sequences are processed in batches, and the hidden state has one row per sequence.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from wearwatch.llm.tasks import balanced_slices

_SCORING_LANES = 1024
_PREDICTIONS_AT_ONCE = 4096
_TRAINING_BATCH_SIZE = 256
_MIN_UPDATES = 64
_MAX_SAFE_LOGIT = 30
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. ``window`` is the number of truncated backpropagation steps."""

    embedding_size: int = 16
    state_size: int = 16
    n_classes: int = 32
    class_size: int = 32
    window: int = 16

    @property
    def n_symbols(self) -> int:
        """The size of the symbol vocabulary."""
        return self.n_classes * self.class_size

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the shape of each ``Layers`` field. An output layer's last column is its bias."""
        gate_size = 3 * self.state_size
        state_size = self.state_size
        return [
            (self.n_symbols, self.embedding_size),
            (gate_size, self.embedding_size),
            (gate_size, state_size),
            (gate_size, 1),
            (self.n_classes, state_size + 1),
            (self.n_classes, self.class_size, state_size + 1),
        ]


class Layers(NamedTuple):
    """Per-layer views of one flat array. Gate rows are ordered reset, update, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


def _unflatten_layers(flat: np.ndarray, architecture: Architecture) -> Layers:
    shapes = architecture.shapes()
    parts = (
        flat[slice(*span)]
        for span in pairwise(accumulate(map(prod, shapes), initial=0))
    )
    return Layers(
        *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
    )


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for the backward pass."""

    restarted: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    retained: np.ndarray
    state: np.ndarray


class _GRUCell:
    """A GRU cell optimised for running many steps with the same weights.

    Each symbol's input projection is precomputed. The weights are scaled so that all gates
    use ``exp``, which is cheaper than ``tanh``: ``tanh(x) = 2 / (1 + exp(-2x)) - 1``.
    """

    def __init__(self, layers: Layers, end_symbol: int):
        scale = np.array([-1, -1, -2], layers.embedding.dtype).reshape(3, 1, 1)
        self.end_symbol = end_symbol
        self.from_state = _split_by_gate(layers.from_state)
        self.of_state = (scale * _split_by_gate(layers.from_state)).mT.copy()
        self.of_symbol = (
            layers.embedding @ (scale * _split_by_gate(layers.from_input)).mT
        )
        self.of_symbol += (scale * _split_by_gate(layers.gate_bias)).mT

    def forward(
        self, inputs: np.ndarray, state: np.ndarray, gates: np.ndarray | None = None
    ) -> _StepCache:
        """Advance each sequence by one symbol. ``gates`` is an optional output buffer."""
        (restart_rows,) = (inputs == self.end_symbol).nonzero()
        if len(restart_rows):
            state = state.copy()
            state[restart_rows] = 0
        gates = self.of_symbol.take(inputs, axis=1, out=gates, mode="clip")
        state_proj = state @ self.of_state
        reset_and_update = gates[:2]
        candidate = gates[2]
        recurrent = state_proj[2]
        reset_and_update += state_proj[:2]
        _scaled_sigmoid_of_negative(reset_and_update, 1)
        recurrent = recurrent * gates[0]
        candidate += recurrent
        _scaled_sigmoid_of_negative(candidate, 2)
        candidate -= 1
        retained = state - candidate
        retained *= gates[1]
        return _StepCache(
            restart_rows, state, gates, recurrent, retained, candidate + retained
        )

    def backward(
        self, step: _StepCache, d_state: np.ndarray, d_weights: np.ndarray
    ) -> np.ndarray:
        """Add the ``from_state`` gradient to ``d_weights``; return the previous state's gradient.

        Replaces ``step.gates`` with their gradients and overwrites ``d_state``. Working in place
        keeps a window within the CPU cache.
        """
        reset = step.gates[0]
        update = step.gates[1]
        candidate = step.gates[2]
        d_prev_state = d_state * update
        d_activation = np.subtract(d_state, d_prev_state, out=d_state)
        np.multiply(d_activation, step.retained, out=update)
        candidate *= candidate
        candidate *= d_activation
        d_candidate = np.subtract(d_activation, candidate, out=d_activation)
        d_recurrent = np.multiply(d_candidate, reset, out=candidate)
        d_reset = np.subtract(d_candidate, d_recurrent, out=reset)
        d_reset *= step.recalled
        # Undo the candidate's scale factor of -2, which ``step.recalled`` includes.
        d_reset *= -0.5
        d_weights += step.gates.mT @ step.before
        for gate_contribution in step.gates @ self.from_state:
            d_prev_state += gate_contribution
        if len(step.restarted):
            d_prev_state[step.restarted] = 0
        step.gates[2] = d_candidate
        return d_prev_state


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an empty array aligned to a cache line, so that no vector load spans two lines."""
    size = prod(shape) * dtype.itemsize
    buffer = np.empty(size + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:size]
        .view(dtype)
        .reshape(shape)
    )


def _split_by_gate(weights: np.ndarray) -> np.ndarray:
    return weights.reshape(3, -1, weights.shape[1])


def _scaled_sigmoid_of_negative(values: np.ndarray, scale: int) -> None:
    """Compute ``scale / (1 + exp(x))`` in place. Overflow in ``exp`` correctly gives zero."""
    np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


class Network:
    """A GRU network and its weights. The hidden state resets to zero after each ``end_symbol``."""

    def __init__(
        self, architecture: Architecture, end_symbol: int, weights: np.ndarray
    ):
        self.architecture = architecture
        self.end_symbol = end_symbol
        self.weights = weights.copy()
        self.layers = _unflatten_layers(self.weights, architecture)

    def __reduce__(self):
        return Network, (self.architecture, self.end_symbol, self.weights)

    @classmethod
    def untrained(
        cls,
        architecture: Architecture,
        end_symbol: int,
        frequencies: np.ndarray,
        seed: int,
    ) -> "Network":
        """Initialise a network whose predictions approximate the given positive frequencies."""
        n_weights = sum(map(prod, architecture.shapes()))
        noise = np.random.default_rng(seed).normal(0, 0.1, n_weights).astype(np.float32)
        network = cls(architecture, end_symbol, noise)
        by_class = frequencies.reshape(architecture.n_classes, -1)
        network.layers.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.layers.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def with_weights(self, weights: np.ndarray) -> "Network":
        """Return a network with the same configuration and a copy of ``weights``."""
        return Network(self.architecture, self.end_symbol, weights)

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's natural log probability. Each must end with the end symbol."""
        lengths = np.diff(offsets)
        inputs = np.roll(symbols, 1)
        cell = _GRUCell(self.layers, self.end_symbol)
        totals = np.zeros(len(lengths))
        weights = _output_weights(self.layers)
        longest_first = np.argsort(-lengths, kind="stable")
        for batch_start in range(0, len(lengths), _SCORING_LANES):
            batch = longest_first[batch_start : batch_start + _SCORING_LANES]
            starts, row_ids = offsets[batch], np.arange(len(batch))
            n_active = np.searchsorted(-lengths[batch], -np.arange(lengths[batch[0]]))
            state = np.zeros(
                (len(batch), self.architecture.state_size), self.weights.dtype
            )
            for window in balanced_slices(n_active, _PREDICTIONS_AT_ONCE):
                states, indices = [], []
                with np.errstate(over="ignore"):
                    for t, n in enumerate(n_active[window].tolist(), window.start):
                        indices.append(starts[:n] + t)
                        state = cell.forward(inputs.take(indices[-1]), state[:n]).state
                        states.append(state)
                softmax = _HierarchicalSoftmax(
                    weights, states, symbols[np.concatenate(indices)]
                )
                rows = np.concatenate([row_ids[: len(idx)] for idx in indices])[
                    softmax.order
                ]
                totals[batch] += np.bincount(
                    rows, softmax.log_probabilities(), len(batch)
                )
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed loss's gradient over a (steps, batch) window, and the final state."""
        cell = _GRUCell(self.layers, self.end_symbol)
        steps = []
        inputs = inputs.astype(np.intp)
        gates = _empty_aligned((len(inputs), 3, *state.shape), self.weights.dtype)
        with np.errstate(over="ignore"):
            for symbols, step_gates in zip(inputs, gates, strict=True):
                steps.append(cell.forward(symbols, state, step_gates))
                state = steps[-1].state
        flat_grads = np.zeros_like(self.weights)
        grads = _unflatten_layers(flat_grads, self.architecture)
        states = [step.state for step in steps]
        softmax = _HierarchicalSoftmax(
            _output_weights(self.layers), states, targets.reshape(-1)
        )
        d_outputs = softmax.backward(grads).reshape(len(steps), *state.shape)

        d_state = np.zeros_like(state)
        d_state_weights = _split_by_gate(grads.from_state)
        for t in reversed(range(len(steps))):
            d_state += d_outputs[t]
            d_state = cell.backward(steps[t], d_state, d_state_weights)
        self._set_input_slopes(inputs, gates, grads)
        return flat_grads, state

    def _set_input_slopes(
        self, inputs: np.ndarray, errors: np.ndarray, grads: Layers
    ) -> None:
        """Set input-side gradients for a whole window at once, as they are not recurrent."""
        layers = self.layers
        inputs = inputs.astype(np.intp)
        embedded = layers.embedding.take(inputs, axis=0)[:, None]
        _split_by_gate(grads.from_input)[:] = (errors.mT @ embedded).sum(axis=0)
        ones = np.ones(inputs.shape[1], errors.dtype)
        grads.gate_bias[:, 0] = (ones @ errors).sum(axis=0).reshape(-1)
        input_weights = _split_by_gate(layers.from_input)
        d_embedding = grads.embedding.reshape(-1)
        flat_indices = np.arange(d_embedding.size).reshape(grads.embedding.shape)
        for symbols, d_gates in zip(inputs, errors, strict=True):
            d_inputs = (d_gates @ input_weights).sum(axis=0)
            np.add.at(
                d_embedding,
                flat_indices.take(symbols, axis=0).ravel(),
                d_inputs.ravel(),
            )


def _output_weights(layers: Layers) -> np.ndarray:
    """Build one output matrix per class: columns for all class logits, then its member logits."""
    to_class = np.broadcast_to(
        layers.to_class, (len(layers.to_class), *layers.to_class.shape)
    )
    return np.concatenate([to_class, layers.to_member], axis=1).mT.copy()


class _HierarchicalSoftmax:
    """Class and member softmaxes for a batch of states, which ``order`` sorts by target class.

    With ``_output_weights``, one small matrix product per class computes both sets of logits.
    """

    def __init__(
        self, weights: np.ndarray, states: list[np.ndarray], targets: np.ndarray
    ):
        n_classes, input_size, n_logits = weights.shape
        class_size = n_logits - n_classes
        self.weights = weights
        self.order = np.argsort(targets, kind="stable")
        targets = targets.take(self.order).astype(np.intp)
        classes = targets // class_size
        offsets = classes.searchsorted(np.arange(n_classes + 1))
        self.runs = [slice(*span) for span in pairwise(offsets.tolist())]
        inputs = np.ones((len(targets), input_size), weights.dtype)
        np.concatenate(states, out=inputs[:, :-1])
        self.inputs = inputs = inputs.take(self.order, axis=0)
        logits = _empty_aligned((len(targets), n_logits), inputs.dtype)
        for class_weights, rows in zip(weights, self.runs, strict=True):
            np.dot(inputs[rows], class_weights, out=logits[rows])
        target_columns = np.stack([classes, n_classes + targets - classes * class_size])
        self.softmaxes = _SoftmaxPair(logits, n_classes, target_columns)

    def log_probabilities(self) -> np.ndarray:
        return self.softmaxes.log_probabilities().sum(axis=0)

    def backward(self, grads: Layers) -> np.ndarray:
        """Set the output layers of ``grads``; return the state gradients in input order."""
        d_logits = self.softmaxes.errors()
        state_weights = self.weights.mT[:, :, :-1].copy()
        d_weights = np.empty_like(self.weights)
        d_states = _empty_aligned(
            (len(self.order), state_weights.shape[2]), state_weights.dtype
        )
        for rows, weights, d_class_weights in zip(
            self.runs, state_weights, d_weights, strict=True
        ):
            np.dot(self.inputs[rows].T, d_logits[rows], out=d_class_weights)
            np.dot(d_logits[rows], weights, out=d_states[rows])
        grads.to_class[:] = d_weights.sum(axis=0).T[: len(self.runs)]
        grads.to_member[:] = d_weights.mT[:, len(self.runs) :]
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return d_states.take(inverse_order, axis=0)


class _SoftmaxPair:
    """Two softmaxes per row, on either side of column ``split``, computed in place in ``logits``.

    ``targets`` has one row per softmax, holding the target column of each example.
    """

    def __init__(self, logits: np.ndarray, split: int, targets: np.ndarray):
        self.cells = targets + np.arange(0, logits.size, logits.shape[1])
        self.sides = np.eye(2, dtype=logits.dtype).repeat(
            [split, logits.shape[1] - split], axis=1
        )
        self.target_logits = logits.take(self.cells)
        if max(logits.max(), -self.target_logits.min()) > _MAX_SAFE_LOGIT:
            for block in (logits[:, :split], logits[:, split:]):
                block -= block.max(axis=1, keepdims=True)
            self.target_logits = logits.take(self.cells)
        self.odds = np.exp(logits, out=logits)
        self.totals = np.stack([mask @ self.odds.T for mask in self.sides])

    def log_probabilities(self) -> np.ndarray:
        return self.target_logits - np.log(self.totals)

    def errors(self) -> np.ndarray:
        inverse_totals = (1 / self.totals).T
        for start in range(0, len(inverse_totals), _TRAINING_BATCH_SIZE):
            rows = slice(start, start + _TRAINING_BATCH_SIZE)
            self.odds[rows] *= inverse_totals[rows] @ self.sides
        self.odds.reshape(-1)[self.cells] -= 1
        return self.odds


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time and Adam."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network.with_weights(network.weights)
        self.learning_rate = learning_rate
        self.mean, self.square = np.zeros((2, len(network.weights)), np.float32)
        self.n_updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated sequences.

        The input is split into a batch of equal-length streams; the last is padded by wrapping
        around to the start. Hidden states carry over between windows, but gradients do not.
        """
        network = self.network
        window = self.network.architecture.window
        batch_size = min(
            max(len(symbols) // (window * _MIN_UPDATES), 1), _TRAINING_BATCH_SIZE
        )
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((batch_size, network.architecture.state_size), np.float32)
        for start in range(0, len(targets), window):
            steps = slice(start, start + window)
            gradient, state = network.gradient(inputs[steps], targets[steps], state)
            self._update(gradient, batch_size / _TRAINING_BATCH_SIZE)

    def _update(self, gradient: np.ndarray, batch_fraction: float) -> None:
        """Apply one Adam update, with a lower step size for smaller, noisier batches."""
        self.n_updates += 1
        # The epsilons keep the moments of unused weights from decaying into slow subnormal floats.
        self.mean += 0.1 * (gradient - self.mean) + 1e-20
        self.square += 0.01 * (gradient * gradient - self.square) + 1e-12
        bias_correction = (1 - 0.99**self.n_updates) ** 0.5 / (1 - 0.9**self.n_updates)
        step_size = self.learning_rate * batch_fraction**0.25 * bias_correction
        self.network.weights -= step_size * self.mean / np.sqrt(self.square)
