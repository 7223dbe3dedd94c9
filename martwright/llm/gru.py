"""A gated recurrent language model with a class-factored softmax, for use inside tasks.

The cell is that of Cho et al. (2014) and the output layer that of Mikolov et al. (2011): the chance
of a symbol is that of its class times its own within the class. Many documents run side by side in
lanes. State is carried from window to window and cleared where a document starts; gradients stop
at the window's edge.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from martwright.llm.ragged import lengths_to_offsets, run_offsets

_BPTT_STEPS = 16
_MAX_BATCH_SIZE = 512
_TARGET_STEPS = 100
_LEARNING_RATE = 0.02
_ADAM_BETAS = 0.9, 0.99


class Weights(NamedTuple):
    """Named views of one flat vector. Gates are stacked as reset, update and candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class Network:
    """The shape of a model: its width, its end symbol and the classes of its symbols."""

    def __init__(
        self, frequencies: np.ndarray, end: int, width: int, classes: int
    ) -> None:
        """Symbols come most frequent first, and are cut into classes by square-root frequency."""
        self.frequencies = frequencies
        self.end = end
        self.width = width
        roots = np.sqrt(frequencies)
        self.class_bounds = run_offsets(
            (np.cumsum(roots) - roots) * classes // roots.sum()
        )
        sizes = np.diff(self.class_bounds)
        self.class_of = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
        gates = (3 * width, width)
        outputs = [(len(sizes), width + 1), (sizes.sum(), width + 1)]
        self._shapes = [(sizes.sum(), width), gates, gates, (3 * width, 1), *outputs]
        self._bounds = lengths_to_offsets(np.prod(self._shapes, axis=1))

    def views(self, vector: np.ndarray) -> Weights:
        """The parts of a vector of weights or gradients. An output row ends with its bias."""
        parts = zip(pairwise(self._bounds), self._shapes)
        return Weights(
            *(vector[first:last].reshape(shape) for (first, last), shape in parts)
        )

    def initial(self) -> np.ndarray:
        """Weights that predict by frequency alone, so that training can only add context."""
        vector = (
            np.random.default_rng(0).normal(0, 0.2, self._bounds[-1]).astype(np.float32)
        )
        weights = self.views(vector)
        weights.gate_bias[:] = weights.classes[:] = weights.symbols[:] = 0
        weights.gate_bias[self.width : 2 * self.width, 0] = np.linspace(
            -1, 3, self.width
        )
        weights.classes[:, -1] = np.log(
            np.add.reduceat(self.frequencies, self.class_bounds[:-1])
        )
        weights.symbols[:, -1] = np.log(self.frequencies)
        return vector

    def window(
        self,
        weights: Weights,
        lanes: np.ndarray,
        state: np.ndarray,
        slopes: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The log chance of each row of `lanes` but the first, and the state to carry on with.

        With `slopes`, adds the gradient of the summed negative log chance to it.
        """
        inputs = lanes[:-1]
        targets = lanes[1:]
        width = self.width
        embedded = weights.embedding.take(inputs, axis=0)
        goes_on = (inputs != self.end).astype(state.dtype)
        hidden = np.ones((*inputs.shape, width + 1), state.dtype)
        tape = []
        for step in range(len(inputs)):
            state = state * goes_on[step]
            fed = weights.from_input @ embedded[step].T
            fed += weights.gate_bias
            recalled = weights.from_state @ state
            gates = 0.5 + 0.5 * np.tanh(0.5 * (fed[:-width] + recalled[:-width]))
            admitted = gates[:width] * recalled[-width:]
            candidate = np.tanh(fed[-width:] + admitted)
            retained = gates[width:] * (state - candidate)
            if slopes:
                tape.append((state, gates, admitted, candidate, retained))
            state = candidate + retained
            hidden[step, :, :width] = state.T

        flat = hidden.reshape(-1, width + 1)
        chances, blame = self._predict(weights, flat, targets.ravel(), slopes)
        if slopes:
            blame = blame.reshape(hidden.shape)[:, :, :width]
            at_inputs = self._unroll(weights, slopes, tape, embedded, goes_on, blame)
            rows = inputs.ravel().astype(np.intp)
            for unit, shares in enumerate(at_inputs):
                slopes.embedding[:, unit] += np.bincount(
                    rows, shares.ravel(), len(self.class_of)
                )
        return chances.reshape(targets.shape), state

    def _predict(
        self,
        weights: Weights,
        hidden: np.ndarray,
        targets: np.ndarray,
        slopes: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Log chances of the targets and, when learning, the gradient at `hidden`."""
        order = np.argsort(self.class_of[targets], kind="stable")
        hidden = hidden.take(order, axis=0)
        targets = targets[order]
        classes = self.class_of[targets]
        blame = np.zeros_like(hidden)
        chances = _log_softmax(
            weights.classes, hidden, classes, slopes and slopes.classes, blame
        )
        for first, last in pairwise(run_offsets(classes)):
            low, high = self.class_bounds[classes[first] :][:2]
            if high - low > 1:
                rows = slice(first, last)
                slope = slopes and slopes.symbols[low:high]
                chances[rows] += _log_softmax(
                    weights.symbols[low:high],
                    hidden[rows],
                    targets[rows] - low,
                    slope,
                    blame[rows],
                )
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return chances[back], slopes and blame.take(back, axis=0)

    def _unroll(
        self,
        weights: Weights,
        slopes: Weights,
        tape: list[tuple],
        embedded: np.ndarray,
        goes_on: np.ndarray,
        blame: np.ndarray,
    ) -> np.ndarray:
        """Propagate back through a window. Returns the inputs' gradient by unit, step and lane."""
        width, carried = self.width, 0
        at_inputs = np.empty((width, *goes_on.shape), blame.dtype)
        for step, (state, gates, admitted, candidate, retained) in reversed(
            list(enumerate(tape))
        ):
            at_state = np.ascontiguousarray(blame[step].T) + carried
            shut = 1 - gates
            renewed = at_state * shut[width:]
            at_candidate = renewed * (1 - candidate * candidate)
            at_reset = at_candidate * admitted * shut[:width]
            at_gates = np.concatenate([at_reset, renewed * retained, at_candidate])
            slopes.from_input[:] += at_gates @ embedded[step]
            slopes.gate_bias[:, 0] += at_gates.sum(axis=1)
            at_inputs[:, step] = weights.from_input.T @ at_gates
            at_gates[-width:] *= gates[:width]
            slopes.from_state[:] += at_gates @ state.T
            carried = (
                weights.from_state.T @ at_gates + at_state * gates[width:]
            ) * goes_on[step]
        return at_inputs


def _log_softmax(
    table: np.ndarray,
    hidden: np.ndarray,
    targets: np.ndarray,
    slope: np.ndarray | None,
    blame: np.ndarray,
) -> np.ndarray:
    """Log chances of one layer. With a `slope`, adds the gradients to it and to `blame`."""
    logits = table @ hidden.T
    picked = (targets, np.arange(len(targets)))
    logits -= logits.max(axis=0)
    own = logits[picked]
    odds = np.exp(logits, out=logits)
    sums = odds.sum(axis=0)
    if slope is not None:
        odds *= 1 / sums
        odds[picked] -= 1
        slope += odds @ hidden
        blame += odds.T @ table
    return own - np.log(sums)


class Trainer:
    """Adam over truncated windows, starting from a copy of some weights."""

    def __init__(self, network: Network, vector: np.ndarray) -> None:
        self.network = network
        self.vector = vector.copy()
        self._steps = 0
        self._mean = np.zeros_like(vector)
        self._square = np.zeros_like(vector)

    def learn(self, symbols: np.ndarray) -> None:
        """Pass once over documents laid end to end, each closed by the end symbol."""
        network = self.network
        gradient = np.zeros_like(self.vector)
        weights = network.views(self.vector)
        slopes = network.views(gradient)
        count = int(
            np.clip(len(symbols) // (_BPTT_STEPS * _TARGET_STEPS), 1, _MAX_BATCH_SIZE)
        )
        # The last lane is filled up with the beginning of the first.
        targets = np.resize(symbols, (count, -(-len(symbols) // count))).T
        lanes = np.vstack([np.append(network.end, targets[-1, :-1]), targets])
        state = np.zeros((network.width, count), self.vector.dtype)
        for window in _iter_windows(lanes, _BPTT_STEPS):
            gradient[:] = 0
            _, state = network.window(weights, window, state, slopes)
            self._descend(gradient)

    def _descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (1 - _ADAM_BETAS[0]) * (gradient - self._mean)
        self._square += (1 - _ADAM_BETAS[1]) * (gradient * gradient - self._square)
        first, second = (1 - decay**self._steps for decay in _ADAM_BETAS)
        # Gradients are sums over symbols. Adding one damps the weights of symbols seldom seen.
        self.vector -= (
            _LEARNING_RATE / first * self._mean / (np.sqrt(self._square / second) + 1)
        )


def log_likelihoods(
    network: Network, vector: np.ndarray, documents: list[np.ndarray]
) -> np.ndarray:
    """The natural log chance of each whole document. A document never changes its lane."""
    sizes = [len(symbols) for symbols in documents]
    free = [(0, lane) for lane in range(min(sum(sizes) // max(sizes), _MAX_BATCH_SIZE))]
    places = {}
    for doc in np.argsort(sizes)[::-1]:
        start, lane = free[0]
        heapq.heapreplace(free, (start + sizes[doc], lane))
        places[doc] = slice(start, start + sizes[doc]), lane
    lanes = np.full((max(free)[0] + 1, len(free)), network.end, documents[0].dtype)
    for doc, place in places.items():
        lanes[1:][place] = documents[doc]

    weights, scored = network.views(vector), []
    state = np.zeros((network.width, len(free)), vector.dtype)
    for window in _iter_windows(lanes, _BPTT_STEPS * _MAX_BATCH_SIZE // len(free)):
        chances, state = network.window(weights, window, state)
        scored.append(chances)
    chances = np.vstack(scored)
    return np.array(
        [chances[places[doc]].sum(dtype=np.float64) for doc in range(len(sizes))]
    )


def _iter_windows(lanes: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    for first in range(0, len(lanes) - 1, steps):
        yield lanes[first : first + steps + 1]
