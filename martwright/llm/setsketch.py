"""SetSketch registers and their joint likelihood, for use inside tasks.

After Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021. Each element of a
set draws one exponential value per register, and the register keeps the truncated logarithm of the
smallest. Two sets agree in a register about as often as their Jaccard similarity says.
"""

from __future__ import annotations

import numpy as np

from martwright.llm.ragged import GOLDEN_RATIO_64, mix64, segment_ids

NUM_REGISTERS = 128
REGISTER_DTYPE = np.dtype("<u2")

_BASE = 1.001
_RATE = 20.0
_GRID = np.linspace(0, 1, 33, dtype=np.float32)[:, None]

# Five standard deviations: a pair at the threshold is ruled out about 3 times in 10 million.
_MAX_DEVIANCE = 25.0


def compute_sketches(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of registers per set, for sets of 64-bit hashes laid end to end.

    An element's values come in ascending order, with exponential spacings, each for a random
    register. It stops at the first that can lower none, which in a large set is the very first.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    sets = segment_ids(sizes)
    reached = np.zeros(len(elements))
    drawn = 0
    while len(elements):
        draws = np.arange(drawn, drawn + 1 + drawn // 2, dtype=np.uint64)[:, None]
        bits = mix64(elements + GOLDEN_RATIO_64 * (draws + 1))
        spacings = -np.log(((bits >> 12) + 0.5) * 2.0**-52) / (_RATE * NUM_REGISTERS)
        values = reached + spacings.cumsum(axis=0)
        cells = sets * NUM_REGISTERS + (bits % NUM_REGISTERS).view(np.int64)
        np.minimum.at(minima.ravel(), cells.ravel(), values.ravel())
        going = np.flatnonzero(values[-1] < minima.max(axis=1)[sets])
        elements = elements[going]
        sets = sets[going]
        reached = values[-1][going]
        drawn += len(draws)
    levels = np.floor(1 - np.log(minima) / np.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(left, right)


class SketchComparison:
    """Pairs of sketches of non-empty sets, row by row, with the sets' sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._higher = (left > right).sum(axis=1, dtype=np.int16)
        self._lower = (left < right).sum(axis=1, dtype=np.int16)
        self._share = (left_sizes / (left_sizes + right_sizes)).astype(np.float32)
        smaller = np.minimum(self._share, 1 - self._share)
        self._most = smaller / (1 - smaller)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """How well a similarity explains the numbers of higher, lower and equal registers."""
        higher = _higher_register_probability(
            self._share - (1 - self._share) * similarity
        )
        lower = _higher_register_probability(1 - self._share - self._share * similarity)
        return (
            self._higher * np.log(higher)
            + self._lower * np.log(lower)
            + (NUM_REGISTERS - self._higher - self._lower)
            * np.log((1 - higher - lower).clip(1e-9))
        )

    def estimate(self) -> np.ndarray:
        """The likeliest similarity on a grid of those that the two sizes allow."""
        return (
            self._most
            * _GRID[self.log_likelihood(_GRID * self._most).argmax(axis=0), 0]
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """False where a likelihood-ratio test rules out a similarity of `threshold` or more."""
        likeliest = self.estimate()
        deviance = 2 * (self.log_likelihood(likeliest) - self.log_likelihood(threshold))
        return (likeliest >= threshold) | (deviance <= _MAX_DEVIANCE)


def _higher_register_probability(own_share: np.ndarray) -> np.ndarray:
    """The chance that a set's register is the higher, if it alone has this share of the union."""
    return (np.log1p(own_share * (1 / _BASE - 1)) / -float(np.log(_BASE))).clip(1e-9)
