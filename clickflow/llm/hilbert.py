"""Places of vectors along a Hilbert curve: vectors at near places are close to each other."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: The curve runs through so many main directions, each cut into 2 ** BITS cells.
DIRECTIONS = 8
BITS = 7


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of ``cells``, whole numbers below 2 ** bits.

    From the coarsest bit on, a set bit of a coordinate flips the finer bits of the first one, and a
    clear bit swaps them. What remains is a Gray code, whose rank is the place.
    """
    axes = list(cells.astype(np.int64).T.copy())
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i, axis in enumerate(axes):
            is_set = (axis >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(is_set, finer, swap)
            if i:
                axes[i] = axis ^ swap
    place, parity = np.zeros(len(cells), dtype=np.int64), np.zeros(len(cells), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> bit & 1
            place = place << 1 | parity
    return place


class Curve(NamedTuple):
    """A Hilbert curve through the box that a sample of vectors spans along its main directions."""

    directions: np.ndarray
    low: np.ndarray
    width: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        cells = (vectors.astype(np.float64) @ self.directions - self.low) / self.width * (1 << BITS)
        return curve_places(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def fit_curve(sample: np.ndarray) -> Curve:
    """The curve for ``sample``, one vector a row; vectors outside its box count as on its edge."""
    centred = sample.astype(np.float64) - sample.mean(axis=0)
    directions = np.linalg.svd(centred, full_matrices=False)[2][:DIRECTIONS].T
    turned = sample @ directions
    return Curve(directions, turned.min(axis=0), np.maximum(np.ptp(turned, axis=0), 1e-9))
