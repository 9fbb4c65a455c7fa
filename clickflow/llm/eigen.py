"""The largest eigenvalues of a symmetric matrix with their vectors, interval by interval.

The FEAST method: integrating (z - A)^-1 around an interval of the real line
gives a projector onto the eigenvectors inside it. A few quadrature points,
each a solve with a complex shift, apply it to a block of vectors; a
Rayleigh-Ritz step then extracts the eigenpairs. By Sylvester's law of inertia
the negative pivots of A - s count the eigenvalues below s, so each interval is
known to hold as many as were found.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues searched together, and quadrature points on the upper half of the contour.
SLICE = 8
POINTS = 8
ROUNDS = 60
#: Bounds of the residual of an eigenpair and of the gap that parts two eigenvalues, relative to the largest.
RESIDUAL = 2e-15
GAP = 1e-10


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if (length := np.linalg.norm(mirror)) > 0:
            mirror /= length
            a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_below(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Eigenvalues below each of ``shifts``: the negative pivots of the shifted tridiagonal matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    below = (pivot < 0).astype(int)
    for d, s in zip(diagonal[1:], side, strict=True):
        pivot = d - shifts - s * s / np.where(np.abs(pivot) < tiny, tiny, pivot)
        below += pivot < 0
    return below


def locate(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection on the inertia."""
    reach = np.abs(diagonal).max() + 2 * np.abs(side).max(initial=0.0)
    low, high = np.full(count, -reach), np.full(count, reach)
    wanted = len(diagonal) - np.arange(count)
    for _ in range(64):
        middle = (low + high) / 2
        beyond = count_below(diagonal, side, middle) >= wanted
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    return (low + high) / 2


def pairs_between(matrix: np.ndarray, low: float, high: float, count: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs with values between ``low`` and ``high``, which hold exactly so many."""
    size, middle, radius = len(matrix), (low + high) / 2, (high - low) / 2
    block = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + SLICE)))
    nodes, shares = np.polynomial.legendre.leggauss(POINTS)
    for _ in range(ROUNDS):
        projected = np.zeros_like(block)
        for angle, share in zip(np.pi / 2 * (1 - nodes), shares, strict=True):
            turn = radius * np.exp(1j * angle)
            solved = np.linalg.solve((middle + turn) * np.eye(size) - matrix, block.astype(complex))
            projected += share / 2 * (turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        inside = np.flatnonzero((values > low) & (values < high))
        rest = np.linalg.norm(matrix @ block[:, inside] - block[:, inside] * values[inside], axis=0)
        if len(inside) == count and (rest <= RESIDUAL * size * scale).all():
            return values[inside], block[:, inside]
    raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")


def largest_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues (all, if fewer), falling, and their unit vectors as columns."""
    size = len(matrix)
    diagonal, side = tridiagonal(matrix)
    known = locate(diagonal, side, min(size, count + SLICE))
    scale = np.abs(known).max(initial=0.0)
    if scale == 0:
        return np.zeros(min(size, count)), np.eye(size)[:, :count]
    gaps = np.append(known[:-1] - known[1:], np.inf if len(known) == size else 0.0)
    found, start = [], 0
    while start < min(count, size):
        # end at the widest of the next gaps; equal eigenvalues stay together
        ends = np.arange(start, min(start + SLICE, len(gaps)))
        end = int(ends[np.argmax(gaps[ends])])
        if gaps[end] <= GAP * scale:
            end = next((i for i in range(start, len(gaps)) if gaps[i] > GAP * scale), len(gaps) - 1)
        margin = max(known[start] - known[end], 1e-3 * abs(known[start]), GAP * scale)
        high = known[start] + min(margin, gaps[start - 1] / 2 if start else np.inf)
        low = known[end] - min(margin, max(gaps[end] / 2, GAP * scale))
        inside = int(np.subtract(*count_below(diagonal, side, np.array([high, low]))))
        found.append(pairs_between(matrix, low, high, inside, scale)[1])
        start += inside
    if start != size - count_below(diagonal, side, np.array([low]))[0]:
        raise ArithmeticError(f"found {start} eigenvalues above {low}, which is not all")
    basis = np.linalg.qr(np.concatenate(found, axis=1))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:count], (basis @ turned)[:, ::-1][:, :count]
