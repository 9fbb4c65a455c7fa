"""64-bit hashes of the words of a text, computed for many words at a time.

Hashes serve as identities. Among n different values, two agree with a chance
of about n * n / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: ASCII white space: what separates words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes worked on at a time, so that a long text needs no more memory than a short one.
PIECE = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2**64."""
    held = _POWERS.get(base)
    if held is None or len(held) < n:
        factors = np.full(max(n, PIECE + 1), base, dtype=np.uint64)
        factors[0] = 1
        held = _POWERS[base] = np.cumprod(factors)
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all bits, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values of ``x``, sorted."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def pieces(text: bytes) -> Iterator[np.ndarray]:
    """``text`` in pieces of about PIECE bytes that end at white space; a longer word stays whole."""
    data, start = np.frombuffer(text, dtype=np.uint8), 0
    while start < len(data):
        end = min(start + PIECE, len(data))
        while end < len(data) and not SPACE[data[end]]:
            ahead = np.flatnonzero(SPACE[data[end : end + PIECE]])
            end = end + int(ahead[0]) if len(ahead) else min(end + PIECE, len(data))
        yield data[start:end]
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of ``text``, in order."""
    found = [np.empty(0, dtype=np.uint64)]
    for data in pieces(text):
        # a word's hash is the sum of byte * base ** place in the word: a difference of prefix sums, moved to place 0
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)))])
        blank = np.ones(len(data) + 2, dtype=bool)
        blank[1:-1] = SPACE[data]
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        found.append(mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]))
    return np.concatenate(found)
