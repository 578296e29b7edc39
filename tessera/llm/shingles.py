"""Hashes of word shingles of whole texts, computed on arrays of bytes.

Words are runs of bytes other than ASCII white space, A-Z folded to a-z. A word's hash is a
polynomial over its bytes, taken from one running sum over the text.
"""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
WIDTH = 5
#: Bytes hashed at a time; the next blank ends a piece.
PIECE = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_PLACE = _RANDOM.integers(0, 1 << 63, WIDTH, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a 64-bit number, as many as were asked for so far."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, PIECE // 16), self.base, np.uint64)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


#: Powers of an odd number and of its inverse: they turn running sums into hashes of any stretch.
UP, DOWN = _Powers(_BASE), _Powers(_INVERSE)


def _piece_words(data: np.ndarray) -> np.ndarray:
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * UP.first(len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * DOWN.first(len(data))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """The hash of each word in order."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and not _BLANK[data[end]]:
            end += 1
        found.append(_piece_words(data[at:end]))
        at = end
    return np.concatenate(found)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order. For the hundreds that a text has, ``np.unique`` takes several times as long."""
    ordered = np.sort(hashes)
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ordered[first]


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct shingles of a text in ascending order of their hashes.

    A text with fewer than ``WIDTH`` words has a single one of all its words; one without words
    has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total += words[k:len(words) - width + 1 + k] * _PLACE[k]
    return _distinct(mix(total))
