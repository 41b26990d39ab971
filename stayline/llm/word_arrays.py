"""Hashes of words and word shingles for many texts at once, on numpy arrays.

A word is a run of bytes other than space, tab, line break and the three other
ASCII blanks; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

MASK = (1 << 64) - 1
# An odd multiplier has an inverse modulo 2^64, so a hash can be moved to any place of a text.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)

_bytes = np.arange(256)
BLANKS = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
# Everything but letters and digits; bytes of other scripts count as letters.
MARKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes)
BYTE_HASHES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)[_lower]
PLACES = np.random.default_rng(2).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
_powers = {STEP: np.ones(1, np.uint64), BACK: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1 modulo 2^64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(n, base & MASK, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = BLANKS, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts that lie in ``data`` at ``offsets``, and each text's word offsets.

    ``between`` tells which bytes separate words; ``prefix`` hashes only the
    first characters of each word.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (border[:-1] | np.r_[True, ~inside[:-1]]))
    ends = np.flatnonzero(inside & (border[1:] | np.r_[~inside[1:], True])) + 1
    if prefix is not None:
        # The later bytes of a character are 0x80 to 0xBF.
        characters = np.r_[np.flatnonzero(data & 0xC0 != 0x80), np.full(prefix, len(data))]
        ends = np.minimum(ends, characters[np.searchsorted(characters, starts) + prefix])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_HASHES[data] * powers(STEP, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(BACK, len(data))[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words, and each text's offsets; fewer words form one run."""
    lengths = np.diff(offsets)
    ends = np.repeat(offsets[1:], lengths)
    at = np.arange(len(words))
    first = at == np.repeat(offsets[:-1], lengths)
    runs = np.flatnonzero((at + size <= ends) | first)
    ends, padded = ends[runs], np.r_[words, np.zeros(size, np.uint64)]
    total = np.zeros(len(runs), np.uint64)
    for i in range(size):
        total += np.where(runs + i < ends, padded[runs + i] * PLACES[i], np.uint64(0))
    return mix(total), np.searchsorted(runs, offsets)
