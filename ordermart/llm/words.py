"""Word hashes of texts: the same on every machine and in every process."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate((known, known * np.uint64(pow(base, len(known), 1 << 64))))
    _powers[base] = known if len(known) <= 1 << 22 else _powers[base]
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the runs without ASCII white space start and end."""
    gaps = np.ones(len(text) + 2, np.int8)
    gaps[1:-1] = IS_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(gaps))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, from polynomial prefix sums over the bytes."""
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(raw * _power_table(BASE_INVERSE, len(text)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(BASE, len(text) + 1)[ends])


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, in order."""
    count = max(0, len(hashes) - size + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + hashes[k:k + count]
    return mix(runs)
