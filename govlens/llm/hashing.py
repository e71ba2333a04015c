"""Vectorised 64-bit hashes of words and of runs of words, for use inside Spark tasks.

A run of values is hashed as a polynomial modulo 2**64, so that prefix sums
give the hash of any run in constant time, whatever its position.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15
_PIECE = 1 << 20  # bytes hashed at once; a piece ends at white space
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the odd base and of its inverse modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, 2 * len(_powers["up"]))
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def run_hashes(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:stop]``; equal runs hash alike wherever they lie."""
    up, down = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, where words are separated by ASCII white space."""
    found, at = [], 0
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        piece = np.frombuffer(text, dtype=np.uint8, count=min(end, len(text)) - at, offset=at)
        at = end
        edge = np.diff(np.concatenate(([True], _SPACE[piece], [True])).astype(np.int8))
        start, stop = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if len(start):
            found.append(run_hashes(_BYTE[piece], start, stop))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)
