"""Words of many texts at once, as numpy arrays over the texts' bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: An odd multiplier, so that its powers can be undone modulo 2**64.
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with all bits spread over all others."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column back to back, and where each row starts; a last entry ends the last row."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def lower(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case, all other bytes as they are."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each word: its row, its first byte and the byte after its last."""
    inner = (data != 32) & ((data < 9) | (data > 13))
    border = np.zeros(len(data) + 1, bool)
    border[starts] = True
    before, after = np.empty_like(inner), np.empty_like(inner)
    before[:1], after[-1:] = False, False
    before[1:], after[:-1] = inner[:-1], inner[1:]
    begin = np.flatnonzero(inner & (~before | border[:-1]))
    end = np.flatnonzero(inner & (~after | border[1:])) + 1
    return np.searchsorted(starts, begin, "right") - 1, begin, end


def hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=total[1:])
    return mixed((total[end] - total[begin]) * powers(pow(BASE, -1, 1 << 64), n)[begin])


def windows(row: np.ndarray, word: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of k consecutive words of one row."""
    n = len(word) - k + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(int(MIX), k + 1)[1:]):
        h += word[i:n + i] * factor
    first = np.flatnonzero(row[:n] == row[k - 1:])
    return first, mixed(h[first])
