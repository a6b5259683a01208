"""Sorted whole numbers as Golomb-coded gaps, with a power of two as divisor (Rice's choice)."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Sorted uint64 values, repeats allowed, in about log2(mean gap) + 2 bits each.

    Layout: the divisor's exponent in one byte, the number of values in eight,
    all quotients in unary, all remainders in fixed width.
    """
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(values[-1]) // n).bit_length()
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]), np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return bytes([width]) + n.to_bytes(8, "little") + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def decode(code: bytes) -> np.ndarray:
    if not code:
        return np.zeros(0, np.uint64)
    width, n = code[0], int.from_bytes(code[1:9], "little")
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=9))
    ends = np.flatnonzero(bits[:len(bits) - n * width])[:n]
    begin = (int(ends[-1]) // 8 + 1) * 8
    rest = bits[begin:begin + n * width].reshape(n, width).astype(np.uint64)
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(width)
    return np.cumsum(gaps + (rest << np.arange(width, dtype=np.uint64)).sum(1, dtype=np.uint64), dtype=np.uint64)
