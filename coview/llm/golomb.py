"""Golomb–Rice coding of sorted 64-bit numbers, and bitmaps."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Code sorted uint64 values by their gaps: (remainder bits, quotients in unary, remainders)."""
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=np.uint64(0))
    mean = int(values[-1]) // len(values)
    bits = max(0, (mean * 7 // 10).bit_length() - 1)
    quotients = (gaps >> np.uint64(bits)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), bool)
    unary[np.cumsum(quotients + 1) - 1] = True
    rest = (gaps[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return bits, np.packbits(unary).tobytes(), np.packbits(rest.astype(bool)).tobytes()


def decode(n: int, bits: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``n`` values that ``encode`` was given."""
    if not n:
        return np.zeros(0, np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(bits)
    if bits:
        low = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * bits).reshape(n, bits)
        for k in range(bits):
            gaps += low[:, k].astype(np.uint64) << np.uint64(k)
    return np.cumsum(gaps, dtype=np.uint64)
