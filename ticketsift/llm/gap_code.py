"""Compact binary forms of sorted hashes and of small counts, for sending them between tasks."""

from __future__ import annotations

import numpy as np


def encode_gaps(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of sorted distinct integers: remainder width, quotients (unary), remainders."""
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=0)
    width = max(0, int(np.log2(max(1.0, float(gaps.mean())))))
    ends = np.cumsum((gaps >> width) + 1)
    unary = np.zeros(int(ends[-1]), bool)
    unary[ends - 1] = True
    low = (gaps[:, None] >> np.arange(width)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(low.astype(bool)).tobytes()


def decode_gaps(count: int, width: int, unary: bytes, low: bytes) -> np.ndarray:
    """The integers that ``encode_gaps`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    bits = np.unpackbits(np.frombuffer(low, np.uint8))[:count * width].reshape(count, width)
    gaps = np.diff(ends, prepend=-1).astype(np.int64) - 1 << width
    for k in range(width):
        gaps += bits[:, k].astype(np.int64) << k
    return np.cumsum(gaps)


def encode_counts(counts: np.ndarray) -> bytes:
    """32-bit counts bit by bit: small ones leave planes of zeros that compress to nothing."""
    return len(counts).to_bytes(4, "little") + np.packbits(counts >> np.arange(32)[:, None] & 1 == 1, axis=1).tobytes()


def decode_counts(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:4], "little")
    planes = np.unpackbits(np.frombuffer(data, np.uint8, offset=4).reshape(32, -1), axis=1, count=count)
    return (planes.astype(np.int64) << np.arange(32)[:, None]).sum(axis=0)
