"""Golomb-Rice coding of ascending whole numbers that are spread evenly over a range."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, low: int, high: int) -> tuple[bytes, bytes]:
    """Code ascending values from ``low`` to below ``high`` by the gaps between them.

    A gap's upper part is written in unary and the rest in a fixed number of bits, which follows from how
    many values share the range. Returns both parts.
    """
    width = _rest_bits(len(values), low, high)
    gaps = np.diff(values.astype(np.int64), prepend=low)
    ends = np.cumsum(gaps >> width) + np.arange(len(gaps))
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(width)[::-1]) & 1
    return np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def decode(count: int, unary: bytes, rest: bytes, low: int, high: int) -> np.ndarray:
    """The ``count`` values that ``encode`` wrote for the same range."""
    width = _rest_bits(count, low, high)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    bits = np.unpackbits(np.frombuffer(rest, np.uint8))[: count * width].reshape(count, width)
    gaps = (np.diff(ends, prepend=-1) - 1) << width
    return low + np.cumsum(gaps + bits @ (np.int64(1) << np.arange(width, dtype=np.int64)[::-1]))


def _rest_bits(count: int, low: int, high: int) -> int:
    return max(0, ((high - low) // max(1, count)).bit_length() - 1)
