"""Hash the words of many texts at once with numpy.

A batch of texts is handled as one array of UTF-8 bytes.  Every word gets a
64-bit polynomial hash from one running sum over the bytes, so the cost is a few
array passes whatever the number of words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; arrays of this length stay in a core's cache.
SLICE_BYTES = 1 << 18
ODD = 0x9E3779B97F4A7C15
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ODD and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, x, np.uint64)]) for x in (ODD, pow(ODD, -1, 1 << 64)))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(1 << max(19, (n - 1).bit_length()))
    return up[:n], down[:n]


@functools.cache
def letter_codes() -> np.ndarray:
    """A 64-bit code per byte; A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))
    codes[65:91] = codes[97:123]
    return codes


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column, and where each row starts (one more entry: the end); null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows holding about ``size`` bytes: first row, row after the last, bytes, starts."""
    data, at = text_bytes(column)
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's hash, A-Z lower-cased, first byte and byte after the last; then the number of words before each row and in all."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(len(at), np.int64)
    inside = np.r_[False, ~WHITE[data], False]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < n)]
    first[cuts] |= inside[1:-1][cuts]
    last[cuts - 1] |= inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    up, down = powers(n)
    total = np.cumsum(letter_codes()[data] * up)
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    return mix((total[end] - before) * down[start]), start, end + 1, np.searchsorted(start, at)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of words before each row and in all."""
    code, _, _, ends = word_spans(data, at)
    return code, ends


@functools.cache
def byte_codes() -> np.ndarray:
    """A 64-bit code per byte value."""
    return mix(np.arange(1001, 1257, dtype=np.uint64) * np.uint64(ODD))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hash` takes the hash of any span of ``data``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes()[data] * powers(len(data))[0], out=total[1:])
    return total


def span_hash(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``start`` to before ``end``; equal bytes have equal hashes."""
    return mix((total[end] - total[start]) * powers(len(total))[1][start])


def spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start[i], start[i] + 1, ...``, ``count[i]`` numbers each."""
    return np.arange(count.sum()) + np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count)


def six_bytes(codes: np.ndarray) -> bytes:
    """The upper 48 bits of each 64-bit code, for codes that already share a bucket by their lower bits."""
    return (codes >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def from_six_bytes(data: bytes) -> np.ndarray:
    codes = np.zeros((len(data) // 6, 8), np.uint8)
    codes[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return codes.view("<u8").ravel()
