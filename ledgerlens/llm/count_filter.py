"""A Bloom filter that holds rounded counts.

A count is rounded down to the nearest of 1, 2, 3, 4, 6, 8, 12, 16, ... and its key entered
once for each of these steps up to it.  Asking for step after step until one is absent
gives the rounded count back, or by a false match one that is a step too high.
"""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.hashing import mix

PROBES = 8
BITS_PER_ENTRY = 16
#: What counts are rounded down to; the first stands for absent keys.
STEPS = np.array([0, 1, *sorted(f << k for k in range(50) for f in (2, 3))])


def _places(keys: np.ndarray, step: int, probe: int, bits: int) -> np.ndarray:
    code = mix(keys ^ mix(np.array([step], np.uint64)))
    stride = (code >> np.uint64(32)) | np.uint64(1)
    return (((code & np.uint64(0xFFFFFFFF)) + np.uint64(probe) * stride) % np.uint64(bits)).astype(np.int64)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of a filter that holds the rounded ``counts`` of distinct ``keys``; keys counted 0 times are left out."""
    steps = np.searchsorted(STEPS, counts, "right") - 1
    found = np.zeros(max(64, -(-int(steps.sum()) * BITS_PER_ENTRY // 8) * 8), bool)
    for step in range(1, int(steps.max(initial=0)) + 1):
        keys, steps = keys[steps >= step], steps[steps >= step]
        for probe in range(PROBES):
            found[_places(keys, step, probe, len(found))] = True
    return np.packbits(found, bitorder="little").tobytes()


def probe_filter(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key the position in ``STEPS`` of its rounded count."""
    bits = np.frombuffer(data, np.uint8)
    steps, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for step in range(1, len(STEPS)):
        for probe in range(PROBES):
            at = _places(keys[left], step, probe, 8 * len(bits))
            left = left[(bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
        if not len(left):
            break
        steps[left] = step
    return steps
